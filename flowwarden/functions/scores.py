"""Column expressions for arrays of scored entries: ``array<struct<name, p, ...>>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowwarden.functions.numeric import is_finite


def filter_valid_entries(entries: Column, name_field: str = "label") -> Column:
    """Keep entries with a non-null name and a finite probability."""
    return F.filter(
        entries, lambda entry: entry[name_field].isNotNull() & is_finite(entry["p"])
    )


def array_argmax(values: Column) -> Column:
    """Return the 0-based index of the first maximum, or null for a null or empty array."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def get_top_entry(entries: Column, name_field: str = "label") -> Column:
    """Return the valid entry with the highest probability, breaking ties by lowest index."""
    candidates = F.array(filter_valid_entries(entries, name_field))
    return F.transform(
        candidates,
        lambda valid_entries: F.get(valid_entries, array_argmax(valid_entries["p"])),
    )[0]


def get_label_probability(entries: Column, label: str) -> Column:
    """Return the probability of the first valid entry matching ``label``, or 0 if there is none."""
    matches = F.filter(
        entries, lambda entry: (entry["label"] == label) & is_finite(entry["p"])
    )
    return F.coalesce(F.get(matches, 0)["p"], F.lit(0.0))
