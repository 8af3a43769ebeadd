"""Label and column name normalization, and strict number and JSON parsing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowwarden.functions.literals import sql_name

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Matches a decimal number, infinity or NaN. Spark's cast alone would also accept "1d", "2f" and "0x1p3".
_NUMBER_PATTERN = (
    r"(?i)\\A *+(?:[+-]?(?:(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:e[+-]?[0-9]++)?|inf(?:inity)?)|nan)"
    r" *+\\z"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def strip_bom(text: Column) -> Column:
    """Remove the byte order mark (BOM) that some exporters prepend to UTF-8 files."""
    return F.regexp_replace(text, r"\A\uFEFF", "")


def normalize_column_name(name: Column) -> Column:
    """Normalize a column header, e.g. ``" Tot sum "`` becomes ``tot_sum``."""
    return F.translate(F.lower(strip(strip_bom(name))), " -", "__")


def parse_number_sql(text: str) -> str:
    """Return SQL that parses the string expression ``text`` as a double, yielding null for invalid input."""
    # Fast path: most values are 0/1 flags, which need neither the regex nor the cast.
    return (
        f"CASE WHEN {text} = '0' THEN 0D WHEN {text} = '1' THEN 1D "
        f"WHEN {text} RLIKE '{_NUMBER_PATTERN}' THEN try_cast({text} AS double) END"
    )


def build_variant_schema(field_names: Iterable[str]) -> str:
    """Build a schema for :func:`parse_json_objects` that preserves each field's JSON type as a variant.

    If a JSON object has duplicate keys, the last value is used.
    """
    return f"struct<{', '.join(f'{sql_name(name)}: variant' for name in field_names)}>"


def parse_json_objects(text: Column, object_schema: str) -> Column:
    """Parse a JSON object or array of objects into an array of ``object_schema``. Other input yields null."""
    is_single_object = text.rlike(r"\A[ \t\r\n]*+\{")
    array_json = F.when(
        is_single_object, F.concat(F.lit("["), text, F.lit("]"))
    ).otherwise(text)
    # Spark ignores content after the first JSON value. To detect it, wrap the input in an envelope ending
    # in a checksum the input cannot forge. The parser reaches it only if there is no trailing content.
    checksum = F.xxhash64(text)
    envelope = F.from_json(
        F.concat(
            F.lit('{"values":['), array_json, F.lit('],"seal":'), checksum, F.lit("}")
        ),
        f"values array<array<{object_schema}>>, seal bigint",
        _STRICT_JSON_OPTIONS,
    )

    def validate_and_unwrap(parsed: Column) -> Column:
        objects = F.get(parsed["values"], 0)
        is_valid = (
            (parsed["seal"] == checksum)
            & (F.size(parsed["values"]) == 1)
            & (~is_single_object | (F.size(objects) == 1))
            & F.forall(objects, F.isnotnull)
        )
        return F.when(is_valid, objects)

    # Wrap the envelope in a single-element array so it is parsed once rather than once per reference.
    return F.transform(F.array(envelope), validate_and_unwrap)[0]
