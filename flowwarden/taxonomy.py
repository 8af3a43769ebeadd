"""The known traffic classes and their attack families."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError
from flowwarden.functions.literals import string_array
from flowwarden.schema import BENIGN

# A classifier stores one probability per class for each row, so the number of classes must stay small.
MAX_CLASSES = 10_000

# Attack labels of the default taxonomy, grouped by family and listed in family order.
ATTACK_FAMILIES = {
    "DDoS": (
        "DDoS-ACK_Fragmentation",
        "DDoS-HTTP_Flood",
        "DDoS-ICMP_Flood",
        "DDoS-ICMP_Fragmentation",
        "DDoS-PSHACK_Flood",
        "DDoS-RSTFINFlood",
        "DDoS-SYN_Flood",
        "DDoS-SlowLoris",
        "DDoS-SynonymousIP_Flood",
        "DDoS-TCP_Flood",
        "DDoS-UDP_Flood",
        "DDoS-UDP_Fragmentation",
    ),
    "DoS": ("DoS-HTTP_Flood", "DoS-SYN_Flood", "DoS-TCP_Flood", "DoS-UDP_Flood"),
    "Mirai": ("Mirai-greeth_flood", "Mirai-greip_flood", "Mirai-udpplain"),
    "Recon": (
        "Recon-HostDiscovery",
        "Recon-OSScan",
        "Recon-PingSweep",
        "Recon-PortScan",
    ),
    "Spoofing": ("DNS_Spoofing", "MITM-ArpSpoofing"),
    "BruteScan": ("DictionaryBruteForce", "VulnerabilityScan"),
    "Web": (
        "Backdoor_Malware",
        "BrowserHijacking",
        "CommandInjection",
        "SqlInjection",
        "Uploading_Attack",
        "XSS",
    ),
}


@dataclass(frozen=True)
class Taxonomy:
    """Maps every known label to its family.

    A taxonomy is treated as configuration and inlined into query plans as literals, so lookups
    need no join. ``family_by_label`` is stored in *class order*: benign first, then in family
    order, and by code point within a family.
    """

    family_by_label: Mapping[str, str]

    @classmethod
    def from_families(cls, attack_families: Mapping[str, Sequence[str]]) -> Taxonomy:
        """Build a taxonomy of benign traffic and the given attack families."""
        family_by_attack = {
            label: family
            for family, labels in attack_families.items()
            for label in sorted(labels)
        }
        return cls({BENIGN: "Benign", **family_by_attack})

    @classmethod
    def from_table(cls, df: DataFrame) -> Taxonomy:
        """Load a taxonomy from a DataFrame of ``(label, family, family_order)``."""
        sorted_df = df.orderBy(F.col("label") != BENIGN, "family_order", "label")
        rows = sorted_df.limit(MAX_CLASSES + 1).collect()
        if len(rows) > MAX_CLASSES:
            raise InvalidInputError(f"A taxonomy can hold at most {MAX_CLASSES} labels")
        return cls({row.label: row.family for row in rows})

    @property
    def labels(self) -> list[str]:
        """All labels in code-point order, matching their integer encoding."""
        return sorted(self.family_by_label)

    @property
    def class_order(self) -> list[str]:
        """All labels in the order of a hierarchical model's probabilities."""
        return list(self.family_by_label)

    @property
    def attack_labels(self) -> list[str]:
        """The non-benign labels, in class order."""
        return [label for label in self.family_by_label if label != BENIGN]

    @property
    def attack_families(self) -> list[str]:
        """The distinct attack families, in family order."""
        return list(
            dict.fromkeys(self.family_by_label[label] for label in self.attack_labels)
        )

    def contains(self, label: Column) -> Column:
        """Return whether ``label`` exactly matches a known label, or null if it is null."""
        return F.array_contains(string_array(self.labels), label)

    def family(self, label: Column) -> Column:
        """Return the family of ``label``, or null for unknown labels."""
        family_map = F.map_from_arrays(
            string_array(self.family_by_label),
            string_array(self.family_by_label.values()),
        )
        return F.try_element_at(family_map, label)

    def attack_family(self, label: Column) -> Column:
        """Return the family of an attack label, or null for benign and unknown labels."""
        return F.when(label != BENIGN, self.family(label))

    def require_coverage(self, labels: Iterable[str]) -> None:
        """Raise ``InvalidInputError`` unless the attacks in ``labels`` exactly match the taxonomy's."""
        observed = set(labels) - {BENIGN}
        expected = set(self.attack_labels)
        if observed != expected:
            raise InvalidInputError(
                "The training labels and the family map differ. "
                f"Without a family: {sorted(observed - expected)}. "
                f"Without training rows: {sorted(expected - observed)}."
            )


DEFAULT_TAXONOMY = Taxonomy.from_families(ATTACK_FAMILIES)
