"""Pipeline configuration: table locations, keys, cleansing rules and quality thresholds."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from wardflow.columns import AMOUNT_COLUMNS, COHORT_KEY, CRITICAL_COLUMNS, MERGE_KEY


@dataclass(frozen=True)
class GateThresholds:
    """Thresholds for the data quality gates.

    per_load: validate each Bronze load separately, instead of a run's entire input as one batch.
    hard: validate each load separately, and exclude failing loads from Silver instead of warning.
    """

    max_null_pct: float = 5.0
    max_duplicate_pct: float = 10.0
    max_negative_pct: float = 0.5
    min_first_batch_rows: int = 1
    critical_columns: tuple[str, ...] = CRITICAL_COLUMNS
    amount_columns: tuple[str, ...] = AMOUNT_COLUMNS
    per_load: bool = False
    hard: bool = False


@dataclass(frozen=True)
class CleanseRules:
    """Rules for parsing raw string values.

    strict_amounts: strip only dollar signs and commas, instead of all non-numeric characters.
    read_open_stay: parse the open-ended length of stay '120 +' as 120 days, instead of null.
    gender_as_code: output M, F or U, instead of spelling out Male and Female.
    """

    strict_amounts: bool = False
    read_open_stay: bool = True
    gender_as_code: bool = False


@dataclass(frozen=True)
class Settings:
    """Configuration for a lakehouse.

    root: base directory; each table is stored in a subdirectory named after it.
    locations: path overrides for individual tables, keyed by table name.
    evolve_schema: add unknown source columns to the Bronze schema, instead of rescuing them as JSON.
    catalog_schema: SQL catalog schema to which the daily run publishes tables; empty disables publishing.
    rows_per_bucket: row count above which a Silver or Gold partition is bucketed by facility.
    """

    root: str
    locations: Mapping[str, str] = field(default_factory=dict)
    merge_key: tuple[str, ...] = MERGE_KEY
    cohort_key: tuple[str, ...] = COHORT_KEY
    gates: GateThresholds = GateThresholds()
    cleansing: CleanseRules = CleanseRules()
    evolve_schema: bool = False
    catalog_schema: str = "wardflow"
    rows_per_bucket: int = 1_000_000
    source_system: str = "SPARCS"

    def __post_init__(self) -> None:
        allowed = [column for column in COHORT_KEY if column in self.merge_key]
        if not self.cohort_key or not set(self.cohort_key) <= set(allowed):
            raise ValueError(
                f"cohort_key must be drawn from {allowed}; otherwise a correction could move an encounter "
                "to another cohort and leave the old cohort stale"
            )

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> "Settings":
        """Build settings from a parsed TOML or JSON document with the same field names."""
        sections = {
            "gates": GateThresholds(**_lists_to_tuples(config.get("gates", {}))),
            "cleansing": CleanseRules(**config.get("cleansing", {})),
        }
        return cls(**_lists_to_tuples(config) | sections)

    def location(self, table: str) -> str:
        return self.locations.get(table, f"{self.root}/{table}")


def _lists_to_tuples(config: Mapping[str, Any]) -> dict[str, Any]:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in config.items()
    }
