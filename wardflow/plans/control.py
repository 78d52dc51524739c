"""Control table that tracks each table's watermark and last run status."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.clock import utc_now, timestamp_ntz_literal
from wardflow.operators.dedup import get_latest_per_key
from wardflow.operators.joins import build_pushdown_filter
from wardflow.operators.merge import upsert_small_table
from wardflow.operators.reshape import get_existing_columns
from wardflow.sources.ledger import Ledger

log = logging.getLogger(__name__)

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

CONTROL_KEY = ("table_name", "watermark_column")
WRITE_ORDER = ("last_updated", "update_id")

# The control table's schema is fixed.
CONTROL_SCHEMA = """
    table_name string,
    layer string,
    watermark_column string,
    watermark_value timestamp_ntz,
    last_batch_id string,
    last_batch_record_count bigint,
    total_record_count bigint,
    last_updated timestamp_ntz,
    status string,
    metadata array<struct<key: string, value: string>>
"""


class WatermarkRegressionError(RuntimeError):
    """Raised when a source's latest timestamp is missing or earlier than the recorded watermark."""


@dataclass(frozen=True)
class ControlEntry:
    """One row of the control table. ``status`` is None if the table has never run."""

    table_name: str
    layer: str
    watermark_column: str
    watermark_value: datetime | None = None
    last_batch_id: str | None = None
    last_batch_record_count: int | None = None
    total_record_count: int | None = None
    last_updated: datetime | None = None
    status: str | None = None
    metadata: Mapping[str, str] = field(default_factory=dict)


class ControlTable:
    """Stores one row per table and watermark column. Each write upserts the entire row."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Ledger(spark, path, CONTROL_SCHEMA)

    def read(self) -> DataFrame:
        """Return all rows, creating the table if it does not exist."""
        if not self.table.exists():
            self.table.put_records([])
        return self.table.read()

    def history(self) -> DataFrame:
        """Return the full update history in the format expected by ``control_log``."""
        updates_df = self.table.all_states() if self.table.exists() else self.read()
        return updates_df.distinct().withColumn(
            "update_id", F.xxhash64(*CONTROL_KEY, "last_updated")
        )

    def entry(self, table_name: str, layer: str, watermark_column: str) -> ControlEntry:
        for row in self.table.records():
            if _get_control_key(row) == (table_name, watermark_column):
                metadata = {
                    item.get("key"): item.get("value")
                    for item in row.get("metadata") or ()
                    if item
                }
                return ControlEntry(**row | {"metadata": metadata})
        return ControlEntry(table_name, layer, watermark_column)

    def put(self, entry: ControlEntry) -> None:
        row = asdict(entry) | {
            "metadata": [
                {"key": key, "value": value} for key, value in entry.metadata.items()
            ]
        }
        self.table.put_records(
            [
                existing
                for existing in self.table.records()
                if _get_control_key(existing) != _get_control_key(row)
            ]
            + [row]
        )

    def apply(self, updates_df: DataFrame) -> None:
        """Upsert the latest update per key, equivalent to calling ``put`` for each update in order."""
        columns = self.read().columns
        upsert_small_table(
            self.table,
            get_latest_per_key(updates_df, CONTROL_KEY, WRITE_ORDER).select(columns),
            CONTROL_KEY,
        )

    @contextmanager
    def track(
        self, last_entry: ControlEntry, later_than: datetime | None = None
    ) -> Iterator["Run"]:
        """Mark a table RUNNING on entering the block, and FAILED if the block raises.

        Both updates preserve the previous watermark, totals and metadata; only ``Run.succeed`` changes them.
        """
        run = Run(
            self, last_entry, _next_start_time(last_entry.last_updated, later_than)
        )
        run.mark(RUNNING)
        try:
            yield run
        except Exception:
            run.mark(FAILED)
            raise


@dataclass(frozen=True)
class Run:
    """A single run for one table. All its rows are stamped with ``started_at`` and ``batch_id``."""

    control: ControlTable
    last: ControlEntry
    started_at: datetime

    @property
    def batch_id(self) -> str:
        return f"{self.last.layer}_batch_{self.started_at:%Y%m%d_%H%M%S}"

    def mark(self, status: str, **changes: object) -> None:
        now = (
            self.started_at
            if status == RUNNING
            else max(utc_now(), self.started_at + timedelta.resolution)
        )
        row = {
            "last_batch_id": self.batch_id,
            "last_batch_record_count": None,
            "last_updated": now,
            "status": status,
        }
        self.control.put(replace(self.last, **row | changes))
        log.info("%s: %s %s", self.last.table_name, self.batch_id, status)

    def require_progress(self, watermark: datetime | None) -> None:
        """Raise if a watermark is already recorded and the new one is earlier or missing."""
        previous_watermark = self.last.watermark_value
        if previous_watermark is not None and (
            watermark is None or watermark < previous_watermark
        ):
            table = self.last.table_name
            raise WatermarkRegressionError(
                f"{table} has read up to {previous_watermark}, but its source ends at {watermark}"
            )

    def succeed(
        self,
        watermark: datetime | None,
        batch_rows: int,
        total_rows: int,
        **metadata: object,
    ) -> None:
        self.mark(
            SUCCESS,
            watermark_value=watermark,
            last_batch_record_count=batch_rows,
            total_record_count=total_rows,
            metadata={
                key: str(value) for key, value in metadata.items() if value is not None
            },
        )


def is_after_watermark(column: str, watermark: datetime | None) -> Column:
    """Return a predicate for timestamps strictly after the watermark; always true if the watermark is None."""
    return (
        F.lit(True)
        if watermark is None
        else F.col(column) > timestamp_ntz_literal(watermark)
    )


def filter_after_watermark(
    df: DataFrame, column: str, watermark: datetime | None
) -> DataFrame:
    return df.filter(is_after_watermark(column, watermark))


def filter_batches_after_watermark(
    table_df: DataFrame, batch_column: str, column: str, watermark: datetime | None
) -> DataFrame:
    """Return a stored table's rows after the watermark, using predicate pushdown to skip other batches.

    Spark does not push ``timestamp_ntz`` filters down to Parquet, so the new batch IDs are looked up
    first. For earlier batches, only the ID and timestamp columns are read, and only once.
    """
    if watermark is None:
        return table_df
    new_df = filter_after_watermark(table_df, column, watermark)
    return new_df.filter(
        build_pushdown_filter(new_df, get_existing_columns(table_df, [batch_column]))
    )


def _get_control_key(row: Mapping[str, object]) -> tuple:
    return tuple(row[column] for column in CONTROL_KEY)


def _next_start_time(*prior_times: datetime | None) -> datetime:
    """Return the current time, advanced if needed to a later second than all ``prior_times``.

    This keeps batch IDs unique even if the clock stalls or moves backwards.
    """
    return max(
        [
            utc_now(),
            *(
                ts.replace(microsecond=0) + timedelta(seconds=1)
                for ts in prior_times
                if ts
            ),
        ]
    )
