"""Table definitions and accessors for a lakehouse."""

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.columns import SILVER_PARTITION_COLUMNS
from wardflow.plans.control import ControlTable
from wardflow.plans.gold_layout import GOLD_PARTITIONS
from wardflow.settings import Settings
from wardflow.sources.ledger import Ledger
from wardflow.sources.table import Table

log = logging.getLogger(__name__)

BRONZE = "bronze_discharges"
BRONZE_FACILITIES = "bronze_facilities"
SILVER = "silver_discharges"
SILVER_FACILITIES = "silver_facilities"
GOLD = "gold_encounters"
GOLD_RUNS = "gold_runs"
CONTROL = "control"

_RUN_LOG_SCHEMA = """
    version int, operation string, affected_cohorts bigint, previous_rows bigint, deleted_rows bigint,
    inserted_rows bigint, final_rows bigint, net_change bigint, run_timestamp timestamp_ntz
"""

_MAX_LOGGED_LINES = 20


class Lakehouse:
    """Provides access to the tables that jobs read and write. Instantiation performs no I/O."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self.control = ControlTable(spark, settings.location(CONTROL))
        self.bronze = self.table(BRONZE)
        self.bronze_facilities = self.table(BRONZE_FACILITIES)
        self.loaded_files = self.table("loaded_files")
        self.refused_files = self.table("refused_files")
        self.empty_files = self.table("empty_files")
        self.malformed_records = self.table("malformed_records")
        self.gate_verdicts = self.table("gate_verdicts")
        self.silver = self.table(SILVER, SILVER_PARTITION_COLUMNS)
        self.silver_facilities = self.table(SILVER_FACILITIES)
        self.gold = self.table(GOLD, GOLD_PARTITIONS)
        self.gold_runs = Ledger(spark, settings.location(GOLD_RUNS), _RUN_LOG_SCHEMA)

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        return Table(self.spark, self.settings.location(name), partition_by)

    def facility_bucket(
        self, facility_column: Column | str, partition_row_count: int
    ) -> Column:
        """Return a facility's hash bucket for the given partition size. Bucketing limits how much an update rewrites.

        The bucket count doubles as the partition grows, so each new bucket is a subset of an old one.
        Rows are always looked up by key, so they can stay in the bucket they were written to.
        """
        num_buckets = (
            2 ** (partition_row_count // self.settings.rows_per_bucket).bit_length()
        )
        return F.pmod(F.xxhash64(facility_column), num_buckets).cast("int")

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace an unpartitioned table and return its new contents."""
        table = self.table(name)
        table.overwrite(df)
        return table.read()

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace several tables by name. The writes are independent, so they run concurrently."""
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(self.table(name).overwrite),
                    df,
                )
                for name, df in tables.items()
            ]
        for future in futures:
            future.result()

    def record_report(self, name: str, report_df: DataFrame) -> None:
        """Save a small report as a table and log its first rows."""
        for row in self.replace_table(name, report_df).take(_MAX_LOGGED_LINES):
            log.info("%s: %s", name, row.asDict())

    def facilities(self) -> DataFrame | None:
        """Return the facility dimension, or None if no facility directory has been loaded."""
        return (
            self.silver_facilities.read() if self.silver_facilities.exists() else None
        )

    def read(self, name: str) -> DataFrame:
        """Read any table by name."""
        ledgers = {CONTROL: self.control.table, GOLD_RUNS: self.gold_runs}
        return ledgers.get(name, self.table(name)).read()

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.settings.location('checkpoints')}/{stream_name}"
