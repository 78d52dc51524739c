"""Read an extract: a folder of Parquet tables containing Bronze history, archived landing files and logs."""

from dataclasses import dataclass
from datetime import datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.columns import BRONZE_SCHEMA, DIRECTORY_SCHEMA, LOADED_AT
from wardflow.functions.clock import timestamp_ntz_literal
from wardflow.plans.cleansing import cleanse
from wardflow.plans.control import CONTROL_SCHEMA
from wardflow.plans.encounters import encounters
from wardflow.plans.facilities import get_current_facilities, refresh_dimension
from wardflow.plans.lakehouse import Lakehouse
from wardflow.plans.silver import silver_rows
from wardflow.settings import GateThresholds, Settings
from wardflow.sources.landing import LandingFolder, unpack
from wardflow.sources.scratch import new_folder
from wardflow.sources.storage import Location

# Default cutoffs for jobs that replay history. Batches loaded at or after LATEST_RUN count as new.
FEBRUARY = datetime(2026, 2, 1)
MARCH = datetime(2026, 3, 1)
LATEST_RUN = datetime(2026, 3, 25)
CURRENT_YEAR = LATEST_RUN.year

_ARCHIVE_SCHEMA = "file_name string, arrived_at timestamp_ntz, content string"

SCHEMAS = {
    "discharges": BRONZE_SCHEMA,
    "facilities": DIRECTORY_SCHEMA,
    "discharge_files": _ARCHIVE_SCHEMA,
    "facility_files": _ARCHIVE_SCHEMA,
    "control_updates": f"update_id bigint, {CONTROL_SCHEMA}",
    "report_filters": """
        filter_id bigint, dashboard string, discharge_years array<int>, age_groups array<string>,
        genders array<string>, facility_names array<string>, service_areas array<string>,
        admission_types array<string>
    """,
    "admissions": "record_id bigint, person_id bigint, admission_date date, discharge_date date",
    "person_records": """
        record_id bigint, source_system string, local_id bigint, given_name string, family_name string,
        birth_date date, zip_code string, phone string, insurance_number string, updated_at timestamp_ntz
    """,
}


@dataclass(frozen=True)
class Extract:
    """Provides lazy access to an extract's tables and the layers derived from them."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def has(self, table_name: str) -> bool:
        return Location(self.spark, self.path(table_name)).exists()

    def table(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def bronze(self, before: datetime | None = None) -> DataFrame:
        """Return the raw discharges, optionally limited to those loaded before a cutoff."""
        return filter_by_load_time(self.table("discharges"), None, before)

    def cleansed(self) -> DataFrame:
        return cleanse(self.bronze())

    def silver(self, before: datetime | None = None) -> DataFrame:
        """Return the latest version of each encounter."""
        return silver_rows(self.bronze(before))

    def encounters(self) -> DataFrame:
        """Return the Gold rows without cohort-level metrics."""
        return encounters(self.silver())

    def facilities(self) -> DataFrame:
        """Return the latest version of each facility."""
        return get_current_facilities(self.table("facilities"))

    def land(self, archive_table: str) -> LandingFolder:
        """Unpack the files in an archive table into a new landing folder."""
        return unpack(self.table(archive_table), new_folder(self.spark, "landing"))

    def replay_lakehouse(self, **settings: Any) -> Lakehouse:
        """Create a lakehouse with the facility dimension loaded.

        An empty first batch is allowed because a replay may start before the first load.
        """
        lake = new_lakehouse(
            self.spark, gates=GateThresholds(min_first_batch_rows=0), **settings
        )
        refresh_dimension(lake, self.table("facilities"))
        return lake


def new_lakehouse(spark: SparkSession, **settings: Any) -> Lakehouse:
    """Create an empty lakehouse in the shared folder, with a unique catalog schema unless one is specified."""
    default_settings = {"catalog_schema": f"lakehouse_{uuid4().hex}"}
    return Lakehouse(
        spark, Settings(new_folder(spark, "lakehouse"), **default_settings | settings)
    )


def filter_by_load_time(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return rows loaded at or after ``start`` and before ``end``. None leaves that side unbounded."""
    if start is not None:
        df = df.filter(F.col(LOADED_AT) >= timestamp_ntz_literal(start))
    return (
        df if end is None else df.filter(F.col(LOADED_AT) < timestamp_ntz_literal(end))
    )
