"""Builders for small test inputs. All patients, hospitals and amounts are synthetic."""

import csv
import io
from collections.abc import Sequence
from contextlib import redirect_stdout
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardflow.columns import BRONZE_SCHEMA, DIRECTORY_SCHEMA
from wardflow.sources.values import create_dataframe

BASE_DISCHARGE = {
    "facility_id": "1",
    "facility_name": "Hill Hospital",
    "operating_certificate_number": "100",
    "discharge_year": "2020",
    "age_group": "70+",
    "gender": "F",
    "race": "White",
    "ethnicity": "Unknown",
    "zip_code_3_digits": "100",
    "ccs_diagnosis_code": "5",
    "ccs_procedure_code": "7",
    "apr_drg_code": "9",
    "length_of_stay": "3",
    "patient_disposition": "Home or Self Care",
    "total_charges": "$100.00",
    "total_costs": "60.00",
}


def make_audit_columns(day: int) -> dict:
    """Return the audit columns for a load on the given day of January 2026."""
    return {
        "bronze_load_timestamp": datetime(2026, 1, day),
        "source_file": f"day_{day}.csv",
        "bronze_batch_id": f"bronze_batch_202601{day:02d}_000000",
    }


def make_discharge(record_id: int, day: int = 1, **overrides: str | None) -> dict:
    return (
        {"record_id": record_id} | BASE_DISCHARGE | make_audit_columns(day) | overrides
    )


def make_bronze_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return create_dataframe(spark, rows, BRONZE_SCHEMA)


def make_directory_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return create_dataframe(spark, rows, DIRECTORY_SCHEMA)


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from tuples of scalar values and a flat DDL schema."""
    column_names = [column.split()[0] for column in schema.split(",")]
    return create_dataframe(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def make_csv_text(rows: Sequence[Sequence[str]], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def make_discharge_csv(*row_overrides: dict) -> str:
    """Return CSV text with source-style headers and one record per dict of ``BASE_DISCHARGE`` overrides."""
    records = [BASE_DISCHARGE | overrides for overrides in row_overrides]
    column_names = list(dict.fromkeys(name for record in records for name in record))
    header = [name.replace("_", " ").title() for name in column_names]
    return make_csv_text(
        [header, *[[record.get(name) for name in column_names] for record in records]]
    )
