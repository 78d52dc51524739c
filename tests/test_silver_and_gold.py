"""Tests for the Silver and Gold tables across initial loads, daily runs, failures and restarts."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_bronze_df,
    make_directory_df,
    make_discharge,
    make_audit_columns,
    get_query_plan,
    collect_sorted_rows,
)
from wardflow.operators.merge import WriteMetrics
from wardflow.plans import gold_layout as gold
from wardflow.plans.cohorts import compute_distinct_counts
from wardflow.plans.encounters import encounters
from wardflow.plans.facilities import (
    DIRECTORY_NAME_COLUMN,
    get_current_facilities,
    enrich_with_facilities,
    refresh_dimension,
)
from wardflow.plans.silver import load_silver, silver_rows
from wardflow.sources.scratch import staged
from wardflow.sources.table import Table

DIRECTORY_ROWS = [
    {"record_id": 1, "facility_id": " 1 ", "facility_name": " Hill "}
    | make_audit_columns(1)
]
FIRST_DAY_ROWS = [
    make_discharge(1),
    make_discharge(1),
    make_discharge(2, discharge_year="2022", total_charges="10"),
    make_discharge(3, facility_id="2"),
    make_discharge(4, facility_id=None, gender=None),
]
# A correction, a late-arriving record, and a duplicate bill with null cohort keys and a different zip code.
SECOND_DAY_ROWS = [
    make_discharge(5, day=2, total_charges="$150.00", gender="f"),
    make_discharge(6, day=2, discharge_year="2018", total_charges="1"),
    make_discharge(7, day=2, facility_id=None, gender=None, zip_code_3_digits="200"),
]
EDGE_CASE_AGE_GROUPS = ["0-17", " 70+", "70+ ", "", "a/b=c%20", "é" * 300]


def test_facility_enrichment_overwrites_source_column_with_same_name(spark):
    df = make_bronze_df(spark, [make_discharge(1)]).withColumn(
        DIRECTORY_NAME_COLUMN, F.lit("as sent")
    )
    enriched_df = enrich_with_facilities(
        df, get_current_facilities(make_directory_df(spark, DIRECTORY_ROWS))
    )
    assert collect_sorted_rows(enriched_df, DIRECTORY_NAME_COLUMN) == [("Hill",)]


def test_load_silver_rejects_batch_without_key_columns(spark, lake):
    with pytest.raises(ValueError, match="none of the key columns"):
        load_silver(
            lake, make_bronze_df(spark, FIRST_DAY_ROWS).drop(*lake.settings.merge_key)
        )


@pytest.mark.parametrize(
    ("cohort", "expected"),
    [
        (
            [gold.FACILITY],
            [
                (None, 0, 0, "Unknown", 0),
                ("1", 2, 1, "Medicaid", 2),
                ("2", 1, 1, "Medicare", 1),
            ],
        ),
        ([gold.AGE], [("70+", 2, 2, "Medicare", 2)]),
    ],
)
def test_distinct_counts_and_payers_use_single_scan(spark, cohort, expected):
    columns = ("facility_id", "ccs_diagnosis_code", "payment_typology_1")
    stays = [
        ("1", "5", "Medicare"),
        ("1", "6", "Medicaid"),
        ("1", "6", None),
        ("1", None, None),
    ]
    stays += [("2", "5", "Medicare"), (None, None, None)]
    rows = [
        make_discharge(
            i, discharge_year=str(2018 + i), **dict(zip(columns, stay, strict=True))
        )
        for i, stay in enumerate(stays)
    ]
    with staged(encounters(silver_rows(make_bronze_df(spark, rows)))) as staged_df:
        result_df = compute_distinct_counts(staged_df, cohort)
        assert get_query_plan(result_df).count("FileScan") == 1
        assert collect_sorted_rows(result_df) == expected
