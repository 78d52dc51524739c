"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from tests.builders import get_query_plan
from wardflow.queries import bronze, dashboards, gold, patients, silver


def test_partial_deduplication_runs_before_each_shuffle(spark, extract_dir):
    plan = get_query_plan(gold.gold_encounters(spark, extract_dir))
    exchange_children = re.findall(r"Exchange.*\n(.*)", plan)
    assert len(exchange_children) == 2
    assert all(
        "WindowGroupLimit" in node and node.endswith("Partial")
        for node in exchange_children
    )


def test_report_scan_prunes_unused_columns(spark, extract_dir):
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)]",
        get_query_plan(dashboards.top_procedures(spark, extract_dir)),
    )
    assert re.findall(r"(\w+_description)#", columns) == ["ccs_procedure_description"]
    assert len(columns.split(",")) == 16


@pytest.mark.parametrize(
    "job",
    [
        bronze.raw_column_profile,
        silver.merge_key_collisions,
        gold.cohort_most_recent,
        gold.affected_cohorts,
        dashboards.executive_kpis,
        dashboards.clinical_kpis,
        dashboards.demographic_distributions,
        dashboards.payer_charges_and_mix,
        dashboards.approx_distinct_counts,
        patients.patient_golden_record,
    ],
    ids=lambda job: job.__name__,
)
def test_reports_use_single_scan_without_joins_or_python_udfs(spark, extract_dir, job):
    plan = get_query_plan(job(spark, extract_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Cartesian|Python|Arrow", plan)
