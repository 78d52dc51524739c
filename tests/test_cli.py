"""End-to-end CLI tests, from CSV ingestion to reports on the stored tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import make_discharge_csv, get_query_plan, collect_sorted_rows
from tests.comparison import assert_same_table
from wardflow.cli import main
from wardflow.plans.encounters import encounters
from wardflow.plans.lakehouse import Lakehouse
from wardflow.reports.catalog import VISUALS
from wardflow.settings import Settings
from wardflow.sources.scratch import pin


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Create a folder with settings, landing files and the lakehouse built from them by one daily run."""
    folder = tmp_path_factory.mktemp("site")
    files = {
        "settings.toml": f'root = "{folder}/lake"\n[gates]\nhard = true\n',
        "facilities/all.csv": "Facility Id,Facility Name\n1,Hill General\n",
        "discharges/day.csv": make_discharge_csv(
            {"type_of_admission": "Emergency", "payment_typology_1": "Medicare"},
            {
                "discharge_year": "2021",
                "total_charges": "50",
                "facility_name": "Hill Campus",
                "length_of_stay": "",
            },
            {"facility_id": "2", "age_group": "0-17", "patient_disposition": "Expired"},
        ),
    }
    for name, content in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(content)
    landing_args = [
        "--discharges",
        f"{folder}/discharges",
        "--facilities",
        f"{folder}/facilities",
    ]
    assert (
        main(["--settings", f"{folder}/settings.toml", "daily", *landing_args], spark)
        == 0
    )
    return folder


@pytest.fixture
def lake(spark, site):
    return Lakehouse(spark, Settings(f"{site}/lake"))


@pytest.fixture
def run(spark, lake, capsys):
    """Return a function that runs a CLI command and parses the printed rows, excluding the header."""

    def run_command(*args: str) -> list[list[str]]:
        assert main(["--root", lake.settings.root, *args], spark) == 0
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [[cell.strip() for cell in line[1:-1].split("|")] for line in lines[1:]]

    return run_command


def test_status_ends_with_gold_summary(run):
    assert run("status")[-1][:3] == ["3", "2", "2"]


def test_filtered_report_keeps_unfiltered_cohort_lifetime_charges(run):
    ((encounter_count, lifetime_charges, *_),) = run(
        "report", "headline", "--discharge-years", "2021", "1999"
    )
    assert (encounter_count, lifetime_charges) == ("1", "150.0")


def test_gold_can_be_queried_in_sql(spark, run):
    assert run("sql", "SELECT count(facility_name_enriched) FROM gold_encounters") == [
        ["2"]
    ]
    run("compact")
    assert [
        spark.table(f"wardflow.{name}").count()
        for name in ("gold_encounters", "control")
    ] == [3, 5]
    pediatric_df = spark.sql(
        "SELECT record_id FROM wardflow.gold_encounters WHERE patient_age_group = '0-17'"
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*patient_age_group", get_query_plan(pediatric_df)
    )
    assert pediatric_df.count() == 1


def test_bronze_can_be_used_as_streaming_source(run, lake):
    run("stream", "quality", f"{lake.bronze.path}/data")
    assert collect_sorted_rows(
        lake.read("daily_quality"), "facility_id", "total_rows"
    ) == [("1", 2), ("2", 1)]


def test_files_can_be_audited_and_profiled_without_loading(run, site):
    assert run("audit", f"{site}/discharges")[0][:3] == ["day.csv", "ok", "11"]
    assert ["length_of_stay", "1"] in [
        row[:2] for row in run("profile", f"{site}/discharges")
    ]


def test_visuals_match_with_and_without_precomputed_measures(lake):
    gold_df = lake.gold.read()
    encounters_df = pin(encounters(lake.silver.read()))
    with ThreadPoolExecutor(5) as pool:
        list(
            pool.map(
                lambda visual: assert_same_table(
                    visual(gold_df), visual(encounters_df)
                ),
                VISUALS.values(),
            )
        )
