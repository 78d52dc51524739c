"""Tests that large-table operations shuffle, sort and write only the data they need. All rows are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_bronze_df,
    make_discharge,
    make_df,
    get_query_plan,
    collect_sorted_rows,
)
from wardflow.columns import MERGE_KEY
from wardflow.functions import keys
from wardflow.operators import dedup, merge
from wardflow.operators.code_lists import CodeLists
from wardflow.operators.joins import BROADCAST_LIMIT_SETTING
from wardflow.operators.places import ROW_THRESHOLD_SETTING, prefilter_by_key_hash
from wardflow.operators.running import add_running_totals
from wardflow.plans.silver import deduplicate_and_repartition
from wardflow.queries.gold import cohort_clinical_profile, cohort_most_recent
from wardflow.queries.marts import fact_encounter
from wardflow.queries.patients import patient_golden_record
from wardflow.sources import scratch
from wardflow.sources.scratch import staged


@pytest.fixture(autouse=True)
def any_table_counts_as_large(configure):
    configure(ROW_THRESHOLD_SETTING, 0)


def fail_digest_when(monkeypatch, condition: str) -> None:
    """Patch ``stable_id`` to raise an error on rows that match the condition."""
    original_stable_id = keys.stable_id
    error_expr = F.when(F.expr(condition), F.raise_error(F.lit("needless digest")))
    monkeypatch.setattr(
        keys,
        "stable_id",
        lambda columns: error_expr.otherwise(original_stable_id(columns)),
    )


@pytest.mark.parametrize(
    ("limit", "kind", "most"),
    [
        (10**6, "bigint", 6000),
        (5000, "bigint", 9000),
        (0, "bigint", 40_000),
        (10**6, "int", 40_000),
    ],
)
def test_join_prefilter_has_no_false_negatives(spark, configure, limit, kind, most):
    configure(BROADCAST_LIMIT_SETTING, limit)
    df = spark.range(40_000).selectExpr("id", "nullif(id, 0) AS key")
    filtered_df = prefilter_by_key_hash(
        df, df.filter("id % 10 = 0").select(F.col("key").cast(kind)), ["key"]
    )
    assert filtered_df.filter("id % 10 = 0").count() == 4000
    assert filtered_df.count() <= most


@pytest.fixture
def copies(monkeypatch) -> list[str]:
    """Capture the staging directories created during the test."""
    staging_dirs = []
    original_new_folder = scratch.new_folder

    def new_folder_spy(spark, purpose):
        staging_dirs.append(original_new_folder(spark, purpose))
        return staging_dirs[-1]

    monkeypatch.setattr(scratch, "new_folder", new_folder_spy)
    return staging_dirs


@pytest.fixture
def extract(spark, tmp_path) -> str:
    """Write a single-cohort extract: a corrected encounter, a later one, and a final one with no diagnosis."""
    later_overrides = {
        "discharge_year": "2021",
        "ccs_diagnosis_code": "6",
        "ccs_diagnosis_description": "Asthma",
    }
    final_overrides = {"discharge_year": "2022", "ccs_diagnosis_code": None}
    rows = [
        make_discharge(1),
        make_discharge(2),
        make_discharge(3, **later_overrides),
        make_discharge(4, **final_overrides),
    ]
    make_bronze_df(spark, rows).write.parquet(str(tmp_path / "discharges.parquet"))
    return str(tmp_path)


def test_encoding_packs_multiple_groups_into_one_column(spark):
    labels = {
        f"label_{cardinality}": F.expr(f"string(nullif(id % {cardinality}, 0))")
        for cardinality in (1, *range(508, 516))
    }
    df = spark.range(2000).withColumns(labels)
    encoder = CodeLists.of(df, [[name] for name in labels])
    assert encoder.encode(df).columns == ["id", "_code_0", "_code_1"]
    assert collect_sorted_rows(
        encoder.decode(encoder.encode(df))
    ) == collect_sorted_rows(df)


def test_running_total_expressions_are_evaluated_after_shuffle(spark):
    df = make_df(
        spark,
        "year int, id int, amount int",
        [(None, 3, -1), (2020, 1, None), (2020, 2, -5), (2021, 0, 2)],
    )
    result_df = add_running_totals(df, [], ["year", "id"], {"so_far": F.abs("amount")})
    assert "abs(" in get_query_plan(result_df).partition("Exchange")[0]
    assert collect_sorted_rows(result_df) == [
        (None, 3, -1, 1),
        (2020, 1, None, 1),
        (2020, 2, -5, 6),
        (2021, 0, 2, 8),
    ]


def test_upsert_prefilters_target_rows_before_join(spark, lake, monkeypatch):
    table = lake.table("versions", ["day"])
    schema = "id int, key string, day int"
    table.overwrite(
        make_df(
            spark, schema, [(1, "a", 1), (2, None, 1), (3, "untouched", 1), (4, "b", 3)]
        )
    )
    fail_digest_when(monkeypatch, "key = 'untouched'")
    source_df = make_df(
        spark, schema, [(5, "a", 2), (6, None, 2), (7, "b", 2), (8, "c", 2)]
    )
    assert merge.upsert_newer_into(
        table, source_df, ["key"], ["day", "id"]
    ) == merge.WriteMetrics(4, 2, 3)
    assert collect_sorted_rows(table.read(), "id", "replaced_id") == [
        (3, None),
        (4, None),
        (5, 1),
        (6, 2),
        (8, None),
    ]


@pytest.mark.parametrize("partition_by", [[], ["year"]])
def test_tables_are_compressed_with_zstandard(spark, lake, partition_by):
    table = lake.table("compressed", partition_by)
    table.overwrite(make_df(spark, "id int, year int", [(1, 2020)]))
    assert {file.split(".")[-2] for file in table.read().inputFiles()} == {"zstd"}
    assert collect_sorted_rows(table.read()) == [(1, 2020)]


def test_silver_rows_are_sorted_before_decoding(spark, lake):
    rows = [
        make_discharge(i, facility_id=facility)
        for i, facility in enumerate(["3", "1", None, "20", "2"])
    ]
    with staged(make_bronze_df(spark, rows)) as staged_df:
        result_df = deduplicate_and_repartition(lake, staged_df, MERGE_KEY)
        assert (
            0
            < get_query_plan(result_df).find("BroadcastHashJoin")
            < get_query_plan(result_df).find("Sort [load_day")
        )
        assert [row.facility_id for row in result_df.collect()] == [
            None,
            "1",
            "2",
            "20",
            "3",
        ]


def test_distinct_count_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(dedup, "_HASH_BITS", 8)
    with staged(spark.range(400).selectExpr("nullif(id % 300, 0) AS key")) as staged_df:
        df, distinct_count_expr = dedup.prepare_distinct_count(staged_df, ["key"])
        assert collect_sorted_rows(df.agg(distinct_count_expr)) == [(300,)]


def test_star_schema_is_built_without_staging(spark, extract, copies):
    assert collect_sorted_rows(
        fact_encounter(spark, extract), "record_id", "diagnosis_code"
    ) == [(2, 5), (3, 6), (4, None)]
    assert not copies


@pytest.fixture
def small_split_plans(monkeypatch) -> list[str]:
    """Capture the query plans of DataFrames materialized while the input split size is reduced."""
    plans, original_pin = [], scratch.pin

    def pin_spy(df):
        if df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes") == "32m":
            plans.append(get_query_plan(df))
        return original_pin(df)

    monkeypatch.setattr(scratch, "pin", pin_spy)
    return plans


def test_cohort_most_recent_uses_small_input_splits(spark, extract, small_split_plans):
    original_conf = spark.conf.getAll
    result_df = cohort_most_recent(spark, extract)
    assert "most_recent_diagnosis" in small_split_plans[-1]
    expected = [(2020, "Not Specified"), (2021, "Asthma"), (2022, "Asthma")]
    assert (
        collect_sorted_rows(
            result_df, "encounter_discharge_year", "most_recent_diagnosis"
        )
        == expected
    )
    assert spark.conf.getAll == original_conf


def test_deduplication_ranks_only_rows_with_duplicate_keys(spark, monkeypatch):
    fail_digest_when(monkeypatch, "key = 'single'")
    df = make_df(
        spark,
        "key string, age int",
        [("single", 1), (None, 1), (None, 2), ("copy", 1), ("copy", 1)],
    )
    with staged(df) as staged_df:
        assert collect_sorted_rows(
            dedup.get_latest_per_key_wide(staged_df, ["key"], ["age"])
        ) == [(None, 2), ("copy", 1), ("single", 1)]


def test_latest_per_key_wide_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(dedup, "_HASH_BITS", 8)
    with staged(spark.range(400).selectExpr("id", "id % 300 AS key")) as staged_df:
        assert collect_sorted_rows(
            dedup.get_latest_per_key_wide(staged_df, ["key"], ["id"]), "id"
        ) == [(i,) for i in range(100, 400)]


def test_patient_golden_record_avoids_row_expansion(spark, extract, small_split_plans):
    records_df = patient_golden_record(spark, extract)
    assert "patient_surrogate_id" in small_split_plans[-1]
    assert "Expand" not in small_split_plans[-1]
    assert collect_sorted_rows(
        records_df, "encounters", "facilities_visited", "unique_diagnoses"
    ) == [(3, 1, 2)]


def test_clinical_profile_shuffles_once_by_cohort_key(
    spark, extract, small_split_plans
):
    profiles_df = cohort_clinical_profile(spark, extract)
    assert (
        small_split_plans[-1].count("hashpartitioning(current_encounter_facility_id")
        == 1
    )
    assert collect_sorted_rows(
        profiles_df, "unique_diagnoses_count", "unique_facilities_visited"
    ) == [(2, 1)]
