"""Tests that large tables are deduplicated, merged and repartitioned without shuffling wide rows. All rows are synthetic."""

import re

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
from wardflow.operators import code_lists, merge
from wardflow.operators.dedup import get_latest_per_key_wide, get_latest_per_key
from wardflow.operators.joins import BROADCAST_LIMIT_SETTING
from wardflow.operators.places import ROW_THRESHOLD_SETTING
from wardflow.operators.running import SLICE_ROWS_SETTING, add_running_totals
from wardflow.plans.encounters import encounters
from wardflow.plans.silver import deduplicate_and_repartition, silver_rows
from wardflow.queries.gold import gold_delete_patients
from wardflow.sources.scratch import staged
from wardflow.sources.table import Table
from wardflow.streaming.cohorts import COHORT_MEASURES, apply_batch

LABEL_SCHEMA = "id int, first string, second string"
EDGE_CASE_LABELS = [
    (0, None, None),
    (1, None, "a"),
    (2, "a", None),
    (3, "", "a"),
    (4, "a", ""),
    (5, "a", ""),
]


@pytest.fixture(autouse=True)
def any_table_counts_as_large(configure):
    configure(ROW_THRESHOLD_SETTING, 0)


@pytest.fixture
def write_plans(monkeypatch) -> list[str]:
    """Capture the query plans of all writes to partitioned tables."""
    plans, original_write = [], Table._write

    def write_spy(table, df):
        if table.partition_by:
            plans.append(get_query_plan(df))
        return original_write(table, df)

    monkeypatch.setattr(Table, "_write", write_spy)
    return plans


def test_staged_versions_and_bills_are_deduplicated_without_shuffle(spark):
    rows = [
        make_discharge(1),
        make_discharge(2),
        make_discharge(3, zip_code_3_digits="200"),
        *[make_discharge(4, gender=None)] * 2,
    ]
    with staged(make_bronze_df(spark, rows)) as staged_df:
        result_df = encounters(silver_rows(staged_df))
        assert "hashpartitioning" not in get_query_plan(result_df)
        assert collect_sorted_rows(result_df, "record_id") == [(3,), (4,)]


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_latest_per_key_wide_deduplicates_across_blocks_and_files(
    spark, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    versions_df = spark.range(0, 80_000, 1, 2).selectExpr(
        "nullif(id % 30011, 0) AS key", "nullif(id % 7, 0) AS age"
    )
    with staged(versions_df) as staged_df:
        expected = collect_sorted_rows(get_latest_per_key(staged_df, ["key"], ["age"]))
        for df in (
            staged_df,
            staged_df.crossJoin(spark.range(2)).drop("id"),
            staged_df.union(staged_df),
            versions_df,
        ):
            assert (
                collect_sorted_rows(get_latest_per_key_wide(df, ["key"], ["age"]))
                == expected
            )


def test_dictionary_encoding_round_trips(spark):
    df = make_df(spark, LABEL_SCHEMA, EDGE_CASE_LABELS)
    encoder = code_lists.CodeLists.of(
        df, [["id", "first", "second"], ["absent"]], keep=["id"]
    )
    assert encoder.encode(df).dtypes == [("id", "int"), ("_code_0", "bigint")]
    assert collect_sorted_rows(encoder.decode(encoder.encode(df))) == EDGE_CASE_LABELS


@pytest.mark.parametrize(
    ("name", "value"), [("MAX_LIST_BYTES", 50), ("_code", lambda group: F.lit(0))]
)
def test_encoding_is_skipped_for_oversized_dictionary_or_hash_collision(
    spark, monkeypatch, name, value
):
    monkeypatch.setattr(code_lists, name, value)
    result_df = code_lists.repartition_with_encoding(
        make_df(spark, LABEL_SCHEMA, EDGE_CASE_LABELS), ["id"], [["first", "second"]]
    )
    assert "Join" not in get_query_plan(result_df)
    assert collect_sorted_rows(result_df) == EDGE_CASE_LABELS


def test_only_large_partitions_are_split_into_multiple_files(spark, configure, lake):
    configure(SLICE_ROWS_SETTING, 1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(8000).selectExpr("id", "int(id % 40 = 0) AS year")
    table = lake.table("numbered", ["year"])
    original_conf = spark.conf.getAll
    table.overwrite(
        add_running_totals(df, [], ["year", "id"], {"number": F.lit(1)}, ["year"])
    )
    files = table.read().inputFiles()
    assert (
        sum("year=1" in file for file in files)
        == 1
        < sum("year=0" in file for file in files)
    )
    assert spark.conf.getAll == original_conf


def test_silver_rows_are_encoded_and_shuffled_once(spark, lake):
    with staged(
        make_bronze_df(
            spark, [make_discharge(1), make_discharge(2), make_discharge(3, race=None)]
        )
    ) as staged_df:
        result_df = deduplicate_and_repartition(lake, staged_df, MERGE_KEY)
        assert re.findall(r"hashpartitioning\((\w+)", get_query_plan(result_df)) == [
            "load_day"
        ]
        assert "_code_0" in get_query_plan(result_df)
        assert collect_sorted_rows(
            result_df, *staged_df.columns
        ) == collect_sorted_rows(staged_df.filter("record_id > 1"))


def test_large_upsert_does_not_shuffle_target_rows(spark, configure, lake, write_plans):
    configure(BROADCAST_LIMIT_SETTING, 10_000)
    table = lake.table("versions", ["day"])
    table.overwrite(
        spark.range(0, 2000, 1, 1).selectExpr("id", "id AS key", "1 AS day")
    )
    source_df = spark.range(1000).selectExpr(
        "id + 2000 AS id", "2 * id AS key", "2 AS day"
    )
    assert merge.upsert_newer_into(
        table, source_df, ["key"], ["day", "id"]
    ) == merge.WriteMetrics(2000, 1000, 1000)
    assert write_plans[-1].count("SortMergeJoin") == 1
    expected = [
        (key, key, None) if key % 2 else (key, 2000 + key // 2, key)
        for key in range(2000)
    ]
    assert collect_sorted_rows(table.read(), "key", "id", "replaced_id") == expected


def test_gold_delete_patients_builds_table_with_encoded_shuffle(
    spark, tmp_path, write_plans
):
    make_bronze_df(
        spark, [make_discharge(1), make_discharge(2, race=None)]
    ).write.parquet(str(tmp_path / "discharges.parquet"))
    assert collect_sorted_rows(gold_delete_patients(spark, str(tmp_path))) == [
        ("1", 2, 0, 2, 200.0, 0)
    ]
    assert "_code_0" in write_plans[0]


def test_upsert_finds_unmatched_rows_using_only_key_columns(spark):
    with staged(make_df(spark, LABEL_SCHEMA, EDGE_CASE_LABELS)) as target_df:
        merged_df = merge.upsert(
            target_df,
            make_df(spark, LABEL_SCHEMA, [(8, "a", "b"), (9, None, "c")]),
            ["first"],
            False,
        )
        assert get_query_plan(merged_df).count("LeftAnti") == 1
        assert collect_sorted_rows(merged_df, "id") == [
            (0,),
            (1,),
            (3,),
            (8,),
            (8,),
            (8,),
            (9,),
        ]


def test_cohort_inputs_are_cleansed_once_and_deduplicated_in_place(
    spark, lake, write_plans
):
    apply_batch(
        lake,
        make_bronze_df(
            spark, [make_discharge(1), make_discharge(2, total_charges="7")]
        ),
    )
    assert not re.search("Window|regexp_replace", write_plans[-1])
    assert collect_sorted_rows(
        lake.table(COHORT_MEASURES).read(), "lifetime_total_charges"
    ) == [(7.0,)]
