"""Tests for the generic operators against brute-force results, on skewed data where one key has a third of the rows."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, get_query_plan, collect_sorted_rows
from wardflow.operators import merge
from wardflow.operators.components import connected_components
from wardflow.operators.dedup import get_latest_per_key
from wardflow.operators.joins import BROADCAST_LIMIT_SETTING, join_lookup
from wardflow.operators.quantile import exact_percentile
from wardflow.operators.ranking import get_top_n
from wardflow.operators.running import SLICE_ROWS_SETTING, add_running_totals

KEY_VALUE_SCHEMA = "key string, value int"


def sample_skewed_key(rng: random.Random) -> str | None:
    return (
        "hot"
        if rng.random() < 1 / 3
        else rng.choice([None, *"abcdefghijklmnopqrstuvwxyz"])
    )


@pytest.mark.parametrize(
    ("slice_rows", "cluster_by"), [(10**6, []), (1, []), (1, ["year"])]
)
def test_running_totals_match_brute_force(spark, configure, slice_rows, cluster_by):
    configure(SLICE_ROWS_SETTING, slice_rows)
    rng = random.Random(1)
    ids = [*range(-300, 300), *rng.sample(range(2**40, 2**62), 400)]
    rows = [
        (
            i,
            sample_skewed_key(rng),
            rng.choice([None, 1, 2]),
            rng.choice([None, -5, 1, 7]),
        )
        for i in ids
    ]
    totals = defaultdict(int)
    group_year_counts = Counter(row[1:3] for row in rows)
    expected = []
    for row_id, group, year, value in sorted(
        rows, key=lambda row: (row[2] or 0, row[0])
    ):
        totals[group] += value or 0
        expected.append((row_id, totals[group], group_year_counts[group, year]))

    df = make_df(spark, "id bigint, group string, year int, value int", rows)
    counts_df = df.groupBy("group", "year").count()
    result_df = add_running_totals(
        df,
        ["group"],
        ["year", "id"],
        {"so_far": F.col("value")},
        cluster_by,
        attach=counts_df,
    )
    assert collect_sorted_rows(result_df, "id", "so_far", "count") == sorted(expected)


def test_running_totals_distribute_single_group_across_partitions(spark, configure):
    configure(SLICE_ROWS_SETTING, 1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = add_running_totals(
        spark.range(1, 8001), [], ["id"], {"number": F.lit(1)}
    )
    partition_stats = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.expr("count_if(id <> number)"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 8000 / 3
    assert not any(mismatch_count for _, _, mismatch_count in partition_stats)


@pytest.mark.parametrize("percent", [50, 99, 100])
def test_exact_percentile_matches_nearest_rank(spark, percent):
    rng = random.Random(2)
    rows = [
        (sample_skewed_key(rng), rng.choice([5.0, 100 + rng.random(), 1e-9 + i]))
        for i in range(3000)
    ]
    groups = defaultdict(list)
    for group, value in rows:
        groups[group].append(value)
    expected = {
        group: sorted(values)[math.ceil(len(values) * percent / 100) - 1]
        for group, values in groups.items()
    }
    result_df = exact_percentile(
        make_df(spark, "group string, value double", rows), ["group"], "value", percent
    )
    assert dict(collect_sorted_rows(result_df, "group", "percentile")) == expected


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(400), 400)
    star = list(range(1000, 1200))
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(1100, leaf) for leaf in star],
        (2000, 2001),
        (2001, 2000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, "a int, b int", edges)), "node", "component"
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {2000, 2001},
        set(star),
        set(chain),
    ]


def test_latest_per_key_treats_null_keys_as_equal(spark):
    df = make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [("a", 1), ("a", 3), ("a", 3), (None, 2), (None, 5), ("", 1)],
    )
    assert collect_sorted_rows(get_latest_per_key(df, ["key"], ["value"])) == [
        (None, 5),
        ("", 1),
        ("a", 3),
    ]


def test_top_n_breaks_ties_by_label_with_nulls_last(spark):
    df = make_df(
        spark, KEY_VALUE_SCHEMA, [(None, 2), ("b", 2), ("B", 2), ("z", 3), ("a", 1)]
    )
    assert collect_sorted_rows(get_top_n(df, 3, "value", "key"), "position", "key") == [
        (1, "z"),
        (2, "B"),
        (3, "b"),
    ]


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, configure, limit, strategy):
    configure(BROADCAST_LIMIT_SETTING, limit)
    lookup_df = make_df(
        spark, "key string, note string", [("a", "x" * 2000), (None, "none")]
    )
    joined_df = join_lookup(
        make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), (None, 2), ("b", 3)]),
        lookup_df,
        ["key"],
    )
    assert strategy in get_query_plan(joined_df)
    assert collect_sorted_rows(joined_df, "value", "note") == [
        (1, "x" * 2000),
        (2, "none"),
        (3, None),
    ]


@pytest.mark.parametrize(
    ("nulls_match", "null_rows"), [(True, [(None, 9)]), (False, [(None, 4), (None, 9)])]
)
def test_upsert_overwrites_every_matched_row(spark, nulls_match, null_rows):
    target_df = make_df(
        spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    source_df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 7), ("c", 8), (None, 9)])
    merged_df = merge.upsert(target_df, source_df, ["key"], nulls_match)
    assert collect_sorted_rows(merged_df) == [
        *null_rows,
        ("a", 7),
        ("a", 7),
        ("b", 3),
        ("c", 8),
    ]


def test_replace_groups_preserves_other_groups(spark):
    target_df = make_df(
        spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    groups_df = make_df(spark, "key string", [("a",), (None,)])
    result_df = merge.replace_groups(
        target_df, groups_df, ["key"], make_df(spark, KEY_VALUE_SCHEMA, [("a", 5)])
    )
    assert collect_sorted_rows(result_df) == [("a", 5), ("b", 3)]


def test_resolve_key_columns_skips_missing_and_requires_at_least_one(spark):
    df = make_df(spark, KEY_VALUE_SCHEMA, [])
    assert merge.resolve_key_columns(df, ["other", "key"]) == ["key"]
    with pytest.raises(ValueError, match="none of the key columns"):
        merge.resolve_key_columns(df, ["other"])
