"""Group directly or transitively linked records into connected components."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.joins import prepare_lookup, join_lookup, join_on
from wardflow.sources.scratch import pin


def link_by_shared_values(
    df: DataFrame, id_column: str, link_columns: Sequence[str]
) -> DataFrame:
    """Link rows that have the same non-null value in any one of ``link_columns``.

    Returns the id and ``component`` of each linked row. The link columns must have the same type.
    Rows sharing a value are connected to their smallest id rather than pairwise, so the edge count
    is linear rather than quadratic. ``df`` is read twice, so pass a stored or pinned DataFrame.
    """
    values_df = df.select(
        F.col(id_column).alias("a"),
        F.posexplode(F.array(*link_columns)).alias("kind", "value"),
    )
    values_df = values_df.filter(F.col("value").isNotNull())
    id_ranges_df = values_df.groupBy("kind", "value").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    edges = join_lookup(
        values_df,
        id_ranges_df.filter("b <> last").drop("last"),
        ["kind", "value"],
        "inner",
    )
    return connected_components(edges).withColumnRenamed("node", id_column)


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``a``-``b``, return each linked ``node`` and its ``component``, identified by one member's id.

    Each iteration contracts every node into the minimum of its neighbourhood and drops self-loops.
    Completed components drop out, and iteration continues until no edges remain. With a pseudo-random
    node order, this takes a logarithmic number of iterations (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020).
    """
    edges = _normalize_edges(edges)
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mapping_df = prepare_lookup(_find_min_neighbours(edges, len(mappings)))
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping_df), "b", mapping_df)
        )
        mappings.append(mapping_df)

    components_df = mappings.pop()
    while mappings:
        components_df = prepare_lookup(
            _relabel_nodes(mappings.pop(), "component", components_df)
        )
    return components_df


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return pin(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    min_endpoint = F.when(
        _place("a", iteration) <= _place("b", iteration), F.col("a")
    ).otherwise(F.col("b"))
    endpoints_df = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints_df.groupBy("node").agg(
        F.min_by("first", _place("first", iteration)).alias("component")
    )


def _place(node_column: str, iteration: int) -> Column:
    """Return a node's sort key: its id in the first iteration, then a hash reseeded every two iterations.

    Natural order contracts stars centred on their smallest id at once; any star contracts in two
    iterations with the same order.
    """
    return (
        F.col(node_column)
        if iteration == 0
        else F.xxhash64(F.lit((iteration + 1) // 2), node_column)
    )


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with their mapped component, leaving unmapped ids unchanged."""
    lookup_df = mapping_df.select(
        F.col("node").alias(column), F.col("component").alias("_target")
    )
    return (
        join_on(df, lookup_df, [column], "left")
        .withColumn(column, F.coalesce("_target", column))
        .drop("_target")
    )
