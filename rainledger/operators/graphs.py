"""Graph algorithms whose iteration count grows logarithmically with path length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    struct,
    when,
)

from rainledger.operators.hot_keys import skew_safe_join, with_group_aggregates
from rainledger.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with the smallest node in its component, as ``root``.

    ``edges`` has two columns of non-null nodes. This is the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
    iteration preserves the components and never increases the edge count, until every component
    is a star around its root.
    """
    src_col, dst_col = edges.columns
    star_edges = checkpoint(_canonicalize_edges(edges, src_col, dst_col))
    while not _is_star_forest(star_edges):
        star_edges = checkpoint(_small_star(_large_star(star_edges)))
    roots = star_edges.select(col("low").alias("high"), "low").distinct()
    return star_edges.unionByName(roots).toDF("node", "root")


def _canonicalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient edges from ``high`` to ``low``, dropping self-loops and duplicates."""
    non_loop_edges = edges.filter(col(src_col) != col(dst_col))
    return non_loop_edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lower")
    )
    joined = skew_safe_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lower", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregates(
        edges, ["high"], F.min("low").alias("lowest")
    )
    source = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return edges_with_min.select(
        source.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a leaf with one outgoing edge or has only incoming edges."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count_if(col("end") == 0).alias("down"), count("*").alias("all")
    )
    return degrees.filter((col("down") > 0) & (col("all") > 1)).isEmpty()


def resolve_roots(edges: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Resolve each node of a forest to its root, summing ``sum_cols`` along the path.

    ``edges`` has one row per ``node``, with its parent as ``target``. A root targets itself and
    has 0 in ``sum_cols``. In the result, every ``target`` is a root. Uses pointer jumping: each
    iteration replaces a node's target with its target's target, doubling the distance covered.
    """
    paths = checkpoint(edges.withColumn("_done", col("node") == col("target")))
    while not (pending := paths.filter(~col("_done"))).isEmpty():
        next_hops = paths.select(
            col("node").alias("target"),
            struct("target", *sum_cols, "_done").alias("_next"),
        )
        next_hop = col("_next")
        extended_paths = skew_safe_join(pending, next_hops, ["target"]).select(
            "node",
            next_hop["target"].alias("target"),
            *[(col(name) + next_hop[name]).alias(name) for name in sum_cols],
            next_hop["_done"].alias("_done"),
        )
        paths = checkpoint(paths.filter("_done").unionByName(extended_paths))
    return paths.drop("_done")
