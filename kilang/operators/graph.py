"""Connected components as iterated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilang.sources.tables import WorkTables, stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of its neighbours and itself; links may repeat."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; edges run from large to small."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = F.when(F.col("v") != F.col("m"), F.col("v")).otherwise(F.col("u"))
    return edges.join(least, "u").select(moved.alias("u"), F.col("m").alias("v")).distinct()


def contracted(links: DataFrame, a: str, b: str) -> DataFrame:
    """One large-star and one small-star step: links from larger nodes ``a`` to smaller ones ``b``, in fewer hops.

    They connect the same nodes as the given ones, which may point either way; self-links are dropped.
    """
    links = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    return _small_star(_large_star(links)).withColumnsRenamed({"u": a, "v": b})


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node of the links ``a``-``b`` with the smallest node of its component.

    Alternates large-star and small-star steps until the links no longer change; they then form
    one star per component around its smallest node. The rounds needed grow with the logarithm
    of the longest chain, not its length, and no step makes more links than it was given. Each
    round is written to the shared checkpoint folder and replaces the one before. Self-links give single nodes; links with
    a null end are ignored. Returns (node, component).
    """
    with WorkTables(edges.sparkSession, "components") as work:
        given = work.store(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna().distinct(), "given")
        links, before = given.withColumnsRenamed({"a": "u", "b": "v"}), None
        while True:
            links = work.store(contracted(links, "u", "v"), "stars")
            now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
            if now == before:
                break
            before = now
        nodes = given.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        return stored(
            nodes.join(links.withColumnRenamed("u", "node"), "node", "left").select(
                "node", F.coalesce("v", "node").alias("component")
            ), "labels",
        )


def connected_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """Group the ``node`` values that are connected through shared ``link`` values.

    ``edges`` holds (node, link) pairs, such as customers and the vehicles they share. Every
    node of a link value is tied to the smallest one, so a link value shared by many nodes adds
    as many ties as it has nodes. Returns (node, group_id, group_size), where ``group_id`` is the
    smallest node of the component.
    """
    pairs = stored(edges.select(F.col(node).alias("n"), F.col(link).alias("k")).distinct(), "pairs")
    first = pairs.filter("k IS NOT NULL").groupBy("k").agg(F.min("n").alias("m"))
    ties = pairs.join(first, "k", "left").select("n", F.coalesce("m", "n").alias("m"))
    labels = components(ties, "n", "m")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias(node), F.col("component").alias("group_id"), F.col("group_size").cast("bigint")
    )
