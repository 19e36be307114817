"""Nearest neighbours by inner product with one vantage-point tree per shard of vectors.

Inner products become distances by lifting every vector to the length of its shard's longest: the largest
product is then the smallest distance, and the triangle inequality holds. A tree splits its shard at the
median distance from a vantage point, again and again; a leaf is skipped when the distances of a query to
the vantage points above it show that nothing inside can be near enough. ``relax`` multiplies that lower
bound: 1 searches exactly, more skips leaves that could hold a neighbour but probably don't.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilang.sources.tables import stored

SHARD_ROWS = 8192
QUERY_ROWS = 512
LEAF_ROWS = 128


class Tree:
    """Vectors in leaf order, and for each leaf the distance range to every vantage point above it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.radius = norms.max()
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(self.radius**2 - norms**2, 0))])
        points, leaves = [], []

        def split(rows: np.ndarray, above: list[int]) -> None:
            if len(rows) <= LEAF_ROWS:
                leaves.append((np.sort(rows), above))
                return
            point = rows[0]
            apart = _distances(lifted[rows], lifted[point])
            points.append(lifted[point])
            order, own = np.argsort(apart, kind="stable"), [*above, len(points) - 1]
            split(rows[order[: len(rows) // 2]], own)
            split(rows[order[len(rows) // 2 :]], own)

        order = np.argsort(ids, kind="stable")
        split(order, [])
        self.points = np.array(points).reshape(len(points), -1)
        rows = np.concatenate([own for own, _ in leaves])
        self.ids, self.vectors = ids[rows], vectors[rows]
        self.stops = np.cumsum([len(own) for own, _ in leaves])
        self.low = np.zeros((len(leaves), len(points)))
        self.high = np.full((len(leaves), len(points)), np.inf)
        for at, (own, above) in enumerate(leaves):
            for point in above:
                apart = _distances(lifted[own], self.points[point])
                self.low[at, point], self.high[at, point] = apart.min(), apart.max()

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> pd.DataFrame:
        """The ``k`` largest products of each query with other ids, ties to the smaller id."""
        lifted = np.column_stack([queries, np.zeros(len(queries))])
        bound = np.zeros((len(queries), len(self.stops)))
        for point, place in enumerate(self.points):
            apart = _distances(lifted, place)[:, None]
            np.maximum(bound, np.maximum(self.low[:, point] - apart, apart - self.high[:, point]), out=bound)
        scores = np.full((len(queries), len(self.ids)), -np.inf)
        length = (queries * queries).sum(axis=1) + self.radius**2
        home = bound.argmin(axis=1)
        reach = np.full(len(queries), np.inf)
        for first in (True, False):
            for leaf, stop in enumerate(self.stops):
                start = self.stops[leaf - 1] if leaf else 0
                near = home == leaf if first else (home != leaf) & (bound[:, leaf] * relax <= reach)
                # A plain sum per pair: equal vectors get equal products, wherever they lie.
                products = np.einsum("qd,nd->qn", queries[near], self.vectors[start:stop])
                products[query_ids[near][:, None] == self.ids[start:stop]] = -np.inf
                scores[near, start:stop] = products
            if first and len(self.ids) > k:
                least = np.partition(scores, -k, axis=1)[:, -k]
                reach = np.sqrt(np.maximum(length - 2 * least, 0)) + 1e-9
        if len(self.ids) > k:
            scores[scores < np.partition(scores, -k, axis=1)[:, -k :].min(axis=1)[:, None]] = -np.inf
        query, row = np.nonzero(scores > -np.inf)
        found = pd.DataFrame({"query_id": query_ids[query], "vec_id": self.ids[row], "score": scores[query, row]})
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)


def _distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = rows - point
    return np.sqrt((apart * apart).sum(axis=1))


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null, empty or zero and holds only finite numbers, as (vec_id, vector, size)."""
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    given = vectors.select("vec_id", F.col(column).cast("array<double>").alias("vector"))
    given = given.filter(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    return given.withColumn("size", F.size("vector"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.5) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries``, other than the query's own vec_id.

    Both need vec_id and embedding. Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller vec_id. Vectors that `usable` drops take no part, and only
    vectors of equal length are compared. Repeated rows of one vec_id and vector count once.
    """
    rows, asked = usable(vectors), usable(queries)
    shards = rows.count() // SHARD_ROWS + 1
    blocks = asked.count() // QUERY_ROWS + 1
    spread = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def grown(own: pd.DataFrame) -> pd.DataFrame:
        own = own.drop_duplicates("vec_id")
        tree = Tree(own["vec_id"].to_numpy(), np.stack(own["vector"]))
        return pd.DataFrame({"size": [own["size"].iloc[0]], "shard": [own["shard"].iloc[0]], "tree": [pickle.dumps(tree.__dict__)]})

    trees = rows.withColumn("shard", spread(shards)).groupBy("size", "shard").applyInPandas(
        grown, "size int, shard int, tree binary"
    )
    trees = stored(trees, "vantage-trees").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumns({
        "block": spread(blocks), "shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    })

    def searched(shard: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or own.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree = Tree.__new__(Tree)
        tree.__dict__ = pickle.loads(shard["tree"].iloc[0])
        own = own.drop_duplicates("vec_id")
        return tree.search(own["vec_id"].to_numpy(), np.stack(own["vector"]), k, relax)

    keys = ["size", "shard", "block"]
    found = trees.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        searched, "query_id bigint, vec_id bigint, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
