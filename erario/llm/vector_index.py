"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Both halves of each vector are quantised on their own, so a few centroids
give their square in cells. A query walks through the pairs of centroids from
the nearest on, with a heap over both sorted lists, until the cells it has
passed hold a set share of all vectors; those are ranked by their exact inner
product. The search compares blocks of queries with blocks of vectors, so each
task holds a bounded part of both.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.llm.storage import shared_folder, stored

#: The centroids are fitted on so many vectors at most, chosen by a hash of their id.
SAMPLE = 20_000
VECTOR_BLOCK, QUERY_BLOCK, TILE = 16_384, 4_096, 256


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of the first and the second half, and how many vectors each pair of them holds."""

    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not NULL, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def centroids(points: np.ndarray, count: int, rounds: int = 12, seed: int = 1) -> np.ndarray:
    """Lloyd's algorithm from random points; a centroid without points stays where it is."""
    draw = np.random.default_rng(seed)
    found = points[draw.choice(len(points), min(count, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = assign(points, found)
        for i in range(len(found)):
            if (own := nearest == i).any():
                found[i] = points[own].mean(axis=0)
    return found


def assign(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def last_distance(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: int) -> float:
    """Walk through the pairs of centroids by summed distance until they hold ``wanted`` vectors; the last pair's distance.

    ``first`` and ``second`` are a query's distances to the centroids of each half.
    """
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b, held = first[rows].tolist(), second[columns].tolist(), counts[np.ix_(rows, columns)].tolist()
    heap, found, distance = [(a[0] + b[0], 0, 0)], 0, 0.0
    while heap and found < wanted:
        distance, i, j = heapq.heappop(heap)
        found += held[i][j]
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return distance


def search(vectors: DataFrame, is_query: Column, k: int = 20, cells: int = 32, share: float = 0.6, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, vec_id, score.

    Queries are the rows for which ``is_query`` holds; candidates are all rows
    with another id. ``cells`` is the number of centroids of each half and
    ``share`` the share of all vectors that each query is compared with.
    Equal scores are ranked by id. Rows with a NULL id, an unusable vector or
    a length other than the most common one take no part. With fewer than
    ``k`` candidates all are returned.
    """
    spark, folder = vectors.sparkSession, shared_folder(vectors.sparkSession, "vector-index")
    rows = vectors.filter(F.col(id).isNotNull() & usable(F.col(vector))).select(F.col(id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("x"), is_query.alias("is_query"))
    lengths = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, half = rows.filter(F.size("x") == lengths[0]["d"]), lengths[0]["d"] // 2
    sample = np.stack(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("x").toPandas()["x"])
    first, second = centroids(sample[:, :half], cells), centroids(sample[:, half:], cells)

    @F.pandas_udf("int")
    def cell(x: pd.Series) -> pd.Series:
        points = np.stack(x)
        return pd.Series(assign(points[:, :half], first) * len(second) + assign(points[:, half:], second))

    entries = stored(rows.withColumn("cell", cell("x")), folder, "entries")
    counts = np.zeros(len(first) * len(second), dtype=np.int64)
    for row in entries.groupBy("cell").count().collect():  # a row for each cell
        counts[row["cell"]] = row["count"]
    index, total = MultiIndex(first, second, counts.reshape(len(first), -1)), int(counts.sum())
    return _search(entries, index, k, max(k + 1, round(share * total)), total)


def _search(entries: DataFrame, index: MultiIndex, k: int, wanted: int, total: int) -> DataFrame:
    half = index.first.shape[1]

    @F.pandas_udf("double")
    def reach(x: pd.Series) -> pd.Series:
        points = np.stack(x)
        a, b = -points[:, :half] @ index.first.T, -points[:, half:] @ index.second.T
        return pd.Series([last_distance(i, j, index.counts, wanted) for i, j in zip(a, b)])

    def nearest(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors = vectors.sort_values("cell")
        ids, x, found = vectors["vec_id"].to_numpy(), np.stack(vectors["x"]), []
        held, starts = np.unique(vectors["cell"].to_numpy(), return_index=True)
        ends = [*starts[1:], len(ids)]
        for at in range(0, len(queries), TILE):
            some = queries.iloc[at : at + TILE]
            own, q = some["vec_id"].to_numpy(), np.stack(some["x"])
            distance = (-q[:, :half] @ index.first.T)[:, :, None] + (-q[:, half:] @ index.second.T)[:, None, :]
            passed = distance.reshape(len(q), -1) <= some["reach"].to_numpy()[:, None] + 1e-9
            scores = np.full((len(q), len(ids)), -np.inf)
            for c, a, b in zip(held, starts, ends):
                near = np.flatnonzero(passed[:, c])
                scores[near, a:b] = q[near] @ x[a:b].T
            scores[own[:, None] == ids[None, :]] = -np.inf
            least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.inf)
            for i, row in enumerate(scores):  # rounding in the block product must not decide between equal vectors
                best = np.flatnonzero((row >= least[i] - 1e-9) & (row > -np.inf))
                exact = (x[best] * q[i]).sum(axis=1)
                order = np.lexsort((ids[best], -exact))[:k]
                found.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[best][order], "score": exact[order]}))
        return pd.concat(found)

    vector_blocks = -(-total // VECTOR_BLOCK)
    query_blocks = -(-entries.filter("is_query").count() // QUERY_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    copies = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = entries.filter("is_query").select("vec_id", "x", reach("x").alias("reach"), block(query_blocks).alias("q")).withColumn("v", copies(vector_blocks))
    vectors = entries.select("vec_id", "x", "cell", block(vector_blocks).alias("v")).withColumn("q", copies(query_blocks))
    pairs = queries.groupBy("q", "v").cogroup(vectors.groupBy("q", "v")).applyInPandas(nearest, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
