"""Approximate nearest neighbours by cosine, with an inverted multi-index.

Vectors are brought to length one and cut into two halves. Each half has a
codebook of centroids of its own, and a pair of centroids names a cell. A few
centroids so tell many cells apart. A query walks the cells in order of the summed distance
of their two centroids, with a heap, until they hold enough vectors. Those are
ranked again by the exact cosine of the original vectors.

How many vectors are enough depends on the data: few where they form clusters, many
where they lie evenly in all directions. So the share to visit is measured on the vectors that the
codebooks are fitted on, whose true neighbours are known.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.common import read, staged

# Vectors that the codebooks are fitted on; every vector is indexed.
MOST_FITTED = 10_000
CENTROIDS = 32
# The share of true neighbours that the visited cells shall hold, and the queries it is measured with.
RECALL = 0.95
MEASURED = 300
# Vectors, and queries, that meet in one step.
BLOCK = 4_096


def fit_centroids(rows: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids, started from rows far from each other."""
    chosen = [0]
    nearest = ((rows - rows[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(rows)):
        chosen.append(int(np.argmax(nearest)))
        nearest = np.minimum(nearest, ((rows - rows[chosen[-1]]) ** 2).sum(axis=1))
    centroids = rows[chosen].copy()
    for _ in range(rounds):
        of = np.argmin(_distances(rows, centroids), axis=1)
        for i in np.unique(of):
            centroids[i] = rows[of == i].mean(axis=0)
    return centroids


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows ** 2).sum(axis=1)[:, None] - 2 * rows @ centroids.T + (centroids ** 2).sum(axis=1)


def cells_in_order(left: np.ndarray, right: np.ndarray, sizes: dict[int, int], wanted: int) -> list[int]:
    """Cells in order of ``left[i] + right[j]``, until they hold ``wanted`` vectors; empty cells are left out."""
    by_left, by_right = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap, cells, held = [(left[by_left[0]] + right[by_right[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(by_left[i]) * len(right) + int(by_right[j])
        if cell in sizes:
            cells.append(cell)
            held += sizes[cell]
        if j + 1 < len(right):
            heapq.heappush(heap, (left[by_left[i]] + right[by_right[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(left):
            heapq.heappush(heap, (left[by_left[i + 1]] + right[by_right[0]], i + 1, 0))
    return cells


def _matrix(vectors) -> np.ndarray:
    return np.array(vectors.tolist(), float)


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def share_to_visit(rows: np.ndarray, left: np.ndarray, right: np.ndarray, count: int) -> float:
    """The share of all vectors that cells must hold for ``RECALL`` of the true neighbours to be among them."""
    half = rows.shape[1] - right.shape[1]
    to_left, to_right = _distances(rows[:, :half], left), _distances(rows[:, half:], right)
    cell = np.argmin(to_left, axis=1) * len(right) + np.argmin(to_right, axis=1)
    sizes = np.bincount(cell, minlength=len(left) * len(right))
    needed = []
    for i in range(min(MEASURED, len(rows))):
        cosines = rows @ rows[i]
        cosines[i] = -np.inf
        order = np.argsort((to_left[i][:, None] + to_right[i]).ravel(), kind="stable")
        seen = np.empty(len(order))
        seen[order] = np.cumsum(sizes[order])
        needed.append(seen[cell[np.argsort(-cosines)[:count]]])
    return float(np.quantile(np.concatenate(needed), RECALL) / len(rows))


def _rank(count: int):
    """The nearest vectors of one block for the queries that visit some of its cells."""

    def rank(entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(entries) and len(queries):
            entries = entries.sort_values("id")
            ids, rows, cells = entries["id"].to_numpy(), _units(_matrix(entries["vector"])), entries["right"].to_numpy()
            asked = _units(_matrix(queries["vector"]))
            for query_id, query, visited, rough in zip(queries["query_id"], asked, queries["rights"], asked @ rows.T):
                rough[~np.isin(cells, visited) | (ids == query_id)] = -np.inf
                least = np.partition(rough, -count)[-count] if len(rough) > count else -2
                near = np.flatnonzero(rough >= max(least, -2) - 1e-9)
                # Element by element, so that equal vectors get equal cosines in every block.
                cosines = (rows[near] * query).sum(axis=1)
                out += [(query_id, ids[near[i]], cosines[i]) for i in np.argsort(-cosines, kind="stable")[:count]]
        return pd.DataFrame(out, columns=["query_id", "id", "score"]).astype({"query_id": "int64", "id": "int64", "score": "float64"})

    return rank


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` for every row of ``queries``, by cosine.

    Returns (``query_id``, ``rank`` from 1, the id, ``score``), nearest first and ties
    by the smaller id. A row isn't its own neighbour: rows with the query's id are left out.

    Vectors that are null, zero, of another length than most, or that hold a null, NaN
    or infinity take no part. With fewer rows than ``count``, all are returned. Of equal
    vectors only the first few ids can be among the nearest, so only those are indexed.
    Other columns are ignored, and empty tables give no rows.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def usable(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
                .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)))

    same = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = staged(usable(vectors).withColumn("same", same).where(F.col("same") <= count + 1).drop("same"), "distinct-vectors")
    lengths = distinct.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    length = lengths[0]["length"] if lengths else 1
    right_length = F.size("vector") == length
    sample = distinct.where(right_length).orderBy(F.xxhash64("id"), "id").limit(MOST_FITTED).toPandas()
    fitted = _units(_matrix(sample["vector"])) if len(sample) else np.ones((1, length))
    half = (length + 1) // 2
    left, right = fit_centroids(fitted[:, :half], CENTROIDS), fit_centroids(fitted[:, half:], CENTROIDS)
    share = share_to_visit(fitted, left, right, count)

    def assign(batches):
        for rows in batches:
            if len(rows):
                units = _units(_matrix(rows["vector"]))
                yield rows.assign(left=np.argmin(_distances(units[:, :half], left), axis=1), right=np.argmin(_distances(units[:, half:], right), axis=1))

    typed = lambda rows: rows.where(right_length).withColumn("vector", F.col("vector").cast("array<double>"))
    indexed = staged(typed(distinct).mapInPandas(assign, "id long, vector array<double>, left int, right int"), "vector-cells")
    cells = indexed.groupBy("left", "right").count().collect()  # one row per pair of centroids at most
    sizes = {row["left"] * len(right) + row["right"]: row["count"] for row in cells}
    wanted = max(share * sum(sizes.values()), 20 * count)

    def visit(batches):
        for rows in batches:
            out = []
            units = _units(_matrix(rows["vector"])) if len(rows) else np.ones((0, length))
            for query_id, vector, a, b in zip(rows["id"], rows["vector"], _distances(units[:, :half], left), _distances(units[:, half:], right)):
                by_left: dict[int, list[int]] = {}
                for cell in cells_in_order(a, b, sizes, wanted):
                    by_left.setdefault(cell // len(right), []).append(cell % len(right))
                out += [(query_id, vector, i, rights) for i, rights in by_left.items()]
            yield pd.DataFrame(out, columns=["query_id", "vector", "left", "rights"])

    visits = staged(typed(usable(queries)).mapInPandas(visit, "query_id long, vector array<double>, left int, rights array<int>"), "cell-visits")
    in_blocks = lambda rows, name: rows.groupBy("left").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    blocks = F.broadcast(in_blocks(indexed, "entry_blocks").join(in_blocks(visits, "query_blocks"), "left"))  # a row per centroid at most
    block = lambda column, of: F.pmod(F.xxhash64(column), F.col(of)).cast("int")
    each = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    entries = indexed.join(blocks, "left").withColumn("entry_block", block("id", "entry_blocks")).withColumn("query_block", each("query_blocks"))
    asked = visits.join(blocks, "left").withColumn("query_block", block("query_id", "query_blocks")).withColumn("entry_block", each("entry_blocks"))
    key = ["left", "entry_block", "query_block"]
    near = (entries.select(*key, "id", "vector", "right").groupBy(*key)
            .cogroup(asked.select(*key, "query_id", "vector", "rights").groupBy(*key))
            .applyInPandas(_rank(count), "query_id long, id long, score double"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (near.withColumn("rank", place).where(F.col("rank") <= count)
            .select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_column), "score"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read(spark, base_dir, "embeddings", "vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
