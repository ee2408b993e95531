"""Exact top-k search by inner product with a pivot-distance index.

An added component gives all vectors the same length, so the largest inner products belong to the
nearest vectors. Each vector is keyed by its nearest pivot and its distance from it; sorted by that
key, the vectors of a block lie in a thin ring around one pivot. The triangle inequality bounds what
a ring can score for a query. Queries visit the most promising rings first and stop at those that
cannot beat the scores they have. The index is written once. Queries get first scores from a sample,
then are served in bounded chunks, one at a time, and every task returns only what may still belong
to a query's best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedlake.llm.text import stage

PIVOTS = 64
# Vectors drawn by hash from which pivots are chosen, and among which first scores are sought.
SAMPLE_VECTORS = 4_096
RING_VECTORS = 512
QUERY_CHUNK = 16_384
# Queries scored against a ring at once.
QUERY_BLOCK = 2_048


def _matrix(values: pd.Series, size: int) -> np.ndarray:
    """Integer vectors as rows of doubles, which hold their products exactly below 2**53; short ones end in zeros."""
    rows = np.zeros((len(values), size))
    for i, v in enumerate(values):
        rows[i, :len(v)] = v
    return rows


def _lengthened(rows: np.ndarray, longest: float) -> np.ndarray:
    """``rows`` with a component that brings each to the squared length ``longest``."""
    return np.column_stack([rows, np.sqrt(np.maximum(0, longest - (rows ** 2).sum(axis=1)))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T))


def choose_pivots(sample: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Pivots far apart: a first vector, then each time the one farthest from those chosen."""
    chosen = [0]
    nearest = _distances(sample, sample[:1])[:, 0]
    while len(chosen) < min(pivots, len(sample)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row and their ids, ties to smaller ids."""
    if scores.shape[1] > 4 * k:
        # Keep every score that reaches the k-th, as ties at that score are settled by id.
        least = np.partition(scores, -k, axis=1)[:, -k]
        columns = np.flatnonzero((scores >= least[:, None]).any(axis=0))
        scores, ids = scores[:, columns], ids[:, columns]
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


class _Search:
    """Best scores of one chunk of queries, improved ring by ring."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, floor: np.ndarray, pivots: np.ndarray, longest: float, k: int):
        self.ids, self.rows, self.floor, self.longest, self.k = ids, rows, floor.copy(), longest, k
        lengthened = np.column_stack([rows, np.zeros(len(rows))])
        self.to_pivots = _distances(lengthened, pivots)
        self.square = (rows ** 2).sum(axis=1)
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def bound(self, pivot: int, nearest: float, farthest: float) -> np.ndarray:
        """The most that a vector of the ring can score for each query, with room for rounding."""
        d = self.to_pivots[:, pivot]
        apart = np.maximum(0, np.maximum(d - farthest, nearest - d) - 1e-6 * (1 + d))
        return (self.square + self.longest - apart ** 2) / 2 * (1 + 1e-9) + 1

    def visit(self, ring_ids: np.ndarray, ring: np.ndarray, bound: np.ndarray) -> None:
        due = np.flatnonzero(bound >= self.floor)
        for at in range(0, len(due), QUERY_BLOCK):
            q = due[at:at + QUERY_BLOCK]
            scores = self.rows[q] @ ring.T
            scores[self.ids[q][:, None] == ring_ids] = -np.inf
            both = np.concatenate([self.scores[q], scores], axis=1)
            ids = np.concatenate([self.found[q], np.broadcast_to(ring_ids, scores.shape)], axis=1)
            self.scores[q], self.found[q] = _best(both, ids, self.k)
            self.floor[q] = np.maximum(self.floor[q], self.scores[q, -1])

    def results(self) -> pd.DataFrame:
        row, column = np.nonzero(self.scores >= np.maximum(self.floor, -np.finfo(float).max)[:, None])
        return pd.DataFrame({"query_id": self.ids[row], "vec_id": self.found[row, column], "score": self.scores[row, column].astype(np.int64)})


def build_index(vectors: DataFrame, pivots: np.ndarray, longest: float, size: int) -> DataFrame:
    """``vectors`` (vec_id, v: array of integers) packed into rings: pivot, nearest, farthest, ids and components."""

    @F.pandas_udf("struct<pivot:int,distance:double>")
    def key(values: pd.Series) -> pd.DataFrame:
        distances = _distances(_lengthened(_matrix(values, size), longest), pivots)
        nearest = distances.argmin(axis=1)
        return pd.DataFrame({"pivot": nearest, "distance": distances[np.arange(len(nearest)), nearest]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pivot, rows in batch.groupby("pivot"):
                for at in range(0, len(rows), RING_VECTORS):
                    ring = rows.iloc[at:at + RING_VECTORS]
                    yield pd.DataFrame({
                        "pivot": [pivot], "nearest": [ring["distance"].min()], "farthest": [ring["distance"].max()],
                        "ids": [ring["vec_id"].to_numpy(np.int64).tobytes()], "components": [_matrix(ring["v"], size).tobytes()]})

    keyed = vectors.withColumn("key", key("v")).select("vec_id", "v", "key.pivot", "key.distance")
    keyed = keyed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    return keyed.mapInPandas(pack, "pivot int, nearest double, farthest double, ids binary, components binary")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exactly.

    Both tables hold vec_id and v, an array of integers; rows with a null in either take no part. A
    query is not compared with vectors of its own id. Ties go to the smaller vec_id. Returns
    query_id, rank (from 1), vec_id and score. Repeated queries are answered once. Scores are exact
    below 2**53.
    """
    spark = vectors.sparkSession
    vectors = stage(vectors.select("vec_id", "v").where("vec_id is not null and v is not null"), "vectors")
    queries = stage(queries.select("vec_id", "v").where("vec_id is not null and v is not null").dropDuplicates(["vec_id"]), "queries")
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    measured = vectors.agg(F.max(square).alias("longest"), F.max(F.size("v")).alias("size")).first()
    longest, size = float(measured["longest"] or 0), max(1, measured["size"] or 1, queries.agg(F.max(F.size("v"))).first()[0] or 1)
    sample = vectors.select("vec_id", "v", F.xxhash64("vec_id").alias("h")).orderBy("h", "vec_id").limit(SAMPLE_VECTORS).toPandas()
    sample_ids, sample_rows = sample["vec_id"].to_numpy(np.int64), _matrix(sample["v"], size)
    pivots = choose_pivots(_lengthened(sample_rows, longest)) if len(sample) else np.zeros((1, size + 1))
    index = stage(build_index(vectors, pivots, longest, size), "vector-rings")

    def first_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, rows = batch["vec_id"].to_numpy(np.int64), _matrix(batch["v"], size)
            first = _Search(ids, rows, np.full(len(ids), -np.inf), pivots, longest, k)
            for at in range(0, len(sample_ids), RING_VECTORS):
                first.visit(sample_ids[at:at + RING_VECTORS], sample_rows[at:at + RING_VECTORS], np.full(len(ids), np.inf))
            yield batch.assign(floor=first.floor)

    queries = stage(queries.mapInPandas(first_scores, "vec_id long, v array<long>, floor double"), "query-floors")
    found = []
    chunks = max(1, math.ceil(queries.count() / QUERY_CHUNK))
    for chunk in range(chunks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == chunk).orderBy("vec_id").toPandas()
        shared = spark.sparkContext.broadcast((asked["vec_id"].to_numpy(np.int64), _matrix(asked["v"], size), asked["floor"].to_numpy(float)))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            best = _Search(*shared.value, pivots, longest, k)
            for batch in batches:
                bounds = [best.bound(*ring) for ring in zip(batch["pivot"], batch["nearest"], batch["farthest"])]
                for i in sorted(range(len(batch)), key=lambda i: -bounds[i].mean()):
                    ring_ids = np.frombuffer(batch["ids"].iloc[i], np.int64)
                    best.visit(ring_ids, np.frombuffer(batch["components"].iloc[i]).reshape(len(ring_ids), size), bounds[i])
            yield best.results()

        found.append(stage(index.mapInPandas(search, "query_id long, vec_id long, score long"), "query-matches"))
        shared.destroy()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
