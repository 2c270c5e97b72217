"""Exact search for the vectors with the highest inner products, by vector approximation.

Each block of vectors is first scanned as one-byte cells per component, which
bound every inner product from both sides.  Exact products are then computed in
order of the best bound, until no vector left could reach the k-th result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from site_census.llm.tables import stored
from site_census.sources.tables import read_table

# Queries that are sent to the executors at once.
QUERY_BLOCK = 4096
CELLS = 256
SCALE = 1024
_ROWS = 8192
_QUERIES = 256


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, each component x as floor(1024 x); rows with a null or non-finite part are left out."""
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"),
    )


def _by_length(ids: np.ndarray, column: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids and matrix of the vectors of each length; only vectors of equal length have a product."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    values = column.flatten().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield int(length), ids[at], values[starts[at][:, None] + np.arange(length)]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


class TopScores:
    """The best ``k`` vectors so far for a block of queries of one length."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]
        self.least = np.full(len(ids), -np.inf)  # the k-th score, once there are k

    def scan(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take a block of vectors into account."""
        low = vectors.min(axis=0, initial=0) if vectors.size else np.zeros(vectors.shape[1], np.int64)
        width = (vectors.max(axis=0, initial=0) - low) // CELLS + 1
        cells = ((vectors - low) // width).astype(np.uint8)
        corners = (low + cells * width).astype(np.float64).T
        for first in range(0, len(self.ids), _QUERIES):
            some = slice(first, first + _QUERIES)
            q = self.queries[some].astype(np.float64)
            base = q @ corners
            slack = 1e-12 * (np.abs(q) @ np.abs(corners).max(axis=1))  # rounding of very large values
            highest = base + (np.maximum(q, 0) @ (width - 1.0) + slack)[:, None]
            floor = self.least[some]
            if len(ids) > self.k:  # one place more, as the query's own row may be among them
                lowest = np.partition(base, -self.k - 1, axis=1)[:, -self.k - 1] + np.minimum(q, 0) @ (width - 1.0) - slack
                floor = np.maximum(floor, lowest)
            for i in np.flatnonzero((highest >= floor[:, None]).any(axis=1)):
                at = np.flatnonzero(highest[i] >= floor[i])
                at = at[ids[at] != self.ids[first + i]]
                self._read(first + i, at[np.argsort(-highest[i, at], kind="stable")], highest[i], ids, vectors)

    def _read(self, i: int, order: np.ndarray, highest: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        for first in range(0, len(order), 4 * self.k):
            at = order[first : first + 4 * self.k]
            if highest[at[0]] < self.least[i]:
                return
            scores = np.concatenate([self.found[i][0], vectors[at] @ self.queries[i]])
            owners = np.concatenate([self.found[i][1], ids[at]])
            keep = _best(scores, owners, self.k)
            self.found[i] = scores[keep], owners[keep]
            if len(keep) == self.k:
                self.least[i] = scores[keep[-1]]


def _search_block(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each task's best ``k`` for every query of one bounded block."""
    block = queries.toArrow().combine_chunks()
    block = vectors.sparkSession.sparkContext.broadcast(
        list(_by_length(block["vec_id"].to_numpy(), pa.concat_arrays(block["vector"].chunks)))
        if block.num_rows
        else []
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {length: TopScores(ids, matrix, k) for length, ids, matrix in block.value}
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                part = batch.slice(first, _ROWS)
                for length, ids, matrix in _by_length(part["vec_id"].to_numpy(), part["vector"]):
                    if length in best:
                        best[length].scan(ids, matrix)
        for top in best.values():
            for query, (scores, ids) in zip(top.ids, top.found):
                yield pa.record_batch(
                    [pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)], names=["query_id", "vec_id", "score"]
                )

    return vectors.mapInArrow(search, "query_id long, vec_id long, score long")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query with all other ``vectors``, ties to the smaller ``vec_id``.

    Both tables have ``vec_id`` and ``vector`` of whole numbers.  Queries are
    taken in blocks of about ``QUERY_BLOCK``, each against every vector.  A query
    id that repeats is searched once, with the least of its vectors; vectors that
    repeat count one by one.  A query gets fewer rows when there are fewer
    vectors of its length.
    """
    queries = stored(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")), "search-queries")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    parts = [
        stored(
            _search_block(vectors, queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i), k), "search-block"
        )
        for i in range(blocks)
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Ten best matches among all embeddings for every hundredth one, by id."""
    vectors = whole_numbers(read_table(spark, base, "embeddings"))
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))
