"""Approximate search for the largest inner products, by posting lists around centroids.

Vectors are filed in lists of about equal size, each around a centroid; those near a
border between lists are filed in several.  A query finds its nearest centroids by
walking a graph of them that every task holds in memory, leaves out the lists that
are much farther than the nearest, and is compared with all vectors of the rest.

A vector of norm n gets one more component, sqrt(m*m - n*n) for the largest norm m,
and a query gets a zero.  The nearest vectors are then those with the largest inner
products, so distances serve to choose the lists.  Scores use the vectors as given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from site_census.llm.tables import stored
from site_census.llm.vector_search import _by_length
from site_census.sources.tables import read_table

# Rows that the centroids are learned from, and the most lists there can be: both bound what the driver and a task hold.
SAMPLE_ROWS = 1 << 16
MOST_LISTS = 1 << 13
# Vectors that a list should hold, while there are fewer lists than that.
LIST_ROWS = 200
# Components of the vectors, and of the queries, that one task compares at a time.
_GROUP_VALUES = 1 << 21
# Queries that are compared with every vector to find out how many lists must be read.
TRIAL_QUERIES = 64
_BLOCK = 1024
_DEGREE = 16
_EXPANDED = 4
_VALUES = 1 << 24
_REFINED = 5


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each centre, or to its own centres if these are given point by point."""
    inner = points @ centres.T if centres.ndim == 2 else np.einsum("nd,nkd->nk", points, centres)
    return np.maximum((points**2).sum(axis=1)[:, None] - 2 * inner + (centres**2).sum(axis=-1), 0)


class Centroids:
    """Centres of the lists, and a graph that leads to the centres near a point."""

    def __init__(self, sample: np.ndarray, lists: int, norm: float):
        self.norm = norm
        points = np.unique(self.lifted(sample), axis=0)
        parts = [points]
        while 2 * len(parts) <= lists and len(points) >= 4 * len(parts):
            parts = [half for part in parts for half in _halves(part)]
        self.centres = np.stack([part.mean(axis=0) for part in parts]).astype(np.float32)
        for _ in range(_REFINED):
            near = np.concatenate([_distances(points[i : i + _BLOCK], self.centres).argmin(axis=1) for i in range(0, len(points), _BLOCK)])
            order = np.argsort(near, kind="stable")
            used, first = np.unique(near[order], return_index=True)
            self.centres[used] = np.add.reduceat(points[order], first) / np.diff(np.append(first, len(points)))[:, None]
        draw = np.random.default_rng(5)
        n = len(self.centres)
        near = [
            np.argsort(_distances(self.centres[i : i + _BLOCK], self.centres), axis=1)[:, 1 : _DEGREE + 1]
            for i in range(0, n, _BLOCK)
        ]
        # A few links to anywhere keep the graph in one piece.
        self.links = np.concatenate([np.concatenate(near), draw.integers(0, n, (n, _DEGREE // 4))], axis=1).astype(np.int32)
        self.entries = draw.permutation(n)[: int(4 * n**0.5)]
        self.shelves = np.zeros(n, np.int64)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the component that gives all of them the same norm."""
        rest = np.sqrt(np.maximum(self.norm**2 - (vectors.astype(np.float64) ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]).astype(np.float32)

    def aimed(self, queries: np.ndarray) -> np.ndarray:
        """Queries at the vectors' norm; their length does not change which products are largest."""
        scale = self.norm / np.linalg.norm(queries.astype(np.float64), axis=1, keepdims=True)
        return np.column_stack([queries * scale, np.zeros(len(queries))]).astype(np.float32)

    def nearest(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of about the ``width`` nearest centres, nearest first; missing ones have id -1.

        The walk keeps the best centres seen so far and follows the links of the
        nearest ones not followed yet, until those of all kept ones are.
        """
        width = min(width, len(self.centres))
        step = max(1, _VALUES // (max(_EXPANDED, width // 8) * self.links.shape[1] * self.centres.shape[1]))
        parts = [self._walk(points[i : i + step], width) for i in range(0, len(points), step)]
        return tuple(np.concatenate(part) for part in zip(*parts))

    def _walk(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(points))[:, None]
        seen = np.zeros((len(points), len(self.centres)), bool)
        seen[:, self.entries] = True
        ids = np.broadcast_to(self.entries, (len(points), len(self.entries)))
        away = _distances(points, self.centres[self.entries])
        followed = np.zeros(ids.shape, bool)
        while True:
            best = np.argsort(away, axis=1, kind="stable")[:, :width]
            ids, away, followed = ids[rows, best], away[rows, best], followed[rows, best]
            if followed.all():
                return ids, np.sqrt(away)
            at = np.argsort(np.where(followed, np.inf, away), axis=1, kind="stable")[:, : max(_EXPANDED, width // 8)]
            links = np.sort(self.links[ids[rows, at]].reshape(len(points), -1), axis=1)
            followed[rows, at] = True
            new = ~seen[rows, links]
            new[:, 1:] &= links[:, 1:] != links[:, :-1]
            seen[rows, links] = True
            ids = np.concatenate([ids, np.where(new, links, -1)], axis=1)
            away = np.concatenate([away, np.where(new, _distances(points, self.centres[links]), np.inf)], axis=1)
            followed = np.concatenate([followed, ~new], axis=1)

    def file(self, vectors: np.ndarray, copies: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Lists of each vector, and which of them it is filed in.

        Those are the nearest, and up to ``copies`` in all whose centre is at most
        ``ratio`` times as far.
        """
        ids, away = self.nearest(self.lifted(vectors), copies)
        return ids, (away <= ratio * away[:, :1]) & (ids >= 0)

    def set_lists(self, lists: np.ndarray, sizes: np.ndarray, shelves: np.ndarray, least: int) -> None:
        """Take note of how many vectors the lists hold and on which shelf they lie; queries must find ``least`` vectors."""
        self.sizes = np.zeros(len(self.centres), np.int64)
        self.sizes[lists], self.shelves[lists] = sizes, shelves
        self.least, self.width, self.ratio = least, len(self.centres), np.inf

    def narrow_reach(self, queries: np.ndarray, owner: np.ndarray, lists: list[list[int]], recall: float) -> None:
        """Let queries read only lists so near that they find the share ``recall`` of known results.

        Each result belongs to the query ``owner`` and is filed in some ``lists``.
        """
        away = np.sqrt(_distances(self.aimed(queries), self.centres))
        away /= np.maximum(away.min(axis=1, keepdims=True), 1e-9)
        needed = np.array([away[i, filed].min() for i, filed in zip(owner, lists)])
        self.ratio = float(np.quantile(needed, recall, method="higher")) * (1 + 1e-6)
        enough = int(np.searchsorted(np.cumsum(np.sort(self.sizes)), self.least)) + 1
        self.width = max(enough, int((away <= self.ratio).sum(axis=1).max()))

    def probe(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lists near each query, and which of them are to be read."""
        ids, away = self.nearest(self.aimed(queries), self.width)
        held = np.where(ids >= 0, self.sizes[ids], 0)
        few = np.cumsum(held, axis=1) - held < self.least
        return ids, ((away <= self.ratio * away[:, :1]) | few) & (ids >= 0)


def _halves(points: np.ndarray) -> list[np.ndarray]:
    """Two equal halves of the points, cut across the line between two means."""
    if len(points) < 2:
        return [points]
    centres = points[[0, int(np.argmax(((points - points[0]) ** 2).sum(axis=1)))]]
    for _ in range(5):
        side = _distances(points, centres).argmin(axis=1)
        if side.all() or not side.any():
            break
        centres = np.stack([points[side == i].mean(axis=0) for i in range(2)])
    order = np.argsort(points @ (centres[1] - centres[0]), kind="stable")
    return [points[order[: len(order) // 2]], points[order[len(order) // 2 :]]]


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows with an id and a vector of finite components that are not all zero."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists("embedding", lambda x: x != 0)
    return table.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")
    )


def learn_centroids(vectors: DataFrame, sample_rows: int = SAMPLE_ROWS, list_rows: int = LIST_ROWS) -> dict[int, Centroids]:
    """Centroids for the vectors of each length, learned from at most ``sample_rows`` rows in all.

    Lengths that the sample has missed have a single list.
    """
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    sizes = vectors.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.max(squares)).alias("norm")).collect()
    share = sample_rows / max(1, sum(r["n"] for r in sizes))
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(sample_rows)
    rows = drawn.toArrow().combine_chunks()
    sample = {}
    if rows.num_rows:
        column = pa.concat_arrays(rows["vector"].chunks)
        sample = {length: matrix for length, _, matrix in _by_length(np.arange(rows.num_rows), column)}
    return {
        r["length"]: Centroids(sample.get(r["length"], np.zeros((1, r["length"]))), min(MOST_LISTS, -(-r["n"] // list_rows)), r["norm"])
        for r in sizes
    }


def _in_lists(vectors: DataFrame, centroids: dict[int, Centroids], choose: str, *settings) -> DataFrame:
    """The lists that ``choose``, a method of the centroids, gives each vector: a row for each shelf they lie on."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(first, _BLOCK)
                for length, at, matrix in _by_length(np.arange(part.num_rows), part["vector"]):
                    if length not in shared.value:
                        continue
                    ids, take = getattr(shared.value[length], choose)(matrix, *settings)
                    row, lists = np.nonzero(take)[0], ids[take]
                    shelf = shared.value[length].shelves[lists]
                    order = np.lexsort((lists, shelf, row))
                    row, lists, shelf = row[order], lists[order], shelf[order]
                    cuts = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(shelf, prepend=-1))
                    rows = part.take(pa.array(at[row[cuts]]))
                    yield pa.record_batch(
                        [
                            *rows.columns, pa.array(np.full(len(cuts), length, np.int32)), pa.array(shelf[cuts]),
                            pa.ListArray.from_arrays(np.append(cuts, len(lists)).astype(np.int32), lists.astype(np.int32)),
                        ],
                        names=[*rows.schema.names, "length", "shelf", "lists"],
                    )

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(place, f"vec_id long, vector {kind}, length int, shelf long, lists array<int>")


def _best(ids: np.ndarray, vectors: np.ndarray, owners: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query, vector (both by position) and score of the best ``k`` vectors for each query, without its own id."""
    queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    scores = queries @ vectors.T
    scores[owners[:, None] == ids] = -np.inf
    least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    # Matrix products may round equal vectors differently: what is close to the k-th place is summed again.
    slack = 1e-12 * np.linalg.norm(vectors, axis=1).max() * np.linalg.norm(queries, axis=1)
    row, at = np.nonzero(scores >= np.maximum(least - slack, np.finfo(float).min)[:, None])
    exact = np.einsum("ij,ij->i", queries[row], vectors[at])
    order = np.lexsort((ids[at], -exact, row))
    order = order[np.arange(len(row)) - np.searchsorted(row, row) < k]  # rows are in order, so places within a row are kept
    return row[order], at[order], exact[order]


def _narrow(filed: DataFrame, queries: DataFrame, centroids: dict[int, Centroids], k: int, recall: float) -> None:
    """Find out how many lists queries must read, by comparing a few with all vectors."""
    few = queries.orderBy(F.xxhash64("vec_id")).limit(TRIAL_QUERIES).toArrow().combine_chunks()
    if not few.num_rows:
        return
    asked = {n: (ids, matrix) for n, ids, matrix in _by_length(few["vec_id"].to_numpy(), pa.concat_arrays(few["vector"].chunks))}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, at, matrix in _by_length(np.arange(batch.num_rows), batch["vector"]):
                if length in asked:
                    row, found, scores = _best(batch["vec_id"].to_numpy()[at], matrix, *asked[length], k)
                    lists = batch["lists"].take(pa.array(at[found]))
                    yield pa.record_batch(
                        [pa.array(np.full(len(row), length)), pa.array(row), pa.array(scores), lists], names=["length", "query", "score", "lists"]
                    )

    best = Window.partitionBy("length", "query").orderBy(F.col("score").desc())
    rows = filed.mapInArrow(compare, "length long, query long, score double, lists array<int>")
    rows = rows.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).toPandas()
    for length, part in rows.groupby("length"):
        centroids[length].narrow_reach(asked[length][1], part["query"].to_numpy(), part["lists"].tolist(), recall)


def _compare(k: int):
    """The best ``k`` vectors on one shelf for each of a group of queries, each compared with its lists only."""

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return pa.concat_arrays(column.chunks).flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def compare(filed: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if filed.num_rows and asked.num_rows:
            filed = filed.sort_by("list")
            ids, vectors = filed["vec_id"].to_numpy(), matrix(filed["vector"])
            held, starts = np.unique(filed["list"].to_numpy(), return_index=True)
            stops = np.append(starts[1:], len(ids))
            for first in range(0, asked.num_rows, 1024):
                part = asked.slice(first, 1024).combine_chunks()
                owners, queries = part["vec_id"].to_numpy(), matrix(part["vector"])
                lists = pa.concat_arrays(part["lists"].chunks)
                reader, wanted = lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()
                best = []
                for name, start, stop in zip(held, starts, stops):
                    some = reader[wanted == name]
                    if len(some):
                        row, at, scores = _best(ids[start:stop], vectors[start:stop], owners[some], queries[some], k)
                        best.append((some[row], ids[start + at], scores))
                if best:
                    row, at, scores = map(np.concatenate, zip(*best))
                    order = np.lexsort((at, -scores, row))
                    row, at, scores = row[order], at[order], scores[order]
                    once = np.diff(row, prepend=-1).astype(bool) | np.diff(at, prepend=-1).astype(bool)  # filed in two lists
                    row, at, scores = row[once], at[once], scores[once]
                    top = np.arange(len(row)) - np.searchsorted(row, row) < k
                    found.append((owners[row[top]], at[top], scores[top]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    return compare


def nearest_in_lists(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95, copies: int = 2, ratio: float = 1.1, list_rows: int = LIST_ROWS
) -> DataFrame:
    """The ``k`` largest inner products found for each query: ``query_id, rank, vec_id, score``, ties to the smaller id.

    Both tables have ``vec_id`` and ``vector``, as :func:`usable_vectors` gives
    them.  A query does not find its own id, and finds every other id once.  It
    gets fewer rows when there are fewer vectors of its length.  A vector is filed
    in up to ``copies`` lists, those at most ``ratio`` times as far as its nearest.
    Queries read as many lists as it takes to find the share ``recall`` of all
    results of ``TRIAL_QUERIES`` queries, which are compared with every vector.

    Of equal vectors only those with the ``k + 1`` smallest ids can ever be found,
    and only they are filed.  Shelves that hold or answer very many rows are dealt
    over several groups.
    """
    places = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    vectors = vectors.withColumn("place", F.row_number().over(places)).where(F.col("place") <= k + 1).select("vec_id", "vector")
    vectors = stored(vectors, "filed-vectors")
    centroids = learn_centroids(vectors, list_rows=list_rows)
    placed = stored(_in_lists(vectors, centroids, "file", copies, ratio), "posting-lists")
    filed = placed.select("vec_id", "vector", "length", F.explode("lists").alias("list"))
    # Lists whose centres are neighbours mostly have neighbouring numbers: together they fill a shelf, which is moved as one.
    shelf_rows = F.greatest(F.lit(1), F.floor(_GROUP_VALUES / F.greatest("length", F.lit(1))))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("list")) - F.col("n")
    sizes = filed.groupBy("length", "list").agg(F.count(F.lit(1)).alias("n"))
    sizes = stored(sizes.withColumn("shelf", F.floor(before / shelf_rows)), "list-sizes")
    for length, part in sizes.toPandas().groupby("length"):
        centroids[length].set_lists(*(part[c].to_numpy() for c in ("list", "n", "shelf")), least=copies * (k + 1))
    queries = queries.select("vec_id", "vector")
    _narrow(placed, queries, centroids, k, recall)
    asked = stored(_in_lists(queries, centroids, "probe"), "list-queries")

    def groups(rows: Column) -> Column:
        return F.ceil(rows / shelf_rows)

    loads = asked.groupBy("length", "shelf").agg(groups(F.count(F.lit(1))).alias("query_groups"))
    shelves = sizes.groupBy("length", "shelf").agg(groups(F.sum("n")).alias("row_groups")).join(loads, ["length", "shelf"])
    shelves = stored(shelves, "shelves")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    own = F.xxhash64("vec_id")
    left = filed.join(sizes.drop("n"), ["length", "list"]).join(shelves, ["length", "shelf"])
    left = left.withColumn("a", F.pmod(own, "row_groups")).withColumn("b", every("query_groups"))
    right = asked.join(shelves, ["length", "shelf"]).withColumn("b", F.pmod(own, "query_groups")).withColumn("a", every("row_groups"))
    keys = ["length", "shelf", "a", "b"]
    left, right = left.select(*keys, "list", "vec_id", "vector"), right.select(*keys, "lists", "vec_id", "vector")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_compare(k), "query_id long, vec_id long, score double")
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k).dropDuplicates(["query_id", "rank"])


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Twenty near matches among all embeddings for every twentieth one, by id."""
    vectors = usable_vectors(read_table(spark, base, "embeddings"))
    return nearest_in_lists(vectors, vectors.where("vec_id % 20 = 0"))
