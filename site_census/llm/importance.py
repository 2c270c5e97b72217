"""Resample documents towards the make-up of a target collection.

Words fall into hash buckets.  A bucket's gain says how much more common its words
are in the target than in the documents, and a document's weight is the mean gain
of its words.  Adding Gumbel noise to the weights and taking the highest sums draws
documents without replacement, with chances that follow the weights.

Weights are exact sums, computed on bits: the buckets' counts in a document are
split into planes of one bit a bucket, and so are the gains.  Two planes have in
common as many set bits as their AND holds, each worth a power of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from site_census.llm.tables import stored
from site_census.llm.text import bounded_slices, lower_case, runs, text_bytes
from site_census.operators.ordering import global_rank
from site_census.sources.tables import read_table

BUCKETS = 10_000
# Texts whose planes are in memory at once, and their bytes.
_TEXTS, _BYTES = 2048, 4 << 20
# Words above this many bytes are hashed one by one.
_LONG = 32


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of every ``data[start:end]``."""
    table, sizes = _crc_table(), ends - starts
    order = np.argsort(-sizes, kind="stable")
    at, sizes = starts[order], sizes[order]
    crc = np.full(len(at), 0xFFFFFFFF, np.uint32)
    for k in range(min(_LONG, int(sizes[0]) if len(sizes) else 0)):
        n = int(np.searchsorted(-sizes, -k, "left"))  # spans with more than k bytes
        crc[:n] = table[(crc[:n] ^ data[at[:n] + k]) & 0xFF] ^ (crc[:n] >> 8)
    crc = ~crc
    for i in range(int(np.searchsorted(-sizes, -_LONG, "left"))):
        crc[i] = zlib.crc32(data[at[i] : at[i] + sizes[i]])
    out = np.empty_like(crc)
    out[order] = crc
    return out


def word_buckets(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text index of every word: a run of digits, letters in lower case and characters beyond ASCII."""
    data, offsets = text_bytes(column)
    data = lower_case(data)
    word = ((data >= 48) & (data <= 57)) | ((data >= 97) & (data <= 122)) | (data >= 128)
    starts, ends, owner = runs(word, offsets)
    return (crc32_spans(data, starts, ends) % np.uint32(buckets)).astype(np.int64), owner


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Words of all ``text`` in each bucket; each task adds up its own before anything is moved."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in bounded_slices(batches):
            total += np.bincount(word_buckets(batch["text"], buckets)[0], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"]
    return out


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between each bucket's share in the target and in the documents, rounded down."""
    s, t = docs.astype(np.float64), target.astype(np.float64)
    ratio = ((t + 1) * (s.sum() + len(s))) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Worth and bits of each plane of the gains in two's complement: the top plane counts as negative."""
    top = int(np.abs(gains).max(initial=0)).bit_length()
    width = -(-len(gains) // 64) * 64
    planes = []
    for k in range(top + 1):
        bits = np.zeros(width, np.uint8)
        bits[: len(gains)] = (gains >> k) & 1
        planes.append((-(1 << k) if k == top else 1 << k, np.packbits(bits, bitorder="little").view("<u8")))
    return planes


def gain_sums(buckets: np.ndarray, owner: np.ndarray, n: int, planes: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Sum of the gains of each of ``n`` texts' words."""
    words = len(planes[0][1])
    places, counts = np.unique(owner * (words * 64) + buckets, return_counts=True)
    total = np.zeros(n, np.int64)
    for k in range(int(counts.max(initial=0)).bit_length()):
        at = places[(counts >> k) & 1 == 1]
        texts, row = np.unique(at // (words * 64), return_inverse=True)
        cell = row * words + at % (words * 64) // 64
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        plane = np.zeros(len(texts) * words, np.uint64)
        plane[cell[first]] = np.bitwise_or.reduceat(np.uint64(1) << (at % 64).astype(np.uint64), first)
        plane = plane.reshape(-1, words)
        for worth, gain in planes:
            total[texts] += (worth << k) * np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64)
    return total


def text_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``copy`` (a hash of the text), ``n_features`` and ``weight`` of every row."""
    planes = gain_planes(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, limit=_BYTES, rows=_TEXTS):
            buckets, owner = word_buckets(batch["text"], len(gains))
            sums, sizes = gain_sums(buckets, owner, batch.num_rows, planes), np.bincount(owner, minlength=batch.num_rows)
            weights = np.where(sizes > 0, sums // np.maximum(1, sizes), 0)
            yield pa.record_batch(
                [batch["doc_id"], batch["copy"], pa.array(sizes.astype(np.int64)), pa.array(weights)],
                names=["doc_id", "copy", "n_features", "weight"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("copy"), "text").mapInArrow(
        weigh, f"doc_id {kind}, copy long, n_features long, weight long"
    )


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel value, fixed by the key and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resampling_scores(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024, buckets: int = BUCKETS
) -> DataFrame:
    """Weight, noisy score and place in the draw of every row of ``doc_id`` and ``text``.

    ``target`` is any table with a ``text``.  Of the documents with at least
    ``min_words`` words, ``percent`` of a hundred are drawn, rounded down; their
    ``rank`` counts from 1, that of all others is null.  Null and empty texts
    have no words, weigh 0 and are never drawn.  Equal scores go by ``doc_id``,
    null last, and then by the text's hash (``copy``); rows that repeat count
    one by one.  An empty target leaves only the documents' own word counts to
    tell them apart, and an empty table gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    rows = text_weights(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    rows = stored(rows, "resampling-scores")
    long_enough = F.col("n_features") >= min_words
    drawn = rows.where(long_enough).count() * percent // 100
    ranked = global_rank(rows.where(long_enough), [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("copy")])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(rows.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))


def drawn_documents(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that the draw takes, with all their columns; ``settings`` as in :func:`resampling_scores`.

    Rows that repeat both id and text are all kept when one of them is drawn.
    """
    drawn = resampling_scores(docs, target, **settings).where("rank IS NOT NULL")
    drawn = drawn.select(F.col("doc_id").alias("drawn_id"), F.col("copy").alias("drawn_copy")).distinct()
    own = docs.select(F.struct("*").alias("doc"))
    same = (F.xxhash64("doc.text") == F.col("drawn_copy")) & F.col("doc.doc_id").eqNullSafe(F.col("drawn_id"))
    return own.join(drawn, same, "left_semi").select("doc.*")


def benchmark_resampling(spark: SparkSession, base: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and its place among the tenth that is drawn."""
    scores = resampling_scores(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return scores.select("doc_id", "n_features", "weight", "score", "rank")
