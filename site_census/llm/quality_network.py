"""Quality classifier: a convolutional network over bytes, trained and run in numpy.

A text is read in cells of 32 bytes.  Each pair of neighbouring cells is a chunk,
so chunks overlap by half and cover the whole text.  Learned filters answer to a
chunk's byte values and to how much of it repeats the bytes 1 to 32 places
earlier; each filter's strongest answer anywhere in the text, and one more layer,
give the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from site_census.llm.tables import bounded_sample, fold
from site_census.llm.text import bounded_slices, text_bytes
from site_census.sources.tables import read_table

CELL = 32
LAGS = 32
CHANNELS = 256 + LAGS
GOOD_FROM = 0.3


@dataclass
class ByteNetwork:
    """``filters`` (channels x filters) with their bias, and the output layer."""

    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: float


def cells(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Channel values of every cell as bytes, and the first cell of each text with the total at the end.

    Each text starts a cell of its own and its last cell is filled up with zero
    bytes, which count for nothing.
    """
    sizes = np.diff(offsets)
    first = np.concatenate([[0], np.cumsum(-(-sizes // CELL))])
    padded = np.zeros(int(first[-1]) * CELL, np.uint8)
    padded[np.arange(len(data)) + np.repeat(first[:-1] * CELL - offsets[:-1], sizes)] = data
    n = int(first[-1])
    out = np.empty((n, CHANNELS), np.uint8)
    for i in range(0, n, 1 << 13):
        block = padded[i * CELL : (i + (1 << 13)) * CELL]
        rows = len(block) // CELL
        place = np.repeat(np.arange(rows) * 256, CELL) + block
        out[i : i + rows, :256] = np.bincount(place, minlength=rows * 256).reshape(rows, 256)
    out[:, 0] = 0
    for lag in range(1, LAGS + 1):
        same = np.zeros(len(padded), bool)
        same[lag:] = (padded[lag:] == padded[:-lag]) & (padded[lag:] > 0)
        out[:, 255 + lag] = np.bitwise_count(np.packbits(same).view(np.uint32))
    return out, first


def strongest(
    network: ByteNetwork, data: np.ndarray, first: np.ndarray, locate: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's highest answer per text, not below 0, and with ``locate`` the chunk (by its first cell) that gave it."""
    answers = data.astype(np.float32) / CELL @ network.filters
    chunks = answers.copy()
    inner = np.ones(len(answers), bool)
    inner[first[1:][np.diff(first) > 0] - 1] = False  # a text's last cell has no successor
    at = np.flatnonzero(inner)
    chunks[at] += answers[at + 1]
    short = np.diff(first) == 1
    chunks[first[:-1][short]] *= 2  # a text of one cell: as if the cell were followed by its like
    last = first[1:][np.diff(first) > 1] - 1
    chunks[last] = -np.inf
    chunks += network.filter_bias
    n = len(first) - 1
    best, where = np.zeros((n, chunks.shape[1]), np.float32), np.full((n, chunks.shape[1]), -1)
    full = np.flatnonzero(np.diff(first) > 0)
    if len(full):
        best[full] = np.maximum(0, np.maximum.reduceat(chunks, first[:-1][full], axis=0))
        for i in full if locate else ():
            where[i] = first[i] + chunks[first[i] : first[i + 1]].argmax(axis=0)
    return best, where


def probability(network: ByteNetwork, best: np.ndarray) -> np.ndarray:
    """Probability that a text is good, from its strongest answers."""
    return 1 / (1 + np.exp(-np.clip(best @ network.output + network.output_bias, -30, 30)))


def fit_network(texts: pa.Array, good: np.ndarray, filters: int = 16, updates: int = 1500, seed: int = 3) -> ByteNetwork:
    """Train by Adam on whole texts.  Without texts, every text scores one half."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork(
        rng.normal(0, 0.3, (CHANNELS, filters)).astype(np.float32), np.zeros(filters, np.float32),
        np.zeros(filters, np.float32), 0.0,
    )
    if not len(texts):
        return network
    network.output = rng.normal(0, 0.3, filters).astype(np.float32)
    data, first = cells(*text_bytes(texts))
    params = [network.filters, network.filter_bias, network.output, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    steps, batches = 0, max(1, len(good) // 32)
    for _ in range(-(-updates // batches)):
        order = rng.permutation(len(good))
        for batch in np.array_split(order, batches):
            spans = [np.arange(first[i], first[i + 1]) for i in batch]
            starts = np.concatenate([[0], np.cumsum([len(x) for x in spans])])
            x = data[np.concatenate(spans)]
            network.output_bias = float(params[3][0])
            best, where = strongest(network, x, starts, locate=True)
            error = ((probability(network, best) - good[batch]) / len(batch)).astype(np.float32)
            through = error[:, None] * network.output * (best > 0)
            grads = [np.zeros_like(p) for p in params]
            for k in range(filters):  # only the chunk that gave the strongest answer learns
                at = np.flatnonzero(through[:, k])
                cell = where[at, k]
                follows = np.minimum(cell + 1, starts[1:][at] - 1)
                grads[0][:, k] = through[at, k] @ ((x[cell].astype(np.float32) + x[follows]) / CELL)
            grads[1], grads[2], grads[3][0] = through.sum(axis=0), error @ best, error.sum()
            grads[0] += 1e-4 * params[0]
            steps += 1
            rate = 0.01 * max(0.05, 1 - steps / updates)
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.999**steps)) + 1e-8)
    network.output_bias = float(params[3][0])
    return network


def training_texts(docs: DataFrame, labels: DataFrame, rows: int, most_bytes: int) -> DataFrame:
    """At most ``rows`` labelled texts of any length, with at most ``most_bytes`` together."""
    chosen = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id", "quality").limit(rows)
    # An id may stand for many rows, so the rows found are bounded once more.
    return bounded_sample(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), rows, most_bytes, seed=7)


def score_quality(docs: DataFrame, network: ByteNetwork, score_col: str = "score") -> DataFrame:
    """``doc_id`` and the probability that its whole text is good.  Null and empty texts score alike."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, limit=1 << 21):
            best, _ = strongest(network, *cells(*text_bytes(batch["text"])))
            yield pa.record_batch(
                [batch["doc_id"], pa.array(probability(network, best).astype(np.float64))], names=["doc_id", score_col]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, {score_col} double")


def learn_quality(spark: SparkSession, base: str, sample_rows: int = 4000, sample_bytes: int = 32 << 20) -> ByteNetwork:
    """Network trained on up to ``sample_rows`` labelled documents, of ``sample_bytes`` at most, outside fold 0 of 5."""
    labels = read_table(spark, base, "labels").where(fold(F.col("doc_id"), 5) != 0)
    sample = training_texts(read_table(spark, base, "documents"), labels, sample_rows, sample_bytes).toPandas()
    sample = sample.sort_values(["doc_id", "quality", "text"])
    return fit_network(pa.array(sample["text"], pa.string()), sample["quality"].to_numpy() == 1)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, and 1 in ``predicted`` from a score of 0.3 up."""
    scored = score_quality(read_table(spark, base, "documents"), learn_quality(spark, base))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, network: ByteNetwork, good_from: float = GOOD_FROM) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose ``text`` scores ``good_from`` or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, limit=1 << 21):
            best, _ = strongest(network, *cells(*text_bytes(batch["text"])))
            yield batch.filter(pa.array(probability(network, best) >= good_from))

    return docs.mapInArrow(keep, docs.schema)
