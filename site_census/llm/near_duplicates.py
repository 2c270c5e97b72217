"""Group documents whose five-word shingles have a Jaccard similarity of 0.8 or more.

Texts with the same words are one class from the start.  MinHash values find
candidates: classes that agree on five values in a row share a bucket.  Within a
bucket the values are compared a few at a time, and a pair is dropped as soon as
the posterior probability that it reaches the threshold is below a tolerance.
What remains falls into small clusters; there the shingles themselves are
compared, pair by pair, and only true links count.

Buckets and clusters of any size are cut into slots that are compared two at a
time, and a comparison returns one row a class, never one row a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from site_census.llm.tables import stored
from site_census.llm.text import (
    bounded_slices, compress_texts, decompress_texts, mix, span_hashes, text_bytes, window_hashes, word_spans,
)
from site_census.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_VALUES = 25, 5
# Pairs are dropped when they reach the threshold with less than this probability.
TOLERANCE = 1e-4
# Most classes and text bytes in a slot.
SLOT_CLASSES, SLOT_BYTES = 1000, 8_000_000
_PAIRS = 1 << 18


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes with their text's index; and per text a hash of all its words and their number.

    A text of one to four words is one shingle.
    """
    data, offsets = text_bytes(texts)
    starts, ends, owner = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    sizes = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(words)) - first[owner]
    steps = np.full(int(sizes.max(initial=0)) + 1, 0x9E3779B97F4A7C15, np.uint64)
    steps[:1] = 1
    full = sizes > 0
    whole = np.zeros(len(texts), np.uint64)
    if full.any():
        whole[full] = mix(np.add.reduceat(words * np.multiply.accumulate(steps)[place], first[full]) + sizes[full].astype(np.uint64))
    found, at = window_hashes(words, owner, SHINGLE_WORDS)
    short = np.flatnonzero(full & (sizes < SHINGLE_WORDS))
    of = np.concatenate([owner[at], short])
    order = np.argsort(of, kind="stable")
    return np.concatenate([found, whole[short]])[order], of[order], whole, sizes


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``words`` (hash of the word sequence, null without words), MinHash ``values`` and ``bands``."""
    draw = np.random.default_rng(1)
    factors = draw.integers(0, 1 << 63, BANDS * BAND_VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
    added = draw.integers(0, 1 << 63, BANDS * BAND_VALUES, np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, limit=1 << 21):
            hashes, owner, whole, sizes = shingles(batch["text"])
            full = np.flatnonzero(sizes)
            first = np.searchsorted(owner, full)
            least = np.zeros((batch.num_rows, BANDS * BAND_VALUES), np.uint64)
            if len(full):
                for k, (a, b) in enumerate(zip(factors, added)):
                    least[full, k] = np.minimum.reduceat(hashes * a + b, first)
            least = mix(least)
            key = np.arange(BANDS, dtype=np.uint64)[None, :]
            for k in range(BAND_VALUES):
                key = mix(key * np.uint64(31) + least[:, k::BAND_VALUES])
            short = (least >> np.uint64(48)).astype("<u2")
            yield pa.record_batch(
                [
                    batch["doc_id"], pa.array(whole.view(np.int64), mask=sizes == 0),
                    pa.array([row.tobytes() for row in short], pa.binary()),
                    pa.array(list(key.view(np.int64)), pa.list_(pa.int64())),
                ],
                names=["doc_id", "words", "values", "bands"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, words long, values binary, bands array<long>")


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """For each number of compared values, the matches a pair needs to stay.

    With any similarity equally likely beforehand, the chance that it is at
    least t after m matches in n values is that of at most m successes in n + 1
    trials of chance t.
    """
    out = []
    for n in range(BANDS * BAND_VALUES + 1):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def in_slots(members: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Spread each group of ``members`` over comparisons ``one``, ``other`` of two of its slots.

    ``groups`` gives ``slots`` for each ``key``.  Every two members of a group meet in exactly one
    comparison: members of one slot where ``one`` equals ``other``, others where their slots differ.
    """
    placed = members.join(groups.select(key, "slots"), key).withColumn("slot", F.pmod(F.xxhash64("words"), F.col("slots")).cast("int"))
    return (
        placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("slots").cast("int") - 1)))
        .withColumn("one", F.least("slot", "with"))
        .withColumn("other", F.greatest("slot", "with"))
        .drop("slots", "with")
        .repartition(key, "one", "other")
        .sortWithinPartitions(key, "one", "other")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 4096) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted comparisons, some whole ones at a time, with the first row of each and the end."""

    def starts(table: pa.Table) -> np.ndarray:
        parts = np.stack([table[c].to_numpy() for c in (key, "one", "other")])
        return np.concatenate([[0], np.flatnonzero((np.diff(parts, axis=1) != 0).any(axis=0)) + 1])

    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            held.append(batch.slice(at, rows))
            count += held[-1].num_rows
            if count >= rows:
                table = pa.Table.from_batches(held)
                first = starts(table)
                if len(first) > 1:  # the last comparison may go on
                    yield table.slice(0, first[-1]), first
                held = table.slice(first[-1]).combine_chunks().to_batches()
                count = sum(b.num_rows for b in held)
    if count:
        table = pa.Table.from_batches(held)
        yield table, np.append(starts(table), table.num_rows)


def linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least number that each of 0 to n - 1 is linked with, through any others."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def likely_links(buckets: DataFrame) -> DataFrame:
    """``a``, ``b``: classes joined by pairs that may reach the threshold, at most one row for each member of a bucket."""
    needed = least_matches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in whole_groups(batches, "band"):
            values = np.frombuffer(b"".join(table["values"].to_pylist()), "<u2").reshape(table.num_rows, -1)
            slot, cross = table["slot"].to_numpy(), table["one"].to_numpy() != table["other"].to_numpy()
            end = np.repeat(first[1:], np.diff(first))
            partners = end - np.arange(table.num_rows) - 1  # rows after this one in its comparison
            total = np.concatenate([[0], np.cumsum(partners)])
            kept = []
            low = 0
            while low < table.num_rows:
                high = max(low + 1, int(np.searchsorted(total, total[low] + _PAIRS, "right")) - 1)
                a = np.repeat(np.arange(low, high), partners[low:high])
                b = a + 1 + np.arange(len(a)) - (total[a] - total[low])
                use = ~cross[a] | (slot[a] != slot[b])
                a, b = a[use], b[use]
                matches = np.zeros(len(a), np.int64)
                for n in range(0, values.shape[1], BANDS):
                    matches += (values[a, n : n + BANDS] == values[b, n : n + BANDS]).sum(axis=1)
                    stay = matches >= needed[n + BANDS]
                    a, b, matches = a[stay], b[stay], matches[stay]
                kept.append((a, b))
                low = high
            label = linked(table.num_rows, *(np.concatenate([k[i] for k in kept]) for i in range(2)))
            words, at = table["words"].to_numpy(), np.flatnonzero(label != np.arange(table.num_rows))
            yield pa.record_batch([pa.array(words[at]), pa.array(words[label[at]])], names=["a", "b"])

    return buckets.select("band", "one", "other", "slot", "words", "values").mapInArrow(compare, "a long, b long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links``: the least node it is connected with.

    Links move in turns to the least neighbour of their larger and of their
    smaller end until nothing changes, which takes few rounds even for long chains.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        ends = edges.union(edges.select("b", "a"))
        least = ends.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = ends.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.union(least.where("least < a")).distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        edges = stored(small.union(least).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        before = state


def true_links(clusters: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Exact comparison of all texts of a cluster: ``words``, ``least`` linked class, and ``links``, the linked documents."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in whole_groups(batches, "cluster", rows=256):
            for low, high in zip(first[:-1], first[1:]):
                part = table.slice(low, high - low)
                hashes, owner, _, _ = shingles(decompress_texts(part))
                n = part.num_rows
                # Each text's distinct shingles, then only those that two texts share.
                kinds, at = np.unique(hashes, return_inverse=True)
                cells = np.unique(at * n + owner)
                at, owner = cells // n, cells % n
                sizes = np.bincount(owner, minlength=n)
                shared = np.bincount(at, minlength=len(kinds)) > 1
                column, width = (np.cumsum(shared) - 1)[at], int(shared.sum())
                keep = shared[at]
                column, owner = column[keep], owner[keep]
                common = np.zeros((n, n), np.float32)
                step = max(1, (1 << 24) // n)
                for left in range(0, width, step):
                    some = slice(*np.searchsorted(column, [left, left + step]))
                    holds = np.zeros((n, min(step, width - left)), np.float32)
                    holds[owner[some], column[some] - left] = 1
                    common += holds @ holds.T
                link = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
                np.fill_diagonal(link, False)
                slot = part["slot"].to_numpy()
                if part["one"][0] != part["other"][0]:
                    link &= slot[:, None] != slot[None, :]
                words = part["words"].to_numpy()
                yield pa.record_batch(
                    [pa.array(words), pa.array(words[linked(n, *np.nonzero(np.triu(link)))]), pa.array((link @ part["copies"].to_numpy()).astype(np.int64))],
                    names=["words", "least", "links"],
                )

    return clusters.select("cluster", "one", "other", "slot", "words", "copies", "size", "packed").mapInArrow(
        compare, "words long, least long, links long"
    )


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``doc_id`` and ``text``.

    ``class_id`` is the smallest id of all documents linked with this one,
    directly or through others; ``n_links`` counts the other documents that
    reach the threshold with it.  Null texts and texts without words have a
    class of their own and no links; repeated rows count one by one.
    """
    signed = stored(signatures(docs), "signatures")
    classes = stored(
        signed.where("words IS NOT NULL").groupBy("words").agg(
            F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("values").alias("values"), F.first("bands").alias("bands")
        ),
        "word-classes",
    )
    banded = classes.select("words", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band", F.ceil(F.col("n") / SLOT_CLASSES).alias("slots"))
    sharing = in_slots(banded.join(buckets.select("band"), "band", "left_semi").join(classes.select("words", "values"), "words"), buckets, "band")
    clusters = stored(connected(likely_links(sharing)).select(F.col("node").alias("words"), F.col("root").alias("cluster")), "clusters")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            words = shingles(batch["text"])[2]
            yield pa.record_batch([pa.array(words.view(np.int64)), *compress_texts(batch["text"])], names=["words", "size", "packed"])

    texts = docs.select("text").mapInArrow(pack, "words long, size long, packed binary")
    texts = texts.groupBy("words").agg(F.first("size").alias("size"), F.first("packed").alias("packed"))
    members = stored(texts.join(clusters, "words").join(classes.select("words", "copies"), "words"), "cluster-texts")
    slots = members.groupBy("cluster").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / SLOT_CLASSES), F.ceil(F.sum("size") / SLOT_BYTES)).alias("slots")
    )
    checked = stored(true_links(in_slots(members, slots, "cluster")), "true-links")
    roots = connected(checked.select(F.col("words").alias("a"), F.col("least").alias("b")))
    links = checked.groupBy("words").agg(F.sum("links").alias("links"))
    known = (
        classes.select("words", "first_id", "copies")
        .join(roots.withColumnRenamed("node", "words"), "words", "left")
        .join(links, "words", "left")
        .withColumn("root", F.coalesce("root", "words"))
    )
    known = stored(known, "linked-classes")
    firsts = known.groupBy("root").agg(F.min("first_id").alias("class_id"))
    known = known.join(firsts, "root").select(
        "words", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return signed.select("doc_id", "words").join(known, "words", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_classes(read_table(spark, base, "documents").select("doc_id", "text"))
