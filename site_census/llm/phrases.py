"""Mine phrases whose words keep company more often than chance explains.

A sample of the documents proposes phrases that may be frequent.  One pass over
all documents then counts every proposed phrase and its negative border: the
phrases that were not proposed although the phrases one word shorter were, at both
ends.  A frequent phrase that was not proposed is a failure of the border; phrases
around it are counted in a further pass, until no pass finds another.

These passes count by a short hash.  The last one counts the frequent phrases by their text.
Known phrases reach the tasks as a bitmap of fixed size.  Phrases that share a bit
with one of them are counted too, which costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from site_census.llm.bitmaps import bitmap_of, empty_bitmap, in_bitmap
from site_census.llm.tables import stored
from site_census.llm.text import bounded_slices, lower_case, mix, runs, span_hashes, text_bytes, window_hashes
from site_census.sources.tables import read_table

# A phrase is proposed from this share of the count that a frequent one would have in the sample.
_CAUTION = 0.3
# Text bytes that a task splits into words at once.
_SLICE = 2 << 20
# Bits of a hash that are sent to be counted, no fewer than bitmaps use.  Phrases that share them are counted
# together, so at worst one that is not frequent is counted by its text too.
_SENT_BITS = 40
# Counts that a task gathers before it adds them up.
_HELD_ROWS = 400_000


class Words:
    """The words of a slice of documents, joined by single spaces, and the hashes of their phrases."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = text_bytes(batch["text"])
        data = lower_case(data)
        ends_piece = np.zeros(256, bool)
        ends_piece[[*b".,;:!?\n\v\f\r"]] = True
        breaks = ends_piece[data]
        word = ~(breaks | (data == 32) | (data == 9))
        starts, ends, self.owner = runs(word, offsets)
        # Grows between two words when a piece or a text ends there.
        self.piece = np.cumsum(breaks)[starts] + self.owner if len(starts) else self.owner
        langs = pc.fill_null(batch["lang"], "und").dictionary_encode()
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy(zero_copy_only=False)[self.owner].astype(np.int64)
        names, cuts = text_bytes(self.langs)
        salts = span_hashes(names, cuts[:-1], cuts[1:])
        self.hashes = [span_hashes(data, starts, ends) ^ mix(salts)[self.lang]]

        self.data, self.word, self.spans = data, word, (starts, ends)

    def phrases(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every phrase of ``width`` words, and the index of its first word."""
        if width == 1:
            return self.hashes[0], np.arange(len(self.owner))
        return window_hashes(self.hashes[0], self.piece, width)

    def joined(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All words with one space after each, and where each starts and ends."""
        starts, ends = self.spans
        keep = self.word.copy()
        keep[ends[ends < len(keep)]] = True  # the byte after a word becomes the space before the next
        place = np.concatenate([[0], np.cumsum(keep)])
        return np.where(self.word, self.data, 32).astype(np.uint8)[keep], place[starts], place[ends]


def _texts(joined: tuple[np.ndarray, np.ndarray, np.ndarray], first: np.ndarray, width: int) -> pa.Array:
    """The phrases of ``width`` words from each word ``first`` on."""
    data, starts, ends = joined
    starts = starts[first]
    sizes = ends[first + width - 1] - starts
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    data = data[np.repeat(starts - cuts[:-1], sizes) + np.arange(cuts[-1])]
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _around(bits: np.ndarray, shorter: np.ndarray, at: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether both ends of the phrases from words ``longer`` on are known; ``shorter`` phrases start at words ``at``."""
    inside = np.zeros(longer[-1] + 2 if len(longer) else 0, bool)
    near = at < len(inside)
    inside[at[near]] = in_bitmap(bits, shorter[near])
    return inside[longer] & inside[longer + 1]


def _newly_around(known: np.ndarray, added: np.ndarray, shorter: np.ndarray, at: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Positions among ``longer`` of the phrases whose ends are both known, and one of them in the bitmap ``added``."""
    fresh = at[in_bitmap(added, shorter)]
    first = np.unique(np.concatenate([fresh, fresh - 1]))
    place = np.searchsorted(longer, first)
    place = place[place < len(longer)]
    place = place[longer[place] == first[: len(place)]]
    ends = np.searchsorted(at, np.stack([longer[place], longer[place] + 1]))
    return place[in_bitmap(known, shorter[ends]).all(axis=0)]


def count_around(docs: DataFrame, known: np.ndarray, before: np.ndarray | None, widths: range) -> DataFrame:
    """Counts by short hash of phrases in and around the known ones: ``item, is_open, n``.

    These are all single words, and the phrases of as many words as ``widths``
    says whose ends, one word shorter, are both known.  What an earlier pass
    counted around ``before`` is left out.  ``is_open`` marks a phrase that is not
    known and could be the end of a longer one.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, None if before is None else known & ~before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, added = shared.value
        for batch in bounded_slices(batches, limit=_SLICE):
            words, shorter = Words(batch), None
            for width in range(max(1, widths.start - 1), widths.stop):
                hashes, at = now = words.phrases(width)
                if shorter:
                    hashes = hashes[_around(bits, *shorter, at) if added is None else _newly_around(bits, added, *shorter, at)]
                shorter = now
                if width in widths and (width > 1 or added is None):
                    kinds, counts = np.unique(hashes & np.uint64((1 << _SENT_BITS) - 1), return_counts=True)
                    is_open = ~in_bitmap(bits, kinds) if width < widths.stop - 1 else np.zeros(len(kinds), bool)
                    yield pa.record_batch(
                        [pa.array(kinds.view(np.int64)), pa.array(is_open), pa.array(counts.astype(np.int32))],
                        names=["item", "is_open", "n"],
                    )
        pa.default_memory_pool().release_unused()  # the process waits while the counts are added up

    found = docs.mapInArrow(count, "item long, is_open boolean, n int")
    return found.groupBy("item").agg(F.max("is_open").alias("is_open"), F.sum("n").alias("n"))


def propose_phrases(sample: DataFrame, min_count: float, longest: int) -> np.ndarray:
    """Bitmap of the phrases of up to ``longest`` words that a sample holds at least ``min_count`` times."""
    known = empty_bitmap()
    for width in range(1, longest + 1):
        known |= bitmap_of(count_around(sample, known, None, range(width, width + 1)).where(F.col("n") >= min_count))
    return known


def _added_up(counts: pa.Table) -> pa.Table:
    """One row a phrase, so that a task sends each about once."""
    keys = ["lang", "phrase", "n_words"]
    return counts.group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys, "n"])


def added_in_parts(tables: Iterator[pa.Table], most: int = _HELD_ROWS) -> Iterator[pa.Table]:
    """Add up the counts of ``tables`` while holding little more than ``most`` rows.

    Counts are sent before the end only where different phrases fill half of that.
    """
    held = None
    for table in tables:
        held = pa.concat_tables([held, table]) if held is not None else table
        if held.num_rows > most:
            held = _added_up(held)
            if held.num_rows > most // 2:
                yield held
                held = None
    if held is not None:
        yield _added_up(held)


def task_counts(docs: DataFrame, frequent: np.ndarray, longest: int) -> DataFrame:
    """What each task counts of the ``frequent`` phrases, and of all words of each language: ``lang, phrase, n_words, n``.

    Most tasks meet most frequent phrases, so there are only as many tasks as run
    at once.  The rows then grow with the phrases, not with the phrases times the files.
    """
    docs = docs.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n_words", pa.int32()), ("n", pa.int64())])
        for batch in bounded_slices(batches, limit=_SLICE // 2):
            words = Words(batch)
            joined, n = words.joined(), len(words.langs)
            columns = words.langs, pa.array([""] * n), np.zeros(n, np.int32), np.bincount(words.lang, minlength=n)
            yield pa.table([*map(pa.array, columns)], schema=schema)
            shorter = None
            for width in range(1, longest + 1):
                hashes, at = now = words.phrases(width)
                if shorter:  # a frequent phrase has frequent ends, one that only shares its bit seldom has
                    inside = _around(shared.value, *shorter, at)
                    hashes, at = hashes[inside], at[inside]
                shorter = now
                known = in_bitmap(shared.value, hashes)
                _, first, counts = np.unique(hashes[known], return_index=True, return_counts=True)
                first = at[known][first]
                columns = words.langs.take(pa.array(words.lang[first])), _texts(joined, first, width), np.full(len(first), width, np.int32), counts
                yield pa.table([*map(pa.array, columns)], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in added_in_parts(found(batches)):
            yield from table.to_batches()
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(count, "lang string, phrase string, n_words int, n long")


def count_texts(docs: DataFrame, frequent: np.ndarray, longest: int) -> DataFrame:
    """Exact counts of the ``frequent`` phrases, and of all words of each language: ``lang, phrase, n_words, n``."""
    return task_counts(docs, frequent, longest).groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5, sample_share: float = 0.15) -> DataFrame:
    """All phrases of up to ``longest`` words that a language's documents hold ``min_count`` times or more.

    ``docs`` has ``doc_id``, ``text`` and ``lang``.  Returns ``lang, phrase,
    n_words, n`` with exact counts, whatever the sample, and for every language a
    phrase of no words that counts all its words.  A null language is ``und``;
    null and empty texts have no words.
    """
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < sample_share * 1_000_000
    docs = docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    sample, texts = stored(docs.where(drawn).drop("doc_id"), "phrase-sample"), docs.drop("doc_id")
    known = propose_phrases(sample, max(1, _CAUTION * sample_share * min_count), longest - 1)
    before, frequent = None, np.zeros_like(known)
    while True:
        counts = stored(count_around(texts, known, before, range(1, longest + 1)).where(F.col("n") >= min_count), "phrase-counts")
        frequent |= bitmap_of(counts)
        missed = counts.where("is_open")
        if missed.isEmpty():
            break
        before, known = known, known | bitmap_of(missed)
    return stored(count_texts(texts, frequent, longest).where((F.col("n") >= min_count) | (F.col("n_words") == 0)), "phrase-texts")


def _part(first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def score_phrases(frequent: DataFrame, keep: int = 2000, absorb_percent: int = 100) -> DataFrame:
    """The ``keep`` best phrases of each language among the counts of :func:`frequent_phrases`.

    A phrase scores by its weakest cut in two: how many thousand times more often
    the parts meet than they would by chance.  A phrase is left out when a longer
    one around it has at least ``absorb_percent`` of a hundred of its count.
    """
    totals = frequent.where("n_words = 0").select("lang", F.col("n").alias("total"))
    parts = frequent.where("n_words > 0").select("lang", "phrase", "n")
    phrases = frequent.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("head"), _part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("tail")
    )
    cuts = (
        cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
        .join(parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
        .join(totals, "lang")
    )
    # Decimals of 38 digits hold the products exactly.
    score = F.expr(
        "(cast(1000 AS decimal(4,0)) * cast(a AS decimal(16,0)) * cast(total AS decimal(17,0)))"
        " div (cast(l AS decimal(18,0)) * cast(r AS decimal(18,0)))"
    )
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "total")).alias("cut"))

    longer = phrases.where("n_words > 2")
    longer = longer.withColumn("size", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)))
    longer = longer.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)))
    longer = longer.groupBy("lang", _part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("a").alias("around"))
    left = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < absorb_percent * F.col("cut.a"))
    )
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("cut.a").desc(), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    return ranked.select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", F.col("cut.total").alias("n"), "cut.score"
    )


def language_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The strongest phrases of two to five words in each language's documents."""
    return score_phrases(frequent_phrases(read_table(spark, base, "documents")))
