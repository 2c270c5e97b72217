"""Remove passages that repeat across documents, found by windows of three lines or sentences.

A unit is a sentence, or what a line has of one.  Every three consecutive units
form a window; a text of one or two units is a single window.  A window that
occurs more than once keeps its first occurrence, by document id and then by
place; the units that later occurrences cover are removed.  Overlapping windows
join, so a long repeated passage goes as a whole, also from inside a line.

Few windows repeat.  They are found by counting hashes alone, and only their places
are moved.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from site_census.llm.bitmaps import bitmap_of, in_bitmap
from site_census.llm.tables import stored
from site_census.llm.text import bounded_slices, is_space, span_hashes, text_bytes, window_hashes
from site_census.sources.tables import read_table

WINDOW_UNITS = 3
# A stop with closing quotes and brackets, and the space up to the next word of the line; Chinese
# and Japanese stops need no space.  Initials, list numbers and titles do not end a sentence.
SENTENCE_END = re.compile(
    rb"(?:[.!?]|\xe2\x80\xa6)"
    rb"(?<!^[A-Za-z0-9]\.)(?<![^A-Za-z0-9\x80-\xff][A-Za-z0-9]\.)(?<![^A-Za-z0-9\x80-\xff][\xc3-\xd4][\x80-\xbf]\.)"
    rb"(?<!\b[0-9][0-9]\.)(?<!\b(?:Mr|Ms|Dr)\.)(?<!\bMrs\.)(?<!\bProf\.)"
    rb"(?:[\"')\]]|\xe2\x80[\x99\x9d]|\xc2\xbb)*[ \t\v\f\r]+(?=\S)"
    rb"|(?:\xe3\x80\x82|\xef\xbc[\x81\x9f])(?:\xe2\x80[\x99\x9d]|\xe3\x80[\x8d\x8f])*[ \t\v\f\r]*(?=\S)"
)


def text_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Begin and end of every unit with the space around it, of its words alone, and its text's index.

    Blank lines belong to no unit.
    """
    raw = data.tobytes()
    stops = [a + m.end() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()) for m in SENTENCE_END.finditer(raw[a:b])]
    borders = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1, np.array(stops, np.int64)]))
    filled = np.flatnonzero(~is_space(data))
    at = np.searchsorted(filled, borders)
    some = np.flatnonzero(np.diff(at))
    begins = borders[some]
    return begins, borders[some + 1], filled[at[some]], filled[at[some + 1] - 1] + 1, np.searchsorted(offsets, begins, "right") - 1


def _windows(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of the windows of each width, the texts they are in, and the bytes where their units begin and the last one ends."""
    begins, ends, first, last, owner = text_units(data, offsets)
    hashes = span_hashes(data, first, last)
    units = np.minimum(np.bincount(owner, minlength=len(offsets) - 1), WINDOW_UNITS)[owner]
    for width in range(1, WINDOW_UNITS + 1):
        of = np.flatnonzero(units == width)
        found, at = window_hashes(hashes[of], owner[of], width)
        low = of[at]
        bounds = np.stack([*[begins[low + k] for k in range(width)], ends[low + width - 1]], axis=1)
        yield found, owner[low], bounds - offsets[owner[low]][:, None]


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Hash (``item``) of every window that occurs more than once in the documents' ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            found = np.concatenate([hashes for hashes, _, _ in _windows(*text_bytes(batch["text"]))])
            kinds, counts = np.unique(found, return_counts=True)
            yield pa.record_batch([pa.array(kinds.view(np.int64)), pa.array(counts.astype(np.int32))], names=["item", "n"])

    counts = docs.select("text").mapInArrow(count, "item long, n int").groupBy("item").agg(F.sum("n").alias("n"))
    return counts.where("n > 1").select("item")


def window_places(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Hash and place of each window in the bitmap ``wanted``, beside its text's ``doc_id`` and ``copy``.

    ``bounds`` are the bytes of the text where the window's units begin, and where the last one ends.
    White space at either end of a unit does not count, and blank lines are passed over.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            for found, rows, bounds in _windows(*text_bytes(batch["text"])):
                at = np.flatnonzero(in_bitmap(shared.value, found))
                rows, bounds = pa.array(rows[at]), bounds[at]
                cuts = np.arange(len(at) + 1, dtype=np.int32) * bounds.shape[1]
                yield pa.record_batch(
                    [
                        batch["doc_id"].take(rows), batch["copy"].take(rows), pa.array(found[at].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(cuts), pa.array(bounds.ravel().astype(np.int32))),
                    ],
                    names=["doc_id", "copy", "window", "bounds"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "copy", "text").mapInArrow(places, f"doc_id {kind}, copy long, window long, bounds array<int>")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc`` (a struct of the row's own columns), its remaining ``text`` and ``removed_lines``.

    ``removed_lines`` counts each sentence of a line by itself.  Every row
    stays, also when nothing of its text is left.  Null stays null, and rows
    that repeat both id and text count as one document.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id"), F.xxhash64("doc_id", "text").alias("copy"))
    texts = rows.select("doc_id", "copy", "doc.text")
    windows = stored(window_places(texts, bitmap_of(repeated_windows(texts))), "repeated-windows")
    windows = windows.select("*", F.get("bounds", F.lit(0)).alias("start"), F.element_at("bounds", -1).alias("end"))
    place = F.struct("doc_id", "copy", "start", "end")
    repeated = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("final")).where("first != final")
    # Written first, so that Spark can split a very common window over several tasks of the join.
    repeated = stored(repeated.select("window", "first"), "first-windows")
    # A later occurrence that overlaps the first one leaves the first one's units alone.
    same_text = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.copy") == F.col("copy"))
    covered = (
        windows.join(repeated, "window")
        .where(~(same_text & (F.col("first.start") == F.col("start"))))
        .select("doc_id", "copy", "bounds", F.when(same_text, F.col("first.end")).otherwise(0).alias("free"), F.posexplode("bounds").alias("k", "begin"))
        .select("doc_id", "copy", "free", "begin", F.get("bounds", F.col("k") + 1).alias("end"))
        .where("end IS NOT NULL AND begin >= free")
        .groupBy("doc_id", "copy")
        .agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("cut"))
        .select(F.col("doc_id").alias("cut_id"), F.col("copy").alias("cut_copy"), "cut")
    )
    joined = rows.join(
        covered, (F.col("copy") == F.col("cut_copy")) & F.col("doc_id").eqNullSafe(F.col("cut_id")), "left"
    )
    size, cut = F.octet_length("doc.text"), F.col("cut")
    # What lies between one removed unit and the next, before the first and after the last.
    gaps = F.transform(
        F.sequence(F.lit(0), F.size(cut)),
        lambda i: F.struct(
            F.coalesce(F.get(cut, i - 1)["end"], F.lit(0)).alias("low"), F.coalesce(F.get(cut, i)["begin"], size).alias("high")
        ),
    )
    kept = F.transform(
        F.filter(gaps, lambda g: g["low"] < g["high"]),
        lambda g: F.col("doc.text").cast("binary").substr(g["low"] + 1, g["high"] - g["low"]).cast("string"),
    )
    # Without the last unit, the space before it separates nothing.
    at_end = (F.element_at(cut, -1)["end"] == size) & ~F.col("doc.text").endswith("\n")
    return joined.select(
        "doc",
        F.when(cut.isNull(), F.col("doc.text"))
        .when(at_end, F.regexp_replace(F.array_join(kept, ""), r"\s\z", ""))
        .otherwise(F.array_join(kept, ""))
        .alias("text"),
        F.coalesce(F.size(F.array_distinct(cut["begin"])), F.lit(0)).alias("removed_lines"),
    )


def without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc.doc_id", "text", "removed_lines")
