"""Rule-based quality checks: how far a text's make-up lies from that of its language.

Each language has two references, gathered over all its documents: the shares of
character classes, and the shares of its common words.  A text is compared with
every language and judged by the nearest, by Jensen-Shannon distance (0 for equal
shares, 1 for shares with nothing in common).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from site_census.llm.tables import stored
from site_census.llm.text import bounded_slices, mix, span_hashes, text_bytes, window_hashes, word_spans
from site_census.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
# Character classes: lower case, upper case, digits, white space, sentence marks, symbols, other ASCII, beyond ASCII.
CLASSES = 8
# A word is common when it makes up at least this share of its language's words.
COMMON_SHARE = 0.002


def _class_table() -> np.ndarray:
    table = np.full(256, 6, np.uint8)
    for i, chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\v\f\r", b".,;:!?'\"-()", SYMBOLS)):
        table[list(chars)] = i
    table[0x80:0xC0] = CLASSES  # continuation bytes: part of the character before
    table[0xC0:] = 7
    return table


def _histogram(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Characters of each class in each text."""
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n, dtype=np.int64) * (CLASSES + 1), np.diff(offsets))
    return np.bincount(owner + _class_table()[data], minlength=n * (CLASSES + 1)).reshape(n, -1)[:, :CLASSES]


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice and language, how often each word (by hash) and each character class (by number) occurs."""
    for batch in bounded_slices(batches):
        data, offsets = text_bytes(batch["text"])
        langs = batch["lang"].dictionary_encode()
        of = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        starts, ends, owner = word_spans(data, offsets)
        words = span_hashes(data, starts, ends)
        classes = _histogram(data, offsets)
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            kinds, counts = np.unique(words[of[owner] == i], return_counts=True)
            totals = classes[of == i].sum(axis=0)
            yield pa.record_batch(
                [
                    pa.array([lang] * (len(kinds) + CLASSES), pa.string()),
                    pa.array([False] * len(kinds) + [True] * CLASSES),
                    pa.array(np.concatenate([kinds.view(np.int64), np.arange(CLASSES)])),
                    pa.array(np.concatenate([counts, totals])),
                ],
                names=["lang", "is_class", "item", "n"],
            )


def language_references(docs: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Per language: name, shares of character classes, hashes of its common words and their shares.

    Counted over every row of ``text`` and non-null ``lang``.  At most
    ``1 / COMMON_SHARE`` words a language can be common, so the result is small.
    """
    counts = (
        docs.where("lang IS NOT NULL")
        .select("text", "lang")
        .mapInArrow(_grams, "lang string, is_class boolean, item long, n long")
        .groupBy("lang", "is_class", "item")
        .agg(F.sum("n").alias("n"))
    )
    counts = stored(counts, "language-counts")
    totals = counts.groupBy("lang", "is_class").agg(F.sum("n").alias("total"))
    common = counts.join(F.broadcast(totals), ["lang", "is_class"]).where(F.col("is_class") | (F.col("n") >= COMMON_SHARE * F.col("total")))
    rows = common.toPandas()
    out = []
    for lang, part in rows.groupby("lang"):
        classes = np.zeros(CLASSES)
        of_class = part[part.is_class]
        classes[of_class.item] = of_class.n / max(1, of_class.n.sum())
        words = part[~part.is_class].sort_values("item", key=lambda x: x.to_numpy().view(np.uint64))
        out.append((lang, classes, words.item.to_numpy().view(np.uint64), (words.n / words.total).to_numpy()))
    return out


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, to base 2, between each row of shares ``p`` and ``q``."""
    m = (p + q) / 2

    def divergence(a: np.ndarray) -> np.ndarray:
        return np.sum(np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(m > 0, m, 1)), 0), axis=-1)

    return np.sqrt(np.clip((divergence(p) + divergence(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def _repeats(keys: np.ndarray) -> np.ndarray:
    """How often each key occurs in all, key by key."""
    _, back, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[back]


def text_measures(column: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts per text, its character classes, and the hash and text index of every word."""
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    starts, ends, owner = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    classes = _histogram(data, offsets)
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))  # keeps the texts' windows and lines apart

    windows, at = window_hashes(words, owner, 3)
    again = at[_repeats(windows ^ salt[owner[at]]) > 1] if len(at) else at
    repeated = np.zeros(len(words), bool)
    for k in range(3):
        repeated[again + k] = True

    breaks = np.flatnonzero(data == 10)
    first = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
    first = first[first < len(data)]
    line_of = np.searchsorted(first, starts, "right") - 1
    first = first[np.unique(line_of)]  # lines with a word
    text_ends = offsets[np.searchsorted(offsets, first, "right")]
    stop = np.searchsorted(breaks, first)
    line_ends = np.minimum(text_ends, np.append(breaks, len(data))[stop])
    line_owner = np.searchsorted(offsets, first, "right") - 1
    lines = span_hashes(data, first, line_ends) ^ salt[line_owner]
    _, once = np.unique(lines, return_index=True)
    later = np.ones(len(lines), bool)
    later[once] = False

    def count(owners: np.ndarray) -> np.ndarray:
        return np.bincount(owners, minlength=n)

    return (
        {
            "n_words": count(owner),
            "word_chars": classes.sum(axis=1) - classes[:, 3],
            "n_symbols": classes[:, 5],
            "n_dup_lines": count(line_owner[later]),
            "n_repeat_words": count(owner[repeated]),
        },
        classes,
        words,
        owner,
    )


def score_divergence(
    docs: DataFrame,
    references: list[tuple[str, np.ndarray, np.ndarray, np.ndarray]],
    max_class_distance: float = 0.3,
    max_word_distance: float = 0.42,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Judge each row of ``doc_id`` and ``text``; see :func:`quality_verdicts` for the columns.

    Null and empty texts have no words and fail the length rule.  A language
    whose distances are both within bounds vouches for a text; without any
    reference the distances are null and only the length and repetition rules count.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            counts, classes, words, owner = text_measures(batch["text"])
            n = batch.num_rows
            shares = classes / np.maximum(1, classes.sum(axis=1, keepdims=True))
            best = np.full(n, np.inf)
            near = np.full((n, 2), np.nan)
            for _, class_shares, common, common_shares in references:
                at = np.searchsorted(common, words)
                at[at == len(common)] = 0
                at = np.where(common[at] == words, at, len(common)) if len(common) else np.zeros(len(words), np.int64)
                width = len(common) + 1  # the last place holds all other words
                seen = np.bincount(owner * width + at, minlength=n * width).reshape(n, width)
                seen = seen / np.maximum(1, seen.sum(axis=1, keepdims=True))
                pair = np.stack(
                    [js_distance(shares, class_shares), js_distance(seen, np.append(common_shares, 1 - common_shares.sum()))], axis=1
                )
                worst = np.maximum(pair[:, 0] / max_class_distance, pair[:, 1] / max_word_distance)
                near[worst < best] = pair[worst < best]
                best = np.minimum(best, worst)
            failed = (counts["n_words"] < min_words) | (
                100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
            )
            kept = ~failed & ((best <= 1) | (not references))
            yield pa.record_batch(
                [batch["doc_id"], *[pa.array(x.astype(np.int64)) for x in counts.values()], pa.array(failed), pa.array(kept)]
                + [pa.array(near[:, i], from_pandas=True) for i in range(2)],
                names=["doc_id", *counts, "base_failed", "kept", "class_distance", "word_distance"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        judge,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, class_distance double, word_distance double",
    )


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict for every document.

    ``base_failed`` marks texts that are too short or mostly repeated three-word
    windows; ``kept`` is false for those and for texts unlike every language.
    """
    docs = read_table(spark, base, "documents")
    return score_divergence(docs, language_references(docs))
