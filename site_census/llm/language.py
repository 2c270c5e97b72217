"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  One linear classifier per bit, over
hashed byte n-grams, says whether a text's language has that bit set; the text
gets the language whose codeword loses least, so a few wrong bits do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from site_census.llm.tables import bounded_sample, fold
from site_census.llm.text import bounded_slices, text_bytes
from site_census.sources.tables import read_table

BUCKETS = 1 << 12
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Languages, their codewords (+1 and -1), and one row of weights per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """``n`` codewords of +1 and -1, chosen so that any two differ in many bits.

    Columns that put all languages on one side teach nothing and are left out.
    """
    if n < 2:
        return np.ones((n, 1))
    rng = np.random.default_rng(seed)
    bits = max(7, int(np.ceil(10 * np.log2(n))))
    best, distance = None, -1
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (n, bits))
        flat = np.abs(code.sum(axis=0)) == n
        code[0, flat] *= -1
        gaps = (bits - code @ code.T) / 2 + np.eye(n) * bits
        if gaps.min() > distance:
            best, distance = code, gaps.min()
    return best


def ngram_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs and triples in each text, lower-cased, every byte counted."""
    n = len(offsets) - 1
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    owner = np.repeat(np.arange(n, dtype=np.int64) * BUCKETS, np.diff(offsets))
    counts = np.zeros(n * BUCKETS, np.float32)
    key = low[:-1] * np.uint32(257) + low[1:]
    for width, keys in ((2, key), (3, key[:-1] * np.uint32(263) + low[2:])):
        inside = owner[: 1 - width] == owner[width - 1 :]
        slot = (keys * np.uint32(2654435761)) >> np.uint32(20)
        counts += np.bincount((owner[: 1 - width] + slot)[inside], minlength=len(counts))
    counts = counts.reshape(n, BUCKETS)
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))


def fit_languages(texts: pa.Array, langs: list[str], epochs: int = 30, seed: int = 5) -> LanguageModel:
    """Train one logistic classifier per code bit by gradient descent; each language weighs the same."""
    names = sorted(set(langs))
    code = codewords(len(names), seed)
    label = np.searchsorted(names, langs)
    weights, bias = np.zeros((code.shape[1], BUCKETS), np.float32), np.zeros(code.shape[1], np.float32)
    if not names:
        return LanguageModel([], code, weights, bias)
    features = ngram_shares(*text_bytes(texts))
    share = 1 / np.bincount(label)[label]
    rng = np.random.default_rng(seed)
    step = 8.0
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for at in np.array_split(order, max(1, len(order) // 64)):
            x, y = features[at], code[label[at]]
            pull = y / (1 + np.exp(np.clip(y * (x @ weights.T + bias), -30, 30))) * (share[at] / share[at].mean())[:, None]
            weights += step * (pull.T @ x).astype(np.float32) / len(at)
            bias += 0.1 * step * pull.mean(axis=0)
        step *= 0.9
    return LanguageModel(names, code, weights, bias)


def sample_by_language(docs: DataFrame, rows: int, most_bytes: int) -> DataFrame:
    """About ``rows`` texts in all, of any length and as many of each language, with at most ``most_bytes`` together."""
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return docs
    chance = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, rows / len(counts) / n)])
    drawn = F.pmod(F.xxhash64("doc_id", "text", F.lit(11)), F.lit(1 << 30)) < chance[F.col("lang")] * float(1 << 30)
    return bounded_sample(docs.where(drawn & (F.length("text") > 0)), 2 * rows, most_bytes, seed=11)


def _has_letter(texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    letters = np.flatnonzero(((data | 32) >= 97) & ((data | 32) <= 122))
    found = np.searchsorted(letters, offsets[1:]) > np.searchsorted(letters, offsets[:-1])
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(c.isalpha() for c in texts[int(i)].as_py())
    return found


def identify_languages(docs: DataFrame, model: LanguageModel, ambiguous_below: float = 0.6) -> DataFrame:
    """Language of each row of ``doc_id`` and ``text``, over the whole text.

    ``lang_pred`` is ``und`` with score 0 when a text is null or has no letter,
    or when the model knows no language.  ``score`` is the language's share of
    the decoded probability, and ``ambiguous`` marks those below
    ``ambiguous_below``.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in bounded_slices(batches, limit=1 << 21, rows=512):
            data, offsets = text_bytes(batch["text"])
            margins = ngram_shares(data, offsets) @ model.weights.T + model.bias
            # Loss of every bit against every codeword; a bit the text leaves open weighs little by itself.
            losses = np.logaddexp(0, -margins[:, None, :] * model.codes[None]).sum(axis=2)
            known = _has_letter(batch["text"], data, offsets) & bool(model.languages)
            if model.languages:
                odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
                best, score = losses.argmin(axis=1), 1 / odds.sum(axis=1)
            else:
                best, score = np.zeros(len(known), int), np.zeros(len(known))
            score = np.where(known, score, 0.0)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(names[np.where(known, best, len(names) - 1)], pa.string()), pa.array(score), pa.array(known & (score < ambiguous_below))],
                names=["doc_id", "lang_pred", "score", "ambiguous"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, base: str, sample_rows: int = 3000, sample_bytes: int = 32 << 20) -> DataFrame:
    """Predicted language of every document.

    Learns from about ``sample_rows`` labelled texts, of ``sample_bytes`` at most, outside fold 2 of 4;
    ``held_out`` marks the documents of that fold.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    sample = sample_by_language(docs.where(~held_out & F.col("lang").isNotNull()), sample_rows, sample_bytes).toPandas()
    sample = sample.sort_values(["doc_id", "lang", "text"])
    model = fit_languages(pa.array(sample["text"], pa.string()), sample["lang"].tolist())
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
