"""Score texts with a word-pair language model smoothed by deleted interpolation.

A token's probability mixes its share among the tokens that followed the token
before it with its share among all tokens.  How much the pairs count depends on
how often the token before was seen: each frequency bucket has a weight of its
own, learned by expectation-maximisation on documents whose counts were held back.

Counting and look-up work on blocks of documents.  A block sends every distinct
token and pair once, as a 64-bit hash, to the task that owns that range of
hashes; the task adds up all blocks' counts and answers each block in the order
of its question.  A very common word is thus at most one entry a block, and no
task ever holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from site_census.llm.tables import fold, stored
from site_census.llm.text import compress_texts, decompress_texts, mix, span_hashes, text_bytes, word_spans
from site_census.sources.tables import read_table

# Text bytes in a block: one block is in a worker's memory at a time.
BLOCK_BYTES = 6_000_000
# Roles of a document: its counts make the model, set the weights, or are not learned from.
COUNTED, HELD_BACK, UNSEEN = 0, 1, 2
_END, _START = np.uint64(0xE5D), np.uint64(0x57A127)
_RATIO_STEPS = 8  # per doubling


@dataclass
class Terms:
    """Tokens of a block's texts: distinct hashes, and for each position its place among them."""

    owner: np.ndarray
    opens: np.ndarray  # True at each text's first token
    tokens: np.ndarray
    token_at: np.ndarray
    pairs: np.ndarray
    pair_at: np.ndarray

    def context_counts(self, counts: np.ndarray) -> np.ndarray:
        """How often the token before each position was seen; a text's start was seen once for each end."""
        before = np.roll(counts[self.token_at], 1)
        end = counts[np.searchsorted(self.tokens, _END)] if len(counts) else 0
        return np.where(self.opens, end, before)


def terms(texts: pa.Array) -> Terms:
    """Words, with A to Z in lower case, and one end token a text."""
    data, offsets = text_bytes(texts)
    starts, ends, owner = word_spans(data, offsets)
    low = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    sizes = np.bincount(owner, minlength=len(texts)) + 1
    flow = np.full(len(owner) + len(texts), _END)
    flow[np.arange(len(owner)) + owner] = span_hashes(low, starts, ends)
    last = np.cumsum(sizes) - 1
    opens = np.zeros(len(flow), bool)
    opens[last - sizes + 1] = True
    before = np.where(opens, _START, np.roll(flow, 1))
    tokens, token_at = np.unique(flow, return_inverse=True)
    pairs, pair_at = np.unique(mix(before * np.uint64(3) + mix(flow)), return_inverse=True)
    return Terms(np.repeat(np.arange(len(texts)), sizes), opens, tokens, token_at, pairs, pair_at)


def _planes(values: np.ndarray) -> bytes:
    """64-bit values as their number of used bytes, then all lowest bytes, all second bytes and so on."""
    used = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    rows = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)
    return bytes([used]) + rows[:, :used].T.tobytes()


def _values(planes: bytes) -> np.ndarray:
    used = planes[0]
    rows = np.zeros(((len(planes) - 1) // used, 8), np.uint8)
    rows[:, :used] = np.frombuffer(planes, np.uint8, offset=1).reshape(used, -1).T
    return rows.view("<u8").ravel()


def in_blocks(docs: DataFrame, role: Column, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``doc_id``, ``role``, compressed ``packed`` text and ``block``, and the number of blocks.

    Held-back documents have blocks of their own, so that learning the weights reads only those.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    rows = docs.select("doc_id", role.alias("role"), "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch["doc_id"], batch["role"], *compress_texts(batch["text"])], names=["doc_id", "role", "size", "packed"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    packed = rows.mapInArrow(pack, f"doc_id {kind}, role int, size long, packed binary")
    place = F.pmod(F.xxhash64("doc_id", "size"), F.lit(blocks))
    return packed.withColumn("block", F.when(F.col("role") == HELD_BACK, -1 - place).otherwise(place)), blocks


def corpus_counts(blocked: DataFrame, blocks: int) -> DataFrame:
    """Counts of every block's tokens and pairs over the whole corpus.

    One row for each ``block`` and hash range ``part``: four arrays, the counts
    among counted and held-back documents of the block's tokens and pairs in
    order of hash; and on one row of each part its number of tokens and types.
    """

    def ask(key: tuple, block: pa.Table) -> pa.Table:
        found = terms(decompress_texts(block))
        role = block["role"].to_numpy()[found.owner]
        columns: dict[str, list] = {"part": list(range(blocks))}
        for name, hashes, at in (("token", found.tokens, found.token_at), ("pair", found.pairs, found.pair_at)):
            part = ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            cut = np.searchsorted(part, np.arange(1, blocks, dtype=np.uint64))
            steps = [np.diff(h, prepend=np.uint64(0)) for h in np.split(hashes, cut)]
            columns[name] = [_planes(s) for s in steps]
            for kind in (COUNTED, HELD_BACK):
                counts = np.bincount(at[role == kind], minlength=len(hashes))
                columns[f"{name}_{kind}"] = [_planes(c) for c in np.split(counts, cut)]
        columns["block"] = [key[0].as_py()] * blocks
        return pa.table(columns, schema=pa.schema([("part", pa.int64()), *[(c, pa.binary()) for c in asked], ("block", pa.int64())]))

    def answer(key: tuple, asks: pa.Table) -> pa.Table:
        columns: dict[str, list] = {"block": asks["block"].to_pylist(), "part": asks["part"].to_pylist()}
        n = len(columns["block"])
        for name in ("token", "pair"):
            lists = [np.cumsum(_values(x), dtype=np.uint64) for x in asks[name].to_pylist()]
            cut = np.cumsum([len(x) for x in lists])[:-1]
            kinds, at = np.unique(np.concatenate(lists), return_inverse=True)
            sums = []
            for kind in (COUNTED, HELD_BACK):
                counts = np.concatenate([_values(x) for x in asks[f"{name}_{kind}"].to_pylist()])
                sums.append(np.bincount(at, weights=counts, minlength=len(kinds)).astype(np.uint64))
                columns[f"{name}_{kind}"] = [_planes(x) for x in np.split(sums[-1][at], cut)]
            if name == "token":
                both = sums[0] + sums[1]
                totals = {"counted": sums[0].sum(), "counted_types": (sums[0] > 0).sum(), "all": both.sum(), "all_types": (both > 0).sum()}
        for name, value in totals.items():
            columns[name] = [int(value)] + [0] * (n - 1)
        return pa.table(columns, schema=pa.schema([("block", pa.int64()), ("part", pa.int64()), *[(c, pa.binary()) for c in answered], *[(c, pa.int64()) for c in totals]]))

    answered = [f"{name}_{kind}" for name in ("token", "pair") for kind in (COUNTED, HELD_BACK)]
    asked = ["token", "token_0", "token_1", "pair", "pair_0", "pair_1"]
    questions = blocked.groupBy("block").applyInArrow(ask, f"part long, {', '.join(f'{c} binary' for c in asked)}, block long")
    return questions.groupBy("part").applyInArrow(
        answer,
        f"block long, part long, {', '.join(f'{c} binary' for c in answered)}, counted long, counted_types long, all long, all_types long",
    )


def _joined(answers: pa.Table, name: str) -> np.ndarray:
    """One count for each distinct token or pair of a block, from the answers of all parts."""
    parts = answers.sort_by("part")[name].to_pylist()
    return np.concatenate([_values(x) for x in parts]).astype(np.float64)


def frequency_bucket(counts: np.ndarray) -> np.ndarray:
    """0 for contexts never seen, then one bucket for each doubling."""
    return np.where(counts > 0, np.floor(np.log2(np.maximum(counts, 1))) + 1, 0).astype(np.int64)


def _shares(found: Terms, tokens: np.ndarray, pairs: np.ndarray, total: int, types: int) -> tuple[np.ndarray, ...]:
    """For each position: the pair's share of its context, the token's share of all, and how often the context was seen."""
    context = found.context_counts(tokens)
    single = (tokens[found.token_at] + 0.5) / (total + 0.5 * (types + 1))
    return pairs[found.pair_at] / np.maximum(context, 1), single, context


def fit_weights(events: list[tuple[int, float, float]], rounds: int = 200) -> np.ndarray:
    """Weight of the pair share in each frequency bucket, by expectation-maximisation.

    ``events`` are (bucket, ratio of pair share to single share, occurrences).
    Buckets without events take the weight of the next lower one.
    """
    weights = np.zeros(65)
    for bucket in range(1, 65):
        of = np.array([(r, n) for b, r, n in events if b == bucket]).reshape(-1, 2)
        weights[bucket] = weights[bucket - 1]
        if of[:, 1].sum() > 0:
            weight = 0.5
            for _ in range(rounds):
                by_pair = weight * of[:, 0] / (weight * of[:, 0] + 1 - weight)
                weight = min(float(by_pair @ of[:, 1] / of[:, 1].sum()), 1 - 1e-6)
            weights[bucket] = weight
    return weights


def score_texts(docs: DataFrame, role: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probability of every whole text, learned from the rows of ``docs`` that ``role`` marks.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in learning),
    ``train_tokens``, ``base_score`` (from single tokens, each count raised by
    one half) and ``score``.  Null and empty texts are a single end token;
    repeated rows count and are scored one by one.
    """
    blocked, blocks = in_blocks(docs, role, block_bytes)
    counts = stored(corpus_counts(blocked, blocks), "pair-counts")
    names = ["counted", "counted_types", "all", "all_types"]
    counted, counted_types, total, types = (x or 0 for x in counts.agg(*[F.sum(F.col(f"`{c}`")) for c in names]).first())

    def ratios(key: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        found = terms(decompress_texts(block))
        pair, single, context = _shares(found, _joined(answers, "token_0"), _joined(answers, "pair_0"), counted, counted_types)
        steps = np.where(pair > 0, np.round(np.log2(np.maximum(pair, 1e-300) / single) * _RATIO_STEPS), -1000).astype(np.int64)
        kinds, n = np.unique(np.stack([frequency_bucket(context), np.clip(steps, -1000, 1000)]), axis=1, return_counts=True)
        return pa.table({"bucket": kinds[0], "step": kinds[1], "n": n})

    held_back = blocked.where(F.col("role") == HELD_BACK).groupBy("block")
    events = (
        held_back.cogroup(counts.where("block < 0").groupBy("block"))
        .applyInArrow(ratios, "bucket long, step long, n long")
        .groupBy("bucket", "step")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    weights = fit_weights([(e["bucket"], 0.0 if e["step"] == -1000 else 2 ** (e["step"] / _RATIO_STEPS), e["n"]) for e in events])
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(key: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        found = terms(decompress_texts(block))
        tokens = _joined(answers, "token_0") + _joined(answers, "token_1")
        pairs = _joined(answers, "pair_0") + _joined(answers, "pair_1")
        pair, single, context = _shares(found, tokens, pairs, total, types)
        weight = weights[frequency_bucket(context)]

        def per_text(values: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(found.owner, weights=values, minlength=block.num_rows)

        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_tokens": per_text().astype(np.int64),
                "n_known": per_text(tokens[found.token_at] > 0).astype(np.int64),
                "train_tokens": np.full(block.num_rows, total, np.int64),
                "base_score": per_text(np.log10(single)),
                "score": per_text(np.log10(weight * pair + (1 - weight) * single)),
            }
        )

    return blocked.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Language-model score of every document; fold 1 of 5 is held out of learning."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    number = fold(F.col("doc_id"), 5)
    role = F.when(number == 1, UNSEEN).when(number == 0, HELD_BACK).otherwise(COUNTED)
    return score_texts(docs, role).withColumn("held_out", number == 1)
