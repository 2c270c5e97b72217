"""Byte-level BPE encoding and decoding in time linear in the text.

Merging always ends in a chain of tokens in which every two neighbours are
compatible: merging their joined bytes would give the same two tokens.  For any
prefix there is only one such chain, so it can be found directly: take the
longest token that fits after the last one, and step back where none does.
Aho-Corasick finds the tokens at every position; bytes are mapped to Latin-1
characters, since it searches in strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from site_census.llm.text import bounded_slices
from site_census.llm.vocabulary import SPLIT_PATTERN, load_ranks, rank_file, stretches
from site_census.sources.tables import read_table

# Pieces and token pairs that a worker remembers before it starts afresh.
MEMO_ENTRIES = 500_000


class BytePairs:
    """Encoder and decoder for one vocabulary.  ``pieces`` and ``pairs`` may be shared between instances."""

    def __init__(self, ranks: dict[bytes, int], memo: dict | None = None):
        memo = {} if memo is None else memo
        self.ranks = ranks
        self.tokens = memo.setdefault("tokens", {rank: token for token, rank in ranks.items()})
        self.halves = memo.setdefault("halves", {})
        self.pieces = memo.setdefault("pieces", {})
        self.pairs = memo.setdefault("pairs", {})
        if "finder" not in memo:
            finder = ahocorasick.Automaton()
            for token, rank in ranks.items():
                finder.add_word(token.decode("latin-1"), (len(token), rank))
            finder.make_automaton()
            memo["finder"] = finder
        self.finder = memo["finder"]
        self.split = regex.compile(SPLIT_PATTERN)

    def _halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge made this one."""
        if token not in self.halves:
            parts = [bytes([b]) for b in self.tokens[token]]
            while len(parts) > 2:
                best = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)))
                parts[best : best + 2] = [parts[best] + parts[best + 1]]
            self.halves[token] = self.ranks[parts[0]], self.ranks[parts[1]]
        return self.halves[token]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side.

        Merges run from low rank to high, and from left to right within a rank.
        Undoing them from the last one back shows every pair of tokens that once
        met at the border; none may have had an earlier merge of its own.
        """
        key = left << 32 | right
        if key not in self.pairs:
            a, b, before = left, right, len(self.ranks) + 1
            while True:
                joined = self.ranks.get(self.tokens[a] + self.tokens[b])
                if joined is not None and joined < before:
                    self.pairs[key] = False
                    break
                whole_a, whole_b = len(self.tokens[a]) == 1, len(self.tokens[b]) == 1
                if whole_a and whole_b:
                    self.pairs[key] = True
                    break
                if whole_b or (a > b and not whole_a):
                    before, a = a, self._halves(a)[1]
                else:
                    before, b = b + 1, self._halves(b)[0]
        return self.pairs[key]

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one match of the split pattern."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        fitting: list[list[tuple[int, int]]] = [[] for _ in piece]  # tokens by start, short to long
        for end, found in self.finder.iter(piece.decode("latin-1")):
            fitting[end + 1 - found[0]].append(found)
        out: list[int] = []
        at, dead = 0, set()
        while at < len(piece):
            while fitting[at]:
                size, token = fitting[at].pop()
                if at + size not in dead and (not out or self._compatible(out[-1], token)):
                    out.append(token)
                    at += size
                    break
            else:  # no token fits here: no chain passes this position
                dead.add(at)
                at -= len(self.tokens[out.pop()])
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, without special tokens."""
        out: list[int] = []
        for part in stretches(text):
            pieces = self.split.findall(part)
            if len(self.pieces) > MEMO_ENTRIES:
                self.pieces.clear()
            if len(self.pairs) > MEMO_ENTRIES:
                self.pairs.clear()
            for piece in set(pieces).difference(self.pieces):
                self.pieces[piece] = self.encode_piece(piece.encode())
            out.extend(chain.from_iterable(map(self.pieces.__getitem__, pieces)))
        return out

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def shared_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The rank file for all executors, with room for what each worker learns from one task to the next."""
    return spark.sparkContext.broadcast({"ranks": load_ranks(path), "memo": {}})


def encode_documents(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` of every row's whole ``text``; null is an empty text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(vocabulary.value["ranks"], vocabulary.value["memo"])
        for batch in bounded_slices(batches, limit=1 << 20):
            ids = [coder.encode(text or "") for text in batch["text"].to_pylist()]
            yield pa.record_batch(
                [batch["doc_id"], pa.array([len(x) for x in ids], pa.int64()), pa.array(ids, pa.list_(pa.int32()))],
                names=["doc_id", "n_tokens", "token_ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens long, token_ids array<int>")


def round_trip_digests(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Encode every whole text and decode its ids again, keeping digests of both in place of the data.

    ``ids_sha256`` is over the decimal ids joined by spaces, ``decoded_sha256``
    over the decoded bytes.  Null is an empty text.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(vocabulary.value["ranks"], vocabulary.value["memo"])
        decimal = {rank: str(rank) for rank in coder.tokens}
        for batch in bounded_slices(batches, limit=1 << 22):
            rows = []
            for text in batch["text"]:
                ids = coder.encode(text.as_py() or "")
                rows.append((
                    len(ids),
                    hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                    hashlib.sha256(coder.decode(ids)).hexdigest(),
                ))
            yield pa.record_batch(
                [batch["doc_id"], *[pa.array([r[i] for r in rows]) for i in range(3)]],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_tokens(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and round-trip digests of every document."""
    return round_trip_digests(
        read_table(spark, base, "documents"), shared_vocabulary(spark, rank_file(tokenizer_dir))
    )
