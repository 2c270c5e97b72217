"""Token ids packed into rows of equal length for training.

Texts longer than a row are cut into full rows and a rest, losing nothing.  The
rest and all shorter texts go, longest first, each into the row with the least
room that still fits it (best-fit decreasing).  Each task packs its own texts in
bounded loads, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from site_census.llm.text import bounded_slices
from site_census.llm.vocabulary import SPLIT_PATTERN, load_ranks, rank_file, stretches
from site_census.sources.tables import read_table

# Tokens that a task gathers before it packs them.
LOAD_TOKENS = 4_000_000
PACKED = (
    "pack_id long, token_ids binary, n_tokens int, segment_ends array<int>, position_resets array<int>, "
    "doc_ids array<{kind}>, doc_offsets array<long>"
)


class RoomIndex:
    """Open rows by the room left in them: a segment tree over amounts of room, counting rows."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, room: int, row: int) -> None:
        """Note that ``row`` has this much room."""
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the room and number of the row with the least room from ``need`` up."""
        node = need + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.rows[room].pop()


def best_fit_decreasing(sizes: list[int], width: int) -> list[list[int]]:
    """Rows of item numbers; no row's sizes sum to more than ``width``, which no size exceeds."""
    rows: list[list[int]] = []
    index = RoomIndex(width)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, row = index.take(sizes[item]) or (width, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        index.put(room - sizes[item], row)
    return rows


def pack_documents(
    docs: DataFrame, ranks: dict[bytes, int], width: int = 2048, pad_id: int | None = None
) -> DataFrame:
    """Rows of ``width`` token ids over all texts of ``docs``.

    ``token_ids`` holds ``width`` little-endian ids of 16 bits (32 for larger
    vocabularies), filled up with ``pad_id`` (by default the first id that no
    token has) after ``n_tokens``.  ``segment_ends`` are the cumulative lengths
    of the row's segments from 0, ``position_resets`` where positions start over.
    ``doc_ids`` and ``doc_offsets`` name each segment's document and its first
    token's place there.  Null and empty texts have no tokens and take no room.
    """
    pad = max(ranks.values(), default=-1) + 1 if pad_id is None else pad_id
    dtype = np.dtype("<u2") if pad < 1 << 16 else np.dtype("<u4")
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)
    id_type = pa.int64() if docs.schema["doc_id"].dataType.simpleString() == "bigint" else pa.string()
    ids = docs.select(docs["doc_id"].cast("bigint" if id_type == pa.int64() else "string").alias("doc_id"), "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
        next_id = TaskContext.get().partitionId() << 33
        segments: list[tuple] = []  # document, offset there, ids
        held = 0

        def rows() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            packs = best_fit_decreasing([len(s[2]) for s in segments], width)
            for first in range(0, len(packs), 1024):
                part = packs[first : first + 1024]
                matrix = np.full((len(part), width), pad, dtype)
                ends = []
                for row, items in zip(matrix, part):
                    end = np.cumsum([0, *[len(segments[i][2]) for i in items]])
                    row[: end[-1]] = np.concatenate([segments[i][2] for i in items])
                    ends.append(end.tolist())
                yield pa.record_batch(
                    [
                        pa.array(range(next_id, next_id + len(part)), pa.int64()),
                        pa.array([row.tobytes() for row in matrix], pa.binary()),
                        pa.array([end[-1] for end in ends], pa.int32()),
                        pa.array(ends, pa.list_(pa.int32())),
                        pa.array([end[:-1] for end in ends], pa.list_(pa.int32())),
                        pa.array([[segments[i][0] for i in items] for items in part], pa.list_(id_type)),
                        pa.array([[segments[i][1] for i in items] for items in part], pa.list_(pa.int64())),
                    ],
                    names=["pack_id", "token_ids", "n_tokens", "segment_ends", "position_resets", "doc_ids", "doc_offsets"],
                )
                next_id += len(part)

        for batch in bounded_slices(batches, limit=1 << 20):
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                offset = 0
                rest = np.zeros(0, dtype)
                for part in stretches(text.as_py() or ""):
                    rest = np.concatenate([rest, coder.encode_to_numpy(part, disallowed_special=()).astype(dtype)])
                    while len(rest) >= width:
                        segments.append((doc, offset, rest[:width]))
                        offset, rest, held = offset + width, rest[width:], held + width
                    if held >= LOAD_TOKENS:
                        yield from rows()
                        segments, held = [], 0
                if len(rest):
                    segments.append((doc, offset, rest))
                    held += len(rest)
        yield from rows()

    return ids.mapInArrow(pack, PACKED.format(kind="long" if id_type == pa.int64() else "string"))


def packed_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as rows of 2,048 token ids."""
    return pack_documents(read_table(spark, base, "documents"), load_ranks(rank_file(tokenizer_dir)))
