"""Arrow text columns as numpy arrays: bytes, words and 64-bit hashes.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  These are single bytes in UTF-8, so words are
found in the raw bytes of a column without making Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 8 << 20
_WINDOW = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def bounded_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES, rows: int = 1 << 14
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice has at most ``rows`` rows and ``limit`` text bytes, or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < len(sizes):
            before = ends[first - 1] if first else 0
            stop = max(first + 1, min(first + rows, int(np.searchsorted(ends, before + limit, "right"))))
            yield batch.slice(first, stop - first)
            first = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and the offset of each text with the total at the end.  Null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def compress_texts(column: pa.Array) -> list[pa.Array]:
    """``size`` in bytes and compressed ``packed`` bytes of each text, for moving texts between tasks.  Null is empty."""
    codec = pa.Codec("zstd")
    texts = [(text.as_py() or "").encode() for text in column]
    return [pa.array([len(t) for t in texts], pa.int64()), pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())]


def decompress_texts(table: pa.Table) -> pa.Array:
    """The texts of a table with ``size`` and ``packed``."""
    codec = pa.Codec("zstd")
    rows = zip(table["packed"].to_pylist(), table["size"].to_pylist())
    return pa.array([codec.decompress(p, n, asbytes=True) if n else b"" for p, n in rows], pa.large_binary()).cast(
        pa.large_string()
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """True for the six bytes that separate words."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def runs(word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every run of true bytes; runs never cross texts."""
    begins, closes = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    first = np.unique(offsets[:-1][np.diff(offsets) > 0])
    begins[first] = word[first]
    last = first[1:] - 1
    closes[last] = word[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every word; words never cross texts."""
    return runs(~is_space(data), offsets)


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z, and all others as they are."""
    return np.where((data >= 65) & (data <= 90), data | 32, data)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``data[start:end]`` for spans in order that do not overlap.

    A polynomial in the bytes modulo 2**64: with running sums, each span costs
    one subtraction and one multiplication by an inverse power.
    """
    out = np.empty(len(starts), np.uint64)

    def powers(base: int, n: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[:1] = 1
        return np.multiply.accumulate(steps)

    size = int(min(_WINDOW, len(data))) + 1
    up, down = powers(_BASE, size), powers(pow(_BASE, -1, 1 << 64), size)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        stop = max(i + 1, int(np.searchsorted(ends, low + _WINDOW, "right")))
        high = int(ends[stop - 1])
        if high - low >= len(up):  # one span longer than the window
            up, down = powers(_BASE, high - low + 1), powers(pow(_BASE, -1, 1 << 64), high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * up[: high - low], out=sums[1:])
        a, b = starts[i:stop] - low, ends[i:stop] - low
        out[i:stop] = (sums[b] - sums[a]) * down[a]
        i = stop
    return mix(out)


def window_hashes(hashes: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``width`` consecutive words of one text, and the first word's index."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    at = np.flatnonzero(owner[:n] == owner[width - 1 :])
    return mix(total[at]), at
