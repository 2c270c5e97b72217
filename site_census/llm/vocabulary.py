"""Byte-level vocabularies: rank files, the split pattern, and cuts in very long texts."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import regex

# How the rank files' tokenisers split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
_STRETCH = 1 << 20


def rank_file(folder: str | None = None) -> str:
    """Path of the rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank; the rank is also the token's id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def stretches(text: str) -> Iterator[str]:
    """The text in parts of about a million characters, cut only where the split pattern always cuts.

    Between a non-space character and a single space before another non-space
    character, one match ends and the next begins.
    """
    start = 0
    while len(text) - start > _STRETCH:
        cut = regex.compile(r"(?<=\S) (?=\S)").search(text, start + _STRETCH)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text
