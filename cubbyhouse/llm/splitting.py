"""Pre-tokenization for byte-level BPE vocabularies."""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from cubbyhouse.llm.batches import compute_offsets

# Maps a batch of texts to an Arrow array with one list of UTF-8 encoded pre-tokens per text.
Splitter = Callable[[list[str]], pa.ListArray]

# The pre-tokenization regex of the public 50k byte-level vocabularies, and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@cache
def standard_splitter() -> Splitter:
    """Return a vectorized splitter for ``SPLIT_PATTERN`` that avoids creating a Python object per match.

    Match boundaries depend only on neighboring characters. A match starts where the character class
    changes and at the last character of a whitespace run, but not directly after a plain space. An
    apostrophe that starts a match is grouped with any contraction suffix that follows it.
    """
    class_lookup = _character_classes()

    def split(texts: list[str]) -> pa.ListArray:
        joined = "".join(texts)
        text_offsets = compute_offsets(texts)
        code_points = np.frombuffer((joined + "\0" * 3).encode("utf-32-le"), "<u4")
        classes = class_lookup.take(code_points)
        is_interior = np.ones(len(code_points), bool)
        is_interior[text_offsets] = False
        is_start = ~is_interior
        is_start[1:] |= classes[1:] != classes[:-1]
        is_last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & is_interior[1:]
        )
        is_start[:-1] |= is_last_space
        is_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & is_interior[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        data = joined.encode()
        token_offsets = np.flatnonzero(is_start[: len(joined) + 1])
        byte_offsets = np.flatnonzero(
            np.frombuffer(data + b"\0", np.uint8) >> 6 != 0b10
        )
        buffers = [
            None,
            pa.py_buffer(byte_offsets[token_offsets].astype(np.int32)),
            pa.py_buffer(data),
        ]
        pre_tokens = pa.Array.from_buffers(pa.binary(), len(token_offsets) - 1, buffers)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, text_offsets).astype(np.int32), pre_tokens
        )

    return split


def _character_classes() -> np.ndarray:
    """Build a character class lookup table from tiktoken, so it does not depend on Python's Unicode version."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for class_id, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[
            [ord(char) for char in bytes(matcher.encode_ordinary(characters)).decode()]
        ] = class_id
    return classes
