"""Streaming BPE: consume text in chunks and emit tokens as soon as they are final.

A token is final once its word has ended or it is followed by the merge list's full lookahead, so the
encoder uses a fixed-size window regardless of text or word length. The decoder buffers only the
bytes of an incomplete character. Neither requires a shuffle; the vocabulary is broadcast.
"""

from __future__ import annotations

import codecs
import re
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Regex, normalizers, pre_tokenizers

from cubbyhouse.llm.batches import Batches, compute_offsets, chunk_by_size, values
from cubbyhouse.llm.documents import text_or_empty
from cubbyhouse.llm.merge_lists import (
    BARE_WORD_PATTERN,
    SPACE_PREFIXED_WORD_PATTERN,
    Vocabulary,
)

# Number of code points (encoding) or token ids (decoding) per input chunk.
CHUNK_SIZE = 1 << 14
# Number of bytes by which the sliding window advances over an incomplete word.
STEP_SIZE = 1 << 12
# Word cache limits. Only short words are cached, and the whole cache is cleared when it is full.
MAX_REMEMBERED_WORDS = 1 << 19
MAX_REMEMBERED_LENGTH = 32
# A word boundary depends only on this many code points at the word's start, at its end, and after it.
CONTEXT_SIZE = 2

# Sentinel rank for a token pair that has no merge rule.
_NO_MERGE = (1 << 30) - 1
_NON_LATIN_PATTERN = re.compile("[^\x00-\u02ff]")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, matching the ``tokenizers`` library without added special tokens.

    Null or empty text produces an empty array. Long texts and words are not truncated, and duplicate
    rows are preserved. Other columns are ignored, and an empty input returns no rows.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode_texts(batches: Batches) -> Batches:
        encoder = StreamingEncoder(Vocabulary(*broadcast_vocabulary.value))
        for batch in batches:
            for sub_batch, texts in _iter_sub_batches(batch, values(batch["text"])):
                encoded = [
                    b"".join(encoder.encode(_iter_chunks(text))) for text in texts
                ]
                ids = pa.ListArray.from_arrays(
                    compute_offsets(encoded) // 4,
                    np.frombuffer(b"".join(encoded), np.int32),
                )
                yield pa.record_batch({"doc_id": sub_batch["doc_id"], "ids": ids})

    text_df = docs.select("doc_id", text_or_empty().alias("text"))
    return text_df.mapInArrow(
        encode_texts,
        f"doc_id {text_df.schema['doc_id'].dataType.simpleString()}, ids array<int>",
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, readable: bool | None = None
) -> DataFrame:
    """Replace ``ids`` with decoded ``text``. Other columns pass through, except an existing ``text`` column.

    If ``readable`` is true, decode the tokens to text, with a space for each end-of-word marker and U+FFFD
    for invalid UTF-8. Otherwise, join the token names with spaces. The default depends on whether the
    tokenizer file has a decoder. Null or empty arrays decode to "", and null or unknown ids are skipped.
    """
    readable = vocabulary.has_decoder if readable is None else readable
    token_bytes = (
        vocabulary.texts
        if readable
        else [f" {name}".encode() if name else b"" for name in vocabulary.names]
    )
    broadcast_token_bytes = encoded_df.sparkSession.sparkContext.broadcast(token_bytes)

    def decode_ids(batches: Batches) -> Batches:
        decoder = StreamingDecoder(broadcast_token_bytes.value, separated=not readable)
        for batch in batches:
            id_arrays = (
                row.values.fill_null(-1).to_numpy() if row.is_valid else ()
                for row in batch["ids"]
            )
            for sub_batch, sub_batch_ids in _iter_sub_batches(batch, id_arrays):
                texts = [
                    "".join(decoder.decode(_iter_chunks(ids))) for ids in sub_batch_ids
                ]
                yield sub_batch.append_column(
                    "text", pa.array(texts, pa.string())
                ).drop_columns("ids")

    input_df = encoded_df.drop("text")
    return input_df.mapInArrow(
        decode_ids,
        StructType([*input_df.drop("ids").schema, StructField("text", StringType())]),
    )


class StreamingEncoder:
    """Encode text chunks into token ids, packed as int32 bytes, independently of the chunk boundaries.

    Between chunks it buffers a few code points and fewer bytes than the lookahead plus one token.
    The only exception is a run of combining marks, which must be buffered in full for Unicode normalization.
    """

    def __init__(self, vocabulary: Vocabulary):
        pattern = BARE_WORD_PATTERN if vocabulary.bare else SPACE_PREFIXED_WORD_PATTERN
        self._vocabulary = vocabulary
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, vocabulary.specials)) or '(?!)'})"
        )
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._pattern = regex.compile(pattern)
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", True)
        self._latin_pattern = _compile_latin_pattern(pattern)
        self._remembered: dict[str, bytes] = {}
        self._ranks = defaultdict(dict)
        self._made = dict(vocabulary.merges.values())
        for (left, right), (rank, _) in vocabulary.merges.items():
            self._ranks[left][right] = rank
        # Buffered raw text that may start a special token or combine with the next chunk.
        self._raw = ""
        # Normalized text whose words may be incomplete. Its first code points may already be in the window.
        self._undecided, self._in_window = "", 0
        # Byte-level ids of the incomplete word that have not been emitted in a final token yet.
        self._window: list[int] = []

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield the token ids finalized by each chunk, then flush the remainder."""
        max_special_len = max(map(len, self._vocabulary.specials), default=1)
        for chunk in chunks:
            *segments, tail = self._specials.split(self._raw + chunk)
            for segment, special in zip(segments[::2], segments[1::2]):
                yield self._split(segment, final=True) + array(
                    "i", [self._vocabulary.specials[special]]
                ).tobytes()
            # Avoid rescanning text that was buffered because it had no safe split point.
            scanned = 0 if segments else max(len(self._raw) - max_special_len, 0)
            split_at = next(
                (
                    i
                    for i in range(len(tail) - max_special_len, scanned, -1)
                    if not _combines(tail[i])
                ),
                0,
            )
            self._raw = tail[split_at:]
            yield self._split(tail[:split_at], final=False)
        tail, self._raw = self._raw, ""
        yield self._split(tail, final=True)

    def _split(self, raw: str, final: bool) -> bytes:
        """Encode the complete words and stream a long incomplete one, retaining only its boundary context."""
        text = self._undecided + self._normalized(raw)
        words = self._words(text)
        boundary = len(text)
        ids = []
        while (
            words
            and not final
            and text.rfind(words[-1], 0, boundary) + len(words[-1])
            >= len(text) - CONTEXT_SIZE
        ):
            boundary = text.rfind(words.pop(), 0, boundary)
        if words and self._in_window:
            ids.append(self._advance(words.pop(0)[self._in_window :], ends=True))
            self._in_window = 0
        get_cached = self._remembered.get
        ids += [get_cached(word) or self._whole_word(word) for word in words]
        tail = text[boundary:]
        if len(tail) > 3 * CONTEXT_SIZE:
            ids.append(
                self._advance(tail[self._in_window : -2 * CONTEXT_SIZE], ends=False)
            )
            tail, self._in_window = (
                tail[:CONTEXT_SIZE] + tail[-2 * CONTEXT_SIZE :],
                CONTEXT_SIZE,
            )
        self._undecided = tail
        return b"".join(ids)

    def _advance(self, fragment: str, ends: bool) -> bytes:
        """Slide the window over the next fragment of a word and return the newly finalized token ids."""
        vocabulary = self._vocabulary
        window = self._window
        data = fragment.encode()
        ids = []
        for offset in range(0, len(data), STEP_SIZE):
            window += map(
                vocabulary.inner_ids.__getitem__, data[offset : offset + STEP_SIZE]
            )
            stable_end = len(window) - vocabulary.lookahead
            if ends and offset + STEP_SIZE >= len(data):
                window[-1], stable_end = vocabulary.last_ids[data[-1]], len(window)
            tokens, token_ends = merge(window, vocabulary.merges)
            start = 0
            while start < stable_end and token_ends[start] <= stable_end:
                ids.append(tokens[start])
                start = token_ends[start]
            del window[:start]
        return array("i", ids).tobytes()

    def _whole_word(self, word: str) -> bytes:
        """Encode a complete word. Short words are cached and, having few pairs, use a linear scan instead of a heap."""
        if len(word) > MAX_REMEMBERED_LENGTH:
            return self._advance(word, ends=True)
        vocabulary = self._vocabulary
        ranks = self._ranks
        data = word.encode()
        tokens = [
            None,
            *map(vocabulary.inner_ids.__getitem__, data[:-1]),
            vocabulary.last_ids[data[-1]],
            None,
        ]
        pair_ranks = [
            ranks[left].get(right, _NO_MERGE) for left, right in pairwise(tokens)
        ]
        while (best_rank := min(pair_ranks)) != _NO_MERGE:
            i = pair_ranks.index(best_rank)
            merged = self._made[best_rank]
            del tokens[i], pair_ranks[i]
            tokens[i] = merged
            pair_ranks[i - 1], pair_ranks[i] = ranks[tokens[i - 1]].get(
                merged, _NO_MERGE
            ), ranks[merged].get(tokens[i + 1], _NO_MERGE)
        if len(self._remembered) >= MAX_REMEMBERED_WORDS:
            self._remembered.clear()
        ids = self._remembered[word] = array("i", tokens[1:-1]).tobytes()
        return ids

    def _normalized(self, text: str) -> str:
        if not self._vocabulary.bare:
            return text
        return (
            self._normalizer.normalize_str(text)
            if _NON_LATIN_PATTERN.search(text)
            else text.lower()
        )

    def _words(self, text: str) -> list[str]:
        """Split text into words. Regex engines disagree on newer Unicode, so it uses the slower ``tokenizers`` one."""
        if not (non_latin_chars := set(_NON_LATIN_PATTERN.findall(text))):
            return self._latin_pattern.findall(text)
        if any(
            unicodedata.ucd_3_2_0.category(char) == "Cn" for char in non_latin_chars
        ):
            return [word for word, _ in self._splitter.pre_tokenize_str(text)]
        return self._pattern.findall(text)


class StreamingDecoder:
    """Decode chunks of token ids into text. If ``separated`` is true, each token's first byte is the separator."""

    def __init__(self, token_bytes: list[bytes], separated: bool = False):
        # Out-of-range ids, whether negative or too large, map to the trailing empty entry.
        self._token_bytes = np.array([*token_bytes, b""], object)
        self._separated = separated

    def decode(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the text of each chunk. The incremental UTF-8 decoder buffers characters split across chunks."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        skip_bytes = int(self._separated)
        for ids in chunks:
            if data := b"".join(
                self._token_bytes[np.clip(ids, -1, len(self._token_bytes) - 1)].tolist()
            ):
                yield utf8_decoder.decode(data[skip_bytes:])
                skip_bytes = 0
        yield utf8_decoder.decode(b"", final=True)


def merge(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> tuple[list[int | None], list[int]]:
    """Apply merges by rank, leftmost first. Return the token starting at each position, if any, and its end offset."""
    count = len(symbols)
    tokens = [*symbols, None]
    ends = list(range(1, count + 2))
    prev_starts = list(range(-1, count))
    heap = [
        (rule, start)
        for start, rule in enumerate(map(merges.get, pairwise(symbols)))
        if rule
    ]
    heapify(heap)
    while heap:
        rule, start = heappop(heap)
        right = ends[start]
        if merges.get((tokens[start], tokens[right])) is rule:
            merged, end = rule[1], ends[right]
            tokens[start], tokens[right], ends[start], prev_starts[end] = (
                merged,
                None,
                end,
                start,
            )
            if rule := merges.get((tokens[prev_starts[start]], merged)):
                heappush(heap, (rule, prev_starts[start]))
            if rule := merges.get((merged, tokens[end])):
                heappush(heap, (rule, start))
    return tokens, ends


def _compile_latin_pattern(pattern: str) -> re.Pattern:
    """Compile the pattern for the faster ``re`` engine by expanding each character class over the Latin range."""
    latin_chars = "".join(map(chr, range(0x300)))
    char_class_pattern = re.compile(r"\[.*?\]|\\p\{\w\}|\\[sS]")
    return re.compile(
        char_class_pattern.sub(
            lambda match: f"[{re.escape(''.join(regex.findall(match[0], latin_chars)))}]",
            pattern,
        )
    )


def _combines(letter: str) -> bool:
    """Return whether the character may compose with the previous one: combining marks, Hangul vowels and finals."""
    return (
        unicodedata.category(letter).startswith("M") or "\u1160" <= letter <= "\u11ff"
    )


def _iter_chunks(sequence: str | np.ndarray) -> Iterator:
    return (
        sequence[offset : offset + CHUNK_SIZE]
        for offset in range(0, len(sequence), CHUNK_SIZE)
    )


def _iter_sub_batches(
    batch: pa.RecordBatch, items: Iterable
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Yield slices of a batch with their corresponding ``items`` to keep output batches small."""
    offset = 0
    for chunk in chunk_by_size(items):
        yield batch[offset : offset + len(chunk)], chunk
        offset += len(chunk)
