"""Tokenize text on the executors with the ``tokenizers`` library."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cubbyhouse.llm.batches import chunk_by_size, values
from cubbyhouse.llm.merge_lists import uses_bare_word_pretokenizer

ID_TYPE = np.dtype("<u4")
# A worker clears its word cache once it exceeds this size.
MAX_CACHE_BYTES = 48 << 20
TRAILING_PUNCTUATION = '!"#$%&)*,.:;?'


def make_text_encoder(
    spark: SparkSession, path: str
) -> Callable[[list[str]], list[bytes]]:
    """Return an executor-side function that encodes texts as packed ``ID_TYPE`` ids, adding no special tokens.

    If the tokenizer drops whitespace and splits letters from punctuation, a text's ids are the
    concatenated ids of its words. Each worker then encodes a word once and caches it, which
    is many times faster. Larger batches need fewer cache lookups overall.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    use_word_cache = _supports_word_level_encoding(json.loads(tokenizer.to_str()))
    # A broadcast value lives as long as the worker, so the word cache persists across tasks.
    broadcast_state = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(texts: list[str]) -> list[bytes]:
        return (
            _encode_by_word(texts, *broadcast_state.value)
            if use_word_cache
            else _encode_full_texts(texts, broadcast_state.value[0])
        )

    return encode


def _supports_word_level_encoding(config: dict) -> bool:
    """Return whether words can be encoded independently. Added tokens match first, so none may span a word boundary."""
    added_tokens = [token["content"] for token in config["added_tokens"]]
    all_single_word = all(
        token.split() == [token] and not set(token) & set(TRAILING_PUNCTUATION)
        for token in added_tokens
    )
    return (
        uses_bare_word_pretokenizer(config)
        and all_single_word
        and not config["model"].get("dropout")
    )


def _encode_full_texts(texts: list[str], tokenizer: Tokenizer) -> list[bytes]:
    return [
        np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()
        for text in texts
    ]


def _encode_by_word(
    texts: list[str], tokenizer: Tokenizer, cache: dict[str, pa.Array]
) -> list[bytes]:
    word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
    words = word_lists.values.dictionary_encode()
    parts = _split_trailing_punctuation(words.dictionary).dictionary_encode()
    part_ids = _encode_words_cached(parts.dictionary, tokenizer, cache).take(
        parts.indices
    )
    word_ids = pc.binary_join(
        pa.ListArray.from_arrays(np.arange(0, len(part_ids) + 1, 2), part_ids), b""
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(word_lists.offsets, word_ids.take(words.indices)), b""
    ).to_pylist()


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into a stem and a suffix: its trailing punctuation if that follows an ASCII letter, else empty."""
    _, offsets, data = words.buffers()
    part_offsets = np.repeat(np.frombuffer(offsets, np.int32, len(words) + 1), 2)[1:]
    stems = pc.ascii_rtrim(words, TRAILING_PUNCTUATION)
    ends_in_letter = np.asarray(pc.ascii_is_alpha(pc.utf8_slice_codeunits(stems, -1)))
    part_offsets[1::2] = np.where(
        ends_in_letter,
        part_offsets[:-1:2] + np.asarray(pc.binary_length(stems)),
        part_offsets[1::2],
    )
    return pa.Array.from_buffers(
        pa.string(), len(part_offsets) - 1, [None, pa.py_buffer(part_offsets), data]
    )


def _encode_words_cached(
    words: pa.Array, tokenizer: Tokenizer, cache: dict[str, pa.Array]
) -> pa.Array:
    """Return the token ids of ``words``, which must be distinct. Cache misses are encoded and added to ``cache``."""
    if not cache or sum(column.nbytes for column in cache.values()) > MAX_CACHE_BYTES:
        cache.update(words=pa.array([""]), ids=pa.array([b""]))
    word_indices = np.asarray(pc.index_in(cache["words"], words).fill_null(-1))
    cache_indices = np.full(len(words), -1)
    cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
    new_words = words.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(word_indices) + np.arange(len(new_words))

    encoded = []
    for chunk in chunk_by_size(values(new_words), enough=1 << 13):
        encoding = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        offsets = ID_TYPE.itemsize * np.searchsorted(
            encoding.word_ids, np.arange(len(chunk) + 1)
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(np.array(encoding.ids, ID_TYPE)),
        ]
        encoded.append(pa.Array.from_buffers(pa.binary(), len(chunk), buffers))
    cache.update(
        words=pa.concat_arrays([cache["words"], new_words]),
        ids=pa.concat_arrays([cache["ids"], *encoded]),
    )
    return cache["ids"].take(cache_indices)
