"""Byte-level BPE that encodes each distinct word of a corpus once.

1. Texts are split into words (pre-tokens) in *blocks* of about a million words. Each block is
   dictionary-encoded, so every position holds an index into the block's distinct words.
2. The distinct words are shuffled by word hash, and each distinct word of the corpus is encoded once.
3. The token ids are joined back to their blocks and expanded using the dictionary indices.

Dictionary encoding acts as a map-side aggregation: even the most frequent word is shuffled only
once per block, which avoids hot keys. A block's words for the same bucket are packed into one
compressed *request* row, because per-row overhead is several times the size of a word.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import cache, partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, collect_list
from xxhash import xxh128_digest

from cubbyhouse.llm.batches import (
    Batches,
    compress_all,
    decompress_all,
    chunk_by_size,
    values,
)
from cubbyhouse.llm.documents import KEY, with_document_key
from cubbyhouse.llm.splitting import Splitter, standard_splitter

BLOCK_WORDS = 1 << 20
# Cap the default bucket count so that each request still holds a few dozen words.
DEFAULT_MAX_BUCKETS = 4096
ROWS_PER_BATCH = 128
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 16 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line. Only the driver needs access to it."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    split: Splitter | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Tokenize each document and return its ``doc_id`` and token ``ids``.

    Texts are pre-tokenized with ``split``, or the standard pattern by default. No special tokens are
    added. Null or empty texts produce no ids, long texts are not truncated, and duplicate rows are
    preserved. Other columns are ignored, and empty input produces no rows. A task holds one bucket's
    distinct words in memory at a time; the number of ``buckets`` does not affect the result.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every single byte")
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    buckets = buckets or min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), DEFAULT_MAX_BUCKETS
    )
    vocabulary = spark.sparkContext.broadcast(dict(ranks))

    # Sort so that a retried task produces the same blocks.
    texts = with_document_key(docs).sortWithinPartitions(*KEY).select("doc_id", "text")
    # Blocks and requests share one shuffle that is read twice, so texts are split once and blocks are shuffled once.
    blocks_and_requests = texts.mapInArrow(
        partial(_build_blocks_and_requests, split or standard_splitter(), buckets),
        f"address binary, parts array<binary>, doc_ids array<{id_type}>",
    ).repartition("address")
    responses = (
        blocks_and_requests.sortWithinPartitions("address")
        .mapInArrow(
            partial(_encode_requests, vocabulary), "address binary, parts array<binary>"
        )
        .repartition("address")
        .groupBy("address")
        .agg(collect_list("parts").alias("answers"))
    )
    return blocks_and_requests.join(responses, "address", "left").mapInArrow(
        _reassemble_token_ids, f"doc_id {id_type}, ids array<int>"
    )


def decode(spark: SparkSession, ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """Decode an array of token ids to bytes. Null or empty arrays decode to empty bytes; an unknown id gives null.

    The id-to-bytes lookup table is only as large as the vocabulary, so it is broadcast, which avoids
    a shuffle and preserves token order. Each batch of ids is held in memory several times over, so
    this sets a small Arrow batch size on the session unless one is already configured.
    """
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    token_table = spark.sparkContext.broadcast(
        pa.record_batch(
            {
                "id": pa.array(ranks.values(), pa.int64()),
                "bytes": pa.array(ranks.keys(), pa.binary()),
            }
        )
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        decoded = []
        for start in range(0, len(id_lists), ROWS_PER_BATCH):
            chunk = id_lists[start : start + ROWS_PER_BATCH]
            chunk_ids = chunk.flatten().cast(pa.int64()).dictionary_encode()
            chunk_vocab = token_table.value.filter(
                pc.is_in(token_table.value["id"], chunk_ids.dictionary)
            )
            tokens = (
                chunk_vocab["bytes"]
                .take(pc.index_in(chunk_ids.dictionary, chunk_vocab["id"]))
                .take(chunk_ids.indices)
            )
            offsets = pc.subtract(chunk.offsets, chunk.offsets[0])
            decoded.append(
                pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
            )
        return pa.chunked_array(decoded, pa.binary()).combine_chunks()

    return arrow_udf(decode_batch, "binary")(ids)


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by merging the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

    Candidate pairs are kept in a heap, so a word of n bytes takes O(n log n) time.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    pair_heap: list[tuple[int, int, int, int]] = []

    def push_pair(start: int) -> None:
        middle = ends[start]
        if (
            start >= 0
            and middle < size
            and (rank := ranks.get(word[start : ends[middle]])) is not None
        ):
            heapq.heappush(pair_heap, (rank, start, middle, ends[middle]))

    for start in range(size - 1):
        push_pair(start)
    while pair_heap:
        _, start, middle, end = heapq.heappop(pair_heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]


def _build_blocks_and_requests(
    split: Splitter, buckets: int, texts: Batches
) -> Batches:
    """Yield each block, keyed by content hash, and one request per bucket with its words and their dictionary indices."""
    for batch in texts:
        row_offset = 0
        for parts in chunk_by_size(
            map(split, chunk_by_size(values(batch["text"]))),
            lambda part: len(part.values),
            BLOCK_WORDS,
        ):
            word_lists = pa.concat_arrays(parts)
            dict_encoded = word_lists.values.dictionary_encode()
            words, block = dict_encoded.dictionary.to_pylist(), _pack_numbers(
                word_lists.offsets, dict_encoded.indices
            )
            doc_ids = pa.ListArray.from_arrays(
                [0, len(word_lists)], batch["doc_id"].slice(row_offset, len(word_lists))
            )
            block_key = xxh128_digest(
                b"".join(
                    [*block, *_pack_strings(words), repr(doc_ids.to_pylist()).encode()]
                )
            )
            yield pa.record_batch(
                {"address": [block_key], "parts": [block], "doc_ids": doc_ids}
            )
            row_offset += len(word_lists)

            word_buckets = np.fromiter(map(crc32, words), np.int64) % buckets
            order = np.argsort(word_buckets, kind="stable")
            bucket_ids, bucket_starts = np.unique(
                word_buckets[order], return_index=True
            )
            requests = [
                [
                    block_key,
                    *_pack_numbers(word_indices),
                    *_pack_strings([words[index] for index in word_indices.tolist()]),
                ]
                for word_indices in np.split(order, bucket_starts)[1:]
            ]
            if requests:
                columns = {
                    "address": [b"%d" % bucket for bucket in bucket_ids],
                    "parts": requests,
                }
                yield pa.record_batch(
                    {**columns, "doc_ids": pa.nulls(len(requests), doc_ids.type)}
                )


def _encode_requests(vocabulary: Broadcast, rows: Batches) -> Batches:
    """Encode the words in each request and yield a response with their token ids, keyed by source block."""

    def iter_requests() -> Iterator[tuple[bytes, list[bytes]]]:
        for batch in rows:
            batch = batch.filter(batch["doc_ids"].is_null())
            yield from zip(values(batch["address"]), values(batch["parts"]))

    for _, bucket_requests in groupby(iter_requests(), itemgetter(0)):
        encode_cached = cache(
            lambda word: np.array(encode_word(word, vocabulary.value), "<i4").tobytes()
        )
        responses = (
            (
                block_key,
                [
                    word_indices,
                    *_pack_strings(
                        list(map(encode_cached, _unpack_strings(words).to_pylist()))
                    ),
                ],
            )
            for _, (block_key, word_indices, *words) in bucket_requests
        )
        for chunk in chunk_by_size(
            responses, lambda response: sum(map(len, response[1]))
        ):
            yield pa.record_batch(list(zip(*chunk)), ["address", "parts"])


def _reassemble_token_ids(rows: Batches) -> Batches:
    """Order each block's encoded words by dictionary index, then concatenate the token ids for each document."""
    for batch in rows:
        for row in np.flatnonzero(batch["doc_ids"].is_valid()):
            doc_offsets, word_indices = _unpack_numbers(batch["parts"][row].as_py())
            responses, doc_ids = (
                batch["answers"][row].as_py() or [],
                batch["doc_ids"][row].values,
            )
            response_indices = np.concatenate(
                [
                    word_indices[:0],
                    *_unpack_numbers([response[0] for response in responses]),
                ]
            )
            _, dictionary_order = np.unique(response_indices, return_index=True)
            ids = pa.chunked_array(
                [_unpack_strings(response[1:]) for response in responses], pa.binary()
            )
            ids = ids.combine_chunks().take(dictionary_order)
            for start, end in pairwise(
                [*range(0, len(doc_ids), ROWS_PER_BATCH), len(doc_ids)]
            ):
                _, byte_offsets, data = ids.take(
                    word_indices[doc_offsets[start] : doc_offsets[end]]
                ).buffers()
                offsets = (
                    np.frombuffer(byte_offsets, np.int32).take(
                        doc_offsets[start : end + 1] - doc_offsets[start]
                    )
                    // 4
                )
                id_lists = pa.ListArray.from_arrays(
                    offsets, np.frombuffer(data, "<i4", offsets[-1])
                )
                yield pa.record_batch({"doc_id": doc_ids[start:end], "ids": id_lists})


def _pack_numbers(*arrays: np.ndarray | pa.Array) -> list[bytes]:
    """Compress each array as int32, split into byte planes because small integers compress best that way."""
    return compress_all(
        [
            np.array(numbers, "<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
            for numbers in arrays
        ]
    )


def _unpack_numbers(parts: list[bytes]) -> list[np.ndarray]:
    byte_planes = (
        np.frombuffer(part, np.uint8).reshape(4, -1) for part in decompress_all(parts)
    )
    return [np.frombuffer(planes.T.tobytes(), "<i4") for planes in byte_planes]


def _pack_strings(strings: list[bytes]) -> list[bytes]:
    return _pack_numbers(np.fromiter(map(len, strings), np.int32)) + compress_all(
        [b"".join(strings)]
    )


def _unpack_strings(parts: list[bytes]) -> pa.Array:
    (lengths,), (data,) = _unpack_numbers(parts[:1]), decompress_all(parts[1:])
    offsets = np.insert(np.cumsum(lengths, dtype=np.int32), 0, 0)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
