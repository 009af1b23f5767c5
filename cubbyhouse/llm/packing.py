"""Pack documents into training sequences so that similar documents are adjacent.

Each document's tokens are feature-hashed into a vector, which is projected to a few dimensions.
Documents are range-sorted by the Hilbert key of that point, concatenated and split into sequences, so
only the final sequence can be partially filled. The running token total is computed per range; the
token ids themselves are shuffled only once, in compressed form.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from cubbyhouse.llm.batches import (
    Batches,
    compress_all,
    decompress_all,
    make_batch_udf,
    chunk_by_size,
    values,
)
from cubbyhouse.llm.documents import text_or_empty
from cubbyhouse.llm.hilbert import compute_hilbert_keys
from cubbyhouse.llm.tokenizing import ID_TYPE, make_text_encoder
from cubbyhouse.operators.ordering import assign_range_slices, running_sum
from cubbyhouse.sources.scratch import materialize

CHARS_PER_BATCH = 8 << 20
HASH_BITS = 10
# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = 2048,
    dimensions: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the ids into segments of consecutive sequences.

    Returns ``doc_id``, ``start`` (within the document), ``length``, ``ids`` (little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` (zero-based) and ``offset`` (within the sequence). A null or empty text
    encodes to just ``eos_id``. Hilbert key ties are broken by id, nulls first, and duplicate rows are each
    packed. Long texts span multiple sequences. Other columns are ignored, and empty input returns no rows.
    """
    if sequence_length < 1 or not 2 <= dimensions <= 16:
        raise ValueError(
            "sequence_length must be positive and dimensions between 2 and 16"
        )
    encode = make_text_encoder(docs.sparkSession, tokenizer_path)
    compute_keys = _make_hilbert_key_fn(dimensions, seed)
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()

    def tokenize(batches: Batches) -> Batches:
        for batch in batches:
            offset = 0
            for texts in chunk_by_size(values(batch["text"]), enough=CHARS_PER_BATCH):
                for chunk in chunk_by_size(ids + eos_bytes for ids in encode(texts)):
                    token_counts = [len(ids) // ID_TYPE.itemsize for ids in chunk]
                    columns = {
                        "key": compute_keys(chunk),
                        "doc_tokens": token_counts,
                        "ids": compress_all(chunk),
                    }
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"].slice(offset, len(chunk)), **columns}
                    )
                    offset += len(chunk)

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, key long, doc_tokens long, ids binary"
    tiebreakers = {"checksum": xxhash64("ids"), "row": monotonically_increasing_id()}
    encoded = materialize(texts.mapInArrow(tokenize, schema).withColumns(tiebreakers))

    order_cols = ["key", "doc_id", "checksum", "row"]
    end_offsets = running_sum(
        assign_range_slices(encoded.drop("ids"), order_cols),
        [],
        order_cols,
        col("doc_tokens"),
        "end",
    )
    docs_with_offsets = encoded.select("row", "doc_id", "doc_tokens", "ids").join(
        end_offsets.select("row", "end"), "row"
    )
    derived_cols = {
        "begin": col("end") - col("doc_tokens"),
        "ids": make_batch_udf(decompress_all, "binary")("ids"),
    }
    return _split_at_sequence_boundaries(
        docs_with_offsets.withColumns(derived_cols), sequence_length
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate the segments from ``pack_documents`` into rows of ``sequence_id``, ``n_tokens`` and ``ids``.

    A sequence is padded to ``sequence_length`` unless its own length is a power of two.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids"))).ids
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(
            ordered_ids, lit(b""), lambda acc, segment: concat(acc, segment)
        ).alias("ids"),
    )
    padded = rpad(
        "ids",
        ID_TYPE.itemsize * sequence_length,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )


def _make_hilbert_key_fn(
    dimensions: int, seed: int
) -> Callable[[list[bytes]], np.ndarray]:
    """Return a function that maps each document's token ids to its Hilbert key.

    The projection sums integers, so keys do not depend on a machine's summation order.
    """
    projection = np.random.default_rng(seed).choice(
        [-1, 1], size=(1 << HASH_BITS, dimensions)
    )
    bits_per_dim = 63 // dimensions

    def project(ids: bytes) -> np.ndarray:
        vector = np.bincount(
            np.frombuffer(ids, ID_TYPE) * _HASH_MULTIPLIER >> 32 - HASH_BITS,
            minlength=len(projection),
        )
        return vector @ projection / np.sqrt(vector @ vector)

    def compute_keys(documents: list[bytes]) -> np.ndarray:
        points = np.array([project(ids) for ids in documents])
        unit_cube_points = (1 + points / (1 + abs(points))) / 2
        return compute_hilbert_keys(
            unit_cube_points * (1 << bits_per_dim), bits_per_dim
        )

    return compute_keys


def _split_at_sequence_boundaries(docs: DataFrame, seq_len: int) -> DataFrame:
    """Return one segment for each sequence that overlaps a document's token range ``[begin, end)``."""
    exploded = docs.withColumn(
        "sequence_id",
        explode(expr(f"sequence(begin div {seq_len}, (end - 1) div {seq_len})")),
    )
    sequence_begin = col("sequence_id") * seq_len
    segment_begin = greatest("begin", sequence_begin)
    segment_end = least("end", sequence_begin + seq_len)
    start = segment_begin - col("begin")
    length = segment_end - segment_begin
    bytes_per_id = ID_TYPE.itemsize
    return exploded.select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        substring(
            "ids",
            (bytes_per_id * start + 1).cast("int"),
            (bytes_per_id * length).cast("int"),
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (segment_begin - sequence_begin).alias("offset"),
    )
