"""Arrow UDF and NumPy helpers for processing text in chunks that fit the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sized
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Item = TypeVar("Item")
Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 1 << 17
# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunk_by_size(
    items: Iterable[Item],
    size_fn: Callable[[Item], int] = len,
    enough: int = CHUNK_BYTES,
) -> Iterator[list[Item]]:
    """Yield chunks of consecutive items, ending each chunk once its total size reaches ``enough``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= enough:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def values(column: pa.Array) -> Iterator[Any]:
    """Lazily convert the values of an Arrow array to Python objects."""
    return (value.as_py() for value in column)


def make_batch_udf(
    function: Callable[[list], Any], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``function``, which takes a list of texts and returns one result per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(function(chunk), arrow_type)
            for chunk in chunk_by_size(values(texts))
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    apply.__name__ = function.__name__
    return arrow_udf(apply, result_type)


def make_row_udf(
    function: Callable[..., Any], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` once per row, with one argument per column."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(map(function, *map(values, columns)), arrow_type)

    apply.__name__ = function.__name__
    return arrow_udf(apply, result_type)


def compress_text(text: Column) -> Column:
    """Compress a text column before a shuffle. The shuffle codec alone would leave it nearly twice as large."""
    return make_batch_udf(compress_all, "binary")(text.cast("binary"))


def compress_all(parts: list[bytes]) -> list[bytes]:
    """Compress each part independently with Zstandard."""
    return list(map(zstandard.ZstdCompressor(level=1).compress, parts))


def decompress_all(parts: list[bytes]) -> list[bytes]:
    """Decompress the output of ``compress_all``."""
    return list(map(zstandard.ZstdDecompressor().decompress, parts))


def decompress_texts(column: pa.Array) -> Iterator[bytes]:
    """Lazily decompress the output of ``compress_text`` to UTF-8 bytes."""
    return map(zstandard.ZstdDecompressor().decompress, values(column))


def compute_offsets(parts: Iterable[Sized]) -> np.ndarray:
    """Return the start offset of each part after concatenation, followed by the total length."""
    return np.cumsum([0, *map(len, parts)])


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including ``len(data)``."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def hash_substrings(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` bytes at each offset in ``starts``. ``length`` must be at least 8."""
    uint64_windows = sliding_uint64(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 7, 8), length - 8]:
        hashes = (hashes ^ uint64_windows[starts + offset]) * HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def sliding_min(numbers: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of size ``width``, computed in log2(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        numbers = np.minimum(numbers[:-step], numbers[step:])
        current_width += step
    return numbers


def find_runs(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of equal values in a non-empty array."""
    boundaries = np.flatnonzero(numbers[1:] != numbers[:-1]) + 1
    return np.insert(boundaries, 0, 0), np.append(boundaries, len(numbers))
