"""Exact substring deduplication using sharded suffix arrays.

Sharding by document order would require merging every shard with every other. The data is sharded
by content instead, so only adjacent shards can share a window:

1. Each sliding window of the requested length has an *anchor*: a content-defined substring about
   half its size. Consecutive windows with the same anchor form a *passage*. If an anchor is unique
   in the corpus, so are its windows, and they can skip the passage shuffle.
2. The remaining passages are counted, range-partitioned by anchor and split into bounded shards.
3. Each shard's suffix array and longest common prefix (LCP) array give each window's occurrence count.
4. When an anchor crosses a shard boundary, however many shards it spans, its suffix array entries
   are hash-partitioned by window, and the sorted runs are merged using binary search.

Only *unique* windows are joined back to the documents. Each belongs to exactly one document, so
even a substring found in a third of the corpus is only counted and cannot skew the join. Hashes
are used to colocate candidates; equality is checked on the bytes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, shiftleft, xxhash64

from cubbyhouse.llm.batches import (
    CHUNK_BYTES,
    HASH_MULTIPLIER,
    Batches,
    compute_offsets,
    compress_text,
    decompress_texts,
    hash_substrings,
    sliding_uint64,
    chunk_by_size,
    find_runs,
    sliding_min,
    values,
)
from cubbyhouse.llm.documents import with_document_key
from cubbyhouse.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)

MERGES_PER_PARTITION = 4
# The document key is repeated for every passage, so it holds only the id and 64 bits of the digest.
KEY = ["row_id", "version"]

# A span identifies the windows of a document whose start offsets are in [start, end).
_SPAN_COLUMNS = [*KEY, "start", "end"]
_SPAN_SCHEMA = "row_id long, version long, start int, end int"
_SPAN_FIELDS = [("row_id", "<i8"), ("version", "<i8"), ("start", "<i4"), ("end", "<i4")]


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, end-exclusive) and ``kept``
    (the remaining bytes, as binary because a removal may split a character). All occurrences are
    removed, including overlapping ones, those within one document and those in duplicate rows.
    Substrings never cross document boundaries, so null, empty and short texts lose no bytes. Long
    texts are processed in full. Other columns are ignored, and empty input returns no rows. The
    result does not depend on ``shard_bytes``.
    """
    if not 16 <= 2 * length <= shard_bytes <= MAX_SHARD_BYTES:
        raise ValueError(
            f"length must be at least 8, and shard_bytes between twice that and {MAX_SHARD_BYTES}"
        )
    merges = MERGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    texts = with_document_key(docs).select(*KEY, "doc_id", col("text").cast("binary"))
    anchors = texts.mapInArrow(
        partial(_emit_anchors, length), f"anchor long, {_SPAN_SCHEMA}"
    )
    unique_anchors = _count_occurrences(
        anchors.withColumn("copies", lit(1)), "anchor"
    ).filter("copies = 1")
    texts = texts.withColumn("text", compress_text(col("text"))).join(
        _collect_spans_by_document(unique_anchors, "alone"), KEY, "left"
    )

    candidates = texts.mapInArrow(
        partial(_extract_passages, length),
        f"anchor long, passage binary, copies long, {_SPAN_SCHEMA}",
    )
    passages = _count_occurrences(candidates, "anchor", "passage")
    unique_spans = (
        passages.repartitionByRange("anchor", xxhash64("passage"))
        .sortWithinPartitions("anchor", "passage")
        .mapInArrow(
            partial(_index_shards, length, shard_bytes, merges),
            f"merge long, run binary, {_SPAN_SCHEMA}",
        )
        .repartition("merge")
        .sortWithinPartitions("merge")
        .mapInArrow(partial(_merge_shards, length), _SPAN_SCHEMA)
    )
    return texts.join(
        _collect_spans_by_document(unique_spans, "unique"), KEY, "left"
    ).mapInArrow(
        partial(_remove_duplicate_windows, length),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, "
        "spans array<struct<start: long, end: long>>, kept binary",
    )


def _count_occurrences(df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``copies`` per key. The returned span is only meaningful when the sum is 1."""
    span_aggs = [
        *(F.max(name).alias(name) for name in KEY),
        F.max(_packed_range()).alias("range"),
    ]
    counts = df.groupBy(*keys).agg(F.sum("copies").alias("copies"), *span_aggs)
    return counts.selectExpr(
        *keys,
        "copies",
        *KEY,
        "int(range >> 32) AS start",
        "int(range & 4294967295) AS end",
    )


def _collect_spans_by_document(spans: DataFrame, output_col: str) -> DataFrame:
    """Collect each document's spans into a list of packed ranges."""
    ranges = spans.select(*KEY, _packed_range().alias("range"))
    return (
        ranges.repartition(*KEY)
        .groupBy(*KEY)
        .agg(collect_list("range").alias(output_col))
    )


def _packed_range() -> Column:
    return shiftleft(col("start").cast("long"), 32) + col("end")


def _iter_passages(
    batch: pa.RecordBatch, texts: Iterator[bytes], length: int
) -> Iterator[tuple[bytes, pa.RecordBatch]]:
    """Yield chunks of text with each passage's anchor, span, batch ``row`` and ``offset`` within the chunk.

    A window's anchor is its minimizer (the eight bytes with the smallest hash), extended by about
    half a window on the side that has room.
    """
    step, extension = CHUNK_BYTES, (length - 8) // 2
    segments = (
        (row, start, text[start : start + step + length - 1])
        for row, text in enumerate(texts)
        for start in range(0, len(text) - length + 1, step)
    )
    for chunk in chunk_by_size(segments, lambda segment: len(segment[2])):
        rows, segment_starts, parts = zip(*chunk)
        data = b"".join(parts)
        bounds = compute_offsets(parts)
        positions = np.arange(len(data) - 7)
        position_mask = (1 << 24) - 1
        hashes = (sliding_uint64(data)[: len(positions)] * HASH_MULTIPLIER).view(
            np.int64
        )
        minimizer_pos = (
            sliding_min(hashes & ~position_mask | positions, length - 7) & position_mask
        )
        anchor_pos = minimizer_pos - extension * (
            minimizer_pos - positions[: len(minimizer_pos)] > extension
        )
        anchor_pos[bounds[1:-1, None] - np.arange(1, length)] = -1
        starts, ends = find_runs(anchor_pos)
        is_valid = anchor_pos[starts] >= 0
        starts, ends = starts[is_valid], ends[is_valid]
        segment_idx = np.searchsorted(bounds, starts, "right") - 1
        row, shift = (
            np.take(rows, segment_idx),
            np.take(segment_starts, segment_idx) - bounds[segment_idx],
        )
        columns = {
            "anchor": hash_substrings(data, anchor_pos[starts], extension + 8).view(
                np.int64
            ),
            **{name: batch[name].take(row) for name in KEY},
            "start": (starts + shift).astype(np.int32),
            "end": (ends + shift).astype(np.int32),
        }
        yield data, pa.record_batch({**columns, "row": row, "offset": starts})


def _emit_anchors(length: int, texts: Batches) -> Batches:
    for batch in texts:
        for _, passages in _iter_passages(batch, values(batch["text"]), length):
            yield passages.select(["anchor", *_SPAN_COLUMNS])


def _extract_passages(length: int, texts: Batches) -> Batches:
    """Yield the bytes of passages with a non-unique anchor, pre-aggregating duplicates within each chunk."""
    for batch in texts:
        unique_ranges = batch["alone"]
        unique_keys = (
            unique_ranges.value_parent_indices().to_numpy() << 32
            | unique_ranges.flatten().to_numpy() >> 32
        )
        unique_keys = np.sort(np.append(unique_keys, np.iinfo(np.int64).max))
        for data, passages in _iter_passages(
            batch, decompress_texts(batch["text"]), length
        ):
            row, offset, start, end = (
                passages[name].to_numpy() for name in ("row", "offset", "start", "end")
            )
            passage_keys = row << 32 | start
            candidate_idx = np.flatnonzero(
                unique_keys[np.searchsorted(unique_keys, passage_keys)] != passage_keys
            )
            byte_ends = offset + (end - start) + length - 1
            indices_by_passage = defaultdict(list)
            for index, byte_start, byte_end in zip(
                candidate_idx.tolist(),
                offset[candidate_idx].tolist(),
                byte_ends[candidate_idx].tolist(),
            ):
                indices_by_passage[data[byte_start:byte_end]].append(index)
            if indices_by_passage:
                deduplicated = passages.take(
                    [indices[0] for indices in indices_by_passage.values()]
                )
                columns = {
                    "passage": list(indices_by_passage),
                    "copies": [len(indices) for indices in indices_by_passage.values()],
                }
                yield pa.record_batch(
                    {
                        "anchor": deduplicated["anchor"],
                        **columns,
                        **_to_span_columns(deduplicated),
                    }
                )


def _iter_shards(
    passages: Batches, max_passages: int
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield shards of up to ``max_passages`` passages, each with its anchors that may also occur in other shards."""
    pending, boundary_anchors = None, []
    for batch in passages:
        if pending is None:
            pending = batch
            boundary_anchors = [batch["anchor"][0].as_py()]
        else:
            pending = pa.concat_batches([pending, batch])
        while len(pending) > max_passages:
            anchors = pending["anchor"].to_numpy()
            split_idx = (
                int(np.searchsorted(anchors, anchors[max_passages])) or max_passages
            )
            split_anchors = (
                [anchors[split_idx]]
                if anchors[split_idx - 1] == anchors[split_idx]
                else []
            )
            yield pending[:split_idx], boundary_anchors + split_anchors
            pending = pending[split_idx:]
            boundary_anchors = split_anchors
    if pending is not None:
        yield pending, [*boundary_anchors, pending["anchor"][-1].as_py()]


def _index_shards(
    length: int, shard_bytes: int, merges: int, passages: Batches
) -> Batches:
    """Yield each shard's confirmed unique spans, plus a sorted ``run`` of unresolved windows per merge bucket."""
    for shard, boundary_anchors in _iter_shards(passages, shard_bytes // (2 * length)):
        parts = shard["passage"].to_pylist()
        data = b"".join(parts)
        bounds = compute_offsets(parts)
        passage_idx = np.repeat(np.arange(len(parts)), np.diff(bounds))
        is_window = np.ones(len(data), bool)
        is_window[bounds[1:, None] - np.arange(1, length)] = False

        suffix_array = build_suffix_array(data)
        group_ids = np.cumsum(build_lcp_array(data, suffix_array, length) < length)
        window_mask = is_window[suffix_array]
        windows = suffix_array[window_mask]
        group_starts, _ = find_runs(group_ids[window_mask])
        counts = np.add.reduceat(
            shard["copies"].to_numpy()[passage_idx[windows]], group_starts
        )
        windows = windows[group_starts]
        needs_merge = np.isin(shard["anchor"].to_numpy(), boundary_anchors)[
            passage_idx[windows]
        ]

        is_unique = np.zeros(len(data), bool)
        is_unique[windows[(counts == 1) & ~needs_merge]] = True
        starts, ends = (
            np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
        )
        unique_spans = _build_span_records(
            shard, bounds, starts, ends, np.dtype(_SPAN_FIELDS)
        )
        yield _build_message_batch(
            shard["anchor"].to_numpy()[passage_idx[starts]] % merges,
            [None] * len(unique_spans),
            unique_spans,
        )

        windows = windows[needs_merge]
        counts = counts[needs_merge]
        if len(windows):
            buckets = (hash_substrings(data, windows, length) % merges).astype(np.int64)
            bucket_order = np.argsort(buckets, kind="stable")
            buckets, windows, counts = (
                buckets[bucket_order],
                windows[bucket_order],
                counts[bucket_order],
            )
            records = _build_span_records(
                shard, bounds, windows, windows + 1, _record_dtype(length)
            )
            records["window"] = np.ndarray(
                len(data) - length + 1, f"S{length}", data, strides=(1,)
            )[windows]
            records["copies"] = counts
            sorted_runs = (
                (buckets[start], records[start:end].tobytes())
                for start, end in zip(*find_runs(buckets))
            )
            for chunk in chunk_by_size(sorted_runs, lambda run: len(run[1])):
                yield _build_message_batch(
                    *zip(*chunk), np.zeros(len(chunk), _SPAN_FIELDS)
                )


def _merge_shards(length: int, messages: Batches) -> Batches:
    """Pass through confirmed unique spans, and merge each bucket's sorted runs to yield the windows that occur once."""
    record_dtype = _record_dtype(length)
    current_bucket = None
    merged = np.zeros(0, record_dtype)
    for batch in messages:
        yield batch.filter(batch["run"].is_null()).select(_SPAN_COLUMNS)
        batch = batch.filter(batch["run"].is_valid())
        for bucket, group in groupby(
            zip(batch["merge"].to_pylist(), values(batch["run"])), itemgetter(0)
        ):
            if bucket != current_bucket:
                yield pa.record_batch(_to_span_columns(merged[merged["copies"] == 1]))
                current_bucket, merged = bucket, merged[:0]
            merged = merge_sorted_runs(
                [merged, *(np.frombuffer(run, record_dtype) for _, run in group)]
            )
    yield pa.record_batch(_to_span_columns(merged[merged["copies"] == 1]))


def _remove_duplicate_windows(length: int, texts: Batches) -> Batches:
    """Remove the bytes of every window that is not marked as unique."""
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in texts:
        sizes, removed_spans, kept_texts = [], [], []
        for text, unique_anchor_ranges, unique_window_ranges in zip(
            decompress_texts(batch["text"]),
            values(batch["alone"]),
            values(batch["unique"]),
        ):
            span_bounds, position = [], 0
            for packed_range in [
                *sorted((unique_anchor_ranges or []) + (unique_window_ranges or [])),
                (len(text) - length + 1) << 32,
            ]:
                start, end = divmod(packed_range, 1 << 32)
                if start > position:
                    if span_bounds and position <= span_bounds[-1]:
                        span_bounds[-1] = start + length - 1
                    else:
                        span_bounds += [position, start + length - 1]
                position = end
            starts, ends = span_bounds[::2], span_bounds[1::2]
            sizes.append(len(text))
            removed_spans.append(list(zip(starts, ends)))
            kept_texts.append(
                b"".join(
                    text[byte_start:byte_end]
                    for byte_start, byte_end in zip([0, *ends], [*starts, len(text)])
                )
            )
        columns = {
            "n_bytes": sizes,
            "spans": pa.array(removed_spans, span_type),
            "kept": kept_texts,
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **columns})


def _record_dtype(length: int) -> np.dtype:
    return np.dtype([("window", f"S{length}"), ("copies", "<i8"), *_SPAN_FIELDS])


def _build_span_records(
    shard: pa.RecordBatch,
    bounds: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    record_dtype: np.dtype,
) -> np.ndarray:
    """Convert shard-relative ranges to span records with document keys and document-relative offsets."""
    passage_idx = np.searchsorted(bounds, starts, "right") - 1
    shift = shard["start"].to_numpy()[passage_idx] - bounds[passage_idx]
    spans = np.zeros(len(starts), record_dtype)
    spans["start"], spans["end"] = starts + shift, ends + shift
    for name in KEY:
        spans[name] = shard[name].to_numpy()[passage_idx]
    return spans


def _to_span_columns(spans: np.ndarray | pa.RecordBatch) -> dict[str, np.ndarray]:
    return {name: np.ascontiguousarray(spans[name]) for name in _SPAN_COLUMNS}


def _build_message_batch(
    merges: np.ndarray, sorted_runs: list[bytes | None], spans: np.ndarray
) -> pa.RecordBatch:
    columns = {
        "merge": pa.array(merges, pa.int64()),
        "run": pa.array(sorted_runs, pa.binary()),
    }
    return pa.record_batch({**columns, **_to_span_columns(spans)})
