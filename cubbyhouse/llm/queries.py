"""Queries that apply each operator to a corpus directory and return compact results for comparison and storage."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_union,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from cubbyhouse.llm import bpe, streaming_bpe
from cubbyhouse.llm.credentials import COUNTED_PATTERNS, scan_secrets
from cubbyhouse.llm.documents import read_table
from cubbyhouse.llm.fingerprints import compute_entropy_histogram, similarity_digest
from cubbyhouse.llm.licenses import distinct_labels, scan_licenses
from cubbyhouse.llm.line_templates import find_boilerplate
from cubbyhouse.llm.manifests import build_manifest, verify_copy
from cubbyhouse.llm.merge_lists import read_vocabulary
from cubbyhouse.llm.packing import pack_documents
from cubbyhouse.llm.quality_model import score_documents
from cubbyhouse.llm.quality_rules import apply_quality_rules
from cubbyhouse.llm.repeats import remove_duplicate_substrings
from cubbyhouse.llm.simhash import find_near_duplicate_groups
from cubbyhouse.llm.spelling import group_variants, extract_words

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)


def document_digests(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's similarity digest, for comparison with ``fingerprints.digest_similarity``."""
    docs = read_table(spark, source)
    return docs.select(
        "doc_id",
        similarity_digest(col("text"), compute_entropy_histogram(docs)).alias(
            "fingerprint"
        ),
    )


def repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings and hash the remaining bytes."""
    return remove_duplicate_substrings(read_table(spark, source), length=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with hashes of the token ids and the decoded text."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    return bpe.encode(read_table(spark, source), ranks).select(
        "doc_id",
        *_token_summary_columns(),
        sha2(bpe.decode(spark, col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def streamed_token_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's word-level token count, with hashes of the token ids and the decoded text."""
    vocabulary = read_vocabulary(
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    )
    encoded = streaming_bpe.encode(read_table(spark, source), vocabulary).select(
        "*", *_token_summary_columns()
    )
    return (
        streaming_bpe.decode(encoded, vocabulary)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Map each recurring word of seven or more letters to a likely correction at least ten times as frequent."""
    return group_variants(
        extract_words(read_table(spark, source), min_length=7), min_length=7
    )


def dataset_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's leaf hash, its language and corpus Merkle roots, and its inclusion proof."""
    return build_manifest(read_table(spark, source))


def copy_findings(
    spark: SparkSession, source: str, manifest: str, root: str | None = None
) -> DataFrame:
    """Classify documents as intact, altered, missing or unlisted, using a stored manifest and its published root."""
    return verify_copy(
        read_table(spark, source), spark.read.parquet(manifest), root=root
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its group at a Hamming distance of at most 2."""
    groups = find_near_duplicate_groups(
        read_table(spark, source), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def license_mentions(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's license labels and a separate summary of phrase matches, including suppressed ones."""
    phrase_matches = F.filter(
        "detections", lambda detection: detection.tier == "phrase"
    )
    return scan_licenses(read_table(spark, source)).select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches.start).alias("first_word"),
        array_max(phrase_matches.start).alias("last_word"),
        array_join(distinct_labels(phrase_matches), ",").alias("base_labels"),
        array_join(
            sort_array(array_union("labels", distinct_labels(phrase_matches))), ","
        ).alias("labels"),
        "score",
    )


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's main counts, whether it is too short or repetitive, and whether it passes all rules."""
    return apply_quality_rules(read_table(spark, source)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed", lit(["too_short", "repeated_words"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed", ",").alias("failed_rules"),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 2048-token sequences and a checksum of its token ids."""
    return pack_for_training(read_table(spark, source), tokenizer_dir).drop("ids")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``pack_documents`` with the standard vocabulary and sequence length, and checksum each chunk's token ids."""
    chunks = pack_documents(
        docs,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        END_OF_DOCUMENT_ID,
        sequence_length=2048,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Count and hash each document's spans of the most common secret kinds, and list all spans as ``kind:start:end``."""
    counted_kinds = [pattern.kind for pattern in COUNTED_PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_table(spark, source)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in counted_kinds
        ],
        sha2(format_spans(filter_spans(*counted_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def boilerplate_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines that match a recurring template from each document and report which lines were dropped."""
    return find_boilerplate(read_table(spark, source)).select(
        "doc_id",
        col("n_lines").cast("long"),
        size("dropped").cast("long").alias("n_dropped"),
        array_join(col("dropped").cast("array<string>"), ",").alias("dropped_lines"),
        "text",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels from training."""
    scores = score_documents(
        read_table(spark, source), read_training_labels(spark, source)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read the labels that are not held out for evaluation."""
    return read_table(spark, source, "labels").filter(~_is_holdout())


def _token_summary_columns() -> list[Column]:
    joined_ids = array_join(col("ids").cast("array<string>"), " ")
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
    ]


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
