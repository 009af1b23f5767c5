"""Pipeline that turns raw documents into packed training sequences, built on ``cubbyhouse.llm``.

Each stage takes a SparkSession, the previous stage's output and the corpus directory.
All stages except the last preserve the input columns, regardless of their names. Every stage processes
the full text, accepts nulls in any column and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from cubbyhouse.llm import quality_model
from cubbyhouse.llm.credentials import redact_secrets
from cubbyhouse.llm.documents import read_table
from cubbyhouse.llm.line_templates import drop_boilerplate
from cubbyhouse.llm.queries import pack_for_training, read_training_labels
from cubbyhouse.llm.simhash import drop_near_duplicates
from cubbyhouse.session import build_session
from cubbyhouse.sources.scratch import materialize, new_scratch_path, temporary_stages


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop documents scoring below 0.5.

    All documents are kept if there are no labels. Null text is scored as an empty string.
    Duplicate rows and rows with null or duplicate IDs are each scored on their own text.
    """
    model = quality_model.fit(
        quality_model.compute_document_statistics(docs),
        read_training_labels(spark, sf_dir),
    )
    return quality_model.drop_low_quality_documents(docs, model)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines with a recurring template from all but the first document containing it. No rows are dropped.

    Null and empty texts are unchanged, and duplicate rows get the same result. Documents are ordered
    by ID with nulls last, and ties are broken by text hash.
    """
    return drop_boilerplate(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of near-duplicates. Null and empty texts form a single cluster.

    The row with the lowest ID is kept (nulls last, ties broken by text hash). Exact duplicates collapse to one row.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their associated credential fields. No rows are dropped.

    Null and empty texts are unchanged. Duplicate rows and rows with null or duplicate IDs are redacted independently.
    """
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the segments of each sequence.

    Null or empty text produces only the end-of-document token.
    """
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, write the result to ``output_path`` and return it.

    Each stage's output is materialized in the cluster's shared scratch directory. Only the final output
    is retained, at ``output_path`` if given and in the scratch directory otherwise.
    """
    output_path = output_path or new_scratch_path(spark, "corpus")
    *cleaning_stages, packing_stage = (stage for _, stage in STAGES)
    with temporary_stages(spark):
        docs = read_table(spark, sf_dir)
        for stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        packing_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.output)
