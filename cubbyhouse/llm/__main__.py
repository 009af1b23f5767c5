"""Run a corpus query by name: ``python -m cubbyhouse.llm near_duplicates --source ... --output ...``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cubbyhouse.llm import queries
from cubbyhouse.session import build_session
from cubbyhouse.sources.scratch import temporary_stages

_FUNCTIONS = (
    queries.document_digests,
    queries.license_mentions,
    queries.repeated_bytes,
    queries.token_round_trip,
    queries.rule_verdicts,
    queries.packed_pieces,
    queries.near_duplicates,
    queries.secret_spans,
    queries.boilerplate_lines,
    queries.quality_scores,
    queries.spelling_variants,
    queries.streamed_token_round_trip,
    queries.dataset_manifest,
    queries.copy_findings,
)
QUERIES = {function.__name__: function for function in _FUNCTIONS}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a query, write its full result as Parquet, and clean up its intermediate tables."""
    parser = ArgumentParser(
        prog="cubbyhouse.llm", description="Prepare a text corpus on Spark."
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("--source", required=True, help="folder with documents.parquet")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--manifest", help="for copy_findings: the output of dataset_manifest"
    )
    parser.add_argument(
        "--root",
        help="for copy_findings: the published root; default: the manifest's own",
    )
    args = parser.parse_args(argv)
    query, options = QUERIES[args.name], {}
    if query is queries.copy_findings:
        if not args.manifest:
            parser.error("copy_findings needs --manifest")
        options = {"manifest": args.manifest, "root": args.root}
    spark = spark or build_session()
    with temporary_stages(spark):
        query(spark, args.source, **options).write.parquet(args.output)


if __name__ == "__main__":
    main()
