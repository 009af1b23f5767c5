"""Helpers for building small test corpora. All prose is synthetic, generated from syllables."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows

Document = tuple[int | None, str | None]

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu an er in on st".split()
STOP_WORDS = "the of and to in is that with for was".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "\n\nline\n\nline\n",
    "İSTANBUL ΣΟΦΟΣ Straße K ſ é \U0001f9f8\U0001f9f8 детский сад 幼稚園",
    "no break and\x85more\x1cspace　 \x00 nul",
    "it's they'LL we've 1234 ½ x² <|endoftext|> a≠b",
]
# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "row_id version rest document line lines position word ids score kept fingerprint spans start end "
    "length offset template copy first leader quality label statistics n run form root tree item digest leaf size key"
).split()


def prose(seed: int, words: int = 120) -> str:
    """Generate deterministic sentences and paragraphs that differ for each seed."""
    rng = random.Random(seed)
    parts, starts_sentence = [], True
    for _ in range(words):
        is_stop_word = rng.random() < 0.35
        word = (
            rng.choice(STOP_WORDS)
            if is_stop_word
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        )
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).rstrip(" ,.\n") + "."


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assign_doc_ids(texts: Iterable[str | None]) -> list[Document]:
    return list(enumerate(texts))


def make_documents_df(
    spark: SparkSession, rows: Sequence[Document], num_partitions: int = 3
) -> DataFrame:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def add_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(f"own {name}") for name in CLASHING_COLUMNS})


def add_edge_cases(rows: Sequence[Document]) -> list[Document]:
    """Return ``rows`` plus edge-case texts, a duplicate row, one ID with two texts, null IDs and extreme IDs."""
    duplicate_and_null_rows = [
        (-1, prose(901)),
        (-1, prose(901)),
        (-2, prose(902)),
        (-2, prose(903)),
        (None, prose(904)),
        (None, None),
    ]
    extreme_id_rows = [(2**63 - 1, prose(905)), (-(2**63), prose(906))]
    return [
        *rows,
        *enumerate(EDGE_CASE_TEXTS, 10_000),
        *duplicate_and_null_rows,
        *extreme_id_rows,
    ]


def assert_matches_sql(actual_df: DataFrame, docs: DataFrame, sql: str) -> None:
    """Assert that ``actual_df`` matches ``sql`` run over ``docs`` in DuckDB, comparing only the query's columns."""
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        expected = pa.table(connection.sql(sql))
    actual = actual_df.select(*expected.schema.names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
