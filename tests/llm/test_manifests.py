from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from cubbyhouse.llm.documents import read_table
from cubbyhouse.llm.manifests import FIELDS, build_manifest, verify_proofs, verify_copy
from cubbyhouse.llm.queries import dataset_manifest
from tests.llm.support import (
    add_edge_cases,
    assign_doc_ids,
    prose,
    sha256,
    add_clashing_columns,
)
from tests.support import to_multiset

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def leaf_of(row) -> str:
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(leaves: list[str]) -> tuple[str, list[tuple]]:
    """Return the Merkle root and each leaf's inclusion proof as (left, right) sibling hashes."""
    level, proofs, height = leaves, [() for _ in leaves], 0
    while len(level) > 1:
        for leaf_index in range(len(leaves)):
            node_index = leaf_index >> height
            proofs[leaf_index] += (
                (
                    (level[node_index - 1], None)
                    if node_index % 2
                    else (None, [*level, None][node_index + 1])
                ),
            )
        level, height = [
            sha256("".join(level[i : i + 2])) for i in range(0, len(level), 2)
        ], height + 1
    return level[0], proofs


def brute_force(rows) -> list[tuple]:
    """Return each row with its expected leaf hash, shard subroot, root and inclusion proof."""
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    shards = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    trees = [build_merkle_tree(list(map(leaf_of, shard))) for shard in shards]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees])
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for shard, (subroot, proofs), subroot_proof in zip(
            shards, trees, subroot_proofs
        )
        for row, proof in zip(shard, proofs)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column and shard sizes of one, a power of two and just above a power of two."""
    shard_sizes = {"en": 257, "de": 64, "": 1, "\uffff": 2, "\U0001f9f8": 3}
    rows = [
        (7 * i, "web", lang, i, f"text {i}")
        for lang in shard_sizes
        for i in range(shard_sizes[lang])
    ]
    edge_cases = add_edge_cases(assign_doc_ids([prose(1, 30_000)]))
    return [
        *rows,
        *[rows[0]] * 40,
        *[(doc_id, None, None, None, text) for doc_id, text in edge_cases],
    ]


def assert_equals_brute_force(manifest_df, rows):
    entries = verify_proofs(manifest_df).collect()
    actual = Counter((*entry[:4], tuple(map(tuple, entry.proof))) for entry in entries)
    assert actual == Counter((row[0], *rest) for row, *rest in brute_force(rows))
    assert all(entry.verified for entry in entries)


@pytest.mark.parametrize("tier", [2, 8])
def test_edge_cases_match_brute_force_for_any_tier(spark, many_tasks, tier):
    rows = make_edge_case_rows()
    docs_df = add_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    assert_equals_brute_force(build_manifest(docs_df, tier=tier), rows)


def test_sample_manifest_matches_brute_force(spark, sample_source):
    rows = read_table(spark, sample_source).select(*FIELDS).collect()
    assert_equals_brute_force(dataset_manifest(spark, sample_source), rows)


def test_single_leaf_is_the_merkle_root(spark):
    leaf = sha256("1:7-2:en0:" + "2:é")
    docs_df = spark.createDataFrame(
        [(7, None, "en", "", "é")], SCHEMA.replace("n_chars long", "n_chars string")
    )
    assert build_manifest(docs_df, keep=["lang"]).collect() == [
        (7, "en", leaf, leaf, leaf, [])
    ]


def test_verify_copy_detects_altered_missing_and_unlisted_rows_and_forged_leaf(spark):
    rows = [(doc_id, "web", "en", 4, "text") for doc_id in range(6)]
    # Rows 1 and 2 are deliberately corrupted, and the manifest's leaf hash is forged to match row 2.
    copy_rows = [
        rows[0],
        (1, "web", "en", 5, "text"),
        (2, "web", "en", 4, "test"),
        *rows[4:],
        (9, None, None, None, None),
    ]
    forged_leaf = when(col("doc_id") == 2, leaf_of(copy_rows[2])).otherwise(col("leaf"))
    manifest_df = build_manifest(spark.createDataFrame(rows, SCHEMA)).withColumn(
        "leaf", forged_leaf
    )
    expected = {
        0: "intact",
        1: "altered",
        2: "altered",
        3: "missing",
        4: "intact",
        5: "intact",
        9: "unlisted",
    }
    assert to_multiset(
        verify_copy(spark.createDataFrame(copy_rows, SCHEMA), manifest_df)
    ) == Counter(expected.items())


def test_empty_input_returns_no_rows(spark):
    assert (
        verify_proofs(build_manifest(spark.createDataFrame([], SCHEMA))).collect() == []
    )
