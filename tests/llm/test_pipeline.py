from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from cubbyhouse.sources.scratch import materialize
from tests.llm.support import (
    add_edge_cases,
    make_documents_df,
    assign_doc_ids,
    prose,
    add_clashing_columns,
)

FOOTER = "\nSubscribe to our weekly letter for more."


def test_every_stage_takes_effect_and_clean_documents_pass_unchanged(
    spark, make_corpus
):
    # The low-quality texts and the password are synthetic.
    low_quality_texts = [
        prose(seed).upper().replace(" ", "!! ") for seed in range(100, 120)
    ]
    clean_texts = [prose(seed) for seed in range(40)]
    dirty_texts = [prose(seed) + FOOTER for seed in (50, 51, 52)]
    dirty_texts += [
        clean_texts[0],
        clean_texts[0] + FOOTER,
        prose(53) + " token=madeup",
    ]
    docs_df = make_documents_df(
        spark, assign_doc_ids([*low_quality_texts, *clean_texts, *dirty_texts])
    ).withColumn("n_chars", length("text"))
    labels_df = spark.range(60).selectExpr("id AS doc_id", "int(id >= 20) AS quality")
    corpus = make_corpus(documents=docs_df, labels=labels_df)

    cleaned_df = docs_df
    for _, stage in corpus_pipeline.STAGES[:-1]:
        cleaned_df = materialize(stage(spark, cleaned_df, corpus))
        assert cleaned_df.dtypes == docs_df.dtypes
    expected = dict(
        enumerate([*clean_texts, dirty_texts[0], prose(51), prose(52)], 20)
    ) | {65: prose(53) + " token=[REDACTED]"}
    assert sorted(cleaned_df.collect()) == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]
    assert {row.doc_id for row in corpus_pipeline.run(spark, corpus).collect()} == set(
        expected
    )


@pytest.mark.parametrize(
    "rows", [add_edge_cases([(1, prose(1, 30_000))]), []], ids=["awkward", "empty"]
)
@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, make_corpus, name, stage, rows
):
    docs_df = add_clashing_columns(make_documents_df(spark, rows)).withColumn(
        "n_chars", lit(None).cast("long")
    )
    result_df = stage(
        spark,
        docs_df,
        make_corpus(labels=spark.createDataFrame([], "doc_id long, quality int")),
    )
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    # Deduplication drops the repeated row and three of the four texts that contain no words.
    n_duplicates = 4 if rows and name == "simhash_near_dedup" else 0
    assert len(result_df.collect()) == len(rows) - n_duplicates


@pytest.mark.parametrize("rows", [add_edge_cases([]), []], ids=["awkward", "empty"])
def test_full_pipeline_handles_edge_cases_and_empty_input(spark, make_corpus, rows):
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    packed_df = corpus_pipeline.run(
        spark, make_corpus(documents=make_documents_df(spark, rows), labels=labels_df)
    )
    duplicate_ids = Counter([-1, 10_001, 10_002, None])
    actual = Counter(row.doc_id for row in packed_df.filter("start = 0").collect())
    assert actual == Counter(doc_id for doc_id, _ in rows) - duplicate_ids
