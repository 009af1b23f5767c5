"""Check that operators keep distinct rows separate, whatever their IDs. The secret token is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, md5

from cubbyhouse.llm.credentials import redact_secrets
from cubbyhouse.llm.line_templates import find_boilerplate
from cubbyhouse.llm.repeats import remove_duplicate_substrings
from cubbyhouse.llm.simhash import drop_near_duplicates
from tests.support import to_multiset

# These two texts collide under Spark's 32-bit hash.
SECRET = "note number 222016 token=madeup99"
PLAIN = "note number 2843 plain words here"


@pytest.mark.parametrize("ids", [(7, 7), ("a", "b")], ids=["tied numbers", "text"])
def test_hash_collision_does_not_mix_up_row_results(spark, ids):
    docs_df = spark.createDataFrame(
        list(zip(ids, [SECRET, PLAIN])), ["doc_id", "text"]
    ).coalesce(1)
    assert docs_df.select(F.hash("text")).distinct().count() == 1
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(docs_df)
    assert to_multiset(redact_secrets(docs_df)) == Counter(
        zip(ids, ["note number 222016 token=[REDACTED]", PLAIN])
    )
    deduplicated_df = remove_duplicate_substrings(docs_df, length=8).select(
        "doc_id", col("kept").cast("string")
    )
    assert to_multiset(deduplicated_df) == Counter(
        zip(ids, ["22016 token=madeup99", "843 plain words here"])
    )


def test_boilerplate_detection_counts_colliding_texts_separately(spark):
    footer = "\nSubscribe to our letter"
    texts_df = spark.range(400_000).select(
        concat(md5(col("id").cast("string")), lit(footer)).alias("text")
    )
    collisions_df = (
        texts_df.groupBy(F.hash("text"))
        .agg(F.min("text"), F.max("text"), count("*").alias("n"))
        .filter("n > 1")
    )
    docs_df = spark.createDataFrame(
        list(zip("abc", ["first" + footer, *collisions_df.first()[1:3]])),
        ["doc_id", "text"],
    )
    assert sorted(find_boilerplate(docs_df).select("doc_id", "dropped").collect()) == [
        ("a", []),
        ("b", [1]),
        ("c", [1]),
    ]
