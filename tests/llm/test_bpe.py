import hashlib
import random
import sys
from collections import Counter

import pytest
import regex
import tiktoken
from pyspark.sql.functions import col

from cubbyhouse.llm import bpe
from cubbyhouse.llm.documents import read_table
from cubbyhouse.llm.queries import (
    BYTE_RANKS_FILE,
    token_round_trip,
    resolve_tokenizer_path,
)
from cubbyhouse.llm.splitting import SPLIT_PATTERN, standard_splitter
from tests.llm.support import (
    add_edge_cases,
    make_documents_df,
    assign_doc_ids,
    prose,
    add_clashing_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"ab": 4, b"aa": 5}
    assert bpe.encode_word(b"abc", ranks) == [0, 3]
    assert bpe.encode_word(b"aaa", ranks) == [5, 0]


def test_split_and_merge_match_tiktoken_across_unicode(ranks, library):
    characters = [
        chr(code)
        for code in range(sys.maxunicode)
        if regex.match(r"[^\p{Cn}\p{Co}\p{Cs}]", chr(code))
    ]
    texts = [
        f"a{character}'s  {character}1"
        for character in characters[:0x3100] + characters[0x3100::7]
    ]
    for text, words in zip(texts, standard_splitter()(texts).to_pylist(), strict=True):
        assert [
            token for word in words for token in bpe.encode_word(word, ranks)
        ] == library.encode_ordinary(text)


def test_splitter_matches_reference_regex():
    rng = random.Random(1)
    symbols = [*"'' \n\tsStrevmld1é.\xa0\0\U0001f9f8", "  ", "'ll", "'re"]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(12))) for _ in range(50_000)]
    expected = [
        [word.encode() for word in regex.findall(SPLIT_PATTERN, text)] for text in texts
    ]
    assert standard_splitter()(texts).to_pylist() == expected


@pytest.mark.parametrize(
    "buckets, block_words", [(None, bpe.BLOCK_WORDS), (1, 1), (300, 1)]
)
def test_token_ids_match_tiktoken_and_round_trip(
    spark, ranks, library, monkeypatch, buckets, block_words
):
    monkeypatch.setattr(bpe, "BLOCK_WORDS", block_words)
    long_word = "".join(random.Random(1).choices("abn", k=20_000))
    rows = add_edge_cases(
        assign_doc_ids(
            [prose(1, 30_000), long_word, " " * 5000, *map(prose, range(150))]
        )
    )
    encoded = bpe.encode(
        add_clashing_columns(make_documents_df(spark, rows)), ranks, buckets=buckets
    )
    actual = encoded.withColumn(
        "decoded", bpe.decode(spark, col("ids"), ranks)
    ).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded.decode()) for row in actual
    ) == Counter(
        (doc_id, tuple(library.encode_ordinary(text or "")), text or "")
        for doc_id, text in rows
    )


def test_unknown_ids_decode_to_null(spark, ranks):
    rows = [
        ([ranks[b"a"]],),
        (None,),
        ([],),
        ([ranks[b"a"], 10**6],),
        ([None],),
        ([ranks[b"b"]],),
    ]
    ids_df = spark.createDataFrame(rows, "ids array<int>").coalesce(1)
    decoded = [
        row[0] for row in ids_df.select(bpe.decode(spark, col("ids"), ranks)).collect()
    ]
    assert decoded == [b"a", b"", b"", None, None, b"b"]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input_produces_no_token_ids(spark, ranks, rows):
    assert bpe.encode(make_documents_df(spark, rows), ranks).collect() == [
        (doc_id, []) for doc_id, _ in rows
    ]


def test_round_trip_report_matches_tiktoken_on_sample(spark, sample_source, library):
    expected = Counter()
    for doc_id, text in (
        read_table(spark, sample_source).select("doc_id", "text").collect()
    ):
        ids = library.encode_ordinary(text)
        digests = [
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        ]
        expected[(doc_id, len(ids), *digests)] += 1
    assert to_multiset(token_round_trip(spark, sample_source)) == expected
