import math
import random
import zlib
from collections import Counter
from itertools import groupby, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from cubbyhouse.llm.documents import read_table
from cubbyhouse.llm.hilbert import compute_hilbert_keys
from cubbyhouse.llm.packing import pack_documents, assemble_sequences
from cubbyhouse.llm.queries import (
    WORD_TOKENIZER_FILE,
    packed_pieces,
    resolve_tokenizer_path,
)
from cubbyhouse.llm.tokenizing import make_text_encoder
from tests.llm.support import (
    add_edge_cases,
    make_documents_df,
    assign_doc_ids,
    prose,
    add_clashing_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER_FILE)


def numbers(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def reference_sort_key(ids: list[int], projection: list[list[int]]) -> int:
    """Feature-hash the tokens, apply the random projection and return the resulting point's Hilbert key."""
    bucket_counts = Counter(token * 0x9E3779B1 % 2**32 // 2**22 for token in ids)
    norm = math.sqrt(sum(count**2 for count in bucket_counts.values()))
    point = [
        sum(count * projection[bucket][axis] for bucket, count in bucket_counts.items())
        / norm
        for axis in range(4)
    ]
    return int(
        compute_hilbert_keys(
            np.array([[int((1 + x / (1 + abs(x))) * 2**14) for x in point]]), 15
        )[0]
    )


def test_pieces_match_reference_sort_and_split(spark, many_tasks, vocabulary):
    rows = add_edge_cases(
        assign_doc_ids([prose(1, 3000), *(prose(seed % 40, 30) for seed in range(60))])
    )
    encode = Tokenizer.from_file(vocabulary).encode
    projection = np.random.default_rng(0).choice([-1, 1], size=(1024, 4)).tolist()
    encoded = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    encoded.sort(
        key=lambda row: (
            reference_sort_key(row[1], projection),
            row[0] is not None,
            row[0],
        )
    )
    token_stream = [
        (doc_id, token_index, token)
        for doc_id, ids in encoded
        for token_index, token in enumerate(ids)
    ]

    actual = {
        (piece.sequence_id, piece.offset + i): (piece.doc_id, piece.start + i, token)
        for piece in pack_documents(
            make_documents_df(spark, rows), vocabulary, 1, 100
        ).collect()
        for i, token in enumerate(numbers(piece.ids))
    }
    assert actual == {
        divmod(position, 100): token for position, token in enumerate(token_stream)
    }


@pytest.mark.parametrize("dimensions, bits", [(2, 1), (2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    "file, size", [(WORD_TOKENIZER_FILE, 64), ("byte_bpe_50k.json", 2048)]
)
def test_pieces_fill_sequences_and_reassemble_into_documents(
    spark, many_tasks, file, size
):
    path = resolve_tokenizer_path(file)
    rows = add_edge_cases(
        assign_doc_ids(
            [prose(1, 30_000), "a ́b <|endoftext|>c ΑΣ Β", *map(prose, range(30))]
        )
    )
    pieces = (
        pack_documents(
            add_clashing_columns(make_documents_df(spark, rows)), path, 1, size
        )
        .sort("sequence_id", "offset")
        .collect()
    )

    reassembled, position, ids = Counter(), 0, []
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, size)
        assert 0 < piece.length == len(
            numbers(piece.ids)
        ) <= size - piece.offset and piece.start == len(ids)
        position = position + piece.length
        ids = ids + numbers(piece.ids)
        if len(ids) == piece.doc_tokens:
            reassembled[piece.doc_id, tuple(ids)] += 1
            ids = []
    encode = Tokenizer.from_file(path).encode
    assert reassembled == Counter(
        (doc_id, (*encode(text or "", add_special_tokens=False).ids, 1))
        for doc_id, text in rows
    )


def test_per_word_encoding_matches_full_text_encoding(spark, vocabulary):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(vocabulary)
    symbols = [
        *"aZé1'.,!#)<|>=\u0338\u0301Σİ \t\n\x0b\r\x1c\x85\xa0\0",
        "<|endoftext|>",
        "'s",
        "'LL",
    ]
    encode = make_text_encoder(spark, vocabulary)
    for _ in range(2):
        texts = [
            "".join(rng.choices(symbols, k=rng.randrange(10))) for _ in range(10_000)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert list(map(numbers, encode(texts))) == expected


def test_packing_clusters_documents_by_topic(spark, vocabulary):
    rng = random.Random(1)
    topics = [
        "cat dog horse mouse",
        "red green blue white",
        "bread milk salt rice",
        "rain snow wind storm",
    ]
    rows = assign_doc_ids(
        " ".join(rng.choices(topics[i % 4].split(), k=2000)) for i in range(80)
    )
    first_pieces = (
        pack_documents(make_documents_df(spark, rows), vocabulary, 1)
        .filter("start = 0")
        .sort("sequence_id", "offset")
        .collect()
    )
    assert len(list(groupby(row.doc_id % 4 for row in first_pieces))) <= 12


def test_result_is_independent_of_partitioning(spark, vocabulary):
    rows = add_edge_cases(assign_doc_ids([prose(1)] * 20))
    single_partition_df = make_documents_df(spark, rows, 1)
    multi_partition_df = make_documents_df(spark, rows[::-1], 5)
    assert to_multiset(
        pack_documents(single_partition_df, vocabulary, 1)
    ) == to_multiset(pack_documents(multi_partition_df, vocabulary, 1))


@pytest.mark.parametrize("words, last_length", [(10, 8), (11, 4), (15, 8)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, vocabulary, words, last_length
):
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, "cat " * words)]), vocabulary, 1, 8
    )
    first, last = (
        assemble_sequences(pieces_df, pad_id=7, sequence_length=8)
        .sort("sequence_id")
        .collect()
    )
    cat_token_id = numbers(first.ids)[0]
    assert (
        numbers(first.ids + last.ids)
        == ([cat_token_id] * words + [1] + [7] * 8)[: 8 + last_length]
    )


def test_sample_checksums_match_reference_tokenizer(spark, sample_source, vocabulary):
    encode = Tokenizer.from_file(vocabulary).encode
    rows = read_table(spark, sample_source).select("doc_id", "text").collect()
    ids = {
        doc_id: np.array([*encode(text, add_special_tokens=False).ids, 1], "<u4")
        for doc_id, text in rows
    }
    pieces = packed_pieces(spark, sample_source).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(make_documents_df(spark, []), vocabulary, 1).collect() == []
