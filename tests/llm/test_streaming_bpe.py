import json
import random
import tracemalloc
from collections import Counter
from itertools import repeat
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from tokenizers import Tokenizer

from cubbyhouse.llm import streaming_bpe
from cubbyhouse.llm.documents import read_table
from cubbyhouse.llm.merge_lists import read_vocabulary, compute_required_lookahead
from cubbyhouse.llm.queries import (
    WORD_TOKENIZER_FILE,
    streamed_token_round_trip,
    resolve_tokenizer_path,
)
from cubbyhouse.llm.streaming_bpe import (
    StreamingDecoder,
    StreamingEncoder,
    decode,
    encode,
    merge,
)
from tests.llm.support import (
    add_edge_cases,
    make_documents_df,
    assign_doc_ids,
    prose,
    sha256,
    add_clashing_columns,
)
from tests.support import to_multiset

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, BYTE_TOKENIZER_FILE])
def both(request):
    """Return a vocabulary and the reference Hugging Face tokenizer loaded from the same file."""
    path = resolve_tokenizer_path(request.param)
    return read_vocabulary(path), Tokenizer.from_file(path)


def encode_with_library(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_streaming(
    encoder: StreamingEncoder, text: str, chunk_size: int
) -> list[int]:
    chunks = [
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    ]
    return np.frombuffer(b"".join(encoder.encode(chunks)), "<i4").tolist()


def get_tokens_with_end_offsets(symbols, merges) -> list[tuple[int, int]]:
    tokens, end_offsets = merge(
        symbols,
        {
            (left, right): (rank, merged_id)
            for rank, (left, right, merged_id) in enumerate(merges)
        },
    )
    return [
        (token, end) for token, end in zip(tokens, end_offsets) if token is not None
    ]


def test_merge_chain_requires_full_lookahead():
    chain = [(left, left + 1, 100 + left) for left in reversed(range(9))]
    assert compute_required_lookahead(chain) == 9
    assert (
        get_tokens_with_end_offsets(list(range(9)), chain)[0]
        != get_tokens_with_end_offsets(list(range(10)), chain)[0]
    )


def test_tokens_before_lookahead_window_are_final():
    rng = random.Random(1)
    for _ in range(300):
        pairs = {}
        while len(pairs) < 8:
            pairs.setdefault(
                (rng.randrange(3 + len(pairs)), rng.randrange(3 + len(pairs))),
                3 + len(pairs),
            )
        merges, symbols = [
            (*pair, merged_id) for pair, merged_id in pairs.items()
        ], rng.choices(range(3), k=60)
        all_tokens, lookahead = get_tokens_with_end_offsets(
            symbols, merges
        ), compute_required_lookahead(merges)
        for prefix_length in range(len(symbols)):
            final_tokens = [
                token
                for token in get_tokens_with_end_offsets(
                    symbols[:prefix_length], merges
                )
                if token[1] <= prefix_length - lookahead
            ]
            assert final_tokens == all_tokens[: len(final_tokens)]


def test_rejects_out_of_order_merges_and_unsupported_normalizers(tmp_path):
    with pytest.raises(ValueError, match="before its parts"):
        compute_required_lookahead([(2, 0, 3), (0, 1, 2)])
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(WORD_TOKENIZER_FILE)).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(tokenizer_config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="unsupported normalizer"):
        read_vocabulary(str(tmp_path / "other.json"))


def test_token_ids_match_reference_for_any_chunk_size(both):
    (vocabulary, tokenizer), rng = both, random.Random(1)
    fragments = [
        *"'''srelvA1!< \n\xa0\u0301\u0323\u1112\u1161\u11abΣİ=\u0338\U0001f9f8",
        "<|endoftext|>",
        "<|start",
    ]
    fragments += ["oftext|>", " " * 9, "'" * 9, "thethething", "12345678"]
    encoder = StreamingEncoder(vocabulary)
    for _ in range(1500):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 40)))
        assert encode_streaming(
            encoder, text, rng.choice([1, 1, 2, 3, 7, 500])
        ) == encode_with_library(tokenizer, text), text


def test_encoding_matches_reference_across_unicode_code_points(both):
    vocabulary, tokenizer = both
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    assert encode_streaming(
        StreamingEncoder(vocabulary), text, 48
    ) == encode_with_library(tokenizer, text)


@pytest.mark.parametrize("letters", ["a", "aeinrst", "!.-", "детский", " "])
def test_words_much_longer_than_window_match_reference(both, letters):
    vocabulary, tokenizer = both
    text = f"so {''.join(random.Random(1).choices(letters, k=20_000))}'s end"
    assert encode_streaming(
        StreamingEncoder(vocabulary), text, 777
    ) == encode_with_library(tokenizer, text)


def test_unbounded_word_emits_tokens_incrementally_in_bounded_memory(both):
    def measure_peak_memory(n_chunks: int) -> int:
        stream = StreamingEncoder(both[0]).encode(repeat("therein" * 300))
        tracemalloc.start()
        try:
            assert all(next(stream) for _ in range(n_chunks))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    baseline_peak = measure_peak_memory(4)
    assert measure_peak_memory(40) < 1.5 * baseline_peak


def test_long_run_of_combining_marks_is_scanned_once(both):
    vocabulary, tokenizer = both
    text = "<|endoftext|>".join(["so a" + "\u0301\u0323" * 1000 + " end"] * 2)
    with patch.object(
        streaming_bpe, "_combines", wraps=streaming_bpe._combines
    ) as combines_spy:
        assert encode_streaming(
            StreamingEncoder(vocabulary), text, 100
        ) == encode_with_library(tokenizer, text)
    assert combines_spy.call_count <= len(text)


def test_decoder_buffers_multibyte_character_split_across_tokens():
    decoder = StreamingDecoder([b"a\xf0\x9f", b"\xa7", b"\xb8b"])
    assert list(decoder.decode(np.array([[0], [1], [2], [0]]))) == [
        "a",
        "",
        "\U0001f9f8b",
        "a",
        "\ufffd",
    ]


def test_edge_case_round_trip_matches_reference(spark, both):
    vocabulary, tokenizer = both
    rows = add_edge_cases(assign_doc_ids([prose(1, 30_000), "ж" * 40_000]))
    encoded_df = encode(
        add_clashing_columns(make_documents_df(spark, rows)), vocabulary
    )
    decoded_df = decode(
        encoded_df.selectExpr("*", "string(ids) AS listed", "'earlier' AS text"),
        vocabulary,
    )
    expected_ids = [
        (doc_id, encode_with_library(tokenizer, text)) for doc_id, text in rows
    ]
    assert to_multiset(decoded_df) == Counter(
        (doc_id, str(ids), tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected_ids
    )


def test_decoding_arbitrary_ids_matches_reference(spark, both):
    (vocabulary, tokenizer), rng = both, random.Random(1)
    id_lists = [
        None,
        [],
        [None, -1, 99_999, 300],
        *[rng.choices(range(400), k=9) for _ in range(200)],
    ]
    decoded_df = decode(
        spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>"),
        vocabulary,
    )
    filtered_id_lists = [
        [token_id for token_id in ids or [] if token_id not in (None, -1)]
        for ids in id_lists
    ]
    assert to_multiset(decoded_df) == Counter(
        (tokenizer.decode(ids, skip_special_tokens=False),) for ids in filtered_id_lists
    )


def test_word_tokens_can_be_decoded_to_readable_text(spark):
    vocabulary = read_vocabulary(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    encoded_df = encode(
        make_documents_df(spark, [(1, "Детский\n САД, \U0001f9f8")]), vocabulary
    )
    assert decode(encoded_df, vocabulary, readable=True).collect() == [
        (1, "детский сад , \U0001f9f8 ")
    ]


def test_sample_digests_match_reference(spark, sample_source):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    expected = Counter()
    for row in read_table(spark, sample_source).collect():
        ids = encode_with_library(tokenizer, row.text)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[
            row.doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded)
        ] += 1
    assert to_multiset(streamed_token_round_trip(spark, sample_source)) == expected


def test_empty_input_returns_no_rows(spark, both):
    assert (
        decode(encode(make_documents_df(spark, []), both[0]), both[0]).collect() == []
    )
