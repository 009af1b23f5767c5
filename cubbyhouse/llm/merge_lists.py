"""Read a BPE vocabulary in the ``tokenizers`` library format and compute the lookahead its merges require."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import permutations
from pathlib import Path
from typing import NamedTuple

# The two supported pre-tokenization patterns: words keep their leading space, or all whitespace is dropped.
SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# The normalizer and pre-tokenizer steps that identify each pattern in a file. Only relevant settings are listed.
_SPACE_PREFIXED_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_BARE_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": BARE_WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

# A merge rule as (left, right, merged) token ids.
Merge = tuple[int, int, int]


class Vocabulary(NamedTuple):
    """The data needed for encoding and decoding, as plain Python values."""

    # Maps each mergeable pair of ids to (merge rank, merged id).
    merges: dict[tuple[int, int], tuple[int, int]]
    # A token is final once this many bytes of its word follow it.
    lookahead: int
    # The token id of each byte in non-final and word-final position.
    inner_ids: list[int]
    last_ids: list[int]
    # Special tokens: strings that encode to a single id wherever they appear.
    specials: dict[str, int]
    # True if text is NFC-normalized, lowercased and split by ``BARE_WORD_PATTERN``, not ``SPACE_PREFIXED_WORD_PATTERN``.
    bare: bool
    # Indexed by id: the token string in the file, and the bytes it decodes to.
    names: list[str]
    texts: list[bytes]
    # Whether the file defines a decoder. Decoding uses ``texts`` if so, and lists ``names`` otherwise.
    has_decoder: bool


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file. Executors do not need access to it. Raises ``ValueError`` if it is unsupported."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_bare = uses_bare_word_pretokenizer(config)
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    checks = {
        "model": model["type"] != "BPE"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "normalizer or pre-tokenizer": not (
            is_bare or _matches_steps(config, _SPACE_PREFIXED_STEPS)
        ),
        "decoder": config["decoder"] and config["decoder"]["type"] != "ByteLevel",
        "added token": any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        or any(
            token.startswith(prefix)
            for token, prefix in permutations(special_tokens, 2)
        ),
    }
    if unsupported := [component for component, failed in checks.items() if failed]:
        raise ValueError(f"{path} has an unsupported {' and '.join(unsupported)}")

    token_to_id = model["vocab"] | special_tokens
    suffix = model.get("end_of_word_suffix") or ""
    alphabet = _bytes_to_unicode()
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merges = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in pairs
    ]
    id_to_token = {token_id: token for token, token_id in token_to_id.items()}
    tokens = [id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)]
    byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}

    def decode_token(token: str) -> bytes:
        text = (
            token.removesuffix(suffix) + " "
            if suffix and token.endswith(suffix)
            else token
        )
        return (
            token.encode()
            if token in special_tokens
            else text.translate(byte_decoder).encode("latin-1")
        )

    return Vocabulary(
        merges={
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(merges)
        },
        lookahead=compute_required_lookahead(merges),
        inner_ids=[token_to_id[char] for char in alphabet],
        last_ids=[token_to_id[char + suffix] for char in alphabet],
        specials=special_tokens,
        bare=is_bare,
        names=tokens,
        texts=list(map(decode_token, tokens)),
        has_decoder=bool(config["decoder"]),
    )


def uses_bare_word_pretokenizer(config: dict) -> bool:
    """Return whether a tokenizer's JSON config encodes each ``BARE_WORD_PATTERN`` match independently."""
    return _matches_steps(config, _BARE_WORD_STEPS)


def compute_required_lookahead(merges: Sequence[Merge]) -> int:
    """Return the number of trailing input symbols whose tokenization can still change with more input.

    A change starts at the end and propagates left by one token whenever a merge could join that token to
    the affected one. Propagating further requires a later merge whose right token was built from that
    same token, so the longest such chain is an upper bound (Berglund and van der Merwe, "Formalizing BPE
    Tokenization"). Raises ``ValueError`` unless every merged token is produced once, before it is used.
    """
    pending = {merged for *_, merged in merges}
    left_child, token_length, lookahead = {}, {}, {}
    for left, right, merged in merges:
        if left in pending or right in pending or merged not in pending:
            raise ValueError(
                f"the merge that makes token {merged} is repeated or comes before its parts"
            )
        right_lookahead, prefix = 0, right
        while prefix is not None:
            right_lookahead = max(right_lookahead, lookahead.get(prefix, 0))
            prefix = left_child.get(prefix)
        lookahead[left] = max(
            lookahead.get(left, 0), right_lookahead + token_length.get(left, 1)
        )
        left_child[merged], token_length[merged] = left, token_length.get(
            left, 1
        ) + token_length.get(right, 1)
        pending.remove(merged)
    return max(lookahead.values(), default=0)


def _matches_steps(config: dict, expected_steps: list[dict]) -> bool:
    stages = [
        stage for stage in (config["normalizer"], config["pre_tokenizer"]) if stage
    ]
    steps = [
        step
        for stage in stages
        for step in stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    ]
    return len(steps) == len(expected_steps) and all(
        step | settings == step for step, settings in zip(steps, expected_steps)
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible in Latin-1, otherwise the next code point from U+0100."""
    invisible_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]
