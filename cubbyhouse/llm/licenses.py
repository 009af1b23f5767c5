"""Detect license statements using ordered signature rules.

A single Aho-Corasick pass finds the keywords in a text, and only the rules for those keywords are
evaluated. When detections overlap, the more specific one takes precedence: "CC BY-NC" over the "CC BY"
inside it, and "not licensed under the GPL" over both. The corpus is scanned once, without a shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    inline,
    lit,
    sort_array,
)

from cubbyhouse.llm.batches import compute_offsets, make_row_udf

RULES_FILE = Path(__file__).with_name("license_rules.txt")

# Lowercase ASCII letters and replace non-alphanumeric ASCII with spaces. Other bytes are unchanged.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_DETECTION_SCHEMA = "struct<start: long, end: long, label: string, tier: string, confidence: double, suppressed: boolean>"


class LicenseRule(NamedTuple):
    """A rule whose ``pattern`` matches whole words. Every match, padded with spaces, must contain ``keyword``."""

    label: str
    keyword: str
    pattern: str
    tier: str
    priority: int
    confidence: float


def read_rules(path: str | Path = RULES_FILE) -> list[LicenseRule]:
    """Read license rules in file order. The format is documented in the default rules file."""
    rules = []
    for line in Path(path).read_text(encoding="utf-8").splitlines():
        if line.startswith("["):
            tier, priority, confidence = line.strip("[]").split()
        elif line and not line.startswith("#"):
            label, keyword, pattern = line.split(maxsplit=2)
            rules.append(
                LicenseRule(
                    label,
                    keyword.replace("_", " "),
                    pattern,
                    tier,
                    int(priority),
                    float(confidence),
                )
            )
    return rules


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, all ``detections``, and the ``labels`` and top ``score`` of unsuppressed ones.

    Spans are zero-based word offsets with an exclusive end. A detection is suppressed if it overlaps
    an unsuppressed detection of higher priority or is contained in one of equal priority. For identical
    spans, the earlier rule wins. Zero-confidence rules only suppress other detections.

    Null or empty texts have no words or labels and score 0. Texts are not truncated, and duplicate
    rows are preserved. Other columns are ignored, and empty input produces no rows.
    """
    rules = list(rules or read_rules())
    rules_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        rules_by_keyword[rule.keyword].append(rule_index)
    automaton = ahocorasick.Automaton()
    for keyword, rule_indices in rules_by_keyword.items():
        automaton.add_word(keyword, rule_indices)
    automaton.make_automaton()
    patterns = [re.compile(f" (?:{rule.pattern})(?= )") for rule in rules]

    def detect(text: bytes | None) -> tuple[int, list[tuple]]:
        words = (text or b"").translate(_NORMALIZATION_TABLE).split()
        normalized = b" ".join([b"", *words, b""]).decode(errors="replace")
        candidate_rules = {
            rule_index
            for _, rule_indices in automaton.iter(normalized)
            for rule_index in rule_indices
        }
        matches = [
            (*match.span(), rule_index)
            for rule_index in candidate_rules
            for match in patterns[rule_index].finditer(normalized)
        ]
        if not matches:
            return len(words), []
        space_offsets = compute_offsets(normalized[1:-1].split(" ")) + np.arange(
            len(words) + 1
        )
        word_spans = [
            (*space_offsets.searchsorted([start, end]).tolist(), rule_index)
            for start, end, rule_index in matches
        ]
        return len(words), _resolve_matches(word_spans, rules)

    scan_result = make_row_udf(
        detect, f"struct<n_words: long, detections: array<{_DETECTION_SCHEMA}>>"
    )(col("text").cast("binary"))
    active_detections = F.filter(
        "detections",
        lambda detection: ~detection.suppressed & (detection.confidence > 0),
    )
    return docs.select("doc_id", inline(array(scan_result))).withColumns(
        {
            "labels": distinct_labels(active_detections),
            "score": coalesce(array_max(active_detections.confidence), lit(0.0)),
        }
    )


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct labels in an array of detections."""
    return sort_array(array_distinct(detections.label))


def _resolve_matches(
    matches: list[tuple[int, int, int]], rules: Sequence[LicenseRule]
) -> list[tuple]:
    """Resolve overlapping ``(start, end, rule_index)`` matches by precedence and return detections in text order."""
    spans_by_word: dict[int, list[tuple[int, int]]] = defaultdict(list)
    detections = []
    for start, end, rule_index in sorted(
        matches,
        key=lambda match: (-rules[match[2]].priority, match[0] - match[1], match[2]),
    ):
        rule = rules[rule_index]
        overlaps_higher_priority = any(
            priority > rule.priority
            for word_index in range(start, end)
            for priority, _ in spans_by_word[word_index]
        )
        suppressed = overlaps_higher_priority or any(
            span_end >= end for _, span_end in spans_by_word[start]
        )
        if not suppressed:
            for word_index in range(start, end):
                spans_by_word[word_index].append((rule.priority, end))
        detections.append(
            (start, end, rule.label, rule.tier, rule.confidence, suppressed)
        )
    return sorted(detections)
