"""Evaluate documents against quality thresholds, compiled into a single projection of built-in functions.

There is no shuffle and no Python on the executors. A text of n words takes O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from cubbyhouse.llm.documents import text_or_empty
from cubbyhouse.llm.stop_words import STOP_WORDS

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
BULLET_LINE = r"^\s*[-*•‣◦▪]"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Threshold:
    """A rule that the metric named by ``measure`` lies between ``least`` and ``most``, inclusive.

    If ``per`` is set, the bounds are percentages of that metric. A ratio of 0/0 passes.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def broken(self, metrics: Column) -> Column:
        """Return whether the ``metrics`` struct violates this threshold."""
        value, denominator = (
            (100 * metrics[self.measure], metrics[self.per])
            if self.per
            else (metrics[self.measure], 1)
        )
        too_low = lit(False) if self.least is None else value < self.least * denominator
        return (
            too_low
            if self.most is None
            else too_low | (value > self.most * denominator)
        )


PROSE_THRESHOLDS = (
    Threshold("too_short", "n_words", least=50),
    Threshold("word_length", "word_chars", per="n_words", least=300, most=1200),
    Threshold("symbols", "n_symbols", per="n_words", most=10),
    Threshold("capitals", "n_capital_words", per="n_words", most=50),
    Threshold("stop_words", "n_stop_words", per="n_words", least=6),
    Threshold("repeated_words", "n_repeat_words", per="n_words", most=50),
    Threshold("duplicate_lines", "dup_line_chars", per="line_chars", most=30),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", most=90),
    Threshold("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=30),
    Threshold("short_lines", "n_words", per="n_lines", least=300),
)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, every metric from ``measure``, the names of the ``failed`` thresholds and a ``kept`` flag.

    All metrics are 0 for a null, empty or blank text, so the default thresholds reject it as too short.
    There is no maximum text length. Every row gets a result, including duplicates and rows with a null id.
    Other columns are ignored, and empty input returns no rows.
    """

    def with_failed_rules(metrics: Column) -> Column:
        violations = [
            when(threshold.broken(metrics), threshold.name) for threshold in thresholds
        ]
        return metrics.withField(
            "failed", array_compact(array(*violations).cast("array<string>"))
        )

    results = docs.select(
        "doc_id",
        inline(
            transform(array(measure(text_or_empty(), stop_words)), with_failed_rules)
        ),
    )
    return results.withColumn("kept", size("failed") == 0)


def measure(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of text metrics. Words split on ASCII whitespace, lines on ``\\n``; blank lines are ignored.

    A duplicate line is identical to an earlier line. Repeat words belong to a word trigram that occurs at
    least twice. Capital words contain uppercase letters and no lowercase ones. Lengths are in code points.
    """

    def compute_metrics(words: Column, lines: Column) -> Column:
        distinct_lines = array_distinct(lines)
        metrics = {
            "n_words": size(words),
            "word_chars": _total_length(words),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_stop_words": _count_matching(
                words, lambda word: lower(word).isin(*stop_words)
            ),
            "n_capital_words": _count_matching(
                words, lambda word: (word != lower(word)) & (word == upper(word))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "line_chars": _total_length(lines),
            "n_dup_lines": size(lines) - size(distinct_lines),
            "dup_line_chars": _total_length(lines) - _total_length(distinct_lines),
            "n_bullet_lines": _count_matching(
                lines, lambda line: line.rlike(BULLET_LINE)
            ),
            "n_ellipsis_lines": _count_matching(
                lines, lambda line: line.endswith("...") | line.endswith("…")
            ),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            all_lines, lambda lines: compute_metrics(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, found by sorting the n-grams and comparing adjacent ones."""
    n_ngrams = size(words) - (REPEAT_WINDOW - 1)

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(ngrams: Column) -> Column:
        def get_word_positions(index: Column) -> Column:
            return array(
                *[
                    ngrams[index - lag].start + offset
                    for lag in (1, 0)
                    for offset in range(REPEAT_WINDOW)
                ]
            )

        duplicate_indices = F.filter(
            sequence(lit(1), n_ngrams - 1),
            lambda index: ngrams[index].words == ngrams[index - 1].words,
        )
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    sorted_ngrams = sort_array(transform(sequence(lit(1), n_ngrams), build_ngram))
    return when(
        n_ngrams > 1, _evaluate_once(sorted_ngrams, count_covered_words)
    ).otherwise(0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced inside a higher-order function."""
    return transform(array(value), func)[0]


def _count_matching(items: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(items, condition))


def _total_length(strings: Column) -> Column:
    return length(array_join(strings, ""))
