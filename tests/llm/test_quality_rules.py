import random
import re
import string
from collections import Counter

from cubbyhouse.llm.definitions import TEXT_COUNTS_SQL
from cubbyhouse.llm.documents import read_table
from cubbyhouse.llm.quality_rules import (
    PROSE_THRESHOLDS,
    Threshold,
    apply_quality_rules,
)
from cubbyhouse.llm.queries import rule_verdicts
from cubbyhouse.llm.stop_words import STOP_WORDS
from tests.llm.support import (
    assert_matches_sql,
    add_edge_cases,
    make_documents_df,
    assign_doc_ids,
    prose,
    add_clashing_columns,
)


def reference_quality_result(text: str) -> dict:
    """Compute the word and line metrics in plain Python and check them against each threshold."""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if line.strip(string.whitespace)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_stop_words": sum(word.lower() in STOP_WORDS for word in words),
        "n_capital_words": sum(word.upper() == word != word.lower() for word in words),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "line_chars": sum(map(len, lines)),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": sum(map(len, duplicate_lines)),
        "n_bullet_lines": sum(
            line.lstrip(string.whitespace)[0] in "-*•‣◦▪" for line in lines
        ),
        "n_ellipsis_lines": sum(line.endswith(("...", "…")) for line in lines),
    }
    failed_rules = []
    for rule in PROSE_THRESHOLDS:
        numerator, denominator = (
            (100 * counts[rule.measure], counts[rule.per])
            if rule.per
            else (counts[rule.measure], 1)
        )
        if (rule.least and numerator < rule.least * denominator) or (
            rule.most and numerator > rule.most * denominator
        ):
            failed_rules.append(rule.name)
    return {**counts, "failed": failed_rules, "kept": not failed_rules}


def test_metrics_and_rule_results_match_reference(spark):
    # Synthetic noise, weighted so that every rule both passes and fails on some documents.
    rng = random.Random(2)
    fragments = [
        "the ",
        "OF ",
        "Été ",
        "word ",
        "#",
        "\n• ",
        "...\n",
        "…\n",
        "\n",
        "\t",
        "\r",
        "\xa0",
        "long" * 9,
    ]
    weight_vectors = [[rng.random() ** 6 for _ in fragments] for _ in range(300)]
    random_texts = [
        "".join(rng.choices(fragments, weights, k=rng.randrange(300)))
        for weights in weight_vectors
    ]
    rows = add_edge_cases(
        assign_doc_ids([*random_texts, *map(prose, range(20)), prose(1, 20_000)])
    )
    expected = [
        {"doc_id": doc_id, **reference_quality_result(text or "")}
        for doc_id, text in rows
    ]
    actual = [
        row.asDict()
        for row in apply_quality_rules(
            add_clashing_columns(make_documents_df(spark, rows))
        ).collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {name for row in expected for name in row["failed"]} == {
        rule.name for rule in PROSE_THRESHOLDS
    }


def test_each_low_quality_text_fails_only_its_target_rule(spark):
    # One synthetic low-quality text per rule.
    lines = [" ".join(prose(seed, 12).split()) for seed in range(12)]
    failing_text_by_rule = {
        "too_short": prose(1, 49),
        "word_length": " ".join(f"the {'long' * 8}{i}" for i in range(40)),
        "symbols": prose(1).replace(",", " | #"),
        "capitals": prose(1).upper(),
        "stop_words": " ".join(f"item{i}" for i in range(60)),
        "repeated_words": " ".join(lines[:3] * 2),
        "duplicate_lines": "\n".join([prose(1, 60), *["x" * 90] * 4]),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}.." for line in lines),
        "short_lines": "\n".join(prose(1).split()),
    }
    result_df = apply_quality_rules(
        make_documents_df(
            spark,
            assign_doc_ids(
                [prose(1, 50), prose(2, 20_000), *failing_text_by_rule.values()]
            ),
        )
    ).orderBy("doc_id")
    assert [(row.kept, row.failed) for row in result_df.collect()] == [
        (True, [])
    ] * 2 + [(False, [name]) for name in failing_text_by_rule]


def test_custom_threshold_bounds_are_inclusive(spark):
    thresholds = [Threshold("symbols", "n_symbols", per="n_words", least=25, most=50)]
    texts = ["a b c d e#", "a b c d#", "a b#", "a#", None]
    result_df = apply_quality_rules(
        make_documents_df(spark, assign_doc_ids(texts)), thresholds
    ).orderBy("doc_id")
    assert [row.kept for row in result_df.collect()] == [False, True, True, False, True]


def test_counts_match_reference_sql_on_edge_cases(spark, make_corpus):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab#é \n\t\r", k=size)) for size in range(0, 600, 7)
    ]
    texts = [
        *random_texts,
        "a a a",
        "a a a a",
        "a b c a b c",
        "x\nx\r\nx\n \n ",
        prose(1, 40_000),
        "again " * 40_000,
    ]
    docs_df = add_clashing_columns(
        make_documents_df(spark, add_edge_cases(assign_doc_ids(texts)))
    )
    result_df = rule_verdicts(spark, make_corpus(documents=docs_df))
    assert_matches_sql(result_df, docs_df, TEXT_COUNTS_SQL)
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_rule_results_agree_with_sample_quality_labels(spark, larger_source):
    result_df = rule_verdicts(spark, larger_source)
    assert_matches_sql(result_df, read_table(spark, larger_source), TEXT_COUNTS_SQL)
    labelled_rows = (
        result_df.join(read_table(spark, larger_source, "labels"), "doc_id")
        .filter("n_words >= 50")
        .collect()
    )
    assert sum(row.kept == bool(row.quality) for row in labelled_rows) >= 0.99 * len(
        labelled_rows
    )


def test_physical_plan_has_no_python_udf_or_shuffle(spark, sample_source, capsys):
    rule_verdicts(spark, sample_source).filter("kept").explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("sort_array") == 1


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []
