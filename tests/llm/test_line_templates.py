import math
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import expr, lit

from cubbyhouse.llm.documents import read_table
from cubbyhouse.llm.line_templates import (
    TemplateTreeConfig,
    drop_boilerplate,
    find_boilerplate,
)
from cubbyhouse.llm.queries import boilerplate_lines
from tests.llm.support import (
    add_edge_cases,
    make_documents_df,
    assign_doc_ids,
    prose,
    add_clashing_columns,
)
from tests.support import to_multiset


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def brute_force(rows, config: TemplateTreeConfig) -> Counter:
    def get_line_pattern(line):
        words = re.findall(r"[^ \t\x0b\f\r\xa0]+", line)
        masked = ["<*>" if re.search("[0-9@/]", word) else word for word in words]
        return tuple(masked if 3 * masked.count("<*>") <= 2 * len(words) else words)

    leaves = defaultdict(set)
    templates = {}
    docs_by_template = defaultdict(dict)
    lines = [
        (doc_id, text or "", get_line_pattern(line))
        for doc_id, text in rows
        for line in (text or "").split("\n")
    ]
    for *_, pattern in lines:
        leaves[len(pattern), pattern[: config.depth]].add(pattern)
    for leaf in leaves.values():
        for pattern in filter(None, leaf):
            support = [
                sum(other[position] == token for other in leaf)
                for position, token in enumerate(pattern)
            ]
            baseline_support = sorted(support)[
                -math.ceil(len(pattern) * config.similarity / 100)
            ]
            variable_mask = [
                baseline_support >= max(config.min_documents, 2 * count)
                for count in support
            ]
            tokens = tuple(
                "<*>" if is_variable else token
                for is_variable, token in zip(variable_mask, pattern)
            )
            templates[pattern] = (pattern[: config.depth], tokens)
    for doc_id, text, pattern in sorted(
        lines, key=lambda line: (line[0] is None, line[0] or 0)
    ):
        if pattern:
            docs_by_template[templates[pattern]].setdefault(text, doc_id)

    word_counts = Counter(word for _, text in rows for word in tokenize(text or ""))
    leaf_token_counts = Counter(
        (len(pattern), pattern[: config.depth], *entry)
        for *_, pattern in lines
        for entry in enumerate(pattern)
    )
    line_counts_by_length = Counter(len(pattern) for *_, pattern in lines)
    total_tokens = leaf_token_counts.total()

    def iter_token_probabilities(leaf, tokens):
        for position, token in enumerate(tokens):
            for word in tokenize(token)[:1]:
                background_count = max(
                    word_counts[word]
                    - leaf_token_counts[len(tokens), leaf, position, token],
                    0,
                )
                yield min((config.slack * background_count + 1) / total_tokens, 1)

    def should_keep(text, line):
        pattern = get_line_pattern(line)
        texts = list(docs_by_template[templates.get(pattern)])
        if len(texts) < config.min_documents or (
            config.keep_first and text == texts[0]
        ):
            return True
        expected = (
            line_counts_by_length[len(pattern)]
            * math.prod(iter_token_probabilities(*templates[pattern]))
            + 1e-300
        )
        count = len(texts)
        return count <= expected or count * math.log(
            count / expected
        ) - count + expected < math.log(line_counts_by_length[len(pattern)])

    documents = [(doc_id, text or "") for doc_id, text in rows]
    return Counter(
        (doc_id, "\n".join(x for x in text.split("\n") if should_keep(text, x)))
        for doc_id, text in documents
    )


def test_masks_variable_fields_and_keeps_first_occurrence(spark):
    names = ["Ash", "Kim", "Noor", "Sam"]
    texts = [
        f"This page was written by {name} for the weekly letter\n{prose(day)}\nUpdated on 2020-01-0{day} by the desk"
        for day, name in enumerate(names)
    ]
    actual = (
        find_boilerplate(make_documents_df(spark, assign_doc_ids(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [texts[0], prose(1), prose(2), prose(3)]
    assert actual[1].dropped == [0, actual[1].n_lines - 1]


def test_keeps_shared_prefixes_duplicates_numbers_and_common_words(spark):
    endings = [
        "cats sleep all day",
        "rain fell on us",
        "nobody came to tea",
        "we built a boat",
    ]
    texts = [
        f"In the beginning {ending}\nThe.\n\n{n}00 {n}11 {n}22 {n}33"
        for n, ending in enumerate(endings)
    ]
    rows = assign_doc_ids(
        [
            *texts,
            *[prose(1)] * 5,
            "one line three times\n" * 3,
            "the cat in the hat " * 20,
        ]
    )
    assert to_multiset(
        find_boilerplate(make_documents_df(spark, rows)).select("doc_id", "text")
    ) == Counter(rows)


def test_drops_short_footer_shared_by_many_documents(spark):
    bodies = [prose(seed) for seed in range(30)]
    texts = [
        f"{body}\n\nRead more\n \t\nPage {n % 9 + 1} of 9"
        for n, body in enumerate(bodies)
    ]
    actual = (
        find_boilerplate(make_documents_df(spark, assign_doc_ids(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        texts[0],
        *[f"{body}\n\n \t" for body in bodies[1:]],
    ]


def test_keeps_random_repeats_and_drops_common_word_footer_as_corpus_grows(spark):
    vocabulary = [
        "and",
        "the",
        "les",
        *["".join(letters) for letters in product("bdfgklmnprst", "aeiou", repeat=2)],
    ]
    weights = list(
        accumulate(
            [
                1 / 3,
                1 / 4,
                1 / 60,
                *[1 / rank for rank in range(5, len(vocabulary) + 2)],
            ]
        )
    )

    def generate_text(rng, doc_index):
        lines = [
            " ".join(rng.choices(vocabulary, cum_weights=weights, k=size))
            for size in (40, 2, 1)
        ]
        return "".join(f"{line.capitalize()}.\n" for line in lines) + (
            "Les." if doc_index % 4 == 3 else ""
        )

    for num_docs in (400, 4000):
        actual = find_boilerplate(
            make_documents_df(
                spark,
                assign_doc_ids(
                    generate_text(random.Random(n), n) for n in range(num_docs)
                ),
            )
        )
        drop_counts = Counter(
            line_index
            for row in actual.select("dropped").collect()
            for line_index in row.dropped
        )
        assert drop_counts.pop(3) >= num_docs // 4 - 1
        assert drop_counts.total() <= 0.01 * num_docs


def test_keeps_source_code_and_lines_without_words(spark):
    names = [first + second for first in "abcd" for second in "xyz"]
    bodies = [
        f"int {name}(void)\n{{\n    run_{name}();\n    return 0;\r\n}}\n* * *"
        for name in names
    ]
    actual = find_boilerplate(
        make_documents_df(
            spark, assign_doc_ids(f"{body}\nRead more" for body in bodies)
        )
    )
    assert [row.text for row in actual.orderBy("doc_id").collect()[1:]] == bodies[1:]


@pytest.mark.parametrize(
    "tree", [TemplateTreeConfig(), TemplateTreeConfig(1, 50, 2, 1, keep_first=False)]
)
def test_matches_brute_force_on_edge_cases(spark, many_tasks, tree):
    rng = random.Random(1)
    templates = [
        prose(seed, size).split() for seed, size in enumerate([2, 4, 7, 7, 10, 30])
    ]

    def generate_line():
        fields = ["ash", "elm", "oak", "42"]
        words = [
            rng.choice(fields) if rng.random() < 0.15 else word
            for word in rng.choice(templates)
        ]
        return rng.choice([" ", "  ", "\t"]).join(words) + rng.choice(["", "\r"])

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 5))) for _ in range(80)
    ]
    rows = add_edge_cases(
        assign_doc_ids(
            [
                *texts,
                "\n".join(
                    f"{prose(n, 9)}\n{generate_line()}" for n in range(100, 1500)
                ),
            ]
        )
    )
    rows += rows[:40]
    actual = find_boilerplate(
        add_clashing_columns(make_documents_df(spark, rows)), tree
    )
    assert to_multiset(actual.select("doc_id", "text")) == brute_force(rows, tree)


def test_matches_brute_force_on_sample_without_python_udfs(
    spark, sample_source, capsys
):
    actual = boilerplate_lines(spark, sample_source)
    rows = read_table(spark, sample_source).select("doc_id", "text").collect()
    assert to_multiset(actual.select("doc_id", "text")) == brute_force(
        rows, TemplateTreeConfig()
    )
    actual.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_drop_boilerplate_preserves_columns_and_updates_length(spark):
    footer = "\nSubscribe to our letter"
    docs = make_documents_df(
        spark, [(1, "a" + footer), (2, "bb" + footer), (3, "ccc" + footer), (4, None)]
    )
    actual = drop_boilerplate(add_clashing_columns(docs).withColumn("n_chars", lit(-1)))
    cleaned_docs = add_clashing_columns(
        make_documents_df(spark, [(1, "a" + footer), (2, "bb"), (3, "ccc"), (4, None)])
    )
    expected = cleaned_docs.withColumn(
        "n_chars", expr("IF(doc_id IN (2, 3), length(text), -1)")
    )
    assert actual.dtypes == expected.dtypes and to_multiset(actual) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_boilerplate(make_documents_df(spark, [])).collect() == []
