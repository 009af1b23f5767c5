"""Remove boilerplate lines by mining line templates with a fixed-depth parse tree, as in log parsing.

1. Tokens containing a digit, ``@`` or ``/`` are masked as variable fields up front.
2. The tree routes each line to a *leaf* by its token count and leading tokens. Lines that are
   identical after masking share a *shape*.
3. Within a leaf, a token is also masked if its support (the number of shapes with that token at that
   position) is far below the support of the rest of the line. The result is the line's *template*.
4. Lines are dropped if their template recurs across documents far more often than expected by chance.
   The baseline is lines of the same length with words sampled by their corpus frequency.

The tree is just a grouping key and every step is a count, so the result is independent of row order
and no leaf is collected into a single task. Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    exp,
    explode,
    first,
    greatest,
    inline,
    isnull,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cubbyhouse.llm.documents import KEY, TEXT_KEY, with_document_key, restore_columns
from cubbyhouse.operators.relational import join_null_safe
from cubbyhouse.sources.scratch import materialize

WILDCARD = "<*>"
VARIABLE_TOKEN = r"[0-9@/]"
OTHER_WHITESPACE = r"[\t\x0B\f\r\xA0]"
# Fast path: most lines match neither pattern above, which this checks in a single pass.
PLAIN_LINE = r"\A[^0123456789@/\t\x0B\f\r\xA0]*+\z"
WORD = r"\p{javaLetterOrDigit}++"

_DOCUMENT_COLUMNS = ["doc_id", *KEY]


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for line parsing and boilerplate detection."""

    # Number of leading tokens used to route a line to a leaf.
    depth: int = 3
    # Minimum percentage of a line's tokens that stay constant in its template.
    similarity: int = 70
    # Minimum number of distinct texts for a template to count as recurring. Exact duplicates count once.
    min_documents: int = 3
    # Multiplier on baseline word frequencies, to allow for words co-occurring by language and topic.
    slack: float = 10
    # Keep the line in the text with the lowest id, so that no content is lost from the corpus entirely.
    keep_first: bool = True
    # Keep source code: lines ending in a brace, and indented lines ending in a semicolon.
    keep_code: bool = True


def find_boilerplate(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, the zero-based ``dropped`` line numbers and the cleaned ``text``.

    Lines are split on ``\\n``. Lines with no words are kept, as are lines that repeat only within one
    text. Identical texts get identical results, so duplicates remain duplicates. A null text is treated
    as one empty line. Null ids sort last, and ties are broken by a hash of the text. Texts and lines
    are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _strip_boilerplate_lines(docs, config).select(
        "doc_id", "n_lines", "dropped", "text"
    )


def drop_boilerplate(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return all rows and columns of ``docs``, with text cleaned by ``find_boilerplate``. A text may become empty."""
    return restore_columns(
        _strip_boilerplate_lines(docs, config), changed=size("dropped") > 0
    )


def _strip_boilerplate_lines(docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    keyed_docs = with_document_key(docs)
    lines = _parse_lines(keyed_docs, config)
    size_counts = materialize(lines.groupBy("size").agg(count("*").alias("peers")))
    corpus_tokens = size_counts.selectExpr("coalesce(sum(size * peers), 1)").first()[0]
    # Prune early: most lines are the only one in their leaf, so their template cannot recur.
    candidate_leaves = (
        lines.groupBy("leaf").count().filter(col("count") >= config.min_documents)
    )
    lines = materialize(join_null_safe(lines, candidate_leaves, ["leaf"], "left_semi"))
    lines = join_null_safe(
        lines,
        _learn_templates(keyed_docs, lines, corpus_tokens, config),
        ["leaf", "shape"],
    )

    # Deduplicate so that each distinct text counts once, under its lowest id.
    template_key = ["leaf", "template", "size", "surprise"]
    distinct_texts = lines.groupBy(*template_key, *TEXT_KEY).agg(
        F.min("doc_id").alias("doc_id")
    )
    first_text = F.min(
        struct(isnull("doc_id"), "doc_id", struct(*TEXT_KEY).alias("text"))
    )["text"]
    text_counts = distinct_texts.groupBy(*template_key).agg(
        count("*").alias("texts"), first_text.alias("first")
    )
    recurring = (
        text_counts.filter(col("texts") >= config.min_documents)
        .join(size_counts, "size")
        .filter(_is_significant())
    )
    boilerplate = join_null_safe(lines, recurring, template_key)
    if config.keep_first:
        boilerplate = boilerplate.filter(struct(*TEXT_KEY) != col("first"))
    if config.keep_code:
        boilerplate = boilerplate.filter("NOT is_code")
    dropped = boilerplate.groupBy(*_DOCUMENT_COLUMNS).agg(
        sort_array(collect_set("number")).alias("dropped")
    )

    # explode(array(...)) prevents inlining, so the text is split once rather than on every index lookup.
    joined = join_null_safe(keyed_docs, dropped, _DOCUMENT_COLUMNS, "left").withColumn(
        "lines", explode(array(_split_lines()))
    )
    joined = joined.withColumns(
        {"dropped": coalesce("dropped", array()), "n_lines": size("lines")}
    )
    kept_indices = array_except(sequence(lit(0), col("n_lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(kept_indices, lambda index: col("lines")[index]), "\n"
    )
    return joined.withColumn(
        "text", when(size("dropped") > 0, cleaned_text).otherwise(col("text"))
    )


def _is_significant() -> Column:
    """Test whether the ``texts`` count is above expectation, with a Poisson tail bound of at most 1 / ``peers``."""
    log_expected = log("peers") - col("surprise")
    observed = col("texts")
    neg_log_bound = observed * (log(observed) - log_expected - 1) + exp(log_expected)
    return (log(observed) > log_expected) & (neg_log_bound >= log("peers"))


def _parse_lines(keyed_docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return each non-blank line's document key, ``number``, ``size`` in tokens, ``leaf``, ``shape`` and ``is_code``.

    A shape is identified by the ``leaf`` and ``shape`` hashes together.
    """
    tokenized = _with_tokens(
        keyed_docs.select(
            *_DOCUMENT_COLUMNS, posexplode(_split_lines()).alias("number", "line")
        )
    )
    line = rtrim("line")
    opens_block, closes_block, ends_statement = (
        line.endswith(char) | line.endswith(f"{char}\r") for char in "{};"
    )
    is_code = (
        opens_block
        | closes_block
        | ends_statement & (line.startswith(" ") | line.startswith("\t"))
    )
    line_features = tokenized.select(
        *_DOCUMENT_COLUMNS,
        "number",
        size("tokens").alias("size"),
        xxhash64(size("tokens"), F.slice("tokens", 1, config.depth)).alias("leaf"),
        xxhash64("tokens").alias("shape"),
        is_code.alias("is_code"),
    )
    return materialize(line_features.filter("size > 0"))


def _learn_templates(
    keyed_docs: DataFrame,
    lines: DataFrame,
    corpus_tokens: int,
    config: TemplateTreeConfig,
) -> DataFrame:
    """Return each shape's ``template`` and ``surprise``, the negative log probability of its constant words."""
    sample_aggs = [first(name).alias(name) for name in [*_DOCUMENT_COLUMNS, "number"]]
    shapes = lines.groupBy("leaf", "shape").agg(count("*").alias("uses"), *sample_aggs)
    samples = shapes.groupBy(*_DOCUMENT_COLUMNS).agg(
        collect_list(struct("leaf", "shape", "uses", "number")).alias("all")
    )
    sampled_docs = join_null_safe(keyed_docs, samples.hint("merge"), _DOCUMENT_COLUMNS)
    sampled_docs = sampled_docs.select(
        "all", explode(array(_split_lines())).alias("lines")
    )
    sample_lines = transform(
        "all", lambda sample: sample.withField("line", col("lines")[sample.number])
    )
    shape_tokens = (
        _with_tokens(sampled_docs.select(inline(sample_lines)))
        .select("leaf", "shape", "uses", "tokens")
        .distinct()
    )
    tokens = shape_tokens.select(
        "leaf", "shape", "uses", posexplode("tokens").alias("place", "token")
    )

    token_key = ["leaf", "place", "token"]
    support = tokens.groupBy(*token_key).agg(
        count("*").alias("support"), F.sum("uses").alias("own")
    )
    token_stats = join_null_safe(
        tokens, _with_surprisal(support, keyed_docs, corpus_tokens, config), token_key
    )
    sorted_tokens = sort_array(
        collect_list(struct("place", "token", "support", "surprise"))
    )
    lines = (
        token_stats.repartition("leaf", "shape")
        .groupBy("leaf", "shape")
        .agg(sorted_tokens.alias("cells"))
    )
    # The baseline is the highest support reached by at least ``similarity`` percent of the line's tokens.
    min_constant_tokens = ceil(size("cells") * config.similarity / 100).cast("int")
    baseline_support = element_at(
        sort_array(col("cells").support, asc=False), min_constant_tokens
    )

    def is_variable(entry: Column) -> Column:
        return (col("usual") >= config.min_documents) & (
            2 * entry.support <= col("usual")
        )

    template = transform(
        "cells", lambda entry: when(is_variable(entry), WILDCARD).otherwise(entry.token)
    )
    surprisal = aggregate(
        F.filter("cells", lambda entry: ~is_variable(entry)).surprise,
        lit(0.0),
        lambda acc, x: acc + x,
    )
    lines = lines.withColumn("usual", explode(array(baseline_support)))
    return lines.select(
        "leaf",
        "shape",
        xxhash64(template).alias("template"),
        surprisal.alias("surprise"),
    )


def _with_surprisal(
    tokens: DataFrame,
    keyed_docs: DataFrame,
    corpus_tokens: int,
    config: TemplateTreeConfig,
) -> DataFrame:
    """Add each ``token``'s surprisal, from the corpus frequency of its first word excluding its ``own`` occurrences."""
    words = keyed_docs.select(
        explode(regexp_extract_all("text", lit(WORD), 0)).alias("word")
    )
    word_counts = words.groupBy(xxhash64(lower("word")).alias("word")).agg(
        count("*").alias("anywhere")
    )
    keyed_tokens = tokens.withColumn(
        "word", xxhash64(lower(regexp_extract("token", WORD, 0)))
    )
    background_count = greatest(col("anywhere") - col("own"), lit(0))
    surprisal = when(
        col("anywhere").isNotNull(),
        log(corpus_tokens / (config.slack * background_count + 1)),
    )
    return join_null_safe(keyed_tokens, word_counts, ["word"], "left").withColumn(
        "surprise", greatest(surprisal, lit(0.0))
    )


def _with_tokens(lines: DataFrame) -> DataFrame:
    """Split ``line`` into ``tokens``, masking variable fields unless they exceed two thirds of the tokens."""
    line = col("line")
    plain_words, words = (
        array_remove(split(text, " "), "")
        for text in (line, regexp_replace(line, OTHER_WHITESPACE, " "))
    )
    masked = transform(
        words, lambda word: when(word.rlike(VARIABLE_TOKEN), WILDCARD).otherwise(word)
    )
    should_mask = line.rlike(VARIABLE_TOKEN) & (
        3 * size(array_remove(masked, WILDCARD)) >= size(words)
    )
    tokens = (
        when(line.rlike(PLAIN_LINE), plain_words)
        .when(should_mask, masked)
        .otherwise(words)
    )
    return lines.withColumn("tokens", explode(array(tokens)))


def _split_lines() -> Column:
    return split("text", "\n")
