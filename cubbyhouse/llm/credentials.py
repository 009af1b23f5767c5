"""Detect and redact secrets, including credential components that are not sensitive on their own.

A username, host or random-looking string is usually harmless. These *weak* candidates are reported
only when an interval join finds a complementary component nearby in the same scope, which is a
paragraph or a ``[section]``. Strong candidates are always reported.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from cubbyhouse.llm.batches import make_row_udf
from cubbyhouse.llm.documents import KEY, with_document_key, restore_columns
from cubbyhouse.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
# A random-looking string could just as well be a checksum, so it pairs with identifiers but not endpoints.
UNNAMED_SECRET = "unnamed secret"
SECRET_ROLES = (SECRET, UNNAMED_SECRET)
SCOPE_BREAK = re.compile(r"\n[ \t\r]*(?=\n|\[[^\[\]\n]+\][ \t\r]*\n)")


class CredentialPattern(NamedTuple):
    """A detection rule for one kind of credential component.

    The sensitive value is the ``value`` group of ``pattern``, or the whole match if there is no such
    group. Matches are strong unless ``needs`` lists roles, in which case one of those roles must
    occur nearby. Texts containing none of the ``keywords`` (case-insensitive) are skipped, and
    values shorter than ``min_length`` are dropped.
    """

    kind: str
    role: str
    pattern: str
    keywords: tuple[str, ...] = ("",)
    needs: tuple[str, ...] = ()
    min_length: int = 1


def _build_setting_regex(names: str, prefixed: bool = False) -> str:
    """Build a regex for a value assigned to one of ``names``. ``prefixed`` also allows names like ``clientSecret``."""
    return rf"(?i){'' if prefixed else '(?<![a-z])'}(?:{names}){_ASSIGNMENT_OPERATOR}(?P<value>(?!\[)(?:{_VALUE}))"


_ASSIGNMENT_OPERATOR = r"""["']?\x20*+[:=]\x20*+(?P<quote>["'])?+"""
# A quoted value ends at its closing quote, or at the end of the line if unterminated. An unquoted value
# ends at whitespace, or at a separator that ends a clause or starts the next setting.
_VALUE = (
    r"(?(quote)(?:\\.|(?!(?P=quote)).)*+"
    r"""|(?:[^\s"',;&<>\]]|["',;&<>\]]++(?=[^\s/)}])(?![\w\x20.-]++["']?[:=]))*+)"""
)
_ASSIGNMENT = r"(?i)(password|passwd|secret|token|api_?key)" + _ASSIGNMENT_OPERATOR
_ASSIGNMENT_KEYWORDS = ("passw", "secret", "token", "key")
_PEM_BOUNDARY = r"-----(?:BEGIN|END) [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_BASE64_RUN = r"[A-Za-z0-9+/=]{16,}+"
# Match from the BEGIN line to the END line or, for a truncated key, through its headers and base64 lines.
# Neither alternative crosses another PEM boundary, so each character is scanned only a few times.
_PRIVATE_KEY = (
    rf"(?=-----BEGIN){_PEM_BOUNDARY}(?:(?>(?:(?!{_PEM_BOUNDARY})[\s\S])*?{_BASE64_RUN})(?:(?!{_PEM_BOUNDARY})[\s\S])*+(?=-----END){_PEM_BOUNDARY}"
    rf"|(?:\s++[A-Za-z-]++: (?:(?!{_PEM_BOUNDARY}).)*+)*+(?:(?:\s|\\[nr])++{_BASE64_RUN})++)"
)
# A character allowed in a URL's authority component (between "//" and the next "/").
_URL_AUTHORITY_CHAR = r"""[^\s/"<>]"""
# Published token formats with a provider-specific prefix.
_PROVIDER_TOKEN = (
    r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{60,}|glpat-[\w-]{20,}|xox[abprs]-[A-Za-z0-9-]{20,}"
    r"|[sr]k_live_[A-Za-z0-9]{20,}|AIza[\w-]{35,}|npm_[A-Za-z0-9]{36,})"
)
_PROVIDER_PREFIXES = (
    "ghp_",
    "gho_",
    "ghu_",
    "ghs_",
    "ghr_",
    "github_pat_",
    "glpat-",
    "xox",
    "k_live_",
    "aiza",
    "npm_",
)

# The most common strong patterns. Reports count their matches by kind.
COUNTED_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        _ASSIGNMENT + r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        _ASSIGNMENT_KEYWORDS,
        min_length=6,
    ),
    CredentialPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", ("akia",)),
    CredentialPattern("hex", UNNAMED_SECRET, r"[0-9a-f]{24,}"),
)
CREDENTIAL_PATTERNS = (
    *COUNTED_PATTERNS,
    # The remainder of an assigned value, from the first character that "assign" does not match.
    CredentialPattern(
        "assign_tail",
        SECRET,
        _ASSIGNMENT + rf"[A-Za-z0-9+/_.=-]{{6,}}+(?P<value>{_VALUE})",
        _ASSIGNMENT_KEYWORDS,
    ),
    CredentialPattern("private_key", SECRET, _PRIVATE_KEY, ("private key",)),
    CredentialPattern("issued_token", SECRET, _PROVIDER_TOKEN, _PROVIDER_PREFIXES),
    CredentialPattern(
        "web_token",
        SECRET,
        r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}",
        (".eyj",),
    ),
    CredentialPattern(
        "authorization",
        SECRET,
        r"""(?i)authorization["']?\x20*[:=]\x20*["']?(?:bearer|basic)\x20+(?P<value>[\w.~+/=-]{8,})""",
        ("authorization",),
        (IDENTIFIER, ENDPOINT),
    ),
    CredentialPattern(
        "key_id",
        IDENTIFIER,
        r"\b(?:ASIA|AKID|LTAI)[A-Za-z0-9]{12,}+\b",
        ("asia", "akid", "ltai"),
        SECRET_ROLES,
    ),
    CredentialPattern(
        "url_user",
        IDENTIFIER,
        rf"://(?P<value>[^\s:/\[\]]++):{_URL_AUTHORITY_CHAR}+@",
        ("://",),
        SECRET_ROLES,
    ),
    CredentialPattern(
        "url_password",
        SECRET,
        rf"://[^\s:/]*+:(?P<value>{_URL_AUTHORITY_CHAR}+)@",
        ("://",),
        (IDENTIFIER, ENDPOINT),
    ),
    CredentialPattern(
        "url_host",
        ENDPOINT,
        rf"://(?:{_URL_AUTHORITY_CHAR}*@)?+(?P<value>[\w-]+(?:\.[\w-]+)*(?::\d+)?)",
        ("://",),
        (SECRET,),
    ),
    CredentialPattern(
        "user",
        IDENTIFIER,
        _build_setting_regex("user(?:[_ ]?(?:name|id))?|uid|login"),
        ("user", "uid", "login"),
        SECRET_ROLES,
    ),
    CredentialPattern(
        "client",
        IDENTIFIER,
        _build_setting_regex("(?:client|app|tenant|key)_?id|account_?(?:name|sid)"),
        ("client", "app", "tenant", "key", "account"),
        SECRET_ROLES,
    ),
    CredentialPattern(
        "passphrase",
        SECRET,
        _build_setting_regex(
            "pass(?:word|wd|phrase)?|pwd|pin|(?:access|account|private|secret)_?key"
        ),
        ("pass", "pwd", "pin", "key"),
        (IDENTIFIER, ENDPOINT),
        min_length=3,
    ),
    CredentialPattern(
        "setting",
        SECRET,
        _build_setting_regex("password|passwd|secret|token|api_?key", prefixed=True),
        _ASSIGNMENT_KEYWORDS,
        (IDENTIFIER, ENDPOINT),
        min_length=3,
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        _build_setting_regex("host(?:name)?|server|endpoint"),
        ("host", "server", "endpoint"),
        (SECRET,),
    ),
    CredentialPattern(
        "address",
        ENDPOINT,
        r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}:\d{2,5}\b",
        (":",),
        (SECRET,),
    ),
    CredentialPattern(
        "opaque",
        UNNAMED_SECRET,
        r"(?<![\w+/])(?=[\w+/]{32})(?=[\w+/]*\d)(?=[\w+/]*[a-z])(?=[\w+/]*[A-Z])[\w+/]{32,}={0,2}(?![\w+/])",
        needs=(IDENTIFIER,),
    ),
)


def scan_secrets(
    docs: DataFrame,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    max_gap: int = 200,
) -> DataFrame:
    """Return each ``doc_id`` with its secret ``spans``, sorted by start offset and then by order in ``parts``.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``value_start``
    where the sensitive value begins. Complementary components are linked if they are at most
    ``max_gap`` code points apart. Null or empty texts have no spans, long texts are not truncated,
    and duplicate rows are preserved. Other columns are ignored, and empty input produces no rows.
    """
    scanned = _scan(docs, parts)
    with_spans = scanned.select(*KEY, "doc_id").join(
        _filter_reportable_spans(scanned, parts, max_gap), KEY, "left"
    )
    return with_spans.select("doc_id", coalesce("spans", array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    max_gap: int = 200,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace the values found by ``scan_secrets`` with ``placeholder``, merging overlaps. No rows are dropped."""

    def redact(text: str | None, spans: list[dict] | None) -> str | None:
        if text is None:
            return None
        segments, position = [], 0
        for start, end in sorted((span["value_start"], span["end"]) for span in spans):
            if start > position or not segments:
                segments.append(text[position:start])
            position = max(position, end)
        return placeholder.join([*segments, text[position:]])

    with_spans = with_document_key(docs).join(
        _filter_reportable_spans(_scan(docs, parts), parts, max_gap), KEY, "left"
    )
    has_secrets = col("spans").isNotNull()
    redacted = make_row_udf(redact, "string")(when(has_secrets, col("text")), "spans")
    return restore_columns(
        with_spans.withColumn("text", coalesce(redacted, "text")), changed=has_secrets
    )


def _scan(docs: DataFrame, parts: Sequence[CredentialPattern]) -> DataFrame:
    """Find each document's ``candidates``, skipping weak matches whose value is fully covered by earlier matches."""
    regexes = [re.compile(rule.pattern, re.ASCII) for rule in parts]

    def find_candidates(text: str) -> list[tuple]:
        lower_text = text.lower()
        covered = bytearray(len(text))
        candidates = []
        for rule_index, (rule, regex) in enumerate(zip(parts, regexes)):
            if any(keyword in lower_text for keyword in rule.keywords):
                for match in regex.finditer(text):
                    value_start, end = match.span(regex.groupindex.get("value", 0))
                    if end - value_start >= rule.min_length and not (
                        rule.needs and all(covered[value_start:end])
                    ):
                        covered[value_start:end] = b"\x01" * (end - value_start)
                        candidates.append(
                            (
                                value_start if rule.needs else match.start(),
                                rule_index,
                                end,
                                value_start,
                            )
                        )
        scope_breaks = (
            [match.start() for match in SCOPE_BREAK.finditer(text)]
            if candidates
            else []
        )
        return [
            (*candidate, bisect_right(scope_breaks, candidate[0]))
            for candidate in candidates
        ]

    candidates_udf = make_row_udf(
        find_candidates,
        "array<struct<start: long, part: int, end: long, value_start: long, scope: long>>",
    )
    return materialize(
        with_document_key(docs).select(
            *KEY, "doc_id", candidates_udf("text").alias("candidates")
        )
    )


def _filter_reportable_spans(
    scanned: DataFrame, parts: Sequence[CredentialPattern], max_gap: int
) -> DataFrame:
    """Return ``spans`` for documents with strong candidates or weak candidates that have a nearby complement.

    The interval join is binned by text offset. A bin is shorter than any interval padded by
    ``max_gap``, so only the minimum start and maximum end per bin and role need to be checked.
    This avoids a pairwise join explosion on texts with many candidates.
    """
    if max_gap < 0:
        raise ValueError("reach must not be negative")

    def explode_bins(start: Column, end: Column) -> Column:
        return explode(
            sequence(floor(start / (max_gap + 1)), floor(end / (max_gap + 1)))
        )

    rule_metadata = [
        struct(
            lit(rule.kind).alias("kind"),
            lit(rule.role).alias("role"),
            lit(list(rule.needs)).cast("array<string>").alias("needs"),
        )
        for rule in parts
    ]
    exploded = scanned.select(*KEY, inline("candidates"))
    candidates = exploded.withColumn(
        "about", array(*rule_metadata)[col("part")]
    ).select(*exploded.columns, "about.*")
    join_keys = [*KEY, "scope", "role", "block"]
    role_bounds = (
        candidates.withColumn("block", explode_bins(col("start"), col("end")))
        .groupBy(*join_keys)
        .agg(F.min("start").alias("first"), F.max("end").alias("last"))
    )
    lower_bound = col("start") - max_gap
    upper_bound = col("end") + max_gap
    required_roles = candidates.withColumn("role", explode("needs")).withColumn(
        "block", explode_bins(lower_bound, upper_bound)
    )
    linked = required_roles.join(role_bounds, join_keys).filter(
        (col("first") <= upper_bound) & (col("last") >= lower_bound)
    )

    span = struct("start", "part", "kind", "end", "value_start").alias("span")
    reportable = (
        candidates.filter(size("needs") == 0)
        .select(*KEY, span)
        .union(linked.select(*KEY, span))
    )
    return reportable.groupBy(*KEY).agg(sort_array(collect_set("span")).alias("spans"))
