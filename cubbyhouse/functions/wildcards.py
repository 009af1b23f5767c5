"""Case-insensitive wildcard matching: ``*`` matches any sequence of characters and ``?`` exactly one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def wildcard_match(text: Column, pattern: str) -> Column:
    """Return whether all of ``text`` matches. Wildcards match line breaks; other characters are literal."""
    head, *rest = (_segment_to_regex(segment) for segment in pattern.split("*"))
    # The leftmost match of an inner segment is always sufficient, so use atomic groups to prevent backtracking.
    inner = "".join(f"(?>.*?{segment})" for segment in rest[:-1])
    tail = f".*{rest[-1]}" if rest else ""
    return text.rlike(rf"(?isu)\A{head}{inner}{tail}\z")


def first_match(text: Column, patterns: Sequence[str]) -> Column:
    """Return the 1-based index of the first matching pattern, 0 if none matches, or null for null text."""
    position = when(text.isNull(), lit(None).cast("int"))
    for index, pattern in enumerate(patterns, start=1):
        position = position.when(wildcard_match(text, pattern), index)
    return position.otherwise(0)


def _segment_to_regex(segment: str) -> str:
    return "".join("." if char == "?" else rf"\x{{{ord(char):x}}}" for char in segment)
