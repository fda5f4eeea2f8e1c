"""Text functions: tokens, n-grams, literal redaction, pattern matches and characters.

All are built-in column expressions (JVM-side, inside whole-stage code
generation). Character classes are spelled out, since engines disagree on
what ``\\s`` and ``\\w`` mean outside ASCII.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
ASCII_SPACE_CLASS = " \\t\\n\\r\\f\\x0B"


def tokens(text: Column, separators: str = ASCII_SPACE_CLASS) -> Column:
    """Maximal runs of characters other than ``separators`` (a regex class body)."""
    return F.regexp_extract_all(text, F.lit(f"[^{separators}]+"), 0)


def ngrams(toks: Column, n: int = 2, sep: str = " ") -> Column:
    """Word n-grams of a token array, joined with ``sep``; empty when there are fewer than ``n`` tokens.

    ``toks`` should be a column reference, not an expression: it is read once
    per n-gram inside the lambda. Bigrams zip the array with itself shifted by
    one, which avoids building a small array per position.
    """
    count = F.size(toks) - F.lit(n - 1)
    if n == 2:
        pairs = F.zip_with(F.slice(toks, 1, count), F.slice(toks, 2, count),
                           lambda a, b: F.concat(a, F.lit(sep), b))
        return F.when(count >= 1, pairs).otherwise(F.array().cast("array<string>"))
    starts = F.when(count >= 1, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(toks, i, n), sep))


def clean_join(text: Column, split_on: str = "_", joiner: str = "-") -> Column:
    """Split at every ``split_on``, drop empty parts, join the rest with ``joiner``."""
    parts = F.split(text, re.escape(split_on), -1)
    return F.array_join(F.filter(parts, lambda p: p != F.lit("")), joiner)


def _alternation(terms: list[str]) -> str:
    # longer terms first, so that at one position the longest literal wins
    return "|".join(re.escape(t) for t in sorted(terms, key=len, reverse=True))


def replace_simultaneously(text: Column, mapping: dict[str, str]) -> tuple[Column, Column]:
    """Replace literal terms left to right without overlap, all at once.

    A replacement is never replaced again. Returns ``(new_text, replacements)``.
    The text is split on the alternation of the terms; the pieces are zipped
    with the matches, each looked up in the mapping.
    """
    pattern = _alternation(list(mapping))
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    pieces = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), 1)
    padded = F.concat(found, F.array(F.lit("")))
    joined = F.array_join(F.zip_with(pieces, padded,
                                     lambda p, m: F.concat(p, F.coalesce(F.element_at(lookup, m), F.lit("")))), "")
    return F.when(text.isNull(), F.lit(None)).otherwise(joined), F.coalesce(F.size(found), F.lit(0))


def find_all(text: Column, pattern: str) -> tuple[Column, Column, Column]:
    """Non-overlapping matches of ``pattern``, their count and the 1-based character
    offset of the first (0 if none). Null text gives an empty list, 0 and 0."""
    matches = F.coalesce(F.regexp_extract_all(text, F.lit(f"({pattern})"), 1), F.array().cast("array<string>"))
    count = F.size(matches).cast("int")
    # the leftmost match's text occurs nowhere earlier, or it would match there first
    offset = F.when(count > 0, F.instr(text, matches[0])).otherwise(F.lit(0)).cast("int")
    return matches, count, offset


def code_points(text: Column) -> Column:
    """The text's Unicode code points as one-character strings."""
    return F.regexp_extract_all(text, F.lit("(?s)(.)"), 1)
