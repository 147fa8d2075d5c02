"""Case-insensitive substring search with SQL wildcards.

In a search term, ``%`` matches any sequence of characters, ``_`` matches a single character, and
``\\`` escapes the next character.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of literal characters in a pattern: escaped characters and anything but a wildcard.
_LITERAL_RUN = r"(?s)(?:\\.|[^\\%_])++"
# A backslash and the character it escapes.
_ESCAPE = r"(?s)\\(.)"
# An escape sequence that Spark's LIKE accepts (group 1), or a backslash that it would reject.
_LIKE_ESCAPE = r"(\\[%_\\])|\\"
# The only caseless character that lowercasing can produce (from a dotted capital I).
_COMBINING_DOT_ABOVE = "\u0307"


def contains_search_term(lowercase_text: Column, term: str) -> Column:
    """Check whether already lowercased text contains the search term.

    Substring checks on the term's literal segments act as a prefilter, so the regex behind a
    wildcard is only evaluated on likely matches.
    """
    if not set(term) & set("%_\\"):
        return lowercase_text.contains(term.lower())
    pattern = f"%{term.lower()}%"
    condition = lowercase_text.like(re.sub(_LIKE_ESCAPE, r"\1", pattern))
    for segment in reversed(re.findall(_LITERAL_RUN, pattern)):
        condition = lowercase_text.contains(re.sub(_ESCAPE, r"\1", segment)) & condition
    return condition


def contains(column: str, term: str) -> Column:
    """Check whether a column contains the search term, ignoring case. Null text never matches.

    For a term in a caseless script, the text is not lowercased, which allows predicate pushdown.
    """
    has_case = term.lower() != term.upper() or _COMBINING_DOT_ABOVE in term
    return contains_search_term(F.lower(column) if has_case else F.col(column), term)


def like_pattern(term: Column) -> Column:
    """Convert a column of search terms to LIKE patterns for matching lowercased text."""
    return F.regexp_replace(_to_contains_pattern(term), _LIKE_ESCAPE, "$1")


def longest_literal(term: Column) -> Column:
    """Extract each term's longest literal segment, which every lowercased match must contain."""
    segments = F.regexp_extract_all(_to_contains_pattern(term), F.lit(_LITERAL_RUN), 0)
    literals = F.transform(
        segments, lambda segment: F.regexp_replace(segment, _ESCAPE, "$1")
    )
    return F.aggregate(
        literals,
        F.lit(""),
        lambda acc, x: F.when(F.length(x) > F.length(acc), x).otherwise(acc),
    )


def _to_contains_pattern(term: Column) -> Column:
    return F.concat(F.lit("%"), F.lower(term), F.lit("%"))


def matches_label_filters(commentary_type: str | None, language: str | None) -> Column:
    """Match a commentary's labels exactly. None or an empty string disables that filter."""
    condition = F.lit(True)
    if commentary_type:
        condition &= F.col("commentary_type") == commentary_type
    if language:
        condition &= F.col("language") == language
    return condition
