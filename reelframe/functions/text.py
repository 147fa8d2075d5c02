"""Text expressions. Lengths are measured in Unicode code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ELLIPSIS = "..."

# A word is a run of letters, combining marks and digits, so vowel signs do not split it.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# As above, but each Han character is its own token, since Chinese is written without spaces.
# There are none below U+2E80, so checking the range first avoids a slow Unicode script lookup.
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}&&[\x00-⹿\P{IsHan}]]+|[⺀-\x{10FFFF}&&\p{IsHan}]"


def words(column: str) -> Column:
    """Tokenize text into lowercase words, preserving order."""
    return F.regexp_extract_all(F.lower(column), F.lit(_WORD_PATTERN), 0)


def terms(column: str) -> Column:
    """Tokenize like ``words``, but split Chinese text into single characters.

    Otherwise, whole sentences would become tokens that never recur.
    """
    return F.regexp_extract_all(F.lower(column), F.lit(_TERM_PATTERN), 0)


def text_preview(column: str, length: int) -> Column:
    """Return the first ``length`` characters, always followed by an ellipsis."""
    return F.concat(F.substring(column, 1, length), F.lit(ELLIPSIS))


def truncate_text(column: str, length: int) -> Column:
    """Truncate text to ``length`` characters, appending an ellipsis only if it was longer."""
    return F.when(F.length(column) > length, text_preview(column, length)).otherwise(
        F.col(column)
    )


def digest(column: str) -> Column:
    """Return a 32-byte SHA-256 hash to shuffle in place of long text that is only compared."""
    return F.unhex(F.sha2(column, 256))
