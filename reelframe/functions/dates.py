"""Strict date parsing. Invalid input yields null, never an error, under any parser settings."""

from string import ascii_lowercase, ascii_uppercase

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_MONTH_ARRAY = f"array({', '.join(map(repr, MONTHS))})"

# Dates in documents: day, full English month and four-digit year, as in "4 March 1971".
_LONG_DATE_PATTERN = (
    r"(?U)\A(?: (?=[1-9]\s))?([0-9]{1,2})\s+([A-Za-z]+)\s+((?!0000)[0-9]{4})\z"
)
# Dates in requests: YYYY-MM-DD.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_long_date(text: str) -> str:
    """Return SQL that parses a date such as ``4 March 1971``. The month is case-insensitive."""
    day, month, year = (
        f"regexp_extract({text}, r'{_LONG_DATE_PATTERN}', {i})" for i in (1, 2, 3)
    )
    month_lower = f"translate({month}, '{ascii_uppercase}', '{ascii_lowercase}')"
    month_number = f"array_position({_MONTH_ARRAY.lower()}, {month_lower})"
    return f"try_cast({year} || '-' || {month_number} || '-' || {day} AS date)"


def format_long_date(date: str) -> str:
    """Return SQL that formats a date in the form accepted by ``parse_long_date``."""
    month = f"{_MONTH_ARRAY}[month({date}) - 1]"
    return f"format_string('%d %s %04d', day({date}), {month}, year({date}))"


def parse_iso_date(text: str) -> str:
    """Return SQL that parses a valid calendar date in strict YYYY-MM-DD format."""
    return f"if({text} RLIKE r'{_ISO_DATE_PATTERN}', try_cast({text} AS date), NULL)"
