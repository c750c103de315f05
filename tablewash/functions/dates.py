"""Parse and validate date strings in mixed formats."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported formats in priority order. Ambiguous dates are day-first with "-", month-first with "/".
DATE_FORMATS = (
    "yyyy-M-d",
    "d-M-yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "MMM d yyyy",
    "MMMM d yyyy",
    "d MMM yyyy",
    "d MMMM yyyy",
    "yyyyMMdd",
)

# Regex for each supported format token.
_TOKEN_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "M": "(?:0?[1-9]|1[0-2])",
    "MM": "(?:0[1-9]|1[0-2])",
    "MMM": "[A-Za-z]{3}",
    "MMMM": "[A-Za-z]{3,9}",
    "d": r"(?:0?[1-9]|[12]\d|3[01])",
    "dd": r"(?:0[1-9]|[12]\d|3[01])",
}


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse the whole string with the first format that yields a valid date, or return null.

    Formats are Spark datetime patterns made of ``yyyy``, ``M`` to ``MMMM``, ``d``, ``dd`` and
    punctuation. Whitespace must match exactly, so normalize it in an earlier projection.
    """
    # A failed parse costs a JVM exception, so only try a format when its regex matches.
    return F.coalesce(
        *(
            F.when(text.rlike(_date_format_to_regex(fmt)), F.try_to_date(text, fmt))
            for fmt in formats
        )
    )


def is_ambiguous_date(text: Column) -> Column:
    """Return true if ``M/d/yyyy`` and ``d/M/yyyy`` give different valid dates; never null."""
    ambiguous_pattern = r"\A\s*0?([1-9]|(?<!0)1[0-2])/(?!0?\1/){M}/{yyyy}\s*\z".format(
        **_TOKEN_PATTERNS
    )
    return text.isNotNull() & text.rlike(ambiguous_pattern)


def is_malformed_date(text: Column) -> Column:
    """Return true for non-null text not matching dddd-dd-dd. Date validity is not checked."""
    return text.isNotNull() & ~text.rlike(r"\A\d{4}-\d{2}-\d{2}\z")


def _date_format_to_regex(date_format: str) -> str:
    tokens = [match.group() for match in re.finditer(r"([A-Za-z])\1*|.", date_format)]
    for token in tokens:
        if token.isalpha() and token not in _TOKEN_PATTERNS:
            raise ValueError(
                f"unsupported field {token!r} in date format {date_format!r}"
            )
    return r"\A" + "".join(_TOKEN_PATTERNS.get(t, re.escape(t)) for t in tokens) + r"\z"
