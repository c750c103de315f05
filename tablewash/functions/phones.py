"""Validate phone numbers and normalize them to ASCII digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PHONE_LENGTH = 10


def extract_digits(text: Column) -> Column:
    """Remove all non-digit characters. Null becomes an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\D+", "")


def bare_phone(text: Column, length: int = PHONE_LENGTH) -> Column:
    """Normalize a phone number to at most its last ``length`` digits, dropping country codes."""
    return F.substring(extract_digits(text), -length, length)


def is_bad_phone(text: Column, length: int = PHONE_LENGTH) -> Column:
    """Return true if the text is not exactly ``length`` digits; false for null."""
    return text.isNotNull() & ~text.rlike(rf"\A\d{{{length}}}\z")


def phone_key(text: Column, length: int = PHONE_LENGTH) -> Column:
    """Return the normalized phone as a match key; null if incomplete or one repeated digit."""
    valid_pattern = rf"\A(?!(\d)\1*\z)\d{{{length}}}"
    matches = F.regexp_extract_all(bare_phone(text, length), F.lit(valid_pattern), 0)
    return F.get(matches, 0)
