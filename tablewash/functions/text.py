"""Normalization, match keys and format patterns for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse each run of ASCII whitespace to a single space."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def email_key(text: Column) -> Column:
    """Return the lowercased email as a match key, or null if it has no ``@``."""
    return F.when(text.contains("@"), F.lower(text))


def name_key(text: Column) -> Column:
    """Lowercase and sort a name's words so ``LEE, Ann`` matches ``Ann Lee``; null if no words."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.when(text.rlike(r"[\p{L}\p{N}]"), F.array_join(F.sort_array(words), " "))


def value_shape(text: Column) -> Column:
    """Return a format pattern: ``9`` per ASCII digit and ``a`` per run of ASCII letters."""
    return F.regexp_replace(F.regexp_replace(text, "[A-Za-z]+", "a"), "[0-8]", "9")
