"""Parse and format monetary amounts."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.missing import finite_or_null

# USD per unit of each supported currency.
USD_RATES = {"USD": 1.0, "INR": 0.012, "EUR": 1.08, "GBP": 1.27}


def extract_amount(text: Column) -> Column:
    """Extract the first number from a price string, negated if a minus sign precedes it.

    Thousands separators and abbreviation dots are ignored: ``Rs.1,200.50`` parses as 1200.5.
    """
    cleaned = F.regexp_replace(text, r",|(?<=[A-Za-z])\.", "")
    amount = F.regexp_extract(cleaned, r"\d*\.?\d+", 0).try_cast("double")
    is_negative = text.contains("-") & text.rlike(r"\A[^\d-]*-")
    # Adding zero turns -0.0 into 0.0.
    return F.when(
        has_amount(text), F.when(is_negative, -1.0).otherwise(1.0) * amount + 0.0
    )


def strip_amount(text: Column) -> Column:
    """Parse a price string after removing everything except digits and dots.

    This is lossy: signs are dropped, ``Rs.45`` parses as 0.45, and multiple dots give null.
    """
    stripped = F.regexp_replace(text, r"[^\d.]+", "")
    return F.when(has_amount(text), stripped.try_cast("double"))


def has_amount(text: Column) -> Column:
    """Return true if the text contains a digit; never null."""
    return text.isNotNull() & text.rlike(r"\d")


def format_amount(value: Column) -> Column:
    """Format a double to two decimals, rounding half away from zero; null if it is not finite."""
    overflow_fallback = F.when(
        finite_or_null(value).isNotNull(), F.format_string("%.2f", value)
    )
    return F.coalesce(value.try_cast("decimal(38,2)").cast("string"), overflow_fallback)


def exchange_rate(currency: Column, rates: Mapping[str, float] = USD_RATES) -> Column:
    """Look up the exchange rate by exact currency code, or return null if it is unknown."""
    entries = [
        F.lit(item) for code, rate in rates.items() for item in (code, float(rate))
    ]
    return F.try_element_at(F.create_map(*entries), currency)
