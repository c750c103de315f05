"""Find rows that violate validation rules."""

from collections.abc import Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.dates import is_malformed_date
from tablewash.functions.phones import is_bad_phone
from tablewash.operators.totals import any_true
from tablewash.schema import require_columns, require_text


def find_invalid_dates(df: DataFrame, column: str) -> DataFrame:
    """Return rows whose date string is not in YYYY-MM-DD format. Null is valid."""
    require_text(df, column)
    return df.filter(is_malformed_date(F.col(column)))


def find_invalid_phones(df: DataFrame, column: str) -> DataFrame:
    """Return rows whose phone number is not exactly ten digits. Null is valid."""
    require_text(df, column)
    return df.filter(is_bad_phone(F.col(column)))


def is_out_of_domain(value: Column, allowed_values: Collection) -> Column:
    return value.isNull() | ~value.isin(*allowed_values)


def find_off_domain(
    df: DataFrame, column: str, allowed_values: Collection
) -> DataFrame:
    """Return rows whose value has no exact match in ``allowed_values``. Null is a violation."""
    require_columns(df, column)
    return df.filter(is_out_of_domain(F.col(column), allowed_values))


def compile_rule(df: DataFrame, rule: str) -> Column:
    """Parse a SQL predicate into a Column; raise ``ValueError`` if it cannot filter ``df``."""
    try:
        condition = F.expr(rule)
        # Also select it: a filter can resolve columns dropped from df, but a projection cannot.
        df.filter(condition).select(condition)
    except AnalysisException as error:
        raise ValueError(f"invalid rule {rule!r}: {error.getMessage()}") from error
    return condition


def flag_by_rule(df: DataFrame, key: str, rules: Mapping[str, str]) -> DataFrame:
    """Return the distinct ``key`` and ``rule_name`` pairs where the rule's SQL predicate is true."""
    require_columns(df, key)
    conditions = {name: compile_rule(df, rule) for name, rule in rules.items()}
    matched_rules = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return (
        df.filter(any_true(conditions.values()))
        .select(key, F.explode(matched_rules.cast("array<string>")).alias("rule_name"))
        .dropna(subset="rule_name")
        .distinct()
    )


def failure_reasons(failures: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or an empty string."""
    return F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in failures.items())
    )
