"""Exact, read-only profiling of tables and columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.missing import is_missing, missing_to_null
from tablewash.functions.numbers import parse_number
from tablewash.functions.text import value_shape
from tablewash.operators.totals import alias_columns
from tablewash.schema import require_columns, require_text


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row of aggregates per ``column_name``, computed in a single pass."""
    require_columns(df, *columns)
    row_structs = [
        F.struct(*alias_columns({"column_name": F.lit(name), **build_aggregates(name)}))
        for name in columns
    ]
    return df.agg(F.array(*row_structs).alias("rows")).select(F.inline("rows"))


def profile_schema(df: DataFrame) -> DataFrame:
    """Return each column's 1-based ``position``, ``data_type``, ``n_rows`` and ``n_missing``."""
    return aggregate_per_column(
        df,
        df.columns,
        lambda name: {
            "position": F.lit(df.columns.index(name) + 1),
            **_basic_aggregates(df, name),
        },
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return each column's ``n_rows`` and ``n_missing``."""
    return profile_schema(df).select("column_name", "n_rows", "n_missing")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``data_type``, ``n_rows``, ``n_missing`` and exact ``n_distinct``."""
    return aggregate_per_column(
        df,
        columns,
        lambda name: {
            **_basic_aggregates(df, name),
            "n_distinct": F.count_distinct(missing_to_null(df, name)),
        },
    )


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, formatted for display.

    All columns except ``order_by`` are cast to string, with missing values as empty strings.
    """
    require_columns(df, order_by)
    display_cols = {
        name: F.coalesce(missing_to_null(df, name).cast("string"), F.lit(""))
        for name in df.columns
        if name != order_by
    }
    return df.orderBy(order_by).limit(n).withColumns(display_cols)


def sample_values(
    df: DataFrame,
    columns: Sequence[str],
    order_by: str,
    n: int,
    skip_nulls: bool = False,
) -> DataFrame:
    """Unpivot the first ``n`` rows into ``column_name``, ``position``, ``order_by`` and ``value``.

    With ``skip_nulls``, rows with a missing value in any of ``columns`` are filtered out first.
    """
    require_columns(df, order_by, *columns)
    filtered_df = df.dropna(subset=list(columns)) if skip_nulls else df
    sample_df = filtered_df.select(order_by, *columns).orderBy(order_by).limit(n)
    return (
        sample_df.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("rows"))
        .select(F.posexplode("rows"))
        .select((F.col("pos") + 1).alias("position"), "col.*")
        .unpivot(["position", order_by], list(columns), "column_name", "value")
        .select("column_name", "position", order_by, "value")
    )


def profile_value_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_values``, ``share`` and an ``example`` per string column and pattern (``shape``)."""
    require_text(df, *columns)
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value").dropna()
    counts_df = unpivoted_df.groupBy("column_name", "value").count()
    patterns_df = counts_df.groupBy(
        "column_name", value_shape(F.col("value")).alias("shape")
    ).agg(F.sum("count").alias("n_values"), F.min("value").alias("example"))
    column_totals_df = counts_df.groupBy("column_name").agg(
        F.sum("count").alias("n_all")
    )
    share = (F.col("n_values") / F.col("n_all")).alias("share")
    return patterns_df.join(F.broadcast(column_totals_df), "column_name").select(
        "column_name", "shape", "n_values", share, "example"
    )


def infer_column_types(
    df: DataFrame,
    columns: Sequence[str],
    min_numeric_percent: int = 80,
    min_integer_percent: int = 90,
) -> DataFrame:
    """Suggest ``int``, ``float`` or ``str`` for string columns, and count values lost by casting.

    A column is numeric if at least ``min_numeric_percent`` of its non-null values parse as numbers,
    and ``int`` if at least ``min_integer_percent`` of those are integers.
    """
    require_text(df, *columns)
    parsed_df = df.select(
        *columns, *(parse_number(F.col(c)).alias(f"_number_{c}") for c in columns)
    )
    counts_df = aggregate_per_column(
        parsed_df,
        columns,
        lambda name: {
            "n_values": F.count(name),
            "n_numeric": F.count(f"_number_{name}"),
            "n_whole": F.count_if(
                F.col(f"_number_{name}") == F.rint(f"_number_{name}")
            ),
        },
    )
    n_values = F.col("n_values")
    n_numeric = F.col("n_numeric")
    is_string = (n_values == 0) | (100 * n_numeric < min_numeric_percent * n_values)
    is_integer = 100 * F.col("n_whole") >= min_integer_percent * n_numeric
    suggested_type = F.when(is_string, "str").when(is_integer, "int").otherwise("float")
    n_lost = F.when(is_string, 0).otherwise(n_values - n_numeric)
    return counts_df.withColumns({"suggested_type": suggested_type, "n_lost": n_lost})


def _basic_aggregates(df: DataFrame, name: str) -> dict[str, Column]:
    return {
        "data_type": F.lit(df.schema[name].dataType.simpleString()),
        "n_rows": F.count("*"),
        "n_missing": F.count_if(is_missing(df, name)),
    }
