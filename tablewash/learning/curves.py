"""Expected values from a log-linear regression fitted per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.missing import finite_or_null
from tablewash.operators.skew import lookup_join, materialize_unless_small
from tablewash.schema import require_columns, require_numeric


def with_expected_value(
    df: DataFrame, group_col: str, x: str, y: str, output_col: str, min_rows: int = 20
) -> DataFrame:
    """Fit ``ln(y)`` on ``x`` by least squares per group and add predicted ``y`` as ``output_col``.

    Only rows with a non-null group, a finite ``x`` and a finite, positive ``y`` are used and
    returned. Groups with fewer than ``min_rows`` such rows or a constant ``x`` are dropped.
    """
    require_columns(df, group_col)
    require_numeric(df, x, y)
    valid_df = df.filter(
        F.isnotnull(group_col)
        & finite_or_null(F.col(x)).isNotNull()
        & (finite_or_null(F.col(y)) > 0)
    )
    params = F.struct(
        F.avg(x).alias("x"),
        F.avg(F.ln(y)).alias("y"),
        F.regr_slope(F.ln(y), x).alias("slope"),
    )
    can_fit = (F.count("*") >= min_rows) & (F.min(x) < F.max(x))
    fits = (
        valid_df.groupBy(group_col)
        .agg(F.when(can_fit, params).alias("_line"))
        .dropna(subset="_line")
    )
    expected = F.exp(
        F.col("_line.y") + F.col("_line.slope") * (F.col(x) - F.col("_line.x"))
    )
    return lookup_join(
        valid_df, materialize_unless_small(fits), [group_col], "inner"
    ).select(*df.columns, expected.alias(output_col))
