"""Robust additive regression, fitted with one aggregation per term.

The prediction is the sum of an intercept, a linear term for each numeric feature and an effect for
each categorical feature. Effects are stored in lookup tables and joined, so high-cardinality
features are supported. Missing or unseen values contribute zero.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablewash.functions.missing import finite_or_null
from tablewash.operators.skew import lookup_join
from tablewash.sources.scratch import materialize

# Pseudo-count of zero-residual rows that shrinks each category's effect toward zero.
_SHRINKAGE = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    base: float
    lines: Mapping[str, Row] = field(default_factory=dict)
    levels: Mapping[str, DataFrame] = field(default_factory=dict)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``, clipping numeric features to the training range."""
        prediction, joined = F.lit(self.base), df
        for column, term in self.lines.items():
            value = _clip(finite_or_null(F.col(column)), term.low, term.high)
            prediction += F.coalesce(term.slope * (value - term.center), F.lit(0.0))
        for column, effects in self.levels.items():
            joined = lookup_join(joined, effects, [column], keys_like=df)
            prediction += F.coalesce(f"_level_{column}", F.lit(0.0))
        return joined.select(*df.columns, prediction.alias(output_col))

    def without(self, category_col: str) -> "AdditiveModel":
        return replace(
            self, levels={c: t for c, t in self.levels.items() if c != category_col}
        )


def fit_additive(
    train: DataFrame,
    target_col: str,
    category_cols: Sequence[str],
    numeric_cols: Sequence[str],
    max_residual: float,
) -> AdditiveModel | None:
    """Fit each term to the previous terms' residuals; return None if ``target_col`` has no values.

    The most predictive column should come first in ``category_cols``. Later terms are fitted to
    residuals clipped to ``max_residual``, which limits the influence of typos in the target.
    """
    train = train.dropna(subset=target_col).select(
        target_col, *category_cols, *numeric_cols
    )
    intercept = train.agg(F.avg(target_col)).first()[0]
    if intercept is None:
        return None
    residual = F.col(target_col) - F.col("_estimate")
    clipped_residual = _clip(residual, -max_residual, max_residual)
    model = _fit_categorical_term(
        AdditiveModel(intercept), train, category_cols[0], residual
    )
    model = _fit_linear_terms(model, train, numeric_cols, clipped_residual)
    for column in category_cols[1:]:
        model = _fit_categorical_term(model, train, column, clipped_residual)
    return model


def _fit_categorical_term(
    model: AdditiveModel, train: DataFrame, column: str, residual: Column
) -> AdditiveModel:
    effect = (F.sum(residual) / (F.count("*") + _SHRINKAGE)).alias(f"_level_{column}")
    effects = (
        model.predict(train.dropna(subset=column), "_estimate")
        .groupBy(column)
        .agg(effect)
    )
    return replace(model, levels={**model.levels, column: materialize(effects)})


def _fit_linear_terms(
    model: AdditiveModel,
    train: DataFrame,
    numeric_cols: Sequence[str],
    residual: Column,
) -> AdditiveModel:
    def fit_term(value: Column) -> Column:
        return F.struct(
            F.regr_slope(residual, value).alias("slope"),
            F.avg(value).alias("center"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )

    aggs = [
        fit_term(finite_or_null(F.col(column))).alias(column) for column in numeric_cols
    ]
    terms = (
        model.predict(train, "_estimate").agg(*aggs).first().asDict() if aggs else {}
    )
    valid_terms = {
        c: t for c, t in terms.items() if t.slope and math.isfinite(t.slope * t.center)
    }
    return replace(model, lines=valid_terms)


def _clip(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)
