"""A DataFrame-backed naive Bayes classifier for dirty data and any number of classes.

Each numeric feature is modelled per class by a heavy-tailed distribution fitted to its exact
quartiles, so outliers neither distort the fit nor dominate a prediction. Missing numeric features
are ignored. One categorical feature adjusts the prior.

Each row is assigned the most probable of all classes. Each discrete feature, such as the category
or a binned numeric value, yields its most frequent class as a candidate. The best candidate's score
is a lower bound, and only classes that provably cannot reach it are pruned.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.missing import finite_or_null
from tablewash.operators.skew import lookup_join
from tablewash.operators.statistics import GROUP_SIZE, count_values, values_at_ranks
from tablewash.session import run_concurrently
from tablewash.sources.scratch import materialize, materialize_and_count

# Pseudo-count that smooths each category's prior toward the global class frequencies.
_PRIOR_WEIGHT = 20.0
# Interquartile range of the feature distribution, Student's t with three degrees of freedom.
_QUARTILE_DISTANCE = 1.53
# Fallback likelihood for a feature that was never observed in a class.
_UNSEEN_PROBABILITY = 1e-4
# The upper bound on each class's score is rounded up to a power of this ratio.
_LEVEL_RATIO = 8.0
_ROUNDING_MARGIN = 1 + 1e-9


@dataclass(frozen=True)
class BayesModel:
    """A fitted naive Bayes model.

    ``classes`` holds each ``_label``, its prior (``_share``) and its distribution parameters per
    feature (``_curves``).
    """

    bin_widths: Mapping[str, float]
    category: str
    classes: DataFrame
    category_counts: DataFrame
    nominees: DataFrame

    @property
    def most_frequent(self) -> str:
        return self.classes.orderBy(F.desc("_share"), "_label").first()["_label"]

    def predict(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add the most probable class as ``output_col``; ``key`` must be unique."""
        inputs = materialize(df.select(key, *self.bin_widths, self.category))
        candidates = inputs.withColumn(
            "_clue", _extract_features(self.bin_widths, self.category)
        )
        candidates = lookup_join(candidates, self.nominees, ["_clue"], "inner")
        candidates = lookup_join(candidates, self.classes, ["_label"], "inner")
        candidates = lookup_join(
            candidates, self.category_counts, [self.category, "_label"]
        )
        score = self._odds()
        bounds = materialize(
            candidates.groupBy(*inputs.columns).agg(F.max(score).alias("_to_beat"))
        )
        prediction = F.max_by("_label", F.struct(score, "_label")).alias(output_col)
        return df.join(self._with_rivals(bounds).groupBy(key).agg(prediction), key)

    def _odds(self) -> Column:
        score = _smoothed_count()
        for column in self.bin_widths:
            value = finite_or_null(F.col(column))
            params = F.col("_curves")[column]
            standardized = (value - params["center"]) / params["scale"]
            density = 1 / (params["scale"] * (1 + standardized**2 / 3) ** 2)
            score *= F.when(value.isNull(), 1.0).otherwise(
                F.coalesce(density, F.lit(_UNSEEN_PROBABILITY))
            )
        return score

    def _with_rivals(self, df: DataFrame) -> DataFrame:
        """Join each row to every class whose score at peak density could reach ``_to_beat``.

        Each peak is divided by the feature's lowest peak and floored at one, so a class's upper
        bound holds whichever features are missing. The bound is rounded up to a discrete level for
        use as a join key.
        """
        upper_bound, threshold = _smoothed_count() * _ROUNDING_MARGIN, F.col("_to_beat")
        peaks = {
            column: 1 / F.col("_curves")[column]["scale"] for column in self.bin_widths
        }
        min_peaks = self.classes.agg(*map(F.min, peaks.values())).first()
        for (column, peak), min_peak in zip(peaks.items(), min_peaks):
            normalizer = max(min_peak or 0.0, _UNSEEN_PROBABILITY)
            upper_bound *= F.greatest(peak / normalizer, F.lit(1.0))
            threshold /= F.when(finite_or_null(F.col(column)).isNull(), 1.0).otherwise(
                normalizer
            )

        # The null category holds each class's fallback for categories it was never observed in.
        observed = lookup_join(
            self.category_counts.dropna(subset=self.category), self.classes, ["_label"]
        )
        candidates = observed.unionByName(self.classes, allowMissingColumns=True)
        candidates = materialize(
            candidates.withColumn("_level", F.ceil(F.log(_LEVEL_RATIO, upper_bound)))
        )
        levels = F.lit(candidates.agg(F.collect_set("_level")).first()[0]).cast(
            "array<long>"
        )
        eligible_levels = F.filter(
            levels, lambda level: F.pow(_LEVEL_RATIO, level) >= threshold
        )
        category_keys = F.array_distinct(F.array(self.category, F.lit(None)))
        df = df.withColumn("_level", F.explode(eligible_levels))
        df = df.withColumn(self.category, F.explode(category_keys))
        return lookup_join(
            df, candidates, [self.category, "_level"], "inner", null_safe=True
        )


def fit_bayes(
    train: DataFrame, label_col: str, bin_widths: Mapping[str, float], category_col: str
) -> BayesModel | None:
    """Fit a classifier on ``category_col`` and the numeric columns in ``bin_widths``.

    Return None if there are no labelled rows.
    """
    selected = train.select(F.col(label_col).alias("_label"), *bin_widths, category_col)
    labelled, n_rows = materialize_and_count(
        selected.dropna(subset="_label"), F.lit(True)
    )
    if not n_rows:
        return None

    def fit_classes() -> DataFrame:
        priors = labelled.groupBy("_label").agg((F.count("*") / n_rows).alias("_share"))
        return priors.join(_fit_curves(labelled, list(bin_widths)), "_label", "left")

    def count_by_category() -> DataFrame:
        return labelled.groupBy(category_col, "_label").agg(
            F.count("*").alias("_count")
        )

    def build_candidates() -> DataFrame:
        features = labelled.select(
            "_label", _extract_features(bin_widths, category_col).alias("_clue")
        )
        top_label = F.min_by("_label", F.struct(-F.col("count"), "_label")).alias(
            "_label"
        )
        return (
            features.groupBy("_clue", "_label").count().groupBy("_clue").agg(top_label)
        )

    builders = [fit_classes, count_by_category, build_candidates]
    tables = run_concurrently(
        train.sparkSession, lambda build: materialize(build()), builders
    )
    return BayesModel(bin_widths, category_col, *tables)


def _smoothed_count() -> Column:
    return _PRIOR_WEIGHT * F.col("_share") + F.zeroifnull("_count")


def _extract_features(bin_widths: Mapping[str, float], category_col: str) -> Column:
    """Explode each row into hashed discrete features.

    These are a constant, each input, and the first numeric input crossed with every other input.
    """
    inputs = [
        *(F.rint(F.col(name) / width) for name, width in bin_widths.items()),
        F.col(category_col),
    ]
    features = [
        (),
        *((col,) for col in inputs),
        *((inputs[0], col) for col in inputs[1:]),
    ]
    serialized = [
        F.struct(F.lit(i), *feature).cast("string")
        for i, feature in enumerate(features)
    ]
    return F.explode(F.array(*map(F.xxhash64, serialized)))


def _fit_curves(df: DataFrame, numeric_cols: list[str]) -> DataFrame:
    """Fit each feature's center and scale per class, skipping those whose IQR is always zero."""
    # Rounding reduces cardinality and removes floating-point noise from derived features.
    rounded = F.rint(finite_or_null(F.col("value") * 1000)) / 1000
    unpivoted = df.unpivot("_label", numeric_cols, "input", "value").withColumn(
        "value", rounded
    )
    group_cols = ["input", "_label"]
    ranks = {f"q{i}": F.ceil(F.col(GROUP_SIZE) * i / 4) for i in (1, 2, 3)}
    counts = count_values(unpivoted, group_cols, "value")
    quartiles = materialize(values_at_ranks(counts, group_cols, "value", ranks))
    iqr = F.col("q3") - F.col("q1")
    max_iqr_by_feature = quartiles.groupBy("input").agg(
        finite_or_null(F.max(iqr)).alias("widest")
    )
    scale = F.greatest(iqr, F.col("widest") / 10) / _QUARTILE_DISTANCE
    params = F.struct(F.col("q2").alias("center"), scale.alias("scale"))
    return (
        quartiles.join(F.broadcast(max_iqr_by_feature.filter("widest > 0")), "input")
        .groupBy("_label")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("input", params))).alias(
                "_curves"
            )
        )
    )
