"""Resample corpus sources to target sizes by upsampling and downsampling documents.

Entropy balancing (Hainmueller, 2012) finds the per-document sampling rates that meet each source's
target while minimizing KL divergence from using every document once. The rates have the form
``min(max_copies, exp(tilt * size))``, where the per-source exponential tilts minimize a convex
dual. Rates change most for long documents, so targets are met by changing few documents.

Sizes are word counts. All per-source state stays in DataFrames, so there is no limit on the number
of sources. Null is treated as a regular source value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.columns import WORD_PATTERN, pack_row, unpack_row, null_to_empty
from tablewash.llm.staging import freeing_shuffles
from tablewash.operators.history import with_running_total
from tablewash.operators.skew import lookup_join
from tablewash.operators.totals import sum_or_zero
from tablewash.schema import require_columns
from tablewash.sources.scratch import IterationState, materialize

# Adds a `weight` column to a DataFrame that has a `source` column.
WeightFunction = Callable[[DataFrame], DataFrame]

_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 100
_PRIORITY_LEVELS = 1 << 16


def weights_by_source(
    weights: dict[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up each source's weight, falling back to ``default``."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(default)))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that cycles ``weights`` over sources in code point order, nulls last."""
    if not weights or min(weights) < 0:
        raise ValueError("expected one or more weights, none of them negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        with_ones = sources.withColumn("one", F.lit(1))
        ranked = with_running_total(
            with_ones, [], [F.asc_nulls_last("source")], "one", "rank"
        )
        weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
        weight = F.get(F.lit([float(w) for w in weights]), weight_idx)
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` to each document.

    A budget of ``total_share`` times the corpus word count is split across sources by weight. Each
    target is capped at ``max_copies`` times the source size, and the excess is redistributed to the
    other sources. Each ``rate`` is rounded up or down to ``copies`` using a hash of key, text and
    ``seed``, so that a source deviates from its target by at most half a document or 0.01%. The
    result is deterministic.

    Null or empty text has size 0 and gets one copy, or none if its source has zero weight. Long
    texts are not truncated. Rows with the same key, text and source are rounded identically, and
    keys may be null. Empty input returns no rows. Other columns pass through, but the five output
    columns overwrite any existing columns with the same names.
    """
    plan = _build_mix_plan(
        docs, weight_fn, total_share, max_copies, seed, key, text, source
    )
    output_columns = ("size", "source_size", "target", "rate", "copies")
    return unpack_row(plan, **{name: F.col(name) for name in output_columns})


def mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Emit each row ``copies`` times, as computed by ``plan_mix``, with its columns unchanged."""
    plan = _build_mix_plan(
        docs, weight_fn, total_share, max_copies, seed, key, text, source
    )
    return unpack_row(plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))))


def allocate_targets(
    sources: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` word count based on its ``source_size`` and ``weight``.

    Uses water-filling: the level (words per unit weight) rises until no more sources hit their cap.
    """
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight").cast("double")
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (cap <= level * weight)
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            sum_or_zero("source_size"),
            sum_or_zero(F.when(is_capped, F.col("source_size"))),
            sum_or_zero(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, level * weight))
        prev_n_capped = n_capped
        level = max(
            level,
            (total_share * total_words - max_copies * capped_words) / uncapped_weight,
        )


def solve_tilts(
    size_counts: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Add each source's ``tilt`` by solving the dual with Newton's method.

    ``size_counts`` holds document counts by ``source`` and ``size``. The dual's gradient is the
    expected word count minus the target. Sources are disjoint, so the Hessian is diagonal and one
    aggregation computes the step for every source. A step outside the bracketing interval falls
    back to bisection. Sources whose target is zero or at the cap have no finite tilt and get null.
    """
    log_ratio = "ln(target / source_size)"
    is_active = F.expr(f"target > 0 AND target < source_size * {max_copies}")
    initial_state = sources.withColumns(
        {
            "open": is_active,
            "tilt": F.when(
                is_active, F.expr(f"{log_ratio} * source_size / squared_sizes")
            ),
            "low": F.when(
                is_active, F.expr(f"least({log_ratio}, {log_ratio} / source_size)")
            ),
            "high": F.when(
                is_active, F.expr(f"greatest({log_ratio}, {log_ratio} / source_size)")
            ),
        }
    )
    checkpoints = IterationState()
    state, n_active = checkpoints.save(initial_state, F.col("open"))
    for _ in range(_MAX_NEWTON_STEPS):
        if not n_active:
            return state.select(*sources.columns, "tilt")
        updated = _newton_step(size_counts, state.filter("open"), max_copies)
        state, n_active = checkpoints.save(
            updated.unionByName(state.filter("NOT open")), F.col("open")
        )
    raise RuntimeError(f"the tilts of {n_active} sources did not converge")


def _newton_step(
    size_counts: DataFrame, state: DataFrame, max_copies: int
) -> DataFrame:
    rate = _rate(max_copies)
    expected_words = F.col("count") * F.col("size") * rate
    source_stats = (
        lookup_join(size_counts, state, ["source"], "inner", null_safe=True)
        .groupBy(*state.columns)
        .agg(
            _deterministic_sum(expected_words).alias("words"),
            _deterministic_sum(
                F.when(rate < max_copies, expected_words * F.col("size"))
            ).alias("curvature"),
        )
    )
    bracketed = source_stats.withColumns(
        {
            "open": F.abs(F.col("words") - F.col("target"))
            > _TOLERANCE * (F.col("target") + 1),
            "low": F.expr("if(words < target, tilt, low)"),
            "high": F.expr("if(words < target, high, tilt)"),
            "step": F.expr("tilt - try_divide(words - target, curvature)"),
        }
    )
    tilt = """CASE WHEN NOT open THEN tilt
                   WHEN step > low AND step < high THEN step
                   ELSE sign(low) * sqrt(low * high) END"""
    return bracketed.withColumn("tilt", F.expr(tilt)).select(*state.columns)


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that the result does not depend on task completion order."""
    return F.sum(value.cast("decimal(38, 8)")).cast("double")


def _rate(max_copies: int) -> Column:
    fallback_rate = (
        F.when(F.col("size") == 0, F.signum("weight")).when(
            F.col("target") > 0, max_copies
        )
    ).otherwise(0.0)
    tilted_rate = F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(max_copies))
    return F.when(F.isnull("tilt"), fallback_rate).otherwise(tilted_rate)


def _build_mix_plan(
    docs: DataFrame,
    weight_fn: WeightFunction,
    total_share: float,
    max_copies: int,
    seed: int,
    key: str,
    text: str,
    source: str,
) -> DataFrame:
    require_columns(docs, key, text, source)
    if total_share < 0 or max_copies < 1:
        raise ValueError(
            "total_share must not be negative, and max_copies must be positive"
        )
    packed = pack_row(
        docs,
        source=F.col(source).cast("string"),
        size=F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long"),
        draw=F.pmod(F.xxhash64(key, text, F.lit(seed)), F.lit(1 << 52)),
    )
    with freeing_shuffles(docs.sparkSession):
        doc_stats = materialize(packed.drop("row"))
        size_counts = materialize(doc_stats.groupBy("source", "size").count())
        n_words = F.col("size") * F.col("count")
        sources = size_counts.groupBy("source").agg(
            F.sum(n_words).alias("source_size"),
            _deterministic_sum(n_words * F.col("size").cast("double")).alias(
                "squared_sizes"
            ),
        )
        targets = allocate_targets(
            materialize(weight_fn(sources)), total_share, max_copies
        )
        tilts = solve_tilts(size_counts, targets, max_copies)
        cutoffs = _priority_cutoffs(_with_sampling_rates(doc_stats, tilts, max_copies))
        source_params = materialize(
            lookup_join(tilts, materialize(cutoffs), ["source"], null_safe=True)
        )
    should_round_up = F.coalesce(F.col("priority") <= F.col("cutoff"), F.lit(False))
    copies = (F.floor("rate") + should_round_up.cast("int")).cast("int")
    return _with_sampling_rates(
        packed, source_params, max_copies, doc_stats
    ).withColumn("copies", copies)


def _with_sampling_rates(
    docs: DataFrame,
    sources: DataFrame,
    max_copies: int,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add the sampling ``rate`` and the ``priority`` for rounding it up (lowest first).

    Uses Pareto order sampling (Rosen, 1997): the probability of rounding up is approximately the
    fractional part of the rate. Integer rates get a null priority.
    """
    joined = lookup_join(docs, sources, ["source"], null_safe=True, keys_like=keys_like)
    uniform = (F.col("draw") + 0.5) / (1 << 52)
    fraction = F.col("rate") % 1
    down_score = uniform * (1 - fraction)
    up_score = (1 - uniform) * fraction
    priority = F.when(
        fraction > 0, F.floor(_PRIORITY_LEVELS * down_score / (down_score + up_score))
    )
    return joined.withColumn("rate", _rate(max_copies)).withColumn("priority", priority)


def _priority_cutoffs(doc_rates: DataFrame) -> DataFrame:
    """Return each source's largest priority at which rounding up moves it closer to its target."""
    priority_totals = materialize(
        doc_rates.groupBy("source", "target", "priority").agg(
            F.sum(F.floor("rate") * F.col("size")).alias("sure"),
            F.sum("size").alias("extra"),
        )
    )
    base_sizes = materialize(
        priority_totals.groupBy("source").agg(F.sum("sure").alias("sure"))
    )
    candidates = priority_totals.dropna(subset="priority").drop("sure")
    cumulative = with_running_total(
        candidates, ["source"], ["priority"], "extra", "extras"
    )
    selected = lookup_join(
        cumulative, base_sizes, ["source"], null_safe=True, keys_like=candidates
    ).filter("sure + extras - extra / 2 < target")
    return selected.groupBy("source").agg(F.max("priority").alias("cutoff"))
