"""Probabilistic record linkage for contacts.

Each field of a pair is mapped to a Fellegi-Sunter comparison level, and a logistic regression
learns a weight per level. There are at most 4**5 comparison patterns regardless of the number of
pairs, so Spark counts the patterns in one pass and the weights are fitted from those counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.dates import DATE_FORMATS, parse_date
from tablewash.functions.missing import missing_to_null
from tablewash.functions.phones import phone_key
from tablewash.functions.text import normalize_whitespace, email_key, name_key
from tablewash.operators.skew import lookup_join
from tablewash.operators.totals import any_true, alias_columns, union_all
from tablewash.sources.scratch import materialize, materialize_and_count

FIELDS = ("name", "email", "phone", "date", "score")
MISSING, DIFFERENT, CLOSE, EQUAL = LEVELS = range(4)

_MAX_EDIT_DISTANCE = 2
_LOCAL_DIGITS = 7
_LENIENT_DATE_FORMATS = (*DATE_FORMATS, "yyyy/M/d", "d.M.yyyy", "MMM d, yyyy")
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25

# Contacts are compared if they match on every field of at least one blocking key.
_BLOCKING_KEYS = (("email",), ("phone",), ("name", "date"), ("name", "score"))


@dataclass(frozen=True)
class Matcher:
    """A logistic regression model with one weight per field and comparison level."""

    weights: Sequence[Sequence[float]]

    def probability(self, levels: Sequence[Column | str] = FIELDS) -> Column:
        """Return a pair's match probability from the levels added by ``compare_pairs``."""
        log_odds = sum(
            F.get(F.lit(list(w)), level) for level, w in zip(levels, self.weights)
        )
        return 1 / (1 + F.exp(-log_odds))


def build_match_profiles(contacts: DataFrame) -> DataFrame:
    """Return each contact's ``id`` and normalized fields, with invalid values set to null."""
    normalized_cols = {
        name: normalize_whitespace(F.col(name)) for name in ("email", "join_date")
    }
    return contacts.withColumns(normalized_cols).select(
        "id",
        name_key(F.col("name")).alias("name"),
        email_key(F.col("email")).alias("email"),
        phone_key(F.col("phone")).alias("phone"),
        parse_date(F.col("join_date"), _LENIENT_DATE_FORMATS).alias("date"),
        missing_to_null(contacts, "score").alias("score"),
    )


def compare_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add comparison levels to the pairs whose ``left_id`` and ``right_id`` both have profiles.

    The comparison is symmetric.
    """
    joined = pairs
    for side in ("left", "right"):
        profile = profiles.select(
            F.col("id").alias(f"{side}_id"), F.struct(*FIELDS).alias(side)
        )
        joined = lookup_join(joined, profile, [f"{side}_id"], "inner", keys_like=pairs)
    levels = _comparison_levels(F.col("left"), F.col("right"))
    return joined.select(*pairs.columns, *alias_columns(dict(zip(FIELDS, levels))))


def fit_matcher(pairs: DataFrame, label_col: str) -> Matcher:
    """Fit weights to compared pairs with a boolean ``label_col``; empty input gives all zeros."""
    pattern_counts = (
        pairs.groupBy(*FIELDS).agg(F.count(label_col), F.count_if(label_col)).collect()
    )
    patterns = np.array(sorted(pattern_counts), dtype=np.int64).reshape(
        -1, len(FIELDS) + 2
    )
    n_pairs = patterns[:, -2]
    n_matches = patterns[:, -1]
    weights = np.zeros(len(FIELDS) * len(LEVELS))
    features = np.eye(len(LEVELS))[patterns[:, :-2]].reshape(
        len(patterns), len(weights)
    )
    for _ in range(_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (n_matches - n_pairs * probability) - _RIDGE_PENALTY * weights
        )
        hessian = (features.T * (n_pairs * probability * (1 - probability))) @ features
        weights += np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
    return Matcher(weights.reshape(len(FIELDS), len(LEVELS)).tolist())


def build_candidate_groups(profiles: DataFrame, max_block_size: int = 64) -> DataFrame:
    """Group profiles by blocking key into ``members`` arrays for pairwise comparison.

    A block of up to ``max_block_size`` contacts forms one group. An oversized block, such as a
    shared email address, is split recursively on each remaining field until its sub-blocks are
    small enough or match on every field. Its contacts are also each paired with the one with the
    lowest ID. The cost therefore scales with the row count, and two contacts in a block are
    compared unless every block they share is oversized.
    """
    masks = [
        sum(1 << FIELDS.index(field) for field in fields) for fields in _BLOCKING_KEYS
    ]
    contacts = profiles.select(F.struct("id", *FIELDS).alias("profile"))
    assignments = _assign_blocks(contacts, F.lit(masks))
    groups = []
    while True:
        block_sizes = assignments.groupBy("block").count().filter("count > 1")
        is_oversized = F.col("count") > max_block_size
        candidates, n_oversized = materialize_and_count(
            lookup_join(assignments, materialize(block_sizes), ["block"], "inner"),
            is_oversized,
        )
        members = F.sort_array(F.collect_list("profile")).alias("members")
        groups.append(
            candidates.filter(~is_oversized)
            .groupBy("block")
            .agg(members)
            .select("members")
        )
        if not n_oversized:
            return union_all(groups)
        oversized = candidates.filter(is_oversized)
        representatives = oversized.groupBy("block").agg(
            F.min("profile").alias("first")
        )
        pairs = lookup_join(oversized, representatives, ["block"]).filter(
            "profile.id != first.id"
        )
        groups.append(pairs.select(F.array("first", "profile").alias("members")))
        next_masks = F.array(
            *(F.col("mask").bitwiseOR(1 << bit) for bit in range(len(FIELDS)))
        )
        assignments = _assign_blocks(
            oversized, F.array_remove(next_masks, F.col("mask"))
        ).distinct()


def link_matches(groups: DataFrame, matcher: Matcher, threshold: float) -> DataFrame:
    """Return edges that connect the matching members of each group.

    Each member links to the first match of each of its matches, so a fully matching group produces
    one edge per member rather than one per pair.
    """
    members = F.col("members")
    matches = F.col("matches")

    def find_preceding_matches(member: Column, i: Column) -> Column:
        def is_match(j: Column) -> Column:
            probability = matcher.probability(_comparison_levels(members[j], member))
            return (j == i) | (probability > threshold)

        return F.filter(F.sequence(F.lit(0), i), is_match)

    def build_edges(match_indices: Column, i: Column) -> Column:
        parents = F.array_distinct(
            F.transform(match_indices, lambda j: members[matches[j][0]]["id"])
        )
        return F.transform(
            parents, lambda parent: F.struct(parent.alias("lead"), members[i]["id"])
        )

    matched = groups.withColumn("matches", F.transform(members, find_preceding_matches))
    return matched.select(
        F.inline_outer(F.flatten(F.transform(matches, build_edges)))
    ).toDF("lead", "id")


def _assign_blocks(contacts: DataFrame, masks: Column) -> DataFrame:
    """Hash each ``profile`` to one ``block`` per field bitmask, skipping masks with null fields."""
    field_flags = [F.getbit("mask", F.lit(bit)) == 1 for bit in range(len(FIELDS))]
    values = [F.col("profile")[field] for field in FIELDS]
    block_key = F.xxhash64(
        "mask", *(F.when(used, value) for used, value in zip(field_flags, values))
    )
    return (
        contacts.select("profile", F.explode(masks).alias("mask"))
        .filter(
            ~any_true(used & value.isNull() for used, value in zip(field_flags, values))
        )
        .withColumn("block", block_key)
    )


def _comparison_levels(left: Column, right: Column) -> list[Column]:
    return [_level(field, left[field], right[field]) for field in FIELDS]


def _level(field: str, left: Column, right: Column) -> Column:
    if field in ("name", "email"):
        is_close = F.levenshtein(left, right, _MAX_EDIT_DISTANCE) >= 0
    elif field == "phone":
        is_close = F.right(left, F.lit(_LOCAL_DIGITS)) == F.right(
            right, F.lit(_LOCAL_DIGITS)
        )
    elif field == "date":
        is_close = F.date_format(left, "yyyy-dd-MM") == right.cast("string")
    else:
        is_close = F.lit(False)
    return (
        F.when(left.isNull() | right.isNull(), MISSING)
        .when(left == right, EQUAL)
        .when(is_close, CLOSE)
        .otherwise(DIFFERENT)
    )
