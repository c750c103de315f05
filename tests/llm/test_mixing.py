"""Tests for source mixing: targets, exponentially tilted sampling rates and rounding to copy counts."""

import random
from collections import Counter

import numpy as np
import pytest

from tablewash.llm.mixing import round_robin_weights, mix, weights_by_source, plan_mix
from tests.llm.support import (
    documents,
    edge_case_rows,
    as_multiset,
    with_conflicting_columns,
    split_words,
)
from tests.support import session_setting


def test_targets_are_weighted_and_capped_at_twice_source_size(spark):
    # Sources sort by code point as B, a, b, é, null, so their weights are 5, 2, 1, 5, 2.
    sizes = {"a": 100, "é": 0, None: 400, "B": 20, "b": 480}
    rows = [
        (i, "w " * size, "en", source) for i, (source, size) in enumerate(sizes.items())
    ]
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        plan_rows = plan_mix(
            documents(spark, rows), round_robin_weights([5, 2, 1]), 1.5
        ).collect()
    assert {row.source: row.source_size for row in plan_rows} == sizes
    targets = {row.source: row.target for row in plan_rows}
    assert targets == pytest.approx({"B": 40, "a": 200, "b": 460, "é": 0, None: 800})


def test_rates_are_exponentially_tilted_and_copies_meet_targets(spark, no_broadcast):
    rng = random.Random(0)
    sources = rng.choices(["hot", "up", "down", "none"], [5, 2, 2, 1], k=1500)
    rows = [
        (i, "w " * int(rng.lognormvariate(4, 1)), "en", s)
        for i, s in enumerate(sources)
    ]
    weight_fn = weights_by_source({"hot": 5, "up": 5, "down": 0.3})
    plan = plan_mix(documents(spark, rows), weight_fn, max_copies=3).toPandas()

    assert plan.copies.between(np.floor(plan.rate), np.ceil(plan.rate)).all()
    assert plan.rate.max() == 3 and not plan[plan.source == "none"].copies.any()
    for _, source_plan in plan[plan.source != "none"].groupby("source"):
        size = source_plan["size"]
        target = source_plan.target.iloc[0]
        unclipped = source_plan[
            source_plan.rate.between(1e-9, 3, "neither") & (size > 0)
        ]
        tilts = np.log(unclipped.rate) / unclipped["size"]
        assert tilts.min() == pytest.approx(tilts.max())
        assert source_plan.rate @ size == pytest.approx(target, rel=2e-4)
        assert abs(source_plan.copies @ size - target) <= size.max() / 2

    mixed = (
        mix(documents(spark, rows[::-1], 1), weight_fn, max_copies=3)
        .select("doc_id")
        .collect()
    )
    assert Counter(key for (key,) in mixed) == +Counter(
        dict(zip(plan.doc_id, plan.copies))
    )


def test_handles_edge_case_documents(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    weight_fn = round_robin_weights([5, 2, 1])
    plan_rows = plan_mix(docs, weight_fn, 1.5).collect()
    sizes = [(key, len(split_words(text))) for key, text, *_ in edge_case_rows()]
    assert as_multiset((row.doc_id, row.size) for row in plan_rows) == as_multiset(
        sizes
    )
    assert {row.copies for row in plan_rows if not row.size} == {1}
    assert {row.copies for row in plan_rows} <= {0, 1, 2} and plan_rows[
        0
    ].draw == "mine"
    mixed = mix(docs, weight_fn, 1.5).collect()
    assert set(mixed) <= set(docs.collect()) and len(mixed) == sum(
        row.copies for row in plan_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), round_robin_weights([1])).collect() == []
