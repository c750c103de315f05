"""Greedy recipe search that repeatedly applies the repair with the largest score gain."""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import functions as F

from tablewash.operators.totals import Counts, collect_counts
from tablewash.plans.audit import audit_recipe
from tablewash.plans.recipes import Stage, run_recipe, run_step
from tablewash.plans.steps import Step, must_precede
from tablewash.plans.trace import Trace, group_counts_by_step
from tablewash.quality import QualitySpec, Tables

TARGET_SCORE = 0.99

_UNCHANGED = -1


class SearchResult(NamedTuple):
    """The chosen steps, an assessment of the input and of each step, and the cleaned tables."""

    steps: list[Step]
    assessments: list[dict[str, Any]]
    tables: Tables
    stop_reason: str


def search_recipe(
    spec: QualitySpec,
    tables: Tables,
    candidates: Sequence[Step],
    step_limit: int,
    target: float = TARGET_SCORE,
) -> SearchResult:
    """Apply the best candidate until the target or step limit is reached, or the score plateaus.

    Each iteration evaluates every candidate with no pending prerequisite. If none improves the
    score, one is still applied if another step depends on it. If applying all candidates in their
    given order respects dependencies, fits the limit and scores higher, return that result instead.
    """
    sequential_tables = (
        run_recipe(spec, tables, candidates)[-1].tables if candidates else tables
    )
    baseline, sequential_counts = spec.measure_each([tables, sequential_tables])
    greedy_result = _hill_climb(
        spec, tables, list(candidates), baseline, step_limit, target
    )
    score = spec.scores(sequential_counts, baseline)["score"]
    is_valid_order = not any(
        _is_blocked(spec, step, candidates[i:]) for i, step in enumerate(candidates)
    )
    if (
        is_valid_order
        and len(candidates) <= step_limit
        and score > greedy_result.assessments[-1]["score"]
    ):
        assessments = audit_recipe(spec, tables, candidates, baseline)
        reason = "target_reached" if score >= target else "no_gain"
        return SearchResult(list(candidates), assessments, sequential_tables, reason)
    return greedy_result


def _hill_climb(
    spec: QualitySpec,
    tables: Tables,
    pending: list[Step],
    baseline: Counts,
    step_limit: int,
    target: float,
) -> SearchResult:
    def score_trial(trial: tuple[Stage, Counts]) -> float:
        return spec.scores(trial[1], baseline)["score"]

    counts = baseline
    steps = []
    assessments = [spec.assess(baseline, baseline)]
    while assessments[-1]["score"] < target:
        if len(steps) >= step_limit:
            return SearchResult(steps, assessments, tables, "step_limit")
        trials = _evaluate_candidates(
            spec,
            tables,
            [s for s in pending if not _is_blocked(spec, s, pending)],
            counts,
        )
        improvements = [
            trial for trial in trials if score_trial(trial) > assessments[-1]["score"]
        ]
        prerequisites = [
            t
            for t in trials
            if any(must_precede(spec, t[0].step, step) for step in pending)
        ]
        if not improvements and not prerequisites:
            return SearchResult(steps, assessments, tables, "no_gain")
        stage, counts = max(improvements or prerequisites, key=score_trial)
        tables = stage.tables
        pending.remove(stage.step)
        steps.append(stage.step)
        assessments.append(spec.assess(counts, baseline))
    return SearchResult(steps, assessments, tables, "target_reached")


def _is_blocked(spec: QualitySpec, step: Step, pending: Sequence[Step]) -> bool:
    return any(must_precede(spec, other, step) for other in pending)


def _evaluate_candidates(
    spec: QualitySpec, tables: Tables, steps: Sequence[Step], current_counts: Counts
) -> list[tuple[Stage, Counts]]:
    """Return each step's stage and resulting counts, collecting all counts in a single query."""
    stages = [_build_stage(spec, tables, step, current_counts) for step in steps]
    count_queries = [
        ("traces", trace.totals())
        for table in spec.tables
        for trace in _build_traces(spec, table, tables, stages)
        if trace.tallies
    ]
    for check in spec.table_checks():
        is_passing = not any(current_counts[name] for name in check.names)
        recount_indices = [
            i
            for i, stage in enumerate(stages)
            if stage.needs_recount(check, is_passing)
        ]
        count_queries += [
            (index, check.count(stages[index].tables)) for index in recount_indices
        ]
    check_counts = collect_counts(count_queries)
    trace_counts = group_counts_by_step(check_counts.pop("traces", {}))
    trials = []
    for index, stage in enumerate(stages):
        new_counts = (
            spec.type_checks(stage.tables)
            | trace_counts.get(index, {})
            | check_counts.get(index, {})
        )
        if stage.repair and stage.repair.drops_rows:
            row_count_key = f"{stage.step.table_name}_rows"
            n_dropped = trace_counts[_UNCHANGED][row_count_key] - new_counts.pop(
                row_count_key
            )
            for check in spec.table_checks():
                new_counts |= stage.lowered(check, current_counts, n_dropped)
        trials.append((stage, current_counts | new_counts))
    return trials


def _build_stage(
    spec: QualitySpec, tables: Tables, step: Step, current_counts: Counts
) -> Stage:
    """Build a candidate's stage, skipping a removal step that has no rows to remove.

    Shuffled results are materialized so they can be reused if the candidate is selected.
    """
    stage = run_step(spec, tables, step)
    if (
        stage.repair
        and stage.repair.removes
        and not any(map(current_counts.get, stage.repair.removes))
    ):
        return Stage(step, tables)
    if stage.repair and stage.repair.shuffles_rows:
        return run_step(spec, tables, step, save_shuffles=True)
    return stage


def _build_traces(
    spec: QualitySpec, table: str, tables: Tables, stages: Sequence[Stage]
) -> Iterator[Trace]:
    """Yield one trace per step that drops rows, and one shared by all column rewrites."""
    checks = partial(spec.row_checks, table)
    row_count_metric = {f"{table}_rows": F.lit(1)}
    shared_trace = Trace(tables[table])
    for index, stage in enumerate(stages):
        if stage.repair is None or stage.step.table_name != table:
            continue
        if stage.repair.drops_rows:
            shared_trace = shared_trace.note(_UNCHANGED, **row_count_metric)
            yield Trace(stage.tables[table]).note(
                index, **row_count_metric, **checks(stage.tables[table])
            )
        else:
            shared_trace = shared_trace.try_out(index, stage.repair, checks)
    yield shared_trace
