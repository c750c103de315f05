"""Audit the effect of each recipe step on rows, defect counts and quality scores.

Recomputing every metric after each step would scan the tables once per step. Instead, consecutive
column rewrites are measured in a single scan, with each step's defects recorded in extra columns.
A check that requires a shuffle is rerun only if its counts cannot be derived from the step itself.
"""

from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.operators.totals import Counts, collect_counts
from tablewash.plans.recipes import Stage, run_recipe
from tablewash.plans.steps import Step
from tablewash.plans.trace import Trace, group_counts_by_step
from tablewash.quality import QualitySpec, TableCheck, Tables


def audit_recipe(
    spec: QualitySpec,
    tables: Tables,
    steps: Sequence[Step],
    baseline: Counts | None = None,
) -> list[dict[str, Any]]:
    """Return a baseline audit record for the input (``step`` 0), then one record per step.

    Each record contains the step and its ``success``, the number of rows dropped or changed
    (``affected``), each table's row count as ``<table>_rows``, the spec's counts,
    ``issues_remaining`` and the scores. Audits of the same tables can reuse a ``baseline`` from
    ``spec.measure``.
    """
    stages = _run_and_materialize_reused(spec, tables, steps)
    count_queries = [
        ("traces", trace.totals())
        for table in spec.tables
        for trace in _build_traces(spec, table, tables[table], stages)
    ]
    if baseline is None:
        count_queries += [(0, check.count(tables)) for check in spec.table_checks()]
    count_queries += [
        (n, check.count(stages[n - 1].tables))
        for n, check in _checks_to_rerun(spec, stages)
    ]
    check_counts = collect_counts(count_queries)
    trace_counts = group_counts_by_step(check_counts.pop("traces"))

    records, counts = [], baseline or {}
    for step_number, stage in enumerate([Stage(Step(None, None), tables), *stages]):
        step_counts = (
            spec.type_checks(stage.tables)
            | trace_counts.get(step_number, {})
            | check_counts.get(step_number, {})
        )
        counts = counts | {"affected": 0} | step_counts
        baseline = baseline or counts
        if stage.repair and stage.repair.drops_rows:
            row_count_key = f"{stage.step.table_name}_rows"
            counts["affected"] = records[-1][row_count_key] - counts[row_count_key]
            for check in spec.table_checks():
                counts |= stage.lowered(check, counts, counts["affected"])
        records.append(
            {"step": step_number, **stage.outcome(), **spec.assess(counts, baseline)}
        )
    return records


def _checks_to_rerun(
    spec: QualitySpec, stages: Sequence[Stage]
) -> Iterator[tuple[int, TableCheck]]:
    """Yield ``(step_number, check)`` for each check that must be rerun after a step."""
    for check in spec.table_checks():
        is_resolved = False
        for step_number, stage in enumerate(stages, start=1):
            if stage.needs_recount(check, is_resolved):
                is_resolved = False
                yield step_number, check
            elif stage.repair and set(check.names) <= set(stage.repair.removes):
                is_resolved = True


def _run_and_materialize_reused(
    spec: QualitySpec, tables: Tables, steps: Sequence[Step]
) -> list[Stage]:
    """Run the recipe, materializing a shuffled table only if it is reused beyond the next trace."""
    stages = run_recipe(spec, tables, steps)
    row_drop_indices = [
        i for i, stage in enumerate(stages) if stage.repair and stage.repair.drops_rows
    ]
    n_reused = max(
        [
            0,
            *row_drop_indices,
            *(step_number for step_number, _ in _checks_to_rerun(spec, stages)),
        ]
    )
    if not any(
        stage.repair and stage.repair.shuffles_rows for stage in stages[:n_reused]
    ):
        return stages
    materialized_stages = run_recipe(spec, tables, steps[:n_reused], save_shuffles=True)
    return materialized_stages + run_recipe(
        spec, materialized_stages[-1].tables, steps[n_reused:]
    )


def _build_traces(
    spec: QualitySpec, table: str, df: DataFrame, stages: Sequence[Stage]
) -> Iterator[Trace]:
    """Yield one trace for the input, and a new one after each step that drops rows."""

    def start_trace(step_number: int, input_df: DataFrame) -> Trace:
        checks = {f"{table}_rows": F.lit(1), **spec.row_checks(table, input_df)}
        return Trace(input_df).note(step_number, **checks)

    trace = start_trace(0, df)
    for step_number, stage in enumerate(stages, start=1):
        if stage.repair is None or stage.step.table_name != table:
            continue
        if stage.repair.drops_rows:
            yield trace
            trace = start_trace(step_number, stage.tables[table])
        else:
            trace = trace.rewrite(step_number, stage.repair)
            trace = trace.note(step_number, **spec.row_checks(table, trace.df))
    yield trace
