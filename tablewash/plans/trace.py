"""Collect metrics for multiple steps in a single pass over a table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablewash.functions.missing import missing_to_null
from tablewash.operators.totals import Counts, alias_columns
from tablewash.plans.steps import Repair
from tablewash.schema import column_family

_PREFIX = "_tally"


class Trace:
    """A DataFrame wrapper that tracks per-step metrics in extra columns as repairs are applied.

    The metrics are aggregated once, at the end. Counters placed between steps would double-count
    whenever executor loss makes Spark recompute part of a shuffle.
    """

    def __init__(self, df: DataFrame):
        self.df = df

    @property
    def tallies(self) -> list[str]:
        return [name for name in self.df.columns if name.startswith(_PREFIX)]

    def note(self, step: int, **metrics: Column) -> "Trace":
        """Add metric columns for ``step`` with the current values of boolean or numeric inputs."""
        metric_columns = {
            f"{_PREFIX}:{step}:{name}": value.cast("long")
            for name, value in metrics.items()
        }
        return Trace(self.df.withColumns(metric_columns)) if metric_columns else self

    def rewrite(self, step: int, repair: Repair) -> "Trace":
        """Apply a row-preserving repair and record changed rows in the ``affected`` metric."""
        backup_columns = {
            f"_old_{name}": missing_to_null(self.df, name) for name in repair.rewrites
        }
        repaired_df = repair.apply(self.df.withColumns(backup_columns))
        affected = F.lit(False)
        for backup, name in zip(backup_columns, repair.rewrites):
            new_value = missing_to_null(repaired_df, name)
            if (column_family(repaired_df, backup) == "str") == (
                column_family(repaired_df, name) == "str"
            ):
                affected |= ~new_value.eqNullSafe(F.col(backup))
            else:
                affected |= new_value.isNotNull() | F.isnotnull(backup)
        return Trace(
            Trace(repaired_df).note(step, affected=affected).df.drop(*backup_columns)
        )

    def try_out(
        self,
        step: int,
        repair: Repair,
        checks: Callable[[DataFrame], dict[str, Column]],
    ) -> "Trace":
        """Dry-run a row-preserving repair: record its check results, then restore the columns."""
        backup_names = {name: f"_old_{name}" for name in repair.rewrites}
        repaired_df = repair.apply(
            self.df.withColumns(
                {backup: F.col(name) for name, backup in backup_names.items()}
            )
        )
        traced_df = Trace(repaired_df).note(step, **checks(repaired_df)).df
        restored_df = traced_df.withColumns(
            {name: F.col(backup) for name, backup in backup_names.items()}
        )
        return Trace(restored_df.drop(*backup_names.values()))

    def sums(self) -> dict[str, Column]:
        """Return a sum expression per metric column, preserving totals when rows are combined."""
        return {name: F.expr(f"coalesce(sum(`{name}`), 0)") for name in self.tallies}

    def totals(self) -> DataFrame:
        """Return a single-row DataFrame with the sum of each metric."""
        return self.df.agg(*alias_columns(self.sums()))

    def watch(self) -> tuple[DataFrame, Observation]:
        """Return the DataFrame without its metric columns, and an ``Observation`` of their sums.

        The sums are available once the returned DataFrame has been written.
        """
        observation = Observation()
        return (
            self.df.observe(observation, *alias_columns(self.sums())).drop(
                *self.tallies
            ),
            observation,
        )


def group_counts_by_step(totals: Counts) -> dict[int, Counts]:
    """Group a trace's metric totals by step, in step order."""
    counts: dict[int, Counts] = {}
    for column, value in totals.items():
        _, step, name = column.split(":", 2)
        counts.setdefault(int(step), {})[name] = value
    return dict(sorted(counts.items()))
