"""Data quality checks and the scores derived from their defect counts.

A spec defines the columns, bounds and weights, so it can be applied to any tables. Spark counts
the defects, and the collected totals are then scored against a baseline: the same counts, measured
before cleaning. All scores are between 0 and 1.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.dates import is_malformed_date
from tablewash.functions.missing import is_missing, missing_to_null
from tablewash.functions.money import USD_RATES
from tablewash.functions.numbers import as_double
from tablewash.functions.phones import is_bad_phone
from tablewash.operators.foreign_keys import count_orphans
from tablewash.operators.normalize import convert_currency
from tablewash.operators.outliers import Range
from tablewash.operators.rules import is_out_of_domain
from tablewash.operators.totals import (
    Counts,
    any_true,
    collect_counts,
    conditional_counts,
    alias_columns,
    sum_or_zero,
    union_all,
)
from tablewash.schema import column_family

Tables = Mapping[str, DataFrame]

SCORE_PLACES = 4


def defect_free_ratio(defects: int, total: int) -> float:
    """Return ``1 - defects / total``, floored at 0, or 1 if ``total`` is zero.

    Pass the row count to measure conformity, or the initial defect count to measure repair progress.
    """
    return max(0.0, 1 - defects / total) if total else 1.0


@dataclass(frozen=True)
class TableCheck:
    """A table-level check for defects that can only be detected by comparing rows.

    ``count`` returns one row with the counts listed in ``names``, computed from the columns in
    ``reads``. Once all counts are zero, only modifying a column in ``undone_by`` can increase them.
    """

    count: Callable[[Tables], DataFrame]
    names: Sequence[str]
    reads: Mapping[str, Collection[str]]
    undone_by: Mapping[str, Collection[str]]


class QualitySpec(ABC):
    """Quality checks for a dataset, grouped by cost: schema lookup, scan or shuffle."""

    @property
    @abstractmethod
    def tables(self) -> tuple[str, ...]:
        """The names of the tables that are checked."""

    @abstractmethod
    def issues(self, counts: Counts) -> int:
        """Return the number of remaining defects, as a Column if ``counts`` is a DataFrame."""

    @abstractmethod
    def scores(self, counts: Counts, baseline: Counts) -> dict[str, float]:
        """Return the component scores and the rounded overall ``score``."""

    @abstractmethod
    def key_of(self, table: str) -> str | None:
        """Return the key column of ``table``, or None if it has no key."""

    def type_checks(self, tables: Tables) -> Counts:
        return {}

    def row_checks(self, table: str, df: DataFrame) -> dict[str, Column]:
        """Return named conditions that flag row-level defects in ``table``."""
        return {}

    def table_checks(self) -> list[TableCheck]:
        return []

    def probes(self, tables: Tables) -> list[DataFrame]:
        """Build the single-row aggregates that count all row-level and table-level defects."""
        checks_by_table = {
            name: self.row_checks(name, tables[name]) for name in self.tables
        }
        row_aggs = [
            tables[name].agg(*conditional_counts(checks))
            for name, checks in checks_by_table.items()
            if checks
        ]
        return row_aggs + [check.count(tables) for check in self.table_checks()]

    def measure(self, tables: Tables) -> Counts:
        """Count all defects. Call this before cleaning to get the baseline."""
        return self.measure_each([tables])[0]

    def measure_each(self, snapshots: Sequence[Tables]) -> list[Counts]:
        """Count defects for several snapshots of the tables in one query."""
        counts = collect_counts(
            [(i, p) for i, s in enumerate(snapshots) for p in self.probes(s)]
        )
        return [
            self.type_checks(snapshot) | counts.get(i, {})
            for i, snapshot in enumerate(snapshots)
        ]

    def assess(self, counts: Counts, baseline: Counts) -> dict[str, Any]:
        """Return the counts together with ``issues_remaining`` and the scores."""
        return {
            **counts,
            "issues_remaining": self.issues(counts),
            **self.scores(counts, baseline),
        }

    def compare(self, before: Tables, after: Tables) -> list[dict[str, Any]]:
        """Assess the tables before and after cleaning."""
        baseline, counts = self.measure_each([before, after])
        return [self.assess(baseline, baseline), self.assess(counts, baseline)]


@dataclass(frozen=True)
class Completeness(QualitySpec):
    """Checks that the columns in ``defaults`` have no missing values.

    The score is the fraction of missing values resolved, averaged over the columns that had any.
    With a ``key``, ``compare`` tracks each missing cell individually, so newly missing values, which
    still count as issues, do not offset those that were resolved.
    """

    table: str
    defaults: Mapping[str, Any]
    key: str | None = None

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table,)

    def key_of(self, table: str) -> str | None:
        return self.key

    @property
    def columns(self) -> list[str]:
        return list(self.defaults)

    def row_checks(self, table: str, df: DataFrame) -> dict[str, Column]:
        return {f"missing_{name}": is_missing(df, name) for name in self.columns}

    def gaps(self, counts: Counts) -> Counts:
        """Return the missing value count per column, omitting columns that have none."""
        return {name: n for name in self.columns if (n := counts[f"missing_{name}"])}

    def issues(self, counts: Counts) -> int:
        return sum(self.gaps(counts).values())

    def scores(self, counts: Counts, baseline: Counts) -> dict[str, float]:
        remaining = self.gaps(counts)
        ratios = [
            defect_free_ratio(remaining.get(name, 0), n)
            for name, n in self.gaps(baseline).items()
        ]
        return {
            "score": round(sum(ratios) / len(ratios), SCORE_PLACES) if ratios else 1.0
        }

    def compare(self, before: Tables, after: Tables) -> list[dict[str, Any]]:
        if self.key is None:
            return super().compare(before, after)
        flagged_dfs = []
        for index, df in enumerate([before[self.table], after[self.table]]):
            checks = self.row_checks(self.table, df)
            flags = {f"{index} {name}": check for name, check in checks.items()}
            flagged_dfs.append(
                df.filter(any_true(checks.values())).select(
                    self.key, *alias_columns(flags)
                )
            )
        still_missing = {
            name: F.bool_or(f"0 {name}") & F.bool_or(f"1 {name}") for name in checks
        }
        per_key_df = (
            union_all(flagged_dfs).groupBy(self.key).agg(*alias_columns(still_missing))
        )
        unresolved_df = per_key_df.agg(
            *conditional_counts({name: F.col(name) for name in checks})
        )
        count_dfs = [*self.probes(before), *self.probes(after), unresolved_df]
        baseline, counts, unresolved_counts = collect_counts(
            list(enumerate(count_dfs))
        ).values()
        result = self.assess(counts, baseline) | self.scores(
            unresolved_counts, baseline
        )
        return [self.assess(baseline, baseline), result]


@dataclass(frozen=True)
class Standardization(QualitySpec):
    """Checks that rows are unique and that dates and phone numbers use the standard format.

    Rows are exact duplicates if they match on ``compared``, which includes the email, date and phone
    columns, and near duplicates if their lowercased ``email`` matches. Every exact duplicate is also
    a near duplicate.
    """

    table: str
    key: str
    compared: Sequence[str]
    email: str
    date: str
    phone: str
    # The weights of the uniqueness, date and phone scores.
    weights: tuple[float, float, float] = (0.4, 0.3, 0.3)

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table,)

    def key_of(self, table: str) -> str | None:
        return self.key

    def row_checks(self, table: str, df: DataFrame) -> dict[str, Column]:
        return {"n_rows": F.lit(True), **self.format_checks()}

    def table_checks(self) -> list[TableCheck]:
        def count_duplicates(tables: Tables) -> DataFrame:
            return self.count(tables[self.table]).select(names)

        names = ["exact_dups", "near_dups"]
        return [
            TableCheck(
                count_duplicates,
                names,
                {self.table: self.compared},
                {self.table: [self.email]},
            )
        ]

    def probes(self, tables: Tables) -> list[DataFrame]:
        return [self.count(tables[self.table])]

    def format_checks(self) -> dict[str, Column]:
        return {
            "bad_dates": is_malformed_date(F.col(self.date)),
            "bad_phones": is_bad_phone(F.col(self.phone)),
        }

    def count(self, df: DataFrame) -> DataFrame:
        """Return one row: ``n_rows``, ``exact_dups``, ``near_dups``, ``bad_dates``, ``bad_phones``."""
        row_count = F.col("_copies")
        checks = self.format_checks()
        per_email_df = (
            df.groupBy(
                *(missing_to_null(df, name).alias(name) for name in self.compared)
            )
            .agg(F.count("*").alias("_copies"))
            .groupBy(F.lower(self.email))
            .agg(
                F.sum(row_count).alias("n_rows"),
                F.sum(row_count - 1).alias("exact_dups"),
                (F.sum(row_count) - 1).alias("near_dups"),
                *alias_columns(
                    {
                        name: F.sum(F.when(is_invalid, row_count))
                        for name, is_invalid in checks.items()
                    }
                ),
            )
        )
        return per_email_df.agg(
            *(sum_or_zero(name).alias(name) for name in per_email_df.columns[1:])
        )

    def issues(self, counts: Counts) -> int:
        return counts["exact_dups"] + counts["bad_dates"] + counts["bad_phones"]

    def scores(self, counts: Counts, baseline: Counts) -> dict[str, float]:
        remaining, initial = (
            c["exact_dups"] + c["near_dups"] for c in (counts, baseline)
        )
        return _with_weighted_score(
            self.weights,
            uniqueness_score=defect_free_ratio(remaining, initial),
            date_score=defect_free_ratio(counts["bad_dates"], counts["n_rows"]),
            phone_score=defect_free_ratio(counts["bad_phones"], counts["n_rows"]),
        )


@dataclass(frozen=True)
class Integrity(QualitySpec):
    """Checks types, referential integrity, value ranges and currency for parent and child tables.

    ``types`` maps ``(table, column)`` to a type family, and ``money_text`` lists the columns that
    arrive as price strings. ``ranges``, ``amount`` and ``currency`` refer to parent columns, and
    ``fixes`` names a table of manual corrections to the parent.
    """

    parent: str
    parent_key: str
    child: str
    foreign_key: str
    types: Mapping[tuple[str, str], str]
    ranges: Mapping[str, Range]
    amount: str
    currency: str
    target_currency: str = "USD"
    rates: Mapping[str, float] = field(default_factory=USD_RATES.copy)
    default_rate: float | None = None
    money_text: Collection[tuple[str, str]] = ()
    money_mode: str = "extract"
    fixes: str | None = None
    child_key: str | None = None
    # The weights of the type, foreign key, outlier and currency scores.
    weights: tuple[float, float, float, float] = (0.25, 0.25, 0.25, 0.25)

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.parent, self.child)

    def key_of(self, table: str) -> str | None:
        return self.parent_key if table == self.parent else self.child_key

    def type_checks(self, tables: Tables) -> Counts:
        return {
            f"{column}_wrong_type": column_family(tables[table], column) != family
            for (table, column), family in self.types.items()
            if table in tables
        }

    def row_checks(self, table: str, df: DataFrame) -> dict[str, Column]:
        if table != self.parent:
            return {}
        currency_code = F.col(self.currency).cast("string")
        return {
            "n_parents": F.lit(True),
            **{
                f"{c}_outliers": r.excludes(as_double(df, c))
                for c, r in self.ranges.items()
            },
            "off_currency": is_out_of_domain(currency_code, [self.target_currency]),
        }

    def table_checks(self) -> list[TableCheck]:
        def count_orphan_rows(tables: Tables) -> DataFrame:
            child_df = tables[self.child]
            parent_df = tables[self.parent]
            return count_orphans(child_df, self.foreign_key, parent_df, self.parent_key)

        join_keys = {self.child: [self.foreign_key], self.parent: [self.parent_key]}
        return [TableCheck(count_orphan_rows, ["orphans"], join_keys, join_keys)]

    def convert_currency(self, df: DataFrame) -> DataFrame:
        """Convert amounts to the target currency using the spec's exchange rates."""
        return convert_currency(
            df,
            self.amount,
            self.currency,
            self.rates,
            self.target_currency,
            self.default_rate,
        )

    def outliers(self, counts: Counts) -> int:
        return sum(counts[f"{column}_outliers"] for column in self.ranges)

    def issues(self, counts: Counts) -> int:
        return self.outliers(counts) + counts["orphans"] + counts["off_currency"]

    def assess(self, counts: Counts, baseline: Counts) -> dict[str, Any]:
        return {**super().assess(counts, baseline), "outliers": self.outliers(counts)}

    def parent_scores(self, counts: Counts, baseline: Counts) -> dict[str, float]:
        """Return the outlier and currency scores, which need only the parent table's counts."""
        return {
            "outlier_score": defect_free_ratio(
                self.outliers(counts), self.outliers(baseline)
            ),
            "currency_score": defect_free_ratio(
                counts["off_currency"], counts["n_parents"]
            ),
        }

    def scores(self, counts: Counts, baseline: Counts) -> dict[str, float]:
        type_mismatches = sum(
            counts[f"{column}_wrong_type"] for _, column in self.types
        )
        return _with_weighted_score(
            self.weights,
            type_score=defect_free_ratio(type_mismatches, len(self.types)),
            reference_score=defect_free_ratio(counts["orphans"], baseline["orphans"]),
            **self.parent_scores(counts, baseline),
        )


def _with_weighted_score(
    weights: Sequence[float], **components: float
) -> dict[str, float]:
    score = sum(
        weight * value
        for weight, value in zip(weights, components.values(), strict=True)
    )
    return {**components, "score": round(score, SCORE_PLACES)}
