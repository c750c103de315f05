"""Recipe step actions and the operators that implement them.

``bind_step`` validates a step against the dataset's spec and the current schemas. It reads data
only to confirm that the rows a step references exist and that its value fits the column.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tablewash.operators import (
    cells,
    duplicates,
    foreign_keys,
    inspection,
    normalize,
    nulls,
)
from tablewash.operators.fixes import fix_outliers
from tablewash.operators.merges import merge_rows
from tablewash.operators.outliers import flag_outliers
from tablewash.operators.rules import flag_by_rule
from tablewash.operators.totals import literal_rows
from tablewash.quality import (
    Completeness,
    Integrity,
    QualitySpec,
    Standardization,
    Tables,
)
from tablewash.schema import column_family, require_columns
from tablewash.sources.catalog import SCHEMAS

PLAIN_DECIMAL = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)")

# The fields of a client action that hold its argument and row IDs, by action type.
_ARGUMENT_FIELDS = {
    "fill_nulls": "value",
    "deduplicate": "strategy",
    "normalize_column": "format",
    "cast_column": "target_type",
    "remove_orphans": "ref_table",
    "fix_outlier": "value",
}
_ROW_ID_FIELDS = {"fix_outlier": ("row_id",), "merge_rows": ("id1", "id2")}


@dataclass(frozen=True)
class Step:
    """One action on one table. ``argument`` is its value, strategy, format or type.

    ``fix_outlier`` and ``merge_rows`` apply a whole table of edits, unless ``rows`` holds the key
    of a single row to fix, or the keys of the row to keep and the row to drop. ``rule`` is a SQL
    predicate that ``flag_outliers`` uses instead of the spec's range.
    """

    table_name: str | None
    action_type: str | None
    column_name: str | None = None
    argument: str | None = None
    step_id: int | None = field(default=None, compare=False)
    rows: tuple[int | None, ...] = ()
    rule: str | None = None

    @classmethod
    def from_action(cls, action: Mapping[str, Any], spec: QualitySpec) -> "Step":
        """Build a step from a client action, using the default table if ``table`` is not set."""
        action_type = action.get("action_type")
        argument = action.get(_ARGUMENT_FIELDS.get(action_type))
        default_table = (
            spec.tables[-1] if action_type == "remove_orphans" else spec.tables[0]
        )
        return cls(
            action.get("table") or default_table,
            action_type,
            action.get("column"),
            None if argument is None else str(argument),
            rows=tuple(
                action.get(field_name)
                for field_name in _ROW_ID_FIELDS.get(action_type, ())
            ),
            rule=action.get("rule"),
        )


@dataclass(frozen=True)
class Repair:
    """A table transformation that either rewrites existing columns or drops rows.

    ``removes`` names the defect counts it reduces to zero by dropping exactly the counted rows.
    ``findings`` builds a report on the table before the repair is applied.
    """

    apply: Callable[[DataFrame], DataFrame]
    rewrites: tuple[str, ...] = ()
    shuffles_rows: bool = False
    removes: tuple[str, ...] = ()
    findings: Callable[[DataFrame], DataFrame] | None = None

    @property
    def drops_rows(self) -> bool:
        return not self.rewrites


def bind_step(
    step: Step, spec: QualitySpec, tables: Tables
) -> Repair | DataFrame | None:
    """Return the step's repair, its findings if it is read-only, or ``None`` for ``done``.

    Raise ``ValueError`` if the step is invalid.
    """
    if step.table_name not in spec.tables:
        raise ValueError(f"unknown table {step.table_name!r}")
    handlers = {
        "inspect": _inspect,
        "fix_outlier": _fix_outlier,
        "done": lambda *_: None,
    }
    for spec_type, spec_handlers in _ACTION_HANDLERS.items():
        if isinstance(spec, spec_type):
            handlers |= spec_handlers
    if step.action_type not in handlers:
        raise ValueError(
            f"action {step.action_type!r} does not apply to {step.table_name}"
        )
    return handlers[step.action_type](step, spec, tables)


def standard_recipe(spec: QualitySpec, tables: Tables) -> list[Step]:
    """Return the repair steps for the spec's defects, in their default order.

    Dropping rows with missing values is excluded: it reaches a perfect score by discarding data.
    """
    if isinstance(spec, Completeness):
        return [Step(spec.table, "fill_nulls", name) for name in spec.columns]
    if isinstance(spec, Standardization):
        return [
            Step(spec.table, "deduplicate", argument="exact"),
            Step(spec.table, "deduplicate", argument="fuzzy"),
            Step(spec.table, "normalize_column", spec.date, "DATE"),
            Step(spec.table, "normalize_column", spec.phone, "PHONE"),
        ]
    if isinstance(spec, Integrity):
        fixable_columns = spec.ranges if spec.fixes in tables else ()
        return [
            *(
                Step(table, "cast_column", name, target_type)
                for (table, name), target_type in spec.types.items()
            ),
            Step(spec.child, "remove_orphans", spec.foreign_key),
            *(Step(spec.parent, "fix_outlier", name) for name in fixable_columns),
            Step(spec.parent, "normalize_column", spec.currency, spec.target_currency),
        ]
    raise ValueError(f"no repairs are known for {type(spec).__name__}")


def must_precede(spec: QualitySpec, first: Step, second: Step) -> bool:
    """Return whether running ``first`` after ``second`` would corrupt the data.

    Fixes specify amounts in the row's original currency, which conversion overwrites.
    """
    return (
        isinstance(spec, Integrity)
        and (first.action_type, second.action_type)
        == ("fix_outlier", "normalize_column")
        and first.column_name in (spec.amount, spec.currency)
    )


def _inspect(step: Step, spec: QualitySpec, tables: Tables) -> DataFrame:
    """Profile the step's column, or the whole table if the column is unspecified or unknown."""
    df = tables[step.table_name]
    if step.column_name not in df.columns:
        totals = (
            spec.count(df).drop("near_dups")
            if isinstance(spec, Standardization)
            else None
        )
        return inspection.inspect_table(df, totals)
    key = spec.key_of(step.table_name) or df.columns[0]
    # For completeness specs, sample non-missing values to show what a fill value should look like.
    skip_missing = isinstance(spec, Completeness)
    return inspection.inspect_column(
        df, step.column_name, key, 5 if skip_missing else 8, skip_missing
    )


def _fill_nulls(step: Step, spec: Completeness, tables: Tables) -> Repair:
    df = tables[step.table_name]
    column = step.column_name
    value = step.argument
    if value is None:
        value = nulls.default_for(df, column, spec.defaults)
    elif (family := column_family(df, column)) != "str":
        value = (
            float(_parse_decimal(value)) if family == "float" else _parse_decimal(value)
        )
    return Repair(partial(nulls.fill_nulls, values={column: value}), (column,))


def _drop_nulls(step: Step, spec: Completeness, tables: Tables) -> Repair:
    if step.column_name is None:
        return Repair(nulls.drop_incomplete_rows)
    return Repair(lambda df: nulls.drop_nulls(df, step.column_name))


def _deduplicate(step: Step, spec: Standardization, tables: Tables) -> Repair:
    strategies = {
        "exact": partial(
            duplicates.dedup_exact, order_by=spec.key, columns=spec.compared
        ),
        "fuzzy": partial(
            duplicates.dedup_casefold, order_by=spec.key, column=spec.email
        ),
    }
    strategy = "exact" if step.argument is None else step.argument.lower()
    if strategy not in strategies:
        raise ValueError(f"unknown strategy {step.argument!r}; use exact or fuzzy")
    removes = ("exact_dups",) if strategy == "exact" else ("exact_dups", "near_dups")
    return Repair(strategies[strategy], shuffles_rows=True, removes=removes)


def _merge_rows(step: Step, spec: Standardization, tables: Tables) -> Repair:
    if step.rows:
        keep_id, drop_id = step.rows
        request = {"request_id": 0, "keep_id": keep_id, "drop_id": drop_id}
        df = _require_rows(step, spec, tables)
        requests = literal_rows(df.sparkSession, [request], SCHEMAS["merge_requests"])
    else:
        requests = _get_auxiliary_table(tables, "merge_requests")
    return Repair(
        partial(merge_rows, key=spec.key, requests=requests), shuffles_rows=True
    )


def _normalize_text(step: Step, spec: Standardization, tables: Tables) -> Repair:
    """Build a repair from the first normalizer that matches the column or the requested format.

    The spec's date and phone columns match their normalizers regardless of the requested format.
    """
    column = step.column_name
    requested_format = (step.argument or "").upper()
    require_columns(tables[step.table_name], column)
    normalizers_by_priority = [
        (spec.date, ("DATE", "YYYY-MM-DD"), normalize.normalize_dates),
        (spec.phone, ("PHONE",), normalize.normalize_phones),
        (None, ("LOWERCASE",), normalize.lowercase),
        (None, ("UPPERCASE",), normalize.uppercase),
    ]
    for spec_column, formats, operator in normalizers_by_priority:
        if column == spec_column or requested_format in formats:
            is_date = operator is normalize.normalize_dates
            findings = (
                partial(inspection.inspect_dates, column=column) if is_date else None
            )
            return Repair(
                partial(operator, column=column), (column,), findings=findings
            )
    raise ValueError(f"unknown format {step.argument!r}")


def _convert_currency(step: Step, spec: Integrity, tables: Tables) -> Repair:
    if (
        step.column_name != spec.currency
        and (step.argument or "").upper() != spec.target_currency
    ):
        raise ValueError(f"unknown format {step.argument!r}")
    return Repair(spec.convert_currency, (spec.amount, spec.currency))


def _cast_column(step: Step, spec: Integrity, tables: Tables) -> Repair:
    column = step.column_name
    target_type = step.argument
    is_string_cast = (
        normalize.CASTS.get(str(target_type).lower()) is normalize.cast_string
    )

    def cast(df: DataFrame) -> DataFrame:
        if (step.table_name, column) in spec.money_text and not is_string_cast:
            df = normalize.parse_money(df, column, spec.money_mode)
        return normalize.cast_columns(df, {column: target_type})

    return Repair(cast, (column,))


def _remove_orphans(step: Step, spec: Integrity, tables: Tables) -> Repair:
    if step.table_name != spec.child:
        raise ValueError(f"{step.table_name} has no foreign key")
    foreign_key = step.column_name or spec.foreign_key
    parent = _get_auxiliary_table(tables, step.argument or spec.parent)
    matches_spec = foreign_key == spec.foreign_key and parent is tables[spec.parent]
    return Repair(
        lambda df: foreign_keys.remove_orphans(
            df, foreign_key, parent, spec.parent_key
        ),
        removes=("orphans",) if matches_spec else (),
    )


def _join_inspect(step: Step, spec: Integrity, tables: Tables) -> DataFrame:
    child = tables[spec.child]
    parent = tables[spec.parent]
    return foreign_keys.find_orphans(child, spec.foreign_key, parent, spec.parent_key)


def _flag_outliers(step: Step, spec: Integrity, tables: Tables) -> DataFrame:
    df = tables[step.table_name]
    key = spec.key_of(step.table_name) or df.columns[0]
    if step.rule:
        return flag_by_rule(df, key, {step.rule: step.rule})
    ranges = spec.ranges if step.table_name == spec.parent else {}
    return flag_outliers(df, key, ranges, [step.column_name])


def _fix_outlier(step: Step, spec: QualitySpec, tables: Tables) -> Repair:
    key = spec.key_of(step.table_name)
    columns = (step.column_name,)
    if step.rows:
        value = cells.fitted_value(
            _require_rows(step, spec, tables), step.column_name, step.argument
        )
        return Repair(
            lambda df: cells.set_cell(df, key, *step.rows, *columns, value), columns
        )
    if not isinstance(spec, Integrity) or step.table_name != spec.parent:
        raise ValueError(f"there are no fixes for {step.table_name}")
    fixes = _get_auxiliary_table(tables, spec.fixes)
    return Repair(partial(fix_outliers, key=key, columns=columns, fixes=fixes), columns)


def _parse_decimal(text: str) -> Decimal:
    if not PLAIN_DECIMAL.fullmatch(text):
        raise ValueError(f"{text!r} is not a number")
    return Decimal(text)


def _require_rows(step: Step, spec: QualitySpec, tables: Tables) -> DataFrame:
    """Return the step's table after validating that every referenced row exists."""
    df = tables[step.table_name]
    key = spec.key_of(step.table_name)
    if key is None:
        raise ValueError(f"{step.table_name} has no key to name rows by")
    for row_id in step.rows:
        if df.filter(df[key] == row_id).isEmpty():
            raise ValueError(f"{step.table_name} has no row {row_id}")
    return df


def _get_auxiliary_table(tables: Tables, name: str | None) -> DataFrame:
    if name not in tables:
        raise ValueError(f"the step needs the table {name!r}, which was not given")
    return tables[name]


_ACTION_HANDLERS = {
    Completeness: {"fill_nulls": _fill_nulls, "drop_nulls": _drop_nulls},
    Standardization: {
        "deduplicate": _deduplicate,
        "normalize_column": _normalize_text,
        "merge_rows": _merge_rows,
    },
    Integrity: {
        "normalize_column": _convert_currency,
        "cast_column": _cast_column,
        "remove_orphans": _remove_orphans,
        "flag_outliers": _flag_outliers,
        "join_inspect": _join_inspect,
    },
}
