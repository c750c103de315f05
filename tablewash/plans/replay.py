"""Replay a log of client actions with sequential semantics, without one pass per action.

Equivalent messages share a *signature*, and the number of signatures is bounded. Once a table-wide
repair has run, its signature is a *no-op*: running it again changes nothing until another repair
modifies its inputs. The replay therefore skips no-op repairs and batches the single-row fixes and
merges between the remaining repairs into a few joins. The number of passes scales with the repairs
that can change data, not with the length of the log.
"""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablewash.functions.numbers import (
    as_double,
    parse_number,
    round_to_cents,
    truncate,
)
from tablewash.operators import merges, normalize
from tablewash.operators.fixes import fix_outliers
from tablewash.operators.history import with_previous, with_running_total
from tablewash.operators.skew import lookup_join
from tablewash.operators.totals import (
    map_column_values,
    literal_rows,
    alias_columns,
    union_all,
)
from tablewash.plans.recipes import Stage, run_step
from tablewash.plans.steps import PLAIN_DECIMAL, Step
from tablewash.plans.trace import Trace
from tablewash.quality import (
    Completeness,
    Integrity,
    QualitySpec,
    Standardization,
    Tables,
)
from tablewash.schema import column_family
from tablewash.session import run_concurrently
from tablewash.sources.scratch import IterationState, materialize

_EFFECT_SCHEMA = "message_id bigint, rejection string, affected bigint, dropped bigint"
_KEYWORDS = ("exact", "fuzzy", "date", "yyyy-mm-dd", "phone", "lowercase", "uppercase")
_OTHER = "?"


def replay_actions(
    actions: DataFrame,
    tables: Tables,
    staff: Completeness,
    contacts: Standardization,
    shop: Integrity,
) -> tuple[DataFrame, Tables]:
    """Replay the decoded actions and return their outcomes and the final tables.

    Each outcome has the target ``table_name``, a nullable ``error``, the ``affected`` row count,
    and the table's ``n_rows`` after the action.
    """
    spark = actions.sparkSession
    specs = [staff, contacts, shop]
    log = materialize(
        _with_signatures(
            _resolve_action_targets(actions, staff, contacts, shop), tables, shop
        )
    )
    replays = run_concurrently(
        spark, lambda spec: _Replay(spec, tables, log).run(), specs
    )
    row_counts = dict(
        zip(tables, run_concurrently(spark, lambda df: df.count(), tables.values()))
    )

    effects = union_all(effect for replay in replays for effect in replay.effects)
    initial_count = map_column_values("table_name", row_counts).cast("long")
    errors = [
        F.when(initial_count.isNull(), "unknown table"),
        *(replay.error for replay in replays),
    ]
    outcomes = log.join(effects, "message_id", "left").select(
        "message_id",
        "action_type",
        "table_name",
        F.coalesce(*errors, "refusal", "rejection").alias("error"),
        *alias_columns({name: F.zeroifnull(name) for name in ("affected", "dropped")}),
    )
    cumulative_df = with_running_total(
        outcomes, ["table_name"], ["message_id"], "dropped", "gone"
    )
    final_tables = {
        name: df for replay in replays for name, df in replay.tables.items()
    }
    return (
        cumulative_df.withColumn("n_rows", initial_count - F.col("gone")).drop(
            "dropped", "gone"
        ),
        final_tables,
    )


class _Replay:
    """Replay state for one dataset.

    ``_quiet`` holds the signatures that are currently no-ops. ``_to_come`` and ``_edits_to_come``
    are predicates that select the unprocessed messages and edits.
    """

    def __init__(self, spec: QualitySpec, tables: Tables, log: DataFrame):
        self.spec = spec
        self.tables = {name: tables[name] for name in spec.tables}
        self.log = log.filter(F.col("table_name").isin(*spec.tables))
        self.effects: list[DataFrame] = []
        self.error: Column = F.lit(None)
        self._passes = {name: IterationState() for name in spec.tables}
        self._quiet: set[str] = set()
        self._to_come = self._edits_to_come = F.lit(True)

    def run(self) -> "_Replay":
        signatures = [
            row[0] for row in self.log.select("signature").dropna().distinct().collect()
        ]
        repair_effects, dtypes = [], None
        while True:
            if dtypes != (dtypes := [df.dtypes for df in self.tables.values()]):
                stages = {
                    s: run_step(self.spec, self.tables, _step_from_signature(s))
                    for s in signatures
                }
                errors = map_column_values(
                    "signature", {s: stage.error for s, stage in stages.items()}
                )
                self.error = F.when(self._to_come, errors).otherwise(self.error)
            active_signatures = [
                s
                for s, stage in stages.items()
                if stage.repair and s not in self._quiet
            ]
            pending = self.log.filter(
                self._to_come & F.col("signature").isin(active_signatures)
            )
            message = pending.orderBy("message_id").first()
            is_before_repair = (
                F.col("message_id") < message.message_id if message else F.lit(True)
            )
            self._follow_quiet_casts(is_before_repair)
            if not message or message.table_name == self.spec.tables[0]:
                self._apply_edits(
                    self.log.filter(self._edits_to_come & is_before_repair)
                )
                self._edits_to_come = ~is_before_repair
            if not message:
                self.effects.append(
                    literal_rows(self.log.sparkSession, repair_effects, _EFFECT_SCHEMA)
                )
                return self
            repair_effects.append(self._repair(message, stages))
            self._to_come = F.col("message_id") > message.message_id

    def _repair(self, message: Row, stages: dict[str, Stage]) -> dict[str, int]:
        """Run one table-wide repair, update the set of no-op signatures, and return its effect."""
        step = Step(
            message.table_name,
            message.action_type,
            message.column_name,
            message.argument,
        )
        table = step.table_name
        repair = run_step(self.spec, self.tables, step).repair
        before_df = self.tables[table]
        effect = {"message_id": message.message_id}
        if repair.drops_rows:
            n_before = before_df.count()
            after_df = repair.apply(before_df)
            self.tables[table], n_after = self._passes[table].save(
                after_df, F.lit(True)
            )
            self._quiet.add(message.signature)
            return effect | dict.fromkeys(("affected", "dropped"), n_before - n_after)

        trace = Trace(before_df).rewrite(0, repair)
        saved_df, n_changed = self._passes[table].save(
            trace.df, F.col(trace.tallies[0]) > 0
        )
        self.tables[table] = saved_df.drop(*trace.tallies)
        # A column's type determines the value a later fix stores, even if no value changes now.
        is_fix_target = isinstance(self.spec, Integrity) and table == self.spec.parent
        affects_fixes = is_fix_target and before_df.dtypes != self.tables[table].dtypes
        text_columns_changed = _text_columns(before_df) != _text_columns(saved_df)
        if n_changed or affects_fixes or text_columns_changed:
            changed = {(table, name) for name in repair.rewrites}
            self._quiet = {
                s
                for s in self._quiet
                if not changed & _column_dependencies(self.spec, stages[s])
            }
        self._quiet.add(message.signature)
        return effect | {"affected": n_changed}

    def _follow_quiet_casts(self, is_before_repair: Column) -> None:
        """Apply the last skipped cast for each column.

        Casts between integers and doubles may change no values, but the last one sets the type.
        """
        casts = [
            s
            for s in self._quiet
            if _step_from_signature(s).action_type == "cast_column"
        ]
        if len(casts) > 1:
            skipped = self.log.filter(
                self._to_come & is_before_repair & F.col("signature").isin(casts)
            )
            latest_signature = F.max_by("signature", "message_id")
            for row in (
                skipped.groupBy("table_name", "column_name")
                .agg(latest_signature)
                .collect()
            ):
                self.tables = dict(
                    run_step(
                        self.spec, self.tables, _step_from_signature(row[-1])
                    ).tables
                )

    def _apply_edits(self, batch: DataFrame) -> None:
        edits = batch.filter("signature IS NULL AND refusal IS NULL")
        table = self.spec.tables[0]
        if isinstance(self.spec, Completeness) or edits.isEmpty():
            return
        if isinstance(self.spec, Standardization):
            edited_df, effects = _apply_merges(self.tables[table], self.spec.key, edits)
        else:
            repair_columns = {
                s: _column_needing_repair(self.tables[table], self.spec, s)
                for s in self._quiet
            }
            column = (
                map_column_values("signature", repair_columns)
                .cast("string")
                .alias("column_name")
            )
            skipped_repairs = batch.select("message_id", column).dropna()
            edited_df, effects, dirty_columns = _fix(
                self.tables[table], self.spec, edits, skipped_repairs
            )
            self._quiet = {
                s for s in self._quiet if repair_columns[s] not in dirty_columns
            }
        self.tables[table] = edited_df
        self.effects.append(effects)


def _apply_merges(
    df: DataFrame, key: str, edits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    requests = edits.selectExpr(
        "message_id AS request_id", "id1 AS keep_id", "id2 AS drop_id"
    )
    merge_results = merges.evaluate_merges_in_order(requests, df, key)
    effects = merge_results.selectExpr(
        "request_id AS message_id",
        "nullif(status, 'merged') AS rejection",
        "bigint(status = 'merged') AS affected",
        "bigint(status = 'merged') AS dropped",
    )
    return merges.drop_merged(df, key, merge_results), effects


def _column_needing_repair(
    df: DataFrame, spec: Integrity, signature: str
) -> str | None:
    """Return the column, if any, where an otherwise no-op repair can change a newly fixed value.

    Currency conversion rounds a new amount, and an integer cast replaces a null with 0.
    """
    step = _step_from_signature(signature)
    if step.action_type == "normalize_column":
        return spec.amount
    is_cast = (step.table_name, step.action_type) == (spec.parent, "cast_column")
    return (
        step.column_name
        if is_cast and step.column_name in _integer_columns(df, spec)
        else None
    )


def _fix(
    df: DataFrame, spec: Integrity, edits: DataFrame, skipped_repairs: DataFrame
) -> tuple[DataFrame, DataFrame, set[str]]:
    """Apply fixes interleaved with ``skipped_repairs`` in log order.

    ``skipped_repairs`` holds the no-op repairs for which ``_column_needing_repair`` finds a column.
    Return the updated table, the effects, and the columns whose latest fixes still need repair.
    """
    message_id = F.col("message_id")
    value = F.col("value")
    column = F.col("column_name")

    def repair_value(number: Column) -> Column:
        is_integer = column.isin(_integer_columns(df, spec))
        return F.when(is_integer, F.zeroifnull(number)).otherwise(
            round_to_cents(number)
        )

    timeline = union_all(
        [
            _validate_fixes(df, spec, edits),
            skipped_repairs.withColumn("mark", message_id),
        ]
    )
    timeline = materialize(timeline.withColumn("backwards", F.bitwise_not(message_id)))
    with_next_repair = with_previous(
        timeline, ["column_name"], ["backwards"], {"tidied_at": "mark"}
    )
    fixes = materialize(with_next_repair.filter("mark IS NULL AND rejection IS NULL"))

    writes = fixes.withColumn("written", F.struct(value, "tidied_at"))
    previous_write = F.col("last")
    history = with_previous(
        writes, ["row_id", "column_name"], ["message_id"], {"last": "written"}
    )
    previous_value = (
        F.when(previous_write.isNull(), F.col("raw"))
        .when(
            previous_write["tidied_at"] < message_id,
            repair_value(previous_write["value"]),
        )
        .otherwise(previous_write["value"])
    )
    grouped_fixes = fixes.groupBy("tidied_at", "column_name", "row_id")
    dirty_cells = grouped_fixes.agg(F.max_by(value, message_id).alias("value")).filter(
        ~repair_value(value).eqNullSafe(value)
    )
    effects = [
        timeline.select(message_id, "rejection").dropna(),
        history.select(
            message_id,
            (~previous_value.eqNullSafe(value)).cast("long").alias("affected"),
        ),
        dirty_cells.groupBy("tidied_at").count().toDF("message_id", "affected"),
    ]
    (dirty_columns,) = (
        dirty_cells.filter("tidied_at IS NULL").agg(F.collect_set(column)).first()
    )
    final_value = F.when(F.isnull("tidied_at"), value).otherwise(repair_value(value))
    fixes = fixes.withColumns({"fix_id": message_id, "new_value": final_value})
    columns = _fixable_columns(df, spec)
    fixed_df = fix_outliers(df, spec.parent_key, columns, fixes) if columns else df
    return fixed_df, union_all(effects), set(dirty_columns)


def _validate_fixes(df: DataFrame, spec: Integrity, edits: DataFrame) -> DataFrame:
    """Return each fix's ``value`` as it would be stored, the ``raw`` cell and any ``rejection``."""
    columns = _fixable_columns(df, spec)
    column = F.col("column_name")
    number = F.col("number")
    current_values = {f"_{name}": as_double(df, name) for name in columns}
    lookup_columns = {
        "row_id": F.col(spec.parent_key).try_cast("long"),
        "found": F.lit(True),
    }
    rejection = F.when(~column.isin(columns).eqNullSafe(True), "unknown_column")
    result_columns = {
        "value": F.when(
            column.isin(_integer_columns(df, spec)), truncate(number)
        ).otherwise(number),
        "raw": map_column_values(
            column, {name: F.col(f"_{name}") for name in columns}
        ).cast("double"),
        "rejection": rejection.when(F.isnull("found"), "unknown_row"),
    }
    joined_df = lookup_join(
        edits, df.select(*alias_columns(lookup_columns | current_values)), ["row_id"]
    )
    return joined_df.select(
        "message_id", "row_id", column, *alias_columns(result_columns)
    )


def _fixable_columns(df: DataFrame, spec: Integrity) -> list[str]:
    return [name for name in spec.ranges if name not in _text_columns(df)]


def _integer_columns(df: DataFrame, spec: Integrity) -> list[str]:
    return [name for name in spec.ranges if column_family(df, name) == "int"]


def _column_dependencies(spec: QualitySpec, stage: Stage) -> set[tuple[str, str]]:
    """Return the (table, column) pairs whose modification may require rerunning a no-op repair.

    Completeness repairs have none, because missing values are never reintroduced.
    """
    table = stage.step.table_name
    column = stage.step.column_name
    if isinstance(spec, Completeness):
        return set()
    if stage.repair and stage.repair.rewrites:
        return {(table, name) for name in stage.repair.rewrites}
    check_inputs = [
        pair for check in spec.table_checks() for pair in check.reads.items()
    ]
    return {
        (table, column),
        *((input_table, name) for input_table, names in check_inputs for name in names),
    }


def _resolve_action_targets(
    actions: DataFrame, staff: Completeness, contacts: Standardization, shop: Integrity
) -> DataFrame:
    """Resolve each action's target table and argument.

    Edits that are invalid regardless of the data get an error code in ``refusal``.
    """
    action_type = F.col("action_type")
    table = F.col("table_name")
    is_conversion = F.col("column_name").eqNullSafe(shop.currency) | F.upper(
        "format"
    ).eqNullSafe(shop.target_currency)
    default_table = (
        F.when(action_type.isin("fill_nulls", "drop_nulls"), staff.table)
        .when(action_type.isin("deduplicate", "merge_rows"), contacts.table)
        .when((action_type == "normalize_column") & ~is_conversion, contacts.table)
        .when(action_type.isin("remove_orphans", "join_inspect"), shop.child)
        .otherwise(shop.parent)
    )
    argument_fields = {
        "fill_nulls": "value",
        "deduplicate": "strategy",
        "normalize_column": "format",
        "cast_column": "target_type",
    }
    is_bad_value = (
        (action_type == "fix_outlier") & F.isnotnull("value") & F.isnull("number")
    )
    is_wrong_table = action_type.isin("fix_outlier", "merge_rows") & (
        table != default_table
    )
    return actions.withColumns(
        {
            "table_name": F.coalesce(F.nullif(table, F.lit("")), default_table),
            "argument": map_column_values(
                "action_type", {k: F.col(name) for k, name in argument_fields.items()}
            ),
            "number": parse_number(F.col("value")),
        }
    ).withColumn(
        "refusal", F.when(is_wrong_table, "wrong_table").when(is_bad_value, "bad_value")
    )


def _with_signatures(log: DataFrame, tables: Tables, shop: Integrity) -> DataFrame:
    """Add a ``signature`` column: an equivalent canonical step as JSON, or null for row edits."""
    action_type = F.col("action_type")
    argument = F.col("argument")
    column = F.col("column_name")
    is_known_column = map_column_values(
        "table_name", {t: column.isin(df.columns) for t, df in tables.items()}
    )
    keywords = [*_KEYWORDS, *normalize.CASTS, shop.target_currency.lower()]
    is_integer = F.regexp_replace(argument, r"\.0*\z", "").try_cast("long").isNotNull()
    is_number = argument.rlike(rf"\A(?:{PLAIN_DECIMAL.pattern})\z")
    canonical_argument = (
        F.when(
            (action_type == "fill_nulls") & is_number,
            F.when(is_integer, "1").otherwise("0.5"),
        )
        .when(F.lower(argument).isin(keywords), F.lower(argument))
        .when(argument.isNotNull(), _OTHER)
    )
    canonical_column = F.when(is_known_column | column.isNull(), column).otherwise(
        _OTHER
    )
    step = F.array("table_name", action_type, canonical_column, canonical_argument)
    signature = F.when(~action_type.isin("fix_outlier", "merge_rows"), F.to_json(step))
    base_columns = [
        "message_id",
        "action_type",
        "table_name",
        "column_name",
        "argument",
        "refusal",
    ]
    return log.select(
        *base_columns, "row_id", "number", "id1", "id2", signature.alias("signature")
    )


def _text_columns(df: DataFrame) -> set[str]:
    return {name for name in df.columns if column_family(df, name) == "str"}


def _step_from_signature(signature: str) -> Step:
    return Step(*json.loads(signature))
