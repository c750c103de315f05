"""Streaming job that applies manual fixes to a stored customer table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.datasets import SHOP_SPEC
from tablewash.functions.numbers import as_double
from tablewash.operators.fixes import get_latest_fixes, find_rejected_fixes
from tablewash.sources.catalog import SCHEMAS, load_table, stream_table
from tablewash.sources.output import output_root
from tablewash.sources.stored import StoredTable, write_tables_at_version
from tablewash.streaming.runner import run_available_now

_FIXABLE_COLUMNS = list(SHOP_SPEC.ranges)


def stream_apply_fixes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply a stream of cell-level fixes, in any order, to a stored copy of the customer table.

    The ID of the last applied fix is tracked per cell, so late-arriving older fixes are ignored.
    Fixes that match no fixable cell are quarantined with a rejection reason.
    """
    customers_df = load_table(spark, input_dir, "shop_customers")
    initial_df = customers_df.withColumns(
        {name: as_double(customers_df, name) for name in _FIXABLE_COLUMNS}
        | {f"{name}_set_by": F.lit(None).cast("long") for name in _FIXABLE_COLUMNS}
    )
    folder = output_root(spark, output_dir) / "stream_apply_fixes"
    customers_table = StoredTable(folder / "customers", initial_df.schema, key=["id"])
    quarantine_table = StoredTable(
        folder / "quarantine", SCHEMAS["customer_fixes"] + ", reason string"
    )
    customers_table.replace(0, initial_df)

    def process_batch(version: int, fixes: DataFrame) -> None:
        current_df = customers_table.read()
        rejected_df = find_rejected_fixes(fixes, current_df, "id", _FIXABLE_COLUMNS)
        write_tables_at_version(
            version,
            {
                customers_table: _apply_latest_fixes(current_df, fixes),
                quarantine_table: rejected_df,
            },
        )

    run_available_now(
        stream_table(spark, input_dir, "customer_fixes", files_per_batch),
        folder,
        process_batch,
    )
    last_fix_id = F.greatest(*(f"{name}_set_by" for name in _FIXABLE_COLUMNS))
    return customers_table.read().select(
        "id", *_FIXABLE_COLUMNS, last_fix_id.alias("last_fix_id")
    )


def _apply_latest_fixes(current_df: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return the customers targeted by the batch, with each cell set by its highest-ID fix so far."""
    updates = {}
    for name in _FIXABLE_COLUMNS:
        incoming_fix_id = F.col(f"{name}_fix_id")
        applied_fix_id = F.col(f"{name}_set_by")
        latest_fix_id = F.greatest(incoming_fix_id, applied_fix_id)
        updates[name] = F.when(
            incoming_fix_id == latest_fix_id, F.col(f"{name}_fix")
        ).otherwise(F.col(name))
        updates[f"{name}_set_by"] = latest_fix_id
    return current_df.join(
        get_latest_fixes(fixes, "id", _FIXABLE_COLUMNS), "id"
    ).withColumns(updates)
