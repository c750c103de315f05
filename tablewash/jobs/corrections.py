"""A job that applies a batch of cell-level corrections to any table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.operators import cells
from tablewash.operators.totals import union_with_label, watch
from tablewash.sources.catalog import load_tables_unchecked, load_table
from tablewash.sources.output import JobOutput
from tablewash.sources.scratch import materialize

PRIMARY_KEYS = {"shop_customers": "id", "shop_orders": "order_id", "people": "id"}

_REJECTION_REASONS = ("unknown_table", "unknown_column", "unknown_row", "unfit_value")


def fix_cells(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    keys: Mapping[str, str] = PRIMARY_KEYS,
    edits: DataFrame | None = None,
) -> DataFrame:
    """Apply edits to cells of any type, write the corrected tables and return the changed cells.

    ``keys`` maps each editable table to its primary key. ``edits`` defaults to the ``cell_edits``
    table. Edits that cannot be applied are written to ``rejected_edits`` with a rejection reason.
    """
    output = JobOutput(spark, output_dir, "fix_cells")
    edits = load_table(spark, input_dir, "cell_edits") if edits is None else edits
    tables = load_tables_unchecked(spark, input_dir, keys)
    validated_df = materialize(cells.judge_edits(edits, tables, keys))
    accepted_df = validated_df.filter(F.isnull("rejection"))
    edit_args = {
        name: (df, keys[name], accepted_df.filter(F.col("table_name") == name))
        for name, df in tables.items()
    }
    reason_conditions = {
        reason: F.col("rejection") == reason for reason in _REJECTION_REASONS
    }
    rejected_df, observation = watch(
        validated_df.dropna(subset="rejection"), **reason_conditions
    )

    corrected_tables = {
        name: cells.apply_edits(*args) for name, args in edit_args.items()
    }
    changes = union_with_label(
        "table_name",
        {name: cells.edited_cells(*args) for name, args in edit_args.items()},
    )
    output.write_all(
        {**corrected_tables, "edited_cells": changes, "rejected_edits": rejected_df}
    )
    output.publish(rejected=observation.get)
    return output.read("edited_cells")
