"""Jobs that clean the change feed and incrementally merge new records into stored tables."""

import datetime as dt
import logging
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.functions.missing import finite_or_null
from tablewash.operators import duplicates, history, normalize
from tablewash.operators.skew import lookup_join, materialize_unless_small
from tablewash.operators.totals import (
    literal_rows,
    alias_columns,
    union_with_label,
    union_all,
)
from tablewash.sources.catalog import load_table
from tablewash.sources.output import output_root
from tablewash.sources.scratch import materialize
from tablewash.sources.stored import StoredTable

log = logging.getLogger(__name__)

LOAD_LOG_SCHEMA = (
    "week_start date, n_received bigint, n_inserted bigint, n_replaced bigint, "
    "n_discarded bigint, n_stored bigint"
)

_UPDATE_ORDER = ["changed_at", "update_id"]


def upsert_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the change feed and upsert each customer's latest record into the stored table.

    The first run initializes the table from the master. Stored rows track their source update, so
    stale updates in later runs are ignored and reruns are idempotent. A run writes only inserted
    and updated records.
    """
    master = load_table(spark, input_dir, "shop_customers")
    feed = load_table(spark, input_dir, "customer_updates")
    feed = feed.withColumnRenamed("customer_id", "id").drop("received_at")
    if mismatched_columns := set(feed.columns) ^ {*master.columns, *_UPDATE_ORDER}:
        raise ValueError(
            f"the feed and the master differ in the columns {sorted(mismatched_columns)}"
        )

    def cast_and_tag(df: DataFrame, in_master: bool) -> DataFrame:
        typed_df = normalize.cast_columns(df, {"age": "int", "balance": "float"})
        balance = finite_or_null(F.col("balance"))
        return typed_df.withColumns({"balance": balance, "in_master": F.lit(in_master)})

    updates = cast_and_tag(feed, in_master=False)
    job_dir = output_root(spark, output_dir) / "upsert_customers"
    target = StoredTable(job_dir / "customers", updates.schema, key=["id"])
    target.replace(
        0, union_all([cast_and_tag(master, in_master=True), updates.limit(0)])
    )
    latest_updates = materialize_unless_small(
        duplicates.keep_last(updates, ["id"], _UPDATE_ORDER)
    )
    sequence = F.struct(*_UPDATE_ORDER)
    stored_sequence = F.col("held")
    current = target.read().select(
        "id", sequence.alias("held"), F.col("in_master").alias("known")
    )
    upserts = lookup_join(latest_updates, current, ["id"]).filter(
        stored_sequence.isNull() | (sequence > stored_sequence)
    )
    upserts = upserts.withColumn("in_master", F.coalesce("known", "in_master"))
    target.write(target.last_version() + 1, upserts)

    outcome = F.when(~F.col("in_master"), "inserted").when(
        F.isnull("update_id"), "kept"
    )
    return target.read().select(
        *master.columns, outcome.otherwise("updated").alias("outcome")
    )


def load_contacts_incrementally(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Upsert new contacts, keeping the lowest id per email, and return the weekly load log.

    A run reads only the files that it has not loaded yet. Each contact is counted in the week it
    was received, so late-arriving files update the log for that week and later ones. Contacts
    received on or after ``until`` (YYYY-MM-DD) are deferred to a later run.
    """
    contacts = load_table(spark, input_dir, "contacts").withColumn(
        "email_key", F.lower("email")
    )
    job_dir = output_root(spark, output_dir) / "load_contacts_incrementally"
    staging = StoredTable(job_dir / "arrivals", contacts.schema)
    target = StoredTable(job_dir / "contacts", contacts.schema, key=["email_key"])
    load_log = StoredTable(job_dir / "loads", LOAD_LOG_SCHEMA)

    def merge_pending_batch() -> None:
        version = staging.last_version()
        if version > load_log.last_version():
            new_df = staging.written_at(version)
            deltas = materialize(
                _compute_weekly_deltas(new_df, staging.read(version - 1))
            )
            target.write(
                version,
                new_df.join(deltas.filter("wins").select("id"), "id", "left_semi"),
            )
            load_log.replace(
                version,
                literal_rows(
                    spark, _update_load_log(load_log.read(), deltas), LOAD_LOG_SCHEMA
                ),
            )

    # Batches are staged before they are merged, so an interrupted run resumes from the same rows.
    merge_pending_batch()
    _ingest_new_contacts(
        contacts,
        staging,
        StoredTable(job_dir / "files", "path string, stamp string"),
        until,
    )
    merge_pending_batch()
    return load_log.read()


def fill_from_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forward-fill missing values in each update with that customer's last known values."""
    columns = ["name", "country", "currency"]
    master = load_table(spark, input_dir, "shop_customers")
    updates = load_table(spark, input_dir, "customer_updates")
    updates = updates.select("update_id", "customer_id", *columns, "changed_at")
    filled = history.fill_from_history(
        updates, "customer_id", _UPDATE_ORDER, columns, master, "id"
    )
    return filled.drop("changed_at")


def _ingest_new_contacts(
    contacts: DataFrame,
    staging: StoredTable,
    processed_files: StoredTable,
    until: str | None,
) -> None:
    """Stage the contacts not yet ingested, and record which files are fully processed."""
    modified_at = F.unix_micros("_metadata.file_modification_time")
    fingerprint = F.concat_ws(" ", "_metadata.file_size", modified_at)
    file_columns = alias_columns(
        {"path": F.col("_metadata.file_path"), "stamp": fingerprint}
    )
    # This reads only file footers, not column data. Spark already has the file listing.
    pending_files = (
        contacts.select(file_columns)
        .distinct()
        .join(processed_files.read(), ["path", "stamp"], "left_anti")
    )
    paths = [row.path for row in pending_files.collect()]
    if not paths:
        return
    pending_df = contacts.filter(F.col("_metadata.file_path").isin(paths))
    is_eligible = (
        F.col("received_at") < dt.date.fromisoformat(until) if until else F.lit(True)
    )
    eligible_df = pending_df.filter(is_eligible).select(contacts.columns)
    new_df = lookup_join(eligible_df, staging.read().select("id"), ["id"], "left_anti")
    staging.write(staging.last_version() + 1, new_df)
    completed_files = (
        pending_df.groupBy(file_columns)
        .agg(F.bool_and(is_eligible).alias("all_due"))
        .filter("all_due")
    )
    processed_files.write(processed_files.last_version() + 1, completed_files)


def _compute_weekly_deltas(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute the lowest ``id`` and the load log deltas per week for each key with new rows.

    ``wins`` marks the key's lowest id across all weeks. Rows are aggregated first, so the windows
    process one row per key and week, even for skewed keys.
    """
    keys = materialize_unless_small(new_df.select("email_key").distinct())
    matched_df = lookup_join(
        existing_df, keys, ["email_key"], "left_semi", null_safe=True
    )
    weekly = (
        union_with_label("is_new", {True: new_df, False: matched_df})
        .groupBy("email_key", F.trunc("received_at", "week").alias("week_start"))
        .agg(
            F.min("id").alias("id"),
            F.min(F.when(~F.col("is_new"), F.col("id"))).alias("old_id"),
            F.count_if("is_new").alias("n_received"),
        )
    )
    key_window = Window.partitionBy("email_key")
    prior_weeks = key_window.orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def flag_insert(id_column: str) -> Column:
        return (
            F.isnotnull(id_column) & F.min(id_column).over(prior_weeks).isNull()
        ).cast("int")

    def flag_replacement(id_column: str) -> Column:
        return F.zeroifnull(
            (F.col(id_column) < F.min(id_column).over(prior_weeks)).cast("int")
        )

    return weekly.withColumns(
        {
            "n_inserted": flag_insert("id") - flag_insert("old_id"),
            "n_replaced": flag_replacement("id") - flag_replacement("old_id"),
            "wins": F.col("id") == F.min("id").over(key_window),
        }
    )


def _update_load_log(load_log: DataFrame, deltas: DataFrame) -> list[dict[str, Any]]:
    """Apply the deltas to the load log and return one entry per week."""
    counts = [F.sum(name) for name in ("n_received", "n_inserted", "n_replaced")]
    weekly_totals = (
        union_all([load_log, deltas]).groupBy("week_start").agg(*counts).collect()
    )
    entries, n_stored = [], 0
    for week_start, n_received, n_inserted, n_replaced in sorted(weekly_totals):
        n_stored += n_inserted
        entries.append(
            {
                "week_start": week_start.isoformat(),
                "n_received": n_received,
                "n_inserted": n_inserted,
                "n_replaced": n_replaced,
                "n_discarded": n_received - n_inserted - n_replaced,
                "n_stored": n_stored,
            }
        )
    log.info("%d weeks are loaded, and %d contacts stored", len(entries), n_stored)
    return entries
