"""Streaming jobs that repair the order feed and monitor its quality.

The customer join runs inside each micro-batch. Once the customer table is too large to broadcast,
a stream-static join would shuffle every order and send all orders for a hot key to one task.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.datasets import SHOP_SPEC
from tablewash.jobs.orders import order_defect_conditions
from tablewash.operators import normalize
from tablewash.operators.foreign_keys import find_orphans, mark_orphans
from tablewash.operators.skew import lookup_join
from tablewash.operators.totals import (
    conditional_counts,
    alias_columns,
    union_with_label,
    union_all,
)
from tablewash.session import run_concurrently
from tablewash.sources.catalog import load_table, stream_table
from tablewash.sources.output import output_root
from tablewash.sources.scratch import cached
from tablewash.sources.sorted_log import SortedLog
from tablewash.sources.stored import StoredTable, write_routed
from tablewash.streaming.runner import run_available_now

HOURLY_COUNTS_SCHEMA = (
    "hour_start timestamp_ntz, n_rows bigint, n_orphans bigint, n_no_price bigint, "
    "n_bad_quantity bigint, n_sound bigint"
)
HELD_ORDERS_SCHEMA = "order_id bigint, customer_id bigint, received_at timestamp_ntz"
ANNOUNCEMENTS_SCHEMA = "customer_id bigint, announced_at timestamp_ntz"

_GRACE_PERIOD = "INTERVAL 48 HOURS"


def stream_repair_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate incoming orders, parse their prices and route orphans to a separate table.

    Duplicates can arrive arbitrarily late. To avoid unbounded streaming state, each batch is
    checked against a sorted log of order IDs, reading only the key ranges that overlap the batch.
    """
    customers = load_table(spark, input_dir, "shop_customers")
    orders = stream_table(spark, input_dir, "shop_orders", files_per_batch)

    def parse_prices(df: DataFrame) -> DataFrame:
        return normalize.parse_money(df, "price", SHOP_SPEC.money_mode)

    job_dir = output_root(spark, output_dir) / "stream_repair_orders"
    repaired_table = StoredTable(job_dir / "orders", parse_prices(orders).schema)
    with_raw_price = parse_prices(orders.withColumn("price_text", F.col("price")))
    tables = [repaired_table, StoredTable(job_dir / "orphans", with_raw_price.schema)]
    order_id_log = SortedLog(job_dir / "order_ids", "order_id bigint", "order_id")

    def process_batch(version: int, batch_df: DataFrame) -> None:
        new_orders = mark_orphans(batch_df, "customer_id", customers, "id").distinct()
        new_orders = new_orders.join(
            order_id_log.read_near(batch_df, version - 1), "order_id", "left_anti"
        )
        is_orphan = F.col("is_orphan")
        new_orders = new_orders.withColumn(
            "price_text", F.when(is_orphan, F.col("price"))
        )
        write_routed(version, parse_prices(new_orders), is_orphan, tables)
        order_id_log.append(
            version, union_all(table.written_at(version) for table in tables)
        )

    run_available_now(orders, job_dir, process_batch)
    return repaired_table.read().drop("received_at")


def stream_hourly_quality(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain hourly defect counts and quality scores, including arbitrarily late orders."""
    customers = load_table(spark, input_dir, "shop_customers")
    orders = (
        stream_table(spark, input_dir, "shop_orders", files_per_batch)
        .select("order_id", "customer_id", "price", "quantity", "ordered_at")
        .dropna(subset="ordered_at")
    )
    defects = order_defect_conditions()
    conditions = {
        "n_rows": F.lit(True),
        "n_orphans": defects["orphan"],
        "n_no_price": defects["no_price"],
        "n_bad_quantity": defects["bad_quantity"],
        "n_sound": ~(defects["orphan"] | defects["no_price"] | defects["bad_quantity"]),
    }
    job_dir = output_root(spark, output_dir) / "stream_hourly_quality"
    hourly_table = StoredTable(
        job_dir / "hours", HOURLY_COUNTS_SCHEMA, key=["hour_start"]
    )

    def process_batch(version: int, batch_df: DataFrame) -> None:
        batch_counts = (
            mark_orphans(batch_df, "customer_id", customers, "id")
            .groupBy(F.window("ordered_at", "1 hour")["start"].alias("hour_start"))
            .agg(*conditional_counts(conditions), F.lit(True).alias("touched"))
        )
        aggs = {name: F.sum(name) for name in conditions} | {
            "touched": F.bool_or("touched")
        }
        totals = (
            union_all([batch_counts, hourly_table.read()])
            .groupBy("hour_start")
            .agg(*alias_columns(aggs))
        )
        hourly_table.write(version, totals.filter("touched"))

    run_available_now(orders, job_dir, process_batch)
    return (
        hourly_table.read()
        .withColumn("score", F.col("n_sound") / F.col("n_rows"))
        .drop("n_sound")
    )


def stream_resolve_orphans(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    complete_until: str | None = None,
) -> DataFrame:
    """Match orphan orders to late-arriving customers within a 48-hour grace period.

    An order is released as ``announced`` if a customer update was received no later than the
    order, or as ``resolved`` if one was received at most 48 hours after it. Until then it stays in
    the orphans table. While the feeds are active, set ``complete_until`` to the time up to which
    updates are complete; the result then excludes unreleased orders whose grace period ends later.

    Statuses depend only on stored timestamps, so an out-of-order update revises earlier results.
    A watermarked join would already have evicted those orders from state. Each batch reads only
    the history of its own customers. Released orders are never reprocessed: their status is
    computed at read time, because an earlier update can still change it to ``announced``.
    """
    customers = load_table(spark, input_dir, "shop_customers")
    events = union_all(
        stream_table(spark, input_dir, name, files_per_batch)
        for name in ("shop_orders", "customer_updates")
    ).select("order_id", "customer_id", "received_at")
    job_dir = output_root(spark, output_dir) / "stream_resolve_orphans"
    announcement_log = SortedLog(
        job_dir / "announcements", ANNOUNCEMENTS_SCHEMA, "customer_id"
    )
    held_order_log = SortedLog(job_dir / "held", HELD_ORDERS_SCHEMA, "customer_id")
    released_table = StoredTable(
        job_dir / "released", HELD_ORDERS_SCHEMA, key=["order_id"]
    )
    orphans_table = StoredTable(
        job_dir / "orphans",
        f"{HELD_ORDERS_SCHEMA}, released boolean",
        ["order_id"],
        tombstone="released",
    )

    def process_batch(version: int, batch_df: DataFrame) -> None:
        earliest_events = (
            find_orphans(batch_df, "customer_id", customers, "id")
            .groupBy("order_id", "customer_id")
            .agg(F.min("received_at").alias("received_at"))
        )
        with cached(earliest_events) as unmatched:
            updates = unmatched.filter(F.isnull("order_id"))
            new_updates = updates.withColumnRenamed("received_at", "announced_at")
            prior_updates = announcement_log.read_near(unmatched, version - 1)
            held_orders = held_order_log.read_near(new_updates, version - 1)
            with cached(
                _evaluate_orders(
                    unmatched.dropna(subset="order_id"),
                    held_orders,
                    new_updates,
                    prior_updates,
                )
            ) as evaluated:
                orders_to_hold = evaluated.filter("is_new AND NOT released").dropna(
                    subset="customer_id"
                )
                writes = [
                    partial(announcement_log.append, version, new_updates),
                    partial(held_order_log.append, version, orders_to_hold),
                    partial(
                        released_table.write, version, evaluated.filter("released")
                    ),
                    partial(
                        orphans_table.write,
                        version,
                        evaluated.filter("is_new != released"),
                    ),
                ]
                run_concurrently(spark, lambda write: write(), writes)

    run_available_now(events, job_dir, process_batch)
    unreleased = orphans_table.read().withColumn("status", F.lit("orphan"))
    if complete_until:
        unreleased = unreleased.filter(
            _deadline() <= F.lit(complete_until).cast("timestamp_ntz")
        )
    announced_at = F.col("announced_at")
    first_updates = (
        announcement_log.read().groupBy("customer_id").agg(F.min(announced_at))
    )
    first_updates = first_updates.toDF("customer_id", "announced_at")
    status = F.when(announced_at <= F.col("received_at"), "announced").otherwise(
        "resolved"
    )
    resolved = lookup_join(
        released_table.read(), first_updates, ["customer_id"]
    ).withColumn("status", status)
    order_statuses = union_all([resolved, unreleased])
    return order_statuses.select("order_id", "customer_id", "status", announced_at)


def _deadline() -> Column:
    return F.col("received_at") + F.expr(_GRACE_PERIOD)


def _evaluate_orders(
    new_orders: DataFrame,
    held_orders: DataFrame,
    new_updates: DataFrame,
    prior_updates: DataFrame,
) -> DataFrame:
    """Return all new orders, plus the held orders that ``new_updates`` releases.

    Each row has ``is_new`` and ``released`` flags.
    """
    update_times = (
        union_all(
            [new_updates, prior_updates.withColumn("known_at", F.col("announced_at"))]
        )
        .groupBy("customer_id")
        .agg(
            F.min("announced_at").alias("announced_at"),
            F.min("known_at").alias("known_at"),
        )
    )

    def meets_deadline(column: str) -> Column:
        return F.coalesce(F.col(column) <= _deadline(), F.lit(False))

    orders = lookup_join(
        union_with_label("is_new", {True: new_orders, False: held_orders}),
        update_times,
        ["customer_id"],
    )
    return (
        orders.withColumn("released", meets_deadline("announced_at"))
        .filter(F.col("is_new") | (F.col("released") & ~meets_deadline("known_at")))
        .groupBy(*new_orders.columns, "released")
        .agg(F.bool_and("is_new").alias("is_new"))
    )
