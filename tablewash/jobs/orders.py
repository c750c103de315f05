"""Jobs that validate the order feed and check referential integrity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.datasets import SHOP_SPEC
from tablewash.functions.money import extract_amount, has_amount
from tablewash.operators import foreign_keys, normalize, outliers, rules
from tablewash.operators.totals import alias_columns, sum_or_zero, union_all, watch
from tablewash.sources.catalog import load_table, load_declared_tables
from tablewash.sources.output import JobOutput

ORDER_RULES = {
    "bad_quantity": "quantity <= 0 OR quantity > 99",
    "no_product": "product IS NULL OR product = ''",
    "negative_sale": "price LIKE '%-%' AND quantity > 0",
}

# For each parent table, the (table, column) pairs that reference its id.
FOREIGN_KEYS = {
    "shop_customers": [
        ("shop_orders", "customer_id"),
        ("customer_updates", "customer_id"),
        ("customer_fixes", "row_id"),
    ],
    "contacts": [("merge_requests", "keep_id"), ("merge_requests", "drop_id")],
}


def order_defect_conditions() -> dict[str, Column]:
    """Return the named conditions that make an order invalid; requires an ``is_orphan`` column."""
    return {
        "orphan": F.col("is_orphan"),
        "no_product": F.isnull("product"),
        "no_price": ~has_amount(F.col("price")),
        "bad_quantity": F.isnull("quantity") | (F.col("quantity") < 1),
        "no_time": F.isnull("ordered_at"),
    }


def find_orphans(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List and count the order rows whose customer does not exist."""
    output = JobOutput(spark, output_dir, "find_orphans")
    customers, orders = load_declared_tables(
        spark, input_dir, SHOP_SPEC.tables
    ).values()
    keys = orders.select("order_id", "customer_id")
    orphans, observation = watch(
        foreign_keys.find_orphans(keys, "customer_id", customers, "id")
    )
    output.write("orphans", orphans)
    output.publish(orphans=observation.get["n_rows"])
    return output.read("orphans")


def remove_orphans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop the order rows with no matching customer, leaving the rest unchanged."""
    customers, orders = load_declared_tables(
        spark, input_dir, SHOP_SPEC.tables
    ).values()
    return foreign_keys.remove_orphans(orders, "customer_id", customers, "id")


def check_all_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check every foreign key in the dataset and return a single report."""
    table_names = {
        *FOREIGN_KEYS,
        *(table for keys in FOREIGN_KEYS.values() for table, _ in keys),
    }
    tables = load_declared_tables(spark, input_dir, sorted(table_names))
    return union_all(
        foreign_keys.check_foreign_keys(
            {key: tables[key[0]] for key in keys}, tables[parent], "id"
        )
        for parent, keys in FOREIGN_KEYS.items()
    )


def flag_by_rule(
    spark: SparkSession, input_dir: str, conditions: Mapping[str, str] = ORDER_RULES
) -> DataFrame:
    """Flag orders that match named SQL conditions; a redelivered order is flagged once per rule."""
    return rules.flag_by_rule(
        load_table(spark, input_dir, "shop_orders"), "order_id", conditions
    )


def flag_price_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find price outliers using each product's interquartile range (IQR)."""
    prices = load_table(spark, input_dir, "shop_orders").select(
        "order_id", "product", "price"
    )
    return outliers.flag_iqr_outliers(prices, "price", "product", extract_amount).drop(
        "price"
    )


def quarantine_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the order feed into accepted and quarantined orders, listing all failure reasons."""
    output = JobOutput(spark, output_dir, "quarantine_orders")
    customers, orders = load_declared_tables(
        spark, input_dir, SHOP_SPEC.tables
    ).values()
    flagged = foreign_keys.mark_orphans(
        orders, "customer_id", customers, "id"
    ).distinct()
    defects = order_defect_conditions()
    is_accepted = F.col("reasons") == ""
    validated, observation = watch(
        flagged.withColumn("reasons", rules.failure_reasons(defects)),
        accepted=is_accepted,
        **defects
    )
    tables = ["accepted", "quarantined"]
    route = F.when(is_accepted, "accepted").otherwise("quarantined")
    output.write_routed(validated.drop("is_orphan"), route, tables)
    output.publish(**observation.get)
    output_df = union_all(output.read(name) for name in tables)
    return output_df.select("order_id", is_accepted.alias("accepted"), "reasons")


def reconcile_order_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile, by country, the order row counts and value that cleaning keeps or drops.

    Each row's ``fate`` is ``redelivered``, ``orphan``, ``unvalued`` or ``kept``. Orders are
    aggregated per customer before the join to avoid skew from high-volume customers.
    """
    customers, orders = load_declared_tables(
        spark, input_dir, SHOP_SPEC.tables
    ).values()
    value = F.col("price") * F.col("quantity")
    n_duplicates = F.col("count") - 1
    customer_totals = (
        orders.groupBy("order_id", "customer_id", "price", "quantity")
        .count()
        .transform(normalize.parse_money, "price")
        .groupBy("customer_id")
        .agg(
            F.array(
                _reconciliation_entry(
                    "redelivered",
                    F.sum(n_duplicates),
                    F.sum(F.when(n_duplicates > 0, n_duplicates * value)),
                ),
                _reconciliation_entry(
                    "unvalued", F.count_if(value.isNull()), F.lit(0.0)
                ),
                _reconciliation_entry("kept", F.count(value), F.sum(value)),
            ).alias("accounts")
        )
    )
    is_orphan = F.isnull("id") & (F.col("fate") != "redelivered")
    return (
        customer_totals.join(customers, F.col("customer_id") == F.col("id"), "left")
        .select("id", "customer_id", "country", F.inline("accounts"))
        .filter(F.col("n_rows") > 0)
        .groupBy(
            "country",
            F.when(is_orphan, "orphan").otherwise(F.col("fate")).alias("fate"),
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("customer_id").alias("n_customers"),
            sum_or_zero("value").alias("total_value"),
        )
    )


def alert_daily_defects(
    spark: SparkSession, input_dir: str, baseline_days: int = 7
) -> DataFrame:
    """Report daily defect rates and late arrivals; alert above twice the trailing baseline rate."""
    customers, orders = load_declared_tables(
        spark, input_dir, SHOP_SPEC.tables
    ).values()
    defects = order_defect_conditions()
    derived_columns = {
        "order_day": F.col("ordered_at").cast("date"),
        "defective": defects["orphan"] | defects["no_price"],
        "late": F.col("received_at")
        > F.col("ordered_at") + F.expr("INTERVAL 24 HOURS"),
    }
    daily_counts = (
        orders.filter(F.isnotnull("ordered_at"))
        .transform(foreign_keys.mark_orphans, "customer_id", customers, "id")
        .select("order_id", *alias_columns(derived_columns))
        .distinct()
        .groupBy("order_day")
        .agg(
            F.count("*").alias("n_orders"),
            F.count_if("defective").alias("n_defective"),
            F.count_if("late").alias("n_late"),
        )
    )

    # Explode each day's counts onto the following days to avoid an unpartitioned window.
    is_current = F.col("lag") == 0
    current = {
        c: F.sum(F.when(is_current, F.col(c)))
        for c in ("n_orders", "n_defective", "n_late")
    }
    baseline = {
        c: sum_or_zero(F.when(~is_current, F.col(c)))
        for c in ("n_orders", "n_defective")
    }
    count_type = "decimal(19,0)"
    rates = {
        "defect_rate": F.try_divide(current["n_defective"], current["n_orders"]),
        "baseline_rate": F.try_divide(baseline["n_defective"], baseline["n_orders"]),
        "alert": current["n_defective"].cast(count_type) * baseline["n_orders"]
        > 2 * baseline["n_defective"].cast(count_type) * current["n_orders"],
    }
    return (
        daily_counts.withColumn("lag", F.explode(F.lit(list(range(baseline_days + 1)))))
        .groupBy(F.date_add("order_day", "lag").alias("order_day"))
        .agg(*alias_columns(current | rates))
        .dropna(subset="n_orders")
    )


def _reconciliation_entry(outcome: str, n_rows: Column, value: Column) -> Column:
    return F.struct(
        F.lit(outcome).alias("fate"), n_rows.alias("n_rows"), value.alias("value")
    )
