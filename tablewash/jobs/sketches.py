"""Read-only jobs that approximate expensive statistics within known error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.datasets import SHOP_SPEC
from tablewash.functions.dates import is_malformed_date
from tablewash.functions.phones import is_bad_phone
from tablewash.operators import estimates, normalize
from tablewash.operators.totals import union_with_label
from tablewash.sources.catalog import load_table, load_declared_tables

_CONTACT_TEXT_COLUMNS = ["name", "email", "join_date", "phone"]
_PERCENTILES = (1, 25, 50, 75, 99)


def approx_distinct_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct counts and duplicate rates to show where deduplication is worthwhile."""
    columns = {
        "contacts": _CONTACT_TEXT_COLUMNS,
        "shop_orders": ["order_id", "customer_id", "product", "price"],
    }
    tables = load_declared_tables(spark, input_dir, columns)
    profiles = {
        name: estimates.approx_distinct(df, columns[name])
        for name, df in tables.items()
    }
    return union_with_label("table_name", profiles)


def approx_quantile_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate percentiles of numeric columns to help choose fill values and outlier bounds."""
    columns = {
        "people": ["age", "salary", "score"],
        "shop_customers": ["age", "balance"],
        "shop_orders": ["quantity"],
    }
    tables = load_declared_tables(spark, input_dir, columns)
    profiles = {
        name: estimates.approx_percentiles(df, columns[name], _PERCENTILES)
        for name, df in tables.items()
    }
    return union_with_label("table_name", profiles)


def approx_frequent_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find placeholders and shared emails that would cause false matches in deduplication."""
    contacts = normalize.lowercase(load_table(spark, input_dir, "contacts"), "email")
    return estimates.approx_frequent_values(contacts, _CONTACT_TEXT_COLUMNS)


def approx_orphan_screen(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check orders for orphaned foreign keys using a sketch of the customer IDs."""
    customers, orders = load_declared_tables(
        spark, input_dir, SHOP_SPEC.tables
    ).values()
    return estimates.approx_orphan_keys(orders, "customer_id", customers, "id")


def estimate_conformity_by_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate date and phone format scores from a deterministic 10% sample of the contacts."""
    defects = {
        "join_date": is_malformed_date(F.col("join_date")),
        "phone": is_bad_phone(F.col("phone")),
    }
    return estimates.estimate_conformity(
        load_table(spark, input_dir, "contacts"), "id", defects
    )
