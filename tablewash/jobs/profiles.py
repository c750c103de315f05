"""Read-only profiling jobs that compute exact table statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.datasets import CONTACTS_SPEC, SHOP_SPEC
from tablewash.operators import profile
from tablewash.operators.totals import (
    share,
    combine_single_rows,
    union_with_label,
    union_all,
)
from tablewash.sources.catalog import load_table, load_declared_tables


def profile_nulls(
    spark: SparkSession, input_dir: str, table: str = "people"
) -> DataFrame:
    """Count the missing values in every column of a table."""
    return profile.profile_nulls(load_table(spark, input_dir, table))


def profile_schema(
    spark: SparkSession, input_dir: str, tables: Sequence[str] = SHOP_SPEC.tables
) -> DataFrame:
    """Report the columns, data types, row counts and null counts of related tables."""
    table_dfs = load_declared_tables(spark, input_dir, tables)
    return union_with_label(
        "table_name",
        {name: profile.profile_schema(df) for name, df in table_dfs.items()},
    )


def profile_columns(
    spark: SparkSession,
    input_dir: str,
    table: str = "contacts",
    columns: Sequence[str] = CONTACTS_SPEC.compared,
) -> DataFrame:
    """Report each column's data type, row count, null count and exact distinct count."""
    return profile.profile_columns(load_table(spark, input_dir, table), columns)


def profile_formats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report contact data quality: duplicates, invalid dates and phones, and format scores."""
    counts = CONTACTS_SPEC.count(load_table(spark, input_dir, "contacts"))
    n_rows = F.col("n_rows")
    return counts.withColumns(
        {
            "n_issues": CONTACTS_SPEC.issues(counts),
            "date_score": share(n_rows - F.col("bad_dates"), n_rows),
            "phone_score": share(n_rows - F.col("bad_phones"), n_rows),
        }
    )


def baseline_integrity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check customers and orders for type mismatches, outliers, orphans and non-USD currencies."""
    tables = load_declared_tables(spark, input_dir, SHOP_SPEC.tables)
    counts = combine_single_rows(SHOP_SPEC.probes(tables))
    return counts.select(
        *(
            F.lit(mismatch).alias(name)
            for name, mismatch in SHOP_SPEC.type_checks(tables).items()
        ),
        "age_outliers",
        "balance_outliers",
        "orphans",
        F.col("off_currency").alias("non_usd"),
        SHOP_SPEC.issues(counts).alias("n_issues"),
    )


def preview_rows(
    spark: SparkSession, input_dir: str, table: str = "people", n: int = 5
) -> DataFrame:
    """Return the ``n`` rows with the lowest ids, as strings with missing values left blank."""
    df = load_table(spark, input_dir, table)
    return profile.preview(df, df.columns[0], n)


def sample_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each contact column's first five non-null values and first eight including nulls."""
    contacts = load_table(spark, input_dir, "contacts")
    columns = ["name", "email", "join_date", "phone"]
    samples = {
        True: union_all(
            profile.sample_values(contacts, [c], "id", 5, True) for c in columns
        ),
        False: profile.sample_values(contacts, columns, "id", 8),
    }
    output_columns = ["column_name", "skip_nulls", "position", "id", "value"]
    return union_with_label("skip_nulls", samples).select(output_columns)


def profile_value_shapes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the value patterns of dates, phones and prices, to help choose parsing formats."""
    columns = {"contacts": ["join_date", "phone"], "shop_orders": ["price"]}
    tables = load_declared_tables(spark, input_dir, columns)
    return union_all(
        profile.profile_value_patterns(tables[t], columns[t]) for t in columns
    )


def infer_column_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer a type for each string column of the feed, and count the values a cast would lose."""
    columns = ["name", "age", "country", "currency", "balance"]
    updates = load_table(spark, input_dir, "customer_updates")
    return profile.infer_column_types(
        updates.select("update_id", *columns).distinct(), columns
    )
