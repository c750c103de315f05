"""Catalog of input tables, each a file or directory at ``<folder>/<name>.parquet``."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewash.schema import column_family, type_family
from tablewash.session import run_concurrently
from tablewash.sources.files import SharedPath

SCHEMAS = {
    "people": (
        "id bigint, name string, age double, salary double, department string, city string, "
        "score double"
    ),
    "contacts": (
        "id bigint, name string, email string, join_date string, phone string, score double, "
        "received_at timestamp_ntz"
    ),
    "merge_requests": "request_id bigint, keep_id bigint, drop_id bigint",
    "pair_reviews": "pair_id bigint, left_id bigint, right_id bigint, same_person boolean",
    "shop_customers": (
        "id bigint, name string, age double, country string, currency string, balance double"
    ),
    "shop_orders": (
        "order_id bigint, customer_id bigint, product string, price string, quantity bigint, "
        "ordered_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "customer_updates": (
        "update_id bigint, customer_id bigint, name string, age string, country string, "
        "currency string, balance string, changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "customer_fixes": "fix_id bigint, row_id bigint, column_name string, new_value double",
    "cell_edits": (
        "edit_id bigint, table_name string, row_id bigint, column_name string, value string"
    ),
    "action_messages": "message_id bigint, body string",
    "recipe_steps": (
        "step_id bigint, recipe string, table_name string, action_type string, "
        "column_name string, argument string"
    ),
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": "l_orderkey bigint, l_linenumber int",
}

# Type families that repairs produce. They are accepted too, so repaired tables can be checked.
_REPAIRED_FAMILIES = {
    ("shop_customers", "age"): "int",
    ("shop_orders", "price"): "float",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def declared_schema(name: str) -> StructType:
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}; the tables are {', '.join(SCHEMAS)}")
    return StructType.fromDDL(SCHEMAS[name])


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table and validate it against its declared schema. Extra columns are kept."""
    schema = declared_schema(name)
    df = spark.read.parquet(table_path(folder, name))
    for field in schema:
        if field.name not in df.columns:
            raise ValueError(f"table {name!r} lacks the column {field.name!r}")
        expected = type_family(field.dataType)
        actual = column_family(df, field.name)
        if actual not in (expected, _REPAIRED_FAMILIES.get((name, field.name))):
            raise ValueError(
                f"{name}.{field.name} should hold {expected}, not {actual}"
            )
    return df


def load_declared_tables(
    spark: SparkSession, folder: str, names: Collection[str]
) -> dict[str, DataFrame]:
    """Read and validate tables concurrently, returning them in the order of ``names``."""
    return dict(
        zip(names, run_concurrently(spark, partial(load_table, spark, folder), names))
    )


def load_tables_unchecked(
    spark: SparkSession, folder: str, names: Collection[str]
) -> dict[str, DataFrame]:
    """Read tables without schema validation. They need not be declared in the catalog."""
    paths = [table_path(folder, name) for name in names]
    for name, path in zip(names, paths):
        if not SharedPath(spark, path).exists():
            raise ValueError(f"unknown table {name!r}: there is no {path}")
    return dict(
        zip(
            names, run_concurrently(spark, lambda path: spark.read.parquet(path), paths)
        )
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream using its declared schema."""
    # By default, Spark skips new files whose timestamp is more than a week old.
    reader = spark.readStream.schema(declared_schema(name)).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(table_path(folder, "{" + name + "}"))
