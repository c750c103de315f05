"""Jobs that inject defects into clean tables, to test cleaning jobs at scale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.money import USD_RATES, format_amount
from tablewash.operators import inject
from tablewash.operators.inject import DuplicateSpec, round_robin, positive_mod
from tablewash.sources.catalog import load_table

# Each column is set to null where the key is a multiple of its period.
NULL_PERIODS = {
    "o_custkey": 5,
    "o_orderstatus": 4,
    "o_totalprice": 6,
    "o_orderdate": 7,
    "o_orderpriority": 8,
}

# The formats and prefixes that injected dates and prices cycle through.
NOISY_DATE_FORMATS = (
    "yyyy-MM-dd",
    "dd-MM-yyyy",
    "dd/MM/yyyy",
    "MMM d yyyy",
    "MMMM d yyyy",
    "yyyyMMdd",
    "yyyy/MM/dd",
)
PRICE_PREFIXES = ("$", "", "Rs.", "€")

# The date formats for which recovery is measured.
RECOVERY_DATE_FORMATS = (
    "yyyy-MM-dd",
    "dd-MM-yyyy",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "MMM d yyyy",
    "d MMMM yyyy",
    "yyyyMMdd",
    "yyyy/MM/dd",
)


def inject_nulls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Inject nulls into the orders in a deterministic pattern, to test imputation."""
    return inject.inject_nulls(
        load_table(spark, input_dir, "orders"), "o_orderkey", NULL_PERIODS
    )


def inject_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Append exact and upper-cased copies of customers under new keys, to test deduplication."""
    bucket = positive_mod("c_custkey", 20)
    duplicate_specs = [
        DuplicateSpec(1, bucket == 0),
        DuplicateSpec(2, bucket == 0),
        DuplicateSpec(1, bucket == 1, {"c_name": F.upper("c_name")}),
    ]
    return inject.inject_duplicates(
        load_table(spark, input_dir, "customer"), "c_custkey", duplicate_specs
    )


def inject_format_noise(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert order dates and prices to mixed-format strings, to test normalization and casts."""
    orders = load_table(spark, input_dir, "orders").select(
        "o_orderkey",
        F.col("o_orderdate").cast("date").alias("date_text"),
        format_amount(F.col("o_totalprice")).alias("price_text"),
    )
    format_variants = {
        "date_text": [F.date_format("date_text", fmt) for fmt in NOISY_DATE_FORMATS],
        "price_text": [
            F.concat(F.lit(prefix), "price_text") for prefix in PRICE_PREFIXES
        ],
    }
    return inject.inject_format_noise(orders, "o_orderkey", format_variants)


def inject_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Inject orphan keys, outliers and mixed currencies into the orders, to test cleaning."""
    key, price = "o_orderkey", F.col("o_totalprice")
    max_customer_key = (
        load_table(spark, input_dir, "customer").agg(F.max("c_custkey")).scalar()
    )
    orphan_key = F.coalesce(max_customer_key, F.lit(0)) + 1 + positive_mod(key, 1000)
    bad_keys = [
        (positive_mod(key, 101) == 0, F.lit(None)),
        (positive_mod(key, 25) == 0, orphan_key),
    ]
    bad_prices = [
        (positive_mod(key, 50) == 1, price * 1000),
        (positive_mod(key, 50) == 3, -price),
    ]
    return (
        load_table(spark, input_dir, "orders")
        .select(key, "o_custkey", "o_totalprice")
        .transform(inject.inject_violations, "o_custkey", bad_keys)
        .transform(inject.inject_violations, "o_totalprice", bad_prices)
        .withColumn("currency", round_robin(key, [F.lit(code) for code in USD_RATES]))
    )


def measure_date_recovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format known dates, parse them back, and count those recovered, misparsed or unparsed."""
    orders = load_table(spark, input_dir, "orders")
    return inject.measure_date_recovery(orders, "o_orderdate", RECOVERY_DATE_FORMATS)
