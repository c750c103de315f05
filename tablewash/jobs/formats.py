"""Jobs that validate and normalize dates, phones, case, types, prices and currencies."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.dates import is_ambiguous_date
from tablewash.functions.money import extract_amount, strip_amount
from tablewash.functions.phones import PHONE_LENGTH, extract_digits
from tablewash.operators import normalize, rules
from tablewash.operators.totals import watch
from tablewash.sources.catalog import load_table
from tablewash.sources.output import JobOutput

FEED_TYPES = {"customer_ref": "str", "age": "int", "balance": "float"}


def find_invalid_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the contacts whose join date is not in YYYY-MM-DD format."""
    contacts = load_table(spark, input_dir, "contacts")
    return rules.find_invalid_dates(contacts.select("id", "join_date"), "join_date")


def find_invalid_phones(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the contacts whose phone is not exactly ten digits."""
    contacts = load_table(spark, input_dir, "contacts")
    return rules.find_invalid_phones(contacts.select("id", "phone"), "phone")


def find_off_domain(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the customers whose currency is not exactly USD."""
    customers = load_table(spark, input_dir, "shop_customers")
    return rules.find_off_domain(
        customers.select("id", "currency"), "currency", ["USD"]
    )


def normalize_dates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize join dates to YYYY-MM-DD and flag unparseable or ambiguous values."""
    output = JobOutput(spark, output_dir, "normalize_dates")
    dates = (
        load_table(spark, input_dir, "contacts")
        .withColumn("ambiguous", is_ambiguous_date(F.col("join_date")))
        .transform(normalize.normalize_dates, "join_date", flag="parsed")
        .select("id", "join_date", "parsed", "ambiguous")
    )
    is_parsed = F.col("parsed")
    dates, observation = watch(
        dates, read=is_parsed, not_read=~is_parsed, ambiguous=F.col("ambiguous")
    )
    output.write("join_dates", dates)
    output.publish(**observation.get)
    return output.read("join_dates")


def normalize_phones(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize phones to their last ten digits and report which were too short or truncated."""
    return (
        load_table(spark, input_dir, "contacts")
        .withColumn("n_digits", F.length(extract_digits(F.col("phone"))))
        .transform(normalize.normalize_phones, "phone")
        .select(
            "id",
            "phone",
            "n_digits",
            (F.col("n_digits") >= PHONE_LENGTH).alias("is_valid"),
        )
    )


def normalize_case(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lowercase the contacts' emails and uppercase their names."""
    contacts = load_table(spark, input_dir, "contacts").select("id", "name", "email")
    return normalize.uppercase(normalize.lowercase(contacts, "email"), "name")


def parse_money(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse order prices as signed amounts and flag mismatches with simple symbol stripping."""
    price = F.col("price")
    return (
        load_table(spark, input_dir, "shop_orders")
        .select("order_id", "price")
        .distinct()
        .withColumns({"amount": extract_amount(price), "stripped": strip_amount(price)})
        .withColumn("differs", ~F.col("amount").eqNullSafe(F.col("stripped")))
    )


def cast_columns(
    spark: SparkSession, input_dir: str, targets: Mapping[str, str] = FEED_TYPES
) -> DataFrame:
    """Cast the customer feed's string columns to target types, tolerating malformed values."""
    updates = load_table(spark, input_dir, "customer_updates").select(
        "update_id", F.col("customer_id").alias("customer_ref"), "age", "balance"
    )
    return normalize.cast_columns(updates.distinct(), targets)


def convert_known_currencies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert balances with a known exchange rate to USD; leave the rest for validation to flag."""
    output = JobOutput(spark, output_dir, "convert_known_currencies")
    balances = (
        load_table(spark, input_dir, "shop_customers")
        .transform(normalize.convert_currency, "balance", "currency")
        .select(
            "id",
            "currency",
            "balance",
            F.col("currency").eqNullSafe("USD").alias("converted"),
        )
    )
    balances, observation = watch(balances, rows_converted=F.col("converted"))
    output.write("balances", balances)
    output.publish(**observation.get)
    return output.read("balances")
