"""Jobs that detect, fix and audit outliers in the customer master table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.datasets import SHOP_SPEC
from tablewash.operators import fixes, normalize, outliers
from tablewash.operators.changes import build_change_log
from tablewash.operators.totals import watch
from tablewash.sources.catalog import load_table
from tablewash.sources.output import JobOutput


def flag_outliers(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str] = tuple(SHOP_SPEC.ranges),
) -> DataFrame:
    """List customer values outside their column's valid range, without modifying the data."""
    customers = load_table(spark, input_dir, "shop_customers")
    return outliers.flag_outliers(customers, "id", SHOP_SPEC.ranges, columns)


def fix_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply manual fixes to the raw customers, without type casts or currency conversion."""
    customers = load_table(spark, input_dir, "shop_customers")
    manual_fixes = load_table(spark, input_dir, "customer_fixes")
    return fixes.fix_outliers(customers, "id", list(SHOP_SPEC.ranges), manual_fixes)


def report_fix_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each manual fix's status, the previous value and outlier flags before and after."""
    customers = load_table(spark, input_dir, "shop_customers")
    manual_fixes = load_table(spark, input_dir, "customer_fixes")
    return fixes.get_fix_outcomes(manual_fixes, customers, "id", SHOP_SPEC.ranges)


def replace_outliers_with_median(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace outliers with the group median: by country for age, by currency for balance."""
    customers = load_table(spark, input_dir, "shop_customers")
    group_keys = {"age": "country", "balance": "currency"}
    repaired_df = outliers.replace_outliers_with_median(
        customers, SHOP_SPEC.ranges, group_keys
    )
    return repaired_df.select("id", "age", "balance", "age_fixed", "balance_fixed")


def compare_outliers_after_conversion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare which balances are outliers before and after conversion to USD."""
    upper_bound = SHOP_SPEC.ranges["balance"].high
    # This predicate can be pushed down to the scan; smaller balances are not outliers at any rate.
    is_candidate = F.col("balance") > (upper_bound - 1) / max(
        SHOP_SPEC.default_rate, *SHOP_SPEC.rates.values()
    )
    was_outlier = F.col("balance") > upper_bound
    is_outlier = F.col("usd_balance") > upper_bound
    return (
        load_table(spark, input_dir, "shop_customers")
        .filter(is_candidate & ~F.isnan("balance"))
        .withColumn("raw", F.struct("currency", "balance"))
        .transform(SHOP_SPEC.convert_currency)
        .select("id", "raw.*", F.col("balance").alias("usd_balance"))
        .filter(was_outlier | is_outlier)
        .withColumn(
            "effect",
            F.when(~is_outlier, "cleared")
            .when(~was_outlier, "exposed")
            .otherwise("both"),
        )
    )


def log_customer_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each cell changed by the age cast or currency conversion, for auditing or rollback."""
    output = JobOutput(spark, output_dir, "log_customer_changes")
    columns = ["age", "balance", "currency"]
    changes = build_change_log(
        load_table(spark, input_dir, "shop_customers"),
        "id",
        columns,
        lambda customers: SHOP_SPEC.convert_currency(
            normalize.cast_int(customers, "age")
        ),
    )
    changes, observation = watch(
        changes, **{name: F.col("column_name") == name for name in columns}
    )
    output.write("changes", changes)
    output.publish(cells_changed=observation.get)
    return output.read("changes")
