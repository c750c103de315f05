"""Jobs that find, drop and fill missing values in the ``people`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.datasets import PEOPLE_SPEC
from tablewash.functions.missing import is_missing
from tablewash.operators import nulls, profile
from tablewash.operators.totals import (
    count_true,
    conditional_counts,
    literal_rows,
    watch,
)
from tablewash.sources.catalog import load_table
from tablewash.sources.output import JobOutput


def find_null_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the row id and column name of each missing value in the tracked columns."""
    return nulls.find_null_cells(
        load_table(spark, input_dir, "people"), "id", PEOPLE_SPEC.columns
    )


def baseline_nulls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the missing count and default value of each tracked column with missing values."""
    people = load_table(spark, input_dir, "people")
    baseline = profile.aggregate_per_column(
        people,
        PEOPLE_SPEC.columns,
        lambda name: {
            "n_missing": F.count_if(is_missing(people, name)),
            "default_value": F.lit(str(PEOPLE_SPEC.defaults[name])),
        },
    )
    return baseline.filter(F.col("n_missing") > 0)


def rollup_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute completeness by department and city, with subtotals and a grand total."""
    people = load_table(spark, input_dir, "people")
    return nulls.rollup_completeness(
        people, ["department", "city"], PEOPLE_SPEC.columns
    )


def drop_nulls(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    column: str = "salary",
) -> DataFrame:
    """Drop ``people`` rows with a missing value in ``column``."""
    output = JobOutput(spark, output_dir, "drop_nulls")
    people = load_table(spark, input_dir, "people")
    return _drop_nulls_and_publish(output, people, [column])


def drop_incomplete_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop ``people`` rows with a missing value in any column."""
    output = JobOutput(spark, output_dir, "drop_incomplete_rows")
    people = load_table(spark, input_dir, "people")
    return _drop_nulls_and_publish(output, people, people.columns)


def fill_nulls(
    spark: SparkSession,
    input_dir: str,
    column: str = "department",
    value: str | float | None = "Unassigned",
) -> DataFrame:
    """Fill missing values in ``column`` with ``value``, or its default if ``value`` is None."""
    people = load_table(spark, input_dir, "people")
    if value is None:
        return nulls.fill_defaults(people, [column], PEOPLE_SPEC.defaults)
    return nulls.fill_nulls(people, {column: value})


def fill_by_department(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing values with the department's median, mode or mean."""
    people = load_table(spark, input_dir, "people")
    statistics = {"age": "median", "salary": "median", "city": "mode", "score": "mean"}
    selected_df = people.select("id", "department", *statistics)
    return nulls.fill_by_group(
        selected_df, "department", statistics, PEOPLE_SPEC.defaults
    )


def score_null_drops(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare strategies for dropping incomplete rows by retained row count and quality score.

    A ``strategy`` is the name of a required column, or ``any``. All are evaluated in one scan.
    """
    people = load_table(spark, input_dir, "people")
    filters = {name: ~is_missing(people, name) for name in PEOPLE_SPEC.columns}
    filters["any"] = (
        count_true(is_missing(people, name) for name in people.columns) == 0
    )
    checks = {"rows_kept": F.lit(True), **PEOPLE_SPEC.row_checks("people", people)}
    matching_strategies = F.array(
        F.lit("baseline"),
        *(F.when(condition, name) for name, condition in filters.items())
    )
    grouped = people.withColumn("strategy", F.explode(matching_strategies)).groupBy(
        "strategy"
    )
    counts = dict.fromkeys(["baseline", *filters], dict.fromkeys(checks, 0))
    counts |= {
        row.strategy: row.asDict()
        for row in grouped.agg(*conditional_counts(checks)).collect()
    }
    rows = [
        {**PEOPLE_SPEC.assess(counts[name], counts["baseline"]), "strategy": name}
        for name in filters
    ]
    schema = "strategy string, rows_kept bigint, issues_remaining bigint, score double"
    return literal_rows(spark, rows, schema)


def _drop_nulls_and_publish(
    output: JobOutput, people: DataFrame, required_cols: list[str]
) -> DataFrame:
    people, input_obs = watch(people)
    valid_df, output_obs = watch(nulls.drop_nulls(people, *required_cols))
    output.write("people", valid_df)
    rows_kept = output_obs.get["n_rows"]
    output.publish(
        rows_kept=rows_kept, rows_dropped=input_obs.get["n_rows"] - rows_kept
    )
    return output.read("people")
