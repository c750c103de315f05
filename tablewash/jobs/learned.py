"""Model-based cleaning jobs, trained on the input data and evaluated on held-out rows."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewash.datasets import CONTACT_COLUMNS, PEOPLE_SPEC
from tablewash.functions.missing import finite_or_null
from tablewash.learning import matching
from tablewash.learning.additive import AdditiveModel, fit_additive
from tablewash.learning.bayes import fit_bayes
from tablewash.learning.curves import with_expected_value
from tablewash.learning.holdout import mean_on_test_rows, precision_and_recall, role
from tablewash.operators.graph import connected_components
from tablewash.operators.skew import lookup_join
from tablewash.operators.statistics import exact_medians
from tablewash.operators.totals import alias_columns
from tablewash.sources.catalog import load_table
from tablewash.sources.output import JobOutput
from tablewash.sources.scratch import materialize

# A salary whose log-scale residual exceeds this is treated as a data entry error.
_MAX_LOG_RESIDUAL = 0.5
# Keeps predictions finite even if the model was trained on extreme salaries.
_MAX_LOG = 700.0
# Numeric features for predicting the department, most predictive first, and their bin widths.
_DEPARTMENT_BIN_WIDTHS = {"pay_level": 0.05, "score": 0.1, "age": 10.0}


def learn_salary_fill(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing salaries with a model fitted to the known ones; report its held-out error.

    The report also includes the baseline error of always predicting the median.
    """
    output = JobOutput(spark, output_dir, "learn_salary_fill")
    salary = F.col("salary")
    predicted = F.col("predicted")
    people = load_table(spark, input_dir, "people")
    people = people.withColumn("role", role("id", finite_or_null(salary).isNotNull()))
    train_df = people.filter(F.col("role") == "train")
    median = exact_medians(train_df, [], "salary").first().median or 0.0
    if model := _fit_log_salary(train_df):
        estimate = F.rint(F.exp(F.least(predicted, F.lit(_MAX_LOG))) * 100) / 100
        people = model.predict(people, "predicted").withColumn("predicted", estimate)
    else:
        people = people.withColumn("predicted", F.lit(median))
    filled_salary = F.coalesce(finite_or_null(salary), predicted).alias("filled_salary")
    return _publish_predictions(
        output,
        people,
        ["id", "role", "predicted", filled_salary],
        mean_absolute_error=mean_on_test_rows(F.abs(salary - predicted)),
        error_of_median=mean_on_test_rows(F.abs(salary - median)),
    )


def learn_department_fill(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing departments with a classifier; report its held-out accuracy.

    The most predictive feature is the salary residual after controlling for age and city. The
    report also includes the baseline accuracy of always predicting the most frequent department.
    """
    output = JobOutput(spark, output_dir, "learn_department_fill")
    department = F.col("department")
    is_train = F.col("role") == "train"
    people = load_table(spark, input_dir, "people")
    people = people.withColumn("role", role("id", department.isNotNull()))
    salary_model = _fit_log_salary(people.filter(is_train)) or AdditiveModel(0.0)
    people = salary_model.without("department").predict(people, "usual_pay")
    people = people.withColumn("pay_level", _log_salary() - F.col("usual_pay"))
    model = fit_bayes(
        people.filter(is_train), "department", _DEPARTMENT_BIN_WIDTHS, "city"
    )
    if model:
        most_frequent = model.most_frequent
        people = model.predict(people, "id", "predicted")
    else:
        most_frequent = PEOPLE_SPEC.defaults["department"]
        people = people.withColumn("predicted", F.lit(most_frequent))
    return _publish_predictions(
        output,
        people,
        [
            "id",
            "role",
            "predicted",
            F.coalesce(department, "predicted").alias("filled_department"),
        ],
        accuracy=mean_on_test_rows(department == F.col("predicted")),
        accuracy_of_most_frequent=mean_on_test_rows(department == most_frequent),
    )


def learn_salary_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag salaries over twice, or under half, the expected value for their department and age."""
    people = load_table(spark, input_dir, "people")
    salary = F.col("salary")
    expected = F.col("expected_salary")
    is_outlier = ~salary.between(expected / 2, expected * 2)
    return with_expected_value(
        people, "department", "age", "salary", "expected_salary"
    ).select("id", "department", salary, expected, is_outlier.alias("is_outlier"))


def learn_contact_matches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a contact matcher on human-labeled pairs and score every pair in the review queue."""
    output = JobOutput(spark, output_dir, "learn_contact_matches")
    pairs = load_table(spark, input_dir, "pair_reviews")
    contact_ids = pairs.select(
        F.explode(F.array("left_id", "right_id")).alias("id")
    ).distinct()
    contacts = load_table(spark, input_dir, "contacts").join(
        contact_ids, "id", "left_semi"
    )
    pair_features, matcher = _train_matcher(
        pairs, materialize(matching.build_match_profiles(contacts))
    )
    scored = pair_features.withColumn("probability", matcher.probability())
    return _publish_predictions(
        output,
        scored.withColumn("is_match", F.col("probability") >= 0.5),
        ["pair_id", "role", "probability", "is_match"],
        **precision_and_recall(F.col("is_match"), F.col("same_person")),
    )


def dedup_contacts_learned(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Deduplicate all contacts with the trained matcher: one row per person, with ``n_contacts``.

    Pairs above ``threshold`` are clustered into connected components, each represented by its
    lowest id. The job also writes each contact's ``person_id`` and evaluates the clusters against
    the held-out labels.
    """
    output = JobOutput(spark, output_dir, "dedup_contacts_learned")
    contacts = load_table(spark, input_dir, "contacts")
    profiles = materialize(matching.build_match_profiles(contacts))
    pair_features, matcher = _train_matcher(
        load_table(spark, input_dir, "pair_reviews"), profiles
    )
    matches = matching.link_matches(
        matching.build_candidate_groups(profiles), matcher, threshold
    )
    components = connected_components(matches).toDF("id", "person_id")

    eval_pairs = pair_features
    for side in ("left", "right"):
        person_ids = components.toDF(f"{side}_id", f"{side}_person")
        eval_pairs = lookup_join(
            eval_pairs, person_ids, [f"{side}_id"], keys_like=pair_features
        )
    same_cluster = F.coalesce("left_person", "left_id") == F.coalesce(
        "right_person", "right_id"
    )
    metrics = eval_pairs.agg(
        *alias_columns(precision_and_recall(same_cluster, F.col("same_person")))
    ).first()

    duplicate_counts = components.groupBy(F.col("person_id").alias("id")).count()
    n_contacts = (F.coalesce("count", F.lit(0)) + 1).alias("n_contacts")
    survivors = contacts.join(components, "id", "left_anti").join(
        duplicate_counts, "id", "left"
    )
    members = contacts.join(components, "id", "left")
    output.write_all(
        {
            "contacts": survivors.select(*contacts.columns, n_contacts),
            "persons": members.select(
                "id", F.coalesce("person_id", "id").alias("person_id")
            ),
        }
    )
    output.publish(held_out=metrics.asDict())
    return output.read("contacts").select(*CONTACT_COLUMNS, "n_contacts")


def _log_salary() -> Column:
    """Return the log salary, or null if the salary is missing, infinite or not positive."""
    return F.ln(finite_or_null(F.col("salary")))


def _fit_log_salary(train_df: DataFrame) -> AdditiveModel | None:
    labeled_df = train_df.withColumn("log_salary", _log_salary())
    categorical_columns = ["department", "city"]
    numeric_columns = ["age", "score"]
    return fit_additive(
        labeled_df,
        "log_salary",
        categorical_columns,
        numeric_columns,
        _MAX_LOG_RESIDUAL,
    )


def _train_matcher(
    pairs: DataFrame, profiles: DataFrame
) -> tuple[DataFrame, matching.Matcher]:
    pairs = pairs.withColumn(
        "role", role("pair_id", F.isnotnull("same_person"), "open")
    )
    pair_features = materialize(matching.compare_pairs(pairs, profiles))
    return pair_features, matching.fit_matcher(
        pair_features.filter(F.col("role") == "train"), "same_person"
    )


def _publish_predictions(
    output: JobOutput,
    df: DataFrame,
    output_columns: list[str | Column],
    **metrics: Column,
) -> DataFrame:
    observation = Observation()
    output.write(
        "predictions",
        df.observe(observation, *alias_columns(metrics)).select(output_columns),
    )
    output.publish(held_out=observation.get)
    return output.read("predictions")
