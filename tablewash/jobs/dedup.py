"""Jobs for duplicate detection, record linkage and deduplication."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewash.datasets import CONTACT_COLUMNS, CONTACTS_SPEC
from tablewash.functions.phones import phone_key
from tablewash.functions.text import email_key
from tablewash.operators import duplicates, linking, normalize
from tablewash.operators.totals import sum_or_zero
from tablewash.sources.catalog import load_table
from tablewash.sources.output import JobOutput


def dedup_exact(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate contacts on all columns except id and arrival time, keeping the lowest id."""
    output = JobOutput(spark, output_dir, "dedup_exact")
    deduped_df = duplicates.dedup_exact(
        load_table(spark, input_dir, "contacts"),
        "id",
        CONTACTS_SPEC.compared,
        n_rows=F.count("*"),
    )
    return _publish(output, deduped_df)


def dedup_casefold(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate by case-insensitive email, keeping the lowest id and treating nulls as equal."""
    output = JobOutput(spark, output_dir, "dedup_casefold")
    contacts = load_table(spark, input_dir, "contacts")
    deduped_df = duplicates.dedup_casefold(contacts, "id", "email", n_rows=F.count("*"))
    return _publish(output, deduped_df)


def dedup_casefold_keep_nulls(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate by case-insensitive email, keeping the lowest id and all null-email rows."""
    output = JobOutput(spark, output_dir, "dedup_casefold_keep_nulls")
    contacts = load_table(spark, input_dir, "contacts")
    deduped_df = duplicates.dedup_casefold(
        contacts, "id", "email", keep_null_keys=True, n_rows=F.count("*")
    )
    return _publish(output, deduped_df)


def mark_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag exact and same-email duplicates of a contact with a lower id, without dropping rows."""
    contacts = load_table(spark, input_dir, "contacts")
    deduped_df = duplicates.dedup_exact(contacts, "id", CONTACTS_SPEC.compared)
    originals = deduped_df.select("id", F.lit(True).alias("original"))
    by_email = duplicates.mark_duplicates(
        contacts.select("id", "email"), "id", [F.lower("email")]
    )
    return by_email.join(originals, "id", "left").select(
        "id",
        F.isnull("original").alias("is_exact_duplicate"),
        (F.col("first_id") != F.col("id")).alias("is_near_duplicate"),
        "first_id",
    )


def normalize_then_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize dates, phones and email case, then deduplicate on the normalized values."""
    contacts = (
        load_table(spark, input_dir, "contacts")
        .select(CONTACT_COLUMNS)
        .transform(normalize.lowercase, "email")
        .transform(normalize.normalize_phones, "phone")
        .transform(normalize.normalize_dates, "join_date")
        .transform(normalize.cast_float, "score")
    )
    return duplicates.dedup_exact(contacts, "id", n_merged=F.count("*"))


def build_golden_contacts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge same-email contacts into a golden record using each column's first non-null value."""
    contacts = load_table(spark, input_dir, "contacts").select(CONTACT_COLUMNS)
    merge_cols = ["name", "join_date", "phone", "score"]
    golden_df = duplicates.build_golden_records(
        contacts, "id", email_key(F.col("email")), merge_cols
    )
    return normalize.lowercase(golden_df, "email")


def find_duplicate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate (order, line number) keys, distinguishing exact duplicates from conflicts."""
    line_items = load_table(spark, input_dir, "lineitem")
    return duplicates.find_duplicate_keys(line_items, ["l_orderkey", "l_linenumber"])


def find_similar_emails(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return pairs of emails with an edit distance of one as merge candidates."""
    contacts = load_table(spark, input_dir, "contacts")
    pairs = linking.find_one_edit_pairs(contacts, "id", email_key(F.col("email")))
    return pairs.toDF("keep_id", "drop_id", "keep_email", "drop_email")


def cluster_contacts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster contacts by person, using connected components over shared emails and phones."""
    match_keys = [email_key(F.col("email")), phone_key(F.col("phone"))]
    contacts = load_table(spark, input_dir, "contacts")
    return linking.cluster_by_shared_values(contacts, "id", match_keys)


def _publish(output: JobOutput, deduped_df: DataFrame) -> DataFrame:
    """Write deduplicated contacts and report rows kept and removed, using group size ``n_rows``."""
    observation = Observation()
    metrics = [
        F.count("*").alias("rows_kept"),
        sum_or_zero(F.col("n_rows") - 1).alias("rows_removed"),
    ]
    output.write("contacts", deduped_df.observe(observation, *metrics).drop("n_rows"))
    output.publish(**observation.get)
    return output.read("contacts").select(CONTACT_COLUMNS)
