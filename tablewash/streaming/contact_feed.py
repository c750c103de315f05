"""Streaming deduplication and standardization of contacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.operators import normalize
from tablewash.sources.catalog import stream_table
from tablewash.sources.output import output_root
from tablewash.sources.stored import StoredTable
from tablewash.streaming.runner import run_available_now


def stream_clean_contacts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate and standardize incoming contacts, keeping the earliest received per email.

    Duplicates can arrive arbitrarily late, so there is no watermark. The state holds one entry per
    email, and each micro-batch processes only the emails it contains.
    """
    earliest_record = F.min(
        F.struct("received_at", "id", "email", "join_date", "phone")
    )
    contacts_df = (
        stream_table(spark, input_dir, "contacts", files_per_batch)
        .groupBy(F.lower("email").alias("email_key"))
        .agg(
            earliest_record.alias("first"),
            F.count("*").alias("n_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .select("email_key", "first.*", "n_seen", "last_seen")
        .drop("received_at")
        .transform(normalize.normalize_dates, "join_date")
        .transform(normalize.normalize_phones, "phone")
    )
    folder = output_root(spark, output_dir) / "stream_clean_contacts"
    contacts_table = StoredTable(
        folder / "contacts", contacts_df.schema, key=["email_key"]
    )

    def upsert_batch(version: int, batch_df: DataFrame) -> None:
        if version > contacts_table.last_version():
            contacts_table.write(version, batch_df)
        else:
            # A replayed batch must still be fully consumed, or Spark does not commit its state.
            batch_df.write.format("noop").mode("append").save()

    run_available_now(contacts_df, folder, upsert_batch)
    return contacts_table.read().drop("email_key")
