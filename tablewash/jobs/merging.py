"""Jobs that apply contact merge requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.datasets import CONTACT_COLUMNS
from tablewash.operators import merges
from tablewash.operators.totals import watch
from tablewash.sources.catalog import load_table, load_declared_tables
from tablewash.sources.output import JobOutput

_TABLES = ("merge_requests", "contacts")


def merge_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all merge requests as one batch, never deleting the survivor of an applied merge.

    Every request is written alongside the merged table, with a reason for those that were skipped.
    """
    output = JobOutput(spark, output_dir, "merge_rows")
    requests, contacts = load_declared_tables(spark, input_dir, _TABLES).values()
    statuses = ["merged", "incomplete", "not_found", "self_merge", "keeper_dropped"]
    _publish(
        output,
        contacts,
        merges.evaluate_merges_in_batch(requests, contacts, "id"),
        statuses,
    )
    return output.read("contacts").select(CONTACT_COLUMNS)


def replay_merge_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay merge requests in strict submission order, write survivors and report each outcome."""
    output = JobOutput(spark, output_dir, "replay_merge_requests")
    requests, contacts = load_declared_tables(spark, input_dir, _TABLES).values()
    statuses = ["merged", "incomplete", "not_found"]
    _publish(
        output,
        contacts,
        merges.evaluate_merges_in_order(requests, contacts, "id"),
        statuses,
    )
    deleted_id = F.when(F.col("status") == "merged", F.col("drop_id"))
    return output.read("outcomes").select(
        "request_id", "status", deleted_id.alias("deleted_id")
    )


def resolve_merge_chains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each merged contact to its final survivor, so that foreign keys can be remapped."""
    requests, contacts = load_declared_tables(spark, input_dir, _TABLES).values()
    return merges.resolve_merge_chains(requests, contacts, "id")


def redirect_merged_contacts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remap contact ids in the review queue to their final survivors to avoid dangling references.

    All reviews are retained. A review is flagged ``redirected`` if an id changed, and ``collapsed``
    if it now compares a contact with itself.
    """
    output = JobOutput(spark, output_dir, "redirect_merged_contacts")
    reviews = load_table(spark, input_dir, "pair_reviews")
    survivors = resolve_merge_chains(spark, input_dir)
    remapped = merges.remap_keys(reviews, ["left_id", "right_id"], survivors)
    remapped = remapped.withColumn("collapsed", F.col("left_id") == F.col("right_id"))
    remapped, observation = watch(
        remapped, redirected=F.col("redirected"), collapsed=F.col("collapsed")
    )
    output.write("pair_reviews", remapped)
    output.publish(reviews=observation.get)
    return output.read("pair_reviews")


def _publish(
    output: JobOutput,
    contacts: DataFrame,
    evaluated_requests: DataFrame,
    statuses: Sequence[str],
) -> None:
    outcomes, observation = watch(
        evaluated_requests, **{name: F.col("status") == name for name in statuses}
    )
    output.write_all(
        {
            "outcomes": outcomes,
            "contacts": merges.drop_merged(contacts, "id", evaluated_requests),
        }
    )
    output.publish(requests=observation.get)
