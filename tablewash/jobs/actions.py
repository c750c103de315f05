"""Jobs for the cleaning actions that clients send as JSON messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.datasets import CONTACTS_SPEC, DATASETS, PEOPLE_SPEC, SHOP_SPEC
from tablewash.functions.numbers import parse_number
from tablewash.operators import fixes, merges
from tablewash.operators.messages import decode_actions
from tablewash.operators.totals import union_with_label, union_all, watch
from tablewash.plans.replay import replay_actions
from tablewash.session import run_concurrently
from tablewash.sources.catalog import load_table, load_declared_tables
from tablewash.sources.output import JobOutput
from tablewash.sources.scratch import materialize


def decode_action_messages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode JSON actions into a typed table and quarantine invalid ones with their raw text."""
    output = JobOutput(spark, output_dir, "decode_action_messages")
    decoded = decode_actions(
        load_table(spark, input_dir, "action_messages").distinct(), "body"
    )
    status_conditions = {
        name: F.col("status") == name for name in ("valid", "invalid", "malformed")
    }
    decoded, observation = watch(decoded, **status_conditions)
    route = F.when(status_conditions["valid"], "actions").otherwise("quarantine")
    output.write_routed(decoded, route, ["actions", "quarantine"])
    output.publish(messages=observation.get)
    return union_all([output.read("actions"), output.read("quarantine")]).select(
        "message_id",
        "status",
        "action_type",
        "table_name",
        "column_name",
        "row_id",
        "id1",
        "id2",
    )


def apply_action_edits(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply clients' cell fixes and row merges in message order and return each outcome.

    Writes the fixed customers and the merged contacts. A fix is ``applied``, ``superseded`` or
    rejected, and a merge is ``merged`` or rejected. For rejected edits, the status is the reason.
    """
    output = JobOutput(spark, output_dir, "apply_action_edits")
    table_names = ["action_messages", "shop_customers", "contacts"]
    messages, customers, contacts = load_declared_tables(
        spark, input_dir, table_names
    ).values()
    edits = _extract_edits(
        materialize(decode_actions(messages.distinct(), "body").drop("body"))
    )
    valid_edits = edits.filter(F.isnull("status"))
    fix_requests = valid_edits.filter("action_type = 'fix_outlier'").withColumnRenamed(
        "message_id", "fix_id"
    )
    merge_requests = valid_edits.filter("action_type = 'merge_rows'").selectExpr(
        "message_id AS request_id", "id1 AS keep_id", "id2 AS drop_id"
    )
    merge_outcomes = merges.evaluate_merges_in_order(merge_requests, contacts, "id")
    outcomes_by_type = {
        "fix_outlier": fixes.get_fix_outcomes(
            fix_requests, customers, "id", SHOP_SPEC.ranges
        )["fix_id", "status"],
        "merge_rows": merge_outcomes["request_id", "status"],
    }
    processed_edits = union_with_label(
        "action_type",
        {k: df.toDF("message_id", "status") for k, df in outcomes_by_type.items()},
    )
    rejected_edits = edits.dropna(subset="status").select(
        "message_id", "action_type", "status"
    )
    is_applied = F.col("status").isin("applied", "merged")
    outcomes, observation = watch(
        rejected_edits.unionByName(processed_edits), took_effect=is_applied
    )

    output.write_all(
        {
            "outcomes": outcomes,
            "shop_customers": fixes.fix_outliers(
                customers, "id", list(SHOP_SPEC.ranges), fix_requests
            ),
            "contacts": merges.drop_merged(contacts, "id", merge_outcomes),
        }
    )
    output.publish(edits=observation.get)
    return output.read("outcomes")


def replay_action_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all four tables by replaying client messages in order and return each outcome.

    Table-wide repairs and single-row edits apply to the result of earlier messages. Failed actions
    are recorded with their error and do not stop the replay. Invalid messages are quarantined. The
    report includes the final score of each dataset.
    """
    output = JobOutput(spark, output_dir, "replay_action_log")
    tables = load_declared_tables(
        spark,
        input_dir,
        [*PEOPLE_SPEC.tables, *CONTACTS_SPEC.tables, *SHOP_SPEC.tables],
    )
    messages = load_table(spark, input_dir, "action_messages").distinct()
    decoded = materialize(decode_actions(messages, "body"))
    is_valid = F.col("status") == "valid"
    outcomes, rebuilt_tables = replay_actions(
        decoded.filter(is_valid), tables, PEOPLE_SPEC, CONTACTS_SPEC, SHOP_SPEC
    )
    outcomes = outcomes.withColumn("success", F.isnull("error"))
    outcomes, observation = watch(outcomes, failed=~F.col("success"))
    quarantine = decoded.filter(~is_valid).select("message_id", "status", "body")
    output_tables = output.write_all(
        {**rebuilt_tables, "outcomes": outcomes, "quarantine": quarantine}
    )
    specs = [dataset.spec for dataset in DATASETS.values()]
    scores = run_concurrently(
        spark, lambda spec: spec.compare(tables, output_tables)[1], specs
    )
    output.publish(actions=observation.get, **dict(zip(DATASETS, scores)))
    result_columns = [
        "message_id",
        "action_type",
        "table_name",
        "success",
        "affected",
        "n_rows",
    ]
    return output.read("outcomes").select(result_columns)


def _extract_edits(decoded: DataFrame) -> DataFrame:
    """Select fixes and merges, setting a rejection ``status`` for a wrong table or bad value."""
    is_fix = F.col("action_type") == "fix_outlier"
    expected_table = F.when(is_fix, "shop_customers").otherwise("contacts")
    has_invalid_value = is_fix & F.isnotnull("value") & F.isnull("new_value")
    rejection_reason = F.when(F.col("table_name") != expected_table, "wrong_table")
    return (
        decoded.filter(F.col("action_type").isin("fix_outlier", "merge_rows"))
        .withColumn("new_value", parse_number(F.col("value")))
        .withColumn("status", rejection_reason.when(has_invalid_value, "bad_value"))
    )
