"""Entry point that cleans every dataset and writes a data quality scorecard."""

import hashlib
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablewash.datasets import DATASETS, PASS_SCORE
from tablewash.jobs import cleaning
from tablewash.operators.totals import literal_rows
from tablewash.session import run_concurrently
from tablewash.sources.catalog import table_path
from tablewash.sources.files import SharedPath
from tablewash.sources.output import output_root, read_report
from tablewash.sources.stored import StoredTable

log = logging.getLogger(__name__)

SCORECARD_SCHEMA = (
    "table_name string, dataset string, rows_in bigint, rows_out bigint, score double, "
    "passed boolean, error string"
)

_JOBS = {
    "people": cleaning.clean_people,
    "contacts": cleaning.clean_contacts,
    "shop_customers": cleaning.repair_customers,
    "shop_orders": cleaning.repair_orders,
}


def clean_all_datasets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    datasets: Sequence[str] = tuple(DATASETS),
) -> DataFrame:
    """Clean all datasets and report each table's row counts, score and pass/fail status.

    A dataset that raises an error gets a null score and does not stop the others. Rerunning with
    the same ``output_dir`` skips completed jobs.
    """
    for name in datasets:
        if name not in DATASETS:
            raise ValueError(
                f"unknown dataset {name!r}; the datasets are {', '.join(DATASETS)}"
            )
    root = output_root(spark, output_dir)

    def try_clean_dataset(name: str) -> list[dict[str, Any]]:
        log.info("dataset %s: start", name)
        try:
            rows = _clean_dataset(spark, input_dir, root, name)
        except Exception as error:
            log.exception("dataset %s: failed", name)
            failure = {"dataset": name, "passed": False, "error": str(error)}
            return [
                {"table_name": table, **failure} for table in DATASETS[name].spec.tables
            ]
        log.info("dataset %s: end, score %s", name, rows[0]["score"])
        return rows

    results = run_concurrently(spark, try_clean_dataset, dict.fromkeys(datasets))
    scores_df = literal_rows(
        spark, [row for result in results for row in result], SCORECARD_SCHEMA
    )
    scorecard = StoredTable(root / "scorecard", SCORECARD_SCHEMA)
    scorecard.replace(scorecard.last_version() + 1, scores_df)
    return scorecard.read().drop("error")


def _clean_dataset(
    spark: SparkSession, input_dir: str, root: SharedPath, name: str
) -> list[dict[str, Any]]:
    spec = DATASETS[name].spec
    job_dirs = {table: root / _JOBS[table].__name__ for table in spec.tables}
    _pin_inputs(
        input_dir, root, name, resumed=any(path.exists() for path in job_dirs.values())
    )
    reports, baseline, result = {}, {}, {}
    for table, job_dir in job_dirs.items():
        if job_dir.exists():
            log.info("dataset %s: %s is already written", name, table)
        else:
            _JOBS[table](spark, input_dir, str(root))
        reports[table] = read_report(job_dir)
        baseline |= reports[table]["baseline"]
        result |= reports[table]["result"]
    score = spec.scores(result, baseline)["score"]
    status = {"dataset": name, "score": score, "passed": score >= PASS_SCORE}
    return [
        {
            "table_name": table,
            "rows_in": report["rows_in"],
            "rows_out": report["rows_out"],
            **status,
        }
        for table, report in reports.items()
    ]


def _pin_inputs(input_dir: str, root: SharedPath, name: str, resumed: bool) -> None:
    """Record a fingerprint of the dataset's input files; raise if a resumed run's inputs differ."""
    paths = [
        SharedPath(root.spark, table_path(input_dir, t)) for t in DATASETS[name].inputs
    ]
    manifest = "\n".join(path.fingerprint() for path in paths)
    digest = hashlib.sha256(manifest.encode()).hexdigest()
    manifest_dir = root / "_inputs" / name
    previous_manifests = manifest_dir.children()
    if previous_manifests and previous_manifests[-1].endswith(digest):
        return
    if resumed:
        raise ValueError(
            f"{root} holds results of other input files; use a new output folder"
        )
    (manifest_dir / f"{len(previous_manifests):06d}-{digest}").write_text(manifest)
