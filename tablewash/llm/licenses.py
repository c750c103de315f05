"""License detection by hashing normalized text, using only built-in Spark expressions.

Normalization removes differences that do not affect a license: case, whitespace, punctuation,
comment markers, list numbers, copyright lines and regional spellings. Matching is otherwise exact,
so changing or adding a single word prevents a match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.columns import bind, row_key, null_to_empty
from tablewash.llm.license_texts import EQUIVALENT_SPELLINGS, get_known_license_texts
from tablewash.operators.skew import lookup_join
from tablewash.operators.totals import literal_rows
from tablewash.schema import require_columns
from tablewash.sources.scratch import materialize, coalesce_small_partitions

_LINE_START = r"(?dm)^[^\p{L}\p{N}\n©(]*+"
# A line that only starts with the word, such as "copyright notice and ...", is license text.
_COPYRIGHT_LINE = (
    rf"{_LINE_START}(?:copyright:? *+(?:\(c\)|©|\d{{4}}|[<\[]y)|\(c\) *+\d{{4}}|©).*+"
    r"(?:\W*+all rights reserved)?"
)
_LIST_NUMBER = rf"{_LINE_START}\(?\d[.)] "


def scan_licenses(
    docs: DataFrame,
    catalog: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, normalized-text ``digest``, ``license`` and ``notices`` per document.

    ``license`` is the license that matches the full text, or null. ``notices`` is the sorted list
    of licenses that match a full line. ``catalog`` has the columns ``license`` and ``text``, and
    defaults to ``load_builtin_catalog``. Joins and shuffles use digests rather than text.

    Text that is null, empty or has no letters or digits gets the digest of the empty string and
    matches nothing. Long texts are not truncated. If several licenses have the same normalized
    text, the first by name is used. Duplicate rows are preserved and keys may be null. Empty input
    returns no rows. Other columns are ignored.
    """
    require_columns(docs, key, text)
    license_digests = _catalog_digests(
        load_builtin_catalog(docs.sparkSession) if catalog is None else catalog
    )

    def hash_text_and_lines(lines: Column) -> Column:
        segments = F.array_prepend(F.array_remove(lines, ""), F.concat_ws("", lines))
        return F.transform(segments, _digest)

    doc_digests = docs.select(
        F.col(key).alias("doc_id"),
        row_key(key, text).alias("row_key"),
        null_to_empty(text).alias("text"),
    ).select(
        "doc_id",
        "row_key",
        F.posexplode_outer(bind(_normalize_lines("text"), hash_text_and_lines)),
    )
    is_full_text = F.col("pos") == 0
    matches = (
        lookup_join(
            doc_digests.withColumnRenamed("col", "digest"), license_digests, ["digest"]
        )
        .filter(is_full_text | F.isnotnull("license"))
        .groupBy("doc_id", "row_key")
        .agg(
            F.max(F.when(is_full_text, F.lower(F.hex("digest")))).alias("digest"),
            F.max(F.when(is_full_text, F.col("license"))).alias("license"),
            F.sort_array(F.collect_set(F.when(~is_full_text, F.col("license")))).alias(
                "notices"
            ),
            F.count_if(is_full_text).cast("int").alias("n_rows"),
        )
    )
    exploded = matches.withColumn("copy", F.explode(F.array_repeat(F.lit(0), "n_rows")))
    return coalesce_small_partitions(
        exploded.select("doc_id", "digest", "license", "notices")
    )


def load_builtin_catalog(spark: SparkSession) -> DataFrame:
    """Load the catalog of common license texts, standard headers and one-line notices."""
    rows = [{"license": name, "text": text} for name, text in get_known_license_texts()]
    return literal_rows(spark, rows, "license string, text string")


def read_catalog(spark: SparkSession, license_dir: str) -> DataFrame:
    """Read a catalog from a directory of text files, each named after the license it contains."""
    name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return (
        spark.read.text(license_dir, wholetext=True)
        .select(name, "value")
        .toDF("license", "text")
    )


def _catalog_digests(catalog: DataFrame) -> DataFrame:
    require_columns(catalog, "license", "text")
    canonical = catalog.select(
        "license", F.concat_ws("", _normalize_lines("text")).alias("text")
    )
    by_digest = canonical.filter("text != ''").groupBy(
        _digest(F.col("text")).alias("digest")
    )
    return materialize(
        by_digest.agg(F.min("license").alias("license")).hint("rebalance")
    )


def _normalize_lines(text: str) -> Column:
    """Split text into lines normalized to lowercase letters and digits with canonical spellings."""
    canonical = F.regexp_replace(
        F.lower(null_to_empty(text)), f"{_COPYRIGHT_LINE}|{_LIST_NUMBER}", ""
    )
    canonical = F.replace(canonical, F.lit(" & "), F.lit("and"))
    canonical = F.regexp_replace(canonical, r"[^a-z\n\p{L}\p{N}]+", "")
    for spellings in EQUIVALENT_SPELLINGS.items():
        canonical = F.replace(
            canonical, *(F.lit(term.replace(" ", "")) for term in spellings)
        )
    return F.split(canonical, "\n")


def _digest(canonical: Column) -> Column:
    return F.unhex(F.sha2(canonical, 256))
