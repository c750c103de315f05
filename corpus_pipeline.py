"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is checkpointed to Parquet, so an executor failure
recomputes at most one stage. All stages except the last preserve their input columns.
Every stage accepts nulls in any column, text of any length, duplicate rows, extra columns of any
name and empty input; see each operator's docstring for how these cases are handled.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm import divergence, jobs, mixing, packing, repeats, simhash
from tablewash.llm.staging import freeing_shuffles
from tablewash.sources.catalog import table_path
from tablewash.sources.scratch import IterationState

log = logging.getLogger(__name__)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive or outliers for their language."""
    return divergence.filter_by_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of at least 200 bytes and drop documents that are left empty."""
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return repeats.remove_repeated_spans(docs, min_bytes=200, length=length_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, keep or duplicate each document to approximate the target source weights."""
    return mixing.mix(
        docs, mixing.round_robin_weights(jobs.SOURCE_WEIGHTS), jobs.MIX_SHARE
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all rows, including upsampled copies, into 4096-token sequences."""
    packed_df = packing.pack_sequences(docs, jobs.TRAINING_TOKENIZER, jobs.END_ID)
    return packed_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    state = IterationState()
    with freeing_shuffles(spark):
        for name, stage in STAGES:
            docs, n_rows = state.save(stage(spark, docs, sf_dir), F.lit(True))
            log.info("%s left %d rows", name, n_rows)
    return docs
