"""Tests for the built-in jobs on the sample tables, and end-to-end pipeline tests."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tablewash.llm import jobs
from tablewash.sources.scratch import materialize
from tests.llm.support import (
    documents,
    reference_token_ids,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table

OUTPUT_SCHEMAS = {
    jobs.embedding_near_dedup: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    jobs.simhash_near_dedup: "doc_id bigint, fingerprint string, component_id bigint",
    jobs.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    jobs.license_scan: "doc_id bigint, digest string, license string, notices array<string>",
    jobs.huffman_token_files: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    jobs.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    jobs.suffix_array_dedup: (
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    ),
}


@pytest.mark.parametrize("job", OUTPUT_SCHEMAS, ids=lambda job: job.__name__)
def test_job_returns_expected_schema_and_one_row_per_input(spark, small_dir, job):
    result = job(spark, small_dir)
    table = "embeddings" if job is jobs.embedding_near_dedup else "documents"
    keys = [row[result.columns[0]] for row in read_table(small_dir, table)]
    assert ", ".join(map(" ".join, result.dtypes)).startswith(OUTPUT_SCHEMAS[job])
    assert sorted(row[0] for row in result.collect()) == sorted(keys)


def test_quality_classifier_and_rules_match_labels(spark, medium_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_table(medium_dir, "labels")}
    predictions = jobs.quality_classifier(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in predictions
        if r.held_out and r.doc_id in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)

    rule_results = (
        jobs.quality_rules(spark, medium_dir).filter("n_words >= 50").collect()
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rule_results
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 5 * confusion_matrix[0, True]
    )


def test_each_pipeline_stage_produces_expected_output(spark):
    passage = generate_text("passage", 60)
    original = generate_text("original", 3000)
    injected_rows = [
        (1000, generate_text("junk", 300).replace(" ", "### ")),
        (1001, original),
        (1002, original + " more"),
        (1003, f"{generate_text('left', 90)}<{passage}>"),
        (1004, f"[{passage}]{generate_text('right', 90)}"),
    ]
    outputs = [
        with_conflicting_columns(documents(spark, edge_case_rows() + injected_rows))
    ]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "unused")))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    filtered, deduped, span_deduped, mixed = (
        [(row.doc_id, row.text) for row in output.collect()] for output in outputs[1:-1]
    )

    assert set(injected_rows) - set(filtered) == {injected_rows[0]} and all(
        text for _, text in filtered
    )
    dropped = Counter(filtered) - Counter(deduped)
    assert sorted(key for key, _ in dropped.elements()) == [1002, 2**40, 2**40 + 1]
    assert set(span_deduped) - set(deduped) == {
        (1003, f"{generate_text('left', 90)}<>"),
        (1004, f"[]{generate_text('right', 90)}"),
    }
    assert set(mixed) <= set(span_deduped) and max(Counter(mixed).values()) == 2
    packed_lengths = Counter()
    expected_lengths = Counter()
    for segment in outputs[-1].collect():
        assert segment.offset + segment.length <= 4096
        assert segment.ids_crc32 == zlib.crc32(segment.token_ids)
        packed_lengths[segment.doc_id] += segment.length
    for key, text in mixed:
        expected_lengths[key] += (
            len(reference_token_ids(jobs.TRAINING_TOKENIZER, text)) + 1
        )
    assert packed_lengths == expected_lengths


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
