"""Exact substring deduplication: find and remove repeated passages using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. A suffix array of the whole corpus would not fit
on one machine, so windows are partitioned into small shards that keep identical windows together:

1. A window's *anchor* (minimizer) is its substring with the lowest hash. Adjacent windows usually
   share an anchor and together form a *segment*. Identical windows have identical anchors.
2. If an anchor occurs only once, its windows are unique and are filtered out before sharding.
3. Identical segments are deduplicated into one row with an occurrence count.
4. The distinct segments are sharded by anchor. In a shard's suffix array, two adjacent suffixes
   with a common prefix of at least ``min_bytes`` are both repeats.
5. Segments of a hot anchor, one that exceeds the shard size, are processed recursively with longer
   anchors. In the base case the anchor is the whole window, which has only one distinct segment.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tablewash.llm.batches import (
    HASH_MULTIPLIER,
    Batches,
    Columns,
    chunk_by_weight,
    sliding_uint64,
    map_batches,
    iter_rows,
    is_run_start,
)
from tablewash.llm.columns import bind, pack_row, unpack_row, row_key, encode_utf8
from tablewash.llm.induced_sort import compute_permuted_lcp, build_suffix_array
from tablewash.llm.staging import freeing_shuffles
from tablewash.operators.skew import lookup_join
from tablewash.schema import require_columns
from tablewash.sources.scratch import (
    materialize,
    materialize_and_count,
    coalesce_small_partitions,
)

_SEGMENT = (
    "owner binary, start int, length int, anchor long, n_anchors int, digest binary"
)
_WINDOWS_AT_ONCE = 1 << 17
_SLACK_DIVISOR = 16


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 1 << 20,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add a ``spans`` column with the maximal ``[start, end)`` byte ranges covered by repeats.

    A repeat is a substring of ``min_bytes`` UTF-8 bytes that also occurs at another position, in
    the same text or a different one. All occurrences count, including overlapping ones. Matches
    never cross document boundaries. ``shard_bytes`` bounds per-task memory and does not affect
    the result.

    Null, empty and short texts have no spans, and long texts are not truncated. Duplicate rows are
    kept and count as repeats of each other. Keys may be null or duplicated. Empty input returns no
    rows. Other columns pass through, except that an existing ``spans`` column is overwritten.
    """
    return unpack_row(
        _with_spans(docs, min_bytes, shard_bytes, key, text), spans=F.col("spans")
    )


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 1 << 20,
    key: str = "doc_id",
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` and drop rows whose text becomes empty.

    A character split by a span boundary is removed entirely. If ``length`` names a column, it is
    updated to the modified text's character count. Rows without spans and all other columns are
    unchanged.
    """
    require_columns(docs, *filter(None, [length]))
    docs_with_spans = _with_spans(docs, min_bytes, shard_bytes, key, text)
    row = F.col("row")
    remaining_text = _make_span_remover(_decode_and_join, "string", pa.string())(
        encode_utf8(row[text]), "spans"
    )
    # explode() blocks pushdown of the filter below, which would evaluate the UDF twice per text.
    cleaned = docs_with_spans.select(
        "row", "spans", F.explode(F.array(remaining_text)).alias("rest")
    )
    is_unchanged = F.size("spans") == 0
    updates = {text: F.col("rest")} | ({length: F.length("rest")} if length else {})
    return unpack_row(
        cleaned.filter(is_unchanged | (F.col("rest") != "")),
        **{
            name: F.when(is_unchanged, row[name]).otherwise(value)
            for name, value in updates.items()
        },
    )


def bytes_outside_spans(text: str | Column, spans: str | Column) -> Column:
    """Return the concatenated UTF-8 bytes of ``text`` that are not covered by any span."""
    return _make_span_remover(b"".join, "binary", pa.binary())(encode_utf8(text), spans)


def split_into_segments(
    data: bytes, window: int, slack: int
) -> list[tuple[int, int, int, int]]:
    """Return the start, length, anchor hash and anchor occurrence count of each segment.

    Anchors are ``slack`` bytes shorter than windows. Every window is in exactly one segment, and
    no segment has more than ``2 * slack + 1`` windows.
    """
    segments = []
    for chunk_offset in range(0, len(data) - window + 1, _WINDOWS_AT_ONCE):
        chunk = data[chunk_offset : chunk_offset + _WINDOWS_AT_ONCE + window - 1]
        positions = _anchor_positions(chunk, window - slack, slack)
        run_starts = np.flatnonzero(is_run_start(positions))
        bounds = [*run_starts.tolist(), len(positions)]
        start = n_anchors = current_anchor = None
        for position, run_start, run_end in zip(
            positions[run_starts].tolist(), bounds, bounds[1:]
        ):
            anchor = xxh3_64_intdigest(chunk[position : position + window - slack]) >> 1
            if anchor == current_anchor and run_start - start <= slack:
                segments.pop()
                n_anchors += 1
            else:
                start = run_start
                n_anchors = 1
                current_anchor = anchor
            segments.append(
                (chunk_offset + start, run_end - start + window - 1, anchor, n_anchors)
            )
    return segments


def mark_repeated_windows(segments: Sequence[bytes], window: int) -> np.ndarray:
    """Return a boolean mask of the byte offsets at which a repeated window starts.

    Offsets refer to the concatenated segments, each followed by one separator.
    """
    sizes = np.array([len(segment) + 1 for segment in segments])
    separator_positions = np.cumsum(sizes) - 1
    text = np.frombuffer(b" ".join(segments) + b" ", np.uint8).astype(np.uint16) + 2
    text[separator_positions] = 1
    text[-1] = 0
    predecessors, lcp = compute_permuted_lcp(text, build_suffix_array(text))
    is_repeated = (
        np.minimum(lcp, separator_positions.repeat(sizes) - np.arange(len(text)))
        >= window
    )
    is_repeated[predecessors[is_repeated]] = True
    return is_repeated


def _with_spans(
    docs: DataFrame, min_bytes: int, shard_bytes: int, key: str, text: str
) -> DataFrame:
    require_columns(docs, key, text)
    if min(min_bytes, shard_bytes) < 1:
        raise ValueError("min_bytes and shard_bytes must be positive")
    texts = docs.select(
        row_key(key, text).alias("owner"), encode_utf8(text).alias("data")
    )
    with freeing_shuffles(docs.sparkSession):
        ranges = _repeated_ranges(texts, min_bytes, min_bytes * 3 // 4, shard_bytes)
        sorted_ranges = F.sort_array(F.collect_set(F.struct("start", "end")))
        spans = materialize(
            ranges.groupBy("owner").agg(
                bind(sorted_ranges, _merge_ranges).alias("spans")
            )
        )
    docs_with_spans = pack_row(docs, owner=row_key(key, text)).join(
        spans, "owner", "left"
    )
    return coalesce_small_partitions(
        docs_with_spans.withColumn("spans", F.coalesce("spans", F.array()))
    )


def _repeated_ranges(
    texts: DataFrame, window: int, slack: int, shard_bytes: int
) -> DataFrame:
    """Return ``(owner, start, end)`` for each run of repeated windows in ``(owner, data)`` rows."""
    segments = materialize(
        map_batches(texts, _segment_rows, _SEGMENT, window=window, slack=slack)
    )
    anchor_counts = segments.groupBy("anchor").agg(F.sum("n_anchors").alias("n"))
    repeated_anchors = materialize(anchor_counts.filter("n > 1").select("anchor"))
    candidates = materialize(
        lookup_join(
            segments.drop("n_anchors"), repeated_anchors, ["anchor"], "left_semi"
        )
    )

    # Any duplicate can supply the bytes, and all first() values in one aggregation share a row.
    location_aggs = [F.first(name).alias(name) for name in ("owner", "start", "length")]
    segment_counts = candidates.groupBy("anchor", "digest").agg(
        F.count("*").alias("n"), *location_aggs
    )
    distinct_segments = materialize(segment_counts)
    bytes_per_anchor = distinct_segments.groupBy("anchor").agg(
        F.sum("length").alias("load")
    )
    hot_anchors = materialize(
        bytes_per_anchor.filter((F.col("load") > shard_bytes) & F.lit(slack > 0))
    )
    is_hot = F.col("load").isNotNull()
    segments_with_bytes, n_hot_segments = materialize_and_count(
        _with_segment_bytes(
            lookup_join(distinct_segments, hot_anchors, ["anchor"]), texts
        ),
        is_hot,
    )

    shards = segments_with_bytes.filter(~is_hot).select("anchor", "digest", "n", "data")
    segment_ranges = map_batches(
        shards.repartition("anchor").sortWithinPartitions("anchor"),
        _search_shards,
        "digest binary, low int, high int",
        window=window,
        shard_bytes=shard_bytes,
    )
    if n_hot_segments:
        hot_segments = segments_with_bytes.filter(is_hot)
        segment_texts = hot_segments.select(F.col("digest").alias("owner"), "data")
        # One extra copy is enough for the recursive pass to detect a duplicated segment.
        segment_texts = segment_texts.union(
            hot_segments.filter("n > 1").select("digest", "data")
        )
        segment_ranges = segment_ranges.union(
            _repeated_ranges(
                segment_texts, window, slack // _SLACK_DIVISOR, shard_bytes
            )
        )
    occurrences = lookup_join(
        candidates.drop("anchor", "length"),
        materialize(segment_ranges),
        ["digest"],
        "inner",
    )
    return occurrences.selectExpr(
        "owner", "start + low AS start", "start + high AS end"
    )


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each segment's bytes from its source text, sending each text to Python only once."""
    request = F.struct("start", "length", "anchor", "digest", "n", "load")
    requests = segments.groupBy("owner").agg(F.collect_list(request).alias("requests"))
    return map_batches(
        texts.dropDuplicates(["owner"])
        .join(requests, "owner")
        .select("data", "requests"),
        _slice_rows,
        "anchor long, digest binary, n long, load long, data binary",
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] < right["start"], F.lit(True))

    first_ranges = F.filter(ranges, lambda span, i: has_gap(F.get(ranges, i - 1), span))
    last_ranges = F.filter(ranges, lambda span, i: has_gap(span, F.get(ranges, i + 1)))
    return F.zip_with(
        first_ranges,
        last_ranges,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _anchor_positions(data: bytes, anchor_bytes: int, slack: int) -> np.ndarray:
    """Return the offset of each window's anchor: its leftmost substring with the lowest hash.

    Only the first and last 8 bytes of a substring are hashed.
    """
    n_positions = len(data) - anchor_bytes + 1
    affix_bytes = min(anchor_bytes, 8)
    words = sliding_uint64(data) & np.uint64((1 << 8 * affix_bytes) - 1)
    sort_keys = (
        words[:n_positions] * HASH_MULTIPLIER
        + words[anchor_bytes - affix_bytes :][:n_positions]
    ) * HASH_MULTIPLIER
    sort_keys = (sort_keys & np.uint64(0xFFFFFFFF00000000)) | np.arange(
        n_positions, dtype=np.uint64
    )
    n_covered = 1
    while n_covered <= slack:
        step = min(n_covered, slack + 1 - n_covered)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        n_covered += step
    return sort_keys.astype(np.uint32)


def _segment_rows(batches: Batches, window: int, slack: int) -> Iterator[Columns]:
    rows = (
        (
            owner,
            start,
            length,
            anchor,
            n_anchors,
            xxh3_128_digest(data[start : start + length]),
        )
        for owner, data in iter_rows(batches)
        for start, length, anchor, n_anchors in split_into_segments(data, window, slack)
    )
    for chunk in chunk_by_weight(rows, lambda _: 1, 1 << 14):
        yield dict(
            zip(
                ("owner", "start", "length", "anchor", "n_anchors", "digest"),
                zip(*chunk),
            )
        )


def _slice_rows(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for offset in range(0, batch.num_rows, 256):
            texts, requests = batch.slice(offset, 256).columns
            columns = dict(
                zip(requests.type.value_type.names, requests.flatten().flatten())
            )
            sources = np.array(texts.to_pylist(), object).repeat(
                requests.value_lengths()
            )
            locations = zip(
                sources, columns["start"].to_pylist(), columns["length"].to_pylist()
            )
            yield columns | {
                "data": [
                    data[start : start + length] for data, start, length in locations
                ]
            }


def _search_shards(
    batches: Batches, window: int, shard_bytes: int
) -> Iterator[Columns]:
    groups = (list(group) for _, group in groupby(iter_rows(batches), itemgetter(0)))
    for shard in chunk_by_weight(
        groups, lambda group: sum(len(row[-1]) for row in group), shard_bytes
    ):
        _, digests, n_copies, segments = zip(*chain.from_iterable(shard))
        is_repeated = mark_repeated_windows(segments, window)
        offsets = np.cumsum([0, *(len(segment) + 1 for segment in segments)])
        for duplicate_index in np.flatnonzero(np.array(n_copies) > 1):
            is_repeated[
                offsets[duplicate_index] : offsets[duplicate_index + 1] - window
            ] = True
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        segment_indices = np.searchsorted(offsets, run_starts, side="right") - 1
        yield {
            "digest": [digests[i] for i in segment_indices],
            "low": run_starts - offsets[segment_indices],
            "high": run_ends - offsets[segment_indices] + window - 1,
        }


def _decode_and_join(parts: list[bytes]) -> str:
    return "".join(part.decode(errors="ignore") for part in parts)


def _make_span_remover(
    join_fn: Callable, spark_type: str, arrow_type: pa.DataType
) -> Callable[..., Column]:
    def slice_outside_spans(data: bytes, spans: list[dict[str, int]]) -> list[bytes]:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(data)]
        return [data[start:end] for start, end in zip(starts, ends)]

    @F.arrow_udf(spark_type)
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for offset in range(0, len(columns[0]), 256):
                rows = zip(
                    *(column.slice(offset, 256).to_pylist() for column in columns)
                )
                yield pa.array(
                    [join_fn(slice_outside_spans(*row)) for row in rows], arrow_type
                )

    return remove_spans
