"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

A corpus's suffixes do not fit in one task, so they are partitioned to colocate identical windows.
A window's *anchor* is its minimizer (the minimum hash of its shorter substrings), and consecutive
windows with the same anchor form a *segment*. Identical segments are deduplicated. Segments that
share an anchor are then indexed in shards, and merging the shards' Burrows-Wheeler transforms
yields the common prefixes that identify repeated windows.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    collect_set,
    count,
    first,
    flatten,
    get,
    greatest,
    length,
    size,
    sort_array,
    struct,
    when,
)

from tillcast.llm import bwt
from tillcast.llm.arrays import concat_ranges, run_starts, splitmix64
from tillcast.llm.frames import (
    TEXT_KEY,
    repartition_for_compute,
    flatten_bytes,
    map_batches,
    map_stream,
    iter_rows,
    store,
    text_key,
    text_or_empty,
    column_type_ddl,
    join_on_text_key,
)
from tillcast.operators.skew import skew_join

SEGMENT_KEY = ["anchor", "digest"]
# Shards are sized to sort within the CPU cache. Merging uses about 150 bytes of memory per byte.
SHARD_BYTES = 60_000
MERGE_BYTES = 3 * SHARD_BYTES
HOT_ANCHOR_BYTES = 1_000_000
MIN_BYTES_LIMIT = 20_000
SCAN_BYTES = 1 << 16


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    hot_anchor_bytes: int = HOT_ANCHOR_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries. Returns one row per input row: its id, `n_bytes` (UTF-8
    length), the maximal removed `spans` as byte offsets, and the `kept` bytes, which are binary
    because a span boundary may split a multibyte character.

    Null text is treated as empty. Ids may be null or duplicated, and duplicate rows count as
    repeats. Other columns are ignored. Anchors with more than `hot_anchor_bytes` of distinct
    segments are split to limit skew.
    """
    if not 1 <= min_bytes <= MIN_BYTES_LIMIT:
        raise ValueError(f"min_bytes must be between 1 and {MIN_BYTES_LIMIT}")
    texts_df = docs.select(
        col(id_col).alias("id"),
        *text_key(id_col, text_col),
        text_or_empty(text_col).cast("binary").alias("data"),
    )
    runs_df = _find_repeated_runs(
        texts_df.drop("id"), min_bytes, max(min_bytes // 3, 1), hot_anchor_bytes
    )
    text_runs_df = store(
        runs_df.groupBy(TEXT_KEY).agg(flatten(collect_set("runs")).alias("runs"))
    )

    def remove_runs(ids, data, runs):
        data, spans = data.to_pylist(), [
            _merge_spans(ranges or []) for ranges in runs.to_pylist()
        ]
        return (
            ids,
            [len(text) for text in data],
            spans,
            list(map(_remove_spans, data, spans)),
        )

    return map_batches(
        join_on_text_key(texts_df, text_runs_df).select("id", "data", "runs"),
        remove_runs,
        f"`{id_col}` {column_type_ddl(docs, id_col)}, n_bytes long,"
        " spans array<struct<start: long, stop: long>>, kept binary",
    )


def _merge_spans(runs: list[list[int]]) -> list[tuple[int, int]]:
    spans = []
    for start, stop in sorted(runs):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], stop))
        else:
            spans.append((start, stop))
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))


def _merge_ranges_column(runs: Column) -> Column:
    """Merge adjacent or overlapping [start, stop] ranges in an array column."""

    def merge_run(acc: Column, run: Column) -> Column:
        last = get(acc, size(acc) - 1)
        extended = array(last[0], greatest(last[1], run[1]))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(run[0] <= last[1], merged).otherwise(array_append(acc, run))

    return aggregate(sort_array(runs), array().cast("array<array<bigint>>"), merge_run)


def _find_repeated_runs(
    texts_df: DataFrame, window: int, anchor_len: int, hot_anchor_bytes: int
) -> DataFrame:
    """For each segment with a repeat, return its text key and the `runs` of its repeated windows.

    A segment's runs are merged before being joined back to its occurrences. A segment is shorter
    than three windows, so each occurrence gets at most two runs, however many windows matched.
    """
    segments_df = store(_split_segments(texts_df, window, anchor_len))
    shared_anchors_df = (
        segments_df.groupBy("anchor")
        .agg(F.sum("anchors").alias("seen"))
        .filter("seen > 1")
    )
    segments_df = store(
        skew_join(
            segments_df,
            shared_anchors_df.drop("seen"),
            ["anchor"],
            "inner",
            unique="right",
        )
    )

    first_occurrence = (
        first(name).alias(name) for name in (*TEXT_KEY, "offset", "length")
    )
    distinct_df = store(
        segments_df.groupBy(SEGMENT_KEY).agg(
            count("*").alias("copies"), *first_occurrence
        )
    )
    # A duplicated segment repeats in full. Index it only if another segment may match part of it.
    runs_df = distinct_df.filter("copies > 1").selectExpr(
        *SEGMENT_KEY, "array(array(0L, length)) AS runs"
    )
    candidate_anchors_df = (
        distinct_df.groupBy("anchor")
        .agg(F.min("copies").alias("fewest"), F.sum(col("length") + 1).alias("load"))
        .filter("fewest = 1")
        .select(
            "anchor",
            ((col("load") > hot_anchor_bytes) & (anchor_len < window)).alias("crowded"),
        )
    )
    candidates_df = skew_join(
        distinct_df, candidate_anchors_df, ["anchor"], "inner", unique="right"
    )
    contents_df = store(_extract_segment_bytes(texts_df, candidates_df))
    matches_df = _merge_shards(contents_df.filter("NOT crowded"), window)
    runs_df = runs_df.unionByName(
        matches_df.selectExpr(*SEGMENT_KEY, "array(array(start, stop)) AS runs")
    )

    hot_df = (
        contents_df.filter("crowded")
        .select(*SEGMENT_KEY, "data")
        .toDF(*TEXT_KEY, "data")
    )
    if not hot_df.isEmpty():
        # Anchor on the full window so only identical windows share a key and get deduplicated.
        hot_runs_df = _find_repeated_runs(hot_df, window, window, hot_anchor_bytes)
        runs_df = runs_df.unionByName(hot_runs_df.toDF(*SEGMENT_KEY, "runs"))

    merged_runs = _merge_ranges_column(flatten(collect_list("runs"))).alias("runs")
    segment_runs_df = runs_df.groupBy(SEGMENT_KEY).agg(merged_runs)
    return skew_join(
        segments_df, segment_runs_df, SEGMENT_KEY, "inner", unique="right"
    ).selectExpr(
        *TEXT_KEY,
        "transform(runs, run -> array(offset + run[0], offset + run[1])) AS runs",
    )


def _compute_anchors(
    data: np.ndarray, window: int, anchor_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of the window at each byte offset and whether the window starts with it."""
    n_windows = len(data) - window + 1
    anchors = np.empty(n_windows, np.uint64)
    starts_with_anchor = np.empty(n_windows, bool)
    factors = splitmix64(np.arange(anchor_len + 1, dtype=np.uint64)) | np.uint64(1)
    for start in range(0, n_windows, SCAN_BYTES):
        hashes = data[start : start + SCAN_BYTES + window - 1].astype(np.uint64)
        covered = 1
        while step := min(covered, anchor_len - covered):
            hashes = hashes[:-step] * factors[covered] + hashes[step:]
            covered = covered + step
        hashes *= factors[anchor_len]
        minima, covered = hashes, 1
        while step := min(covered, window - anchor_len + 1 - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        anchors[start : start + len(minima)] = minima
        starts_with_anchor[start : start + len(minima)] = (
            minima == hashes[: len(minima)]
        )
    return anchors, starts_with_anchor


def _split_segments(texts_df: DataFrame, window: int, anchor_len: int) -> DataFrame:
    """Split each text into segments.

    `anchors` is 2 if the anchor recurs within a segment, which may then match itself.
    """
    max_windows = 2 * (window - anchor_len + 1)

    def split_batch(id_hashes, text_hashes, contents):
        data, bounds = flatten_bytes(contents)
        anchors, starts_with_anchor = _compute_anchors(data, window, anchor_len)
        is_start = run_starts(anchors)
        is_start[bounds[:-1]] = is_start[bounds[1:-1] - window + 1] = True
        starts = np.flatnonzero(is_start)
        n_parts = -(-np.diff(starts, append=len(anchors)) // max_windows)
        starts = np.repeat(starts, n_parts) + max_windows * concat_ranges(
            np.zeros_like(n_parts), n_parts
        )
        last_windows = np.append(starts[1:], len(anchors)) - 1
        starts_with_anchor[last_windows] = False
        anchor_counts = 1 + np.logical_or.reduceat(starts_with_anchor, starts)

        rows = np.searchsorted(bounds, starts, side="right") - 1
        in_bounds = last_windows + window <= bounds[rows + 1]
        rows, starts, stops, view = (
            rows[in_bounds],
            starts[in_bounds],
            last_windows[in_bounds] + window,
            data.data,
        )
        digests = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(starts, stops)]
        return (
            id_hashes.take(rows),
            text_hashes.take(rows),
            starts - bounds[rows],
            stops - starts,
            anchors[starts].view(np.int64),
            np.array(digests, np.uint64).view(np.int64),
            anchor_counts[in_bounds],
        )

    return map_batches(
        texts_df.filter(length("data") >= window),
        split_batch,
        "id_hash long, text_hash long, offset long, length long,"
        " anchor long, digest long, anchors long",
    )


def _extract_segment_bytes(texts_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Extract the bytes of each segment from its source text."""
    location = struct(*SEGMENT_KEY, "crowded", "offset", "length")
    locations_df = segments_df.groupBy(TEXT_KEY).agg(
        collect_list(location).alias("places")
    )

    def slice_segments(contents, locations):
        data, bounds = flatten_bytes(contents)
        anchors, digests, is_hot, offsets, lengths = locations.flatten().flatten()
        starts = np.repeat(bounds[:-1], locations.value_lengths()) + offsets.to_numpy()
        slices = [
            data[a:b].tobytes() for a, b in zip(starts, starts + lengths.to_numpy())
        ]
        return anchors, digests, is_hot, slices

    return map_batches(
        join_on_text_key(texts_df, locations_df, "inner").select("data", "places"),
        slice_segments,
        "anchor long, digest long, crowded boolean, data binary",
    )


def _batch_by_anchor(segments: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Deduplicate sorted segments into batches of about `MERGE_BYTES` without splitting anchors."""
    batch, batch_bytes = [], 0
    for _, anchor_group in groupby(
        (segment for segment, _ in groupby(segments)), itemgetter(0)
    ):
        for segment in anchor_group:
            batch.append(segment)
            batch_bytes += len(segment[-1])
        if batch_bytes >= MERGE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _merge_shards(contents_df: DataFrame, window: int) -> DataFrame:
    """Find each segment's runs of windows that repeat among segments with the same anchor."""

    def merge_transforms(arrow_batches):
        for batch in _batch_by_anchor(iter_rows(arrow_batches)):
            # Round-robin sharding separates similar segments, which are the slowest to sort.
            n_shards = min(
                -(-sum(len(data) for *_, data in batch) // SHARD_BYTES), len(batch)
            )
            shards = [batch[i::n_shards] for i in range(n_shards)]
            segment_indices, starts, stops = bwt.find_repeated_intervals(
                [[data for *_, data in shard] for shard in shards], window
            )
            keys = np.array([key for shard in shards for *key, _ in shard])[
                segment_indices
            ]
            yield keys[:, 0], keys[:, 1], starts, stops

    partitioned_df = repartition_for_compute(
        contents_df.select(*SEGMENT_KEY, "data"), "anchor"
    )
    return map_stream(
        partitioned_df.sortWithinPartitions(SEGMENT_KEY),
        merge_transforms,
        "anchor long, digest long, start long, stop long",
    )
