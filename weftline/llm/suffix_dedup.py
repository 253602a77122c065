"""Exact substring deduplication using suffix arrays and longest-previous-factor (LPF) arrays.

A corpus-wide suffix array does not fit in memory, so suffixes are bucketed by minimiser: the smallest
k-gram hash within their first ``min_bytes`` bytes. Suffixes that share that prefix always land in the same
bucket. Adjacent suffixes usually share a bucket and are shuffled as a single run. A bucket with only one
run contains no duplicates, so most of the text is never sorted.

Skewed buckets are salted into partitions that are sorted separately. Suffixes that a partition cannot
resolve go to another iteration, bucketed by the full ``min_bytes`` prefix, where each partition reduces
a substring to one copy. Hashes are used only for partitioning; every match is found by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from weftline.llm.batches import (
    binary_array,
    rebatch_by_size,
    lengths_to_offsets,
    find_run_offsets,
    lengths_to_run_ids,
    concat_ranges,
    raw_bytes,
    align_batches_to_groups,
)
from weftline.llm.keys import KEY_COLUMNS, KEY_SCHEMA, join_findings, with_row_key
from weftline.llm.suffix_arrays import (
    longest_previous_factors,
    find_minimiser_runs,
    build_suffix_array,
)
from weftline.plans import sizing
from weftline.plans.joins import lookup
from weftline.plans.snapshots import Snapshot, snapshot

_PIECE = [*KEY_COLUMNS, "origin"]
# Maximum suffixes per chunk. Longer documents are split into overlapping chunks.
_PIECE_SUFFIXES = 1 << 18
# Text is hashed and sorted in blocks that fit in the CPU cache.
_BLOCK_BYTES = 1 << 16

_RUNS = f"{KEY_SCHEMA}, origin bigint, first bigint, count bigint, bucket bigint, recurs boolean"
_VERDICTS = f"{KEY_SCHEMA}, origin bigint, stop bigint, data binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, keep_first: bool = True
) -> DataFrame:
    """Remove duplicate substrings and return ``doc_id, n_bytes, spans, kept, text`` for every row.

    A byte of the UTF-8 text is removed if it is in a substring of ``min_bytes`` bytes that also starts
    earlier in the input, in any document. If ``keep_first`` is false, the first occurrence is removed too.
    ``spans`` holds the maximal removed ranges as ``start, stop``, and ``kept`` holds the remaining bytes.
    ``text`` is ``kept`` decoded, with U+FFFD replacing partially removed characters.

    Null text is treated as empty. Rows with the same id and text share one position: they get the same
    result with ``keep_first``, and count as duplicates of each other without it. Very long texts are
    distributed across tasks in overlapping chunks, which does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = with_row_key(docs).select(
        *KEY_COLUMNS, "doc_id", col("text").cast("binary").alias("data")
    )
    with_ranges = join_findings(
        texts, _find_duplicate_ranges(texts, min_bytes, keep_first), "left"
    ).drop(*KEY_COLUMNS)
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, stop bigint>>, kept binary"
    return with_ranges.mapInArrow(_cut_out, schema).withColumn(
        "text", make_valid_utf8(col("kept").cast("string"))
    )


def _find_duplicate_ranges(texts: DataFrame, depth: int, keep_first: bool) -> Snapshot:
    """Return ``cover``, the possibly overlapping duplicate byte ranges, for each document that has any."""
    spark = texts.sparkSession
    chunk_offsets = explode(
        sequence(lit(0), length("data") - depth, lit(_PIECE_SUFFIXES))
    )
    chunks = (
        texts.where(length("data") >= depth)
        .withColumn("origin", chunk_offsets)
        .withColumn(
            "data", substring("data", col("origin") + 1, _PIECE_SUFFIXES + depth - 1)
        )
        .select(*KEY_COLUMNS, col("origin").cast("bigint"), "data")
    )
    runs_per_partition = max(sizing.max_rows_per_task(spark) // (4 * depth), 8)
    gram_size = 1 << max((depth // 3).bit_length() - 1, 0)
    iterations = []
    while not iterations or iterations[-1].metrics["n_undecided"]:
        candidates = _find_candidate_runs(chunks, depth, gram_size, runs_per_partition)
        distinct_chunks = chunks.groupBy(*_PIECE).agg(
            F.first("data").alias("data"), (F.count("*") > 1).alias("has_copy")
        )
        runs = join_findings(distinct_chunks, candidates, on=_PIECE).select(
            "*", inline("runs")
        )
        runs = runs.select(
            *KEY_COLUMNS,
            "part",
            "is_split",
            "has_copy",
            (col("origin") + col("first")).alias("origin"),
            expr(f"substr(data, first + 1, count + {depth - 1}) AS data"),
        )
        partitioned = runs.repartition(
            sizing.parallelism(spark), "part"
        ).sortWithinPartitions("part")
        ranges = partitioned.mapInArrow(
            partial(_find_partition_repeats, depth, keep_first), _VERDICTS
        )
        iterations.append(snapshot(ranges, n_undecided=F.count("data")))
        candidates.release()
        chunks = iterations[-1].frame.where("data IS NOT NULL").drop("stop")
        gram_size = depth

    duplicates = reduce(Snapshot.union, iterations).frame.where("data IS NULL")
    ranges_by_doc = snapshot(
        duplicates.groupBy(*KEY_COLUMNS).agg(
            collect_list(struct("origin", "stop")).alias("cover")
        )
    )
    for ranges in iterations:
        ranges.release()
    return ranges_by_doc


def _find_candidate_runs(
    chunks: DataFrame, depth: int, gram_size: int, runs_per_partition: int
) -> Snapshot:
    """Return each chunk's suffix ``runs`` that share a bucket, with the salted partition key to sort each under."""
    runs = snapshot(chunks.mapInArrow(partial(_route, depth, gram_size), _RUNS))
    bucket_sizes = runs.frame.groupBy("bucket").agg(
        F.sum(1 + col("recurs").cast("int")).alias("n")
    )
    shared_buckets = snapshot(bucket_sizes.where("n > 1"))
    n_partitions = ceil(col("n") / runs_per_partition)
    salted_key = xxhash64("bucket", pmod(xxhash64(*_PIECE, "first"), n_partitions))
    run = struct(
        "first", "count", salted_key.alias("part"), (n_partitions > 1).alias("is_split")
    )
    candidates = snapshot(
        lookup(runs, shared_buckets, "bucket", load="n")
        .groupBy(*_PIECE)
        .agg(collect_set(run).alias("runs"))
    )
    runs.release()
    shared_buckets.release()
    return candidates


def _route(
    depth: int, gram_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_size(batches, "data", _BLOCK_BYTES):
        chunk_indices, first, count, bucket, recurs = find_minimiser_runs(
            *raw_bytes(block["data"]), depth, gram_size
        )
        columns = {name: block[name].take(chunk_indices) for name in _PIECE}
        yield pa.record_batch(
            columns
            | {
                "first": first,
                "count": count,
                "bucket": bucket.view(np.int64),
                "recurs": recurs,
            }
        )


def _find_partition_repeats(
    depth: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate ranges within each ``part``, plus unresolved ranges and their bytes for the next iteration."""
    for block in align_batches_to_groups(
        rebatch_by_size(batches, "data", _BLOCK_BYTES), "part"
    ):
        runs = block.sort_by([(name, "ascending") for name in _PIECE])
        # A run identical to an earlier one is a full duplicate and can be left out of the suffix array.
        encoded = runs["data"].dictionary_encode()
        _, first_rows, n_copies = np.unique(
            encoded.indices.to_numpy(), return_index=True, return_counts=True
        )
        data, offsets = raw_bytes(runs["data"])
        n_suffixes = np.diff(offsets) - depth + 1
        is_duplicate = np.ones(runs.num_rows, bool)
        is_duplicate[first_rows] = (
            False
            if keep_first
            else (n_copies > 1) | _to_bool_array(runs["has_copy"])[first_rows]
        )
        duplicate_rows = np.flatnonzero(is_duplicate)
        yield _build_range_batch(
            runs, duplicate_rows, 0, n_suffixes[duplicate_rows] + depth - 1
        )

        run_ids, suffix_offsets = np.repeat(
            first_rows, n_suffixes[first_rows]
        ), concat_ranges(0, n_suffixes[first_rows])
        suffix_array, lcp = build_suffix_array(
            data, offsets[run_ids] + suffix_offsets, depth
        )
        has_earlier, has_later = np.zeros((2, len(suffix_array)), bool)
        has_earlier[suffix_array] = (
            longest_previous_factors(suffix_array, lcp, depth) > 0
        )
        if not keep_first:
            has_later[suffix_array] = (
                longest_previous_factors(-suffix_array, lcp, depth) > 0
            )

        def mask_to_ranges(
            mask: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            boundaries = find_run_offsets(run_ids, mask)
            starts = boundaries[:-1][mask[boundaries[:-1]]]
            stops = boundaries[1:][mask[boundaries[:-1]]]
            return run_ids[starts], suffix_offsets[starts], stops - starts + depth - 1

        yield _build_range_batch(runs, *mask_to_ranges(has_earlier | has_later))
        rows, start_offsets, lengths = mask_to_ranges(
            ~has_earlier & _to_bool_array(runs["is_split"])[run_ids]
        )
        if len(rows):
            unresolved = binary_array(
                data[concat_ranges(offsets[rows] + start_offsets, lengths)],
                lengths_to_offsets(lengths),
            )
            yield _build_range_batch(runs, rows, start_offsets, lengths, unresolved)


def _to_bool_array(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _build_range_batch(
    runs: pa.RecordBatch,
    rows: np.ndarray,
    start_offsets: np.ndarray | int,
    lengths: np.ndarray,
    data: pa.Array | None = None,
) -> pa.RecordBatch:
    origin = runs["origin"].to_numpy()[rows] + start_offsets
    data = pa.nulls(len(rows), pa.binary()) if data is None else data
    keys = {name: runs[name].take(rows) for name in KEY_COLUMNS}
    return pa.record_batch(
        keys | {"origin": origin, "stop": origin + lengths, "data": data}
    )


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_size(batches, "data"):
        data, offsets = raw_bytes(block["data"])
        doc_indices, ranges = (
            lengths_to_run_ids(block["cover"].value_lengths().fill_null(0).to_numpy()),
            block["cover"].flatten(),
        )
        # Leave a one-byte gap between documents so that ranges never merge across them.
        shifts = offsets[:-1] + np.arange(block.num_rows)
        starts, stops = (
            np.sort(ranges.field(name).to_numpy() + shifts[doc_indices])
            for name in ("origin", "stop")
        )
        is_boundary = np.ones(len(doc_indices) + 1, bool)
        is_boundary[1:-1] = starts[1:] > stops[:-1]
        doc_indices = doc_indices[is_boundary[:-1]]
        starts = starts[is_boundary[:-1]] - shifts[doc_indices]
        stops = stops[is_boundary[1:]] - shifts[doc_indices]

        span_offsets = lengths_to_offsets(
            np.bincount(doc_indices, minlength=block.num_rows)
        )
        spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        kept_bytes = np.delete(
            data, concat_ranges(offsets[doc_indices] + starts, stops - starts)
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": binary_array(
                    kept_bytes,
                    offsets - lengths_to_offsets(stops - starts)[span_offsets],
                ),
            }
        )
