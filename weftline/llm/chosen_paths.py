"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each repetition buckets the sets by a few shared, sampled tokens, then recursively splits large buckets
on newly sampled tokens. Splitting stops when a bucket is small, or too uniform to shrink further.
Repetitions are added until a pair at the similarity threshold is found with the target probability.

Spark splits each bucket until it fits in one task, which performs the remaining splits locally. The
output consists of cells rather than pairs: groups of sets that must be compared with each other.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from weftline.functions.kernels import label_connected_components
from weftline.llm.batches import (
    find_run_offsets,
    lengths_to_run_ids,
    concat_ranges,
    raw_bytes,
    sum_runs,
    align_batches_to_groups,
)
from weftline.llm.shingles import (
    N_HASHES,
    min_matching_hashes,
    find_candidate_pairs,
    recall_bound,
)
from weftline.plans import sizing
from weftline.plans.joins import lookup
from weftline.plans.snapshots import Snapshot, advance_snapshot, snapshot

# After the first split, bucket sizes are computed only every third split, to reduce passes over the data.
_SPLITS_PER_PASS = 3
# Depth assumed when choosing the initial number of repetitions. More are run if the actual depth is greater.
_EXPECTED_DEPTH = 12
# A bucket is uniform if its mean pair similarity reaches this fraction of the threshold. Spark samples _PROBED_PAIRS pairs.
_UNIFORM_SHARE = 0.75
_PROBED_PAIRS = 4
# Number of rows that each set in a bucket counts as against the per-task row limit.
_ROWS_PER_SET = 50
_TOKEN_BYTES = 4

_CELLS = "cell bigint, set bigint, smallest bigint, depth bigint"


@dataclass(frozen=True)
class _SplitParams:
    threshold: float
    bucket_size: int
    min_agreeing: int


def candidate_cells(
    sets: Snapshot, threshold: float, recall: float, bucket_size: int
) -> Snapshot:
    """Group ``set, digest, signature, sketch`` rows into ``cell, set, smallest`` (the cell's minimum set id).

    Two sets with similarity of at least ``threshold`` share a cell with probability at least ``recall``.
    """
    params = _SplitParams(
        threshold, bucket_size, min_matching_hashes(threshold, (1 - recall) / 10)
    )
    estimate_recall = partial(recall_bound, threshold, params.min_agreeing)
    depths, cell_snapshots = [], []
    while estimate_recall(depths) < recall:
        n_repetitions = next(
            n
            for n in count(1)
            if estimate_recall(depths + [max(depths, default=_EXPECTED_DEPTH)] * n)
            >= recall
        )
        cell_snapshots.append(
            _run_repetitions(
                sets, range(len(depths), len(depths) + n_repetitions), params
            )
        )
        depths += [cell_snapshots[-1].metrics["deepest"] or 1] * n_repetitions
    return (
        reduce(Snapshot.union, cell_snapshots)
        .where("cell IS NOT NULL")
        .select("cell", "set", "smallest")
    )


def _run_repetitions(
    sets: Snapshot, repetitions: range, params: _SplitParams
) -> Snapshot:
    """Return the cells for the given repetitions, with the maximum split depth in the ``deepest`` metric."""
    spark = sets.frame.sparkSession
    max_sets_per_task = max(
        sizing.max_rows_per_task(spark) // _ROWS_PER_SET, params.bucket_size
    )
    members = sets
    nodes = sets.frame.withColumn(
        "path", explode(lit(list(repetitions)).cast("array<bigint>"))
    )
    depth = 0
    member_snapshots = []
    task_sized_buckets = []
    uniform_buckets = []
    while nodes is not None:
        for _ in range(_SPLITS_PER_PASS if depth else 1):
            nodes = _extend_paths(nodes, params.threshold)
            depth = depth + 1
        members, max_bucket_size = _filter_shared_paths(nodes, members)
        member_snapshots.append(members)
        buckets = members.frame.select(
            "*", inline("paths"), lit(depth).alias("depth")
        ).drop("paths")
        task_sized_buckets.append(
            buckets.where(col("n") <= max_sets_per_task).select(
                "path", "set", "sketch", "depth"
            )
        )
        nodes = None
        if max_bucket_size > max_sets_per_task:
            large_buckets = buckets.where(col("n") > max_sets_per_task).drop("n")
            bucket_flags = _flag_uniform_buckets(large_buckets, params.threshold)
            flagged_buckets = lookup(large_buckets, bucket_flags, "path", load="n")
            uniform_buckets.append(
                flagged_buckets.where("is_uniform").select(
                    "path", "set", "smallest", "depth"
                )
            )
            nodes = (
                flagged_buckets.where("NOT is_uniform").select(large_buckets.columns)
                if bucket_flags.metrics["n_mixed"]
                else None
            )

    partitioned_df = reduce(DataFrame.union, task_sized_buckets).repartition(
        sizing.parallelism(spark), "path"
    )
    task_cells = partitioned_df.sortWithinPartitions("path").mapInArrow(
        partial(_finish, params), _CELLS
    )
    cells = snapshot(
        reduce(DataFrame.union, uniform_buckets, task_cells), deepest=F.max("depth")
    )
    for members in member_snapshots:
        members.release()
    return cells


def _extend_paths(nodes: DataFrame, threshold: float) -> DataFrame:
    """Branch each ``path`` on an average of ``1 / threshold`` signature tokens, at positions seeded by the path."""
    extra_probability, base_branches = math.modf(1 / threshold)
    has_extra_branch = pmod(xxhash64("path"), lit(1 << 30)) < extra_probability * (
        1 << 30
    )
    branches = nodes.withColumn(
        "branch",
        explode(sequence(lit(1), int(base_branches) + has_extra_branch.cast("int"))),
    )
    position = pmod(xxhash64("path", "branch"), lit(N_HASHES)).cast("int")
    token = substring("signature", position * _TOKEN_BYTES + 1, _TOKEN_BYTES)
    return branches.withColumn("path", xxhash64("path", "branch", token)).drop("branch")


def _filter_shared_paths(nodes: DataFrame, sets: Snapshot) -> tuple[Snapshot, int]:
    """Return the sets in non-singleton buckets, with their ``paths`` and bucket sizes, and the largest size."""
    bucket_sizes = nodes.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
    bucket_sizes = snapshot(bucket_sizes, largest=zeroifnull(F.max("n")))
    shared_paths = lookup(nodes.select("path", "set"), bucket_sizes, "path", load="n")
    paths_by_set = shared_paths.groupBy("set").agg(
        collect_list(struct("path", "n")).alias("paths")
    )
    members = sets.frame.select("set", "digest", "signature", "sketch").join(
        paths_by_set.hint("merge"), "set"
    )
    return advance_snapshot(bucket_sizes, members), bucket_sizes.metrics["largest"]


def _flag_uniform_buckets(large_buckets: DataFrame, threshold: float) -> Snapshot:
    """Flag large buckets whose sets are so similar that all of them must be compared."""

    def count_matching_hashes(pair_index: int) -> Column:
        left, right = (
            min_by("sketch", xxhash64("path", "digest", lit(2 * pair_index + side)))
            for side in (0, 1)
        )
        positions = sequence(lit(1), lit(N_HASHES))
        return size(
            F.filter(
                positions,
                lambda pos: substring(left, pos, 1) == substring(right, pos, 1),
            )
        )

    is_uniform = (
        sum(map(count_matching_hashes, range(_PROBED_PAIRS)))
        >= _UNIFORM_SHARE * threshold * N_HASHES * _PROBED_PAIRS
    )
    bucket_flags = large_buckets.groupBy("path").agg(
        F.count("*").alias("n"),
        F.min("set").alias("smallest"),
        is_uniform.alias("is_uniform"),
    )
    return snapshot(bucket_flags, n_mixed=count_if(~col("is_uniform")))


def _finish(
    params: _SplitParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split whole buckets to the end. A row without a cell tells of a depth that was reached."""
    for batch in align_batches_to_groups(batches, "path"):
        sketches = raw_bytes(batch["sketch"])[0].reshape(-1, N_HASHES)
        paths, set_ids, depths = (
            batch[name].to_numpy().astype(np.int64) for name in ("path", "set", "depth")
        )
        rows = np.arange(batch.num_rows)
        while len(rows):
            order = np.lexsort((set_ids[rows], paths))
            rows, paths = rows[order], paths[order]
            assigned, roots, needs_split = _assign_cells(paths, sketches[rows], params)
            min_set_ids = set_ids[rows[roots]]
            null_array = pa.nulls(1, pa.int64())
            cell_columns = [
                paths[assigned] + min_set_ids,
                set_ids[rows[assigned]],
                min_set_ids,
                depths[rows[assigned]],
            ]
            for columns in (
                cell_columns,
                [null_array, null_array, null_array, [depths[rows].max()]],
            ):
                yield pa.record_batch(
                    columns, names=["cell", "set", "smallest", "depth"]
                )
            rows, paths = _children(
                rows[needs_split], paths[needs_split], sketches, params.threshold
            )
            depths += 1


def _assign_cells(
    paths: np.ndarray, sketches: np.ndarray, params: _SplitParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of rows assigned to cells, the first row of each one's cell, and a mask of rows to split.

    Rows must be sorted by path. A large uniform bucket becomes one cell. In a small bucket, all sketches
    are compared, and each connected component of the candidate pairs becomes a cell.
    """
    offsets = find_run_offsets(paths)
    bucket_sizes = np.diff(offsets)
    bucket_ids = lengths_to_run_ids(np.diff(offsets))
    is_large = bucket_sizes[bucket_ids] > params.bucket_size
    mean_matches = (
        sum_runs((sketches == np.roll(sketches, 1, axis=0)).sum(axis=1), bucket_sizes)
        / bucket_sizes
    )
    is_uniform = is_large & (
        mean_matches[bucket_ids] >= _UNIFORM_SHARE * params.threshold * N_HASHES
    )

    small_bucket_rows = np.flatnonzero(~is_large)
    pairs = small_bucket_rows[
        find_candidate_pairs(
            paths[small_bucket_rows], sketches[small_bucket_rows], params.min_agreeing
        )
    ]
    components = label_connected_components(pd.DataFrame(pairs, columns=["src", "dst"]))
    assigned = np.concatenate([components["vertex"], np.flatnonzero(is_uniform)])
    return (
        assigned,
        np.concatenate([components["root"], offsets[bucket_ids[is_uniform]]]),
        is_large & ~is_uniform,
    )


def _children(
    rows: np.ndarray, paths: np.ndarray, sketches: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Extend paths like :func:`_extend_paths`, but within a task, where one sketch byte per token is sufficient."""
    hash_array = pd.util.hash_array
    n_branches = (1 / threshold + hash_array(paths) / 2.0**64).astype(np.int64)
    parents = lengths_to_run_ids(n_branches)
    branch_hashes = hash_array(paths[parents] + concat_ranges(1, n_branches))
    return rows[parents], hash_array(
        branch_hashes + sketches[rows[parents], branch_hashes % np.uint64(N_HASHES)]
    ).view(np.int64)
