"""Aggregate counts by hashed key across all blocks of a corpus, and return to each block the totals for its keys.

Keys are hash-partitioned into shards and shuffled as messages of packed arrays. With many shards, each message
would hold only a key or two, so routing is multi-level: a shard id is treated as a sequence of digits, and each hop
changes one digit. Intermediate shards pre-aggregate by key and record the senders to respond to. No sender writes
more than ``MAX_FAN_OUT`` messages, and even the hottest key reaches a shard only once from each of a few senders.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, zeroifnull

from weftline.llm.batches import (
    binary_array,
    find_run_offsets,
    raw_bytes,
    align_batches_to_groups,
)
from weftline.llm.integers import pack_integers, unpack_integers
from weftline.plans import sizing
from weftline.plans.snapshots import Snapshot, advance_snapshot, snapshot

MAX_FAN_OUT = 1024
MESSAGES = "shard int, sender bigint, keys binary, counts binary"

# Caps the task count at this multiple of the cluster's parallelism. Beyond that, a task processes several shards in turn.
_WAVES = 16
_ANSWERS = "shard int, sender bigint, counts binary, n_keys bigint"
_MERGED = "shard bigint, senders array<bigint>, bounds binary, numbers binary, keys binary, counts binary"


@dataclass(frozen=True)
class ShardRouter:
    """Routes keys to shards whose ids have ``n_levels`` digits in base ``fan_out``."""

    fan_out: int
    n_levels: int

    @classmethod
    def to_at_least(cls, n_shards: int) -> Self:
        """Create a router with the fewest levels needed to address at least ``n_shards`` shards."""
        n_levels = next(n for n in count(1) if MAX_FAN_OUT**n >= n_shards)
        return cls(
            next(base for base in count(1) if base**n_levels >= n_shards), n_levels
        )

    @property
    def n_shards(self) -> int:
        """The number of shards at each level."""
        return self.fan_out**self.n_levels

    def in_order(
        self, keys: np.ndarray, numbers: np.ndarray, level: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort distinct keys into message and response order, and remap the indices in ``numbers`` to match."""
        order = np.argsort(self._digits(keys, level), kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(keys))
        return keys[order], inverse_order[numbers]

    def messages(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, level: int = 0
    ) -> pa.RecordBatch:
        """Build ``MESSAGES`` rows for keys sorted by :meth:`in_order`. The sender is a block at level 0, else a shard."""
        digits, starts = np.unique(self._digits(keys, level), return_index=True)
        source_shard = (
            sender
            if level
            else xxhash.xxh3_64_intdigest(b"%d" % sender) % self.n_shards
        )
        stride = self.fan_out**level
        return pa.record_batch(
            {
                "shard": source_shard
                + (digits.astype(np.int32) - source_shard // stride % self.fan_out)
                * stride,
                "sender": np.full(len(digits), sender),
                "keys": binary_array(keys, np.append(starts, len(keys))),
                "counts": [
                    pack_integers(part) for part in np.split(counts, starts[1:])
                ],
            }
        )

    def _digits(self, keys: np.ndarray, level: int) -> np.ndarray:
        digits = (
            (keys >> np.uint64(32))
            // np.uint64(self.fan_out**level)
            % np.uint64(self.fan_out)
        )
        return digits.astype(np.min_scalar_type(self.fan_out))


def sum_counts(messages: DataFrame, router: ShardRouter, level: int = 0) -> Snapshot:
    """Return each message's key totals as ``shard, sender, counts``. The ``n_keys`` metric counts nonzero totals."""
    n_tasks = min(router.n_shards, _WAVES * sizing.parallelism(messages.sparkSession))
    partitioned = messages.repartitionById(n_tasks, col("shard") % n_tasks)
    if n_tasks < router.n_shards:
        partitioned = partitioned.sortWithinPartitions("shard")
    if level + 1 == router.n_levels:
        return snapshot(
            partitioned.mapInArrow(_answer, _ANSWERS),
            n_keys=zeroifnull(F.sum("n_keys")),
        )

    merged = snapshot(
        partitioned.mapInArrow(partial(_merge_messages, router, level + 1), _MERGED)
    )
    forwarded = merged.frame.select("shard", "keys", "counts").mapInArrow(
        partial(_pass_on, router, level + 1), MESSAGES
    )
    sums = sum_counts(forwarded, router, level + 1)
    sums_by_sender = sums.frame.groupBy("sender").agg(
        sort_array(collect_list(struct("shard", "counts")))["counts"]
    )
    joined = merged.frame.drop("keys", "counts").join(
        sums_by_sender.toDF("shard", "sums").hint("merge"), "shard"
    )
    responses = advance_snapshot(merged, joined.mapInArrow(_hand_back, _ANSWERS))
    sums.release()
    return replace(responses, metrics=sums.metrics)


def _sum_by_key(
    messages: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their summed counts, each input key's index into them, and the message offsets."""
    key_bytes, byte_offsets = raw_bytes(messages["keys"])
    key_indices, keys = pd.factorize(key_bytes.view(np.uint64))
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, key_indices, _unpack_parts(messages["counts"]))
    return keys, sums, key_indices, byte_offsets // keys.itemsize


def _unpack_parts(parts: pa.Array) -> np.ndarray:
    return np.concatenate([unpack_integers(part) for part in parts.to_pylist()])


def _build_response_batch(
    shard: int, senders: pa.Array, sums: np.ndarray, bounds: np.ndarray, n_keys: int = 0
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": np.full(len(senders), shard, np.int32),
            "sender": senders,
            "counts": [pack_integers(part) for part in np.split(sums, bounds[1:-1])],
            "n_keys": np.pad([n_keys], (0, len(senders) - 1)),
        }
    )


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for messages in _group_by_shard(batches):
        _, sums, key_indices, offsets = _sum_by_key(messages)
        yield _build_response_batch(
            messages["shard"][0].as_py(),
            messages["sender"],
            sums[key_indices],
            offsets,
            np.count_nonzero(sums),
        )


def _merge_messages(
    router: ShardRouter, next_level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for messages in _group_by_shard(batches):
        keys, sums, key_indices, offsets = _sum_by_key(messages)
        keys, sorted_positions = router.in_order(keys, np.arange(len(keys)), next_level)
        sums[sorted_positions] = sums.copy()
        yield pa.record_batch(
            {
                "shard": messages["shard"][:1].cast(pa.int64()),
                "senders": pa.ListArray.from_arrays(
                    [0, messages.num_rows], messages["sender"]
                ),
                "bounds": [pack_integers(offsets)],
                "numbers": [pack_integers(sorted_positions[key_indices])],
                "keys": [keys.tobytes()],
                "counts": [pack_integers(sums)],
            }
        )


def _pass_on(
    router: ShardRouter, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        keys = np.frombuffer(row["keys"], np.uint64)
        counts = unpack_integers(row["counts"])
        yield router.messages(row["shard"], keys, counts, level)


def _hand_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        key_indices, offsets = (
            unpack_integers(row[name].as_py()) for name in ("numbers", "bounds")
        )
        yield _build_response_batch(
            row["shard"].as_py(),
            row["senders"].values,
            _unpack_parts(row["sums"].values)[key_indices],
            offsets,
        )


def _group_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "shard"):
        for start, stop in pairwise(find_run_offsets(batch["shard"].to_numpy())):
            yield batch[start:stop]
