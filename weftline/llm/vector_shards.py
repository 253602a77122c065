"""Split a table of vectors into independently indexed shards, and search every shard for every query.

Embeddings have ``vec_id`` and ``embedding`` columns. They are hash partitioned by id, so shards are balanced
regardless of the distribution of vectors or labels. Each shard's index is stored as one row of flat arrays.

A search runs as a grid of tiles. Each tile holds one bounded block of queries in memory, streams a subset of the
shards, and emits only the top matches across them. No data is broadcast or collected to the driver.

The shards must be replicated for every block, so blocks are processed in waves, and a wave's shuffle files are freed
once its matches are materialized. This caps disk usage at a fixed number of index copies for any number of queries.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from weftline.llm.batches import (
    find_run_offsets,
    configure_arrow_batch_size,
    release_memory,
)
from weftline.plans import sizing
from weftline.plans.ranking import top_k
from weftline.plans.snapshots import Snapshot, snapshot

# Target number of values per shard and per query block. Each row counts as its vector length plus a fixed overhead.
SHARD_VALUES = 1 << 20
BLOCK_VALUES = 1 << 22
_ROW_VALUES = 32
# Minimum shard count, even for small tables. It is independent of cluster size so that results are too.
_FEWEST_SHARDS = 8
_BLOCKS_PER_WAVE = 2

Arrays = Mapping[str, np.ndarray]


def filter_finite_vectors(embeddings: DataFrame, *columns: Column) -> DataFrame:
    """Select ``vec_id``, the embedding as a ``vector`` of doubles, and ``columns``, dropping rows with any null.

    Rows whose vector is empty or has a non-finite component are also dropped.
    """
    vector = col("embedding").cast("array<double>").alias("vector")
    rows = embeddings.select(
        col("vec_id").cast("bigint").alias("vec_id"), vector, *columns
    )
    return rows.dropna().where(
        (size("vector") > 0) & forall("vector", lambda x: F.abs(x) < np.inf)
    )


def deduplicate_by_id(rows: DataFrame) -> Snapshot:
    """Deduplicate on ``vec_id``, keeping the row that sorts first, and snapshot the result."""
    return measured(
        top_k(rows, ["vec_id"], rows.drop("vec_id").columns, 1).drop("rank")
    )


def measured(rows: DataFrame) -> Snapshot:
    """Snapshot rows with a ``vector`` column, recording their total size in the ``n_values`` metric."""
    return snapshot(rows, n_values=zeroifnull(F.sum(size("vector") + _ROW_VALUES)))


def build_shards(
    rows: Snapshot,
    build_index: Callable[[Arrays], Arrays],
    array_types: Mapping[str, pa.DataType],
    shard_values: int,
) -> DataFrame:
    """Shard a :func:`measured` snapshot and return ``shard, dimensions`` plus the flat arrays from ``build_index``.

    Vectors of different lengths are indexed separately. ``build_index`` receives column arrays ordered by id hash.
    """
    spark = rows.frame.sparkSession
    configure_arrow_batch_size(spark)
    n_shards = max(-(-rows.metrics["n_values"] // shard_values), _FEWEST_SHARDS)
    schema = pa.schema(
        {"shard": pa.int32(), "dimensions": pa.int32()}
        | {n: pa.list_(t) for n, t in array_types.items()}
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, parts in _iter_groups(batches, "shard", "dimensions"):
            index = build_index(_batch_to_arrays(pa.concat_batches(parts)))
            flat = [
                pa.ListArray.from_arrays([0, index[name].size], index[name].ravel())
                for name in array_types
            ]
            yield pa.record_batch(
                [*([value] for value in key), *flat], schema.names
            ).cast(schema)
        release_memory()

    id_hash = xxhash64("vec_id")
    sharded = rows.frame.withColumns(
        {
            "shard": pmod(id_hash, lit(n_shards)).cast("int"),
            "dimensions": size("vector"),
        }
    )
    ordered = sharded.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "dimensions", id_hash
    )
    return ordered.mapInArrow(index_partition, from_arrow_schema(schema))


def count_shards(shards: DataFrame) -> int:
    """Return the highest shard id plus one."""
    return shards.agg(zeroifnull(F.max("shard")) + 1).first()[0]


def search_shards(
    shards: DataFrame,
    queries: Snapshot,
    search: Callable[[Arrays, Iterator[Arrays]], Arrays],
    schema: pa.Schema,
    merge: Callable[[DataFrame], DataFrame],
    block_values: int,
) -> DataFrame:
    """Run ``search`` for each block of :func:`measured` queries against each disjoint group of shards.

    ``merge`` receives all matches for a subset of the queries and keeps the best. Only equal-length vectors are compared.
    """
    configure_arrow_batch_size(shards.sparkSession)
    n_shards = count_shards(shards)
    n_blocks = max(-(-queries.metrics["n_values"] // block_values), 1)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = block_key = None
        for (*key, is_shard), parts in _iter_groups(
            batches, "tile", "dimensions", "is_shard"
        ):
            if not is_shard:
                block = _batch_to_arrays(
                    pa.RecordBatch.from_struct_array(pa.concat_batches(parts)["query"])
                )
                block_key = key
            elif key == block_key:
                indexes = (
                    _row_to_arrays(row) for part in parts for row in part["index"]
                )
                yield pa.record_batch(search(block, indexes)).cast(schema)
        release_memory()

    block_id = pmod(xxhash64(*queries.frame.columns), lit(n_blocks))
    wave_results = []
    for start in range(0, n_blocks, _BLOCKS_PER_WAVE):
        tiles = _tiles(
            shards,
            n_shards,
            queries.frame,
            block_id - start,
            min(n_blocks - start, _BLOCKS_PER_WAVE),
        )
        wave_results.append(
            snapshot(
                merge(tiles.mapInArrow(search_partition, from_arrow_schema(schema)))
            )
        )
    return reduce(Snapshot.union, wave_results).frame


def _tiles(
    shards: DataFrame, n_shards: int, queries: DataFrame, block: Column, n_blocks: int
) -> DataFrame:
    """Build one sorted partition per shard group and query ``block``, for blocks 0 to ``n_blocks - 1``."""
    n_groups = min(-(-sizing.parallelism(shards.sparkSession) // n_blocks), n_shards)

    def replicate(
        rows: DataFrame,
        first_tile: Column,
        step: int,
        n_tiles: int,
        *columns: Column | str
    ) -> DataFrame:
        tiles = sequence(first_tile, first_tile + step * (n_tiles - 1), lit(step)).cast(
            "array<int>"
        )
        return rows.select(explode(tiles).alias("tile"), *columns)

    query_cols = (
        size("vector").alias("dimensions"),
        lit(False).alias("is_shard"),
        struct("*").alias("query"),
    )
    index_cols = lit(True).alias("is_shard"), struct(
        *shards.drop("shard", "dimensions").columns
    ).alias("index")
    tiled = replicate(
        queries.where(block.between(0, n_blocks - 1)),
        block * n_groups,
        1,
        n_groups,
        *query_cols
    ).unionByName(
        replicate(
            shards,
            col("shard") % n_groups,
            n_groups,
            n_blocks,
            "dimensions",
            *index_cols
        ),
        allowMissingColumns=True,
    )
    return tiled.repartitionById(n_blocks * n_groups, "tile").sortWithinPartitions(
        "tile", "dimensions", "is_shard"
    )


def _iter_groups(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[list, Iterator[pa.RecordBatch]]]:
    """Lazily group sorted batches by ``keys``, yielding each key with the batch slices that contain its rows."""
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            find_run_offsets(
                *(batch[key].to_numpy(zero_copy_only=False) for key in keys)
            )
        )
    )
    return groupby(runs, lambda run: [run[key][0].as_py() for key in keys])


def _batch_to_arrays(batch: pa.RecordBatch) -> Arrays:
    arrays = {
        name: batch[name].to_numpy(zero_copy_only=False)
        for name in batch.schema.names
        if name != "vector"
    }
    return arrays | {
        "vector": batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
    }


def _row_to_arrays(row: pa.StructScalar) -> Arrays:
    return {name: values.values.to_numpy() for name, values in row.items()}
