"""Partition the candidate sets of the n-gram Jaccard join into task-sized tiles for exact comparison.

Sets are grouped by ``home``, the smallest set they share a cell with. Each group is hash-partitioned into
as many tiles as it needs, and two tiles are compared if they share a cell.

A group that needs several tiles holds near-duplicates of one text. Its sets are delta-encoded against the
group's centroid (``difference`` from ``centre``), so a tile fits thousands of them and most comparisons can
be skipped. At threshold ``t``, a set of ``n`` shingles has a *distance budget* of ``n * (1 - t) / (1 + t)``.
Two sets match if and only if the size of their symmetric difference is at most the sum of their budgets.
This resolves two kinds of sets without pairwise comparison:

- ``clique``: their deltas are within budget, so they all match each other;
- ``loner``: their unshared delta shingles alone exceed the budget, so none of them match each other.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from weftline.llm.batches import rebatch_by_size, lengths_to_offsets
from weftline.llm.keys import KEY_COLUMNS, bloom_join, with_row_key
from weftline.llm.shingles import SHINGLING_BYTES, compute_shingle_sets
from weftline.plans import sizing
from weftline.plans.joins import lookup, pair_join, filter_by_keys
from weftline.plans.snapshots import Snapshot, snapshot

# Minimum weights, in shingles, of a full set and of a delta. These also cap the number of sets per tile.
_LEAST_SET_WEIGHT = 1000
_LEAST_DIFFERENCE_WEIGHT = 50
# Margin required to resolve a set without comparison, so that floating-point error cannot decide a match.
_ROUNDING = 1e-6
_SET = [*KEY_COLUMNS, "doc_id", "set", "n_copies", "n_shingles"]


class Tiling:
    """Assigns every set that appears in a cell to exactly one tile.

    ``members`` has one row per set with its ``tile``, ``kind`` and ``part`` (a hash of ``home`` and ``kind``).
    """

    def __init__(
        self,
        docs: DataFrame,
        sets: Snapshot,
        cells: Snapshot,
        threshold: float,
        n_words: int,
    ):
        self._cells = cells
        full_sets = _build_full_sets(docs, sets, cells, n_words)
        self.members = full_sets.view(_select_member_columns)
        self._centres = None
        if full_sets.metrics["n_crowded"]:
            large_groups = full_sets.where("n_tiles > 1")
            self._centres = snapshot(_centres(large_groups))
            classified = _delta_encode_sets(large_groups, self._centres, threshold)
            retiled = classified.view(
                lambda _: _select_member_columns(
                    _assign_tiles(classified, _LEAST_DIFFERENCE_WEIGHT)
                )
            )
            self.members = replace(
                full_sets.where("n_tiles = 1")
                .view(_select_member_columns)
                .union(retiled),
                metrics=classified.metrics,
            )

    def pairs(self, settled: list[str]) -> DataFrame:
        """Return the ``centre`` and ``sets`` of each tile in each ``left, right`` candidate pair, one row per tile.

        Rows are sorted by pair and tile within each partition. Pairs within one ``part`` are skipped if its
        kind is listed in ``settled``.
        """
        tile_columns = "tile", when(col("kind").isin(settled), col("part")).alias(
            "settled"
        )
        joined = lookup(
            self._cells, self.members.frame.select("set", *tile_columns), "set"
        )
        cell_tiles = snapshot(
            joined.select("cell", "tile", "settled").distinct(),
            n_settled=count("settled"),
        )
        probe_tiles = (
            _exclude_largest_resolved_part(cell_tiles)
            if cell_tiles.metrics["n_settled"]
            else cell_tiles
        )
        pairs = (
            pair_join(
                probe_tiles,
                cell_tiles.select("cell", other="tile", other_settled="settled"),
                "cell",
            )
            .where("settled IS NULL OR NOT settled <=> other_settled")
            .selectExpr("least(tile, other) AS left", "greatest(tile, other) AS right")
            .distinct()
        )
        pair_tiles = pairs.selectExpr(
            "left", "right", "explode(array_distinct(array(left, right))) AS tile"
        )
        rows = pair_join(snapshot(self._tiles()), pair_tiles, "tile")
        partitioned = rows.repartition(
            sizing.parallelism(rows.sparkSession), "left", "right"
        )
        return partitioned.sortWithinPartitions("left", "right", "tile")

    def clique_links(self) -> DataFrame:
        """Return each clique ``set`` with the clique's smallest set (``root``) and the other sets' document count (``n``)."""
        members = self.members.where("kind = 'clique'").select(
            "part", "set", "n_copies"
        )
        cliques = members.grouped(
            "part", root=F.min("set"), n_sets=count("*"), n_docs=F.sum("n_copies")
        )
        return lookup(members, cliques, "part", load="n_sets").selectExpr(
            "set", "root", "n_docs - n_copies AS n"
        )

    @property
    def has_cliques(self) -> bool:
        """Whether :meth:`clique_links` has any rows."""
        return bool(self.members.metrics.get("n_in_cliques"))

    def _tiles(self) -> DataFrame:
        centroid_key = when(col("kind") != "whole", col("home")).alias("home")
        collected_sets = collect_list(struct(*_SET, "difference")).alias("sets")
        tiles = self.members.frame.groupBy("tile", centroid_key).agg(collected_sets)
        centroid = array().cast("array<bigint>")
        if self._centres:
            tiles = lookup(tiles, self._centres, "home", "left")
            centroid = coalesce("centre", centroid)
        return tiles.select("tile", centroid.alias("centre"), "sets")


def _build_full_sets(
    docs: DataFrame, sets: Snapshot, cells: Snapshot, n_words: int
) -> Snapshot:
    """Assign each set a group and a tile. There is no centroid yet, so ``difference`` holds all of its shingles."""
    group_keys = cells.frame.groupBy("set").agg(F.min("smallest").alias("home"))
    grouped_sets = sets.frame.select("set", "first.*", "n_copies", "n_shingles").join(
        group_keys.hint("merge"), "set"
    )
    weighted = snapshot(
        grouped_sets.withColumns({"kind": lit("whole"), "weight": col("n_shingles")})
    )
    members = snapshot(_assign_tiles(weighted, _LEAST_SET_WEIGHT))
    texts = bloom_join(
        with_row_key(docs).select(*KEY_COLUMNS, "text"), members
    ).dropDuplicates(KEY_COLUMNS)
    schema = (
        texts.drop("text")
        .withColumn("difference", lit(None).cast("array<bigint>"))
        .schema
    )
    return snapshot(
        texts.mapInArrow(partial(_shingle, n_words), schema),
        n_crowded=count_if(col("n_tiles") > 1),
    )


def _shingle(
    n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_size(batches, "text", SHINGLING_BYTES):
        sets = compute_shingle_sets(block["text"], n_words)
        offsets = lengths_to_offsets([len(shingles) for shingles in sets]).astype(
            np.int32
        )
        shingles = pa.ListArray.from_arrays(
            offsets, np.concatenate(sets).view(np.int64)
        )
        yield block.drop_columns("text").append_column("difference", shingles)


def _centres(large_groups: Snapshot) -> DataFrame:
    """Estimate each group's centroid as the shingles found in a majority of the sets in its first tile.

    A poor centroid only adds comparisons; it does not affect the result.
    """
    first_tiles = large_groups.where("slot = 0")
    sample_sizes = first_tiles.grouped(["home", "n_sets"], n_drawn=count("*"))
    by_shingle = first_tiles.frame.select(
        "home", explode("difference").alias("shingle")
    ).groupBy("home", "shingle")
    majority_shingles = lookup(
        by_shingle.count(), sample_sizes, "home", load="n_drawn"
    ).where("2 * count > n_drawn")
    return majority_shingles.groupBy("home", "n_sets").agg(
        collect_list("shingle").alias("centre")
    )


def _delta_encode_sets(
    large_groups: Snapshot, centroids: Snapshot, threshold: float
) -> Snapshot:
    """Delta-encode and classify the sets of multi-tile groups. A set is kept in full if its delta is no smaller."""
    budget = col("n_shingles") * ((1 - threshold) / (1 + threshold))
    delta = concat(
        array_except("difference", "centre"), array_except("centre", "difference")
    )
    delta_size = array_size("apart")
    use_delta = delta_size < col("n_shingles")
    kind = (
        when(delta_size <= budget - _ROUNDING, "clique")
        .when(use_delta, "variant")
        .otherwise("whole")
    )
    encoded = snapshot(
        lookup(
            large_groups.frame.select(*_SET, "home", "difference"),
            centroids,
            "home",
            "left",
            load="n_sets",
        )
        .withColumn("apart", delta)
        .withColumns(
            {
                "kind": kind,
                "difference": when(use_delta, col("apart")).otherwise(
                    col("difference")
                ),
            }
        )
        .select(*_SET, "home", "kind", "difference")
    )

    delta_shingles = encoded.frame.where("kind = 'variant'").select(
        "home", "set", explode("difference").alias("shingle")
    )
    shingle_counts = delta_shingles.groupBy("home", "shingle").agg(
        count("*").alias("n"), F.min("set").alias("set")
    )
    unshared_counts = (
        shingle_counts.where("n = 1").groupBy("set").agg(count("*").alias("n_unshared"))
    )
    kind = when(col("n_unshared") > budget + _ROUNDING, "loner").otherwise(col("kind"))
    joined = encoded.frame.join(unshared_counts.hint("merge"), "set", "left")
    weighted = joined.withColumns({"kind": kind, "weight": size("difference")})
    return snapshot(weighted, n_in_cliques=count_if(col("kind") == "clique"))


def _assign_tiles(members: Snapshot, min_weight: int) -> DataFrame:
    """Hash-partition the sets of each ``part`` into ``n_tiles`` tiles, indexed by ``slot``."""
    tile_capacity = max(
        sizing.max_rows_per_task(members.frame.sparkSession) // 2, 4 * _LEAST_SET_WEIGHT
    )
    n_tiles = ceil(F.sum(greatest("weight", lit(min_weight))) / tile_capacity)
    keyed = members.select("*", xxhash64("home", "kind").alias("part"))
    return (
        lookup(
            keyed,
            keyed.grouped("part", n_sets=count("*"), n_tiles=n_tiles),
            "part",
            load="n_sets",
        )
        .withColumn("slot", pmod(xxhash64("set"), col("n_tiles")))
        .withColumn("tile", xxhash64("part", "slot"))
    )


def _select_member_columns(tiled: DataFrame) -> DataFrame:
    return tiled.select(*_SET, "home", "kind", "part", "tile", "difference")


def _exclude_largest_resolved_part(cell_tiles: Snapshot) -> Snapshot:
    """Drop the tiles of each cell's largest resolved ``part``. Every required pair includes a remaining tile."""
    sizes = (
        cell_tiles.frame.where("settled IS NOT NULL")
        .groupBy("cell", "settled")
        .agg(count("*").alias("n"))
    )
    largest = (
        sizes.groupBy("cell")
        .agg(F.max(struct("n", "settled")).alias("largest"))
        .select("cell", "largest.*")
    )
    return filter_by_keys(cell_tiles, largest, ["cell", "settled"], "anti")
