"""Approximate similarity join using MinHash and LSH banding (Broder, 1997; Indyk and Motwani, 1998).

It needs no token frequencies and joins a fixed number of rows per distinct set, regardless of set size.
Whether two sets collide depends only on their tokens. Candidates are scored exactly, so false negatives
are possible but false positives are not.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    least,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from weftline.functions.arrays import elements
from weftline.functions.numbers import pruning_bound
from weftline.functions.sketches import minhash_bands
from weftline.operators.sets.bitmaps import Bitmaps
from weftline.operators.sets.candidates import prefix_columns
from weftline.operators.sets.catalog import LEFT, RIGHT, SetCatalog, union_sides
from weftline.operators.sets.similarity import similarity_join
from weftline.plans import sizing
from weftline.plans.joins import lookup, pair_join
from weftline.plans.snapshots import Snapshot, snapshot

# Bands are sized so that a pair exactly at the threshold collides in a given band with at most this probability.
_BAND_MATCH_PROBABILITY = 1 / 8
_MAX_BAND_WIDTH = 16


def choose_band_layout(threshold: float, recall: float) -> tuple[int, int]:
    """Return the band count and hashes per band needed to find a pair at ``threshold`` with probability ``recall``."""
    if not 0 < recall < 1:
        raise ValueError(f"the recall must lie between 0 and 1, not {recall}")
    width = next(
        (
            width
            for width in range(1, _MAX_BAND_WIDTH)
            if threshold**width <= _BAND_MATCH_PROBABILITY
        ),
        _MAX_BAND_WIDTH,
    )
    return (
        1
        if threshold == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-(threshold**width)))
    ), width


def approx_similarity_join(
    r: DataFrame, s: DataFrame, threshold: float, recall: float = 0.95
) -> DataFrame:
    """Return ``r_id, s_id, sim`` for similar pairs at the target ``recall``. Identical sets are always found."""
    bound = pruning_bound(threshold)
    layout = choose_band_layout(threshold, recall)
    catalog = SetCatalog(union_sides(r, s))
    set_pairs = catalog.with_jaccard(
        _find_lsh_candidates(catalog, *layout, bound)
    ).where(col("sim") >= threshold)

    sets_per_id = catalog.members.grouped(["side", "id"], n_sets=count("*"))
    matches = catalog.best_per_id_pair(set_pairs)
    for side, prefix in ((LEFT, "r"), (RIGHT, "s")):
        set_counts = sets_per_id.where(col("side") == side).select(
            **{f"{prefix}_id": "id", f"{prefix}_sets": "n_sets"}
        )
        matches = lookup(matches, set_counts, f"{prefix}_id")
    n_scores = when(
        expr("sim < 1 AND r_sets + s_sets > 2"),
        col("r_sets").cast("double") * col("s_sets"),
    )
    matches = snapshot(
        matches.select("r_id", "s_id", "sim", n_scores.alias("n")),
        n_scores=zeroifnull(F.sum("n")),
    )

    # Other records with the same two ids may score higher. Both rescoring plans yield the same maximum.
    to_rescore = matches.where("n IS NOT NULL").select("r_id", "s_id")
    if matches.metrics["n_scores"] <= max(
        catalog.members.n_rows, sizing.max_rows_per_task(r.sparkSession)
    ):
        rescored = catalog.with_jaccard(
            lookup(
                lookup(to_rescore, catalog.left_ids, "r_id"), catalog.right_ids, "s_id"
            )
        )
    else:
        r, s = (
            lookup(df, to_rescore.select(id=id_col).distinct("id"), "id")
            for df, id_col in ((r, "r_id"), (s, "s_id"))
        )
        rescored = lookup(
            similarity_join(r, s, threshold), to_rescore, ["r_id", "s_id"], "semi"
        )
    scores = matches.frame.drop("n").union(rescored.select("r_id", "s_id", "sim"))
    return scores.groupBy("r_id", "s_id").agg(F.max("sim").alias("sim"))


def _find_lsh_candidates(
    catalog: SetCatalog, n_bands: int, width: int, bound: float
) -> DataFrame:
    """Return ``a_key, b_key`` for sets that collide in at least one MinHash band and pass the bitmap filter."""
    bitmaps = Bitmaps(catalog)
    sets = catalog.sets

    def build_buckets(side: str, prefix: str) -> Snapshot:
        hashed = sets.frame.where(col("side") == side)
        hashed = hashed.withColumn(
            "hashes", transform("tokens", lambda token: xxhash64(token))
        )
        with_bitmaps = hashed.select(
            "set_key", *bitmaps.of("hashes"), size("hashes").alias("size"), "hashes"
        )
        banded = elements(
            with_bitmaps, minhash_bands("hashes", n_bands, width), "hash"
        ).drop("hashes", "index")
        return prefix_columns(
            replace(
                sets,
                frame=banded,
                n_rows=sets.n_rows * n_bands,
                n_bytes=sets.n_bytes * n_bands,
            ),
            prefix,
        )

    collisions = pair_join(
        build_buckets(LEFT, "a"), snapshot(build_buckets(RIGHT, "b").frame), "hash"
    )
    a_size, b_size = col("a_size"), col("b_size")
    max_overlap = least(
        a_size - bitmaps.unshared("a", "b"), b_size - bitmaps.unshared("b", "a")
    )
    candidates = collisions.where(
        max_overlap >= bound / (1 + bound) * (a_size + b_size)
    )
    return candidates.select("a_set_key", "b_set_key").toDF("a_key", "b_key").distinct()
