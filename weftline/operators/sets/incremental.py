"""Incremental similarity join of a new batch against itself and against stored records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, lit, row_number, size, when

from weftline.functions.arrays import elements, fingerprint
from weftline.functions.numbers import pruning_bound
from weftline.operators.sets.candidates import find_jaccard_candidates
from weftline.operators.sets.catalog import LEFT, RIGHT, SetCatalog
from weftline.plans.joins import lookup
from weftline.plans.snapshots import Snapshot

# Prefilter the stored records when they outnumber the new ones by more than this factor.
PREFILTER_RATIO = 8


def find_incremental_pairs(
    stored: Snapshot, batch: Snapshot, threshold: float, period: str | None = None
) -> DataFrame:
    """Find similar left-right record pairs in which at least one record is new.

    Both inputs have ``side``, ``id`` and ``tokens`` as a sorted set. The result has ``sim``, plus ``id``
    and any extra columns from each side, prefixed with ``r_`` and ``s_``. If ``period`` names an integer
    column, only records in the same or adjacent periods are compared.
    """
    bound = pruning_bound(threshold)
    should_prefilter = stored.n_rows > PREFILTER_RATIO * batch.n_rows
    existing = (
        _prefilter_stored_records(stored, batch.frame, bound)
        if should_prefilter
        else stored.frame
    )
    records = existing.withColumn("is_new", lit(False)).unionByName(
        batch.frame.withColumn("is_new", lit(True))
    )
    catalog = SetCatalog(records, apart=["is_new", period] if period else ["is_new"])
    candidates = find_jaccard_candidates(
        catalog, bound, condition=col("a_is_new") | col("b_is_new"), period=period
    )
    set_pairs = (
        catalog.with_jaccard(candidates).where(col("sim") >= threshold).drop("n_shared")
    )

    passthrough_cols = [
        name for name in batch.frame.columns if name not in ("side", "tokens")
    ]
    left, right = (catalog.members.where(col("side") == side) for side in (LEFT, RIGHT))
    return catalog.spell_out(
        set_pairs,
        left.select(
            a_key="set_key", **{f"r_{name}": name for name in passthrough_cols}
        ),
        right.select(
            b_key="set_key", **{f"s_{name}": name for name in passthrough_cols}
        ),
    )


def _prefilter_stored_records(
    stored: Snapshot, batch: DataFrame, bound: float
) -> DataFrame:
    """Return the stored records that contain a prefix token of a new record on the opposite side.

    For a small batch, the stored records are only scanned and non-matching ones are never shuffled.
    """
    stored_tokens = elements(stored.frame, "tokens", "token").select(
        "side", "id", "token"
    )
    opposite_side = when(col("side") == LEFT, RIGHT).otherwise(LEFT).alias("side")
    sets = (
        batch.select(opposite_side, "tokens")
        .distinct()
        .withColumn("set_key", fingerprint("side", "tokens"))
    )
    probe_tokens = elements(sets, "tokens", "token").select(
        "side", "token", "set_key", size("tokens").alias("size")
    )
    token_matches = lookup(
        stored_tokens,
        probe_tokens.select("side", "token").distinct(),
        ["side", "token"],
        "semi",
    )
    with_counts = lookup(
        probe_tokens,
        token_matches.groupBy("side", "token").count(),
        ["side", "token"],
        "left",
    )

    frequency_rank = row_number().over(
        Window.partitionBy("set_key").orderBy(desc_nulls_last("count"), "token")
    )
    prefixes = with_counts.withColumn("rest", frequency_rank).where(
        col("rest") >= bound * col("size")
    )
    prefix_matches = lookup(
        stored_tokens,
        prefixes.select("side", "token").distinct(),
        ["side", "token"],
        "semi",
    )
    return lookup(
        stored, prefix_matches.select("side", "id").distinct(), ["side", "id"], "semi"
    )
