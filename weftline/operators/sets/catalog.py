"""Catalog of the distinct token sets in one or two collections, mapped to their records.

Joins compare deduplicated sets, so a group of duplicates costs the same as a single record until the
result is expanded to id pairs. Callers that only need a summary can skip the expansion.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    size,
)

from weftline.functions.arrays import as_set, elements, fingerprint
from weftline.functions.numbers import jaccard
from weftline.plans import sizing
from weftline.plans.joins import adaptive_lookup, expand_pairs, filter_by_keys
from weftline.plans.snapshots import Snapshot, snapshot

LEFT = "R"
RIGHT = "S"

# Mean set size at or above which it is worth filtering to the referenced sets before shuffling their tokens.
_LONG_SETS = 64


def prepare_side(
    collection: DataFrame, side: str = LEFT, *extra_cols: str
) -> DataFrame:
    """Select ``side, id, tokens`` and any ``extra_cols``, normalizing the tokens to a set."""
    return collection.select(
        lit(side).alias("side"), "id", as_set("tokens").alias("tokens"), *extra_cols
    )


def union_sides(r: DataFrame, s: DataFrame, *extra_cols: str) -> DataFrame:
    """Union both collections, tagging each record with its ``side``."""
    return prepare_side(r, LEFT, *extra_cols).unionByName(
        prepare_side(s, RIGHT, *extra_cols)
    )


class SetCatalog:
    """Deduplicated sets built from ``side, id, tokens`` rows whose tokens are distinct and sorted ascending.

    ``records`` holds the input rows with a ``set_key`` in place of the tokens. ``sets`` has one row per
    non-empty set and side, with ``set_key``, ``tokens`` and ``n_records``. The ``apart`` columns are
    additional deduplication keys and are included in ``sets``. Each set also has a surrogate ``set_no``,
    which is much cheaper to shuffle than its key but is only valid within this catalog.
    """

    def __init__(self, records: DataFrame, apart: Sequence[str] = ()):
        self.apart = list(apart)
        dedup_cols = ["side", *apart, "tokens"]
        self.records = records.withColumn("set_key", fingerprint(*dedup_cols)).drop(
            "tokens"
        )
        # Filter empty sets on an aggregate; otherwise predicate pushdown to the scan would build each set twice.
        set_counts = records.groupBy(*dedup_cols).agg(
            count_if(size("tokens") > 0).alias("n_records")
        )
        id_exprs = {
            "set_key": fingerprint(*dedup_cols),
            "set_no": monotonically_increasing_id(),
        }
        self.sets = snapshot(
            set_counts.where("n_records > 0").withColumns(id_exprs),
            mean_size=avg(size("tokens")),
            most_copies=F.max("n_records"),
        )
        self.mean_size: float = self.sets.metrics["mean_size"] or 0.0
        self.most_copies: int = self.sets.metrics["most_copies"] or 0

    @cached_property
    def members(self) -> Snapshot:
        """The distinct rows of ``records``."""
        return snapshot(self.records.distinct())

    @property
    def left_ids(self) -> Snapshot:
        """The ``a_key, r_id`` mapping for the left collection."""
        return self.members.where(col("side") == LEFT).select(
            a_key="set_key", r_id="id"
        )

    @property
    def right_ids(self) -> Snapshot:
        """The ``b_key, s_id`` mapping for the right collection."""
        return self.members.where(col("side") == RIGHT).select(
            b_key="set_key", s_id="id"
        )

    def held_tokens(self, by_set: bool = False, key: str = "set_key") -> DataFrame:
        """Explode the sets into one row per set and ``token``.

        Use ``by_set`` when the rows are only joined to broadcast tables before being grouped by ``key``.
        It repartitions whole sets up front, which avoids shuffling the exploded tokens later.
        """
        sets = self.sets.frame
        if by_set:
            sets = sets.repartition(sizing.parallelism(sets.sparkSession), key)
        return elements(sets, "tokens", "token").drop("tokens", "index")

    def with_keys(self, set_pairs: DataFrame) -> DataFrame:
        """Replace ``a_no`` and ``b_no`` with ``a_key`` and ``b_key``."""
        with_a_key = adaptive_lookup(
            set_pairs, self.sets.select(a_no="set_no", a_key="set_key"), "a_no"
        )
        return adaptive_lookup(
            with_a_key, self.sets.select(b_no="set_no", b_key="set_key"), "b_no"
        ).drop("a_no", "b_no")

    def with_tokens(self, set_pairs: DataFrame) -> DataFrame:
        """Add ``a_tokens``, ``b_tokens`` and whichever of ``a_key, b_key`` or ``a_no, b_no`` is missing."""
        key_suffix = "no" if "a_no" in set_pairs.columns else "key"
        should_prefilter = self.mean_size >= _LONG_SETS and not self.sets.is_small
        pairs_snapshot = snapshot(set_pairs) if should_prefilter else None
        pairs = pairs_snapshot.frame if pairs_snapshot else set_pairs
        for prefix in "ab":
            join_key = f"{prefix}_{key_suffix}"
            sets = self.sets.select(
                **{
                    f"{prefix}_no": "set_no",
                    f"{prefix}_key": "set_key",
                    f"{prefix}_tokens": "tokens",
                }
            )
            if (
                pairs_snapshot
                and (referenced_keys := pairs_snapshot.distinct(join_key)).is_small
            ):
                sets = filter_by_keys(sets, referenced_keys, join_key)
            pairs = adaptive_lookup(pairs, sets, join_key)
        return pairs

    def with_overlap(self, set_pairs: DataFrame) -> DataFrame:
        """Resolve pairs of set keys or numbers to ``a_key, b_key`` and add ``n_shared``, ``a_size`` and ``b_size``."""
        return self.with_tokens(set_pairs).select(
            "a_key",
            "b_key",
            *set_pairs.drop("a_key", "b_key", "a_no", "b_no").columns,
            size(array_intersect("a_tokens", "b_tokens"))
            .cast("bigint")
            .alias("n_shared"),
            size("a_tokens").alias("a_size"),
            size("b_tokens").alias("b_size"),
        )

    def with_jaccard(self, set_pairs: DataFrame) -> DataFrame:
        """Resolve pairs of set keys or numbers to ``a_key, b_key`` and add ``n_shared`` and rounded Jaccard ``sim``."""
        sim = jaccard(col("n_shared"), col("a_size"), col("b_size"))
        return (
            self.with_overlap(set_pairs).withColumn("sim", sim).drop("a_size", "b_size")
        )

    def spell_out(
        self, set_pairs: DataFrame | Snapshot, left: Snapshot, right: Snapshot
    ) -> DataFrame:
        """Expand set pairs to all member pairs by joining ``left`` on ``a_key`` and ``right`` on ``b_key``."""
        return expand_pairs(set_pairs, left, right, self.most_copies)

    def best_per_id_pair(self, set_pairs: DataFrame) -> DataFrame:
        """Expand scored set pairs to ``r_id, s_id, sim``, keeping the maximum similarity per id pair."""
        pairs = self.spell_out(
            set_pairs.select("a_key", "b_key", "sim"), self.left_ids, self.right_ids
        )
        return pairs.groupBy("r_id", "s_id").agg(F.max("sim").alias("sim"))
