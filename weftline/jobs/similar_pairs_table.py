"""Incrementally maintain a table of similar pairs as records are upserted on either side."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    desc,
    explode_outer,
    lit,
    rank,
    sort_array,
    when,
)

from weftline.functions.numbers import pruning_bound
from weftline.jobs.maintained import MergeOnReadTables, drop_superseded
from weftline.operators.sets.catalog import LEFT, RIGHT, union_sides
from weftline.operators.sets.incremental import find_incremental_pairs
from weftline.plans.joins import lookup
from weftline.plans.snapshots import Snapshot, snapshot
from weftline.sources.store import Version

_RECORD_KEY = ["side", "id"]


class SimilarPairsTable(MergeOnReadTables):
    """Similar pairs over records upserted by id. The latest ``arrived_at`` wins; ties union their tokens.

    Records and pairs are tagged with the version that wrote them. Replacing a record invalidates its
    earlier versions and all of their pairs. Only changed records are joined again.
    """

    schemas = {
        "records": "side string, id bigint, tokens array<bigint>, arrived_at timestamp, version bigint",
        "pairs": "r_id bigint, s_id bigint, sim double, version bigint",
        "replaced": "side string, id bigint, version bigint",
    }

    def __init__(self, spark: SparkSession, root: str, threshold: float):
        pruning_bound(threshold)
        super().__init__(spark, root, threshold=threshold)
        self.threshold = threshold

    def apply(self, left_df: DataFrame, right_df: DataFrame, batch: str) -> None:
        """Upsert the ``id, tokens, arrived_at`` rows of ``batch``, unless it has already been applied."""
        if self.store.latest().has_applied(batch):
            return
        with self.transaction(batch) as transaction:
            version_col = lit(transaction.number).alias("version")
            changed = snapshot(
                self._changes(
                    union_sides(left_df, right_df, "arrived_at"), transaction
                ).select("*", version_col)
            )
            self._append(transaction, "replaced", changed.frame.where("was_stored"))
            unchanged = self._records(transaction)
            new_pairs = find_incremental_pairs(
                unchanged.select(*_RECORD_KEY, "tokens"),
                changed.select(*_RECORD_KEY, "tokens"),
                self.threshold,
            )
            self._append(transaction, "pairs", new_pairs.select("*", version_col))
            self._append(transaction, "records", changed.frame)

    def pairs(self) -> DataFrame:
        """Return ``r_id, s_id, sim``, equivalent to recomputing the join over the current records."""
        return self.read("pairs").drop("version")

    def fold(self, name: str, df: DataFrame, version: Version) -> DataFrame:
        if name == "replaced":
            return df.groupBy(*_RECORD_KEY).agg(F.max("version").alias("version"))
        replaced = version.table("replaced")
        if name == "records":
            return drop_superseded(df, replaced, _RECORD_KEY)
        for side, id_column in ((LEFT, "r_id"), (RIGHT, "s_id")):
            replaced_ids = replaced.where(col("side") == side).select(
                "version", **{id_column: "id"}
            )
            df = drop_superseded(df, replaced_ids, [id_column])
        return df

    def _records(self, version: Version) -> Snapshot:
        return version.table("records").view(
            lambda df: self.fold("records", df, version)
        )

    def _contested(self, incoming_df: DataFrame, version: Version) -> DataFrame:
        """Return stored records matching incoming keys, with null tokens for those older than the entire batch."""
        is_superseded = (
            col("arrived_at") < incoming_df.agg(F.min("arrived_at")).scalar()
        )
        tokens = when(is_superseded, None).otherwise(col("tokens"))
        records = self._records(version).view(
            lambda df: df.withColumn("tokens", tokens)
        )
        return lookup(
            records, incoming_df.select(_RECORD_KEY).distinct(), _RECORD_KEY, "semi"
        )

    def _changes(self, incoming_df: DataFrame, version: Version) -> DataFrame:
        """Return the updated token set for each key in the batch, skipping keys whose stored record is newer."""
        stored_df = self._contested(incoming_df, version)
        is_stored = col("version").isNotNull()
        recency_rank = rank().over(
            Window.partitionBy(*_RECORD_KEY).orderBy(desc("arrived_at"))
        )
        latest_df = incoming_df.withColumn("recency", recency_rank).where("recency = 1")
        is_current = col("recency") == 1
        return (
            latest_df.unionByName(stored_df, allowMissingColumns=True)
            .withColumn("recency", recency_rank)
            .withColumn("token", explode_outer(when(is_current, col("tokens"))))
            .groupBy(*_RECORD_KEY)
            .agg(
                sort_array(collect_set("token")).alias("tokens"),
                F.max("arrived_at").alias("arrived_at"),
                bool_or(is_stored).alias("was_stored"),
                bool_or(is_current & ~is_stored).alias("has_changed"),
            )
            .where("has_changed")
        )
