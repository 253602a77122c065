"""A stored graph and the vertex sets of its cycles, updated incrementally as edges are added."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from weftline.jobs.maintained import MergeOnReadTables
from weftline.operators.graph.cycles import group_by_vertex_set, validate_cycle_length
from weftline.operators.graph.incremental import find_incremental_cycles
from weftline.operators.graph.structure import simple_edges
from weftline.plans.joins import lookup
from weftline.sources.store import Version


class CycleTable(MergeOnReadTables):
    """Maintains an ``edges`` table and a ``vertex_sets`` table for its cycles of length ``k``."""

    schemas = {
        "edges": "src bigint, dst bigint",
        "vertex_sets": "vertices array<bigint>, n_cycles bigint, first_batch string",
    }

    def __init__(self, spark: SparkSession, root: str, k: int):
        validate_cycle_length(k)
        super().__init__(spark, root, k=k)
        self.k = k

    def merge(self, edges_df: DataFrame, batch: str) -> None:
        """Insert the edges in ``batch`` that are not yet stored, along with the cycles they complete."""
        if self.store.latest().has_applied(batch):
            return
        with self.transaction(batch) as transaction:
            existing_edges = transaction.table("edges")
            new_edges = self._append(
                transaction,
                "edges",
                lookup(simple_edges(edges_df), existing_edges, ["src", "dst"], "anti"),
            )
            new_cycle_counts = group_by_vertex_set(
                find_incremental_cycles(existing_edges, new_edges, self.k)
            )
            existing_sets = (
                transaction.table("vertex_sets")
                .where("first_batch IS NOT NULL")
                .select("vertices", "first_batch")
            )
            first_batch = when(col("first_batch").isNull(), batch)
            updates_df = lookup(
                new_cycle_counts, existing_sets, "vertices", "left"
            ).withColumn("first_batch", first_batch)
            self._append(transaction, "vertex_sets", updates_df)

    def first_closed_by(self, batch: str) -> DataFrame:
        """Return ``vertices, n_cycles`` for the vertex sets whose first cycle appeared in ``batch``."""
        return (
            self.read("vertex_sets")
            .where(col("first_batch") == batch)
            .select("vertices", "n_cycles")
        )

    def fold(self, name: str, df: DataFrame, version: Version) -> DataFrame:
        if name == "edges":
            return df
        return df.groupBy("vertices").agg(
            F.sum("n_cycles").alias("n_cycles"),
            F.max("first_batch").alias("first_batch"),
        )
