"""PageRank for unweighted and weighted graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from weftline.operators.graph.structure import symmetrize_edges
from weftline.plans.joins import RepeatedLookup
from weftline.plans.snapshots import advance_snapshot, snapshot


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``vertex_id, score`` after exactly ``iterations`` PageRank updates. Scores sum to 1."""
    distinct_edges = edges.select("src", "dst").dropna().distinct()
    return weighted_pagerank(
        distinct_edges.withColumn("weight", expr("int(src != dst)")),
        iterations,
        damping,
    )


def weighted_pagerank(
    edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return PageRank as ``vertex_id, score``, with transition probabilities proportional to edge ``weight``.

    A score is the inflow from in-edges plus a uniform base score from teleportation and dangling vertices.
    The base score is derived from a sum collected while the inflow is materialized, so each iteration runs
    as a single job.
    """
    graph = snapshot(edges.select("src", "dst", "weight"))
    out_weight = expr("nullif(sum(if(is_forward, weight, 0)), 0) AS out_weight")
    state = snapshot(
        symmetrize_edges(graph.frame)
        .groupBy("src")
        .agg(out_weight, lit(0.0).alias("inflow"))
    )
    n_vertices = max(state.n_rows, 1)
    base_score = 1 / n_vertices
    with RepeatedLookup(graph.where("weight > 0"), "src") as links:
        for _ in range(iterations):
            rates = state.select(
                "src", ((col("inflow") + base_score) / col("out_weight")).alias("rate")
            )
            contributions = links.join(rates).selectExpr("dst", "NULL", "rate * weight")
            updated = (
                state.frame.selectExpr("src", "out_weight", "0D AS flow")
                .union(contributions)
                .groupBy("src")
                .agg(
                    F.max("out_weight").alias("out_weight"),
                    (F.sum("flow") * damping).alias("inflow"),
                )
            )
            state = advance_snapshot(
                state, updated, total_inflow=zeroifnull(F.sum("inflow"))
            )
            base_score = (1 - state.metrics["total_inflow"]) / n_vertices
    return state.frame.select("src", col("inflow") + base_score).toDF(
        "vertex_id", "score"
    )
