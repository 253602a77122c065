"""Top-k recommendations using cluster-based collaborative filtering.

Users are clustered by the items they rate, and the number of clusters is determined by the data.
An item's score is the fraction of the user's cluster who liked it. All ratings are used without any
pairwise comparison, so the cost is linear in the number of ratings regardless of user or item skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    xxhash64,
)

from weftline.plans.joins import lookup
from weftline.plans.ranking import explode_positions, top_k, with_position
from weftline.plans.snapshots import Snapshot, as_snapshot, snapshot

MIN_LIKED_STARS = 4
# Pseudo-count of average users added to each cluster to smooth the scores of small clusters.
PRIOR_USERS = 20


def cluster_users(
    ratings: Snapshot,
    initial_labels: Snapshot | None = None,
    others: DataFrame | None = None,
    tolerance: float = 0.01,
) -> Snapshot:
    """Return each user's rating count and cluster as ``user_id, degree, label``.

    Label propagation alternates between items and users, assigning each the label with the highest gain, until an
    iteration improves bipartite modularity by less than ``tolerance`` (Barber, 2007). Users start in singleton
    clusters, or with their label in ``initial_labels``. ``others`` holds the :func:`count_ratings_by_cluster`
    output for additional users whose labels stay fixed.
    """
    users = ratings.frame.groupBy("user_id").agg(count("*").alias("degree"))
    users = (
        lookup(users, initial_labels.select("user_id", "label"), "user_id", "left")
        if initial_labels
        else users
    )
    users = snapshot(
        users.withColumn(
            "label", coalesce("label", "user_id") if initial_labels else col("user_id")
        )
    )

    edges = ratings.frame.select(
        "item_id", col("user_id").alias("label"), lit(1).alias("n")
    )
    fixed_edges = edges.limit(0) if others is None else others.select(edges.columns)
    degrees = snapshot(
        edges.union(fixed_edges).groupBy("item_id").agg(F.sum("n").alias("degree")),
        total=F.sum("degree"),
    )
    total_weight = degrees.metrics["total"] or 1
    modularity = []
    # Early iterations gain little on large tables, so only stop once the gain has also started to decrease.
    while len(modularity) < 3 or modularity[-1] - modularity[-2] > max(
        min(tolerance, modularity[-2] - modularity[-3]), 0
    ):
        item_edges = lookup(ratings, users, "user_id", load="degree").select(
            "item_id", "label", lit(1).alias("n")
        )
        volumes = users.frame.select("label", "degree").union(
            fixed_edges.select("label", "n")
        )
        items = _assign_best_labels(
            item_edges.union(fixed_edges), "item_id", degrees, volumes, total_weight
        )
        user_edges = lookup(ratings, items, "item_id", load="degree").select(
            "user_id", "label", lit(1).alias("n")
        )
        previous_users = users
        users = _assign_best_labels(
            user_edges, "user_id", users, items.frame, total_weight
        )
        previous_users.release()
        items.release()
        modularity.append(items.metrics["modularity"] or 0.0)
    return users.select("user_id", "degree", "label")


def count_ratings_by_cluster(
    ratings: DataFrame | Snapshot, clusters: Snapshot
) -> DataFrame:
    """Count ratings and likes per item and cluster, returning ``item_id, label, n, n_likes``."""
    grouped = lookup(ratings, clusters, "user_id", load="degree").groupBy(
        "item_id", "label"
    )
    return grouped.agg(
        count("*").alias("n"),
        count_if(col("stars") >= MIN_LIKED_STARS).alias("n_likes"),
    )


def recommend(
    ratings: DataFrame, clusters: Snapshot, rating_counts: Snapshot, k: int = 10
) -> DataFrame:
    """Return the exact top ``k`` unrated items for each user as ``user_id, rank, item_id, score``.

    Users in a cluster share one ranking and skip only the items they have rated, so reading that many
    entries plus ``k`` is enough. Items that nobody in the cluster rated keep their order from the global
    ranking, which only needs to be read to the same depth. Ties are broken by total likes.
    """
    totals = rating_counts.grouped(
        "item_id", n_all=F.sum("n"), all_likes=F.sum("n_likes")
    )
    items = snapshot(
        with_position(totals, [], [desc("all_likes"), desc("n_all"), "item_id"])
    )
    cluster_stats = clusters.grouped(
        "label", n_users=count("*"), depth=F.max("degree") + k
    )
    popular = lookup(
        explode_positions(cluster_stats.frame, col("depth")), items, "place"
    ).select("item_id", "label", lit(0))
    candidates = rating_counts.frame.select("item_id", "label", "n_likes").union(
        popular
    )
    candidates = candidates.groupBy("item_id", "label").agg(
        F.sum("n_likes").alias("n_likes")
    )
    candidates = lookup(
        lookup(candidates, items, "item_id", load="n_all"),
        cluster_stats,
        "label",
        load="n_users",
    )

    prior_likes = PRIOR_USERS * col("all_likes") / max(clusters.frame.count(), 1)
    score = (col("n_likes") + prior_likes) / (col("n_users") + PRIOR_USERS)
    scored = snapshot(
        candidates.select(
            "label", "item_id", score.alias("score"), col("place").alias("overall")
        )
    )
    rankings = with_position(scored, ["label"], [desc("score"), "overall"])
    user_candidates = lookup(
        explode_positions(clusters.frame, col("degree") + k),
        rankings,
        ["label", "place"],
    )
    unrated = user_candidates.join(
        ratings.hint("merge"), ["user_id", "item_id"], "anti"
    )
    return top_k(unrated, ["user_id"], ["place"], k).select(
        "user_id", "rank", "item_id", "score"
    )


def fit_and_recommend(ratings: DataFrame | Snapshot, k: int = 10) -> DataFrame:
    """Cluster users from ``user_id, item_id, stars`` ratings and return recommendations for all of them."""
    training = as_snapshot(ratings.select("user_id", "item_id", "stars"))
    clusters = cluster_users(training)
    return recommend(
        training.frame,
        clusters,
        snapshot(count_ratings_by_cluster(training, clusters)),
        k,
    )


def _assign_best_labels(
    edges: DataFrame,
    id_col: str,
    nodes: Snapshot,
    label_degrees: DataFrame,
    total_weight: int,
) -> Snapshot:
    """Assign each node the label with the highest modularity gain (observed minus expected edge weight)."""
    volumes = label_degrees.groupBy("label").agg(F.sum("degree").alias("volume"))
    weights = edges.groupBy(id_col, "label").agg(F.sum("n").alias("n"))
    candidates = lookup(
        lookup(weights, volumes, "label", load="volume"),
        nodes.select(id_col, "degree"),
        id_col,
        load="degree",
    )
    gain = (col("n") - col("degree") / total_weight * col("volume")).alias("gain")
    best = candidates.groupBy(id_col, "degree").agg(
        F.max(struct(gain, xxhash64("label"), "label")).alias("best")
    )
    assignments = best.select(id_col, "degree", "best.label", "best.gain")
    return snapshot(assignments, modularity=F.round(F.sum("gain") / total_weight, 6))
