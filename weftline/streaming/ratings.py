"""Incrementally update recommendations from a stream of rating events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from weftline.jobs.maintained import sum_by_key
from weftline.models import recommender
from weftline.operators.ratings.history import get_latest_ratings
from weftline.plans.joins import lookup
from weftline.plans.ranking import top_k
from weftline.plans.snapshots import Snapshot, snapshot
from weftline.sources.store import Transaction, Version
from weftline.streaming.job import StreamJob


class RecommendationUpdates(StreamJob):
    """Maintain the recommender's user clusters and per-cluster rating counts.

    Each batch retracts its users' previous counts, reclusters those users starting from their current
    assignments, and adds their updated counts. Recommendations are computed from the model at read time,
    so they are equally fresh for users with no recent ratings.
    """

    schemas = {
        "ratings": "user_id bigint, item_id bigint, stars int, rated_at timestamp, rating_id bigint",
        "groups": "user_id bigint, degree bigint, label bigint, version bigint",
        "tallies": "item_id bigint, label bigint, n bigint, n_likes bigint",
    }

    def __init__(self, spark: SparkSession, root: str, k: int = 10):
        super().__init__(spark, root)
        self.k = k

    def merge(self, batch: Snapshot, transaction: Transaction) -> None:
        stored_ratings = transaction.table("ratings")
        new_ratings = self._append(
            transaction, "ratings", get_latest_ratings(batch.frame)
        )
        users = new_ratings.distinct("user_id")
        prior_ratings = snapshot(
            get_latest_ratings(lookup(stored_ratings, users, "user_id", "semi"))
        ).frame
        memberships = lookup(transaction.table("groups"), users, "user_id", "semi")
        prior_clusters = snapshot(self.fold("groups", memberships, transaction))

        retractions = recommender.count_ratings_by_cluster(
            prior_ratings, prior_clusters
        ).withColumns({c: -col(c) for c in ("n", "n_likes")})
        self._append(transaction, "tallies", retractions)
        ratings = snapshot(get_latest_ratings(prior_ratings.union(new_ratings.frame)))
        clusters = recommender.cluster_users(
            ratings,
            prior_clusters,
            others=snapshot(self.read("tallies", transaction)).frame,
        )
        self._append(
            transaction,
            "tallies",
            recommender.count_ratings_by_cluster(ratings, clusters),
        )
        self._append(
            transaction,
            "groups",
            clusters.frame.withColumn("version", lit(transaction.number)),
        )

    def fold(self, name: str, df: DataFrame, version: Version) -> DataFrame:
        match name:
            case "ratings":
                return get_latest_ratings(df)
            case "groups":
                return top_k(df, ["user_id"], [desc("version")], 1).drop("rank")
            case _:
                return sum_by_key(df, "item_id", "label").where(
                    "n != 0 OR n_likes != 0"
                )

    def result(self) -> DataFrame:
        """Return ``user_id, rank, item_id, score`` for all users, using the model as of the last batch."""
        version = self.store.latest()
        clusters, rating_counts = (
            snapshot(self.read(name, version)) for name in ("groups", "tallies")
        )
        return recommender.recommend(
            version.read("ratings"), clusters, rating_counts, self.k
        )
