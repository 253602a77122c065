"""Matrix factorisation of ratings with user and item biases, using alternating least squares (ALS).

The normal equations for each user or item are sums over its ratings. They are partially aggregated
before the shuffle, so very popular items do not cause task skew. Ids may use all 64 bits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_prepend, avg, col, expr

from weftline.functions import vectors
from weftline.operators.ratings.history import MAX_STARS, MIN_STARS, clip_rating
from weftline.plans.joins import RepeatedLookup, lookup
from weftline.plans.snapshots import Snapshot, advance_snapshot, snapshot
from weftline.sources.store import TableStore, publish


@dataclass(frozen=True)
class FactorModel:
    """Models a rating as ``mean`` plus both biases plus the dot product of the user and item factors.

    ``users`` and ``items`` each have a ``vector`` column holding the bias followed by ``rank`` latent factors.
    """

    users: Snapshot
    items: Snapshot
    mean: float
    rank: int

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        rank: int = 6,
        reg_param: float = 4.0,
        iterations: int = 6,
    ) -> FactorModel:
        """Fit on ``user_id, item_id, stars``, with L2 regularisation of strength ``reg_param`` on biases and factors."""
        training = snapshot(
            ratings.select("user_id", "item_id", "stars"), mean=avg("stars")
        )
        mean = training.metrics["mean"] or (MIN_STARS + MAX_STARS) / 2

        features = ["1D", *(f"vector[{i}]" for i in range(1, rank + 1))]
        gram_terms = [
            f"sum({left} * {right})" + (f" + {reg_param}D" if left == right else "")
            for i, left in enumerate(features)
            for right in features[i:]
        ]
        rhs_terms = [
            f"sum({feature} * (stars - {mean}D - vector[0]))" for feature in features
        ]
        sums = (expr(f"array({', '.join(terms)})") for terms in (gram_terms, rhs_terms))
        solution = vectors.solve_symmetric(*sums, rank + 1).alias("vector")

        def solve_factors(ratings_with_factors: DataFrame, key: str) -> DataFrame:
            return ratings_with_factors.groupBy(key).agg(solution)

        initial_vector = array_prepend(
            vectors.random_vector("item_id", rank, scale=0.5), 0.0
        )
        with RepeatedLookup(training, "user_id") as by_user, RepeatedLookup(
            training, "item_id"
        ) as by_item:
            users = snapshot(
                solve_factors(
                    training.frame.withColumn("vector", initial_vector), "user_id"
                )
            )
            items = snapshot(solve_factors(by_user.join(users), "item_id"))
            for _ in range(1, iterations):
                users = advance_snapshot(
                    users, solve_factors(by_item.join(items), "user_id")
                )
                items = advance_snapshot(
                    items, solve_factors(by_user.join(users), "item_id")
                )
        return cls(users, items, mean, rank)

    def save(self, path: str) -> None:
        """Save the model to ``path``, replacing any existing model."""
        publish(
            path,
            {"users": self.users.frame, "items": self.items.frame},
            mean=self.mean,
            rank=self.rank,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load the latest model saved at ``path``."""
        latest = TableStore(spark, path).latest()
        return cls(
            latest.table("users"),
            latest.table("items"),
            latest.properties["mean"],
            latest.properties["rank"],
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``is_cold`` and ``predicted`` columns to pairs of ``user_id`` and ``item_id``.

        A cold-start user or item is treated as average, so the prediction falls back to the mean plus the other's bias.
        """
        joined = lookup(
            pairs, self.users.select("user_id", tastes="vector"), "user_id", "left"
        )
        joined = lookup(
            joined, self.items.select("item_id", traits="vector"), "item_id", "left"
        )
        terms = [
            "tastes[0]",
            "traits[0]",
            *(f"tastes[{i}] * traits[{i}]" for i in range(1, self.rank + 1)),
        ]
        estimate = (
            expr(" + ".join(f"coalesce({term}, 0)" for term in terms)) + self.mean
        )
        is_cold = col("tastes").isNull() | col("traits").isNull()
        return joined.select(
            *pairs.columns,
            is_cold.alias("is_cold"),
            clip_rating(estimate).alias("predicted"),
        )
