"""Validation, deduplication and time-based splitting of rating events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, when

from weftline.plans.ranking import top_k
from weftline.plans.snapshots import snapshot

MIN_STARS = 1
MAX_STARS = 5


def get_latest_ratings(events: DataFrame) -> DataFrame:
    """Return the latest valid rating per non-null user and item, breaking ties by highest ``rating_id``."""
    valid = events.where(
        col("user_id").isNotNull() & col("stars").between(MIN_STARS, MAX_STARS)
    )
    ratings = valid.select("user_id", "item_id", "stars", "rated_at", "rating_id")
    return top_k(
        ratings, ["user_id", "item_id"], [desc("rated_at"), desc("rating_id")], 1
    ).drop("rank")


def split_by_time(ratings: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split ratings into a training set (before ``cutoff``) and a holdout set (at or after it)."""
    materialized = snapshot(ratings).frame
    is_before_cutoff = col("rated_at") < cutoff
    return materialized.where(is_before_cutoff), materialized.where(~is_before_cutoff)


def clip_rating(stars: Column) -> Column:
    """Clip a predicted rating to the rating scale, preserving nulls."""
    return (
        when(stars < MIN_STARS, MIN_STARS)
        .when(stars > MAX_STARS, MAX_STARS)
        .otherwise(stars)
    )
