"""Point-in-time rating features that avoid leaking future data into a model."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from weftline.operators.ratings.history import MAX_STARS, MIN_STARS
from weftline.operators.tables.asof import Aggregate
from weftline.operators.tables.moving import moving_aggregates
from weftline.plans.snapshots import snapshot


def compute_rolling_item_features(events: DataFrame, window: timedelta) -> DataFrame:
    """Return each valid rating with ``n_recent, lowest, highest, mean`` for its item over the preceding ``window``.

    Ratings with the same timestamp are excluded, including the rating itself. Anonymous and later revised ratings
    are included, and duplicate rows count once. For an empty window, the count is 0 and the other features are null.
    """
    stars = col("stars")
    valid = events.where(stars.between(MIN_STARS, MAX_STARS))
    ratings = snapshot(
        valid.select("rating_id", "item_id", "stars", "rated_at").distinct()
    )
    aggs = {
        "n_recent": Aggregate(F.sum, lit(1)),
        "lowest": Aggregate(F.min, stars),
        "highest": Aggregate(F.max, stars),
        "total": Aggregate(F.sum, stars),
    }
    features = moving_aggregates(
        ratings,
        ratings,
        ["item_id"],
        "rated_at",
        "rated_at",
        window,
        aggs,
        inclusive=False,
    )
    derived_columns = {
        "n_recent": zeroifnull("n_recent"),
        "mean": col("total") / col("n_recent"),
    }
    return features.withColumns(derived_columns).drop("total")
