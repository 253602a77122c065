"""Item-to-item collaborative filtering on ``ratings`` with one ``stars`` value per ``user_id`` and ``item_id``.

Items are compared by the cosine similarity of their mean-centred rating vectors. Two items are
neighbours if their similarity is positive and enough users rated both.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    sqrt,
    var_pop,
    zeroifnull,
)

from weftline.functions.numbers import round_score
from weftline.operators.ratings.history import clip_rating
from weftline.plans import sizing
from weftline.plans.joins import SaltedPartitioning, adaptive_lookup, lookup, pair_join
from weftline.plans.ranking import top_k
from weftline.plans.snapshots import Snapshot, snapshot


def find_item_neighbours(
    ratings: DataFrame, k: int = 10, min_common: int = 3
) -> DataFrame:
    """Return ``item_id, rank, neighbour_id, n_common, sim`` for each item's ``k`` most similar neighbours."""
    similarities = _ItemSimilarityModel(ratings, min_common).similarities()
    top_neighbours = top_k(similarities, ["item_id"], [desc("sim"), "neighbour_id"], k)
    return top_neighbours.select("item_id", "rank", "neighbour_id", "n_common", "sim")


def predict_item_based(
    ratings: DataFrame, wanted: DataFrame, k: int = 10, min_common: int = 3
) -> DataFrame:
    """Add ``n_neighbours`` and ``predicted`` to ``wanted``, which holds distinct ``user_id, item_id`` pairs.

    The prediction is the item's mean plus the similarity-weighted average of the user's centred ratings for
    the ``k`` nearest neighbours they rated. An item without ratings falls back to the global mean.
    """
    model = _ItemSimilarityModel(ratings, min_common)
    neighbours = _find_rated_neighbours(
        wanted.select("user_id", "item_id"),
        model.centred,
        snapshot(model.similarities()),
    )
    offsets = (
        top_k(neighbours, ["user_id", "item_id"], [desc("sim"), "neighbour_id"], k)
        .groupBy("user_id", "item_id")
        .agg(
            count("*").cast("int").alias("n_neighbours"),
            expr("sum(sim * value) / sum(sim) AS shift"),
        )
    )
    with_item_mean = lookup(
        wanted, model.items.select("item_id", "mean"), "item_id", "left"
    )
    mean = coalesce("mean", lit(model.items.metrics["overall_mean"]))
    return with_item_mean.join(offsets, ["user_id", "item_id"], "left").select(
        *wanted.columns,
        zeroifnull("n_neighbours").alias("n_neighbours"),
        clip_rating(mean + zeroifnull("shift")).alias("predicted"),
    )


class _ItemSimilarityModel:
    """Mean-centred ratings and item-to-item similarities.

    Each user contributes a dot-product term to every pair of items they rated. The terms are shuffled once, keyed
    by the item with fewer ratings, and the many pairs with too few common users are dropped there. A term is
    shuffled as two factors, which compress well whereas their product does not: this item's centred rating and
    the other item's raw stars. The other item's mean is corrected for after aggregation.

    Because neighbours need ``min_common`` common users, an item can exclude its ``min_common - 1`` most active
    raters from the join without missing a neighbour. It excludes those with more ratings than all its remaining
    raters combined. Their ratings form its *tail* and are added back to the pairs that the join produces.
    """

    def __init__(self, ratings: DataFrame, min_common: int):
        self._min_common = min_common
        self.items = snapshot(
            ratings.groupBy("item_id").agg(
                count("*").alias("n_ratings"),
                avg("stars").alias("mean"),
                sqrt(var_pop("stars") * count("*")).alias("length"),
            ),
            overall_mean=expr("sum(mean * n_ratings) / sum(n_ratings)"),
        )
        eligible_items = self.items.where(col("n_ratings") >= min_common).where(
            "length > 0"
        )
        centred = lookup(ratings, eligible_items, "item_id", load="n_ratings")
        self.centred = snapshot(
            centred.selectExpr(
                "user_id", "item_id", "stars", "stars - mean AS value", "n_ratings"
            )
        )

    def similarities(self) -> DataFrame:
        """Return ``item_id, neighbour_id, n_common, sim`` for all neighbour pairs, in both directions."""
        pairs = self._dot_products().where(col("n_common") >= self._min_common)
        pairs = adaptive_lookup(
            pairs, self.items.select(b="item_id", length_b="length", mean_b="mean"), "b"
        )
        pairs = pairs.withColumn("dot", expr("dot - sum_a * mean_b")).where("dot > 0")
        return (
            adaptive_lookup(
                pairs, self.items.select(a="item_id", length_a="length"), "a"
            )
            .withColumn(
                "sim", round_score(expr("try_divide(dot, length_a * length_b)"))
            )
            .where("sim > 0")
            .selectExpr(
                "stack(2, a, b, b, a) AS (item_id, neighbour_id)", "n_common", "sim"
            )
        )

    def _dot_products(self) -> DataFrame:
        """Return one ``a, b, n_common, dot, sum_a`` row per item pair that may have enough common users.

        Over those users, ``sum_a`` sums the centred ratings of ``a``, and ``dot`` their products with ``b``'s stars.
        """
        n_terms = zeroifnull(F.sum("load"))
        user_loads = self.centred.grouped("user_id", load=count("*"))
        with_load = snapshot(
            lookup(self.centred, user_loads, "user_id", load="load"), n_terms=n_terms
        )
        work = with_load.grouped("item_id", work=F.sum("load")).select(
            "work", a="item_id"
        )
        left = with_load.select(
            "user_id", "load", a="item_id", value_a="value", n_a="n_ratings"
        )
        right = self.centred.select(
            "user_id", b="item_id", stars_b="stars", n_b="n_ratings"
        )
        tails = snapshot(self._tails(left.frame, work), n_terms=n_terms)

        heads = lookup(
            left, tails.select("user_id", "a"), ["user_id", "a"], "anti"
        ).drop("load")
        heads = adaptive_lookup(
            heads, tails.grouped("a", n_tail=count("*")), "a", "left"
        )
        partitioning = SaltedPartitioning(
            work.frame,
            "a",
            col("work"),
            (with_load.metrics["n_terms"] - tails.metrics["n_terms"]) // 2,
        )
        terms = (
            pair_join(
                left.view(lambda _: heads) if tails.is_small else heads,
                right,
                "user_id",
                partitioning.n_tasks,
            )
            .where("n_a < n_b OR (n_a = n_b AND a < b)")
            .selectExpr("a", "coalesce(n_tail, 0) AS n_tail", "value_a", "stars_b", "b")
        )
        summed = (
            partitioning.deal(terms, by="b")
            .groupBy(*partitioning.keys, "b", "n_tail")
            .agg(
                *map(
                    expr,
                    [
                        "count(*) AS n_common",
                        "sum(value_a * stars_b) AS dot",
                        "sum(value_a) AS sum_a",
                    ],
                )
            )
        )
        pairs = snapshot(
            summed.where(col("n_common") + col("n_tail") >= self._min_common)
        ).frame
        sum_cols = ["n_common", "dot", "sum_a"]
        complete, partial = (
            pairs.where(cond).select("a", "b", *sum_cols)
            for cond in ("n_tail = 0", "n_tail > 0")
        )
        if not tails.n_rows:
            return complete
        tail_terms = lookup(
            adaptive_lookup(partial.select("a", "b"), tails, "a"),
            right,
            ["user_id", "b"],
        )
        by_pair = partial.union(
            tail_terms.selectExpr("a", "b", "1", "value_a * stars_b", "value_a")
        ).groupBy("a", "b")
        return complete.union(by_pair.sum(*sum_cols))

    def _tails(self, ratings: DataFrame, work: Snapshot) -> DataFrame:
        """Return ``user_id, load, a, value_a`` for the ratings to exclude from the self-join.

        An item's ``work`` is the total ``load`` of its raters.
        """
        top_raters = top_k(
            ratings, ["a"], [desc("load"), desc("user_id")], self._min_common - 1
        )
        with_savings = top_raters.withColumn(
            "spared", F.sum("load").over(Window.partitionBy("a"))
        )
        excluded = adaptive_lookup(with_savings, work, "a").where(
            "load > work - spared"
        )
        return excluded.select("user_id", "load", "a", "value_a")


def _find_rated_neighbours(
    wanted: DataFrame, centred: Snapshot, similarities: Snapshot
) -> DataFrame:
    """For each pair in ``wanted``, return the item's neighbours that the user rated, with ``sim`` and ``value``.

    Each pair is joined to the shorter of two lists, the user's items or the item's neighbours, to
    limit join fan-out from very active users and popular items.
    """
    rated = centred.select("user_id", "value", neighbour_id="item_id")
    neighbours = similarities.select("item_id", "neighbour_id", "sim")
    with_user_count = lookup(
        wanted, rated.grouped("user_id", n_rated=count("*")), "user_id"
    )
    with_counts = snapshot(
        lookup(
            with_user_count,
            neighbours.grouped("item_id", n_similar=count("*")),
            "item_id",
        )
    )
    user_items = pair_join(with_counts.where("n_rated <= n_similar"), rated, "user_id")
    item_neighbours = pair_join(
        with_counts.where("n_rated > n_similar"), neighbours, "item_id"
    )
    by_user = _join_candidates(user_items, neighbours, ["item_id", "neighbour_id"])
    return by_user.unionByName(
        _join_candidates(item_neighbours, rated, ["user_id", "neighbour_id"])
    )


def _join_candidates(
    candidates: DataFrame, table: Snapshot, on: list[str]
) -> DataFrame:
    """Inner-join ``candidates`` to ``table``. Candidates far outnumber the ratings, so they set the task count."""
    candidates = candidates.drop("n_rated", "n_similar")
    if table.is_small:
        return lookup(candidates, table, on)
    materialized = snapshot(candidates)
    return lookup(
        materialized,
        table,
        on,
        n_tasks=sizing.tasks_for(candidates.sparkSession, materialized.n_rows),
    )
