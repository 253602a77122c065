"""Mine hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Vectors are quantised, so scores are integers and the result is exact. Each shard of the table becomes a cover
tree. A first search of all trees finds the positives of every anchor. Each positive then sets a window of
scores, and a second search finds the best rows within every window.

How much a tree saves depends on the data. It skips whole clusters, but where vectors are spread evenly over
many dimensions no bound can rule anything out, and every leaf is verified.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    pmod,
    transform,
)

from weftline.functions.numbers import integer_divide
from weftline.llm import vector_shards
from weftline.llm.cover_trees import TREE_ARRAYS, CoverTreeSearch, grow_tree
from weftline.llm.keys import join_findings
from weftline.llm.leaders import TopKMatches
from weftline.llm.vector_shards import BLOCK_VALUES, SHARD_VALUES, Arrays
from weftline.plans.ranking import top_k
from weftline.plans.snapshots import Snapshot, snapshot

# No score is this large, since no squared norm is.
_BEYOND_SCORES = 2**62
_MATCHES = pa.schema(
    dict.fromkeys(
        ["vec_id", "positive_id", "positive_score", "match", "score"], pa.int64()
    )
)


@dataclass(frozen=True)
class MiningConfig:
    """How many positives an anchor gets, and how many negatives each of those, within what percentages of its score.

    A component ``x`` counts as ``floor(scale * x)``.
    """

    n_positives: int = 5
    n_negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.n_positives, self.n_negatives, self.scale) < 1
            or not 0 <= self.low_percent <= self.high_percent
        ):
            raise ValueError(
                f"positive counts and rising percentages are needed, not {self}"
            )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    shard_values: int = SHARD_VALUES,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``vec_id, embedding, label``.

    The anchors are the rows that meet ``is_anchor``. Other rows are ordered by their inner product with the
    anchor, highest first, ties by id. Its positives are the first of its own integer label. A positive's
    negatives are the first of other labels in its window, ranked from 1. There are fewer of either where
    fewer exist. So a positive with a negative score has no rows, unless the two percentages are equal.

    A row takes no part if its id, label or vector is null, if the vector is empty or has a null or non-finite
    component, or if its quantised norm comes near 2^31, so that a score might not fit 64 bits. Zero vectors do take
    part. Vectors of different lengths never meet. Of rows that share an id, the one whose vector and label sort
    first stands for all. Other columns are ignored, and an empty table gives no rows.
    """
    rows = _quantise_embeddings(embeddings, is_anchor, mining.scale)
    trees = snapshot(
        vector_shards.build_shards(rows, grow_tree, TREE_ARRAYS, shard_values)
    ).frame
    anchors = rows.where("is_anchor").select("vec_id", "vector", "label")

    def best_within(
        windows: DataFrame, k: int, low: Column, high: Column, wants_same: bool
    ) -> DataFrame:
        wishes = {"low": low, "high": high, "wants_same": lit(wants_same)}
        bounded = vector_shards.measured(windows.withColumns(wishes))
        best = partial(
            top_k, keys=["vec_id", "positive_id"], order=[desc("score"), "match"], k=k
        )
        return vector_shards.search_shards(
            trees, bounded, partial(_search, k), _MATCHES, best, block_values
        )

    unpaired = anchors.frame.withColumns(
        {"positive_id": col("vec_id"), "positive_score": lit(_BEYOND_SCORES)}
    )
    positives = best_within(
        unpaired, mining.n_positives, lit(-_BEYOND_SCORES), lit(_BEYOND_SCORES), True
    )
    pairs = positives.selectExpr(
        "vec_id", "match AS positive_id", "score AS positive_score"
    )
    low = -_score_threshold(-mining.low_percent)
    high = _score_threshold(mining.high_percent)
    negatives = best_within(
        join_findings(pairs, anchors, on=["vec_id"]),
        mining.n_negatives,
        low,
        high,
        False,
    )
    mined = negatives.select(
        "vec_id", "positive_id", "rank", "match", "positive_score", "score"
    )
    return mined.toDF(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> Snapshot:
    marks = col("label").cast("bigint").alias("label"), is_anchor.eqNullSafe(
        True
    ).alias("is_anchor")
    rows = vector_shards.filter_finite_vectors(embeddings, *marks)
    squared_norm = aggregate(
        "vector", lit(0.0), lambda total, x: total + F.pow(F.abs(x) * scale + 1, 2)
    )
    quantised = transform("vector", lambda x: floor(x * scale))
    return vector_shards.deduplicate_by_id(
        rows.where(squared_norm < _BEYOND_SCORES).withColumn("vector", quantised)
    )


def _score_threshold(percent: int) -> Column:
    """``floor(positive_score * percent / 100)``, exactly, but no further from zero than any score can be."""
    product = col("positive_score").cast("decimal(20)") * percent
    limit = lit(_BEYOND_SCORES).cast("decimal(20)") * 100
    return integer_divide(
        greatest(least(product - pmod(product, lit(100)), limit), -limit), 100
    )


def _search(k: int, windows: Arrays, trees: Iterator[Arrays]) -> Arrays:
    leaders = TopKMatches(len(windows["vec_id"]), k)
    for tree in trees:
        CoverTreeSearch(tree, windows, leaders).run()
    window, score, match = leaders.found()
    return {name: windows[name][window] for name in _MATCHES.names[:3]} | {
        "match": match,
        "score": score,
    }
