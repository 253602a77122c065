"""Word n-grams. Operators take ``lines`` with a ``words`` array."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    lit,
    struct,
    when,
)

from weftline.functions.arrays import elements
from weftline.functions.numbers import lift_at_least
from weftline.operators.sets.grouped import find_similar_groups
from weftline.plans.joins import lookup
from weftline.plans.snapshots import snapshot


def preceding_context(length: int) -> Column:
    """Return the ``length`` words before position ``index``, joined by spaces, or null if there are too few."""
    index = col("index")
    return when(
        index >= length,
        concat_ws(
            " ", *(get("words", index - offset) for offset in range(length, 0, -1))
        ),
    )


def ngram_counts(lines: DataFrame, orders: Iterable[int]) -> DataFrame:
    """Return ``n, context, word, n_occurrences`` for the n-grams of each length in ``orders``."""
    contexts = array(
        *(
            struct(lit(n).alias("n"), preceding_context(n - 1).alias("context"))
            for n in orders
        )
    )
    ngrams = (
        elements(lines, "words", "word")
        .select(inline(contexts), "word")
        .where("context IS NOT NULL")
    )
    return ngrams.groupBy("n", "context", "word").agg(
        F.count("*").alias("n_occurrences")
    )


def ngram_frequencies(
    lines: DataFrame, max_order: int = 3, min_count: int = 2
) -> DataFrame:
    """Return n-grams occurring at least ``min_count`` times, with ``rel_freq`` among all n-grams of the same context."""
    counts = snapshot(ngram_counts(lines, range(1, max_order + 1)))
    is_frequent = col("n_occurrences") >= min_count
    totals = counts.grouped(
        "context", total=F.sum("n_occurrences"), n_listed=count_if(is_frequent)
    )
    return lookup(
        counts.where(is_frequent),
        totals.where("n_listed > 0"),
        "context",
        load="n_listed",
    ).select(
        "n",
        "context",
        "word",
        "n_occurrences",
        (col("n_occurrences") / col("total")).alias("rel_freq"),
    )


def similar_words(
    lines: DataFrame, threshold: float = 0.5, min_count: int = 2, min_lift: int = 8
) -> DataFrame:
    """Return ``word_a, word_b, n_shared, sim`` for words with similar sets of collocates.

    A collocate directly follows a word at least ``min_count`` times, with a lift of at least
    ``min_lift``. Words with fewer than two collocates are not compared.
    """
    count = col("n_occurrences")
    bigrams = snapshot(ngram_counts(lines, [2]).drop("n"), total=F.sum(count))
    frequent_bigrams = bigrams.frame.where(count >= min_count)
    for join_key in ("context", "word"):
        marginals = bigrams.grouped(join_key, **{f"{join_key}_total": F.sum(count)})
        frequent_bigrams = lookup(
            frequent_bigrams, marginals, join_key, load=f"{join_key}_total"
        )
    total = bigrams.metrics["total"] or 0
    collocations = frequent_bigrams.where(
        lift_at_least(count, col("context_total"), col("word_total"), total, min_lift)
    )
    pairs = find_similar_groups(
        snapshot(collocations).select(id="context", token="word").frame,
        threshold,
        min_size=2,
    )
    return pairs.toDF("word_a", "word_b", "n_shared", "sim")
