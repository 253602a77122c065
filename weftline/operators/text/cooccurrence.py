"""Ordered word co-occurrence within a line.

Operators take ``lines`` with a ``words`` array, as returned by :func:`tokenize_lines`. Any two positions
``i < j`` in a line, at any distance, count as one occurrence of the ordered pair ``(w1, w2)``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    log2,
    posexplode,
    reverse,
    sequence,
    size,
    transform,
    when,
    zeroifnull,
)

from weftline.functions import text
from weftline.functions.arrays import after, elements, fingerprint
from weftline.functions.numbers import lift_at_least, integer_divide
from weftline.plans import sizing
from weftline.plans.joins import lookup
from weftline.plans.ranking import top_k
from weftline.plans.snapshots import Snapshot, as_frame, snapshot

# Lines with more words than this are split into segments and counted in parallel.
SEGMENT_WORDS = 512


def split_lines(texts: DataFrame) -> DataFrame:
    """Explode column ``text`` into one row per ``line``, with a 1-based ``line_no``."""
    exploded = elements(texts, text.lines("text"), "line")
    return exploded.withColumn("line_no", col("index") + 1).drop("text", "index")


def tokenize_lines(raw_lines: DataFrame, letter_initial: bool = True) -> DataFrame:
    """Replace column ``line`` with its ``words``, in order."""
    return raw_lines.withColumn("words", text.words("line", letter_initial)).drop(
        "line"
    )


def generate_word_pairs(lines: DataFrame) -> DataFrame:
    """Return ``w1, w2`` for every pair occurrence. For counting, :func:`compute_pair_counts` is much cheaper."""
    return elements(lines, "words", "w1").select(
        "w1", explode(after("words", col("index"))).alias("w2")
    )


def snapshot_lines(lines: DataFrame) -> Snapshot:
    """Snapshot the deduplicated ``words`` arrays with their ``copies`` count and the ``longest`` and ``n_pairs`` metrics.

    The counting operators accept this in place of ``lines``, so they can share one tokenization pass.
    """
    length = size("words").cast("bigint")
    return snapshot(
        lines.groupBy("words").agg(F.count("*").alias("copies")),
        longest=zeroifnull(F.max(length)),
        n_pairs=zeroifnull(
            F.sum(integer_divide(length * (length - 1), 2) * col("copies"))
        ),
    )


def compute_word_stats(lines: DataFrame | Snapshot) -> DataFrame:
    """Count the ``n_occurrences`` of each ``word`` and the pairs it starts and ends, without generating pairs."""
    index = col("index")
    copies = col("copies") if isinstance(lines, Snapshot) else lit(1)
    return (
        elements(as_frame(lines).withColumn("length", size("words")), "words", "word")
        .groupBy("word")
        .agg(
            F.sum(copies).alias("n_occurrences"),
            F.sum((col("length") - index - 1) * copies).alias("as_first"),
            F.sum(index * copies).alias("as_second"),
        )
    )


def compute_word_marginals(lines: DataFrame | Snapshot) -> DataFrame:
    """Return ``w1, total``: the number of pairs that start with each word, omitting zero counts."""
    return (
        compute_word_stats(lines)
        .where("as_first > 0")
        .select("word", "as_first")
        .toDF("w1", "total")
    )


def compute_pair_counts(
    lines: DataFrame | Snapshot,
    segment_words: int = SEGMENT_WORDS,
    with_lines: bool = True,
) -> DataFrame:
    """Return ``w1, w2, pair_count``. ``with_lines`` adds ``n_lines``, the number of lines containing the pair."""
    partial_counts = compute_partial_pair_counts(lines, segment_words, with_lines)
    return partial_counts.groupBy("w1", "w2").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[2:])
    )


def compute_partial_pair_counts(
    lines: DataFrame | Snapshot,
    segment_words: int = SEGMENT_WORDS,
    with_lines: bool = False,
) -> DataFrame:
    """Return partial counts that sum to :func:`compute_pair_counts`, for aggregates that need no per-pair total."""
    line_snapshot = lines if isinstance(lines, Snapshot) else snapshot_lines(lines)
    generate_pairs = _pairs_with_line_counts if with_lines else _pair_occurrences
    if line_snapshot.metrics["longest"] <= segment_words:
        return generate_pairs(line_snapshot.spread())
    is_short = size("words") <= segment_words
    short_pairs = generate_pairs(line_snapshot.spread().where(is_short))
    return short_pairs.union(
        _long_line_pair_counts(
            line_snapshot.frame.where(~is_short), segment_words
        ).select(short_pairs.columns)
    )


def relative_frequency(lines: DataFrame) -> DataFrame:
    """Return ``w1, w2, pair_count, rel_freq``: each pair's frequency among all pairs with the same ``w1``."""
    line_snapshot = snapshot_lines(lines)
    return divide_by_marginals(
        compute_pair_counts(line_snapshot, with_lines=False),
        compute_word_marginals(line_snapshot),
    )


def divide_by_marginals(counts: DataFrame, marginals: DataFrame) -> DataFrame:
    """Derive :func:`relative_frequency` from :func:`compute_pair_counts` and :func:`compute_word_marginals`."""
    pairs = lookup(
        counts.select("w1", "w2", "pair_count"), marginals, "w1", load="total"
    )
    return pairs.select(
        "w1", "w2", "pair_count", (col("pair_count") / col("total")).alias("rel_freq")
    )


def sort_followers(frequencies: DataFrame) -> DataFrame:
    """Sort by ``w1``, then by descending relative frequency."""
    return frequencies.orderBy("w1", desc("rel_freq"), "w2")


def top_followers(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return ``w1, rank, w2, rel_freq, cum_freq`` for the ``k`` most frequent followers of each word."""
    line_snapshot = snapshot_lines(lines)
    top_pairs = top_k(
        compute_pair_counts(line_snapshot, with_lines=False),
        ["w1"],
        [desc("pair_count"), "w2"],
        k,
    )
    cumulative_counts = top_pairs.withColumn(
        "covered", F.sum("pair_count").over(Window.partitionBy("w1").orderBy("rank"))
    )
    return lookup(
        cumulative_counts, compute_word_marginals(line_snapshot), "w1"
    ).select(
        "w1",
        "rank",
        "w2",
        (col("pair_count") / col("total")).alias("rel_freq"),
        (col("covered") / col("total")).alias("cum_freq"),
    )


def word_association(
    lines: DataFrame, min_count: int = 5, min_lift: int = 2
) -> DataFrame:
    """Return ``w1, w2, pair_count, pmi`` for pairs at least ``min_lift`` times as frequent as expected by chance."""
    line_snapshot = snapshot_lines(lines)
    total = line_snapshot.metrics["n_pairs"]
    word_stats = snapshot(
        compute_word_stats(line_snapshot).where(
            greatest("as_first", "as_second") >= min_count
        )
    )
    count = col("pair_count")
    w1_total = col("as_first")
    w2_total = col("as_second")
    pairs = compute_pair_counts(line_snapshot, with_lines=False).where(
        count >= min_count
    )
    pairs = lookup(
        pairs, word_stats.select("as_first", w1="word"), "w1", load="as_first"
    )
    pairs = lookup(
        pairs, word_stats.select("as_second", w2="word"), "w2", load="as_second"
    )
    pmi = log2(count * float(total) / (w1_total.cast("double") * w2_total))
    associated = pairs.where(lift_at_least(count, w1_total, w2_total, total, min_lift))
    return associated.select("w1", "w2", count, pmi.alias("pmi"))


def window_cooccurrence(lines: DataFrame, max_distance: int = 5) -> DataFrame:
    """Return ``w1, w2, pair_count, weight`` for unordered pairs within ``max_distance``, weighted by 1 / distance."""
    window_pairs = elements(lines, "words", "word").select(
        "word",
        posexplode(F.slice("words", col("index") + 2, max_distance)).alias(
            "gap", "other"
        ),
    )
    return window_pairs.groupBy(
        least("word", "other").alias("w1"), greatest("word", "other").alias("w2")
    ).agg(F.count("*").alias("pair_count"), F.sum(1 / (col("gap") + 1)).alias("weight"))


def _pair_occurrences(lines: DataFrame) -> DataFrame:
    following_word = explode(after("words", col("index"))).alias("w2")
    return elements(lines, "words", "w1").select(
        "w1", following_word, col("copies").alias("pair_count")
    )


def _pairs_with_line_counts(lines: DataFrame) -> DataFrame:
    """Return one row per occurrence. Only the first ``w1`` paired with the last ``w2`` contributes to ``n_lines``."""
    with_reversed = lines.withColumn("backwards", reverse("words"))
    is_last = transform(
        "words", lambda word, i: array_position("backwards", word) + i == size("words")
    )
    w1_rows = elements(with_reversed.withColumn("is_last", is_last), "words", "w1")
    w1_rows = w1_rows.withColumn(
        "is_first", array_position("words", col("w1")) == col("index") + 1
    )
    pairs = w1_rows.select(
        "*", posexplode(after("words", col("index"))).alias("gap", "w2")
    )
    should_count_line = col("is_first") & get("is_last", col("index") + col("gap") + 1)
    n_lines = when(should_count_line, col("copies")).otherwise(0)
    return pairs.select(
        "w1", "w2", col("copies").alias("pair_count"), n_lines.alias("n_lines")
    )


def _long_line_pair_counts(lines: DataFrame, segment_words: int) -> DataFrame:
    """Return one row per distinct line and pair, in O(length * vocabulary) instead of O(length ** 2).

    Pairs within a segment are enumerated. Pairs across segments are derived from the aggregated
    word counts of all later segments.
    """
    num_partitions = sizing.parallelism(lines.sparkSession)
    distinct_lines = (
        lines.groupBy("words")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("line", fingerprint("words"))
    )
    segment_starts = elements(
        distinct_lines, sequence(lit(1), size("words"), lit(segment_words)), "start"
    )
    segments = snapshot(
        segment_starts.select(
            "line",
            "copies",
            col("index").alias("segment"),
            F.slice("words", "start", segment_words).alias("words"),
        ).repartition(num_partitions, "line", "segment")
    )
    intra_segment_pairs = elements(segments.frame, "words", "w1").select(
        "line",
        "copies",
        "w1",
        explode(after("words", col("index"))).alias("w2"),
        lit(1).alias("n"),
    )
    cross_segment_pairs = lookup(
        _counts_in_later_segments(segments.frame), segments, ["line", "segment"]
    ).select("line", "copies", explode("words").alias("w1"), "w2", "n")
    return (
        intra_segment_pairs.unionByName(cross_segment_pairs)
        .groupBy("line", "copies", "w1", "w2")
        .agg((F.sum("n") * col("copies")).alias("pair_count"))
        .select("w1", "w2", "pair_count", col("copies").alias("n_lines"))
    )


def _counts_in_later_segments(segments: DataFrame) -> DataFrame:
    """Return ``line, segment, w2, n``: how often each word occurs after a segment, omitting zero counts."""
    segment_counts = (
        elements(segments, "words", "w2").groupBy("line", "w2", "segment").count()
    )
    repartitioned = segment_counts.repartition(
        sizing.parallelism(segments.sparkSession), "line", "w2"
    )
    desc_window = Window.partitionBy("line", "w2").orderBy(desc("segment"))
    suffix_sums = repartitioned.withColumns(
        {
            "n": F.sum("count").over(desc_window),
            "since": lead("segment", 1, 0).over(desc_window),
        }
    )
    return suffix_sums.where("segment > 0").select(
        "line",
        explode(sequence("since", col("segment") - 1)).alias("segment"),
        "w2",
        "n",
    )
