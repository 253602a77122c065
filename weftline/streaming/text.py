"""Streaming jobs on documents and on lines of text."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    posexplode_outer,
    unix_date,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from weftline.functions.arrays import elements
from weftline.functions.sketches import distinct_estimate
from weftline.functions.times import to_micros, utc_day
from weftline.jobs.maintained import sum_by_key
from weftline.operators.text import cooccurrence, index
from weftline.plans.joins import lookup
from weftline.plans.snapshots import Snapshot, snapshot
from weftline.sources.store import Transaction, Version
from weftline.streaming.job import StreamJob


class IndexUpdates(StreamJob):
    """Maintain a TF-IDF index over a stream of ``doc_id, text``; a repeated id appends to its document.

    Only counts are stored. Weights are computed at read time, since every new row changes all weights.
    """

    schemas = {"postings": "term string, doc_id bigint, tf bigint, n_records bigint"}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("doc_id", "text")

    def merge(self, batch: Snapshot, transaction: Transaction) -> None:
        counts = index.posting_counts(index.tokenize(batch.frame))
        self._append(transaction, "postings", counts.sortWithinPartitions("term"))
        transaction.properties["n_docs"] = (
            transaction.properties.get("n_docs", 0) + batch.n_rows
        )

    def fold(self, name: str, rows: DataFrame, version: Version) -> DataFrame:
        return sum_by_key(rows, "term", "doc_id")

    def result(self, terms: Sequence[str] | None = None) -> DataFrame:
        """Return ``term, doc_id, tf, df, weight``, optionally filtered to ``terms``."""
        version = self.store.latest()
        counts = self.read("postings", version)
        filtered_counts = (
            counts if terms is None else counts.where(col("term").isin(list(terms)))
        )
        return index.compute_tf_idf_weights(
            filtered_counts, version.properties.get("n_docs", 0)
        )


class RelativeFrequencyUpdates(StreamJob):
    """Maintain word pair counts over a stream of ``line_id, line``, deduplicated by ``line_id``.

    A duplicate may arrive at any time, so seen ids are kept in the state store without a watermark.
    """

    schemas = {"pairs": "w1 string, w2 string, pair_count bigint"}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("line_id", "line").dropDuplicates(["line_id"])

    def merge(self, batch: Snapshot, transaction: Transaction) -> None:
        lines = cooccurrence.tokenize_lines(batch.frame)
        self._append(
            transaction,
            "pairs",
            cooccurrence.compute_pair_counts(lines, with_lines=False),
        )

    def fold(self, name: str, rows: DataFrame, version: Version) -> DataFrame:
        return sum_by_key(rows, "w1", "w2")

    def result(self) -> DataFrame:
        """Return ``w1, w2, pair_count, rel_freq`` for each word pair."""
        version = self.store.latest()
        marginals = (
            version.read("pairs").groupBy("w1").agg(F.sum("pair_count").alias("total"))
        )
        return cooccurrence.divide_by_marginals(self.read("pairs", version), marginals)


class TrendingWords(StreamJob):
    """Maintain daily word counts over a stream of lines and detect day-over-day spikes.

    Lateness is determined from a row's ``written_at`` and ``arrived_at``, not from a watermark, so results do not
    depend on micro-batch boundaries. Late and undated lines are quarantined in the ``set_aside`` table.

    Seen ids never expire, so a source may lag the others by any length of time. A redelivered row keeps its
    original ``arrived_at``. The ids are therefore stored sorted by arrival time, and each batch is deduplicated
    against only the ids in its own arrival time range.
    """

    schemas = {
        "daily_counts": "day date, word string, n bigint",
        "set_aside": "line_id bigint, line string, written_at timestamp, arrived_at timestamp, reason string",
        # ``arrival`` is in microseconds, since Spark's Parquet timestamps have no statistics for data skipping.
        "seen": "line_id bigint, arrival bigint",
    }

    def __init__(
        self, spark: SparkSession, root: str, max_delay: timedelta = timedelta(hours=24)
    ):
        super().__init__(spark, root, max_delay=max_delay.total_seconds())
        self.max_delay = max_delay

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("line_id", "line", "written_at", "arrived_at")

    def merge(self, batch: Snapshot, transaction: Transaction) -> None:
        arrival = unix_micros("arrived_at")
        min_arrival, max_arrival = batch.frame.agg(
            F.min(arrival), F.max(arrival)
        ).first()
        seen_ids = (
            transaction.table("seen")
            .where(col("arrival").between(min_arrival, max_arrival))
            .select("line_id")
        )
        delay = arrival - unix_micros("written_at")
        reason = when(col("written_at").isNull(), "undated").when(
            delay > to_micros(self.max_delay), "late"
        )
        lines = snapshot(
            lookup(batch, seen_ids, "line_id", "anti")
            .distinct()
            .withColumn("reason", reason)
        ).frame

        words = elements(
            cooccurrence.tokenize_lines(lines.where("reason IS NULL")), "words", "word"
        )
        counts = words.groupBy(utc_day("written_at").alias("day"), "word").agg(
            count("*").alias("n")
        )
        self._append(transaction, "daily_counts", counts)
        self._append(transaction, "set_aside", lines.where("reason IS NOT NULL"))
        self._append(
            transaction,
            "seen",
            self.fold("seen", lines.withColumn("arrival", arrival), transaction),
        )

    def fold(self, name: str, rows: DataFrame, version: Version) -> DataFrame:
        if name == "seen":
            return rows.select("line_id", "arrival").sortWithinPartitions("arrival")
        return sum_by_key(rows, "day", "word") if name == "daily_counts" else rows

    def result(self, min_count: int = 5, min_growth: int = 3) -> DataFrame:
        """Return ``day, word, n_today, n_before`` for trending words.

        A word is trending if its daily count is at least ``min_count`` and at least ``min_growth`` times
        its count on the previous day.
        """
        prev_day_window = (
            Window.partitionBy("word").orderBy(unix_date("day")).rangeBetween(-1, -1)
        )
        counts = self.read("daily_counts").select(
            "day",
            "word",
            col("n").alias("n_today"),
            zeroifnull(F.sum("n").over(prev_day_window)).alias("n_before"),
        )
        return counts.where(
            col("n_today") >= greatest(lit(min_count), col("n_before") * min_growth)
        )


class VocabularyGrowth(StreamJob):
    """Estimate daily and cumulative distinct term counts over a stream of documents.

    Each day is stored as one HyperLogLog sketch of ``2 ** precision`` registers, so no terms are retained, and
    late or duplicate rows merge into the sketch. Rows without ``posted_at`` are ignored.
    """

    schemas = {"days": "day date, n_docs bigint, sketch binary"}

    def __init__(self, spark: SparkSession, root: str, precision: int = 14):
        super().__init__(spark, root, precision=precision)
        self.precision = precision

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where("posted_at IS NOT NULL").select(
            utc_day("posted_at").alias("day"), "text"
        )

    def merge(self, batch: Snapshot, transaction: Transaction) -> None:
        terms = index.tokenize(batch.frame).select(
            "day", posexplode_outer("terms").alias("place", "term")
        )
        n_docs = count_if(zeroifnull("place") == 0).alias("n_docs")
        daily_sketches = terms.groupBy("day").agg(
            n_docs, hll_sketch_agg("term", self.precision).alias("sketch")
        )
        self._append(transaction, "days", daily_sketches)

    def fold(self, name: str, rows: DataFrame, version: Version) -> DataFrame:
        return rows.groupBy("day").agg(
            F.sum("n_docs").alias("n_docs"), hll_union_agg("sketch").alias("sketch")
        )

    def result(self) -> DataFrame:
        """Return ``day, n_docs, day_terms, terms_so_far`` for each day."""
        sketches = self.read("days").withColumn(
            "so_far", hll_union_agg("sketch").over(Window.orderBy("day"))
        )
        estimates = sketches.select(
            "day", "n_docs", distinct_estimate("sketch"), distinct_estimate("so_far")
        )
        return estimates.toDF("day", "n_docs", "day_terms", "terms_so_far")


class LineSample(StreamJob):
    """Maintain a uniform sample of ``size`` distinct lines from a stream of unknown length.

    Uses bottom-k sampling, which keeps the ids with the smallest hashes. Unlike reservoir sampling, it is
    not biased by duplicates and selects the same lines regardless of arrival order.
    """

    schemas = {"sample": "line_id bigint, line string"}

    def __init__(self, spark: SparkSession, root: str, size: int = 200, seed: int = 0):
        super().__init__(spark, root, size=size, seed=seed)
        self.size = size
        self._ticket = xxhash64(lit(seed), "line_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("line_id", "line")

    def merge(self, batch: Snapshot, transaction: Transaction) -> None:
        current_sample = transaction.table("sample")
        candidates = batch.frame
        if current_sample.n_rows == self.size:
            candidates = candidates.where(
                self._ticket < transaction.properties["highest_ticket"]
            )
        sample = (
            current_sample.frame.union(candidates)
            .distinct()
            .orderBy(self._ticket)
            .limit(self.size)
        )
        transaction.properties.update(
            transaction.replace(
                "sample", sample, highest_ticket=F.max(self._ticket)
            ).metrics
        )

    def result(self) -> DataFrame:
        """Return ``line_id, line`` for the sampled lines."""
        return self.read("sample")
