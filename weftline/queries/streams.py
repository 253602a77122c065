"""Queries that backfill a streaming job from a table's history and return its final state."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from weftline.plans.snapshots import scratch_folder
from weftline.queries.inputs import read_collections, edges
from weftline.sources.tables import read_table
from weftline.streaming.answers import UnansweredEdges
from weftline.streaming.backfill import backfill
from weftline.streaming.graph import CycleAlerts, EdgeTableUpdates, RecentCounts
from weftline.streaming.predecessors import EdgePredecessors
from weftline.streaming.ratings import RecommendationUpdates
from weftline.streaming.sessions import RatingSessions
from weftline.streaming.sets import MembershipFlags, WindowedSimilarityJoin
from weftline.streaming.silences import ItemInactivityAlerts
from weftline.streaming.text import (
    IndexUpdates,
    LineSample,
    RelativeFrequencyUpdates,
    TrendingWords,
    VocabularyGrowth,
)
from weftline.streaming.windows import RatingWindowAggregator


def stream_index_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the TF-IDF index from a stream of documents."""
    return backfill(
        IndexUpdates(spark, _new_store_path(spark)),
        read_table(spark, folder, "corpus_docs", spread=True),
    )


def stream_relative_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute word pair counts and relative frequencies over a stream of lines that may contain duplicates."""
    return backfill(
        RelativeFrequencyUpdates(spark, _new_store_path(spark)),
        read_table(spark, folder, "text_lines"),
    )


def stream_trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find words whose daily count at least triples, in a stream with late and duplicate lines."""
    return backfill(
        TrendingWords(spark, _new_store_path(spark)),
        read_table(spark, folder, "text_lines"),
    )


def stream_vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily and cumulative distinct term counts of a stream of documents."""
    return backfill(
        VocabularyGrowth(spark, _new_store_path(spark)),
        read_table(spark, folder, "corpus_docs", spread=True),
    )


def stream_line_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a uniform sample of 200 lines from the stream."""
    return backfill(
        LineSample(spark, _new_store_path(spark), size=200),
        read_table(spark, folder, "text_lines"),
    )


def stream_edge_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct edges in a stream of edge events, with their first and last event times."""
    return backfill(
        EdgeTableUpdates(spark, _new_store_path(spark)), edges(spark, folder)
    )


def stream_cycle_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert for each three-vertex cycle completed by a new edge."""
    alerts = backfill(
        CycleAlerts(spark, _new_store_path(spark), k=3), edges(spark, folder)
    )
    return alerts.selectExpr(
        "cycle[0] AS v1", "cycle[1] AS v2", "cycle[2] AS v3", "closed_at"
    )


def stream_recent_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of events each vertex received in the last 1, 7 and 14 days."""
    return backfill(RecentCounts(spark, _new_store_path(spark)), edges(spark, folder))


def stream_similarity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join similar left and right records that arrived within two days of each other."""
    return backfill(
        WindowedSimilarityJoin(spark, _new_store_path(spark), threshold=0.5),
        *read_collections(spark, folder)
    )


def stream_membership_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each streamed right id has a set that is probably in the left collection."""
    reference_sets, incoming_sets = read_collections(spark, folder)
    job = MembershipFlags(spark, _new_store_path(spark))
    job.summarise(reference_sets)
    return backfill(job, incoming_sets).withColumnRenamed("id", "record_id")


def stream_recommendation_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten recommendations per user from a model updated with each batch of ratings."""
    return backfill(
        RecommendationUpdates(spark, _new_store_path(spark), k=10),
        read_table(spark, folder, "user_ratings"),
    )


def stream_rating_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's ratings with a maximum gap of 30 minutes, merging sessions bridged by a late rating."""
    return backfill(
        RatingSessions(spark, _new_store_path(spark)),
        read_table(spark, folder, "user_ratings"),
    )


def stream_unanswered_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edge events with no reverse edge within 24 hours, each reported once."""
    return backfill(
        UnansweredEdges(spark, _new_store_path(spark)), edges(spark, folder)
    )


def stream_silent_items(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one inactivity alert whenever an item goes two days without a rating, even if it is never rated again."""
    return backfill(
        ItemInactivityAlerts(spark, _new_store_path(spark)),
        read_table(spark, folder, "user_ratings"),
    )


def stream_edge_predecessors(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each edge event to the latest earlier event into its source, even if they arrive out of order."""
    return backfill(
        EdgePredecessors(spark, _new_store_path(spark)), edges(spark, folder)
    )


def stream_rating_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each item's ratings over seven-day sliding windows ending at midnight, handling late ratings."""
    job = RatingWindowAggregator(spark, _new_store_path(spark), pane=timedelta(days=1))
    backfill(job, read_table(spark, folder, "user_ratings"))
    return job.windows(timedelta(days=7), slide=timedelta(days=1))


def _new_store_path(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream").path
