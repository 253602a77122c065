"""Queries that validate input or incrementally update stored tables."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weftline.functions.arrays import join_as_string
from weftline.jobs import index_history
from weftline.jobs.arrival_delays import ArrivalDelays, exact_daily_delays
from weftline.jobs.batches import arrival_period
from weftline.jobs.cycle_table import CycleTable
from weftline.jobs.editable_index import EditableIndex
from weftline.jobs.index_changes import publish_changes
from weftline.jobs.similar_pairs_table import SimilarPairsTable
from weftline.jobs.validation import build_line_report, publish_json_profile
from weftline.plans.snapshots import scratch_folder
from weftline.queries.inputs import HISTORY_END, read_collections, edges
from weftline.sources.tables import read_table

_N_BATCHES = 2


def input_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid and invalid lines by input file and validation status."""
    tables = {"docs": "doc_files", "edges": "edge_files", "sets": "set_files"}
    reports = (
        build_line_report(read_table(spark, folder, name), kind)
        for kind, name in tables.items()
    )
    return reduce(DataFrame.union, reports)


def event_props_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the paths and value types in the events' JSON properties. Malformed rows go to a quarantine table."""
    events = read_table(spark, folder, "events", spread=True)
    return publish_json_profile(
        events, "props", scratch_folder(spark, "profile").path
    ).paths


def approx_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate edge arrival delay percentiles over trailing 1, 7 and 28-day windows from daily summaries."""
    return _build_edge_delays(spark, folder).trailing(
        window_days=(1, 7, 28), percentiles=(50, 90, 95, 99)
    )


def approx_watermark_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the fraction of edge events a stream would accept with watermark delays of one minute to three days."""
    watermark_delays = [
        timedelta(minutes=minutes)
        for minutes in (1, 10, 60, 6 * 60, 24 * 60, 48 * 60, 72 * 60)
    ]
    return _build_edge_delays(spark, folder).coverage(watermark_delays)


def exact_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily percentiles of edge arrival delay, for reports that cannot use estimates."""
    return exact_daily_delays(edges(spark, folder), percentiles=(50, 90, 95, 99))


def index_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the postings added and removed by ``doc_edits``, validated against the full index."""
    docs = read_table(spark, folder, "corpus_docs", spread=True)
    edits = read_table(spark, folder, "doc_edits")
    return publish_changes(docs, edits, scratch_folder(spark, "changes").path)


def document_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document version with its validity interval, for point-in-time reconstruction of the corpus."""
    docs = read_table(spark, folder, "corpus_docs", spread=True)
    edits = read_table(spark, folder, "doc_edits")
    return index_history.build_version_history(docs, edits)


def document_frequency_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of each term's document frequency across edits, to explain changes in its weights."""
    return index_history.document_frequency_changes(document_versions(spark, folder))


def index_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build a stored index of ``corpus_docs``, merge ``doc_edits`` into it and return its postings."""
    index = EditableIndex(spark, scratch_folder(spark, "index").path)
    index.build(read_table(spark, folder, "corpus_docs", spread=True))
    edits = read_table(spark, folder, "doc_edits")
    period = arrival_period([edits], _N_BATCHES)
    for batch_id in range(_N_BATCHES):
        index.apply(edits.where(period == batch_id), batch=str(batch_id))
    return index.postings().select("term", "doc_id", "tf", "weight")


def cycle_table_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four-vertex sets that form a cycle for the first time once newly arrived edges are merged."""
    cycle_table = CycleTable(spark, scratch_folder(spark, "cycles").path, k=4)
    graph = edges(spark, folder)
    is_old = col("arrived_at") < HISTORY_END
    cycle_table.merge(graph.where(is_old), batch="old")
    cycle_table.merge(graph.where(~is_old), batch="new")
    return cycle_table.first_closed_by("new").withColumn(
        "vertices", join_as_string("vertices")
    )


def similar_pairs_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all record versions in batches and return the stored similar pairs."""
    pairs_table = SimilarPairsTable(
        spark, scratch_folder(spark, "pairs").path, threshold=0.5
    )
    r, s = read_collections(spark, folder)
    period = arrival_period([r, s], _N_BATCHES)
    for batch_id in range(_N_BATCHES):
        pairs_table.apply(
            r.where(period == batch_id),
            s.where(period == batch_id),
            batch=str(batch_id),
        )
    return pairs_table.pairs()


def _build_edge_delays(spark: SparkSession, folder: str) -> ArrivalDelays:
    delays = ArrivalDelays(spark, scratch_folder(spark, "delays").path)
    delays.add(edges(spark, folder), batch="history")
    return delays
