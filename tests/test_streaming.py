"""Tests for streaming jobs: restart recovery, deduplication, and sketch error and size bounds."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import unix_seconds

from tests import brute_force
from tests.helpers import SETS_SCHEMA, at, frame, rows
from weftline import cli
from weftline.operators.ratings.history import get_latest_ratings
from weftline.sources.tables import SCHEMAS
from weftline.streaming.backfill import backfill
from weftline.streaming.graph import CycleAlerts, EdgeTableUpdates, RecentCounts
from weftline.streaming.ratings import RecommendationUpdates
from weftline.streaming.sets import MembershipFlags, WindowedSimilarityJoin
from weftline.streaming.text import (
    IndexUpdates,
    LineSample,
    RelativeFrequencyUpdates,
    TrendingWords,
    VocabularyGrowth,
)

LINES_SCHEMA = SCHEMAS["text_lines"]
EVENTS_SCHEMA = SCHEMAS["graph_edges"]
RECORDS_SCHEMA = f"{SETS_SCHEMA}, arrived_at timestamp"


def feed(job, batch_id, *batches):
    job.apply(job.prepare(*batches), batch_id)


class FailsBeforeCommit(RelativeFrequencyUpdates):
    def merge(self, batch, transaction):
        super().merge(batch, transaction)
        if transaction.number == 2:
            raise OSError("stopped for the test")


class FailsAfterCommit(RelativeFrequencyUpdates):
    def apply(self, batch_df, batch_id):
        super().apply(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("stopped for the test")


@pytest.mark.parametrize("stopping", [FailsBeforeCommit, FailsAfterCommit])
def test_restart_processes_rows_exactly_once(spark, tmp_path, stopping):
    events = [
        (1, "a b", 0),
        (2, "a c", 15),
        (1, "a b", 15),
        (2, "a c", 29),
        (3, "a b", 29),
    ]
    history_df = frame(
        spark,
        [(line_id, None, line, None, at(hour)) for line_id, line, hour in events],
        LINES_SCHEMA,
    )
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        backfill(stopping(spark, str(tmp_path)), history_df)
    result_df = backfill(RelativeFrequencyUpdates(spark, str(tmp_path)), history_df)
    assert rows(result_df) == [("a", "b", 2, 2 / 3), ("a", "c", 1, 1 / 3)]


def test_stream_ingests_new_files_from_landing_directory(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    store_dir = str(tmp_path / "store")
    for text, expected in [
        ("a", [("a", 1, 1, 1)]),
        ("a b", [("a", 1, 2, 2), ("b", 1, 1, 1)]),
    ]:
        frame(spark, [(1, text)], SCHEMAS["corpus_docs"]).write.mode("append").parquet(
            landing_dir
        )
        assert cli.main(["stream", "index", store_dir, landing_dir]) == 0
        assert rows(IndexUpdates(spark, store_dir).result().drop("weight")) == expected


def test_trending_words_quarantines_late_and_undated_rows(spark, tmp_path):
    late = (3, "b b", at(30), at(54.1))
    undated = (4, "b", None, at(9))
    lines = [(1, "a b", at(1), at(1)), (2, "a a a b b", at(30), at(54)), late, undated]
    job = TrendingWords(spark, str(tmp_path))
    feed(
        job,
        0,
        frame(
            spark,
            [(line_id, None, *rest) for line_id, *rest in lines * 2],
            LINES_SCHEMA,
        ),
    )
    assert rows(job.result(min_count=2)) == [(date(2025, 3, 2), "a", 3, 1)]
    assert rows(job.read("set_aside").select("line_id", "reason")) == [
        (3, "late"),
        (4, "undated"),
    ]


@pytest.mark.parametrize("batches", [[[0, 1, 2]], [[2], [0, 2], [1, 0]]])
def test_trending_words_counts_each_line_once_despite_months_of_lag(
    spark, tmp_path, batches
):
    lines = [
        (line_id, None, word, at(1080 * line_id), at(1080 * line_id))
        for line_id, word in enumerate("abc")
    ]
    job = TrendingWords(spark, str(tmp_path))
    for batch_id, batch in enumerate(batches):
        feed(
            job,
            batch_id,
            frame(spark, [lines[line_id] for line_id in batch], LINES_SCHEMA),
        )
    assert rows(job.result(min_count=1)) == [
        (line[3].date(), line[2], 1, 0) for line in lines
    ]
    assert rows(job.read("set_aside")) == []


def test_vocabulary_growth_handles_late_and_duplicate_rows(spark, tmp_path):
    def make_document(terms, hours):
        return 0, terms and " ".join(map(str, terms)), None, None, hours and at(hours)

    job = VocabularyGrowth(spark, str(tmp_path))
    first_doc = make_document(range(30_000), 25)
    second_doc = make_document(range(20_000, 60_000), 49)
    for batch_id, batch in enumerate(
        [
            [second_doc, make_document("xy", None)],
            [first_doc, second_doc, make_document(None, 1)],
        ]
    ):
        feed(job, batch_id, frame(spark, batch, SCHEMAS["corpus_docs"]))
    daily_stats = rows(job.result())
    assert [row[:2] for row in daily_stats] == [
        (date(2025, 3, 1), 1),
        (date(2025, 3, 2), 1),
        (date(2025, 3, 3), 2),
    ]
    assert [n for row in daily_stats for n in row[2:]] == pytest.approx(
        [0, 0, 30_000, 30_000, 40_000, 60_000], rel=0.03
    )
    assert all(len(row.sketch) < 17_000 for row in job.read("days").collect())


def test_line_sample_is_uniform_and_independent_of_batching(spark, tmp_path):
    lines = spark.range(4000).selectExpr(
        "id AS line_id", "if(id % 9 = 0, NULL, string(id)) AS line"
    )
    single_batch_job = LineSample(spark, str(tmp_path / "a"))
    multi_batch_job = LineSample(spark, str(tmp_path / "b"))
    feed(single_batch_job, 0, lines)
    feed(multi_batch_job, 0, lines.where("line_id < 50"))
    assert multi_batch_job.result().count() == 50
    feed(multi_batch_job, 1, lines.union(lines).where("line_id < 1000"))
    feed(multi_batch_job, 2, lines.where("line_id >= 500"))
    sample = rows(multi_batch_job.result())
    assert sample == rows(single_batch_job.result()) and len(sample) == 200
    assert all(
        25 <= n <= 75
        for n in Counter(line_id // 1000 for line_id, _ in sample).values()
    )


def test_edge_events_are_deduplicated_across_batches(spark, tmp_path):
    job = EdgeTableUpdates(spark, str(tmp_path))
    first_batch = [
        (7, 1, 2, at(5), at(5)),
        (7, 3, 3, None, at(5)),
        (8, None, 2, at(5), at(5)),
    ]
    edges = backfill(
        job,
        frame(
            spark,
            [*first_batch, (7, 1, 2, at(2), at(9)), (9, 1, 2, None, at(9))],
            EVENTS_SCHEMA,
        ),
        n_batches=2,
    )
    result_df = edges.withColumns(
        {name: unix_seconds(name) for name in ("first_created", "last_created")}
    )
    assert job.store.latest().number == 2
    assert rows(result_df) == [
        (1, 2, 2, at(2).timestamp(), at(5).timestamp()),
        (3, 3, 1, None, None),
    ]
    assert job.read("quarantine").count() == 1


def test_cycle_alert_is_emitted_once_when_cycle_closes(spark, tmp_path):
    job = CycleAlerts(spark, str(tmp_path))
    alert = ((1, 3, 2), at(1).timestamp())
    batches = [([(2, 1), (1, 3)], []), ([(3, 2)], [alert]), ([(3, 2), (2, 1)], [alert])]
    for hour, (edges, expected) in enumerate(batches):
        feed(
            job,
            hour,
            frame(spark, [(0, *edge, None, at(hour)) for edge in edges], EVENTS_SCHEMA),
        )
        assert rows(job.result().select("cycle", unix_seconds("closed_at"))) == expected


def test_recent_counts_have_bounded_error_and_state_size(spark, tmp_path):
    rng = random.Random(1)
    events = sorted(
        (round(rng.uniform(0, 600), 2), min(int(rng.paretovariate(0.7)), 300))
        for _ in range(30_000)
    )
    job = RecentCounts(spark, str(tmp_path))
    for batch_id, end in enumerate(range(10_000, 30_001, 10_000)):
        batch = [
            (0, None, dst, None, at(hour)) for hour, dst in events[end - 10_000 : end]
        ]
        feed(job, batch_id, frame(spark, batch, EVENTS_SCHEMA))
        job.compact()
        now = at(events[end - 1][0])
        exact_counts = Counter(
            (dst, days)
            for hour, dst in events[:end]
            for days in (1, 7, 14)
            if at(hour + 24 * days) > now
        )
        assert {row[:2]: row[2] for row in rows(job.result())} == pytest.approx(
            dict(exact_counts), rel=0.08
        )
    assert (
        job.store.latest().read("buckets").where("vertex_id = 1").count()
        < exact_counts[1, 14] / 50
    )
    with pytest.raises(ValueError, match="order"):
        feed(job, 3, frame(spark, [(0, None, 1, None, at(0))], EVENTS_SCHEMA))


def test_windowed_join_retains_state_for_lagging_stream(spark, tmp_path):
    job = WindowedSimilarityJoin(spark, str(tmp_path))
    batches = [
        ([(1, [1, 2], at(0)), (2, [5], at(200))], []),
        ([], [(7, [1, 2], at(48))]),
        ([], [(7, [1, 2], at(48)), (8, [1, 2], at(48.1)), (9, [5, 6], at(160))]),
    ]
    for batch_id, sides in enumerate(batches):
        feed(job, batch_id, *(frame(spark, side, RECORDS_SCHEMA) for side in sides))
    matches = job.result().withColumn("matched_at", unix_seconds("matched_at"))
    assert rows(matches) == [
        (1, 7, 1.0, at(48).timestamp()),
        (2, 9, 0.5, at(200).timestamp()),
    ]
    assert rows(job.read("recent").select("side", "id")) == [("R", 2), ("S", 9)]


def test_id_is_flagged_if_any_of_its_records_is_known(spark, tmp_path):
    job = MembershipFlags(spark, str(tmp_path))
    job.summarise(frame(spark, [(1, [1, 2]), (2, [])], SETS_SCHEMA))
    feed(job, 0, frame(spark, [(5, [2, 1, 1]), (6, []), (7, [1])], SETS_SCHEMA))
    feed(job, 1, frame(spark, [(5, [3]), (8, None)], SETS_SCHEMA))
    assert rows(job.result()) == [(5, True), (6, False), (7, False), (8, False)]


def test_recommendations_for_inactive_user_use_latest_model(spark, tmp_path):
    rng = random.Random(2)
    users = [rng.randrange(n // 100, 12) for n in range(200)]
    events = [
        (n, user, *map(rng.randrange, (30, 7)), at(rng.randrange(99)))
        for n, user in enumerate(users)
    ]
    job = RecommendationUpdates(spark, str(tmp_path), k=3)
    feed(job, 0, frame(spark, events[:100], SCHEMAS["user_ratings"]))
    initial_recommendations = rows(job.result().where("user_id = 0"))
    feed(
        job,
        1,
        frame(
            spark, [event for event in events[95:] if event[1]], SCHEMAS["user_ratings"]
        ),
    )

    ratings = get_latest_ratings(frame(spark, events, SCHEMAS["user_ratings"])).select(
        "user_id", "item_id", "stars"
    )
    expected = brute_force.recommendations(
        rows(ratings), dict(rows(job.read("groups").select("user_id", "label"))), 3
    )
    recommendations = rows(job.result())
    assert recommendations == [pytest.approx(row) for row in expected]
    assert [row[:2] for row in recommendations] == [
        (user, rank) for user in range(12) for rank in (1, 2, 3)
    ]
    assert recommendations[:3] != initial_recommendations
