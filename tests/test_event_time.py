"""Tests for watermarked streams: batch equivalence after a restart, row reconciliation and state eviction."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from tests.helpers import at, frame, timestamps_to_hours, rows, settings
from weftline.sources.tables import SCHEMAS, read_stream
from weftline.streaming.answers import UnansweredEdges
from weftline.streaming.backfill import backfill
from weftline.streaming.event_time import QUARANTINE_TABLE, FINALIZED_TABLE
from weftline.streaming.predecessors import LATEST_TABLE, EdgePredecessors
from weftline.streaming.sessions import RatingSessions
from weftline.streaming.silences import ItemInactivityAlerts
from weftline.streaming.windows import RatingWindowAggregator

MICROSECOND = 1 / 3.6e9
DELAYS = [0, 0, 0, 0.5, 11, 24, 24, 24.25, -0.25]


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def random_ratings(seed, n_ratings, n_users, n_items, hours):
    """Generate ``(rating_id, user_id, item_id, hour, delay)`` rows on a time grid, so ties and exact gaps are common."""
    rng = random.Random(seed)

    def sample_skewed_id(n):
        return rng.choice([0, rng.randrange(n), rng.randrange(n)])

    ratings = [
        (
            rating_id,
            sample_skewed_id(n_users) if rating_id % 20 else None,
            sample_skewed_id(n_items),
            rng.randrange(4 * hours) / 4,
        )
        for rating_id in range(n_ratings)
    ]
    delayed = [(*rating, rng.choice(DELAYS)) for rating in ratings]
    return delayed + delayed[::10]


def make_ratings_df(spark, ratings):
    values = [
        (*ids, None, at(hour), at(hour) + timedelta(hours=delay))
        for *ids, hour, delay in ratings
    ]
    return frame(spark, values, SCHEMAS["user_ratings"])


def edge_table(spark, events):
    return frame(
        spark,
        [(0, *endpoints, at(t), at(t + delay)) for *endpoints, t, delay in events],
        SCHEMAS["graph_edges"],
    )


def runs(ratings, field, gap):
    """Sessionize on-time ratings into ``(key, first, last, n)`` rows, splitting each key at gaps longer than ``gap``."""
    sessions_by_key = defaultdict(list)
    for rating in sorted(
        {rating for rating in ratings if 0 <= rating[4] <= 24},
        key=lambda rating: rating[3],
    ):
        sessions = sessions_by_key[rating[field]]
        if not sessions or rating[3] - sessions[-1][-1] > gap:
            sessions.append([])
        sessions[-1].append(rating[3])
    return sorted(
        (key, times[0], times[-1], len(times))
        for key, sessions in sessions_by_key.items()
        if key is not None
        for times in sessions
    )


def run_after_failure(job_class, spark, root, history, committed, **options):
    """Fail a backfill around its third commit, restart it, and return the job and its result rows.

    The failure is injected just after the commit if ``committed`` is true, and just before it otherwise.
    """

    class FailingJob(job_class):
        def merge(self, batch, transaction):
            super().merge(batch, transaction)
            if transaction.number == 3 and not committed:
                raise OSError("stopped for the test")

        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            if self.store.latest().number == 3:
                raise OSError("stopped for the test")

    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        backfill(FailingJob(spark, str(root), **options), history, n_batches=4)
    job = job_class(spark, str(root), **options)
    return job, rows(timestamps_to_hours(backfill(job, history, n_batches=4)))


def ingest_and_process(job, df, table_name):
    """Append rows to the landing directory, process them, and return the state operator metrics for each batch."""
    df.coalesce(1).write.mode("append").parquet(f"{job.store.root}/landing")
    query = job.start(read_stream(job.spark, f"{job.store.root}/landing", table_name))
    query.awaitTermination()
    return [progress.stateOperators for progress in query.recentProgress]


def test_sessions_match_batch_results_after_restart(spark, tmp_path):
    ratings = random_ratings(1, 600, n_users=6, n_items=9, hours=100)
    job, sessions = run_after_failure(
        RatingSessions, spark, tmp_path, make_ratings_df(spark, ratings), committed=True
    )
    assert sessions == runs(ratings, field=1, gap=0.5)
    max_event_time = max(last for _, _, last, _ in sessions)
    assert rows(timestamps_to_hours(job.read(FINALIZED_TABLE))) == [
        session for session in sessions if session[2] + 24.5 < max_event_time
    ]
    reason_by_delay = {24.25: "late", -0.25: "early"}
    reasons = [
        (rating_id, "anonymous" if user is None else reason_by_delay.get(delay))
        for rating_id, user, *_, delay in ratings
    ]
    assert rows(job.read(QUARANTINE_TABLE).select("rating_id", "reason")) == sorted(
        row for row in reasons if row[1]
    )


def test_delayed_rating_merges_sessions_and_rows_behind_watermark_are_quarantined(
    spark, tmp_path
):
    job = RatingSessions(spark, str(tmp_path))
    assert rows(job.result()) == []
    batches = [
        [
            (1, 7, 0, 10, 0),
            (2, 7, 0, 11, 0),
            (3, 7, 0, 11.5 + MICROSECOND, 0),
            (4, 8, 0, 34.5, 0),
        ],
        [
            (5, 7, 0, 10.5, 24),
            (6, 7, 0, 10.5 - 1000 * MICROSECOND, 0),
            (7, 9, 0, 500, 0),
        ],
        [(8, 7, 0, 12, 0), (9, 9, 0, 476 - 999 * MICROSECOND, 0)],
    ]
    state_metrics = [
        state
        for ratings in batches
        for state in ingest_and_process(
            job, make_ratings_df(spark, ratings), "user_ratings"
        )
    ]
    assert rows(job.read(FINALIZED_TABLE).select("user_id", "n_ratings")) == [
        (7, 1),
        (7, 3),
        (8, 1),
    ]
    assert rows(job.pending(job.store.latest()).select("user_id", "n_ratings")) == [
        (9, 1),
        (9, 1),
    ]
    assert rows(job.read(QUARANTINE_TABLE).select("rating_id", "reason")) == [
        (6, "overtaken"),
        (8, "overtaken"),
    ]
    assert (
        sum(
            operator.numRowsDroppedByWatermark
            for state in state_metrics
            for operator in state
        )
        == 2
    )
    assert [operator.numRowsTotal for operator in state_metrics[-1]] == [2, 2]


def test_out_of_order_rows_are_either_counted_or_quarantined(spark, tmp_path):
    job = RatingSessions(spark, str(tmp_path / "store"))
    landing_dir = str(tmp_path / "landing")
    for i, hour in enumerate([300, 100, 200, 400]):
        make_ratings_df(spark, [(i, i, 0, hour, 0)]).coalesce(1).write.mode(
            "append"
        ).parquet(landing_dir)
    job.start(
        read_stream(spark, landing_dir, "user_ratings", files_per_batch=1)
    ).awaitTermination()
    assert rows(job.result().select("user_id")) == [(0,), (1,), (3,)]
    assert rows(job.read(QUARANTINE_TABLE).select("user_id", "reason")) == [
        (2, "overtaken")
    ]


def test_unanswered_events_are_reported_once_after_restart(spark, tmp_path):
    rng = random.Random(2)
    events = [
        (rng.randrange(7), rng.randrange(7), rng.randrange(800) / 4, rng.choice(DELAYS))
        for _ in range(400)
    ]
    within_reply_window = [
        (10, 11, 50.25, 0),
        (11, 10, 74.25, 24),
        (12, 13, 50, 24),
        (13, 12, 50, 0),
    ]
    outside_reply_window = [(14, 15, 50.5, 0), (15, 14, 50.25, 0), (15, 14, 74.75, 0)]
    events += [
        *events[::10],
        *within_reply_window,
        *outside_reply_window,
        (None, 1, 9, 0),
        (16, 17, 176, 0),
        (18, 19, 200, 0),
    ]
    job, reports = run_after_failure(
        UnansweredEdges,
        spark,
        tmp_path,
        edge_table(spark, events),
        committed=False,
        lanes=2,
    )

    valid_events = [
        (src, dst, t)
        for src, dst, t, delay in events
        if src not in (None, dst) and 0 <= delay <= 24
    ]
    answered = {
        (src, dst, t)
        for src, dst, t in valid_events
        for reply in valid_events
        if reply[:2] == (dst, src) and 0 <= reply[2] - t <= 24
    }
    assert reports == sorted(
        (src, dst, t, t + 24)
        for src, dst, t in set(valid_events) - answered
        if t + 24 < 200
    )
    assert rows(timestamps_to_hours(job.read(FINALIZED_TABLE))) == [
        report for report in reports if report[3] + 25 < 200
    ]
    assert job.read(QUARANTINE_TABLE).count() == len(events) - len(valid_events)


def test_reply_state_for_hot_pair_is_bounded_and_evicted(spark, tmp_path):
    job = UnansweredEdges(spark, str(tmp_path), max_delay=timedelta(0))
    events = [(i % 2, 1 - i % 2, i / 512, 0) for i in range(10_240)]
    state_before_eviction = ingest_and_process(
        job, edge_table(spark, events), "graph_edges"
    )[-1]
    assert (
        max(operator.numRowsTotal for operator in state_before_eviction)
        <= len(events) + 2 * 20
    )
    state_after_eviction = ingest_and_process(
        job, edge_table(spark, [(5, 6, 100, 0)]), "graph_edges"
    )[-1]
    assert max(operator.numRowsTotal for operator in state_after_eviction) == 1
    assert [
        report[:3] for report in rows(timestamps_to_hours(job.read(FINALIZED_TABLE)))
    ] == [events[-1][:3]]


def test_inactivity_alerts_match_single_batch_results_after_restart(spark, tmp_path):
    boundary_ratings = [
        (900, 1, 50, 10, 0),
        (901, 1, 50, 58, 24),
        (902, 1, 50, 106.25, 0),
        (903, 1, 51, 352, 0),
    ]
    ratings = [
        *random_ratings(3, 200, n_users=3, n_items=20, hours=400),
        *boundary_ratings,
        (904, 1, 52, 400, 0),
    ]
    history = make_ratings_df(spark, ratings)
    job, alerts = run_after_failure(
        ItemInactivityAlerts, spark, tmp_path / "many", history, committed=True
    )
    assert alerts == [
        (item, last, last + 48, n)
        for item, _, last, n in runs(ratings, 2, gap=48)
        if last + 48 < 400
    ]
    assert rows(timestamps_to_hours(job.read(FINALIZED_TABLE))) == [
        alert for alert in alerts if alert[2] + 24 < 400
    ]
    assert (
        rows(
            timestamps_to_hours(
                backfill(
                    ItemInactivityAlerts(spark, str(tmp_path / "one")),
                    history,
                    n_batches=1,
                )
            )
        )
        == alerts
    )


def test_timer_emits_alert_for_item_with_no_further_events(spark, tmp_path):
    job = ItemInactivityAlerts(spark, str(tmp_path))
    ingest_and_process(
        job,
        make_ratings_df(spark, [(item, None, item, 1, 0) for item in range(30)]),
        "user_ratings",
    )
    assert rows(job.result()) == []
    state = ingest_and_process(
        job, make_ratings_df(spark, [(99, None, 99, 73.25, 0)]), "user_ratings"
    )[-1]
    assert rows(timestamps_to_hours(job.read(FINALIZED_TABLE))) == [
        (item, 1, 49, 1) for item in range(30)
    ]
    assert [operator.numRowsTotal for operator in state] == [1, 1]


def test_predecessors_of_any_age_match_brute_force_after_restart(spark, tmp_path):
    rng = random.Random(5)
    skewed_ids = [0] * 5 + [*range(1, 10)]
    events = [
        (
            rng.choice(skewed_ids),
            rng.choice(skewed_ids),
            rng.randrange(400) / 2,
            rng.choice(DELAYS),
        )
        for _ in range(300)
    ]
    long_gap_events = [(21, 22, 0, 0), (20, 22, 0, 0), (22, 23, 200, 0)]
    out_of_order_events = [(30, 31, 99, 24), (31, 32, 100, 0)]
    events += [*events[::10], *long_gap_events, *out_of_order_events, (None, 1, 9, 0)]
    job, actual = run_after_failure(
        EdgePredecessors, spark, tmp_path, edge_table(spark, events), committed=False
    )

    valid_events = [
        (src, dst, t)
        for src, dst, t, delay in events
        if src not in (None, dst) and 0 <= delay <= 24
    ]

    def get_latest_in_edge(vertex, cutoff):
        earlier = sorted(
            (src, t) for src, dst, t in valid_events if dst == vertex and t < cutoff
        )
        return max(earlier, key=lambda event: event[1], default=(None, None))

    assert actual == [
        (src, dst, t, *get_latest_in_edge(src, t))
        for src, dst, t in sorted(set(valid_events))
    ]
    assert rows(timestamps_to_hours(job.read(FINALIZED_TABLE))) == [
        row for row in actual if row[2] < 176
    ]
    latest = rows(
        timestamps_to_hours(job.read(LATEST_TABLE).select("dst", "src", "created_at"))
    )
    assert latest == sorted(
        {(dst, *get_latest_in_edge(dst, 176)) for _, dst, t in valid_events if t < 176}
    )
    assert job.read(QUARANTINE_TABLE).count() == len(events) - len(valid_events)


def test_sliding_and_tumbling_windows_match_batch_results_after_restart(
    spark, tmp_path
):
    ratings = random_ratings(6, 400, n_users=3, n_items=5, hours=120)
    hour = timedelta(hours=1)
    history = make_ratings_df(spark, ratings).withColumn(
        "stars", expr("int(nullif(rating_id % 7, 0))")
    )
    job, panes = run_after_failure(
        RatingWindowAggregator, spark, tmp_path, history, committed=True, pane=2 * hour
    )
    valid_ratings = [
        (rating_id, item, t)
        for rating_id, _, item, t, delay in ratings
        if 1 <= rating_id % 7 <= 5 and 0 <= delay <= 24
    ]

    for length, slide in [(6, 4), (24, 24)]:
        stars_by_window = defaultdict(list)
        for rating_id, item, t in set(valid_ratings):
            for start in range(-24, 120, slide):
                stars_by_window[item, start, start + length] += [rating_id % 7] * (
                    start <= t < start + length
                )
        expected = [
            (*key, len(stars), min(stars), max(stars), sum(stars) / len(stars))
            for key, stars in stars_by_window.items()
            if stars
        ]
        assert rows(
            timestamps_to_hours(job.windows(length * hour, slide * hour))
        ) == sorted(expected)

    max_event_time = max(t for *_, t in valid_ratings)
    assert rows(timestamps_to_hours(job.read(FINALIZED_TABLE))) == [
        pane for pane in panes if pane[1] + 2 + 24 < max_event_time
    ]
    assert job.read(QUARANTINE_TABLE).count() == len(ratings) - len(valid_ratings)
    with pytest.raises(ValueError, match="cannot be made of panes"):
        job.windows(3 * hour)


def test_pending_events_stay_in_waiting_table_until_finalized(spark, tmp_path):
    job = UnansweredEdges(spark, str(tmp_path))
    state_metrics = ingest_and_process(
        job,
        edge_table(spark, [(1, 2, 0, 0), (1, 2, 0, 1), (3, 4, 1, 0), (4, 3, 20, 0)]),
        "graph_edges",
    )
    assert [operator.operatorName for operator in state_metrics[-1]] == ["dedupe"]
    assert rows(timestamps_to_hours(job.read("waiting"))) == [
        (1, 2, 0),
        (3, 4, 1),
        (4, 3, 20),
    ]
    ingest_and_process(job, edge_table(spark, [(5, 6, 60, 0)]), "graph_edges")
    assert rows(timestamps_to_hours(job.read(FINALIZED_TABLE))) == [(1, 2, 0, 24)]
    assert rows(timestamps_to_hours(job.read("waiting"))) == [(4, 3, 20), (5, 6, 60)]


def test_out_of_order_reply_is_matched_when_not_quarantined(spark, tmp_path):
    job = UnansweredEdges(spark, str(tmp_path / "store"))
    landing_dir = str(tmp_path / "landing")
    for event in [(1, 2, 100, 0), (5, 6, 300, 0), (2, 1, 110, 0)]:
        edge_table(spark, [event]).coalesce(1).write.mode("append").parquet(landing_dir)
    job.start(
        read_stream(spark, landing_dir, "graph_edges", files_per_batch=1)
    ).awaitTermination()
    assert rows(job.read(QUARANTINE_TABLE)) == []
    assert rows(timestamps_to_hours(job.result())) == [(2, 1, 110, 134)]
