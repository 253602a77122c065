"""Test persisted daily quantile sketches of arrival delays, measuring accuracy as rank error."""

from datetime import date, timedelta

import numpy as np
import pytest

from tests.comparison import connect
from tests.helpers import at, frame, rows
from weftline import cli
from weftline.jobs.arrival_delays import ArrivalDelays
from weftline.queries import upkeep
from weftline.sources.tables import SCHEMAS

EPOCH_DATE = date(1970, 1, 1)


def rank_error(values, percentile, estimate):
    """Return the distance, in percentage points, between the estimate's rank range and the target percentile."""
    return max(
        100 * np.mean(values < estimate) - percentile,
        percentile - 100 * np.mean(values <= estimate),
        0,
    )


def test_sketches_stay_small_with_rank_error_below_half_percent(spark, tmp_path):
    events = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 4, id % 10) AS day",
        "floor(pow(pmod(xxhash64(id), 100000), 1 + id % 10 / 10)) - 50 AS delay",
    )
    timestamped_events = events.selectExpr(
        "*",
        "timestamp_seconds(day * 86400) AS arrived_at",
        "timestamp_seconds(day * 86400 - delay) AS created_at",
    )
    job = ArrivalDelays(spark, str(tmp_path))
    for batch_id in (1, 0, 1):
        job.add(
            timestamped_events.where(f"pmod(delay, 2) = {batch_id}"),
            batch=str(batch_id),
        )
    job.compact()
    daily_summaries = job.store.latest().read("days").collect()
    assert (
        len(daily_summaries) == 10
        and max(len(day.sketch) for day in daily_summaries) < 25_000
    )

    day, delay = events.toPandas().to_numpy().T
    for start_day, end_day in [(4, 4), (2, 6), (0, 99)]:
        period = EPOCH_DATE + timedelta(start_day), EPOCH_DATE + timedelta(end_day)
        exact_delays = delay[(start_day <= day) & (day <= end_day)]
        percentiles, counts, estimates = zip(*rows(job.between(*period, range(101))))
        assert set(counts) == {len(exact_delays)} and (estimates[0], estimates[-1]) == (
            exact_delays.min(),
            exact_delays.max(),
        )
        assert list(estimates) == sorted(estimates)
        assert (
            max(rank_error(exact_delays, *pair) for pair in zip(percentiles, estimates))
            < 0.5
        )
    assert rows(job.between(date(1980, 1, 1), date(1980, 2, 1))) == []


def test_small_inputs_are_exact_and_windows_span_empty_days(spark, tmp_path, capsys):
    timestamps = [
        (at(23.5) + timedelta(seconds=0.5), at(23.5)),
        (at(70), at(72)),
        (at(70), at(72)),
        (None, at(30)),
    ]
    edges_path = str(tmp_path / "edges")
    store_path = str(tmp_path / "store")
    frame(
        spark, [(0, None, None, *pair) for pair in timestamps], SCHEMAS["graph_edges"]
    ).write.parquet(edges_path)
    job = ArrivalDelays(spark, store_path)
    assert rows(job.trailing()) == []
    assert cli.main(["update-delays", store_path, "first", edges_path]) == 0
    march_1 = date(2025, 3, 1)
    march_4 = date(2025, 3, 4)
    expected = [
        (march_1, 3, 30, 1, -1),
        (march_1, 4, 30, 1, -1),
        (march_4, 3, 30, 2, 7200),
        (march_4, 4, 30, 3, -1),
    ]
    assert rows(job.trailing([3, 4], [30])) == expected
    assert rows(job.coverage([timedelta(0), timedelta(hours=2)])) == [
        (0, 3, 1 / 3),
        (7200, 3, 1),
    ]
    assert (
        cli.main(["delays", store_path, "2025-03-02", "2025-03-09"]) == 0
        and "7200" in capsys.readouterr().out
    )
    with pytest.raises(ValueError, match="percentiles"):
        job.trailing([1], [101])


def test_queries_stay_within_error_bounds_on_sample_data(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    delays_sql = """
        SELECT epoch_us(arrived_at) // 86400000000, floor((epoch_us(arrived_at) - epoch_us(created_at)) / 1e6)
        FROM graph_edges WHERE created_at IS NOT NULL"""
    day, delay = connect(folder).sql(delays_sql).df().to_numpy().T
    estimates = rows(upkeep.approx_arrival_delays(spark, folder))
    assert len(estimates) == 12 * len(set(day))
    for end_date, window_days, percentile, n_rows, estimate in estimates:
        age_days = (end_date - EPOCH_DATE).days - day
        exact_delays = delay[(age_days >= 0) & (age_days < window_days)]
        assert (
            n_rows == len(exact_delays)
            and rank_error(exact_delays, percentile, estimate) < 0.5
        )
    for watermark_delay, n_rows, coverage in rows(
        upkeep.approx_watermark_coverage(spark, folder)
    ):
        assert n_rows == len(delay) and coverage == pytest.approx(
            np.mean(delay <= watermark_delay), abs=0.005
        )
