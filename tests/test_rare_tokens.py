"""Test similarity joins on small sets whose vocabulary is too large to broadcast."""

import random

from tests.helpers import SETS_SCHEMA, at, frame, timestamps_to_hours, rows
from weftline.operators.sets import candidates
from weftline.streaming.sets import WindowedSimilarityJoin


def test_ranks_only_common_tokens_without_losing_matches(
    spark, tmp_path, as_if_large, monkeypatch
):
    """Tokens 0 to 2 are common on both sides; token 3 is common only on the left."""
    ranking_row_counts = []
    original_lookup = candidates.lookup

    def spy_lookup(tokens, ranking, *args, **kwargs):
        ranking_row_counts.append(ranking.frame.count())
        return original_lookup(tokens, ranking, *args, **kwargs)

    def make_records(n_common):
        token_sets = (
            rng.sample(range(n_common), 2) + rng.sample(range(10, 70), rng.randrange(4))
            for _ in range(100)
        )
        return [
            (record_id, tokens, rng.randrange(20) * 12)
            for record_id, tokens in enumerate(token_sets)
        ]

    monkeypatch.setattr(candidates, "lookup", spy_lookup)
    rng = random.Random(0)
    left, right = make_records(4), make_records(3)
    streams = (
        frame(
            spark,
            [(*row[:2], at(row[2])) for row in side],
            f"{SETS_SCHEMA}, arrived_at timestamp",
        )
        for side in (left, right)
    )
    job = WindowedSimilarityJoin(spark, str(tmp_path))
    job.apply(job.prepare(*streams), 0)
    assert rows(timestamps_to_hours(job.result().drop("sim"))) == [
        (r_id, s_id, max(r_hour, s_hour))
        for r_id, r_tokens, r_hour in left
        for s_id, s_tokens, s_hour in right
        if abs(r_hour - s_hour) <= 48
        and 2 * len({*r_tokens} & {*s_tokens}) >= len({*r_tokens, *s_tokens})
    ]
    assert ranking_row_counts == [4]
