"""Test the number of probe rows a range join generates per point."""

from tests.helpers import frame, rows
from weftline.operators.tables import intervals
from weftline.plans.joins import pair_join


def test_range_join_probes_only_bin_widths_of_matching_key(
    spark, as_if_large, monkeypatch
):
    probe_counts = []

    def spy_pair_join(probes, *args):
        probe_counts.append(probes.frame.count())
        return pair_join(probes, *args)

    monkeypatch.setattr(intervals, "pair_join", spy_pair_join)
    spans = [(key, 0, 2 * 8**key) for key in range(8)] + [(0, -(2**63), 2**63 - 1)]
    points = [(key, time) for key in (None, *range(10)) for time in (1, 100)]
    tables = frame(spark, points, "key int, t bigint"), frame(
        spark, spans, "key int, b0 bigint, b1 bigint"
    )
    joined = intervals.range_join(*tables, ["key"], "t", intervals.Span("b0", "b1"))
    assert rows(joined) == sorted(
        (key, t, *span[1:])
        for key, t in points
        for span in spans
        if key == span[0] and t <= span[2]
    )
    assert probe_counts == [18]
