"""Per-key span aggregations: peak concurrency and merging of overlapping spans.

Spans follow the conventions of :mod:`~weftline.operators.tables.intervals`: they are closed intervals, and a row with
a null key or endpoint, or whose span ends before it starts, is ignored. No pairwise join is needed. Endpoints are
counted per instant before the shuffle and then swept in time order, with skewed keys split into slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, posexplode, struct

from weftline.functions.columns import all_not_null, check_disjoint_columns, named
from weftline.operators.tables.asof import asof_join
from weftline.operators.tables.intervals import Span
from weftline.plans.snapshots import snapshot
from weftline.plans.sweeps import running


def compute_peak_overlap(spans: DataFrame, on: Sequence[str], span: Span) -> DataFrame:
    """Return each key's ``n_spans``, its ``peak`` concurrency, and ``peak_at``, the time the peak first occurs."""
    check_disjoint_columns(on, ["n_spans", "peak", "peak_at"])
    earliest_peak = F.min(struct((col("n_over") - col("n_begun")).alias("calm"), "at"))
    peaks = (
        _ends(spans, on, span)
        .groupBy(_keys(on))
        .agg(F.max("n_begun").alias("n_spans"), earliest_peak.alias("busiest"))
    )
    return peaks.select(
        *_restore_key_names(on),
        "n_spans",
        (-col("busiest.calm")).alias("peak"),
        col("busiest.at").alias("peak_at"),
    )


def merge_spans(spans: DataFrame, on: Sequence[str], span: Span) -> DataFrame:
    """Merge overlapping spans per key, returning the bounds in the ``span`` columns and the count in ``n_spans``.

    Spans are merged if they share at least one instant, and merging is transitive.
    """
    check_disjoint_columns(on, [*span, "n_spans"])
    boundary_flags = {
        "opens": expr("n_begun - n_starting = n_over"),
        "closes": expr("n_begun = n_over + n_ending"),
    }
    keys = _keys(on)
    boundaries = snapshot(
        _ends(spans, on, span).withColumns(boundary_flags).where("opens OR closes")
    )
    starts = boundaries.where("opens").select(*keys, "n_over", opened_at="at")
    ends = boundaries.where("closes").select(*keys, "n_begun", "at")
    return asof_join(ends, starts, keys, "at", "opened_at").select(
        *_restore_key_names(on),
        col("opened_at").alias(span.first),
        col("at").alias(span.last),
        (col("n_begun") - col("n_over")).alias("n_spans"),
    )


def _ends(spans: DataFrame, on: Sequence[str], span: Span) -> DataFrame:
    """For each key and endpoint ``at``, count the spans started by then (``n_begun``) and ended before (``n_over``)."""
    first = named(span.first)
    last = named(span.last)
    keys = _keys(on)
    valid_spans = spans.where(all_not_null(*on) & (first <= last))
    endpoints = valid_spans.select(
        *map(named, on), posexplode(array(first, last))
    ).toDF(*keys, "is_last", "at")
    aggregates = count_if(col("is_last") == 0).alias("n_starting"), F.sum(
        "is_last"
    ).alias("n_ending")
    endpoint_counts = endpoints.groupBy(*keys, "at").agg(*aggregates)
    increments = snapshot(endpoint_counts).select(
        "*", n_begun="n_starting", n_ended="n_ending"
    )
    running_counts = running(
        increments, keys, ["at"], {"n_begun": F.sum, "n_ended": F.sum}
    )
    return running_counts.withColumn("n_over", col("n_ended") - col("n_ending")).drop(
        "n_ended"
    )


def _keys(on: Sequence[str]) -> list[str]:
    return [f"key{i}" for i in range(len(on))]


def _restore_key_names(on: Sequence[str]) -> list[Column]:
    return [col(key).alias(name) for key, name in zip(_keys(on), on)]
