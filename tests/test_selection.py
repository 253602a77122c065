"""Test exact percentiles against a sort-based reference implementation."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.helpers import frame, in_order, rows
from weftline.operators.tables import quantiles, selection
from weftline.operators.tables.selection import exact_percentiles

VALUES_SCHEMA = "group int, `a.b` bigint"
TARGET_PERCENTILES = [0, 7, 50, 99.9, 100]


def random_values():
    rng = random.Random(8)
    values = [
        (rng.choice([0, 0, 0, 1, 2, None]), rng.choice([5, None, rng.getrandbits(63)]))
        for _ in range(3000)
    ]
    return values + [(3, -(2**63)), (4, None)] + [(5, i) for i in range(100)]


def reference_percentiles(values):
    groups = {
        key: sorted(
            value for row_key, value in values if row_key == key and value is not None
        )
        for key in dict(values)
    }
    return in_order(
        (
            key,
            percentile,
            len(sorted_values),
            sorted_values[
                max(
                    math.ceil(Fraction(str(percentile)) * len(sorted_values) / 100) - 1,
                    0,
                )
            ],
        )
        for key, sorted_values in groups.items()
        for percentile in TARGET_PERCENTILES
        if sorted_values
    )


def test_percentiles_match_reference_with_ties_nulls_and_skew(spark, any_size):
    values = random_values()
    assert rows(
        exact_percentiles(
            frame(spark, values, VALUES_SCHEMA),
            ["group"],
            "a.b",
            TARGET_PERCENTILES,
            k=200,
        )
    ) == reference_percentiles(values)


def test_inaccurate_sketch_does_not_change_results(spark, monkeypatch):
    values = random_values()
    original_summarise = quantiles.summarise

    def summarise_with_bias(df, *args):
        biased_sketches = original_summarise(
            df.where("group.key0 <=> 1 OR value <= 5"), *args
        ).select("group", "sketch")
        return (
            original_summarise(df, *args).drop("sketch").join(biased_sketches, "group")
        )

    monkeypatch.setattr(quantiles, "summarise", summarise_with_bias)
    assert rows(
        exact_percentiles(
            frame(spark, values, VALUES_SCHEMA),
            ["group"],
            "a.b",
            TARGET_PERCENTILES,
            k=16,
        )
    ) == reference_percentiles(values)


def test_sorts_only_small_fraction_of_large_group(spark, monkeypatch):
    row_counts = []
    original_running = selection.running
    monkeypatch.setattr(
        selection,
        "running",
        lambda table, *args: row_counts.append(table.n_rows)
        or original_running(table, *args),
    )
    df = spark.range(300_000).select((col("id") * 7919 % 300_000).alias("x"))
    assert rows(exact_percentiles(df, [], "x", [90])) == [(90, 300_000, 269_999)]
    assert row_counts[0] < 0.015 * 300_000


def test_handles_empty_input_and_rejects_invalid_percentiles(spark):
    assert (
        rows(exact_percentiles(frame(spark, [], VALUES_SCHEMA), [], "a.b", [50])) == []
    )
    with pytest.raises(ValueError, match="from 0 to 100"):
        exact_percentiles(frame(spark, [], VALUES_SCHEMA), [], "a.b", [101])
