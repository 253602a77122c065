"""Test snapshots, hot-key joins and ranking."""

from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from tests.helpers import frame, rows, settings
from weftline.plans import joins, ranking, sizing, snapshots
from weftline.sources import files

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def make_skewed_df(spark, value_col, n_rows):
    """Build a DataFrame where half of the rows have key 0 and the rest have unique keys."""
    return spark.range(n_rows).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", f"id AS {value_col}"
    )


def capture_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def largest_partition_fraction(df):
    sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("load", [None, "n"])
def test_lookup_matches_plain_join(spark, any_size, how, load):
    facts = make_skewed_df(spark, "fact", 300).union(spark.sql("SELECT NULL, -1"))
    lookup_df = facts.where("key < 200").groupBy("key").agg(count("*").alias("n"))
    assert rows(joins.lookup(facts, lookup_df, "key", how, load)) == rows(
        facts.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_of_few_rows_in_large_table(spark, how):
    facts = make_skewed_df(spark, "fact", 20)
    lookup_df = spark.range(10, 500).selectExpr("id AS key", "id AS value")
    with settings(spark, {sizing.TASK_ROWS_SETTING: "50"}):
        assert rows(joins.lookup(facts, lookup_df, "key", how)) == rows(
            facts.join(lookup_df, "key", how)
        )


def test_lookup_spreads_hot_key_across_partitions(spark, as_if_large):
    facts = make_skewed_df(spark, "fact", 4000)
    with settings(spark, NO_COALESCE_CONF):
        assert (
            largest_partition_fraction(
                joins.lookup(facts, facts.select("key").distinct(), "key")
            )
            < 0.15
        )


def test_pair_join_salts_key_skewed_on_both_sides(spark, as_if_large):
    left = make_skewed_df(spark, "a", 400)
    right = make_skewed_df(spark, "b", 300)
    with settings(spark, NO_COALESCE_CONF):
        joined = joins.pair_join(left, right, "key")
        assert largest_partition_fraction(joined) < 0.15
        assert rows(joined) == rows(left.join(right, "key"))


@pytest.mark.parametrize("n_left, n_right", [(20, 200), (200, 20)])
def test_pair_join_broadcasts_small_side(spark, capsys, n_left, n_right):
    left = make_skewed_df(spark, "a", n_left)
    right = make_skewed_df(spark, "b", n_right)
    with settings(spark, {sizing.TASK_ROWS_SETTING: "50"}):
        joined = joins.pair_join(left, right, "key")
        assert "SortMergeJoin" not in capture_plan(joined, capsys)
        assert rows(joined) == rows(left.join(right, "key"))


def test_repeated_lookup_reuses_cache_and_unpersists_on_exit(
    spark, as_if_large, capsys
):
    facts = snapshots.snapshot(make_skewed_df(spark, "fact", 300))
    with joins.RepeatedLookup(facts, "key") as repeated_lookup:
        for step in range(2):
            lookup_snapshot = snapshots.snapshot(
                spark.range(100).selectExpr("id AS key", f"id + {step} AS value")
            )
            joined = repeated_lookup.join(lookup_snapshot)
            assert rows(joined) == rows(facts.frame.join(lookup_snapshot.frame, "key"))
            assert "InMemoryTableScan" in capture_plan(joined, capsys)
    assert "InMemoryTableScan" not in capture_plan(joined.select("*"), capsys)


def test_well_compressed_table_over_row_limit_is_not_broadcast(spark, capsys):
    table = snapshots.snapshot(spark.range(1000).toDF("key"))
    with settings(spark, {sizing.TASK_ROWS_SETTING: "999"}):
        assert table.n_bytes < sizing.broadcast_threshold_bytes(spark)
        assert "BroadcastExchange" not in capture_plan(
            joins.lookup(table, table, "key"), capsys
        )


def test_top_k_applies_partial_limit_before_shuffle(spark, capsys):
    top_k_df = ranking.top_k(
        make_skewed_df(spark, "value", 100), ["key"], [desc("value")], 2
    )
    assert "Partial" in capture_plan(top_k_df, capsys)
    assert rows(top_k_df.where("key = 0")) == [(0, 96, 2), (0, 98, 1)]


def test_prefix_sum_spans_range_partitions(spark):
    totals = ranking.with_prefix_sum(
        make_skewed_df(spark, "value", 200), ["key"], ["value"], col("value"), "before"
    )
    assert [row[2] for row in rows(totals.where("key = 0"))] == list(
        accumulate(range(0, 198, 2), initial=0)
    )
    assert rows(totals.where("key != 0").select("before").distinct()) == [(0,)]


def test_positions_are_global_without_group_keys(spark):
    positions = ranking.with_position(spark.range(50), [], [desc("id")])
    assert rows(positions) == [(i, 49 - i) for i in range(50)]


def test_explode_positions_emits_first_n_positions(spark):
    counts_df = frame(
        spark, [("none", 0), ("one", 1), ("many", 9000)], "name string, n int"
    )
    positions = ranking.explode_positions(counts_df, col("n")).select("name", "place")
    assert rows(positions) == [
        *(("many", position) for position in range(9000)),
        ("one", 0),
    ]


@pytest.mark.parametrize(
    "text, expected",
    [("-1", -1), ("7b", 7), ("2k", 2048), ("10MB", 10 << 20), ("1g", 1 << 30)],
)
def test_broadcast_threshold_parses_size_strings(spark, text, expected):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert sizing.broadcast_threshold_bytes(spark) == expected


def test_scratch_scope_deletes_only_its_own_snapshots(spark):
    outer_snapshot = snapshots.snapshot(spark.range(3), top=F.max("id"))
    with snapshots.scratch_scope(spark):
        inner_snapshot = snapshots.snapshot(outer_snapshot.frame)
    assert (outer_snapshot.n_rows, outer_snapshot.metrics) == (3, {"top": 2})
    assert files.exists(spark, outer_snapshot.folder.path)
    assert not files.exists(spark, inner_snapshot.folder.path)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        applicationId="made-up", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        snapshots.scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")
