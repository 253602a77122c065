"""Tests for the versioned table store."""

from datetime import timedelta

import pytest

from tests.helpers import rows
from weftline.jobs.maintained import sum_by_key
from weftline.sources import store as store_module
from weftline.sources.store import TableStore, publish

SCHEMAS = {"counts": "key bigint, n bigint"}


def counts(spark, n_keys):
    return spark.range(0, n_keys, 1, 1).selectExpr("id AS key", "1 AS n")


def test_declared_tables_start_empty(spark, tmp_path):
    version = TableStore(spark, str(tmp_path), SCHEMAS).latest()
    assert version.read("counts").dtypes == [("key", "bigint"), ("n", "bigint")]
    assert version.read("counts").isEmpty()
    with pytest.raises(FileNotFoundError):
        version.read("other")


def test_readers_see_only_committed_batches(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), SCHEMAS)
    with store.transaction("feed", 3) as transaction:
        transaction.append("counts", counts(spark, 2))
        assert store.latest().read("counts").isEmpty()
    assert rows(store.latest().read("counts")) == [(0, 1), (1, 1)]
    assert [store.latest().has_applied("feed", batch_id) for batch_id in (2, 3, 4)] == [
        True,
        True,
        False,
    ]


def test_failed_transaction_is_rolled_back(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), SCHEMAS)
    with pytest.raises(KeyboardInterrupt), store.transaction("feed") as transaction:
        transaction.append("counts", counts(spark, 2))
        raise KeyboardInterrupt
    assert not store.latest().has_applied("feed")
    assert store.superseded() == []


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), SCHEMAS)
    with pytest.raises(FileExistsError), store.transaction() as transaction:
        transaction.append("counts", counts(spark, 5))
        publish(str(tmp_path), {"counts": counts(spark, 1)})
    assert rows(store.latest().read("counts")) == [(0, 1)]


def test_store_compacts_and_expires_its_own_superseded_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 4)
    store = TableStore(spark, str(tmp_path), SCHEMAS, reader_grace=timedelta(0))
    for _ in range(10):
        with store.transaction() as transaction:
            transaction.append(
                "counts", counts(spark, 2), fold=lambda df: sum_by_key(df, "key")
            )
    assert len(store.latest().part_names()) <= 4
    assert rows(sum_by_key(store.latest().read("counts"), "key")) == [(0, 10), (1, 10)]
    assert store.superseded() == []


def test_publish_replaces_table_and_keeps_old_version_readable(spark, tmp_path):
    old_version = publish(str(tmp_path), {"counts": counts(spark, 3)})
    new_version = publish(str(tmp_path), {"counts": counts(spark, 1)})
    assert (old_version.read("counts").count(), new_version.read("counts").count()) == (
        3,
        1,
    )
    assert len(TableStore(spark, str(tmp_path)).superseded()) == 1
