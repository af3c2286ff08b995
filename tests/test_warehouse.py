"""Tests for table storage: commits, range partitions, exports and the shared scratch directory."""

from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from feedweir.plans.maintenance import compact_small_folders
from feedweir.plans.publishing import export_posts
from feedweir.plans.upsert import upsert_posts
from feedweir.schemas import (
    CORE_TABLES,
    POST_VERSIONS,
    POSTS,
    RAW_DOCUMENTS,
    STAGED_POSTS,
    USERS,
)
from feedweir.scratch import get_scratch_root
from feedweir.sources.exports import publish, read_export
from feedweir.sources.tables import create_shallow_clone, read_table
from feedweir.sources.warehouse import Transaction, ConcurrentChange, Warehouse
from tests.helpers import (
    T0,
    append_raw_documents,
    collect_multiset,
    create_df,
    minutes_after_t0,
    collect_tuples,
)


def upsert_post_titles(warehouse, titles, now=T0):
    rows = [
        (n, title, 9, None, None, 1, pos, T0)
        for pos, (n, title) in enumerate(titles.items())
    ]
    with warehouse.change(now) as txn:
        upsert_posts(
            txn, create_df(warehouse.spark, STAGED_POSTS, rows), batch_rows=len(rows)
        )


def create_users_df(spark, *user_ids):
    return create_df(spark, "user_id int", [(user_id,) for user_id in user_ids])


def test_new_warehouse_has_empty_tables_with_declared_schemas(warehouse):
    for table in CORE_TABLES:
        assert warehouse.read(table).schema == table.schema
        assert warehouse.read(table).isEmpty()


def test_create_preserves_existing_rows(spark, warehouse):
    append_raw_documents(warehouse, [])
    assert Warehouse.create(spark, warehouse.root.path).read(RAW_DOCUMENTS).count() == 1


def test_reading_missing_warehouse_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path)).read(USERS)


def test_append_defaults_omitted_columns_and_preserves_explicit_nulls(spark, warehouse):
    with warehouse.change(T0) as txn:
        txn.append(RAW_DOCUMENTS, create_df(spark, "ID int", [(1,)]))
        txn.append(
            RAW_DOCUMENTS,
            create_df(spark, RAW_DOCUMENTS, [(2, None, None, None, None)]),
        )
    expected = [(1, None, None, "N", T0), (2, None, None, None, None)]
    assert collect_multiset(warehouse.read(RAW_DOCUMENTS)) == Counter(expected)


def test_transaction_rolls_back_on_exception(spark, warehouse):
    with pytest.raises(KeyError), warehouse.change() as txn:
        txn.append(USERS, create_users_df(spark, 1))
        assert warehouse.read(USERS).isEmpty()
        raise KeyError
    assert warehouse.read(USERS).isEmpty()


def test_upsert_is_last_write_wins_even_for_null_values(warehouse):
    upsert_post_titles(warehouse, dict.fromkeys((1, 2, 3), "first"))
    upsert_post_titles(warehouse, {1: "second", 2: "second"}, minutes_after_t0(9))
    upsert_post_titles(warehouse, {1: None}, minutes_after_t0(5))
    expected_titles = {1: None, 2: "second", 3: "first"}
    assert (
        dict(collect_tuples(warehouse.read(POSTS), "sl_no", "post_title"))
        == expected_titles
    )
    previous_versions = collect_multiset(
        warehouse.read(POST_VERSIONS), "sl_no", "post_title", "user_id"
    )
    assert previous_versions == Counter(
        [(1, "first", 9), (1, "second", 9), (2, "first", 9)]
    )


def test_small_upsert_rewrites_only_affected_partitions_and_reads_need_no_join(
    warehouse, small_ranges
):
    titles = dict.fromkeys([None, *range(100)], "old")
    upsert_post_titles(warehouse, titles)
    before = set(warehouse.snapshot().parts(POSTS))
    upsert_post_titles(warehouse, updates := {15: "new", 85: "new", 500: "added"})
    after = set(warehouse.snapshot().parts(POSTS))
    assert (len(before), len(before - after)) == (10, 2)
    assert sum(partition.rows for partition in after - before) <= 23
    assert max(partition.high - partition.low for partition in after) <= 11
    posts_df = warehouse.read(POSTS)
    assert collect_multiset(posts_df, "post_id", "post_title") == Counter(
        (titles | updates).items()
    )
    assert "Join" not in posts_df._jdf.queryExecution().executedPlan().toString()


def test_incremental_read_prunes_older_partitions(warehouse):
    append_raw_documents(warehouse, [], [])
    append_raw_documents(warehouse, [], [])
    incremental_df = warehouse.snapshot().read(RAW_DOCUMENTS, after=3)
    assert collect_tuples(incremental_df, "id") == [(4,)]
    assert len(incremental_df.inputFiles()) == 1


def test_last_serial_does_not_decrease_after_delete(warehouse):
    append_raw_documents(warehouse, [], [])
    with warehouse.change() as txn:
        txn.replace(RAW_DOCUMENTS, txn.base.read(RAW_DOCUMENTS).where("id = 1"))
    assert warehouse.snapshot().last_serial(RAW_DOCUMENTS) == 2


def test_append_requires_increasing_serial_numbers(spark, warehouse):
    append_raw_documents(warehouse, [], [])
    with pytest.raises(ValueError, match="above 2"), warehouse.change() as txn:
        txn.append(RAW_DOCUMENTS, spark.range(2, 5))
    with pytest.raises(ValueError, match="number_rows"), warehouse.change() as txn:
        txn.append(RAW_DOCUMENTS, spark.range(1).toDF("filename"))
    assert warehouse.read(RAW_DOCUMENTS).count() == 2


def test_compaction_preserves_rows_and_rewrites_only_small_partitions(
    warehouse, small_ranges
):
    for batch_size in (8, 1, 2, 1):
        append_raw_documents(warehouse, *[[]] * batch_size)
    before = warehouse.snapshot()
    compact_small_folders(warehouse, RAW_DOCUMENTS, USERS)
    after = warehouse.snapshot()
    assert collect_multiset(after.read(RAW_DOCUMENTS)) == collect_multiset(
        before.read(RAW_DOCUMENTS)
    )
    assert after.parts(RAW_DOCUMENTS)[:-1] == before.parts(RAW_DOCUMENTS)[:1]
    assert after.version == before.version + 1


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    first_txn = Transaction(warehouse)
    second_txn = Transaction(Warehouse(spark, warehouse.root.path))
    first_txn.append(USERS, create_users_df(spark, 1))
    second_txn.append(USERS, create_users_df(spark, 2))
    append_raw_documents(warehouse, [])
    first_txn.commit()
    with pytest.raises(ConcurrentChange):
        second_txn.commit()
    assert collect_tuples(warehouse.read(USERS), "user_id") == [(1,)]
    assert warehouse.read(RAW_DOCUMENTS).count() == 1


def test_writing_to_shallow_clone_does_not_modify_source(spark, odd_dir):
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(odd_dir).rglob("*")
    }
    clone = create_shallow_clone(spark, odd_dir, USERS)
    nested_clone = create_shallow_clone(spark, clone.root.path, USERS)
    with nested_clone.change() as txn:
        txn.append(USERS, create_users_df(spark, 77))
    assert nested_clone.read(USERS).count() == clone.read(USERS).count() + 1
    assert {
        path: path.stat().st_mtime_ns for path in Path(odd_dir).rglob("*")
    } == original_mtimes


def test_republishing_overwrites_export_and_exposes_only_post_columns(
    spark, odd_dir, tmp_path
):
    posts_df = read_table(spark, odd_dir, POSTS)
    export_posts(posts_df.where("sl_no = 1"), str(tmp_path))
    export_posts(posts_df.withColumn("user_name", lit("private")), str(tmp_path))
    with pytest.raises(PySparkException, match="made-up failure"):
        publish(posts_df.where(raise_error("made-up failure").isNull()), str(tmp_path))
    assert collect_multiset(spark.read.parquet(str(tmp_path))) == collect_multiset(
        posts_df
    )
    arrow_table = pq.read_table(tmp_path)
    assert (arrow_table.column_names, arrow_table.num_rows) == (
        POSTS.columns,
        posts_df.count(),
    )


def test_previous_export_is_archived_in_hidden_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_export(spark, str(tmp_path))
    publish(spark.range(3), str(tmp_path))
    publish(spark.range(0), str(tmp_path))
    assert read_export(spark, str(tmp_path)).isEmpty()
    [archive_path] = tmp_path.glob("_earlier/*")
    assert pq.read_table(archive_path).num_rows == 3 and not list(
        tmp_path.glob("_draft*")
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(**{"sparkContext.master": "yarn"})
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_scratch_root_uses_configured_checkpoint_dir(spark, tmp_path):
    session = Mock(wraps=spark, sparkContext=Mock(), _jvm=spark._jvm, _jsc=spark._jsc)
    session.conf.get.return_value = str(tmp_path)
    context = session.sparkContext
    context.getCheckpointDir.return_value = f"file:{tmp_path}/application"
    assert get_scratch_root(session) == f"file:{tmp_path}/application"
    context.setCheckpointDir.assert_not_called()
    context.getCheckpointDir.return_value = f"file:{tmp_path}-other/application"
    get_scratch_root(session)
    context.setCheckpointDir.assert_called_once_with(str(tmp_path))
