"""Test that persisted tables stay consistent across failed writes, reruns and replayed batches."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from patronlens.plans import preparation, segments, updates
from patronlens.plans.preparation_sql import FEATURE_MATRIX
from patronlens.plans.scoring_sql import clv_tiers_sql, rfm_scores_sql
from patronlens.plans.segments_sql import SEGMENT_MEMBERS
from patronlens.plans.updates_sql import MERGE_PROFILE_UPDATES
from patronlens.sources import keyed_table, store, workspace
from patronlens.sources.customer_table import CustomerTable
from patronlens.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    collect_column,
    customers,
    profile_updates,
    run_sql,
)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        store.read_table(spark, path)
    store.write_table(spark.range(2), path)
    with pytest.raises(PySparkException):
        store.write_table(spark.range(9).filter("assert_true(id < 8) IS NULL"), path)
    assert collect_column(store.read_table(spark, path), "id") == [0, 1]
    store.write_table(store.read_table(spark, path).selectExpr("id + 5 AS id"), path)
    assert collect_column(store.read_table(spark, path), "id") == [5, 6]


def test_partition_writes_are_idempotent(spark, tmp_path):
    path = str(tmp_path / "parts")
    assert store.read_partitions(spark, path, "id bigint").collect() == []
    for partition, start in (("a", 0), ("b", 10), ("a", 20)):
        store.write_part_once(
            spark, path, partition, lambda: spark.range(start, start + 2)
        )
    assert collect_column(store.read_partitions(spark, path, "id bigint"), "id") == [
        0,
        1,
        10,
        11,
    ]


@pytest.mark.parametrize(
    ("starting_rows", "folded_into"), [(0, "snapshots"), (50, "digests")]
)
def test_keyed_table_keeps_latest_row_across_compactions(
    spark, tmp_path, monkeypatch, starting_rows, folded_into
):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 2)
    schema = {"key": "int", "age": "int"}
    expected = dict.fromkeys(range(starting_rows), 2)
    table = keyed_table.KeyedTable(spark, str(tmp_path), schema, ("key",), ("age",))
    table.start_with(create_local_df(spark, expected.items(), "key int, age int"))
    for key, age in [(1, 5), (2, 1), (1, 2), (2, 3), (2, 3)]:
        table.upsert(create_local_df(spark, [(key, age)], "key int, age int"))
        expected[key] = max(expected.get(key, 0), age)
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert len(store.list_committed_versions(spark, f"{tmp_path}/{folded_into}")) >= 3


def test_lookup_prunes_files_by_key_range(spark, tmp_path, many_partitions):
    table = keyed_table.KeyedTable(
        spark, str(tmp_path), {"id": "bigint", "age": "int"}, ("id",), ("age",)
    )
    keys_df = create_local_df(spark, [(3,), (7,), (None,), (-1,)], "id bigint")
    assert table.rows_for(keys_df).collect() == []
    table.start_with(spark.range(1000).selectExpr("id", "1 AS age"))
    assert (
        len(table.read().inputFiles()) == 4
        and len(table.rows_for(keys_df).inputFiles()) == 1
    )
    table.upsert(create_local_df(spark, [(7, 2), (8, 2)], "id bigint, age int"))
    assert sorted(table.rows_for(keys_df).collect()) == [(3, 1), (7, 2)]


def test_late_arriving_updates_do_not_override_newer_updates_or_deletes(
    spark, tmp_path
):
    older_ts = datetime(2024, 1, 1)
    newer_ts = datetime(2024, 2, 1)
    table = CustomerTable(spark, str(tmp_path))
    table.start_with(customers(spark, recency=[1, 2, 3, 4]))
    newer_batch = [
        (10, newer_ts, True, 1, None),
        (11, newer_ts, False, 2, None),
        (12, newer_ts, False, 3, 30),
    ]
    older_batch = [
        (20, older_ts, False, 1, 9),
        (21, older_ts, False, 2, 9),
        (22, older_ts, True, 3, None),
    ]
    tied_batch = [
        (31, older_ts, False, 5, 51),
        (30, older_ts, False, 5, 50),
        (32, older_ts, True, 6, None),
    ]
    for batch in (newer_batch, older_batch, tied_batch, newer_batch):
        table.apply(profile_updates(spark, batch))
    result_df = table.read().select("id", "recency", "last_update_id")
    assert sorted(result_df.collect()) == [
        (2, None, 11),
        (3, 30, 12),
        (4, 4, None),
        (5, 51, 31),
    ]


def test_resegmentation_is_idempotent_and_matches_full_rescoring(
    spark, small_dir, tmp_path
):
    first_run_df, second_run_df = (
        updates.resegment_after_updates(spark, small_dir, str(tmp_path))
        for _ in range(2)
    )
    assert_same_rows(second_run_df, first_run_df)
    merged_sql = f"({MERGE_PROFILE_UPDATES})"
    sql = f"""SELECT id, segment, clv_segment
        FROM ({rfm_scores_sql(merged_sql)}) JOIN ({clv_tiers_sql(merged_sql)}) USING (id)"""
    assert_same_rows(
        store.read_table(spark, f"{tmp_path}/labels"), run_sql(sql, small_dir)
    )


def test_member_export_overwrites_only_its_own_segment(
    spark, data_dir, small_dir, tmp_path
):
    previous_members = segments.segment_members(
        spark, data_dir, str(tmp_path)
    ).toArrow()
    current_df = segments.segment_members(spark, small_dir, str(tmp_path))
    assert (
        segments.segment_members(spark, small_dir, str(tmp_path), "at risk").collect()
        == []
    )
    for reader in (spark.read, spark.read.option("recursiveFileLookup", True)):
        assert_same_rows(
            reader.parquet(f"{tmp_path}/members/At+Risk"),
            run_sql(SEGMENT_MEMBERS, small_dir),
        )
    assert_same_rows(current_df, run_sql(SEGMENT_MEMBERS, small_dir))
    assert_same_rows(
        store.read_table(spark, f"{tmp_path}/earlier_members/At+Risk"), previous_members
    )


def test_standardize_features_persists_scaler(spark, small_dir, tmp_path):
    preparation.standardize_features(spark, small_dir, str(tmp_path))
    sql = f"""SELECT name AS feature, avg(value) AS mean, stddev_pop(value) AS std
        FROM (UNPIVOT ({FEATURE_MATRIX}) ON COLUMNS(* EXCLUDE id)) GROUP BY name"""
    assert_same_rows(
        store.read_table(spark, f"{tmp_path}/scaler"), run_sql(sql, small_dir)
    )


def test_default_output_dir_is_under_checkpoint_dir(spark):
    assert workspace.resolve_output_dir(spark, None, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
