"""Test rendezvous hashing properties and contiguous slot numbering within shards."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from patronlens.llm import sharding
from patronlens.llm.queries import read_table, shard_layout
from patronlens.llm.sharding import (
    assign_shards,
    find_moved_records,
    shard_for_key,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    in_order,
    with_colliding_columns,
)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shard = shard_for_key(col("id"), {3: 1, 7: 2, 8: 0, 20: 5})
    counts = dict(spark.range(40_000).groupBy(shard).count().collect())
    assert counts == pytest.approx({3: 5000, 7: 10_000, 20: 25_000}, rel=0.05)


def test_resharding_moves_records_only_to_or_from_changed_shard(spark):
    keys_df = spark.range(11_000)
    weights = dict.fromkeys(range(10), 1)
    moved_counts = Counter(
        row.new_shard for row in find_moved_records(keys_df, 10, 11, "id").collect()
    )
    assert moved_counts == pytest.approx({10: 1000}, rel=0.1)
    assert {
        row.old_shard
        for row in find_moved_records(
            keys_df, weights, weights | {4: 0}, "id"
        ).collect()
    } == {4}
    assert {
        row.new_shard
        for row in find_moved_records(
            keys_df, weights, weights | {2: 3}, "id"
        ).collect()
    } == {2}


def test_shard_is_independent_of_key_type(spark):
    is_mismatch = shard_for_key(col("id"), 40) != shard_for_key(
        col("id").cast("int"), 40
    )
    assert spark.range(500).filter(is_mismatch).isEmpty()


def test_slots_are_independent_of_partitioning_and_slice_count(
    spark, many_partitions, monkeypatch
):
    df = make_documents_df(spark, ["text"] * 900, sources=["hot", None, "hot"] * 300)
    rows = in_order(assign_shards(df, 5, key="source"))
    assert_contiguous_slots(rows)
    assert len({(row.source, row.shard) for row in rows}) == 2
    monkeypatch.setattr(sharding, "SLICES", 16)
    assert in_order(assign_shards(df.repartition(7), 5, key="source")) == rows


def test_edge_case_rows_are_all_assigned_and_written(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "long " * 300_000] * 2
    df = with_colliding_columns(
        make_documents_df(spark, texts, [None, 1, 1] * 6)
    ).withColumn("slot", lit("x"))
    write_shards(assign_shards(df, 3), str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    assert_contiguous_slots(rows)
    assert_colliding_columns_preserved(rows)


def test_empty_input_and_invalid_weights(spark):
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []
    for shards in (0, {0: -1, 1: 2}, {0: float("nan")}):
        with pytest.raises(ValueError, match="weights"):
            shard_for_key(lit(1), shards)


def test_shard_layout_on_sample_corpus(spark, small_dir):
    rows = in_order(shard_layout(spark, small_dir))
    assert_contiguous_slots(rows)
    for row, document in zip(
        rows, in_order(read_table(spark, small_dir, "documents")), strict=True
    ):
        text_bytes = document.text.encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        assert 0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)
