"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998), in pure Spark SQL.

Each shard is scored by hashing its ID with the record's key, and the lowest score is selected.
Adding, removing or reweighting a shard therefore only moves records into or out of that shard.
"""

from collections.abc import Mapping, Sequence
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    log,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from patronlens.functions.expressions import typed_literal, unique_column_name
from patronlens.llm.columns import bind_once, hash_uniform, with_lookup

# Approximate total number of hash ranges, across all shards, used to assign slots.
SLICES = 1 << 16

# Either a count of equally weighted shards or a mapping from shard ID to weight.
ShardSpec = int | Mapping[int, float]


def shard_for_key(key: Column, shards: ShardSpec) -> Column:
    """Return the shard ID for a key. Shards receive keys in proportion to their weights.

    Keys are hashed as strings, so changing the integer type does not affect the assignment. Null
    is a valid key. Ties go to the lower shard ID.
    """
    weights = _resolve_shard_weights(shards)
    entries = [
        {"shard": shard, "weight": weight}
        for shard, weight in weights.items()
        if weight
    ]
    shard_array = typed_literal(entries, "array<struct<shard: int, weight: double>>")

    def select_shard(key_hash: Column) -> Column:
        def score_shard(entry: Column) -> Column:
            # Each exponential variate is the minimum with probability proportional to its rate.
            score = -log(hash_uniform(key_hash, entry["shard"])) / entry["weight"]
            return struct(score.alias("wait"), entry["shard"].alias("shard"))

        return array_min(transform(shard_array, score_shard))["shard"]

    return bind_once(xxhash64(key.cast("string")), select_shard)


def assign_shards(
    rows: DataFrame,
    shards: ShardSpec,
    key: str = "doc_id",
    id_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a consecutive zero-based index within the shard.

    Slots are ordered by a hash of ``id_cols``, giving a deterministic pseudorandom order in which
    duplicate rows are adjacent. Each hash range is numbered independently and then offset by the
    row count of the preceding ranges, so no task holds an entire shard or all rows of a hot key.
    Rows with equal ``id_cols`` do share a task, so add columns if many IDs are duplicated or null.
    """
    shard_count = len(_resolve_shard_weights(shards))
    range_bits = max((SLICES // shard_count).bit_length() - 1, 1)
    sort_hash = xxhash64(*id_cols)
    slice_col = unique_column_name("_slice", rows)
    sharded_df = rows.withColumn("shard", shard_for_key(col(key), shards)).withColumn(
        slice_col,
        struct("shard", shiftright(sort_hash, 64 - range_bits).alias("range")),
    )
    running_count = F.sum("count").over(
        Window.partitionBy(f"{slice_col}.shard").orderBy(f"{slice_col}.range")
    )
    offsets_df = (
        sharded_df.groupBy(slice_col)
        .count()
        .select(slice_col, running_count - col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(slice_col).orderBy(sort_hash, *id_cols)
    )
    return with_lookup(
        sharded_df.withColumn("slot", row_number),
        col(slice_col),
        offsets_df,
        lambda offset: struct((offset + col("slot") - 1).alias("slot")),
        at_most=shard_count << range_bits,
    ).drop(slice_col)


def find_moved_records(
    rows: DataFrame, old_shards: ShardSpec, new_shards: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with their ``old_shard`` and ``new_shard``."""
    shard_cols = {
        "old_shard": shard_for_key(col(key), old_shards),
        "new_shard": shard_for_key(col(key), new_shards),
    }
    return rows.withColumns(shard_cols).filter("old_shard != new_shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _resolve_shard_weights(shards: ShardSpec) -> dict[int, float]:
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not any(weights.values()) or not all(
        isfinite(w) and w >= 0 for w in weights.values()
    ):
        raise ValueError(
            "Shard weights must be finite, none negative and at least one positive."
        )
    return weights
