"""Repartitioning helpers that scale the partition count with the data to bound per-task memory."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

ROWS_PER_TASK = 250_000
PARTITION_COLUMN = "_part"


def estimate_num_partitions(df: DataFrame, expected_rows: int | None = None) -> int:
    """Return a partition count for ``expected_rows`` or ``df``, at least the default parallelism."""
    required_partitions = ceil(
        (df.count() if expected_rows is None else expected_rows) / ROWS_PER_TASK
    )
    return max(required_partitions, df.sparkSession.sparkContext.defaultParallelism)


def repartition_by_keys(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` and add the partition id as ``PARTITION_COLUMN``.

    Aggregations and windows keyed on this column need no further shuffle.
    """
    return df.withColumn(
        PARTITION_COLUMN, _hash_partition_id(num_partitions, *keys)
    ).repartitionById(num_partitions, PARTITION_COLUMN)


def is_evenly_partitioned(df: DataFrame, num_partitions: int, *keys: str) -> bool:
    """Check that hashing by ``keys`` gives no partition more than twice ``ROWS_PER_TASK`` rows."""
    partition_sizes = df.groupBy(_hash_partition_id(num_partitions, *keys)).count()
    return partition_sizes.filter(col("count") > 2 * ROWS_PER_TASK).isEmpty()


def _hash_partition_id(num_partitions: int, *keys: str) -> Column:
    return pmod(xxhash64(*keys), lit(num_partitions)).cast("int")
