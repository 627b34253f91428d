"""Readers for the input tables, and helpers for small tables embedded in a query plan."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronlens.schema import TABLE_SCHEMAS, to_ddl

STREAM_BATCH_BYTES = 32 * 1024**3
MAX_COLLECTED_ROWS = 100_000


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    batch_bytes: int = STREAM_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream, with about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name])).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The braces make the path a glob pattern; a plain path would have to be a directory.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame embedded in the query plan, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_summary(
    summary_df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small aggregate, such as one row per label or month; raise if over ``limit`` rows."""
    rows = summary_df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Expected at most {limit:,} {description}, but there are more."
        )
    return rows
