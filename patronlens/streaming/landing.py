"""Streaming ingestion of customer CSV files."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronlens.functions.expressions import aliased_exprs
from patronlens.operators import ingest
from patronlens.schema import CUSTOMER_SCHEMA, TableSchema, to_ddl
from patronlens.session import run_concurrently
from patronlens.sources.csv_files import number_lines, stream_lines
from patronlens.sources.store import read_partitions, write_part_once
from patronlens.streaming.job import StreamJob

_COUNT_COLUMNS = ("line_count", *ingest.STATUSES)


def ingest_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    layout: TableSchema = CUSTOMER_SCHEMA,
) -> StreamJob:
    """Stream the CSV files in ``input_dir`` through :func:`ingest_lines`."""
    return ingest_lines(
        stream_lines(spark, input_dir), output_dir, layout, number_lines
    )


def ingest_lines(
    lines_df: DataFrame,
    output_dir: str,
    layout: TableSchema = CUSTOMER_SCHEMA,
    preprocess: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamJob:
    """Append valid lines to ``landing`` and invalid lines to ``quarantine``, counting both per file.

    Each micro-batch writes one partition per table, and a replayed batch writes only its
    uncommitted partitions. The job's result is the line counts per file.
    """
    table_builders = {
        "landing": partial(ingest.loaded_customers, layout=layout, keep=ingest.PLACE),
        "quarantine": partial(ingest.rejected_lines, layout=layout),
        "tally": ingest.tally_lines,
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        partition = f"batch-{batch_id}"
        validated_df = ingest.check_lines(preprocess(batch_df), layout)
        write_tasks = (
            partial(
                write_part_once,
                spark,
                f"{output_dir}/{name}",
                partition,
                partial(build, validated_df),
            )
            for name, build in table_builders.items()
        )
        run_concurrently(spark, *write_tasks)

    def read_line_counts() -> DataFrame:
        schema = to_ddl(
            {"file_name": "string", **dict.fromkeys(_COUNT_COLUMNS, "bigint")}
        )
        counts_df = read_partitions(
            lines_df.sparkSession, f"{output_dir}/tally", schema
        )
        return counts_df.groupBy("file_name").agg(
            *aliased_exprs(**{name: f"sum({name})" for name in _COUNT_COLUMNS})
        )

    return StreamJob(
        lines_df.sparkSession,
        lines_df.writeStream.foreachBatch(process_batch),
        output_dir,
        read_line_counts,
    )


def read_landed_customers(
    spark: SparkSession, output_dir: str, layout: TableSchema = CUSTOMER_SCHEMA
) -> DataFrame:
    """Read all valid lines as typed records, with their source file and line number."""
    schema = to_ddl({"file_name": "string", "line_no": "bigint", **layout})
    return read_partitions(spark, f"{output_dir}/landing", schema)


def read_quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all quarantined lines with their rejection reasons."""
    return read_partitions(spark, f"{output_dir}/quarantine", to_ddl(ingest.QUARANTINE))
