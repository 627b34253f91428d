"""Helpers for processing Arrow batches of text on executors, in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import patronlens

# Both the JVM and Python hold several copies of a batch, outside Spark-managed memory.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of very short texts also stay small.
ROW_BYTES = 256

Columns = dict[str, Iterable]


def slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    """Split rows into consecutive slices of ``SLICE_BYTES``, exceeded by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def apply_text_udf(
    func: Callable[..., Columns], schema: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply ``func(texts, *extra_cols)`` per slice as an Arrow UDF returning a ``schema`` struct."""
    arrow_schema = _prepare_arrow_execution(SparkSession.active(), schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[rows] for column in columns))
            for rows in slice_by_bytes(columns[0])
        )
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF nondeterministic so the optimizer cannot duplicate the costly call in a filter.
    return arrow_udf(process_batch, StructType.fromDDL(schema)).asNondeterministic()(
        text, *extra_cols
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the batches of each partition; it must yield columns matching ``schema``."""
    arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(result, arrow_schema)
        # Python workers are reused and would otherwise retain the memory this task has freed.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def register_pickle_by_value() -> None:
    """Serialize this package's code by value, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(patronlens)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts in order, and the index of each word's source text."""
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_non_empty),
        pc.list_parent_indices(tokens).filter(is_non_empty).to_numpy(),
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _prepare_arrow_execution(spark: SparkSession, schema: str) -> pa.Schema:
    """Limit the batch size unless already configured, and return the Arrow output schema."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    register_pickle_by_value()
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, layout: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns, layout)
