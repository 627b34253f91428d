"""Convert Arrow batches to and from blocks of NumPy columns for computation inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import patronlens
from patronlens.schema import TableSchema, to_ddl

# Maps column names to values. An array column becomes a matrix, so its rows must have equal length.
Block = dict[str, np.ndarray]


def map_blocks(
    df: DataFrame,
    func: Callable[[Iterator[Block]], Iterable[Block]],
    layout: TableSchema,
) -> DataFrame:
    """Apply ``func`` to each partition's blocks. Its output must match the schema ``layout``."""
    # Pickle the task code by value, so executors do not need this package installed.
    cloudpickle.register_pickle_by_value(patronlens)
    column_names = list(layout)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in func(_from_arrow(batch) for batch in batches if batch.num_rows):
            if len(block[column_names[0]]):
                yield pa.record_batch(
                    [_to_arrow(block[name]) for name in column_names],
                    names=column_names,
                )

    return df.mapInArrow(process_batches, to_ddl(layout))


def collect_block(df: DataFrame) -> Block:
    """Collect a DataFrame to the driver as one block. The DataFrame must be of bounded size."""
    return _from_arrow(df.toArrow())


def take(block: Block, selector: np.ndarray | slice) -> Block:
    """Select rows from a block by index array, boolean mask or slice."""
    return {name: column[selector] for name, column in block.items()}


def concat_blocks(blocks: Iterable[Block]) -> Block:
    """Concatenate one or more blocks into a single block."""
    parts = list(blocks)
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def coalesce_blocks(blocks: Iterable[Block], min_rows: int) -> Iterator[Block]:
    """Merge consecutive blocks so that all but the last have at least ``min_rows`` rows."""
    buffer, num_rows = [], 0
    for block in blocks:
        buffer.append(block)
        num_rows += len(block["id"])
        if num_rows >= min_rows:
            yield concat_blocks(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield concat_blocks(buffer)


def single_row_block(**values: float | np.ndarray) -> Block:
    """Build a single-row block from the given column values."""
    return {name: np.array([value]) for name, value in values.items()}


def group_sorted_blocks(
    blocks: Iterable[Block], key: str
) -> Iterator[tuple[int, Iterator[Block]]]:
    """Group a stream of blocks, already sorted by ``key``, into one stream per key."""

    def split_by_key() -> Iterator[Block]:
        for block in blocks:
            keys = block[key]
            boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            for start, stop in pairwise([0, *boundaries, len(keys)]):
                yield take(block, slice(start, stop))

    return groupby(split_by_key(), lambda chunk: chunk[key][0])


def _from_arrow(table: pa.Table | pa.RecordBatch) -> Block:
    block = {}
    for name, column in zip(table.column_names, table.columns):
        array = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        if pa.types.is_list(array.type):
            values = array.flatten().to_numpy(zero_copy_only=False)
            block[name] = values.reshape(len(array), len(values) // max(len(array), 1))
        else:
            block[name] = array.to_numpy(zero_copy_only=False)
    return block


def _to_arrow(column: np.ndarray) -> pa.Array:
    if column.ndim == 1:
        return pa.array(column)
    offsets = np.arange(len(column) + 1, dtype=np.int32) * column.shape[1]
    return pa.ListArray.from_arrays(offsets, column.ravel())
