"""Pack tokenised documents into training sequences using Karmarkar-Karp differencing.

Documents are hash-partitioned into pools of a few megabytes in a single shuffle, which also
randomises the corpus order. Each pool is tokenised and packed independently. This bounds memory use
and makes the result independent of input partitioning and task retries.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from patronlens.llm.batches import ROW_BYTES, Columns, map_batches, concat_ranges
from patronlens.llm.columns import null_to_empty
from patronlens.llm.differencing import fit
from patronlens.llm.encoders import ids_by_definition, cache_per_worker
from patronlens.operators.joins import lookup_join

TOKEN_ID_BYTES = 4
# Pools are evenly sized, so round-robin assignment gives balanced tasks of a predictable size.
POOLS_PER_TASK, MAX_TASKS = 4, 200_000
_SEQUENCE_BITS = 32
_PIECE_SCHEMA = """start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,
    ids binary"""


class _Piece(NamedTuple):
    sequence: int
    row: int
    start: int
    length: int


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    max_padding: float = 0.01,
    pool_bytes: int = 4 << 20,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each row, append ``eos_id`` and assign every token to exactly one sequence.

    Each output row is a piece of a document: its key, its ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence (pieces
    are contiguous), and its token ``ids`` as little-endian uint32. Sequence ids are unique but not
    consecutive.

    Documents are kept whole unless they exceed ``capacity``. While any sequence overflows, more
    sequences are added to the pool, up to a fraction ``max_padding`` above the minimum count. Any
    remaining overflow is split off and moved to the least-loaded sequences; use a large
    ``max_padding`` to avoid these splits.

    Null or empty text is encoded as just ``eos_id``. Duplicate rows are all packed, since source
    mixing repeats them on purpose. Copies of a row are spread across all pools if there are too
    many for one task.
    """
    df = documents.select(
        col(key_col).alias("key"), null_to_empty(text_col).alias("text")
    )
    get_encoder = cache_per_worker(
        documents.sparkSession, tokenizer_path, ids_by_definition
    )

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pool_batches = _iter_pool_batches(batches, 2 * pool_bytes)
        for pool, chunks in groupby(
            pool_batches, lambda chunk: chunk["pool"][0].as_py()
        ):
            next_sequence_id = pool << _SEQUENCE_BITS
            for chunk in chunks:
                encoded = get_encoder()(chunk["text"])
                token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
                token_ids = np.insert(
                    encoded.values.to_numpy(), np.cumsum(token_counts), eos_id
                )
                pieces = _pack_sequences(
                    token_ids, token_counts + 1, capacity, max_padding
                )
                pieces["key"] = chunk["key"].take(pieces["row"])
                pieces["sequence_id"] += next_sequence_id
                next_sequence_id = pieces["sequence_id"].max() + 1
                yield pieces

    output_schema = f"key {dict(df.dtypes)['key']}, {_PIECE_SCHEMA}"
    sorted_df = _partition_into_pools(df, pool_bytes).sortWithinPartitions(
        "pool", "key", "text"
    )
    return map_batches(sorted_df, pack_pools, output_schema).withColumnRenamed(
        "key", key_col
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, unpadded ``tokens`` count and padded ``ids``.

    A sequence whose length is a power of two fits a smaller batch shape and is not padded.
    """
    sorted_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(sorted_ids, lit(b""), lambda acc, ids: concat(acc, ids))
    num_tokens = F.sum("length")
    num_bytes = (
        when(bit_count(num_tokens) == 1, num_tokens).otherwise(capacity)
        * TOKEN_ID_BYTES
    )
    padded = rpad(
        concatenated,
        num_bytes.cast("int"),
        lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little")),
    )
    return pieces.groupBy("sequence_id").agg(
        num_tokens.alias("tokens"), padded.alias("ids")
    )


def _partition_into_pools(df: DataFrame, pool_bytes: int) -> DataFrame:
    """Assign each row to a ``pool`` and repartition so that each task gets a few whole pools."""
    hashed = df.withColumn("hash", xxhash64("key", "text"))
    hash_stats = hashed.groupBy("hash").agg(
        count("*").alias("copies"),
        F.sum(octet_length("text") + ROW_BYTES).alias("bytes"),
    )
    is_hot_key = expr(f"copies > 1 AND bytes > {POOLS_PER_TASK * pool_bytes}")
    total_bytes, num_hot_keys = hash_stats.agg(
        F.sum("bytes"), count_if(is_hot_key)
    ).first()
    num_pools = ceil((total_bytes or 1) / pool_bytes)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(num_pools, parallelism), min(ceil(num_pools / POOLS_PER_TASK), MAX_TASKS)
    )
    if num_hot_keys:
        hashed = _salt_duplicate_rows(
            hashed, hash_stats.filter(is_hot_key).drop("bytes"), num_tasks
        )
    pooled = hashed.select("key", "text", pmod("hash", num_pools).alias("pool"))
    return pooled.repartitionById(num_tasks, (col("pool") % num_tasks).cast("int"))


def _salt_duplicate_rows(
    hashed: DataFrame, hot_keys: DataFrame, num_tasks: int
) -> DataFrame:
    """Salt the hash of each row that matches ``hot_keys``, so that every copy gets its own hash.

    Identical rows cannot be numbered deterministically, so they are counted and regenerated with a
    copy index. The copies are generated in ranges so that no single task has to produce them all.
    """
    joined = lookup_join(hashed, hot_keys, ["hash"], frequency="copies")
    salted = (
        joined.filter("copies IS NOT NULL")
        .groupBy(*hashed.columns)
        .count()
        .withColumn("stretch", F.ceil(sqrt("count")))
        .withColumn("first", expr("explode(sequence(0L, count - 1, stretch))"))
        .repartition(num_tasks, "hash", "first")
        .withColumn(
            "copy", expr("explode(sequence(first, least(first + stretch, count) - 1))")
        )
        .select("key", "text", xxhash64("hash", "copy").alias("hash"))
    )
    return joined.filter("copies IS NULL").drop("copies").unionByName(salted)


def _iter_pool_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per pool of a sorted partition.

    A pool that is oversized due to hash skew or duplicates is split into several chunks.
    """

    def iter_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        current_pool, current_bytes = None, 0
        for batch in batches:
            pool_ids = batch["pool"].to_numpy()
            row_sizes = (
                pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
            )
            offsets = np.cumsum(row_sizes) - row_sizes
            offsets += (
                np.where(pool_ids == current_pool, current_bytes, 0)
                - offsets[np.searchsorted(pool_ids, pool_ids)]
            )
            current_pool = pool_ids[-1]
            current_bytes = offsets[-1] + row_sizes[-1]
            chunk_ids = offsets // max_bytes
            boundaries = np.flatnonzero(np.diff(pool_ids) | np.diff(chunk_ids)) + 1
            for start, stop in pairwise([0, *boundaries.tolist(), len(pool_ids)]):
                yield (pool_ids[start], chunk_ids[start]), batch[start:stop]

    for _, group in groupby(iter_slices(), lambda item: item[0]):
        yield pa.concat_batches([batch_slice for _, batch_slice in group])


def _pack_sequences(
    token_ids: np.ndarray, token_counts: np.ndarray, capacity: int, max_padding: float
) -> Columns:
    """Split documents into pieces, bin-pack them and return the pieces ordered by sequence."""
    piece_counts = -(-token_counts // capacity)
    row = np.repeat(np.arange(len(token_counts)), piece_counts)
    start = concat_ranges(0 * piece_counts, piece_counts) * capacity
    length = np.minimum(token_counts[row] - start, capacity)

    is_full = length == capacity
    max_sequences = int(ceil(token_counts.sum() / capacity) * (1 + max_padding))
    sequence = np.cumsum(is_full) - 1
    sequence[~is_full] = is_full.sum() + fit(
        length[~is_full], capacity, max_sequences - is_full.sum()
    )
    pieces = map(_Piece._make, np.column_stack([sequence, row, start, length]).tolist())
    sequence, row, start, length = np.array(
        sorted(_redistribute_overflow(pieces, capacity))
    ).T.copy()

    offsets = np.append(0, np.cumsum(length))
    input_starts = (np.cumsum(token_counts) - token_counts)[row] + start
    packed = np.concatenate(
        [token_ids[pos : pos + size] for pos, size in zip(input_starts, length)],
        dtype="<u4",
    )
    buffers = [None, pa.py_buffer(offsets * TOKEN_ID_BYTES), pa.py_buffer(packed)]
    return {
        "row": row,
        "start": start,
        "length": length,
        "doc_tokens": token_counts[row],
        "sequence_id": sequence,
        "offset": offsets[:-1] - offsets[np.searchsorted(sequence, sequence)],
        "ids": pa.Array.from_buffers(pa.large_binary(), len(row), buffers),
    }


def _redistribute_overflow(pieces: Iterable[_Piece], capacity: int) -> Iterator[_Piece]:
    """Move the overflow from each overfull sequence's longest piece to the least-loaded sequences."""
    loads, overflow = Counter(), []
    for piece in sorted(pieces, key=lambda piece: piece.length):
        retained_length = min(piece.length, capacity - loads[piece.sequence])
        loads[piece.sequence] += retained_length
        if retained_length:
            yield piece._replace(length=retained_length)
        if retained_length < piece.length:
            overflow.append(
                (
                    piece.length - retained_length,
                    piece.row,
                    piece.start + retained_length,
                )
            )

    load_heap = sorted((load, sequence) for sequence, load in loads.items())
    for length, row, start in sorted(overflow, reverse=True):
        while length:
            load, sequence = load_heap[0]
            moved_length = min(length, capacity - load)
            heapq.heapreplace(load_heap, (load + moved_length, sequence))
            yield _Piece(sequence, row, start, moved_length)
            start = start + moved_length
            length = length - moved_length
