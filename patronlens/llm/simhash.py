"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, 2002).

Only keys and fingerprints are shuffled. Fingerprints are deduplicated before the trie join, so a
group of exact duplicates costs the same as a single document.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, isnull, struct

from patronlens.clustering.components import connected_components
from patronlens.functions.expressions import unique_column_name
from patronlens.llm.batches import apply_text_udf, concat_ranges, split_words
from patronlens.llm.columns import null_to_empty
from patronlens.llm.hamming_trie import MAX_NODE_KEYS, find_spanning_edges
from patronlens.operators.joins import even_join, lookup_join
from patronlens.operators.ranking import get_latest_per_key
from patronlens.sources.workspace import materialize

HASH_SEED = 42


def fingerprint(text_col: str, shingle_size: int = 4) -> Column:
    """Return the signed 64-bit SimHash: the bits set in over half of the text's shingle hashes.

    ASCII letters are lowercased. Each shingle, including duplicates, is joined with spaces and
    hashed with XXH64. A text with fewer than ``shingle_size`` words forms a single shingle, and a
    text with no words has fingerprint 0.
    """

    def compute_simhash(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"bits": _majority_vote_bits(*_hash_shingles(texts, shingle_size))}

    return apply_text_udf(compute_simhash, "bits bigint", null_to_empty(text_col))[
        "bits"
    ]


def near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id``.

    See ``cluster_fingerprints``. Null and empty texts have fingerprint 0, which is clustered like
    any other value.
    """
    fingerprints_df = documents.select(
        key, fingerprint(text_col, shingle_size).alias("fingerprint")
    )
    return cluster_fingerprints(fingerprints_df, max_distance, key)


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = 4,
    key: str = "doc_id",
    max_node_keys: int = MAX_NODE_KEYS,
) -> DataFrame:
    """Label each ``key`` and ``fingerprint`` with ``component_id``, its component's smallest key.

    Fingerprints within Hamming distance ``max_distance`` are connected, transitively. Duplicate
    rows are preserved. Rows with a null key are clustered too, but ``component_id`` is null only
    if every key in the component is null.
    """
    fingerprints_df = materialize(
        fingerprints_df.select(col(key).alias("key"), "fingerprint")
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("rows")
        )
    )
    edges = find_spanning_edges(
        distinct_df.select("fingerprint"), max_distance, max_node_keys
    )
    components = connected_components(edges)
    roots_df = components.rows.selectExpr("node AS fingerprint", "component")
    # Most documents are singleton components and need no further join.
    clustered_df = materialize(
        even_join(distinct_df, roots_df, ["fingerprint"], components.at_most)
        .filter("rows > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    labels_df = clustered_df.groupBy("component").agg(
        F.min("first").alias("name"), count("*").alias("members")
    )
    labeled_df = lookup_join(
        clustered_df, labels_df, ["component"], frequency="members"
    )
    labeled_df = labeled_df.select("fingerprint", "name", "rows")
    return lookup_join(
        fingerprints_df, labeled_df, ["fingerprint"], frequency="rows"
    ).select(
        col("key").alias(key),
        "fingerprint",
        coalesce("name", "key").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove near duplicates, keeping each group's document with the smallest key unchanged.

    Rows with the same key, including null, are treated as versions of one document. If that
    document is retained, exactly one version is returned: the one whose text sorts last.
    """
    groups_df = near_duplicate_groups(
        documents, shingle_size, max_distance, key, text_col
    )
    keep_col = unique_column_name("_stays", documents)
    count_col = unique_column_name("_rows", documents)
    keep_flags_df = groups_df.groupBy(key).agg(
        bool_or(col(key).eqNullSafe(col("component_id"))).alias(keep_col),
        count("*").alias(count_col),
    )
    duplicates_df = materialize(
        keep_flags_df.filter(~col(keep_col) | (col(count_col) > 1))
    )
    duplicate_count = duplicates_df.count()
    flagged_df = lookup_join(
        documents, duplicates_df, [key], at_most=duplicate_count, frequency=count_col
    ).drop(count_col)
    unique_df = flagged_df.filter(isnull(keep_col)).drop(keep_col)
    if duplicates_df.filter(keep_col).isEmpty():
        return unique_df
    versions_df = (
        flagged_df.filter(keep_col)
        .drop(keep_col)
        .select(key, text_col, struct("*").alias("_row"))
    )
    return unique_df.union(
        get_latest_per_key(versions_df, [key], [text_col]).select("_row.*")
    )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, and the number of shingles per text."""
    words, text_indices = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(text_indices, minlength=len(texts))
    widths = np.minimum(word_counts, shingle_size)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    start_words = concat_ranges(np.cumsum(word_counts) - word_counts, shingle_counts)

    # Join all words with single spaces so that every shingle is a slice of one byte buffer.
    all_words = pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary()))
    buffer = pc.binary_join(all_words, b" ")[0].as_py()
    offsets = np.append(0, np.cumsum(pc.binary_length(words).to_numpy() + 1))
    starts = offsets[start_words]
    ends = offsets[start_words + np.repeat(widths, shingle_counts)] - 1
    shingles = map(buffer.__getitem__, map(slice, memoryview(starts), memoryview(ends)))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        len(start_words),
    )
    return hashes, shingle_counts


def _majority_vote_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in over half of each text's hashes, counting one byte at a time."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    votes = [
        np.bincount(bin_offsets + byte, minlength=len(counts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(votes) > counts[:, None], axis=1).view("<i8").ravel()
    )
