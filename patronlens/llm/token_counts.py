"""Token counts per field or section, attributed using token character offsets.

Encoding sections separately produces different tokens from those a model sees. Each document is
therefore encoded once in full, and its token spans are interval-joined to its sections. Both lists
are sorted and belong to the same row, so the join is a task-local binary search with no shuffle.
"""

from collections.abc import Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    flatten,
    length,
    lit,
    struct,
    transform,
    when,
)

from patronlens.functions.expressions import (
    with_columns_evaluated_once,
    unique_column_name,
)
from patronlens.llm.batches import Columns, apply_text_udf, concat_ranges
from patronlens.llm.columns import match_spans, null_to_empty, with_struct_fields
from patronlens.llm.encoders import (
    SpanEncoder,
    cache_per_worker,
    spans_by_definition,
    spans_by_ranks,
)

# How to assign a token that crosses a boundary: to the section with the largest overlap (ties go
# to the earlier one), or to the first or last section it overlaps.
BoundaryRule = Literal["most", "first", "last"]
_COUNTS_SCHEMA = """n_tokens bigint, section_tokens array<int>, crossing_tokens bigint,
    unassigned_tokens bigint"""


def sentence_spans(text_col: str = "text") -> Column:
    """Return spans covering the text, one per sentence or line, including trailing whitespace."""
    return match_spans(null_to_empty(text_col), r"[^.!?\n]++[.!?\s]*+|[.!?\s]++")


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate fields into ``text`` and add their spans as ``sections``. Nulls become empty."""
    values = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    sections, start = [], lit(0)
    for value in values:
        end = start + length(value)
        sections.append(struct(start.alias("start"), end.alias("end")))
        start = end + len(separator)
    return df.withColumns(
        {"text": concat_ws(separator, *values), "sections": array(sections)}
    )


def count_tokens(
    documents: DataFrame,
    sections: Column,
    vocab_path: str,
    rule: BoundaryRule = "most",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` and its breakdown into ``section_tokens`` and ``unassigned_tokens``.

    ``sections`` is an array of ``start`` and exclusive ``end`` code point offsets in any order;
    counts are returned in the same order. Where sections overlap, characters belong to the one that
    starts first. ``crossing_tokens`` overlap a section without being contained in it and are
    assigned according to ``rule``. Tokens that overlap no section are unassigned, so every token is
    counted exactly once.

    ``vocab_path`` points to a ``tiktoken`` ranks file or a ``tokenizers`` JSON file. Special token
    strings are encoded as ordinary text. Null or empty texts have no tokens, a null ``sections``
    array is treated as empty, and a section with a null bound gets no tokens. Duplicate rows get
    identical results.
    """
    if rule not in get_args(BoundaryRule):
        raise ValueError(f"The rule must be one of {get_args(BoundaryRule)}.")
    encoder_factory = (
        spans_by_definition if vocab_path.endswith(".json") else spans_by_ranks
    )
    get_encoder = cache_per_worker(documents.sparkSession, vocab_path, encoder_factory)

    def get_bounds(section: Column) -> Column:
        has_bounds = section["start"].isNotNull() & section["end"].isNotNull()
        return array(
            *(
                when(has_bounds, section[field]).otherwise(0)
                for field in ("start", "end")
            )
        )

    bounds_col = unique_column_name("_bounds", documents)
    # Spark cannot plan a Python UDF whose argument has nested lambdas, so evaluate it separately.
    with_bounds_df = with_columns_evaluated_once(
        documents,
        **{bounds_col: coalesce(flatten(transform(sections, get_bounds)), array())},
    )
    counts = apply_text_udf(
        lambda texts, spans: _count_section_tokens(texts, spans, get_encoder(), rule),
        _COUNTS_SCHEMA,
        null_to_empty(text_col),
        col(bounds_col),
    )
    return with_struct_fields(with_bounds_df, counts).drop(bounds_col)


def _count_section_tokens(
    texts: pa.Array, sections: pa.ListArray, encode: SpanEncoder, rule: str
) -> Columns:
    """Count tokens per section, using batch-wide offsets so that one join covers all texts."""
    strings = texts.to_pylist()
    text_lengths = np.array([len(string) for string in strings])
    text_offsets = np.cumsum(text_lengths) - text_lengths
    starts, ends = zip(*map(encode, strings))
    n_tokens = np.array([len(token_starts) for token_starts in starts])
    token_spans = np.stack([np.concatenate(starts), np.concatenate(ends)]) + np.repeat(
        text_offsets, n_tokens
    )

    n_sections = sections.value_lengths().to_numpy() // 2
    text_indices = np.repeat(np.arange(len(strings)), n_sections)
    section_spans = (
        sections.flatten()
        .to_numpy()
        .reshape(-1, 2)
        .T.clip(0, text_lengths[text_indices])
        + text_offsets[text_indices]
    )
    contained, crossing = _interval_join(token_spans, section_spans, rule)

    def sum_per_text(counts: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, counts, len(strings)).astype(np.int64)

    list_offsets = np.append(0, np.cumsum(n_sections))
    return {
        "n_tokens": n_tokens,
        "section_tokens": pa.ListArray.from_arrays(
            list_offsets, (contained + crossing).astype(np.int32)
        ),
        "crossing_tokens": sum_per_text(crossing),
        "unassigned_tokens": n_tokens - sum_per_text(contained + crossing),
    }


def _interval_join(tokens: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """Count the tokens contained in each section and the crossing tokens assigned to it."""
    order = np.argsort(sections[0], kind="stable")
    ends = np.maximum.accumulate(sections.max(axis=0)[order])
    starts = np.maximum(sections[0][order], np.append(0, ends)[:-1])

    # Tokens overlapping a section form a contiguous range; the contained ones form a subrange.
    overlap_start = np.searchsorted(tokens[1], starts, "right")
    overlap_end = np.where(
        starts < ends, np.searchsorted(tokens[0], ends, "left"), overlap_start
    )
    contained_start = np.searchsorted(tokens[0], starts, "left").clip(
        overlap_start, overlap_end
    )
    contained_end = np.searchsorted(tokens[1], ends, "right").clip(
        contained_start, overlap_end
    )

    crossing_counts = np.concatenate(
        [contained_start - overlap_start, overlap_end - contained_end]
    )
    token_indices = concat_ranges(
        np.concatenate([overlap_start, contained_end]), crossing_counts
    )
    section_indices = np.repeat(np.tile(np.arange(len(order)), 2), crossing_counts)
    first_char = np.maximum(tokens[0][token_indices], starts[section_indices])
    overlap_chars = (
        np.minimum(tokens[1][token_indices], ends[section_indices]) - first_char
    )
    precedence = {
        "most": -overlap_chars,
        "first": section_indices,
        "last": -section_indices,
    }[rule]
    match_order = np.lexsort((section_indices, precedence, token_indices))
    assigned_sections = section_indices[
        match_order[np.diff(token_indices[match_order], prepend=-1) != 0]
    ]
    counts = np.stack(
        [
            contained_end - contained_start,
            np.bincount(assigned_sections, minlength=len(order)),
        ]
    )
    return counts[:, np.argsort(order)]
