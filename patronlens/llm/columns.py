"""JVM-native text and array expressions, and helpers for adding result columns to a DataFrame."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    exists,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from patronlens.functions.expressions import unique_column_name
from patronlens.operators.joins import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text_col: str) -> Column:
    """Replace nulls in ``text_col`` with an empty string."""
    return coalesce(col(text_col), lit(""))


def word_count(text_col: str) -> Column:
    """Count the words in ``text_col``."""
    return regexp_count(null_to_empty(text_col), lit(WORD_PATTERN)).cast("bigint")


def hash_uniform(*cols: Column) -> Column:
    """Hash ``cols`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / float(2**52)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Inlined in a lambda, it would run per element."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums in O(log n) passes, doubling the offset on each pass."""

    def add_shifted(sums: Column, power: Column) -> Column:
        offset = call_function("shiftleft", lit(1), power)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    def scan(terms: Column) -> Column:
        max_power = log2(greatest(size(terms) - 1, lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_power), terms, add_shifted)

    return bind_once(values, scan)


def match_spans(
    text: Column,
    pattern: str,
    extract_suffix: Callable[[Column], Column] = lambda match: match,
) -> Column:
    """Return ``start`` and exclusive ``end``, in code points, of leftmost non-overlapping matches.

    ``extract_suffix`` receives the matched text and returns the suffix that the span should cover,
    or null to skip the match. The pattern must not match an empty string.
    """

    def build_span(suffix: Column, end: Column) -> Column:
        return struct((end - length(suffix)).alias("start"), end.alias("end"))

    def locate_spans(matches: Column, suffixes: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(suffixes, prefix_sums(segment_lengths), build_span)
        valid_spans = F.filter(spans, lambda span: span["start"].isNotNull())
        return when(exists(suffixes, isnotnull), valid_spans).otherwise(array())

    return bind_once(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: bind_once(
            transform(matches, extract_suffix), partial(locate_spans, matches)
        ),
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as top-level columns."""
    temp_col = unique_column_name("_record", df)
    with_struct_df = df.withColumn(temp_col, struct_col)
    fields = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_struct: Callable[[Column], Column],
    **size_hints: int,
) -> DataFrame:
    """Look up ``key`` in ``lookup_df`` and add the fields of ``build_struct(value)`` as columns.

    The lookup table has two columns, a unique key and its value; a missing key gives null. It is
    broadcast only if small, and the join tolerates skewed keys: see ``lookup_join``, which receives
    the ``size_hints``.
    """
    key_col = unique_column_name("_key", df)
    value_col = unique_column_name("_value", df)
    keyed_df = df.withColumn(key_col, key)
    joined_df = lookup_join(
        keyed_df, lookup_df.toDF(key_col, value_col), [key_col], **size_hints
    )
    return with_struct_fields(joined_df, build_struct(col(value_col))).drop(
        key_col, value_col
    )
