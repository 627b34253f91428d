"""Deduplicate runs of lines by winnowing (Schleimer et al., 2003), in pure Spark SQL.

A window is the shortest run starting at a given line that is long enough to remove. Its fingerprint
is its minimum line hash, so duplicate windows always share a fingerprint. Each occurrence of a
fingerprint is joined only to the earliest occurrence, never to all others, and the match is extended
in both directions. Windows overlap, so matches of adjacent fingerprints cover the whole duplicate run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from patronlens.functions.expressions import unique_column_name
from patronlens.llm.columns import bind_once, null_to_empty
from patronlens.operators.joins import lookup_join
from patronlens.sources.workspace import materialize

# Broadcast the deleted line numbers up to this size to avoid shuffling the texts.
MAX_BROADCAST_BYTES = 16 << 20
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def remove_duplicate_line_runs(
    documents: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    key: str = "doc_id",
    text: str = "text",
    deleted: str = "deleted_lines",
) -> DataFrame:
    """Remove from ``text`` every run of lines that also starts at an earlier position in the corpus.

    A run must have at least ``min_lines`` lines or ``min_chars`` characters, so a repeated heading
    is kept while a repeated paragraph is removed. Positions are ordered by ``key``, nulls first,
    then by line number within a document. The ``deleted`` column lists the zero-based numbers of
    the removed lines.

    Lines are split on line feeds and compared by 64-bit hash. Blank lines are ignored when matching
    and are removed only from inside a run. Every row is returned: null text stays null, and fully
    duplicated text becomes empty. Rows with the same key and text are treated as one document and
    get the same result; different texts with the same key are ordered by hash.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    document_id = struct(
        col(key).alias("key"), xxhash64(null_to_empty(text)).alias("text_hash")
    )
    hashed = materialize(
        documents.select(
            document_id.alias("document"), _hash_lines(text).alias("lines")
        )
    )
    anchors = hashed.select(
        "document", inline(_winnow(col("lines"), min_lines, min_chars))
    )
    # collect_set bounds the buffer to one document's windows, even if its row has many duplicates.
    line_numbers = flatten(collect_set(sequence("first_line", "last_line")))
    deletions = materialize(
        _find_duplicate_windows(anchors)
        .groupBy("document")
        .agg(sort_array(array_distinct(line_numbers)).alias("numbers"))
    )
    estimated_bytes = deletions.agg(F.sum(80 + 4 * size("numbers"))).first()[0] or 0

    document_col = unique_column_name("_document", documents)
    numbers_col = unique_column_name("_numbers", documents)
    lookup = deletions.toDF(document_col, numbers_col).hint(
        "broadcast" if estimated_bytes <= MAX_BROADCAST_BYTES else "merge"
    )
    joined = documents.join(lookup, document_id == col(document_col), "left")
    deduped_text = when(isnull(numbers_col), col(text)).otherwise(
        _remove_lines(col(text), col(numbers_col))
    )
    return joined.withColumns(
        {text: deduped_text, deleted: coalesce(numbers_col, array())}
    ).drop(document_col, numbers_col)


def _hash_lines(text: str) -> Column:
    """Return the line number, hash and length of every non-blank line."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        content_fields = xxhash64(line).alias("hash"), length(line).alias("chars")
        return when(
            line.rlike(_WORD_CHARACTER),
            struct(line_number.alias("number"), *content_fields),
        )

    return F.filter(
        transform(split(null_to_empty(text), "\n"), to_line_struct), isnotnull
    )


def _winnow(lines: Column, min_lines: int, min_chars: int) -> Column:
    """Select the anchor of each window: the line with the minimum hash, rightmost on ties.

    Each anchor includes the hashes ``before`` and ``after`` it, nearest first, and the windows that
    selected it. Each window records how many lines it extends ``back`` and ``ahead`` of the anchor,
    and the line ``numbers`` from its start.
    """

    def build_window(_: Column, start: Column) -> Column:
        def extend_window(window: Column, index: Column) -> Column:
            line = get(lines, index)
            chars = window["chars"] + line["chars"]
            is_min_hash = line["hash"] <= lines[window["lowest"]]["hash"]
            extended = make_state(
                when(is_min_hash, index).otherwise(window["lowest"]),
                index,
                chars,
                (chars >= min_chars) | (index - start + 1 >= min_lines),
            )
            return when(window["is_full"] | line.isNull(), window).otherwise(extended)

        def make_state(*values: Column) -> Column:
            names = ("lowest", "end", "chars", "is_full")
            return struct(
                start.alias("start"), *(v.alias(n) for v, n in zip(values, names))
            )

        indices = sequence(start, start + (min_lines - 1))
        return aggregate(
            indices, make_state(start, start, lit(0), lit(False)), extend_window
        )

    def select_anchors(windows: Column) -> Column:
        def build_anchor(line: Column, index: Column) -> Column:
            def get_context_hashes(direction: int) -> Column:
                context_lines = (
                    get(lines, index + direction * step) for step in range(1, min_lines)
                )
                return array(*(other["hash"] for other in context_lines)).cast(
                    "array<bigint>"
                )

            def get_extent(window: Column) -> Column:
                return struct(
                    (index - window["start"]).alias("back"),
                    (window["end"] - index).alias("ahead"),
                    F.slice(lines, window["start"] + 1, min_lines)["number"].alias(
                        "numbers"
                    ),
                )

            def to_anchor_struct(anchor_windows: Column) -> Column:
                anchor_fields = line["hash"].alias("fingerprint"), line["number"].alias(
                    "line"
                )
                context_fields = get_context_hashes(-1).alias(
                    "before"
                ), get_context_hashes(1).alias("after")
                extents = transform(anchor_windows, get_extent).alias("windows")
                return when(
                    size(anchor_windows) > 0,
                    struct(*anchor_fields, *context_fields, extents),
                )

            candidate_windows = F.slice(
                windows, greatest(index - min_lines + 2, lit(1)), min_lines
            )
            return bind_once(
                F.filter(
                    candidate_windows, lambda w: w["is_full"] & (w["lowest"] == index)
                ),
                to_anchor_struct,
            )

        return F.filter(transform(lines, build_anchor), isnotnull)

    return bind_once(transform(lines, build_window), select_anchors)


def _find_duplicate_windows(anchors: DataFrame) -> DataFrame:
    """Return the ``document``, ``first_line`` and ``last_line`` of windows with an earlier copy."""
    occurrences = materialize(_filter_duplicate_keys(anchors, "fingerprint"))
    position = struct("document", "line", "before", "after")

    def count_matching_lines(context_col: str) -> Column:
        matches = zip_with(
            context_col,
            f"earliest.{context_col}",
            lambda left, right: left.eqNullSafe(right),
        )
        return array_position(array_append(matches, False), False) - 1

    extended = (
        _filter_later_occurrences(occurrences, "fingerprint", position)
        .withColumns(
            {
                "agrees_back": count_matching_lines("before"),
                "agrees_ahead": count_matching_lines("after"),
            }
        )
        .drop("earliest")
    )
    # A window that reached min_chars before min_lines may match further, so try every extent.
    windows = (
        materialize(extended)
        .select("*", inline("windows"))
        .withColumn("ahead", expr("explode(sequence(ahead, size(numbers) - 1 - back))"))
        .selectExpr(
            "*", "numbers[0] AS first_line", "numbers[back + ahead] AS last_line"
        )
    )
    matches_earliest = expr("back <= agrees_back AND ahead <= agrees_ahead")

    # A window that differs from the earliest occurrence may still duplicate another occurrence.
    window_hash = expr(
        "xxhash64(back, slice(before, 1, back), fingerprint, slice(after, 1, ahead))"
    )
    output_cols = ["document", "first_line", "last_line"]
    unmatched = windows.filter(~matches_earliest).select(
        *output_cols, window_hash.alias("extension")
    )
    other_duplicates = _filter_later_occurrences(
        unmatched, "extension", struct("document", "first_line")
    )
    return (
        windows.filter(matches_earliest)
        .select(output_cols)
        .unionByName(other_duplicates.select(output_cols))
    )


def _filter_later_occurrences(rows: DataFrame, by: str, position: Column) -> DataFrame:
    """Keep rows after the first in each ``by`` group, adding the first position as ``earliest``."""
    return _filter_duplicate_keys(rows, by, F.min(position).alias("earliest")).filter(
        position > col("earliest")
    )


def _filter_duplicate_keys(rows: DataFrame, by: str, *aggregates: Column) -> DataFrame:
    """Keep rows whose ``by`` value occurs more than once, adding their group's ``aggregates``."""
    groups = (
        rows.groupBy(by).agg(count("*").alias("rows"), *aggregates).filter("rows > 1")
    )
    return lookup_join(rows, groups, [by], "inner", frequency="rows").drop("rows")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return concat_ws(
            "\n", transform(remaining_numbers, lambda number: lines[number])
        )

    return bind_once(split(text, "\n"), join_remaining_lines)
