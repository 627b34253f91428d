"""Per-host page template inference using equivalence classes (Arasu and Garcia-Molina, 2003).

Tokens emitted by the same part of a template occur equally often on every page, so they share an
occurrence vector. A frequent class of such tokens is valid if its tags have a consistent order and
it nests within the other classes. Valid classes form the template; the gaps between them are slots.

The vectors span all pages of a host but are never materialized. Each is reduced to a 64-bit
signature from sums that are partially aggregated before the shuffle, so even a host with a third of
all pages does not become a hot key.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    to_json,
    when,
    xxhash64,
)

from patronlens.llm.batches import Columns, map_batches, apply_text_udf
from patronlens.llm.columns import null_to_empty
from patronlens.llm.markup import END, KIND_BITS, START, TEXT, Page
from patronlens.operators.joins import lookup_join
from patronlens.sources.workspace import materialize

# Below 1.0 so that a few malformed pages do not invalidate a host's template.
MIN_AGREEMENT = 0.9
NO_POSITION = -1
_OUTLINE_SCHEMA = "tokens array<bigint>, chars array<int>, is_first array<boolean>"
_PLACEMENT_SCHEMA = """host string, token bigint, follows bigint, parent_class bigint,
    times bigint, chars bigint"""
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def extract_host(url: str) -> Column:
    """Return the lowercase host from the named URL column, or an empty string if it has none."""
    return lower(regexp_extract(null_to_empty(url), _HOST_PATTERN, 1))


def infer_templates(
    pages: DataFrame,
    min_pages: int = 4,
    min_share: float = 0.05,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Infer each host's template, returning one row per start tag or static text token.

    A class is frequent if it appears on at least ``min_pages`` distinct pages and ``min_share`` of
    its host's pages. This also bounds template size by the average page length divided by
    ``min_share``. The output columns are ``host``, ``token``, ``class_id``, ``parent_class`` (the
    class whose slot contains the token), ``per_page`` (mean occurrences per page containing it)
    and, for tags, ``slot_chars`` (mean length of the enclosed plain text).
    """
    pages_df = pages.select(
        extract_host(url).alias("host"), null_to_empty(html).alias("html")
    )
    outline = apply_text_udf(_build_page_outlines, _OUTLINE_SCHEMA, col("html")).alias(
        "outline"
    )
    parsed_df = (
        pages_df.filter("host != ''")
        .select("host", outline)
        .select("host", "outline.*")
    )
    outlines_df = materialize(parsed_df.distinct())

    classes_df = materialize(_find_frequent_classes(outlines_df, min_pages, min_share))
    candidates_df = classes_df.select("host", "token", "class_id")
    joined_df = with_host_rows(outlines_df.drop("is_first"), candidates_df)
    return _filter_consistent_classes(
        classes_df, map_batches(joined_df, _count_placements, _PLACEMENT_SCHEMA)
    )


def with_host_rows(pages: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add ``host_rows``: the ``lookup_df`` rows for the page's host as JSON, excluding ``host``."""
    row = struct(*(name for name in lookup_df.columns if name != "host"))
    host_rows = to_json(collect_list(row)).alias("host_rows")
    host_rows_df = materialize(lookup_df.groupBy("host").agg(host_rows))
    host_count, max_length = host_rows_df.agg(
        count("*"), F.max(length("host_rows"))
    ).first()
    return lookup_join(
        pages,
        host_rows_df,
        ["host"],
        at_most=host_count,
        row_weight=(max_length or 0) // 64,
    )


def read_host_rows[T](
    batch: pa.RecordBatch, parse: Callable[[list[dict]], T]
) -> Iterator[tuple[str, T]]:
    """Yield each page's host and the result of ``parse`` on its host rows, cached per host."""
    cache = {}
    for host, rows in zip(batch["host"].to_pylist(), batch["host_rows"]):
        if host not in cache:
            cache[host] = parse(json.loads(rows.as_py() or "[]"))
        yield host, cache[host]


def _build_page_outlines(pages: pa.Array) -> Columns:
    """Return each page's tokens with their plain-text lengths and first-occurrence flags."""
    outlines = {"tokens": [], "chars": [], "is_first": []}
    for page in map(Page, pages.to_pylist()):
        chars_by_token = {
            block.token: block.plain_chars
            for block in page.blocks
            if not block.element.is_furniture
        }
        first_index = {token: i for i, token in reversed(list(enumerate(page.tokens)))}
        outlines["tokens"].append(page.tokens)
        outlines["chars"].append(
            [chars_by_token.get(token, 0) for token in page.tokens]
        )
        outlines["is_first"].append(
            [first_index[token] == i for i, token in enumerate(page.tokens)]
        )
    return outlines


def _find_frequent_classes(
    outlines_df: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return the tokens of frequent classes with a tag; text-only classes are just shared text."""
    occurrences_df = outlines_df.withColumn("page", xxhash64("tokens")).select(
        "host", "page", inline(arrays_zip(col("tokens").alias("token"), "is_first"))
    )
    signatures_df = occurrences_df.groupBy("host", "token").agg(
        count_if("is_first").alias("pages"),
        count("*").alias("occurrences"),
        expr(
            "xxhash64(sum(shiftright(page, 32)), sum(hash(page)), count(*)) AS class_id"
        ),
    )
    page_counts_df = outlines_df.groupBy("host").agg(count("*").alias("host_pages"))
    frequent_df = lookup_join(
        signatures_df.filter(col("pages") >= min_pages), page_counts_df, ["host"]
    ).filter(col("pages") >= min_share * col("host_pages"))
    has_tag = bool_or(_token_kind() != TEXT).over(
        Window.partitionBy("host", "class_id")
    )
    return (
        frequent_df.withColumn("has_tag", has_tag)
        .filter("has_tag")
        .drop("has_tag", "host_pages")
    )


def _count_placements(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count each candidate token's placements and sum the slot text length of its elements."""
    for batch in batches:
        counts, char_totals = Counter(), Counter()
        for row_index, (host, token_classes) in enumerate(
            read_host_rows(batch, _class_by_token)
        ):
            if token_classes:
                tokens, char_counts = (
                    batch[name][row_index].values.to_numpy()
                    for name in ("tokens", "chars")
                )
                for placement, slot_chars in _iter_token_placements(
                    tokens.tolist(), char_counts.tolist(), token_classes
                ):
                    counts[host, *placement] += 1
                    char_totals[host, *placement] += slot_chars
        if counts:
            key_columns = dict(
                zip(("host", "token", "follows", "parent_class"), zip(*counts))
            )
            yield key_columns | {
                "times": list(counts.values()),
                "chars": [char_totals[key] for key in counts],
            }


def _class_by_token(rows: list[dict]) -> dict[int, int]:
    return {row["token"]: row["class_id"] for row in rows}


def _iter_token_placements(
    tokens: list[int], char_counts: list[int], token_classes: dict[int, int]
) -> Iterator[tuple[tuple[int, int, int], int]]:
    """Yield each candidate token on a page with the preceding tag of its class and parent class.

    The first tag of a class has no predecessor, even when the class repeats. A class is therefore
    consistently ordered if and only if each tag always has the same predecessor. Start tags also
    report the slot text length of their element.
    """
    first_tag = {}
    last_tag = {}
    stack = []
    slot_chars = 0
    for token, char_count in zip(tokens, char_counts):
        if (class_id := token_classes.get(token)) is None:
            slot_chars += char_count
            continue
        kind = token & KIND_BITS
        enclosing_class, enclosing_parent = (
            stack[-1][:2] if stack else (NO_POSITION, NO_POSITION)
        )
        parent_class = (
            NO_POSITION
            if kind == TEXT
            else enclosing_parent if enclosing_class == class_id else enclosing_class
        )
        is_first_tag = kind != TEXT and first_tag.setdefault(class_id, token) == token
        placement = (
            token,
            NO_POSITION if is_first_tag else last_tag.get(class_id, NO_POSITION),
            parent_class,
        )
        if kind == START:
            stack.append((class_id, parent_class, placement, slot_chars))
        else:
            yield placement, 0
        if kind == END:
            _, _, start_placement, chars_at_start = stack.pop()
            yield start_placement, slot_chars - chars_at_start
        if kind != TEXT:
            last_tag[class_id] = token


def _filter_consistent_classes(
    classes_df: DataFrame, placements_df: DataFrame
) -> DataFrame:
    """Keep classes whose tags are all consistently placed, dropping inconsistent text tokens."""
    placement_counts_df = placements_df.groupBy(
        "host", "token", "follows", "parent_class"
    ).agg(F.sum("times").alias("times"), F.sum("chars").alias("chars"))
    token_stats_df = placement_counts_df.groupBy("host", "token").agg(
        (F.max("times") >= MIN_AGREEMENT * F.sum("times")).alias("is_steady"),
        F.max(struct("times", "parent_class"))["parent_class"].alias("parent_class"),
        F.sum("chars").alias("chars"),
    )
    class_window = Window.partitionBy("host", "class_id")
    is_valid = bool_and(col("is_steady") | (_token_kind() == TEXT)).over(class_window)
    parent_class = F.min(when(_token_kind() != TEXT, col("parent_class"))).over(
        class_window
    )
    return (
        classes_df.join(token_stats_df, ["host", "token"])
        .withColumns(
            {
                "is_valid": is_valid,
                "parent_class": nullif(parent_class, lit(NO_POSITION)),
            }
        )
        .filter(col("is_valid") & col("is_steady") & (_token_kind() != END))
        .selectExpr(
            "host",
            "token",
            "class_id",
            "parent_class",
            "occurrences / pages AS per_page",
            "chars / occurrences AS slot_chars",
        )
    )


def _token_kind() -> Column:
    return col("token").bitwiseAND(KIND_BITS)
