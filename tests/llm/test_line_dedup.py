"""Test winnowing-based line deduplication against a brute-force reference."""

import random

import duckdb
import pytest

from patronlens.llm import line_dedup
from patronlens.llm.line_dedup import remove_duplicate_line_runs
from patronlens.llm.queries import deduplicated_lines
from patronlens.llm.queries_sql import DEDUPLICATED_LINES_SQL
from patronlens.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    in_order,
    generate_text,
    with_colliding_columns,
    split_words,
)


def reference_line_dedup(texts, min_lines=3, min_chars=200):
    seen_runs = set()
    for text in texts:
        lines = (text or "").split("\n")
        non_blank, deleted = [
            i for i, line in enumerate(lines) if split_words(line)
        ], set()
        for start in range(len(non_blank)):
            for size in range(1, min(min_lines, len(non_blank) - start) + 1):
                run = tuple(lines[i] for i in non_blank[start : start + size])
                if run in seen_runs and (
                    size == min_lines or sum(map(len, run)) >= min_chars
                ):
                    deleted.update(
                        range(non_blank[start], non_blank[start + size - 1] + 1)
                    )
                seen_runs.add(run)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in deleted
        )
        yield text and cleaned_text, sorted(deleted)


def run_line_dedup(df, **options):
    return [
        (row.text, row.deleted_lines)
        for row in in_order(remove_duplicate_line_runs(df, **options))
    ]


@pytest.mark.parametrize("min_lines, is_large", [(1, False), (3, True), (5, False)])
def test_matches_reference_with_few_distinct_lines(
    spark, monkeypatch, min_lines, is_large
):
    if is_large:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
        monkeypatch.setattr(joins, "HARMLESS_FACTS", 2)
        monkeypatch.setattr(line_dedup, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(min_lines)
    lines = ["", " \r", *"abcdef", "é" * 12, "😀" * 19, "g" * 30]
    texts = [
        *("\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(80)),
        *EDGE_CASE_TEXTS,
    ]
    options = {"min_lines": min_lines, "min_chars": 30}
    assert run_line_dedup(make_documents_df(spark, texts), **options) == list(
        reference_line_dedup(texts, **options)
    )


def test_keeps_headings_and_removes_duplicate_paragraphs_and_long_runs(spark):
    paragraph = generate_text(0, 51)
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    texts = [
        f"Intro\n{paragraph}",
        f"Intro\nown\n{paragraph}\nend",
        long_text,
        f"new\n{long_text}",
    ]
    cleaned_texts = [
        text for text, _ in run_line_dedup(make_documents_df(spark, texts))
    ]
    assert cleaned_texts == [texts[0], "Intro\nown\nend", long_text, "new"]


def test_handles_null_keys_duplicate_rows_and_extra_columns(spark):
    texts = ["a\nb\nc", "a\nb\nc", "x\ny\nz", "x\ny\nz", "p\nq\nr\n1", "p\nq\nr\n2"]
    df = with_colliding_columns(
        make_documents_df(spark, texts, [None, 1, 2, 2, 3, 3], [None] * 6)
    )
    rows = in_order(
        remove_duplicate_line_runs(df.withColumnRenamed("source", "deleted_lines"))
    )
    assert [row.text for row in rows[:4]] == ["a\nb\nc", "", "x\ny\nz", "x\ny\nz"]
    assert sorted(row.deleted_lines for row in rows[4:]) == [[], [0, 1, 2]]
    assert_colliding_columns_preserved(rows)


def test_heavily_duplicated_rows_get_identical_results(spark, many_partitions):
    df = make_documents_df(
        spark, ["a\nb\nc\nd", *["own\na\nb\nc\nd"] * 2000], [0, *[1] * 2000]
    )
    assert run_line_dedup(df) == [("a\nb\nc\nd", []), *[("own", [1, 2, 3, 4])] * 2000]


def test_empty_table(spark):
    assert run_line_dedup(make_documents_df(spark, [])) == []


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = sorted(connection.sql(DEDUPLICATED_LINES_SQL).fetchall())
    assert list(map(tuple, in_order(deduplicated_lines(spark, data_dir)))) == expected
