"""Test the corpus pipeline end to end, and the physical plans of the JVM-only operators."""

from collections import Counter

import pytest
from pyspark.sql.functions import concat, length, lit, raise_error

import corpus_pipeline
from patronlens.llm import queries
from patronlens.sources.store import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    in_order,
    generate_text,
    with_colliding_columns,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    passage = generate_text("passage", 60)
    essay = generate_text("essay", 20_000)
    clean_texts = [f"{generate_text(n, 40)}\n{passage}" for n in range(30)]
    texts = [
        *clean_texts,
        essay,
        clean_texts[0],
        f"{essay} changed",
        "spam and eggs " * 40,
        *EDGE_CASE_TEXTS,
    ]
    sources = [("books", "web", None)[n % 3] for n in range(len(texts))]
    df = with_colliding_columns(make_documents_df(spark, texts, sources=sources))
    df = df.withColumns({"n_chars": length("text"), "deleted_lines": lit("mine")})
    df.union(df.where("doc_id = 3")).write.parquet(str(tmp_path / "documents.parquet"))

    chunks = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    stage_dfs = [
        read_table(spark, f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:4]
    ]
    assert all(stage_df.dtypes == df.dtypes for stage_df in stage_dfs)
    filtered, line_deduped, doc_deduped, mixed = map(in_order, stage_dfs)
    assert [row.doc_id for row in filtered] == sorted([3, *range(33)])
    assert [row.doc_id for row in line_deduped] == sorted([3, *range(31), 32])
    assert [row.doc_id for row in line_deduped if passage in row.text] == [0]
    assert all(
        (row.n_chars, row.deleted_lines) == (len(row.text), "mine")
        for row in line_deduped
    )
    assert [row.doc_id for row in doc_deduped] == list(range(31))
    copies = Counter(row.doc_id for row in mixed)
    assert max(copies.values()) == 3
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == copies
    assert_colliding_columns_preserved(mixed)


def test_failed_run_resumes_without_reusing_stale_or_partial_output(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def run_pipeline(run_id, failing_stage=None, resume=False):
        def make_stage(name):
            def transform(spark, docs_df, data_dir):
                started_stages.append(name)
                suffix = (
                    raise_error("stopped")
                    if name == failing_stage
                    else lit(f" {name}{run_id}")
                )
                return docs_df.withColumn("text", concat("text", suffix))

            return name, transform

        started_stages.clear()
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [make_stage(name) for name in "abc"]
        )
        result_df = corpus_pipeline.run(
            spark, str(tmp_path), str(tmp_path / "out"), resume
        )
        return [row.text for row in result_df.collect()]

    make_documents_df(spark, ["text"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert run_pipeline(1, resume=True) == ["text a1 b1 c1"]
    with pytest.raises(Exception, match="stopped"):
        run_pipeline(2, failing_stage="b")
    assert run_pipeline(3, resume=True) == ["text a2 b3 c3"] and started_stages == [
        "b",
        "c",
    ]
    assert run_pipeline(4, resume=True) == ["text a2 b3 c3"] and started_stages == []


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    make_documents_df(spark, EDGE_CASE_TEXTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_line_dedup_preserves_blank_documents(spark):
    df = make_documents_df(spark, EDGE_CASE_TEXTS[:4], [None, 1, 2, 3], [None] * 4)
    assert in_order(corpus_pipeline.deduplicate_lines(spark, df, "")) == in_order(df)


@pytest.mark.parametrize("query", [queries.shard_layout, queries.deduplicated_lines])
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, small_dir, monkeypatch, query
):
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda self: checkpointed_dfs.append(self) or checkpoint(self),
    )
    for df in (query(spark, small_dir), *checkpointed_dfs):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan for node in ("Python", "Arrow", "Pandas", "Cartesian", "Loop")
        )
