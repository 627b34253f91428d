"""Test source mixing targets against iterative redistribution, and Pareto sampling properties."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from patronlens.llm.mixing import MixConfig, allocate_copies, mix_sources
from patronlens.llm.queries import source_mix
from patronlens.operators import joins, ranking
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    in_order,
    with_colliding_columns,
    split_words,
)


def compute_reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        per_weight = remaining / sum(
            weights[name] for name in names if name not in capped
        )
        shares = {
            name: weights[name] * per_weight for name in names if name not in capped
        }
        over_cap = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def assert_mixture_invariants(rows):
    sizes = Counter()
    sampled = Counter()
    max_size = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled[row.source] += row.size * row.copies
        max_size[row.source] = max(max_size[row.source], row.size)
    targets = compute_reference_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.copies <= (3 if row.size else 0)
    assert all(
        abs(sampled[name] - targets[name]) <= max_size[name] / 2 + 1e-6
        for name in sizes
    )


def test_edge_case_sources_reach_targets_on_every_code_path(
    spark, many_partitions, monkeypatch
):
    rng = random.Random(0)
    names = ["hot"] * 20 + ["Z", "", "é", "￿", "😀", None, None]
    texts = [
        *EDGE_CASE_TEXTS,
        *("w " * rng.randint(1, 90) for _ in range(600)),
        "w " * 100_000,
        "",
    ]
    sources = [*rng.choices(names, k=len(texts) - 2), "hot", "blank"]
    df = with_colliding_columns(
        make_documents_df(spark, texts, [None, *range(1, len(texts))], sources)
    )
    rows = in_order(
        allocate_copies(df.withColumn("size", lit("x")), MixConfig((5, 2, 1)))
    )
    assert [row.size for row in rows] == [len(split_words(text)) for text in texts]
    assert_mixture_invariants(rows)

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(ranking, "MAX_ROWS_PER_WINDOW", 2)
    mixed_df = mix_sources(df.repartition(5), MixConfig((5, 2, 1)))
    assert mixed_df.columns == df.columns
    mixed_rows = mixed_df.collect()
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        {r.doc_id: r.copies for r in rows}
    )
    assert_colliding_columns_preserved(mixed_rows)


def test_sample_has_fixed_size_and_is_weighted_by_priority(spark):
    df = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id < 8000, 'a', 'b') AS source"
    )
    priority = lit([1, 2, 5, 400])[col("doc_id") % 4]
    config = MixConfig({"a": 1}, share=0.8, priority=lambda size: priority)
    sampled_df = allocate_copies(df, config, lit(1)).filter("copies > 0")
    copies = dict(sampled_df.groupBy(priority).sum("copies").collect())
    assert sum(copies.values()) == 7200 and copies[400] == 3 * 2000
    assert [copies[1], copies[2], copies[5]] == pytest.approx([150, 300, 750], rel=0.2)


def test_duplicate_rows_get_the_same_copy_count(spark):
    df = make_documents_df(spark, ["a b c"] * 80, [*range(40)] * 2)
    rows = allocate_copies(df, MixConfig([1], share=0.5)).collect()
    assert len({(row.doc_id, row.copies) for row in rows}) == 40
    assert sum(row.copies for row in rows) == 40


def test_empty_or_blank_input_and_invalid_config(spark):
    for texts in ([], [None, ""]):
        assert (
            mix_sources(make_documents_df(spark, texts), MixConfig([1])).collect() == []
        )
    with pytest.raises(ValueError, match="recipe"):
        MixConfig([1, -1])


def test_source_mix_on_sample_corpus(spark, small_dir):
    rows = source_mix(spark, small_dir).collect()
    assert_mixture_invariants(rows)
    assert all(row.taken == row.size * row.copies for row in rows)
