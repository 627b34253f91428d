"""Test quantiles, ranking, sampling and joins against plain Python on skewed and edge-case data."""

from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from patronlens.operators import joins, quantiles, ranking, sampling
from patronlens.sources.tables import collect_summary, create_local_df
from tests.support import collect_column

INT64_VALUES = st.integers(-(2**63), 2**63 - 1)
FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


def compute_all_order_statistics(spark, rows, value_type):
    df = create_local_df(
        spark,
        (("x", *row) for row in rows),
        f"series string, value {value_type}, tie bigint",
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quantiles, "CELLS_PER_SPLIT", 4)
        return quantiles.order_statistics(df, lambda _, series: range(series.count))[
            "x"
        ].cuts


@FAST_HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(-2, 2) | INT64_VALUES, INT64_VALUES),
        min_size=10,
        max_size=60,
        unique=True,
    )
)
def test_cut_points_split_integers_exactly(spark, rows):
    cuts = compute_all_order_statistics(spark, rows, "bigint")
    for position in range(len(rows)):
        assert sum(row <= cuts[position] for row in rows) == position + 1


@FAST_HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.floats(allow_nan=False) | st.floats(1, 1.0001), min_size=10, max_size=60
    )
)
def test_order_statistics_match_sorted_doubles(spark, values):
    cuts = compute_all_order_statistics(
        spark, ((value, 0) for value in values), "double"
    )
    assert [cuts[position].value for position in range(len(values))] == sorted(values)


def test_series_quantiles_when_histogram_cell_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_COLLECTED_CELLS", 40)
    df = spark.range(90).selectExpr("string(id % 30) AS series", "double(id) AS value")
    medians = quantiles.series_quantiles(df, quantiles.QUARTILES[1:2])
    assert medians == {str(i): [i + 30] for i in range(30)}


def test_order_statistics_preserve_large_integer_precision(spark):
    cuts = compute_all_order_statistics(
        spark, ((2**62 + n, 0) for n in range(40)), "bigint"
    )
    assert [cuts[position].value - 2**62 for position in range(40)] == list(range(40))


def test_quantiles_interpolate_and_skip_missing_values(spark):
    rows = [(value, None) for value in (1, 2, 3, 10, None, float("nan"))]
    df = create_local_df(spark, rows, "`a.b` double, empty double")
    actual = quantiles.quantiles(df, ["a.b", "empty"], quantiles.QUARTILES)
    assert actual == {"a.b": [1.75, 2.5, 4.75], "empty": [None] * 3}


def test_quantiles_of_skewed_column_match_numpy(spark):
    df = spark.range(200_000).selectExpr("IF(id % 3 = 0, 7D, 7 + sin(id) / 1000) AS x")
    fractions = quantiles.even_fractions(10)
    expected = np.quantile(df.toArrow()["x"], list(map(float, fractions)))
    assert quantiles.quantiles(df, ["x"], fractions)["x"] == pytest.approx(
        expected, rel=1e-14
    )


@pytest.fixture(scope="module")
def skewed_rows():
    """Return (id, group, value) rows, about half with one hot key and a quarter with a null key."""
    rng = np.random.default_rng(1)
    groups = ["hot", "hot", None, *(f"g{i}" for i in range(30))]
    group_indices = np.where(
        rng.random(400) < 0.75, rng.integers(3, size=400), rng.integers(33, size=400)
    )
    return [
        (row_id, groups[index], int(rng.integers(5)))
        for row_id, index in enumerate(group_indices)
    ]


@pytest.fixture
def skewed(spark, skewed_rows, many_partitions):
    return create_local_df(
        spark, skewed_rows, "id bigint, name string, value bigint"
    ).repartition(3)


def sort_and_group_rows(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[1] or "", row[2], row[0]))
    return [list(group) for _, group in groupby(sorted_rows, lambda row: row[1])]


@pytest.mark.parametrize("at_most", [None, 400])
def test_global_and_per_group_row_numbers(skewed, skewed_rows, at_most):
    global_df = ranking.with_row_number(
        skewed, ["value", "id"], "place", at_most=at_most
    )
    sorted_rows = sorted(skewed_rows, key=lambda row: (row[2], row[0]))
    assert set(global_df.collect()) == {
        (*row, rank) for rank, row in enumerate(sorted_rows, 1)
    }
    per_group_df = ranking.with_row_number(
        skewed, ["value", "id"], "place", ["name"], at_most
    )
    assert set(per_group_df.collect()) == {
        (*row, rank)
        for group in sort_and_group_rows(skewed_rows)
        for rank, row in enumerate(group, 1)
    }


def test_running_totals_and_lag_span_range_partitions(skewed, skewed_rows):
    totals_df = ranking.with_running_totals(
        skewed, ["value", "id"], {"total": col("value")}, ["name"]
    )
    result_df = ranking.with_lag(totals_df, ["value", "id"], "id", "before", ["name"])
    assert set(result_df.collect()) == {
        (
            *row,
            sum(other[2] for other in group[: i + 1]),
            group[i - 1][0] if i else None,
        )
        for group in sort_and_group_rows(skewed_rows)
        for i, row in enumerate(group)
    }


def test_top_n_per_group_and_latest_per_key(skewed, skewed_rows):
    groups = sort_and_group_rows(skewed_rows)
    top_df = ranking.top_n_per_group(skewed, ["name"], ["value"], 3, "place")
    assert set(top_df.collect()) == {
        (*row, rank) for group in groups for rank, row in enumerate(group[:3], 1)
    }
    latest_df = ranking.get_latest_per_key(
        skewed.union(skewed), ["name"], ["value", "id"]
    )
    assert Counter(latest_df.collect()) == Counter(group[-1] for group in groups)


@pytest.mark.parametrize("broadcast_limit", [0, 100])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join(spark, skewed, skewed_rows, monkeypatch, broadcast_limit, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    code_by_name = {None: 1, "g3": 2, "g4": 3, "g5": 4, "unused": 5}
    lookup_df = create_local_df(spark, code_by_name.items(), "name string, code int")
    assert sorted(joins.lookup_join(skewed, lookup_df, ["name"], how).collect()) == [
        (*row, code_by_name.get(row[1]))
        for row in skewed_rows
        if how == "left" or row[1] in code_by_name
    ]


@pytest.mark.parametrize("has_hot_keys", [False, True])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_precomputed_frequencies_skip_hot_key_detection(
    skewed, skewed_rows, monkeypatch, how, has_hot_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(
        joins, "HARMLESS_FACTS", 1 if has_hot_keys else len(skewed_rows)
    )
    monkeypatch.delattr(joins, "_frequent_keys")
    lookup_df = skewed.groupBy("name").count().filter("NOT name <=> 'g3'")
    key_counts = Counter(row[1] for row in skewed_rows if row[1] != "g3")
    joined_df = joins.lookup_join(skewed, lookup_df, ["name"], how, frequency="count")
    assert (
        "LeftAnti" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    ) == has_hot_keys
    assert sorted(joined_df.collect()) == [
        (*row, key_counts.get(row[1]))
        for row in skewed_rows
        if how == "left" or row[1] in key_counts
    ]


@pytest.mark.parametrize(
    "limit, strategy", [(2, "SortMergeJoin"), (3, "BroadcastHashJoin")]
)
def test_even_join_broadcasts_only_within_row_limit(
    spark, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    facts_df = create_local_df(spark, [(None,), (1,), (2,)], "id int")
    lookup_df = create_local_df(
        spark, [(None, "a"), (2, "b"), (3, "c")], "id int, name string"
    )
    joined_df = joins.even_join(facts_df, lookup_df, ["id"], at_most=3)
    assert dict(joined_df.collect()) == {None: "a", 1: None, 2: "b"}
    assert strategy in joined_df._jdf.queryExecution().executedPlan().toString()


def test_sampling_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(6_000_000_000, 6_000_010_000)
    sampled_ids = collect_column(sampling.sample_rows(df, 1000), "id")
    assert sampled_ids == collect_column(
        sampling.sample_rows(df.repartition(7), 1000), "id"
    )
    assert sampled_ids != collect_column(sampling.sample_rows(df, 1000, seed=1), "id")
    assert all(
        60 < count < 140
        for count in Counter(row_id // 1000 for row_id in sampled_ids).values()
    )
    assert sampling.sample_rows(spark.range(7)).count() == 7


def test_stratified_sample_weights_sum_to_group_size(skewed, skewed_rows):
    sampled_rows = sampling.sample_per_group(skewed, "name", 5).collect()
    for name, size in Counter(row[1] for row in skewed_rows).items():
        weights = [row.weight for row in sampled_rows if row.name == name]
        assert (len(weights), sum(weights)) == pytest.approx((min(size, 5), size))


def test_collect_summary_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 5 labels"):
        collect_summary(spark.range(6), "labels", limit=5)
