"""Test RFM scores, customer lifetime value (CLV) tiers and their reports."""

import numpy as np
import pandas as pd
import pytest

from patronlens.functions.labels import TIERS, SegmentRule
from patronlens.operators import cleaning, clv, reports, rfm
from patronlens.plans import scoring
from patronlens.plans.preparation_sql import IMPUTE_INCOME
from patronlens.plans.segments import segment_plot_sample
from patronlens.plans.segments_sql import LABELLED_CUSTOMERS
from patronlens.sources.tables import create_local_df
from tests.support import collect_column, customers, run_sql


@pytest.mark.parametrize("count", [7, 23, 101, 1234])
def test_rfm_scores_match_pandas_qcut(spark, count):
    rng = np.random.default_rng(count)
    recency = rng.permutation(count) // 2 * 3 + 1
    web_purchases, wine_spend = rng.integers(6, size=(2, count))
    recency[recency.argmin()] = 0
    df = customers(
        spark, recency=recency, numwebpurchases=web_purchases, mntwines=wine_spend
    ).repartition(3)
    result_pdf = rfm.score_rfm(df).orderBy("id").toPandas()
    assert (
        result_pdf.r_score.tolist() == (5 - pd.qcut(recency, 5, labels=False)).tolist()
    )
    for score_col, values in (("f_score", web_purchases), ("m_score", wine_spend)):
        ranks = values.argsort(kind="stable").argsort() + 1
        assert (
            result_pdf[score_col].tolist()
            == (1 + pd.qcut(ranks, 5, labels=False)).tolist()
        )


def test_ties_are_broken_by_id_and_null_recency_has_no_segment(spark):
    scored_df = rfm.score_rfm(customers(spark, recency=[1, 2, 3, 4, 5, 6, None]))
    assert collect_column(scored_df, "f_score") == [1, 1, 2, 3, 4, 5, 5]
    assert collect_column(scored_df, "rfm_score") == [
        511,
        511,
        422,
        333,
        244,
        155,
        None,
    ]
    assert collect_column(scored_df, "segment")[-2:] == ["At Risk", None]


def test_duplicate_recency_bin_edges_raise_only_in_strict_mode(spark):
    df = customers(spark, recency=[0] * 8 + [5, 9])
    with pytest.raises(ValueError, match="Cannot split recency into 5 bins"):
        rfm.score_rfm(df)
    assert collect_column(rfm.score_rfm(df, strict=False), "r_score") == [5] * 8 + [
        1,
        1,
    ]
    assert rfm.score_rfm(df.limit(0), strict=False).collect() == []


def test_custom_segment_rules(spark):
    rules = [
        SegmentRule("It's new", recency=(5, 5)),
        SegmentRule("Old", recency=(1, 1)),
    ]
    scored_df = rfm.score_rfm(customers(spark, recency=[1, 2, 3, 4, 5]), rules=rules)
    assert collect_column(scored_df, "segment") == ["It's new", None, None, None, "Old"]


@pytest.mark.parametrize("histogram_groups", [200, 0])
def test_groups_are_scored_independently(
    spark, monkeypatch, many_partitions, histogram_groups
):
    monkeypatch.setattr(rfm, "MAX_HISTOGRAM_GROUPS", histogram_groups)
    markets = (
        ["large"] * 90
        + [None] * 25
        + ["single", "pair", "pair", "dateless", "dateless"]
    )
    recency, wine_spend = np.random.default_rng(1).integers(9, size=(2, 120)).tolist()
    df = customers(
        spark, market=markets, recency=[*recency[:-2], None, None], mntwines=wine_spend
    )
    market_dfs = (df.where(df.market.eqNullSafe(market)) for market in set(markets))
    expected = [
        row
        for market_df in market_dfs
        for row in rfm.score_rfm(market_df, strict=False).collect()
    ]
    assert sorted(rfm.score_rfm_by_group(df, "market").collect()) == sorted(expected)


def test_clv_matches_manual_calculation(spark):
    df = customers(
        spark,
        mntwines=[995] * 3,
        acceptedcmp1=[2] * 3,
        acceptedcmp2=[None] * 3,
        recency=[25, 100, None],
    )
    assert collect_column(clv.with_clv(df), "clv") == [1050, 0, None]


def create_lifetime_values_df(spark, values):
    """Create one customer with zero CLV, followed by customers with the given CLVs."""
    return customers(
        spark, mntwines=[v - 5 for v in (0, *values)], recency=[9] + [0] * len(values)
    )


def test_duplicate_clv_bin_edges_fail_tiering_but_merge_in_bounds(spark):
    df = create_lifetime_values_df(spark, [0, 0, 0, 0, 1, 2, 3])
    with pytest.raises(ValueError, match="Cannot split lifetime value into 4 bins"):
        clv.assign_value_tiers(df)
    assert clv.ValueScale.fit(df, strict=False).bounds(spark).collect() == [
        (1, 0, 1.25),
        (2, 1.25, 3),
    ]
    assert (
        clv.ValueScale.fit(create_lifetime_values_df(spark, [0]), strict=False)
        .bounds(spark)
        .collect()
        == []
    )


@pytest.mark.parametrize("recency", [[0, 0], [None, None]])
def test_tiering_raises_when_all_clvs_are_null(spark, recency):
    df = customers(spark, recency=recency)
    with pytest.raises(ValueError, match="No customer has a lifetime value"):
        clv.assign_value_tiers(df)
    assert clv.assign_value_tiers(df.limit(0)).collect() == []


def test_tier_summary_includes_empty_tiers(spark):
    summary_df = clv.tier_summary(
        cleaning.prepare(
            clv.assign_value_tiers(create_lifetime_values_df(spark, [10, 20]))
        )
    )
    assert collect_column(summary_df, "customers", "tier_no") == [1, 1, 0, 1]
    assert collect_column(summary_df, "clv_median", "tier_no") == [0, 10, None, 20]
    assert collect_column(summary_df, "clv_std", "tier_no") == [None] * 4


def test_negative_zero_ranks_as_zero_and_nulls_rank_last(spark, many_partitions):
    df = customers(spark, mntwines=[7, 9, -90, 1, -90], recency=[None, 4, 4, 0, 0])
    assert collect_column(clv.rank_by_value(clv.with_clv(df)), "clv_rank") == [
        5,
        2,
        3,
        4,
        1,
    ]


def test_value_concentration_with_fewer_customers_than_deciles(spark):
    clv_df = clv.with_clv(create_lifetime_values_df(spark, [10, 30]))
    assert sorted(clv.value_concentration(clv_df).collect()) == [
        (4, 1, 30, 30, 30, 0.75, 0.75),
        (7, 1, 10, 10, 10, 0.25, 1),
        (10, 1, 0, 0, 0, 0, 1),
    ]
    assert clv.value_concentration(clv_df.limit(0)).collect() == []


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    rows = [(3, value) for value in (-2, 2, 2, 3, 3, 3, 4, 7, 8)] + [(None, 1)]
    stats_df = reports.box_stats(
        create_local_df(spark, rows, "cluster int, x bigint"), "cluster", ["x"]
    )
    assert stats_df.collect() == [(3, "x", 9, 2, 3, 4, 2, 7, 2)]


def test_labels_are_sorted_by_count_then_name(spark):
    df = create_local_df(spark, zip(["b", "a", "c", "c", None]), "label string")
    assert reports.label_counts(df, "label").collect() == [
        ("c", 2, 1),
        ("a", 1, 2),
        ("b", 1, 3),
    ]
    assert reports.label_counts(df, "label", ascending=True).first() == ("b", 1, 3)
    assert sorted(reports.distinct_labels(df, "label").collect()) == [
        ("a",),
        ("b",),
        ("c",),
    ]


@pytest.fixture(scope="module")
def exact(data_dir):
    sql = f"""SELECT * REPLACE (income_value AS income) FROM ({LABELLED_CUSTOMERS})
        JOIN (SELECT id, income_value FROM ({IMPUTE_INCOME})) USING (id) ORDER BY id"""
    return run_sql(sql, data_dir).to_pandas()


def assert_rank_within_tolerance(estimate, values, fraction):
    count = values.count()
    assert (values < estimate).sum() <= (fraction + 0.001) * count + 1
    assert (values <= estimate).sum() >= (fraction - 0.001) * count - 1


def test_approx_quantiles(spark, data_dir, exact):
    rows = scoring.approx_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == 25
    for measure, percentile, count, estimate in rows:
        assert count == exact[measure].count()
        assert_rank_within_tolerance(estimate, exact[measure], percentile / 100)


def test_approx_clv_tiers(spark, data_dir, exact):
    result_pdf = scoring.approx_clv_tiers(spark, data_dir).orderBy("id").toPandas()
    (edges,) = result_pdf[["edge_25", "edge_50", "edge_75"]].drop_duplicates().values
    for edge, fraction in zip(edges, (0.25, 0.5, 0.75)):
        assert_rank_within_tolerance(edge, exact.clv, fraction)
    assert result_pdf.clv.equals(exact.clv)
    assert result_pdf.clv_segment.tolist() == [
        None if np.isnan(v) else TIERS[sum(edges < v)] for v in exact.clv
    ]


def test_approx_rfm_scoring(spark, data_dir, exact):
    result_pdf = scoring.approx_rfm_scoring(spark, data_dir).orderBy("id").toPandas()
    assert result_pdf[["id", *rfm.METRICS]].equals(exact[["id", *rfm.METRICS]])
    for quintile in range(1, 5):
        assert_rank_within_tolerance(
            result_pdf.recency[result_pdf.r_score > 5 - quintile].max(),
            exact.recency,
            quintile / 5,
        )
    for metric, score_col in (("frequency", "f_score"), ("monetary", "m_score")):
        assert result_pdf.sort_values([metric, "id"])[score_col].is_monotonic_increasing
        for score in range(1, 5):
            rank_error = (result_pdf[score_col] <= score).sum() - (
                exact[score_col] <= score
            ).sum()
            assert abs(rank_error) <= 0.001 * len(exact) + 1


def test_segment_plot_sample(spark, data_dir, exact):
    sample_pdf = segment_plot_sample(spark, data_dir).toPandas().set_index("id")
    sizes = exact.groupby("segment").size()
    weights = sample_pdf.pop("weight").groupby(sample_pdf.segment)
    assert sample_pdf.index.is_unique and weights.size().equals(sizes.clip(upper=200))
    assert weights.sum().values == pytest.approx(sizes.values)
    assert (
        sample_pdf == exact.set_index("id").loc[sample_pdf.index, sample_pdf.columns]
    ).all(axis=None)
