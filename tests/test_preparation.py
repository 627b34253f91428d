"""Test profiling, cleaning and feature engineering on small DataFrames with known results."""

import pytest

from patronlens.operators import cleaning, features, profiling
from patronlens.schema import Z_COLUMNS
from patronlens.sources.tables import create_local_df
from tests.support import assert_same_rows, collect_column, customers


def numbers(spark, **columns):
    schema = ", ".join(["id bigint", *(f"{name} double" for name in columns)])
    return create_local_df(
        spark, ((i, *row) for i, row in enumerate(zip(*columns.values()))), schema
    )


def test_describe(spark):
    df = numbers(spark, x=[1, 2, 3, 10, None], one=[4] + [None] * 4, none=[None] * 5)
    stats_by_column = {
        name: stats for name, *stats in profiling.describe(df.drop("id")).collect()
    }
    assert stats_by_column["x"] == pytest.approx(
        [4, 4, 4.082483, 1, 1.75, 2.5, 4.75, 10]
    )
    assert stats_by_column["one"] == [1, 4, None, 4, 4, 4, 4, 4]
    assert stats_by_column["none"] == [0] + [None] * 7


def test_profiling_handles_empty_dataframe(spark):
    empty_df = customers(spark, id=[])
    assert (
        collect_column(profiling.schema_profile(empty_df), "filled_count", "column_no")
        == [0] * 25
    )
    assert (
        collect_column(profiling.describe(empty_df), "value_count", "column_name")
        == [0] * 20
    )
    assert profiling.table_shape(empty_df).collect() == [(0, 25)]


def test_null_counts_and_preview(spark):
    df = numbers(spark, x=[None, 2, None]).repartition(3)
    assert dict(profiling.null_counts(df).collect()) == {"id": 0, "x": 2}
    assert profiling.preview(df, 2, ["x"]).collect() == [(None,), (2,)]


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([0, 1, 1, 4, None], [(1, 0, 1, 1), (2, 1, 2, 2), (3, 2, 3, 0), (4, 3, 4, 1)]),
        ([7, 7], [(1, 7, 7, 2)]),
        ([None], []),
    ],
)
def test_histogram(spark, values, bins):
    assert (
        sorted(profiling.histogram(numbers(spark, x=values), "x", 4).collect()) == bins
    )


def test_correlations_use_pairwise_complete_rows(spark):
    df = numbers(
        spark, a=[1, 2, 3, 4], b=[6, 4, 2, None], c=[0.1, 0.1, 0.1, 9], d=[None] * 4
    )
    stats_by_pair = {
        x + y: stats
        for x, y, *stats in profiling.correlation_matrix(df, "abcd").collect()
    }
    assert len(stats_by_pair) == 16
    assert [stats_by_pair[pair] for pair in ("ab", "ba", "ac", "bc", "cc", "ad")] == [
        [3, -1],
        [3, -1],
        [4, 0.77],
        [3, None],
        [4, 1],
        [0, None],
    ]


def test_distribution_drift(spark, many_partitions):
    baseline_df = numbers(spark, x=[1, 2, 2, 3], gone=[1, 1, 1, 1], none=[None] * 4)
    export_df = numbers(spark, x=[2, 5, None], gone=[None] * 3, none=[None] * 3)
    assert sorted(
        profiling.distribution_drift(
            baseline_df, export_df, ["x", "gone", "none"]
        ).collect()
    ) == [
        ("gone", 4, 0, 1, None, None),
        ("none", 0, 0, None, None, None),
        ("x", 4, 2, 2, 3.5, 0.5),
    ]


def test_capping_increases_values_between_quantiles_and_replaces_nulls(spark):
    capped_df = cleaning.cap_upper_tail(numbers(spark, x=[*range(101), None]), ["x"])
    assert collect_column(capped_df, "x") == [*range(98), 99, 99, 99, 99]


@pytest.mark.parametrize(
    ("known", "gaps"), [(1, 0), (2, 1), (7, 3), (4, 70), (3, 150), (2, 400), (0, 2)]
)
def test_clean_matches_stepwise_cleaning(spark, known, gaps):
    incomes = [str(i**3) for i in range(known)] + ["n/a"] * gaps
    df = customers(
        spark,
        income=incomes,
        year_birth=[None if i == 1 else 1900 + i for i in range(len(incomes))],
        education=[None if i == 2 else "" for i in range(len(incomes))],
    )
    imputed_df = cleaning.impute_median(cleaning.coerce_numeric(df))
    stepwise_df = cleaning.drop_incomplete(
        cleaning.cap_upper_tail(imputed_df, ["income", "year_birth"])
    )
    assert_same_rows(cleaning.clean(df), stepwise_df)


def test_ages_differ_when_lexicographic_max_is_not_latest_date(spark):
    df = customers(spark, dt_customer=["31-12-2012", "01-01-2014", "unknown"])
    prepared_df = cleaning.prepare(df)
    assert collect_column(prepared_df, "age") == [34] * 3
    assert collect_column(prepared_df, "tenure_days") == [366, 0, None]
    assert collect_column(features.with_age_from_date_string(df), "age") == [32] * 3


def test_age_is_null_when_no_date_is_parseable(spark):
    df = customers(spark, dt_customer=["", None])
    assert collect_column(cleaning.prepare(df), "age") == [None, None]
    assert collect_column(features.with_age_from_date_string(df), "age") == [None, None]


def test_strict_mode_rejects_malformed_dates_but_allows_nulls(spark):
    df = customers(spark, dt_customer=["1-1-2020", None, "31-02-2020"])
    assert cleaning.find_malformed_dates(df).collect() == [(3, "31-02-2020")]
    with pytest.raises(ValueError, match="Customer 3 .* '31-02-2020'"):
        cleaning.prepare(df, strict=True)
    assert cleaning.prepare(df.filter("id < 3"), strict=True).count() == 2


def test_z_scores_use_population_stddev(spark):
    df = numbers(spark, x=[1, 2, 3, 10, None], same=[0.1] * 4 + [5]).repartition(3)
    scaled_df = features.standardize(df, ["x", "same"])
    assert collect_column(scaled_df, "z_x") == pytest.approx(
        [(x - 4) / 3.535534 for x in (1, 2, 3, 10)]
    )
    assert collect_column(scaled_df, "z_same") == [0] * 4


def test_customers_with_zero_spend_or_null_features_have_no_feature_vector(spark):
    df = customers(
        spark,
        mntwines=[10, 20, -5, 30, 40],
        acceptedcmp2=[0, 1, 0, None, 0],
        market=[*"abcd", None],
    )
    feature_space = features.FeatureSpace.fit(df)
    assert collect_column(feature_space.members(df), "id") == [1, 2]
    scaled_rows = feature_space.place(df).orderBy("id").select(*Z_COLUMNS).collect()
    assert [row.count(None) for row in scaled_rows] == [0, 0, 9, 9, 0]


def test_validation_errors_report_first_failed_rule(spark):
    df = customers(
        spark,
        income=["5", "", "-1e2"],
        acceptedcmp1=[1, -1, None],
        dt_customer=["1-1-2020", "1-1-2020", "1-13-2020"],
        recency=[0, -3, 0],
    )
    assert sorted(cleaning.find_validation_errors(df).collect()) == [
        (2, "acceptedcmp1", "not_a_flag", "-1"),
        (2, "income", "not_a_number", ""),
        (2, "recency", "negative", "-3"),
        (3, "acceptedcmp1", "missing", None),
        (3, "dt_customer", "not_a_date", "1-13-2020"),
        (3, "income", "negative", "-1e2"),
    ]
