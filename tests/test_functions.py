"""Test the row-level column expressions."""

from collections import Counter
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import array

from patronlens.functions import labels, measures
from patronlens.functions.expressions import double, round_two_decimals_sql
from patronlens.functions.parsing import to_day, to_integer, to_number
from patronlens.sources.tables import create_local_df
from tests.support import collect_column, customers


# All input strings parsed below, valid or malformed, are synthetic test data.
def parse_texts(spark, parser, texts):
    df = create_local_df(spark, zip(texts), "text string")
    return dict(df.select("text", parser("text")).collect())


def test_parses_numbers(spark):
    valid = {
        " 12 ": 12,
        "+12": 12,
        "12.50": 12.5,
        "12.": 12,
        ".5": 0.5,
        "1e3": 1000,
        "-1E-1": -0.1,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "n/a",
        "NaN",
        "inf",
        "1,000",
        "12d",
        "12f",
        "0x1A",
        "1e",
        "1e999",
    ]
    expected = valid | dict.fromkeys(
        [*invalid, "４２", "12\n", "\t12", "1 2", "9" * 5000 + "x"]
    )
    assert parse_texts(spark, to_number, expected) == expected


def test_parses_integers(spark):
    valid = {"7": 7, "+007": 7, "-9223372036854775808": -(2**63), "0" * 40 + "1": 1}
    expected = valid | dict.fromkeys(
        ["9223372036854775808", " 7", "7.0", "7L", "-", "", "７", None]
    )
    assert parse_texts(spark, to_integer, expected) == expected


def test_parses_dates(spark):
    valid = {
        "4-9-2012": date(2012, 9, 4),
        "04-09-2012": date(2012, 9, 4),
        "29-02-2024": date(2024, 2, 29),
        "1-1-0001": date(1, 1, 1),
        "10-10-1582": date(1582, 10, 10),
    }
    invalid = [
        "29-02-1500",
        "31-02-2023",
        "01-01-0000",
        "2012-09-04",
        "4/9/2012",
        "4-9-12",
        "4-9-2012 ",
    ]
    expected = valid | dict.fromkeys([*invalid, "4-9-2012\n", "", None])
    assert parse_texts(spark, to_day, expected) == expected


def test_doubles_round_trip_through_sql_literals(spark):
    values = (0.1 + 0.2, -5e-324, 1.7976931348623157e308, float("inf"), None)
    assert spark.sql(f"SELECT {', '.join(map(double, values))}").first() == values


def test_round_two_decimals_uses_binary_float_value(spark):
    select_list = ", ".join(
        round_two_decimals_sql(double(value)) for value in (0.125, 1.015, 2.675)
    )
    assert spark.sql(f"SELECT {select_list}").first() == (0.12, 1.01, 2.68)


def test_nulls_are_ignored_in_totals_but_propagate_to_total_children(spark):
    df = customers(
        spark, kidhome=[1, None], teenhome=[None, None], numwebpurchases=[0, None]
    )
    actual_df = df.select(
        measures.row_total(["kidhome", "teenhome"]),
        measures.total_children(),
        measures.purchase_diversity(),
    )
    assert actual_df.collect() == [(1, None, 2), (0, None, 2)]


def test_every_rfm_score_maps_to_one_segment(spark):
    scores = [*product(range(1, 6), repeat=3), (None, 5, 5)]
    df = create_local_df(spark, scores, "r_score int, f_score int, m_score int")
    actual = dict(df.select(labels.rfm_score(), labels.rfm_segment()).collect())
    segment_counts = Counter(actual.values())
    assert [segment_counts[name] for name in labels.SEGMENTS] == [
        8,
        19,
        12,
        4,
        8,
        22,
        8,
        44,
    ]
    assert (actual[552], actual[512], actual[None]) == (
        "Hibernating",
        "Recent Customers",
        None,
    )


def test_boundary_value_is_assigned_to_lower_tier(spark):
    df = create_local_df(
        spark, enumerate([-5, 1, 1.5, 3, 99, None]), "id bigint, clv double"
    )
    actual = collect_column(df.withColumn("tier", labels.value_tier([1, 2, 3])), "tier")
    assert actual == [
        "Low Value",
        "Low Value",
        "Medium Value",
        "High Value",
        "Premium",
        None,
    ]


@pytest.mark.parametrize(
    ("row", "caption"),
    [
        (
            (52000.5, 1600, 1200, 1003),
            "$52,000<br>Spending: $1,600<br>Recency: 1200 days<br>Label: Cluster 1003",
        ),
        (
            (1001.5, -1234567, 0, -1),
            "$1,002<br>Spending: $-1,234,567<br>Recency: 0 days<br>Label: Noise",
        ),
        ((-0.4, 0, 1, 0), "$0<br>Spending: $0<br>Recency: 1 days<br>Label: Cluster 0"),
    ],
)
def test_scatter_hover_text(spark, row, caption):
    df = create_local_df(
        spark, [row], "income double, total_spending bigint, recency bigint, n int"
    )
    (actual,) = df.select(labels.scatter_hover_text("n", with_noise=True)).first()
    assert actual == f"Income: {caption}"


def test_churn_risk_is_capped_only_when_requested(spark):
    df = customers(spark, recency=[50, 200, None])
    risks = array(
        *(measures.churn_risk(*args) for args in [(100,), (100, True), (0, True)])
    )
    assert collect_column(df.withColumn("r", risks), "r") == [
        [0.5, 0.5, None],
        [2, 1, None],
        [None] * 3,
    ]
