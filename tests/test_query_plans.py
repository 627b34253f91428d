"""Test that physical query plans retain the optimizations needed to scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from patronlens.operators import activity, joins, ranking, rfm
from patronlens.plans import clusters, scoring
from patronlens.sources.tables import load

HUGE_METHOD_LIMIT = 8000


def get_query_plan(df, mode="formatted"):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_plan_operators(df):
    return set(re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE))


def test_rfm_by_market_does_not_shuffle_customers(spark, small_dir):
    assert not get_plan_operators(scoring.rfm_by_market(spark, small_dir)) & {
        "Exchange",
        "Window",
        "Sort",
    }


def test_reports_prune_unused_columns(spark, small_dir):
    summary_df = rfm.segment_summary(
        rfm.score_rfm(load(spark, small_dir, "customer_profiles"))
    )
    (read_schema,) = re.findall(r"ReadSchema: (.*)", get_query_plan(summary_df))
    assert read_schema.count(":bigint") == 11 and ":string" not in read_schema


def test_visit_time_filter_is_pushed_down_to_scan(spark, small_dir):
    plan = get_query_plan(activity.recent_visits(load(spark, small_dir, "web_visits")))
    assert "GreaterThanOrEqual(visited_at" in plan and "landing_path" not in plan


def test_updates_are_partially_deduplicated_before_shuffle(spark, small_dir):
    latest_df = ranking.get_latest_per_key(
        load(spark, small_dir, "profile_updates"), ["id"], ["update_id"]
    )
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        get_query_plan(latest_df, "simple"),
    )


def test_lookup_over_broadcast_limit_uses_sort_merge_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    assert "SortMergeJoin" in get_plan_operators(
        joins.lookup_join(spark.range(50), spark.range(11), ["id"])
    )
