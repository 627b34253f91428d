"""Customer metrics from the activity logs: receipt lines, web visits and campaign offers.

The logs contain duplicates and can be heavily skewed towards a single loyalty card. Each step
therefore aggregates to a coarser grain (line, receipt, customer), and a card's rows are partially
aggregated within each task before the shuffle. Logs are joined to the customer table only after
being reduced to one or a few rows per customer.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    date_sub,
    expr,
    inline,
    lit,
)

from patronlens.functions.expressions import typed_literal, aliased_exprs
from patronlens.operators.partitioning import (
    PARTITION_COLUMN,
    repartition_by_keys,
    is_evenly_partitioned,
    estimate_num_partitions,
)
from patronlens.operators.reports import group_medians
from patronlens.schema import (
    CAMPAIGN_COLUMNS,
    CHANNEL_COLUMNS,
    CUSTOMER_SCHEMA,
    DEMOGRAPHICS_SCHEMA,
    PURCHASES_BY_CHANNEL,
    SPEND_BY_CATEGORY,
    SPEND_COLUMNS,
)
from patronlens.sources.tables import collect_summary
from patronlens.sources.workspace import materialize

VISIT_WINDOW_DAYS = 30
_RECEIPT_KEY = ("id", "receipt_id")
_PURCHASE_MONTH_SQL = "trunc(date(purchased_at), 'MONTH')"


def rollup_purchases(lines: DataFrame) -> DataFrame:
    """Return each customer's recency, whole-unit spend by category and receipt count by channel."""
    num_partitions = estimate_num_partitions(lines)
    return _compute_customer_totals(
        _compute_customer_subtotals(
            _aggregate_receipts(lines, num_partitions), num_partitions
        )
    )


def monthly_activity(lines: DataFrame) -> DataFrame:
    """Return monthly increments to each customer's totals, for building month-end rollups."""
    prior_months_window = (
        f"PARTITION BY {PARTITION_COLUMN}, id, receipt_id ORDER BY month_start"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    # A receipt whose lines span several months is counted only in the first month.
    first_use_flags = {
        name: expr(f"IF(max({name}) OVER ({prior_months_window}) = 1, 0, {name})")
        for name in CHANNEL_COLUMNS
    }
    num_partitions = estimate_num_partitions(lines)
    receipts = _aggregate_receipts(
        lines, num_partitions, month_start="trunc(day, 'MONTH')"
    ).withColumns(first_use_flags)
    return (
        _compute_customer_subtotals(receipts, num_partitions, "month_start")
        .groupBy("id", "month_start")
        .agg(*_rollup_aggregates())
    )


def month_end_rollups(activity: DataFrame, months: Sequence[date]) -> DataFrame:
    """Return rollup snapshots as of the end of the given months of :func:`monthly_activity`.

    Running totals are computed once and carried forward until the customer's next active month.
    """
    customer_window = "OVER (PARTITION BY id ORDER BY month_start)"
    row_count, customer_count = activity.agg(
        count("*"), approx_count_distinct("id")
    ).first()
    num_partitions = estimate_num_partitions(
        activity, max(row_count, customer_count * len(months))
    )
    running_totals_df = activity.repartition(num_partitions, "id").select(
        "id",
        "month_start",
        *aliased_exprs(
            day="unix_date(last_day)",
            until=f"coalesce(lead(month_start) {customer_window}, DATE '9999-12-31')",
            **_totals_sql(lambda name: f"(sum({name}) {customer_window})"),
        ),
    )
    last_days_df = activity.groupBy("month_start").agg(expr("unix_date(max(last_day))"))
    last_days = dict(collect_summary(last_days_df, "months"))
    month_ends = [
        {"month": month.isoformat(), "last_day": last_days[month]} for month in months
    ]
    effective_months = F.filter(
        typed_literal(month_ends, "array<struct<month: date, last_day: bigint>>"),
        lambda month_end: (month_end["month"] >= col("month_start"))
        & (month_end["month"] < col("until")),
    )
    return running_totals_df.select("*", inline(effective_months)).selectExpr(
        "month AS month_start",
        "id",
        "last_day - day AS recency",
        *SPEND_COLUMNS,
        *CHANNEL_COLUMNS,
    )


def revenue_per_customer(lines: DataFrame) -> DataFrame:
    """Return each buyer's ``revenue_cents`` across all categories and channels."""
    deduplicated_df = _select_customer_rows(lines, "line_id", "amount_cents").distinct()
    return deduplicated_df.groupBy("id").agg(
        *aliased_exprs(revenue_cents="coalesce(sum(amount_cents), 0)")
    )


def recent_visits(visits: DataFrame, days: int = VISIT_WINDOW_DAYS) -> DataFrame:
    """Count distinct visits per customer over the ``days`` days ending on the log's latest date."""
    (last_day,) = visits.agg(expr("string(date(max(visited_at)))")).first()
    window_start = date_sub(lit(last_day).cast("date"), days - 1).cast("timestamp_ntz")
    recent_df = _select_customer_rows(
        visits.filter(col("visited_at") >= window_start), "visit_id"
    )
    num_partitions = estimate_num_partitions(recent_df)
    partial_counts_df = (
        repartition_by_keys(recent_df, num_partitions, "visit_id")
        .distinct()
        .groupBy(PARTITION_COLUMN, "id")
        .count()
    )
    return (
        partial_counts_df.repartition(num_partitions, "id")
        .groupBy("id")
        .agg(*aliased_exprs(numwebvisitsmonth="sum(count)"))
    )


def campaign_responses(offers: DataFrame) -> DataFrame:
    """Return one row per campaign and recipient, flagging whether any offer was ``accepted``."""
    grouped_offers = _select_customer_rows(
        offers, "campaign_id", "accepted_at"
    ).groupBy("campaign_id", "id")
    return grouped_offers.agg(
        *aliased_exprs(accepted="bool_or(accepted_at IS NOT NULL)")
    )


def campaign_flags(offers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the five campaign flags for customers who accepted at least one offer."""
    flags = {
        flag: f"max(bigint(campaign_no = {campaign_no}))"
        for campaign_no, flag in enumerate(CAMPAIGN_COLUMNS, 1)
    }
    accepted_df = _select_customer_rows(
        offers.filter("accepted_at IS NOT NULL"), "campaign_id"
    )
    return (
        accepted_df.join(campaigns, "campaign_id")
        .groupBy("id")
        .agg(*aliased_exprs(**flags))
    )


def rebuild_customers(
    customers: DataFrame,
    lines: DataFrame,
    visits: DataFrame,
    offers: DataFrame,
    campaigns: DataFrame,
) -> DataFrame:
    """Recompute the customer table's behavioural columns from the logs, keeping demographics."""
    return (
        customers.select(*DEMOGRAPHICS_SCHEMA)
        .repartition(estimate_num_partitions(customers), "id")
        .join(rollup_purchases(lines), "id", "left")
        .join(recent_visits(visits), "id", "left")
        .join(campaign_flags(offers, campaigns), "id", "left")
        .fillna(
            0,
            [*SPEND_COLUMNS, *CHANNEL_COLUMNS, "numwebvisitsmonth", *CAMPAIGN_COLUMNS],
        )
        .select(*CUSTOMER_SCHEMA)
    )


def backtest_tiers(tiered_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the number of subsequent buyers and their revenue for each value tier."""
    customer_revenue_df = materialize(
        tiered_df.select("id", "clv", "clv_segment")
        .dropna(subset="clv_segment")
        .join(revenue_per_customer(lines), "id", "left")
        .selectExpr(
            "clv_segment",
            "clv",
            "revenue_cents IS NOT NULL AS bought",
            "coalesce(revenue_cents, 0) AS revenue_cents",
        )
    )
    aggregates = aliased_exprs(
        customers="count(*)",
        buyers="count_if(bought)",
        clv_mean="avg(clv)",
        revenue_cents="sum(revenue_cents)",
    )
    medians_df = group_medians(
        customer_revenue_df, "clv_segment", "revenue_cents", "revenue_median_cents"
    )
    revenue_share = aliased_exprs(
        revenue_share="try_divide(revenue_cents, sum(revenue_cents) OVER ())"
    )
    tier_stats_df = customer_revenue_df.groupBy("clv_segment").agg(*aggregates)
    return tier_stats_df.join(medians_df, "clv_segment").select("*", *revenue_share)


def response_by_segment(
    scored_df: DataFrame, offers: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return the acceptance rate per campaign and segment, and its lift over the campaign rate."""
    campaign_window = "OVER (PARTITION BY campaign_id)"
    return (
        campaign_responses(offers)
        .join(scored_df.select("id", "segment").dropna(), "id")
        .groupBy("campaign_id", "segment")
        .agg(*aliased_exprs(offered="count(*)", accepted="count_if(accepted)"))
        .join(campaigns, "campaign_id")
        .selectExpr(
            "campaign_id",
            "segment",
            "campaign_name",
            "offered",
            "accepted",
            "accepted / offered AS response_rate",
            f"try_divide(accepted / offered, sum(accepted) {campaign_window} / sum(offered) {campaign_window})"
            " AS lift",
        )
    )


def count_active_customers(scored_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Count distinct purchasing customers per segment and month.

    Lines must already be deduplicated to one row per customer and month before the join, to avoid
    skew from high-volume cards. Counting those rows is exact and cheaper than using a sketch.
    """
    return (
        _select_customer_rows(lines, f"{_PURCHASE_MONTH_SQL} AS month_start")
        .distinct()
        .join(scored_df.select("id", "segment"), "id", "left")
        .fillna({"segment": "Unknown"})
        .groupBy("month_start", "segment")
        .agg(*aliased_exprs(active_customers="count(*)"))
    )


def _select_customer_rows(log_df: DataFrame, *columns: str) -> DataFrame:
    return log_df.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id AS id", *columns
    )


def _category_index_sql(column: str, names: Mapping[str, str]) -> str:
    """Build SQL for a value's 1-based index in ``names``, ignoring ASCII case and padding."""
    names_sql = "array(" + ", ".join(f"'{name}'" for name in names) + ")"
    normalized_sql = (
        f"translate(trim({column}), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    value_sql = f"IF(array_contains({names_sql}, {column}), {column}, {normalized_sql})"
    return f"tinyint(array_position({names_sql}, {value_sql}))"


def _aggregate_receipts(
    lines: DataFrame, num_partitions: int, **periods: str
) -> DataFrame:
    """Aggregate lines by customer and receipt into cents per category and a 0/1 flag per channel.

    A single shuffle by receipt also co-locates duplicate lines. If a receipt is too large for one
    task, the lines are first repartitioned by line ID and partially aggregated.
    """
    spend_exprs = {
        name: f"sum(IF(category = {code}, cents, 0))"
        for code, name in enumerate(SPEND_COLUMNS, 1)
    }
    channel_exprs = {
        name: f"max(IF(channel = {code}, 1, 0))"
        for code, name in enumerate(CHANNEL_COLUMNS, 1)
    }
    encoded_df = _select_customer_rows(
        lines,
        "receipt_id",
        "line_id",
        "date(purchased_at) AS day",
        f"{_category_index_sql('channel', PURCHASES_BY_CHANNEL)} AS channel",
        f"{_category_index_sql('category', SPEND_BY_CATEGORY)} AS category",
        "coalesce(amount_cents, 0) AS cents",
    )
    aggregates = aliased_exprs(
        last_day="max(day)", lines="count(*)", **spend_exprs, **channel_exprs
    )

    def repartition_and_aggregate(*keys: str) -> DataFrame:
        deduplicated_df = repartition_by_keys(
            encoded_df, num_partitions, *keys
        ).distinct()
        return deduplicated_df.groupBy(
            PARTITION_COLUMN, *_RECEIPT_KEY, *aliased_exprs(**periods)
        ).agg(*aggregates)

    if is_evenly_partitioned(encoded_df, num_partitions, *_RECEIPT_KEY):
        return repartition_and_aggregate(*_RECEIPT_KEY)
    partials_df = repartition_by_keys(
        repartition_and_aggregate("line_id"), num_partitions, *_RECEIPT_KEY
    )
    return partials_df.groupBy(PARTITION_COLUMN, *_RECEIPT_KEY, *periods).agg(
        *_rollup_aggregates(channels="max")
    )


def _compute_customer_subtotals(
    receipts: DataFrame, num_partitions: int, *periods: str
) -> DataFrame:
    """Aggregate receipts per customer within each partition, then repartition by customer."""
    return (
        receipts.groupBy(PARTITION_COLUMN, "id", *periods)
        .agg(*_rollup_aggregates())
        .repartition(num_partitions, "id")
    )


def _rollup_aggregates(channels: str = "sum") -> list[Column]:
    """Return the aggregates that combine rows from :func:`_aggregate_receipts`.

    ``channels`` names the SQL aggregate function to apply to the channel columns.
    """
    sum_exprs = {name: f"sum({name})" for name in ("lines", *SPEND_COLUMNS)}
    channel_exprs = {name: f"{channels}({name})" for name in CHANNEL_COLUMNS}
    return aliased_exprs(last_day="max(last_day)", **sum_exprs, **channel_exprs)


def _totals_sql(sum_sql: Callable[[str], str]) -> dict[str, str]:
    """Build SQL for whole-unit spend and receipt counts, using ``sum_sql`` to sum each column."""
    spend_exprs = {
        name: f"({sum_sql(name)} - pmod({sum_sql(name)}, 100)) DIV 100"
        for name in SPEND_COLUMNS
    }
    return spend_exprs | {name: sum_sql(name) for name in CHANNEL_COLUMNS}


def _compute_customer_totals(subtotals_df: DataFrame) -> DataFrame:
    aggregates = aliased_exprs(
        day="unix_date(max(last_day))", **_totals_sql(lambda name: f"sum({name})")
    )
    totals_df = materialize(subtotals_df.groupBy("id").agg(*aggregates))
    (latest_day,) = totals_df.agg(F.max("day")).first()
    recency = lit(latest_day).cast("bigint") - col("day")
    return totals_df.select(
        "id", recency.alias("recency"), *SPEND_COLUMNS, *CHANNEL_COLUMNS
    )
