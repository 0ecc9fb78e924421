"""Customer scoring: percentile tiers, RFM segments and the daily customer snapshot.

Tiers follow percent rank: a row's rank r is 1 + the number of rows of its
snapshot date strictly better on the measure, its percentile (r - 1) / (n - 1)
(0 when n = 1). Percentiles are compared with the cut-offs as exact fractions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefare.config import DEFAULT_PARAMS, Params
from tablefare.functions.rounding import round_half_up_ratio
from tablefare.operators.ranking import cut_values, oriented
from tablefare.operators.timeseries import as_of_date, customer_spans, daily_metrics, dense_activity, gather_by_week
from tablefare.sources.workspace import stored

c = F.col


def zero_money() -> Column:
    """Exact zero for money columns."""
    return F.lit(0).cast("decimal(38,2)")


def measures() -> dict[str, tuple[Column, bool]]:
    """What customers are tiered by: exact value, and whether higher is better."""
    return {
        "clv": (c("clv_to_date"), True),
        "recency": (c("days_since_last_order"), False),
        "frequency": (c("frequency_trailing"), True),
    }


def rfm_segment(clv_tier: Column, recency: Column, frequency: Column) -> Column:
    """First match wins: VIP, New Customer, Churn Risk, else Regular."""
    return (
        F.when((clv_tier == "High") & (recency == "High") & (frequency == "High"), "VIP")
        .when((recency == "High") & (frequency == "Low"), "New Customer")
        .when((recency == "Low") & (frequency == "Low"), "Churn Risk")
        .otherwise("Regular")
    )


def add_tiers(metrics: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Adds clv_tier, recency_score, frequency_score and rfm_segment within each snapshot date.

    Only the values at which High and Medium end are taken from the ranking, one
    row per date, and every customer is compared with those. ``metrics`` is read
    three times, so it should be stored or cheap to make.
    """
    return compare_with_limits(metrics, tier_limits(metrics, params))


def tier_limits(metrics: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Per snapshot date the values at which the High and Medium tiers end."""
    cuts = {"high": params.high_cut, "medium": params.low_cut}
    return cut_values(metrics, ["snapshot_date"], measures(), cuts)


def compare_with_limits(metrics: DataFrame, limits: DataFrame) -> DataFrame:
    """Adds the tiers and the segment that ``limits`` give each row of ``metrics``."""

    def tier(name: str) -> Column:
        value = oriented(*measures()[name])
        return (
            F.when(value >= c(f"{name}_high"), F.lit("High"))
            .when(value >= c(f"{name}_medium"), F.lit("Medium"))
            .otherwise(F.lit("Low"))
        )

    tiered = metrics.join(F.broadcast(limits), "snapshot_date").select(
        *metrics.columns,
        tier("clv").alias("clv_tier"),
        tier("recency").alias("recency_score"),
        tier("frequency").alias("frequency_score"),
    )
    return tiered.withColumn(
        "rfm_segment", rfm_segment(c("clv_tier"), c("recency_score"), c("frequency_score"))
    )


def build_fact_customer_daily_exact(
    fact_order: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """The dense daily snapshot with exact money (all spine rows, tiers and segments)."""
    return add_tiers(daily_metrics(customer_spans(dense_activity(fact_order), params), params), params)


def customer_daily_by_week(fact_order: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """The rows of :func:`build_fact_customer_daily_exact`, each week's in few tasks, to be stored by date."""
    spans = customer_spans(dense_activity(fact_order), params)
    limits = tier_limits(daily_metrics(spans, params), params)
    return compare_with_limits(daily_metrics(gather_by_week(spans), params), limits)


def customer_metrics_as_of(
    fact_order: DataFrame,
    as_of: dt.date | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """The customer metrics of one date D straight from orders, without the daily history.

    Every metric of D is a conditional aggregate over orders dated on or before
    D, so one aggregation per user replaces the dense series. Equals the dense
    series' rows of D. D defaults to the as-of date and may not exceed it.
    """
    last = as_of_date(fact_order)
    day = F.lit(as_of) if as_of is not None else last
    n = params.trailing_days
    orders = fact_order.where(c("order_date") <= day)
    age = F.datediff(day, c("order_date"))
    in_trailing = age <= n
    in_prior = (age > n) & (age <= 2 * n)
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders_to_date"),
        F.sum("net_revenue").cast("decimal(38,2)").alias("clv_to_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.when(in_trailing, 1)).alias("frequency_trailing"),
        F.coalesce(F.sum(F.when(in_trailing, c("net_revenue"))), zero_money())
        .cast("decimal(38,2)")
        .alias("monetary_trailing"),
        F.coalesce(F.sum(F.when(in_prior, c("net_revenue"))), zero_money())
        .cast("decimal(38,2)")
        .alias("monetary_prior_trailing"),
    )
    prior = c("monetary_prior_trailing")
    metrics = per_user.select(
        "*",
        day.alias("snapshot_date"),
        F.datediff(day, c("last_order_date")).alias("days_since_last_order"),
        F.when(
            prior > 0, round_half_up_ratio(c("monetary_trailing") - prior, prior, 1, factor=100)
        ).alias("spend_change_pct"),
    ).withColumn("churn_risk", c("days_since_last_order") > params.churn_days)
    if as_of is not None:
        metrics = metrics.where(F.lit(as_of) <= last)
    return metrics


def customer_snapshot_as_of(
    fact_order: DataFrame,
    as_of: dt.date | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """The snapshot of one date: its customer metrics, tiers and segments."""
    metrics = stored(customer_metrics_as_of(fact_order, as_of, params), "customer-metrics")
    return add_tiers(metrics, params)


def segment_trend(snapshot: DataFrame) -> DataFrame:
    """Customers per (snapshot_date, rfm_segment) and their share of that date's customers."""
    counts = snapshot.groupBy("snapshot_date", "rfm_segment").agg(
        F.count(F.lit(1)).alias("customers")
    )
    per_date = Window.partitionBy("snapshot_date")
    return counts.select(
        "snapshot_date",
        "rfm_segment",
        c("customers").cast("bigint").alias("customers"),
        (c("customers") * 100.0 / F.sum("customers").over(per_date)).alias("share_pct"),
    )


def churn_trend(snapshot: DataFrame) -> DataFrame:
    """Per snapshot date: customers, those at churn risk and the exact CLV they hold."""
    return snapshot.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(c("churn_risk"), 1)).alias("at_risk"),
        F.coalesce(F.sum(F.when(c("churn_risk"), c("clv_to_date"))), zero_money())
        .cast("double")
        .alias("clv_at_risk"),
    )


def approx_clv_tiers(
    latest: DataFrame, params: Params = DEFAULT_PARAMS, accuracy: int = 10_000
) -> DataFrame:
    """CLV tiers from approximate percentile cut points, for populations too large to rank.

    The cut points are two approximate quantiles of CLV (one aggregation with
    a mergeable sketch), taken where the exact percentile (rank - 1) / (n - 1)
    reaches each cut; every user is then compared with them, so a larger CLV never
    gets a lower tier. With the default accuracy the rank error is about 1/10,000
    of the population.
    """
    latest = latest.select("user_id", c("clv_to_date").cast("decimal(38,2)").alias("clv")).checkpoint()
    clv, n = c("clv"), latest.count()
    shares = [(n - a * (n - 1) // b - 0.5) / max(n, 1) for a, b in (params.high_cut, params.low_cut)]
    cuts = latest.agg(F.percentile_approx(clv, [max(0.0, x) for x in shares], accuracy).alias("q"))
    high_from, medium_from = cuts.first()["q"] or (None, None)
    return latest.select(
        "user_id",
        F.when(clv >= high_from, "High").when(clv >= medium_from, "Medium").otherwise("Low")
        .alias("clv_tier"),
    )
