"""Report tables behind the dashboard pages: tiles, charts and grids, all as DataFrames.

Each function takes a gold-level frame (the latest customer snapshot, the
sales-trends mart or a mart) and returns the rows a page shows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefare.config import DEFAULT_PARAMS, Params
from tablefare.functions.rounding import round_half_up_ratio

c = F.col


def zero_money() -> Column:
    """Exact zero for money columns."""
    return F.lit(0).cast("decimal(38,2)")

# --- customer segmentation page -----------------------------------------------------------


def segmentation_kpis(latest: DataFrame) -> DataFrame:
    """One row: distinct customers, VIP customers and mean CLV (NULL when there are none)."""
    return latest.agg(
        F.count_distinct("user_id").alias("customers"),
        F.count(F.when(c("rfm_segment") == "VIP", 1)).alias("vip_customers"),
        F.avg(c("clv_to_date").cast("decimal(38,2)")).cast("double").alias("avg_clv"),
    )


def segment_counts(latest: DataFrame) -> DataFrame:
    """Customers per RFM segment, largest first."""
    return (
        latest.groupBy(c("rfm_segment").alias("segment"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(c("customers").desc(), c("segment").asc())
    )


def clv_tier_counts(latest: DataFrame) -> DataFrame:
    """Customers per CLV tier and the tier's share of all customers (unrounded %)."""
    counts = latest.groupBy(c("clv_tier").alias("tier")).agg(F.count(F.lit(1)).alias("customers"))
    total = latest.select(F.count(F.lit(1))).scalar()
    return counts.select("tier", "customers", (c("customers") * 100.0 / total).alias("share_pct"))


SEGMENTATION_DETAIL_COLUMNS = (
    "user_id", "clv_to_date", "clv_tier", "frequency_trailing", "monetary_trailing",
    "recency_score", "frequency_score", "rfm_segment", "days_since_last_order",
)


def customer_detail(latest: DataFrame) -> DataFrame:
    """The segmentation grid: nine snapshot columns by CLV descending, then user."""
    return latest.select(*[money(x) for x in SEGMENTATION_DETAIL_COLUMNS]).orderBy(
        c("clv_to_date").desc(), c("user_id").asc()
    )


# --- churn page ---------------------------------------------------------------------------


def money(name: str):
    """A money column published as double; other columns unchanged."""
    if name in ("clv_to_date", "monetary_trailing"):
        return c(name).cast("double").alias(name)
    return c(name)


def churn_kpis(latest: DataFrame) -> DataFrame:
    """One row: customers at risk, their share (half-up, 1 dp; NULL with no customers), CLV held."""
    agg = latest.agg(
        F.count(F.when(c("churn_risk"), 1)).alias("at_risk"),
        F.count(F.lit(1)).alias("_all"),
        F.coalesce(
            F.sum(F.when(c("churn_risk"), c("clv_to_date").cast("decimal(38,2)"))), zero_money()
        ).alias("_clv"),
    )
    return agg.select(
        "at_risk",
        round_half_up_ratio("at_risk", "_all", 1, factor=100).alias("at_risk_pct"),
        c("_clv").cast("double").alias("clv_at_risk"),
    )


def recency_histogram(latest: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Customers per equal-width idle-days bin and churn flag.

    width = ceil((hi - lo + 1) / bins); a user falls in bin (days - lo) div width.
    lo and hi are scalar subqueries, so nothing is collected.
    """
    bounds = latest.agg(
        F.min("days_since_last_order").alias("lo"), F.max("days_since_last_order").alias("hi")
    )
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    bins = params.histogram_bins
    width = F.call_function("div", hi - lo + F.lit(bins), F.lit(bins))
    index = F.call_function("div", c("days_since_last_order") - lo, width)
    binned = latest.select(
        (lo + index * width).cast("int").alias("bin_start"),
        (lo + index * width + width - 1).cast("int").alias("bin_end"),
        "churn_risk",
    )
    return binned.groupBy("bin_start", "bin_end", "churn_risk").agg(
        F.count(F.lit(1)).alias("customers")
    )


CHURN_DETAIL_COLUMNS = (
    "user_id", "clv_to_date", "days_since_last_order", "frequency_trailing",
    "monetary_trailing", "spend_change_pct", "churn_risk", "rfm_segment",
)


def churn_detail(latest: DataFrame) -> DataFrame:
    """The churn grid: eight snapshot columns per customer."""
    return latest.select(*[money(x) for x in CHURN_DETAIL_COLUMNS])


def churn_outreach_list(latest: DataFrame) -> DataFrame:
    """At-risk customers by CLV descending, then user; the whole list."""
    return (
        latest.where(c("churn_risk"))
        .select(
            "user_id",
            c("clv_to_date").cast("double").alias("clv_to_date"),
            "days_since_last_order",
            "spend_change_pct",
        )
        .orderBy(c("clv_to_date").desc(), c("user_id").asc())
    )


# --- sales trends page ----------------------------------------------------------------------


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Net revenue per (year, month) over rows with both present, by earliest date of the month."""
    return (
        sales.where(c("year").isNotNull() & c("month").isNotNull())
        .groupBy("year", "month")
        .agg(F.sum("net_revenue").alias("_net"), F.min("order_date").alias("_first"))
        .orderBy("_first", "year", "month")
        .select("year", "month", c("_net").cast("double").alias("net_revenue"))
    )


def category_revenue(sales: DataFrame) -> DataFrame:
    """Net revenue per category over all rows, highest first."""
    return (
        sales.groupBy("item_category")
        .agg(F.sum("net_revenue").alias("_net"))
        .orderBy(c("_net").desc(), c("item_category").asc())
        .select("item_category", c("_net").cast("double").alias("net_revenue"))
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Net revenue per day with an any-true holiday flag (uncovered dates are not holidays)."""
    return (
        sales.groupBy("order_date")
        .agg(
            F.sum("net_revenue").alias("_net"),
            F.coalesce(F.bool_or("is_holiday"), F.lit(False)).alias("is_holiday"),
        )
        .orderBy("order_date")
        .select("order_date", c("_net").cast("double").alias("net_revenue"), "is_holiday")
    )


def holiday_revenue(sales: DataFrame) -> DataFrame:
    """The holiday subset of :func:`daily_revenue`."""
    return daily_revenue(sales).where(c("is_holiday"))


def weekend_revenue(sales: DataFrame) -> DataFrame:
    """Net revenue on weekends against weekdays (uncovered dates left out)."""
    return (
        sales.where(c("is_weekend").isNotNull())
        .groupBy("is_weekend")
        .agg(F.sum("net_revenue").alias("_net"))
        .select(
            "is_weekend",
            F.when(c("is_weekend"), "Weekend").otherwise("Weekday").alias("label"),
            c("_net").cast("double").alias("net_revenue"),
        )
        .orderBy("is_weekend")
    )


# --- loyalty, location and discount pages ---------------------------------------------------


def loyalty_report(loyalty: DataFrame) -> DataFrame:
    """The loyalty mart with the flag replaced by a display label."""
    segment = F.when(c("is_loyalty"), "Loyalty Member").otherwise("Non-Member").alias("segment")
    return loyalty.select(segment, *[x for x in loyalty.columns if x != "is_loyalty"])


def location_ranking(location: DataFrame) -> DataFrame:
    """Restaurants in revenue-rank order, then by id."""
    return location.orderBy(c("revenue_rank").asc(), c("restaurant_id").asc())


def discount_report(discount: DataFrame) -> DataFrame:
    """The discount mart with the flag replaced by a display label."""
    segment = F.when(c("has_discount"), "Discounted").otherwise("Full Price").alias("segment")
    return discount.select(segment, *[x for x in discount.columns if x != "has_discount"])


def discount_kpis(discount: DataFrame) -> DataFrame:
    """One row: total discount, discounted and full-price order counts (0 when absent)."""
    return discount.agg(
        F.coalesce(F.sum(c("discount_amount").cast("decimal(38,2)")), zero_money())
        .cast("double")
        .alias("total_discount"),
        F.coalesce(F.sum(F.when(c("has_discount"), c("order_count"))), F.lit(0))
        .cast("bigint")
        .alias("discounted_orders"),
        F.coalesce(F.sum(F.when(~c("has_discount"), c("order_count"))), F.lit(0))
        .cast("bigint")
        .alias("full_price_orders"),
    )


def revenue_unpivot(discount: DataFrame) -> DataFrame:
    """Gross and net revenue per discount segment in long form."""
    labelled = discount_report(discount).select(
        "segment",
        c("gross_revenue").cast("double").alias("gross_revenue"),
        c("net_revenue").cast("double").alias("net_revenue"),
    )
    return labelled.unpivot("segment", ["gross_revenue", "net_revenue"], "metric", "amount")


__all__ = [
    "category_revenue",
    "churn_detail",
    "churn_kpis",
    "churn_outreach_list",
    "clv_tier_counts",
    "customer_detail",
    "daily_revenue",
    "discount_kpis",
    "discount_report",
    "holiday_revenue",
    "location_ranking",
    "loyalty_report",
    "monthly_revenue",
    "recency_histogram",
    "revenue_unpivot",
    "segment_counts",
    "segmentation_kpis",
    "weekend_revenue",
]
