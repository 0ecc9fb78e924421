"""Gold marts: sales trends, loyalty impact, location performance, discount effectiveness.

Inputs are the exact-money frames of :mod:`tablefare.operators.model`; ratios
are rounded half-up on exact operands (see :mod:`tablefare.functions.rounding`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefare.functions.rounding import round_half_up_ratio
from tablefare.operators.ranking import rank_measures

c = F.col
CALENDAR_ATTRIBUTES = ("year", "month", "week", "is_weekend", "is_holiday")


def join_calendar(priced_lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each line with its date's calendar attributes; uncovered dates keep NULLs.

    The calendar holds one row per date (de-duplicated in silver), so its size
    is bounded by the number of days it covers and it is broadcast; lines are
    never dropped or repeated.
    """
    cal = calendar.select(c("date_key").alias("order_date"), *CALENDAR_ATTRIBUTES)
    return priced_lines.join(F.broadcast(cal), "order_date", "left")


def build_sales_trends(priced_lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Exact net revenue, items sold and distinct orders per day, restaurant and category."""
    lines = join_calendar(priced_lines, calendar)
    return lines.groupBy(
        "order_date", *CALENDAR_ATTRIBUTES, "restaurant_id", "item_category"
    ).agg(
        F.sum("net_revenue").alias("net_revenue"),
        F.sum(c("item_quantity").cast("bigint")).alias("items_sold"),
        F.count_distinct("order_id").alias("order_count"),
    )


def repeat_customers(fact_order: DataFrame) -> DataFrame:
    """Per loyalty flag: customers with such orders, and those with more than one."""
    per_user = fact_order.groupBy("is_loyalty", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("is_loyalty").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count(F.when(c("_n") > 1, 1)).alias("repeat_customer_count"),
    )


def build_loyalty_impact(fact_order: DataFrame) -> DataFrame:
    """Orders, exact revenue, order value, customers, repeaters and rates per loyalty flag."""
    orders = fact_order.groupBy("is_loyalty").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("net_revenue").alias("total_net_revenue"),
    )
    joined = orders.join(repeat_customers(fact_order), "is_loyalty")
    return joined.select(
        "is_loyalty",
        c("order_count").cast("bigint").alias("order_count"),
        "total_net_revenue",
        round_half_up_ratio("total_net_revenue", "order_count", 2).alias("avg_order_value"),
        c("customer_count").cast("bigint").alias("customer_count"),
        c("repeat_customer_count").cast("bigint").alias("repeat_customer_count"),
        round_half_up_ratio("order_count", "customer_count", 2).alias("avg_orders_per_customer"),
        round_half_up_ratio("repeat_customer_count", "customer_count", 1, factor=100).alias(
            "repeat_customer_rate"
        ),
    )


def build_location_performance(fact_order: DataFrame) -> DataFrame:
    """Per restaurant: exact revenue, orders, order value, active days, customers, rate and rank.

    The revenue rank is a distributed exact rank (1 + restaurants with strictly
    more revenue), so the ranking never funnels every restaurant into one task.
    """
    per_store = fact_order.groupBy("restaurant_id").agg(
        F.sum("net_revenue").alias("total_net_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("order_date").alias("active_days"),
        F.count_distinct("user_id").alias("customer_count"),
    )
    ranked = rank_measures(per_store, [], {"revenue": (c("total_net_revenue"), True)})
    return ranked.select(
        "restaurant_id",
        "total_net_revenue",
        c("order_count").cast("bigint").alias("order_count"),
        round_half_up_ratio("total_net_revenue", "order_count", 2).alias("avg_order_value"),
        c("active_days").cast("bigint").alias("active_days"),
        c("customer_count").cast("bigint").alias("customer_count"),
        round_half_up_ratio("order_count", "active_days", 2).alias("avg_orders_per_day"),
        c("revenue_rank").cast("int").alias("revenue_rank"),
    )


def build_discount_effectiveness(fact_order: DataFrame) -> DataFrame:
    """Per order-level discount flag: orders, exact gross/discount/net and average net value."""
    agg = fact_order.groupBy("has_discount").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("discount_amount").alias("discount_amount"),
        F.sum("net_revenue").alias("net_revenue"),
    )
    return agg.select(
        "has_discount",
        c("order_count").cast("bigint").alias("order_count"),
        "gross_revenue",
        "discount_amount",
        "net_revenue",
        round_half_up_ratio("net_revenue", "order_count", 2).alias("avg_order_value"),
    )


def approx_distinct_customers_by_store(
    fact_order: DataFrame, relative_error: float = 0.01, exact_below: int = 100
) -> DataFrame:
    """Estimated distinct customers per restaurant from a HyperLogLog++ sketch.

    Sketches are merged map-side, so even a restaurant holding a large share
    of all orders costs one small sketch per task. Restaurants whose estimate
    is small (under twice ``exact_below``) are recounted exactly; those are
    cheap by construction, so every count below ``exact_below`` is exact.
    """
    estimates = fact_order.groupBy("restaurant_id").agg(
        F.approx_count_distinct("user_id", relative_error).alias("_estimate")
    )
    small = estimates.where(c("_estimate") < 2 * exact_below).select("restaurant_id")
    exact = (
        fact_order.join(small, "restaurant_id", "left_semi")
        .groupBy("restaurant_id")
        .agg(F.count_distinct("user_id").alias("_exact"))
    )
    return estimates.join(exact, "restaurant_id", "left").select(
        "restaurant_id",
        F.coalesce(c("_exact"), c("_estimate")).cast("double").alias("customers_estimate"),
    )
