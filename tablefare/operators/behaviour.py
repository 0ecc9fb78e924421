"""Customer and menu behaviour: item pairs, promotions, hourly demand, cohorts, churn drivers.

Inputs are silver lines and options and the exact-money frames of
:mod:`tablefare.operators.model`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefare.config import DEFAULT_PARAMS, Params
from tablefare.functions.rounding import round_half_up_ratio
from tablefare.operators.scoring import customer_metrics_as_of

c = F.col


def menu_item_pairs(lines: DataFrame) -> DataFrame:
    """Items ordered together: orders with both, with each, and the lift over chance.

    Orders with the same set of items are counted first, so that pairs are formed
    once per kind of order. A set is no larger than the menu.
    """
    orders = lines.groupBy("order_id").agg(F.sort_array(F.collect_set("item_name")).alias("items"))
    baskets = orders.groupBy("items").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = baskets.agg(F.sum("n")).first()[0]
    item = baskets.select("n", F.explode("items").alias("item")).groupBy("item").agg(F.sum("n").alias("orders"))
    first = baskets.select("n", "items", F.posexplode("items").alias("at", "item_a"))
    rest = F.slice("items", c("at") + 2, F.size("items"))
    pairs = first.select("n", "item_a", F.explode(rest).alias("item_b"))
    pairs = pairs.groupBy("item_a", "item_b").agg(F.sum("n").alias("orders_together"))
    a = item.select(c("item").alias("item_a"), c("orders").alias("orders_a"))
    b = item.select(c("item").alias("item_b"), c("orders").alias("orders_b"))
    by_chance = c("orders_a").cast("double") * c("orders_b")
    lift = c("orders_together").cast("double") * F.lit(total) / by_chance
    return pairs.join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")
    )


def orders_per_promotion(options: DataFrame, lines: DataFrame) -> DataFrame:
    """The orders that used each promotion (an option that lowers the price), each once, with its discount."""
    used = options.where((c("option_price") < 0) & (c("option_quantity") > 0))
    used = used.join(lines.select("order_id", "lineitem_id"), ["order_id", "lineitem_id"], "left_semi")
    return used.groupBy("option_name", "order_id").agg(
        F.sum(-c("option_price") * c("option_quantity")).alias("discount")
    )


def promotion_performance(options: DataFrame, lines: DataFrame, fact_order: DataFrame) -> DataFrame:
    """Per promotion: discount given, and the orders that used it.

    An order counts once per promotion, with the revenue of all its lines.
    """
    per_order = orders_per_promotion(options, lines)
    orders = fact_order.select("order_id", "user_id", "net_revenue")
    per_promotion = per_order.join(orders, "order_id").groupBy("option_name").agg(
        F.sum("discount").alias("discount_amount"),
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("user_id").alias("customer_count"),
        F.sum("net_revenue").alias("net_revenue"),
    )
    return per_promotion.withColumn("avg_order_value", round_half_up_ratio("net_revenue", "order_count", 2))


def store_hourly_demand(priced_lines: DataFrame) -> DataFrame:
    """Orders, items and revenue per restaurant, weekday and hour (UTC), and orders per such day.

    ``days`` counts the dates of the weekday between the restaurant's first and
    last order, idle ones too.
    """
    hour = F.pmod(F.floor(F.unix_seconds("creation_time_utc") / 3600), F.lit(24)).cast("int")
    day = F.unix_date("order_date")
    lines = priced_lines.withColumns({"order_hour": hour, "_day": day, "_weekday": F.pmod(day, F.lit(7))})
    demand = lines.groupBy("restaurant_id", "_weekday", "order_hour").agg(
        F.date_format(F.min("order_date"), "EEEE").alias("day_of_week"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum(c("item_quantity").cast("long")).alias("items_sold"),
        F.sum("net_revenue").alias("net_revenue"),
        F.min("_day").alias("_first"),
        F.max("_day").alias("_last"),
    )
    # A restaurant has at most 168 of these rows.
    store = Window.partitionBy("restaurant_id")

    def weeks(until: Column) -> Column:
        return F.floor((until - c("_weekday")) / 7)

    days = weeks(F.max("_last").over(store)) - weeks(F.min("_first").over(store) - 1)
    return demand.withColumn("days", days.cast("long")).select(
        "restaurant_id", "day_of_week", "order_hour", "order_count", "items_sold", "net_revenue", "days",
        round_half_up_ratio("order_count", "days", 2).alias("avg_orders"),
    )


def cohort_retention(fact_order: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many order in each later month, and for how much."""
    month = F.trunc("order_date", "month")
    monthly = fact_order.groupBy("user_id", month.alias("month")).agg(F.sum("net_revenue").alias("net"))
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    active = (
        monthly.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active"), F.sum("net").alias("net"))
        .checkpoint()
    )
    last = active.agg(F.max("month")).first()[0]
    months = F.sequence("cohort_month", F.lit(last).cast("date"), F.expr("interval 1 month"))
    cohorts = active.where("month = cohort_month").select(
        "cohort_month", c("active").alias("cohort_customers"), F.posexplode(months).alias("since", "month")
    )
    customers = F.coalesce("active", F.lit(0).cast("long"))
    return cohorts.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month",
        c("since").alias("months_since_first"),
        "cohort_customers",
        customers.alias("active_customers"),
        round_half_up_ratio(customers, "cohort_customers", 1, factor=100).alias("retention_pct"),
        F.coalesce("net", F.lit(0).cast("decimal(38,2)")).alias("net_revenue"),
    )


def churn_drivers(fact_order: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """How recency, order interval and spend trend correlate with customers ordering no more.

    Customers active ``churn_days + 1`` days before the last order date are
    described by their orders up to that day; they churned if none followed.
    """
    last = fact_order.agg(F.max("order_date")).first()[0] or dt.date(1970, 1, 1)
    day = last - dt.timedelta(days=params.churn_days + 1)
    known = fact_order.where(c("order_date") <= F.lit(day))
    later = fact_order.where(c("order_date") > F.lit(day)).select("user_id").distinct()
    gaps = F.count_distinct("order_date") - 1
    pace = known.groupBy("user_id").agg(
        F.when(gaps > 0, F.date_diff(F.max("order_date"), F.min("order_date")) / gaps).alias("order_interval")
    )
    people = (
        customer_metrics_as_of(fact_order, day, params)
        .where(c("days_since_last_order") <= params.churn_days)
        .join(pace, "user_id")
        .join(later.withColumn("_back", F.lit(True)), "user_id", "left")
        .withColumn("churned", c("_back").isNull())
    )

    def summary(name: str) -> Column:
        value = c(name).cast("double")
        churned = F.when(value.isNotNull(), c("churned").cast("double"))
        varies = (F.min(value) < F.max(value)) & (F.min(churned) < F.max(churned))
        return F.struct(
            F.lit(name).alias("metric"),
            F.count(value).alias("customers"),
            F.count(F.when(c("churned"), value)).alias("churned_customers"),
            F.avg(F.when(c("churned"), value)).alias("mean_churned"),
            F.avg(F.when(~c("churned"), value)).alias("mean_retained"),
            F.when(varies, F.corr(value, churned)).alias("correlation"),
        )

    metrics = ["days_since_last_order", "order_interval", "spend_change_pct"]
    return people.agg(F.array(*map(summary, metrics)).alias("rows")).select(F.inline("rows"))
