"""Named jobs over a folder of raw tables: each takes (spark, root) and returns a DataFrame.

``root`` holds ``order_items``, ``order_item_options``, ``date_dim`` and
``api_responses`` as Parquet. Jobs that write (runners, sinks) use fresh
folders under the session's checkpoint directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefare.functions.cleansing import (
    clean_string,
    parse_utc_timestamp,
    strict_decimal,
    strict_int,
    to_boolean,
    utc_date,
)
from tablefare.operators import (
    behaviour,
    bookings,
    forecasts,
    insights,
    marts,
    model,
    quality,
    reports,
    scoring,
    timeseries,
)
from tablefare.plans import booking_feed, deliveries, line_history, report_pages
from tablefare.plans.warehouse import Warehouse
from tablefare.schemas import (
    DIM_CUSTOMER,
    DIM_RESTAURANT,
    DISCOUNT_EFFECTIVENESS,
    FACT_CUSTOMER_DAILY,
    FACT_ORDER,
    FACT_ORDER_ITEM,
    LOCATION_PERFORMANCE,
    LOYALTY_IMPACT,
    SALES_TRENDS,
    SILVER_ORDER_ITEMS,
)
from tablefare.sources.layers import read_layer, write_layer
from tablefare.sources.raw import read_api_responses
from tablefare.sources.workspace import fresh_dir, stored

c = F.col


def _money(df: DataFrame, *names: str) -> DataFrame:
    return df.select([c(x).cast("double").alias(x) if x in names else c(x) for x in df.columns])


# --- silver ---------------------------------------------------------------------------------


def clean_booleans(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw loyalty flag with its parsed value, without and with the false default."""
    raw = Warehouse(spark, root).raw("order_items").select(c("is_loyalty").alias("raw_value"))
    return raw.distinct().select(
        "raw_value",
        to_boolean("raw_value").alias("parsed"),
        to_boolean("raw_value", default=False).alias("with_default"),
    )


def clean_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw price and quantity text with its strictly parsed value."""
    w = Warehouse(spark, root)
    items, options = w.raw("order_items"), w.raw("order_item_options")
    parts = [
        (items, "item_price", True),
        (items, "item_quantity", False),
        (options, "option_price", True),
        (options, "option_quantity", False),
    ]
    frames = []
    for df, name, is_price in parts:
        values = df.select(c(name).alias("raw_value")).distinct()
        text = clean_string("raw_value")
        parsed = strict_decimal(text) if is_price else strict_int(text)
        frames.append(
            values.select(
                F.lit(name).alias("column_name"),
                "raw_value",
                parsed.cast("decimal(12,2)").alias("parsed"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def clean_temporal(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw order time with its UTC instant and UTC date."""
    raw = Warehouse(spark, root).raw("order_items")
    values = raw.select(c("creation_time_utc").alias("raw_value")).distinct()
    ts = parse_utc_timestamp(clean_string("raw_value"))
    return values.select("raw_value", ts.alias("creation_time_utc")).withColumn(
        "order_date", utc_date("creation_time_utc")
    )


def tag_reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Every typed order line with all the rules it breaks, as one message string."""
    return Warehouse(spark, root).order_items.tagged


def split_valid_invalid(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine side of the order-line split, with reasons."""
    return Warehouse(spark, root).order_items.quarantine


def cleanse_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Silver order lines."""
    return Warehouse(spark, root).order_items.silver


def cleanse_item_options(spark: SparkSession, root: str) -> DataFrame:
    """Silver line options."""
    return Warehouse(spark, root).item_options.silver


def cleanse_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Silver calendar."""
    return Warehouse(spark, root).calendar.silver


def sink_parquet_layer(spark: SparkSession, root: str) -> DataFrame:
    """Writes silver order lines partitioned by order_date, then reads them back."""
    path = f"{fresh_dir(spark, 'silver-sink')}/order_items"
    write_layer(Warehouse(spark, root).order_items.silver, path, "order_date")
    return read_layer(spark, path, SILVER_ORDER_ITEMS)


# --- gold ---------------------------------------------------------------------------------


def option_totals(spark: SparkSession, root: str) -> DataFrame:
    """Discount, add-on and net option amounts per (order_id, lineitem_id)."""
    totals = model.option_totals(Warehouse(spark, root).item_options.silver)
    return _money(totals, "discount_amount", "addon_amount", "options_net_amount")


def join_item_options(spark: SparkSession, root: str) -> DataFrame:
    """Each valid line with its option totals, zeros when it has none."""
    w = Warehouse(spark, root)
    joined = model.join_item_options(
        w.order_items.silver, model.option_totals(w.item_options.silver)
    ).select("lineitem_id", "order_id", "discount_amount", "addon_amount", "options_net_amount")
    return _money(joined, "discount_amount", "addon_amount", "options_net_amount")


def fact_order_item(spark: SparkSession, root: str) -> DataFrame:
    """Priced order-line fact."""
    return model.publish(Warehouse(spark, root).priced_lines, FACT_ORDER_ITEM)


def fact_order(spark: SparkSession, root: str) -> DataFrame:
    """Order fact."""
    return model.publish(Warehouse(spark, root).fact_order, FACT_ORDER)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension."""
    return model.publish(Warehouse(spark, root).dim_customer, DIM_CUSTOMER)


def dim_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """Restaurant dimension."""
    return model.publish(Warehouse(spark, root).dim_restaurant, DIM_RESTAURANT)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension."""
    return Warehouse(spark, root).dim_date


def join_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each priced line with its date's calendar attributes."""
    w = Warehouse(spark, root)
    return marts.join_calendar(w.priced_lines, w.calendar.silver).select(
        "lineitem_id", "order_date", *marts.CALENDAR_ATTRIBUTES
    )


def sales_trends(spark: SparkSession, root: str) -> DataFrame:
    """Sales mart."""
    st = Warehouse(spark, root).sales_trends
    return _money(
        st.select("order_date", *[f.name for f in SALES_TRENDS.fields if f.name != "order_date"]),
        "net_revenue",
    ).withColumn("items_sold", c("items_sold").cast("bigint")).withColumn(
        "order_count", c("order_count").cast("bigint")
    )


def repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers and repeat customers per loyalty flag."""
    rc = marts.repeat_customers(Warehouse(spark, root).fact_order)
    return rc.select(
        "is_loyalty",
        c("customer_count").cast("bigint").alias("customer_count"),
        c("repeat_customer_count").cast("bigint").alias("repeat_customer_count"),
    )


def loyalty_impact(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty mart."""
    return model.publish(Warehouse(spark, root).loyalty_impact, LOYALTY_IMPACT)


def location_performance(spark: SparkSession, root: str) -> DataFrame:
    """Location mart."""
    return model.publish(Warehouse(spark, root).location_performance, LOCATION_PERFORMANCE)


def discount_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Discount mart."""
    return model.publish(Warehouse(spark, root).discount_effectiveness, DISCOUNT_EFFECTIVENESS)


def approx_distinct_customers_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct customers per restaurant (exact under 100)."""
    return marts.approx_distinct_customers_by_store(Warehouse(spark, root).fact_order)


# A sample question for the gold catalog: monthly net revenue per restaurant.
SAMPLE_GOLD_SQL = """
SELECT restaurant_id, date_format(order_date, 'yyyy-MM') AS month,
       count(*) AS orders, round(sum(net_revenue), 2) AS net_revenue
FROM fact_order
GROUP BY restaurant_id, date_format(order_date, 'yyyy-MM')
"""


# --- customer time series -------------------------------------------------------------------


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return timeseries.customer_metrics(timeseries.dense_activity(w.fact_order), w.params)


def customer_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's first order date and the global as-of date."""
    return timeseries.customer_bounds(Warehouse(spark, root).fact_order)


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue and orders per customer per active day."""
    return _money(timeseries.daily_activity(Warehouse(spark, root).fact_order), "daily_net_revenue")


def customer_day_spine(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer per day from first order through the as-of date."""
    return timeseries.customer_day_spine(customer_bounds(spark, root))


def fill_activity_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Dense daily activity: the spine with zeros on idle days."""
    fo = Warehouse(spark, root).fact_order
    dense = timeseries.fill_activity_gaps(
        timeseries.customer_day_spine(timeseries.customer_bounds(fo)), timeseries.daily_activity(fo)
    )
    return _money(dense, "daily_net_revenue")


def range_join_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Customer-day pairs over the dates the calendar holds."""
    w = Warehouse(spark, root)
    return timeseries.range_join_calendar(timeseries.customer_bounds(w.fact_order), w.calendar.silver)


def running_clv(spark: SparkSession, root: str) -> DataFrame:
    """Orders and CLV to date per customer-day."""
    m = _metrics(spark, root).select("user_id", "snapshot_date", "orders_to_date", "clv_to_date")
    return _money(m, "clv_to_date")


def recency_forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Last order date and idle days per customer-day."""
    return _metrics(spark, root).select(
        "user_id", "snapshot_date", "last_order_date", "days_since_last_order"
    )


def trailing_activity(spark: SparkSession, root: str) -> DataFrame:
    """Orders and net revenue over the trailing 181 days per customer-day."""
    m = _metrics(spark, root).select(
        "user_id", "snapshot_date", "frequency_trailing", "monetary_trailing"
    )
    return _money(m, "monetary_trailing")


def spend_change(spark: SparkSession, root: str) -> DataFrame:
    """Prior-window spend and the percent change of trailing spend per customer-day."""
    m = _metrics(spark, root).select(
        "user_id", "snapshot_date", "monetary_prior_trailing", "spend_change_pct"
    )
    return _money(m, "monetary_prior_trailing")


def churn_flag(spark: SparkSession, root: str) -> DataFrame:
    """Churn-risk flag per customer-day."""
    return _metrics(spark, root).select("user_id", "snapshot_date", "churn_risk")


def percentile_tiers(spark: SparkSession, root: str) -> DataFrame:
    """CLV, recency and frequency tiers per customer-day."""
    return Warehouse(spark, root).customer_daily.select(
        "user_id", "snapshot_date", "clv_tier", "recency_score", "frequency_score"
    )


def rfm_segment(spark: SparkSession, root: str) -> DataFrame:
    """RFM segment per customer-day."""
    return Warehouse(spark, root).customer_daily.select("user_id", "snapshot_date", "rfm_segment")


def fact_customer_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily customer snapshot."""
    return model.publish(Warehouse(spark, root).customer_daily, FACT_CUSTOMER_DAILY)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's newest row of the daily snapshot."""
    # Every customer's series ends on the as-of date, so only that date is built.
    return model.publish(Warehouse(spark, root).latest_snapshot, FACT_CUSTOMER_DAILY)


def customer_snapshot_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The as-of date's snapshot computed directly from orders."""
    return model.publish(Warehouse(spark, root).latest_snapshot, FACT_CUSTOMER_DAILY)


def incremental_customer_daily(spark: SparkSession, root: str) -> DataFrame:
    """Builds the snapshot store day by day, from the first order date to the as-of date."""
    from tablefare.plans import daily_snapshot

    orders = Warehouse(spark, root).fact_order
    store = fresh_dir(spark, "customer-daily")
    return daily_snapshot.extend_customer_daily(spark, orders, store).select(
        *FACT_CUSTOMER_DAILY.fieldNames()
    )


def segment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Customers and share per RFM segment on every snapshot date."""
    return scoring.segment_trend(Warehouse(spark, root).customer_daily)


def churn_trend(spark: SparkSession, root: str) -> DataFrame:
    """At-risk customers and the CLV they hold on every snapshot date."""
    return scoring.churn_trend(_metrics(spark, root))


def approx_clv_tiers(spark: SparkSession, root: str) -> DataFrame:
    """CLV tiers of the latest snapshot from approximate percentile cut points."""
    return scoring.approx_clv_tiers(Warehouse(spark, root).latest_metrics)


# --- reports ----------------------------------------------------------------------------------


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).latest_snapshot


def segmentation_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.segmentation_kpis(_latest(spark, root))


def segment_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_counts(_latest(spark, root))


def clv_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.clv_tier_counts(_latest(spark, root))


def customer_segmentation_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_detail(_latest(spark, root))


def churn_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.churn_kpis(Warehouse(spark, root).latest_metrics)


def recency_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.recency_histogram(Warehouse(spark, root).latest_metrics)


def churn_outreach_list(spark: SparkSession, root: str) -> DataFrame:
    return reports.churn_outreach_list(Warehouse(spark, root).latest_metrics)


def churn_risk_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.churn_detail(_latest(spark, root))


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).sales_trends


def sales_trends_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_revenue(_sales(spark, root))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_revenue(_sales(spark, root))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_revenue(_sales(spark, root))


def weekend_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekend_revenue(_sales(spark, root))


def loyalty_impact_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.loyalty_report(loyalty_impact(spark, root))


def location_performance_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.location_ranking(location_performance(spark, root))


def discount_effectiveness_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.discount_report(discount_effectiveness(spark, root))


def discount_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.discount_kpis(discount_effectiveness(spark, root))


def revenue_unpivot(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_unpivot(discount_effectiveness(spark, root))


def store_partition_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upserts all later deliveries into silver order lines; returns what each changed per order date."""
    run = fresh_dir(spark, "deliveries")
    write_layer(Warehouse(spark, root).order_items.silver, f"{run}/silver", "order_date")
    later = spark.read.parquet(f"{root}/order_item_deliveries.parquet")
    return deliveries.apply_deliveries(spark, later, run)


def order_line_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every order line, from the first export through all later deliveries."""
    path = fresh_dir(spark, "line-history")
    line_history.start_history(Warehouse(spark, root).order_items.silver, path)
    line_history.extend_history(spark, spark.read.parquet(f"{root}/order_item_deliveries.parquet"), path)
    return line_history.line_versions(spark, path)


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue total and row count of every gold layer, checked against the line fact."""
    w = Warehouse(spark, root)
    layers = [
        ("fact_order_item", w.priced_lines, "net_revenue"),
        ("fact_order", w.fact_order, "net_revenue"),
        ("dim_customer", w.dim_customer, "lifetime_net_revenue"),
        ("sales_trends", w.sales_trends, "net_revenue"),
        ("location_performance", w.location_performance, "total_net_revenue"),
        ("loyalty_impact", w.loyalty_impact, "total_net_revenue"),
        ("discount_effectiveness", w.discount_effectiveness, "net_revenue"),
        ("latest_snapshot", w.latest_metrics, "clv_to_date"),
    ]
    frames = [
        df.agg(
            F.lit(name).alias("layer"),
            F.coalesce(F.sum(c(col).cast("decimal(38,2)")), F.lit(0).cast("decimal(38,2)"))
            .alias("_total"),
            F.count(F.lit(1)).alias("rows"),
        )
        for name, df, col in layers
    ]
    totals = frames[0]
    for f in frames[1:]:
        totals = totals.unionByName(f)
    totals = stored(totals, "layer-totals")
    reference = totals.where(c("layer") == layers[0][0]).select("_total").scalar()
    return totals.select(
        "layer",
        c("_total").cast("double").alias("net_revenue"),
        c("rows").cast("bigint").alias("rows"),
        (c("_total") == reference).alias("matches"),
    )


# --- behaviour ------------------------------------------------------------------------------


def menu_item_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Menu items ordered together, and how much more often than by chance."""
    return behaviour.menu_item_pairs(Warehouse(spark, root).order_items.silver)


def promotion_performance(spark: SparkSession, root: str) -> DataFrame:
    """What each promotion costs and brings in."""
    w = Warehouse(spark, root)
    found = behaviour.promotion_performance(w.line_options, w.order_lines, w.fact_order)
    return _money(found, "discount_amount", "net_revenue")


def store_hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Typical demand of every restaurant by weekday and hour."""
    return _money(behaviour.store_hourly_demand(Warehouse(spark, root).priced_lines), "net_revenue")


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Returning customers and their revenue per month of first order and month since."""
    return _money(behaviour.cohort_retention(Warehouse(spark, root).fact_order), "net_revenue")


def churn_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Which behaviours go before churn."""
    return behaviour.churn_drivers(Warehouse(spark, root).fact_order)


# --- planning -------------------------------------------------------------------------------


def monthly_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales by restaurant and category with totals at every level, beside the year before."""
    return _money(insights.monthly_sales(Warehouse(spark, root).priced_lines), "net_revenue")


def location_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Which metrics set top restaurants apart."""
    orders = Warehouse(spark, root).fact_order
    return insights.location_drivers(orders, marts.build_location_performance(orders))


def promotion_effect(spark: SparkSession, root: str) -> DataFrame:
    """What buyers of each promotion spend afterwards, beside similar orders at full price."""
    w = Warehouse(spark, root)
    return insights.promotion_effect(w.line_options, w.order_lines, w.fact_order)


def customer_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customer groups that emerge from spending, orders, recency and loyalty together."""
    w = Warehouse(spark, root)
    return _money(insights.customer_clusters(w.latest_metrics, w.dim_customer), "clv_to_date")


# --- forecasts ------------------------------------------------------------------------------


def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    """How likely each active customer is to leave, as of the latest day whose outcome is known."""
    return forecasts.predict_churn(forecasts.daily_orders(Warehouse(spark, root).fact_order))


def customer_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Orders and net revenue expected of each customer over half a year, beside what happened."""
    daily = forecasts.daily_orders(Warehouse(spark, root).fact_order)
    return _money(forecasts.forecast_customer_value(daily), "actual_net_revenue")


def store_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Items that each restaurant will sell per menu category and day of a week, beside what it sold."""
    return forecasts.forecast_store_demand(Warehouse(spark, root).priced_lines)


# --- booking feed ---------------------------------------------------------------------------


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_api_responses(spark, root)


def scan_json_pages(spark: SparkSession, root: str) -> DataFrame:
    return bookings.scan_json_pages(_responses(spark, root))


def extract_event_types(spark: SparkSession, root: str) -> DataFrame:
    return bookings.extract_event_types(_responses(spark, root))


def flatten_scheduled_events(spark: SparkSession, root: str) -> DataFrame:
    return bookings.flatten_scheduled_events(_responses(spark, root))


def sink_run_csv(spark: SparkSession, root: str) -> DataFrame:
    """Exports the latest run's calls as a run-stamped CSV and reads it back."""
    from tablefare.schemas import SCHEDULED_CALLS
    from tablefare.sources.raw import scan_raw_csv

    responses = _responses(spark, root)
    calls = bookings.flatten_scheduled_events(responses)
    stamp_row = responses.agg(F.max("run_ts").alias("run_ts")).select(
        booking_feed.run_stamp().alias("stamp")
    ).first()
    out = fresh_dir(spark, "booking-export")
    path = booking_feed.export_run_csv(calls, out, stamp_row["stamp"] if stamp_row else "none")
    if path is None:
        return spark.createDataFrame([], SCHEDULED_CALLS)
    return scan_raw_csv(spark, path, SCHEDULED_CALLS, null_value="\u0001")


def booking_feed_run(spark: SparkSession, root: str) -> DataFrame:
    """Exports every run's calls and metrics as CSV; returns the metrics per run."""
    return booking_feed.export_runs(_responses(spark, root), fresh_dir(spark, "booking-feed"))


def upsert_scheduled_events(spark: SparkSession, root: str) -> DataFrame:
    """Merges every run's calls into a fresh event store; returns the stored events."""
    calls = bookings.flatten_all_runs(_responses(spark, root))
    return booking_feed.merge_runs(spark, fresh_dir(spark, "event-store"), calls)


def event_type_completion(spark: SparkSession, root: str) -> DataFrame:
    """Completion per event type over distinct events at their latest status."""
    return bookings.event_type_completion(upsert_scheduled_events(spark, root))

