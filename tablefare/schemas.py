"""Table schemas: raw (all-string) inputs, silver, gold and booking outputs."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "decimal(10,2)": T.DecimalType(10, 2),
}


def _struct(spec: str) -> T.StructType:
    """Builds a StructType from "name type, name type" text (no session needed)."""
    fields = []
    for part in re.split(r",\s*(?![^(]*\))", spec.strip()):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


def all_strings(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


class Field(NamedTuple):
    """A column of a raw export: its type once parsed, and what stands for a missing or unparseable value."""

    name: str
    type: str = "string"
    default: str | bool | int | None = None


def typed(fields: list[Field]) -> T.StructType:
    return T.StructType([T.StructField(f.name, _TYPES[f.type], True) for f in fields])


ORDER_ITEM_FIELDS = [
    Field("app_name"),
    Field("restaurant_id"),
    Field("creation_time_utc", "timestamp"),
    Field("order_id"),
    Field("user_id"),
    Field("printed_card_number"),
    Field("is_loyalty", "boolean", False),
    Field("currency", default="USD"),
    Field("lineitem_id"),
    Field("item_category", default="Uncategorized"),
    Field("item_name"),
    Field("item_price", "decimal(10,2)"),
    Field("item_quantity", "int"),
]
ITEM_OPTION_FIELDS = [
    Field("order_id"),
    Field("lineitem_id"),
    Field("option_group_name", default="General"),
    Field("option_name"),
    Field("option_price", "decimal(10,2)"),
    Field("option_quantity", "int", 1),
]
CALENDAR_FIELDS = [
    Field("date_key", "date"),
    Field("year", "int"),
    Field("month"),
    Field("week", "int"),
    Field("day_of_week"),
    Field("is_weekend", "boolean"),
    Field("is_holiday", "boolean", False),
    Field("holiday_name"),
]
#: Column order of the calendar as published.
PUBLISHED_CALENDAR = [
    "date_key", "day_of_week", "week", "month", "year", "is_weekend", "is_holiday", "holiday_name",
]

# Raw exports: text columns, bound by name.
RAW_ORDER_ITEMS = all_strings([f.name for f in ORDER_ITEM_FIELDS])
RAW_ITEM_OPTIONS = all_strings([f.name for f in ITEM_OPTION_FIELDS])
RAW_DATE_DIM = all_strings([f.name for f in CALENDAR_FIELDS])
RAW_SCHEMAS = {
    "order_items": RAW_ORDER_ITEMS,
    "order_item_options": RAW_ITEM_OPTIONS,
    "date_dim": RAW_DATE_DIM,
}

# Silver.
SILVER_ORDER_ITEMS = typed([*ORDER_ITEM_FIELDS, Field("order_date", "date")])
SILVER_ITEM_OPTIONS = typed(ITEM_OPTION_FIELDS)
SILVER_DATE_DIM = typed(sorted(CALENDAR_FIELDS, key=lambda f: PUBLISHED_CALENDAR.index(f.name)))
REJECT_REASON = "_reject_reason"

# Gold, as published (money as double, partition column last).
FACT_ORDER_ITEM = _struct(
    "order_id string, lineitem_id string, creation_time_utc timestamp, restaurant_id string, "
    "user_id string, app_name string, is_loyalty boolean, currency string, item_category string, "
    "item_name string, item_price double, item_quantity int, item_gross_amount double, "
    "discount_amount double, addon_amount double, gross_revenue double, net_revenue double, "
    "has_discount boolean, order_date date"
)
FACT_ORDER = _struct(
    "order_id string, restaurant_id string, user_id string, app_name string, is_loyalty boolean, "
    "currency string, gross_revenue double, discount_amount double, net_revenue double, "
    "item_quantity bigint, lineitem_count bigint, has_discount boolean, order_date date"
)
DIM_CUSTOMER = _struct(
    "user_id string, first_order_date date, last_order_date date, lifetime_order_count bigint, "
    "lifetime_net_revenue double, is_loyalty_member boolean"
)
DIM_RESTAURANT = _struct(
    "restaurant_id string, first_order_date date, last_order_date date, lifetime_order_count bigint"
)
DIM_DATE = SILVER_DATE_DIM
FACT_CUSTOMER_DAILY = _struct(
    "user_id string, orders_to_date bigint, clv_to_date double, clv_tier string, "
    "days_since_last_order int, frequency_trailing bigint, monetary_trailing double, "
    "spend_change_pct double, churn_risk boolean, recency_score string, frequency_score string, "
    "rfm_segment string, snapshot_date date"
)
SALES_TRENDS = _struct(
    "year int, month string, week int, is_weekend boolean, is_holiday boolean, "
    "restaurant_id string, item_category string, net_revenue double, items_sold bigint, "
    "order_count bigint, order_date date"
)
LOYALTY_IMPACT = _struct(
    "is_loyalty boolean, order_count bigint, total_net_revenue double, avg_order_value double, "
    "customer_count bigint, repeat_customer_count bigint, avg_orders_per_customer double, "
    "repeat_customer_rate double"
)
LOCATION_PERFORMANCE = _struct(
    "restaurant_id string, total_net_revenue double, order_count bigint, avg_order_value double, "
    "active_days bigint, customer_count bigint, avg_orders_per_day double, revenue_rank int"
)
DISCOUNT_EFFECTIVENESS = _struct(
    "has_discount boolean, order_count bigint, gross_revenue double, discount_amount double, "
    "net_revenue double, avg_order_value double"
)

# Gold tables: name -> (published schema, partition column or None).
GOLD_TABLES: dict[str, tuple[T.StructType, str | None]] = {
    "fact_order_item": (FACT_ORDER_ITEM, "order_date"),
    "fact_order": (FACT_ORDER, "order_date"),
    "dim_customer": (DIM_CUSTOMER, None),
    "dim_restaurant": (DIM_RESTAURANT, None),
    "dim_date": (DIM_DATE, None),
    "fact_customer_daily": (FACT_CUSTOMER_DAILY, "snapshot_date"),
    "sales_trends_agg": (SALES_TRENDS, "order_date"),
    "loyalty_impact_agg": (LOYALTY_IMPACT, None),
    "location_performance_agg": (LOCATION_PERFORMANCE, None),
    "discount_effectiveness_agg": (DISCOUNT_EFFECTIVENESS, None),
}

# Booking feed.
API_RESPONSES = _struct(
    "response_id bigint, run_ts timestamp, endpoint string, event_type string, "
    "http_status int, body string"
)
SCHEDULED_CALLS = all_strings(
    ["event_id", "event_type", "start_time", "end_time", "status", "invitee_email"]
)
