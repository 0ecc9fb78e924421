"""Gold star schema: priced order lines, orders, customer/restaurant/date dimensions.

Money stays exact decimal through every sum, so totals never depend on row
order; :func:`publish` casts to the published schema (money as double) only
at the edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefare.operators.quality import least_row_struct
from tablefare.schemas import (
    DIM_DATE,
)

c = F.col


def zero_money() -> Column:
    """Exact zero for money columns."""
    return F.lit(0).cast("decimal(10,2)")


def publish(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Projects ``df`` onto a published schema: column order and types (money as double)."""
    return df.select([c(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def exact_money(df: DataFrame, columns: list[str]) -> DataFrame:
    """Reads published double money back as exact cents (decimal(38,2))."""
    return df.select(
        [c(x).cast("decimal(38,2)").alias(x) if x in columns else c(x) for x in df.columns]
    )


def option_totals(options: DataFrame) -> DataFrame:
    """Per (order_id, lineitem_id): discount (negative-priced, as a positive amount), add-on and net.

    Each option's amount is price x quantity, exact; options are not multiplied
    by the line's quantity.
    """
    return options.groupBy("order_id", "lineitem_id").agg(*_option_sums())


def _option_sums() -> list[Column]:
    amount = c("option_price") * c("option_quantity")
    return [
        F.sum(F.when(c("option_price") < 0, -amount).otherwise(zero_money())).alias("discount_amount"),
        F.sum(F.when(c("option_price") > 0, amount).otherwise(zero_money())).alias("addon_amount"),
        F.sum(amount).alias("options_net_amount"),
    ]


def join_item_options(items: DataFrame, totals: DataFrame) -> DataFrame:
    """Each line with its option totals matched on (order_id, lineitem_id), zeros when none.

    Option totals of unknown lines drop out; the line count never changes
    because totals are unique per (order_id, lineitem_id).
    """
    joined = items.join(totals, ["order_id", "lineitem_id"], "left")
    return joined.select(
        *items.columns,
        *[F.coalesce(c(x), zero_money()).alias(x) for x in ("discount_amount", "addon_amount", "options_net_amount")],
    )


def price_order_lines(items: DataFrame, options: DataFrame) -> DataFrame:
    """Priced lines with exact money (the content of fact_order_item before publishing)."""
    return _price(join_item_options(items, option_totals(options)))


def price_lines_by_order(items: DataFrame, options: DataFrame) -> DataFrame:
    """As :func:`price_order_lines`, with all lines of an order in one task.

    Lines and options are dealt by order once and grouped there instead of being
    joined, so that :func:`build_fact_order` shuffles no line again. Each
    ``lineitem_id`` may occur once in ``items``, as in silver.
    """
    key = ["order_id", "lineitem_id"]
    rows = items.withColumn("_is_line", F.lit(True)).unionByName(
        options.select(*key, "option_price", "option_quantity"), allowMissingColumns=True
    )
    lines = rows.repartition("order_id").groupBy(*key).agg(
        F.bool_or("_is_line").alias("_is_line"),
        *[F.first(x, ignorenulls=True).alias(x) for x in items.columns if x not in key],
        *_option_sums(),
    )
    return _price(lines.where("_is_line").fillna(0, ["options_net_amount"]))


def _price(lines: DataFrame) -> DataFrame:
    gross = c("item_price") * c("item_quantity")
    return lines.select(
        "order_id", "lineitem_id", "creation_time_utc", "restaurant_id", "user_id", "app_name",
        "is_loyalty", "currency", "item_category", "item_name", "item_price", "item_quantity",
        gross.alias("item_gross_amount"),
        "discount_amount",
        "addon_amount",
        (gross + c("addon_amount")).alias("gross_revenue"),
        (gross + c("options_net_amount")).alias("net_revenue"),
        (c("discount_amount") > 0).alias("has_discount"),
        "order_date",
    )


def build_fact_order(priced_lines: DataFrame) -> DataFrame:
    """One row per order; header fields from its line with least (creation_time_utc, lineitem_id).

    Exact money; any-true loyalty and discount flags; sums and line count.
    """
    header = least_row_struct(
        ["creation_time_utc", "lineitem_id", "order_date", "restaurant_id", "user_id",
         "app_name", "currency"]
    )
    agg = priced_lines.groupBy("order_id").agg(
        F.min(header).alias("_h"),
        F.bool_or("is_loyalty").alias("is_loyalty"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("discount_amount").alias("discount_amount"),
        F.sum("net_revenue").alias("net_revenue"),
        F.sum(c("item_quantity").cast("bigint")).alias("item_quantity"),
        F.count(F.lit(1)).alias("lineitem_count"),
        F.bool_or("has_discount").alias("has_discount"),
    )
    return agg.select(
        "order_id",
        c("_h.restaurant_id").alias("restaurant_id"),
        c("_h.user_id").alias("user_id"),
        c("_h.app_name").alias("app_name"),
        "is_loyalty",
        c("_h.currency").alias("currency"),
        "gross_revenue",
        "discount_amount",
        "net_revenue",
        "item_quantity",
        "lineitem_count",
        "has_discount",
        c("_h.order_date").alias("order_date"),
    )


def build_dim_customer(fact_order: DataFrame) -> DataFrame:
    """Per user: first/last order date, lifetime orders and exact net revenue, ever a member."""
    return fact_order.groupBy("user_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("lifetime_order_count"),
        F.sum("net_revenue").alias("lifetime_net_revenue"),
        F.bool_or("is_loyalty").alias("is_loyalty_member"),
    )


def build_dim_restaurant(fact_order: DataFrame) -> DataFrame:
    """Per restaurant: first/last order date and lifetime order count."""
    return fact_order.groupBy("restaurant_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("lifetime_order_count"),
    )


def build_dim_date(calendar: DataFrame) -> DataFrame:
    """The cleansed calendar unchanged, in the gold column order."""
    return publish(calendar, DIM_DATE)
