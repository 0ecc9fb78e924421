"""The warehouse as lazily built DataFrames over one folder of raw tables.

:class:`Warehouse` wires the operators together once, so every job and report
shares one definition of silver and gold. Nothing runs until a frame is asked
for. Silver lines and options, orders and the latest customer metrics are stored
when first asked for, as most jobs read them several times; the other frames are
derived when a caller acts on them. Orders come from stored lines and options only
if a caller has asked for those before.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tablefare.config import DEFAULT_PARAMS, Params
from tablefare.operators import marts, model, scoring, silver
from tablefare.sources.raw import read_raw_table
from tablefare.sources.workspace import stored


class Warehouse:
    """Silver and gold frames of the raw tables under ``root`` (``{root}/{name}.parquet``)."""

    def __init__(self, spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.params = params

    # raw -------------------------------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_raw_table(self.spark, self.root, name)

    # silver ----------------------------------------------------------------------------
    @cached_property
    def order_items(self) -> silver.Cleansed:
        return silver.cleanse_order_items(self.raw("order_items"))

    @cached_property
    def item_options(self) -> silver.Cleansed:
        return silver.cleanse_item_options(self.raw("order_item_options"))

    @cached_property
    def calendar(self) -> silver.Cleansed:
        return silver.cleanse_calendar(self.raw("date_dim"))

    @cached_property
    def order_lines(self) -> DataFrame:
        return stored(self.order_items.silver, "order-lines")

    @cached_property
    def line_options(self) -> DataFrame:
        return stored(self.item_options.silver, "line-options")

    # gold, exact money -----------------------------------------------------------------
    @cached_property
    def priced_lines(self) -> DataFrame:
        return model.price_order_lines(self.order_lines, self.line_options)

    @cached_property
    def fact_order(self) -> DataFrame:
        # Lines and options are worth storing only for callers that read them too, and those ask for them first.
        lines = self.order_lines if "order_lines" in vars(self) else self.order_items.silver
        options = self.line_options if "line_options" in vars(self) else self.item_options.silver
        return stored(model.build_fact_order(model.price_lines_by_order(lines, options)), "orders")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return model.build_dim_customer(self.fact_order)

    @cached_property
    def dim_restaurant(self) -> DataFrame:
        return model.build_dim_restaurant(self.fact_order)

    @cached_property
    def dim_date(self) -> DataFrame:
        return model.build_dim_date(self.calendar.silver)

    @cached_property
    def sales_trends(self) -> DataFrame:
        return marts.build_sales_trends(self.priced_lines, self.calendar.silver)

    @cached_property
    def loyalty_impact(self) -> DataFrame:
        return marts.build_loyalty_impact(self.fact_order)

    @cached_property
    def location_performance(self) -> DataFrame:
        return marts.build_location_performance(self.fact_order)

    @cached_property
    def discount_effectiveness(self) -> DataFrame:
        return marts.build_discount_effectiveness(self.fact_order)

    @cached_property
    def customer_daily(self) -> DataFrame:
        return scoring.build_fact_customer_daily_exact(self.fact_order, self.params)

    @cached_property
    def latest_snapshot(self) -> DataFrame:
        """The as-of date's snapshot, computed directly from orders (equals the dense slice).

        Materialized once (one row per customer), because every customer report
        reads it, some several times (histogram bounds, shares).
        """
        return stored(scoring.add_tiers(self.latest_metrics, self.params), "latest-snapshot")

    @cached_property
    def latest_metrics(self) -> DataFrame:
        """The as-of date's customer metrics without tiers, for reports that read none."""
        return stored(scoring.customer_metrics_as_of(self.fact_order, None, self.params), "latest-metrics")
