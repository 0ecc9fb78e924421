"""The tables behind the six report pages, all stored from one build of gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefare.operators import reports
from tablefare.plans.nightly import read_gold
from tablefare.sources.layers import write_layer

#: The outputs by the gold table they are made from; ``latest`` is the newest customer snapshot.
OUTPUTS = {
    "latest": {
        "customer_detail": reports.customer_detail,
        "segmentation_kpis": reports.segmentation_kpis,
        "segment_counts": reports.segment_counts,
        "clv_tier_counts": reports.clv_tier_counts,
        "churn_detail": reports.churn_detail,
        "churn_kpis": reports.churn_kpis,
        "recency_histogram": reports.recency_histogram,
        "churn_outreach_list": reports.churn_outreach_list,
    },
    "sales_trends_agg": {
        "monthly_revenue": reports.monthly_revenue,
        "category_revenue": reports.category_revenue,
        "daily_revenue": reports.daily_revenue,
        "holiday_revenue": reports.holiday_revenue,
        "weekend_revenue": reports.weekend_revenue,
    },
    "loyalty_impact_agg": {"loyalty_report": reports.loyalty_report},
    "location_performance_agg": {"location_ranking": reports.location_ranking},
    "discount_effectiveness_agg": {
        "discount_report": reports.discount_report,
        "discount_kpis": reports.discount_kpis,
        "revenue_unpivot": reports.revenue_unpivot,
    },
}


def refresh_report_pages(spark: SparkSession, gold_root: str, pages_root: str) -> DataFrame:
    """Writes every tile, chart and grid of the report pages as a table under ``pages_root``.

    Returns output, rows and as_of_date, the last order date in gold, per table.
    The customer pages read only that date's partition of the daily snapshot.
    """
    as_of = read_gold(spark, gold_root, "fact_order").agg(F.max("order_date")).first()[0]
    stored = []
    for source, outputs in OUTPUTS.items():
        if source == "latest":
            table = read_gold(spark, gold_root, "fact_customer_daily").where(F.col("snapshot_date") == F.lit(as_of))
        else:
            table = read_gold(spark, gold_root, source)
        for name, build in outputs.items():
            stored.append((name, write_layer(build(table), f"{pages_root}/{name}"), as_of))
    return spark.createDataFrame(stored, "output string, rows bigint, as_of_date date")
