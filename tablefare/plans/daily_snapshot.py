"""Day-by-day extension of the daily customer snapshot from the stored previous day.

Instead of rebuilding the whole history each night, step d reads only the
stored state of day d - 1 and the orders of days d, d - (n + 1) and
d - (2n + 1) (n = trailing days):

    orders_to_date(d)  = orders_to_date(d-1) + orders(d)
    clv(d)             = clv(d-1) + net(d)
    trailing(d)        = trailing(d-1) + x(d) - x(d-n-1)       for orders and net
    prior(d)           = prior(d-1) + net(d-n-1) - net(d-2n-1)
    last_order_date(d) = d if orders(d) > 0 else last_order_date(d-1)

Customers whose first order is on d join with a zero previous state. Tiers
are then ranked among the customers of d. Each step writes the published
partition ``snapshot_date=d`` and an exact state partition (money in whole
cents); a step's partitions are overwritten if it runs again, and a restart
continues after the last day whose state is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefare.config import DEFAULT_PARAMS, Params
from tablefare.functions.rounding import round_half_up_ratio
from tablefare.operators import model, scoring
from tablefare.schemas import FACT_CUSTOMER_DAILY
from tablefare.sources.layers import write_layer

c = F.col
STATE = (
    "user_id string, orders_to_date bigint, clv_cents bigint, last_order_date date, "
    "frequency_trailing bigint, trailing_cents bigint, prior_cents bigint, snapshot_date date"
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _day_totals(fact_order: DataFrame, day: dt.date, prefix: str) -> DataFrame:
    return (
        fact_order.where(c("order_date") == F.lit(day))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias(f"{prefix}_orders"),
            (F.sum("net_revenue").cast("decimal(38,2)") * 100).cast("long").alias(f"{prefix}_cents"),
        )
    )


def step(
    spark: SparkSession,
    fact_order: DataFrame,
    store: str,
    day: dt.date,
    params: Params = DEFAULT_PARAMS,
) -> None:
    """Writes the snapshot and state partitions of ``day`` from the state of the day before."""
    n = params.trailing_days
    state_path, out_path = f"{store}/state", f"{store}/fact_customer_daily"
    previous = day - dt.timedelta(days=1)
    if _exists(spark, state_path):
        prev = spark.read.schema(STATE).parquet(state_path).where(c("snapshot_date") == F.lit(previous))
    else:
        prev = spark.createDataFrame([], STATE)
    today = _day_totals(fact_order, day, "d0")
    leaving = _day_totals(fact_order, day - dt.timedelta(days=n + 1), "d1")
    leaving_prior = _day_totals(fact_order, day - dt.timedelta(days=2 * n + 1), "d2")
    zero = F.lit(0).cast("long")
    users = prev.drop("snapshot_date").join(today, "user_id", "full_outer")
    users = users.join(leaving, "user_id", "left").join(leaving_prior, "user_id", "left")

    def z(col: str):
        return F.coalesce(c(col), zero)

    state = users.select(
        "user_id",
        (z("orders_to_date") + z("d0_orders")).alias("orders_to_date"),
        (z("clv_cents") + z("d0_cents")).alias("clv_cents"),
        F.when(z("d0_orders") > 0, F.lit(day)).otherwise(c("last_order_date")).alias("last_order_date"),
        (z("frequency_trailing") + z("d0_orders") - z("d1_orders")).alias("frequency_trailing"),
        (z("trailing_cents") + z("d0_cents") - z("d1_cents")).alias("trailing_cents"),
        (z("prior_cents") + z("d1_cents") - z("d2_cents")).alias("prior_cents"),
        F.lit(day).alias("snapshot_date"),
    )
    write_layer(state, f"{store}/_staging/{day.isoformat()}")
    state = spark.read.schema(STATE).parquet(f"{store}/_staging/{day.isoformat()}")
    prior = c("prior_cents")
    metrics = state.select(
        "user_id",
        "snapshot_date",
        "orders_to_date",
        (c("clv_cents").cast("decimal(38,0)") / 100).cast("decimal(38,2)").alias("clv_to_date"),
        F.datediff("snapshot_date", "last_order_date").alias("days_since_last_order"),
        "frequency_trailing",
        (c("trailing_cents").cast("decimal(38,0)") / 100).cast("decimal(38,2)").alias("monetary_trailing"),
        F.when(prior > 0, round_half_up_ratio(c("trailing_cents") - prior, prior, 1, factor=100))
        .alias("spend_change_pct"),
    ).withColumn("churn_risk", c("days_since_last_order") > params.churn_days)
    published = model.publish(scoring.add_tiers(metrics, params), FACT_CUSTOMER_DAILY)
    write_layer(published, out_path, "snapshot_date", dynamic_partitions=True)
    write_layer(state, state_path, "snapshot_date", dynamic_partitions=True)


def last_completed_day(spark: SparkSession, store: str) -> dt.date | None:
    """The latest day whose state is stored (both partitions of a step are written by then)."""
    if not _exists(spark, f"{store}/state"):
        return None
    return spark.read.schema(STATE).parquet(f"{store}/state").agg(F.max("snapshot_date")).first()[0]


def extend_customer_daily(
    spark: SparkSession,
    fact_order: DataFrame,
    store: str,
    through: dt.date | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Runs the daily steps from the day after the last stored one through ``through``.

    ``through`` defaults to the as-of date (the latest order date). Returns the
    published snapshot read back.
    """
    bounds = fact_order.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).first()
    if bounds["first"] is not None:
        end = through or bounds["last"]
        done = last_completed_day(spark, store)
        day = (done + dt.timedelta(days=1)) if done else bounds["first"]
        while day <= end:
            step(spark, fact_order, store, day, params)
            day += dt.timedelta(days=1)
    return spark.read.schema(FACT_CUSTOMER_DAILY).parquet(f"{store}/fact_customer_daily")


def seed_store(
    spark: SparkSession,
    fact_order: DataFrame,
    store: str,
    through: dt.date,
    params: Params = DEFAULT_PARAMS,
) -> None:
    """Bootstraps a store with one full build of every day through ``through``.

    Writes the published partitions and the exact state the daily steps
    continue from, so a new store does not need one step per day of history.
    """
    from tablefare.operators.timeseries import customer_metrics, dense_activity

    metrics = customer_metrics(dense_activity(fact_order), params).where(
        c("snapshot_date") <= F.lit(through)
    )

    def cents(col: str):
        return (c(col) * 100).cast("long")

    state = metrics.select(
        "user_id",
        "orders_to_date",
        cents("clv_to_date").alias("clv_cents"),
        "last_order_date",
        "frequency_trailing",
        cents("monetary_trailing").alias("trailing_cents"),
        cents("monetary_prior_trailing").alias("prior_cents"),
        "snapshot_date",
    )
    write_layer(state, f"{store}/state", "snapshot_date")
    published = model.publish(scoring.add_tiers(metrics, params), FACT_CUSTOMER_DAILY)
    write_layer(published, f"{store}/fact_customer_daily", "snapshot_date")
