"""Forecasts find patterns that were put into invented orders, and never look past the last known day."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tablefare.operators import forecasts

START = dt.date(2023, 1, 1)
ORDERS = "user_id string, order_date date, net_revenue double"


def _orders(spark, rows):
    table = spark.createDataFrame(rows, ORDERS)
    return table.withColumn("net_revenue", F.col("net_revenue").cast("decimal(38,2)"))


@pytest.fixture(scope="module")
def history(spark):
    """A year of invented orders: steady customers of different paces and spending, a third of whom leave."""
    rng, rows = random.Random(5), []
    for user in range(240):
        gap, price, end = rng.choice([3, 10, 25]), rng.choice([10, 40]), 365
        if user % 3 == 0:
            end = rng.randint(60, 365)
        day = rng.randint(0, 60)
        while day < end:
            rows.append((f"u{user:03}", START + dt.timedelta(day), float(price + rng.randint(-5, 5))))
            day += max(1, round(rng.gauss(gap, gap / 5)))
    return _orders(spark, rows).checkpoint()


def test_churn_is_foreseen_from_missed_orders(history):
    day = START + dt.timedelta(250)
    rows = forecasts.predict_churn(forecasts.daily_orders(history), day).collect()
    left = [r for r in rows if r.churned]
    stay = [r for r in rows if not r.churned]

    def share_above(name):
        pairs = [(a[name] > b[name]) + (a[name] == b[name]) / 2 for a in left for b in stay]
        return sum(pairs) / len(pairs)

    assert len(left) > 5 and len(stay) > 50
    assert share_above("churn_probability") > max(0.8, share_above("days_since_last_order"))
    assert all(0 <= r.churn_probability <= 1 and 0 <= r.days_since_last_order <= 45 for r in rows)


def test_customers_are_described_once_for_all_passes(history, capsys):
    day = START + dt.timedelta(250)
    forecasts.predict_churn(forecasts.daily_orders(history), day).explain()
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and "Exchange" not in plan


def test_value_beats_repeating_the_past(history):
    day = START + dt.timedelta(300)
    rows = forecasts.forecast_customer_value(forecasts.daily_orders(history), 60, day).collect()
    before = history.where(F.date_diff(F.lit(day), "order_date").between(0, 59)).groupBy("user_id")
    before = {r.user_id: r for r in before.agg(F.count("*").alias("n"), F.sum("net_revenue").alias("net")).collect()}
    error = {"model": 0.0, "repeat": 0.0}
    for r in rows:
        n, net = (before[r.user_id].n, float(before[r.user_id].net)) if r.user_id in before else (0, 0.0)
        actual = float(r.actual_net_revenue)
        error["model"] += (r.expected_orders - r.actual_orders) ** 2 + (r.expected_net_revenue - actual) ** 2
        error["repeat"] += (n - r.actual_orders) ** 2 + (net - actual) ** 2
        assert r.expected_orders >= 0
    assert len(rows) == 240 and error["model"] < error["repeat"]


@pytest.mark.parametrize("forecast", [forecasts.predict_churn, forecasts.forecast_customer_value])
def test_later_orders_change_no_forecast(history, forecast):
    day = START + dt.timedelta(160)
    known = history.where(F.col("order_date") <= F.lit(day))
    whole, cut = (forecast(forecasts.daily_orders(x), day=day).collect() for x in (history, known))
    assert {r[0]: pytest.approx(r[1:3]) for r in whole} == {r[0]: r[1:3] for r in cut}
    assert all(r[-1] is None for r in cut) and any(r[-1] is not None for r in whole)


def test_customers_without_enough_history(spark):
    for rows in ([], [("a", START, 5.0)], [("a", START, 5.0), ("a", START + dt.timedelta(50), 5.0)]):
        daily = forecasts.daily_orders(_orders(spark, rows))
        known = forecasts.predict_churn(daily).collect() + forecasts.forecast_customer_value(daily, 30).collect()
        assert all(value is not None for r in known for value in r[:3])


def test_demand_follows_weekdays_and_recent_sales(spark):
    # Invented sales: food sells on Saturdays only, drinks daily and twice as much of late.
    rows = [("S", "Food", START + dt.timedelta(k), 70) for k in range(120) if (START + dt.timedelta(k)).weekday() == 5]
    rows += [("S", "Drink", START + dt.timedelta(k), 5 if k < 60 else 10) for k in range(120)]
    rows += [("S", "New", START + dt.timedelta(118), 3), ("T", "Food", START, 1)]
    lines = spark.createDataFrame(rows, "restaurant_id string, item_category string, order_date date, item_quantity int")
    day = START + dt.timedelta(112)
    found = forecasts.forecast_store_demand(lines, day).collect()
    assert len(found) == 3 * 7 and {r.item_category for r in found} == {"Food", "Drink"}
    food = {r.forecast_date.weekday(): r for r in found if (r.restaurant_id, r.item_category) == ("S", "Food")}
    assert food[5].forecast_items > 3 * food[1].forecast_items and food[5].actual_items == 70
    assert food[1].actual_items == 0
    drinks = sum(r.forecast_items for r in found if r.item_category == "Drink")
    assert 55 < drinks < 75
    known = forecasts.forecast_store_demand(lines.where(F.col("order_date") <= F.lit(day)), day).collect()
    assert {tuple(r)[:4] for r in known} == {tuple(r)[:4] for r in found} and known[0].actual_items is None
    assert forecasts.forecast_store_demand(lines.limit(0)).count() == 0
