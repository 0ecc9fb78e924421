"""Hand-worked cases of the behaviour operators."""

from __future__ import annotations

import datetime as dt

from tablefare.operators import behaviour


def test_pairs_count_an_item_once_per_order(spark):
    rows = [("1", "A"), ("1", "B"), ("2", "A"), ("2", "B"), ("2", "B"), ("3", "A"), ("4", "C"), ("5", None)]
    found = behaviour.menu_item_pairs(spark.createDataFrame(rows, "order_id string, item_name string"))
    assert [tuple(r) for r in found.collect()] == [("A", "B", 2, 3, 2, 2 * 5 / 6)]


def test_churn_drivers_when_nobody_orders_on_the_cut_day(spark):
    last = dt.date(2024, 3, 1)
    rows = [("stays", last, 1), ("stays", last - dt.timedelta(60), 1), ("leaves", last - dt.timedelta(50), 1)]
    orders = spark.createDataFrame(rows, "user_id string, order_date date, net_revenue int")
    orders = orders.withColumn("net_revenue", orders["net_revenue"].cast("decimal(38,2)"))
    found = {r["metric"]: tuple(r)[1:] for r in behaviour.churn_drivers(orders).collect()}
    assert found["days_since_last_order"][:4] == (2, 1, 4.0, 14.0)
    assert found["order_interval"] == found["spend_change_pct"] == (0, 0, None, None, None)
    assert len(behaviour.churn_drivers(orders.limit(0)).collect()) == 3
