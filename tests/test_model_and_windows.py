"""Hand-worked pricing, mart, window-edge and tier cases."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablefare.operators import marts, model, scoring, timeseries
from tablefare.schemas import LOYALTY_IMPACT, SILVER_ITEM_OPTIONS, SILVER_ORDER_ITEMS

D = Decimal


def _items(spark, rows):
    full = []
    for order, line, user, store, day, loyal, price, qty in rows:
        ts = dt.datetime.combine(day, dt.time(12, 0))
        full.append(("web", store, ts, order, user, None, loyal, "USD", line, "Food", "x",
                     D(price), qty, day))
    return spark.createDataFrame(full, SILVER_ORDER_ITEMS)


@pytest.fixture(scope="module")
def pricing(spark):
    d1, d2, d3 = dt.date(2023, 1, 1), dt.date(2023, 1, 2), dt.date(2024, 1, 2)
    items = _items(spark, [
        ("o1", "l1", "u1", "r1", d1, True, "10.00", 2),
        ("o1", "l2", "u1", "r1", d1, False, "5.00", 1),
        ("o2", "l3", "u1", "r1", d2, False, "8.00", 1),
        ("o3", "l4", "u2", "r2", d2, False, "12.00", 1),
        ("o4", "l5", "u2", "r1", d3, False, "3.00", 1),
    ])
    options = spark.createDataFrame([
        ("o1", "l1", "Extras", "Cheese", D("1.50"), 2),
        ("o1", "l1", "Promo", "Coupon", D("-4.00"), 1),
        ("o1", "l1", "Sauce", "Free", D("0.00"), 1),
        ("o3", "l4", "Promo", "Zero", D("-2.00"), 0),
        ("o4", "l5", "Promo", "Big", D("-5.00"), 1),
        ("o9", "orphan", "Promo", "Lost", D("-1.00"), 1),
    ], SILVER_ITEM_OPTIONS)
    lines = model.price_order_lines(items, options)
    return lines, model.build_fact_order(lines)


def test_line_pricing(pricing):
    lines, _ = pricing
    got = {r["lineitem_id"]: (float(r["gross_revenue"]), float(r["discount_amount"]),
                              float(r["net_revenue"])) for r in lines.collect()}
    assert got == {"l1": (23, 4, 19), "l2": (5, 0, 5), "l3": (8, 0, 8), "l4": (12, 0, 12),
                   "l5": (3, 5, -2)}


def test_loyalty_mart(pricing):
    _, orders = pricing
    rows = {r[0]: tuple(float(x) for x in r[1:]) for r in
            model.publish(marts.build_loyalty_impact(orders), LOYALTY_IMPACT).collect()}
    assert rows[True] == (1, 24, 24, 1, 0, 1.0, 0.0)
    assert rows[False] == (3, 18, 6, 2, 1, 1.5, 50.0)


def test_location_mart(pricing):
    _, orders = pricing
    rows = {r[0]: tuple(float(x) for x in r[1:]) for r in
            marts.build_location_performance(orders).collect()}
    assert rows["r1"] == (30, 3, 10, 3, 2, 1.0, 1)
    assert rows["r2"] == (12, 1, 12, 1, 1, 1.0, 2)


def test_discount_mart(pricing):
    _, orders = pricing
    rows = {r[0]: tuple(float(x) for x in r[1:]) for r in
            marts.build_discount_effectiveness(orders).collect()}
    assert rows[True] == (2, 31, 9, 22, 11)
    assert rows[False] == (2, 20, 0, 20, 10)


def test_lifetime_and_snapshot_size(pricing):
    _, orders = pricing
    dims = {r["user_id"]: float(r["lifetime_net_revenue"])
            for r in model.build_dim_customer(orders).collect()}
    assert dims == {"u1": 32, "u2": 10}
    assert scoring.build_fact_customer_daily_exact(orders).count() == 733


def test_revenue_rank_ties(spark):
    df = spark.createDataFrame([("a", D("30")), ("b", D("30")), ("c", D("12"))],
                               "restaurant_id string, net decimal(10,2)")
    from tablefare.operators.ranking import rank_measures

    ranks = {r["restaurant_id"]: r["revenue_rank"] for r in
             rank_measures(df, [], {"revenue": (F.col("net"), True)}).collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3}


def test_window_edges(spark):
    day0 = dt.date(2023, 1, 1)
    orders = spark.createDataFrame([
        ("o1", "u", D("100"), day0),
        ("o2", "u", D("50"), day0 + dt.timedelta(days=180)),
        ("o3", "u", D("30"), day0 + dt.timedelta(days=181)),
        ("o4", "other", D("1"), day0 + dt.timedelta(days=362)),
    ], "order_id string, user_id string, net_revenue decimal(10,2), order_date date")
    metrics = timeseries.customer_metrics(timeseries.dense_activity(orders))
    got = {(r["snapshot_date"] - day0).days: r for r in metrics.where("user_id = 'u'").collect()}
    assert len(got) == 363
    want = {
        0: (1, 100, 0, 1, 100, None, False),
        45: (1, 100, 45, 1, 100, None, False),
        46: (1, 100, 46, 1, 100, None, True),
        180: (2, 150, 0, 2, 150, None, False),
        181: (3, 180, 0, 2, 80, -20.0, False),
        360: (3, 180, 179, 2, 80, -20.0, True),
        361: (3, 180, 180, 1, 30, -40.0, True),
        362: (3, 180, 181, 0, 0, -100.0, True),
    }
    for day, expected in want.items():
        r = got[day]
        actual = (r["orders_to_date"], float(r["clv_to_date"]), r["days_since_last_order"],
                  r["frequency_trailing"], float(r["monetary_trailing"]), r["spend_change_pct"],
                  r["churn_risk"])
        assert actual == expected, day


def test_tiers_and_segments(spark):
    rows = [("a", 600, 1, 9), ("b", 50, 2, 1), ("c", 500, 10, 7), ("d", 400, 20, 5),
            ("e", 300, 30, 4), ("f", 200, 45, 3), ("g", 150, 46, 3), ("h", 120, 60, 2),
            ("i", 100, 70, 2), ("j", 90, 80, 2), ("k", 60, 100, 1)]
    day = dt.date(2023, 6, 1)
    df = spark.createDataFrame(
        [(u, day, D(clv), idle, freq) for u, clv, idle, freq in rows],
        "user_id string, snapshot_date date, clv_to_date decimal(38,2), "
        "days_since_last_order int, frequency_trailing bigint",
    )
    got = {r["user_id"]: (r["clv_tier"], r["recency_score"], r["frequency_score"], r["rfm_segment"])
           for r in scoring.add_tiers(df).collect()}
    assert got["a"] == ("High", "High", "High", "VIP")
    assert got["b"] == ("Low", "High", "Low", "New Customer")
    assert got["c"] == ("High", "High", "High", "VIP")
    assert got["d"] == ("High", "Medium", "High", "Regular")
    assert got["i"] == ("Medium", "Medium", "Medium", "Regular")
    assert got["j"] == ("Medium", "Low", "Medium", "Regular")
    assert got["k"] == ("Low", "Low", "Low", "Churn Risk")
    lone = df.where("user_id = 'k'")
    assert scoring.add_tiers(lone).first()["rfm_segment"] == "VIP"


def test_direct_snapshot_equals_dense_slice(spark, data_dir):
    from tablefare.plans.warehouse import Warehouse

    w = Warehouse(spark, str(data_dir / "sf0.001"))
    dense = w.customer_daily
    last = dense.agg(F.max("snapshot_date")).first()[0]
    cols = ["user_id", "orders_to_date", "clv_to_date", "clv_tier", "days_since_last_order",
            "frequency_trailing", "monetary_trailing", "spend_change_pct", "churn_risk",
            "recency_score", "frequency_score", "rfm_segment", "snapshot_date"]
    a = dense.where(F.col("snapshot_date") == last).select(cols)
    b = w.latest_snapshot.select(cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    earlier = last - dt.timedelta(days=100)
    c = scoring.customer_snapshot_as_of(w.fact_order, earlier).select(cols)
    d = dense.where(F.col("snapshot_date") == earlier).select(cols)
    assert c.exceptAll(d).count() == 0 and d.exceptAll(c).count() == 0


def test_cuts_are_exact_in_large_and_mixed_groups(spark):
    from tablefare.operators.ranking import cut_values

    rng = random.Random(5)
    values = {day: [round(rng.choice([-1, 1, 1]) * rng.random() ** 4 * 9000, 2) for _ in range(n)]
              for day, n in {1: 1, 2: 2, 3: 700, 4: 3000}.items()}
    values[5] = [7.5] * 40 + [0.0] * 60
    rows = [(day, D(str(v))) for day, of in values.items() for v in of]
    df = spark.createDataFrame(rows, "day int, clv decimal(12,2)")
    found = cut_values(df, ["day"], {"clv": (F.col("clv"), True), "low": (F.col("clv"), False)},
                       {"high": (1, 5), "medium": (4, 5)})
    got = {r["day"]: (r["clv_high"], r["clv_medium"], r["low_high"], r["low_medium"]) for r in found.collect()}
    for day, of in values.items():
        down = sorted((round(v * 100) for v in of), reverse=True)
        up = sorted((-round(v * 100) for v in of), reverse=True)
        n = len(of) - 1
        assert got[day] == (down[n // 5], down[n * 4 // 5], up[n // 5], up[n * 4 // 5]), day


def test_daily_snapshot_shuffles_no_daily_rows(spark):
    # One customer with two orders ten years apart: thousands of days, a handful of spans.
    orders = spark.createDataFrame(
        [("o1", "u", D("5"), dt.date(2010, 1, 1)), ("o2", "u", D("7"), dt.date(2020, 1, 1))],
        "order_id string, user_id string, net_revenue decimal(10,2), order_date date",
    )
    metrics = timeseries.customer_metrics(timeseries.dense_activity(orders))
    assert metrics.count() == 3653
    plan = metrics._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan


def test_orders_are_derived_once(spark, data_dir):
    from tablefare.plans.warehouse import Warehouse

    w = Warehouse(spark, str(data_dir / "sf0.001"))
    for frame in (w.fact_order, w.latest_metrics, w.dim_customer, w.loyalty_impact, w.sales_trends):
        assert not any("order_items.parquet" in file for file in frame.inputFiles())


def test_weeks_of_the_snapshot_are_stored_without_shuffling_days(spark, tmp_path):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=n) for n in (0, 1, 7, 40, 400)]
    orders = spark.createDataFrame(
        [(f"u{i % 3}", day, D(10 + i)) for i, day in enumerate(days)],
        "user_id string, order_date date, net_revenue decimal(38,2)",
    )
    want = scoring.build_fact_customer_daily_exact(orders)
    by_week = scoring.customer_daily_by_week(orders)
    assert by_week.exceptAll(want).isEmpty() and want.exceptAll(by_week).isEmpty()
    spans = timeseries.customer_spans(timeseries.dense_activity(orders))
    moved = timeseries.gather_by_week(spans)
    assert moved.where(F.datediff("_until", "_from") > 6).isEmpty()
    assert moved.count() < want.count() / 4
    # The first day of a span alone holds what was ordered on it.
    metrics = timeseries.daily_metrics(moved)
    assert metrics.agg(F.sum("daily_order_count")).first()[0] == len(days)


def test_lines_meet_their_options_and_orders_in_one_shuffle(spark):
    day = dt.date(2023, 1, 1)
    items = _items(spark, [
        ("o1", "l1", "u1", "r1", day, True, "10.00", 2),
        ("o1", "l2", "u1", "r1", day, False, "5.00", 1),
        ("o2", "l3", "u1", "r1", day, False, "8.00", 1),
    ])
    options = spark.createDataFrame([
        ("o1", "l1", "Extras", "Cheese", D("1.50"), 2),
        ("o1", "l1", "Promo", "Coupon", D("-4.00"), 1),
        ("o2", "l1", "Promo", "Other order", D("-1.00"), 1),
        ("o9", "orphan", "Promo", "Lost", D("-1.00"), 1),
    ], SILVER_ITEM_OPTIONS)
    lines = model.price_lines_by_order(items, options)
    want = model.price_order_lines(items, options)
    assert [f.dataType for f in lines.schema] == [f.dataType for f in want.schema]
    assert sorted(lines.collect()) == sorted(want.collect())
    plan = model.build_fact_order(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
