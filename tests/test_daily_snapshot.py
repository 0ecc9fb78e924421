"""The day-by-day snapshot equals the full rebuild, including after a restart."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tablefare.config import Params
from tablefare.operators import model, scoring
from tablefare.plans.daily_snapshot import extend_customer_daily
from tablefare.schemas import FACT_CUSTOMER_DAILY


def test_steps_equal_full_rebuild(spark, tmp_path):
    params = Params(trailing_days=3, churn_days=2)
    day0 = dt.date(2023, 1, 1)
    rows = [("o1", "a", 0, "10.00"), ("o2", "a", 4, "5.50"), ("o3", "b", 1, "7.25"),
            ("o4", "b", 1, "-1.00"), ("o5", "c", 6, "3.00"), ("o6", "a", 9, "2.00"),
            ("o7", "b", 11, "4.00")]
    orders = spark.createDataFrame(
        [(o, u, Decimal(v), day0 + dt.timedelta(days=d)) for o, u, d, v in rows],
        "order_id string, user_id string, net_revenue decimal(10,2), order_date date",
    )
    store = str(tmp_path / "daily")
    extend_customer_daily(spark, orders, store, through=day0 + dt.timedelta(days=5), params=params)
    stepped = extend_customer_daily(spark, orders, store, params=params)
    full = model.publish(scoring.build_fact_customer_daily_exact(orders, params), FACT_CUSTOMER_DAILY)
    assert stepped.count() == full.count()
    assert stepped.exceptAll(full).count() == 0 and full.exceptAll(stepped).count() == 0
