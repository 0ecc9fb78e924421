"""Customer groups, on invented customers of known kinds."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import numpy as np

from tablefare.operators.insights import customer_clusters

LATEST = "user_id string, clv_to_date decimal(38,2), frequency_trailing long, days_since_last_order int"


def _clusters(spark, people, clusters=4):
    latest = spark.createDataFrame(people, LATEST + ", loyal boolean")
    customers = latest.selectExpr("user_id", "loyal is_loyalty_member")
    return customer_clusters(latest.drop("loyal"), customers, clusters).collect()


def test_groups_come_back_in_order_of_spending(spark):
    rng, people = np.random.default_rng(4), []
    kinds = [(5000, 60, 2, True), (800, 12, 10, True), (700, 10, 12, False), (20, 1, 150, False)]
    for i in range(400):
        value, orders, idle, loyal = kinds[i % 4]
        value, orders, idle = (x * rng.uniform(0.8, 1.25) for x in (value, orders, idle))
        people.append((f"u{i}", Decimal(round(value)), round(orders), round(idle), loyal))
    people += [(f"copy{i}", *people[0][1:]) for i in range(50)] + [("debt", Decimal(-5), 1, 150, False)]
    found = {r.user_id: r.cluster for r in _clusters(spark, people)}
    assert len(found) == len(people)
    assert all(found[f"u{i}"] == i % 4 + 1 for i in range(400))
    assert found["debt"] == 4 and all(found[f"copy{i}"] == found["u0"] for i in range(50))


def test_few_or_equal_customers(spark):
    assert _clusters(spark, []) == []
    rich, poor = (Decimal(9), 1, 1, True), (Decimal(1), 1, 1, True)
    assert [r.cluster for r in _clusters(spark, [("a", *poor), ("b", *poor)])] == [1, 1]
    groups = defaultdict(set)
    for r in _clusters(spark, [("a", *rich), ("b", *poor), ("c", *poor)]):
        groups[r.cluster].add(r.user_id)
    assert groups == {1: {"a"}, 2: {"b", "c"}}
