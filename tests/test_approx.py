"""Approximate queries stay within their stated error."""

from __future__ import annotations

from tablefare.plans import queries

TIER_ORDER = {"Low": 0, "Medium": 1, "High": 2}


def test_distinct_customer_estimates(spark, sf001):
    estimates = queries.approx_distinct_customers_by_store(spark, sf001)
    exact = queries.location_performance(spark, sf001).select("restaurant_id", "customer_count")
    rows = estimates.join(exact, "restaurant_id", "full_outer").collect()
    assert rows and all(r["customers_estimate"] is not None for r in rows)
    for r in rows:
        n, est = r["customer_count"], r["customers_estimate"]
        if n < 100:
            assert est == n, r
        else:
            assert abs(est - n) <= 0.05 * n, r


def test_approximate_tiers(spark, sf001):
    approx = queries.approx_clv_tiers(spark, sf001).withColumnRenamed("clv_tier", "approx_tier")
    latest = queries.customer_snapshot_as_of(spark, sf001)
    n = latest.count()
    rows = latest.select("user_id", "clv_to_date", "clv_tier").join(approx, "user_id").collect()
    assert len(rows) == n
    ranked = sorted(rows, key=lambda r: -r["clv_to_date"])
    for r in rows:
        if r["approx_tier"] != r["clv_tier"]:
            better = sum(1 for x in rows if x["clv_to_date"] > r["clv_to_date"])
            pct = better / (n - 1)
            assert min(abs(pct - 0.2), abs(pct - 0.8)) <= 0.01, r
    for hi, lo in zip(ranked, ranked[1:]):
        assert TIER_ORDER[hi["approx_tier"]] >= TIER_ORDER[lo["approx_tier"]]
