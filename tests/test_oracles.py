"""Each query with reference SQL matches it on the small and the dirty tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from tablefare.plans import queries
from tablefare.sql.oracles import ORACLES

SMALL = sorted(ORACLES)
DIRTY = ["cleanse_order_items", "cleanse_item_options", "cleanse_calendar", "fact_order",
         "location_performance", "customer_snapshot_as_of", "menu_item_pairs", "promotion_performance",
         "store_hourly_demand", "cohort_retention", "churn_drivers", "monthly_sales_rollup",
         "location_drivers", "promotion_effect"]


@pytest.mark.parametrize("name", SMALL)
def test_matches_reference_sql(spark, data_dir, name):
    root = str(data_dir / "sf0.001")
    assert_same(getattr(queries, name)(spark, root), duck(root), ORACLES[name], name)


@pytest.mark.parametrize("name", DIRTY)
def test_matches_reference_sql_on_dirty_tables(spark, data_dir, name):
    if not (data_dir / "odd").exists():
        pytest.skip("no dirty tables")
    root = str(data_dir / "odd")
    assert_same(getattr(queries, name)(spark, root), duck(root), ORACLES[name], name)
