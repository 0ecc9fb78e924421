"""Small hand-worked cases: strict parsing, tiers of tiny populations, CSV headers and spaces."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablefare.functions.cleansing import strict_decimal
from tablefare.operators import scoring
from tablefare.sources.raw import scan_raw_csv, write_csv


def test_numbers_with_line_breaks_are_refused(spark):
    rows = spark.createDataFrame([("12.50",), ("12.50\n",), (" 2 ",), ("\n2",)], "x string")
    assert [r[0] for r in rows.select(strict_decimal("x")).collect()] == [Decimal("12.50"), None, 2, None]


def _customers(spark, clvs):
    day = dt.date(2024, 1, 1)
    rows = [(f"c{i}", day, Decimal(v), i, 1) for i, v in enumerate(clvs)]
    return spark.createDataFrame(
        rows,
        "user_id string, snapshot_date date, clv_to_date decimal(38,2), "
        "days_since_last_order int, frequency_trailing long",
    )


def test_tiers_of_few_customers(spark):
    # Percentiles 0, 0.25, 0.25, 0.75 and 1 of five customers; ties share the better one.
    tiers = scoring.add_tiers(_customers(spark, [50, 40, 40, 20, 10])).orderBy("user_id").collect()
    assert [r.clv_tier for r in tiers] == ["High", "Medium", "Medium", "Medium", "Low"]
    assert {r.frequency_score for r in tiers} == {"High"}
    assert scoring.add_tiers(_customers(spark, [7])).first().clv_tier == "High"


@pytest.mark.parametrize("n", [1, 2, 5, 10, 50])
def test_approximate_tiers_of_few_customers_are_exact(spark, n):
    table = _customers(spark, range(n))
    exact = scoring.add_tiers(table).select("user_id", "clv_tier")
    approximate = scoring.approx_clv_tiers(table)
    assert set(map(tuple, approximate.collect())) == set(map(tuple, exact.collect()))


def test_csv_keeps_spaces_and_empty_strings(spark, tmp_path):
    rows = spark.createDataFrame([("\ta ", ""), (" b", "N/A")], "x string, y string")
    write_csv(rows, str(tmp_path / "one"))
    back = scan_raw_csv(spark, str(tmp_path / "one"), rows.schema, null_value="\u0001")
    assert set(map(tuple, back.collect())) == set(map(tuple, rows.collect()))
