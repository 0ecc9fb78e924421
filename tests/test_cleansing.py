"""Hand-worked cleansing cases: strings, booleans, numbers, times, calendar, reasons."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tablefare.functions import cleansing as cl


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_clean_string_trims_spaces_only(spark):
    assert _one(spark, "  a b  ", cl.clean_string) == "a b"
    assert _one(spark, "   ", cl.clean_string) is None
    assert _one(spark, "\ta\t", cl.clean_string) == "\ta\t"
    assert _one(spark, None, cl.clean_string) is None


def test_booleans(spark):
    for raw in ["y", " Yes ", "1", "TRUE"]:
        assert _one(spark, raw, cl.to_boolean) is True
    for raw in ["n", "0", "False", "no"]:
        assert _one(spark, raw, cl.to_boolean) is False
    for raw in ["t", "maybe", "", None]:
        assert _one(spark, raw, cl.to_boolean) is None
        assert _one(spark, raw, lambda c: cl.to_boolean(c, default=False)) is False


def test_strict_decimal(spark):
    cases = {" 12.50 ": Decimal("12.50"), "0": Decimal("0.00"), "1.005": Decimal("1.01"),
             "-0.004": Decimal("0.00"), "12.505": Decimal("12.51")}
    for raw, want in cases.items():
        assert _one(spark, raw, cl.strict_decimal) == want, raw
    for raw in ["+5", ".5", "5.", "1e3", "1,000", "123456789.00", "", "free"]:
        assert _one(spark, raw, cl.strict_decimal) is None, raw


def test_strict_int(spark):
    assert _one(spark, " 2 ", cl.strict_int) == 2
    assert _one(spark, "-1", cl.strict_int) == -1
    for raw in ["2.0", "99999999999", "two", ""]:
        assert _one(spark, raw, cl.strict_int) is None, raw


def test_timestamps_are_utc_and_zone_independent(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame(
                [("2023-03-08T23:30:00.123-05:00",), ("2023-01-01 00:28:12",), ("2023-02-30 12:00:00",),
                 ("14/03/2023 19:05",), ("junk",), ("2023-01-01T02:28:12+02:00",)], "v string")
            out = df.select(
                F.unix_micros(cl.parse_utc_timestamp("v")).alias("us"),
                cl.utc_date(cl.parse_utc_timestamp("v")).alias("d"),
            ).collect()
            epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
            want = dt.datetime(2023, 3, 9, 4, 30, 0, 123000, tzinfo=dt.timezone.utc)
            assert out[0]["us"] == (want - epoch) // dt.timedelta(microseconds=1)
            assert out[0]["d"] == dt.date(2023, 3, 9)
            assert out[1]["d"] == dt.date(2023, 1, 1)
            assert [r["us"] for r in out[2:5]] == [None, None, None]
            assert out[5]["d"] == dt.date(2023, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
