"""Parquet layer sink: whole-table overwrite, one directory per date, empty tables read back."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

from tablefare.schemas import SILVER_ORDER_ITEMS
from tablefare.sources.layers import read_layer, write_layer
from tablefare.sources.workspace import SHUFFLE_CLEANUP, stored


def _rows(spark, ids, day):
    ts = dt.datetime.combine(day, dt.time(9, 0))
    return spark.createDataFrame(
        [("web", "S1", ts, "o1", "u1", None, False, "USD", i, "Food", "x", Decimal("1.00"), 1, day)
         for i in ids],
        SILVER_ORDER_ITEMS,
    )


def test_overwrite_partitions_and_empty(spark, tmp_path):
    path = str(tmp_path / "order_items")
    d1, d2 = dt.date(2023, 1, 1), dt.date(2023, 1, 2)
    assert write_layer(_rows(spark, ["a", "b"], d1).unionByName(_rows(spark, ["c"], d2)), path, "order_date") == 3
    partitions = sorted(x for x in os.listdir(path) if x.startswith("order_date="))
    assert partitions == ["order_date=2023-01-01", "order_date=2023-01-02"]
    assert write_layer(_rows(spark, ["z"], d2), path, "order_date") == 1
    back = read_layer(spark, path, SILVER_ORDER_ITEMS)
    assert [r["lineitem_id"] for r in back.collect()] == ["z"]
    assert back.columns[-1] == "order_date"
    write_layer(spark.createDataFrame([], SILVER_ORDER_ITEMS), path, "order_date")
    empty = read_layer(spark, path, SILVER_ORDER_ITEMS)
    assert empty.count() == 0 and empty.schema == SILVER_ORDER_ITEMS


def _shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}


def test_written_tables_leave_no_shuffle_files(spark, tmp_path):
    before, setting = _shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    counts = spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count()
    assert write_layer(counts, str(tmp_path / "counts"), "k") == 7
    stored(counts, "counts")
    until = time.time() + 10  # removed in the background
    while _shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
