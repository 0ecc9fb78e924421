"""Every version of every silver order line, so that the figures of any past night can be reproduced.

The history is a table of rows as they came, partitioned by the delivery that
brought them (``since``, in microseconds, null for those that it starts with).
A delivery only writes its own partition and reads earlier ones, so applying it
again writes the same rows. How long a row held follows from the next one of its line.
Deliveries are applied in order of time; after one that came late, those after it
are applied again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefare.operators import silver
from tablefare.operators.quality import dedupe_least
from tablefare.schemas import RAW_ORDER_ITEMS, SILVER_ORDER_ITEMS
from tablefare.sources.layers import read_layer, write_layer
from tablefare.sources.raw import bind_by_name

COLUMNS = SILVER_ORDER_ITEMS.fieldNames()
HISTORY = T.StructType([*SILVER_ORDER_ITEMS.fields, T.StructField("since", T.LongType())])


def _history(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, HISTORY)


def _latest(history: DataFrame) -> DataFrame:
    newest = Window.partitionBy("lineitem_id").orderBy(F.desc_nulls_last("since"))
    return history.withColumn("_nth", F.row_number().over(newest)).where("_nth = 1").select(COLUMNS)


def start_history(lines: DataFrame, path: str) -> None:
    """Starts a history at ``path`` with the silver order ``lines``, replacing one that is there."""
    write_layer(lines.select(*COLUMNS, F.lit(None).cast("bigint").alias("since")), path, "since")


def extend_history(spark: SparkSession, deliveries: DataFrame, path: str) -> None:
    """Adds the versions that raw ``deliveries`` (delivered_at and the raw columns) bring, night by night."""
    times = deliveries.select(F.unix_micros("delivered_at").alias("time")).distinct().dropna()
    for (time,) in times.orderBy("time").collect():  # one per night
        raw = bind_by_name(deliveries.where(F.unix_micros("delivered_at") == time), RAW_ORDER_ITEMS)
        incoming = silver.cleanse_order_items(raw).silver.select(COLUMNS).checkpoint()
        earlier = _history(spark, path).where(F.col("since").isNull() | (F.col("since") < time))
        current = _latest(earlier.join(incoming.select("lineitem_id"), "lineitem_id", "left_semi"))
        spec = silver.ORDER_ITEMS_SPEC
        kept = dedupe_least(current.unionByName(incoming), spec.key, spec.order_cols)
        # Stored first: a table can't be read and written at once.
        versions = kept.subtract(current).withColumn("since", F.lit(time)).checkpoint()
        write_layer(versions, path, "since", dynamic_partitions=True)


def line_versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions: lineitem_id, version (from 1), valid_from, valid_to (null for the current one) and the row."""
    line = Window.partitionBy("lineitem_id").orderBy(F.asc_nulls_first("since"))
    return _history(spark, path).select(
        "lineitem_id",
        F.row_number().over(line).alias("version"),
        F.timestamp_micros("since").alias("valid_from"),
        F.timestamp_micros(F.lead("since").over(line)).alias("valid_to"),
        *[name for name in COLUMNS if name != "lineitem_id"],
    )


def lines_as_of(spark: SparkSession, path: str, time: dt.datetime) -> DataFrame:
    """Silver order lines as they were at ``time``."""
    history = _history(spark, path)
    return _latest(history.where(F.col("since").isNull() | (F.timestamp_micros("since") <= F.lit(time))))
