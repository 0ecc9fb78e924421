"""Nightly deliveries of raw order lines, upserted one by one into date-partitioned silver.

A delivery may send lines again, with another order date too. Only the order dates
whose lines it changes are rewritten; a date whose last line moved away is left
empty. Each delivery is staged before silver is touched and logged when it is done,
so a run that stopped continues with the delivery it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefare.operators import silver
from tablefare.operators.upserts import changes_by_partition, stage_upsert
from tablefare.schemas import RAW_ORDER_ITEMS, SILVER_ORDER_ITEMS
from tablefare.sources.layers import path_exists, read_layer, replace_partitions, write_layer
from tablefare.sources.raw import bind_by_name

LOG = "delivered_at timestamp, order_date date, rows_in bigint, rows_out bigint, rows_after bigint"


def apply_deliveries(spark: SparkSession, deliveries: DataFrame, root: str) -> DataFrame:
    """Applies ``deliveries`` (delivered_at and the raw order-line columns) in order of time.

    ``root`` holds the tables: ``silver`` (there already), ``quarantine`` with the
    rejected rows of each delivery, ``staging`` and ``log``. Returns the log: per
    delivery and changed order date the rows that came, went and are there now.
    """
    times = deliveries.select(F.unix_micros("delivered_at").alias("time")).distinct().dropna()
    logs = []
    for (time,) in times.orderBy("time").collect():  # one per night
        log = f"{root}/log/{time}"
        logs.append(log)
        if path_exists(spark, f"{log}/_SUCCESS"):
            continue
        delivered_at = F.timestamp_micros(F.lit(time))
        raw = bind_by_name(deliveries.where(F.col("delivered_at") == delivered_at), RAW_ORDER_ITEMS)
        cleansed = silver.cleanse_order_items(raw)
        write_layer(cleansed.quarantine, f"{root}/quarantine/{time}")
        upsert = stage_upsert(
            read_layer(spark, f"{root}/silver", SILVER_ORDER_ITEMS),
            cleansed.silver,
            silver.ORDER_ITEMS_SPEC,
            f"{root}/staging/{time}",
            "order_date",
        )
        replace_partitions(upsert.rows, upsert.changes, f"{root}/silver", "order_date")
        changed = changes_by_partition(upsert, "order_date")
        write_layer(changed.select(delivered_at.alias("delivered_at"), "*"), log)
    return spark.read.schema(LOG).parquet(*logs) if logs else spark.createDataFrame([], LOG)
