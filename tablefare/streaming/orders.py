"""Streaming cleansing of raw order lines, with silver upserts and store revenue per day.

Raw files landing in a folder are read as a stream. Each micro-batch:

1. tags its rows; rejected rows are written to the quarantine under the
   batch's id (a replayed batch rewrites its own partition, never duplicates);
2. stages its upsert into silver: the rows that come and go, and the new
   content of every order date they touch. The least row per line id stays,
   exactly as the batch cleanse keeps it, however late a key's repeat arrives;
3. replaces those dates in silver (others keep their files; a date whose last
   line moved away is left empty);
4. recomputes lines and item revenue per (restaurant, order date) for the
   same dates.

A batch replayed after a stop finds what it staged and replaces the same dates
again, so it gives the same tables; Spark's checkpoint records which files have
been processed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefare.operators import silver
from tablefare.operators.upserts import stage_upsert
from tablefare.schemas import RAW_ORDER_ITEMS, SILVER_ORDER_ITEMS
from tablefare.sources.layers import path_exists, read_layer, replace_partitions, write_layer

STORE_REVENUE = "restaurant_id string, order_date date, lines bigint, item_revenue double"


@dataclass(frozen=True)
class OrderStreamTables:
    """Where the stream keeps its tables and progress (all under one root)."""

    root: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/order_items"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine/order_items"

    @property
    def store_revenue(self) -> str:
        return f"{self.root}/store_daily_revenue"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_progress"

    def staging(self, batch_id: int) -> str:
        return f"{self.root}/_staging/batch={batch_id}"


def read_silver(spark: SparkSession, tables: OrderStreamTables) -> DataFrame:
    if path_exists(spark, tables.silver):
        return read_layer(spark, tables.silver, SILVER_ORDER_ITEMS)
    return spark.createDataFrame([], SILVER_ORDER_ITEMS)


def store_daily_revenue(silver_rows: DataFrame) -> DataFrame:
    """Lines and exact item revenue per (restaurant_id, order_date) of silver order lines.

    Silver holds each line once, so lines are counted without being shuffled.
    """
    return silver_rows.groupBy("restaurant_id", "order_date").agg(
        F.count("lineitem_id").alias("lines"),
        F.sum(F.col("item_price") * F.col("item_quantity")).cast("double").alias("item_revenue"),
    )


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables: OrderStreamTables) -> None:
    """Applies one micro-batch of raw order lines to quarantine, silver and store revenue."""
    cleansed = silver.cleanse_order_items(batch)
    write_layer(
        cleansed.quarantine.withColumn("batch_id", F.lit(batch_id)),
        tables.quarantine,
        "batch_id",
        dynamic_partitions=True,
    )
    upsert = stage_upsert(
        read_silver(spark, tables),
        cleansed.valid,
        silver.ORDER_ITEMS_SPEC,
        tables.staging(batch_id),
        "order_date",
    )
    replace_partitions(upsert.rows, upsert.changes, tables.silver, "order_date")
    revenue = store_daily_revenue(upsert.rows)
    replace_partitions(
        revenue.select("restaurant_id", "item_revenue", "lines", "order_date"),
        upsert.changes,
        tables.store_revenue,
        "order_date",
    )


def run_order_stream(
    spark: SparkSession, landing: str, tables: OrderStreamTables, files_per_batch: int = 1
) -> None:
    """Processes every raw file available in ``landing`` (as micro-batches), then stops.

    Rerunning with the same ``tables`` resumes from the recorded progress.
    """
    stream = (
        spark.readStream.schema(RAW_ORDER_ITEMS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: apply_batch(spark, df, batch_id, tables))
        .option("checkpointLocation", tables.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_store_revenue(spark: SparkSession, tables: OrderStreamTables) -> DataFrame:
    if not path_exists(spark, tables.store_revenue):
        return spark.createDataFrame([], STORE_REVENUE)
    df = spark.read.schema(
        "restaurant_id string, item_revenue double, lines bigint, order_date date"
    ).parquet(tables.store_revenue)
    return df.select("restaurant_id", "order_date", "lines", "item_revenue")
