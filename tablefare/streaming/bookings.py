"""Streaming booking metrics: per-run completion kept current as API responses land.

A run's calls depend on all of its responses (pages may land before the run's
event-type listing, and retried pages after the rest), so each micro-batch:

1. stores its responses under (run stamp, batch id) - a replayed batch
   rewrites its own partitions and nothing else;
2. recomputes the metrics of exactly the runs it touched from all stored
   responses of those runs (partition pruning by run stamp), and swaps those
   runs' metric partitions in.

The final table therefore equals the batch computation over all responses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefare.operators import bookings
from tablefare.plans.booking_feed import run_stamp
from tablefare.schemas import API_RESPONSES
from tablefare.sources.layers import write_layer

METRICS = (
    "run_ts timestamp, total_scheduled_calls bigint, completed_calls bigint, "
    "completed_calls_percentage double"
)


@dataclass(frozen=True)
class BookingStreamTables:
    root: str

    @property
    def responses(self) -> str:
        return f"{self.root}/responses"

    @property
    def metrics(self) -> str:
        return f"{self.root}/run_metrics"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_progress"


def apply_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, tables: BookingStreamTables
) -> None:
    """Stores one micro-batch of responses and refreshes the metrics of the runs it touched."""
    stamped = batch.select(
        *API_RESPONSES.fieldNames(), run_stamp().alias("run_stamp"), F.lit(batch_id).alias("batch_id")
    )
    writer = (
        stamped.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_stamp", "batch_id")
    )
    writer.parquet(tables.responses)
    touched = stamped.select("run_stamp").distinct()
    stored = spark.read.parquet(tables.responses).join(touched, "run_stamp", "left_semi")
    metrics = bookings.booking_feed_metrics(stored.select(*API_RESPONSES.fieldNames()))
    write_layer(
        metrics.withColumn("run_stamp", run_stamp()), tables.metrics, "run_stamp",
        dynamic_partitions=True,
    )


def run_booking_stream(
    spark: SparkSession, landing: str, tables: BookingStreamTables, files_per_batch: int = 1
) -> None:
    """Processes every response file available in ``landing`` in micro-batches, then stops."""
    stream = (
        spark.readStream.schema(API_RESPONSES)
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


def read_run_metrics(spark: SparkSession, tables: BookingStreamTables) -> DataFrame:
    df = spark.read.schema(METRICS + ", run_stamp string").parquet(tables.metrics)
    return df.select("run_ts", "total_scheduled_calls", "completed_calls", "completed_calls_percentage")
