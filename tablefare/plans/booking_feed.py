"""Booking feed runner: per-run CSV exports and a stored, idempotent table of events.

The event store keeps versioned snapshots ``{store}/v{N}`` holding the events
table and the list of runs merged into it; a version counts only once its
commit marker exists, so a stop mid-write leaves the previous version in force,
and a run already merged is skipped, so rerunning it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefare.operators import bookings
from tablefare.sources.layers import write_layer
from tablefare.sources.raw import write_csv

STAMP_FORMAT = "yyyy-MM-dd_HH-mm-ss"
EVENT_STATE = T.StructType([
    *[T.StructField(x, T.StringType()) for x in bookings.CALL_COLUMNS],
    T.StructField("first_seen_run", T.TimestampType()),
    T.StructField("last_seen_run", T.TimestampType()),
    T.StructField("runs_seen", T.LongType()),
])
COMMITTED = "_COMMITTED"


def run_stamp(run_ts: str = "run_ts"):
    """The run's stamp yyyy-MM-dd_HH-mm-ss in UTC."""
    return F.date_format(F.to_utc_timestamp(F.col(run_ts), F.current_timezone()), STAMP_FORMAT)


def export_runs(responses: DataFrame, out_dir: str) -> DataFrame:
    """Writes each run's calls and metrics as CSV with a header, one folder per run stamp.

    Calls land under ``{out_dir}/calls/run_stamp=<stamp>/`` and metrics under
    ``{out_dir}/metrics/run_stamp=<stamp>/``; a run without calls gets no
    calls folder. Returns the metrics (lazy).
    """
    calls = bookings.flatten_all_runs(responses)
    write_csv(
        calls.select(run_stamp().alias("run_stamp"), *bookings.CALL_COLUMNS),
        f"{out_dir}/calls",
        partition_col="run_stamp",
    )
    metrics = bookings.booking_feed_metrics(responses)
    write_csv(
        metrics.select(
            run_stamp().alias("run_stamp"),
            run_stamp().alias("timestamp"),
            "total_scheduled_calls",
            "completed_calls",
            "completed_calls_percentage",
        ),
        f"{out_dir}/metrics",
        partition_col="run_stamp",
    )
    return metrics


def export_run_csv(calls: DataFrame, out_dir: str, stamp: str) -> str | None:
    """Writes one run's calls as ``{out_dir}/scheduled_calls_{stamp}``; nothing when empty."""
    if calls.isEmpty():
        return None
    path = f"{out_dir}/scheduled_calls_{stamp}"
    write_csv(calls, path)
    return path


# --- event store --------------------------------------------------------------------------


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _committed_versions(spark: SparkSession, store: str) -> list[int]:
    fs, root, jvm = _fs(spark, store)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMITTED)):
                versions.append(int(name[1:]))
    return sorted(versions)


def read_event_store(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """The latest committed (events, merged runs); empty tables before the first merge."""
    versions = _committed_versions(spark, store)
    if not versions:
        return (
            spark.createDataFrame([], EVENT_STATE),
            spark.createDataFrame([], "run_ts timestamp"),
        )
    base = f"{store}/v{versions[-1]}"
    return (
        spark.read.schema(EVENT_STATE).parquet(f"{base}/events"),
        spark.read.schema("run_ts timestamp").parquet(f"{base}/runs"),
    )


def merge_runs(spark: SparkSession, store: str, calls_with_run: DataFrame) -> DataFrame:
    """Merges the calls of any runs not yet in the store and commits a new version.

    Returns the committed events table.
    """
    events, runs = read_event_store(spark, store)
    new_calls = calls_with_run.join(runs, "run_ts", "left_anti")
    merged = bookings.merge_event_states(events, bookings.event_states(new_calls))
    all_runs = runs.unionByName(new_calls.select("run_ts")).distinct()
    versions = _committed_versions(spark, store)
    target = f"{store}/v{(versions[-1] + 1) if versions else 1}"
    write_layer(merged, f"{target}/events")
    write_layer(all_runs, f"{target}/runs")
    fs, path, jvm = _fs(spark, f"{target}/{COMMITTED}")
    fs.create(path, True).close()
    return read_event_store(spark, store)[0]
