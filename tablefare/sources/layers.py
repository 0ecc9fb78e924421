"""Parquet layers (silver, quarantine, gold): whole-table overwrite and typed read-back."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefare.sources.workspace import shuffles_removed

#: Emptied partitions written at the same time.
WRITES_AT_ONCE = 8


def write_layer(
    df: DataFrame,
    path: str,
    partition_col: str | None = None,
    dynamic_partitions: bool = False,
    gathered: bool = False,
) -> int:
    """Writes ``df`` as Parquet at ``path`` and returns the number of rows written.

    The whole table is replaced, or with ``dynamic_partitions`` only the
    partitions the rows fall in. The count is observed during the write, not
    by a second pass. A partitioned write is rebalanced on its partition
    column, so each partition gets few files while adaptive execution still
    splits a partition that holds a large share of the rows. Rows that are
    ``gathered`` already lie in few tasks per partition and stay there.
    """
    observation = Observation()
    placed = df.hint("rebalance", partition_col) if partition_col and not gathered else df
    # Counted after the shuffle: tasks before it may run twice.
    writer = placed.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    writer = writer.option("compression", "zstd")  # ids and texts take much less room than by default
    if partition_col:
        writer = writer.partitionBy(partition_col)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with shuffles_removed(df.sparkSession):
        writer.parquet(path)
    # Without metrics, Spark knew beforehand that there are no rows.
    return int(observation.get.get("rows", 0))


def read_layer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a Parquet layer with an explicit schema (partition column last, typed).

    An explicit schema lets an empty or freshly replaced table read back with
    its columns instead of failing schema inference.
    """
    return spark.read.schema(schema).parquet(path).select(schema.fieldNames())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def replace_partitions(rows: DataFrame, values: DataFrame, path: str, partition_col: str) -> None:
    """Replaces the partitions of the layer at ``path`` that ``values`` lists by those of ``rows``.

    A listed partition without rows is overwritten with an empty file: a dynamic
    overwrite alone would keep its old rows. Other partitions keep their files.
    ``rows`` must not read from ``path``.
    """
    write_layer(rows, path, partition_col, dynamic_partitions=True)
    values = values.select(partition_col).distinct()
    emptied = values.join(rows.select(partition_col).distinct(), partition_col, "left_anti")
    nothing = rows.sparkSession.createDataFrame([], rows.drop(partition_col).schema)
    folders = [f"{path}/{partition_col}={value}" for (value,) in emptied.collect()]  # at most one per day
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        list(pool.map(nothing.coalesce(1).write.mode("overwrite").parquet, folders))
