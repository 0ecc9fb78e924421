"""Raw exports: all-string tables whose columns are bound by header name."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefare.schemas import RAW_ORDER_ITEMS, RAW_SCHEMAS, all_strings

#: Header lines read at the same time.
HEADERS_AT_ONCE = 16


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects the schema's columns by name, as strings, in the schema's order.

    Raises ValueError naming every column the input lacks, so a renamed or
    dropped export column fails the job instead of shifting values.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks column(s): {', '.join(missing)}")
    return df.select([F.col(f.name).cast("string").alias(f.name) for f in schema.fields])


def read_raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads raw table ``name`` (Parquet at ``{root}/{name}.parquet``), bound by name."""
    return bind_by_name(spark.read.parquet(f"{root}/{name}.parquet"), RAW_SCHEMAS[name])


def scan_raw_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType = RAW_ORDER_ITEMS,
    multi_line: bool = True,
    null_value: str = "",
) -> DataFrame:
    """Reads a CSV export with a header as all-string columns bound by header name.

    Quoted fields may hold commas, doubled quotes and line breaks. ``multi_line``
    allows line breaks inside quotes but makes each file one task; exports that
    never break lines inside a field can turn it off to split large files. Fields
    equal to ``null_value`` are null. Files may differ in the order of their columns:
    the first line of each is read beforehand, and files with equal ones are read together.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("nullValue", null_value)
        .option("encoding", "UTF-8")
    )
    files = [unquote(file) for file in spark.read.text(path).inputFiles()]  # listed as URLs
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = list(pool.map(lambda file: tuple(reader.csv(file).columns), files))
    by_header: dict[tuple[str, ...], list[str]] = {}
    for header, file in zip(headers, files, strict=True):
        if header:  # an empty file has none
            by_header.setdefault(header, []).append(file)
    if not by_header:
        return bind_by_name(reader.csv(path), schema)
    parts = [
        bind_by_name(reader.schema(all_strings(list(header))).csv(same), schema)
        for header, same in by_header.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def write_csv(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Writes CSV with a header, quoting as the reader expects (quotes doubled), spaces kept."""
    writer = (
        df.write.mode("overwrite")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
    )
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.csv(path)


def read_api_responses(spark: SparkSession, root: str) -> DataFrame:
    """Landed API responses ``{root}/api_responses.parquet``, columns bound by name and typed."""
    from tablefare.schemas import API_RESPONSES

    df = spark.read.parquet(f"{root}/api_responses.parquet")
    missing = [f.name for f in API_RESPONSES.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks column(s): {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in API_RESPONSES.fields])
