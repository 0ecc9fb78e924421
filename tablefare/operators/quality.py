"""Generic data-quality operators: tag rule breaks, split, de-duplicate, audit.

They work on any table given its rules, business key and column order, which
is how the three silver tables are cleansed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefare.functions.cleansing import reject_reason
from tablefare.schemas import REJECT_REASON


def tag_reject_reasons(df: DataFrame, rules: Iterable[tuple[Column, str]]) -> DataFrame:
    """Adds ``_reject_reason``: every broken rule's message joined by '; ', '' when clean."""
    return df.withColumn(REJECT_REASON, reject_reason(rules))


def split_valid_invalid(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits tagged rows into (valid without the reason column, quarantined with it).

    The two filters are complementary on a never-NULL reason, so each row lands
    on exactly one side.
    """
    bad = F.col(REJECT_REASON) != F.lit("")
    return tagged.where(~bad).drop(REJECT_REASON), tagged.where(bad)


def least_row_struct(order_cols: Sequence[str]) -> Column:
    """A struct whose ordering compares ``order_cols`` ascending with NULLs last."""
    fields = []
    for i, c in enumerate(order_cols):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def dedupe_least(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Keeps one row per key: the least comparing ``order_cols`` ascending, NULLs last.

    Remaining columns break any tie, so the choice is deterministic. Planned
    as ``row_number() == 1``, which Spark runs as a group limit on both sides
    of the shuffle: each map task first keeps its own least row per key, so a
    key repeated in a large share of the input never gathers all its copies in
    one task.
    """
    columns = df.columns
    rest = [c for c in order_cols if c not in keys]
    rest += [c for c in columns if c not in keys and c not in rest]
    ordering = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in rest])
    ranked = df.withColumn("_pick", F.row_number().over(ordering))
    return ranked.where(F.col("_pick") == 1).select(*columns)


def duplicate_report(
    valid: DataFrame, key: str, order_cols: Sequence[str], kept_col: str, kept_alias: str
) -> DataFrame:
    """Keys held by two or more rows: copies, distinct versions and the kept row's ``kept_col``.

    Two aggregation levels (first per distinct row, then per key) keep every
    step combinable on the map side.
    """
    all_cols = valid.columns
    versions = valid.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_copies"))
    rest = [c for c in order_cols if c != key]
    return (
        versions.groupBy(key)
        .agg(
            F.sum("_copies").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min(least_row_struct(rest)).alias("_least"),
        )
        .where(F.col("copies") >= 2)
        .select(
            key,
            F.col("copies").cast("bigint"),
            F.col("versions").cast("bigint"),
            F.col(f"_least.{kept_col}").alias(kept_alias),
        )
    )


def reason_counts(quarantine: DataFrame, table_name: str, messages: Sequence[str]) -> DataFrame:
    """Rows per rule message among quarantined rows (a row counts under each message it has)."""
    reasons = quarantine.select(F.explode(F.split(F.col(REJECT_REASON), "; ")).alias("message"))
    known = F.col("message").isin(*messages)
    return (
        reasons.where(known)
        .groupBy("message")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), "message", F.col("rows").cast("bigint"))
    )
