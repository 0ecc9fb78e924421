"""Compares the rows of a group with each other, in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows compared with each other at once.
BLOCK = 1000


def in_cells(rows: DataFrame, group: list[str], member: str) -> DataFrame:
    """Deals ``rows`` so that any two of one ``group`` meet in exactly one cell.

    A group of up to ``BLOCK`` rows is one cell. The members of a larger one are
    dealt to blocks (column own) by hash, and every two blocks, and each alone,
    are a cell, named by the columns low and high of its blocks. In a cell of two
    blocks only members of different blocks are to be compared.
    """
    crowded = rows.groupBy(group).count().where(F.col("count") > BLOCK)
    blocks = F.ceil(F.col("count") / BLOCK).cast("int").alias("__blocks")
    # Stored, so that Spark can split a crowded group between the tasks of the join.
    crowded = crowded.select(*group, blocks).checkpoint()
    number = F.coalesce("__blocks", F.lit(1))
    dealt = rows.join(crowded, group, "left")
    dealt = dealt.withColumns(
        {"own": F.pmod(F.xxhash64(member), number), "__other": F.explode(F.sequence(F.lit(0), number - 1))}
    )
    low, high = F.least("own", "__other"), F.greatest("own", "__other")
    return dealt.withColumns({"low": low, "high": high}).select(*rows.columns, "own", "low", "high")
