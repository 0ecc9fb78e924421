"""Exact competition ranks within groups, computed without gathering a group in one task.

rank(v) = 1 + the number of rows of the same group whose value is strictly
better, so ties share the best rank. A window ordered within each group would
sort a whole group (all customers of a snapshot date, or all restaurants) in a
single task. Instead:

1. rows are counted per distinct (group, value), which collapses ties;
2. the counts are range-partitioned on (group, value) across many tasks and
   checkpointed, which fixes each partition's content;
3. each partition computes running counts of its own rows, and a small table
   of per-(partition, group) totals gives every partition its offset.

Steps 2-3 are the classic distributed prefix sum; every task holds at most one
range partition of distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefare.functions.rounding import int_div

# Ranked values are exact numbers with at most two decimals (counts, days, money); they
# are compared as whole hundredths in a long, which sorts and hashes far faster than a
# wide decimal.
def _as_hundredths(value: Column) -> Column:
    return (value.cast("decimal(38,2)") * 100).cast("long")


def oriented(value: Column, higher_is_better: bool) -> Column:
    """The value as whole hundredths, negated if lower is better."""
    hundredths = _as_hundredths(value)
    return hundredths if higher_is_better else -hundredths


def _rank_table(long: DataFrame, group_cols: Sequence[str], num_partitions: int) -> DataFrame:
    """(group..., _value) -> _rank for rows of (group..., _value), higher _value better."""
    keys = [*group_cols, "_value"]
    counts = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    order = [F.col(g).asc_nulls_first() for g in group_cols] + [F.col("_value").desc()]
    fixed = (
        counts.repartitionByRange(num_partitions, *order)
        .sortWithinPartitions(*order)
        .checkpoint(eager=True)
        .withColumn("_pid", F.spark_partition_id())
    )
    in_part = Window.partitionBy("_pid", *group_cols).orderBy(F.col("_value").desc())
    local = fixed.withColumn(
        "_before",
        F.coalesce(
            F.sum("_cnt").over(in_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    totals = fixed.groupBy("_pid", *group_cols).agg(F.sum("_cnt").alias("_part_total"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        "_pid", *group_cols, F.coalesce(F.sum("_part_total").over(earlier), F.lit(0)).alias("_offset")
    )
    return local.join(offsets, ["_pid", *group_cols]).select(
        *keys, (F.col("_before") + F.col("_offset") + 1).cast("bigint").alias("_rank")
    )


def rank_measures(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, tuple[Column, bool]],
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``{name}_rank`` for each measure, and ``_group_size``, ranking within ``group_cols``.

    ``measures`` maps a name to (exact numeric value, higher_is_better). All
    measures share one range-partitioned pass. Runs two jobs when called: the
    checkpoint of the input and the checkpoint of the range-partitioned counts. With no group columns the whole table is one group.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = list(group_cols)
    values = {name: oriented(value, higher) for name, (value, higher) in measures.items()}
    # The input is read three ways (values to rank, rows to label, group
    # sizes); materializing it once keeps the upstream plan from running three
    # times.
    base = df.select("*", *[v.alias(f"_v_{name}") for name, v in values.items()]).checkpoint(
        eager=True
    )
    long = None
    for name in values:
        part = base.select(F.lit(name).alias("_measure"), *group_cols, F.col(f"_v_{name}").alias("_value"))
        long = part if long is None else long.unionByName(part)
    ranks = _rank_table(long, ["_measure", *group_cols], parts)
    out = base
    for name in values:
        r = ranks.where(F.col("_measure") == name).select(
            *group_cols, F.col("_value").alias(f"_v_{name}"), F.col("_rank").alias(f"{name}_rank")
        )
        out = out.join(r, [*group_cols, f"_v_{name}"], "left")
    if group_cols:
        sizes = base.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_group_size"))
        out = out.join(sizes, group_cols, "left")
    else:
        out = out.withColumn("_group_size", base.select(F.count(F.lit(1))).scalar())
    return out.drop(*[f"_v_{name}" for name in values])


def cut_values(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, tuple[Column, bool]],
    cuts: Mapping[str, tuple[int, int]],
) -> DataFrame:
    """One row per group: for each measure and cut, the least value inside the cut.

    A row is inside the cut (a, b) if its percentile (rank - 1) / (group size - 1)
    is a / b at most; a lone row always is. Columns are named ``{measure}_{cut}``
    and hold what :func:`oriented` makes of a row's value, so rows are compared
    with them instead of being ranked one by one.

    The least value inside a cut has a fixed place when the values of a group are
    sorted. Rows are counted per coarse bucket of values to find the bucket of that
    place, then per value in that bucket alone. ``df`` is read three times, and
    only counts are shuffled.
    """
    group_cols = list(group_cols)
    keys = [*group_cols, "_measure"]
    values = [
        F.struct(F.lit(i).alias("_measure"), oriented(*measure).alias("_value"))
        for i, measure in enumerate(measures.values())
    ]
    long = df.select(*group_cols, F.explode(F.array(*values)).alias("_m")).select(*group_cols, "_m.*")
    # Wider buckets for larger values; square roots are rounded alike everywhere and keep the order.
    size = F.floor(F.sqrt(F.sqrt(F.abs("_value").cast("double"))) * 4)
    long = long.withColumn("_bucket", F.when(F.col("_value") < 0, -size).otherwise(size))

    def place_in(counts: DataFrame, parts: Sequence[str], by: str) -> DataFrame:
        """Adds ``_before``, the rows of greater ``by``."""
        earlier = Window.partitionBy(*parts).orderBy(F.desc(by)).rowsBetween(Window.unboundedPreceding, -1)
        return counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))

    inside = (F.col("_place") >= F.col("_before")) & (F.col("_place") < F.col("_before") + F.col("_cnt"))
    buckets = place_in(long.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_cnt")), keys, "_bucket")
    span = F.sum("_cnt").over(Window.partitionBy(*keys)) - 1
    places = [
        F.struct(F.lit(cut).alias("_cut"), int_div(span * a, F.lit(b)).alias("_place")) for cut, (a, b) in cuts.items()
    ]
    places = buckets.select("*", F.array(*places).alias("_places")).select("*", F.inline("_places")).where(inside)
    places = places.select(*keys, "_bucket", "_cut", (F.col("_place") - F.col("_before")).alias("_place"))
    wanted = F.broadcast(places.select(*keys, "_bucket").distinct())
    counts = long.join(wanted, [*keys, "_bucket"], "left_semi").groupBy(*keys, "_bucket", "_value")
    found = place_in(counts.agg(F.count(F.lit(1)).alias("_cnt")), [*keys, "_bucket"], "_value")
    found = found.join(places, [*keys, "_bucket"]).where(inside)
    return found.groupBy(*group_cols).agg(
        *[
            F.min(F.when((F.col("_measure") == i) & (F.col("_cut") == cut), F.col("_value"))).alias(f"{name}_{cut}")
            for i, name in enumerate(measures)
            for cut in cuts
        ]
    )
