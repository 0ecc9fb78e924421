"""Per-customer daily time series: bounds, activity, the dense day spine and running metrics.

The dense series has one row per customer per day from the first order to the
global as-of date. It is built without a join: each day with activity is
exploded forward to the day before the customer's next active day (or to the
as-of date), so the series comes out gap-free from one shuffle by customer.
Running and trailing sums change only on active days and when an active day leaves
a trailing window. They are worked out and stored per span between such days, and
each span is exploded when the series is read, so no daily row is sorted or shuffled.
A customer's series is bounded by the number of days in the history, however
many orders the customer has, so no customer can overload a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefare.config import DEFAULT_PARAMS, Params
from tablefare.functions.rounding import round_half_up_ratio
from tablefare.sources.workspace import stored

c = F.col
#: Daily rows that one task writes when they are stored by date; it sorts them in memory.
DAYS_PER_TASK = 1_000_000


def zero_money() -> Column:
    """Exact zero for money columns."""
    return F.lit(0).cast("decimal(38,2)")


def as_of_date(fact_order: DataFrame) -> Column:
    """The greatest order date of all orders, as a scalar subquery (stays lazy, no collect)."""
    return fact_order.select(F.max("order_date")).scalar()


def daily_activity(fact_order: DataFrame) -> DataFrame:
    """Exact net revenue and order count per (user_id, order_date) with at least one order."""
    return fact_order.groupBy("user_id", "order_date").agg(
        F.sum("net_revenue").alias("daily_net_revenue"),
        F.count(F.lit(1)).alias("daily_order_count"),
    )


def customer_bounds(fact_order: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Each user's first order date with the global as-of date."""
    as_of = as_of if as_of is not None else as_of_date(fact_order)
    return fact_order.groupBy("user_id").agg(
        F.min("order_date").alias("first_order_date")
    ).withColumn("as_of_date", as_of)


def customer_day_spine(bounds: DataFrame) -> DataFrame:
    """One row per user per day from first_order_date through as_of_date, both included."""
    return bounds.where(c("first_order_date") <= c("as_of_date")).select(
        "user_id",
        F.explode(F.sequence("first_order_date", "as_of_date", F.expr("INTERVAL 1 DAY")))
        .alias("snapshot_date"),
    )


def fill_activity_gaps(spine: DataFrame, activity: DataFrame) -> DataFrame:
    """Each spine day with that day's activity, zero on idle days (left equi-join by name)."""
    act = activity.withColumnRenamed("order_date", "snapshot_date")
    return spine.join(act, ["user_id", "snapshot_date"], "left").select(
        "user_id",
        "snapshot_date",
        F.coalesce("daily_net_revenue", zero_money()).alias("daily_net_revenue"),
        F.coalesce("daily_order_count", F.lit(0).cast("bigint")).alias("daily_order_count"),
    )


def range_join_calendar(bounds: DataFrame, calendar: DataFrame) -> DataFrame:
    """Customer-day pairs for every calendar date between first order and as-of date.

    Written as an equi-join on an exploded spine rather than a range condition,
    so Spark plans a hash join instead of a nested loop; dates absent from the
    calendar give no row. The calendar is bounded (one row per date), so it is
    broadcast.
    """
    dates = calendar.select(c("date_key").alias("snapshot_date")).distinct()
    return customer_day_spine(bounds).join(F.broadcast(dates), "snapshot_date").select(
        "user_id", "snapshot_date"
    )


def dense_activity(fact_order: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Gap-free daily activity per user (the spine with zeros on idle days), without a join.

    ``daily_net_cents`` carries the day's net revenue as exact whole cents in a
    long, so the running sums over the series stay in fast fixed-width arithmetic.
    The activity is stored first, as the as-of date comes from it too.
    """
    act = stored(daily_activity(fact_order), "daily-activity")
    as_of = as_of if as_of is not None else as_of_date(act)
    by_day = Window.partitionBy("user_id").orderBy("order_date")
    spans = act.where(c("order_date") <= as_of).select(
        "user_id",
        "order_date",
        (c("daily_net_revenue").cast("decimal(38,2)") * 100).cast("long").alias("_cents"),
        "daily_order_count",
        F.coalesce(F.date_sub(F.lead("order_date").over(by_day), 1), as_of).alias("_last_day"),
    )
    exploded = spans.select(
        "user_id",
        "_cents",
        "daily_order_count",
        F.posexplode(F.sequence("order_date", "_last_day", F.expr("INTERVAL 1 DAY"))).alias(
            "_i", "snapshot_date"
        ),
    )
    first = c("_i") == 0
    return exploded.select(
        "user_id",
        "snapshot_date",
        F.when(first, c("_cents")).otherwise(F.lit(0)).cast("long").alias("daily_net_cents"),
        F.when(first, c("daily_order_count")).otherwise(F.lit(0)).cast("bigint")
        .alias("daily_order_count"),
    )


def _money_from_cents(col: Column) -> Column:
    return (col.cast("decimal(38,0)") / 100).cast("decimal(38,2)")


def customer_metrics(dense: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Running and trailing metrics of every spine row (exact money, before tiering).

    Input: :func:`dense_activity`. Columns: user_id, snapshot_date,
    daily_net_revenue, daily_order_count, orders_to_date, clv_to_date,
    last_order_date, days_since_last_order, frequency_trailing,
    monetary_trailing, monetary_prior_trailing, spend_change_pct, churn_risk.
    Sums run over whole cents in longs and are returned as decimal(38,2).
    """
    return daily_metrics(customer_spans(dense, params), params)


def customer_spans(dense: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """The sums behind :func:`customer_metrics` per span of days on which they stay the same, stored."""
    n = params.trailing_days
    last_day = dense.select(F.max("snapshot_date")).scalar()
    orders, cents, none = c("daily_order_count"), c("daily_net_cents"), F.lit(0).cast("long")

    def change(days: int, **sums: Column) -> Column:
        names = ("_orders", "_cents", "_frequency", "_trailing", "_prior")
        day = F.date_add("snapshot_date", days).alias("_from")
        return F.struct(day, *[sums.get(name, none).alias(name) for name in names])

    # What an active day adds to each sum, and what it takes away when it leaves a window.
    changes = F.array(
        change(0, _orders=orders, _cents=cents, _frequency=orders, _trailing=cents),
        change(n + 1, _frequency=-orders, _trailing=-cents, _prior=cents),
        change(2 * n + 1, _prior=-cents),
    )
    moved = dense.where(orders > 0).select("user_id", F.explode(changes).alias("_c")).select("user_id", "_c.*")
    moved = moved.where(c("_from") <= last_day).groupBy("user_id", "_from").agg(
        *[F.sum(name).alias(name) for name in ("_orders", "_cents", "_frequency", "_trailing", "_prior")]
    )
    by_day = Window.partitionBy("user_id").orderBy("_from")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = moved.select(
        "user_id",
        "_from",
        F.coalesce(F.date_sub(F.lead("_from").over(by_day), 1), last_day).alias("_until"),
        "_orders",
        "_cents",
        F.sum("_orders").over(running).alias("orders_to_date"),
        F.sum("_cents").over(running).alias("_clv_cents"),
        F.last(F.when(c("_orders") > 0, c("_from")), ignorenulls=True).over(running).alias("last_order_date"),
        F.sum("_frequency").over(running).alias("frequency_trailing"),
        F.sum("_trailing").over(running).alias("_trailing_cents"),
        F.sum("_prior").over(running).alias("_prior_cents"),
    )
    return stored(spans, "customer-spans")


def gather_by_week(spans: DataFrame) -> DataFrame:
    """The same days in spans cut where weeks end, those of a week gathered in few tasks.

    Daily rows made from them can be stored by date without being shuffled
    themselves, and there are several times fewer spans than days.
    """
    days = spans.select(F.sum(F.datediff("_until", "_from") + 1)).first()[0] or 0
    weeks = F.sequence(F.trunc("_from", "week"), "_until", F.expr("INTERVAL 7 DAY"))
    cut = spans.select("*", F.explode(weeks).alias("_week"))
    begins = c("_from") >= c("_week")  # only the first piece holds the day on which the sums changed
    pieces = cut.withColumns(
        {
            "_orders": F.when(begins, c("_orders")).otherwise(F.lit(0)),
            "_cents": F.when(begins, c("_cents")).otherwise(F.lit(0)),
            "_from": F.greatest("_from", "_week"),
            "_until": F.least("_until", F.date_add("_week", 6)),
        }
    )
    gathered = pieces.repartitionByRange(1 + days // DAYS_PER_TASK, "_week", "user_id")
    return gathered.sortWithinPartitions("_week", "user_id").drop("_week")  # similar ids side by side take less room


def daily_metrics(spans: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """The rows of :func:`customer_metrics`, one per customer and day of ``spans``."""
    prior, first, none = c("_prior_cents"), c("_i") == 0, F.lit(0).cast("long")
    spans = spans.select(
        "*",
        _money_from_cents(c("_clv_cents")).alias("clv_to_date"),
        _money_from_cents(c("_trailing_cents")).alias("monetary_trailing"),
        _money_from_cents(prior).alias("monetary_prior_trailing"),
        F.when(prior > 0, round_half_up_ratio(c("_trailing_cents") - prior, prior, 1, factor=100)).alias(
            "spend_change_pct"
        ),
    )
    days = F.sequence("_from", "_until", F.expr("INTERVAL 1 DAY"))
    return spans.select("*", F.posexplode(days).alias("_i", "snapshot_date")).select(
        "user_id",
        "snapshot_date",
        _money_from_cents(F.when(first, c("_cents")).otherwise(none)).alias("daily_net_revenue"),
        F.when(first, c("_orders")).otherwise(none).alias("daily_order_count"),
        "orders_to_date",
        "clv_to_date",
        "last_order_date",
        F.datediff("snapshot_date", "last_order_date").alias("days_since_last_order"),
        "frequency_trailing",
        "monetary_trailing",
        "monetary_prior_trailing",
        "spend_change_pct",
    ).withColumn("churn_risk", c("days_since_last_order") > params.churn_days)
