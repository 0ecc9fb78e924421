"""Forecasts from orders: who is about to leave, what customers will spend, what restaurants will sell.

Each forecast has a last known day. Models learn from earlier days, described in
the same way and followed by what was known to come after them, so a later order
never changes a forecast. Without that day, a forecast is made for the latest past
whose outcome is known, and the outcome comes with it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefare.config import DEFAULT_PARAMS, Params
from tablefare.sources.workspace import stored

c = F.col

#: Days that the recent behaviour of customers is counted over.
WINDOWS = (28, 91, 182)
#: Least days of acquaintance that a pace is taken over: one order on the first day isn't a pace.
SETTLED = 14
#: Earlier days that churn is learned from, and the days between two of them.
LESSONS, LESSON_STEP = 6, 23
#: Days after which a sale weighs half in a demand forecast; a younger menu category counts as this old.
HALF_LIFE = 28
#: Days that the pattern of the week is taken from (whole weeks), and how many items of all
#: restaurants' pattern are added to that of each.
WEEKS, SHARED_ITEMS = 56, 200


def daily_orders(fact_order: DataFrame) -> DataFrame:
    """Orders and net revenue per customer and day, stored, since every forecast reads them twice."""
    net = c("net_revenue").cast("double")
    return (
        fact_order.groupBy("user_id", "order_date")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").alias("net"), F.sum(net * net).alias("squares"))
        .checkpoint()
    )


def behaviour_on(daily: DataFrame, days: list[dt.date], later: int) -> DataFrame:
    """Each customer as known at the end of each of ``days`` (column as_of), and what came ``later`` days after.

    Gives the days since the first (age, from 1) and the last order (idle), orders,
    net revenue and its squares, orders of the last ``WINDOWS`` days and of the last
    ``later`` ones, and later_orders and later_net.
    """
    as_of = F.filter(F.array(*[F.lit(d) for d in days]), lambda d: F.date_add(d, later) >= c("order_date"))
    each = daily.withColumn("as_of", F.explode(as_of)).withColumn("ago", F.date_diff("as_of", "order_date"))

    def total(name: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, c(name))), F.lit(0))

    known = c("ago") >= 0
    return (
        each.groupBy("user_id", "as_of")
        .agg(
            F.min(F.when(known, c("ago"))).alias("idle"),
            (F.max(F.when(known, c("ago"))) + 1).alias("age"),
            *[total(name, known).alias(name) for name in ("orders", "net", "squares")],
            *[total("orders", known & (c("ago") < days)).alias(f"orders_{days}") for days in WINDOWS],
            total("orders", known & (c("ago") < later)).alias("recent_orders"),
            total("net", known & (c("ago") < later)).alias("recent_net"),
            total("orders", ~known).alias("later_orders"),
            total("net", ~known).alias("later_net"),
        )
        .where("idle is not null")
    )


def _span(daily: DataFrame) -> tuple[dt.date, dt.date]:
    first, last = daily.agg(F.min("order_date"), F.max("order_date")).first()
    return first or dt.date(1970, 1, 1), last or dt.date(1970, 1, 1)


def _assembled(people: DataFrame, features: dict[str, Column]) -> DataFrame:
    people = people.select("*", *[value.cast("double").alias(f"_{name}") for name, value in features.items()])
    vector = VectorAssembler(inputCols=[f"_{name}" for name in features], outputCol="_features")
    return vector.transform(people).drop(*vector.getInputCols())


def _fitted(model, features: dict[str, Column]) -> Column:
    """What a linear ``model`` gives for ``features``, as an expression instead of a function on vectors."""
    parts = [value.cast("double") * float(w) for value, w in zip(features.values(), model.coefficients, strict=True)]
    return reduce(add, parts, F.lit(float(model.intercept)))


def _rate(days: int) -> Column:
    return c(f"orders_{days}") / F.least(F.greatest("age", F.lit(SETTLED)), F.lit(days))


def predict_churn(daily: DataFrame, day: dt.date | None = None, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """How likely each active customer is to order nothing in the days after ``day`` that make a churned one.

    ``daily`` comes from :func:`daily_orders`. Customers are active if their last
    order is at most ``churn_days`` old; they churn if none follows within
    ``churn_days + 1`` days. A logistic regression learns from customers as they were
    on up to six earlier days. If nobody, or everybody, churned then, the probability
    grows with the days since the last order alone.
    """
    enough = params.churn_days + 1
    first, last = _span(daily)
    day = day or last - dt.timedelta(enough)
    lessons = [day - dt.timedelta(enough + k * LESSON_STEP) for k in range(LESSONS)]
    lessons = [lesson for lesson in lessons if lesson >= first]
    people = behaviour_on(daily, [day, *lessons], enough).where(c("idle") <= params.churn_days)
    # Stored, as the model is checked, learned and applied on them, each time in passes of its own.
    people = stored(people.withColumn("left", (c("later_orders") == 0).cast("double")), "customers-known")
    expected = c("idle") * _rate(182)
    features = {
        "idle": F.log1p("idle"),
        "idle_root": F.sqrt("idle"),
        "age": F.log("age"),
        "orders": F.log1p("orders"),
        **{f"orders_{days}": F.log1p(f"orders_{days}") for days in WINDOWS},
        "missed": expected,
        "missed_log": F.log1p(expected),
    }
    past, now = people.where(c("as_of") < F.lit(day)), people.where(c("as_of") == F.lit(day))
    if past.agg(F.count_distinct("left")).first()[0] == 2:
        model = LogisticRegression(featuresCol="_features", labelCol="left", regParam=1e-3)
        probability = 1 / (1 + F.exp(-_fitted(model.fit(_assembled(past, features)), features)))
    else:
        probability = (c("idle") + 1) / (enough + 1)
    known = F.lit(day + dt.timedelta(enough) <= last)
    return now.select(
        "user_id",
        c("idle").alias("days_since_last_order"),
        probability.alias("churn_probability"),
        F.when(known, c("left") == 1).alias("churned"),
    )


def _order_value(people: DataFrame) -> Column:
    """Each customer's mean order value, drawn to that of all the more, the fewer orders there are.

    How much follows from how order values vary within customers and between them.
    """
    net, orders = c("net").cast("double"), c("orders")
    n, users, total, squares, of_users, crowding = people.agg(
        F.sum("orders"), F.count(F.lit(1)), F.sum(net), F.sum("squares"), F.sum(net * net / orders), F.sum(orders * orders)
    ).first()
    if not n:
        return F.lit(0.0)
    within = (squares - of_users) / max(n - users, 1)
    between = (of_users - total * total / n - (users - 1) * within) / max(n - crowding / n, 1)
    if between <= 0:
        return F.lit(total / n)
    weight = within / between
    return (net + weight * total / n) / (orders + weight)


def forecast_customer_value(daily: DataFrame, horizon: int = 180, day: dt.date | None = None) -> DataFrame:
    """Orders and net revenue of each customer in the ``horizon`` days after ``day``: expected and actual.

    ``daily`` comes from :func:`daily_orders`. A linear regression learns how many
    orders a day follow from the paces of the last weeks and months, on the day that
    leaves a third of the history to come. Revenue is the orders times the customer's
    order value. With less than three days of history, the last ``horizon`` days repeat.
    """
    first, last = _span(daily)
    day = day or last - dt.timedelta(horizon)
    taught = min(horizon, (day - first).days // 3)
    paces = {
        **{f"pace_{days}": _rate(days) for days in WINDOWS},
        "new": 1 / F.greatest("age", F.lit(SETTLED)),
        "silent": F.when(c("idle") >= WINDOWS[0], _rate(182)).otherwise(0),
    }
    now = behaviour_on(daily, [day], horizon)
    expected, net = c("recent_orders").cast("double"), c("recent_net").cast("double")
    if taught > 0:
        past = behaviour_on(daily, [day - dt.timedelta(taught)], taught)
        past = _assembled(past.withColumn("pace", c("later_orders") / taught), paces)
        model = LinearRegression(featuresCol="_features", labelCol="pace", regParam=1e-6)
        expected = F.greatest(_fitted(model.fit(past), paces) * horizon, F.lit(0.0))
        net = expected * _order_value(now)
    known = F.lit(day + dt.timedelta(horizon) <= last)
    return now.select(
        "user_id",
        expected.alias("expected_orders"),
        net.alias("expected_net_revenue"),
        F.when(known, c("later_orders")).alias("actual_orders"),
        F.when(known, c("later_net")).alias("actual_net_revenue"),
    )


def forecast_store_demand(lines: DataFrame, day: dt.date | None = None, days: int = 7) -> DataFrame:
    """Items each restaurant will sell per menu category on each of the ``days`` after ``day``.

    Recent sales weigh more, and each weekday gets the share that it had of the
    restaurant's sales of the last eight weeks. Idle days count. One row per
    restaurant, category (with a sale until ``day``) and date, and what was sold then.
    """
    daily = (
        lines.groupBy("restaurant_id", "item_category", "order_date")
        .agg(F.sum(c("item_quantity").cast("long")).alias("items"))
        .checkpoint()
    )
    _, last = _span(daily)
    day = day or last - dt.timedelta(days)
    ago = F.date_diff(F.lit(day), "order_date")
    recent = (ago >= 0) & (ago < WEEKS)
    series = (
        daily.where(ago >= -days)
        .groupBy("restaurant_id", "item_category")
        .agg(
            F.sum(F.when(ago >= 0, c("items") * F.pow(F.lit(0.5), ago / HALF_LIFE))).alias("_weighted"),
            F.max(F.when(ago >= 0, ago)).alias("_age"),
            # By days from the forecast's first date on, modulo a week.
            *[F.sum(F.when(recent & ((-ago - 1 - k) % 7 == 0), c("items"))).alias(f"_week_{k}") for k in range(7)],
            *[F.sum(F.when(ago == -1 - k, c("items"))).alias(f"_sold_{k}") for k in range(days)],
        )
        .where("_weighted is not null")
    )
    store = Window.partitionBy("restaurant_id")
    weekdays = [F.coalesce(F.sum(f"_week_{k}").over(store), F.lit(0)) for k in range(7)]
    series = series.withColumn("_weekdays", F.array(*weekdays)).checkpoint()
    of_all = series.agg(*[F.coalesce(F.sum(f"_week_{k}"), F.lit(0)) for k in range(7)]).first()
    shares = [x / sum(of_all) if sum(of_all) else 1 / 7 for x in of_all]
    # The weights of all days from the first sale on, of four weeks at least.
    known_days = F.greatest(c("_age") + 1, F.lit(HALF_LIFE))
    pace = c("_weighted") * (1 - 0.5 ** (1 / HALF_LIFE)) / (1 - F.pow(F.lit(0.5), known_days / HALF_LIFE))
    of_store = F.aggregate("_weekdays", F.lit(0).cast("long"), lambda total, x: total + x)

    def row(k: int) -> Column:
        date = day + dt.timedelta(k + 1)
        share = (F.get("_weekdays", F.lit(k % 7)) + SHARED_ITEMS * shares[k % 7]) / (of_store + SHARED_ITEMS)
        sold = F.when(F.lit(date <= last), F.coalesce(f"_sold_{k}", F.lit(0)))
        return F.struct(
            F.lit(date).alias("forecast_date"), (pace * share * 7).alias("forecast_items"), sold.alias("actual_items")
        )

    return series.select("restaurant_id", "item_category", F.inline(F.array(*map(row, range(days)))))
