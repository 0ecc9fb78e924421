"""Comparisons for planning: sales by month and level, what top restaurants do, what promotions bring, customer groups.

Inputs are the exact-money frames of :mod:`tablefare.operators.model`.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefare.config import DEFAULT_PARAMS, Params
from tablefare.functions.rounding import round_half_up_ratio
from tablefare.operators.behaviour import orders_per_promotion

c = F.col

#: Days after an order whose spending counts as brought by it, and days before it that tell how active its customer was.
AFTER, BEFORE = 45, 181
#: Starts that the grouping of customers is tried from.
STARTS = 6


def monthly_sales(priced_lines: DataFrame) -> DataFrame:
    """Sales per month by restaurant and category, by either alone, and in all; null stands for all.

    An order counts once per group. ``year_change_pct`` compares net revenue with
    the group's same month a year earlier.
    """
    month, store, category = "month", "restaurant_id", "item_category"
    orders = priced_lines.groupBy(F.trunc("order_date", "month").alias(month), store, category, "order_id").agg(
        F.sum("net_revenue").alias("net_revenue"), F.sum(c("item_quantity").cast("long")).alias("items_sold")
    )
    levels = [[month, store, category], [month, store], [month, category], [month]]
    sales = orders.groupingSets([[c(name) for name in level] for level in levels], month, store, category).agg(
        F.sum("net_revenue").cast("decimal(38,2)").alias("net_revenue"),
        F.sum("items_sold").alias("items_sold"),
        F.count_distinct("order_id").alias("order_count"),
    )
    number = F.year(month) * 12 + F.month(month)
    # A group has one row per month.
    before = F.sum("net_revenue").over(Window.partitionBy(store, category).orderBy(number).rangeBetween(-12, -12))
    change = round_half_up_ratio(c("net_revenue") - before, before, 1, factor=100)
    return sales.select(month, store, category, "net_revenue", "items_sold", "order_count", change.alias("year_change_pct"))


def location_drivers(fact_order: DataFrame, performance: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Eight metrics of restaurants: the means of the top ones and the others, and the correlation with revenue.

    ``performance`` has a row per restaurant with its revenue rank; those within the
    high cut of ``params`` are the top.
    """
    share = {"loyalty_order_pct": "is_loyalty", "discount_order_pct": "has_discount"}
    visits = fact_order.groupBy("restaurant_id", "user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("item_quantity").alias("items"),
        *[F.count_if(flag).alias(flag) for flag in share.values()],
    )
    stores = visits.groupBy("restaurant_id").agg(
        (F.sum("items") / F.sum("orders")).alias("items_per_order"),
        (F.count_if(c("orders") > 1) * 100 / F.count(F.lit(1))).alias("repeat_customer_pct"),
        *[(F.sum(flag) * 100 / F.sum("orders")).alias(name) for name, flag in share.items()],
    )
    stores = stores.join(performance, "restaurant_id").checkpoint()
    part, whole = params.high_cut
    top = (c("revenue_rank") - 1) * whole <= part * (F.lit(stores.count()) - 1)
    revenue = c("total_net_revenue").cast("double")

    def summary(name: str) -> Column:
        value = c(name).cast("double")
        varies = (F.min(value) < F.max(value)) & (F.min(revenue) < F.max(revenue))
        return F.struct(
            F.lit(name).alias("metric"),
            F.avg(F.when(top, value)).alias("mean_top"),
            F.avg(F.when(~top, value)).alias("mean_other"),
            F.when(varies, F.corr(value, revenue)).alias("correlation"),
        )

    metrics = ["avg_order_value", "avg_orders_per_day", "active_days", "customer_count", "items_per_order"]
    metrics += ["repeat_customer_pct", *share]
    return stores.agg(F.array(*map(summary, metrics)).alias("rows")).select(F.inline("rows"))


def promotion_effect(options: DataFrame, lines: DataFrame, fact_order: DataFrame) -> DataFrame:
    """What buyers of each promotion spend in the 45 days after, beside similar orders at full price.

    Orders are similar if they fall in the same month, agree in loyalty and their
    customers placed as many orders in the 181 days before. Only orders whose 45 days
    have passed count.
    """
    days = fact_order.groupBy("user_id", "order_date").agg(F.count(F.lit(1)).alias("n"), F.sum("net_revenue").alias("net"))
    user = Window.partitionBy("user_id").orderBy(F.unix_date("order_date"))
    days = days.select(
        "user_id",
        "order_date",
        F.coalesce(F.sum("n").over(user.rangeBetween(-BEFORE, -1)), F.lit(0)).alias("earlier_orders"),
        F.coalesce(F.sum("net").over(user.rangeBetween(1, AFTER)), F.lit(0)).cast("decimal(38,2)").alias("later"),
    )
    last = fact_order.agg(F.max("order_date").alias("last"))
    like = [F.trunc("order_date", "month").alias("month"), "is_loyalty", "earlier_orders"]
    orders = (
        fact_order.join(F.broadcast(last), c("order_date") <= F.date_sub("last", AFTER))
        .join(days, ["user_id", "order_date"])
        .select("order_id", "has_discount", "later", *like)
        .checkpoint()
    )
    like = ["month", "is_loyalty", "earlier_orders"]
    count = F.count(F.lit(1))
    full_price = orders.where(~c("has_discount")).groupBy(like).agg(
        (F.sum("later").cast("double") / count).alias("expected")
    )
    bought = orders_per_promotion(options, lines).join(orders, "order_id").join(full_price, like, "left")
    matched = c("expected").isNotNull()
    effect = bought.groupBy("option_name").agg(
        count.alias("order_count"),
        F.count_if(matched).alias("matched_orders"),
        F.sum(F.when(matched, c("later"))).cast("double").alias("_later"),
        F.avg("expected").alias("expected_spend"),
    )
    later = F.when(c("matched_orders") > 0, c("_later") / c("matched_orders"))
    return effect.select(
        "option_name", "order_count", "matched_orders", later.alias("later_spend"), "expected_spend",
        (later - c("expected_spend")).alias("effect"),
    )


def customer_clusters(latest: DataFrame, customers: DataFrame, clusters: int = 4) -> DataFrame:
    """Groups customers by spending, orders, recency and loyalty, each scaled alike; group 1 spends most.

    ``latest`` is the newest snapshot, ``customers`` the customer dimension. Groups
    are the best of several k-means runs; there are fewer if fewer customers differ.
    """
    known = ["clv_to_date", "frequency_trailing", "days_since_last_order", "is_loyalty_member"]
    people = latest.join(customers.select("user_id", "is_loyalty_member"), "user_id").select("user_id", *known).checkpoint()
    value = {name: F.log1p(F.greatest(c(name).cast("double"), F.lit(0.0))) for name in known[:3]}
    value["is_loyalty_member"] = c("is_loyalty_member").cast("double")
    spread = people.agg(*[f(value[name]) for name in known for f in (F.avg, F.stddev_pop)]).first()
    scaled = [
        ((value[name] - spread[2 * i]) / spread[2 * i + 1] if spread[2 * i + 1] else F.lit(0.0)).alias(f"_{name}")
        for i, name in enumerate(known)
    ]
    # Customers who are alike in everything count as one of so much weight.
    kinds = people.groupBy(known).agg(F.count(F.lit(1)).cast("double").alias("_customers"))
    vector = VectorAssembler(inputCols=[f"_{name}" for name in known], outputCol="_features")
    kinds = vector.transform(kinds.select("*", *scaled)).checkpoint()
    clusters = min(clusters, kinds.select("_features").distinct().count())
    if clusters > 1:
        means = KMeans(k=clusters, featuresCol="_features", weightCol="_customers", maxIter=200, tol=1e-6)
        tried = [means.setSeed(seed).fit(kinds) for seed in range(STARTS)]
        centres = min(tried, key=lambda model: model.summary.trainingCost).clusterCenters()

        def distance(centre) -> Column:
            return sum((F.pow(c(f"_{name}") - float(x), 2) for name, x in zip(known, centre, strict=True)), F.lit(0.0))

        nearest = F.array_min(F.array(*[F.struct(distance(x), F.lit(k).alias("k")) for k, x in enumerate(centres)]))
        grouped = kinds.withColumn("_group", nearest["k"])
    else:
        grouped = kinds.withColumn("_group", F.lit(0))
    grouped = people.join(grouped.select(*known, "_group"), known).checkpoint()
    spending = grouped.groupBy("_group").agg(F.avg(c("clv_to_date").cast("double")).alias("mean")).collect()
    order = [row["_group"] for row in sorted(spending, key=lambda row: (-row["mean"], row["_group"]))]
    number = F.array_position(F.array(*map(F.lit, order)), c("_group")).cast("int")
    return grouped.select("user_id", number.alias("cluster"), *known)
