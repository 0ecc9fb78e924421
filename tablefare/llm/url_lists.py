"""Judges web captures by URL lists as they stood on the day of each capture.

List entries are dated: each says that a domain, or a path of it, was put on a
list or taken off. The changes of an entry become validity intervals, and an
as-of join finds the entries that were active when a page was fetched.

Intervals are laid out by month, so a capture meets only those of its own month:
at most one per list, entry and day, however many captures a domain has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOREVER = "9999-12-31"


def normalized(url: Column) -> Column:
    """Host and path of a URL or list entry in lower case, without scheme, port, query or closing slash."""
    rest = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://([^/?#@]*@)?", "")
    rest = F.regexp_replace(rest, r"[?#].*$", "")
    return F.regexp_replace(F.regexp_replace(rest, r"^([^/:]*):\d*", "$1"), r"[./]+$", "")


def covering_entries(url: Column) -> Column:
    """Every entry that covers ``url``: its host, the domains above it, and its host's paths."""
    parts = F.split(normalized(url), "/")
    labels = F.split(parts[0], r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    paths = F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/")
    )
    return F.filter(F.array_distinct(F.concat(domains, paths)), lambda x: x != "")


def validity_intervals(changes: DataFrame) -> DataFrame:
    """The days on which each entry was listed: list_name, entry, valid_from, valid_until.

    ``changes`` has list_name, entry, changed_on and listed (false: taken off). A
    change holds from its day until the day before the next change of the same
    entry. If an entry is put on and taken off on one day, it is on. Rows with a
    null in any of the four are without effect.
    """
    daily = (
        changes.select("list_name", normalized(F.col("entry")).alias("entry"), "changed_on", "listed")
        .withColumn("changed_on", F.to_date("changed_on"))
        .dropna()
        .groupBy("list_name", "entry", "changed_on")
        .agg(F.max("listed").alias("listed"))
    )
    following = F.lead("changed_on").over(Window.partitionBy("list_name", "entry").orderBy("changed_on"))
    until = F.coalesce(F.date_sub(following, 1), F.to_date(F.lit(FOREVER)))
    return (
        daily.withColumn("valid_until", until)
        .where("listed")
        .select("list_name", "entry", F.col("changed_on").alias("valid_from"), "valid_until")
    )


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """The lists that cover each of ``captures`` (page_id, url, fetched_at) on its day.

    Returns page_id, url, fetched_at, blocked and ``lists``, the sorted names of
    the lists with an active entry for the page. Captures without a URL or time
    are not blocked. Equal captures come back once.
    """
    captures = captures.select("page_id", "url", "fetched_at").distinct()
    month = F.trunc(F.to_date("fetched_at"), "month")
    span = captures.agg(F.min(month).alias("first"), F.max(month).alias("last")).first()
    entries = covering_entries(F.col("url"))
    keyed = captures.where("url is not null and fetched_at is not null").select(
        "*", month.alias("month"), F.explode(entries).alias("entry")
    )
    intervals = validity_intervals(changes)
    start = F.greatest(F.trunc("valid_from", "month"), F.lit(span["first"]))
    end = F.least(F.trunc("valid_until", "month"), F.lit(span["last"]))
    # Stored, so that Spark can split a domain that very many captures have.
    monthly = (
        intervals.where(start <= end)
        .withColumn("month", F.explode(F.sequence(start, end, F.expr("interval 1 month"))))
        .checkpoint()
    )
    day = F.to_date("fetched_at")
    active = keyed.join(monthly, ["entry", "month"]).where(day.between(F.col("valid_from"), F.col("valid_until")))
    columns = ["page_id", "url", "fetched_at"]
    found = active.groupBy(*columns).agg(F.sort_array(F.collect_set("list_name")).alias("lists"))
    nothing = F.array().cast("array<string>")
    both = captures.alias("c").join(
        found.alias("f"), [F.col(f"c.{c}").eqNullSafe(F.col(f"f.{c}")) for c in columns], "left"
    )
    return both.select(
        *[F.col(f"c.{c}") for c in columns],
        F.col("lists").isNotNull().alias("blocked"),
        F.coalesce("lists", nothing).alias("lists"),
    )
