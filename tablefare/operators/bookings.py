"""Booking feed: landed scheduling-API responses -> calls -> completion metrics.

Responses are data (one row per HTTP response of a feed run), so every run is
processed in one distributed pass: bodies are parsed with a declared schema,
event-type listings and event pages are exploded, and metrics are grouped by
run. A malformed body (for example one cut off mid-text) yields nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefare.config import DEFAULT_PARAMS, Params
from tablefare.functions.rounding import round_half_even_ratio

c = F.col
OK = 200

EVENT = T.StructType([
    T.StructField("uri", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("location", T.StringType()),
])
BODY = T.StructType([
    T.StructField("resource", T.StructType([T.StructField("current_organization", T.StringType())])),
    # As text, so that one odd element does not void the others.
    T.StructField("collection", T.ArrayType(T.StringType())),
])
CALL_COLUMNS = ("event_id", "event_type", "start_time", "end_time", "status", "invitee_email")


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is one well-formed JSON object and nothing else; names may repeat.

    JSON parsers stop after the first value, so text behind it goes unnoticed. As
    the only element of a list and as the value of a field, such text breaks one of the two.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", strict)
    field = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "map<string,map<string,string>>", strict)
    return text.rlike(r"^\s*\{") & listed.isNotNull() & field.isNotNull()


def parse_pages(responses: DataFrame) -> DataFrame:
    """Successful responses with their parsed body (``doc``) and whether it is well formed.

    A field of another type than expected is NULL; the rest of its page counts.
    """
    return responses.where(c("http_status") == OK).select(
        "response_id",
        "run_ts",
        "endpoint",
        "event_type",
        F.from_json("body", BODY).alias("doc"),
        F.coalesce(is_json_object(c("body")), F.lit(False)).alias("body_valid"),
    )


def scan_json_pages(responses: DataFrame) -> DataFrame:
    """One row per 200 response: validity, organisation (users/me) and collection size."""
    pages = parse_pages(responses)
    listing = c("endpoint").isin("event_types", "scheduled_events")
    return pages.select(
        "response_id",
        "run_ts",
        "endpoint",
        "body_valid",
        F.when(
            (c("endpoint") == "users/me") & c("body_valid"), c("doc.resource.current_organization")
        ).alias("organization"),
        F.when(
            listing & c("body_valid") & c("doc.collection").isNotNull(), F.size("doc.collection")
        ).alias("collection_size"),
    )


def extract_event_types(responses: DataFrame) -> DataFrame:
    """Per run: its organisation and each distinct listed event type; runs lacking either drop."""
    pages = parse_pages(responses).where(c("body_valid"))
    org = c("doc.resource.current_organization")
    orgs = (
        pages.where((c("endpoint") == "users/me") & org.isNotNull() & (org != ""))
        .groupBy("run_ts")
        .agg(F.min(org).alias("organization"))
    )
    types = (
        pages.where(c("endpoint") == "event_types")
        .select("run_ts", F.explode("doc.collection").alias("listed"))
        .select("run_ts", F.get_json_object("listed", "$.uri").alias("event_type"))
        .where(c("event_type").isNotNull() & (c("event_type") != ""))
        .distinct()
    )
    return orgs.join(types, "run_ts").select("run_ts", "organization", "event_type")


def _text(field: Column, default: str) -> Column:
    return F.coalesce(field, F.lit(default))


def flatten_all_runs(responses: DataFrame) -> DataFrame:
    """Calls of every run: one row per event element of each listed event type's pages.

    Keeps ``run_ts``. Repeats across pages and re-landed pages all count;
    absent or null status and email become 'N/A', other absent fields ''.
    """
    listed = extract_event_types(responses).select("run_ts", "event_type")
    pages = parse_pages(responses).where(
        (c("endpoint") == "scheduled_events") & c("body_valid")
    )
    pages = pages.join(listed, ["run_ts", "event_type"], "left_semi")
    elements = pages.select("run_ts", F.explode("doc.collection").alias("element"))
    events = elements.select("run_ts", F.from_json("element", EVENT).alias("e"))
    return events.select(
        "run_ts",
        _text(c("e.uri"), "").alias("event_id"),
        _text(c("e.event_type"), "").alias("event_type"),
        _text(c("e.start_time"), "").alias("start_time"),
        _text(c("e.end_time"), "").alias("end_time"),
        _text(c("e.status"), "N/A").alias("status"),
        _text(F.get_json_object("e.location", "$.email"), "N/A").alias("invitee_email"),
    )


def latest_run(responses: DataFrame) -> Column:
    """The greatest run_ts landed, as a scalar subquery."""
    return responses.select(F.max("run_ts")).scalar()


def flatten_scheduled_events(responses: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """The calls of one run (default: the latest run)."""
    run = run_ts if run_ts is not None else latest_run(responses)
    return flatten_all_runs(responses).where(c("run_ts") == run).select(*CALL_COLUMNS)


def completion_columns(total: Column, completed: Column) -> list[Column]:
    return [
        total.cast("bigint").alias("total_scheduled_calls"),
        completed.cast("bigint").alias("completed_calls"),
        F.coalesce(round_half_even_ratio(completed, total, 2, factor=100), F.lit(0.0)).alias(
            "completed_calls_percentage"
        ),
    ]


def booking_completion(calls: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row: total calls, calls exactly 'completed', and their share (half-even, 2 dp; 0 if none)."""
    agg = calls.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count(F.when(c("status") == params.completed_status, 1)).alias("_completed"),
    )
    return agg.select(*completion_columns(c("_total"), c("_completed")))


def booking_feed_metrics(responses: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Per feed run (every distinct run_ts landed, with or without calls): completion metrics."""
    per_run = flatten_all_runs(responses).groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("_total"),
        F.count(F.when(c("status") == params.completed_status, 1)).alias("_completed"),
    )
    runs = responses.select("run_ts").distinct()
    joined = runs.join(per_run, "run_ts", "left")
    return joined.select(
        "run_ts",
        *completion_columns(
            F.coalesce(c("_total"), F.lit(0)), F.coalesce(c("_completed"), F.lit(0))
        ),
    )


EVENT_STATE_COLUMNS = (
    "event_id", "event_type", "start_time", "end_time", "status", "invitee_email",
    "first_seen_run", "last_seen_run", "runs_seen",
)


def event_states(calls_with_run: DataFrame) -> DataFrame:
    """One current row per event over the given runs' calls (see :func:`merge_event_states`)."""
    per_run = (
        calls_with_run.where(c("event_id") != "")
        .groupBy("event_id", "run_ts")
        .agg(*[F.min(x).alias(x) for x in CALL_COLUMNS[1:]])
    )
    fields = [c("run_ts"), *[c(x) for x in CALL_COLUMNS[1:]]]
    return (
        per_run.groupBy("event_id")
        .agg(
            F.max(F.struct(*fields)).alias("_last"),
            F.min("run_ts").alias("first_seen_run"),
            F.count(F.lit(1)).alias("runs_seen"),
        )
        .select(
            "event_id",
            *[c(f"_last.{x}").alias(x) for x in CALL_COLUMNS[1:]],
            "first_seen_run",
            c("_last.run_ts").alias("last_seen_run"),
            c("runs_seen").cast("bigint").alias("runs_seen"),
        )
    )


def merge_event_states(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Combines two event-state tables built from disjoint sets of runs.

    Values come from the side seen in the later run; first and last runs are
    the extremes and runs_seen adds up. The merge is associative and
    commutative, so runs can be merged in any grouping or order.
    """
    both = stored.select(*EVENT_STATE_COLUMNS).unionByName(new.select(*EVENT_STATE_COLUMNS))
    fields = [c("last_seen_run"), *[c(x) for x in CALL_COLUMNS[1:]]]
    return (
        both.groupBy("event_id")
        .agg(
            F.max(F.struct(*fields)).alias("_last"),
            F.min("first_seen_run").alias("first_seen_run"),
            F.sum("runs_seen").alias("runs_seen"),
        )
        .select(
            "event_id",
            *[c(f"_last.{x}").alias(x) for x in CALL_COLUMNS[1:]],
            "first_seen_run",
            c("_last.last_seen_run").alias("last_seen_run"),
            c("runs_seen").cast("bigint").alias("runs_seen"),
        )
    )


def event_type_completion(events: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Per event type over distinct events at their latest status: events, completed, canceled, %."""
    agg = events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(c("status") == params.completed_status, 1)).alias("completed"),
        F.count(F.when(c("status") == "canceled", 1)).alias("canceled"),
    )
    return agg.select(
        "event_type",
        c("events").cast("bigint").alias("events"),
        c("completed").cast("bigint").alias("completed"),
        c("canceled").cast("bigint").alias("canceled"),
        round_half_even_ratio("completed", "events", 2, factor=100).alias("completion_pct"),
    )
