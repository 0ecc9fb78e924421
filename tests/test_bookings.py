"""Booking feed cases: defaults, failed and empty pages, completion rounding, event store."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tablefare.operators import bookings
from tablefare.plans import booking_feed
from tablefare.schemas import API_RESPONSES

RUN = dt.datetime(2024, 1, 1, 6, 0)
ET = "https://api.example/event_types/A"


def _responses(spark, pages, run=RUN, start_id=1, org="https://api.example/org/1"):
    # Made-up API payloads for the test.
    rows = [(start_id, run, "users/me", None, 200,
             json.dumps({"resource": {"current_organization": org}})),
            (start_id + 1, run, "event_types", None, 200,
             json.dumps({"collection": [{"uri": ET, "active": True}]}))]
    for i, (etype, status, body) in enumerate(pages):
        rows.append((start_id + 2 + i, run, "scheduled_events", etype, status, body))
    return spark.createDataFrame(rows, API_RESPONSES)


def _events(*events):
    return json.dumps({"collection": list(events)})


def test_defaults_and_statuses(spark):
    body = _events(
        {"uri": "e1", "event_type": ET, "status": "completed", "location": {"email": "a@x"}},
        {"uri": "e2", "event_type": ET, "status": "Completed", "location": None},
        {"uri": "e3", "event_type": ET, "location": {"type": "video"}},
    )
    responses = _responses(spark, [(ET, 200, body)])
    calls = bookings.flatten_scheduled_events(responses).orderBy("event_id").collect()
    assert [c["status"] for c in calls] == ["completed", "Completed", "N/A"]
    assert [c["invitee_email"] for c in calls] == ["a@x", "N/A", "N/A"]
    assert calls[2]["start_time"] == ""
    m = bookings.booking_completion(bookings.flatten_scheduled_events(responses)).first()
    assert (m[0], m[1], m[2]) == (3, 1, 33.33)


def test_failed_empty_truncated_and_unlisted_pages_give_nothing(spark):
    ok = _events({"uri": "e1", "event_type": ET, "status": "completed"})
    responses = _responses(spark, [
        (ET, 500, '{"title":"error"}'),
        (ET, 200, _events()),
        (ET, 200, ok[:-5]),
        ("https://api.example/event_types/UNLISTED", 200, ok),
    ])
    assert bookings.flatten_scheduled_events(responses).count() == 0
    metrics = bookings.booking_feed_metrics(responses).first()
    assert (metrics["total_scheduled_calls"], metrics["completed_calls"],
            metrics["completed_calls_percentage"]) == (0, 0, 0.0)


def test_half_even_completion(spark):
    events = [{"uri": f"e{i}", "event_type": ET, "status": "completed" if i == 0 else "active"}
              for i in range(800)]
    responses = _responses(spark, [(ET, 200, _events(*events))])
    assert bookings.booking_feed_metrics(responses).first()["completed_calls_percentage"] == 0.12


def test_event_store_merges_runs_idempotently(spark, tmp_path):
    run2 = RUN + dt.timedelta(days=7)
    first = _responses(spark, [(ET, 200, _events({"uri": "e1", "event_type": ET, "status": "active"}))])
    second = _responses(spark, [(ET, 200, _events({"uri": "e1", "event_type": ET, "status": "completed"},
                                                  {"uri": "e2", "event_type": ET, "status": "canceled"}))],
                        run=run2, start_id=100)
    store = str(tmp_path / "store")
    booking_feed.merge_runs(spark, store, bookings.flatten_all_runs(second))
    booking_feed.merge_runs(spark, store, bookings.flatten_all_runs(first))
    again = booking_feed.merge_runs(spark, store, bookings.flatten_all_runs(first))
    got = {r["event_id"]: (r["status"], r["runs_seen"], r["first_seen_run"], r["last_seen_run"])
           for r in again.collect()}
    assert got["e1"] == ("completed", 2, RUN, run2)
    assert got["e2"] == ("canceled", 1, run2, run2)
    at_once = bookings.event_states(bookings.flatten_all_runs(first.unionByName(second)))
    assert sorted(map(tuple, at_once.collect())) == sorted(map(tuple, again.collect()))


def test_one_odd_field_does_not_void_its_page(spark):
    # Made-up pages: text for an object, a number for an event, and text behind the object.
    odd = '{"collection":[{"uri":"u1","location":"room 5"},{"uri":"u2","location":{"email":"e@x"}},5],"resource":"x"}'
    rows = [(1, odd), (2, '{"collection":[]} xyz'), (3, '{"collection":[{"uri":"u1"}')]
    pages = spark.createDataFrame(rows, "response_id long, body string").selectExpr(
        "response_id", "timestamp'2023-01-02' run_ts", "'scheduled_events' endpoint",
        "'t' event_type", "200 http_status", "body",
    )
    got = bookings.scan_json_pages(pages).orderBy("response_id").collect()
    assert [(r["body_valid"], r["collection_size"]) for r in got] == [(True, 3), (False, None), (False, None)]
    listing = pages.where("response_id = 1").selectExpr(
        "response_id", "run_ts", "'event_types' endpoint", "null event_type", "200 http_status",
        """'{"collection":[{"uri":"t"}]}' body""",
    )
    user = listing.withColumns({"endpoint": F.lit("users/me"), "body": F.lit('{"resource":{"current_organization":"o"}}')})
    calls = bookings.flatten_all_runs(pages.union(listing).union(user)).collect()
    assert sorted((r["event_id"], r["invitee_email"]) for r in calls) == [("", "N/A"), ("u1", "N/A"), ("u2", "e@x")]


def test_only_whole_json_objects_are_valid(spark):
    # Bodies made up for the test; the later ones are damaged on purpose.
    good = ['{}', ' {"collection":[],"a":1,"a":2} ', '{"a":{"b":[1,{"c":null}],"b":"x"}}']
    bad = ['{"a":1', '{"a":1}x', '{} , {}', '{}} , {"x": {}', "{'a':1}", '{"a":NaN}', "[]", "1", "", "{}], [{}", None]
    table = spark.createDataFrame([(text,) for text in good + bad], "body string")
    found = table.select(bookings.is_json_object(table.body)).collect()
    assert [bool(r[0]) for r in found] == [True] * len(good) + [False] * len(bad)
