"""Vector links, web archives, URL lists and quotation linking on small invented tables."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefare.llm import quotations, similar_vectors, url_lists, warc
from tablefare.llm.storage import open_folder
from tablefare.sources.workspace import fresh_dir


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(30, 16))
    near = [base[i % 5] + rng.normal(size=16) * 0.03 for i in range(60)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate([*base, *near])]
    rows += [(200, rows[3][1], 1), (201, rows[3][1], 1), (202, rows[3][1], None), (203, None, 1)]
    rows += [(204, [0.0] * 16, 1), (205, [float("nan")] * 16, 1), (206, [None] * 16, 1), (207, [], 1)]
    rows += [(None, rows[3][1], 1), (208, [1.0, 2.0], 1), (209, [2.0, 4.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in similar_vectors.similar_vectors(table).collect()}
    assert len(found) == len(rows)
    good = [r for r in rows if r[0] is not None and r[0] not in range(202, 208)]
    links = {
        a[0]: {b[0] for b in good if a[0] != b[0] and a[2] == b[2] and _cosine(a[1], b[1]) >= 0.98} for a in good
    }
    assert {k: found[k].n_links for k in links} == {k: len(v) for k, v in links.items()}
    for k in links:
        reached, new = {k}, {k}
        while new := {x for y in new for x in links[y]} - reached:
            reached |= new
        assert found[k].component_id == min(reached)
    assert all(found[k].n_links == 0 and found[k].kept for k in [*range(202, 208), None])
    assert similar_vectors.similar_vectors(table.where("false")).count() == 0


def _cosine(a, b) -> float:
    return np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) if len(a) == len(b) else 0


def test_archives_round_trip(spark):
    html = ["<p>one</p>", "<p>zwei ü</p>", "<p>one</p>", None, "", "x" * 300_000, "<p>one</p>\r\n\r\nWARC/1.1"]
    rows = [(i, f"http://a.example/{i}?q=ü\r\nX: 1", h) for i, h in enumerate(html)] + [(None, None, "<p>one</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write_archives(pages.repartition(3), fresh_dir(spark, "warc"))
    found = {r.page_id: r for r in warc.read_archives(files).collect()}
    assert len(found) == len(rows)
    for page, _, text in rows:
        data, row = (text or "").encode(), found[page]
        first = {"<p>one</p>": 2, "": 4, None: 4}.get(text, page) if page is not None else None
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if first == page else ("revisit", first))
        assert row.payload == (data if first == page else None)
    assert warc.write_archives(pages.where("false"), fresh_dir(spark, "warc")).count() == 0


def test_damaged_archives_are_refused(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>text</p>")], "page_id long, url string, html string")
    file = warc.write_archives(pages, fresh_dir(spark, "warc")).first()
    system, path = open_folder(file.folder)
    with system.open_input_stream(f"{path}/{file.file}") as stream:
        record = next(warc.read_frames(stream))
    assert warc.parse_record(record)[0] == 1
    for damaged in (record[:-1], record.replace(b"text", b"test"), b"x" + record):  # corrupted for the test
        with pytest.raises(ValueError):
            warc.parse_record(damaged)


def test_captures_meet_the_entries_of_their_day(spark):
    day = dt.date
    changes = [
        ("spam", "example.com", day(2023, 1, 10), True),
        ("spam", "Example.com", day(2023, 3, 5), False),
        ("spam", "example.com", day(2023, 9, 1), True),
        ("adult", "www.example.com/x/", day(2023, 2, 1), True),
        ("spam", None, day(2023, 1, 1), True),
        ("spam", "other.org", None, True),
    ]
    at = lambda *x: dt.datetime(*x, 12)  # noon
    captures = [
        (1, "https://www.example.com/x/page.html?q", at(2023, 1, 9)),
        (2, "https://www.example.com/x/page.html", at(2023, 1, 10)),
        (3, "http://www.example.com:80/x", at(2023, 3, 4)),
        (4, "http://www.example.com/xy", at(2023, 3, 5)),
        (5, "http://example.com", at(2024, 9, 1)),
        (6, "http://notexample.com/", at(2024, 9, 1)),
        (7, None, at(2024, 9, 1)),
        (8, "http://example.com", None),
    ]
    captures = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp")
    changes = spark.createDataFrame(changes, "list_name string, entry string, changed_on date, listed boolean")
    found = {r.page_id: (r.blocked, r.lists) for r in url_lists.judge_captures(captures, changes).collect()}
    listed = {2: ["spam"], 3: ["adult", "spam"], 5: ["spam"]}
    assert found == {k: (k in listed, listed.get(k, [])) for k in range(1, 9)}
    assert url_lists.judge_captures(captures.where("false"), changes).count() == 0


def test_quotations_rebuild_conversations(spark):
    # Made-up mail.
    mails = [
        (1, "a", 1, "Shall we meet?\nTuesday is fine."),
        (1, "b", 2, "On Monday, Ann wrote:\n> Shall we meet?\n> Tuesday is fine.\n\nYes, at noon."),
        (1, "c", 3, "> Yes,  at noon\n>> Tuesday is fine.\nSee you."),
        (1, "d", 4, "> Tuesday is fine.\nI cannot."),
        (1, "e", 5, "> never written\nHello"),
        (2, "f", 6, "> Yes, at noon.\nAnother thread."),
        (1, "g", 7, None),
        (1, None, 8, "> See you.\nNo id."),
        (None, "h", 9, ""),
        (1, "i", 10, "On this the committee wrote two pages:\nall in vain.\nOn Friday Bo wrote:\n\n> See you.\nYes"),
    ]
    table = spark.createDataFrame(mails, "thread long, message_id string, sent_at long, text string")
    rows = quotations.conversations(table).collect()
    found = {r.message_id: (r.conversation_id, r.reply_to, r.depth) for r in rows}
    assert len(rows) == len(mails)
    assert found["b"] == ("a", "a", 1) and found["c"] == ("a", "b", 2) and found["d"] == ("a", "a", 1)
    assert all(found[k] == (k, None, 0) for k in "aefgh")
    texts = {r.message_id: r.text for r in rows}
    assert texts["b"] == "Yes, at noon."
    assert texts["i"].split() == "On this the committee wrote two pages: all in vain. Yes".split()
    order = [r.message_id for r in rows if r.conversation_id == "a"]
    assert order == ["a", "b", "c", "d", "i"]
    assert quotations.conversations(table.where("false")).count() == 0


def test_quotations_meet_the_latest_writer(spark):
    # Made-up mail of few different lines; every mail quotes one line and writes another.
    rng = random.Random(7)
    lines = [f"Common line {i}" for i in range(4)]
    mails = [("m000", 0, lines[0])]
    for i in range(1, 300):
        mails.append((f"m{i:03}", i // 2, f"> {rng.choice(lines)}\n{rng.choice(lines)}"))
    mails += [("parts", 500, lines[1]), ("parts", 501, f"> {lines[1]}\nThe rest")]
    want = {}
    for name, at, text in mails:
        wrote = [(t, k) for k, t, x in mails if t < min(at, 500) and text.startswith(f"> {x.split('\n')[-1]}")]
        want[name] = max(wrote, default=(None, None))[1]
    table = spark.createDataFrame(mails, "message_id string, sent_at long, text string").withColumn("thread", F.lit(None))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that a line spans several blocks
    try:
        rows = quotations.conversations(table).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(rows) == len(mails)
    assert {r.message_id: r.reply_to for r in rows} == want
