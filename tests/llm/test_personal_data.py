"""Personal data in texts, against the plain patterns of each kind."""

from __future__ import annotations

import random
import re

from tablefare.llm.personal_data import find_personal_data, is_iban, is_luhn

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def _counts(kind: str, match: str) -> bool:
    digits = [int(d) for d in re.sub("[^0-9]", "", match)]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _plain(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, m.start(), m.end())
        for kind, pattern in PLAIN.items()
        for m in re.finditer(pattern, text or "")
        if _counts(kind, m.group())
    ]


def _spans(spark, texts: list[str | None]) -> list[list[tuple[str, int, int, float]]]:
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_personal_data(table).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    return [[tuple(s) for s in r.spans] for r in rows]


def test_certain_kinds_match_their_plain_patterns(spark):
    # Random text made up for the test, from pieces that nearly form addresses and numbers.
    rng = random.Random(3)
    pieces = [*"0123456789", *"..--  ()++@@aZ_%é😀\n", "4111 1111 1111 1111", "10.0.0.255", "+49 30 1234567", "a@b.c"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(3000)]
    texts += [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "0000255.1.1.1", "256.1.1.1", "4111-1111-1111-1111-0"]
    for text, spans in zip(texts, _spans(spark, texts), strict=True):
        assert [s[:3] for s in spans if s[0] in PLAIN] == _plain(text), text


def test_long_texts_take_time_in_proportion(spark):
    # Made-up runs that make a plain pattern try every position anew.
    texts = ["a." * 1_000_000, "1" * 1_000_000, "+1" + " " * 1_000_000, "1 " * 500_000, "a@b.c " * 20_000]
    found = _spans(spark, texts)
    assert [len(spans) for spans in found] == [0, 0, 0, 0, 20_000]
    assert found[4][-1][1:3] == (119_994, 119_999)


def test_context_and_checksums_decide_the_other_kinds(spark):
    # Invented numbers in the published example formats.
    texts = [
        "Call me: 555-867-5309",
        "Part 555-867-5309",
        "My SSN is 078-05-1120.",
        "Item 078-05-1120.",
        "Pay to DE89 3704 0044 0532 0130 00 today",
        "Pay to DE88 3704 0044 0532 0130 00 today",
        "GB82WEST12345698765432",
        "My card: 4111111111111111",
        "Code 4111111111111111",
    ]
    found = _spans(spark, texts)
    assert [[s[0] for s in spans] for spans in found] == [
        ["local_phone"], [], ["social_security"], [], ["iban"], [], ["iban"], ["card"], ["card"],
    ]
    assert texts[4][slice(*found[4][0][1:3])] == "DE89 3704 0044 0532 0130 00"
    assert found[7][0][3] > found[8][0][3]


def test_checksums(spark):
    table = spark.createDataFrame([("79927398713", "FR14 2004 1010 0505 0001 3M02 606")], "card string, iban string")
    assert table.select(is_luhn(table.card), is_iban(table.iban)).first() == (True, True)
    assert find_personal_data(table.selectExpr("1 doc_id", "card text").where("false")).count() == 0
