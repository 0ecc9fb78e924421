"""Finds personal data in texts: patterns propose, checksums confirm, nearby words adjust the score.

Everything runs as DataFrame expressions. The patterns never try a position twice
in a long run of letters or digits, so the work grows with the length of a text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a match that are searched for context words.
BEFORE, AFTER = 40, 20
#: What a context word adds to the score, and the least score that counts.
CONTEXT, ENOUGH = 0.3, 0.5


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def is_luhn(number: Column) -> Column:
    """Whether the digits of ``number`` pass the Luhn check."""
    digit = F.split(F.reverse(_digits(number)), "")
    # Every second digit from the right counts double, less 9 if that has two digits.
    counted = F.transform(
        F.filter(digit, lambda d: d != ""),
        lambda d, i: F.when(i % 2 == 0, d).otherwise(F.translate(d, "0123456789", "0246813579")).cast("int"),
    )
    return F.aggregate(counted, F.lit(0), lambda total, d: total + d) % 10 == 0


def is_iban(account: Column) -> Column:
    """Whether ``account`` leaves 1 when divided by 97, as an international account number does."""
    plain = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def next_rest(rest: Column, sign: Column) -> Column:
        value = F.conv(sign, 36, 10).cast("int")
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    signs = F.filter(F.split(turned, ""), lambda s: s != "")
    return F.aggregate(signs, F.lit(0), next_rest) == 1


def is_ip(address: Column) -> Column:
    """Whether no part of ``address`` is above 255."""
    part = "0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)"
    return address.rlike(rf"^{part}(\.{part}){{3}}$")


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, a sign without which it can't occur, and its score."""

    name: str
    pattern: str
    sign: str
    score: float
    words: str
    valid: Callable[[Column], Column] | None = None


_LOCAL = "A-Za-z0-9._%+-"
_HOST = "[A-Za-z0-9-]++"
_BREAK = "[ ().-]"

#: Kinds that count without context. A match may start where a run of its signs does, or where
#: the match before it ended.
CERTAIN = [
    Kind("email", rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@{_HOST}(?:\.{_HOST})++", "@", 0.8, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", 0.6, r"\bip\b|address|host|server|login", is_ip),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
        "",
        0.7,
        "card|visa|credit|karte|carte|tarjeta",
        is_luhn,
    ),
    Kind(
        "phone",
        rf"\+[0-9](?:{_BREAK}*+[0-9]){{7,14}}+(?!{_BREAK}*+[0-9])",
        "+",
        0.7,
        "phone|call|tel|mobil|fax",
    ),
]
#: Kinds that need a checksum or a word nearby.
LIKELY = [
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        "",
        0.7,
        "iban|account|konto|compte|cuenta",
        is_iban,
    ),
    Kind(
        "local_phone",
        rf"(?<![0-9+.-])(?<!\+[0-9]{{1,3}}{_BREAK}{{1,2}})(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}(?![0-9])",
        "",
        0.3,
        "phone|call|tel|mobil|fax",
    ),
    Kind(
        "social_security",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "-",
        0.3,
        r"\bssn\b|social security",
    ),
]


def _running_sums(sizes: Column) -> Column:
    """The sum of each number of an array and all before it, by doubling the reach of the sums."""
    steps = F.transform(F.sequence(F.lit(0), F.lit(30)), lambda k: F.call_function("shiftleft", F.lit(1), k))
    return F.aggregate(
        F.filter(steps, lambda step: step < F.size(sizes)),
        sizes,
        lambda sums, step: F.transform(
            sums, lambda x, i: x + F.when(i >= step, F.get(sums, i - step)).otherwise(F.lit(0).cast("long"))
        ),
    )


def _spans(kind: Kind, gaps: Column, matches: Column) -> Column:
    """The confirmed ``matches`` of a kind; ``gaps`` are the texts between them."""
    sizes = F.transform(matches, lambda m, i: (F.length(F.get(gaps, i)) + F.length(m)).cast("long"))

    def span(place: Column, i: Column) -> Column:
        near = F.concat_ws(
            "\n", F.substring(F.get(gaps, i), -BEFORE, BEFORE), F.substring(F.get(gaps, i + 1), 1, AFTER)
        )
        more = F.when(near.rlike(f"(?i){kind.words}"), CONTEXT).otherwise(0.0)
        match = place["match"]
        return F.struct(
            F.lit(kind.name).alias("kind"),
            (place["end"] - F.length(match)).alias("start"),
            place["end"].alias("end"),
            F.least(F.lit(kind.score) + more, F.lit(1.0)).alias("score"),
            (kind.valid(match) if kind.valid else F.lit(True)).alias("valid"),
        )

    places = F.arrays_zip(matches.alias("match"), _running_sums(sizes).alias("end"))
    found = F.filter(F.transform(places, span), lambda s: s["valid"] & (s["score"] >= ENOUGH))
    return F.transform(found, lambda s: s.dropFields("valid"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id and its ``spans`` of personal data.

    A span has a kind, its start and end (exclusive) in characters, and a score up
    to 1. Emails, IP addresses, payment cards of 16 to 19 digits and international
    phone numbers always count; account numbers need their checksum, and local
    phone and social security numbers a word nearby that says what they are. Spans
    come by kind, in the order of ``CERTAIN`` and ``LIKELY``, then by place; those of
    different kinds may overlap. A missing or empty text has none.
    """
    kinds = CERTAIN + LIKELY
    text = F.col("text")
    cut = []
    for kind in kinds:
        possible = text.contains(kind.sign) & text.rlike(kind.pattern)
        found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
        cut.append(F.when(possible, F.split(text, kind.pattern, -1)).alias(f"gaps_{kind.name}"))
        cut.append(F.when(possible, found).alias(f"matches_{kind.name}"))
    spans = [_spans(k, F.col(f"gaps_{k.name}"), F.col(f"matches_{k.name}")) for k in kinds]
    nothing = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    spans = F.concat(*[F.coalesce(s, nothing) for s in spans])
    return docs.select("doc_id", "text").select("doc_id", *cut).select("doc_id", spans.alias("spans"))
