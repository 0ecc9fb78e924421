"""Removes byte strings that occur more than once in a corpus, by refining suffix buckets.

A suffix array would sort every position by the text that follows it. Only the
first 200 bytes matter here, so positions are put into ever finer buckets until
each bucket holds equal strings, as bucket-pointer refinement does: a bucket's
name for a longer string is made from the names that shorter strings already
have at later offsets (8 bytes, 32 bytes, 200 bytes).

1. Each 200-byte string belongs to the bucket of one 32-byte gram inside it, the
   one with the least hash. Neighbouring positions share that gram, so they stay
   together as a run: about one row for 85 bytes of text.
2. A run alone in its bucket is unique. Runs that are equal as a whole are
   repeated. Both need no further look.
3. What is left, mostly runs at the edges of copied passages, is refined to
   single positions. Crowded buckets are split by the names of their strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefare.sources.workspace import stored

GRAM = 32
#: Positions looked at in one go in a long text.
CHUNK = 1_000_000
#: A run is written as first position * 1024 + number of further positions.
RUN = 1024
#: Different runs of a bucket refined in one task, and positions dealt to one.
CROWD = 4096
DEAL = 500_000

_PLACE = np.uint64(2**24 - 1)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@F.pandas_udf(T.BinaryType())
def _packed(texts: pd.Series) -> pd.Series:
    """Texts as compressed UTF-8: they are shuffled twice, which makes up most of the traffic."""
    press = zstandard.ZstdCompressor(level=3)
    return texts.map(lambda t: press.compress((t or "").encode("utf-8", "replace")))


def _unpacked(packed: bytes) -> bytes:
    return zstandard.decompress(packed)


def _pair(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """A name for each pair of names."""
    first = (first ^ (first >> np.uint64(32))) * _A
    return first ^ ((later ^ (later >> np.uint64(29))) * _B)


def gram_names(data: bytes) -> np.ndarray:
    """The name of the 32-byte gram at each position of ``data``."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    sixteen = _pair(eight[:-8], eight[8:])
    return _pair(sixteen[:-16], sixteen[16:])


def string_names(grams: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The names of the strings of ``length`` bytes at the positions ``at``."""
    name = grams[at]
    for offset in [*range(GRAM, length - GRAM, GRAM), length - GRAM]:
        name = _pair(name, grams[at + offset])
    return name


def runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, name, first and last position of each run of strings in ``data``."""
    grams = gram_names(data)
    rank = (_pair(grams, grams) & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width, least = 1, rank
    while 2 * width <= length - GRAM + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if rest := length - GRAM + 1 - width:
        least = np.minimum(least[:-rest], least[rest:])
    chosen = (least & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    last = np.r_[first[1:], len(chosen)] - 1
    # The strings at both ends overlap, so together they name all bytes of the run.
    ends = _pair(string_names(grams, first, length), string_names(grams, last, length))
    return grams[chosen[first]], ends + (last - first).astype(np.uint64), first, last


def _find_runs(length: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, size = [], 0
            for key, text in batch.itertuples(index=False):
                data = text.encode("utf-8", "replace")
                for at in range(0, len(data) - length + 1, CHUNK):
                    bucket, name, first, last = runs(data[at : at + CHUNK + length - 1], length)
                    place = (first + at) * RUN + (last - first)
                    parts.append((bucket, name, np.full(len(first), key), place))
                    size += len(first)
                    if size > DEAL:
                        yield _table(parts)
                        parts, size = [], 0
            if parts:
                yield _table(parts)

    return find


def _table(parts: list[tuple]) -> pd.DataFrame:
    bucket, name, key, place = (np.concatenate(x) for x in zip(*parts, strict=True))
    return pd.DataFrame(
        {"bucket": bucket.view(np.int64), "name": name.view(np.int64), "key": key, "at": place}
    )


def _spell_out(length: int):
    """Names every single position of the wanted runs of each text."""

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, packed, wanted in batch.itertuples(index=False):
                data = _unpacked(packed)
                for run in wanted:
                    first, more = divmod(run["at"], RUN)
                    grams = gram_names(data[first : first + more + length])
                    names = string_names(grams, np.arange(more + 1), length)
                    share = (names >> np.uint64(33)) % np.uint64(run["shares"])
                    for s in range(run["shares"]):
                        mine = np.flatnonzero(share == s)
                        if len(mine):
                            rows.append(
                                (
                                    run["bucket"] ^ (s * 0x5851F42D),
                                    key,
                                    first,
                                    run["alone"],
                                    mine.astype(np.uint8).tobytes(),
                                    names[mine].tobytes(),
                                )
                            )
                if len(rows) > 20_000:
                    yield from _met_early(pd.DataFrame(rows, columns=_SPELLED))
                    rows = []
            if rows:
                yield from _met_early(pd.DataFrame(rows, columns=_SPELLED))

    return spell


#: A row without names is a place (``first``) whose string is known to stand elsewhere too.
_SPELLED = ["bucket", "key", "first", "alone", "offsets", "names"]


def _met_early(spelled: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Settles the strings that stand in ``spelled`` several times.

    Only the first place of each goes on to meet those of other tasks, so that a string
    that very many texts share does not fill the task where its places meet.
    """
    names = np.frombuffer(b"".join(spelled["names"]), "<u8")
    twice, again = _repeated(names)
    yield _selected(spelled, names, ~twice)
    yield _selected(spelled, names, twice & ~again).assign(alone=False)
    known = _places(spelled, twice)
    yield pd.DataFrame(
        {"bucket": known["key"], "key": known["key"], "first": known["at"], "alone": True, "offsets": b"", "names": b""}
    )


def _repeated(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which names occur more than once, and which of them occurred before."""
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    twice, again = np.zeros(len(names), bool), np.zeros(len(names), bool)
    twice[order] = np.r_[same, False] | np.r_[False, same]
    again[order[1:]] = same
    return twice, again


def _selected(spelled: pd.DataFrame, names: np.ndarray, chosen: np.ndarray) -> pd.DataFrame:
    """The rows of ``spelled`` with only the ``chosen`` positions."""
    row = np.repeat(np.arange(len(spelled)), spelled["offsets"].str.len())[chosen]
    offsets = np.frombuffer(b"".join(spelled["offsets"]), np.uint8)[chosen]
    names = names[chosen]
    some, begin = np.unique(row, return_index=True)
    spans = [slice(a, b) for a, b in zip(begin, np.r_[begin[1:], len(row)], strict=True)] if len(row) else []
    return spelled.iloc[some].assign(
        offsets=[offsets[s].tobytes() for s in spans], names=[names[s].tobytes() for s in spans]
    )


def _places(spelled: pd.DataFrame, chosen: np.ndarray) -> pd.DataFrame:
    """The ``chosen`` positions of runs that occur once, as runs."""
    sizes = spelled["offsets"].str.len().to_numpy()
    chosen = chosen & np.repeat(spelled["alone"].to_numpy(bool), sizes)
    at = np.repeat(spelled["first"].to_numpy(), sizes)[chosen]
    at = at + np.frombuffer(b"".join(spelled["offsets"]), np.uint8)[chosen]
    key = np.repeat(spelled["key"].to_numpy(), sizes)[chosen]
    if not len(at):
        return pd.DataFrame({"key": key, "at": at})
    start = np.r_[True, (key[1:] != key[:-1]) | (at[1:] != at[:-1] + 1)]
    begin = np.flatnonzero(start)
    return pd.DataFrame(
        {"key": key[begin], "at": at[begin] * RUN + np.diff(np.r_[begin, len(at)]) - 1}
    )


def _meet(group: pd.DataFrame) -> pd.DataFrame:
    """The positions of runs that occur once whose string stands elsewhere too, as runs."""
    settled = group["names"].str.len() == 0
    known = group.loc[settled, ["key", "first"]].set_axis(["key", "at"], axis=1)
    group = group[~settled]
    if group.empty:
        return known
    twice, _ = _repeated(np.frombuffer(b"".join(group["names"]), "<u8"))
    return pd.concat([known, _places(group, twice)])


def repeated_runs(keyed: DataFrame, length: int) -> DataFrame:
    """The places in each text of ``keyed`` (key, text) whose string stands elsewhere too, as runs.

    Returns key and places. Rows that share a key have equal texts, and each place is listed once.
    """
    schema = "bucket long, name long, key long, at long"
    # Listed twice: that takes less than to store the runs, most of which are unique.
    all_runs = keyed.mapInPandas(_find_runs(length), schema)
    # Stored, so that Spark can split a crowded bucket between the tasks of the join.
    several = all_runs.groupBy("bucket").count().where("count > 1").select("bucket")
    several = stored(several, "shared-buckets")
    shared = stored(all_runs.join(several, "bucket"), "shared-runs")
    one = F.min(F.struct("key", "at")).alias("one")
    kinds = shared.groupBy("bucket", "name").agg(F.count(F.lit(1)).alias("times"), one)
    kinds = stored(kinds.select("bucket", "name", "times", "one.*"), "run-kinds")

    whole = kinds.where("times > 1").select("bucket", "name")
    whole = shared.join(whole, ["bucket", "name"]).select("key", "at")

    crowd = kinds.groupBy("bucket").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    shares = (1 + F.floor(F.col("kinds") / CROWD)).cast("int").alias("shares")
    open_runs = kinds.join(crowd, "bucket").select(
        "key", F.struct("bucket", "at", (F.col("times") == 1).alias("alone"), shares).alias("run")
    )
    open_runs = open_runs.groupBy("key").agg(F.collect_list("run").alias("runs"))
    amount = kinds.agg(F.sum(F.col("at") % RUN + 1)).first()[0] or 0
    spelled = (
        keyed.select("key", _packed("text").alias("packed"))
        .join(open_runs, "key")
        .select("key", "packed", "runs")
        .mapInPandas(
            _spell_out(length),
            "bucket long, key long, first long, alone boolean, offsets binary, names binary",
        )
    )
    dealt = F.pmod(F.xxhash64("bucket"), F.lit(1 + amount // DEAL))
    single = spelled.groupBy(dealt.alias("deal")).applyInPandas(_meet, "key long, at long")
    return whole.union(single).groupBy("key").agg(F.collect_set("at").alias("places"))


def cut_repeats(docs: DataFrame, length: int = 200, whole_characters: bool = False) -> DataFrame:
    """Adds kept (binary), n_bytes, n_removed and n_spans to ``docs``, which have a ``text``.

    Removes each UTF-8 byte covered by a string of ``length`` bytes that also
    starts anywhere else in the corpus, the same document included. Strings are
    judged on the input and never cross documents; every occurrence goes, the
    first one too. ``n_spans`` counts the maximal runs of removed bytes. A missing
    text counts as empty. With ``whole_characters`` a character stays if only some
    of its bytes are covered, so ``kept`` is valid UTF-8. Columns of ``docs`` with
    the four names are replaced. ``length`` is 64 to 255.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    columns = docs.columns
    # A document is known by a hash of its id and text; equal rows have equal results.
    key = F.xxhash64(*[c for c in ("doc_id", "text") if c in columns]).alias("__key")
    keyed = docs.where(F.octet_length("text") >= length).select(key.alias("key"), "text")
    found = repeated_runs(keyed, length).toDF("__found", "__runs")

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = []
        for packed, at in zip(texts, places, strict=True):
            data = _unpacked(packed)
            if at is None or not len(at):
                rows.append((data, len(data), 0, 0))
                continue
            first, more = np.divmod(np.sort(np.asarray(at, np.int64)), RUN)
            end = np.maximum.accumulate(first + more + length)
            new = np.flatnonzero(np.r_[True, first[1:] > end[:-1]])
            spans = list(zip(first[new].tolist(), end[np.r_[new[1:] - 1, len(end) - 1]].tolist()))
            if whole_characters:
                spans = [_inside(data, a, b) for a, b in spans]
            edges = [0, *(x for span in spans for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((kept, len(data), len(data) - len(kept), len(spans)))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    packed = docs.select("*", key, _packed("text").alias("__packed"))
    joined = packed.join(found, F.col("__key") == F.col("__found"), "left")
    joined = joined.withColumn("__cut", cut("__packed", "__runs"))
    return joined.select(*[F.col(f"`{c}`") for c in columns], "__cut.*")


def _inside(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The span moved inwards to where characters begin."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while end > start and end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end
