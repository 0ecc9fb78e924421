"""Near-duplicate documents by DartMinHash signatures of weighted word shingles.

A text is its runs of five words, each weighted by how often it occurs. Every
unit of weight is a region at which darts are thrown: hashes that depend on the
region alone give it a random series of darts with growing distances. Darts
beyond a distance, chosen by the text's total weight, are never made, so a
signature costs about as much for a long text as for a short one. Each dart
belongs to one coordinate, which keeps its nearest. Two texts agree in a
coordinate with a probability equal to their weighted Jaccard similarity.

Texts that agree in all coordinates of a band meet in a bucket. In the first few
bands each text is compared with the first of its bucket alone, which joins most
copies into classes. Buckets that still hold several classes are then settled:
whole texts of different classes are compared until they are joined or found to
differ. That happens inside tasks, so only links are ever written down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefare.llm.cells import in_cells
from tablefare.llm.components import component_ids
from tablefare.llm.shingles import counted, mix, run_hashes, word_hashes

WORDS = 5
BANDS, ROWS = 32, 6
#: Bands that are compared first.
FIRST_BANDS = 4
#: Rows of open buckets dealt to a task.
DEAL = 2000
SIMILARITY = 0.8
#: Texts, or pairs of them, turned into Python objects at once.
TEXTS = 1000
SIGNED = pa.schema({"doc_id": pa.int64(), "words": pa.binary(), "keys": pa.list_(pa.int64())})
UNITS = pa.schema({"doc_id": pa.int64(), "units": pa.binary()})
LINKS = pa.schema({"low": pa.int64(), "high": pa.int64()})
_COORDINATES = np.uint64(BANDS * ROWS)


def signature(units: np.ndarray) -> np.ndarray:
    """The nearest dart of each coordinate for a text of these units of weight, one at least."""
    size = int(_COORDINATES)
    reach = size * (np.log(size) + 2) / len(units)
    while True:
        sent = int(reach + 3 * np.sqrt(reach) + 2)
        left, far, darts, distance = units, np.zeros(len(units)), [], []
        serial = 0
        while len(left):
            # The next darts of all regions that have not passed the reach yet.
            n = np.arange(serial, serial + sent, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
            dart = mix(left[:, None] + n[None, :] + np.uint64(1))
            step = -np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            at = far[:, None] + np.cumsum(step, axis=1)
            near = at < reach
            darts.append(dart[near])
            distance.append(at[near])
            more = near[:, -1]
            left, far, serial = left[more], at[more, -1], serial + sent
        dart, order = mix(np.concatenate(darts)), np.argsort(np.concatenate(distance))[::-1]
        dart = dart[order]
        found = np.zeros(size, np.uint64)
        filled = np.zeros(size, bool)
        coordinate = (dart % _COORDINATES).astype(np.int64)
        found[coordinate] = dart  # the nearest comes last and stays
        filled[coordinate] = True
        if filled.all():
            return found
        reach *= 2


def band_keys(found: np.ndarray) -> np.ndarray:
    """One signed 64-bit key per band of a signature."""
    bands = found.reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = mix(key) + bands[:, i]
    return mix(key).view(np.int64)


def _words(text: str) -> np.ndarray:
    """The hashes of the words of ``text``; signs without any word count as one."""
    words = word_hashes(text)
    if not len(words) and (signs := text.strip()):
        words = np.frombuffer(hashlib.md5(signs.encode("utf-8", "replace")).digest(), "<u8", 1)
    return words


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS):
            yield batch.slice(start, TEXTS).to_pandas()


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _in_slices(batches):
        rows = []
        for key, text in batch.itertuples(index=False):
            words = _words(text)
            if len(words):
                keys = band_keys(signature(counted(run_hashes(words, WORDS))))
                rows.append((key, hashlib.md5(words.tobytes()).digest(), keys))
        yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=SIGNED.names), SIGNED, preserve_index=False)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _in_slices(batches):
        units = [
            np.sort(counted(run_hashes(_words(t), WORDS)).astype(np.uint32)).tobytes()
            for t in batch["text"]
        ]
        found = pd.DataFrame({"doc_id": batch["doc_id"], "units": units})
        yield pa.RecordBatch.from_pandas(found, UNITS, preserve_index=False)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose whole texts are similar enough."""
    for batch in _in_slices(batches):
        keep = []
        for a, b in zip(batch["units_low"], batch["units_high"], strict=True):
            a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
            shared = 0
            if min(len(a), len(b)) >= SIMILARITY * max(len(a), len(b)):
                shared = len(np.intersect1d(a, b))
            keep.append(shared >= SIMILARITY * (len(a) + len(b) - shared))
        similar = batch.loc[np.array(keep, bool), LINKS.names]
        yield pa.RecordBatch.from_pandas(similar, LINKS, preserve_index=False)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id, class_id, kept.

    Documents whose texts are alike in 0.8 or more of their weighted five-word
    runs are linked, and a class is all that links reach; ``class_id`` is its
    smallest doc_id, and that document is ``kept``. Case and punctuation do not
    count. Texts of fewer than five words are alike if all words are, and texts
    of signs alone if they are equal. Documents without text or doc_id stand
    alone (a null class_id if they lack an id). Rows that share a doc_id count as
    one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    usable = docs.where("doc_id is not null and text is not null")
    signed = usable.mapInArrow(_signed, "doc_id long, words binary, keys array<long>").checkpoint()
    # Equal texts have equal keys: one of them stands for all.
    texts = signed.groupBy("words").agg(F.min("doc_id").alias("first"), F.first("keys").alias("keys"))
    buckets = texts.select(F.posexplode("keys").alias("band", "key"), F.col("first").alias("member"))
    shared = buckets.groupBy("key").agg(F.min("member").alias("low"), F.max("member").alias("high"))
    shared = shared.where("low < high").checkpoint()
    buckets = buckets.join(shared, "key").checkpoint()
    wanted = buckets.select(F.col("member").alias("doc_id")).distinct()
    units = (
        usable.join(wanted, "doc_id", "left_semi")
        .mapInArrow(_units, "doc_id long, units binary")
        .dropDuplicates(["doc_id"])
        .checkpoint()
    )

    pairs = buckets.where((F.col("band") < FIRST_BANDS) & (F.col("low") < F.col("member")))
    found = _compare(pairs.select("low", F.col("member").alias("high")).distinct(), units)
    found = found.checkpoint()
    classes = component_ids(found)
    rest = _mixed(buckets.select("band", "key", "member"), classes)
    rest = rest.join(texts.select(F.col("first").alias("member"), "keys"), "member")
    rest = rest.join(units.withColumnRenamed("doc_id", "member"), "member").checkpoint()
    deal = F.pmod(F.xxhash64("key", "low", "high"), F.lit(1 + rest.count() // DEAL))
    more = in_cells(rest, ["key"], "member").groupBy(deal.alias("deal"))
    found = found.union(more.applyInPandas(_settled, "low long, high long")).checkpoint()
    classes = component_ids(found)

    member = signed.join(texts.select("words", "first"), "words").select("doc_id", "first").distinct()
    of = member.join(classes, member["first"] == classes["id"], "left").select(
        "doc_id", F.coalesce("component", "first").alias("class_id")
    )
    of = of.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    return docs.select("doc_id").join(of, "doc_id", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce(F.col("class_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _settled(deal: pd.DataFrame) -> pd.DataFrame:
    """Links that join the classes of each cell as far as its texts are similar."""
    links = []
    for _, cell in deal.groupby(["key", "low", "high"], sort=False):
        if cell["class"].nunique() > 1:
            links += _joined(cell)
    return pd.DataFrame(links, columns=["low", "high"], dtype="int64")


def _joined(cell: pd.DataFrame) -> Iterator[tuple[int, int]]:
    member, band = cell["member"].to_numpy(), int(cell["band"].iloc[0])
    earlier = np.stack(cell["keys"].to_numpy())[:, :band]
    across = cell["low"].iloc[0] != cell["high"].iloc[0]
    own, of = cell["own"].to_numpy(), np.unique(cell["class"], return_inverse=True)[1]
    parts = [np.frombuffer(u, np.uint32) for u in cell["units"]]
    size = np.array([len(p) for p in parts])
    known, unit = np.unique(np.concatenate(parts), return_inverse=True)
    start = np.r_[0, size.cumsum()[:-1]]
    for i in range(len(member) - 1):
        # A pair that met in an earlier band has been compared there.
        other = (of != of[i]) & (np.arange(len(of)) > i) & ~(earlier == earlier[i]).any(axis=1)
        if across:
            other &= own != own[i]
        if other.any():
            has = np.zeros(len(known), np.int32)
            has[unit[start[i] : start[i] + size[i]]] = 1
            shared = np.add.reduceat(has[unit], start)
            alike = other & (shared >= SIMILARITY * (size + size[i] - shared))
            for j in np.flatnonzero(alike):
                if of[j] != of[i]:
                    yield member[i], member[j]
                    of[of == of[j]] = of[i]


def _mixed(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members, with their class, of buckets that hold several classes."""
    members = members.join(classes, members["member"] == classes["id"], "left").select(
        "band", "key", "member", F.coalesce("component", "member").alias("class")
    )
    kinds = members.groupBy("key").agg(F.min("class").alias("a"), F.max("class").alias("b"))
    return members.join(kinds.where("a < b").select("key").checkpoint(), "key").checkpoint()


def _compare(pairs: DataFrame, units: DataFrame) -> DataFrame:
    low = units.select(F.col("doc_id").alias("low"), F.col("units").alias("units_low"))
    high = units.select(F.col("doc_id").alias("high"), F.col("units").alias("units_high"))
    both = pairs.join(low, "low").join(high, "high").select("low", "high", "units_low", "units_high")
    return both.mapInArrow(_similar, "low long, high long")
