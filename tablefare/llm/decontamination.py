"""Finds test items in training text, copied word for word or edited.

Runs of three words are the seeds. How often each seed of a test item occurs in
the corpus is counted first. Seeds that never do are dropped, and of every few
neighbouring ones that are left only the rarest is kept. A shared rare seed brings a stretch of training text and an
item together, and a Smith-Waterman alignment of their words decides: it follows
a copy through replaced, added and missing words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablefare.llm.shingles import run_hashes, word_hashes
from tablefare.sources.workspace import stored

SEED_WORDS = 3
#: Neighbouring seeds of which the rarest is kept.
NEIGHBOURS = 2
#: Longer items are looked for in parts of this many words.
PART_WORDS = 128
#: An alignment needs this share of a part's words in matches less edits, and so many of them.
SIMILARITY, LEAST_SCORE = 0.3, 8
#: Bits of the filter that tasks hold to skip other runs; its size does not depend on the data.
FILTER_BITS = 2**23
#: Cells aligned at once.
CELLS = 2_000_000


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each item's parts with their words and seeds."""
    for batch in batches:
        rows = []
        for key, text in batch.itertuples(index=False):
            words = word_hashes(text)
            for at in range(0, len(words), PART_WORDS):
                part = words[max(0, min(at, len(words) - PART_WORDS)) : at + PART_WORDS]
                if len(part) >= SEED_WORDS:
                    seeds = run_hashes(part, SEED_WORDS).view(np.int64)
                    rows.append((key, part.astype("<u4").tobytes(), seeds))
        found = pd.DataFrame(rows, columns=["item_id", "item_words", "seeds"])
        yield found.astype({"item_id": "Int64"})


def _filter(seeds: DataFrame) -> np.ndarray:
    """One flag per value of a seed's last bits."""
    flags = np.zeros(FILTER_BITS, bool)
    last = seeds.select(F.col("seed").bitwiseAND(FILTER_BITS - 1).cast("int").alias("at"))
    flags[last.distinct().toPandas()["at"].to_numpy(np.int64)] = True
    return np.packbits(flags)


def _hits(seeds: np.ndarray, flags: np.ndarray) -> np.ndarray:
    at = seeds & np.uint64(FILTER_BITS - 1)
    byte = flags[(at >> np.uint64(3)).astype(np.int64)]
    return np.flatnonzero((byte >> (7 - (at & np.uint64(7)).astype(np.uint8))) & 1)


def _count(flags: np.ndarray):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in batch["text"]:
                seeds = run_hashes(word_hashes(text), SEED_WORDS)
                found.append(seeds[_hits(seeds, flags)])
            seed, times = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"seed": seed.view(np.int64), "times": times})

    return count


def _stretches(flags: np.ndarray):
    """The words around every hit: its block of the text and the blocks next to it."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in batch.itertuples(index=False):
                words = word_hashes(text)
                seeds = run_hashes(words, SEED_WORDS)
                hits = _hits(seeds, flags)
                block = hits // PART_WORDS
                for b in np.unique(block).tolist():
                    start = max(0, (b - 1) * PART_WORDS)
                    near = words[start : (b + 2) * PART_WORDS].astype("<u4").tobytes()
                    own = np.unique(seeds[hits[block == b]]).view(np.int64)
                    rows.append((key, start, near, own))
            found = pd.DataFrame(rows, columns=["doc_id", "first_word", "words", "seeds"])
            yield found.astype({"doc_id": "Int64"})

    return cut


def align(items: list[np.ndarray], texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each item with its text: score and the text's word it ends at.

    A matching word counts 1; a replaced, added or missing one counts -1.
    """
    wide, long = max(map(len, texts)), max(map(len, items))
    text = np.full((len(texts), wide), -1, np.int64)
    item = np.full((len(items), long), -2, np.int64)
    for i, (a, b) in enumerate(zip(items, texts, strict=True)):
        item[i, : len(a)], text[i, : len(b)] = a, b
    place = np.arange(wide + 1, dtype=np.int32)
    score = np.zeros((len(texts), wide + 1), np.int32)
    best, end = np.zeros(len(texts), np.int32), np.zeros(len(texts), np.int64)
    for i in range(long):
        step = np.where(item[:, i, None] == text, np.int32(1), np.int32(-1))
        score[:, 1:] = np.maximum(np.maximum(score[:, :-1] + step, score[:, 1:] - 1), 0)
        score = np.maximum.accumulate(score + place, axis=1) - place
        top = score.argmax(axis=1)
        value = score[np.arange(len(texts)), top]
        end = np.where(value > best, top - 1, end)
        best = np.maximum(best, value)
    return best, end


def _aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        items = [np.frombuffer(x, "<u4") for x in batch["item_words"]]
        texts = [np.frombuffer(x, "<u4") for x in batch["words"]]
        step = max(1, CELLS // (3 * PART_WORDS))
        for at in range(0, len(items), step):
            now = slice(at, at + step)
            score, end = align(items[now], texts[now])
            size = np.array([len(x) for x in items[now]])
            rows = batch.iloc[now][["doc_id", "item_id", "first_word"]].assign(
                similarity=score / size, last_word=end
            )
            rows["last_word"] += rows.pop("first_word")
            least = np.maximum(SIMILARITY * size, np.minimum(size, LEAST_SCORE))
            yield rows[score >= least].astype({"doc_id": "Int64", "item_id": "Int64"})


def find_test_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Each document of ``docs`` (doc_id, text) with each of ``items`` (item_id, text) it holds.

    Returns doc_id, item_id, similarity (matching words less edits, as a share of
    the item's) and last_word, the word of the text at which the best copy ends.
    Case and punctuation do not count. Missing and empty texts match nothing, and
    neither do items of fewer than three words. Rows that share an id give one
    row; missing ids come back as null.
    """
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), "text")
    parts = items.where("text is not null").select(F.col("item_id").cast("long"), "text")
    schema = "item_id long, item_words binary, seeds array<long>"
    parts = parts.mapInPandas(_parts, schema).distinct()
    parts = stored(parts.withColumn("part", F.monotonically_increasing_id()), "item-parts")
    seeds = parts.select("part", F.posexplode("seeds").alias("place", "seed"))
    counts = texts.select("text").mapInPandas(_count(_filter(seeds)), "seed long, times long")
    counts = counts.groupBy("seed").agg(F.sum("times").alias("times"))
    counted = seeds.join(counts, "seed")
    # By place, not by row: a seed gives way only to one right beside it.
    near = Window.partitionBy("part").orderBy("place").rangeBetween(0, NEIGHBOURS - 1)
    rarest = F.min(F.struct("times", "place", "seed")).over(near)["seed"]
    rare = stored(counted.select("part", rarest.alias("seed")).distinct(), "rare-seeds")

    schema = "doc_id long, first_word long, words binary, seeds array<long>"
    found = texts.mapInPandas(_stretches(_filter(rare)), schema)
    found = stored(found.withColumn("stretch", F.monotonically_increasing_id()), "stretches")
    meeting = found.select("stretch", F.explode("seeds").alias("seed")).join(rare, "seed")
    pairs = meeting.select("stretch", "part").distinct()
    both = pairs.join(found.drop("seeds"), "stretch").join(parts.drop("seeds"), "part")
    schema = "doc_id long, item_id long, similarity double, last_word long"
    aligned = both.select("doc_id", "item_id", "first_word", "words", "item_words")
    best = F.max(F.struct("similarity", "last_word")).alias("best")
    return (
        aligned.mapInPandas(_aligned, schema)
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.*")
    )
