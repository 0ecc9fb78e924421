"""Language identification from averaged subword embeddings.

A text's letters are cut into overlapping byte n-grams inside words. Each n-gram
is hashed to a row of an embedding table; the mean row goes through a linear
softmax over the languages. Table and layer are trained by stochastic gradient
descent on a bounded sample of labelled passages. A temperature, fitted on
passages kept out of training, turns scores into probabilities, and the lowest
of them that true passages reach becomes the limit for rejecting a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 2**16
SIZES = (3, 4)
#: Bytes read at once from a long text.
CHUNK = 1_000_000
#: Lower case for ASCII letters, a space for all other ASCII bytes.
LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalpha() or b > 127 else 32 for b in range(128))
LETTERS += bytes(range(128, 256))


def subwords(text: bytes) -> np.ndarray:
    """Hashed n-grams of the words in ``text``; at most one space stands at either end."""
    x = np.frombuffer(b" " + text.translate(LETTERS) + b" ", np.uint8)
    space, value, found = x == 32, x.astype(np.uint32), []
    code, inside = value, np.zeros(len(x), bool)
    for n in range(2, max(SIZES) + 1):
        if len(code) < 2:
            break
        if n > 2:
            inside = inside[:-1] | space[n - 2 : len(x) - 1]
        else:
            inside = inside[:-1]
        code = code[:-1] * np.uint32(0x01000193) + value[n - 1 :]
        if n in SIZES:
            found.append(((code[~inside] * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64))
    return np.concatenate(found) if found else np.empty(0, np.int64)


@dataclass
class LanguageModel:
    """``table`` gives each hashed subword's part of every language's score."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    limit: float = 0.0

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language of the whole text and its probability."""
        data, total, n = text.encode("utf-8", "replace"), np.zeros(len(self.languages)), 0
        for at in range(0, len(data), CHUNK):
            grams = subwords(data[at : at + CHUNK])
            total += self.table[grams].sum(axis=0)
            n += len(grams)
        chance = softmax((total / max(n, 1) + self.bias) / self.temperature)
        best = int(chance.argmax())
        return self.languages[best], float(chance[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def sample_passages(
    docs: DataFrame, per_language: int, windows: int, window_bytes: int
) -> pd.DataFrame:
    """Passages of about ``per_language`` documents of every language, spread over each text."""
    labelled = docs.where("lang is not null and text is not null")
    counts = labelled.groupBy("lang").count().collect()  # one row per language code
    if not counts:
        return pd.DataFrame({"doc_id": [], "lang": [], "passage": []})
    share = F.create_map(
        *(F.lit(x) for r in counts for x in (r["lang"], min(1.0, per_language / r["count"])))
    )
    chosen = labelled.where(
        F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(2**32)) < share[F.col("lang")] * 2**32
    )

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, lang, text in batch.itertuples(index=False):
                data = text.encode("utf-8", "replace")
                last = max(0, len(data) - window_bytes)
                for at in sorted({last * i // max(1, windows - 1) for i in range(windows)}):
                    rows.append((key, lang, data[at : at + window_bytes]))
            yield pd.DataFrame(rows, columns=["doc_id", "lang", "passage"])

    passages = chosen.select("doc_id", "lang", "text").mapInPandas(
        spread, "doc_id long, lang string, passage binary"
    )
    return passages.toPandas().sort_values(["doc_id", "lang", "passage"], ignore_index=True)


def train(
    docs: DataFrame,
    per_language: int = 1500,
    windows: int = 4,
    window_bytes: int = 300,
    size: int = 8,
    epochs: int = 4,
    rate: float = 2.0,
    rejected_share: float = 0.0005,
    highest_limit: float = 0.4,
) -> LanguageModel | None:
    """Learns from ``docs`` (doc_id, text, lang); None if no document has both text and language.

    At most about ``per_language`` documents of a language are used, each with
    ``windows`` passages of ``window_bytes`` bytes; a fifth of the documents only
    serves calibration. ``rejected_share`` of true passages may fall below the limit,
    which is ``highest_limit`` at most: a text in two known languages comes out at
    about one half and stays.
    """
    passages = sample_passages(docs, per_language, windows, window_bytes)
    grams = [subwords(bytes(p)) for p in passages["passage"]]
    some = np.array([len(g) > 0 for g in grams], bool)
    if not some.any():
        return None
    languages = sorted(set(passages["lang"][some]))
    truth = np.array([languages.index(x) if x in languages else -1 for x in passages["lang"]])
    kept_out = (passages["doc_id"].to_numpy() % 5 == 0) & some
    learn = np.flatnonzero(some & ~kept_out if (some & ~kept_out).any() else some)
    rng = np.random.default_rng(7)
    rows = rng.normal(0, 0.1, (BUCKETS, size))
    layer, bias = rng.normal(0, 0.1, (size, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(learn), max(1, len(learn) // 64)):
            used = [grams[i] for i in batch]
            lengths = np.array([len(g) for g in used])
            at = np.concatenate(used)
            mean = np.add.reduceat(rows[at], np.r_[0, lengths.cumsum()[:-1]]) / lengths[:, None]
            error = softmax(mean @ layer + bias)
            error[np.arange(len(batch)), truth[batch]] -= 1
            back = np.repeat(error @ layer.T / lengths[:, None], lengths, axis=0)
            layer -= step * mean.T @ error / len(batch)
            bias -= step * error.mean(axis=0)
            for d in range(size):
                rows[:, d] -= step * np.bincount(at, back[:, d], BUCKETS)
    model = LanguageModel(languages, (rows @ layer).astype(np.float32), bias)
    check = np.flatnonzero(kept_out) if kept_out.any() else learn
    scores = np.array([model.table[grams[i]].mean(axis=0) + bias for i in check])
    right = truth[check]
    loss = {
        t: -np.log(softmax(scores / t)[np.arange(len(check)), right] + 1e-12).mean()
        for t in np.geomspace(0.05, 5, 40)
    }
    model.temperature = float(min(loss, key=loss.get))
    chance = softmax(scores / model.temperature)[np.arange(len(check)), right]
    true = chance[scores.argmax(axis=1) == right]
    if len(true):
        model.limit = min(highest_limit, float(np.quantile(true, rejected_share)))
    return model


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Adds lang_pred, score and rejected, read from the whole ``text`` alone.

    A missing text or one without letters is ``und`` with score 0 and rejected;
    so is every text if there is no model. Any other text gets a learned language
    and is rejected if its score lies below the model's limit. Columns of ``docs``
    with the three names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        found = [(UNKNOWN, 0.0) if t is None or model is None else model.predict(t) for t in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    readable = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    rest = docs.drop("lang_pred", "score", "rejected", "__found")
    found = rest.withColumn("__found", predicted(readable))
    score = F.col("__found.score")
    limit = model.limit if model else 0.0
    return found.select(
        *[F.col(f"`{c}`") for c in rest.columns],
        F.col("__found.lang_pred").alias("lang_pred"),
        score.alias("score"),
        ((F.col("__found.lang_pred") == UNKNOWN) | (score < limit)).alias("rejected"),
    )
