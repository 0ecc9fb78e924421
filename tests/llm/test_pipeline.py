"""The corpus pipeline as a whole, on small invented documents with odd rows and clashing columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ENDS = {"aa": ["ung", "keit", "isch"], "bb": ["ción", "mente", "ado"]}
SCHEMA = "doc_id long, text string, lang string, n_chars long, kept string, score double, n_spans int, rejected int"


def _text(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices("bdfgklmnprst", k=3)) + rng.choice(ENDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, str]:
    """A folder with made-up documents and benchmark items, and a passage that two documents share."""
    rng = random.Random(4)
    one, two, passage = _text(rng, "aa", 40), _text(rng, "aa", 40), _text(rng, "bb", 60)
    rows = [(k, _text(rng, lang, 80), lang) for k in range(200) for lang in [rng.choice(list(ENDS))]]
    rows += [(300, rows[0][1], "aa"), (301, rows[0][1] + " more", "aa")]
    rows += [(k, f"{_text(rng, 'bb', 60)} {passage} {_text(rng, 'bb', 60)}", "bb") for k in (310, 311)]
    rows += [(320, f"{_text(rng, 'aa', 60)} {one}", "aa"), (None, f"{two} {_text(rng, 'aa', 70)}", "aa")]
    rows += [(330, None, "aa"), (331, "", None), (332, "1 + 1 = 2", None), (None, _text(rng, "bb", 90), None)]
    docs = [(k, t, lang, len(t or ""), "own", 0.5, 7, 3) for k, t, lang in rows]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    items = spark.createDataFrame([(1, one), (2, two)], "item_id long, text string")
    items.write.parquet(f"{root}/benchmark.parquet")
    return root, passage


def test_each_stage_does_its_part(spark, corpus):
    root, passage = corpus
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == [field.split()[0] for field in SCHEMA.split(", ")]
        kept[name] = docs.collect()
        # Columns named like those of operators come out as they went in.
        assert {(r.kept, r.score, r.n_spans, r.rejected) for r in kept[name]} == {("own", 0.5, 7, 3)}
        assert all(r.n_chars == len(r.text) for r in kept[name])
    ids = {name: [r.doc_id for r in rows] for name, rows in kept.items()}
    assert not {330, 331, 332} & set(ids["language identification"])
    assert ids["language identification"].count(None) == 2
    assert len({0, 300, 301} & set(ids["near-duplicate removal"])) == 1
    assert len(ids["near-duplicate removal"]) == len(ids["language identification"]) - 2
    assert len(ids["repeated text removal"]) == len(ids["near-duplicate removal"])
    assert not any(passage in r.text for r in kept["repeated text removal"])
    # Both documents with an item go, also the one without an id; the other one without an id stays.
    left = ids["benchmark decontamination"]
    assert 320 not in left and left.count(None) == 1
    assert len(left) == len(ids["repeated text removal"]) - 2


def test_whole_run_packs_what_is_left(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus[0])
    assert packed.select("doc_id").distinct().count() == 200 + 2 + 1
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), F.max(F.expr("offset + length")).alias("end"))
    assert used.where("tokens > 2048 or tokens <> end").count() == 0
