"""Text operators against brute-force versions, on small invented documents with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tablefare.llm import decontamination, language, near_duplicates, packing, repeated_text, token_files
from tablefare.llm.shingles import word_hashes
from tablefare.llm.tokens import TextEncoder
from tablefare.sources.workspace import fresh_dir

WORDS = "of the and river stone light müller café under over bridge window garden north seven ".split()
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _words(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) + rng.choice(["", "s", "er", "ing"]) + rng.choice("abcdefgh") for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts: copies, edited copies, shared passages, repeats, empty, missing and odd ones."""
    rng = random.Random(5)
    rows = [" ".join(_words(rng, rng.randrange(1, 300))) for _ in range(40)]
    passage = " ".join(_words(rng, 60))
    rows += [rows[3], rows[3], rows[5].upper() + "!"]
    edited = rows[0].split() + _words(rng, 200)
    rows += [" ".join(edited), " ".join([*edited[:100], "changed", *edited[101:]])]
    rows += [f"{' '.join(_words(rng, 30))} {passage} {' '.join(_words(rng, 30))}" for _ in range(3)]
    rows += ["", None, " ", "a", "...", "é" * 300, "ab " * 400, "x\n\n  y \t z  ", "1 2 3 ' 's <|endoftext|> end"]
    rows += ["é" + "long " * 20_000]
    return [*enumerate(rows), (None, "no id here"), (None, None), (7, rows[7])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names clash with those of results and helpers."""
    rows = [(k, t, "x", 1, 2.0) for k, t in texts]
    schema = "doc_id long, text string, kept string, key int, score double"
    return spark.createDataFrame(rows, schema).repartition(5)


def _ids(text: str | None) -> list[int]:
    return [*Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids, 0]


def _crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_token_files_round_trip(spark, docs, texts, id_bytes):
    folder = fresh_dir(spark, "ids")
    shards = token_files.write_token_files(docs, folder, TOKENIZER, id_bytes=id_bytes)
    rows = token_files.read_token_files(shards).orderBy("start").collect()
    want = Counter((k, len(_ids(t)), _crc(_ids(t))) for k, t in texts)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == want
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    keys = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert keys == sorted(keys)


def test_remembered_words_give_the_ids_of_whole_texts(texts):
    # Made-up texts with white space in every place.
    odd = ["\n", " \n ", "a\nb c", "x \n y\n\nz ", "it's  two", "a\tb c", "ab \r\n cd", "a\x85d e", "end.\n"]
    encoder, plain = TextEncoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    whole = [text for _, text in texts if text is not None] + odd
    for text, ids in zip(whole, encoder.encode(whole), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_places_every_piece_once(docs, texts):
    pieces = packing.pack(packing.cut_documents(docs, TOKENIZER, capacity=128), capacity=128)
    rows = pieces.orderBy("sequence_id", "offset").collect()
    end = {}
    for r in rows:
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 128
    total = sum(len(_ids(t)) for _, t in texts)
    assert sum(end.values()) == total
    assert len(end) <= total / 128 * 1.05 + 1
    one = sorted((r.piece, bytes(r.ids), r.length) for r in rows if r.doc_id == 2)
    assert b"".join(x[1] for x in one) == np.array(_ids(texts[2][1]), "<u4").tobytes()
    assert all(x[2] == 128 for x in one[1:])


def test_repeated_strings_are_cut_as_by_brute_force(docs):
    rows = repeated_text.cut_repeats(docs).collect()
    data = [(r.text or "").encode() for r in rows]
    seen = Counter(hash(d[i : i + 200]) for d in data for i in range(len(d) - 199))
    for row, d in zip(rows, data, strict=True):
        gone, until = bytearray(len(d) + 1), 0
        for i in range(len(d) - 199):
            if seen[hash(d[i : i + 200])] > 1:
                gone[max(i, until) : i + 200] = b"\1" * (i + 200 - max(i, until))
                until = i + 200
        kept = bytes(b for b, x in zip(d, gone, strict=False) if not x)
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(d)))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(d), sum(gone), spans)
        assert hashlib.sha256(row.kept).digest() == hashlib.sha256(kept).digest()
    whole = repeated_text.cut_repeats(docs, whole_characters=True).collect()
    assert all(r.kept.decode() is not None for r in whole)


def _shingles(text: str) -> Counter:
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    n = min(5, len(words))
    return Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1)) if n else Counter()


def test_common_strings_settle_where_they_are_found():
    """However many texts share a string, one place of it leaves the task."""
    names = [np.array([5, 6, 7 + key], "<u8") for key in range(1000)]
    rows = [(1, key, 10 * key, True, bytes([0, 1, 2]), names[key].tobytes()) for key in range(1000)]
    frames = repeated_text._met_early(pd.DataFrame(rows, columns=repeated_text._SPELLED))
    alone, shared, known = frames
    assert [len(x) for x in alone["names"]] == [8] * 1000 and alone["alone"].all()
    assert shared["names"].tolist() == [names[0][:2].tobytes()] and not shared["alone"].any()
    assert sorted(known["first"]) == [10 * key * repeated_text.RUN + 1 for key in range(1000)]
    met = repeated_text._meet(pd.concat([alone, shared, known]))
    assert sorted(met["at"]) == sorted(known["first"])


def test_near_duplicates_match_all_pairs(docs, texts):
    named = {k: _shingles(t) for k, t in texts if k is not None and t}
    group = {k: k for k, _ in texts if k is not None}
    for a in named:
        for b in named:
            both = (named[a] & named[b]).total()
            if a < b and both and both >= 0.8 * (named[a] | named[b]).total():
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.class_id for r in rows if r.doc_id is not None} == group
    assert all(r.kept == (r.class_id == r.doc_id) for r in rows)
    assert len(set(group.values())) < len(group) - 3


def test_test_items_are_found_copied_and_edited(spark, docs):
    rng = random.Random(8)
    items = [_words(rng, 40) for _ in range(5)]
    edited = [w if i % 6 else "other" for i, w in enumerate(items[1])]
    held = [(1, " ".join([*_words(rng, 50), *items[0], *_words(rng, 500)])), (2, " ".join(edited))]
    held += [(3, " ".join(items[2][:4])), (None, " ".join(items[3]).upper()), (5, None), (6, "")]
    bench = [*enumerate(map(" ".join, items)), (None, None), (9, ""), (10, "two words"), (11, " ".join(items[0]))]
    found = decontamination.find_test_items(
        spark.createDataFrame(held, "doc_id long, text string").union(docs.select("doc_id", "text")),
        spark.createDataFrame(bench, "item_id long, text string"),
    )
    scores = {(r.doc_id, r.item_id): r.similarity for r in found.collect()}
    assert set(scores) == {(1, 0), (1, 11), (2, 1), (None, 3)}
    assert scores[1, 0] == 1 and 0.3 < scores[2, 1] < 1


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    ends = {"aa": ["ung", "keit", "isch"], "bb": ["ción", "mente", "ado"], "cc": ["ing", "tion", "ly"]}
    rows = []
    for k in range(600):
        lang = rng.choice(list(ends))
        words = ["".join(rng.choices("bdfgklmnprst", k=2)) + rng.choice(ends[lang]) for _ in range(40)]
        rows.append((k, " ".join(words), lang))
    odd = [(1000, None, "aa"), (1001, "12 %", None), (1002, "", "bb"), (None, rows[0][1], None), (1003, "q" * 50_000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 3 <> 0"))
    found = language.identify(docs, model).collect()
    held = [r for r in found if r.doc_id is not None and r.doc_id < 1000 and r.doc_id % 3 == 0]
    assert sum(r.lang_pred == r.lang for r in held) >= 0.98 * len(held)
    assert not any(r.rejected for r in held)
    assert all(r.lang_pred == "und" and r.rejected for r in found if r.doc_id in (1000, 1001, 1002))
    assert all(0 <= r.score <= 1 for r in found)
    nothing = language.identify(docs, language.train(docs.where("lang = 'none'")))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_empty_tables(spark, docs):
    none, items = docs.where("false"), spark.createDataFrame([(1, "a b c d")], "item_id long, text string")
    shards = token_files.write_token_files(none, fresh_dir(spark, "ids"), TOKENIZER)
    assert token_files.read_token_files(shards).count() == 0
    assert packing.pack(packing.cut_documents(none, TOKENIZER)).count() == 0
    assert repeated_text.cut_repeats(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert decontamination.find_test_items(none, items).count() == 0
    assert decontamination.find_test_items(docs, items.where("false")).count() == 0


def test_documents_loaded_twice_stay_once(spark):
    # Made-up texts, long enough to be cut as repeats where two copies stay.
    rng = random.Random(9)
    one, two, three, four = (" ".join(_words(rng, 80)) for _ in range(4))
    rows = [(1, one), (1, one), (None, two), (None, two), (2, three), (2, four), (3, four)]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    left = corpus_pipeline.without_repeats(spark, kept.withColumn("n_chars", F.length("text")), "")
    assert sorted(r.text for r in left.collect()) == sorted([one, two, three, four])


def test_words_of_any_script():
    def same(a: str, b: str) -> bool:
        return np.array_equal(word_hashes(a), word_hashes(b))

    assert same("“Über” — the river’s end…", "über the river s end")
    assert same("今日はいい天気。", "今 日 は い い 天 気") and len(word_hashes("今日はいい天気。")) == 7
    assert same("Python3入門2版", "python3 入 門 2 版")
    assert len(word_hashes("नमस्ते दुनिया")) == 2 and len(word_hashes("ภาษาไทย")) == 7


def test_copies_in_text_without_spaces_are_found(spark):
    # Made-up texts of random Chinese characters.
    rng = random.Random(6)
    item, before, after = ("".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(n)) for n in (40, 200, 300))
    dashes = "—" * 100
    rows = [(1, before + item + after), (2, before + item + after[:150] + "的" + after[151:]), (3, after), (4, dashes), (5, dashes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.find_test_items(docs, items).collect()
    assert {(r.doc_id, r.similarity) for r in found} == {(1, 1.0), (2, 1.0)}
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert classes == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4}


def test_places_of_equal_texts_are_listed_once(spark):
    text = " ".join(_words(random.Random(2), 100))
    keyed = spark.createDataFrame([(1, text)] * 50, "key long, text string").repartition(5)
    (row,) = repeated_text.repeated_runs(keyed, 200).collect()
    assert row.key == 1 and len(row.places) == len(set(row.places)) < len(text)


def test_items_with_every_fourth_word_changed_are_found(spark):
    words = _words(random.Random(12), 40)
    edited = " ".join(w if i % 4 < 3 else f"other{i}" for i, w in enumerate(words))
    docs = spark.createDataFrame([(1, edited)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    (row,) = decontamination.find_test_items(docs, items).collect()
    assert 0.4 < row.similarity < 0.6


def test_equal_pieces_are_dealt_to_all_groups(spark):
    pieces = spark.createDataFrame([(None, 1)] * 2000, "doc_id long, length long")
    packed = packing.pack(pieces, capacity=16, group_rows=200)
    assert packed.columns == ["doc_id", "length", "sequence_id", "offset"]
    groups = Counter(r.sequence_id >> 40 for r in packed.collect())
    assert groups.total() == 2000 and max(groups.values()) < 400
