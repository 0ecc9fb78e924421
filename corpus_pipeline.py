"""Cleans a corpus of documents and packs what remains into training sequences.

Each stage takes the documents that the one before it kept, as (spark, docs,
root), and returns the documents it keeps; the last returns the packing. ``root``
is the folder of the input tables. Documents may lack an id, share one, or have
columns of any name beside doc_id and text; those columns come out as they went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefare.llm import decontamination, language, near_duplicates, packing, queries, repeated_text
from tablefare.sources.workspace import stored


def _folded(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but doc_id and text in one, where no operator's own columns replace them."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.isnull("text").alias("__no_text"), *others).alias("__others"))


def _unfolded(docs: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """The ``columns`` of folded ``docs`` again, some of them ``new``."""
    old = {name: F.col(f"__others.`{name}`") for name in columns if name not in ("doc_id", "text")}
    old |= {"doc_id": F.col("doc_id"), "text": F.col("text")} | new
    return docs.select([old[name].alias(name) for name in columns])


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without letters or in no language that the labelled ones are in."""
    found = language.identify(_folded(docs), language.train(docs))
    return _unfolded(found.where("not rejected"), docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near copies.

    Rows are told apart by a number of their own, since ids can be missing or repeated.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    classes = near_duplicates.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"))
    kept = classes.where("kept").select(F.col("doc_id").alias("__row"))
    return rows.join(kept, "__row", "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts passages of 200 bytes or more that several documents share, or one repeats."""
    cut = repeated_text.cut_repeats(_folded(docs), whole_characters=True)
    # The old text is not read again, so that Spark need not carry it along.
    text = F.when(~F.col("__others.__no_text"), F.col("kept").cast("string"))
    return _unfolded(cut, docs.columns, text=text, n_chars=F.length(text).cast("long"))


def without_test_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold benchmark items, copied or edited.

    A document is known by a hash of its id and text, since ids can be missing or repeated.
    """
    known = F.xxhash64("doc_id", "text")
    items = queries.read_table(spark, root, "benchmark")
    found = decontamination.find_test_items(docs.select(known.alias("doc_id"), "text"), items)
    found = found.select(F.col("doc_id").alias("__known")).distinct()
    return docs.join(found, known == F.col("__known"), "left_anti")


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of each piece of each document in sequences of 2048 tokens."""
    return queries.pack_documents(docs)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each),
    ("repeated text removal", without_repeats),
    ("benchmark decontamination", without_test_items),
    ("sequence packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents under ``root``; each result is stored for the next."""
    docs = queries.read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
