"""The corpus jobs by name, each over the whole tables of one folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefare.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    personal_data,
    repeated_text,
    similar_vectors,
    token_files,
    warc,
    whitening,
)
from tablefare.sources.workspace import fresh_dir

TOKENIZER = "byte_bpe_50k.json"


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes the documents as token-id files and reads every document back from them.

    Returns doc_id, start, n_tokens and ids_crc32 of each.
    """
    docs = read_table(spark, root, "documents")
    folder = fresh_dir(spark, "token-ids")
    # The vocabulary has fewer than 65,536 ids.
    shards = token_files.write_token_files(docs, folder, _tokenizer(), id_bytes=2)
    return token_files.read_token_files(shards)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of each document: doc_id, held_out, lang_pred, score, rejected.

    A quarter of the documents, by checksum of their id, is held out of training.
    """
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", "lang", F.coalesce(fold == 2, F.lit(False)).alias("held_out")
    )
    model = language.train(docs.where("doc_id is not null and not held_out"))
    return language.identify(docs.drop("lang"), model).drop("text")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies of each document: doc_id, class_id, kept."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return repeated_text.cut_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of each piece of each document in sequences of 2048 tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    return pack_documents(read_table(spark, root, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Packs ``docs`` (doc_id, text); a checksum stands for the ids of each piece."""
    pieces = packing.cut_documents(docs, _tokenizer())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of each embedding: vec_id, n_links, component_id, kept."""
    return similar_vectors.similar_vectors(read_table(spark, root, "embeddings"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items: doc_id, item_id, similarity, last_word."""
    return decontamination.find_test_items(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes the pages as web archives and reads each record back from them.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    """
    files = warc.write_archives(read_table(spark, root, "pages"), fresh_dir(spark, "archives"))
    return warc.read_archives(files, with_payload=False).drop("url", "payload")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where personal data stands in each document, as kind:start:end joined by commas.

    Returns doc_id, the counts of the kinds that need no context, a checksum of their
    spans and all ``spans``.
    """
    certain = [kind.name for kind in personal_data.CERTAIN]
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in certain],
        F.sha2(places(of(*certain)), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The place of each embedding along the four main components, in standard deviations.

    Returns vec_id, component, n, deviation (null beyond 64 bits), whitened, explained
    and identity_error.
    """
    white = whitening.whiten(read_table(spark, root, "embeddings"))
    return white.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
