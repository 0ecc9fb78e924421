"""Token-id files: flat unsigned integers plus 64-bit document offsets.

A dataset is a folder of shards and the table that names them. Shard ``s`` has

* ``s.bin``: the ids of its documents, one after the other, unsigned
  little-endian integers of ``id_bytes`` bytes;
* ``s.idx``: for each document its id (signed 64 bits) and the number of ids
  before it in the shard (unsigned 64 bits), then one closing pair.

Shards follow each other in ascending document order. A shard's first position
in the whole dataset is the prefix sum of the shards before it, kept in the
shard table, so files are written in one pass and never rewritten.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablefare.llm.storage import open_folder, write_file
from tablefare.llm.tokens import in_groups, text_encoder

SHARDS = "shard int, file string, folder string, id_bytes int, docs long, tokens long"
INDEX = np.dtype([("doc_id", "<i8"), ("start", "<u8")])
#: Stands for a missing document id in the index.
NO_ID = np.iinfo(np.int64).min
#: Ids read at once.
READ_IDS = 4_000_000


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, id_bytes: int = 4
) -> DataFrame:
    """Encodes ``docs`` (doc_id, text) into shards under ``folder``; returns the shard table.

    Every document ends with ``end_id``. Documents are in ascending order of
    doc_id, those without one first; documents that share an id are in the order
    of their text's hash. A missing text counts as empty. No documents: no shards.
    The table has one row per shard with its ``base``, the number of ids before it.
    """
    kind = {2: "<u2", 4: "<u4"}[id_bytes]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, index, total = text_encoder(tokenizer_file), [], 0
        shard, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        name = f"{shard:06d}-{uuid.uuid4().hex}"

        def ids() -> Iterator[bytes]:
            nonlocal total
            for batch in batches:
                texts, keys = batch["text"].tolist(), batch["doc_id"].tolist()
                for a, b in in_groups(texts):
                    for key, found in zip(keys[a:b], encoder.encode(texts[a:b]), strict=True):
                        index.append((key, total))
                        total += len(found) // 4 + 1
                        yield np.frombuffer(found + end, "<u4").astype(kind).tobytes()

        write_file(folder, f"{name}.bin", ids())
        if index:
            rows = np.array([*index, (NO_ID, total)], dtype=INDEX)
            write_file(folder, f"{name}.idx", [rows.tobytes()])
            yield pd.DataFrame(
                [[shard, name, folder, id_bytes, len(index), total]],
                columns=["shard", "file", "folder", "id_bytes", "docs", "tokens"],
            )

    tie = F.xxhash64("text")
    ordered = (
        docs.select(
            F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .repartitionByRange("doc_id", tie)
        .sortWithinPartitions("doc_id", tie)
    )
    # The table is stored before use: a second run of the writers would make other files.
    shards = ordered.mapInPandas(write, SHARDS).checkpoint()
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def map_ids(folder: str, name: str, id_bytes: int) -> np.ndarray:
    """The ids of one shard as an array: memory-mapped where the folder is a local or mounted one."""
    system, path = open_folder(folder)
    kind = {2: "<u2", 4: "<u4"}[id_bytes]
    if system.type_name == "local":
        return np.memmap(f"{path}/{name}.bin", dtype=kind, mode="r")
    with system.open_input_file(f"{path}/{name}.bin") as file:
        return np.frombuffer(file.read(), dtype=kind)


def read_token_files(shards: DataFrame) -> DataFrame:
    """One row per document of the dataset: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` is the
    checksum of the document's ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples():
                system, path = open_folder(shard.folder)
                with system.open_input_file(f"{path}/{shard.file}.idx") as file:
                    index = np.frombuffer(file.read(), dtype=INDEX)
                if len(index) != shard.docs + 1 or index["start"][-1] != shard.tokens:
                    raise ValueError(f"index of shard {shard.file} is incomplete")
                ids, starts = map_ids(shard.folder, shard.file, shard.id_bytes), index["start"]
                crc = [
                    _crc32(ids[a:b])
                    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)
                ]
                yield pd.DataFrame(
                    {
                        "doc_id": index["doc_id"][:-1],
                        "start": starts[:-1].astype("i8") + shard.base,
                        "n_tokens": np.diff(starts.astype("i8")),
                        "ids_crc32": crc,
                    }
                )

    out = "doc_id long, start long, n_tokens long, ids_crc32 long"
    # A number of its own, since Spark would merge so few small rows into one task.
    rows = shards.repartition(max(1, shards.count()), "shard").mapInPandas(read, out)
    return rows.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def _crc32(ids: np.ndarray) -> int:
    value = 0
    for at in range(0, len(ids), READ_IDS):
        value = zlib.crc32(ids[at : at + READ_IDS].astype("<u4").tobytes(), value)
    return value
