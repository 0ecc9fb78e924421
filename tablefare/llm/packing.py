"""Packs documents into training sequences of a fixed length, sum-of-squares style.

Documents are cut into pieces of at most one sequence. Pieces then go, longest
first, into the open sequence that leaves the squared numbers of open sequences
per remaining gap smallest in sum; a sequence is opened only when the piece fits
nowhere. Keeping the gaps varied leaves a place for nearly every later length,
so all but the last few sequences fill up.

Only lengths matter for this, so pieces are dealt at random into groups of many
thousand sequences and every group is packed on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefare.llm.tokens import in_groups, text_encoder

PIECES = "doc_id long, piece int, start long, length long, ids binary"
#: Pieces sent from a task at once.
BATCH = 2_000


def cut_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Encodes ``docs`` (doc_id, text), each closed by ``end_id``, and cuts them into pieces.

    A document longer than ``capacity`` gives full pieces, but for the first one,
    which takes what is left over. A missing text counts as empty and gives one
    piece of ``end_id`` alone. ``start`` counts the document's ids before the
    piece; ``ids`` holds the piece as little-endian unsigned 32-bit integers.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, rows = text_encoder(tokenizer_file), []
        for batch in batches:
            texts, keys = batch["text"].tolist(), batch["doc_id"].tolist()
            for a, b in in_groups(texts):
                for key, found in zip(keys[a:b], encoder.encode(texts[a:b]), strict=True):
                    ids = found + end
                    size = len(ids) // 4
                    cuts = [0, *range(size % capacity or capacity, size + 1, capacity)]
                    for n, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append((key, n, x, y - x, ids[4 * x : 4 * y]))
                        if len(rows) == BATCH:
                            yield _frame(rows)
                            rows = []
        if rows:
            yield _frame(rows)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, PIECES)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    found = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
    return found.astype({"doc_id": "Int64"})


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each length, none above ``capacity``."""
    sequence, offset = np.empty(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    count = np.zeros(capacity + 1, "i8")  # open sequences by gap
    opened: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[at])
        having = count[size:capacity]
        if size < capacity and having.any():
            # Moving one sequence from gap g to gap g - size changes the sum of squares by this.
            change = 2 * (count[: capacity - size] - having) + 2
            change[0] = 1 - 2 * having[0]  # it is full then and no longer open
            change[having == 0] = np.iinfo("i8").max
            gap = size + int(change.argmin())
            count[gap] -= 1
            chosen = opened[gap].pop()
        else:
            gap, chosen, made = capacity, made, made + 1
        sequence[at], offset[at] = chosen, capacity - gap
        if gap > size:
            count[gap - size] += 1
            opened[gap - size].append(chosen)
    return sequence, offset


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    group_tokens: int = 2**24,
    group_rows: int = 2**20,
) -> DataFrame:
    """Adds sequence_id and offset to ``pieces``, which have a ``length`` of 1 to ``capacity``.

    Other columns pass through, but ``sequence_id`` and ``offset`` replace columns
    of those names. The pieces are stored first, so that all groups see the same rows.
    A group holds about ``group_tokens`` ids and at most about ``group_rows`` pieces.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = ", ".join(f"`{c}` {kind}" for c, kind in pieces.dtypes)
    # Numbered, so that equal pieces are dealt to all groups too.
    pieces = pieces.withColumn("__row", F.monotonically_increasing_id()).checkpoint()
    total = pieces.agg(F.sum("length").alias("ids"), F.count(F.lit(1)).alias("rows")).first()
    groups = 1 + max((total["ids"] or 0) // group_tokens, total["rows"] // group_rows)

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = place(group["length"].to_numpy(), capacity)
        first = int(group["__group"].iloc[0]) << 40
        return group.drop(columns=["__row", "__group"]).assign(sequence_id=sequence + first, offset=offset)

    dealt = F.pmod(F.xxhash64("__row"), F.lit(groups))
    return (
        pieces.withColumn("__group", dealt)
        .groupBy("__group")
        .applyInPandas(fill, f"{schema}, sequence_id long, offset long")
    )
