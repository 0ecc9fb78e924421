"""Links between near-equal embeddings, found with spherical-cap filters.

Directions on the sphere come from a random product code: a vector is turned at
random and cut into two blocks, and every pair of code vectors, one per block, is
a direction. A vector falls into the caps of all directions whose product with it
exceeds a threshold. Since a product is a sum over the blocks, those directions
are listed without trying all 65,536 of them. Near-equal vectors share most of
their caps, so comparing within caps finds their links.

A pair that shares several caps counts in the first of them only, so links are
counted without listing pairs. A crowded cap is split into blocks, and every two
blocks are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefare.llm.cells import in_cells
from tablefare.llm.components import component_ids

COSINE = 0.98
CODES = 256
#: Least product with a direction, in standard deviations of a random vector's.
THRESHOLD = 3.4
#: Nearest directions that a vector gets in any case.
LEAST = 8
#: Rows dealt to a task.
DEAL = 50_000


def _code(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A rotation and the code vectors of both blocks for vectors of ``size`` numbers."""
    rng = np.random.default_rng(size)
    turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
    half = (size + 1) // 2
    codes = [rng.normal(size=(CODES, n)) for n in (half, size - half)]
    codes = [c / np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-12) for c in codes]
    return turn, codes[0] / np.sqrt(2), codes[1] / np.sqrt(2)


def caps(vectors: np.ndarray) -> list[np.ndarray]:
    """The sorted numbers of the directions in whose caps each unit vector lies."""
    turn, left, right = _code(vectors.shape[1])
    turned, least, found = vectors @ turn, THRESHOLD / np.sqrt(vectors.shape[1]), []
    for a, b in zip(turned[:, : left.shape[1]] @ left.T, turned[:, left.shape[1] :] @ right.T, strict=True):
        some = np.flatnonzero(a >= least - b.max())
        i, j = np.nonzero(a[some, None] + b >= least)
        chosen = some[i] * CODES + j
        if len(chosen) < LEAST:
            # The nearest few are sums of the nearest few of either block.
            p, q = np.argsort(-a)[:LEAST], np.argsort(-b)[:LEAST]
            nearest = np.argsort(-(a[p, None] + b[q]), axis=None)[:LEAST]
            chosen = p[nearest // LEAST] * CODES + q[nearest % LEAST]
        found.append(np.sort(chosen))
    return found


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, same in batch.groupby(batch["embedding"].str.len()):
            yield same[["first", "copies"]].assign(caps=caps(_unit(same["embedding"])))


def _compare(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector within one cap, and the smallest member they reach."""
    x, cap = _unit(group["embedding"]), group["cap"].iloc[0]
    linked = x @ x.T >= COSINE
    np.fill_diagonal(linked, False)
    if group["low"].iloc[0] != group["high"].iloc[0]:
        own = group["own"].to_numpy()
        linked &= own[:, None] != own
    member = group["first"].to_numpy()
    if linked.any():
        before = [c[c < cap] for c in group["caps"]]
        known, at = np.unique(np.concatenate(before), return_inverse=True)
        has = np.zeros((len(group), len(known)), np.float32)
        has[np.repeat(np.arange(len(group)), [len(c) for c in before]), at] = 1
        linked &= has @ has.T == 0
    root = member.copy()
    while linked.any():
        near = np.where(linked, root, np.iinfo(np.int64).max).min(axis=1)
        if (near >= root).all():
            break
        root = np.minimum(root, near)
    return linked @ group["copies"].to_numpy(), root


def _links(deal: pd.DataFrame) -> pd.DataFrame:
    found = [pd.DataFrame({"first": [], "root": [], "links": []}, dtype="int64")]
    for _, group in deal.groupby(["label", "size", "cap", "low", "high"], sort=False):
        if len(group) > 1:
            links, root = _compare(group)
            some = links > 0
            if some.any():
                rows = {"first": group["first"][some], "root": root[some], "links": links[some]}
                found.append(pd.DataFrame(rows))
    return pd.concat(found)


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Two vectors are linked if they have the same label and length and a cosine of
    0.98 or more in double precision. ``n_links`` counts the other vectors linked
    to one; ``component_id`` is the smallest vec_id that links reach, and that
    vector is ``kept``. Nothing links with a null or zero vector, one with null or
    non-finite numbers, or one without label or vec_id. Equal rows count once.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists("embedding", lambda x: x != 0)).dropna().distinct()
    # Equal vectors are linked in any case: one of them stands for all.
    kinds = usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")
    )
    kinds = kinds.checkpoint()
    listed = kinds.select("first", "copies", "embedding").mapInPandas(
        _spread, "first long, copies long, caps array<int>"
    )
    listed = kinds.drop("copies").join(listed, "first").withColumn("size", F.size("embedding"))
    listed = listed.select("*", F.explode("caps").alias("cap")).checkpoint()
    place = ["label", "size", "cap"]
    cells = in_cells(listed, place, "first")
    deals = 1 + listed.count() // DEAL
    deal = F.pmod(F.xxhash64(*place, "low", "high"), F.lit(deals))
    links = cells.groupBy(deal.alias("deal")).applyInPandas(_links, "first long, root long, links long")
    links = links.checkpoint()
    reached = component_ids(links.select(F.col("root").alias("low"), F.col("first").alias("high")))
    counts = links.groupBy("first").agg(F.sum("links").alias("links"))
    kinds = (
        kinds.join(counts, "first", "left")
        .join(reached, F.col("first") == F.col("id"), "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
        .checkpoint()
    )
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return rows.join(kinds, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce(F.when(F.col("vec_id").isNotNull(), F.col("n_links")), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
