"""Mines hard negatives: rows of another label that score nearly as high as an anchor's positives.

A score is an inner product. Near anchors have near scores: if an anchor lies at a
distance d from another, its score with a row differs from the other's by at most d
times the row's length. So anchors are linked by a spanning tree of short edges, and
each takes its bounds from its parent in the tree. Only rows whose bounds reach the
scores that are looked for are scored anew; the others pass on wider bounds. The
tree starts at the zero vector, which scores 0 with every row.

All anchors meet all rows, in cells of so many trees and so many rows. The positives
are found first, since their scores set what a negative may score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefare.sources.workspace import stored
from tablefare.llm.whitening import whole_numbers

#: Anchors in a tree, trees in a cell, rows in a cell, and rows scored at once.
TREE, TREES, ROWS, RUN = 1000, 8, 10_000, 2000
FOUND = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]


def _matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows, in floating point if every product of two is exact there."""
    x = np.stack(vectors.to_list())
    largest = int(np.abs(x).max(initial=0))
    return x.astype(np.float64) if largest**2 * x.shape[1] < 2**53 else x


def spanning_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows of ``x`` in the order in which a tree of shortest edges from the zero vector reaches them.

    With each comes the place of its parent in that order, counted from 1 (0 is the
    zero vector), and the length of the edge.
    """
    x = x.astype(np.float64)
    near, parent = np.linalg.norm(x, axis=1), np.zeros(len(x), np.int64)
    left, order, parents, edges = np.ones(len(x), bool), [], [], []
    for place in range(1, len(x) + 1):
        k = int(np.argmin(np.where(left, near, np.inf)))
        left[k] = False
        order.append(k)
        parents.append(parent[k])
        edges.append(near[k])
        distance = np.linalg.norm(x - x[k], axis=1)
        closer = left & (distance < near)
        near[closer], parent[closer] = distance[closer], place
    return np.array(order), np.array(parents), np.array(edges)


def _plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), TREE):
            for _, same in batch[start : start + TREE].groupby(batch["x"].str.len()):
                order, parent, edge = spanning_tree(np.stack(same["x"].to_list()))
                tree = same.iloc[order].assign(place=range(1, len(same) + 1), parent=parent, edge=edge)
                yield tree.assign(tree=same["anchor_id"].min())


def scores(
    tree: pd.DataFrame, x: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor of a ``tree``, in order, the rows of ``x`` that may be wanted, and their scores.

    ``wanted`` gets the anchor's number and the least and greatest score each row can have.
    """
    anchors = _matrix(tree["x"])
    length = np.linalg.norm(x.astype(np.float64), axis=1)
    known, reach = np.zeros((2, len(tree) + 1, len(x)))
    for k, (parent, edge) in enumerate(zip(tree["parent"], tree["edge"], strict=True)):
        score, slack = known[parent].copy(), reach[parent] + edge * length
        # Floating point may be off by a tiny share of the numbers that were added.
        off = 1e-9 * (np.abs(score) + slack) + 1e-3
        some = np.flatnonzero(wanted(k, score - slack - off, score + slack + off))
        exact = (x if len(some) == len(x) else x[some]) @ anchors[k]
        score[some], slack[some] = exact, 0
        known[k + 1], reach[k + 1] = score, slack
        yield k, some, exact.astype(np.int64)


def _best(ids: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """The places of the ``count`` highest scores, ties by smaller id."""
    if len(score) > count:
        least = np.partition(score, len(score) - count)[len(score) - count]
        some = np.flatnonzero(score >= least)
        return some[np.lexsort((ids[some], -score[some]))[:count]]
    return np.lexsort((ids, -score))


def _runs(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for start in range(0, len(rows), RUN):
        run = rows[start : start + RUN]
        yield run["vec_id"].to_numpy(), run["label"].to_numpy(), _matrix(run["x"])


def _positives_in(count: int):
    def find(rows: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, tree in trees.sort_values("place").groupby("tree"):
            anchor, label = tree["anchor_id"].to_numpy(), tree["label"].to_numpy()
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(tree)
            least = np.full(len(tree), -np.inf)
            for ids, labels, x in _runs(rows):

                def wanted(k, low, high, ids=ids, labels=labels):
                    return (labels == label[k]) & (ids != anchor[k]) & (high >= least[k])

                for k, some, score in scores(tree, x, wanted):
                    if len(some):
                        all_ids = np.concatenate([best[k][0], ids[some]])
                        all_scores = np.concatenate([best[k][1], score])
                        first = _best(all_ids, all_scores, count)
                        best[k] = all_ids[first], all_scores[first]
                        if len(first) == count:
                            least[k] = best[k][1][-1]
            found += [(a, 0, 0, i, s) for a, b in zip(anchor, best, strict=True) for i, s in zip(*b, strict=True)]
        return pd.DataFrame(found, columns=FOUND, dtype="int64")

    return find


def _negatives_in(count: int, least: int, most: int):
    def find(rows: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, tree in trees.sort_values("place").groupby("tree"):
            label = tree["label"].to_numpy()
            # Negatives may score from low to high, rounded inwards to whole scores.
            windows = [
                [(p["id"], p["score"], -(-least * p["score"] // 100), most * p["score"] // 100) for p in of]
                for of in tree["positives"]
            ]
            lowest = np.array([min((w[2] for w in of), default=0) for of in windows])
            highest = np.array([max((w[3] for w in of), default=-1) for of in windows])
            best = {}
            for ids, labels, x in _runs(rows):

                def wanted(k, low, high, labels=labels):
                    return (labels != label[k]) & (high >= lowest[k]) & (low <= highest[k])

                for k, some, score in scores(tree, x, wanted):
                    within = (score >= lowest[k]) & (score <= highest[k])
                    some, score = ids[some[within]], score[within]
                    for positive, at, low, high in windows[k] if len(some) else ():
                        fits = (score >= low) & (score <= high)
                        if fits.any():
                            pair = tree["anchor_id"].iloc[k], positive, at
                            old = best.get(pair, (some[:0], score[:0]))
                            new = np.concatenate([old[0], some[fits]]), np.concatenate([old[1], score[fits]])
                            first = _best(*new, count)
                            best[pair] = new[0][first], new[1][first]
            found += [(*pair, i, s) for pair, b in best.items() for i, s in zip(*b, strict=True)]
        return pd.DataFrame(found, columns=FOUND, dtype="int64")

    return find


def _in_cells(rows: DataFrame, trees: DataFrame, find, blocks: int, groups: int) -> DataFrame:
    """What ``find`` finds in each cell of a block of ``rows`` and a group of ``trees``."""
    block, group = (F.explode(F.sequence(F.lit(0), F.lit(number - 1))) for number in (blocks, groups))
    # Both sides need keys of one type: Spark deals equal numbers of different types to different tasks.
    own_block, own_group = (
        F.pmod(F.xxhash64(name), F.lit(number)).cast("int") for name, number in (("vec_id", blocks), ("tree", groups))
    )
    rows = rows.select("*", own_block.alias("block"), group.alias("group"))
    trees = trees.select("*", own_group.alias("group"), block.alias("block"))
    cell = [F.size("x"), "block", "group"]
    return rows.groupBy(*cell).cogroup(trees.groupBy(*cell)).applyInPandas(
        find, ", ".join(f"{column} long" for column in FOUND)
    )


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)
) -> DataFrame:
    """Up to ``negatives`` rows per anchor and positive: the highest-scoring of other labels within a window.

    ``vectors`` has vec_id, embedding and label; ``anchor`` says which rows are anchors.
    Scores are inner products of the vectors in whole steps of 1/256, rounded down.
    An anchor's positives are the ``positives`` best other rows of its label, and a
    negative scores from ``window[0]`` to ``window[1]`` percent of a positive. Ties go
    to the smaller vec_id. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows without vec_id or label, or with a vector that is missing or holds missing or
    non-finite numbers, take no part. Vectors of different lengths don't meet. Of rows
    with one vec_id, the one with the least label and vector counts.
    """
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(anchor, F.lit(False)).alias("is_anchor"))
    rows = rows.where("vec_id is not null and label is not null")
    whole = whole_numbers(rows, "label", "is_anchor").where(F.size("x") > 0)
    one = F.min(F.struct("label", "x", "is_anchor")).alias("row")
    rows = whole.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one).select("vec_id", "row.*")
    rows = stored(rows, "scored-vectors")
    anchors = rows.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "x")
    groups, blocks = 1 + anchors.count() // (TREE * TREES), 1 + rows.count() // ROWS
    # Vectors that lie on the same side in the first dimensions are near each other more often than not.
    sides = F.transform("x", lambda c: c >= 0)
    anchors = anchors.repartitionByRange(groups, sides, "anchor_id").sortWithinPartitions(sides, "anchor_id")
    columns = f"anchor_id long, label {rows.schema['label'].dataType.simpleString()}, x array<long>"
    trees = stored(anchors.mapInPandas(_plant, f"{columns}, place int, parent int, edge double, tree long"), "trees")
    rows = rows.drop("is_anchor")

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "found_id")
    found = _in_cells(rows, trees, _positives_in(positives), blocks, groups)
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    of_anchor = found.groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives")
    )
    trees = stored(trees.join(of_anchor, "anchor_id", "left"), "trees-with-positives")
    trees = trees.withColumn("positives", F.coalesce("positives", F.array().cast(trees.schema["positives"].dataType)))

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    found = _in_cells(rows, trees, _negatives_in(negatives, *window), blocks, groups)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
