"""Whitens embeddings: shifts them to mean zero and scales their main directions to variance one.

The covariances come from variances alone, by polarisation: the variance of the sum
of two dimensions, less the variance of each, is twice their covariance. Tasks add up
squares of whole numbers, so every covariance is exact before its eigenvectors are
taken. Only totals per pair of dimensions reach the driver, however many vectors there are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefare.sources.workspace import stored

#: Steps into which a unit of a component is cut.
STEPS = 256
#: Rows worked on at once.
ROWS = 10_000
#: Least share of the total variance that a direction needs to be scaled to one.
LEAST = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What vectors of one length need: their number and sums, and the scaled main directions."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def whole_numbers(vectors: DataFrame, *others: str) -> DataFrame:
    """``vectors`` (vec_id, embedding, ``others``) in whole steps ``x``, without missing or non-finite ones."""
    number = F.col("embedding").cast("array<double>")
    finite = F.forall(number, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(finite).select(
        "vec_id", *others, F.transform(number, lambda c: F.floor(c * STEPS)).alias("x")
    )


def _matrices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            rows = batch[start : start + ROWS]
            for size, same in rows.groupby(rows["x"].str.len()):
                if size:
                    yield same, np.stack(same["x"].to_list())


def _exact(x: np.ndarray, largest: int) -> np.ndarray:
    """``x`` in 64 bits if results up to ``largest`` fit there, else in numbers without a limit."""
    return x if largest < 2**63 else x.astype(object)


def squares_of_sums(distinct: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """The squares of the sums of every two dimensions a <= b of centred vectors, added up."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = defaultdict(int)
        for _, x in _matrices(batches):
            y = x - centres[x.shape[1]]
            y = _exact(y, 4 * int(np.abs(y).max()) ** 2 * len(y))
            for a in range(y.shape[1]):
                squares = ((y[:, a:] + y[:, a : a + 1]) ** 2).sum(axis=0)
                totals[y.shape[1], a] = totals[y.shape[1], a] + squares.astype(object)
        for (size, a), total in totals.items():
            yield pd.DataFrame({"size": size, "a": a, "b": range(a, size), "total": [Decimal(t) for t in total]})

    parts = distinct.mapInPandas(add_up, "size int, a int, b int, total decimal(38,0)")
    return parts.groupBy("size", "a", "b").agg(F.sum("total").alias("total"))


def fit(distinct: DataFrame, components: int) -> dict[int, Whitening]:
    """The whitening of the vectors ``x`` of each length; ``distinct`` lists each vector once."""
    dimension = distinct.select(F.size("x").alias("size"), F.posexplode("x").alias("at", "x"))
    sums = dimension.groupBy("size", "at").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("x").cast("decimal(20,0)")).alias("total")
    )
    sizes = defaultdict(dict)
    for row in sums.collect():
        sizes[row["size"]][row["at"]] = (row["n"], int(row["total"]))
    count = {size: of[0][0] for size, of in sizes.items()}
    total = {size: np.array([of[at][1] for at in range(size)], object) for size, of in sizes.items()}
    # Centring on whole numbers keeps the squares exact; what is left of the mean comes off below.
    centres = {size: (total[size] // count[size]).astype(np.int64) for size in sizes}
    squares = {size: np.zeros((size, size), object) for size in sizes}
    for row in squares_of_sums(distinct, centres).collect():
        squares[row["size"]][row["a"], row["b"]] = squares[row["size"]][row["b"], row["a"]] = int(row["total"])
    fitted = {}
    for size, n in count.items():
        rest = total[size] - n * centres[size].astype(object)
        # n * n times the variance of the sum of two dimensions, and of each alone.
        of_sums = n * squares[size] - (rest[:, None] + rest) ** 2
        alone = of_sums.diagonal() // 4
        covariance = ((of_sums - alone[:, None] - alone) / (2 * n * n)).astype(float)
        values, vectors = np.linalg.eigh(covariance)
        trace = covariance.trace()
        kept = [k for k in np.argsort(-values)[:components] if values[k] > LEAST * trace]
        directions = vectors[:, kept] / np.sqrt(values[kept])
        fitted[size] = Whitening(n, centres[size], rest, directions, values[kept] / trace if kept else values[:0])
    return fitted


def _apply(rows: DataFrame, fitted: dict[int, Whitening]) -> DataFrame:
    def whiten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for same, x in _matrices(batches):
            model = fitted[x.shape[1]]
            y, largest = x - model.centre, int(np.abs(x - model.centre).max())
            exact = _exact(y, y.shape[1] * largest * max(largest, model.n))
            # The sum of (n * y - rest) ** 2, multiplied out so that only one number a row gets long.
            squares = (exact**2).sum(axis=1).astype(object)
            products = (exact @ model.rest.astype(exact.dtype)).astype(object)
            deviation = model.n**2 * squares - 2 * model.n * products + (model.rest**2).sum()
            white = (y - (model.rest / model.n).astype(float)) @ model.directions
            yield pd.DataFrame(
                {
                    "vec_id": same["vec_id"],
                    "n": model.n,
                    "deviation": [Decimal(d) for d in deviation],
                    "whitened": list(white),
                    "explained": [model.explained] * len(white),
                }
            )

    columns = "n long, deviation decimal(38,0), whitened array<double>, explained array<double>"
    return rows.mapInPandas(whiten, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {columns}")


def _identity_error(white: DataFrame, components: int) -> float:
    """How far the covariance of ``white`` vectors is from the identity, in its worst entry."""
    at = [F.get("whitened", F.lit(k)) for k in range(components)]
    off = [
        F.abs(F.covar_pop(at[i], at[j]) - float(i == j)) for i in range(components) for j in range(i, components)
    ]
    by_size = white.groupBy("n", F.size("whitened")).agg(reduce(F.greatest, off) if len(off) > 1 else off[0])
    return max((row[2] for row in by_size.collect() if row[2] is not None), default=0.0)


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding) and component, from 1 by falling variance.

    Every number becomes a whole count of 1/256 steps, rounded down; the fit takes
    each distinct vector once and ``n`` is how many those are. ``deviation`` is the
    exact sum of (n * x - sum of all x) squared over the dimensions, ``whitened`` the
    vector's place along the component in standard deviations, ``explained`` the
    component's share of the variance, and ``identity_error`` how far the covariance
    of all whitened vectors is from the identity, in its worst entry.

    Vectors that are missing, or hold missing or non-finite numbers, have no row.
    Vectors of different lengths are fitted apart. A component without variance has
    no rows, so neither has a single vector or an empty one.
    """
    rows = whole_numbers(vectors)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    fitted = fit(distinct, components)
    error = _identity_error(_apply(distinct.withColumn("vec_id", F.lit(0)), fitted), components)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of")
    return _apply(rows, fitted).select("vec_id", "n", "deviation", each).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        F.col("of.whitened").alias("whitened"),
        F.col("of.explained").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
