"""Whitening of embedding vectors by shifted Cholesky QR.

The centred vectors, one a row, are factored into orthonormal columns and a
small triangle R without ever leaving their partitions.  Each pass adds up the
Gram matrix of the rows, takes its Cholesky factor and has the next pass solve
every row for it, so the rows come closer to orthonormal and R is the product of
the factors.  The first Gram matrix is shifted, which keeps its factor defined
where squaring has lost the small directions; later passes recover them.  The
singular values and vectors of R are those of the rows.

Rows are left out of the fit and the result if their vector is null, holds null
or non-finite entries, or has another length than most.  Repeated vectors count
as often as they occur.  Directions in which all vectors agree have no
component, so there may be fewer than asked for, and none for an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popframe.llm.scratch import fresh_name, stored

PASSES = 3


@dataclass
class Whitening:
    """What was learnt from ``count`` vectors; component k is column k of ``directions``."""

    count: int
    sums: list
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as whole numbers and the rest, so that subtracting one after the other loses no digits."""
        means = [Fraction(s) / max(1, self.count) for s in self.sums]
        whole = [m.numerator // m.denominator for m in means]
        return np.array(whole, float), np.array([float(m - w) for m, w in zip(means, whole)])

    def project(self, vector: Column) -> Column:
        """ARRAY<DOUBLE> of a vector's whitened components."""
        (whole, rest), solved = self.centre(), self.directions / np.sqrt(self.variances)

        @F.pandas_udf("array<double>")
        def projected(vectors: pd.Series) -> pd.Series:
            return pd.Series(list((np.stack(vectors) - whole - rest) @ solved)) if len(vectors) else pd.Series([], dtype=object)

        return projected(vector)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is complete, finite and as long as most (of equally frequent lengths: the greatest)."""
    finite = vectors.where(F.col(column).isNotNull() & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < F.lit(float("inf")))))
    sizes = finite.groupBy(F.size(column).alias("size")).agg(F.count(F.lit(1)).alias("n"))
    usual = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    return finite.where(F.size(column) == (usual["size"] if usual else 0))


def _gram(vectors: DataFrame, column: str, model: Whitening, solve: np.ndarray) -> np.ndarray:
    """Gram matrix of the centred rows times ``solve``; every task adds up its own rows first."""
    (whole, rest), width = model.centre(), solve.shape[1]

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                rows = batch[0].flatten().to_numpy().reshape(batch.num_rows, -1)
                rows = (rows - whole - rest) @ solve
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(width)), pa.array(total.tolist(), pa.list_(pa.float64()))], ["i", "row"])

    rows = vectors.select(column).mapInArrow(part, "i long, row array<double>").groupBy("i").agg(
        F.array(*(F.sum(F.get("row", j)) for j in range(width))).alias("row"))
    return np.array([r["row"] for r in rows.orderBy("i").collect()]).reshape(width, width)


def fit(vectors: DataFrame, column: str, components: int) -> Whitening:
    """Learn the whitening of all ``vectors``, which must be usable."""
    first = vectors.select(F.size(column).alias("size")).first()
    width = first["size"] if first else 0
    seen = vectors.agg(F.count(F.lit(1)).alias("n"), *(F.sum(F.get(column, j)).alias(f"s{j}") for j in range(width))).first()
    model = Whitening(seen["n"], [seen[f"s{j}"] for j in range(width)], np.zeros((width, 0)), np.zeros(0), 0.0, 0.0)
    if not width:
        return model
    solve = triangle = np.eye(width)
    for k in range(PASSES):
        gram = _gram(vectors, column, model, solve)
        if k == 0:
            model.total_variance = float(np.trace(gram)) / model.count
        if not np.trace(gram):
            return model
        shift = 11 * width * (model.count + width + 1) * np.finfo(float).eps / 2 * np.trace(gram)
        try:
            factor = np.linalg.cholesky(gram + (shift * np.eye(width) if k == 0 else 0)).T
        except np.linalg.LinAlgError:  # some direction is empty
            factor = np.linalg.cholesky(gram + shift * np.eye(width)).T
        triangle = factor @ triangle
        solve = np.linalg.inv(triangle)
    _, sizes, across = np.linalg.svd(triangle / np.sqrt(model.count))
    model.directions, model.variances = across.T[:, :components], sizes[:components] ** 2
    covariance = _gram(vectors, column, model, model.directions / np.sqrt(model.variances)) / model.count
    # An empty direction has a singular value by the shift alone, and no variance.
    real = np.diag(covariance) > 0.5
    model.directions, model.variances = model.directions[:, real], model.variances[real]
    model.identity_error = float(np.abs(covariance[np.ix_(real, real)] - np.eye(real.sum())).max(initial=0.0))
    return model


def whiten(vectors: DataFrame, column: str, components: int = 32) -> tuple[DataFrame, str, Whitening]:
    """Usable rows of ``vectors`` with their whitened components in an added ARRAY<DOUBLE> column, its name, and the model."""
    rows = stored(usable(vectors, column), "usable-vectors")
    model, name = fit(rows, column, components), fresh_name(vectors, "whitened")
    return rows.withColumn(name, model.project(F.col(column))), name, model
