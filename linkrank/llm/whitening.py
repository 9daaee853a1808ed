"""Whiten embeddings: project them on their principal components, each at unit variance.

The covariance is summed by Spark, one partial matrix per task. Its eigenvectors come
from :mod:`linkrank.llm.spectral` and are small enough to go to every task: their size
depends on the length of a vector, never on the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.scratch import save
from linkrank.llm.spectral import eigenvectors

#: Steps of the whole-number grid in a unit of an embedding, and the number that stands for 0.
GRID, ORIGIN = 64, 1_000_000

_MOST_LONG = 2**63 - 1
#: Grid numbers beyond this are held at it, so that differences stay exact.
_FAR = 2**52


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of longs as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass(frozen=True)
class Whitening:
    """Mean, components and eigenvalues of the vectors it was fitted on.

    ``rows``: their number. ``sums``: their exact sum in each dimension. ``components``:
    unit eigenvectors of their covariance, one a column, by falling eigenvalue.
    ``explained``: each one's share of the total variance. ``identity_error``: the largest
    entry of the whitened vectors' measured covariance minus the identity.
    """

    rows: int
    sums: tuple[int, ...]
    eigenvalues: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean; the whole part is taken off before anything is rounded."""
        whole = [s // self.rows for s in self.sums]
        part = [(s - w * self.rows) / self.rows for s, w in zip(self.sums, whole)]
        return (x - np.array(whole, dtype=np.int64)).astype(float) - np.array(part)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of ``(rows * x - sums) ** 2`` over the dimensions, exact; null where a long can't hold it."""
        whole = np.array([s // self.rows for s in self.sums], dtype=np.int64)
        rest = np.array([s % self.rows for s in self.sums], dtype=np.int64)
        near = x - whole
        largest = (int(np.abs(near).max(initial=0)) + 1) * self.rows
        if largest**2 * max(1, x.shape[1]) <= _MOST_LONG:
            return ((near * self.rows - rest) ** 2).sum(axis=1).tolist()
        exact = ((near.astype(object) * self.rows - rest.astype(object)) ** 2).sum(axis=1)
        return [d if d <= _MOST_LONG else None for d in exact]

    def apply(self, vectors: DataFrame, column: str, output: str = "whitened") -> DataFrame:
        """Add ``output``: a struct of ``deviation`` and ``values``, one per component.

        Every row stays. ``column`` holds arrays of longs as long as those it was fitted on;
        an existing column named ``output`` is replaced.
        """

        def transform(x: pa.Array) -> pa.Array:
            rows = _matrix(x)
            values = self.whitened(rows)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * values.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
            return pa.StructArray.from_arrays(
                [pa.array(self.deviations(rows), pa.int64()), lists], ["deviation", "values"]
            )

        added = F.arrow_udf(transform, "deviation long, values array<double>")
        return vectors.withColumn(output, added(column))


def _sums(vectors: DataFrame, column: str) -> tuple[int, tuple[int, ...]]:
    """Number of vectors and their exact sums; halves keep each partial sum within a long."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0))
            high, low = (x >> 26).sum(axis=0), (x & (2**26 - 1)).sum(axis=0)
            yield pa.RecordBatch.from_pydict(
                {"i": np.arange(len(high)), "n": np.full(len(high), len(x)), "high": high, "low": low}
            )

    rows = (
        vectors.select(column).mapInArrow(partial, "i long, n long, high long, low long")
        .groupBy("i").agg(F.sum("n").alias("n"), F.sum("high").alias("high"), F.sum("low").alias("low"))
        .orderBy("i").collect()
    )
    return (rows[0].n if rows else 0), tuple((r.high << 26) + r.low for r in rows)


def _products(vectors: DataFrame, column: str, prepare) -> np.ndarray:
    """Sum over all vectors of the outer product of ``prepare(x)`` with itself."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            y = prepare(_matrix(batch.column(0)))
            total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_pydict({"i": i, "j": j, "value": total[i, j]})

    cells = (
        vectors.select(column).mapInArrow(partial, "i long, j long, value double")
        .groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    )
    i, j = (cells.column(c).to_numpy() for c in ("i", "j"))
    out = np.zeros((i.max(initial=-1) + 1,) * 2)
    out[i, j] = out[j, i] = cells.column("value").to_numpy()
    return out


def fit_whitening(vectors: DataFrame, column: str, most: int = 16) -> Whitening | None:
    """Fit up to ``most`` components on ``column``, arrays of longs of one length.

    Every row counts once; drop repeated vectors first if they should not weigh more.
    The vectors are read three times, so pass a saved table. Directions without variance
    can't be scaled to 1 and give no component. Without vectors the result is null.
    """
    rows, sums = _sums(vectors, column)
    if not rows:
        return None
    size = len(sums)
    start = Whitening(rows, sums, np.ones(size), np.eye(size), np.ones(size), 0.0)
    covariance = _products(vectors, column, start.centred) / rows
    values, components = eigenvectors(covariance)
    kept = min(most, int((values > max(values[0], 0.0) * size * np.finfo(float).eps).sum()))
    fitted = Whitening(
        rows, sums, values[:kept], components[:, :kept], values[:kept] / max(np.trace(covariance), 1e-300), 0.0
    )
    if not kept:
        return fitted
    measured = _products(vectors, column, fitted.whitened) / rows
    error = float(np.abs(measured - np.eye(kept)).max())
    return Whitening(rows, sums, fitted.eigenvalues, fitted.components, fitted.explained, error)


def on_grid(embedding: Column) -> Column:
    """Entries as whole steps of ``1 / GRID`` above ``ORIGIN``."""
    return F.transform(
        embedding,
        lambda c: F.greatest(F.lit(-_FAR), F.least(F.lit(_FAR), F.floor(c.cast("double") * GRID))) + F.lit(ORIGIN),
    )


def usable(embedding: Column) -> Column:
    """True for vectors with at least one entry, all of them finite numbers."""
    finite = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return F.coalesce((F.size(embedding) > 0) & finite, F.lit(False))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable row of ``embeddings`` along up to 16 whitened principal components.

    One row per input row and component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors fitted), ``deviation`` (exact squared distance from
    the mean, times ``n`` squared), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error``. Repeated vectors count once in the fit, and each
    repeated row is returned. Null vectors and ones with a null or non-finite entry are
    dropped; so are ones whose length is not the commonest one (the longer of two equally
    common). A table without usable rows gives no rows.
    """
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(usable(F.col("embedding")))
    length = table.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    table = table.where(F.size("embedding") == (length.length if length else 0))
    table = table.select("vec_id", on_grid(F.col("embedding")).alias("x"))
    fitted = fit_whitening(save(table.select("x").distinct(), "vectors"), "x")
    if fitted is None:
        fitted = Whitening(1, (), np.ones(0), np.ones((0, 0)), np.ones(0), 0.0)
    shares = F.array(*[F.lit(float(e)) for e in fitted.explained]).cast("array<double>")
    return fitted.apply(table, "x").select(
        "vec_id", F.col("whitened.deviation").alias("deviation"), F.posexplode("whitened.values").alias("at", "value")
    ).select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(fitted.rows).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(shares, "at").alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
