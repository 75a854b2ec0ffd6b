"""Whiten embeddings along their main components by Golub-Kahan-Lanczos bidiagonalisation.

The rows X, less their mean, are only ever multiplied: a pass over them takes some directions v
to Xv and back to the transpose of X times that. Between passes, both sides are made orthogonal to
everything found before, in full. The few numbers that link the two sides form a block-bidiagonal
matrix whose singular value decomposition gives the components and their deviations.

Left vectors have one number per row of X, so they are never stored: each is X times a short
vector, and so are its products with other left vectors. Several directions go through one pass
together, which also finds components of equal deviation.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from burnwatch.session import materialize

COMPONENTS = 8
BLOCK = 8                       # directions in one pass over the rows
ROWS = 4_096                    # rows stored as one matrix
CLOSE = 1e-13                   # what a component may still lack, as a share of the largest
LARGEST = 2 ** 50               # entries are held to this, so that a matrix's sums fit a long


def matrix_of(column, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def packed(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Vectors of whole numbers as matrices of up to ``ROWS`` rows, with their column sums."""
    def run(batches):
        for batch in batches:
            x = matrix_of(batch.column(0), dimensions)
            for part in (x[i:i + ROWS] for i in range(0, len(x), ROWS)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.tobytes()], pa.binary()), pa.array([len(part)], pa.int64()),
                     pa.array([part.sum(0).tolist()], pa.list_(pa.int64()))],
                    names=["rows", "n", "sums"])

    return materialize(vectors.mapInArrow(run, "rows binary, n long, sums array<long>"))


def less(whole: np.ndarray, rest: np.ndarray):
    """A function that takes ``whole`` and then ``rest`` from rows; it travels to workers alone."""
    return lambda x: (x - whole) - rest


class Centred:
    """Stored rows less their mean, which are only reached by products."""

    def __init__(self, vectors: DataFrame, dimensions: int):
        self.rows = packed(vectors, dimensions)
        self.n = self.rows.agg(F.sum("n")).first()[0]
        exact = dict(self.rows.select(F.posexplode("sums").alias("i", "s")).groupBy("i")
                     .agg(F.sum(F.col("s").cast("decimal(20,0)"))).collect())
        self.sums = [int(exact[i]) for i in range(dimensions)]
        # The mean as a whole number and a rest, so that subtracting it loses nothing.
        whole = [(2 * s + self.n) // (2 * self.n) for s in self.sums]
        self.centre = less(np.array(whole, np.int64), np.array(
            [(s - w * self.n) / self.n for s, w in zip(self.sums, whole)]))

    def there_and_back(self, directions: np.ndarray) -> tuple[np.ndarray, float]:
        """The transpose of X times (X times ``directions``), and the sum of X's squares."""
        shape, centre = directions.shape, self.centre

        def run(batches):
            total, squares = np.zeros(shape), 0.0
            for batch in batches:
                for stored in batch.column(0):
                    x = centre(np.frombuffer(stored.as_buffer(), np.int64).reshape(-1, shape[0]))
                    total += x.T @ (x @ directions)
                    squares += (x ** 2).sum()
            yield pa.RecordBatch.from_arrays(
                [pa.array([[*total.ravel(), squares]], pa.list_(pa.float64()))], names=["part"])

        # Each task sends one short list; they are added up in Spark.
        parts = self.rows.select("rows").mapInArrow(run, "part array<double>")
        sums = (parts.select(F.posexplode("part").alias("i", "value")).groupBy("i")
                .agg(F.sum("value").alias("value")).collect())
        flat = np.zeros(directions.size + 1)
        for r in sums:
            flat[r["i"]] = r["value"]
        return flat[:-1].reshape(shape), flat[-1]


def apart(vectors: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The directions of ``vectors`` that ``found`` (orthonormal columns) lacks, orthonormal."""
    kept = found
    for v in vectors.T:
        size = np.linalg.norm(v)
        for _ in range(2):                  # once more, for what rounding left
            v = v - kept @ (kept.T @ v)
        if np.linalg.norm(v) > 1e-10 * size:
            v = v / np.linalg.norm(v)
            v = v - kept @ (kept.T @ v)
            kept = np.column_stack([kept, v / np.linalg.norm(v)])
    return kept[:, found.shape[1]:]


def main_components(x: Centred, count: int, block: int = BLOCK, seed: int = 11):
    """(components as columns, their deviations, sum of squares): unit vectors by falling
    deviation of the centred rows along them."""
    dimensions = len(x.sums)
    rng = np.random.default_rng(seed)
    right = np.zeros((dimensions, 0))               # v: orthonormal
    left = np.zeros((dimensions, 0))                # w: each left vector u is Xw
    back = np.zeros((dimensions, 0))                # the transpose of X times u
    new = apart(rng.normal(size=(dimensions, min(block, dimensions))), right)
    while True:
        right = np.column_stack([right, new])
        # Left vectors are orthogonal if Xw is; u'Xw is known from the passes before.
        start = new - left @ (back.T @ new)
        returned, squares = x.there_and_back(start)
        for w, g in zip(start.T, returned.T):
            for _ in range(2):
                share = back.T @ w
                w, g = w - left @ share, g - back @ share
            length = w @ g
            if length > 1e-22 * squares:
                left = np.column_stack([left, w / np.sqrt(length)])
                back = np.column_stack([back, g / np.sqrt(length)])
        turned_left, found, turned = np.linalg.svd(back.T @ right)
        values = np.zeros(right.shape[1])
        values[:len(found)] = found
        top = slice(0, min(count, len(found)))
        lacking = back @ turned_left[:, top] - right @ turned[top].T * values[top]
        close = np.linalg.norm(lacking, axis=0).max(initial=0) <= CLOSE * values[0]
        if right.shape[1] == dimensions or (close and len(found) >= count):
            return right @ turned[:count].T, values[:count] / np.sqrt(x.n), squares / x.n
        new = apart(back[:, -new.shape[1]:], right)
        wanted = min(block, dimensions - right.shape[1])
        while new.shape[1] < wanted:
            # The rows lead nowhere else from here; go on from other directions.
            more = rng.normal(size=(dimensions, wanted - new.shape[1]))
            new = np.column_stack([new, apart(more, np.column_stack([right, new]))])


def whiten_space(rows: DataFrame, dimensions: int, components: int, kind: str) -> DataFrame:
    """``whiten`` for vectors of one length."""
    x = Centred(rows.select("v"), dimensions)
    axes, deviations, variance = main_components(x, min(components, dimensions))
    flat = deviations <= 1e-9 * np.sqrt(variance)   # no variance: nothing to scale to one
    scaled = axes / np.where(flat, 1.0, deviations)
    covariance = (scaled.T @ x.there_and_back(scaled)[0] / x.n)[~flat][:, ~flat]
    error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
    explained = (deviations ** 2 / variance if variance else np.zeros(len(flat))).tolist()
    n, centre = x.n, x.centre
    sums = np.array([s % 2 ** 64 for s in x.sums], np.uint64).view(np.int64)

    def run(batches):
        for batch in batches:
            v = matrix_of(batch.column("v"), dimensions)
            away = centre(v)
            y = away @ scaled
            y[:, flat] = np.nan
            # Whole numbers wrap around, which changes nothing where the result fits.
            deviation = ((n * v - sums) ** 2).sum(1)
            fits = ((n * away) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-12)
            ends = np.arange(0, y.size + 1, len(flat), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(deviation, mask=~fits),
                 pa.ListArray.from_arrays(ends, pa.array(y.ravel(), mask=np.isnan(y.ravel())))],
                names=["id", "deviation", "whitened"])

    shares = F.array(*[F.lit(e) for e in explained])
    return (rows.mapInArrow(run, f"id {kind}, deviation long, whitened array<double>")
            .select("id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
            .select(F.col("id").alias("vec_id"), (F.col("i") + 1).alias("component"),
                    F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(shares, F.col("i") + 1).alias("explained"),
                    F.lit(error).alias("identity_error")))


def whole_numbers(vector, steps: int = 1024):
    """A vector in whole steps of ``1 / steps``, null where an entry is null or not finite."""
    values = vector.cast("array<double>")
    fine = F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    limit = float(LARGEST)
    return F.when(fine, F.transform(values, lambda c: F.greatest(F.lit(-limit), F.least(
        F.lit(limit), F.floor(c * steps).cast("double"))).cast("long")))


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: the id as ``vec_id``, ``component`` from 1 by falling
    variance, ``n`` vectors in all, ``deviation``, ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error``, the largest difference between the covariance
    of ``whitened`` and the identity.

    Vectors hold whole numbers (see :func:`whole_numbers`), so that sums and ``deviation``, the
    squared distance from the mean times the square of ``n``, are exact; ``deviation`` is null
    where it exceeds a long. Null vectors, empty ones and those with a null entry are left out.
    Vectors of another length are a space of their own. Along a component without variance
    ``whitened`` is null. Repeated rows count as often as they occur; other columns are ignored.
    """
    values = F.col(vector_col).cast("array<long>")
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("id"), values.alias("v")).where(
        (F.size("v") > 0) & F.forall("v", lambda c: c.isNotNull()))
    lengths = [r[0] for r in rows.select(F.size("v")).distinct().collect()]
    spaces = [whiten_space(rows.where(F.size("v") == d), d, components, kind)
              for d in sorted(lengths)]
    empty = vectors.sparkSession.createDataFrame([], (
        f"vec_id {kind}, component int, n long, deviation long, whitened double, "
        "explained double, identity_error double"))
    return reduce(DataFrame.unionByName, spaces) if spaces else empty
