"""Embedding whitening: centre vectors, turn them to their main directions, and scale each to deviation one.

The directions come from a Golub-Kahan-Lanczos bidiagonalisation of the centred
rows X.  Each step is one pass over the rows: tasks form their part of the long
vector u = Xv and send back only their part of X'u, which has one number per
dimension.  Every u is a combination of X's columns, so it is kept as that
combination and never stored, and both sides can be orthogonalised against all
earlier vectors on Spark's driver.  The singular values of the small matrix
U'XV are those of X, which gives components and deviations.

Components are fitted to vectors on a grid of 1/256, each different vector once,
so repeated rows don't pull them and sums are exact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.components import saved
from ledgerline.session import checkpoint_root

GRID = 256
COMPONENTS = 4
NOTHING = 1e-12  # relative size below which a vector is only rounding error
SETTLED = 1e-13  # relative residual at which a component is found


@dataclass
class Whitening:
    """What ``fit_whitening`` learned from ``n`` different vectors."""

    n: int
    sums: list[int]  # per dimension, exact
    directions: np.ndarray  # (dimensions, components), unit columns by falling variance
    variances: np.ndarray
    explained: np.ndarray  # shares of the total variance
    identity_error: float  # how far the whitened vectors' covariance is from the identity

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    @property
    def scaled(self) -> np.ndarray:
        """Directions divided by their deviations."""
        return self.directions / np.sqrt(self.variances)


def grid_vectors(rows: DataFrame) -> DataFrame:
    """``rows`` with ``grid``: each number of ``embedding`` in steps of 1/256, rounded down.

    Null vectors, those that hold a null or a number that isn't finite, and those
    with another number of dimensions than most are left out.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = rows.filter(F.coalesce(sound, F.lit(False)))
    size = found.agg(F.mode(F.size("embedding"))).first()[0] or 0
    grid = F.transform(numbers, lambda x: F.floor(x * GRID).cast("long"))
    return found.filter(F.size("embedding") == size).withColumn("grid", grid)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``part(rows)``, an array of ``size`` numbers.

    Each task adds up its own rows, so one row per task is shuffled.
    """

    def parts(batches):
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += part(_matrix(batch.column("grid"))).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], names=["part"])

    sums = vectors.select("grid").mapInArrow(parts, "part array<double>")
    return np.array(sums.agg(*(F.sum(F.get("part", F.lit(i))) for i in range(size))).first(), dtype=float)


def _orthogonal(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    """``vector`` without its parts along the columns of ``others``; twice is enough against rounding."""
    for _ in range(2):
        vector = vector - others @ (others.T @ vector)
    return vector


def leading_directions(product: Callable[[np.ndarray], tuple[np.ndarray, float]], dims: int, wanted: int):
    """Right singular vectors and values of a matrix X, the largest first.

    ``product(z)`` returns X'Xz and the squared length of Xz.  A chain of
    vectors from one random start can't tell directions of equal deviation apart, so once
    the leading ones are found a second chain, as long as all before it, looks for
    others.  The search ends when that changes nothing, or with all dimensions.
    """
    rng = np.random.default_rng(0)
    right = np.zeros((dims, 0))  # v
    combined = np.zeros((dims, 0))  # u = X @ combined
    images = np.zeros((dims, 0))  # X'u
    following, largest, checked, check_at = None, 0.0, None, 0
    while right.shape[1] < dims:
        if following is None:
            following = _orthogonal(rng.normal(size=dims), right)
            following = _orthogonal(following / np.linalg.norm(following), right)
        v = following / np.linalg.norm(following)
        right, following = np.column_stack([right, v]), None
        z = v - combined @ (images.T @ v)
        image, square = product(z)
        along = combined.T @ image
        z, image, square = z - combined @ along, image - images @ along, square - along @ along
        length = np.sqrt(max(square, 0.0))
        largest = max(largest, length)
        if length > NOTHING * largest:
            combined, images = np.column_stack([combined, z / length]), np.column_stack([images, image / length])
            rest = _orthogonal(images[:, -1], right)
            if np.linalg.norm(rest) > NOTHING * largest:
                following = rest
        if not images.shape[1]:
            continue
        left, values, turned = np.linalg.svd(images.T @ right, full_matrices=False)
        n = min(wanted, len(values))
        residuals = images @ left[:, :n] - right @ turned[:n].T * values[:n]
        if n < wanted or right.shape[1] < check_at or np.linalg.norm(residuals, axis=0).max() > SETTLED * largest:
            continue
        if checked is not None and np.allclose(checked, values[:n], rtol=1e-10):
            break
        checked, check_at, following = values[:n], 2 * right.shape[1], None
    if not images.shape[1]:
        return np.zeros((dims, 0)), np.zeros(0)
    _, values, turned = np.linalg.svd(images.T @ right, full_matrices=False)
    n = np.count_nonzero(values[:wanted] > NOTHING * largest)
    return right @ turned[:n].T, values[:n]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit to the different values of ``grid`` in ``vectors``.

    There are fewer components if the vectors vary in fewer directions, and
    none for an empty table or equal vectors.
    """
    fitted, n = saved(vectors.select("grid").distinct())
    dims = len(fitted.first()["grid"]) if n else 0
    if not dims:
        return Whitening(n, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    sums = list(fitted.agg(*(F.sum(F.get("grid", F.lit(i))) for i in range(dims))).first())
    mean = np.array([s / n for s in sums])

    def product(z):
        def part(rows):
            centred = rows - mean
            long = centred @ z
            return np.append(centred.T @ long, long @ long)

        found = _summed(fitted, dims + 1, part)
        return found[:-1], found[-1]

    total = _summed(fitted, 1, lambda rows: ((rows - mean) ** 2).sum())[0] / n
    directions, values = leading_directions(product, dims, components)
    found = Whitening(n, sums, directions, values**2 / n, values**2 / n / (total or 1.0), 0.0)
    if len(values):
        scaled = found.scaled

        def covariance(rows):
            white = (rows - mean) @ scaled
            return white.T @ white

        own = _summed(fitted, len(values) ** 2, covariance).reshape(len(values), -1) / n
        found.identity_error = float(np.abs(own - np.eye(len(values))).max())
    return found


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vectors`` with ``deviation`` and ``whitened``.

    ``vectors`` has ``grid``.  ``whitened`` holds one number per component.
    ``deviation`` is the sum over dimensions of (n * grid - sum) squared, exact;
    it is null if it doesn't fit into a long.  All other columns are kept; those
    of the same names are replaced.
    """
    vectors = vectors.drop("whitened")
    mean, scaled = fitted.mean, fitted.scaled
    kind = T.ArrayType(T.DoubleType())

    def project(batches):
        for batch in batches:
            white = (_matrix(batch.column("grid")) - mean) @ scaled if batch.num_rows else np.zeros((0, 0))
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * white.shape[1]
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "whitened"])

    def add(total, pair):
        apart = F.try_subtract(F.try_multiply(pair["x"], F.lit(fitted.n).cast("long")), pair["s"])
        return F.try_add(total, F.try_multiply(apart, apart))

    sums = F.array(*(F.lit(s).cast("long") for s in fitted.sums)).cast("array<long>")
    pairs = F.zip_with("grid", sums, lambda x, s: F.struct(x.alias("x"), s.alias("s")))
    return vectors.withColumn("deviation", F.aggregate(pairs, F.lit(0).cast("long"), add)).mapInArrow(
        project, T.StructType([*vectors.drop("deviation").schema.fields, T.StructField("deviation", T.LongType()), T.StructField("whitened", kind)])
    )


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector on the four main directions of all vectors, with how well these fit.

    One row per vector and component.  No rows come back if all vectors are equal.
    """
    checkpoint_root(spark)
    vectors = grid_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"))
    vectors = vectors.select("vec_id", "grid")
    fitted = fit_whitening(vectors)
    shares = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    return whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
