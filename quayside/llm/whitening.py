"""Whiten embeddings: turn them into uncorrelated components of variance 1.

The covariance is summed up in whole numbers by Spark, so it is exact whatever the order of
rows. Its eigenvectors come from spectral divide and conquer: the polar factor of the
covariance, less a shift, gives projectors on the parts of space with variances above and
below the shift, and each part is split again until it is one component. The factor is found
by the QR-based dynamically weighted Halley iteration (QDWH). The components, a matrix as
wide as an embedding, then go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored

EPS = np.finfo(float).eps
#: Rows of a product of matrices.
ROWS = 2048


class Moments(NamedTuple):
    """Number of vectors, sums per dimension, and n * n times the covariance; all of them exact."""

    n: int
    sums: list[int]
    products: np.ndarray

    def covariance(self) -> np.ndarray:
        square = self.n * self.n
        return np.array([[x / square for x in row] for row in self.products.tolist()])


class Whitening(NamedTuple):
    """Unit eigenvectors as columns, largest variance first, with their variances and all variance there is."""

    vectors: np.ndarray
    variances: np.ndarray
    total: float


def matrices(batches: Iterator[pa.RecordBatch], column: str, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors as rows of whole numbers."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part, part.column(column).flatten().to_numpy().reshape(part.num_rows, width)


def moments(vectors: DataFrame, width: int) -> Moments:
    """Moments of the rows of ``x``, arrays of ``width`` longs.

    Each task adds up its own rows, centred on the rounded mean, so what is shuffled
    depends on the number of tasks and dimensions only.
    """
    row = vectors.agg(F.count("*"), *[F.sum(F.col("x")[i].cast("decimal(38,0)")) for i in range(width)]).first()
    n, sums = row[0], [int(x or 0) for x in row[1:]]
    if not n:
        return Moments(0, sums, np.zeros((width, width), object))
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    upper = np.triu_indices(width)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width), object)
        for _, x in matrices(batches, "x", width):
            y = x - centre
            # Doubles hold whole numbers up to 2**53; larger products are added up one by one.
            small = float(np.abs(y).max(initial=0)) ** 2 * len(y) < 2 ** 53
            total += (y.astype(float).T @ y.astype(float)).astype(np.int64) if small else y.T.astype(object) @ y.astype(object)
        cells = [str(v) for v in total[upper]]
        yield pa.RecordBatch.from_pydict({"i": pa.array(upper[0], pa.int32()), "j": pa.array(upper[1], pa.int32()), "v": cells})

    cells = (vectors.select("x").mapInArrow(add, "i int, j int, v string").groupBy("i", "j")
             .agg(F.sum(F.col("v").cast("decimal(38,0)")).cast("string").alias("v")).collect())
    off = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]
    products = np.zeros((width, width), object)
    for cell in cells:
        products[cell["i"], cell["j"]] = products[cell["j"], cell["i"]] = n * int(cell["v"]) - off[cell["i"]] * off[cell["j"]]
    return Moments(n, sums, products)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of the polar decomposition of a symmetric matrix, by QDWH."""
    u = a / max(np.linalg.norm(a), np.finfo(float).tiny)
    low = EPS  # bounds the singular values from below; a small bound costs two iterations at most
    one = np.eye(len(a))
    for _ in range(20):
        square = low * low
        d = np.cbrt(4 * (1 - square) / (square * square))
        alpha = np.sqrt(1 + d) + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d)))) / 2
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(gamma) * u, one)))
        new = beta / gamma * u + (alpha - beta / gamma) / np.sqrt(gamma) * q[:len(a)] @ q[len(a):].T
        new = (new + new.T) / 2
        change = np.linalg.norm(new - u)
        u, low = new, min(1.0, low * (alpha + beta * square) / (1 + gamma * square))
        if change < np.cbrt(10 * EPS) and 1 - low < 10 * EPS:
            break
    return u


def eigenvectors(a: np.ndarray) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix as columns, in no order."""
    size, scale = len(a), np.linalg.norm(a)
    if size == 1 or np.linalg.norm(a - np.diag(np.diag(a))) <= EPS * scale:
        return np.eye(size)
    parts = split(a, 8 * size * EPS * scale)
    if parts is None:
        return np.linalg.eigh(a)[1]  # the variances differ by little more than rounding
    return np.hstack([part @ eigenvectors(_symmetric(part.T @ a @ part)) for part in parts])


def split(a: np.ndarray, error: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two spaces that ``a`` maps into themselves, up to ``error``; None if no shift parts them."""
    size, entries = len(a), np.diag(a)
    middle, reach = np.median(entries), np.linalg.norm(a - np.median(entries) * np.eye(size))
    # A shift that is a variance itself parts nothing, so there are others.
    for shift in (middle, entries.mean(), middle + reach / 61, middle - reach / 67):
        projector = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        above = int(round(np.trace(projector)))
        if not 0 < above < size:
            continue
        # The longest columns come first, and the second product removes what rounding left in them.
        order = np.argsort(-np.diag(projector), kind="stable")
        start = np.linalg.qr(projector[:, order])[0][:, :above]
        q = np.linalg.qr(projector @ start, mode="complete")[0]
        if np.linalg.norm(q[:, :above].T @ a @ q[:, above:]) <= error:
            return q[:, :above], q[:, above:]
    return None


def _symmetric(a: np.ndarray) -> np.ndarray:
    return (a + a.T) / 2


def fit(found: Moments) -> Whitening:
    """Components of the covariance; those without variance are left out."""
    covariance = found.covariance()
    vectors = eigenvectors(covariance)
    variances = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-variances, kind="stable")
    total = float(np.trace(covariance))
    order = order[variances[order] > total * len(order) * EPS * 16]
    return Whitening(vectors[:, order], variances[order], total)


def whiten(vectors: DataFrame, found: Moments, fitted: Whitening, components: int, id_col: str) -> DataFrame:
    """(id, whitened, deviation) of every row of ``x``; see ``whitened_embeddings``."""
    width, n = len(found.sums), found.n
    sums = np.array(found.sums, object)
    centre = np.array([s // n for s in found.sums], np.int64)
    rest = np.array([s % n / n for s in found.sums])
    matrix = fitted.vectors[:, :components] / np.sqrt(fitted.variances[:components])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in matrices(batches, "x", width):
            y = ((x - centre) - rest) @ matrix
            if float(np.abs(x - centre).max(initial=0) + 1) ** 2 * float(n) ** 2 * width < 2 ** 62:
                away = ((x * n - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
            else:
                away = ((x.astype(object) * n - sums) ** 2).sum(axis=1).tolist()
            yield pa.RecordBatch.from_arrays(
                [part.column(id_col), pa.array(list(y), pa.list_(pa.float64())),
                 pa.array([v if v < 2 ** 63 else None for v in away], pa.int64())], [id_col, "whitened", "deviation"])

    kind = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(id_col, "x").mapInArrow(project, f"`{id_col}` {kind}, whitened array<double>, deviation long")


def whole_numbers(docs: DataFrame, scale: float, offset: int, vector_col: str) -> DataFrame:
    """Rows whose vector has finite numbers only, with the column ``x``: floor(scale * entry) + offset."""
    entries = F.transform(F.col(f"`{vector_col}`"), lambda c: F.floor(c.cast("double") * scale))
    sound = F.size(vector_col) > 0
    # Beyond 2**52 a double has no fraction left, so its scaled floor says nothing; this also finds NaN and infinity.
    sound &= ~F.exists(vector_col, lambda c: c.isNull() | ~(F.abs(c.cast("double") * scale) < 2.0 ** 52))
    return docs.where(F.coalesce(sound, F.lit(False))).withColumn("x", F.transform(entries, lambda c: c + offset))


def whitened_embeddings(docs: DataFrame, *, components: int = 16, scale: float = 64, offset: int = 1_000_000,
                        id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Leading whitened components of every embedding.

    Entries are first turned into the whole numbers floor(scale * entry) + offset. The components
    are fitted to all different vectors, so copies don't pull them. Returns one row per
    embedding and component: (id, component, n, deviation, whitened, explained,
    identity_error). ``n`` is the number of different vectors; ``deviation`` the squared distance from
    their mean, times n * n, or null if that is no 64-bit number; ``explained`` the
    component's share of all variance; ``identity_error`` how far the covariance of the result is
    from the identity at most.

    Vectors that are null or empty, or have a null, infinite or NaN entry or one beyond 2**52 /
    scale, have no rows. Of vectors of different lengths, those of the most frequent length
    count, the longer of equally frequent ones. Directions without variance are no components,
    so equal vectors give no rows.
    """
    rows = whole_numbers(docs.select(id_col, vector_col), scale, offset, vector_col).select(F.col(id_col).alias("id"), "x")
    schema = f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    widths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return docs.sparkSession.createDataFrame([], schema)
    width = widths["width"]
    rows = rows.where(F.size("x") == width)
    different = stored(rows.groupBy("x").agg(F.lit(0).alias("id")), "different-vectors")
    found = moments(different, width)
    fitted = fit(found)
    components = min(components, len(fitted.variances))
    if not components:
        return docs.sparkSession.createDataFrame([], schema)
    error = identity_error(whiten(different, found, fitted, components, "id"), found.n, components)
    explained = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.variances[:components]])
    return (whiten(rows, found, fitted, components, "id")
            .select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).cast("int").alias("component"), F.lit(found.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def identity_error(result: DataFrame, n: int, components: int) -> float:
    """Largest absolute entry of the covariance of the column ``whitened`` minus the identity."""
    means = result.agg(*[F.avg(F.col("whitened")[i]) for i in range(components)]).first()
    mean = np.array(means, float)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components, components))
        for _, y in matrices(batches, "whitened", components):
            total += (y - mean).T @ (y - mean)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "v": total.ravel()})

    cells = result.select("whitened").mapInArrow(add, "cell long, v double").groupBy("cell").agg(F.sum("v").alias("v"))
    off = F.col("v") / n - F.when(F.col("cell") % (components + 1) == 0, 1.0).otherwise(0.0)
    return cells.agg(F.max(F.abs(off))).first()[0]
