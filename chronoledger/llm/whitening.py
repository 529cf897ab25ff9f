"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The rows, less their mean, are a matrix X with far more rows than columns. Starting from a random
direction v, distributed products u = Xv and X'u alternate. Each new vector is made orthogonal to all
earlier ones of its side, which leaves a small bidiagonal matrix whose singular values and vectors
give those of X: the principal components and the deviations along them.

The vectors u have as many entries as the table has rows. None is ever stored: each is kept as the
short vector w for which it equals Xw, and tasks rebuild their part of it where they need it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.llm.tables import stored
from chronoledger.llm.vectors import as_blocks, finite_vectors, matrix, usual_dimension

#: Bytes of vectors that a task reads in every step.
PART_BYTES = 1 << 23
#: Largest error of a component, as a share of the greatest deviation, at which the iteration stops.
TOLERANCE = 1e-14
#: Lengths below this share of the greatest singular value are rounding errors.
NOTHING = 1e-13
#: Deviations below this share of the greatest one are rounding errors, not components.
LEAST_DEVIATION = 1e-7


@dataclass(frozen=True)
class Whitening:
    """Principal components (rows) by falling deviation along them, and the exact sums of the fitted rows."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates along the components, in deviations."""
        return (vectors - self.sums / self.rows) @ self.components.T / self.deviations


def _summed(blocks: DataFrame, dimension: int, function) -> tuple[np.ndarray, ...]:
    """The sums of the arrays that `function` makes of each block, added up by tasks in two steps."""

    def own(row) -> tuple[np.ndarray, ...]:
        return function(np.frombuffer(row["block"], np.int64).reshape(-1, dimension))

    return blocks.rdd.map(own).treeReduce(lambda a, b: tuple(x + y for x, y in zip(a, b, strict=True)))


def _away_from(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The part of a vector that is orthogonal to the rows of `basis`; the second pass removes rounding errors."""
    for _ in range(2):
        vector = vector - basis.T @ (basis @ vector)
    return vector


def _singular(blocks: DataFrame, dimension: int, mean: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest singular values of the centred rows, and their right singular vectors as rows."""

    def products(direction: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, ...]:
        """For u = X direction: u'u, the products of u with the earlier left vectors, and X'u."""

        def own(block: np.ndarray) -> tuple[np.ndarray, ...]:
            centred = block - mean
            left = centred @ direction
            return left @ left, (centred @ earlier.T).T @ left, left @ centred

        return _summed(blocks, dimension, own)

    right = np.zeros((0, dimension))  # v of each step
    left = np.zeros((0, dimension))  # w of each step: its left vector is Xw
    returned = np.zeros((0, dimension))  # X'u of each step
    diagonal, beside = [], []
    random = np.random.default_rng(5)
    new = random.normal(size=dimension)
    while len(right) < dimension:
        right = np.vstack([right, new / np.linalg.norm(new)])
        along, greatest = right[-1], max(diagonal, default=0.0)
        while True:
            square, shares, back = products(along, left)
            rest = square - shares @ shares
            along, back = along - shares @ left, back - shares @ returned
            # Where little is left, rounding errors count: take the products of the rest itself.
            if rest > 0.01 * square or rest <= (NOTHING * greatest) ** 2:
                break
        length = np.sqrt(rest) if rest > (NOTHING * greatest) ** 2 else 0.0
        left = np.vstack([left, along / length if length else 0 * along])
        returned = np.vstack([returned, back / length if length else 0 * back])
        diagonal.append(length)
        if len(right) == dimension:
            break
        new = _away_from(returned[-1], right)
        next_beside = np.linalg.norm(new)
        turned, values, _ = np.linalg.svd(np.diag(diagonal) + np.diag(beside, 1))
        if next_beside <= NOTHING * values[0]:
            # All that this start can reach is covered; equal deviations need another start.
            new, next_beside = _away_from(random.normal(size=dimension), right), 0.0
        elif len(diagonal) >= wanted and next_beside * np.abs(turned[-1, :wanted]).max() <= TOLERANCE * values[0]:
            break
        beside.append(next_beside)
    _, values, vectors = np.linalg.svd(np.diag(diagonal) + np.diag(beside, 1))
    return values[:wanted], vectors[:wanted] @ right


def fit_whitening(blocks: DataFrame, dimension: int, components: int = 8) -> Whitening:
    """The leading principal components of all rows, given as blocks of 64-bit integers (at least one row).

    There are fewer components where the rows vary in fewer directions. The divisor is the number of rows.
    """
    rows, sums = _summed(blocks, dimension, lambda own: (len(own), own.sum(0)))
    mean = sums / rows
    (square,) = _summed(blocks, dimension, lambda own: (((own - mean) ** 2).sum(),))
    values, vectors = _singular(blocks, dimension, mean, min(components, dimension))
    real = values > LEAST_DEVIATION * max(values, default=0.0)
    return Whitening(rows, sums, vectors[real], values[real] / np.sqrt(rows), float(square) / rows)


def identity_error(blocks: DataFrame, dimension: int, model: Whitening) -> float:
    """Greatest entry, in absolute value, of the whitened rows' covariance less the identity matrix."""

    def own(block: np.ndarray) -> tuple[np.ndarray, ...]:
        white = model.apply(block)
        return white.sum(0), white.T @ white

    sums, products = _summed(blocks, dimension, own)
    mean = sums / model.rows
    return float(np.abs(products / model.rows - np.outer(mean, mean) - np.eye(len(mean))).max(initial=0.0))


def _squared_deviation(block: np.ndarray, model: Whitening) -> np.ndarray:
    """Sum over the dimensions of (rows * x - sum of x)^2, exactly; an error where 64 bits cannot hold it."""
    # 64-bit sums would wrap around unnoticed; those of doubles are off by far less than the part kept free here.
    sizes = ((model.rows * block.astype(np.float64) - model.sums) ** 2).sum(1)
    if sizes.max(initial=0.0) >= 2.0**63 * (1 - 1e-9):
        raise OverflowError("the squared deviation from the exact mean exceeds 64 bits; scale the vectors down")
    return ((model.rows * block - model.sums) ** 2).sum(1)


def whitened(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    components: int = 8,
    scale: float = 1024.0,
    shift: int = 100_000,
) -> DataFrame:
    """Every vector's coordinates along the leading principal components, in standard deviations.

    Components are fitted to all rows, after each entry c became the integer floor(scale * c) + shift,
    so that sums are exact in any order. One row per vector and component: the id (named as before),
    component (from 1, by falling deviation), n (vectors), deviation (the vector's exact squared
    distance from the mean, times n squared), whitened, explained (share of the variance) and
    identity_error (how far the whitened covariance is from the identity).

    Vectors that are null, hold null, infinite or undefined entries, or have another length than most
    are left out. Repeated rows and null ids are rows like others. Other columns are ignored. Equal
    vectors, or no more than one, have no components and give no rows.
    """
    dimension = usual_dimension(vectors, vector_column)
    usable = finite_vectors(vectors, vector_column, dimension)
    whole = F.transform(vector_column, lambda c: F.floor(F.lit(scale) * c).cast("long") + F.lit(shift).cast("long"))
    rows = usable.select(F.col(id_column).alias("id"), whole.alias("x"))
    blocks = stored(as_blocks(rows, "x", dimension, np.int64), "whitening-blocks")
    kind = rows.schema["id"].dataType.simpleString()
    outcome = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    schema = f"`{id_column}` {kind}, {outcome}"
    size = blocks.agg(F.sum(F.octet_length("block"))).first()[0]
    if not size:
        return rows.sparkSession.createDataFrame([], schema)
    # Every step reads all blocks once, so small files must not each cost a task.
    blocks = blocks.coalesce(size // PART_BYTES + 1)
    model = fit_whitening(blocks, dimension, components)
    error = identity_error(blocks, dimension, model)
    explained = model.deviations**2 / model.total_variance if len(model.deviations) else np.zeros(0)

    def turn(batches):
        found = len(model.deviations)
        for batch in batches:
            own = matrix(batch.column("x"), dimension)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(np.repeat(np.arange(len(own)), found))),
                    pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(own))),
                    pa.array(np.full(len(own) * found, model.rows, np.int64)),
                    pa.array(np.repeat(_squared_deviation(own, model), found)),
                    pa.array(model.apply(own).ravel()),
                    pa.array(np.tile(explained, len(own))),
                    pa.array(np.full(len(own) * found, error)),
                ],
                names=[id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(turn, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their 8 leading principal components."""
    return whitened(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
