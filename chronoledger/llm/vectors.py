"""Tables of vectors: which rows are usable, and blocks of them for numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_dimension(rows: DataFrame, column: str) -> int:
    """The length of most vectors of a column; of lengths as frequent, the least. 1 if there are none."""
    sizes = rows.select(F.size(column).alias("size")).where("size > 0").groupBy("size").count()
    most = sizes.orderBy(F.desc("count"), "size").first()
    return most["size"] if most else 1


def finite_vectors(rows: DataFrame, column: str, dimension: int) -> DataFrame:
    """The rows whose vectors have that length and hold finite numbers only, as array<double>."""
    vector = F.col(column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where((F.size(vector) == dimension) & finite).withColumn(column, vector)


def matrix(column: pa.Array, dimension: int) -> np.ndarray:
    """A list column of equally long vectors as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def as_blocks(rows: DataFrame, column: str, dimension: int, dtype: type, size: int = 4096) -> DataFrame:
    """The vectors of a list column as the bytes of matrices of up to `size` rows: one column, `block`."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch.column(0), dimension).astype(dtype)
            blocks = [own[i : i + size].tobytes() for i in range(0, len(own), size)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], names=["block"])

    return rows.select(column).mapInArrow(pack, "block binary")
