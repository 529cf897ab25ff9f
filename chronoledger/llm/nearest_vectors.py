"""Approximate nearest neighbours with randomly rotated one-bit codes.

Every vector, taken from the common centre and scaled to length 1, is rotated at random and kept as
one sign bit per dimension. A code's inner product with a query, divided by the code's own
correction scalar, estimates the vector's inner product with the query without bias, and its error
has a bound that follows from the same scalar. Only vectors whose distance could, within the bound,
be among the nearest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Standard deviations of the estimate that the error bound spans.
ERROR_BOUND = 3.0
#: Share of squared lengths that single precision may be off by.
ROUNDING = 1e-5
#: Vectors and queries that are compared at once.
BLOCK_ROWS = 4096
QUERY_ROWS = 256
#: Parts of the vectors and of the queries; each two of them meet in one group. Few parts keep copies few:
#: there are more than `PARTS` only where a part would exceed the rows that one task can hold.
PARTS = 32
PART_ROWS = 8192
MOST_PART_ROWS = 250_000
MOST_PART_QUERIES = 100_000


def _usable(vector: Column, dimension: int) -> Column:
    """No nulls, no infinite or undefined components, not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimension) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rotation(dimension: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(11).normal(size=(dimension, dimension)))[0]


def _blocks(vectors: DataFrame, centre: np.ndarray) -> DataFrame:
    """Blocks of vectors, each one row: ids, packed codes, lengths and correction scalars, and the vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = _rotation(len(centre))
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                ids = part.column("vec_id").to_numpy()
                own = part.column("vector").flatten().to_numpy().reshape(len(ids), len(centre))
                turned = (own - centre) @ rotation
                length = np.maximum(np.linalg.norm(turned, axis=1), 1e-300)
                # Inner product of the unit vector with its code, whose components are +-1 / sqrt(dimension).
                scalar = np.abs(turned).sum(1) / length / np.sqrt(len(centre))
                packed = [ids, np.packbits(turned > 0, axis=1), np.stack([length, scalar], axis=1), own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([values.tobytes()], pa.binary()) for values in packed], names=["ids", "codes", "scalars", "vectors"]
                )

    return vectors.mapInArrow(pack, "ids binary, codes binary, scalars binary, vectors binary")


def _joined(blocks: pa.Table, name: str, kind: type, width: int) -> np.ndarray:
    """A column of all blocks as the rows of one matrix."""
    joined = b"".join(blocks.column(name).to_pylist())
    return np.frombuffer(joined, kind).reshape(len(joined) // np.dtype(kind).itemsize // width, width)


def _nearest(owner: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k candidates of least score of every owner, ties by id."""
    order = np.lexsort([ids, scores, owner])
    owner, ids, scores = owner[order], ids[order], scores[order]
    best = np.arange(len(owner)) - np.searchsorted(owner, owner) < k
    return owner[best], ids[best], scores[best]


def _search(dimension: int, centre: np.ndarray, k: int):
    """Compares a part of the vectors with a part of the queries; gives each query's k nearest of that part.

    Least possible squared distances come from one matrix product each: first by the codes, with their
    error bound, then by the vectors of those still possible, in single precision. Few are left for an exact check.
    """

    def search(blocks: pa.Table, query_blocks: pa.Table) -> pa.Table:
        rotation = _rotation(dimension)
        ids, query_ids = _joined(blocks, "ids", np.int64, 1)[:, 0], _joined(query_blocks, "ids", np.int64, 1)[:, 0]
        codes = _joined(blocks, "codes", np.uint8, (dimension + 7) // 8)
        lengths, scalars = _joined(blocks, "scalars", np.float64, 2).T
        vectors, queries = (_joined(side, "vectors", np.float64, dimension) for side in (blocks, query_blocks))
        unit = max(lengths.max(initial=0.0), np.linalg.norm(queries - centre, axis=1).max(initial=0.0)) or 1.0
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for first in range(0, len(queries), QUERY_ROWS):
            asked, asked_ids = queries[first : first + QUERY_ROWS], query_ids[first : first + QUERY_ROWS]
            centred = (asked - centre) / unit
            own = np.linalg.norm(centred, axis=1)
            sizes = np.ones_like(own), own**2 * (1 - ROUNDING), own
            by_code, by_vector = (np.vstack([q.T, *sizes]).astype(np.float32) for q in (centred @ rotation, centred))
            best = found[0]
            reach = np.full(len(asked), np.inf)  # distance of the k-th nearest so far
            for start in range(0, len(ids), BLOCK_ROWS):
                rows = slice(start, start + BLOCK_ROWS)
                length, scalar = lengths[rows] / unit, scalars[rows]
                error = np.sqrt(np.maximum(1 - scalar**2, 0) / max(dimension - 1, 1)) / scalar * length
                signs = np.unpackbits(codes[rows], axis=1, count=dimension) * 2.0 - 1
                square, one, slack = length**2 * (1 - ROUNDING), np.ones_like(length), -2 * ROUNDING * length
                scaled = signs * (-2 * length / scalar / np.sqrt(dimension))[:, None]
                coded = np.column_stack([scaled, square, one, slack - 2 * ERROR_BOUND * error])
                whole = np.column_stack([(vectors[rows] - centre) * (-2 / unit), square, one, slack])
                other = ids[rows, None] != asked_ids
                distance = whole.astype(np.float32) @ by_vector
                limit = (reach / unit) ** 2
                if np.isinf(limit).any() and len(distance) >= k:
                    most = np.partition(np.where(other, distance, np.inf), k - 1, axis=0)[k - 1]
                    limit = np.minimum(limit, most + 2 * ROUNDING * (length.max() + own) ** 2)
                limit = limit.astype(np.float32) * np.float32(1 + ROUNDING)
                row, query = np.nonzero((coded.astype(np.float32) @ by_code <= limit) & (distance <= limit) & other)
                exact = np.sqrt(((vectors[rows][row] - asked[query]) ** 2).sum(1))
                near = exact <= reach[query]
                new = query[near], ids[rows][row[near]], exact[near]
                best = _nearest(*map(np.concatenate, zip(best, new, strict=True)), k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(asked)) == k)
                reach[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
            found.append((asked_ids[best[0]], *best[1:]))
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return search


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding", k: int = 10
) -> DataFrame:
    """The k vectors of smallest Euclidean distance to each query: query_id, rank from 1, vec_id, score.

    Both tables hold an integer id and a list of numbers. Ties go to the smaller id. A query is not
    compared with rows of its own id. Vectors that are null or zero, hold null, infinite or undefined
    components, or have another length than most take no part; nor do rows without an id. Repeated
    rows are separate candidates, but repeated queries are answered once. Other columns are ignored.
    """

    def plain(rows: DataFrame) -> DataFrame:
        kind = "array<double>"
        return rows.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast(kind).alias("vector"))

    sizes = plain(vectors).where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    most = sizes.orderBy(F.desc("count"), "size").first()
    dimension = most["size"] if most else 1
    usable = _usable(F.col("vector"), dimension) & F.col("vec_id").isNotNull()
    rows, asked = plain(vectors).where(usable), plain(queries).where(usable).dropDuplicates(["vec_id"])
    summary = rows.agg(F.count("*"), *(F.avg(F.col("vector")[i]) for i in range(dimension))).first()
    centre = np.array([x or 0.0 for x in summary[1:]])
    # Every part of the vectors meets every part of the queries.
    parts = max(min(summary[0] // PART_ROWS + 1, PARTS), summary[0] // MOST_PART_ROWS + 1)
    query_parts = queries.count() // MOST_PART_QUERIES + 1
    one, each = "pmod(xxhash64(ids), {0}L) as {1}", "explode(sequence(0L, {0}L - 1)) as {1}"
    blocks = _blocks(rows, centre).selectExpr("*", one.format(parts, "part"), each.format(query_parts, "query_part"))
    query_blocks = _blocks(asked, centre).selectExpr(
        "ids", "vectors", each.format(parts, "part"), one.format(query_parts, "query_part")
    )
    found = (
        blocks.groupBy("part", "query_part")
        .cogroup(query_blocks.groupBy("part", "query_part"))
        .applyInArrow(_search(dimension, centre, k), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest other embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
