"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are inner products. Vectors get one more component that brings all of a tree's vectors to the
same length; then a high inner product means a small angle. A cover tree over them has a centre and
a covering radius, as an angle, for every node of every level, which bounds the scores of all vectors
below the node. A search goes down from the most promising nodes first, leaves out nodes whose
scores lie outside all of the anchor's windows, and scores the vectors of the leaves exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronoledger.llm.tables import stored
from chronoledger.llm.vectors import finite_vectors, matrix, usual_dimension

#: Vectors of one tree, most vectors of a leaf and most children of a node.
TREE_ROWS = 8192
LEAF_ROWS = 512
CHILDREN = 32
#: Nodes that a search opens at once.
OPENED = 32
#: Anchors that meet a tree together.
ANCHOR_ROWS = 256
#: Vectors that are read to choose places around which trees are gathered, and the number of these places.
SAMPLE_ROWS = 4096
PLACES = 64


@dataclass
class CoverTree:
    """Nodes level by level; a node's vectors are rows `first` to `last`, its children nodes `child` to `child_end`."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    first: np.ndarray
    last: np.ndarray
    child: np.ndarray
    child_end: np.ndarray
    centre: np.ndarray
    angle: np.ndarray
    length: float


def _farthest_first(points: np.ndarray, most: int, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres, each the point farthest from those before it, until all lie within `radius`; and each point's centre."""
    centres, nearest = [0], np.zeros(len(points), np.int64)
    distance = np.linalg.norm(points - points[0], axis=1)
    while len(centres) < most and distance.max() > radius:
        centres.append(int(distance.argmax()))
        own = np.linalg.norm(points - points[centres[-1]], axis=1)
        nearest[own < distance] = len(centres) - 1
        distance = np.minimum(distance, own)
    return np.array(centres), nearest


def cover_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
    """A tree over at least one vector of whole numbers."""
    square = (vectors.astype(np.float64) ** 2).sum(1)
    length = np.sqrt(square.max())
    points = np.column_stack([vectors, np.sqrt(np.maximum(length**2 - square, 0))]) / (length or 1.0)
    order = np.arange(len(points))
    nodes = [[0, len(points), 0, 0, 0, np.inf]]  # first, last, child, child_end, centre, radius
    for node in nodes:  # grows while it is read: level after level
        first, last, _, _, centre, _ = node
        own = order[first:last]
        node[5] = radius = np.linalg.norm(points[own] - points[centre], axis=1).max()
        if last - first <= LEAF_ROWS or radius == 0:
            continue
        centres, nearest = _farthest_first(points[own], CHILDREN, radius / 2)
        sizes = np.bincount(nearest, minlength=len(centres))
        order[first:last] = own[np.argsort(nearest, kind="stable")]
        ends = first + np.cumsum(sizes)
        node[2], node[3] = len(nodes), len(nodes) + len(centres)
        nodes += [[end - size, end, 0, 0, own[c], np.inf] for end, size, c in zip(ends, sizes, centres, strict=True)]
    first, last, child, child_end, centre = (np.array([node[i] for node in nodes]) for i in range(5))
    # Two points of the unit sphere that lie r apart are 2 asin(r / 2) apart as an angle.
    angle = 2 * np.arcsin(np.minimum(np.array([node[5] for node in nodes]) / 2, 1))
    small = square.max() < 2.0**40
    vectors = vectors.astype(np.float64 if small else np.int64)
    return CoverTree(
        ids[order], labels[order], vectors[order], first, last, child, child_end, vectors[centre], angle, float(length)
    )


def _bounds(tree: CoverTree, nodes: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of the anchor with any vector below each node."""
    most = np.linalg.norm(anchor) * tree.length
    if not most:
        return np.zeros(len(nodes)), np.zeros(len(nodes))
    towards = np.arccos(np.clip(tree.centre[nodes] @ anchor / most, -1, 1))
    slack = 1e-6 * most
    low = np.cos(np.minimum(towards + tree.angle[nodes], np.pi)) * most - slack
    return low, np.cos(np.maximum(towards - tree.angle[nodes], 0)) * most + slack


def best_in_windows(
    tree: CoverTree, anchor_id: int, anchor: np.ndarray, label: int, same_label: bool, windows: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window (lowest, highest score): the k best ids and scores, ties to smaller ids.

    Only vectors of the anchor's label, or only those of others, count, and never those of its own id.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
    low, high = windows[:, 0].copy(), windows[:, 1]
    direction = anchor.astype(np.float64)
    # Products of whole numbers are exact as floating-point numbers, too, up to 2^53.
    exact = anchor.astype(tree.vectors.dtype)
    nodes = np.zeros(1, np.int64)
    least, most = _bounds(tree, nodes, direction)
    while True:
        wanted = ((most[:, None] >= low) & (least[:, None] <= high)).any(1)
        nodes, least, most = nodes[wanted], least[wanted], most[wanted]
        if not len(nodes):
            return found
        first = np.argsort(-most, kind="stable")
        opened, rest = nodes[first[:OPENED]], first[OPENED:]
        nodes, least, most = nodes[rest], least[rest], most[rest]
        leaf = tree.child[opened] == tree.child_end[opened]
        inner = opened[~leaf]
        if len(inner):
            below = np.concatenate([np.arange(tree.child[n], tree.child_end[n]) for n in inner])
            its_least, its_most = _bounds(tree, below, direction)
            nodes, least, most = np.append(nodes, below), np.append(least, its_least), np.append(most, its_most)
        if leaf.any():
            spans = [slice(tree.first[n], tree.last[n]) for n in opened[leaf]]
            ids, labels = (np.concatenate([column[span] for span in spans]) for column in (tree.ids, tree.labels))
            scores = np.concatenate([tree.vectors[span] @ exact for span in spans]).astype(np.int64)
            useful = (scores >= low.min()) & (scores <= high.max()) & ((labels == label) == same_label) & (ids != anchor_id)
            ids, scores = ids[useful], scores[useful]
            for i, (own_ids, own_scores) in enumerate(found):
                fits = (scores >= low[i]) & (scores <= high[i])
                if fits.any():
                    own_ids, own_scores = np.append(own_ids, ids[fits]), np.append(own_scores, scores[fits])
                    best = np.lexsort([own_ids, -own_scores])[:k]
                    found[i] = own_ids[best], own_scores[best]
                    if len(best) == k:
                        low[i] = max(low[i], own_scores[best[-1]])


def _arrays(batch: pa.RecordBatch, dimension: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = (batch.column(name).to_numpy() for name in ("id", "label"))
    vectors = matrix(batch.column("vector"), dimension)
    if (vectors.astype(np.float64) ** 2).sum(1).max(initial=0.0) >= 2.0**62:
        raise OverflowError("an inner product exceeds 64 bits; scale the vectors down")
    return ids, labels, vectors


def _trees(rows: DataFrame, dimension: int) -> DataFrame:
    """Rows as the content of trees, one row each: part (a number from 0), ids, labels and vectors.

    Neighbours share a tree: rows are dealt out by the nearest of some places, chosen among a bounded
    sample. A place with many rows fills many trees, so no task holds more than others.
    """
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    points = np.array([np.asarray(v, np.float64) for v in sample]).reshape(-1, dimension)
    places = points[_farthest_first(points, PLACES, 0.0)[0]] if len(points) else points

    def nearest(vectors: pa.Array) -> pa.Array:
        own = matrix(vectors, dimension).astype(np.float64)
        return pa.array(((places**2).sum(1) - 2 * own @ places.T).argmin(1).astype(np.int32))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_number = pa.array([TaskContext.get().partitionId()], pa.int64())
        waiting, size = [], 0

        def packed() -> pa.RecordBatch:
            columns = [pa.array([np.concatenate(column).tobytes()]) for column in zip(*waiting, strict=True)]
            return pa.RecordBatch.from_arrays([part_number, *columns], names=["part", "ids", "labels", "vectors"])

        for batch in batches:
            done = 0
            while done < batch.num_rows:
                part = batch.slice(done, TREE_ROWS - size)
                waiting.append(_arrays(part, dimension))
                size, done = size + part.num_rows, done + part.num_rows
                if size == TREE_ROWS:
                    yield packed()
                    waiting, size = [], 0
        if waiting:
            yield packed()

    near = rows.withColumn("place", F.arrow_udf(nearest, "int")("vector"))
    parts = rows.count() // TREE_ROWS + 1
    dealt = near.repartitionByRange(parts, "place", F.xxhash64("id"), "id").sortWithinPartitions("place").drop("place")
    return stored(dealt.mapInArrow(pack, "part long, ids binary, labels binary, vectors binary"), "cover-tree-rows")


def _met(trees: DataFrame, anchors: DataFrame, dimension: int, same_label: bool, k: int) -> DataFrame:
    """The best partners of every anchor in each of its windows.

    Anchors are rows (id, label, vector, windows array<struct<window, low, high>>). Returns, per anchor
    and window, up to k rows (anchor_id, window, id, score, rank).
    """

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ANCHOR_ROWS):
                part = batch.slice(start, ANCHOR_ROWS)
                windows = part.column("windows")
                fields = [windows.flatten().field(name).to_numpy() for name in ("window", "low", "high")]
                sizes = windows.value_lengths().to_numpy().astype(np.int64)
                columns = [*_arrays(part, dimension), sizes, np.stack(fields, 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes()]) for x in columns], names=["a_ids", "a_labels", "a_vectors", "a_sizes", "a_windows"]
                )

    schema = "a_ids binary, a_labels binary, a_vectors binary, a_sizes binary, a_windows binary"
    blocks = anchors.select("id", "label", "vector", "windows").mapInArrow(block, schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tree = b"", None
        for batch in batches:
            for row in batch.to_pylist():
                if row["vectors"] != known:
                    known = row["vectors"]
                    ids, labels, vectors = (np.frombuffer(row[name], np.int64) for name in ("ids", "labels", "vectors"))
                    tree = cover_tree(ids, labels, vectors.reshape(-1, dimension))
                ids, labels, vectors, sizes, windows = (
                    np.frombuffer(row[f"a_{name}"], np.int64) for name in ("ids", "labels", "vectors", "sizes", "windows")
                )
                ends, windows = np.cumsum(sizes), windows.reshape(-1, 3)
                found = []
                for i, vector in enumerate(vectors.reshape(-1, dimension)):
                    own = windows[ends[i] - sizes[i] : ends[i]]
                    best = best_in_windows(tree, ids[i], vector, labels[i], same_label, own[:, 1:], k)
                    found += [(np.full(len(b), ids[i]), np.full(len(b), w), b, s) for w, (b, s) in zip(own[:, 0], best, strict=True)]
                if found:
                    columns = [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=["anchor_id", "window", "id", "score"])

    # Every block of anchors meets the trees of every part, those of one part one after the other.
    parts = (trees.agg(F.max("part")).first()[0] or 0) + 1
    blocks = blocks.withColumn("part", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")))
    # As many tasks as parts: their bytes are few for the time that a search takes.
    pairs = trees.repartition(parts, "part").join(blocks.repartition(parts, "part"), "part").drop("part")
    found = pairs.mapInArrow(search, "anchor_id long, window long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: float = 256.0,
) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    A vector's components c become the integers floor(scale * c), and scores are their exact inner
    products with the anchor's. An anchor's positives are the highest scored other rows of its label.
    For each of them, its negatives are the highest scored rows of other labels among those that score
    no more than the positive and at least `least_percent` of it. Ties go to smaller ids.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score; a
    positive without such rows gives none. Both tables hold an integer id, a label and a list of numbers.
    Rows without an id or label, and vectors that are null, hold null, infinite or undefined components or
    have another length than most, take no part. Repeated rows are separate candidates, but repeated
    anchors are answered once. Other columns are ignored.
    """
    dimension = usual_dimension(vectors, vector_column)

    def whole(table: DataFrame) -> DataFrame:
        usable = finite_vectors(table, vector_column, dimension)
        whole_numbers = F.transform(vector_column, lambda c: F.floor(F.lit(scale) * c).cast("long"))
        return usable.select(
            F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), whole_numbers.alias("vector")
        ).where("id is not null and label is not null")

    trees = _trees(whole(vectors), dimension)
    asked = whole(anchors).dropDuplicates(["id"])
    everything = F.expr(f"array(named_struct('window', 0L, 'low', {-(1 << 62)}L, 'high', {1 << 62}L))")
    near = stored(_met(trees, asked.withColumn("windows", everything), dimension, True, positives), "positives")
    # Below 0, no score is both at most the positive's and at least a share of it.
    window = F.struct(
        F.col("rank").cast("long").alias("window"),
        F.expr(f"({least_percent} * score + 99) div 100").alias("low"),
        F.col("score").alias("high"),
    )
    windows = near.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("windows"))
    found = _met(trees, asked.join(windows, "id"), dimension, False, negatives)
    return found.select("anchor_id", F.col("window").alias("positive"), "rank", F.col("id").alias("negative_id"),
                        F.col("score").alias("negative_score")).join(
        near.select("anchor_id", F.col("rank").cast("long").alias("positive"), F.col("id").alias("positive_id"),
                    F.col("score").alias("positive_score")), ["anchor_id", "positive"]
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
