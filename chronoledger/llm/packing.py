"""Packing of tokenised documents into training windows of one length.

Every document ends with a separator id. Whole windows are cut from long documents; what is left is
cut into small pieces, and multiway differencing (Karmarkar-Karp) deals these out: two partial
partitions at a time are merged, the fullest windows of one with the emptiest of the other, so that
their imbalances cancel. The windows come out nearly equal. If one of them still exceeds its
capacity, the same pieces are dealt out over one window more.

Each task packs the documents that it holds, so tokens are never shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.llm.byte_pairs import encode_documents, read_ranks

#: Ids that a window holds.
WINDOW = 1024
#: Most ids of a piece, but for whole windows. Small pieces let windows come out full.
PIECE = 256
#: Windows that are filled together, and the mean number of ids that they are given.
GROUP_WINDOWS = 128
FILL = 1021 / 1024
#: Sequence numbers that each task may give.
TASK_SEQUENCES = 1 << 40


def balanced(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window, from 0, of each piece, so that the windows' sums are nearly equal."""
    if windows == 1:
        return np.zeros(len(sizes), np.int64)
    alone = np.zeros((len(sizes), windows), np.int64)
    alone[:, -1] = sizes
    # Partial partitions by falling imbalance; sums are kept in rising order.
    heap = [(-int(size), i, sums) for i, (size, sums) in enumerate(zip(sizes, alone, strict=True))]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a, of_a = heapq.heappop(heap)
        _, b, of_b = heap[0]
        sums = of_a + of_b[::-1]
        order = np.argsort(sums, kind="stable")
        sums = sums[order]
        heapq.heapreplace(heap, (int(sums[0] - sums[-1]), len(sizes) + len(merges), sums))
        merges.append((a, b, order))
    # From the last merge back: where the windows of each partial partition ended up.
    places = {len(sizes) + len(merges) - 1: np.arange(windows)}
    for number, (a, b, order) in reversed(list(enumerate(merges, len(sizes)))):
        merged = places.pop(number)
        places[a] = np.empty(windows, np.int64)
        places[a][order] = merged
        places[b] = places[a][::-1]
    return np.array([places[i][-1] for i in range(len(sizes))], np.int64)


def windows_of(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece, in as few windows as differencing fits within `capacity`."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = balanced(sizes, windows)
        if np.bincount(window, sizes).max() <= capacity:
            return window
        windows += 1


class _Packer:
    """Pieces that wait for a window, and those that have one."""

    def __init__(self, window: int, piece: int, group: int, first_sequence: int):
        self.window, self.piece, self.most = window, piece, int(group * window * FILL)
        self.sequence = first_sequence
        self.waiting, self.size, self.done = [], 0, []

    def add(self, doc, ids: np.ndarray) -> None:
        start = 0
        while len(ids) - start >= self.window:
            self.done.append((doc, start, ids[start : start + self.window], len(ids), self.sequence, 0))
            self.sequence += 1
            start += self.window
        while start < len(ids):
            part = ids[start : start + min(self.piece, self.most - self.size)]
            self.waiting.append((doc, start, part, len(ids)))
            self.size += len(part)
            start += len(part)
            if self.size == self.most:
                self.deal_out()

    def deal_out(self) -> None:
        if not self.waiting:
            return
        window = windows_of(np.array([len(piece[2]) for piece in self.waiting]), self.window)
        used, before = -1, 0
        for i in np.argsort(window, kind="stable"):
            if window[i] != used:
                used, before = window[i], 0
                self.sequence += 1
            self.done.append((*self.waiting[i], self.sequence - 1, before))
            before += len(self.waiting[i][2])
        self.waiting, self.size = [], 0

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        rows, self.done = self.done, []
        doc, start, ids, total, sequence, offset = zip(*rows, strict=True) if rows else [[]] * 6
        columns = [doc, start, [len(own) for own in ids], [own.tobytes() for own in ids], total, sequence, offset]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def packed(
    docs: DataFrame,
    ranks_file: bytes,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    separator: int = 0,
    window: int = WINDOW,
    piece: int = PIECE,
    group: int = GROUP_WINDOWS,
) -> DataFrame:
    """Every document's ids, and the separator after them, as pieces that fill sequences of at most `window` ids.

    One row per piece: doc_id, start (ids of its document before it), length, ids (little-endian
    unsigned 32-bit integers), doc_tokens (of its document, with the separator), sequence_id and
    offset (ids before it in its sequence). Null and empty texts are a separator alone. Repeated rows
    and repeated or null ids each keep their pieces. Other columns are ignored; no rows, no pieces.
    """
    encoded = encode_documents(docs, ranks_file, id_column=id_column, text_column=text_column)
    kind = encoded.schema["doc_id"].dataType.simpleString()
    end = np.array([separator], "<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(window, piece, group, TaskContext.get().partitionId() * TASK_SEQUENCES)
        schema = None
        for batch in batches:
            long = pa.int64()
            names = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            types = [long, long, pa.binary(), long, long, long]
            schema = pa.schema([("doc_id", batch.schema.field("doc_id").type), *zip(names, types, strict=True)])
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                packer.add(doc, np.append(np.frombuffer(ids.as_py(), "<u4"), end))
            yield packer.take(schema)
        if schema:
            packer.deal_out()
            yield packer.take(schema)

    names = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return encoded.mapInArrow(pack, f"doc_id {kind}, {names}")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 ids, with a checksum of each piece."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = packed(docs, read_ranks())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
