"""Intermediate tables of the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoledger.session import work_path

#: Bits of the bitmaps that pre-select rows before a join: 2 MB, whatever the number of keys.
FILTER_BITS = 1 << 24
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def key_bitmap(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """Packed bits of the long values of a column. Tasks pack them piece by piece; the driver gets `bits` bits."""
    piece = 1 << 18

    def pack(table: pa.Table) -> pa.Table:
        own = np.zeros(piece, bool)
        own[table.column("bit").to_numpy() % piece] = True
        number = table.column("bit")[0].as_py() // piece
        return pa.table({"piece": pa.array([number], pa.int32()), "packed": [np.packbits(own).tobytes()]})

    found = keys.select(F.expr(f"cast({column} & {bits - 1} as int)").alias("bit")).where("bit is not null").distinct()
    packed = np.zeros((bits // piece, piece // 8), np.uint8)
    for row in found.groupBy(F.expr(f"bit div {piece}")).applyInArrow(pack, "piece int, packed binary").collect():
        packed[row["piece"]] = np.frombuffer(row["packed"], np.uint8)
    return packed.ravel()


def lets_through(packed: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the long values a bitmap of `FILTER_BITS` bits has. It stays packed: unpacked, it takes eight times the memory."""
    bit = values & (FILTER_BITS - 1)
    return (packed[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1


def maybe_among(value: Column, keys: DataFrame, column: str) -> Column:
    """False only where the long `value` is surely not in a column of `keys`.

    Rows that a join would drop are left out before its shuffle. With very many keys the bitmap
    lets everything through, and the join alone decides.
    """
    bitmap = keys.sparkSession.sparkContext.broadcast(key_bitmap(keys, column))

    def test(values: pa.Array) -> pa.Array:
        return pa.array(lets_through(bitmap.value, values.to_numpy(zero_copy_only=False)))

    return F.arrow_udf(test, "boolean")(F.coalesce(value, F.lit(0)))


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the shared work folder and read back: a lost executor costs a read, not a recomputation.

    The shuffle files behind it are deleted as soon as it is written. Steps that each shuffle as much as
    the corpus holds would otherwise pile up until the driver happens to collect garbage.
    """
    path = work_path(df.sparkSession, name, fresh=True)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The id and text of every row as `doc_id` and `text`, with a fingerprint of the text as `text_key`.

    `doc_id` and `text_key` together name a document: rows that repeat both are the same document.
    """
    text = F.col(text_column).cast("string")
    return docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))


def same_document(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])
