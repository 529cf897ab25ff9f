"""Removal of word passages that occur more than once, by anchors on fixed blocks.

Every text is cut into blocks of equal length that don't overlap. They are the index, a small part
of the corpus, and every run of as many words is looked up in it. Blocks are half as long as the
passages to find, so each repeated passage holds a whole block of every other occurrence, and is hit
there. Around the hits, passages are extended: every window through a hit is compared as a whole,
with all others at once by fingerprint, and overlapping repeated windows join to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoledger.llm.tables import key_bitmap, maybe_among, stored
from chronoledger.llm.textscan import SPACED_WORDS, Hashes, Texts, Words, ranges, slices

#: Bits of the bitmap that pre-selects look-ups: 16 MB, whatever the size of the index.
INDEX_BITS = 1 << 27
_PLACED = "hash long, doc_id {}, text_key long, start int"


def _placed(batch: pa.RecordBatch, hashes: np.ndarray, row: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    rows = pa.array(row)
    columns = [pa.array(hashes.view(np.int64)), batch.column("doc_id").take(rows), batch.column("text_key").take(rows)]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array(start.astype(np.int32))], names=["hash", "doc_id", "text_key", "start"]
    )


def _runs(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word of every run of `size` words."""
    words = Words(Texts(batch.column("text")), SPACED_WORDS)
    runs = np.maximum(words.counts - size + 1, 0)
    row = np.repeat(np.arange(len(runs)), runs)
    places = ranges(words.first[:-1], runs)
    return Hashes(words.hashes()).windows(size)[places], row, places - words.first[row]


def _hits(docs: DataFrame, block: int) -> DataFrame:
    """Per document, the places of runs that are also a block elsewhere."""
    placed = _PLACED.format(docs.schema["doc_id"].dataType.simpleString())

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, _, start = _runs(batch, block)
            own, n = np.unique(hashes[start % block == 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(n)], names=["hash", "n"])

    blocks = stored(
        docs.select("text").mapInArrow(index, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")), "word-blocks"
    )
    bitmap = docs.sparkSession.sparkContext.broadcast(key_bitmap(blocks, "hash", INDEX_BITS))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, row, start = _runs(batch, block)
            bit = (hashes & np.uint64(INDEX_BITS - 1)).astype(np.int64)
            found = np.flatnonzero((bitmap.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1)
            yield _placed(batch, hashes[found], row[found], start[found])

    # A block finds itself: that is a hit only if it occurs as a block once more.
    elsewhere = (F.col("n") > 1) | (F.col("start") % block != 0)
    return (
        docs.mapInArrow(probe, placed)
        .join(blocks, "hash")
        .where(elsewhere)
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list("start").alias("hits"))
    )


def _repeats(marked: DataFrame, window: int, block: int) -> DataFrame:
    """Per document, the first words of windows that occur more than once."""
    placed = _PLACED.format(marked.schema["doc_id"].dataType.simpleString())

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, row, start = _runs(batch, window)
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1))
            near = np.zeros(len(row) + 1, np.int32)
            for i, hits in enumerate(batch.column("hits")):
                if hits.is_valid:
                    at = hits.values.to_numpy()
                    a, b = bounds[i], bounds[i + 1]
                    np.add.at(near, np.clip(a + at - (window - block), a, b), 1)
                    np.add.at(near, np.clip(a + at + 1, a, b), -1)
            through = np.flatnonzero(np.cumsum(near)[:-1] > 0)
            yield _placed(batch, hashes[through], row[through], start[through])

    order = Window.partitionBy("hash").orderBy("doc_id", "text_key", "start")
    other = F.lag("start").over(order).isNotNull() | F.lead("start").over(order).isNotNull()
    return (
        marked.mapInArrow(extend, placed)
        .withColumn("other", other)
        .where("other")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list("start").alias("repeats"))
    )


def _left(texts: pa.Array, repeats: pa.Array, window: int) -> pa.StructArray:
    """Words of each text, how many the repeated windows cover, and the others joined by spaces."""
    counts, removed, kept = [], [], []
    for text, starts in zip(texts.to_pylist(), repeats, strict=True):
        words = Words(Texts(pa.array([text], pa.string())), SPACED_WORDS)
        cover = np.zeros(len(words.starts) + 1, np.int32)
        if starts.is_valid:
            at = starts.values.to_numpy()
            np.add.at(cover, at, 1)
            np.add.at(cover, at + window, -1)
        stay = np.cumsum(cover)[:-1] == 0
        data = words.bytes.tobytes()
        counts.append(len(stay))
        removed.append(int((~stay).sum()))
        kept.append(b" ".join([data[a:b] for a, b in zip(words.starts[stay].tolist(), words.ends[stay].tolist(), strict=True)]))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
        names=["n_words", "n_removed", "kept"],
    )


def without_repeated_words(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", window: int = 35
) -> DataFrame:
    """What is left of every text without the words that any repeated window of `window` words covers.

    Words are runs of anything but ASCII white space. All occurrences go, the first one too, and
    windows are judged on the texts as given. Null and empty texts have no words. Repeated rows
    repeat each other. Ids may be null or repeat. Other columns are ignored. Returns doc_id,
    n_words, n_removed and kept (UTF-8 bytes of the remaining words, joined by single spaces).
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    block = (window + 1) // 2
    hits = stored(_hits(docs, block), "word-hits")
    maybe = maybe_among(F.col("text_key"), hits, "text_key")

    def joined(rows: DataFrame, found: DataFrame) -> DataFrame:
        same = rows["doc_id"].eqNullSafe(found["doc_id"]) & (rows["text_key"] == found["text_key"])
        return rows.join(found, same, "left").select(rows["*"], found[found.columns[-1]])

    marked = stored(joined(docs.where(maybe), hits), "hit-texts")
    every = joined(marked.drop("hits"), _repeats(marked, window, block)).unionByName(
        docs.where(~maybe).withColumn("repeats", F.lit(None).cast("array<int>"))
    )

    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts, repeats], names=["text", "repeats"])
        parts = [_left(part.column("text"), part.column("repeats"), window) for part in slices(iter([batch]), "text")]
        return pa.concat_arrays(parts) if parts else _left(texts, repeats, window)

    left = F.arrow_udf(cut, "n_words long, n_removed long, kept binary")
    return every.select("doc_id", left("text", "repeats").alias("left")).select("doc_id", "left.*")


def repeated_word_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages of 35 words takes from every document, with a digest of what is left."""
    found = without_repeated_words(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
