"""Benchmark decontamination: which documents contain passages of evaluation items.

Every item is cut into windows of consecutive words. A window occurs in a document only where all
of its shingles occur, so it is enough to look for the rarest one: shingles are ordered by how
often they occur in all documents, and the first of each window is joined with the shingles of the
documents. Length and position bounds discard places where the window cannot fit, and the words
around each remaining place are compared exactly.

Documents are scanned with a bitmap of fixed size that lets through the wanted shingles (and a few
others, which the join then drops), so the items may be as many as they like: nothing that grows
with either table is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.llm.tables import key_bitmap, lets_through, stored, texts_of
from chronoledger.llm.textscan import ALPHANUMERIC_WORDS, Hashes, Texts, Words, ranges, slices

SHINGLE_WORDS = 3


def _spans(words: Words, rolling: Hashes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of `size` words inside one text, and their first words."""
    runs = np.maximum(words.counts - size + 1, 0)
    starts = ranges(words.first[:-1], runs)
    return rolling.windows(size)[starts], starts


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """One row for each window of an item: its words, and hash and offset of each of its shingles."""
    for batch in slices(batches, "text"):
        words = Words(Texts(batch.column("text")), ALPHANUMERIC_WORDS, lower=True)
        rolling, data = Hashes(words.hashes()), words.bytes.tobytes()
        text = [data[a:b].decode() for a, b in zip(words.starts.tolist(), words.ends.tolist(), strict=True)]
        rows: dict[str, list] = {"row": [], "words": [], "size": [], "grams": []}
        for row, (first, n) in enumerate(zip(words.first.tolist(), words.counts.tolist(), strict=False)):
            for start in range(first, first + n - min(n, size) + 1) if n else ():
                length = min(n, size)
                gram = min(length, SHINGLE_WORDS)
                at = np.arange(start, start + length - gram + 1)
                hashes = rolling.spans(at, at + gram).view(np.int64).tolist()
                rows["row"].append(row)
                rows["words"].append(" ".join(text[start : start + length]))
                rows["size"].append(length)
                rows["grams"].append([{"gram": h, "gram_words": gram, "at": i} for i, h in enumerate(hashes)])
        ids = batch.column("item_id").take(pa.array(rows["row"], pa.int64()))
        kind = pa.list_(pa.struct([("gram", pa.int64()), ("gram_words", pa.int32()), ("at", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(rows["words"], pa.string()), pa.array(rows["size"], pa.int32()), pa.array(rows["grams"], kind)],
            names=["item_id", "words", "size", "grams"],
        )


def _wanted(words: Words, sizes: list[int], bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of the texts that the bitmap lets through, and the places of their first words."""
    rolling, hashes, places = Hashes(words.hashes()), [], []
    for size in sizes:
        own, starts = _spans(words, rolling, size)
        through = lets_through(bitmap, own.view(np.int64))
        hashes.append(own[through])
        places.append(starts[through])
    return np.concatenate(hashes), np.concatenate(places)


def _frequencies(docs: DataFrame, sizes: list[int], bitmap) -> DataFrame:
    """How often each wanted shingle occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(Texts(batch.column("text")), ALPHANUMERIC_WORDS, lower=True)
            grams, n = np.unique(_wanted(words, sizes, bitmap.value)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], names=["gram", "n"])

    return docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _places(docs: DataFrame, sizes: list[int], window: int, bitmap) -> DataFrame:
    """One row for each document with its number of words, and one for each place of a wanted shingle.

    A place carries the words around it that a window through it could cover: `around`, in which
    the shingle starts at word `before`.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(Texts(batch.column("text")), ALPHANUMERIC_WORDS, lower=True)
            grams, at = _wanted(words, sizes, bitmap.value)
            row = np.searchsorted(words.first, at, side="right") - 1
            low = np.maximum(at - window + 1, words.first[row])
            high = np.minimum(at + window, words.first[row + 1])
            data = words.bytes.tobytes()
            spans = list(zip(words.starts.tolist(), words.ends.tolist(), strict=True))
            around = [" ".join(data[a:b].decode() for a, b in spans[i:j]) for i, j in zip(low.tolist(), high.tolist(), strict=True)]
            n = batch.num_rows
            rows = pa.array(np.concatenate([np.arange(n), row]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(rows),
                    batch.column("text_key").take(rows),
                    pa.concat_arrays([pa.array(words.counts.astype(np.int64)), pa.nulls(len(at), pa.int64())]),
                    # A document's own row never meets a window; its key spreads these rows evenly.
                    pa.concat_arrays([batch.column("text_key").cast(pa.int64()), pa.array(grams.view(np.int64))]),
                    pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array((at - words.first[row]).astype(np.int64))]),
                    pa.concat_arrays([pa.nulls(n, pa.int32()), pa.array((at - low).astype(np.int32))]),
                    pa.concat_arrays([pa.nulls(n, pa.string()), pa.array(around, pa.string())]),
                ],
                names=["doc_id", "text_key", "n_words", "gram", "place", "before", "around"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        find, f"doc_id {kind}, text_key long, n_words long, gram long, place long, before int, around string"
    )


#: Words covered by spans (start, size) that are sorted by start.
_COVERED = """
aggregate(array_sort(spans), struct(0L as upto, 0L as n),
          (s, x) -> struct(greatest(s.upto, x.start + x.size) as upto,
                           s.n + greatest(0L, x.start + x.size - greatest(s.upto, x.start)) as n)).n
"""


def contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 13,
    share: int = 20,
) -> DataFrame:
    """Per document, the words that occurrences of item windows cover and the items they belong to.

    Words are runs of ASCII letters (in lower case), digits and non-ASCII characters. A window is
    `window` consecutive words of an item, or the whole of a shorter item. A document is
    contaminated when at least one in `share` of its words is covered.

    Null and empty texts have no words: such documents are clean and such items match nothing.
    Items without an id still cover words, but are neither counted nor listed. Each input row gives
    one output row; repeated rows give equal ones. Other columns are ignored. Returns doc_id,
    n_words, n_hit, n_items, item_ids (sorted as strings), contaminated and text_key (xxhash64 of the
    text).
    """
    spark = docs.sparkSession
    docs = texts_of(docs, id_column, text_column)
    items = items.select(
        F.col(item_id_column).cast("string").alias("item_id"), F.col(item_text_column).cast("string").alias("text")
    )
    windows = stored(
        items.mapInArrow(
            lambda batches: _windows(batches, window),
            "item_id string, words string, size int, grams array<struct<gram:long, gram_words:int, at:int>>",
        ),
        "item-windows",
    )
    grams = windows.select("item_id", "words", "size", F.inline("grams"))
    sizes = sorted(r[0] for r in grams.select("gram_words").distinct().collect())
    sizes = sizes or [SHINGLE_WORDS]
    counts = _frequencies(docs, sizes, spark.sparkContext.broadcast(key_bitmap(grams, "gram")))
    rarest = stored(
        grams.join(counts, "gram", "left")
        .groupBy("words", "size")
        .agg(
            F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram", "at")).alias("first"),
            F.collect_set("item_id").alias("items"),
        )
        .where("first.n > 0")
        .select("words", "size", "items", "first.gram", "first.at"),
        "rarest-shingles",
    )
    places = _places(docs, sizes, window, spark.sparkContext.broadcast(key_bitmap(rarest, "gram")))
    fits = (
        (places["gram"] == rarest["gram"])
        & (F.col("before") >= F.col("at"))
        & (
            F.concat_ws(" ", F.slice(F.split("around", " "), F.col("before") - F.col("at") + 1, F.col("size")))
            == F.col("words")
        )
    )
    found = places.join(rarest, fits, "left").select(
        "doc_id",
        "text_key",
        "n_words",
        F.when(
            F.col("words").isNotNull() & F.col("place").isNotNull(),
            F.struct((F.col("place") - F.col("at")).alias("start"), F.col("size").cast("long").alias("size")),
        ).alias("span"),
        F.when(F.col("place").isNotNull(), F.col("items")).alias("items"),
    )
    hit = F.expr(_COVERED)
    return (
        found.groupBy("doc_id", "text_key")
        .agg(
            F.max("n_words").alias("n_words"),
            F.count("n_words").alias("copies"),
            F.collect_set("span").alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
        )
        .select(
            "doc_id",
            "n_words",
            hit.alias("n_hit"),
            F.size("item_ids").cast("long").alias("n_items"),
            "item_ids",
            ((hit > 0) & (share * hit >= F.col("n_words"))).alias("contaminated"),
            "text_key",
            F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
        )
        .drop("copy")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark items, with a digest of the items found in it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = contamination(docs, items)
    digest = F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")
