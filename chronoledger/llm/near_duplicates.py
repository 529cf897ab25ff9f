"""Near-duplicate documents by MinHash signatures.

A document is its set of word shingles; two documents are linked when the Jaccard similarity of
their sets reaches a threshold. Every set gets a signature of MinHash values, two of which make a
coordinate, and is posted under each of its coordinates. Linked sets agree in many coordinates, so:

* a pair that agrees in enough of the `COORDINATES` must meet in the lists of the rarest ones of
  either signature (prefix filter); the long lists of common values are skipped;
* for sets that met, matches are counted over the sketch, which keeps one byte of each MinHash value;
  those with enough matches are compared by their full sets.

A list of many similar sets would yield a pair for every two of them. Instead each member meets the
list's first one, and the links found so are joined to components. Sets that still share a list with
another component are then posted under their rarest shingles. Linked sets differ in few shingles, so
one that has many of its own is in no list of the others, however much else they share. Only members
of different components meet in these lists. Documents with equal sets are one member from the start.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.llm.components import components
from chronoledger.llm.tables import maybe_among, stored, texts_of
from chronoledger.llm.textscan import SPACED_WORDS, Texts, Words, converted, mix, shingle_sets, slices

COORDINATES = 32
SKETCH = 128
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SALTS = np.random.default_rng(8).integers(1, 1 << 63, SKETCH, dtype=np.uint64)


def _least_matches(coordinates: int, percent: int, values: int = 1) -> int:
    """Sets of this similarity agree in fewer coordinates, of so many MinHash values each, about once in 300,000
    pairs: five standard deviations."""
    share = (percent / 100) ** values
    return max(int(coordinates * share - 5 * (coordinates * share * (1 - share)) ** 0.5), 1)


def _least_hashes(hashes: np.ndarray) -> np.ndarray:
    """The MinHash values of one set, computed piece by piece: long texts have millions of shingles."""
    least = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 1024):
        np.minimum(least, (_FACTORS[:, None] * hashes[at : at + 1024]).min(1), out=least)
    return least


def _signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """Per document: size and fingerprint of its shingle set, its coordinates and its sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, bounds = shingle_sets(Words(Texts(batch.column("text")), SPACED_WORDS, lower=True), shingle)
            least = np.zeros((batch.num_rows, SKETCH), np.uint64)
            sets = np.zeros(batch.num_rows, np.uint64)
            for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist(), strict=False)):
                if b > a:
                    least[i] = _least_hashes(hashes[a:b])
                    sets[i] = mix(hashes[a:b] + np.uint64(b - a)).sum()
            least = mix(least ^ _SALTS)
            keys = mix(least[:, :COORDINATES] + mix(least[:, COORDINATES : 2 * COORDINATES])).ravel().view(np.int64)
            columns = [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array(np.diff(bounds).astype(np.int64)),
                pa.array(sets.view(np.int64)),
                pa.ListArray.from_arrays(
                    pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * COORDINATES), pa.array(keys)
                ),
                pa.array([own.tobytes() for own in least.astype(np.uint8)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(
                columns, names=["doc_id", "text_key", "n_shingles", "node", "signature", "sketch"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        sign, f"doc_id {kind}, text_key long, n_shingles long, node long, signature array<long>, sketch binary"
    )


def _postings(sets: DataFrame) -> DataFrame:
    """(key, node, size, rest) for the rarest keys of each set (node, size, keys, least).

    Two sets with `least` keys in common meet in these lists. `rest` counts the keys of the set from this
    one on that other sets have too. Keys that no other set has come first in rarity and lead nowhere.
    """
    every = sets.select("node", "size", "least", F.explode("keys").alias("key"))
    shared = every.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    own = (
        every.join(shared, "key")
        .groupBy("node", "size", "least")
        .agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("keys"))
        .where(F.size("keys") >= F.col("least"))
    )
    prefix = F.slice("keys", F.lit(1), F.size("keys") - F.col("least") + 1)
    return own.select("node", "size", F.size("keys").alias("n"), F.posexplode(prefix).alias("at", "entry")).select(
        "entry.key", "node", "size", (F.col("n") - F.col("at")).alias("rest")
    )


def _mixed(postings: DataFrame, joined: DataFrame) -> DataFrame:
    """The lists that hold several components, with the component of each member and the list's largest, `main`."""
    placed = postings.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    main = (
        placed.groupBy("key", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("key")
        .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
        .where("parts > 1")
    )
    return placed.join(main, "key")


def _packed(text: Column) -> Column:
    """Compressed texts: each travels once for every pair it is in."""
    return F.arrow_udf(lambda texts: converted(texts, lambda t: zlib.compress(t.encode(), 1), pa.binary()), "binary")(text)


def _unpacked(packed: pa.Array) -> Texts:
    return Texts(pa.array([zlib.decompress(t.as_py()) for t in packed], pa.large_binary()))


def _matches(a: pa.Array, b: pa.Array) -> pa.Array:
    """In how many coordinates the sketches agree."""
    a, b = (np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SKETCH) for column in (a, b))
    return pa.array((a == b).sum(1, dtype=np.int32))


def _alike(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sketches agree in enough values."""
    sketch = nodes.select("node", "sketch")
    return stored(
        pairs.join(sketch.toDF("a", "of_a"), "a")
        .join(sketch.toDF("b", "of_b"), "b")
        .where(F.arrow_udf(_matches, "int")("of_a", "of_b") >= _least_matches(SKETCH, percent))
        .select("a", "b"),
        "similar-signatures",
    )


def _texts(needed: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """A compressed text for each needed node, and its size."""
    first = stored(nodes.join(needed, "node").select("node", "first.doc_id", "first.text_key"), "compared-documents")
    candidates = docs.where(maybe_among(F.col("text_key"), first, "text_key"))
    same = candidates["doc_id"].eqNullSafe(first["doc_id"]) & (candidates["text_key"] == first["text_key"])
    texts = first.join(candidates, same).select(
        "node", F.octet_length("text").cast("long").alias("size"), _packed(F.col("text")).alias("text")
    ).dropDuplicates(["node"])
    return stored(texts, "compared-texts")


def _shingles(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The full sets as `_postings` takes them; linked sets have at least `percent` hundredths of either in common."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "size"):
            hashes, bounds = shingle_sets(Words(_unpacked(batch.column("text")), SPACED_WORDS, lower=True), shingle)
            sizes = np.diff(bounds).astype(np.int64)
            keys = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
            columns = [batch.column("node"), pa.array(sizes), keys, pa.array(-(-percent * sizes // 100))]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "size", "keys", "least"])

    return stored(texts.mapInArrow(cut, "node long, size long, keys array<long>, least long"), "shingle-sets")


def _linked(near: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets reach the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "size"):
            (of_a, a), (of_b, b) = (
                shingle_sets(Words(_unpacked(batch.column(name)), SPACED_WORDS, lower=True), shingle)
                for name in ("text_a", "text_b")
            )
            common = np.array(
                [
                    len(np.intersect1d(of_a[a[i] : a[i + 1]], of_b[b[i] : b[i + 1]], assume_unique=True))
                    for i in range(batch.num_rows)
                ]
            )
            linked = 100 * common >= percent * (np.diff(a) + np.diff(b) - common)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return (
        near.join(texts.toDF("a", "size_a", "text_a"), "a")
        .join(texts.toDF("b", "size_b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b", (F.col("size_a") + F.col("size_b")).alias("size"))
        .mapInArrow(compare, "a long, b long")
    )


def near_duplicate_components(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """For each document, the smallest id among the documents that links lead to, itself included.

    Words are runs of anything but ASCII white space, with ASCII letters in lower case; a text of
    fewer than `shingle` words has one shingle, all of it. Two documents are linked when the
    intersection of their shingle sets has at least `percent` hundredths of the size of their union.

    Null texts and texts without words have an empty set and are linked with nothing. Repeated rows
    are linked with each other, and each gives a row. A component whose ids are all null has a null
    id. Other columns are ignored. Returns doc_id, n_shingles, component_id, kept (doc_id is
    component_id) and text_key (xxhash64 of the text).
    """
    docs = texts_of(docs, id_column, text_column)
    signed = stored(_signatures(docs, shingle), "signatures")
    nodes = stored(
        signed.where("n_shingles > 0")
        .groupBy("node")
        .agg(
            F.min(F.struct("doc_id", "text_key")).alias("first"),
            F.min("doc_id").alias("least"),
            F.first("n_shingles").alias("size"),
            F.first("signature").alias("signature"),
            F.first("sketch").alias("sketch"),
        ),
        "distinct-sets",
    )
    matches = F.lit(_least_matches(COORDINATES, percent, values=2))
    signatures = nodes.select("node", "size", F.col("signature").alias("keys"), matches.alias("least"))
    postings = stored(_postings(signatures), "postings")
    leaders = postings.groupBy("key").agg(F.min("node").alias("b"))
    met = postings.join(leaders, "key").where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    near = _alike(met, nodes, percent)
    texts = _texts(near.select(F.explode(F.array("a", "b")).alias("node")).distinct(), nodes, docs)
    links = stored(_linked(near, texts, shingle, percent), "first-links")
    joined = components(links)

    unsettled = _mixed(postings, joined).select("node").distinct()
    texts = _texts(unsettled, nodes, docs)
    rare = stored(_postings(_shingles(texts, shingle, percent)), "rare-shingles")
    # Larger sets need more in common: a place in a list counts only if it is enough for the list's smallest set.
    smallest = rare.groupBy("key").agg(F.min("size").alias("smallest"))
    enough = (100 + percent) * F.col("rest") >= percent * (F.col("size") + F.col("smallest"))
    rare = rare.join(smallest, "key").where(enough).drop("smallest")
    # The member with the fewest rare shingles is the likeliest to be linked with the others of its list.
    central = rare.groupBy("key").agg(F.max_by("node", F.struct("rest", "node")).alias("b"))
    met = _mixed(rare, joined).join(central, "key").where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    links = stored(_linked(_alike(met, nodes, percent), texts, shingle, percent), "central-links")
    joined = components(joined.toDF("a", "b").union(links))

    mixed = stored(_mixed(rare, joined), "mixed-lists")
    renamed = [F.col(name).alias(f"{name}_a") for name in ("node", "size", "rest", "component")]
    others = mixed.where("component <> main").select("key", *renamed)
    across = (
        others.join(mixed, "key")
        .where("component_a <> component")
        .where((100 + percent) * F.least("rest_a", "rest") >= percent * (F.col("size_a") + F.col("size")))
        .select(F.greatest("node_a", "node").alias("a"), F.least("node_a", "node").alias("b"))
        .distinct()
    )
    more = stored(_linked(_alike(across, nodes, percent), texts, shingle, percent), "further-links")
    joined = components(joined.toDF("a", "b").union(more))
    least = (
        nodes.join(joined, "node", "left")
        .select("least", F.coalesce("component", "node").alias("component"), "node")
    )
    of_component = least.groupBy("component").agg(F.min("least").alias("component_id"))
    of_node = least.select("node", "component").join(of_component, "component").select("node", "component_id")
    found = signed.withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node"))).join(of_node, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
        "text_key",
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    found = near_duplicate_components(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle=2)
    return found.drop("text_key")
