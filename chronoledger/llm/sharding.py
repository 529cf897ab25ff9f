"""Shards of equal bytes by a k-d tree over document metadata.

The documents are split again and again: each part along its widest metadata dimension, at the
weighted median of its bytes, until every leaf is a shard of the target size. Medians come from
histograms that Spark sums over all documents; only the bins reach the driver, so what it holds
does not depend on the number of documents. Documents of one shard therefore resemble each other in
language, source and length, which helps compression and targeted reads.

Equal texts have equal coordinates and stay together, unless a cut through a large group of copies
is what balances the shards.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoledger.llm.tables import stored

BINS = 4096
#: Rows that one task numbers.
NUMBERED_ROWS = 100_000
#: Copies of a text that take up to this part of a shard stay together: balance does not need to part them.
WHOLE_SHARE = 0.001


def _bin(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(BINS)).cast("int")


def _histograms(rows: DataFrame, column: str) -> dict[int, dict[int, int]]:
    """Bytes by bin of a column, for each node."""
    found: dict[int, dict[int, int]] = defaultdict(dict)
    for node, place, size in rows.groupBy("shard", column).agg(F.sum("size")).collect():
        found[node][place] = size
    return found


def _cut(histogram: dict[int, int], goal: float) -> tuple[int, float]:
    """The bin in which the running sum reaches the goal, and what of the goal is left for that bin."""
    for place in sorted(histogram):
        if goal <= histogram[place]:
            return place, goal
        goal -= histogram[place]
    return BINS, 0.0


def _split(meta: DataFrame, dimensions: list[str], leaves: dict[int, int]) -> DataFrame:
    """Splits every node of several leaves; a node is named by the first of its shards."""
    rows = meta.where(F.col("shard").isin([node for node, n in leaves.items() if n > 1]))
    widths = {dimension: _histograms(rows, dimension) for dimension in dimensions}
    axes, cuts, goals, least, sizes = {}, {}, {}, {}, {}
    for node in widths[dimensions[0]]:
        axes[node] = max(dimensions, key=lambda d: max(widths[d][node]) - min(widths[d][node]))
        histogram = widths[axes[node]][node]
        total = sum(histogram.values())
        place, goals[node] = _cut(histogram, total * (leaves[node] // 2) / leaves[node])
        cuts[node], least[node] = [place], WHOLE_SHARE * total / leaves[node]
    # One bin may hold most of a node, say a large source: cut inside it, between texts and then between copies.
    finer = ["text_bin", "text_part", "doc_bin"]
    for level, column in enumerate(finer):
        # Two bins of a text's hashes tell it from nearly all others.
        parted = [node for node in cuts if column != "doc_bin" or sizes[node] > least[node]]
        if not parted:
            break
        inside = F.lit(False)
        for node in parted:
            columns = [axes[node], *finer[:level]]
            inside |= (F.col("shard") == node) & (F.struct(*columns) == F.struct(*map(F.lit, cuts[node])))
        histograms = _histograms(rows.where(inside), column)
        for node in parted:
            place, goals[node] = _cut(histograms[node], goals[node])
            cuts[node].append(place)
            sizes[node] = histograms[node].get(place, 0)
    for node, cut in cuts.items():
        # What is left lies inside one bin: it goes to the side that it belongs to for the most part.
        cut[-1] += int(2 * goals[node] > sizes[node])
        cut += [0] * (1 + len(finer) - len(cut))
    shard = F.col("shard")
    for node, cut in cuts.items():
        right = F.struct(axes[node], *finer) >= F.struct(*map(F.lit, cut))
        shard = F.when((F.col("shard") == node) & right, node + leaves[node] // 2).otherwise(shard)
    return stored(meta.withColumn("shard", shard), "shard-nodes")


def _numbered(meta: DataFrame) -> DataFrame:
    """Adds `slot`, a gapless number from 0 within each shard, without gathering a shard in one task."""
    parts = meta.count() // NUMBERED_ROWS + 1
    rows = meta.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(parts)))
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_key"))
    return rows.withColumn("place", place).join(offsets, ["shard", "part"]).withColumn("slot", F.col("offset") + F.col("place") - 1)


def balanced_shards(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    metadata: tuple[str, ...] = ("lang", "source"),
    target_bytes: int | None = None,
    shards: int = 16,
) -> DataFrame:
    """Puts every document into a shard; with `target_bytes`, as many shards as that size asks for.

    The dimensions are the text's length and the `metadata` columns; of copies of a text, the
    smallest values count for all. A document's size is the UTF-8 bytes of its text (null: none)
    plus 1. Repeated rows are separate rows with slots of their own; null ids and null metadata are
    values like any other. Other columns are ignored. Returns doc_id, size, text_crc32, shard and
    slot, which numbers a shard's documents from 0 without gaps.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
        *(F.col(name).cast("string").alias(f"axis_{i}") for i, name in enumerate(metadata)),
    )
    dimensions = [f"axis_{i}" for i in range(len(metadata))]
    rows = stored(rows, "document-sizes")
    shared = rows.groupBy("text_key").agg(F.lit(0).alias("shard"), *(_bin(F.min(d)).alias(d) for d in dimensions))
    meta = rows.drop(*dimensions).join(shared, "text_key").select(
        "*",
        F.least(F.lit(BINS - 1), (F.log2("size") * (BINS // 32)).cast("int")).alias("length_bin"),
        _bin(F.col("text_key")).alias("text_bin"),
        _bin(F.struct("text_key", F.lit(1))).alias("text_part"),
        _bin(F.struct("doc_id", "text_key")).alias("doc_bin"),
    )
    meta = stored(meta, "shard-nodes")
    if target_bytes:
        shards = -(-(meta.agg(F.sum("size")).first()[0] or 1) // target_bytes)
    leaves = {0: shards}
    while max(leaves.values()) > 1:
        meta = _split(meta, [*dimensions, "length_bin"], leaves)
        halves = [{node: n // 2, node + n // 2: n - n // 2} if n > 1 else {node: n} for node, n in leaves.items()]
        leaves = {node: n for half in halves for node, n in half.items()}
    return _numbered(meta).select("doc_id", "size", "text_crc32", "shard", "slot")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    found = balanced_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
