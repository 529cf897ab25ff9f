"""Byte-level BPE: texts to token ids and back.

A text is cut into pre-tokens by a pattern, and every pre-token is encoded by itself. Long texts are
cut into overlapping chunks that separate tasks pre-tokenise. A chunk may begin inside a pre-token,
but where one of its boundaries is also a boundary of the chunk before, both go on alike: there the
chunks are stitched. Chunks without such a place (say, inside a run of a million letters) stay
joined. The pieces between stitches are encoded in parallel and put together in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoledger.llm.tables import texts_of
from chronoledger.llm.textscan import converted

#: The split pattern of the rank files: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after a boundary that may still decide where it lies (the longest contraction).
LOOK_AHEAD = 3
#: The library's own pattern search fails on very long runs of white space; from this length on, texts are split here.
SPACES = 1 << 13
_SPACES = regex.compile(rf"\s{{{SPACES}}}")
CHUNK = 1 << 16
OVERLAP = 1 << 10


class Codec:
    """Encoder and decoder of one rank file (`base64-token rank` lines)."""

    def __init__(self, ranks_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return np.array(self.ids_of(text), "<u4").tobytes()

    def ids_of(self, text: str) -> list[int]:
        if len(text) >= SPACES and _SPACES.search(text):
            return [i for part in regex.findall(PATTERN, text) for i in self.encoding._encode_single_piece(part)]
        return self.encoding.encode_ordinary(text)

    def decode(self, ids: bytes) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


@lru_cache(maxsize=2)
def codec(ranks_file: bytes) -> Codec:
    return Codec(ranks_file)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at `path`, by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()


def encoded(spark: SparkSession, text: Column, ranks_file: bytes) -> Column:
    """Ids of each text as little-endian unsigned 32-bit integers; null reads as an empty text."""
    shared = spark.sparkContext.broadcast(ranks_file)

    def encode(texts: pa.Array) -> pa.Array:
        own = codec(shared.value)
        return converted(texts, lambda text: own.encode(text or ""), pa.binary())

    return F.arrow_udf(encode, "binary")(text)


def decoded(spark: SparkSession, ids: Column, ranks_file: bytes) -> Column:
    """The bytes that ids stand for: those of the tokens, one after the other."""
    shared = spark.sparkContext.broadcast(ranks_file)

    def decode(column: pa.Array) -> pa.Array:
        own = codec(shared.value)
        return converted(column, lambda ids: own.decode(ids or b""), pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


def _boundaries(batches: Iterator[pa.RecordBatch], chunk: int, overlap: int) -> Iterator[pa.RecordBatch]:
    """Adds where pre-tokens begin at either end of a chunk: `head` in its own overlap, `tail` in the next one's."""
    pattern = regex.compile(PATTERN)
    for batch in batches:
        heads, tails = [], []
        for number, text in zip(batch.column("number").to_pylist(), batch.column("text").to_pylist(), strict=True):
            starts = np.array([m.start() for m in pattern.finditer(text)], np.int64)
            sure = starts[starts <= len(text) - LOOK_AHEAD]
            heads.append(sure[sure < overlap] + number * chunk)
            tails.append(sure[sure >= chunk] + number * chunk)
        kind = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(heads, kind), pa.array(tails, kind)], names=[*batch.schema.names, "head", "tail"]
        )


def _encode_long(spark: SparkSession, docs: DataFrame, ranks_file: bytes, chunk: int, overlap: int) -> DataFrame:
    """Ids of texts longer than a chunk, by chunks that are spread over the cluster."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    key = ["doc_id", "text_key"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py()
                for first in range(0, len(text), chunk * 64):
                    starts = range(first, min(first + chunk * 64, len(text)), chunk)
                    same = pa.array([row] * len(starts))
                    columns = [batch.column(name).take(same) for name in (*key, "copies")]
                    columns.append(pa.array([start // chunk for start in starts], pa.int64()))
                    columns.append(pa.array([text[start : start + chunk + overlap] for start in starts], pa.string()))
                    yield pa.RecordBatch.from_arrays(columns, names=[*key, "copies", "number", "text"])

    schema = f"doc_id {kind}, text_key long, copies long, number long, text string"
    chunks = (
        docs.groupBy(key)
        .agg(F.first("text").alias("text"), F.count("*").alias("copies"))
        .mapInArrow(cut, schema)
        .repartition(*key, "number")
        .mapInArrow(lambda batches: _boundaries(batches, chunk, overlap), f"{schema}, head array<long>, tail array<long>")
    )
    order = Window.partitionBy(key).orderBy("number")
    begin = F.when(F.col("number") == 0, 0).otherwise(F.array_min(F.array_intersect("head", F.lag("tail").over(order))))
    pieces = (
        chunks.withColumn("begin", begin)
        .withColumn("piece", F.count("begin").over(order))
        .groupBy(*key, "piece")
        .agg(
            F.first("copies").alias("copies"),
            F.min("number").alias("first"),
            F.max("begin").alias("begin"),
            F.array_sort(F.collect_list(F.struct("number", "text"))).alias("parts"),
        )
        .withColumn("end", F.lead("begin").over(Window.partitionBy(key).orderBy("piece")))
    )

    def join(first: pa.Array, begin: pa.Array, end: pa.Array, parts: pa.Array) -> pa.Array:
        texts = []
        for number, start, stop, own in zip(*(x.to_pylist() for x in (first, begin, end, parts)), strict=True):
            whole = "".join([part["text"][:chunk] for part in own[:-1]]) + own[-1]["text"]
            texts.append(whole[start - number * chunk : None if stop is None else stop - number * chunk])
        return pa.array(texts, pa.string())

    text = F.arrow_udf(join, "string")("first", "begin", "end", "parts")
    in_order = F.arrow_udf(
        lambda lists: pa.array([b"".join([part["ids"] for part in own]) for own in lists.to_pylist()], pa.binary()), "binary"
    )
    return (
        pieces.select(*key, "copies", "piece", encoded(spark, text, ranks_file).alias("ids"))
        .groupBy(key)
        .agg(F.first("copies").alias("copies"), F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("parts"))
        .select("doc_id", in_order("parts").alias("ids"), F.explode(F.expr("sequence(1L, copies)")).alias("copy"))
        .drop("copy")
    )


def encode_documents(
    docs: DataFrame,
    ranks_file: bytes,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk: int = CHUNK,
    overlap: int = OVERLAP,
) -> DataFrame:
    """(doc_id, ids) of every row; ids are little-endian unsigned 32-bit integers, one after the other.

    The ids are those of the tiktoken library without special tokens: their strings are ordinary
    text. Null and empty texts have no ids. Repeated rows and repeated or null doc_ids each keep
    their rows. Other columns are ignored. A text longer than `chunk` characters is encoded in
    chunks that overlap by `overlap`.
    """
    spark = docs.sparkSession
    docs = texts_of(docs, id_column, text_column)
    long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = docs.where(~long).select("doc_id", encoded(spark, F.col("text"), ranks_file).alias("ids"))
    return short.union(_encode_long(spark, docs.where(long), ranks_file, chunk, overlap))


def with_digests(spark: SparkSession, encoded_docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """Token counts, and digests of the ids and of the bytes that they decode to."""
    return encoded_docs.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded(spark, F.col("ids"), ranks_file), 256).alias("decoded_sha256"),
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    ranks_file = read_ranks()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return with_digests(spark, encode_documents(docs, ranks_file), ranks_file)
