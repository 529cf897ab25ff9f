"""Removal of byte passages that already occurred, by suffix arrays.

A byte goes if some string of `length` bytes that covers it also starts earlier: in a document of
smaller id, or earlier in the same one.

Suffix arrays of a whole corpus don't fit a task, so the corpus is first reduced to what may repeat.
Anchors are picked by content: of all short strings in any window of `length` bytes, the one with
the least hash. Equal windows have equal anchors at equal places, so only windows around anchors
that occur twice can repeat. Copies of an anchor with all its surroundings repeat as they are.

Different surroundings of an anchor mostly share little more than the anchor. The windows around it
are therefore dealt into pieces by where they hold the anchor. All windows of a piece have its middle
in common, its core, which is much longer than the anchor; a piece whose core no other has is done.
The others are compared in a suffix array: from its Burrows-Wheeler transform, a breadth-first
search finds the common prefixes of neighbouring suffixes, shortest first, and stops at `length`.
Neighbours that it never parts share at least that much. If too many different pieces share a core,
they are halved, which makes the cores longer, until they fit or each piece is a single window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoledger.llm.tables import maybe_among, stored
from chronoledger.llm.textscan import Texts, byte_hashes, converted, mix, ranges, slices

ANCHOR_BYTES = 32
#: Bytes of surroundings that one suffix array covers, or those of one anchor if they are more.
BLOCK_BYTES = 1 << 18
#: Pieces into which the windows around an anchor are dealt at first.
PIECES = 4
#: Different pieces with one core that are compared in one suffix array; if there are more, they are halved.
GROUP_PIECES = 2048


def _anchors(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Places and hashes of the texts' anchors, the number of each one's text, and the range of the windows that picked it."""
    n = len(texts.bytes)
    hashes = byte_hashes(texts.bytes).windows(ANCHOR_BYTES)
    width = length - ANCHOR_BYTES + 1
    if len(hashes) < width:
        none = np.zeros(0, np.int64)
        return none, none.view(np.uint64), none, none, none
    bits = np.uint64(max(n.bit_length(), 1))
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    sizes = np.diff(texts.offsets) - 1
    windows = np.maximum(sizes - length + 1, 0)
    starts = ranges(texts.offsets[:-1], windows)
    picked = least[starts]
    owner = np.repeat(np.arange(len(sizes)), windows)
    new = np.ones(len(picked), bool)
    new[1:] = (picked[1:] != picked[:-1]) | (owner[1:] != owner[:-1])
    places = (picked[new] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ends = starts[np.append(new[1:], True)] + length if len(starts) else starts
    return places, hashes[places], owner[new], starts[new], ends


def _surroundings(docs: DataFrame, length: int) -> DataFrame:
    """For every anchor, the range of its surroundings: all windows of `length` bytes that picked it.

    Of equal surroundings in one slice of documents, only the first are to be compared with those of
    other slices. The others are `repeated`.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = Texts(batch.column("text"))
            places, anchors, owner, begin, end = _anchors(texts, length)
            around = mix(byte_hashes(texts.bytes).spans(begin, end) + (places - begin).astype(np.uint64))
            doc, key = (batch.column(name).to_numpy()[owner] for name in ("doc", "text_key"))
            start, stop, at = (x - texts.offsets[owner] for x in (begin, end, places))
            order = np.lexsort([start, key, doc, around, anchors])
            again = (np.diff(around[order]) == 0) & (np.diff(anchors[order]) == 0)
            # Copies of one row are one document: the same place is no repetition.
            again &= (np.diff(doc[order]) != 0) | (np.diff(key[order]) != 0) | (np.diff(start[order]) != 0)
            repeated = np.zeros(len(order), bool)
            repeated[order[1:]] = again
            # Rows that are settled needn't meet the others of their anchor: their own hash spreads them.
            anchors[repeated] = mix(around + start.astype(np.uint64) + doc.view(np.uint64))[repeated]
            # Rows stay in the order of the text: neighbours share most columns, and shuffle files compress well.
            columns = (anchors.view(np.int64), around.view(np.int64), doc, key, *(x.astype(np.int32) for x in (start, stop, at)))
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(repeated)],
                names=["anchor", "around", "doc", "text_key", "start", "stop", "at", "repeated"],
            )

    schema = "anchor long, around long, doc long, text_key long, start int, stop int, at int, repeated boolean"
    return docs.select("doc", "text_key", "text").mapInArrow(find, schema)


def _marks(docs: DataFrame, length: int) -> DataFrame:
    """Per document: ranges that occurred before as a whole, and ranges to compare with others, with their anchor's place."""
    place = ["doc", "text_key", "start"]
    found = _surroundings(docs, length)
    ordered = Window.partitionBy("anchor").orderBy("around", *place)
    whole = Window.partitionBy("anchor")
    before = F.lag(F.struct("around", *place)).over(ordered)
    again = (before["around"] == F.col("around")) & (before != F.struct("around", *place))
    return (
        found.withColumn("again", F.coalesce(again, F.lit(False)) | F.col("repeated"))
        .withColumn("differs", F.min("around").over(whole) != F.max("around").over(whole))
        .where("again or differs")
        .groupBy("doc", "text_key")
        .agg(F.collect_set(F.struct("start", "stop", F.when(~F.col("again"), F.col("at")).alias("at"))).alias("marks"))
    )


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first `depth` bytes at least, by prefix doubling.

    Two ranks and a place share one 64-bit number, which sorts faster than places by a key do. That
    limits a text to 2 MB.
    """
    n = len(text)
    bits = np.uint64(21)
    if n > 1 << 21:
        raise ValueError(f"a suffix array covers {1 << 21} bytes at most, not {n}")
    low = (np.uint64(1) << bits) - np.uint64(1)
    places = np.arange(n, dtype=np.uint64)
    padded = np.concatenate([text, np.zeros(5, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(5):
        key = key << np.uint64(8) | padded[i : i + n]
    sorted_bytes = 5
    rank = np.zeros(n + depth, np.uint64)
    while True:
        key = np.sort(key << bits | places)
        order = (key & low).astype(np.int64)
        key >>= bits
        new = np.ones(n, np.uint64)
        new[1:] = key[1:] != key[:-1]
        rank[order] = np.cumsum(new, dtype=np.uint64) - np.uint64(1)
        if sorted_bytes >= depth:
            return order
        key = rank[:n] << bits | rank[sorted_bytes : sorted_bytes + n]
        sorted_bytes *= 2


def long_common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in `order` shares `length` bytes or more with the one before it.

    Works on the Burrows-Wheeler transform alone. An interval of suffixes that begin with some
    string is extended backward by every byte that precedes it; the end of the new interval parts
    two suffixes whose common prefix is as long as the string. Intervals are taken in order of their
    strings' lengths, so the first to reach a place gives its value, and only it is extended further.
    """
    n = len(text)
    transform = text[order - 1]
    by_byte = np.argsort(transform, kind="stable")
    forward = np.empty(n, np.uint64)
    forward[by_byte] = np.arange(n, dtype=np.uint64) << np.uint64(32)
    first_byte = transform[by_byte]
    parted = np.zeros(n + 1, bool)
    parted[0] = parted[n] = True
    begin, end = np.array([0]), np.array([n])
    for _ in range(length):
        if not len(begin):
            break
        sizes = end - begin
        reached = forward[ranges(begin, sizes)] | np.repeat(np.arange(len(begin), dtype=np.uint64), sizes)
        reached.sort()
        owner = reached.astype(np.uint32)
        place = (reached >> np.uint64(32)).astype(np.int64)
        byte = first_byte[place]
        new = np.ones(len(place), bool)
        new[1:] = (byte[1:] != byte[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        begin, end = place[first], place[np.append(first[1:], len(place)) - 1] + 1
        fresh = ~parted[end]
        parted[end] = True
        begin, end = begin[fresh], end[fresh]
    return ~parted[:n]


def _repeats_in(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Ranges of the given surroundings whose windows start earlier in others of them."""
    doc, key, start = (batch.column(name).to_numpy() for name in ("doc", "text_key", "start"))
    pieces = [piece.as_py() + b"\xff" for piece in batch.column("bytes")]
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(piece) for piece in pieces])
    rank = np.empty(len(sizes), np.int64)
    by_document = np.lexsort([key, doc])
    rank[by_document] = np.cumsum(
        np.concatenate([[0], (np.diff(doc[by_document]) != 0) | (np.diff(key[by_document]) != 0)])
    )
    order = suffix_order(text, length)
    alike = long_common_prefixes(text, order, length)
    group = np.cumsum(~alike) - 1
    piece = np.repeat(np.arange(len(sizes)), sizes)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    occurrence = (rank[piece] << 32) + start[piece] + offset
    first = np.minimum.reduceat(occurrence[order], np.flatnonzero(~alike))
    repeated = np.zeros(len(text) + 1, bool)
    repeated[order] = first[group] < occurrence[order]
    repeated[:-1] &= offset <= sizes[piece] - 1 - length
    edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0))
    begin, end = edges[0::2], edges[1::2]
    own = piece[begin]
    columns = (doc[own], key[own], start[own] + offset[begin], start[own] + offset[end - 1] + length)
    return pa.RecordBatch.from_arrays(
        [pa.array(column.astype(kind)) for column, kind in zip(columns, (np.int64, np.int64, np.int32, np.int32), strict=True)],
        names=["doc", "text_key", "start", "stop"],
    )


_CUT = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
_MARKED = ("doc", "text_key", "text", "marks")


def _once(marked: DataFrame) -> DataFrame:
    """One row of each document. Only the texts of those that have several are shuffled."""
    document = ["doc", "text_key"]
    copied = stored(marked.groupBy(document).agg(F.count("*").alias("n")).where("n > 1"), "copied-rows")
    maybe = maybe_among(F.col("text_key"), copied, "text_key")
    marked = marked.select(*_MARKED)
    return marked.where(~maybe).union(marked.where(maybe).dropDuplicates(document))


def _around_anchors(marked: DataFrame) -> DataFrame:
    """The bytes of all ranges that are to be compared, and where the anchor lies in them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, marks = Texts(batch.column("text")), batch.column("marks")
            own, text = pc.list_flatten(marks), pc.list_parent_indices(marks)
            compared = pc.is_valid(own.field("at"))
            start, stop, at = (own.field(name).filter(compared).to_numpy() for name in ("start", "stop", "at"))
            text = text.filter(compared).to_numpy()
            sizes = (stop - start).astype(np.int64)
            data = texts.bytes[ranges(texts.offsets[text] + start, sizes)]
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            pieces = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            ids = (batch.column(name).take(pa.array(text)) for name in ("doc", "text_key"))
            yield pa.RecordBatch.from_arrays(
                [*ids, pa.array(start), pa.array(at - start), pieces], names=["doc", "text_key", "start", "at", "bytes"]
            )

    return marked.select(*_MARKED).mapInArrow(cut, "doc long, text_key long, start int, at int, bytes binary")


def _pieces(around: DataFrame, length: int, ways: int) -> DataFrame:
    """Deals the windows of each row to pieces, by how many bytes before the anchor they begin (`least` to `most`).

    `core` is a fingerprint of what all windows of such a piece have in common, wherever the row's bytes end.
    """
    count = F.col("most") - F.col("least") + 1
    bound = lambda i: F.col("least") + F.floor(i * count / ways).cast("int")
    every = F.transform(F.sequence(F.lit(0), F.lit(ways - 1)), lambda i: F.struct(bound(i).alias("a"), (bound(i + 1) - 1).alias("b")))
    begin = F.greatest(F.col("at") - F.col("p.b"), F.lit(0))
    end = F.least(F.col("at") - F.col("p.a") + length, F.octet_length("bytes"))
    core = F.substring("bytes", F.col("at") - F.col("p.a") + 1, length - F.col("p.b") + F.col("p.a"))
    piece = F.substring("bytes", begin + 1, end - begin)
    return (
        around.withColumn("p", F.explode(every))
        .where((F.col("p.a") <= F.col("p.b")) & (end - begin >= length))
        .select(
            F.xxhash64(core, "p.a").alias("core"), "doc", "text_key", (F.col("start") + begin).alias("start"),
            (F.col("at") - begin).alias("at"), F.col("p.a").alias("least"), F.col("p.b").alias("most"), piece.alias("bytes"),
        )
    )


def _compared(marked: DataFrame, length: int, group_pieces: int) -> DataFrame:
    """Repeated ranges among those that are to be compared."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Gathers whole cores up to a block."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for part in slices(iter([batch]), "bytes", BLOCK_BYTES // 4):
                cores = part.column("core").to_numpy()
                last = int(np.searchsorted(cores, cores[-1]))
                size = sum(b.column("bytes").nbytes for b in held)
                if held and size >= BLOCK_BYTES and (last or held[-1].column("core")[-1].as_py() != cores[0]):
                    yield _repeats_in(_joined([*held, part.slice(0, last)]), length)
                    held = [part.slice(last)]
                else:
                    held.append(part)
        if held:
            yield _repeats_in(_joined(held), length)

    around = stored(_around_anchors(marked), "around-anchors")
    around = around.withColumns({"least": F.lit(0), "most": F.lit(length - ANCHOR_BYTES)})
    place, piece = F.struct("doc", "text_key", "start"), ["core", "whole"]
    found, ways = [], PIECES
    while True:
        dealt = _pieces(around, length, ways)
        shared = stored(dealt.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "shared-cores")
        dealt = dealt.where(maybe_among(F.col("core"), shared, "core")).join(shared, "core", "left_semi")
        dealt = stored(dealt.withColumn("whole", F.xxhash64("bytes")), "pieces")
        # Of equal pieces, all but the first are repeated as a whole; only the first is compared with others.
        first = dealt.groupBy(piece).agg(F.min(place).alias("first"))
        several = first.groupBy("core").agg(F.count("*").alias("different"))
        first = stored(first.join(several, "core"), "first-pieces")
        placed = dealt.join(first, piece)
        found.append(
            placed.where(place != F.col("first")).select(
                "doc", "text_key", "start", (F.col("start") + F.octet_length("bytes")).alias("stop")
            )
        )
        differing = placed.where((place == F.col("first")) & (F.col("different") > 1))
        found.append(
            differing.where(F.col("different") <= group_pieces)
            .select("core", "doc", "text_key", "start", "bytes")
            .repartition("core")
            .sortWithinPartitions("core")
            .mapInArrow(compare, "doc long, text_key long, start int, stop int")
        )
        if first.where(F.col("different") > group_pieces).isEmpty():
            return reduce(DataFrame.union, found)
        around, ways = differing.where(F.col("different") > group_pieces), 2


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def _left(batch: pa.RecordBatch) -> pa.StructArray:
    """Of each text, the bytes outside its repeated ranges, how many lie inside, and in how many runs."""
    texts = Texts(batch.column("text"))
    ends = texts.offsets[1:] - 1
    begun = np.zeros(len(texts.bytes) + 1, np.int64)
    for name in ("marks", "more"):
        lists = batch.column(name)
        own, text = pc.list_flatten(lists), pc.list_parent_indices(lists)
        if name == "marks":
            whole = pc.is_null(own.field("at"))
            own, text = own.filter(whole), text.filter(whole)
        at = texts.offsets[text.to_numpy()]
        begun += np.bincount(at + own.field("start").to_numpy(), minlength=len(begun))
        begun -= np.bincount(at + own.field("stop").to_numpy(), minlength=len(begun))
    gone = np.cumsum(begun)[:-1] > 0
    runs = gone.copy()
    runs[1:] &= ~gone[:-1]
    # Every text has its closing newline, which no range covers.
    removed, runs = (np.add.reduceat(marked, texts.offsets[:-1], dtype=np.int64) for marked in (gone, runs))
    gone[ends] = True
    offsets = np.concatenate([[0], np.cumsum(np.diff(texts.offsets) - 1 - removed)]).astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(texts.bytes[~gone])])
    return pa.StructArray.from_arrays([kept, pa.array(removed), pa.array(runs)], names=["kept", "n_removed", "n_spans"])


def without_repeats(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", length: int = 100, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Every row with what is left of its text after the removal of repeated passages.

    Ids are integers; a null id comes before all others. A null text is an empty one. Rows with the
    same id and text are one document, so they don't repeat each other and get equal results; of
    different texts under one id, the order is fixed but arbitrary. Overlapping occurrences count,
    and repeats are judged on the texts as given. Returns `row`, a struct of the input's columns,
    n_bytes, n_removed, n_spans (runs of removed bytes) and kept (bytes; a cut may part a character).
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    docs = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.xxhash64(text).alias("text_key"),
        text.alias("text"),
        F.struct(*(F.col(c) for c in docs.columns if c != text_column)).alias("row"),
    )
    # A piece takes up to twice `length` bytes: those of one core must fit a suffix array.
    group_pieces = min(group_pieces, (1 << 20) // (2 * length))
    marks = stored(_marks(docs, length), "repeat-marks")
    maybe = maybe_among(F.col("text_key"), marks, "text_key")
    marked = stored(docs.where(maybe).join(marks, ["doc", "text_key"], "left"), "marked-texts")
    once = _once(marked.where("exists(marks, m -> m.at is not null)"))
    more = stored(
        _compared(once, length, group_pieces)
        .groupBy("doc", "text_key")
        .agg(F.collect_list(F.struct("start", "stop")).alias("more")),
        "compared-ranges",
    )

    def cut(texts: pa.Array, marks: pa.Array, more: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts, marks, more], names=["text", "marks", "more"])
        parts = [_left(part) for part in slices(iter([batch]), "text")]
        return pa.concat_arrays(parts) if parts else pa.array([], _CUT)

    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    left = F.arrow_udf(cut, "kept binary, n_removed long, n_spans long")("text", "marks", "more")
    reduced = marked.join(more, ["doc", "text_key"], "left").select("row", n_bytes, left.alias("left"))
    # Texts without marks stay whole. Another Python worker for each task would only copy them.
    none = F.lit(0).cast("long")
    whole = docs.where(~maybe).select(
        "row", n_bytes, F.col("text").cast("binary").alias("kept"), none.alias("n_removed"), none.alias("n_spans")
    )
    return reduced.select("row", "n_bytes", "left.*").union(whole)


def as_text(kept: Column) -> Column:
    """The text of what is left; bytes of characters that a cut parted are dropped."""
    return F.arrow_udf(
        lambda column: converted(column, lambda b: (b or b"").decode(errors="ignore"), pa.string()), "string"
    )(kept)


def repeated_byte_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages of 100 bytes takes from every document, with a digest of what is left."""
    found = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
