"""Words and rolling fingerprints of whole Arrow text columns, computed with numpy inside Spark tasks.

The texts of a slice lie end to end in one byte array, each closed by a newline, so that words,
n-grams and byte windows of thousands of documents come out of a few array operations. UTF-8
keeps every byte of a non-ASCII character at 128 or above: a word rule over ASCII separators can
be applied to bytes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone, as a whole.
SLICE_BYTES = 1 << 18

#: The C library's way to return freed memory, where it has one.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)

_BASE = 0x9E3779B97F4A7C1B
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _separators(in_word: np.ndarray) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[in_word] = 1
    return table


_ALL = np.arange(256)
#: 1 for bytes inside words; words end at ASCII white space.
SPACED_WORDS = _separators(~np.isin(_ALL, [0x20, *range(0x09, 0x0E)]))
#: 1 for bytes inside words; words are runs of ASCII digits, ASCII letters and non-ASCII characters.
ALPHANUMERIC_WORDS = _separators(
    (_ALL >= 0x80)
    | ((_ALL >= 0x30) & (_ALL <= 0x39))
    | ((_ALL >= 0x41) & (_ALL <= 0x5A))
    | ((_ALL >= 0x61) & (_ALL <= 0x7A))
)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def give_back_memory() -> None:
    """Return what was freed to the system: workers outlive their tasks and share an executor's memory with Spark."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches between rows, so that each slice holds about `limit` bytes of `column`.

    An integer column states the bytes of each row, where texts are compressed or come in pairs.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = batch.column(column)
        if not pa.types.is_integer(sizes.type):
            sizes = pc.binary_length(sizes)
        sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()
    give_back_memory()


def converted(column: pa.Array, convert: Callable, kind: pa.DataType) -> pa.Array:
    """`convert` applied to each text or byte string; only one slice of the results exists as Python objects."""
    batch = pa.RecordBatch.from_arrays([column], names=["value"])
    parts = [
        pa.array([convert(value.as_py()) for value in part.column("value")], kind) for part in slices(iter([batch]), "value")
    ]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


class Texts:
    """Texts of a column (null reads as empty) as one byte array; text i spans offsets[i] to offsets[i + 1] - 1."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        end = pa.scalar(b"", pa.large_binary())
        joined = pc.binary_join_element_wise(column, end, pa.scalar(b"\n", pa.large_binary()))
        _, offsets, data = joined.buffers()
        self.offsets = np.frombuffer(offsets, np.int64)[joined.offset : joined.offset + len(joined) + 1]
        self.bytes = np.frombuffer(data, np.uint8)[: self.offsets[-1]] if data else np.zeros(0, np.uint8)

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words:
    """Words of the texts: byte spans and, per text, the range of its words first[i] to first[i + 1]."""

    def __init__(self, texts: Texts, in_word: np.ndarray, lower: bool = False):
        self.bytes = LOWER[texts.bytes] if lower else texts.bytes
        inside = np.zeros(len(texts.bytes) + 1, np.int8)
        inside[1:] = in_word[texts.bytes]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One hash per word, computed piece by piece: running totals take many times the bytes they cover."""
        found = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(found):
            begin = self.starts[at]
            to = max(int(np.searchsorted(self.ends, begin + SLICE_BYTES, "right")), at + 1)
            piece = byte_hashes(self.bytes[begin : self.ends[to - 1]])
            found[at:to] = piece.spans(self.starts[at:to] - begin, self.ends[at:to] - begin)
            at = to
        return found


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:n]


class Hashes:
    """64-bit hashes of spans of a sequence, each from two running totals; equal spans have equal hashes."""

    def __init__(self, values: np.ndarray):
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power_table(_BASE, len(values)), out=self.total[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * _power_table(_INVERSE, len(self.total))[starts])

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all spans of `size` values, by start."""
        n = max(len(self.total) - size, 0)
        return mix((self.total[size:] - self.total[:n]) * _power_table(_INVERSE, n))


def byte_hashes(data: np.ndarray) -> Hashes:
    return Hashes(_BYTE_VALUES[data])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenated ranges start, start + 1, ... of the given lengths."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum()), dtype=np.int64) + np.repeat(starts - before, counts)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of `size`-word shingles of each text, and the bounds of each text's set.

    A text of fewer words, but not none, has its whole word sequence as its one shingle.
    """
    rolling = Hashes(words.hashes())
    hashes = rolling.windows(size)
    runs = np.maximum(words.counts - size + 1, 0)
    owner = np.repeat(np.arange(len(runs)), runs)
    hashes = hashes[ranges(words.first[:-1], runs)]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        whole = rolling.spans(words.first[short], words.first[short + 1])
        owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, whole])
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order], kind="stable")]
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(runs) + 1))
