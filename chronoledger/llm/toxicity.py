"""Toxicity scores from a multiple-instance model.

Labels mark whole documents, but it is single sentences that make a document toxic. The model
scores sentences and joins their scores by noisy-or: a document is clean only if every sentence is.
Sentences that score next to nothing are left out of it, or else they would add up in long texts.
Trained on document labels, the sentence scores learn which sentences cause them, and so they
locate the offending sentences of new documents.

A sentence's features are its words and the words' first bytes, hashed. Beginnings of words carry
a stem over to inflected forms that the training rows lack.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.llm.textscan import ALPHANUMERIC_WORDS, Texts, Words, byte_hashes, give_back_memory, slices

WEIGHTS = 1 << 20
PREFIX_BYTES = (4, 5, 6)
#: Least chi-squared value of a feature that the model uses: chance alone reaches it once in a million features.
LEAST_CHI2 = 24.0
SHRINK = 1e-4
#: Sentences of a lower score are no evidence, however many there are.
LEAST_SCORE = 0.01
_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


class Sentences:
    """Sentences with words: the words' features, each sentence's words (bounds) and each text's sentences (first)."""

    def __init__(self, texts: Texts):
        words = Words(texts, ALPHANUMERIC_WORDS, lower=True)
        ends = np.flatnonzero(_ENDS[texts.bytes])
        part = np.searchsorted(ends, words.starts)
        new = np.ones(len(part), bool)
        new[1:] = part[1:] != part[:-1]
        first_word = np.flatnonzero(new)
        self.bounds = np.append(first_word, len(part))
        self.first = np.searchsorted(first_word, words.first)
        self.start = words.starts[first_word]
        self.end = ends[part[first_word]]
        rolling = byte_hashes(words.bytes)
        spans = [words.ends, *(np.minimum(words.starts + n, words.ends) for n in PREFIX_BYTES)]
        hashes = np.stack([rolling.spans(words.starts, end) + np.uint64(i > 0) for i, end in enumerate(spans)], 1)
        self.features = (hashes >> np.uint64(44)).astype(np.int32)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the ranges between neighbouring entries of `first`."""
    return np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[first])


def _telling(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Features whose presence in a text depends on its label (chi-squared test), counted slice by slice."""
    n, positive = len(toxic), float(toxic.sum())
    present, both = np.zeros((2, WEIGHTS))
    for done, own in _parts(texts):
        text = np.repeat(np.arange(len(own.first) - 1), np.diff(own.bounds[own.first]))
        pairs = np.unique(own.features.astype(np.int64) * len(own.first) + text[:, None])
        features, text = np.divmod(pairs, len(own.first))
        np.add.at(present, features, 1.0)
        np.add.at(both, features, toxic[text + done])
    spread = present * (n - present) * positive * (n - positive) / n
    return np.flatnonzero((present > 0) & ((both * n - present * positive) ** 2 >= LEAST_CHI2 * np.maximum(spread, 1e-9)))


def _joined(evidence: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Scores of texts from their sentences' -log(1 - score): the noisy-or, or the highest one if all are low."""
    total = _sums(np.where(evidence >= -np.log1p(-LEAST_SCORE), evidence, 0.0), first)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        total[some] = np.maximum(total[some], np.maximum.reduceat(evidence, first[some]))
    return 1 - np.exp(-total)


def _parts(texts: pa.Array) -> Iterator[tuple[int, Sentences]]:
    """The sentences of the texts, slice by slice, and the number of the slice's first text."""
    done = 0
    for batch in slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text"):
        yield done, Sentences(Texts(batch.column("text")))
        done += batch.num_rows


def untrained() -> np.ndarray:
    """Weights by which every sentence scores 0."""
    weights = np.zeros(WEIGHTS + 1, np.float32)
    weights[-1] = -np.inf
    return weights


def fit_weights(texts: pa.Array, toxic: np.ndarray, steps: int = 200) -> np.ndarray:
    """Weights (the last one is the bias) that fit the noisy-or of the sentence scores to the labels."""
    out = untrained()
    n = len(toxic)
    if not 0 < toxic.sum() < n:
        return out
    known = _telling(texts, toxic.astype(np.float64))
    if not len(known):
        return out
    slot = np.full(WEIGHTS, -1, np.int32)
    slot[known] = np.arange(len(known))
    features, sentence, text, count = [], [], [], 0
    for done, own in _parts(texts):
        slots = slot[own.features]
        word, _ = np.nonzero(slots >= 0)
        features.append(slots[slots >= 0])
        sentence.append(np.searchsorted(own.bounds, word, side="right") - 1 + count)
        text.append(np.repeat(np.arange(len(own.first) - 1), np.diff(own.first)) + done)
        count += len(own.bounds) - 1
    features, sentence, text = map(np.concatenate, (features, sentence, text))
    weights, mean, spread = np.zeros((3, len(known) + 1))
    weights[-1] = -4.0
    for step in range(1, steps + 1):
        z = np.clip(np.bincount(sentence, weights[features], count) + weights[-1], -30, 30)
        clean = np.exp(-np.maximum(np.bincount(text, np.log1p(np.exp(z)), n), 1e-9))
        pull = np.where(toxic == 1, -clean / (1 - clean), 1.0)[text] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(features, pull[sentence], len(known)), pull.sum()) / n
        gradient[:-1] += SHRINK * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        weights -= 0.1 * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    out[known] = weights[:-1]
    out[-1] = weights[-1]
    return out


def train(labelled: DataFrame, sample: int = 8192) -> np.ndarray:
    """Model weights from `labelled` (doc_id, text, toxic): of its rows, those `sample` whose ids hash lowest.

    The sample bounds the memory of the one task that fits the model. Rows without a label are
    left out; null texts are empty ones. Without both labels, or words that tell them apart, every text scores 0.
    """
    rows = (
        labelled.where(F.col("toxic").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
        .limit(sample)
        .select(F.col("text").cast("string"), F.col("toxic").cast("int"))
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        table = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.int32())]))
        weights = fit_weights(table.column("text").combine_chunks(), table.column("toxic").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], names=["weights"])

    fitted = rows.coalesce(1).mapInArrow(fit, "weights binary").first()
    return np.frombuffer(fitted[0], np.float32) if fitted else untrained()


def toxicity(spark: SparkSession, text: Column, weights: np.ndarray) -> Column:
    """A struct for each text: `score` from 0 to 1 and `sentences`, those that alone score at least 0.5.

    Null and empty texts have no sentences and score 0.
    """
    model = spark.sparkContext.broadcast(weights)

    def score(column: pa.Array) -> pa.Array:
        give_back_memory()
        scores, owners, found = [np.zeros(0)], [np.zeros(0, np.int64)], []
        done = 0
        for batch in slices(iter([pa.RecordBatch.from_arrays([column], names=["text"])]), "text"):
            texts = Texts(batch.column("text"))
            own = Sentences(texts)
            z = np.minimum(_sums(model.value[own.features].sum(1), own.bounds) + model.value[-1], 30)
            scores.append(_joined(np.log1p(np.exp(z)), own.first))
            bad = np.flatnonzero(z >= 0)
            owners.append(np.searchsorted(own.first, bad, side="right") - 1 + done)
            data = texts.bytes
            found += [data[a:b].tobytes().decode() for a, b in zip(own.start[bad], own.end[bad], strict=True)]
            done += batch.num_rows
        bounds = np.searchsorted(np.concatenate(owners), np.arange(len(column) + 1)).astype(np.int32)
        sentences = pa.ListArray.from_arrays(pa.array(bounds), pa.array(found, pa.string()))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), sentences], names=["score", "sentences"])

    return F.arrow_udf(score, "score double, sentences array<string>")(text.cast("string"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept from training, to measure the model: one in five."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def trained_on(docs: DataFrame, labels: DataFrame, sample: int = 8192) -> np.ndarray:
    """Weights fitted to the `toxic` labels of documents that are not held out."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    # The model reads `sample` texts at most, so no more labels are worth a join.
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    return train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), sample)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model trained on the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    weights = trained_on(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = docs.select("doc_id", toxicity(spark, F.col("text"), weights).alias("found"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        F.col("found.sentences").alias("sentences"),
    )
