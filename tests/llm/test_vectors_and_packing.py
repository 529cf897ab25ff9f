"""Whitening, hard negatives and packing against brute force, on rows made up for the tests, with odd rows among them."""

import random

import numpy as np
import pytest

from chronoledger.llm.byte_pairs import Codec, read_ranks
from chronoledger.llm.hard_negatives import LEAF_ROWS, best_in_windows, cover_tree, hard_negatives
from chronoledger.llm.packing import balanced, packed, windows_of
from chronoledger.llm.whitening import whitened

VECTORS = "vec_id long, embedding array<double>, label int, n string, id string, part int"
ODD_VECTORS = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf")] * 6]


def table_of(spark, vectors, labels=None):
    """Vectors with odd ones after them, and columns whose names the operators use themselves."""
    labels = labels if labels is not None else [0] * len(vectors)
    rows = [(i, [float(x) for x in v], int(label), "x", "y", 1) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    return spark.createDataFrame(rows + [(9000 + i, v, 0, "x", "y", 1) for i, v in enumerate(ODD_VECTORS)], VECTORS)


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5]
    found = whitened(table_of(spark, vectors), components=4).toPandas()
    x = np.floor(1024 * vectors).astype(np.int64) + 100_000
    sums = x.sum(0)
    centred = x - sums / 300
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    assert len(found) == 1200 and set(found.vec_id) == set(range(300)) and set(found.n) == {300}
    assert found.identity_error.max() < 1e-12
    for component, own in found.groupby("component"):
        own = own.sort_values("vec_id")
        expected = centred @ axes[:, -component] / np.sqrt(values[-component])
        sign = np.sign(expected @ own.whitened)
        np.testing.assert_allclose(own.whitened * sign, expected, atol=1e-11)
        np.testing.assert_allclose(own.explained, values[-component] / values.sum(), rtol=1e-12)
        assert own.deviation.tolist() == ((300 * x - sums) ** 2).sum(1).tolist()


def test_whitening_of_few_directions(spark):
    r = np.random.default_rng(4)
    cases = [
        (np.vstack([np.eye(6), -np.eye(6)]), 6),  # the same deviation along every axis
        (r.integers(-900, 900, (40, 2)) @ np.array([[1, 1, 0, 0, 2, 0], [0, 1, 0, 3, 0, 0]]), 2),
        (np.ones((5, 6)), 0),
        (np.ones((1, 6)), 0),
    ]
    for vectors, components in cases:
        found = whitened(table_of(spark, vectors), scale=1.0 if components == 2 else 1024.0).toPandas()
        assert len(found) == components * len(vectors)
        assert not components or found.identity_error.max() < 1e-9
    assert whitened(table_of(spark, vectors).limit(0)).count() == 0
    with pytest.raises(Exception, match="exceeds 64 bits"):
        whitened(table_of(spark, np.eye(6) * 1e9)).count()


def test_exact_deviations_up_to_64_bits(spark):
    """One far entry in each vector: their squares fit, though a vector of such entries only would not."""
    vectors = np.eye(6) * 4e8 / 1024
    x = np.floor(1024 * vectors).astype(np.int64)
    expected = [sum((6 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(0), strict=True)) for row in x]
    assert 2**62 < max(expected) < 2**63
    found = whitened(table_of(spark, vectors)).where("component = 1").orderBy("vec_id").toPandas()
    assert found.deviation.tolist() == expected


def expected_negatives(vectors, labels, anchors):
    x = np.floor(256 * np.asarray(vectors)).astype(np.int64)
    for a in anchors:
        scores = x @ x[a]
        order = [i for i in sorted(range(len(x)), key=lambda i: (-scores[i], i)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            for rank, i in enumerate(fits[:5], 1):
                yield a, p, rank, i, scores[p], scores[i]


def test_hard_negatives(spark):
    r = np.random.default_rng(5)
    vectors = np.concatenate([r.normal(size=(6, 6))[r.integers(0, 6, 400)] + r.normal(size=(400, 6)) * 0.2, np.zeros((2, 6))])
    vectors[300:340] = vectors[300]
    labels = r.integers(0, 3, 402)
    table = table_of(spark, vectors, labels)
    anchors = table.where("vec_id % 50 = 0")
    found = {tuple(row) for row in hard_negatives(table, anchors.union(anchors)).collect()}
    expected = set(expected_negatives(vectors, labels, range(0, 402, 50)))
    assert found == expected and len(expected) > 100
    assert hard_negatives(table.limit(0), anchors).count() == hard_negatives(table, anchors.limit(0)).count() == 0


def test_search_of_a_deep_tree_is_exact():
    r = np.random.default_rng(6)
    places = r.normal(size=(40, 5)) * 300
    vectors = (places[r.integers(0, 40, 6000)] + r.normal(size=(6000, 5)) * 20).astype(np.int64)
    vectors[1000:3000] = vectors[1000]
    labels, ids = r.integers(0, 4, 6000), r.permutation(6000)
    tree = cover_tree(ids, labels, vectors)
    leaves = tree.child == tree.child_end
    assert leaves.sum() > 6000 / LEAF_ROWS and (tree.last - tree.first)[leaves].sum() == 6000
    for a in range(0, 6000, 199):
        scores = vectors @ vectors[a]
        windows = np.array([[scores[a] // 2, scores[a] // k] for k in (1, 2, 3)])
        other = (labels != labels[a]) & (ids != ids[a])
        for (low, high), (own_ids, own_scores) in zip(
            windows, best_in_windows(tree, ids[a], vectors[a], labels[a], False, windows, 5), strict=True
        ):
            fits = np.flatnonzero(other & (scores >= low) & (scores <= high))
            best = fits[np.lexsort([ids[fits], -scores[fits]])][:5]
            assert own_ids.tolist() == ids[best].tolist() and own_scores.tolist() == scores[best].tolist()


def test_windows_come_out_nearly_equal():
    r = np.random.default_rng(7)
    sizes = r.integers(1, 257, 900)
    sums = np.bincount(balanced(sizes, 100), sizes)
    assert len(sums) == 100 and sums.max() - sums.min() <= 0.02 * sums.mean()
    # Three pieces of 600 fit no two windows of 1024, whatever their sum.
    assert sorted(windows_of(np.array([600, 600, 600]), 1024)) == [0, 1, 2]
    assert windows_of(np.array([5]), 1024).tolist() == [0]


def test_packing_keeps_every_id_once(spark):
    r = random.Random(8)
    texts = [" ".join(r.choice(["river", "stone", "élan", "漢字", "42", "\n"]) for _ in range(r.choice([1, 40, 3000]))) for _ in range(60)]
    rows = [(i if i != 7 else None, text) for i, text in enumerate([*texts, None, "", "word " * 30_000])] + [(3, texts[3])]
    docs = spark.createDataFrame([(*row, 5, "x") for row in rows], "doc_id long, text string, start long, ids string")
    ranks = read_ranks()
    pieces = packed(docs.repartition(2), ranks, window=64, piece=16, group=8).toPandas()
    sequences = pieces.sort_values("offset").groupby("sequence_id")
    for _, own in sequences:
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64
    assert pieces.length.sum() >= 0.97 * 64 * len(sequences)
    encode = Codec(ranks).encoding.encode_ordinary
    expected = sorted((str(doc), [*encode(text or ""), 0]) for doc, text in rows if doc != 3)
    found = [
        (str(None if np.isnan(doc) else int(doc)), np.frombuffer(b"".join(own.sort_values("start").ids), "<u4").tolist())
        for doc, own in pieces[pieces.doc_id != 3].groupby("doc_id", dropna=False)
    ]
    assert sorted(found) == expected
    assert (pieces.ids.str.len() == 4 * pieces.length).all()
    assert pieces[pieces.doc_id == 3].length.sum() == 2 * (len(encode(texts[3])) + 1)
    assert packed(docs.limit(0), ranks).count() == 0
