"""Corpus operators against brute force, on small texts made up for the tests, with odd rows among them."""

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from chronoledger.llm import nearest_vectors as nearest_vectors_module
from chronoledger.llm import near_duplicates
from chronoledger.llm.byte_pairs import Codec, decoded, encode_documents, read_ranks
from chronoledger.llm.decontamination import contamination
from chronoledger.llm.main_text import main_text
from chronoledger.llm.near_duplicates import near_duplicate_components
from chronoledger.llm.nearest_vectors import nearest_vectors
from chronoledger.llm.repeated_bytes import as_text, long_common_prefixes, suffix_order, without_repeats
from chronoledger.llm.repeated_words import without_repeated_words
from chronoledger.llm.sharding import balanced_shards
from chronoledger.llm.textscan import SLICE_BYTES, SPACED_WORDS, Texts, Words, byte_hashes
from chronoledger.llm.toxicity import toxicity, train
from chronoledger.llm.url_lists import judged_captures

SCHEMA = "doc_id long, text string, node long, hash string, n long"


def made_up_texts():
    """Texts that share passages, with null, empty, one-word and repetitive ones, copies and a null id."""
    r = random.Random(3)
    words = [a + b for a in ("ka", "lo", "mi", "É", "漢") for b in ("na", "Re", "su", "to.", "vi")]
    base = [[r.choice(words) for _ in range(r.randint(30, 90))] for _ in range(8)]
    texts = [" ".join(base[r.randrange(8)][r.randrange(12) :] + base[r.randrange(8)][: r.randrange(60)]) for _ in range(40)]
    texts += [" ".join(base[0]), " ".join(base[0]), " ".join(["x", *base[0][1:]]), None, "", " \t", "one", "One", "a" * 400, "b " * 90]
    return [(i if i != 7 else None, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns whose names the operators use themselves.
    return spark.createDataFrame([(*row, 1, "x", 2) for row in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return text.translate({i: i + 32 for i in range(65, 91)})


def test_contamination(spark, docs, texts, empty):
    items = [(1, " ".join(words_of(texts[0][1])[5:25])), (2, "one"), (3, None), (4, ""), (None, "x y"), (2, "one")]
    table = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t or ""))
    windows = defaultdict(set)
    for item, text in items:
        own = split(text)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[i : i + 13])] |= {str(item)} if item is not None else set()
    expected = []
    for doc, text in texts:
        own, hit, found = split(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids
        expected.append((str(doc), len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)))
    got = [(str(r.doc_id), r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in contamination(docs, table).collect()]
    assert sorted(got) == sorted(expected)
    assert contamination(empty, table).count() == 0
    assert not contamination(docs, table.limit(0)).where("contaminated").count()


@pytest.mark.parametrize("shingle", [2, 5])
def test_near_duplicates(docs, texts, empty, shingle):
    sets = []
    for _, text in texts:
        own = words_of(lowered(text or ""))
        sets.append({tuple(own[i : i + shingle]) for i in range(max(1, len(own) - shingle + 1))} if own else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((texts[i][0] for i in range(len(texts)) if group[i] == g and texts[i][0] is not None), default=None) for g in group}
    expected = [(str(texts[i][0]), len(sets[i]), str(least[group[i]])) for i in range(len(texts))]
    found = near_duplicate_components(docs, shingle=shingle).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == sorted(expected)
    assert near_duplicate_components(empty).count() == 0


def test_unlinked_near_copies_are_not_compared_in_pairs(spark, monkeypatch):
    r = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    copies = []
    for i in range(150):  # Made-up copies of one text, each with nine words of its own: two share three fifths.
        changed = set(r.sample(range(0, 150, 2), 9))
        copies.append((i, " ".join(f"own{i}x{at}" if at in changed else word for at, word in enumerate(base))))
    compared, stored = [], near_duplicates.stored

    def counted(df, name):
        table = stored(df, name)
        if name == "similar-signatures":
            compared.append(table.count())
        return table

    monkeypatch.setattr(near_duplicates, "stored", counted)
    rows = [*copies, (200, copies[9][1] + " end")]
    found = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), shingle=2).collect()
    assert {row.doc_id: row.component_id for row in found} == {i: i for i in range(150)} | {200: 9}
    # The first count is of meetings with the first member of each list.
    assert sum(compared[1:]) < len(copies)


@pytest.mark.parametrize("group", [2048, 1])
def test_repeated_bytes(docs, texts, empty, group):
    seen, expected = set(), []
    for doc, text in sorted(texts, key=lambda row: -1 if row[0] is None else row[0]):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                covered[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        runs = len(re.findall(b"\1+", bytes(covered)))
        expected.append((str(doc), len(data), sum(covered), runs, bytes(b for b, c in zip(data, covered, strict=True) if not c)))
    found = without_repeats(docs, group_pieces=group).collect()
    assert sorted((str(r.row.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(expected)
    assert without_repeats(empty).count() == 0


def test_long_common_prefixes():
    r = random.Random(4)
    texts = [b"cmxzcmyzdmxzdaz".replace(b"z", b"\xff")]
    texts += [b"".join(bytes(r.choices(b"abcd", k=r.randint(1, 13))) + b"\xff" for _ in range(r.randint(1, 5))) for _ in range(3000)]
    for text in texts:
        order = suffix_order(np.frombuffer(text, np.uint8), 4)
        alike = long_common_prefixes(np.frombuffer(text, np.uint8), order, 4)
        windows = [text[i : i + 4] for i in order]
        # Windows that run over the end of a text are no passages, so they may count as alike among themselves.
        inside = [len(w) == 4 and b"\xff" not in w for w in windows]
        for i in range(1, len(windows)):
            if inside[i] or inside[i - 1]:
                assert alike[i] == (windows[i] == windows[i - 1]), text


def test_repeated_rows_are_compared_once(spark):
    r = random.Random(6)
    letters = lambda n: "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    shared = letters(120)
    rows = [(1, letters(90) + shared + letters(90)), *[(2, letters(90) + shared + letters(90))] * 150]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    text = rows[1][1]
    assert sorted((r.row.doc_id, r.kept.decode()) for r in found) == [rows[0], *[(2, text[:90] + text[210:])] * 150]
    with pytest.raises(ValueError):
        suffix_order(np.zeros((1 << 21) + 1, np.uint8), 100)


def python_steps(df):
    """The most Python steps that one task of the plan runs at a time; each has a worker process of its own."""
    most, above = 0, [(-1, 0)]
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        node = re.search(r"[A-Z]\w*", line)
        above = [(depth, n) for depth, n in above if depth < node.start()]
        n = 0 if "Exchange" in node[0] else above[-1][1] + bool(re.search("Python|Arrow", node[0]))
        above.append((node.start(), n))
        most = max(most, n)
    return most


def test_texts_without_repeats_need_few_workers(docs):
    found = without_repeats(docs)
    assert python_steps(found) == 1
    assert python_steps(found.select(as_text(found["kept"]))) == 2


def test_repeated_words(docs, texts, empty):
    own = [words_of(text) for _, text in texts]
    windows = Counter(tuple(w[i : i + 35]) for w in own for i in range(len(w) - 34))
    expected = []
    for (doc, _), w in zip(texts, own, strict=True):
        gone = {i + k for i in range(len(w) - 34) if windows[tuple(w[i : i + 35])] > 1 for k in range(35)}
        expected.append((str(doc), len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone).encode()))
    found = without_repeated_words(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, bytes(r.kept)) for r in found) == sorted(expected)
    assert without_repeated_words(empty).count() == 0


@pytest.mark.parametrize("chunk, overlap", [(1 << 16, 1 << 10), (40, 12)])
def test_token_ids(spark, docs, texts, empty, chunk, overlap):
    ranks = read_ranks()
    encode = Codec(ranks).encoding.encode_ordinary
    found = encode_documents(docs, ranks, chunk=chunk, overlap=overlap)
    found = found.select("doc_id", "ids", decoded(spark, found["ids"], ranks).alias("bytes")).collect()
    expected = [(str(doc), encode(text or ""), (text or "").encode()) for doc, text in texts]
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), bytes(r.bytes)) for r in found) == sorted(expected)
    assert encode_documents(empty, ranks).count() == 0


def test_toxicity_on_held_out_texts(spark):
    r = random.Random(1)
    calm = lambda: " ".join(r.choice(["tree", "river", "stone", "cloud", "bird", "field"]) for _ in range(8))
    rows = [(i, f"{calm()}. {calm() + ' grumblo' + r.choice(['n', 'ns', 'nic']) if i % 4 == 0 else calm()}. {calm()}", int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame([*rows, (601, None, 1), (602, "", None)], "doc_id long, text string, toxic int")
    weights = train(table.where("doc_id < 400 or doc_id > 600"))
    found = table.select("doc_id", "toxic", toxicity(spark, table["text"], weights).alias("f")).where("doc_id >= 400").collect()
    scored = [r for r in found if r.doc_id < 600]
    assert sum((r.f.score >= 0.5) == (r.toxic == 1) for r in scored) >= 0.95 * len(scored)
    assert all("grumblon" in s for r in scored if r.toxic for s in r.f.sentences)
    assert [r.f.score for r in found if r.doc_id > 600] == [0, 0]
    long = spark.createDataFrame([(". ".join(calm() for _ in range(20_000)),)], "text string")
    one_label = train(table.where("toxic = 0"))
    none, same, fitted = (toxicity(spark, long["text"], w)["score"] for w in (train(table.limit(0)), one_label, weights))
    assert long.select(none, same, fitted < 0.5).first()[:] == (0, 0, True)


def test_shards(docs, texts, empty):
    rows = balanced_shards(docs, metadata=("hash",), shards=4).collect()
    assert sorted(r["size"] for r in rows) == sorted(len((t or "").encode()) + 1 for _, t in texts)
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    sums = [sum(r["size"] for r in own) for own in shards.values()]
    assert set(shards) == set(range(4)) and max(sums) - min(sums) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())
    assert balanced_shards(empty, metadata=("hash",)).count() == 0


def test_small_groups_of_copies_share_a_shard(spark):
    copies = spark.range(40_000).selectExpr("id as doc_id", "format_string('text %05d', id % 20000) as text", "'x' as hash")
    shard = {row.doc_id: row.shard for row in balanced_shards(copies, metadata=("hash",), shards=4).collect()}
    assert all(shard[i] == shard[i + 20_000] for i in range(20_000))
    assert max(Counter(shard.values()).values()) < 10_020


def test_nearest_vectors(spark):
    r = np.random.default_rng(2)
    vectors = [(i, r.normal(size=8).tolist()) for i in range(300)]
    vectors += [(300, vectors[0][1]), (301, None), (302, [0.0] * 8), (303, [None] * 8), (304, [float("nan")] * 8), (None, [1.0] * 8), (305, [1.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 50 = 0")).collect()
    usable = {i: np.array(v) for i, v in vectors[:301]}
    right = 0
    for query in range(0, 301, 50):
        near = sorted((float(np.sqrt(((v - usable[query]) ** 2).sum())), i) for i, v in usable.items() if i != query)[:10]
        right += len({i for _, i in near} & {row.vec_id for row in found if row.query_id == query})
    assert right >= 0.9 * 70 and len(found) == 70
    assert nearest_vectors(table.limit(0), table).count() == 0


def test_nearest_vectors_meet_in_parts(spark, monkeypatch):
    """Queries grow with the table, so they are neither broadcast nor copied once for every few thousand vectors."""
    small = {"PART_ROWS": 16, "PARTS": 4, "MOST_PART_ROWS": 100, "MOST_PART_QUERIES": 40, "BLOCK_ROWS": 32, "QUERY_ROWS": 8}
    for name, rows in small.items():
        monkeypatch.setattr(nearest_vectors_module, name, rows)
    vectors = np.random.default_rng(3).normal(size=(600, 8)).round(1)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 6 = 0"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    own = {}
    for row in found.collect():
        own.setdefault(row.query_id, []).append((row.score, row.vec_id))
    assert len(own) == 100 and {len(near) for near in own.values()} == {10}
    right = 0
    for query, near in own.items():
        distances = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        expected = sorted((float(distance), i) for i, distance in enumerate(distances) if i != query)[:10]
        right += len({i for _, i in expected} & {i for _, i in near})
    assert right >= 0.95 * 1000


def test_captures_are_judged_as_of_their_fetch(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("example.com", "block", day(2)), ("example.com", "remove", day(5)), ("ok.example.com", "allow", day(1)),
               ("example.org/a", "block", day(1)), ("Example.org/About", "block", day(1)), (None, "block", day(1)), ("example.com", "remove", day(2))]
    captures = [(1, "http://www.example.com/x", day(1)), (2, "http://www.example.com/x", day(2)), (3, "http://www.example.com/x", day(5)),
                (4, "https://ok.example.com/", day(3)), (5, "https://example.org/a?q=1", day(3)), (6, "https://example.org/b", day(3)),
                (7, None, day(3)), (8, "http://example.com", None), (2, "http://www.example.com/x", day(2)),
                (9, "https://EXAMPLE.org/About", day(3)), (10, "https://example.org/about", day(3))]
    found = judged_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "pattern string, action string, listed_at timestamp"),
    )
    assert sorted((r.page_id, r.blocked) for r in found.collect()) == sorted(
        [(1, False), (2, True), (2, True), (3, False), (4, False), (5, True), (6, False), (7, False), (8, False), (9, True), (10, False)]
    )


def test_main_text():
    long = "the cat sat on the mat and looked at the rain for a while " * 3
    page = f"""<html><head><title>T</title><script>x="</p>"</script></head><body><nav><a href=a>Home</a></nav>
        <div class="ad">{long}</div><article><h1>Head &amp; line</h1><p>{long}<p>Short.<br>End</p></article>
        <div id="comments"><p>{long}</p></div><footer>{long}</footer>"""
    assert main_text(page) == f"Head & line\n{long.strip()}\nShort. End"
    article = f"<article><h1>Head</h1><p>{long}</article>"
    for wrapper in ('div class="layout has-sidebar"', "form", 'div class="search-page"'):
        assert main_text(f"<body><{wrapper}><nav>{long}</nav>{article}</body>") == f"Head\n{long.strip()}"
    for wrapper in ('div class="comments"', "aside", 'div class="ad"', 'div id="sidebar"'):
        assert main_text(f"<body><{wrapper}>{article}</body>") == ""
    for wrapper in ('div class="page-with-sidebar"', "form id=page"):
        assert main_text(f"<body><{wrapper}><div class=menu>Home</div><div><p>{long}</div></body>") == long.strip()
    assert main_text(f"<body><p>{long}{long}</p><form><p>{long}</form></body>") == (long + long).strip()
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""


def test_word_hashes_do_not_depend_on_pieces():
    long_text = " ".join(f"w{i % 977}" for i in range(SLICE_BYTES // 2))
    words = Words(Texts(pa.array([long_text, None, "", "a b", "z" * (2 * SLICE_BYTES) + " q"])), SPACED_WORDS)
    assert (words.hashes() == byte_hashes(words.bytes).spans(words.starts, words.ends)).all()
