"""Vector compression, hard negatives and benchmark passages against plain versions."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from made_up import words
from pyspark.sql import functions as F

from landfall.llm import benchmark_passages, hard_negatives, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, codes string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors with many copies of one, a zero vector, repeated rows and unusable ones, and a column named like a result."""
    rng = np.random.default_rng(3)
    points = rng.normal(size=(12, 16))[rng.integers(0, 12, 3000)] * 0.2 + rng.normal(size=(3000, 16)) * 0.06
    points[1000:2000] = points[7]
    points[2500] = 0
    rows = [(i, p.tolist(), int(rng.integers(0, 4)), "mine") for i, p in enumerate(points.astype(np.float32))]
    odd = [(9001, None, 1, ""), (9002, [0.1] * 15 + [None], 1, ""), (9003, [float("nan")] * 16, 1, ""), (9004, [float("inf")] * 16, 2, ""),
           (9005, [], 2, ""), (9006, [0.1] * 4, 2, ""), (9007, [1e30] * 16, 2, ""), (9008, rows[3][1], None, "")]
    return spark.createDataFrame(rows + odd, VECTORS).repartition(5)


def usable(frame, scale):
    """Ids, whole-number points and labels of the usable rows, by id."""
    rows = sorted((r.vec_id, r.embedding, r.label) for r in frame.collect() if r.vec_id < 9000 or r.vec_id == 9008)
    return [r[0] for r in rows], np.floor(np.array([r[1] for r in rows], np.float64) * scale).astype(np.int64), [r[2] for r in rows]


@pytest.mark.parametrize("entries", [64, 5])
def test_codes_equal_those_of_plain_rounds(vectors, entries):
    coded, books = vector_codes.compressed(vectors, parts=4, entries=entries, rounds=3)
    ids, points, _ = usable(vectors, 1024)
    cut = points.reshape(len(points), 4, 4)
    want = cut[:entries].swapaxes(0, 1).copy()
    for step in range(4):
        distance = ((cut[:, :, None] - want[None]) ** 2).sum(3)
        codes = distance.argmin(2)
        if step < 3:
            for part in range(4):
                for entry in set(codes[:, part]):
                    own = cut[codes[:, part] == entry, part]
                    want[part, entry] = own.sum(0) // len(own)
    assert (books == want).all()
    got = {r.vec_id: (r.codes, r.error) for r in coded.collect()}
    assert got == {i: (c.tolist(), int(d.min(1).sum())) for i, c, d in zip(ids, codes, distance, strict=True)}


def test_codes_of_few_repeated_and_no_rows(vectors):
    coded, books = vector_codes.compressed(vectors.where("vec_id < 3"))
    assert books.shape == (4, 3, 4) and [r.error for r in coded.collect()] == [0, 0, 0]
    twice = vectors.where("vec_id < 3")
    assert vector_codes.compressed(twice.unionAll(twice))[0].count() == 6
    coded, books = vector_codes.compressed(vectors.where("vec_id in (9001, 9003)"))
    assert coded.count() == 0 and books.size == 0 and "codes" in coded.columns


def plain_negatives(ids, points, labels, anchors):
    scores, found = points @ points.T, set()
    for a in anchors:
        order = sorted((-int(s), i, n) for n, (s, i) in enumerate(zip(scores[a], ids, strict=True)) if labels[n] is not None)
        same = [(-s, i) for s, i, n in order if labels[n] == labels[a] and n != a][:5]
        for score, positive in same:
            hard = [(-s, i) for s, i, n in order if labels[n] != labels[a] and 50 * score <= -100 * s <= 95 * score][:3]
            found |= {(ids[a], positive, rank, i, score, s) for rank, (s, i) in enumerate(hard, 1)}
    return found


def test_hard_negatives_equal_those_of_all_pairs(vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_SEARCHES", 100)
    got = hard_negatives.hard_negatives(vectors.unionAll(vectors.where("vec_id < 50")), F.col("vec_id") % 20 == 0)
    rows = [tuple(r) for r in got.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()]
    ids, points, labels = usable(vectors, 256)
    want = plain_negatives(ids, points, labels, [n for n, i in enumerate(ids) if i % 20 == 0 and labels[n] is not None])
    assert len(rows) == len(set(rows)) and set(rows) == want and want
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(vectors, F.lit(None).cast("boolean")).count() == 0


def test_windows_leave_out_most_rows():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 32))
    points = np.floor((centres[rng.integers(0, 20, 4000)] + rng.normal(size=(4000, 32)) * 0.05) * 256)
    references = centres / np.linalg.norm(centres, axis=1, keepdims=True)
    asked = points[:50]
    low = np.full(50, 0.9) * (asked ** 2).sum(1)
    searches = hard_negatives.Searches(np.arange(50), asked, np.zeros(50), low, np.full(50, np.inf), True, 5, references)
    nearest, scored = hard_negatives.angles(points, references), 0
    for reference in range(20):
        own = np.flatnonzero(nearest.argmin(1) == reference)
        own = own[np.argsort(nearest[own, reference])]
        first, last = searches.windows(low, reference, nearest[own, reference], np.linalg.norm(points[own], axis=1))
        inside = (np.arange(len(own)) >= first[:, None]) & (np.arange(len(own)) < last[:, None])
        assert inside[asked @ points[own].T >= low[:, None]].all()
        scored += inside.sum()
    assert scored < 50 * 4000 / 4


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def plain_passages(text, items):
    said, hit, names = plain_words(text), set(), set()
    for name, item in items:
        own = plain_words(item)
        size = min(10, len(own))
        windows = {tuple(own[n:n + size]) for n in range(len(own) - size + 1)} if own else ()
        for n in range(len(said) - size + 1) if own else ():
            if tuple(said[n:n + size]) in windows:
                hit |= set(range(n, n + size))
                names |= {str(name)} - {"None"}
    return len(said), hit, sorted(names)


@pytest.fixture(scope="module")
def benchmark(spark):
    """Made-up items: long, repeated, overlapping, short, one word, beyond ASCII, without words, and null."""
    rng = random.Random(8)
    long = [words(rng, 40) for _ in range(12)]
    items = [*enumerate(long), (20, long[0]), (21, " ".join(long[1].split()[5:30]) + " Zürich 雪人"), (22, "a b a b a"), (23, "b a"),
             (24, "ÀÉ!"), (25, "?!"), (26, None), (None, words(rng, 12)), (27, "a b " * 12), (20, long[0])]
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 700])
def test_passages_equal_those_of_a_plain_search(spark, benchmark, odd_texts, automaton_bytes, monkeypatch):
    monkeypatch.setattr(benchmark_passages, "AUTOMATON_BYTES", automaton_bytes)
    rng = random.Random(9)
    items = [(r.item_id, r.text) for r in benchmark.collect()]
    texts = list(odd_texts)
    for _ in range(150):
        said = []
        for _ in range(rng.randint(1, 6)):
            source = plain_words(rng.choice(items)[1]) or ["a"]
            start = rng.randrange(len(source))
            said += source[start:start + rng.randint(1, 25)] + rng.choice([[], ["a"], ["b", "a"], words(rng, 3).split()])
        texts.append(rng.choice([" ", ", ", "\n-"]).join(rng.choice([w, w.upper() if w.isascii() else w]) for w in said))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = docs.select("doc_id", benchmark_passages.passages_found(F.col("text"), benchmark).alias("f")).collect()
    seen = defaultdict(int)
    for doc_id, f in found:
        hit = {n for p in f["passages"] for n in range(p["start"], p["end"])}
        assert (f["n_words"], hit, f["items"]) == plain_passages(texts[doc_id], items)
        seen[bool(hit)] += 1
    assert seen[True] > 50 and seen[False] > 5


def test_passages_are_cut_and_covered_documents_dropped(spark, benchmark):
    passage = benchmark.where("item_id = 3").first().text
    rest = "Ürgent notes, " * 60
    docs = spark.createDataFrame([(1, f"{rest}<{passage.upper()}> end", 5), (2, passage, 5), (3, None, 5), (4, "", 5), (5, rest, 5)],
                                 "doc_id long, text string, items int")
    got = {r.doc_id: r.text for r in benchmark_passages.decontaminated(docs, benchmark).collect()}
    assert got == {1: f"{rest}<> end", 3: None, 4: "", 5: rest}
    assert benchmark_passages.decontaminated(docs, benchmark.limit(0)).count() == 5
    assert benchmark_passages.decontaminated(docs.limit(0), benchmark).count() == 0
