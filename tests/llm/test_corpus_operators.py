"""Mixing, shards, chat trees, neighbours and the two learned operators."""

import os
import random

import numpy as np
import pyarrow as pa
from made_up import words
from pyspark.sql import functions as F

from landfall.llm import byte_pairs, chat_trees, mixing, neighbours, shards, subword_classifier, toxicity
from landfall.llm.text import words as text_words


def test_mix_reaches_capped_targets(spark, odd_documents):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), (F.col("id") % 3).cast("string")).alias("source"),
        (F.col("id") % 7 + 1).alias("n"))
    mix = mixing.mixed(docs, F.col("n"), F.xxhash64("doc_id"), [5.0, 2.0, 1.0], 1.5)
    got = {r.source: r for r in mix.groupBy("source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"),
        F.max("copies").alias("most")).collect()}
    total = 1.5 * sum(r.size for r in got.values())
    want = {"s0": 2 * got["s0"].size}
    want |= {"s1": (total - want["s0"]) * 2 / 3, "s2": (total - want["s0"]) / 3}
    for source, r in got.items():
        assert abs(r.target - want[source]) < 1e-6 and abs(r.taken - r.target) < 20 and r.most <= 2
    odd = mixing.mixed(odd_documents, F.size(text_words(F.col("text"))), F.xxhash64("doc_id"), [5.0, 2.0], 1.5)
    assert odd.count() == odd_documents.count()
    assert mixing.mixed(docs.limit(0), F.col("n"), F.xxhash64("doc_id"), [1.0], 1.5).count() == 0


def test_shards_are_contiguous_and_even(spark):
    rows = spark.range(5000).select(F.col("id"), (F.col("id") * 37 % 900 + 8).alias("size"), F.lit("mine").alias("shard"))
    got = shards.contiguous_shards(rows, "size", ["id"], 24).orderBy("id").collect()
    assert [r.shard for r in got] == sorted(r.shard for r in got) and len(got) == 5000
    for s in range(24):
        own = [r for r in got if r.shard == s]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(r.size for r in got) / 24) < 2 * 908
    assert shards.contiguous_shards(rows.limit(0), "size", ["id"], 24).count() == 0


def test_conversations_come_back_from_packed_trees(spark):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rng = random.Random(6)
    shared = words(rng, 30)
    # Made up for the test: chats with a common opening, control strings, nulls and repeats.
    chats = {i: [("system", shared), ("user", words(rng, 5)), ("assistant", rng.choice(["<|im_end|>\n", "<\\|im_end|>", "", "a <"]))]
             for i in range(40)} | {90: [("user", None)], 91: [("user", None)], 92: [("assistant", "x" * 50_000)],
                               93: [("tool\n\\n<|im_end|>\\", "a"), ("tool \n", "a")]}
    rows = spark.createDataFrame([(i, n, *turn) for i, turns in chats.items() for n, turn in enumerate(turns)],
                                 "conv_id long, turn long, role string, text string")
    whole = chat_trees.whole_conversations(rows)
    packs = chat_trees.packed(whole, ranks, 500)
    read = whole.select("conv_id", "path").join(chat_trees.unpacked(packs, ranks), "path").collect()
    assert {r.conv_id: [(t.role, t.text) for t in r.turns] for r in read} == \
        {i: [(role, text or "") for role, text in turns] for i, turns in chats.items()}
    assert all(r.loss == [t.text for t in r.turns if t.role == "assistant"] for r in read)
    for pack in packs.collect():
        assert len(pack.input_ids) == len(pack.position_ids)
        for turn in pack.turns:
            assert pack.position_ids[turn.start] == sum(a.end - a.start for a in turn.ancestors)
    assert chat_trees.packed(whole.limit(0), ranks).count() == 0


def test_neighbours_find_what_all_pairs_find(spark):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(3000, 24)).astype(np.float32)
    points[2000:2400] = points[50]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [None] * 24), rows[50]]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
                                        F.col("vec_id") % 50 == 0).collect()
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    found = 0
    for q in range(0, 3000, 50):
        own = [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)]
        near = np.round(unit @ unit[q], 9)
        near[q] = -2
        found += len({*own} & {*np.lexsort((np.arange(3000), -near))[:5].tolist()})
        assert len(own) == 5 and q not in own
    assert len(got) == 300 and found >= 0.9 * 300


def neighbour_recall(spark, points, step):
    """Share of the five nearest other points, by score, that every ``step``-th point is given."""
    table = pa.table({"vec_id": np.arange(len(points)), "embedding": pa.array(list(points), pa.list_(pa.float32()))})
    got = neighbours.nearest_neighbours(spark.createDataFrame(table), F.col("vec_id") % step == 0).toPandas()
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    found = 0
    for q in range(0, len(points), step):
        fifth = np.sort(np.delete(unit @ unit[q], q))[-5]
        found += (got["score"][got["query_id"] == q] >= fifth - 1e-9).sum()
    return found / (5 * len(range(0, len(points), step)))


def test_copies_of_one_vector_leave_the_other_lists_intact(spark):
    points = np.random.default_rng(12).normal(size=(25_600, 8)).astype(np.float32)
    table = spark.createDataFrame(pa.table({"id": np.arange(len(points)), "x": pa.array(list(points), pa.list_(pa.float32()))}))
    # The vector that comes first by hash gets more copies than the sample for centroids has rows.
    first = points[table.orderBy(F.xxhash64("x")).first()["id"]]
    assert neighbour_recall(spark, np.concatenate([points, np.tile(first, (neighbours.SAMPLE_ROWS + 1, 1))]), 401) >= 0.9


def test_neighbours_are_found_among_many_lists(spark):
    points = np.random.default_rng(13).normal(size=(51_200, 48)).astype(np.float32)
    assert neighbour_recall(spark, points, 400) >= 0.9


def test_neighbours_are_found_by_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 100)
    monkeypatch.setattr(neighbours, "SLICE_QUERIES", 30)
    points = np.random.default_rng(14).normal(size=(2100, 16)).astype(np.float32)
    assert neighbour_recall(spark, points, 10) >= 0.9


def test_lists_grow_with_the_vectors():
    counts = [neighbours.wanted_lists(10 ** n) for n in range(12)]
    assert counts[:5] == [1, 1, 1, 1, 19] and all(4 * a > b > 3 * a for a, b in zip(counts[6:], counts[7:]))
    index = neighbours.Index(np.eye(4), np.eye(4, dtype=np.float32))
    assert index.nearest(np.empty((0, 4), np.float32), 2).shape == (0, 2)


def test_classifier_learns_and_scores_odd_texts(spark, odd_texts):
    rng = random.Random(8)
    plain = [words(rng, 60) for _ in range(150)]
    labelled = [(t, 1) if i % 2 else (" | ".join(t.split()), 0) for i, t in enumerate(plain)]
    model = subword_classifier.train(*zip(*labelled[:100]))
    docs = spark.createDataFrame([(t,) for t, _ in labelled[100:]] + [(t,) for t in odd_texts], "text string")
    scores = [r[0] for r in docs.select(subword_classifier.scored(F.col("text"), model)).collect()]
    assert np.mean([(s > 0.5) == y for s, (_, y) in zip(scores, labelled[100:])]) >= 0.95
    assert all(0 <= s <= 1 for s in scores) and subword_classifier.train([], []).bias == 0


def test_a_full_word_memory_changes_no_score(monkeypatch):
    texts = [words(random.Random(n), 200) for n in range(20)]
    model = subword_classifier.train(texts, [n % 2 for n in range(20)])
    want = [subword_classifier._Scorer(model).log_odds(t) for t in texts]
    monkeypatch.setattr(subword_classifier, "MEMORY_CHARACTERS", 50)
    scorer = subword_classifier._Scorer(model)
    assert np.allclose([scorer.log_odds(t) for t in texts], want) and len(scorer.places) <= 200


def test_segments_are_the_maximal_ones():
    def split(scores, at):
        """The best segment, then the same on both sides of it."""
        best = max(((sum(scores[i:j]), i - j, -i, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)),
                   default=(0,))
        if best[0] <= 0:
            return []
        *_, i, j = best
        return [*split(scores[:i], at), (at + i, at + j), *split(scores[j:], at + j)]

    rng = random.Random(9)
    for _ in range(200):
        scores = [rng.uniform(-2, 1.5) for _ in range(rng.randint(0, 14))]
        assert [(a, b) for a, b, _ in toxicity.segments(np.array(scores))] == split(scores, 0)


def test_toxic_passages_are_found(spark, odd_documents):
    rng = random.Random(10)
    vocabulary = words(rng, 400).split()
    # Made up for the test: three invented insults.
    insults = ["blortface", "zugdrip", "mukwit"]
    rows = []
    for i in range(400):
        text = rng.choices(vocabulary, k=100)
        if i % 4 == 0:
            text[40:46] = rng.choices(insults, k=6)
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.trained(docs.where("doc_id < 300"))
    judged = toxicity.judged(docs.where("doc_id >= 300"), model).collect()
    assert all((r.toxicity >= 0.3) == bool(r.toxic) for r in judged)
    assert all(r.passages[0].start >= 38 and r.passages[-1].end <= 48 for r in judged if r.toxic)
    assert toxicity.judged(odd_documents, model).where("toxicity BETWEEN 0 AND 1").count() == odd_documents.count()
