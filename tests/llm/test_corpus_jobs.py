"""The jobs over a folder of small made-up tables with nulls, repeated rows and columns named like results."""

import hashlib
import os
import random
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
import tiktoken
import tiktoken.load
import xxhash
from made_up import words
from pyspark.sql import functions as F

from landfall.llm import byte_pairs, jobs

GOOD_ENDS = ["calm", "kind"]


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, odd_texts, tmp_path_factory):
    """Good texts end in calm words, toxic ones hold an invented insult; ids repeat, and one is null."""
    rng, base = random.Random(12), str(tmp_path_factory.mktemp("corpus"))
    vocabulary = words(rng, 500).split()
    texts, labels = list(odd_texts), []
    for i in range(len(texts), 600):
        said = rng.choices(vocabulary, k=90)
        good, toxic = i % 2, int(i % 5 == 0)
        said += rng.choices(GOOD_ENDS if good else ["XX!!", "$$$"], k=8)
        said[30:36] = rng.choices(["blortface", "mukwit"], k=6) if toxic else said[30:36]
        texts.append(" ".join(said))
        labels.append((i, good, toxic))
    rows = [(i, text, f"s{i % 3}", "label", 1, 0) for i, text in enumerate(texts)]
    rows += [(None, texts[40], None, "", 1, 1), (41, "another text under a known id", "s1", "", 0, 0), rows[50]]
    columns = "doc_id long, text string, source string, lang string, label int, toxic int"
    spark.createDataFrame(rows, columns).withColumn("n_chars", F.length("text").cast("long")).repartition(4).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(labels + labels[:3], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, " ".join(texts[60].split()[10:25])), (2, None)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    points = np.random.default_rng(1).normal(size=(400, 16)).astype(np.float32)
    vectors = [(i, p.tolist(), i % 4) for i, p in enumerate(points)] + [(400, None, 1)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{base}/embeddings.parquet")
    empty = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark", "embeddings"):
        spark.read.parquet(f"{base}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    return base, empty


@pytest.fixture(scope="module")
def documents(spark, folder):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder[0]}/documents.parquet").collect()]


def test_token_digests(spark, folder, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=tiktoken.load.load_tiktoken_bpe(path), special_tokens={})
    want = Counter()
    for doc_id, text in documents:
        ids = plain.encode_ordinary(text or "")
        want[doc_id, len(ids), sha(" ".join(map(str, ids))), sha(text or "")] += 1
    assert Counter(map(tuple, jobs.token_digests(spark, folder[0]).collect())) == want


def test_fingerprints_and_groups(spark, folder, documents):
    def fingerprint(text):
        own = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        shingles = [" ".join(own[i:i + 4]) for i in range(max(1, len(own) - 3))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(doc_id, fingerprint(text)) for doc_id, text in documents]
    got = jobs.near_duplicate_documents(spark, folder[0]).collect()
    assert Counter((r.doc_id, r.fingerprint) for r in got) == Counter((i, f"{fp:016x}") for i, fp in prints)
    component = {r.fingerprint: r.component_id for r in got}
    assert all(component[f"{a:016x}"] == component[f"{b:016x}"] for _, a in prints for _, b in prints if (a ^ b).bit_count() <= 4)


def test_scores_learn_from_labels_only(spark, folder):
    for job, kind in ((jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")):
        labels = {r.doc_id: r[kind] for r in spark.read.parquet(f"{folder[0]}/labels.parquet").collect()}
        rows = job(spark, folder[0]).collect()
        held = [r for r in rows if r.held_out and r.doc_id in labels]
        assert len(rows) == 603 and all(0 <= r.score <= 1 for r in rows) and len(held) > 80
        assert sum(r.predicted == labels[r.doc_id] for r in held) >= 0.95 * len(held)


def test_sizes_counts_and_mix(spark, folder, documents):
    sizes = Counter((i, len((t or "").encode()) + 8) for i, t in documents)
    shards = jobs.balanced_shards(spark, folder[0]).collect()
    assert Counter((r.doc_id, r.size) for r in shards) == sizes and {r.shard for r in shards} <= set(range(24))
    mix = jobs.source_mix(spark, folder[0]).collect()
    assert len(mix) == len(documents) and all(0 <= r.taken <= 2 * r["size"] for r in mix)
    verdicts = jobs.quality_verdicts(spark, folder[0]).collect()
    assert len(verdicts) == len(documents) and not any(r.kept and r.base_failed for r in verdicts)
    found = jobs.benchmark_contamination(spark, folder[0]).where("contaminated").collect()
    assert [(r.doc_id, r.n_hit, r.n_items, r.items_sha256) for r in found] == [(60, 15, 1, sha("1"))]


def test_vector_jobs(spark, folder):
    rows = spark.read.parquet(f"{folder[0]}/embeddings.parquet").where("embedding IS NOT NULL").orderBy("vec_id").collect()
    unit = np.array([r.embedding for r in rows], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = {(r.query_id, r.rank): r.vec_id for r in jobs.embedding_neighbours(spark, folder[0]).collect()}
    want = {(q, rank): i for q in range(0, 400, 50) for rank, i in enumerate([int(i) for i in np.argsort(-(unit @ unit[q])) if i != q][:5], 1)}
    assert sum(near[key] == i for key, i in want.items()) >= 0.9 * len(want) and near.keys() == want.keys()
    codes = jobs.embedding_codes(spark, folder[0]).collect()
    by_label = Counter()
    for r in codes:
        by_label[r.vec_id % 4] += r.error
    assert len(codes) == 400 and all(len(r.code) == 8 and r.label_error == by_label[r.vec_id % 4] for r in codes)


def test_empty_tables_give_empty_results(spark, folder):
    for job in (jobs.quality_scores, jobs.quality_verdicts, jobs.source_mix, jobs.balanced_shards, jobs.toxicity_scores, jobs.near_duplicate_documents, jobs.token_digests,
                jobs.personal_data_spans, jobs.embedding_neighbours, jobs.embedding_codes, jobs.benchmark_contamination, jobs.embedding_hard_negatives):
        assert job(spark, folder[1]).count() == 0, job.__name__


def test_pipeline_from_documents_to_token_ids(spark, folder, documents):
    rows = corpus_pipeline.run(spark, folder[0]).collect()
    assert rows and {r.doc_id for r in rows} <= {i for i, _ in documents} and all(r.n_tokens == len(r.input_ids) > 0 for r in rows)
    assert corpus_pipeline.run(spark, folder[1]).count() == 0
