"""Quality rules, personal data, near duplicates and byte pairs against plain versions."""

import os
import random
import re
import time
from collections import Counter

import numpy as np
import tiktoken
from made_up import words
from pyspark.sql import functions as F

from landfall.llm import byte_pairs, personal_data, quality_rules, simhash

SPACE = r"[\x20\x09-\x0D]+"


def surface(text):
    text = text or ""
    tokens = [w for w in re.split(SPACE, text) if w]
    windows = [tuple(tokens[i:i + 3]) for i in range(len(tokens) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.sub(SPACE, "", x)]
    return (len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_surface_statistics_equal_plain_counts(odd_documents):
    judged = quality_rules.judged(odd_documents, F.lit(True)).collect()
    assert len(judged) == odd_documents.count()
    for r in judged:
        assert surface(r.text) == (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.kept and r.base_failed)


def test_text_unlike_the_trusted_part_is_rejected(spark):
    rng = random.Random(2)
    vocabulary = words(rng, 300).split()
    good = [(i, " ".join(rng.choices(vocabulary, k=120)), True) for i in range(80)]
    shouted = [(100 + i, " ".join(w.upper() + "!!" for w in rng.choices(vocabulary, k=120)), False) for i in range(20)]
    docs = spark.createDataFrame(good + shouted, "doc_id long, text string, trusted boolean")
    kept = {r.doc_id for r in quality_rules.judged(docs, F.col("trusted")).where("kept").collect()}
    assert kept == set(range(80))
    assert quality_rules.judged(docs.limit(0), F.col("trusted")).count() == 0


def formatted(text):
    """Spans by the plain expressions, as (kind, start, end)."""
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "card": r"[0-9]([\x20-]?[0-9])+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for number, kind in enumerate(personal_data.KINDS):
        for m in re.finditer(plain[kind], text or ""):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((number, m.start(), m.end()))
    return found


def test_formats_equal_plain_expressions(spark, odd_texts):
    # Made up for the test: nothing here belongs to anyone.
    texts = [*odd_texts, "a@b.co_x@y.org, 1.2.3.4.5.6.7.8 4111 1111 1111 1111 - +1 (23) 456-7890-- ", "a@b a@b.c.",
             "\U0001f600 a@b.cc", "000000255.1.1.1 256.1.1.1", "1" * 9000, "1.1.1.1." * 900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.personal_data(docs).collect():
        assert [tuple(s) for s in r.base] == formatted(texts[r.doc_id]), r.doc_id
        assert set(map(tuple, r.base)) <= set(map(tuple, r.spans))


def test_patterns_find_identifiers_without_a_known_format(spark):
    # Made up for the test: numbers reserved for fiction.
    seeds = [(i, f"please call me at +1 (366) 555-98{i:02d} today") for i in range(12)]
    docs = spark.createDataFrame(seeds + [(50, "please call me at 555-1234, or write"), (51, "version 7 of 2024"), (None, None)],
                                 "doc_id long, text string")
    texts = {r.doc_id: r.text for r in personal_data.redacted(docs).collect()}
    assert texts[3] == "please call me at <PHONE> today" and texts[50] == "please call me at <PHONE>, or write"
    assert texts[51] == "version 7 of 2024" and texts[None] is None and len(texts) == 15


def test_numbers_at_the_start_of_a_text_prove_nothing(spark):
    # Made up for the test: many texts start with an address of a documentation network.
    docs = spark.createDataFrame([(i, f"192.0.2.{i} was seen") for i in range(60)] + [(99, "2024 was good")], "doc_id long, text string")
    assert personal_data.redacted(docs).where("doc_id = 99").first().text == "2024 was good"


def test_texts_with_very_many_matches(spark):
    # Made up for the test: one address, repeated, with a word before each.
    count = 200_000
    docs = spark.createDataFrame([(1, "at 192.0.2.7 " * count)], "doc_id long, text string")
    start = time.monotonic()
    row = personal_data.personal_data(docs).select(F.size("base").alias("n"), F.element_at("base", -1).alias("last")).first()
    assert row.n == count and (row.last.start, row.last.end) == (13 * count - 10, 13 * count - 1)
    assert time.monotonic() - start < 60


def test_masks_cover_every_difference_within_the_radius():
    masks = np.array(simhash.covering_masks(4), np.int64)
    rng = random.Random(3)
    for _ in range(3000):
        difference = np.uint64(sum(1 << b for b in rng.sample(range(64), 4))).view(np.int64)
        assert (masks & difference == 0).any()


def test_fingerprint_keys_are_never_broadcast(spark, capsys):
    # A short table looks small enough to broadcast, but its fingerprints have 31 keys each.
    simhash.linked_fingerprints(spark.range(100).select(F.col("id").alias("fp")), 4).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 63, 40)
    prints = sorted({int(c) ^ int(sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 5), replace=False)))
                     for c in centres for _ in range(12)})
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    from landfall.llm.components import connected_components

    for part in (4096, 3):
        got = {r.node: r.root for r in connected_components(simhash.linked_fingerprints(table, 4, part)).collect()}
        root = {p: p for p in prints}
        for p in prints:
            for q in prints:
                if (p ^ q).bit_count() <= 4 and root[p] != root[q]:
                    low, high = sorted((root[p], root[q]))
                    root = {k: low if v == high else v for k, v in root.items()}
        assert {p: got.get(p, p) for p in prints} == root


def test_odd_documents_are_grouped(odd_documents):
    rows = simhash.near_duplicates(odd_documents, 4, 4).collect()
    group = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == odd_documents.count() and group[0] == group[1] == group[2] == 0 and group[5] == 4
    assert simhash.near_duplicates(odd_documents.limit(0), 4, 4).count() == 0


def test_byte_pairs_equal_merging_by_rank(odd_documents, monkeypatch):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    by_rank = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=byte_pairs.loaded(ranks).rank_of)
    ids = odd_documents.withColumn("ids", byte_pairs.encoded(F.col("text"), ranks))
    for r in ids.withColumn("back", byte_pairs.decoded(F.col("ids"), ranks)).collect():
        assert r.ids == by_rank.encode_ordinary(r.text or "") and bytes(r.back) == (r.text or "").encode()
    # So little memory that it starts anew many times.
    monkeypatch.setattr(byte_pairs, "PIECE_BYTES", 1 << 18)
    rng = random.Random(5)
    for _ in range(2000):
        text = "".join(rng.choice("aeioust nr'é雪.1") for _ in range(80))
        assert byte_pairs.loaded(ranks).encode(text).tolist() == by_rank.encode_ordinary(text)
