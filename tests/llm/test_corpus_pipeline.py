"""Stages of the corpus pipeline on ids that are null or repeated."""

import random

import corpus_pipeline
from made_up import words


def test_every_near_duplicate_group_keeps_one_document(spark):
    rng = random.Random(11)
    texts = [words(rng, 80) for _ in range(7)]
    # Two unrelated texts have no id, two share the id 1, and the last three have copies under other ids.
    rows = [(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (2, texts[4]), (3, texts[4]),
            (None, texts[5]), (4, texts[5]), (1, texts[6]), (5, texts[6]), (5, texts[6])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    want = [(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (2, texts[4]), (4, texts[5]), (1, texts[6])]
    assert sorted(kept, key=str) == sorted(want, key=str)
