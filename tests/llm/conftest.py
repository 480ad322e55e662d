import random

import pytest
from made_up import words


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, very long and repeated texts, and one beyond the Latin letters."""
    rng = random.Random(1)
    long = words(rng, 20_000)
    return [None, "", " \t\n ", "x" * 30_000, long, long, "the same line\n" * 40, "snow 雪人 \U0001f600 ok\n\n", words(rng, 60)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """One row per text, the last one twice under one id, with columns named like the operators' own."""
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 2}", 7, "mine") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, source string, n_words int, copies string")
