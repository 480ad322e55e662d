"""Toxic passages as maximum-scoring segments of a text.

Each word has a log-odds score: how many more toxic than clean labelled
documents use it. Its stem, which inflected forms share, has one too. A word counts
with the lower of both, or with its stem's where few labelled documents use it. A text that repeats a word counts once. A Dirichlet prior with the frequencies of the whole
corpus smooths the counts, scores are drawn towards zero by their standard error,
and a small cost per word makes ordinary text score below zero. One linear scan finds every passage whose score no longer and
no shorter passage around it beats.

A high score can arise by chance, the more easily the longer the text. For clean
text the best score follows an extreme-value law: a text of n words is expected
to hold ``K n exp(-lambda S)`` passages of score S or more. Its parameters come
from the word scores and from clean documents. The best passages of a document
are judged together in this way, and its score compares the number expected by
chance with the number that is taken as even odds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.text import let

# Stems take the first half of the buckets, whole words the second.
BUCKETS = 1 << 19
# Letters that stand for a word's stem, so that its inflected forms share their evidence.
STEM_LETTERS = 5
# Labelled documents from which on a word speaks for itself.
OWN_EVIDENCE = 30
# Words of prior evidence, spread as in the whole corpus.
PRIOR_WORDS = 3_000.0
# Standard errors by which a word's log odds are drawn towards zero: a word seen in few documents proves little.
CAUTION = 1.5
# What every word costs, in log odds.
WORD_COST = 1.2
# Expected chance passages at which a document is as likely toxic as not.
EVEN_ODDS = 0.01
NOT_IN_WORDS = r"[^\p{L}\p{N}]+"
# Scripts without spaces between words; their texts are read as pairs of neighbouring characters.
# Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def toxicity_words(text: Column) -> Column:
    """Lower-case words without punctuation, in order; pairs of characters where a script has no spaces."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(lower, f"({UNSPACED})(?=({UNSPACED}))", "$1$2 ")).otherwise(lower)
    return F.array_remove(F.split(spaced, NOT_IN_WORDS), "")


def buckets(text: Column) -> Column:
    """The buckets of all words' stems, then those of the words themselves, in the same order."""
    half = F.lit(BUCKETS // 2)
    return let(toxicity_words(text), lambda words: F.concat(
        F.transform(words, lambda w: F.pmod(F.xxhash64(F.left(w, F.lit(STEM_LETTERS))), half).cast("int")),
        F.transform(words, lambda w: (half + F.pmod(F.xxhash64(w), half)).cast("int"))))


@dataclass
class ToxicityModel:
    """``scores`` by bucket (not a number for words with little evidence), the decay ``lam`` and the rate ``k`` of chance passages."""
    scores: np.ndarray
    lam: float
    k: float


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) in linear time, in order.

    Every positive position starts as a segment. It absorbs the nearest earlier
    segment that began at a lower running total, if the joined one scores more.
    """
    totals = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, nearest lower one
    for i in np.flatnonzero(scores > 0).tolist():
        start, end, low, high = i, i + 1, totals[i], totals[i + 1]
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= high:
                break
            start, low = found[at][0], found[at][2]
            del found[at:]
            at = len(found) - 1
        found.append((start, end, low, high, at))
    return [(start, end, float(high - low)) for start, end, low, high, _ in found]


def log_odds(toxic: np.ndarray, clean: np.ndarray, every: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores by bucket and the share of each bucket in clean text, from the documents of each kind that use a bucket."""
    prior = PRIOR_WORDS * (every + 1e-3) / (every + 1e-3).sum()
    odds = [np.log((x + prior) / (x.sum() + PRIOR_WORDS - x - prior)) for x in (toxic, clean)]
    error = np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    more = odds[0] - odds[1]
    sure = np.sign(more) * np.maximum(0, np.abs(more) - CAUTION * error)
    return sure - WORD_COST, (clean + prior) / (clean + prior).sum()


def decay(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive lambda at which the mean of exp(lambda * score) over clean words is one."""
    low, high = 0.0, 1.0
    while shares @ np.exp(high * scores) < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if shares @ np.exp(middle * scores) < 1 else (low, middle)
    return high


def trained(docs: DataFrame, calibration_rows: int = 2000) -> ToxicityModel:
    """Learns from ``text`` and ``toxic`` (1, 0, or null for unlabelled).

    All documents count, for the scores and for the prior. The rate of chance
    passages is fitted on up to ``calibration_rows`` clean documents.
    """
    words = docs.select("toxic", F.explode(F.array_distinct(buckets(F.col("text")))).alias("bucket"))
    counts = words.groupBy("bucket").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"),
        F.count(F.lit(1)).alias("all"))
    # One row for each bucket that occurs, ``BUCKETS`` at most.
    seen, table = counts.toPandas(), np.zeros((3, BUCKETS))
    table[:, seen["bucket"].to_numpy(np.int64)] = seen[["toxic", "clean", "all"]].to_numpy(np.float64).T
    stems, words = np.split(table, 2, axis=1)
    (stem_scores, shares), (word_scores, _) = log_odds(*stems), log_odds(*words)
    lam = decay(stem_scores, shares)
    scores = np.concatenate([stem_scores, np.where(words[0] + words[1] < OWN_EVIDENCE, np.nan, word_scores)])
    # For clean text, K n exp(-lambda S) of the best passage follows an exponential law with mean one.
    clean = docs.where("toxic = 0").withColumn("_hash", F.xxhash64("text"))
    last = clean.select("_hash").orderBy("_hash").limit(calibration_rows).agg(F.max("_hash")).first()[0]
    clean = clean.where(F.col("_hash") <= F.lit(last)).select(passages(buckets(F.col("text")), scores, lam).alias("b"))
    n, terms = clean.where("b.words > 0").agg(
        F.count(F.lit(1)), F.sum(F.col("b.words") * F.exp(-lam * F.col("b.score")))).first()
    return ToxicityModel(scores.astype(np.float32), lam, n / terms if n else 1.0)


def chance(scores: np.ndarray, words: int, lam: float, k: float) -> float:
    """Expected number of clean texts of this length, per text, whose best passages score as high together.

    The r best passages are judged by their sum, for every r; the strongest
    verdict counts, with a factor of two against each further passage.
    """
    excess = np.cumsum(np.sort(lam * scores - np.log(k * max(words, 1)))[::-1])
    r = np.arange(1, len(excess) + 1)
    excess, r = excess[excess > 0], r[excess > 0]
    if not len(r):
        return 1.0
    factorials = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, r[-1] + 1)))])
    logs = -excess + (r - 1) * np.log(2 * excess) - factorials[r] - factorials[r - 1]
    return float(min(1.0, np.exp(logs.min())))


_FOUND = "struct<words:int,score:double,chance:double,passages:array<struct<start:int,end:int,score:double>>>"


def passages(tokens: Column, scores: np.ndarray, lam: float, k: float = 1.0) -> Column:
    """``words``, best ``score`` (0 without any), ``chance`` and the ``passages`` by word position.

    Kept are the passages that chance gives fewer than ``EVEN_ODDS`` times in a clean text of this length.
    """
    @F.arrow_udf(_FOUND)
    def column(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            stem, word = np.split(scores[text.values.to_numpy()], 2)
            own = segments(np.fmin(stem, word))
            values = np.array([score for *_, score in own])
            least = np.log(k * max(len(stem), 1) / EVEN_ODDS) / lam
            rows.append({"words": len(stem), "score": float(values.max(initial=0.0)),
                         "chance": chance(values, len(stem), lam, k),
                         "passages": [{"start": a, "end": b, "score": v} for a, b, v in own if v >= least]})
        return pa.array(rows, pa.struct([
            ("words", pa.int32()), ("score", pa.float64()), ("chance", pa.float64()), ("passages", pa.list_(
                pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))]))

    return column(tokens)


def judged(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``passages``: start and end word and score of each significant one.

    Null and blank texts have no passages; they score as low as clean text.
    """
    return (docs.withColumn("_found", passages(buckets(F.col("text")), model.scores, model.lam, model.k))
            .withColumn("toxicity", 1 / (1 + F.col("_found.chance") / EVEN_ODDS))
            .withColumn("passages", F.col("_found.passages")).drop("_found"))
