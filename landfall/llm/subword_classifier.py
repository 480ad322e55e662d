"""Supervised text classifier over averaged subword embeddings.

A text is the average of learned vectors, one for each hashed word, pair of
neighbouring words and character n-gram; a softmax layer turns the average into
class probabilities. Both are trained with plain stochastic gradient descent on
a bounded sample of labelled texts.

The layer is linear, so after training every bucket has one number: how far it
moves the log odds. A text's score then needs one look-up per distinct word of
a worker's memory, and whole texts of any length are scored.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 1 << 18
DIMENSIONS = 8
NGRAM_LENGTHS = (3, 4)
EPOCHS = 4
LEARNING_RATE = 3.0
# Words remembered per Python worker, and their characters; a full memory starts anew.
MEMORY = 1 << 19
MEMORY_CHARACTERS = 1 << 24


def word_buckets(word: str) -> list[int]:
    """Buckets of a word and its character n-grams; the first one is the word's own."""
    marked = f"<{word}>"
    return [crc32(word.encode()) % BUCKETS,
            *(crc32(marked[i:i + n].encode(), n) % BUCKETS for n in NGRAM_LENGTHS for i in range(len(marked) - n + 1))]


def pair_buckets(firsts: np.ndarray) -> np.ndarray:
    """Buckets of neighbouring words, from the words' own buckets. A word repeated at once has one for all words."""
    first, second = firsts[:-1], firsts[1:]
    return np.where(first == second, 0, (first * 1_000_003 + second * 7_919 + 13) % BUCKETS)


def features(text: str, memory: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and the share of each; both empty without words."""
    found = []
    for word in text.split():
        if word not in memory:
            memory[word] = np.array(word_buckets(word), np.int64)
        found.append(memory[word])
    if not found:
        return np.empty(0, np.int64), np.empty(0)
    buckets, counts = np.unique(np.concatenate([*found, pair_buckets(np.array([f[0] for f in found]))]), return_counts=True)
    return buckets, counts / counts.sum()


@dataclass
class SubwordModel:
    """``odds``: what each bucket adds to the log odds of class 1 at full share; ``bias``: the log odds without text."""
    odds: np.ndarray
    bias: float


def train(texts: list[str], labels: list[int], seed: int = 5) -> SubwordModel:
    """Fits embeddings and softmax layer for classes 0 and 1.

    With one class only, every text gets that class. No rows give even odds.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    memory: dict[str, np.ndarray] = {}
    rows = [(*features(text, memory), label) for text, label in zip(texts, labels, strict=True)]
    steps, done = max(1, EPOCHS * len(rows)), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(rows)):
            buckets, shares, label = rows[i]
            rate = LEARNING_RATE * (1 - done / steps)
            done += 1
            mean = shares @ vectors[buckets]
            logits = mean @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            vectors[buckets] -= rate * np.outer(shares, output @ error).astype(np.float32)
            output -= rate * 0.1 * np.outer(mean, error)
            bias -= rate * 0.01 * error
    return SubwordModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


class _Scorer:
    """Scores texts, remembering each word's part in the sum."""

    def __init__(self, model: SubwordModel):
        self.model, self.places, self.held = model, {}, 0
        self.firsts = np.zeros(MEMORY, np.int64)
        self.sums, self.counts = np.zeros(MEMORY, np.float64), np.zeros(MEMORY, np.int64)

    def place(self, word: str) -> int:
        at = len(self.places)
        buckets = word_buckets(word)
        self.firsts[at], self.counts[at] = buckets[0], len(buckets)
        self.sums[at] = self.model.odds[buckets].sum(dtype=np.float64)
        self.places[word] = at
        self.held += len(word)
        return at

    def log_odds(self, text: str) -> float:
        total, count, last = 0.0, 0, np.empty(0, np.int64)
        words = text.split()
        for start in range(0, len(words), MEMORY // 2):
            block = words[start:start + MEMORY // 2]
            if len(self.places) + len(block) > MEMORY or self.held > MEMORY_CHARACTERS:
                self.places.clear()
                self.held = 0
            get, place = self.places.get, self.place
            at = np.array([p if (p := get(w)) is not None else place(w) for w in block])
            firsts = np.concatenate([last, self.firsts[at]])
            total += self.sums[at].sum() + self.model.odds[pair_buckets(firsts)].sum(dtype=np.float64)
            count += self.counts[at].sum() + len(firsts) - 1
            last = firsts[-1:]
        return self.model.bias + (total / count if count else 0.0)


def scored(text: Column, model: SubwordModel) -> Column:
    """Probability of class 1 for whole texts; null and blank texts get the model's prior."""
    scorer: list[_Scorer] = []

    @F.arrow_udf("double")
    def column(texts: pa.Array) -> pa.Array:
        if not scorer:
            scorer.append(_Scorer(model))
        odds = np.array([scorer[0].log_odds(t.as_py()) for t in texts], np.float64)
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    return column(F.coalesce(text, F.lit("")))
