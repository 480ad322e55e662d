"""Removal of benchmark passages from training texts.

Every benchmark item becomes a sequence of lower-case words, and one generalised
suffix automaton holds all sequences. A text is read word by word while the
automaton tracks the longest passage ending there that some item contains. Where
that length reaches a window (a given number of consecutive words, or a whole
item that is shorter), the words of the window are marked. Marked passages can be
cut out, and texts that mostly consist of them dropped.

The time to read a text does not depend on the number of items. An automaton is
built from a bounded amount of item text; larger benchmarks get several of them,
which read every text in turn.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Letters A-Z are folded before; bytes from 0x80 on belong to letters outside ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Item text in one automaton; in memory it takes about 60 times as much.
AUTOMATON_BYTES = 1 << 20
# (number of words, marked passages as word positions with an exclusive end, items found, longest match).
FOUND = "struct<n_words: int, passages: array<struct<start: int, end: int>>, items: array<string>, longest: int>"
FOUND_ARROW = pa.struct([("n_words", pa.int32()), ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                         ("items", pa.list_(pa.string())), ("longest", pa.int32())])
RUN = re.compile(b"\x01+")


class PassageAutomaton:
    """Suffix automaton of many word sequences, with the windows that end in each state."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int):
        self.moves: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._grown(last, word)
        # (length, items) of the windows whose words lead to a state.
        owners: dict[int, dict[int, set[str | None]]] = defaultdict(lambda: defaultdict(set))
        for name, words in items:
            length, state = min(window, len(words)), 0
            for number, word in enumerate(words, 1):
                state = self.moves[state][word]
                if number >= length:
                    while self.size[self.link[state]] >= length:
                        state = self.link[state]
                    owners[state][length].add(name)
        self.windows = {state: sorted(found.items()) for state, found in owners.items()}
        # The shortest window that ends in a state or in one of its suffixes.
        self.least = [1 << 60] * len(self.size)
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            own = self.windows[state][0][0] if state in self.windows else 1 << 60
            self.least[state] = min(own, self.least[self.link[state]])

    def _state(self, size: int, link: int, moves: dict[bytes, int]) -> int:
        self.size.append(size)
        self.link.append(link)
        self.moves.append(moves)
        return len(self.size) - 1

    def _redirected(self, state: int, word: bytes, old: int | None, new: int) -> int:
        """Leads ``word`` from the state and its suffixes to ``new`` as long as it led to ``old``."""
        while state >= 0 and self.moves[state].get(word) == old:
            self.moves[state][word] = new
            state = self.link[state]
        return state

    def _exact(self, state: int, word: bytes) -> int:
        """The state after ``word`` whose longest passage is that of ``state`` and the word."""
        there = self.moves[state][word]
        if self.size[there] == self.size[state] + 1:
            return there
        half = self._state(self.size[state] + 1, self.link[there], dict(self.moves[there]))
        self.link[there] = half
        self._redirected(state, word, there, half)
        return half

    def _grown(self, last: int, word: bytes) -> int:
        if word in self.moves[last]:
            return self._exact(last, word)
        new = self._state(self.size[last] + 1, 0, {})
        known = self._redirected(last, word, None, new)
        if known >= 0:
            self.link[new] = self._exact(known, word)
        return new

    def marked(self, words: list[bytes], marks: bytearray, items: set[str | None]) -> int:
        """Marks the words inside windows and adds the items these come from; returns the longest match."""
        moves, link, size, least = self.moves, self.link, self.size, self.least
        state = length = longest = 0
        for end, word in enumerate(words, 1):
            onward = moves[state].get(word)
            while onward is None and state:
                state = link[state]
                length = size[state]
                onward = moves[state].get(word)
            if onward is None:
                continue
            state = onward
            length += 1
            if length > longest:
                longest = length
            if length >= least[state]:
                widest, suffix = 0, state
                while least[suffix] <= length:
                    for width, names in self.windows.get(suffix, ()):
                        if width <= length:
                            widest = max(widest, width)
                            items |= names
                    suffix = link[suffix]
                marks[end - widest:end] = b"\x01" * widest
        return longest


def words_of(text: bytes | None) -> list[bytes]:
    return WORD.findall(text.lower()) if text else []


def _reader(automaton):
    """A column function that adds what one automaton finds in a text to what earlier ones found."""
    @F.arrow_udf(FOUND)
    def read(text: pa.Array, before: pa.Array) -> pa.Array:
        results = []
        for raw, earlier in zip(text.cast(pa.binary()).to_pylist(), before.to_pylist(), strict=True):
            words = words_of(raw)
            marks, items, longest = bytearray(len(words)), set(), 0
            if earlier:
                items, longest = set(earlier["items"]), earlier["longest"]
                for passage in earlier["passages"]:
                    marks[passage["start"]:passage["end"]] = b"\x01" * (passage["end"] - passage["start"])
            longest = max(longest, automaton.value.marked(words, marks, items))
            passages = [{"start": run.start(), "end": run.end()} for run in RUN.finditer(marks)]
            results.append({"n_words": len(words), "passages": passages, "items": sorted(items - {None}), "longest": longest})
        return pa.array(results, FOUND_ARROW)

    # Filters on the result must not make Spark read every text a second time.
    return read.asNondeterministic()


def passages_found(text: Column, benchmark: DataFrame, window: int = 10) -> Column:
    """What a text shares with the benchmark: ``n_words``, ``passages``, ``items`` and ``longest``.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window``
    consecutive words of an item; an item with fewer words is one window, one
    without words has none. ``passages`` are the ranges of word positions covered
    by windows, joined where they touch; ``items`` the ids, as text and in order,
    of the items with a window in the text. Items without id mark words but are
    not listed, and rows with one id count as one item. Null texts have no words.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // AUTOMATON_BYTES + 1
    found = F.lit(None).cast(FOUND)
    for number in range(count):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == number).distinct().collect()
        automaton = PassageAutomaton([(row["name"], words_of(row["text"])) for row in part], window)
        found = _reader(spark.sparkContext.broadcast(automaton))(text, found)
    return found


@F.arrow_udf(StringType())
def without_passages(text: pa.Array, passages: pa.Array) -> pa.Array:
    """The text without the given ranges of words, each cut from its first letter to its last."""
    results = []
    for raw, cuts in zip(text.cast(pa.binary()).to_pylist(), passages.to_pylist(), strict=True):
        if cuts:
            spans = [word.span() for word in WORD.finditer(raw.lower())]
            borders = [0, *(at for cut in cuts for at in (spans[cut["start"]][0], spans[cut["end"] - 1][1])), len(raw)]
            raw = b"".join(raw[start:end] for start, end in zip(borders[::2], borders[1::2], strict=True))
        results.append(raw)
    return pa.array(results, pa.binary()).cast(pa.string())


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without the passages of ``text`` that the benchmark contains.

    Documents of whose words more than ``max_coverage`` lie in such passages are
    left out; null texts and texts without words stay as they are.
    """
    marked = docs.withColumn("_found", passages_found(F.col("text"), benchmark, window))
    covered = F.aggregate("_found.passages", F.lit(0), lambda total, p: total + p["end"] - p["start"])
    return (marked.where(covered <= max_coverage * F.col("_found.n_words"))
            .withColumn("text", without_passages(F.col("text"), F.col("_found.passages"))).select(*docs.columns))
