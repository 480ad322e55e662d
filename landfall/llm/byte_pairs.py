"""Byte-level BPE encoding and decoding in linear time.

A vocabulary file lists tokens as base64 with their ranks. Bytes are mapped to
Latin-1 characters, so an Aho-Corasick automaton over strings finds, in one scan
of a piece, the longest token that starts at every byte. The encoder takes the
longest token first. A neighbour is accepted only if merging by rank would leave
the border between the two tokens standing; otherwise shorter tokens are tried,
and with none left it steps back. Borders are checked by undoing merges on both
sides, and each answer is remembered. The result equals merging by rank.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Callable, Iterable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The pattern that splits texts into pieces for the published rank files; pieces are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of remembered pieces, and number of remembered borders, per Python worker; a full memory starts anew.
PIECE_BYTES = 1 << 27
BORDERS = 1 << 19
# What Python keeps for a remembered piece besides its characters and ids, about.
ENTRY_BYTES = 200
# Texts up to this code point, that is all in Latin letters, are split by the standard library, which is faster.
LATIN_END = 0x250


def splitter(pattern: str = SPLIT_PATTERN) -> Callable[[str], list[str]]:
    """A function that splits texts into pieces by ``pattern``."""
    split = regex.compile(pattern).findall
    if pattern != SPLIT_PATTERN:
        return split
    letters, digits, spaces = ("".join(re.escape(chr(c)) for c in range(LATIN_END) if regex.match(kind, chr(c)))
                               for kind in (r"\p{L}", r"\p{N}", r"\s"))
    latin = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{spaces}{letters}{digits}]+"
                       f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+").findall
    beyond = re.compile(f"[^\0-{chr(LATIN_END - 1)}]").search
    return lambda text: split(text) if beyond(text) else latin(text)


class _Pieces(dict):
    """Encoded pieces, filled on first use."""

    def __init__(self, encode):
        super().__init__()
        self.encode, self.held = encode, 0

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.encode(piece.encode())).tobytes()
        size = ENTRY_BYTES + 4 * len(piece) + len(ids)
        if self.held + size > PIECE_BYTES:
            self.clear()
            self.held = 0
        if size <= PIECE_BYTES // 1024:
            self[piece] = ids
            self.held += size
        return ids


class BytePairs:
    """Encoder and decoder for one vocabulary, given the text of its rank file."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        rank_of = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.rank_of = rank_of
        self.tokens = {rank: token for token, rank in rank_of.items()}
        self.size = max(self.tokens, default=0) + 1
        self.lengths = [len(self.tokens.get(rank, b"")) for rank in range(self.size)]
        self.automaton = ahocorasick.Automaton()
        for token, rank in rank_of.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        # The longest other token that each token starts with.
        self.shorter = [next((rank_of[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in rank_of), None)
                        for t in (self.tokens.get(rank, b"") for rank in range(self.size))]
        self.halves, self.merged = {}, {}
        for token, rank in sorted(rank_of.items(), key=lambda x: x[1]):
            if len(token) > 1:
                # The last merge inside a token joins two tokens that came before it and whose border stands.
                for cut in range(1, len(token)):
                    left, right = rank_of.get(token[:cut], rank), rank_of.get(token[cut:], rank)
                    if left < rank and right < rank and self._border_stands(left, right):
                        self.halves[rank] = left, right
                        self.merged[left, right] = rank
                        break
        self.borders: dict[int, bool] = {}
        self.pieces = _Pieces(self.encode_piece)
        self.split = splitter(pattern)

    def _border_stands(self, left: int, right: int) -> bool:
        """Whether merging by rank keeps two tokens apart when they are neighbours."""
        limit = self.size
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            # Undo the later merge of the two: before it, its inner half touched the border. A merge across the
            # border at that time must rank below the one undone; on equal ranks the left one happened first.
            if left > right:
                if left not in self.halves:
                    if right not in self.halves:
                        return True
                    limit, right = right + 1, self.halves[right][0]
                else:
                    limit, left = left, self.halves[left][1]
            elif right in self.halves:
                limit, right = right + 1, self.halves[right][0]
            elif left in self.halves:
                limit, left = left, self.halves[left][1]
            else:
                return True

    def _learn_border(self, left: int, right: int) -> bool:
        if len(self.borders) >= BORDERS:
            self.borders.clear()
        stands = self.borders[left * self.size + right] = self._border_stands(left, right)
        return stands

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        if piece in self.rank_of:
            return [self.rank_of[piece]]
        lengths, shorter, borders, size, stop = self.lengths, self.shorter, self.borders, self.size, len(piece)
        longest = [0] * stop + [None]
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - lengths[token]] = token
        leads_on = bytearray(b"\1") * (stop + 1)
        ids: list[int] = []
        at, token = 0, longest[0]
        while at < stop:
            if token is None:  # nothing that starts here leads to the end: step back, shorten the token before
                leads_on[at] = 0
                token = ids.pop()
                at -= lengths[token]
                token = shorter[token]
                continue
            end = at + lengths[token]
            if leads_on[end]:
                stands = borders.get(ids[-1] * size + token) if ids else True
                if stands is None:
                    stands = self._learn_border(ids[-1], token)
                if stands:
                    ids.append(token)
                    at, token = end, longest[end]
                    continue
            token = shorter[token]
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text as 32-bit integers."""
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.split(text))), np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_loaded: dict[str, BytePairs] = {}


def loaded(ranks: bytes) -> BytePairs:
    """The encoder for a rank file, built once per process."""
    key = hashlib.sha256(ranks).hexdigest()
    if key not in _loaded:
        _loaded[key] = BytePairs(ranks)
    return _loaded[key]


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encoded(text: Column, ranks: bytes) -> Column:
    """Token ids (``array<int>``) of whole texts; a null text counts as empty. Special tokens are ordinary text."""
    @F.arrow_udf("array<int>")
    def column(texts: pa.Array) -> pa.Array:
        pairs = loaded(ranks)
        ids = [pairs.encode(t) for t in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, ids)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids) if ids else [], pa.int32()))

    return column(F.coalesce(text, F.lit("")))


def decoded(ids: Column, ranks: bytes) -> Column:
    """Bytes (``binary``) of an array of token ids."""
    @F.arrow_udf("binary")
    def column(rows: pa.Array) -> pa.Array:
        pairs = loaded(ranks)
        return pa.array([pairs.decode(row.values.to_numpy().tolist()) for row in rows], pa.binary())

    return column(ids)
