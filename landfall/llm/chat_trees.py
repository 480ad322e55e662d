"""Chat conversations packed as prefix trees.

Conversations that share their first turns share those tokens: a pack emits each
distinct turn once, depth first, so that every conversation is a path of turns
through it. Position ids restart where a branch leaves its parent, and each turn
carries the token intervals of its ancestors, which are all it may attend to
besides itself. Only the text of assistant turns is under the loss mask.

A turn reads ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a
line break. Inside roles and texts ``<`` and ``|`` are kept apart by a backslash
(one more if backslashes are there already), so no text can open or close a turn.
Inside roles, line breaks read ``\\n`` and backslashes are doubled.

Conversations are sorted by their turns and cut into packs of bounded length, so
a first turn that most conversations share is spread over many packs and tasks.
Equal conversations are packed once; ``members`` tells whose they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.byte_pairs import loaded

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
# Tokens after which a pack is closed. A longer conversation has a pack of its own.
PACK_TOKENS = 8192

_INTERVALS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_PACK = pa.schema([
    ("input_ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())), ("loss", _INTERVALS),
    ("turns", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("ancestors", _INTERVALS)]))),
    ("leaves", pa.list_(pa.struct([("path", pa.list_(pa.int64())), ("turn", pa.int32())])))])
_PACK_SQL = ("input_ids array<int>, position_ids array<int>, loss array<struct<start:int,end:int>>, "
             "turns array<struct<start:int,end:int,ancestors:array<struct<start:int,end:int>>>>, "
             "leaves array<struct<path:array<bigint>,turn:int>>")
_READ_SQL = "path array<bigint>, turns array<struct<role:string,text:string>>, loss array<string>, formatted string"


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escaped_role(role: str) -> str:
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescaped_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescaped(role))


def whole_conversations(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` in order and ``path``, two hashes of each turn that stand for its content.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. Null roles and
    texts count as empty. Repeated rows are turns of their own; equal turn
    numbers are ordered by role and text, null numbers come first, and rows
    without a conversation id form one conversation.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.withColumn("path", F.flatten(F.transform("turns", lambda t: F.array(
        F.xxhash64(t["role"], t["text"]), F.xxhash64(F.lit(1), t["text"], t["role"])))))


class _Pack:
    """One pack under construction; conversations arrive in the order of their turns."""

    def __init__(self, pairs):
        self.pairs, self.ids, self.positions, self.loss, self.turns, self.leaves = pairs, [], [], [], [], []
        self.branch: list[tuple[tuple[str, str], int]] = []  # content and number of each turn on the current path

    def add(self, turns: list[tuple[str, str]], path: list[int]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.branch)) and self.branch[shared][0] == turns[shared]:
            shared += 1
        del self.branch[shared:]
        for role, text in turns[shared:]:
            parent = self.turns[self.branch[-1][1]] if self.branch else None
            ancestors, position = [], 0
            if parent:
                ancestors = [*parent["ancestors"], {"start": parent["start"], "end": parent["end"]}]
                position = self.positions[parent["end"] - 1] + 1
                if len(ancestors) > 1 and ancestors[-2]["end"] == ancestors[-1]["start"]:
                    ancestors[-2:] = [{"start": ancestors[-2]["start"], "end": ancestors[-1]["end"]}]
            start = len(self.ids)
            for k, part in enumerate((f"{START}{escaped_role(role)}\n", escaped(text), f"{END}\n")):
                tokens = self.pairs.encode(part).tolist()
                if k == 1 and role == TRAINED_ROLE:
                    self.loss.append({"start": len(self.ids), "end": len(self.ids) + len(tokens)})
                self.ids += tokens
            self.positions += range(position, position + len(self.ids) - start)
            self.branch.append(((role, text), len(self.turns)))
            self.turns.append({"start": start, "end": len(self.ids), "ancestors": ancestors})
        self.leaves.append({"path": path, "turn": self.branch[-1][1]})

    def row(self) -> dict:
        return {"input_ids": self.ids, "position_ids": self.positions, "loss": self.loss, "turns": self.turns,
                "leaves": self.leaves}


def packed(conversations: DataFrame, ranks: bytes, pack_tokens: int = PACK_TOKENS) -> DataFrame:
    """One row per pack: ``input_ids``, ``position_ids``, ``loss`` intervals, ``turns`` with their ancestor intervals
    and ``leaves``, the last turn of each distinct conversation by its ``path``.

    ``conversations`` comes from ``whole_conversations``; an empty table gives no packs.
    """
    distinct = conversations.groupBy("path").agg(F.first("turns").alias("turns"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = loaded(ranks)
        current = _Pack(pairs)
        for batch in batches:
            for row in batch.to_pylist():
                current.add([(t["role"], t["text"]) for t in row["turns"]], row["path"])
                if len(current.ids) >= pack_tokens:
                    yield pa.RecordBatch.from_pylist([current.row()], _PACK)
                    current = _Pack(pairs)
        if current.turns:
            yield pa.RecordBatch.from_pylist([current.row()], _PACK)

    return distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(pack, _PACK_SQL)


def unpacked(packs: DataFrame, ranks: bytes) -> DataFrame:
    """The distinct conversations read back from packs: ``path``, ``turns``, the texts under ``loss`` and ``formatted``."""
    schema = pa.schema([("path", pa.list_(pa.int64())), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                        ("loss", pa.list_(pa.string())), ("formatted", pa.string())])
    form = re.compile(f"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.S)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = loaded(ranks)
        for batch in batches:
            for pack in batch.to_pylist():
                ids, rows = pack["input_ids"], []
                for leaf in pack["leaves"]:
                    turn = pack["turns"][leaf["turn"]]
                    seen = [*turn["ancestors"], {"start": turn["start"], "end": turn["end"]}]
                    text = b"".join(pairs.decode(ids[i["start"]:i["end"]]) for i in seen).decode()
                    loss = [unescaped(pairs.decode(ids[m["start"]:m["end"]]).decode()) for m in pack["loss"]
                            if any(i["start"] <= m["start"] and m["end"] <= i["end"] for i in seen)]
                    rows.append({"path": leaf["path"], "loss": loss, "formatted": text, "turns": [
                        {"role": unescaped_role(role), "text": unescaped(body)} for role, body in form.findall(text)]})
                yield pa.RecordBatch.from_pylist(rows, schema)

    return packs.mapInArrow(read, _READ_SQL)
