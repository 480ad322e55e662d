"""Compression of vectors to short codes with codebooks learned by dual-tree k-means.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position. Codebooks are learned in rounds:
every part goes to its nearest entry, and every entry moves to the mean of its
parts. All components are whole numbers, so results do not depend on the order
of additions.

Vectors lie in blocks. A tree over the parts of a block and a tree over the
entries are descended together. The distance between two boxes of a node pair
has a least and a largest value; where the least one exceeds the largest one of
another pair, the combination is pruned. A node of parts that is left with one
entry goes to it whole, by sums kept for the block. Only parts in leaves with
several entries left are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.whole_vectors import matrix, of_common_length, whole
from landfall.session import cut_lineage

BLOCK_ROWS = 4096
LEAF_ROWS = 32


def borders(size: int, leaf: int) -> list[np.ndarray]:
    """First positions of the nodes of every level, and ``size``; each level halves the nodes above it."""
    levels = [np.array([0, size])]
    while size > leaf:
        above = levels[-1]
        level = np.empty(2 * len(above) - 1, np.int64)
        level[::2], level[1::2] = above, (above[:-1] + above[1:]) // 2
        levels.append(level)
        size = (size + 1) // 2
    return levels


def tree_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """Positions of the points in an order in which every node of ``borders`` holds close points."""
    order = np.arange(len(points))
    levels = borders(len(points), leaf)
    for level, below in zip(levels, levels[1:], strict=False):
        for start, middle, end in zip(level[:-1], below[1::2], level[1:], strict=True):
            own = order[start:end]
            there = points[own]
            widest = (there.max(0) - there.min(0)).argmax()
            order[start:end] = own[np.argpartition(there[:, widest], middle - start)]
    return order


class Tree:
    """Points in tree order with the bounding box of every node."""

    def __init__(self, points: np.ndarray, order: np.ndarray, leaf: int):
        self.order, self.points, self.levels = order, points[order], borders(len(points), leaf)
        self.low = [np.minimum.reduceat(self.points, level[:-1]) for level in self.levels]
        self.high = [np.maximum.reduceat(self.points, level[:-1]) for level in self.levels]


def entry_tree(entries: np.ndarray) -> Tree:
    """A tree with one entry per leaf; the last entry is repeated up to a power of two."""
    numbers = np.minimum(np.arange(1 << (len(entries) - 1).bit_length()), len(entries) - 1)
    order = numbers[tree_order(entries[numbers], 1)]
    tree = Tree(entries[order], np.arange(len(order)), 1)
    tree.order = order
    return tree


def assigned(parts: Tree, entries: Tree) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Nearest entry of every part in tree order, ties to the lowest number, and the nodes assigned whole.

    A node is (first position, end, entry). Parts outside of such nodes were compared one by one.
    """
    codes, settled = np.full(len(parts.points), -1), []
    node = group = np.zeros(1, np.int64)
    upper = lower = 0
    while True:
        low, high = parts.low[upper][node], parts.high[upper][node]
        least = np.maximum(np.maximum(low - entries.high[lower][group], entries.low[lower][group] - high), 0)
        most = np.maximum(high - entries.low[lower][group], entries.high[lower][group] - low)
        bound = np.full(len(parts.low[upper]), np.inf)
        np.minimum.at(bound, node, (most * most).sum(1))
        left = (least * least).sum(1) <= bound[node]
        node, group = node[left], group[left]
        last = lower == len(entries.levels) - 1
        if last:
            alone = np.bincount(node, minlength=len(bound))[node] == 1
            level = parts.levels[upper]
            for own, entry in zip(node[alone], entries.order[group[alone]], strict=True):
                settled.append((level[own], level[own + 1], entry))
                codes[level[own]:level[own + 1]] = entry
            node, group = node[~alone], group[~alone]
        if last and upper == len(parts.levels) - 1:
            break
        # Entries are split twice as fast, so that whole nodes can be assigned above the leaves.
        for _ in range(2):
            if lower < len(entries.levels) - 1:
                node, group, lower = np.repeat(node, 2), (2 * group[:, None] + [0, 1]).ravel(), lower + 1
        if upper < len(parts.levels) - 1:
            node, group, upper = (2 * node[:, None] + [0, 1]).ravel(), np.repeat(group, 2), upper + 1
    by_node = np.argsort(node, kind="stable")
    node, group = node[by_node], group[by_node]
    level = parts.levels[-1]
    for start, end in zip(np.flatnonzero(np.diff(node, prepend=-1)), np.flatnonzero(np.diff(node, append=-1)) + 1, strict=True):
        numbers, leaf = group[start:end], slice(level[node[start]], level[node[start] + 1])
        numbers = numbers[np.argsort(entries.order[numbers], kind="stable")]
        near = entries.points[numbers]
        distance = (near * near).sum(1) - 2 * parts.points[leaf] @ near.T
        codes[leaf] = entries.order[numbers[distance.argmin(1)]]
    return codes, settled


def moved_sums(parts: Tree, codes: np.ndarray, settled: list[tuple[int, int, int]], entries: int) -> np.ndarray:
    """Per entry the sum of its parts, with their number as last column."""
    counted = np.hstack([parts.points, np.ones((len(parts.points), 1))])
    running = np.vstack([np.zeros(counted.shape[1]), counted.cumsum(0)])
    sums, single = np.zeros((entries, counted.shape[1])), np.ones(len(codes), bool)
    for start, end, entry in settled:
        sums[entry] += running[end] - running[start]
        single[start:end] = False
    np.add.at(sums, codes[single], counted[single])
    return sums


def planted(vectors: DataFrame, scale: int, parts: int) -> tuple[DataFrame, int]:
    """Blocks of vectors with a tree order for each part position, and the length of a part.

    A block has ``rows`` (the other columns of ``vectors``), ``points`` (all components) and ``orders``.
    """
    others = F.struct(*vectors.drop("embedding", "codes", "error").columns)
    kept, size = of_common_length(vectors.select(others.alias("row"), whole(F.col("embedding"), scale).alias("point")), "point")
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")

    @F.arrow_udf("array<int>")
    def orders(points: pa.Array) -> pa.Array:
        found = []
        for block in points:
            cut = matrix(block.values, size).reshape(-1, parts, size // parts)
            found.append(np.concatenate([tree_order(cut[:, part], LEAF_ROWS) for part in range(parts)]).astype(np.int32))
        return pa.array(found, pa.list_(pa.int32()))

    blocks = (kept.withColumn("_block", F.floor(F.monotonically_increasing_id() / BLOCK_ROWS))
              .groupBy("_block").agg(F.collect_list(F.struct("row", "point")).alias("members"))
              .select(F.col("members.row").alias("rows"), F.col("members.point").alias("points")))
    return cut_lineage(vectors.sparkSession, blocks.withColumn("orders", orders("points"))), size // parts


def _trees(points: pa.Array, orders: pa.Array, parts: int, width: int) -> Iterator[list[Tree]]:
    """The trees of every block, one per part position."""
    for block, order in zip(points, orders, strict=True):
        cut = matrix(block.values, parts * width).reshape(-1, parts, width)
        order = order.values.to_numpy().reshape(parts, -1)
        yield [Tree(cut[:, part], order[part], LEAF_ROWS) for part in range(parts)]


def learned(blocks: DataFrame, parts: int, width: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part position, entry, component); they start as the vectors with the smallest ids."""
    spark = blocks.sparkSession
    first = (blocks.select(F.explode(F.arrays_zip("rows", "points")).alias("m"))
             .select(F.col("m.rows.vec_id").alias("vec_id"), F.col("m.points").alias("point"))
             .orderBy("vec_id", "point").limit(entries).collect())
    books = np.array([row["point"] for row in first], np.float64).reshape(len(first), parts, width).swapaxes(0, 1)
    for _ in range(rounds if first else 0):
        shared = spark.sparkContext.broadcast([entry_tree(book) for book in books])

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts, len(first), width + 1))
            for batch in batches:
                for trees in _trees(batch["points"], batch["orders"], parts, width):
                    for part, (tree, book) in enumerate(zip(trees, shared.value, strict=True)):
                        total[part] += moved_sums(tree, *assigned(tree, book), len(first))
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place].astype(np.int64))], ["place", "total"])

        found = (blocks.select("points", "orders").mapInArrow(sums, "place long, total long")
                 .groupBy("place").agg(F.sum("total").alias("total")).toPandas())
        total = np.zeros(books.shape[0] * books.shape[1] * (width + 1), np.int64)
        total[found["place"]] = found["total"]
        total = total.reshape(parts, len(first), width + 1)
        count = total[..., -1:]
        books = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books).astype(np.float64)
    return books.astype(np.int64)


def codes_of(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """The rows of all blocks with ``codes`` (one entry number per part) and ``error`` (squared distance)."""
    parts, entries, width = books.shape
    if not entries:
        return blocks.select(F.explode("rows").alias("row")).select(
            "row.*", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error"))
    shared = blocks.sparkSession.sparkContext.broadcast(([entry_tree(book.astype(np.float64)) for book in books], books))

    @F.arrow_udf("array<struct<codes: array<int>, error: bigint>>")
    def coded(points: pa.Array, orders: pa.Array) -> pa.Array:
        trees_of_books, books = shared.value
        sizes, codes, errors = [0], [], []
        for trees in _trees(points, orders, parts, width):
            own = np.empty((len(trees[0].points), parts), np.int32)
            error = np.zeros(len(own))
            for part, (tree, book) in enumerate(zip(trees, trees_of_books, strict=True)):
                found = assigned(tree, book)[0]
                own[tree.order, part] = found
                error[tree.order] += ((tree.points - books[part][found]) ** 2).sum(1)
            sizes.append(sizes[-1] + len(own))
            codes.append(own.ravel())
            errors.append(error)
        each = pa.ListArray.from_arrays(np.arange(0, parts * sizes[-1] + 1, parts, np.int32), np.concatenate(codes))
        found = pa.StructArray.from_arrays([each, np.concatenate(errors).astype(np.int64)], ["codes", "error"])
        return pa.ListArray.from_arrays(np.array(sizes, np.int32), found)

    return (blocks.select(F.explode(F.arrays_zip("rows", coded("points", "orders").alias("found"))).alias("m"))
            .select("m.rows.*", "m.found.codes", "m.found.error"))


def compressed(vectors: DataFrame, scale: int = 1024, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``codes`` and ``error`` in place of ``embedding``, and the codebooks they refer to.

    ``vectors`` has ``vec_id`` and ``embedding``. Components become
    ``floor(scale * x)``. Codebooks start from the ``entries`` smallest ids; with
    fewer vectors they are as short. An entry without parts keeps its place.
    Vectors that ``whole_vectors`` has no whole numbers for, and those whose
    length is not the most common one, are left out. Repeated rows all stay and count. An
    empty table gives an empty result and empty codebooks.
    """
    blocks, width = planted(vectors, scale, parts)
    books = learned(blocks, parts, width, entries, rounds)
    return codes_of(blocks, books), books
