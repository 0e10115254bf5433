"""The tree of prefixes that conversations share, to process each shared prefix once.

Conversations are sorted by their turns, so those that start alike stand side by
side.  Within a block of the sorted rows, a sparse table answers how many turns
any stretch of neighbours has in common.  Each candidate prefix then searches for
the left and the right end of its members on its own; neither a stack nor the tree
itself is needed.  Blocks are worked on apart from each other: their counts add up
per prefix, once what two neighbouring blocks both counted is taken off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidledger.llm.corpus import arrow_type, read_table, written

BLOCK_TURNS = 1 << 18  # about this many turns make a block

LONG, DIGEST = T.LongType(), T.BinaryType()


def fields(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


# What a block knows of a prefix.  ``node`` is a digest of the whole prefix.  ``open`` marks prefixes whose members may
# go on in a neighbouring block, and ``parent`` is only given if the prefix above is open; else its conversation is known.
# ``ends`` lists the conversations that end there if the next block may hold more, ``ends_sha256`` stands for a whole list.
PARTS = fields(
    node=DIGEST,
    open=T.BooleanType(),
    depth=LONG,
    conv_id=LONG,
    parent=DIGEST,
    parent_conv_id=LONG,
    n_convs=LONG,
    n_children=LONG,
    n_leaves=LONG,
    saved_tokens=LONG,
    ends_sha256=T.StringType(),
    ends=T.StringType(),
)
# The first and the last conversation of a task, as digests of their prefixes, and the bytes of the first one's turns.
EDGES = fields(task=LONG, first=T.ArrayType(DIGEST), sizes=T.ArrayType(LONG), last=T.ArrayType(DIGEST))
ALL_PARTS = T.StructType([*PARTS, *EDGES])
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NO_IDS = hashlib.sha256().hexdigest()


class RangeMinimum:
    """Smallest values of any stretch of an array, from a table of stretches of each power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def over(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The minimum of each stretch from ``start`` to ``end``, both included."""
        level = np.frexp(end - start + 1)[1] - 1
        found = np.empty(len(start), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][start[at]], self.levels[k][end[at] + 1 - (1 << k)])
        return found

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How many values from ``start`` on, going right (1) or left (-1), are ``least`` or more before one is not."""
        steps = np.zeros(len(start), int)
        for k in reversed(range(len(self.levels))):
            width = 1 << k
            at = start + steps if step > 0 else start - steps - width + 1
            inside = (at >= 0) & (at < len(self.levels[k]))
            steps += width * (inside & (self.levels[k][np.where(inside, at, 0)] >= least))
        return steps


def prefix_digests(turns: list[bytes]) -> list[bytes]:
    """One digest for each prefix of a conversation, the empty one first; equal prefixes have equal digests."""
    state = hashlib.blake2b(digest_size=16)
    found = [state.digest()]
    for turn in turns:
        state.update(turn)
        found.append(state.digest())
    return found


def shared_length(one: list[bytes], two: list[bytes]) -> int:
    """How many prefixes two lists of digests have in common, the empty one not counted."""
    return sum(a == b for a, b in zip(one, two)) - 1


def seam(one: list[bytes], two: list[bytes], sizes: list[int]) -> dict[str, list]:
    """What to take off because the last conversation of a block and the first of the next both counted it.

    ``one`` and ``two`` are their prefix digests and ``sizes`` the bytes of the second one's turns.
    """
    shared = shared_length(one, two)
    ended = shared == len(one) - 1  # then the first one is no leaf of its own
    depths = range(shared + 1)
    twice = np.append(0, sizes[:shared])[::-1].cumsum()[::-1]  # bytes from each depth on
    return {
        "node": [two[d] for d in depths],
        "n_children": [-int(d < shared) for d in depths],
        "n_leaves": [-int(ended) for _ in depths],
        "saved_tokens": twice.tolist(),
    }


def block_parts(ids: list[np.ndarray], paths: list[list[bytes]], sizes: list[list[int]]) -> dict[str, list]:
    """The block's columns of ``PARTS``, one row for each prefix of its conversations.

    The block holds distinct conversations in sorted order, each with the sorted ids of its copies.
    """
    n = len(paths)
    lengths = np.array([len(s) for s in sizes])
    copies = np.array([len(i) for i in ids])
    # Bytes of each conversation's first d turns, all in one array.
    starts = np.append(0, np.cumsum(lengths + 1))
    upto = np.concatenate([np.append(0, np.cumsum(s, dtype="i8")) for s in sizes])
    whole = upto[starts[1:] - 1]
    # shared[i]: how many first turns conversations i - 1 and i have in common.
    shared = np.array([-1] + [shared_length(a, b) for a, b in zip(paths, paths[1:])] + [-1])
    common = RangeMinimum(shared)
    smallest = RangeMinimum(np.array([i[0] for i in ids]))

    # Candidates: each whole conversation, and what each two neighbours share.
    row = np.concatenate([np.arange(n), np.arange(1, n)])
    deepest = np.concatenate([lengths, shared[1:n]])
    left = row - common.reach(row, deepest, -1)
    right = row + common.reach(row + 1, deepest, 1)
    _, first, seen = np.unique(np.stack([left, deepest]), axis=1, return_index=True, return_inverse=True)
    branches = np.bincount(seen.ravel()[n:], minlength=len(first))  # neighbours that part right below the prefix
    left, right, deepest = left[first], right[first], deepest[first]
    # Prefixes above a candidate, up to the next one, have the same members.
    levels = deepest - np.maximum(shared[left], shared[right + 1])
    of = np.repeat(np.arange(len(first)), levels)
    depth = deepest[of] - (np.cumsum(levels)[of] - 1 - np.arange(len(of)))
    left, right, is_deepest = left[of], right[of], depth == deepest[of]
    is_open = (left == 0) | (right == n - 1)
    above_left = left - common.reach(left, depth - 1, -1) * (depth > 0)
    above_right = right + common.reach(right + 1, depth - 1, 1) * (depth > 0)
    above_open = (above_left == 0) | (above_right == n - 1)

    def within(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[right + 1] - sums[left]

    members = within(copies)
    before = upto[starts[left] + np.maximum(depth - 1, 0)]
    every = within(copies * whole) - members * before
    # Turns that the conversation before has at the same place are not new.
    new = whole - upto[starts[:-1] + np.maximum(shared[:n], 0)]
    once = within(new) - new[left] + whole[left] - before

    listed = [",".join(map(str, i.tolist())) for i in ids]
    digests = [hashlib.sha256(x.encode()).hexdigest() for x in listed]
    ends = np.where(depth == lengths[left], left, -1).tolist()  # the conversation that ends with the prefix
    may_go_on = (0, n - 1)
    return {
        "node": [paths[i][d] for i, d in zip(left, depth)],
        "open": is_open.tolist(),
        "depth": depth.tolist(),
        "conv_id": smallest.over(left, right).tolist(),
        "parent": [paths[i][d - 1] if d and o else None for i, d, o in zip(left, depth, above_open)],
        "parent_conv_id": [
            None if o or not d else i for i, d, o in zip(smallest.over(above_left, above_right).tolist(), depth, above_open)
        ],
        "n_convs": members.tolist(),
        "n_children": np.where(is_deepest, branches[of] + (lengths[left] > depth), 1).tolist(),
        "n_leaves": within(shared[1:] < lengths).tolist(),
        "saved_tokens": (every - once).tolist(),
        "ends_sha256": [None if i < 0 or i in may_go_on else digests[i] for i in ends],
        "ends": [listed[i] if i in may_go_on else None for i in ends],
    }


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list]]:
    """Sorted rows of ``conv_id, turns, sizes`` as blocks of distinct conversations with their ids, digests and sizes."""
    for batch in batches:
        ids, turns, sizes = batch.column(0).to_numpy(), batch.column(1).to_pylist(), batch.column(2).to_pylist()
        held = np.cumsum([len(t) + 1 for t in turns]) // BLOCK_TURNS
        for block in np.unique(held):
            rows = np.flatnonzero(held == block)
            starts = [i for i in rows if i == rows[0] or turns[i] != turns[i - 1]]
            ends = [*starts[1:], rows[-1] + 1]
            yield (
                [ids[a:b] for a, b in zip(starts, ends)],
                [prefix_digests(turns[i]) for i in starts],
                [sizes[i] for i in starts],
            )


def as_batch(columns: dict[str, list], schema: T.StructType) -> pa.RecordBatch:
    """A batch of ``schema``; columns that are not given are null."""
    rows = len(next(iter(columns.values())))
    arrays = [pa.array(columns.get(f.name, [None] * rows), arrow_type(f.dataType)) for f in schema]
    return pa.RecordBatch.from_arrays(arrays, names=schema.names)


def partial_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of each block of a task, and at last the task's edges."""
    first = last = None
    for ids, paths, sizes in blocks(batches):
        if last is None:
            first = (paths[0], sizes[0])
        else:
            yield as_batch(seam(last, paths[0], sizes[0]), ALL_PARTS)
        yield as_batch(block_parts(ids, paths, sizes), ALL_PARTS)
        last = paths[-1]
    if last is not None:
        edge = {"task": [TaskContext.get().partitionId()], "first": [first[0]], "sizes": [first[1]], "last": [last]}
        yield as_batch(edge, ALL_PARTS)


def joined_seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The seams between tasks, from rows of ``last`` and the next task's ``first`` and ``sizes``."""
    for batch in batches:
        for row in batch.to_pylist():
            yield as_batch(seam(row["last"], row["first"], row["sizes"]), PARTS)


def list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each prefix whose list of ids comes in several pieces, sorted by prefix and id."""
    node = state = None
    for batch in batches:
        for row in batch.to_pylist():
            if row["node"] == node:
                state.update(b",")
            else:
                if state:
                    yield as_batch({"node": [node], "ends_sha256": [state.hexdigest()]}, PARTS)
                node, state = row["node"], hashlib.sha256()
            state.update(row["ends"].encode())
    if state:
        yield as_batch({"node": [node], "ends_sha256": [state.hexdigest()]}, PARTS)


def turn_lists(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, a digest of each turn in order, and the turns' bytes of text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    named = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)  # the length tells where the role ends
    digest = F.substring(F.unhex(F.sha2(named, 256)), 1, 16)
    turns = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        turns = turns.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    lists = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return lists.select("conv_id", F.col("turns.digest").alias("turns"), F.col("turns.size").alias("sizes"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations in ``conv_id, turn, role, text``.

    ``conv_id`` is the smallest id among the conversations that start with the
    sequence, and ``depth`` its number of turns, so turn ``depth`` of ``conv_id``
    is its last one; ``parent_conv_id`` is the same for the sequence without
    that turn.  ``n_convs`` counts the conversations, ``n_children`` the
    sequences one turn longer, ``n_leaves`` the longest sequences below it,
    itself included.  ``saved_tokens`` is the bytes of text that need not be
    processed again from this turn on if each sequence is processed once.
    ``ends_sha256`` is a digest of the ids that end with the sequence.

    Turns are ordered by ``turn``, null first, equal ones by a digest.  A null
    role or text counts as empty; rows without ``conv_id`` are left out.  Repeated
    rows are turns of their own.  ``conversations`` may name ids without turns,
    which belong to the root alone.  Other columns are not read, and empty tables
    give an empty result.  A conversation's digests, 16 bytes a turn, are held by one
    task; its texts and the conversations that share a prefix are not.
    """
    lists = written(turn_lists(turns, conversations), "turn-lists")
    in_order = lists.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    parts = written(in_order.mapInArrow(partial_nodes, ALL_PARTS), "prefix-parts")

    edges = parts.where("task is not null")
    tasks = Window.orderBy("task")  # one row a task
    following = edges.select("last", *[F.lead(c).over(tasks).alias(c) for c in ("first", "sizes")]).where("first is not null")
    pieces = parts.where("ends is not null").select("node", "ends", F.substring_index("ends", ",", 1).cast("long").alias("from"))
    pieces = pieces.repartition("node").sortWithinPartitions("node", "from").select("node", "ends")
    parts = parts.where("task is null").select(*PARTS.names)

    shared = parts.where("open or open is null").drop("ends")
    shared = shared.unionByName(following.mapInArrow(joined_seams, PARTS).drop("ends"))
    shared = shared.unionByName(pieces.mapInArrow(list_digests, PARTS).drop("ends"))
    merged = shared.groupBy("node").agg(
        *[F.max(c).alias(c) for c in ("depth", "parent", "ends_sha256")],
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in COUNTS],
    )
    merged = written(merged, "shared-prefixes")

    nodes = parts.where("not open").drop("node", "open", "ends").unionByName(merged.drop("node"), allowMissingColumns=True)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_conv_id"))
    below = nodes.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("shared_conv_id"))
    found = nodes.where("parent is null").unionByName(below.drop("shared_conv_id"))
    return found.select(
        "conv_id", "depth", "parent_conv_id", *COUNTS, F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")
    )


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The prefixes that stored conversations share, and what processing each one once would save."""
    return prefix_tree(read_table(spark, root, "conversations"))
