"""A trie of conversations: what they share from their first turn on.

Every beginning of a conversation has a hash.  Tasks insert conversations in
batches into a compacted trie that is a hash table: a node covers a stretch of
depths and is filed under the hash at the depth in it that is divisible by the
largest power of two.  A binary search over such depths finds where a conversation
leaves the trie in a few lookups.  The stretches are then expanded into one
row for each depth, and Spark adds up the rows of all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns that are inserted as one path; longer conversations are cut, each part starting below the last.
STRETCH = 256
#: Turns that one trie takes before it is emptied.
BATCH_TURNS = 200_000
#: Conversations whose ids are joined before they are hashed.
ID_BLOCK = 4_096

_TURN = ["a", "b", "up_a", "up_b", "depth", "bytes", "path_bytes"]


def fattest(top: int, bottom: int) -> int:
    """The number above ``top`` and up to ``bottom`` that is divisible by the largest power of two."""
    return bottom & -(1 << ((top ^ bottom).bit_length() - 1))


class PrefixTrie:
    """Numbers the distinct beginnings of paths; ``path[i]`` is a hash of the first i + 1 steps."""

    def __init__(self):
        self.paths: list[list[bytes]] = []
        self.numbers: list[np.ndarray] = []
        self.filed: dict[bytes, tuple[int, int, int]] = {}  # by hash at the fattest depth: a path, and the depths covered
        self.below: dict[bytes, tuple[int, int, int]] = {}  # the same nodes by the hash of their first depth
        self.size = 0

    def _file(self, path: int, top: int, bottom: int) -> None:
        steps = self.paths[path]
        self.filed[steps[fattest(top, bottom) - 1]] = self.below[steps[top]] = (path, top, bottom)

    def exit_node(self, steps: list[bytes]) -> tuple[int, int, int] | None:
        """The node in which a path ends or leaves the trie; None if it shares nothing."""
        low, high, node = 0, len(steps), None
        while low < high:
            depth = fattest(low, high)
            found = self.filed.get(steps[depth - 1])
            if found is None:
                high = depth - 1
                continue
            path, _, bottom = node = found
            if bottom > len(steps) or self.paths[path][bottom - 1] != steps[bottom - 1]:
                return node
            low = bottom
        return self.below.get(steps[low], node) if low < len(steps) else node

    def insert(self, steps: list[bytes]) -> np.ndarray:
        """The number of each beginning of a path, new ones in order of appearance."""
        node, shared = self.exit_node(steps), 0
        if node:
            path, top, bottom = node
            other, end, shared = self.paths[path], min(bottom, len(steps)), top
            while shared < end and other[shared] == steps[shared]:
                shared += 1
            if shared < bottom:  # the path leaves within the node
                del self.filed[other[fattest(top, bottom) - 1]]
                self._file(path, top, shared)
                self._file(path, shared, bottom)
        new = np.arange(self.size, self.size + len(steps) - shared)
        numbers = np.concatenate([self.numbers[path][:shared], new]) if shared else new
        if len(new):
            self.paths.append(steps)
            self.numbers.append(numbers)
            self._file(len(self.paths) - 1, shared, len(steps))
            self.size += len(new)
        return numbers


def _hashed_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every turn with its depth, hashes of the conversation up to it and up to the turn before, and bytes so far.

    Each conversation begins with a textless turn of depth 0.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select(F.col("conv_id").cast("long"), F.lit(1).alias("said"), "turn", role.alias("role"), text.alias("text")).where("conv_id is not null")
    opening = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").union(said.select("conv_id")).distinct()
    rows = said.select("conv_id", "said", "turn", F.xxhash64("role", "text").alias("x"), F.xxhash64(F.lit(1), "text", "role").alias("y"),
                       F.octet_length("text").cast("long").alias("bytes"))
    none = F.lit(0).cast("long")
    rows = rows.union(opening.select("conv_id", F.lit(0), F.lit(None), none, none, none))
    # turns with one number are put in the order of their hashes, the same in every conversation
    order = Window.partitionBy("conv_id").orderBy("said", F.col("turn").asc_nulls_first(), "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("depth", F.row_number().over(order).cast("long") - 1)
    # a turn's hash depends on its depth, so their exclusive or stands for the sequence
    placed = placed.withColumns({"p": F.xxhash64("depth", "x", "y"), "q": F.xxhash64("y", "depth", "x")})
    placed = placed.withColumns({"a": F.bit_xor("p").over(so_far), "b": F.bit_xor("q").over(so_far),
                                 "path_bytes": F.sum("bytes").over(so_far)})
    return placed.withColumns({"up_a": F.col("a").bitwiseXOR(F.col("p")), "up_b": F.col("b").bitwiseXOR(F.col("q"))}).select("conv_id", *_TURN)


def _expand(sums: Callable[[np.ndarray, np.ndarray, dict[str, np.ndarray], pa.RecordBatch], dict[str, np.ndarray]]):
    """A function for mapInArrow that inserts stretches of turns into tries and returns ``sums`` for each distinct one."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(batch.column("turns").value_lengths().to_numpy(zero_copy_only=False))
            at = 0
            while at < len(batch):
                seen = ends[at - 1] if at else 0
                part = batch.slice(at, max(1, int(np.searchsorted(ends, seen + BATCH_TURNS, "right")) - at))
                at += len(part)
                flat = part.column("turns").flatten()
                turns = {name: flat.field(name).to_numpy() for name in _TURN}
                keys = np.stack([turns["a"], turns["b"]], axis=1).view("V16").ravel().tolist()
                lengths = part.column("turns").value_lengths().to_numpy(zero_copy_only=False)
                trie, start, numbers = PrefixTrie(), 0, []
                for n in lengths:
                    numbers.append(trie.insert(keys[start:start + n]))
                    start += n
                numbers = np.concatenate(numbers)
                first = np.unique(numbers, return_index=True)[1]
                yield pa.RecordBatch.from_pydict(sums(numbers, lengths, turns, part) | {c: turns[c][first] for c in _TURN})
    return expand


def _add(numbers: np.ndarray, values: np.ndarray) -> np.ndarray:
    total = np.zeros(numbers.max() + 1, np.int64)
    np.add.at(total, numbers, values)
    return total


def _members(numbers, lengths, turns, part) -> dict[str, np.ndarray]:
    ids = np.repeat(part.column("conv_id").to_numpy(), lengths)
    smallest = np.full(numbers.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, numbers, ids)
    return {"conv_id": smallest, "n_convs": np.bincount(numbers)}


def _subtrees(numbers, lengths, turns, part) -> dict[str, np.ndarray]:
    # a conversation shares the text from this turn on up to where it is the first one
    left = np.repeat(part.column("shared_bytes").to_numpy(), lengths) - (turns["path_bytes"] - turns["bytes"])
    return {"n_leaves": _add(numbers, np.repeat(part.column("leaf").to_numpy(), lengths)),
            "saved_tokens": _add(numbers, np.maximum(left, 0))}


_TURN_TYPES = ", ".join(f"{c} long" for c in _TURN)


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's joined blocks of ids, which come in order; holds one block at a time."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) != key:
                if key is not None:
                    done.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        if done:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), ["a", "b", "ends_sha256"])
    if key is not None:
        yield pa.RecordBatch.from_pydict({"a": [key[0]], "b": [key[1]], "ends_sha256": [digest.hexdigest()]})


def _ends(last: DataFrame) -> DataFrame:
    """A digest of the conversations that end at each node, in ascending order of their ids."""
    block = F.floor(F.col("conv_id") / ID_BLOCK)
    blocks = last.groupBy("a", "b", block.alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    return (blocks.repartition("a", "b").sortWithinPartitions("a", "b", "block").select("a", "b", "ids")
            .mapInArrow(_digest_lists, "a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the textless root on.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may add conv_ids
    without turns.  A node's conversations are those that begin with its turns.

    * conv_id, depth: the smallest of these conversations, and the number of turns; parent_conv_id: the parent's conv_id
    * n_convs, n_children, n_leaves: conversations, children, and childless nodes in the subtree
    * saved_tokens: bytes of text in the subtree that needn't be stored or computed again for further conversations
    * ends_sha256: digest of the ids of the conversations that end here, to compare two tries by

    Turns go by number, null first; equal numbers by a hash of their content.  A null
    role or text counts as empty, repeated rows as turns of their own, and rows without
    conv_id don't count.  No conversations give no rows, not even a root.
    """
    everyone = turns.select("conv_id") if conversations is None else conversations
    hashed = _hashed_turns(turns, everyone)
    stretches = hashed.groupBy("conv_id", F.floor(F.col("depth") / STRETCH).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("depth", *[c for c in _TURN if c != "depth"]))).alias("turns")).checkpoint()
    found = stretches.select("conv_id", "turns").mapInArrow(_expand(_members), f"conv_id long, n_convs long, {_TURN_TYPES}")
    nodes = found.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), *[F.any_value(c).alias(c) for c in _TURN[2:]]).checkpoint()
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, ["a", "b"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))

    # a conversation is the first one at the end of its path: from where on, and does it end in a leaf?
    owners = nodes.groupBy("conv_id").agg(
        F.min_by(F.col("path_bytes") - F.col("bytes"), "depth").alias("before"),
        F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    last = stretches.groupBy("conv_id").agg(F.max_by(F.element_at("turns", -1), "part").alias("end")).select("conv_id", "end.a", "end.b", "end.path_bytes")
    shares = last.join(owners, "conv_id", "left").select(
        "conv_id", F.coalesce("before", "path_bytes").alias("shared_bytes"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    sums = (stretches.join(shares, "conv_id").select("turns", "shared_bytes", "leaf")
            .mapInArrow(_expand(_subtrees), f"n_leaves long, saved_tokens long, {_TURN_TYPES}")
            .groupBy("a", "b").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    whole = nodes.join(sums, ["a", "b"]).join(_ends(last), ["a", "b"], "left")

    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    nobody = F.lit(hashlib.sha256().hexdigest())
    return whole.join(parents, ["up_a", "up_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
