"""The prefix trie of conversations: which beginnings they share, and what sharing them would save.

Conversations are sorted by their turns, so those with a common beginning are neighbours, and the number of
leading turns that two neighbours share (their edge) tells where their paths part. Union-find over the edges,
longest first, builds the trie from its leaves: every merge of two components makes a branching node. Each
task does this for one range of the order. Only the nodes on the first and the last path of a range can go on
in the next one; their figures are added up across the boundaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.session import broadcast_bounded, materialize

# Bytes of one turn in a path: the MD5 of its role and text.
TURN = 16

FIGURES = "n_convs long, n_children long, n_leaves long, saved_tokens long"
# ``node`` and ``parent_node`` name nodes that other ranges may share; ``ids`` lists who ends there.
NODES = ("part int, node binary, parent_node binary, conv_id long, depth long, parent_conv_id long, " + FIGURES
         + ", ends_sha256 string, ids string, first_path binary, first_sizes array<int>, last_path binary")
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (the digests of its turns in order) and ``sizes`` (code points of each text)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    told = turns.select(F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), F.length(text).alias("size")).alias("t"))
    if conversations is not None:
        told = told.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    said = told.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return said.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.size").alias("sizes"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many leading turns two paths share."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:  # paths that agree up to a turn agree before it
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * TURN] == b[:middle * TURN] else (low, middle - 1)
    return low


def prefix_names(path: bytes) -> list[bytes]:
    """A name for every beginning of a path, the empty one first."""
    seen, names = hashlib.md5(), [hashlib.md5().digest()]
    for at in range(0, len(path), TURN):
        seen.update(path[at:at + TURN])
        names.append(seen.digest())
    return names


class _Forest:
    """The trie of one range of sorted paths. A node stands for itself and the unbranched nodes above it, up
    to its parent; ``up_to`` spreads them out."""

    def __init__(self, paths: list[bytes], sizes: list[np.ndarray], members: list[list[int]]):
        # Code points of the first d turns of path i are at text[start[i] + d].
        self.start = np.cumsum([0] + [len(s) + 1 for s in sizes[:-1]])
        self.text = np.concatenate([np.append(0, np.cumsum(s, dtype=np.int64)) for s in sizes])
        self.path = list(range(len(paths)))
        self.depth = [len(p) // TURN for p in paths]
        self.convs = [len(m) for m in members]
        self.conv_id = [m[0] for m in members]
        self.children = [0] * len(paths)
        self.leaves = [0] * len(paths)
        self.below = [0] * len(paths)
        self.parent = [-1] * len(paths)
        self._merge([shared_turns(a, b) for a, b in zip(paths, paths[1:])])

    def saved(self, node: int, depth: int) -> int:
        """What sharing saves from ``depth`` on, for a node or an unbranched one above it."""
        at = self.start[self.path[node]]
        return self.below[node] + (self.convs[node] - 1) * int(self.text[at + self.depth[node]] - self.text[at + max(depth - 1, 0)])

    def _merge(self, shared: list[int]) -> None:
        component, top = list(range(len(self.path))), list(range(len(self.path)))

        def find(i: int) -> int:
            while component[i] != i:
                component[i] = i = component[component[i]]
            return i

        for edge in np.argsort(-np.array(shared, np.int64), kind="stable").tolist():
            left, right, depth = find(edge), find(edge + 1), shared[edge]
            node = top[left]
            if self.depth[node] > depth:  # the paths part at a node that is new
                node = len(self.path)
                for values, value in ((self.path, self.path[top[left]]), (self.depth, depth), (self.convs, 0), (self.children, 0),
                                      (self.leaves, 0), (self.below, 0), (self.parent, -1), (self.conv_id, self.conv_id[top[left]])):
                    values.append(value)
                self._attach(top[left], node)
            self._attach(top[right], node)
            component[right], top[left] = left, node

    def _attach(self, child: int, node: int) -> None:
        self.parent[child] = node
        self.children[node] += 1
        self.convs[node] += self.convs[child]
        self.leaves[node] += self.leaves[child] or 1
        self.below[node] += self.saved(child, self.depth[node] + 1)
        self.conv_id[node] = min(self.conv_id[node], self.conv_id[child])

    def above(self, node: int) -> list[int]:
        """A node and its ancestors."""
        found = []
        while node >= 0:
            found.append(node)
            node = self.parent[node]
        return found


def _trie_of_range(rows: pa.Table, part: int) -> Iterator[pa.RecordBatch]:
    """Nodes of one sorted range, and a last row with its first and last path."""
    paths, sizes, members = [], [], []
    for batch in rows.to_batches():
        lengths = batch.column("sizes")
        values, ends = lengths.flatten().to_numpy(), lengths.offsets.to_numpy() - lengths.offsets[0].as_py()
        for i, (conv_id, path) in enumerate(zip(batch.column("conv_id").to_pylist(), batch.column("path").to_pylist())):
            if not paths or path != paths[-1]:
                paths.append(path)
                sizes.append(values[ends[i]:ends[i + 1]])
                members.append([])
            members[-1].append(conv_id)
    trie = _Forest(paths, sizes, members)
    first, last = trie.above(0), trie.above(len(paths) - 1)
    names = {node: prefix for prefix, some in ((prefix_names(paths[-1]), last), (prefix_names(paths[0]), first)) for node in some}

    # Spread the unbranched nodes out: node, and its depth from just under the parent to its own.
    depth, parent = np.array(trie.depth), np.array(trie.parent)
    high = np.where(parent < 0, 0, depth[parent] + 1)
    node = np.repeat(np.arange(len(depth)), depth - high + 1)
    level = np.arange(len(node)) - np.repeat(np.cumsum(depth - high + 1) - (depth - high + 1) - high, depth - high + 1)
    at_top, at_end = level == high[node], level == depth[node]
    convs, conv_id = np.array(trie.convs), np.array(trie.conv_id)
    start = trie.start[np.array(trie.path)]
    saved = np.array(trie.below)[node] + (convs[node] - 1) * (trie.text[(start + depth)[node]] - trie.text[start[node] + np.maximum(level - 1, 0)])
    open_node = np.isin(np.arange(len(depth)), list(names))[node]
    open_parent = np.where(at_top, np.isin(parent, list(names))[node], open_node) & (level > 0)
    above = np.where(at_top, parent[node], node)
    listed = [",".join(map(str, m)) for m in members]
    ends_here = lambda i: listed[node[i]] if at_end[i] and node[i] < len(listed) else ""
    nobody = hashlib.sha256(b"").hexdigest()
    digests, ids = np.full(len(node), nobody, object), np.full(len(node), None, object)
    for i in np.flatnonzero(at_end & (node < len(listed)) & ~open_node).tolist():
        digests[i] = hashlib.sha256(listed[node[i]].encode()).hexdigest()
    own, upper = np.full(len(node), None, object), np.full(len(node), None, object)
    for i in np.flatnonzero(open_node).tolist():
        own[i], digests[i], ids[i] = names[node[i]][level[i]], None, ends_here(i) or None
    for i in np.flatnonzero(open_parent).tolist():
        upper[i] = names[above[i]][level[i] - 1]
    table = pa.table({
        "part": np.full(len(node), part, np.int32), "node": pa.array(own, pa.binary()), "parent_node": pa.array(upper, pa.binary()),
        "conv_id": conv_id[node], "depth": level, "parent_conv_id": pa.array(conv_id[above], mask=open_parent | (level == 0)),
        "n_convs": convs[node], "n_children": np.where(at_end, np.array(trie.children)[node], 1),
        "n_leaves": np.maximum(np.array(trie.leaves), 1)[node], "saved_tokens": saved,
        "ends_sha256": pa.array(digests, pa.string()), "ids": pa.array(ids, pa.string()),
        "first_path": pa.nulls(len(node), pa.binary()), "first_sizes": pa.nulls(len(node), pa.list_(pa.int32())),
        "last_path": pa.nulls(len(node), pa.binary())})
    yield from table.to_batches(10_000)
    ends = {"part": pa.array([part], pa.int32()), "first_path": pa.array([paths[0]], pa.binary()),
            "first_sizes": pa.array([sizes[0]], pa.list_(pa.int32())), "last_path": pa.array([paths[-1]], pa.binary())}
    yield pa.RecordBatch.from_arrays([ends.get(f.name, pa.nulls(1, f.type)) for f in table.schema], schema=table.schema)


def _shared_twice(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What two neighbouring ranges both counted, as figures to add: their shared nodes are one each."""
    for batch in batches:
        for row in batch.itertuples():
            shared = shared_turns(row.before, row.first_path)
            text = np.append(0, np.cumsum(row.first_sizes, dtype=np.int64))
            depth = np.arange(shared + 1)
            # Where the earlier range ends at the last shared node, that was a leaf there.
            yield pd.DataFrame({"node": prefix_names(row.first_path)[:shared + 1], "n_convs": 0, "n_children": -(depth < shared).astype(int),
                                "n_leaves": -int(len(row.before) == shared * TURN), "saved_tokens": text[shared] - text[np.maximum(depth - 1, 0)]})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids of each node, whose lists follow one another."""
    node, seen = None, None
    done = lambda: pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [seen.hexdigest()]})
    for batch in batches:
        for name, ids in zip(batch.column("node"), batch.column("ids")):
            if name.as_py() != node:
                if seen:
                    yield done()
                node, seen = name.as_py(), hashlib.sha256(ids.as_py().encode())
            else:
                seen.update(b"," + ids.as_py().encode())
    if seen:
        yield done()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``depth`` is its number of turns, 0 for the root; ``conv_id`` the smallest conversation that starts with
    it, ``parent_conv_id`` that of the beginning one turn shorter; ``n_convs`` how many start with it,
    ``n_children`` how many beginnings are one turn longer, ``n_leaves`` how many of those under it are whole
    conversations that none continues. ``saved_tokens`` are the code points that need not be stored again when
    equal beginnings are kept once. ``ends_sha256`` digests the ids of the conversations that end there.

    Turns go by ``turn``, null first, equal ones by a digest of their content. A null role or text is empty.
    ``conversations`` may name more ids, which have no turns and end at the root. Rows with a null ``conv_id``
    belong to no conversation and are left out; other columns are ignored. An empty table gives no rows.

    A task holds one range of the sorted paths, 16 bytes and one number a turn. Equal conversations may
    be split between ranges, however many they are.
    """
    ordered = conversation_paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            yield from _trie_of_range(pa.Table.from_batches(held), TaskContext.get().partitionId())

    found = materialize(ordered.mapInArrow(build, NODES), "trie-ranges")
    figures = [f.split()[0] for f in FIGURES.split(", ")]
    # One row per range, in one place.
    ranges = found.where("last_path is not null").select("part", "first_path", "first_sizes",
                                                         F.lag("last_path").over(Window.orderBy("part")).alias("before"))
    twice = ranges.where("before is not null").mapInPandas(_shared_twice, "node binary, " + FIGURES)
    parts = found.where("node is not null")
    ids = parts.where("ids is not null").select("node", "part", "ids").repartition("node").sortWithinPartitions("node", "part")
    shared = (parts.select("node", "parent_node", "conv_id", "depth", *figures).unionByName(twice, allowMissingColumns=True)
              .groupBy("node").agg(F.max("parent_node").alias("parent_node"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
                                   *(F.sum(c).alias(c) for c in figures))
              .join(ids.mapInArrow(_digests, "node binary, ends_sha256 string"), "node", "left"))
    shared = materialize(shared.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))), "trie-shared-nodes")
    parents = broadcast_bounded(shared.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id")))
    inner = found.where("node is null and depth is not null")
    below = shared.unionByName(inner.where("parent_node is not null").drop("parent_conv_id"), allowMissingColumns=True).join(parents, "parent_node", "left")
    return inner.where("parent_node is null").select(*COLUMNS).unionByName(below.select(*COLUMNS))
