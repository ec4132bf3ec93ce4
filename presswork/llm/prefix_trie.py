"""Count what conversations share: the trie of their first turns.

Conversations are sorted by the digests of their turns, so that those with a
common beginning stand side by side, and the turns that neighbours share are
edges between them.  Taken from the longest to the shortest, each edge joins two
components, and each join makes or extends a branching node.  Every partition
builds the forest of its own range.  The nodes on the way to its first and last
conversation may go on in other partitions; they are contracted to one row each,
corrected for what neighbouring partitions share, and added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork.llm.digest import joined_sha256
from presswork.llm.tables import stored

#: Turns that one partition holds, as digests of 16 bytes.
TURNS = 2_000_000
WIDTH = 16

NO_ENDS = hashlib.sha256().hexdigest()
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def conversation_paths(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, chars``: the digests of a conversation's turns and the lengths of their texts."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), digest.alias("digest"), F.length(text).alias("chars")).alias("x"))
    if everyone is not None:
        rows = rows.unionByName(everyone.select("conv_id"), allowMissingColumns=True)
    return (rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("x")).alias("x"))
            .select("conv_id", F.unhex(F.array_join("x.digest", "")).alias("path"), F.col("x.chars").alias("chars")))


def shared_turns(paths: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the next one."""
    sizes, shared = np.diff(at), np.zeros(len(at) - 2, np.int64)
    going = np.arange(len(shared))
    for depth in range(int(sizes.max(initial=0))):
        going = going[(sizes[going] > depth) & (sizes[going + 1] > depth)]
        going = going[(paths[at[going] + depth] == paths[at[going + 1] + depth]).all(1)]
        if not len(going):
            break
        shared[going] += 1
    return shared


class Forest:
    """Components of neighbouring conversations, by union-find; each has one highest node so far.

    ``nodes`` holds a row for each finished node: first and last conversation,
    depth, smallest ``conv_id``, the four ``COUNTS``, how many of its
    conversations end there, and ``parents`` the row of its parent.
    """

    def __init__(self, ids: list[int], sizes: list[int], chars: list[int], at: list[int]):
        n = len(ids)
        self.ids, self.chars, self.at = ids, chars, at
        self.root, self.first, self.last, self.least = list(range(n)), list(range(n)), list(range(n)), list(ids)
        self.top, self.ends = list(sizes), [1] * n
        self.children, self.leaves, self.saved = [0] * n, [0] * n, [0] * n
        self.kids: list[list[int]] = [[] for _ in range(n)]
        self.nodes: list[tuple[int, ...]] = []
        self.parents: list[int] = []

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = i = self.root[self.root[i]]
        return i

    def finish(self, c: int, depth: int) -> None:
        """Finish the nodes of component ``c`` that lie deeper than ``depth``."""
        first, last, least = self.first[c], self.last[c], self.least[c]
        n, start = last - first + 1, self.at[first] - 1
        for d in range(self.top[c], depth, -1):
            self.leaves[c] = self.leaves[c] or 1
            if d:
                self.saved[c] += (n - 1) * self.chars[start + d]
            for kid in self.kids[c]:
                self.parents[kid] = len(self.nodes)
            self.kids[c] = [len(self.nodes)]
            self.nodes.append((first, last, d, least, n, self.children[c], self.leaves[c], self.saved[c], self.ends[c]))
            self.parents.append(-1)
            self.children[c], self.ends[c] = 1, 0
        self.top[c] = min(self.top[c], depth)

    def join(self, i: int, depth: int) -> None:
        """Join the components of conversations ``i`` and ``i + 1``, which share ``depth`` turns."""
        a, b = self.find(i), self.find(i + 1)
        self.finish(a, depth)
        self.finish(b, depth)
        if self.last[a] - self.first[a] < self.last[b] - self.first[b]:
            a, b = b, a
        self.root[b] = a
        self.first[a], self.last[a] = min(self.first[a], self.first[b]), max(self.last[a], self.last[b])
        self.least[a] = min(self.least[a], self.least[b])
        for field in (self.children, self.leaves, self.saved, self.ends):
            field[a] += field[b]
        if len(self.kids[a]) < len(self.kids[b]):
            self.kids[a], self.kids[b] = self.kids[b], self.kids[a]
        self.kids[a] += self.kids[b]
        self.kids[b] = []


def node_keys(path: bytes) -> list[bytes]:
    """A key for each node on the way to a conversation, the root first."""
    state = hashlib.blake2b(digest_size=WIDTH)
    keys = [state.digest()]
    for i in range(0, len(path), WIDTH):
        state.update(path[i:i + WIDTH])
        keys.append(state.digest())
    return keys


NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, node binary, parent binary")
FOREST = f"part int, {NODE}, ends string, path binary, chars array<int>"


def grow_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one partition's sorted conversations, then its first and its last conversation.

    Rows with a ``node`` key are parts of nodes that other partitions may share.
    """
    table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if len(b)]) else None
    if table is None:
        return
    part, ids, paths = table.column("part")[0].as_py(), table.column("conv_id").to_pylist(), table.column("path").to_pylist()
    chars = table.column("chars").combine_chunks()
    sizes = [len(p) // WIDTH for p in paths]
    at = list(accumulate(sizes, initial=0))
    shared = shared_turns(np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2), np.array(at))
    forest = Forest(ids, sizes, chars.flatten().to_pylist(), at)
    for i in np.argsort(-shared, kind="stable").tolist():
        forest.join(i, int(shared[i]))
    forest.finish(forest.find(0), -1)

    first, last, end = node_keys(paths[0]), node_keys(paths[-1]), len(ids) - 1
    keys = [first[d] if a == 0 else last[d] if b == end else None for a, b, d, *_ in forest.nodes]
    rows = []
    for (a, _, depth, least, *counts, ends), parent, key in zip(forest.nodes, forest.parents, keys):
        ending = ",".join(map(str, ids[a:a + ends]))
        above = keys[parent] if parent >= 0 else None
        rows.append((part, least, depth, None if parent < 0 or above else forest.nodes[parent][3], *counts,
                     None if key else hashlib.sha256(ending.encode()).hexdigest() if ends else NO_ENDS,
                     key, above, ending if key and ends else None, None, None))
        if len(rows) == 50_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], NAMES)
            rows = []
    for i in (0, -1):
        rows.append((part, *[None] * 11, paths[i], chars[i].as_py()))
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], NAMES)


NAMES = [c.split()[0] for c in FOREST.split(", ")]
TYPES = [{"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}[c.split()[1]]
         for c in FOREST.split(", ")]


def corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the nodes shared by neighbouring conversations of two partitions count twice, and the savings they miss."""
    for batch in batches:
        rows = []
        for path, chars, following in zip(*(batch.column(c).to_pylist() for c in ("path", "chars", "following"))):
            keys, others = node_keys(path), node_keys(following)
            depth = sum(a == b for a, b in zip(keys, others)) - 1
            saved = 0
            for d in range(depth, -1, -1):
                saved += chars[d - 1] if d else 0
                rows.append((keys[d], -int(d < depth), -int(depth == len(chars)), saved))
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), *[pa.int64()] * 3))],
                                         ["node", "n_children", "n_leaves", "saved_tokens"])


def build_trie(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie over the conversations in ``turns`` (``conv_id, turn, role, text``).

    A node of depth ``d`` is a different sequence of ``d`` first turns, equal
    in role and text.  ``everyone`` may name conversations without turns; they
    end at the root.  Turns are taken by ``turn``, nulls first and equal ones
    by role; null roles and texts count as empty.  Rows without a ``conv_id``
    are left out, and no conversations have no nodes.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin so,
    ``n_leaves`` counts childless nodes from the node on, ``saved_tokens`` the
    characters from it on that need not be stored or computed again, and
    ``ends_sha256`` stands for the conversations that end there.
    """
    named = F.col("conv_id").isNotNull()
    paths = stored(conversation_paths(turns.where(named), everyone and everyone.where(named)))
    parts = 1 + (paths.agg(F.sum(F.size("chars"))).first()[0] or 0) // TURNS
    order = ["path", "conv_id"]
    forest = stored(paths.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                    .select(F.spark_partition_id().alias("part"), F.col("conv_id").cast("long"), "path", "chars")
                    .mapInArrow(grow_forest, FOREST))
    nodes, edges = forest.where("path is null"), forest.where("path is not null")
    # Two rows for each partition: its first and its last conversation.
    sides = Window.orderBy("part", "side")
    met = (edges.withColumn("side", F.row_number().over(Window.partitionBy("part").orderBy("path")))
           .withColumn("following", F.lead("path").over(sides)).where("side = 2 and following is not null"))
    twice = met.select("path", "chars", "following").mapInArrow(
        corrections, "node binary, n_children long, n_leaves long, saved_tokens long")
    merged = (nodes.where("node is not null").unionByName(twice, allowMissingColumns=True).groupBy("node")
              .agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
                   *[F.sum(c).alias(c) for c in COUNTS]))
    ends = joined_sha256(nodes.where("node is not null and ends is not null").select("node", "part", F.col("ends").alias("piece")),
                         "node", ["part"], ",")
    merged = stored(merged.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("sha256", F.lit(NO_ENDS))).drop("sha256"))
    whole = nodes.where("node is null")
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = whole.where("parent is not null").drop("parent_conv_id").unionByName(merged, allowMissingColumns=True)
    return whole.where("parent is null").select(columns).unionByName(below.join(above, "parent", "left").select(columns))
