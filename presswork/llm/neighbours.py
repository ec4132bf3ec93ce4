"""Find the nearest vectors by cosine, with a neighbour graph built by NN-descent.

Equal vectors are one node.  Nodes that fall into the same cell of a few random
trees give each node its first neighbours.  Each round then brings together, by
a join on the neighbour, all nodes that name the same one, and they take each
other as neighbours where that is an improvement.  A query starts at its own
node and repeatedly looks at the neighbours of the nearest nodes found so far.

The graph is built on components of one byte; final scores are computed from the
vectors as given, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork.llm.tables import stored

#: Neighbours kept for each node.
DEGREE = 32
#: Random trees, the nodes of one cell, and the nodes that the trees are fitted on (a bound, at any table size).
TREES, CELL, SAMPLE = 6, 1000, 20_000
#: Nodes that are compared with each other at one time where very many name the same neighbour.
MEETING = 128
#: Nodes whose vectors a task of the search holds at once.
BLOCK = 4096

NEAR = "array<struct<id: bigint, sim: float>>"


def _matrix(column: pa.Array, kind=np.float32) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float32)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _near(at: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> pa.Array:
    """Lists of neighbours; list ``i`` is ``at[i]:at[i + 1]``."""
    pairs = pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(sims, pa.float32())], ["id", "sim"])
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pairs)


def nearest(row: np.ndarray, ids: np.ndarray, sims: np.ndarray, n: int, most: int) -> tuple[np.ndarray, ...]:
    """The ``most`` nearest different ``ids`` of each of ``n`` rows, with the offsets of each row's list."""
    order = np.lexsort((-sims, ids, row))
    row, ids, sims = row[order], ids[order], sims[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (ids[1:] != ids[:-1])
    row, ids, sims = row[new], ids[new], sims[new]
    order = np.lexsort((ids, -sims, row))
    row, ids, sims = row[order], ids[order], sims[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < most
    return np.searchsorted(row[kept], np.arange(n + 1)), ids[kept], sims[kept]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, key, embedding`` without null, zero and non-finite vectors; equal vectors have equal keys.

    Vectors whose length differs from the most common one are left out as well.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    length = some.agg(F.mode(F.size("embedding"), True)).first()[0]
    return some.where(F.size("embedding") == (length or 0)).select(
        F.col("vec_id").cast("long"), F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(7), "embedding").alias("b")).alias("key"),
        "embedding")


def vector_nodes(usable: DataFrame) -> DataFrame:
    """``node, key, embedding, vector, small``: each different vector, named by its smallest ``vec_id``."""
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column("embedding")
            x = np.asarray(given.flatten(), np.float64).reshape(len(batch), -1)
            x = x / np.abs(x).max(axis=1, initial=0, keepdims=True)
            both = [pa.array([r.tobytes() for r in rows], pa.binary()) for rows in (_unit(x), np.rint(127 * x).astype(np.int8))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *both], [*batch.schema.names, "vector", "small"])

    rows = (usable.groupBy("key").agg(F.min("vec_id").alias("node"), F.first("embedding").alias("embedding"))
            .select("node", "key", "embedding"))
    # A repeated vec_id may name several vectors; its smallest key has the name.
    rows = rows.groupBy("node").agg(F.min_by(F.struct("key", "embedding"), "key").alias("x")).select("node", "x.key", "x.embedding")
    kind = usable.schema["embedding"].dataType.simpleString()
    return stored(rows.mapInArrow(scale, f"node long, key struct<a: bigint, b: bigint>, embedding {kind}, vector binary, small binary"))


def fit_trees(sample: np.ndarray, depth: int, seed: int = 5) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each tree, the directions and thresholds that halve the sample at each of its ``2**depth - 1`` splits."""
    made, trees = np.random.default_rng(seed), []
    for _ in range(TREES):
        directions = np.zeros((2**depth - 1, sample.shape[1]), np.float32)
        thresholds = np.zeros(2**depth - 1, np.float32)
        parts = {0: np.arange(len(sample))}
        for split in range(2**depth - 1):
            part = parts.pop(split)
            a, b = made.choice(part if len(part) else len(sample), 2)
            directions[split] = sample[a] - sample[b]
            side = sample[part] @ directions[split]
            thresholds[split] = np.median(side) if len(part) else 0
            parts[2 * split + 1], parts[2 * split + 2] = part[side <= thresholds[split]], part[side > thresholds[split]]
        trees.append((directions, thresholds))
    return trees


def tree_neighbours(nodes: DataFrame, n: int) -> DataFrame:
    """``node, near``: for each node and tree, the nearest nodes of its cell."""
    rows = nodes.select("small").orderBy(F.xxhash64("node")).limit(SAMPLE).toArrow()
    sample = _unit(_matrix(rows.column("small"), np.int8))
    depth = max(0, min(ceil(log2(n / CELL)), int(log2(len(sample) / 8)))) if n > CELL else 0
    trees, parts = fit_trees(sample, depth), ceil(n / 2**depth / CELL)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _unit(_matrix(batch.column("small"), np.int8))
            for tree, (directions, thresholds) in enumerate(trees):
                at = np.zeros(len(x), np.int64)
                for _ in range(depth):
                    at = 2 * at + 1 + (np.einsum("ij,ij->i", x, directions[at]) > thresholds[at])
                cell = (tree << 32) + at
                yield pa.RecordBatch.from_arrays([pa.array(cell), *batch.columns], ["cell", "node", "small"])

    def compare(table: pa.Table) -> pa.Table:
        ids, x = table.column("node").to_numpy(), _unit(_matrix(table.column("small"), np.int8))
        most, found = min(DEGREE // 2, len(ids) - 1), []
        for a in range(0, len(ids), BLOCK):
            sims = x[a:a + BLOCK] @ x.T
            sims[np.arange(len(sims)), np.arange(a, a + len(sims))] = -2
            best = np.argpartition(-sims, max(0, most - 1), axis=1)[:, :most]
            found.append((ids[best].ravel(), np.take_along_axis(sims, best, 1).ravel()))
        near = _near(np.arange(len(ids) + 1) * most, *map(np.concatenate, zip(*found)))
        return pa.table({"node": ids, "near": near})

    cells = nodes.select("node", "small").mapInArrow(deal, "cell long, node long, small binary")
    part = F.pmod(F.xxhash64("node", "cell"), F.lit(parts))
    return cells.groupBy("cell", part.alias("part")).applyInArrow(compare, f"node long, near {NEAR}")


def keep_nearest(found: DataFrame, most: int) -> DataFrame:
    """``node, near`` with the ``most`` nearest of all that ``found`` lists for a node, nearest first."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("near")
            flat = near.flatten()
            row = np.repeat(np.arange(len(batch)), near.value_lengths().to_numpy(zero_copy_only=False))
            lists = nearest(row, np.asarray(flat.field("id")), np.asarray(flat.field("sim")), len(batch), most)
            yield pa.RecordBatch.from_arrays([batch.column("node"), _near(*lists)], ["node", "near"])

    merged = found.groupBy("node").agg(F.flatten(F.collect_list("near")).alias("near"))
    return merged.mapInArrow(keep, f"node long, near {NEAR}")


def _runs(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Rows with the same ``column``, which follow each other, in parts of at most ``most`` rows."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.concat_batches([rest, batch])
        values = batch.column(column).to_numpy()
        edges = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, int)
        for a, b in zip(edges[:-1], edges[1:]):
            for at in range(a, b, most):
                yield batch.slice(at, min(most, b - at))
        at = edges[-1] if len(edges) else 0
        while len(batch) - at > most:
            yield batch.slice(at, most)
            at += most
        rest = batch.slice(at)
    if rest is not None and len(rest):
        yield rest


def meet_at_neighbours(graph: DataFrame, turn: int) -> DataFrame:
    """``node, near``: better neighbours among the nodes that share one.

    Nodes that name the same neighbour meet there, that one included.  Where
    more than ``MEETING`` do, they meet in groups that differ between turns.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0

        def merged() -> pa.RecordBatch:
            node, other, sims = (np.concatenate(x) for x in zip(*found))
            names, row = np.unique(node, return_inverse=True)
            return pa.RecordBatch.from_arrays([pa.array(names), _near(*nearest(row, other, sims, len(names), DEGREE))], ["node", "near"])

        for group in _runs(batches, "hub", MEETING):
            ids, least = group.column("node").to_numpy(), group.column("least").to_numpy()
            x = _unit(_matrix(group.column("small"), np.int8))
            sims = x @ x.T
            np.fill_diagonal(sims, -2)
            a, b = np.nonzero(sims > least[:, None])
            found.append((ids[a], ids[b], sims[a, b]))
            size += len(a)
            if size > 1 << 20:
                yield merged()
                found, size = [], 0
        if found:
            yield merged()

    least = F.when(F.size("near") < DEGREE, -2.0).otherwise(F.element_at("near", -1)["sim"]).cast("float")
    links = graph.select(F.explode(F.array_append(F.col("near.id"), F.col("node"))).alias("hub"), "node", "small", least.alias("least"))
    return (links.repartition("hub").sortWithinPartitions("hub", F.xxhash64("node", F.lit(turn)))
            .mapInArrow(compare, f"node long, near {NEAR}"))


def neighbour_graph(nodes: DataFrame, rounds: int = 2) -> DataFrame:
    """``node, vector, small, near`` with up to ``DEGREE`` near nodes for each node."""
    n = nodes.count()
    if not n:
        return nodes.select("node", "vector", "small", F.lit(None).cast(NEAR).alias("near"))
    graph = stored(nodes.select("node", "vector", "small").join(keep_nearest(tree_neighbours(nodes, n), DEGREE), "node"))
    # In a table of one cell every node has met every other.
    for turn in range(rounds if n > CELL else 0):
        better = keep_nearest(graph.select("node", "near").unionByName(meet_at_neighbours(graph, turn)), DEGREE)
        graph = stored(graph.drop("near").join(better, "node"))
    return graph


def search_graph(graph: DataFrame, starts: DataFrame, beam: int = 256, width: int = 128, hops: int = 4) -> DataFrame:
    """``node, near``: the ``beam`` nearest nodes that a search from each of ``starts`` finds.

    ``starts`` are rows of ``graph``.  Each hop looks at the neighbours of the
    ``width`` nearest nodes whose neighbours have not been looked at yet.
    """
    blocks = F.lit(ceil(graph.count() / BLOCK) or 1)
    held = graph.select(F.pmod(F.xxhash64("node"), blocks).alias("block"), F.col("node").alias("member"), "vector")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The vectors of a block come before the queries that ask for them.
        block, members, parts, ids, x = None, [], [], None, None
        for batch in batches:
            at, asked, sims = [], [], []
            blocks, member = batch.column("block").to_numpy(), batch.column("member")
            vectors, wanted = batch.column("vector"), batch.column("asked")
            for i in range(len(batch)):
                if blocks[i] != block:
                    block, members, parts, ids = blocks[i], [], [], None
                if member[i].is_valid:
                    members.append(member[i].as_py())
                    parts.append(vectors[i].as_py())
                    continue
                if ids is None:
                    ids, x = np.array(members), np.frombuffer(b"".join(parts), np.float32).reshape(len(members), -1)
                others = np.asarray(wanted[i].values)
                at.append(i)
                asked.append(others)
                sims.append(x[np.searchsorted(ids, others)] @ np.frombuffer(vectors[i].as_py(), np.float32))
            if at:
                sizes = np.cumsum([0, *map(len, asked)])
                yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(at)),
                                                  _near(sizes, np.concatenate(asked), np.concatenate(sims))], ["node", "near"])

    vectors = starts.select("node", "vector")
    state = starts.select("node", "near", F.array("node").alias("done"))
    for _ in range(hops):
        state = stored(state.withColumn("open", F.slice(F.array_except(F.col("near.id"), F.col("done")), 1, width)))
        if state.where(F.size("open") > 0).isEmpty():
            break
        asked = (state.select("node", F.explode("open").alias("at"))
                 .join(graph.select(F.col("node").alias("at"), F.col("near.id").alias("next")), "at")
                 .select("node", F.explode("next").alias("other"))
                 .where("other <> node").groupBy("node", F.pmod(F.xxhash64("other"), blocks).alias("block"))
                 .agg(F.collect_set("other").alias("asked")).join(vectors, "node"))
        found = (asked.unionByName(held, allowMissingColumns=True).repartition("block")
                 .sortWithinPartitions("block", F.col("member").asc_nulls_last()).mapInArrow(score, f"node long, near {NEAR}"))
        better = keep_nearest(state.select("node", "near").unionByName(found), beam)
        state = state.select("node", F.concat("done", "open").alias("done")).join(better, "node")
    return state.select("node", "near")


def find_neighbours(vectors: DataFrame, is_query: Column, most: int = 5, spare: int = 32) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``most`` nearest other rows found for each row that ``is_query`` selects.

    ``vectors`` has ``vec_id`` and the array ``embedding``.  ``score`` is the
    cosine; equal scores are ranked by ``vec_id``.  Rows with a null
    ``vec_id`` and vectors that are null, zero or hold a null or non-finite
    component take no part.  Repeated rows count once.  The ``spare`` nearest
    nodes found are scored exactly.
    """
    usable = usable_vectors(vectors)
    nodes = vector_nodes(usable)
    graph = neighbour_graph(nodes)
    members = usable.select("vec_id", "key").join(nodes.select("key", "node"), "key").select("vec_id", "node").distinct()
    queries = stored(members.where(is_query).withColumnRenamed("vec_id", "query_id"))
    near = search_graph(graph, graph.join(queries, "node", "left_semi"))
    pairs = near.select("node", F.explode(F.array_prepend(F.slice(F.col("near.id"), 1, spare), F.col("node"))).alias("other"))

    def dot(a: str, b: str) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)

    given = nodes.select("node", F.col("embedding").alias("x"))
    cosine = dot("x", "y") / F.sqrt(dot("x", "x")) / F.sqrt(dot("y", "y"))
    scored = (pairs.join(given, "node").join(given.toDF("other", "y"), "other")
              .select("node", "other", cosine.alias("score")))
    # Of many equal vectors only the first can be among the nearest; one of them may be the query itself.
    first = (members.withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy("vec_id")))
             .where(F.col("place") <= most + 1).select(F.col("node").alias("other"), "vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (queries.join(stored(scored), "node").join(first, "other").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("query_id", "rank", "vec_id", "score"))
