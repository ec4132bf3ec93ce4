"""Join documents whose sets of 5-word shingles have a Jaccard similarity of 0.8 or more.

Documents with the same words in the same order form one class and are
compared once.  Classes that agree on a band of MinHash values meet in a bucket.
There each pair's MinHash values are compared step by step; the pair is dropped
once the posterior probability that it reaches the threshold falls below a
tolerance, and the pairs that remain are verified on their exact shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.components import connected_components
from presswork.llm.tables import numbered, stored
from presswork.llm.words import mix, shingles, split_words, text_slices

BANDS, ROWS = 24, 5
#: MinHash values compared in each step.
STEP = 24
#: Classes of a bucket compared in one task; larger buckets are cut into blocks of this size.
BLOCK = 256


def class_keys(words) -> np.ndarray:
    """128-bit digest of each document's word sequence, as two columns."""
    place = (np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))).astype(np.uint64)
    parts = [mix(words.hashes + mix(place + np.uint64(seed))) for seed in (1 << 40, 1 << 41)]
    totals = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(p, dtype=np.uint64)]) for p in parts]
    return np.stack([t[words.first[1:]] - t[words.first[:-1]] for t in totals], 1)


def min_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """16 bits of ``BANDS * ROWS`` MinHash values per document; every document needs a shingle."""
    seeds = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.empty((len(first) - 1, len(seeds)), np.uint16)
    for i, seed in enumerate(seeds):
        least = np.minimum.reduceat((hashes ^ (seed >> np.uint64(7))) * seed, first[:-1])
        out[:, i] = mix(least) >> np.uint64(48)
    return out


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """For each number of values compared, the fewest matches that keep a pair.

    With a uniform prior, ``m`` matches of ``n`` give the similarity a
    Beta(m + 1, n - m + 1) distribution, whose tail is a binomial sum.
    """
    def tail(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * threshold**k * (1 - threshold)**(n + 1 - k) for k in range(m + 1))
    return {n: next(m for m in range(n + 1) if tail(m, n) >= tolerance) for n in range(STEP, BANDS * ROWS + 1, STEP)}


def _blobs(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def sign_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, key, signature``: class and MinHash values of each document; null without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                words = split_words(data, offsets)
                hashes, first = shingles(words)
                some = np.flatnonzero(np.diff(first))
                place = np.full(len(rows), -1)
                place[some] = np.arange(len(some))
                place = pa.array(place, mask=place < 0)
                signatures = min_hashes(hashes, np.append(first[some], len(hashes))) if len(some) else np.zeros((0, 1))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), _blobs(class_keys(words)[some]).take(place), _blobs(signatures).take(place)],
                    ["doc_id", "key", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, key binary, signature binary")


def meeting_cells(classes: DataFrame) -> DataFrame:
    """Where classes (``key, signature``) are compared: ``bucket, band, i, j, key, block``.

    Buckets of several bands with the same members are one, named by the first
    of these bands.  A bucket of many classes is cut into blocks, and each pair of blocks
    is a cell of its own.
    """
    bands = classes.select("key", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda b: F.xxhash64(F.substring("signature", b * (2 * ROWS) + 1, F.lit(2 * ROWS))))).alias("band", "value"))
    buckets = (bands.groupBy("band", "value")
               .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("key")).alias("x"),
                    F.bit_xor(F.xxhash64("key", F.lit(1))).alias("y")).where("n > 1"))
    members = (bands.join(buckets, ["band", "value"])
               .groupBy("key", "n", "x", "y").agg(F.min("band").alias("band")))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    return (members.withColumn("block", F.pmod(F.xxhash64("key", F.lit(2)), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select(F.struct("x", "y", "n").alias("bucket"), "band", F.least("block", "other").alias("i"),
                    F.greatest("block", "other").alias("j"), "key", "block"))


def compare_cell(table: pa.Table, threshold: float, needed: dict[int, int]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Keys of a cell's classes, the copies that each links to, and the smallest member of each one's group."""
    texts = table.combine_chunks().to_batches()[0]
    parts = []
    for rows, data, offsets in text_slices(texts):
        words = split_words(data, offsets)
        parts.append((class_keys(words), *shingles(words)))
    found = np.concatenate([p[0] for p in parts])
    expected = table.column("key").to_pylist()
    # Rows with the same doc_id bring texts of other classes, or one text twice.
    first_of = {k: i for i, k in reversed(list(enumerate(expected))) if k == found[i].tobytes()}
    rows = np.array(sorted(first_of.values(), key=lambda i: expected[i]), np.int64)
    keys = [expected[i] for i in rows]
    n = len(rows)
    links, group = np.zeros(n, np.int64), np.arange(n)
    if n < 2:
        return keys, links, group
    sets = [np.unique(h[a:b]) for _, h, first in parts for a, b in zip(first[:-1], first[1:])]
    sets = [sets[i] for i in rows]
    sizes = np.array([len(s) for s in sets])
    values = np.frombuffer(b"".join(table.column("signature").take(pa.array(rows)).to_pylist()), np.uint16).reshape(n, -1)
    copies, block = (table.column(c).to_numpy()[rows] for c in ("copies", "block"))
    band, apart = table.column("band")[0].as_py(), table.column("i")[0].as_py() != table.column("j")[0].as_py()
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    at = np.concatenate([[0], np.cumsum(sizes)])
    mark = np.zeros(len(ids), bool)
    for a in range(n - 1):
        rest = np.arange(a + 1, n)
        if apart:
            rest = rest[block[rest] != block[a]]
        # A pair belongs to the bucket of the first band that it shares.
        same = values[rest, :(band + 1) * ROWS] == values[a, :(band + 1) * ROWS]
        rest = rest[~same.reshape(len(rest), band + 1, ROWS).all(2)[:, :band].any(1)]
        matches = np.zeros(len(rest), np.int64)
        for end, least in needed.items():
            matches += (values[rest, end - STEP:end] == values[a, end - STEP:end]).sum(1)
            rest, matches = rest[matches >= least], matches[matches >= least]
        if not len(rest):
            continue
        own = ids[at[a]:at[a + 1]]
        mark[own] = True
        shared = np.add.reduceat(mark[np.concatenate([ids[at[b]:at[b + 1]] for b in rest])],
                                 np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
        mark[own] = False
        linked = rest[shared >= threshold * (sizes[a] + sizes[rest] - shared) - 1e-9]
        links[a] += copies[linked].sum()
        links[linked] += copies[a]
        if len(linked):
            merged = np.unique(group[np.append(linked, a)])
            group[np.isin(group, merged)] = merged[0]
    return keys, links, group


def join_similar(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-5) -> DataFrame:
    """``doc_id, class_id, n_links`` for each row of ``docs`` (``doc_id, text``).

    ``n_links`` counts the other rows with a similarity of at least
    ``threshold``, and ``class_id`` is the smallest ``doc_id`` that a chain of
    such links reaches.  Letters A-Z count as lower case.  Texts of fewer than
    five words have one shingle.  Null texts and texts without words link to
    nothing and are classes of their own.
    """
    signed = stored(sign_documents(docs))
    classes = stored(signed.where("key is not null").groupBy("key", "signature")
                     .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    cells = meeting_cells(classes.select("key", "signature"))
    texts = docs.select(F.col("doc_id").alias("_id"), "text")
    full = (cells.join(classes, "key")
            .join(texts, F.col("first_id").eqNullSafe(F.col("_id"))).drop("_id", "first_id"))
    needed = least_matches(threshold, tolerance)

    def compare(table: pa.Table) -> pa.Table:
        keys, links, group = compare_cell(table, threshold, needed)
        some = np.flatnonzero(links)
        return pa.table({"key": pa.array([keys[i] for i in some], pa.binary()), "links": pa.array(links[some], pa.int64()),
                         "root": pa.array([keys[group[i]] for i in some], pa.binary())})

    found = stored(full.groupBy("bucket", "i", "j").applyInArrow(compare, "key binary, links long, root binary"))
    roots = connected_components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    totals = found.groupBy("key").agg(F.sum("links").alias("links"))
    grouped = (classes.select("key", "first_id", "copies").join(totals, "key", "left")
               .join(roots.withColumnRenamed("node", "key"), "key", "left")
               .withColumn("root", F.coalesce("root", "key")))
    least = grouped.groupBy("root").agg(F.min("first_id").alias("class_id"))
    facts = (grouped.join(least, "root")
             .select("key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (signed.select("doc_id", "key").join(facts, "key", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of similar ones: that with the smallest ``doc_id``.

    Rows are told apart by a number of their own, since a ``doc_id`` may be
    repeated or null.  A null one is kept only where no other row has an id.
    """
    rows = numbered(docs)
    order = F.struct(F.isnull("row.doc_id").alias("unnamed"), F.col("row.doc_id").alias("id"), "number")
    gone = stored(join_similar(rows.select(order.alias("doc_id"), "row.text")).where("class_id < doc_id")
                  .select("doc_id.number"))
    return rows.join(gone, "number", "left_anti").select("row.*")
