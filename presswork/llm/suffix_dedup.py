"""Remove byte strings that occur more than once in a corpus, by blockwise suffix sorting.

Equal strings of ``LENGTH`` bytes choose the same anchor: the ``GRAM``-byte
piece with the smallest hash in them.  So starts with the same anchor form a
bucket, no string can recur outside its own, and starts whose anchor is unique
drop out before any text is moved.  A stretch of starts travels as one fragment of text,
and equal fragments are counted before they are shuffled.

The fragments are sorted in blocks of limited size.  Suffixes are sorted by
their first bytes only, and long ties are resolved by ranks computed once per block for
the positions of a difference cover: any two suffixes have a common distance at
which both meet a ranked position.

A passage with ever different surroundings gives its anchors more different
fragments than a block holds.  Their strings are counted one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.anchors import merge_spans, recurring, spans_by_text, text_key
from presswork.llm.tables import stored
from presswork.llm.words import mix, powers, text_slices

#: Length of a string that may not recur.
LENGTH = 200
#: Length of anchors.
GRAM = 64
#: Starts that travel together at most.
STRETCH = 512
#: Every difference modulo ``PERIOD`` is one of two members of ``COVER``.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
#: Bytes read as the beginning and the end of a string; at least ``PERIOD``.
EDGE = 32
#: Text sorted at once.
BLOCK_BYTES = 1 << 20
#: Text anchored at once; small enough for the arrays to stay in cache.
SLICE = 256 << 10


def anchored_stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, first start, number of starts, anchor and whether it recurs inside, of each stretch."""
    n = len(data) - LENGTH + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, bool))
    power, inverse = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=total[1:])
    grams = mix((total[GRAM:] - total[:-GRAM]) * inverse[:-GRAM])
    # The upper half orders anchors and the lower half is their place, so ties go to the first.
    places = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    width = LENGTH - GRAM + 1
    blocks = np.full(-(-len(places) // width) * width, np.iinfo(np.uint64).max)
    blocks[:len(places)] = places
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    place = (np.minimum(back[:n], ahead[width - 1:width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    start = np.arange(int(sizes.sum())) + np.repeat(offsets[:-1] - np.cumsum(sizes) + sizes, sizes)
    if not len(start):
        return anchored_stretches(data[:0], offsets[:1])
    place = place[start]
    anchor = grams[place]
    turn = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)])
    since = np.arange(len(start)) - np.maximum.accumulate(np.where(turn, np.arange(len(start)), 0))
    first = np.flatnonzero(since % STRETCH == 0)
    last = np.append(first[1:], len(start)) - 1
    return (np.searchsorted(offsets, start[first], "right") - 1, start[first], last - first + 1, anchor[first],
            place[first] != place[last])


def recurring_starts(data: np.ndarray, offsets: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Whether the ``LENGTH`` bytes from each start of the fragments occur again.

    ``many`` marks fragments that occur more than once.  The result has one
    value per start, fragment by fragment.
    """
    sizes = np.diff(offsets) - LENGTH + 1
    start = np.arange(int(sizes.sum())) + np.repeat(offsets[:-1] - np.cumsum(sizes) + sizes, sizes)
    again = np.repeat(many, sizes)
    # Ranks of the covered positions by the bytes between both edges of a string.
    middle = LENGTH - PERIOD
    covered = np.flatnonzero(np.isin(np.arange(len(data) - middle + 1) % PERIOD, COVER))
    strings = np.ascontiguousarray(sliding_window_view(data, middle)[covered]).view(f"S{middle}").ravel()
    rank = np.zeros(len(data), np.int64)
    rank[covered] = np.unique(strings, return_inverse=True)[1]
    # Sort by the first and the last bytes, eight at a time.
    eight = np.ndarray(len(data) - 7, ">u8", data.tobytes(), strides=(1,)).astype(np.uint64)
    keys = [eight[start + at] for at in (*range(0, EDGE, 8), *range(LENGTH - EDGE, LENGTH, 8))]
    order = np.lexsort(keys[::-1])
    new = np.concatenate([[True], np.any([k[order[1:]] != k[order[:-1]] for k in keys], 0)])
    tie = np.cumsum(new)
    open_ties = np.bincount(tie)[tie] > 1
    order, tie = order[open_ties], tie[open_ties]
    # Equal strings agree in rank at every distance at which both are covered, and there is one.
    for distance in range(PERIOD):
        here = np.isin((start[order] + distance) % PERIOD, COVER)
        which, key = order[here], tie[here] * (len(covered) + 1) + rank[start[order[here]] + distance]
        _, group, size = np.unique(key, return_inverse=True, return_counts=True)
        again[which[size[group] > 1]] = True
    return again


def recurring_anchors(texts: DataFrame) -> DataFrame:
    """``key, anchors``: the anchors of each text that occur more than once in the corpus."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, most=SLICE):
                document, _, _, anchor, twice = anchored_stretches(data, offsets)
                at = np.searchsorted(document, np.arange(len(rows) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(at), pa.array(x)) for x in (anchor.view(np.int64), twice)]
                yield pa.RecordBatch.from_arrays([rows.column("key"), *lists], ["key", "anchors", "twice"])

    return recurring(texts.mapInArrow(find, "key struct<a:long,b:long>, anchors array<long>, twice array<boolean>"))


def cut_fragments(texts: DataFrame) -> DataFrame:
    """Each stretch whose anchor is in the row's ``anchors``: ``key, start, anchor, fragment, twice``.

    ``twice`` tells that the anchor occurs more than once in the fragment.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, most=SLICE):
                document, start, size, anchor, twice = anchored_stretches(data, offsets)
                wanted = rows.column("anchors")
                flat = np.asarray(wanted.flatten()).astype(np.int64)
                owner = np.repeat(np.arange(len(rows)), wanted.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                pair = [mix(a.view(np.uint64) + mix(d.astype(np.uint64))) for a, d in ((anchor, document), (flat, owner))]
                kept = np.flatnonzero(np.isin(*pair))
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays([
                    rows.column("key").take(pa.array(document[kept])),
                    pa.array(start[kept] - offsets[document[kept]], pa.int64()), pa.array(anchor[kept].view(np.int64)),
                    pa.array([raw[s:s + n + LENGTH - 1] for s, n in zip(start[kept].tolist(), size[kept].tolist())],
                             pa.binary()), pa.array(twice[kept])], ["key", "start", "anchor", "fragment", "twice"])

    return texts.mapInArrow(cut, "key struct<a:long,b:long>, start long, anchor long, fragment binary, twice boolean")


def sort_fragments(table: pa.Table) -> pa.Table:
    """``id, spans`` of the fragments with recurring strings: spans of bytes to remove."""
    table = table.sort_by("anchor").combine_chunks()
    fragments = table.column("fragment").to_pylist()
    many = table.column("n").to_numpy() > 1
    anchor = table.column("anchor").to_numpy()
    twice = table.column("twice").to_pylist()
    edges = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1], [True]]))
    out_rows, out_spans = [], []

    def finish(rows: list[int]) -> None:
        if not rows:
            return
        sizes = np.array([len(fragments[i]) for i in rows])
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        again = recurring_starts(np.frombuffer(b"".join(fragments[i] for i in rows), np.uint8), offsets, many[rows])
        at = 0
        for i, n in zip(rows, (sizes - LENGTH + 1).tolist()):
            own = np.concatenate([[False], again[at:at + n], [False]]).astype(np.int8)
            at += n
            turns = np.flatnonzero(np.diff(own)).reshape(-1, 2)
            if len(turns):
                out_rows.append(i)
                out_spans.append([{"first": a, "last": b + LENGTH - 1} for a, b in turns.tolist()])

    block, size = [], 0
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b == a + 1:  # one fragment is a bucket in order: all its strings recur with it, or none does
            if many[a]:
                out_rows.append(a)
                out_spans.append([{"first": 0, "last": len(fragments[a])}])
            if many[a] or not twice[a]:
                continue
        block += range(a, b)
        size += sum(len(fragments[i]) for i in range(a, b))
        if size > BLOCK_BYTES:
            finish(block)
            block, size = [], 0
    finish(block)
    spans = pa.array(out_spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))
    return pa.table({"id": table.column("id").take(pa.array(out_rows, pa.int64())), "spans": spans})


def crowded_anchors(fragments: DataFrame) -> DataFrame:
    """``anchor``: those whose different fragments are too much text to be sorted at once."""
    return (fragments.groupBy("anchor", "id").agg(F.first(F.octet_length("fragment")).alias("size"))
            .groupBy("anchor").agg(F.sum("size").alias("size")).where(F.col("size") > BLOCK_BYTES).select("anchor"))


def count_strings(counted: DataFrame) -> DataFrame:
    """``id, spans`` as from ``sort_fragments``, with a row for every string instead of a sort per anchor.

    Strings are told apart by their keys, as fragments are.  Equal ones are
    counted before they are shuffled, so a string may be in any number of fragments.
    """
    keys = F.transform(F.sequence(F.lit(0), F.octet_length("fragment") - LENGTH),
                       lambda at: text_key(F.substring("fragment", at + 1, F.lit(LENGTH))))
    strings = counted.select("id", "n", F.posexplode(keys).alias("first", "string"))
    again = strings.groupBy("string").agg(F.sum("n").alias("n")).where("n > 1").select("string")
    span = F.struct(F.col("first").cast("long").alias("first"), (F.col("first") + LENGTH).cast("long").alias("last"))
    spans = strings.join(again, "string").groupBy(F.col("id").alias("key")).agg(F.collect_list(span).alias("spans"))
    return spans.mapInArrow(merge_spans, spans.schema).withColumnRenamed("key", "id")


def find_repeats(texts: DataFrame) -> DataFrame:
    """``key, spans`` of the texts (``key, text``) that hold recurring strings."""
    wanted = recurring_anchors(texts)
    fragments = stored(cut_fragments(texts.join(wanted, "key"))
                       .withColumn("id", text_key(F.col("fragment"))))
    counted = fragments.groupBy("anchor", "id", "fragment").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice"))
    crowded = stored(crowded_anchors(fragments))
    size = fragments.agg(F.sum(F.octet_length("fragment"))).first()[0] or 0
    parts = F.pmod(F.xxhash64("anchor"), F.lit(1 + size // (8 * BLOCK_BYTES)))
    found = (counted.join(crowded, "anchor", "left_anti").groupBy(parts.alias("part"))
             .applyInArrow(sort_fragments, "id struct<a:long,b:long>, spans array<struct<first:long,last:long>>"))
    if not crowded.isEmpty():
        found = found.unionByName(count_strings(counted.join(crowded, "anchor", "left_semi")))
    # Equal texts repeat the places of their fragments.
    return spans_by_text(fragments.select("key", "start", "id").distinct(), found)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_spans, kept`` for each row of ``docs`` (``doc_id, text``).

    ``kept`` is what is left of the text's UTF-8 bytes without every string of
    ``LENGTH`` bytes that also starts anywhere else, be it in the same text.
    No copy stays.  Null texts are empty, and repeated rows are copies too.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), text_key(text).alias("key"))
    repeats = stored(find_repeats(rows.select("key", "text")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                kept, n_spans = [], []
                for spans, a, b in zip(part.column("spans").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                    edge = np.zeros(b - a + 1, np.int64)
                    for s in spans or ():
                        edge[s["first"]] += 1
                        edge[s["last"]] -= 1
                    gone = np.cumsum(edge[:-1]) > 0
                    kept.append(data[a:b][~gone].tobytes())
                    n_spans.append(int(np.count_nonzero(gone & ~np.concatenate([[False], gone[:-1]])[:b - a])))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(offsets), pa.int64()), pa.array(n_spans, pa.int64()),
                     pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (rows.join(repeats, "key", "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_spans long, kept binary"))


