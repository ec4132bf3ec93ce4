"""Bring together parts of different texts that hold the same anchor, and their findings back.

An anchor is a hash that any two like parts choose alike.  Texts stand in for
their documents by a key of their content, so equal texts share all findings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.llm.tables import stored


def text_key(text: Column) -> Column:
    """Two hashes that stand for a text; equal texts are treated alike."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(7), text).alias("b"))


def recurring(found: DataFrame) -> DataFrame:
    """``key, anchors``: the anchors of each text that occur more than once in all.

    ``found`` has ``key`` and the arrays ``anchors`` and ``twice``; the latter
    tells which anchors stand for two occurrences by themselves.
    """
    anchors = stored(found.select("key", F.explode(F.arrays_zip("anchors", "twice")).alias("x"))
                     .groupBy("key", F.col("x.anchors").alias("anchor"))
                     .agg(F.sum(F.when(F.col("x.twice"), 2).otherwise(1)).alias("n")))
    again = anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")
    return anchors.join(again, "anchor").groupBy("key").agg(F.collect_list("anchor").alias("anchors"))


def spans_by_text(fragments: DataFrame, found: DataFrame) -> DataFrame:
    """``key, spans``: spans in fragments (``id, spans``), moved to their places in the texts and merged.

    ``fragments`` has one row ``key, start, id`` for each place of a fragment in a text.
    """
    spans = (fragments.select("key", "start", "id").join(found, "id")
             .select("key", F.transform("spans", lambda s: F.struct(
                 (s["first"] + F.col("start")).alias("first"), (s["last"] + F.col("start")).alias("last"))).alias("spans"))
             .groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    return spans.mapInArrow(merge_spans, spans.schema)


def merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and touching ranges of each row's ``spans`` as one, in order."""
    for batch in batches:
        spans = batch.column("spans")
        flat = spans.flatten()
        row = np.repeat(np.arange(len(batch)), spans.value_lengths().to_numpy(zero_copy_only=False))
        first, last = (np.asarray(flat.field(c)) for c in ("first", "last"))
        # Rows are laid out one after another, so that one pass merges them all.
        apart = int(last.max(initial=0)) + 2
        order = np.lexsort((first, row))
        row, first, last = row[order], (first + row * apart)[order], (last + row * apart)[order]
        reach = np.maximum.accumulate(last)
        new = np.flatnonzero(np.concatenate([[True], first[1:] > reach[:-1]])[:len(row)])
        end = reach[np.append(new[1:], len(row)) - 1] if len(new) else reach
        at = np.searchsorted(row[new], np.arange(len(batch) + 1)).astype(np.int32)
        merged = pa.StructArray.from_arrays([pa.array(x - row[new] * apart) for x in (first[new], end)], ["first", "last"])
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(pa.array(at), merged)], ["key", "spans"])
