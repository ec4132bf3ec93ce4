"""Find the names of a list of any size in story text, by a join.

Every substring as long as some name is a candidate.  A table of bits, set for
hashes of the names, rules nearly all of them out while the text is read; it has
a largest size, beyond which it only lets more candidates through.  Those that
remain are joined with the names themselves, so what is found is exact, and each
story keeps the longest name at the leftmost place, then goes on behind it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest size of the table of bits, as a power of two (8 MB).
MOST_BITS = 26
#: Names of this length or more are looked up only where their first characters fit.
HEAD = 4
#: Characters of text worked on at once; a longer story is taken alone.
SLICE_CHARS = 1 << 19

_BASE = 0x9E3779B97F4A7C15


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    steps = np.full((2, n), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


class Characters:
    """Strings one after another, with a hash for any part of them."""

    def __init__(self, strings: list[str]):
        codes = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.at = np.cumsum([0, *map(len, strings)])
        power, self.inverse = _powers(len(codes) + 1)
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * power[:-1], dtype=np.uint64)])

    def bits(self, start: np.ndarray, length: np.ndarray | int, kind: int, power: int) -> np.ndarray:
        """Place in a table of ``2**power`` bits for the parts of ``length`` from ``start`` on."""
        x = (self.total[start + length] - self.total[start]) * self.inverse[start] + np.uint64(kind)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        return ((x ^ (x >> np.uint64(32))) * np.uint64(_BASE)) >> np.uint64(64 - power)


def name_bits(names: DataFrame, power: int) -> np.ndarray:
    """The table of bits of ``names``: one for each name, one for its first characters."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chars = Characters(batch.column("name").to_pylist())
            start, length = chars.at[:-1], np.diff(chars.at)
            long = length >= HEAD
            bits = np.concatenate([chars.bits(start, length, 0, power), chars.bits(start[long], HEAD, 1, power)])
            yield pa.RecordBatch.from_arrays([pa.array((bits >> np.uint64(6)).astype(np.int64)), pa.array((bits & np.uint64(63)).astype(np.int32))],
                                             ["word", "bit"])

    # Bits are gathered in words of 64, so the driver gets at most 2 ** (power - 6) rows.
    words = names.select("name").mapInArrow(place, "word long, bit int").groupBy("word").agg(
        F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    table = np.zeros(1 << power - 6, np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return np.unpackbits(table.view(np.uint8), bitorder="little").view(bool)


def find_names(stories: DataFrame, names: DataFrame, text_col: str = "story", key: str = "story_id") -> DataFrame:
    """``key, found``: the names in each story that has any, leftmost first, of the longest at each place.

    ``found`` holds ``start`` (characters before it), ``name``, and ``around``,
    the characters next to it.  ``names`` has a column ``name``; it and the
    text must be in lower case.  ``key`` tells stories apart.
    """
    names = names.select("name").where(F.length("name") > 0)
    n, lengths = names.agg(F.count(F.lit(1)), F.sort_array(F.collect_set(F.length("name")))).first()
    power = min(MOST_BITS, max(16, (16 * n).bit_length()))
    table = stories.sparkSession.sparkContext.broadcast(np.packbits(name_bits(names, power)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(table.value).view(bool)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            ends, first = np.cumsum(list(map(len, texts))), 0
            while first < len(texts):
                before = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + SLICE_CHARS, "right")))
                part = texts[first:last]
                chars = Characters(part)
                end = np.repeat(chars.at[1:], np.diff(chars.at))
                places = np.arange(len(end))
                heads = places[places + HEAD <= end]
                heads = heads[known[chars.bits(heads, HEAD, 1, power)]]
                found = []
                for length in lengths:
                    at = heads if length >= HEAD else places
                    at = at[at + length <= end[at]]
                    at = at[known[chars.bits(at, length, 0, power)]]
                    found.append(np.stack([at, np.full(len(at), length)]))
                at, length = np.concatenate(found, 1) if found else np.zeros((2, 0), int)
                row = np.searchsorted(chars.at, at, "right") - 1
                start = at - chars.at[row]
                spans = list(zip(row.tolist(), start.tolist(), (start + length).tolist()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).take(pa.array(first + row)), pa.array(start.astype(np.int32)),
                     pa.array([part[r][a:b] for r, a, b in spans], pa.string()),
                     pa.array([part[r][max(0, a - 1):a] + part[r][b:b + 1] for r, a, b in spans], pa.string())],
                    [key, "start", "name", "around"])
                first = last

    kind = stories.schema[key].dataType.simpleString()
    places = (stories.select(key, F.col(text_col).alias("text")).where(F.length("text") > 0)
              .mapInArrow(search, f"{key} {kind}, start int, name string, around string"))
    exact = places.join(names.distinct(), "name", "left_semi")
    item = F.struct("start", (-F.length("name")).alias("less"), "name", "around")
    none = F.filter(F.array_sort(F.collect_list(item)), lambda x: F.lit(False))
    chosen = F.aggregate(F.array_sort(F.collect_list(item)), F.struct(F.lit(0).alias("end"), none.alias("kept")),
                         lambda s, x: F.when(x["start"] < s["end"], s).otherwise(F.struct(
                             (x["start"] - x["less"]).alias("end"), F.concat(s["kept"], F.array(x)).alias("kept"))))
    return exact.groupBy(key).agg(chosen["kept"].alias("found"))


def replace_names(stories: DataFrame, names: DataFrame, marker: str, text_col: str = "story", key: str = "story_id") -> DataFrame:
    """``stories`` with each name that :func:`find_names` finds replaced by ``marker``."""
    found = find_names(stories, names, text_col, key).withColumnRenamed(key, "_key")

    def end(x):
        return x["start"] - x["less"]

    text, spans = F.col(text_col), F.col("found")
    before = F.transform(spans, lambda x, i: F.when(i == 0, 0).otherwise(end(F.get(spans, i - 1))))
    pieces = F.zip_with(spans, before, lambda x, at: F.concat(F.substring(text, at + 1, x["start"] - at), F.lit(marker)))
    rest = F.substring(text, end(F.element_at(spans, -1)) + 1, F.length(text))
    masked = F.when(spans.isNull(), text).otherwise(F.concat(F.array_join(pieces, ""), rest))
    return (stories.join(found, F.col(key) == F.col("_key"), "left")
            .select(*[masked.alias(c) if c == text_col else stories[c] for c in stories.columns]))
