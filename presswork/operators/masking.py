"""Masking of person names in story text.

Every story is lower-cased and scanned left to right; where one or more
gazetteer names match literally at the current position the longest one is
replaced by a marker word and the scan continues after it.  Names match
inside words and their punctuation is literal.

The name list is sent to all tasks.  A table of its names' first bytes rules
out nearly every place of a text in a few array operations, and only the
rest are looked up, so a story takes as long with a million names as with a
thousand, and masking needs no join and no shuffle.  A list too
large to be sent is searched by a join instead, with the same result
(:mod:`presswork.operators.name_search`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators.name_search import replace_names

#: The marker word that replaces a person name.
MARKER = "bollywood"
#: Size bound of a name list sent to all tasks (names, characters).
MAX_NAMES = 1_000_000
MAX_NAME_CHARS = 32_000_000
#: First bytes of a name by which places are chosen, and bytes of text looked at together.
HEAD = 8
SLICE = 1 << 18


class NameTable:
    """Names as UTF-8 bytes, found by their first ``HEAD`` bytes, or by all of a shorter one."""

    def __init__(self, names: list[str]):
        self.names = {n.encode() for n in names if n}
        lengths: dict[bytes, set[int]] = {}
        for name in self.names:
            lengths.setdefault(name[:HEAD], set()).add(len(name))
        shared: dict[tuple, tuple] = {}
        self.lengths = {head: shared.setdefault(t, t) for head, n in lengths.items() for t in [tuple(sorted(n, reverse=True))]}
        self.power = max(16, (16 * len(self.lengths)).bit_length())
        self.heads = {}
        for size in sorted({len(head) for head in self.lengths}, reverse=True):
            known = b"".join(head.ljust(8, b"\0") for head in self.lengths if len(head) == size)
            self.heads[size] = np.zeros(1 << self.power, bool)
            self.heads[size][self._slots(np.frombuffer(known, "<u8"), size)] = True

    def _slots(self, starts: np.ndarray, size: int) -> np.ndarray:
        # The shift drops all but the first bytes, which come last in a little-endian number.
        return ((starts << np.uint64(64 - 8 * size)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.power)

    def places(self, data: bytes) -> np.ndarray:
        """Places of ``data`` where a name may begin; ``data`` ends with ``HEAD`` bytes of padding."""
        found = [np.zeros(0, np.int64)]
        for at in range(0, len(data) - HEAD, SLICE):
            starts = np.ndarray(min(SLICE, len(data) - HEAD - at), "<u8", data, at, (1,)).copy()
            some = np.zeros(len(starts), bool)
            for size, known in self.heads.items():
                some |= known[self._slots(starts, size)]
            found.append(at + np.flatnonzero(some))
        return np.concatenate(found)

    def replace(self, texts: pa.Array, marker: bytes) -> pa.Array:
        """``texts``, none of them null, with every leftmost-longest name replaced by ``marker``."""
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        text = texts.buffers()[2]
        data = (text[offsets[0]:offsets[-1]].to_pybytes() if text else b"") + bytes(HEAD)
        offsets -= offsets[0]
        places = self.places(data)
        rows = np.searchsorted(offsets, places, "right") - 1
        pieces, owners, saved, end = [], [], [], 0
        for place, row, stop in zip(places.tolist(), rows.tolist(), offsets[rows + 1].tolist()):
            if place < end:
                continue
            length = self._longest(data, place, stop)
            if length:
                pieces += [data[end:place], marker]
                owners.append(row)
                saved.append(length - len(marker))
                end = place + length
        pieces.append(data[end:-HEAD])
        less = np.bincount(np.array(owners, np.int64), np.array(saved), len(texts)).astype(np.int64)
        ends = offsets - np.concatenate([[0], np.cumsum(less)])
        return pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(b"".join(pieces)))

    def _longest(self, data: bytes, place: int, stop: int) -> int:
        for size in self.heads:
            for length in self.lengths.get(data[place:place + size], ()):
                if place + length <= stop and data[place:place + length] in self.names:
                    return length
        return 0


def collect_names(gazetteer: DataFrame, column: str = "name") -> list[str] | None:
    """Bring a name list to the driver; None if it is too large to be sent to all tasks.

    One job: at most ``MAX_NAMES + 1`` names are fetched.
    """
    names = gazetteer.select(column).where(F.col(column).isNotNull()).limit(MAX_NAMES + 1).toArrow().column(0).to_pylist()
    return names if len(names) <= MAX_NAMES and sum(map(len, names)) <= MAX_NAME_CHARS else None


def mask_column(text: Column, names: list[str], marker: str = MARKER) -> Column:
    """Lower-cased ``text`` with every leftmost-longest name replaced by ``marker``."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    table = NameTable(names)
    if not table.names:
        return lowered
    sent = SparkSession.active().sparkContext.broadcast(table)

    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        return sent.value.replace(texts, marker.encode())

    return replaced(lowered)


class NameMask:
    """Masks the names of a gazetteer, which may be of any size, in the text of stories."""

    def __init__(self, gazetteer: DataFrame, marker: str = MARKER):
        self.gazetteer, self.marker = gazetteer, marker
        self.names = collect_names(gazetteer)

    def apply(self, stories: DataFrame, text_col: str = "story", key: str = "story_id") -> DataFrame:
        """``stories`` with lower-cased, masked text; ``key`` must tell them apart."""
        if self.names is not None:
            return stories.withColumn(text_col, mask_column(F.col(text_col), self.names, self.marker))
        lowered = stories.withColumn(text_col, F.lower(F.coalesce(F.col(text_col), F.lit(""))))
        return replace_names(lowered, self.gazetteer, self.marker, text_col, key)
