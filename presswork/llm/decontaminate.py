"""Find passages of benchmark items in documents with an FM-index per shard of text.

Each slice of the documents is indexed by words: a suffix array gives the
Burrows-Wheeler transform, a wavelet matrix ranks its symbols, and backward
search finds every benchmark window at once.  Occurrences are located by
walking back to sampled suffix positions, and their spans are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.llm.words import SLICE_BYTES, Words, per_document, split_words, text_slices

#: Consecutive words that make a window.
WINDOW = 13
#: Bytes of benchmark text searched for in one pass; larger benchmarks take several passes.
BLOCK_BYTES = 16 << 20
#: Distance of sampled suffix positions.
SAMPLE = 8


class Windows:
    """Distinct word windows of benchmark items, over a vocabulary of word hashes."""

    def __init__(self, items: list[tuple[str, str]], width: int = WINDOW):
        self.items = sorted({i for i, _ in items})
        place = {x: n for n, x in enumerate(self.items)}
        texts = pa.RecordBatch.from_pydict({"text": pa.array([t for _, t in items], pa.string())})
        found: dict[bytes, set[int]] = {}
        at, hashes = 0, []
        for part, data, offsets in text_slices(texts):
            words = split_words(data, offsets)
            for i in range(len(part)):
                own = words.hashes[words.first[i]:words.first[i + 1]]
                hashes.append(own)
                for j in range(max(len(own) - width + 1, min(1, len(own)))):
                    found.setdefault(own[j:j + width].tobytes(), set()).add(place[items[at + i][0]])
            at += len(part)
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        #: ``(windows of one length as symbols, item ranges, items)``; symbols count from 1.
        self.groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for n in sorted({len(k) // 8 for k in found}):
            keys = [k for k in found if len(k) == 8 * n]
            symbols = np.searchsorted(self.vocabulary, np.frombuffer(b"".join(keys), np.uint64)).reshape(-1, n) + 1
            ranges = np.concatenate([[0], np.cumsum([len(found[k]) for k in keys])])
            self.groups.append((symbols, ranges, np.array([x for k in keys for x in sorted(found[k])])))

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """1-based vocabulary places of word hashes; 0 for words in no item."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


class WordIndex:
    """FM-index of symbol runs that each end in a 0."""

    def __init__(self, text: np.ndarray):
        n, breaks = len(text), text == 0
        # Prefix doubling; each run's end is a symbol of its own, so ranks become distinct.
        rank = np.where(breaks, np.cumsum(breaks) - 1, text + np.count_nonzero(breaks))
        width, suffixes = 1, np.argsort(rank, kind="stable")
        while True:
            after = np.zeros(n, np.int64)
            after[:n - width] = rank[width:] + 1
            key = rank * (int(rank.max(initial=0)) + 2) + after
            suffixes = np.argsort(key, kind="stable")
            ordered = key[suffixes]
            rank = np.empty(n, np.int64)
            rank[suffixes] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
            if n == 0 or rank[suffixes[-1]] == n - 1:
                break
            width *= 2
        last = text[suffixes - 1]  # the transform
        counts = np.bincount(text, minlength=1)
        self.before = np.concatenate([[0], np.cumsum(counts)])
        self.bits = max(1, int(text.max(initial=0)).bit_length())
        self.levels = []
        for level in reversed(range(self.bits)):
            ones = (last >> level & 1).astype(bool)
            self.levels.append((np.concatenate([[0], np.cumsum(ones)]), n - np.count_nonzero(ones)))
            last = np.concatenate([last[~ones], last[ones]])
        self.transform = text[suffixes - 1]
        starts = np.concatenate([[True], breaks[:-1]])
        offset = np.arange(n) - np.maximum.accumulate(np.where(starts, np.arange(n), 0))
        self.sampled = np.where(offset[suffixes] % SAMPLE == 0, suffixes, -1)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol in the transform before each position."""
        low = np.zeros_like(at)
        for level, (ones, zeros) in zip(reversed(range(self.bits)), self.levels):
            bit = symbol >> level & 1 == 1
            low = np.where(bit, zeros + ones[low], low - ones[low])
            at = np.where(bit, zeros + ones[at], at - ones[at])
        return at - low

    def search(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range of each row of ``windows``, by backward search."""
        inside = (windows < len(self.before) - 1).all(1)
        low, high = np.zeros(len(windows), np.int64), np.where(inside, len(self.transform), 0)
        live = np.flatnonzero(inside)
        for symbol in windows.T[:, live][::-1] if len(live) else ():
            low[live] = self.before[symbol] + self.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: step back to a sampled suffix, counting the steps."""
        rows, found, steps = rows.copy(), np.full(len(rows), -1), 0
        left = np.arange(len(rows))
        while len(left):
            known = self.sampled[rows[left]]
            found[left[known >= 0]] = known[known >= 0] + steps
            left = left[known < 0]
            symbol = self.transform[rows[left]]
            rows[left] = self.before[symbol] + self.rank(symbol, rows[left])
            steps += 1
        return found


def occurrences(words: Words, windows: Windows) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each window length: word positions, the length, window numbers, item ranges, items."""
    if not windows.groups or not len(words.hashes):
        return
    # A window lies in a run of benchmark words of one document; shorter runs cannot hold any.
    symbol = windows.symbols(words.hashes)
    opens = np.zeros(len(symbol), bool)
    opens[words.first[:-1][words.first[:-1] < len(symbol)]] = True
    known = symbol > 0
    begin = np.flatnonzero(known & (opens | ~np.concatenate([[False], known[:-1]])))
    stops = ~known | opens
    end = np.append(np.flatnonzero(stops), len(symbol))
    end = end[np.searchsorted(end, begin, "right")]
    long = end - begin >= min(g[0].shape[1] for g in windows.groups)
    begin, size = begin[long], (end - begin)[long]
    if not len(begin):
        return
    ahead = np.cumsum(size + 1) - size - 1
    source = np.arange(int(size.sum()) + len(size)) - np.repeat(ahead - begin, size + 1)
    text = symbol[np.minimum(source, len(symbol) - 1)]
    text[ahead + size] = 0
    index = WordIndex(text)
    for rows, ranges, items in windows.groups:
        low, high = index.search(rows)
        many = high - low
        which = np.repeat(np.arange(len(rows)), many)
        row = np.arange(len(which)) - np.repeat(np.cumsum(many) - many - low, many)
        yield source[index.locate(row)], rows.shape[1], which, ranges, items


def _character(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Code points before each byte position."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[at]


SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))


def _search_slice(data: np.ndarray, offsets: np.ndarray, windows: Windows, earlier: list, items: list) -> tuple:
    """Word count, hit count, merged spans and items of each document of a slice."""
    words = split_words(data, offsets)
    edge = np.zeros(len(words.hashes) + 1, np.int64)
    pairs = []
    for at, size, which, ranges, owners in occurrences(words, windows):
        np.add.at(edge, at, 1)
        np.add.at(edge, at + size, -1)
        many = ranges[which + 1] - ranges[which]
        owner = owners[np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many - ranges[which], many)]
        document = np.repeat(np.searchsorted(words.first, at, "right") - 1, many)
        pairs.append(np.unique(document * len(windows.items) + owner))
    for i, spans in enumerate(earlier):
        for s in spans or ():
            edge[words.first[i] + s["first"]] += 1
            edge[words.first[i] + s["last"]] -= 1
    hit = np.cumsum(edge[:-1]) > 0
    found = [list(x or ()) for x in items]
    for pair in np.unique(np.concatenate([np.zeros(0, np.int64), *pairs])).tolist():
        found[pair // len(windows.items)].append(windows.items[pair % len(windows.items)])
    spans = [[] for _ in found]
    hits = per_document(hit.astype(np.int64), words.first)
    for i in np.flatnonzero(hits).tolist():
        a, b = words.first[i], words.first[i + 1]
        turns = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]]).astype(np.int8))).reshape(-1, 2)
        own = data[offsets[i]:offsets[i + 1]]
        start = _character(own, words.start[a + turns[:, 0]] - offsets[i])
        end = _character(own, words.end[a + turns[:, 1] - 1] - offsets[i])
        spans[i] = [dict(zip(("first", "last", "start", "end"), map(int, x)))
                    for x in zip(turns[:, 0], turns[:, 1], start, end)]
    return np.diff(words.first), hits, spans, found


def find_contamination(docs: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] = ("doc_id",),
                       width: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Rows ``row, n_words, n_hit, items, spans`` for each row of ``docs``.

    ``row`` holds the columns ``keep``.  ``items`` lists the ``item_id`` (as
    strings) of items with a window in the text, and ``spans`` the merged
    passages, in words (``first, last``) and code points (``start, end``), ends
    exclusive.  Items of fewer than ``width`` words are one window.  Null texts
    have no words; null ``item_id`` is the empty string.

    The benchmark is cut into blocks of about ``block_bytes`` bytes.  Each is sent to
    the executors for one pass over the documents, so its size has no limit.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("i"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    kept = docs.select(F.struct(*keep).alias("row"), "text", F.lit(0).cast("long").alias("n_words"),
                       F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"),
                       F.array().cast("array<struct<first:int,last:int,start:int,end:int>>").alias("spans"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("i", "text"), F.lit(blocks)) == block)
        sent = docs.sparkSession.sparkContext.broadcast(Windows([tuple(r) for r in part.distinct().collect()], width))

        def search(batches: Iterator[pa.RecordBatch], sent=sent, last=block == blocks - 1) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, data, offsets in text_slices(batch, most=2 * SLICE_BYTES):
                    old = [rows.column(c).to_pylist() for c in ("spans", "items")]
                    n_words, hits, spans, found = _search_slice(data, offsets, sent.value, *old)
                    columns = {"row": rows.column("row")} | ({} if last else {"text": rows.column("text")}) | {
                        "n_words": pa.array(n_words, pa.int64()), "n_hit": pa.array(hits, pa.int64()),
                        "items": pa.array(found, pa.list_(pa.string())), "spans": pa.array(spans, SPANS)}
                    yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        out = kept.drop("text") if block == blocks - 1 else kept
        kept = kept.mapInArrow(search, out.schema)
    return kept.withColumn("items", F.array_distinct("items"))


def contaminated() -> Column:
    """Whether at least a twentieth of a document's words lies in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    return find_contamination(docs, benchmark, tuple(docs.columns)).where(~contaminated()).select("row.*")
