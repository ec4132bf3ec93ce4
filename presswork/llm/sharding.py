"""Cut a corpus into shards of near-equal bytes that never separate equal texts.

Documents are hashed by text into a fixed number of ordered groups, so the
table of group sizes has a bounded length however large the corpus is.  A
binary search finds the smallest shard capacity for which a greedy pass over
the groups needs no more than the wanted number of shards.  A group as large as
that, such as a text with very many copies, gets a shard of its own, and the
search is repeated for the others.  They are cut evenly within their capacity:
no contiguous partition of them has a smaller largest shard.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.operators.ranking import rank_within

#: Ordered atomic groups; equal texts always share one.
GROUPS = 65_536
#: Parts of a shard that are numbered side by side.
CELLS = 1_024


def text_size(text: Column) -> Column:
    """UTF-8 bytes plus one; a null text counts as empty."""
    return (F.octet_length(F.coalesce(text, F.lit(""))) + 1).cast("long")


def text_group(text: Column) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(GROUPS)).cast("int")


def smallest_capacity(ends: list[int], n_shards: int) -> int:
    """Least load at which a greedy pass over the groups needs no more than ``n_shards``.

    ``ends`` holds 0 and the running total of the groups' sizes.
    """
    def enough(capacity: int) -> bool:
        at = 0
        for _ in range(n_shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
        return at == len(ends) - 1

    most = max(b - a for a, b in pairwise(ends))
    return most + bisect_left(range(most, ends[-1] + 1), True, key=enough)


def ordered_sizes(sizes: DataFrame) -> list[tuple[int, int]]:
    """Each group and its size, in order; never more than ``GROUPS``."""
    return sorted(map(tuple, sizes.groupBy("group").agg(F.sum("size").cast("long")).collect()))


def large_groups(sizes: DataFrame, n_shards: int) -> list[int]:
    """Groups that set the capacity by themselves, for rows ``group, size``; each fills a shard alone."""
    groups, alone = ordered_sizes(sizes), []
    while len(groups) > 1 and len(alone) < n_shards - 1:
        largest = max(groups, key=lambda g: g[1])
        if smallest_capacity([0, *accumulate(g[1] for g in groups)], n_shards - len(alone)) > largest[1]:
            break
        groups.remove(largest)
        alone.append(largest[0])
    return alone


def find_cuts(sizes: DataFrame, n_shards: int) -> list[int]:
    """First group of every shard but the first, for rows ``group, size``.

    Each cut is as near to the mean of what is left as the smallest capacity
    allows.  There are fewer cuts only where there are fewer groups than shards.
    """
    groups = ordered_sizes(sizes)
    if not groups:
        return []
    ends = [0, *accumulate(g[1] for g in groups)]
    capacity, n_shards = smallest_capacity(ends, n_shards), min(n_shards, len(groups))
    # The earliest starts from which 0, 1, 2... shards hold all that follows.
    starts = [len(groups)]
    for _ in range(n_shards - 1):
        starts.append(bisect_left(ends, ends[starts[-1]] - capacity))
    at, cuts = 0, []
    for after in range(n_shards - 1, 0, -1):
        aim = ends[at] + (ends[-1] - ends[at]) / (after + 1)
        cut = bisect_left(ends, aim)
        cut -= aim - ends[cut - 1] < ends[cut] - aim
        full = min(bisect_right(ends, ends[at] + capacity) - 1, len(groups) - after)
        at = min(max(cut, at + 1, starts[after]), full)
        cuts.append(groups[at][0])
    return cuts


def shard_of(group: Column, cuts: list[int]) -> Column:
    """Shard number of a text group."""
    return reduce(lambda a, cut: a + (group >= cut).cast("int"), cuts, F.lit(0))


def place_group(group: Column, sizes: DataFrame, n_shards: int) -> Column:
    """Shard number of a text group, for a corpus with rows ``group, size``."""
    totals = sizes.groupBy("group").agg(F.sum("size").alias("size")).checkpoint()
    alone = large_groups(totals, n_shards)
    cuts = find_cuts(totals.where(~F.col("group").isin(alone)), n_shards - len(alone))
    return reduce(lambda other, i: F.when(group == alone[i], F.lit(i)).otherwise(other), range(len(alone)),
                  shard_of(group, cuts) + len(alone))


def add_shard(docs: DataFrame, n_shards: int = 16, text: str = "text", out: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row; a column already named ``out`` is replaced."""
    sizes = docs.select(text_group(F.col(text)).alias("group"), text_size(F.col(text)).alias("size"))
    return docs.withColumn(out, place_group(text_group(F.col(text)), sizes, n_shards))


def assign_shards(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for rows with ``doc_id`` and ``text``.

    ``slot`` numbers the rows of a shard from 0 without gaps.  Numbering runs
    in cells dealt by ``doc_id`` and content, so neither a large shard nor a
    text with very many copies lands in one task.  Null texts count as empty
    and repeated rows each get a slot of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text_size(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"),
                       text_group(F.col("text")).alias("group")).checkpoint()
    placed = rows.withColumn("shard", place_group(F.col("group"), rows, n_shards))
    return rank_within(placed, ["shard"], "doc_id", out="slot",
                       bucket=F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(CELLS))).drop("group")
