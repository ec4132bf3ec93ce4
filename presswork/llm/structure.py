"""Repair conversations whose turns are blank, repeated, cut off or out of turn.

A sound conversation is a system turn or none, then pairs of a user and an
assistant turn, or nothing at all.  The cheapest edits that lead there are found
by dynamic programming over one byte for each turn: costs are computed from the
end and kept only at checkpoints, about as many as a block has turns, and each
block is computed again while walking forward to choose the edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.tables import stored

DELETE, INSERT, REROLE, CUT = 4, 3, 3, 3
NEVER = 1 << 60

#: States of a conversation so far: empty, after the system's, the user's, the assistant's turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The state that an inserted or re-roled turn leads to.
FOLLOWING = (USER, USER, ASSISTANT, USER)
#: The state that a kept turn leads to, by the state before and the first letter of its role.
KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ENDINGS = (0, 2 * INSERT, INSERT, 0)

#: First letters of roles that matter; faults in the order in which they count.
ROLES = ("u", "a", "s", "")
FAULTS = ("", "blank", "duplicate", "truncated")
#: Turns of one conversation whose codes are first put together.
PAGE_BITS = 12


class Repair(NamedTuple):
    """Cost, edits by turn, and the letters of all edits in order.

    Edits: ``K`` keep, ``D`` delete, ``U`` and ``A`` make it the user's or the
    assistant's, ``u`` and ``a`` insert an empty turn of theirs.
    """

    cost: int
    edits: list[str]
    audit: str


def _options(code: int) -> tuple[bool, int, str]:
    """Whether the turn may stay, what it then costs, and the first letter of its role."""
    fault = FAULTS[code >> 2]
    return fault not in ("blank", "duplicate"), CUT if fault == "truncated" else 0, ROLES[code & 3]


OPTIONS = [_options(code) for code in range(16)]


def costs_before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state to the end, from those after the turn with this ``code``."""
    stays, extra, role = OPTIONS[code]
    best = []
    for state in range(4):
        cost = DELETE + after[state]
        if stays:
            cost = min(cost, REROLE + extra + after[FOLLOWING[state]])
            if (state, role) in KEPT:
                cost = min(cost, extra + after[KEPT[state, role]])
        best.append(cost)
    user, assistant = min(best[USER], INSERT + best[ASSISTANT]), min(best[ASSISTANT], INSERT + best[USER])
    return min(best[EMPTY], INSERT + user), min(best[SYSTEM], INSERT + user), user, assistant


def cheapest_edits(codes: bytes) -> Repair:
    """The cheapest edits of a conversation; of equally cheap ones those whose letters come first in ASCII."""
    n = len(codes)
    block = isqrt(n) + 1
    checkpoints, costs = {n: ENDINGS}, ENDINGS
    for i in range(n - 1, -1, -1):
        costs = costs_before(codes[i], costs)
        if i % block == 0:
            checkpoints[i] = costs
    total, state, edits, audit = costs[EMPTY], EMPTY, [], []
    for start in range(0, n, block):
        end = min(n, start + block)
        table = [checkpoints[end]]
        for i in range(end - 1, start - 1, -1):
            table.append(costs_before(codes[i], table[-1]))
        for i in range(start, end):
            now, after, made = table[end - i], table[end - i - 1], ""
            stays, extra, role = OPTIONS[codes[i]]
            while True:
                following = FOLLOWING[state]
                if DELETE + after[state] == now[state]:
                    made, letter = made + "D", "D"
                elif INSERT + now[following] == now[state]:
                    made, state = made + ("u" if following == USER else "a"), following
                    audit.append("I")
                    continue
                elif stays and (state, role) in KEPT and extra + after[KEPT[state, role]] == now[state]:
                    made, letter, state = made + "K", "K", KEPT[state, role]
                else:
                    made, letter, state = made + ("U" if following == USER else "A"), "R", following
                audit.append(letter)
                break
            edits.append(made)
    while ENDINGS[state]:
        state = FOLLOWING[state]
        edits[-1] += "u" if state == USER else "a"
        audit.append("I")
    return Repair(total, edits, "".join(audit))


def order_turns(turns: DataFrame) -> DataFrame:
    """Stored turns with ``place``, a number that grows by one from turn to turn within a partition.

    Ranges of ``conv_id`` and order deal the turns out, so that a conversation
    of very many turns lies in several partitions.
    """
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))


def turn_codes(rows: DataFrame) -> DataFrame:
    """``conv_id, place, code``: role and first fault of each turn."""
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    same = F.struct(F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role", F.lit(7)).alias("b"))
    marks = rows.select("conv_id", "place", same.alias("same"), F.substring("role", 1, 1).alias("role"), last.alias("last"))
    first = marks.groupBy("conv_id", "same").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    role = F.coalesce(F.array_position(F.array(*map(F.lit, ROLES[:3])), F.col("role")), F.lit(0))
    fault = (F.when(F.col("last") == "", 1).when(F.col("first").isNull(), 2)
             .when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0))
    return marks.join(first, "place", "left").select(
        "conv_id", "place", (fault * 4 + F.when(role == 0, 3).otherwise(role - 1)).cast("int").alias("code"))


def plan_repairs(codes: DataFrame) -> DataFrame:
    """For each conversation its faults, ``cost``, ``audit`` and ``pages`` of edits, each from place ``at`` on."""
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for pages in batch.column("pages").to_pylist():
                code = np.frombuffer("".join(p["codes"] for p in pages).encode(), np.uint8) - ord("A")
                role, fault = code & 3, code >> 2
                pair = role[:-1] * 4 + role[1:]
                repair, at, parts = cheapest_edits(code.tobytes()), 0, []
                for p in pages:
                    parts.append({"at": p["at"], "edits": repair.edits[at:at + len(p["codes"])]})
                    at += len(p["codes"])
                # Sound neighbours: user and assistant, assistant and user, system and user.
                out.append([*(int((fault == f).sum()) for f in (1, 2, 3)), int((~np.isin(pair, (1, 4, 8))).sum()),
                            repair.cost, repair.audit, parts])
            columns = zip(*out) if out else [[]] * 7
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *[pa.array(list(c), t) for c, t in zip(columns, types)]], names)

    names = ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "pages"]
    types = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.struct([("at", pa.int64()), ("edits", pa.list_(pa.string()))]))]
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))),
                                       lambda x: F.char(x["code"] + ord("A"))), "")
    pages = (codes.groupBy("conv_id", F.shiftright("place", PAGE_BITS).alias("page"))
             .agg(F.min("place").alias("at"), letters.alias("codes")))
    return (pages.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "codes"))).alias("pages"))
            .mapInArrow(plan, f"conv_id {codes.schema['conv_id'].dataType.simpleString()}, blank long, duplicate long, truncated long, "
                              "illegal long, cost long, audit string, pages array<struct<at: bigint, edits: array<string>>>"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report and repaired turns of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns are taken by ``turn``, nulls first and equal ones by role and text;
    null roles and texts count as empty, a null ``conv_id`` is a conversation
    too.  The report has one row per conversation: ``gaps`` in the numbers of
    its turns, counts of faults and of ``illegal`` neighbours, ``cost``, and
    ``audit``, the letters of its edits (K, D, R for another role, I for an
    inserted turn).  The repaired turns are ``conv_id, place, step, role, text``,
    in order of ``place, step``.
    """
    rows = order_turns(turns)
    plans = stored(plan_repairs(turn_codes(rows)))
    numbers = rows.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = (plans.drop("pages").join(numbers.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")))
              .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    edits = (plans.select(F.explode("pages").alias("page")).select("page.at", F.posexplode("page.edits").alias("i", "edits"))
             .select((F.col("at") + F.col("i")).alias("place"), "edits"))
    steps = rows.join(edits, "place").select("conv_id", "place", "role", "text", F.posexplode(F.split("edits", "")).alias("step", "edit"))
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.lower("edit") == "u", "user").otherwise("assistant")
    repaired = steps.where("edit not in ('D', '')").select(
        "conv_id", "place", "step", role.alias("role"), F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))
    return report, repaired
