"""Find credentials in documents through a trigram inverted index.

A regular expression is far dearer than a look into an index, and most rules
contain fixed text.  From each rule's expression a Boolean trigram query is
derived: alternatives, each a set of trigrams that every match of it contains.
The index holds postings ``(trigram, doc_id)`` for the trigrams that some query
uses.  Intersecting postings gives each rule's candidate documents, and only
these are searched with the expression.  A rule without mandatory trigrams
searches every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret; ``value`` is the group that needs ``least`` characters."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("basic_auth", r"https?://[A-Za-z0-9._%+-]+:[^\s:@/]+@"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which each match contains in full.

    An empty set among the alternatives means that a match may contain no fixed
    trigram at all.
    """
    def runs(items) -> list[tuple[str, ...]]:
        """The fixed runs of characters of each alternative, in order; ``""`` parts runs."""
        found: list[tuple[str, ...]] = [("",)]
        for op, value in items:
            if op is ops.LITERAL:
                found = [(*f[:-1], f[-1] + chr(value).lower()) for f in found]
                continue
            if op is ops.SUBPATTERN:
                inner = runs(value[-1])
            elif op is ops.BRANCH:
                inner = [r for branch in value[1] for r in runs(branch)]
            elif op is ops.MAX_REPEAT and value[:2] == (0, 1):
                inner = [("",), *runs(value[2])]
            elif op is ops.MAX_REPEAT and value[0] > 0:
                inner = [(*r, "") for r in runs(value[2])]
            else:
                inner = [("", "")]
            found = [(*f[:-1], f[-1] + r[0], *r[1:]) for f in found for r in inner]
        return found

    return sorted({frozenset(run[i:i + 3] for run in f for i in range(len(run) - 2))
                   for f in runs(parser.parse(pattern))}, key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, kinds``: the indexed rules that may match in each document, one row per ``doc_id``."""
    clauses = [(r.kind, i, sorted(c)) for r in rules for i, c in enumerate(trigram_query(r.pattern))
               if all(trigram_query(r.pattern))]
    grams = sorted({g for _, _, c in clauses for g in c})
    low = docs.select("doc_id", F.lower("text").alias("low"))
    present = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in grams]))
    postings = low.select("doc_id", F.explode(present).alias("gram")).distinct()
    # The queries are a constant of the rules: one row per clause and trigram.
    queries = docs.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(i).alias("clause"), F.lit(g).alias("gram"), F.lit(len(c)).alias("needs"))
        for kind, i, c in clauses for g in c])))
    return (postings.join(F.broadcast(queries), "gram")
            .groupBy("doc_id", "kind", "clause", "needs").count().where("count = needs")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def match_spans(text: Column, rule: Rule) -> Column:
    """Array of ``(start, end)`` of a rule's matches in code points, leftmost first, without overlaps."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(rule.value)) if rule.value else found
    gaps = F.split(text, rule.pattern, -1)
    none = F.array().cast("array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(s: Column, m: Column) -> Column:
        begin = s["at"] + F.length(m["gap"])
        end = begin + F.length(m["text"])
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(m["value"]) >= rule.least, F.array_append(s["spans"], span))
                        .otherwise(s["spans"]).alias("spans"))

    matches = F.filter(F.arrays_zip(found.alias("text"), value.alias("value"), gaps.alias("gap")),
                       lambda m: m["text"].isNotNull())
    return F.when(F.rlike(text, pattern), F.aggregate(matches, start, step)["spans"]).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, spans`` for each row of ``docs`` (``doc_id, text``).

    ``spans`` is an array of ``(start, rule, kind, end)`` sorted by start and
    then by the rules' order; ends are exclusive and count code points.  Null
    texts count as empty, and rows that share a ``doc_id`` are searched alike.
    """
    indexed = {r.kind for r in rules if all(trigram_query(r.pattern))}
    kinds = candidates(docs, rules).withColumnRenamed("doc_id", "_id")
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(kinds, F.col("doc_id").eqNullSafe(F.col("_id")), "left"))

    def spans(i: int, rule: Rule) -> Column:
        found = F.transform(match_spans(F.col("text"), rule), lambda s: F.struct(
            s["start"].alias("start"), F.lit(i).alias("rule"), F.lit(rule.kind).alias("kind"), s["end"].alias("end")))
        if rule.kind not in indexed:
            return found
        none = F.array().cast("array<struct<start:int,rule:int,kind:string,end:int>>")
        return F.when(F.array_contains("kinds", rule.kind), found).otherwise(none)

    return rows.select("doc_id", F.sort_array(F.concat(*[spans(i, r) for i, r in enumerate(rules)])).alias("spans"))


def join_spans(spans: Column) -> Column:
    """``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: str, spans: list[tuple[int, int]], mark: str = "[secret]") -> str:
    """``text`` with each span replaced by ``mark``; overlapping spans are replaced once."""
    out, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


