"""Judge document quality by weak supervision.

Simple rules vote that a document is good or bad, or abstain.  None is right
always, and they differ in how often.  Expectation maximisation over the table
of vote patterns estimates how each rule votes on good and on bad documents,
without labels, and a document's posterior probability of being good replaces
the demand that it pass every rule.
"""

from __future__ import annotations

from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
VOTES = GOOD, BAD, ABSTAIN = 1, -1, 0


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window found at least twice in the array, the first one included."""
    after = lambda a, i: F.slice(a, i, 2**30)
    hashed = F.zip_with(F.zip_with(words, after(words, 2), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
                        after(words, 3), lambda ab, c: F.xxhash64(ab["a"], ab["b"], c))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        pairs = _let(placed, lambda s: F.zip_with(s, after(s, 2), lambda a, b: F.when(
            a["h"] == b["h"], F.array(a["i"], b["i"]))))
        starts = F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs))))
        none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, none, lambda s, i: F.struct(
            (s["n"] + 3 - F.greatest(F.lit(0), s["end"] - i)).alias("n"), (i + 3).alias("end")))["n"]

    whole = F.slice(hashed, 1, F.greatest(F.lit(0), F.size(words) - 2))
    return _let(whole, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of each row's whole text; a null text has none of anything."""
    def count(chars: str) -> Column:
        return F.length(F.regexp_replace("text", f"[^{chars}]+", ""))

    lines = F.filter(F.split("text", "\n"), lambda x: F.rlike(x, F.lit(WORD)))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
                    lines.alias("lines")))
    found = rows.select(
        "doc_id", F.size("words").alias("n_words"),
        (F.length("text") - count(r"\x20\x09-\x0D")).alias("word_chars"),
        count(r"#*$%&|<>").alias("n_symbols"), count(r"!-/:-@\[-`{-~").alias("n_punctuation"),
        count("A-Z").alias("n_capitals"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size(F.array_distinct("words")).alias("n_distinct_words"), repeated_words(F.col("words")).alias("n_repeat_words"))
    return found.select("doc_id", *[F.col(c).cast("long") for c in found.columns[1:]])


def _vote(value: Column, good: float, bad: float, *, high_is_bad: bool = True) -> Column:
    """Good up to ``good``, bad from ``bad`` on, and no vote between them."""
    if high_is_bad:
        return F.when(value <= good, GOOD).when(value >= bad, BAD).otherwise(ABSTAIN)
    return F.when(value >= good, GOOD).when(value <= bad, BAD).otherwise(ABSTAIN)


def rule_votes() -> dict[str, Column]:
    """The rules over the columns of :func:`text_statistics`.

    Each way of being bad should show in two rules or more, for agreement is
    all that tells good rules from poor ones.
    """
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    mean = F.col("word_chars") / words
    return {
        "symbols": _vote(F.col("n_symbols") / words, 0.05, 0.25),
        "punctuation": _vote(F.col("n_punctuation") / words, 0.25, 0.4),
        "capitals": _vote(F.col("n_capitals") / chars, 0.15, 0.35),
        "repetition": _vote(F.col("n_repeat_words") / words, 0.15, 0.35),
        "lines": _vote(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.1, 0.4),
        "variety": _vote(F.col("n_distinct_words") / F.sqrt(words), 4.0, 2.0, high_is_bad=False),
        "word_length": F.when(mean.between(3, 9), GOOD).when(~mean.between(2, 14), BAD).otherwise(ABSTAIN),
        "length": F.when(F.col("n_words") < 20, BAD).when(F.col("n_words") >= 80, GOOD).otherwise(ABSTAIN),
    }


def fit_votes(votes: DataFrame, rules: list[str], prior: float = 0.85, steps: int = 40, smooth: float = 1.0):
    """Estimate ``(log prior odds, {rule: {vote: log likelihood ratio}})`` of good against bad.

    The votes are first counted by pattern.  There are at most ``3 ** len(rules)``
    patterns whatever the corpus size, so the steps run over these counts alone.
    The first guess is that a bad vote is a strong sign and a good one a weak
    sign, since most bad documents are bad in one way only.
    """
    patterns = [(r["n"], [r[c] for c in rules]) for r in votes.groupBy(*rules).agg(F.count(F.lit(1)).alias("n")).collect()]
    odds, weights = log(prior / (1 - prior)), {r: {GOOD: log(1.2), BAD: -log(5), ABSTAIN: 0.0} for r in rules}
    for _ in range(steps if patterns else 0):
        sums = {(r, v): [0.0, 0.0] for r in rules for v in VOTES}
        n_good = n_bad = 0.0
        for n, pattern in patterns:
            good = n / (1 + exp(-sum((weights[r][v] for r, v in zip(rules, pattern)), odds)))
            n_good, n_bad = n_good + good, n_bad + n - good
            for cell in zip(rules, pattern):
                sums[cell][0] += good
                sums[cell][1] += n - good
        before, odds = odds, log((n_good + smooth) / (n_bad + smooth))
        for r in rules:
            ratio = {v: log((sums[r, v][0] + smooth) / (n_good + 3 * smooth)) - log((sums[r, v][1] + smooth) / (n_bad + 3 * smooth))
                     for v in VOTES}
            # No rule is held to be worse than guessing, and an abstention says nothing.
            weights[r] = {GOOD: max(0.0, ratio[GOOD]), BAD: min(0.0, ratio[BAD]), ABSTAIN: 0.0}
        if abs(odds - before) < 1e-4:
            break
    return odds, weights


def posterior(odds: float, weights: dict[str, dict[int, float]]) -> Column:
    """Probability that a document with these votes is good."""
    score = reduce(lambda a, r: a + F.when(F.col(r) == GOOD, weights[r][GOOD]).when(F.col(r) == BAD, weights[r][BAD])
                   .otherwise(weights[r][ABSTAIN]), weights, F.lit(odds))
    return 1 / (1 + F.exp(-score))


def _judged(counted: DataFrame, again: DataFrame, least: float) -> DataFrame:
    """The rows of ``counted`` with their verdicts, by rules whose accuracies come from the same rows in ``again``."""
    def voted(rows: DataFrame) -> DataFrame:
        return rows.select("*", *[v.alias(r) for r, v in rule_votes().items()])

    rules = list(rule_votes())
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    odds, weights = fit_votes(voted(again).where(~failed), rules)
    return (voted(counted).withColumn("base_failed", failed).withColumn("quality", posterior(odds, weights))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)).drop(*rules))


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id``, the text statistics, ``base_failed``, ``quality`` and ``kept`` for each row.

    Texts of under 50 words, and those of which over half lies in repeated
    3-word windows, always fail.  The others are kept if their posterior
    quality is at least ``least``.
    """
    counted = text_statistics(docs).checkpoint()
    return _judged(counted, counted, least)


def keep_good(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, unchanged.

    The texts are read twice, to estimate the rules and to judge each row where
    it is.  So no text is shuffled or stored, and a ``doc_id`` may be null or repeated.
    """
    def counted(row: Column) -> DataFrame:
        # Filters are not merged into observed rows; merged, they would repeat the statistics for each of their uses.
        return text_statistics(docs.select(row.alias("doc_id"), "text")).observe("judged", F.count(F.lit(1)).alias("rows"))

    return _judged(counted(F.struct(*docs.columns)), counted(F.lit(0)), least).where("kept").select("doc_id.*")
