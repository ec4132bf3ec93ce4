"""Dictionary-form lookup (lemmatising) as a Spark column expression.

For a token ``w`` of lemma class ``c`` the candidates are ``w`` itself and
either its irregular lemmas for ``c`` or the results of the class's suffix
rules.  Candidates listed in the lemma lexicon for ``c`` are kept and the
shortest one wins (ties to the earliest).  When nothing is listed and rules
applied, the rules are re-applied to their own results until a listed form
appears or no rule applies.  Without any listed candidate the token is
returned unchanged.  Lookup is case-sensitive.

The loop is an ``aggregate`` over ``sequence(1, length(w))``: every rule
round either shortens a form or turns it into one no rule applies to again,
so ``length(w)`` rounds always suffice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.functions.text import let

#: Suffix rules per lemma class, as (ending, replacement), in the order they apply.
SUFFIX_RULES = {
    "n": [("s", ""), ("ses", "s"), ("xes", "x"), ("zes", "z"), ("ches", "ch"),
          ("shes", "sh"), ("men", "man"), ("ies", "y")],
    "v": [("s", ""), ("ies", "y"), ("es", "e"), ("es", ""), ("ed", "e"), ("ed", ""),
          ("ing", "e"), ("ing", "")],
    "a": [("er", ""), ("est", ""), ("er", "e"), ("est", "e")],
    "r": [],
}

_RULE = T.StructType([T.StructField("old", T.StringType()), T.StructField("new", T.StringType())])


def _rules_literal(cls: str) -> Column:
    rules = SUFFIX_RULES.get(cls, [])
    if not rules:
        return F.array_remove(F.array(F.struct(F.lit("").alias("old"), F.lit("").alias("new"))),
                              F.struct(F.lit("").alias("old"), F.lit("").alias("new")))
    return F.array(*[F.struct(F.lit(o).alias("old"), F.lit(n).alias("new")) for o, n in rules])


def _rules_for(pos_class: Column) -> Column:
    expr = F.when(pos_class == "n", _rules_literal("n"))
    for cls in ("v", "a"):
        expr = expr.when(pos_class == cls, _rules_literal(cls))
    return expr.otherwise(_rules_literal("r"))


def _apply_rules(forms: Column, rules: Column) -> Column:
    """Every rule result of every form, forms first, rules in order."""
    return F.flatten(F.transform(forms, lambda f: F.transform(
        F.filter(rules, lambda r: f.endswith(r["old"])),
        lambda r: F.concat(F.substring(f, 1, F.length(f) - F.length(r["old"])), r["new"]))))


def _shortest(forms: Column) -> Column:
    """Shortest string of an array, ties to the earliest; null for an empty array."""
    return F.aggregate(forms, F.lit(None).cast("string"),
                       lambda acc, x: F.when(acc.isNull() | (F.length(x) < F.length(acc)), x)
                       .otherwise(acc))


def lemmatize(token: Column, pos_class: Column, lemma_keys: list[str],
              irregular: dict[str, list[str]]) -> Column:
    """Lemma of ``token`` for ``pos_class``.

    ``lemma_keys`` holds ``"<class>:<lemma>"`` strings of the lemma lexicon
    (tested with a hashed IN set); ``irregular`` maps ``"<class>:<form>"`` to
    its lemmas.
    """
    def listed(forms: Column, cls: Column) -> Column:
        if not lemma_keys:
            return F.filter(forms, lambda f: F.lit(False))
        return F.filter(forms, lambda f: F.concat(cls, F.lit(":"), f).isin(*lemma_keys))

    if irregular:
        keys = sorted(irregular)
        irr_map = F.create_map(*[x for k in keys for x in (F.lit(k), F.array(*[F.lit(v) for v in irregular[k]]))])
    else:
        irr_map = None

    def body(w: Column, cls: Column) -> Column:
        rules = _rules_for(cls)
        first = _apply_rules(F.array(w), rules)
        start = F.struct(first.alias("forms"), _shortest(listed(F.concat(F.array(w), first), cls)).alias("best"))

        def step(state: Column, _i: Column) -> Column:
            done = state["best"].isNotNull() | (F.size(state["forms"]) == 0)
            nxt = _apply_rules(state["forms"], rules)
            return F.when(done, state).otherwise(
                let(nxt, lambda fs: F.struct(fs.alias("forms"), _shortest(listed(fs, cls)).alias("best"))))

        by_rules = F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))), start, step,
                               lambda s: s["best"])
        if irr_map is None:
            return F.coalesce(by_rules, w)
        exc = F.try_element_at(irr_map, F.concat(cls, F.lit(":"), w))
        by_exc = _shortest(listed(F.concat(F.array(w), F.coalesce(exc, F.array().cast("array<string>"))), cls))
        return F.when(exc.isNotNull(), F.coalesce(by_exc, w)).otherwise(F.coalesce(by_rules, w))

    return let(F.struct(token.alias("w"), pos_class.alias("c")), lambda s: body(s["w"], s["c"]))
