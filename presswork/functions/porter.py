"""Porter's (1980) suffix-stripping stemmer as one Spark column expression.

The algorithm works on the *measure* m of a stem, the number of
vowel-consonant runs in ``[C](VC){m}[V]``.  Vowels are a, e, i, o, u, and
y after a consonant; every other letter, accented ones included, is a
consonant.  The measure conditions are regular expressions over these
classes.  A leading ``y`` is upper-cased during the steps so that it can
only count as a consonant, then restored.

Each step is a CASE over the word, bound once with :func:`let` so the
expression grows linearly with the number of steps.  Words of one or two
letters are returned unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from presswork.functions.text import let

_c = "[^aeiou]"             # a single consonant
_v = "[aeiouy]"             # a single vowel
_C = "[^aeiou][^aeiouy]*"   # a consonant run
_V = "[aeiouy][aeiou]*"     # a vowel run

M_GT_0 = f"^({_C})?{_V}{_C}"                 # m > 0
M_EQ_1 = f"^({_C})?{_V}{_C}({_V})?$"          # m = 1
M_GT_1 = f"^({_C})?{_V}{_C}{_V}{_C}"          # m > 1
HAS_VOWEL = f"^({_C})?{_v}"                   # *v*: the stem contains a vowel
ENDS_CVC = f"^{_C}{_v}[^aeiouwxy]$"           # *o for a stem of measure 1
DOUBLE_CONSONANT = r"([^aeiouylsz])\1$"       # *d, except l, s and z

# Suffix tables of the paper, step by step (suffix, replacement).
STEP2 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
         ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
         ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
         ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
         ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble")]
STEP3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
         ("ical", "ic"), ("ful", ""), ("ness", "")]
STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
         "ent", "ou", "ism", "ate", "iti", "ous", "ive", "ize"]


def _rx(w: Column, pattern: str) -> Column:
    return w.rlike(pattern)


def _suffix_rule(w: Column, table: list[tuple[str, str]], condition: str) -> Column:
    """Longest matching suffix of ``table``; replaced when the stem meets ``condition``."""
    pattern = "^(.*?)(" + "|".join(s for s, _ in table) + ")$"
    repl = F.create_map(*[F.lit(x) for pair in table for x in pair])

    def apply(word: Column) -> Column:
        def with_stem(stem: Column) -> Column:
            suffix = F.regexp_extract(word, pattern, 2)
            return F.when(word.rlike(pattern) & stem.rlike(condition),
                          F.concat(stem, F.try_element_at(repl, suffix))).otherwise(word)
        return let(F.regexp_extract(word, pattern, 1), with_stem)
    return let(w, apply)


def _step1a(w: Column) -> Column:
    return (F.when(w.rlike("^(.*?)(ss|i)es$"), F.regexp_replace(w, "^(.*?)(ss|i)es$", "$1$2"))
            .when(w.rlike("^(.*?)([^s])s$"), F.regexp_replace(w, "^(.*?)([^s])s$", "$1$2"))
            .otherwise(w))


def _step1b_tidy(stem: Column) -> Column:
    return (F.when(stem.rlike("(at|bl|iz)$"), F.concat(stem, F.lit("e")))
            .when(stem.rlike(DOUBLE_CONSONANT), _drop_last(stem))
            .when(stem.rlike(ENDS_CVC), F.concat(stem, F.lit("e")))
            .otherwise(stem))


def _drop_last(s: Column) -> Column:
    return F.regexp_replace(s, ".$", "")


def _step1b(w: Column) -> Column:
    eed = "^(.*?)eed$"
    ed_ing = "^(.*?)(ed|ing)$"

    def on_ed(stem: Column) -> Column:
        return F.when(stem.rlike(HAS_VOWEL), let(stem, _step1b_tidy)).otherwise(w)

    return (F.when(w.rlike(eed),
                   F.when(F.regexp_extract(w, eed, 1).rlike(M_GT_0), _drop_last(w)).otherwise(w))
            .when(w.rlike(ed_ing), let(F.regexp_extract(w, ed_ing, 1), on_ed))
            .otherwise(w))


def _step1c(w: Column) -> Column:
    pat = "^(.*?)y$"
    return F.when(w.rlike(pat) & F.regexp_extract(w, pat, 1).rlike(HAS_VOWEL),
                  F.regexp_replace(w, "y$", "i")).otherwise(w)


def _step4(w: Column) -> Column:
    pat = "^(.*?)(" + "|".join(STEP4) + ")$"
    ion = "^(.*?)(s|t)(ion)$"
    return (F.when(w.rlike(pat),
                   let(F.regexp_extract(w, pat, 1),
                       lambda stem: F.when(stem.rlike(M_GT_1), stem).otherwise(w)))
            .when(w.rlike(ion),
                  let(F.regexp_replace(w, ion, "$1$2"),
                      lambda stem: F.when(stem.rlike(M_GT_1), stem).otherwise(w)))
            .otherwise(w))


def _step5a(w: Column) -> Column:
    pat = "^(.*?)e$"

    def on_stem(stem: Column) -> Column:
        keep_e = ~(stem.rlike(M_GT_1) | (stem.rlike(M_EQ_1) & ~stem.rlike(ENDS_CVC)))
        return F.when(keep_e, w).otherwise(stem)

    return F.when(w.rlike(pat), let(F.regexp_extract(w, pat, 1), on_stem)).otherwise(w)


def _step5b(w: Column) -> Column:
    return F.when(w.rlike("ll$") & w.rlike(M_GT_1), _drop_last(w)).otherwise(w)


def porter_stem(word: Column) -> Column:
    """Porter stem of a lower-case word (null stays null)."""
    def run(w0: Column) -> Column:
        w = F.when(w0.startswith("y"), F.concat(F.lit("Y"), F.substring(w0, 2, 1 << 30))).otherwise(w0)
        for step in (_step1a, _step1b, _step1c,
                     lambda x: _suffix_rule(x, STEP2, M_GT_0),
                     lambda x: _suffix_rule(x, STEP3, M_GT_0),
                     _step4, _step5a, _step5b):
            w = let(w, step)
        restored = let(w, lambda x: F.when(x.startswith("Y"), F.concat(F.lit("y"), F.substring(x, 2, 1 << 30)))
                       .otherwise(x))
        return F.when(F.length(w0) < 3, w0).otherwise(restored)
    return let(word, run)
