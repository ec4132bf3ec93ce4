"""Column -> Column text functions.

Everything here is a built-in Spark expression (regular expressions and
higher-order array functions), so it runs inside the JVM next to the scan
with no Python round trip and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# --- small helpers ---------------------------------------------------------


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    ``body`` may refer to its argument many times without the expression
    tree repeating ``value`` (nested CASE chains would otherwise grow
    exponentially).
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")


# --- normalisation of story text --------------------------------------------

#: ``[A-z]`` is the range of code points 65..122: A-Z, the six symbols
#: [ \ ] ^ _ ` and a-z.  It is kept exactly, accents excluded.
HASHTAG = r"#([A-z])"
LETTER_DOTS = r"([A-z])\.+"
MENTION = r"@([A-z])"
PERCENT = r"%"

HASHTAG_WORD = " hashtag "
MENTION_WORD = " user_mention "
PERCENT_WORD = " percent"


def mark_hashtags(c: Column) -> Column:
    return F.regexp_replace(c, HASHTAG, HASHTAG_WORD + "$1")


def strip_letter_dots(c: Column) -> Column:
    return F.regexp_replace(c, LETTER_DOTS, "$1")


def mark_mentions(c: Column, marker: str = MENTION_WORD) -> Column:
    return F.regexp_replace(c, MENTION, marker + "$1")


def spell_percent(c: Column) -> Column:
    return F.regexp_replace(c, PERCENT, PERCENT_WORD)


def normalize_text(c: Column) -> Column:
    """Hashtags, letter dots, mentions and percent signs, in that order."""
    return spell_percent(mark_mentions(strip_letter_dots(mark_hashtags(c))))


# --- tokenising -------------------------------------------------------------

#: Characters that split a piece of text on their own: ; @ # $ % & ? ! ( ) [ ] { } < >
#: and straight or curly double quotes.
SEPARATORS = r"[;@#$%&?!()\[\]{}<>\"“”]"
#: Leading and trailing characters that are neither letters nor digits.
EDGE_JUNK = r"\A[^\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+\z"
#: Final clitics split off as their own (non-alphabetic) token.
CLITIC = r"(?i)(?:'s|'m|'d|'re|'ve|'ll|n't)\z"
ALPHA_TOKEN = r"\A\p{L}+\z"


#: Characters between pieces: Unicode white space and the separators.
_SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000" + SEPARATORS[1:-1]
_JUNK = rf"[^\p{{L}}\p{{Nd}}{_SPACE}]*+"
_END = rf"{_JUNK}(?![^{_SPACE}])"
#: The letters of a piece that has no others, or else those before a final clitic.  Most
#: words are ASCII letters between blanks, so each part tries that first, which is quick to test.
_WORD = (rf"(?:(?<=\x20)|(?<![^{_SPACE}]))(?:(?=[A-Za-z])|{_JUNK})"
         rf"([A-Za-z]++(?=\x20)|\p{{L}}++(?={_END})|\p{{L}}+?(?=(?iU:'s|'m|'d|'re|'ve|'ll|n't){_END}))")


def word_tokens(c: Column) -> Column:
    """Alphabetic word tokens of a text, in order and original case.

    Splits at white space and around the separator characters, strips
    non-alphanumeric edges of each piece, cuts off a final clitic
    (``don't`` gives ``do``) and keeps only pieces made wholly of letters,
    so ``well-known``, ``5G`` and ``and/or`` drop out.  A null text gives an
    empty array.  One regular expression does it all, so each text is read once.
    """
    return F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(_WORD), 1)


# --- part-of-speech tags and lemma classes ----------------------------------


def coarse_pos(tag: Column) -> Column:
    """Lemma class of a Treebank tag: J... is 'a', V... is 'v', anything else 'n'."""
    return (F.when(tag.startswith("J"), F.lit("a"))
            .when(tag.startswith("V"), F.lit("v"))
            .otherwise(F.lit("n")))


def fallback_tag(token: Column) -> Column:
    """Tag of a token missing from the lexicon: NNP when capitalised, else NN."""
    return F.when(token.rlike(r"\A\p{Lu}"), F.lit("NNP")).otherwise(F.lit("NN"))
