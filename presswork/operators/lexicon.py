"""Language resources (stop words, tag lexicon, lemma lexicon, irregular forms).

These tables have a fixed size that does not grow with the corpus.  They
are read once on the driver (after a size check) and embedded in the plan
as hashed IN sets and literal maps, so every per-token lookup runs inside
the scan stage with no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest resource table embedded in a plan; larger ones are refused.
MAX_RESOURCE_ROWS = 200_000


def _collect_bounded(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_RESOURCE_ROWS + 1).collect()
    if len(rows) > MAX_RESOURCE_ROWS:
        raise ValueError(f"{what} has more than {MAX_RESOURCE_ROWS} rows; "
                         "it is a fixed-size resource and cannot be embedded in the plan")
    return rows


@dataclass
class Lexicons:
    stop_words: list[str] = field(default_factory=list)
    tags: dict[str, str] = field(default_factory=dict)
    lemma_keys: list[str] = field(default_factory=list)
    irregular: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def load(cls, stop_words: DataFrame | None = None, tag_lexicon: DataFrame | None = None,
             lemma_lexicon: DataFrame | None = None,
             irregular_forms: DataFrame | None = None) -> "Lexicons":
        out = cls()
        if stop_words is not None:
            out.stop_words = sorted({r[0] for r in _collect_bounded(
                stop_words.select("word").where(F.col("word").isNotNull()), "stop_words")})
        if tag_lexicon is not None:
            rows = _collect_bounded(tag_lexicon.select("token", "tag")
                                    .where(F.col("token").isNotNull() & F.col("tag").isNotNull()),
                                    "tag_lexicon")
            out.tags = {t: g for t, g in sorted(rows)}
        if lemma_lexicon is not None:
            rows = _collect_bounded(lemma_lexicon.select("pos_class", "lemma").distinct(), "lemma_lexicon")
            out.lemma_keys = sorted(f"{c}:{lem}" for c, lem in rows if c is not None and lem is not None)
        if irregular_forms is not None:
            rows = _collect_bounded(irregular_forms.select("pos_class", "form", "lemma").distinct(),
                                    "irregular_forms")
            irr: dict[str, list[str]] = {}
            for c, form, lem in sorted(r for r in rows if None not in tuple(r)):
                irr.setdefault(f"{c}:{form}", []).append(lem)
            out.irregular = irr
        return out


def load_lexicons(inputs) -> Lexicons:
    """Load all four resources from an :class:`~presswork.sources.tables.Inputs`."""
    return Lexicons.load(inputs.stop_words, inputs.tag_lexicon, inputs.lemma_lexicon,
                         inputs.irregular_forms)
