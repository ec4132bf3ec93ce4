"""Person-name lists built from the film catalog and the people rankings.

The gazetteer is the list of lower-case person names that masking replaces
by one marker word.  Cast cells glue names together (``Asha RaoVikram
Sen``), so a break is inserted wherever an ASCII lower-case letter meets an
ASCII capital, then the cell is cut at commas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.functions import text as tx

#: A break goes between an ASCII lower-case letter and an ASCII capital.
GLUE_BREAK = r"([a-z])([A-Z])"


def _pieces(cell: Column) -> Column:
    return F.split(F.regexp_replace(cell, GLUE_BREAK, "$1,$2"), ",", -1)


def cast_name_pieces(films: DataFrame) -> DataFrame:
    """One row per film and raw cast piece (untrimmed, original case)."""
    return (films.where(F.col("cast_names").isNotNull())
            .select("film_id", F.posexplode(_pieces(F.col("cast_names"))).alias("pos", "piece"))
            .select("film_id", F.col("pos").cast("int").alias("pos"), "piece"))


def director_name_list(films: DataFrame) -> DataFrame:
    """One row per film and director, splitting cells on comma-space; repeats kept."""
    return (films.where(F.col("director").isNotNull())
            .select("film_id", F.posexplode(F.split(F.lower("director"), ", ", -1))
                    .alias("pos", "director"))
            .select("film_id", F.col("pos").cast("int").alias("pos"), "director"))


def director_ranking_names(directors: DataFrame) -> DataFrame:
    """Distinct lower-case names of ranked directors; missing names dropped."""
    return (directors.where(F.col("director_name").isNotNull())
            .select(F.lower("director_name").alias("name")).distinct())


def film_title_names(films: DataFrame) -> DataFrame:
    """Lower-case film titles that are real text (not null, not only ASCII digits)."""
    return (films.where(F.col("title").isNotNull() & ~F.col("title").rlike(r"\A[0-9]+\z"))
            .select("film_id", F.lower("title").alias("title")))


def cast_names(films: DataFrame, trim: bool = True) -> DataFrame:
    """Multi-word cast names, lower-cased.

    With ``trim=True`` pieces are stripped of surrounding white space before
    the multi-word test; ``trim=False`` keeps the raw pieces, so a one-word
    name after comma-space also passes.
    """
    pieces = cast_name_pieces(films).select(F.col("piece").alias("name"))
    if trim:
        pieces = pieces.select(tx.strip_space(F.col("name")).alias("name"))
    return (pieces.where(F.col("name").contains(" "))
            .select(F.lower("name").alias("name")))


def actor_names(actors: DataFrame) -> DataFrame:
    """Ranked actor names, trimmed and lower-cased, whatever their word count."""
    return (actors.where(F.col("actor_name").isNotNull())
            .select(F.lower(tx.strip_space(F.col("actor_name"))).alias("name")))


def build_gazetteer(films: DataFrame, actors: DataFrame, *extra: DataFrame) -> DataFrame:
    """Distinct lower-case person names from cast cells, actors and any extra ``name`` tables."""
    names = cast_names(films).unionByName(actor_names(actors))
    for more in extra:
        names = names.unionByName(more.select(F.lower(F.col("name")).alias("name")))
    return names.where(F.length("name") > 0).distinct()


def name_token_lexicon(given: DataFrame) -> DataFrame:
    """Distinct alphabetic word tokens of the given-name list (case kept)."""
    return (given.where(F.col("name").isNotNull())
            .select(F.explode(tx.word_tokens(F.col("name"))).alias("token"))
            .distinct())
