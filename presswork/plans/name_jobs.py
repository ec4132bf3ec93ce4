"""Jobs that build name lists and mask names in stories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import corpus as cp
from presswork.operators import names as nm
from presswork.operators.masking import NameMask
from presswork.operators.name_search import find_names
from presswork.session import run_dir
from presswork.sources.sinks import write_table
from presswork.sources.tables import Inputs

#: The distinct lower-case names of ranked directors, as DuckDB SQL over the input tables.
DIRECTOR_RANKING_NAMES_SQL = """
select distinct lower(director_name) as name
from director_ranking
where director_name is not null
"""

#: Lower-case film titles that are neither missing nor made only of ASCII digits.
FILM_TITLE_NAMES_SQL = """
select film_id, lower(title) as title
from film_catalog
where title is not null and not regexp_full_match(title, '[0-9]+')
"""

#: One row per film and director piece of the lower-cased cell cut at every comma-space.
DIRECTOR_NAME_LIST_SQL = """
select film_id, cast(pos - 1 as integer) as pos, parts[pos] as director
from (select film_id, string_split(lower(director), ', ') as parts
      from film_catalog where director is not null) as cells,
     range(1, len(parts) + 1) as r(pos)
"""


def gazetteer_build(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Distinct lower-case person names from cast cells and ranked actors, written as a table."""
    inp = Inputs(spark, folder)
    out = out_dir or run_dir(spark, "gazetteer", folder)
    return write_table(nm.build_gazetteer(inp.film_catalog, inp.actor_ranking), out)


def cast_name_pieces(spark: SparkSession, folder: str) -> DataFrame:
    return nm.cast_name_pieces(Inputs(spark, folder).film_catalog)


def director_name_list(spark: SparkSession, folder: str) -> DataFrame:
    return nm.director_name_list(Inputs(spark, folder).film_catalog)


def director_ranking_names(spark: SparkSession, folder: str) -> DataFrame:
    return nm.director_ranking_names(Inputs(spark, folder).director_ranking)


def film_title_names(spark: SparkSession, folder: str) -> DataFrame:
    return nm.film_title_names(Inputs(spark, folder).film_catalog)


def name_token_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return nm.name_token_lexicon(Inputs(spark, folder).given_names)


def _all_stories(inp: Inputs) -> DataFrame:
    """``story_id, story, section, corpus`` of both corpora; scoring stories have no section."""
    train = cp.labelled_corpus(inp.story_train).select("story_id", "story", "section", F.lit("train").alias("corpus"))
    score = cp.score_corpus(inp.story_score).select("story_id", "story", F.lit("score").alias("corpus"))
    return train.unionByName(score, allowMissingColumns=True)


def masked_stories(spark: SparkSession, folder: str) -> DataFrame:
    """``story_id, corpus, masked``: lower-cased stories with person names replaced by the marker."""
    inp = Inputs(spark, folder)
    mask = NameMask(nm.build_gazetteer(inp.film_catalog, inp.actor_ranking))
    return mask.apply(_all_stories(inp).select("story_id", "corpus", F.col("story").alias("masked")), "masked")


def name_mentions_by_section(spark: SparkSession, folder: str) -> DataFrame:
    """How often masking replaces each name in each section, to judge the name list.

    Scoring stories count as section -1.  ``inside_words`` are mentions with a
    letter or digit next to them, such as a short name within a longer word.
    """
    inp = Inputs(spark, folder)
    stories = _all_stories(inp).withColumn("story", F.lower("story")).withColumn("section", F.coalesce("section", F.lit(-1)))
    found = find_names(stories, nm.build_gazetteer(inp.film_catalog, inp.actor_ranking))
    inside = F.count_if(F.rlike("x.around", F.lit(r"[\p{L}\p{Nd}]")))
    # First by story, so that stories can be counted without telling them apart again.
    per_story = (found.select("story_id", F.explode("found").alias("x")).groupBy("story_id", "x.name")
                 .agg(F.count(F.lit(1)).alias("n"), inside.alias("inside")))
    return (per_story.join(stories.select("story_id", "section"), "story_id").groupBy("name", "section")
            .agg(F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("stories"), F.sum("inside").alias("inside_words")))
