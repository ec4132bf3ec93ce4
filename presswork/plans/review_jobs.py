"""Jobs that tell editors which stories and outlets to look at."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.models.linear import linear_scores
from presswork.operators import corpus as cp
from presswork.plans.bayes_jobs import _fit_all, out_of_fold, ranked_sections
from presswork.plans.features import Corpora
from presswork.plans.text_jobs import unmasked_docs
from presswork.session import run_dir, stored
from presswork.sources.sinks import write_table
from presswork.sources.tables import Inputs

#: Rows, stories and label mix per outlet; each story's label counts once, where its highest revision came from.
OUTLET_SKEW_SQL = """
with latest as (select *, row_number() over (partition by story_id order by revision desc) as place from story_train),
labels as (select outlet, section from latest where place = 1)
select d.outlet, d.row_count, d.row_count / (select count(*) from story_train) as row_share, d.story_count,
       coalesce(s0, 0) as section_0, coalesce(s1, 0) as section_1, coalesce(s2, 0) as section_2, coalesce(s3, 0) as section_3,
       coalesce(n, 0) as no_section
from (select outlet, count(*) as row_count, count(distinct story_id) as story_count from story_train group by outlet) as d
left join (select outlet, count(*) filter (where section = 0) as s0, count(*) filter (where section = 1) as s1,
                  count(*) filter (where section = 2) as s2, count(*) filter (where section = 3) as s3,
                  count(*) filter (where section is null or section not in (0, 1, 2, 3)) as n
           from labels group by outlet) as m on d.outlet = m.outlet
"""


def outlet_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, share of all rows, stories and label mix of each outlet, to watch those that send far more than others."""
    rows = Inputs(spark, folder).story_train.select("story_id", "revision", "section", "outlet")
    # One row per outlet and story first, so that an outlet with very many rows is no hot spot.
    per_story = rows.groupBy("outlet", "story_id").agg(F.count(F.lit(1)).alias("n"))
    sent = per_story.groupBy("outlet").agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("story_count"))
    labels = [F.count_if(F.col("section") == s).alias(f"section_{s}") for s in cp.SECTIONS]
    mix = cp.latest_revisions(rows).groupBy("outlet").agg(*labels, F.count_if(~cp.valid_section("section")).alias("no_section"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in mix.columns[1:]]
    return (sent.join(mix, "outlet", "left")
            .select("outlet", "row_count", (F.col("row_count") / F.lit(rows.count())).alias("row_share"), "story_count", *counts))


def _margin(ranked: Column) -> Column:
    """How far the best score lies above the second, to six decimals; null for a single section."""
    return F.round(F.get(ranked, F.lit(1))["less"] - F.get(ranked, F.lit(0))["less"], 6)


def least_margin(labelled: DataFrame, share: float) -> DataFrame:
    """One row ``threshold, right, stories``: the smallest ``margin`` from which on at least ``share`` of the stories are right.

    ``labelled`` has ``margin`` and the boolean ``right``.  Margins are added
    up from the largest down, first within tenths and then over the few tenths.
    """
    equal = (labelled.where("margin is not null").groupBy("margin").agg(F.count(F.lit(1)).alias("n"), F.count_if("right").alias("r"))
             .withColumn("tenth", F.floor(F.col("margin") * 10)))
    down = Window.orderBy(F.desc("tenth")).rowsBetween(Window.unboundedPreceding, -1)
    before = (equal.groupBy("tenth").agg(F.sum("n").alias("n"), F.sum("r").alias("r"))
              .select("tenth", *[F.coalesce(F.sum(c).over(down), F.lit(0)).alias(f"{c}_before") for c in "nr"]))
    within = Window.partitionBy("tenth").orderBy(F.desc("margin"))
    sums = equal.join(before, "tenth").select("margin", *[(F.col(f"{c}_before") + F.sum(c).over(within)).alias(c) for c in "nr"])
    best = F.min(F.when(F.col("r") >= share * F.col("n"), F.struct("margin", "r", "n")))
    return sums.agg(best.alias("x")).select(F.col("x.margin").alias("threshold"), F.col("x.r").alias("right"), F.col("x.n").alias("stories"))


def confident_section_routing(spark: SparkSession, folder: str, share: float = 0.99, out_dir: str | None = None) -> DataFrame:
    """``story_id, prediction, margin, threshold, automatic``: which scoring stories can be filed without an editor.

    The threshold comes from labelled stories judged by models that never saw
    their labels.  The stories for editors and a summary are written as tables.
    """
    c, out = Corpora(spark, folder), out_dir or run_dir(spark, "section_routing", folder)
    held_out = out_of_fold(c).select((F.get("ranked", F.lit(0))["section"] == F.col("section")).alias("right"), _margin(F.col("ranked")).alias("margin"))
    limit = least_margin(held_out, share).first()
    tfidf, _, nb = _fit_all(c)
    scores = linear_scores(tfidf.weigh(c.score_counts, capped=False), nb.coefficients(), nb.priors, c.score_docs)
    routed = (scores.select("story_id", ranked_sections(nb).alias("ranked"))
              .select("story_id", F.col("ranked")[0]["section"].alias("prediction"), _margin(F.col("ranked")).alias("margin"),
                      F.lit(limit.threshold).cast("double").alias("threshold"))
              .withColumn("automatic", F.coalesce(F.col("margin") >= F.col("threshold"), F.lit(False))))
    routed = write_table(routed, f"{out}/routed")
    write_table(routed.where("not automatic").join(c.inputs.story_score, "story_id"), f"{out}/for_editors")
    accuracy = limit.right / limit.stories if limit.stories else None
    write_table(routed.agg(F.lit(limit.threshold).cast("double").alias("threshold"), F.lit(accuracy).cast("double").alias("accuracy"),
                           F.avg(F.col("automatic").cast("double")).alias("automatic_share")), f"{out}/summary")
    return routed


def label_error_review(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """``story_id, section, prediction, margin, copies, contradicting``: labelled stories that may be in the wrong section.

    They are those that a model which never saw their label files elsewhere,
    and those whose cleaned text also occurs under another section.  ``margin``
    tells how much better the model likes its own choice.  The list is also
    written with each story as delivered.
    """
    c, out = Corpora(spark, folder), out_dir or run_dir(spark, "label_review", folder)
    best, own = F.get("ranked", F.lit(0)), F.get(F.filter("ranked", lambda x: x["section"] == F.col("section")), F.lit(0))
    judged = out_of_fold(c).select("story_id", "section", best["section"].alias("prediction"), (own["less"] - best["less"]).alias("margin"))
    texts = c.train_docs.where("doc <> ''").select("story_id", F.md5("doc").alias("text")).join(c.labels, "story_id")
    by_section = texts.groupBy("text", "section").agg(F.count(F.lit(1)).alias("n"))
    several = by_section.groupBy("text").agg(F.sum("n").alias("all")).where(F.col("all") > 1)
    alike = (texts.join(several, "text").join(by_section, ["text", "section"])
             .select("story_id", (F.col("all") - 1).alias("copies"), (F.col("all") - F.col("n")).alias("contradicting")))
    counts = [F.coalesce(x, F.lit(0)).alias(x) for x in ("copies", "contradicting")]
    listed = write_table(judged.join(alike, "story_id", "left").select("story_id", "section", "prediction", "margin", *counts)
                         .where("prediction <> section or contradicting > 0"), f"{out}/suspects")
    write_table(listed.join(cp.latest_revisions(c.inputs.story_train).drop("section"), "story_id"), f"{out}/with_stories")
    return listed


def original_scoring_comparison(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each scoring story's section with names masked or not, and with the IDF of the labelled or of the scoring stories.

    Also writes the stories whose section with names left and the scoring stories' IDF
    differs from that with names masked and the labelled stories' IDF.
    """
    c = Corpora(spark, folder)
    tfidf, _, nb = _fit_all(c)
    best, second = (F.get("r", F.lit(i)) for i in (0, 1))
    out = None
    unmasked = stored(unmasked_docs(c.inputs, c.lexicons))
    for masked, docs, counts in ((True, c.score_docs, c.score_counts), (False, unmasked, stored(tfidf.counts(unmasked)))):
        for idf in ("labelled", "scoring"):
            weights = tfidf.weigh(counts, refit_idf=idf == "scoring", n_docs=c.n_score, capped=False)
            ranked = linear_scores(weights, nb.coefficients(), nb.priors, docs).select("story_id", ranked_sections(nb).alias("r"))
            part = ranked.select("story_id", F.lit(masked).alias("masked"), F.lit(idf).alias("idf"), best["section"].alias("prediction"),
                                 (second["less"] - best["less"]).alias("margin"))
            out = part if out is None else out.unionByName(part)
    folder_out = out_dir or run_dir(spark, "scoring_comparison", folder)
    rows = write_table(out, f"{folder_out}/settings")
    before = rows.where("not masked and idf = 'scoring'").select("story_id", F.col("prediction").alias("before"))
    after = rows.where("masked and idf = 'labelled'").select("story_id", F.col("prediction").alias("after"))
    write_table(before.join(after, "story_id").where("before <> after"), f"{folder_out}/changed")
    return rows
