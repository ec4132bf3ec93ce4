"""Jobs over term statistics, vocabularies, TF-IDF features and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import sampling as sp
from presswork.operators import terms as tm
from presswork.plans.features import Corpora
from presswork.session import run_dir, stored

#: Relative standard deviation of the approximate distinct counts.
APPROX_RSD = 0.01


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``story_id, term, tf`` over the cleaned labelled documents."""
    c = Corpora(spark, folder, materialize=False)
    return tm.term_counts(c.train_docs, c.lexicons.stop_words)


def _pruned(c: Corpora, min_df: float = 3, max_df: float = 0.5) -> DataFrame:
    stats = tm.term_statistics(tm.term_counts(c.train_docs, c.lexicons.stop_words))
    return tm.prune_terms(stats, c.n_train, min_df, max_df)


def term_doc_frequency_pruning(spark: SparkSession, folder: str) -> DataFrame:
    """``term, df, cf`` of terms with 3 <= df <= 0.5 N."""
    return _pruned(Corpora(spark, folder))


def top_vocabulary_terms(spark: SparkSession, folder: str, k: int = 3500) -> DataFrame:
    """``term_id, term, df, cf``: the k highest-cf pruned terms, numbered alphabetically."""
    return tm.top_terms(_pruned(Corpora(spark, folder)), k)


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """``term, df, idf`` over all pruned terms of the labelled corpus."""
    c = Corpora(spark, folder)
    return c.fit_tfidf(k=None).vocabulary.select("term", "df", "idf")


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``story_id, term, weight``: unit TF-IDF of every labelled story over all pruned terms."""
    c = Corpora(spark, folder)
    model = c.fit_tfidf(k=None)
    return model.weigh(c.train_counts, capped=False).select("story_id", "term", "weight")


def tfidf_scoring_fixed_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """``story_id, term, weight`` of scoring stories with the labelled vocabulary and IDF."""
    c = Corpora(spark, folder)
    model = c.fit_tfidf(k=None)
    return model.weigh(c.score_counts, capped=False).select("story_id", "term", "weight")


def tfidf_scoring_refit_idf(spark: SparkSession, folder: str) -> DataFrame:
    """``story_id, term, weight`` of scoring stories, IDF refitted on the scoring corpus."""
    c = Corpora(spark, folder)
    model = c.fit_tfidf(k=None)
    return (model.weigh(c.score_counts, refit_idf=True, n_docs=c.n_score, capped=False)
            .select("story_id", "term", "weight"))


def holdout_split(spark: SparkSession, folder: str, ratio: float = 0.25, seed: int = sp.SEED) -> DataFrame:
    """``story_id, split``: exactly ceil(ratio N) seeded holdout stories."""
    c = Corpora(spark, folder)
    return sp.exact_holdout(c.labels, ratio, seed)


def stratified_folds(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """``story_id, section, fold``: k unshuffled stratified folds."""
    c = Corpora(spark, folder)
    return sp.stratified_folds(c.labels, k)


def approx_term_doc_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``term, df_estimate``: approximate number of labelled stories containing each term.

    A HyperLogLog++ sketch per term over the story ids of its occurrences:
    no exact distinct count, mergeable partial sketches, fixed memory per term.
    """
    c = Corpora(spark, folder, materialize=False)
    occ = c.train_docs.select("story_id", F.explode(F.regexp_extract_all("doc", F.lit(tm.TERM_PATTERN), 0)).alias("term"))
    occ = occ.withColumn("term", F.lower("term"))
    if c.lexicons.stop_words:
        occ = occ.where(~F.col("term").isin(*c.lexicons.stop_words))
    return occ.groupBy("term").agg(F.greatest(F.approx_count_distinct("story_id", APPROX_RSD).cast("double"),
                                              F.lit(1.0)).alias("df_estimate"))


def approx_vocabulary_size(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """``section, distinct_terms``: approximate distinct terms per section and (-1) overall."""
    c = Corpora(spark, folder, materialize=False)
    tf = tm.term_counts(c.train_docs, c.lexicons.stop_words).join(c.labels, "story_id")
    per = tf.groupBy("section").agg(F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms"))
    sections = c.labels.select("section").distinct()
    per = sections.join(per, "section", "left").select("section", F.coalesce("distinct_terms", F.lit(0.0)).alias("distinct_terms"))
    total = tf.agg(F.lit(-1).alias("section"), F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms"))
    return per.unionByName(total)


class FeatureSet:
    """Labelled and scoring features of one vocabulary, with the split column.

    ``table`` has ``story_id, part, label, term_id, term, weight`` with part
    'train', 'holdout' or 'score'.  ``stories`` lists every story with its
    part and label, including stories without any vocabulary term, which
    still get predictions.
    """

    def __init__(self, corpora: Corpora, k: int | None = 3500, min_df: float = 3, max_df: float = 0.5,
                 holdout_ratio: float = 0.0005, seed: int = sp.SEED, refit_scoring_idf: bool = True,
                 materialize: bool = True):
        c = corpora
        self.corpora = c
        self.model = c.fit_tfidf(k, min_df, max_df)
        split = sp.exact_holdout(c.labels, holdout_ratio, seed, n=c.n_train) if holdout_ratio > 0 else \
            c.labels.select("story_id", F.lit("train").alias("split"))
        labelled = c.labels.join(split, "story_id").select("story_id", F.col("split").alias("part"),
                                                            F.col("section").alias("label"))
        scoring = c.score_docs.select("story_id", F.lit("score").alias("part"), F.lit(None).cast("int").alias("label"))
        self.stories = labelled.unionByName(scoring)
        train_w = self.model.weigh(c.train_counts, capped=k is not None).join(labelled, "story_id")
        score_w = self.model.weigh(c.score_counts, refit_idf=refit_scoring_idf, n_docs=c.n_score,
                                   capped=k is not None).join(scoring, "story_id")
        table = train_w.unionByName(score_w).select("story_id", "part", "label", "term_id", "term", "weight")
        if materialize:
            table, self.stories = stored(table), stored(self.stories)
        self.table = table
        self.n_features = self.model.vocabulary.count()

    def part(self, name: str) -> tuple[DataFrame, DataFrame]:
        """(features, stories) of one part."""
        return (self.table.where(F.col("part") == name), self.stories.where(F.col("part") == name))

    def classes(self) -> list[int]:
        return sorted(r[0] for r in self.stories.where("part != 'score'").select("label").distinct().collect())


def section_feature_build(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """``story_id, part, label, term_id, weight`` for training, holdout and scoring stories.

    Vocabulary (3,500 terms, min_df 3, max_df 0.5) and IDF are fitted on all
    labelled stories; scoring IDF is refitted on the scoring corpus, as the
    original job does.  The vocabulary is saved next to the features.
    """
    c = Corpora(spark, folder)
    fs = FeatureSet(c)
    out = out_dir or run_dir(spark, "features", folder)
    fs.model.save(f"{out}/vocabulary")
    return fs.table.select("story_id", "part", "label", "term_id", "weight")
