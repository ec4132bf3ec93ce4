"""Shared preparation of the classifier's documents and features.

:class:`Corpora` reads the inputs once, builds the name list shared by
the labelled and scoring corpora, and keeps the cleaned documents and their
term counts stored for the many fits that read them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import corpus as cp
from presswork.operators import names as nm
from presswork.operators import tokens as tk
from presswork.operators.lexicon import Lexicons, load_lexicons
from presswork.operators.masking import NameMask
from presswork.operators.terms import TfidfModel, fit_counts, term_counts
from presswork.session import stored
from presswork.sources.tables import Inputs


class Corpora:
    """Cleaned labelled and scoring documents of one input folder.

    With ``materialize=True`` (the default) documents, token dictionaries,
    term counts and vocabularies are stored below the session's shared checkpoint
    folder once built: later plans start from the stored rows instead of repeating
    the text pipeline, and know from their size which tables are small enough to
    be sent to all tasks.
    """

    def __init__(self, spark: SparkSession, folder: str, materialize: bool = True):
        self.spark = spark
        self.inputs = Inputs(spark, folder)
        self.materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        return stored(df) if self.materialize else df

    @cached_property
    def lexicons(self) -> Lexicons:
        return load_lexicons(self.inputs)

    @cached_property
    def gazetteer(self) -> DataFrame:
        return nm.build_gazetteer(self.inputs.film_catalog, self.inputs.actor_ranking)

    @cached_property
    def mask(self) -> NameMask:
        return NameMask(self.gazetteer)

    @cached_property
    def labelled(self) -> DataFrame:
        """The clean labelled corpus (latest valid revision per story)."""
        return cp.labelled_corpus(self.inputs.story_train)

    @cached_property
    def scoring(self) -> DataFrame:
        return cp.score_corpus(self.inputs.story_score)

    @cached_property
    def labels(self) -> DataFrame:
        # Rows of one revision are copies, so the text need not be read to choose among them.
        rows = self.inputs.story_train.select("story_id", "revision", "section")
        return cp.latest_revisions(rows).where(cp.valid_section("section")).select("story_id", "section")

    def _docs(self, stories: DataFrame) -> DataFrame:
        # Each corpus has its own dictionary, so that jobs on one of them never clean the other.
        texts = self._keep(tk.clean_text(stories, self.mask, normalize=False))
        return self._keep(tk.stemmed_docs(texts, self.lexicons))

    @cached_property
    def train_docs(self) -> DataFrame:
        return self._docs(self.labelled)

    @cached_property
    def score_docs(self) -> DataFrame:
        return self._docs(self.scoring)

    @cached_property
    def train_counts(self) -> DataFrame:
        """``story_id, term, tf`` of the labelled documents, for jobs that read them more than once."""
        return self._keep(term_counts(self.train_docs, self.lexicons.stop_words))

    @cached_property
    def score_counts(self) -> DataFrame:
        return self._keep(term_counts(self.score_docs, self.lexicons.stop_words))

    @cached_property
    def n_train(self) -> int:
        return self.train_docs.count()

    @cached_property
    def n_score(self) -> int:
        return self.score_docs.count()

    def fit_tfidf(self, k: int | None = 3500, min_df: float = 3, max_df: float = 0.5,
                  counts: DataFrame | None = None, n_docs: int | None = None) -> TfidfModel:
        """Vocabulary and IDF of all labelled documents, or of the ``n_docs`` that ``counts`` come from."""
        tf, n = (self.train_counts, self.n_train) if counts is None else (counts, n_docs)
        model = fit_counts(tf, n, self.lexicons.stop_words, k, min_df, max_df)
        model.vocabulary = self._keep(model.vocabulary)
        return model

    def all_docs(self) -> DataFrame:
        """``story_id, corpus, doc`` for both corpora."""
        return (self.train_docs.withColumn("corpus", F.lit("train"))
                .unionByName(self.score_docs.withColumn("corpus", F.lit("score")))
                .select("story_id", "corpus", "doc"))
