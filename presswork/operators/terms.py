"""Term statistics, vocabulary selection and TF-IDF weights.

Long-form throughout: ``story_id, term, tf`` rows instead of dense
vectors.  Documents come out of the token pipeline hash-partitioned by
``story_id``; counting terms per ``(story_id, term)`` and normalising each
story's weights over a ``story_id`` window then reuse that partitioning, so
the only shuffles are the per-term document-frequency aggregate (partial,
map-side combined) and, for an uncapped vocabulary beyond the broadcast
size, the join to the vocabulary.

IDF is the smoothed form ``ln((1 + N) / (1 + df)) + 1`` and every story's
weights are scaled to unit L2 norm.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork.operators.ranking import rank_within

#: A term is a maximal run of two or more word characters (letters, digits, underscore).
TERM_PATTERN = r"(?U)[\p{L}\p{N}_]{2,}"


def term_counts(docs: DataFrame, stop_words: list[str], doc_col: str = "doc",
                key: str = "story_id") -> DataFrame:
    """``story_id, term, tf``: occurrences of each non-stop-word term per document."""
    terms = docs.select(key, F.explode(F.regexp_extract_all(F.coalesce(F.col(doc_col), F.lit("")),
                                                            F.lit(TERM_PATTERN), 0)).alias("term"))
    terms = terms.withColumn("term", F.lower("term"))
    if stop_words:
        terms = terms.where(~F.col("term").isin(*stop_words))
    return terms.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def term_statistics(tf: DataFrame) -> DataFrame:
    """``term, df, cf``: documents containing the term and its total count."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf"))


def prune_terms(stats: DataFrame, n_docs: int, min_df: float = 3, max_df: float = 0.5) -> DataFrame:
    """Keep terms with ``min_df <= df <= max_df * N`` (both bounds inclusive).

    Integer bounds are document counts; a float below 1 is a share of N
    (as ``max_df=0.5``).
    """
    lo = min_df if isinstance(min_df, int) or min_df >= 1 else min_df * n_docs
    hi = max_df * n_docs if isinstance(max_df, float) and max_df <= 1.0 else max_df
    return stats.where((F.col("df") >= F.lit(lo)) & (F.col("df") <= F.lit(float(hi))))


def top_terms(pruned: DataFrame, k: int | None) -> DataFrame:
    """``term_id, term, df, cf``: the k highest-cf terms, numbered in code-point order of term.

    Ties at the cut-off keep the alphabetically first terms.  ``k=None``
    keeps every term; the numbering is then a distributed rank.
    """
    if k is not None:
        kept = pruned.orderBy(F.desc("cf"), F.asc("term")).limit(int(k))
        w = Window.orderBy("term")
        return kept.select((F.row_number().over(w) - 1).cast("int").alias("term_id"), "term", "df", "cf")
    ranked = rank_within(pruned, [], "term")
    return ranked.select(F.col("rank").cast("int").alias("term_id"), "term", "df", "cf")


def with_idf(vocab: DataFrame, n_docs: int, df_col: str = "df") -> DataFrame:
    """Add ``idf = ln((1 + N) / (1 + df)) + 1``."""
    return vocab.withColumn("idf", F.log((F.lit(1.0) + F.lit(n_docs)) / (F.lit(1.0) + F.col(df_col))) + 1.0)


def tfidf_weights(tf: DataFrame, vocab_idf: DataFrame, key: str = "story_id",
                  broadcast_vocab: bool = False) -> DataFrame:
    """``story_id, term, term_id, weight``: unit-L2 TF-IDF over vocabulary terms only."""
    v = vocab_idf.select("term", "term_id", "idf")
    if broadcast_vocab:
        v = F.broadcast(v)
    raw = tf.join(v, "term").withColumn("raw", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", "term_id", (F.col("raw") / norm).alias("weight"))


@dataclass
class TfidfModel:
    """A fitted vocabulary: ``term_id, term, df, cf, idf`` plus the corpus size it saw."""

    vocabulary: DataFrame
    n_docs: int
    stop_words: list[str]

    def counts(self, docs: DataFrame, key: str = "story_id") -> DataFrame:
        return term_counts(docs, self.stop_words, key=key)

    def transform(self, docs: DataFrame, key: str = "story_id", refit_idf: bool = False,
                  n_docs: int | None = None, capped: bool = True) -> DataFrame:
        """Weights of ``docs`` on this vocabulary.

        ``refit_idf=True`` recomputes IDF on ``docs`` themselves (N is their
        count including empty docs), so a story's weights then depend on its
        batch; the default uses the fitted IDF.
        """
        n = docs.count() if refit_idf and n_docs is None else n_docs
        return self.weigh(self.counts(docs, key), key, refit_idf, n, capped)

    def weigh(self, tf: DataFrame, key: str = "story_id", refit_idf: bool = False, n_docs: int | None = None,
              capped: bool = True) -> DataFrame:
        """As :meth:`transform`, from the documents' :func:`term_counts`; to refit, it needs their number."""
        vocab = self.vocabulary
        if refit_idf:
            sdf = (tf.join(vocab.select("term"), "term", "left_semi")
                   .groupBy("term").agg(F.count(F.lit(1)).alias("s_df")))
            vocab = with_idf(vocab.select("term_id", "term").join(sdf, "term"), n_docs, "s_df")
        return tfidf_weights(tf, vocab, key, broadcast_vocab=capped)

    def save(self, path: str) -> None:
        self.vocabulary.write.mode("overwrite").parquet(path)


def fit_tfidf(docs: DataFrame, stop_words: list[str], k: int | None = 3500, min_df: float = 3,
              max_df: float = 0.5, key: str = "story_id", n_docs: int | None = None) -> TfidfModel:
    """Fit vocabulary and IDF on ``docs`` (N counts empty docs too)."""
    n = n_docs if n_docs is not None else docs.count()
    return fit_counts(term_counts(docs, stop_words, key=key), n, stop_words, k, min_df, max_df)


def fit_counts(tf: DataFrame, n_docs: int, stop_words: list[str], k: int | None = 3500, min_df: float = 3,
               max_df: float = 0.5) -> TfidfModel:
    """As :func:`fit_tfidf`, from the :func:`term_counts` of ``n_docs`` documents."""
    vocab = with_idf(top_terms(prune_terms(term_statistics(tf), n_docs, min_df, max_df), k), n_docs)
    return TfidfModel(vocab, n_docs, stop_words)


def holdout_size(ratio: float, n: int) -> int:
    """``ceil(ratio * n)`` stories, the size of a holdout of share ``ratio``."""
    return int(math.ceil(ratio * n))
