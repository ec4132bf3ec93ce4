"""Classifier jobs: one model per query, full-fit scoring, holdout reports, comparison."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.models import classifiers as clf
from presswork.operators import evaluation as ev
from presswork.operators import sampling as sp
from presswork.plans.feature_jobs import FeatureSet
from presswork.plans.features import Corpora
from presswork.session import run_dir
from presswork.sources.sinks import write_table

#: Vocabulary of the single-model jobs: top 3,500 pruned terms, fixed (training) IDF for scoring.
MODEL_VOCAB = dict(k=3500, min_df=3, max_df=0.5, holdout_ratio=0.0, refit_scoring_idf=False)


def fit_and_score(spark: SparkSession, folder: str, name: str, k: int | None = 3500) -> DataFrame:
    """Train classifier ``name`` on all labelled stories and predict every scoring story."""
    c = Corpora(spark, folder)
    fs = FeatureSet(c, **{**MODEL_VOCAB, "k": k})
    train_f, train_s = fs.part("train")
    score_f, score_s = fs.part("score")
    model = clf.make(name).fit(train_f, train_s, fs.n_features, fs.model.vocabulary)
    out = model.predict(score_f, score_s)
    if name == "ridge_cv":
        out = out.withColumn("alpha", F.lit(float(model.alpha)))
    return out


def logistic_regression_sections(spark, folder):
    return fit_and_score(spark, folder, "logistic_regression")


def svm_one_vs_one_sections(spark, folder):
    return fit_and_score(spark, folder, "svm_one_vs_one")


def svm_one_vs_rest_sections(spark, folder):
    return fit_and_score(spark, folder, "svm_one_vs_rest")


def ridge_classifier_sections(spark, folder):
    return fit_and_score(spark, folder, "ridge", k=None)


def ridge_cv_sections(spark, folder):
    return fit_and_score(spark, folder, "ridge_cv", k=None)


def random_forest_sections(spark, folder):
    return fit_and_score(spark, folder, "random_forest")


def extra_trees_sections(spark, folder):
    return fit_and_score(spark, folder, "extra_trees")


def mlp_two_layer_sections(spark, folder):
    return fit_and_score(spark, folder, "mlp_two_layer")


def mlp_one_layer_sections(spark, folder):
    return fit_and_score(spark, folder, "mlp_one_layer")


def boosted_trees_sections(spark, folder):
    return fit_and_score(spark, folder, "boosted_trees")


def quadratic_discriminant_sections(spark, folder):
    return fit_and_score(spark, folder, "quadratic_discriminant")


def full_fit_svm_scoring(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One-vs-one SVM on every labelled story (2,350 terms); scored stories and vocabulary written."""
    c = Corpora(spark, folder)
    fs = FeatureSet(c, k=2350, min_df=3, max_df=0.5, holdout_ratio=0.0, refit_scoring_idf=True)
    train_f, train_s = fs.part("train")
    score_f, score_s = fs.part("score")
    model = clf.make("svm_one_vs_one").fit(train_f, train_s, fs.n_features)
    preds = model.predict(score_f, score_s).withColumnRenamed("prediction", "section")
    out = out_dir or run_dir(spark, "full_fit_svm", folder)
    fs.model.save(f"{out}/vocabulary")
    scored = c.inputs.story_score.select("story_id", "story").join(preds, "story_id", "left")
    return write_table(scored, f"{out}/scored")


def train_holdout_svm_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """``part, true_section, predicted, n`` of the SVM on its training part and its holdout quarter."""
    c = Corpora(spark, folder)
    fs = FeatureSet(c, k=1500, min_df=5, max_df=0.7, holdout_ratio=0.25, refit_scoring_idf=True)
    train_f, train_s = fs.part("train")
    model = clf.make("svm_one_vs_one").fit(train_f, train_s, fs.n_features)
    parts = []
    for part in ("train", "holdout"):
        f, s = fs.part(part)
        parts.append(model.predict(f, s).join(s.select("story_id", "label"), "story_id")
                     .withColumn("part", F.lit(part)))
    labelled = parts[0].unionByName(parts[1])
    out = out_dir or run_dir(spark, "train_holdout_svm", folder)
    per_part = (labelled.groupBy("part").agg(F.count(F.lit(1)).alias("n"),
                                             F.sum((F.col("label") == F.col("prediction")).cast("long")).alias("correct"))
                .withColumn("accuracy", F.col("correct") / F.col("n")))
    write_table(per_part, f"{out}/accuracy")
    sf, ss = fs.part("score")
    write_table(model.predict(sf, ss), f"{out}/score_predictions")
    return ev.confusion_matrix(labelled, "label", "prediction", group=["part"]).select(
        "part", "true_section", "predicted", "n")


MODEL_NAMES = ["naive_bayes", "logistic_regression", "svm_one_vs_one", "svm_one_vs_rest", "ridge", "ridge_cv",
               "random_forest", "extra_trees", "mlp_two_layer", "mlp_one_layer"]
VOTERS = ["mlp_one_layer", "logistic_regression", "svm_one_vs_one", "ridge", "naive_bayes", "extra_trees",
          "mlp_two_layer"]


#: Model fits whose Spark jobs run side by side.
FITS_AT_ONCE = 6


def evaluate_models(fs: FeatureSet, folds: DataFrame, names: list[str], out: str | None = None) -> tuple[DataFrame, dict]:
    """Fit each model on the training part; holdout accuracy, report, confusion and 3-fold scores.

    Returns the comparison table and the fitted models by name.
    """
    spark = fs.corpora.spark
    train_f, train_s = fs.part("train")
    hold_f, hold_s = fs.part("holdout")
    fold_s = train_s.join(folds.select("story_id", "fold"), "story_id").checkpoint()
    fold_f = train_f.join(fold_s.select("story_id", "fold"), "story_id").checkpoint()

    def whole(name: str) -> tuple:
        m = clf.make(name).fit(train_f, train_s, fs.n_features, fs.model.vocabulary)
        hold = m.predict(hold_f, hold_s).join(hold_s.select("story_id", "label"), "story_id").checkpoint()
        if out:
            write_table(ev.classification_report(hold, "label", "prediction"), f"{out}/{name}/report")
            write_table(ev.confusion_matrix(hold, "label", "prediction"), f"{out}/{name}/confusion")
        return m, ev.accuracy(hold, "label", "prediction").first()

    def without(name: str, fold: int) -> float | None:
        rest, own = F.col("fold") != fold, F.col("fold") == fold
        m = clf.make(name).fit(fold_f.where(rest), fold_s.where(rest), fs.n_features, fs.model.vocabulary)
        stories = fold_s.where(own)
        scored = m.predict(fold_f.where(own), stories).join(stories.select("story_id", "label"), "story_id")
        return ev.accuracy(scored, "label", "prediction").first()["accuracy"]

    # The fits do not depend on each other, so Spark runs the jobs of several at once.
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        wholes = {name: pool.submit(whole, name) for name in names}
        parts = {name: [pool.submit(without, name, fold) for fold in range(3)] for name in names}
        fitted = {name: f.result()[0] for name, f in wholes.items()}
        rows = [(name, int(wholes[name].result()[1]["n"]), wholes[name].result()[1]["accuracy"],
                 *[f.result() for f in parts[name]]) for name in names]
    table = spark.createDataFrame(rows, "model string, holdout_n bigint, holdout_accuracy double, "
                                        "cv_fold_0 double, cv_fold_1 double, cv_fold_2 double")
    return table, fitted


def model_comparison(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ten classifiers on one shared feature set: holdout accuracy and three-fold accuracies."""
    c = Corpora(spark, folder)
    fs = FeatureSet(c, k=3500, min_df=3, max_df=0.5, holdout_ratio=0.0005, refit_scoring_idf=True)
    folds = sp.stratified_folds(c.labels, 3)
    out = out_dir or run_dir(spark, "model_comparison", folder)
    table, _ = evaluate_models(fs, folds, MODEL_NAMES, out)
    return write_table(table, f"{out}/comparison")
