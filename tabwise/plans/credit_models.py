"""Credit-default modelling: sampling, tuning and scoring classifiers on the credit table.

Rows: the credit feature table, undersampled to 5,000 class-0 ids plus every
class-1 id, then split 80/20 with class proportions kept.  Everything that
learns (scaling, projection, oversampling, models) is fitted on training rows
only; test rows are scored once by the refitted best model.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.models import zoo
from tabwise.models.experiments import (SEED, Candidate, ModelFrame, boosted_candidates, all_candidates,
                                        network_metrics, network_test_scores,
                                        experiment_table, forest_candidates, gbt_candidates, knn_candidates,
                                        logistic_candidates, project_frame, run_treatment, score_model,
                                        tuned_models)
from tabwise.models.trees import NO_LIMIT, Ensemble
from tabwise.models.tuning import balanced, grid_search
from tabwise.operators import curves, scaling
from tabwise.models.experiments import prepare
from tabwise.operators.smote import smote
from tabwise.plans.credit import MODEL_INPUTS, SCALED_INPUTS, credit_feature_table

MAJORITY_SAMPLE = 5000


def credit_frame(spark: SparkSession, base: str) -> ModelFrame:
    """The undersampled, split and scaled credit rows shared by the credit model queries."""
    return prepare(credit_feature_table(spark, base), MODEL_INPUTS, SCALED_INPUTS, "target", MAJORITY_SAMPLE)


def _grid_table(spark: SparkSession, results: list[dict], columns: list[tuple[str, str]]) -> DataFrame:
    rows = [tuple(r["params"][name] for name, _ in columns) + (r["mean_accuracy"], r["std_accuracy"], r["rank"])
            for r in results]
    schema = ", ".join(f"{n} {t}" for n, t in columns) + ", mean_accuracy double, std_accuracy double, rank int"
    return spark.createDataFrame(rows, schema)


def credit_logistic_grid(spark: SparkSession, base: str) -> DataFrame:
    """Five-fold accuracy of L2 logistic regression for C in 0.01, 0.1, 1, 100."""
    frame = credit_frame(spark, base)
    res = grid_search(frame.train, logistic_candidates())
    return _grid_table(spark, res, [("c", "double")])


def credit_knn_grid(spark: SparkSession, base: str) -> DataFrame:
    """Five-fold accuracy of k-nearest-neighbour voting for k 2..7, Euclidean or Manhattan."""
    frame = credit_frame(spark, base)
    res = grid_search(frame.train, knn_candidates())
    return _grid_table(spark, res, [("k", "int"), ("metric", "string")])


def credit_gbt_grid(spark: SparkSession, base: str) -> DataFrame:
    """Five-fold accuracy of gradient-boosted trees over depth 2..5 and minimum leaf 2..6."""
    frame = credit_frame(spark, base)
    res = grid_search(frame.train, gbt_candidates())
    return _grid_table(spark, res, [("max_depth", "int"), ("min_leaf", "int")])


def credit_forest_grid(spark: SparkSession, base: str) -> DataFrame:
    """Five-fold accuracy of random forests over impurity, depth and minimum leaf size."""
    frame = credit_frame(spark, base)
    res = grid_search(frame.train, forest_candidates())
    return _grid_table(spark, res, [("impurity", "string"), ("max_depth", "int"), ("min_leaf", "int")])


def credit_boosted_grid(spark: SparkSession, base: str) -> DataFrame:
    """Five-fold accuracy of the deeper boosted-tree preset over depth, learning rate and tree count."""
    frame = credit_frame(spark, base)
    res = grid_search(frame.train, boosted_candidates())
    return _grid_table(spark, res, [("max_depth", "int"), ("learning_rate", "double"), ("n_trees", "int")])


def credit_default_experiments(spark: SparkSession, base: str) -> DataFrame:
    """Five tuned classifiers under plain, PCA, SMOTE and SMOTE + PCA treatments, scored on test rows."""
    frame = credit_frame(spark, base)
    grids = all_candidates()
    rows = []
    for treatment, fr in (("plain", frame), ("pca", project_frame(frame)), ("smote", frame), ("smote_pca", frame)):
        rows += run_treatment(fr, treatment, grids)
    return experiment_table(spark, rows)


def credit_out_of_fold_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every training id scored by each tuned model fitted without that id's fold."""
    frame = credit_frame(spark, base)
    parts = []
    for model, cand in tuned_models(frame).items():
        for f in range(5):
            tr = frame.train.filter(F.col("fold") != f)
            va = frame.train.filter(F.col("fold") == f)
            s = score_model(cand, tr, va).select(F.lit(model).alias("model"), "id", F.lit(f).alias("fold"),
                                                 F.col("label").cast("int").alias("target"), "probability")
            parts.append(s.checkpoint())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int"))


def credit_model_curves(spark: SparkSession, base: str) -> DataFrame:
    """ROC and precision-recall curves with areas per model from out-of-fold scores."""
    oof = credit_out_of_fold_scores(spark, base).checkpoint()
    counts = curves.score_counts(oof, "probability", "target", ["model"]).checkpoint()
    roc = curves.roc_points(counts, ["model"]).select("model", F.lit("roc").alias("curve"), "point", "threshold",
                                                      F.col("fpr").alias("x"), F.col("tpr").alias("y"))
    pr = curves.pr_points(counts, ["model"]).select("model", F.lit("pr").alias("curve"), "point", "threshold",
                                                    F.col("recall").alias("x"), F.col("precision").alias("y"))
    areas = curves.curve_areas(counts, ["model"]).select("model", "roc_auc", "average_precision", "pr_auc")
    return roc.unionByName(pr).join(areas, "model")


def credit_holdout_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall, F1, support and confusion counts of each tuned model on test rows."""
    frame = credit_frame(spark, base)
    parts = []
    for model, cand in tuned_models(frame).items():
        s = score_model(cand, frame.train, frame.test).withColumn("model", F.lit(model))
        parts.append(s.checkpoint())
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return curves.confusion_report(scored.withColumn("label", F.col("label").cast("int")), "label", "prediction",
                                   ["model"])


def credit_balanced_weight_models(spark: SparkSession, base: str) -> DataFrame:
    """Test report of a logistic model and a forest that were tuned and fitted with balanced class weights."""
    frame = credit_frame(spark, base)
    train, test = balanced(frame.train, frame.test)
    grids = {"logistic": logistic_candidates(), "forest": forest_candidates()}
    scored = [score_model(c, train, test).withColumn("model", F.lit(model)).checkpoint() for model, c in tuned_models(frame, grids, balanced).items()]
    return curves.classification_report(reduce(DataFrame.unionByName, scored), "label", "prediction", ["model"])


def baseline_candidates() -> list[Candidate]:
    """Each classifier at common settings, without tuning."""
    return [*logistic_candidates((1.0,)), *knn_candidates((5,), ("euclidean",)), *gbt_candidates((3,), (1,)),
            Candidate("forest", {}, ensemble=Ensemble(100, NO_LIMIT, worth="second", bagged=True, features_per_split=0)),
            Candidate("boosted", {}, ensemble=zoo.second_order())]


def credit_baseline_scores(spark: SparkSession, base: str) -> DataFrame:
    """Five-fold accuracy of each classifier before any tuning, next to that of always guessing the larger class."""
    train = credit_frame(spark, base).train
    counts = [r["count"] for r in train.groupBy("label").count().collect()]
    rows = [(r["model"], r["mean_accuracy"], r["std_accuracy"], sum(counts), max(counts) / sum(counts)) for r in grid_search(train, baseline_candidates())]
    return spark.createDataFrame(rows, "model string, mean_accuracy double, std_accuracy double, n_train bigint, majority_share double")


def credit_logistic_coefficients(spark: SparkSession, base: str, c: float = 1.0) -> DataFrame:
    """Coefficients of the C = 1 L2 logistic model on all labelled credit rows."""
    table = credit_feature_table(spark, base).checkpoint()
    scaler = scaling.fit_standardizer(table, SCALED_INPUTS)
    cols = [scaler.column(x) if x in SCALED_INPUTS else F.col(x).cast("double") for x in MODEL_INPUTS]
    data = table.select(array_to_vector(F.array(*cols)).alias("features"),
                        F.col("target").cast("double").alias("label")).checkpoint()
    n = data.count()
    model = zoo.logistic(c, n, max_iter=2000, tol=1e-12).fit(data)
    rows = [(name, float(w)) for name, w in zip(MODEL_INPUTS, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def credit_standardized(spark: SparkSession, base: str) -> DataFrame:
    """Every credit feature standardised to mean 0 and population deviation 1 (constant → 0)."""
    from tabwise.plans.credit import FEATURE_COLUMNS
    table = credit_feature_table(spark, base).checkpoint()
    scaler = scaling.fit_standardizer(table, FEATURE_COLUMNS)
    return scaler.to_array(table, keep=["id", "target"]).withColumn(
        "feature_names", F.array(*[F.lit(c) for c in FEATURE_COLUMNS]))


def credit_pca_projection(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Standardised credit features projected on their first k principal components."""
    std = credit_standardized(spark, base).checkpoint()
    proj = scaling.fit_projection(std, k)
    clean = std.filter(~F.exists(F.col("features"), lambda x: x.isNull()))
    return proj.transform(clean, "features", ["id", "target"], "components")


def credit_smote(spark: SparkSession, base: str) -> DataFrame:
    """Synthetic minority rows between nearby minority applicants until both classes are equal."""
    std = credit_standardized(spark, base)
    return smote(std.select("id", "target", "features"), "target", 5, "id", "features", SEED).select(
        "source_id", "neighbour_id", "target", "features")


def credit_network_experiment(spark: SparkSession, base: str) -> DataFrame:
    """One-hidden-layer network (22 → 18 → output) on plain and oversampled credit training rows."""
    frame = credit_frame(spark, base)
    out = []
    for treatment, over in (("plain", False), ("smote", True)):
        scored, n_train = network_test_scores(frame, over)
        m = network_metrics(scored)
        out.append((treatment, m["log_loss"], m["accuracy"], m["roc_auc"], m["average_precision"], n_train,
                    m["n_test"]))
    return spark.createDataFrame(out, "treatment string, log_loss double, accuracy double, roc_auc double, "
                                      "average_precision double, n_train bigint, n_test bigint")


def credit_network_reconstruction_error(spark: SparkSession, base: str) -> DataFrame:
    """Per test row: mean over its standardised inputs of (x − p)², p the plain network's probability."""
    frame = credit_frame(spark, base)
    scored, _ = network_test_scores(frame, False)
    p = F.col("probability")
    err = F.aggregate(F.transform("features_arr", lambda x: (x - p) * (x - p)), F.lit(0.0),
                      lambda acc, v: acc + v) / F.size("features_arr")
    return scored.select("id", F.col("label").cast("int").alias("target"), "probability", err.alias("error"))
