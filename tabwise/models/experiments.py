"""Shared experiment machinery: prepare model rows, tune on folds, refit and score holdout rows.

Everything that learns (scaling, projection, feature selection, oversampling,
models) is fitted on training rows only; the validation fold of a grid search
and the test rows are never resampled.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwise.models import zoo
from tabwise.models.knn import knn_scores
from tabwise.models.trees import Ensemble
from tabwise.models.tuning import Candidate, Treatment, ensemble_scores, fit_estimator, grid_search
from tabwise.operators import curves, sampling, scaling
from tabwise.operators.smote import smote

SEED = 42


@dataclass
class ModelFrame:
    """Training rows (with folds) and test rows: id, label, features_arr, features."""

    train: DataFrame
    test: DataFrame
    inputs: tuple[str, ...]


def _vectorise(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("features_arr")))


def prepare(table: DataFrame, inputs: Sequence[str], scaled: Sequence[str], label: str,
            majority_sample: int | None, seed: int = SEED, folds: int = 5, stratify: bool = True) -> ModelFrame:
    """Undersample, split 80/20, scale on training rows and assign stratified folds."""
    rows = table.select("id", *inputs, F.col(label).cast("int").alias("_y"))
    if majority_sample is not None:
        rows = sampling.undersample(rows, "_y", 0, majority_sample, ["id"], seed)
    if stratify:
        split = sampling.stratified_split(rows, "_y", ["id"], 0.2, seed).checkpoint()
    else:
        split = sampling.random_split(rows, ["id"], 0.2, seed).checkpoint()
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    scaler = scaling.fit_standardizer(train, scaled)

    def features(df: DataFrame) -> DataFrame:
        cols = [scaler.column(c) if c in scaled else F.col(c).cast("double") for c in inputs]
        return df.select("id", F.col("_y").cast("double").alias("label"), F.array(*cols).alias("features_arr"))

    train_f = sampling.assign_folds(features(train), ["id"], folds, "label", seed)
    return ModelFrame(_vectorise(train_f).checkpoint(), _vectorise(features(test)).checkpoint(), tuple(inputs))


# ---------------------------------------------------------------- grids

LOGISTIC_C = (0.01, 0.1, 1.0, 100.0)


def logistic_candidates(cs: Sequence[float] = LOGISTIC_C) -> list[Candidate]:
    return [Candidate("logistic", {"c": c}, (lambda n, c=c: zoo.logistic(c, n)), (c,)) for c in cs]


def knn_candidates(ks: Sequence[int] = (2, 3, 4, 5, 6, 7), metrics: Sequence[str] = ("euclidean", "manhattan")):
    return [Candidate("knn", {"k": k, "metric": m}, None, (k, 0 if m == "euclidean" else 1))
            for k in ks for m in metrics]


def gbt_candidates(depths=(2, 3, 4, 5), leaves=(2, 3, 4, 5, 6), trees: int = 100, rate: float = 0.1):
    """Gradient-boosted trees whose splits follow the first derivative of the loss."""
    return [Candidate("gbt", {"max_depth": d, "min_leaf": l}, order=(d, l), ensemble=Ensemble(trees, d, rate, l)) for d in depths for l in leaves]


def forest_candidates(impurities=("gini", "entropy"), depths=(2, 3, 4, 5), leaves=(2, 3, 4, 5, 6), trees: int = 100):
    """Random forests that try the square root of the features at each split."""
    return [Candidate("forest", {"impurity": i, "max_depth": d, "min_leaf": l}, order=(k, d, l),
                      ensemble=Ensemble(trees, d, min_leaf=l, worth=("second", "entropy")[k], bagged=True, features_per_split=0))
            for k, i in enumerate(impurities) for d in depths for l in leaves]


def boosted_candidates(depths=(2, 3, 4, 5), rates=(0.01, 0.1, 0.2), trees=(100, 200)):
    """Boosted trees with second-order gain and a penalty on leaf values."""
    return [Candidate("boosted", {"max_depth": d, "learning_rate": r, "n_trees": t}, order=(d, r, t), ensemble=zoo.second_order(t, d, r))
            for d in depths for r in rates for t in trees]


def all_candidates() -> dict[str, list[Candidate]]:
    """The whole grid of each classifier."""
    return {"logistic": logistic_candidates(), "knn": knn_candidates(), "gbt": gbt_candidates(), "forest": forest_candidates(),
            "boosted": boosted_candidates()}


# ---------------------------------------------------------------- fitting and scoring

def oversample(train: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    """Training rows plus SMOTE rows that level the classes (synthetic ids are negative)."""
    synth = smote(train.select("id", "label", "features_arr"), "label", k, "id", "features_arr", seed)
    # Synthetic rows get ids that cannot collide with real ones: negative numbers,
    # or a prefixed text when ids are text.
    h = F.xxhash64("source_id", "neighbour_id", "features")
    if isinstance(train.schema["id"].dataType, T.StringType):
        new_id = F.concat(F.lit("synthetic:"), h.cast("string"))
    else:
        new_id = -F.abs(h) - 1
    synth = synth.select(new_id.cast(train.schema["id"].dataType).alias("id"), "label",
                         F.col("features").alias("features_arr"))
    out = train.select("id", "label", "features_arr").unionByName(synth)
    if "fold" in train.columns:
        out = out.withColumn("fold", F.lit(-1))
    return _vectorise(out)


def score_model(c: Candidate, train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit candidate on ``train`` and return (id, label, probability, prediction) for ``test``."""
    if c.ensemble is not None:
        scored = ensemble_scores([(train, test)], [c.ensemble])
        return scored.select("id", "label", F.col("score").alias("probability"), (F.col("score") > 0.5).cast("int").alias("prediction"))
    if c.build is None:
        s = knn_scores(test.select("id", F.col("features_arr").alias("features"), "label"),
                       train.select("id", F.col("features_arr").alias("features"), "label"),
                       [c.params["k"]], metric=c.params["metric"])
        return (test.select("id", "label").join(s.select("id", F.col("score").alias("probability"), "prediction"), "id"))
    pred = fit_estimator(c, train, train.count()).transform(test)
    return pred.select("id", "label", vector_to_array(F.col("probability"))[1].alias("probability"),
                       F.col("prediction").cast("int").alias("prediction"))


def holdout_metrics(scored: DataFrame) -> dict:
    """Accuracy, class-1 precision/recall/F1, ROC area and average precision of scored test rows."""
    b = curves.binary_scores(scored, "label", "prediction").first()
    a = curves.curve_areas(curves.score_counts(scored, "probability", "label")).first()
    return {"test_accuracy": b["accuracy"], "precision_1": b["precision_1"], "recall_1": b["recall_1"],
            "f1_1": b["f1_1"], "roc_auc": a["roc_auc"], "average_precision": a["average_precision"]}


def project_frame(frame: ModelFrame, k: int = 10) -> ModelFrame:
    """Replace features by their first k principal components fitted on training rows."""
    proj = scaling.fit_projection(frame.train, k, "features_arr")
    keep_tr = [c for c in frame.train.columns if c not in ("features_arr", "features")]
    keep_te = [c for c in frame.test.columns if c not in ("features_arr", "features")]
    tr = _vectorise(proj.transform(frame.train, "features_arr", keep_tr, "features_arr")).checkpoint()
    te = _vectorise(proj.transform(frame.test, "features_arr", keep_te, "features_arr")).checkpoint()
    return ModelFrame(tr, te, tuple(f"pc{i + 1}" for i in range(len(proj.components))))


def _oversampled(train: DataFrame, held_out: DataFrame) -> tuple[DataFrame, DataFrame]:
    return oversample(train), held_out


def _oversampled_and_projected(train: DataFrame, held_out: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Level the classes, then project both tables on the components of the levelled training rows."""
    levelled = project_frame(ModelFrame(oversample(train).checkpoint(), held_out, ()))
    return levelled.train, levelled.test


TREATMENTS = {"smote": _oversampled, "smote_pca": _oversampled_and_projected}


def run_treatment(frame: ModelFrame, treatment: str, grids: dict[str, list[Candidate]],
                  parallelism: int = 8) -> list[dict]:
    """Tune each model on training folds, refit on all training rows and score the test rows.

    ``smote`` and ``smote_pca`` learn inside each set of training folds, and again on all
    training rows for the refit; any other name takes the frame as it is.
    All candidates of all models share one pool of concurrent fits, so quick
    models fill the gaps left by slow ones.
    """
    treat = TREATMENTS.get(treatment)
    full_train, test = frame.train, frame.test
    if treat:
        full_train, test = (df.checkpoint() for df in treat(full_train, test))
    n_train = full_train.count()
    n_test = test.count()
    everything = [c for cands in grids.values() for c in cands]
    results = grid_search(frame.train, everything, treat=treat, parallelism=parallelism)
    chosen = {}
    for model in grids:
        mine = [r for r in results if r["model"] == model]
        top = min(mine, key=lambda r: (-r["mean_accuracy"], r["order"]))
        chosen[model] = (everything[top["index"]], top)

    def refit(model: str) -> dict:
        cand, top = chosen[model]
        scored = score_model(cand, full_train, test).checkpoint()
        return {"treatment": treatment, "model": model, "best_params": cand.label(),
                "cv_accuracy": top["mean_accuracy"], **holdout_metrics(scored), "n_train": n_train,
                "n_test": n_test}

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(grids)))) as pool:
        return list(pool.map(refit, list(grids)))


EXPERIMENT_SCHEMA = ("treatment string, model string, best_params string, cv_accuracy double, test_accuracy double, "
                     "precision_1 double, recall_1 double, f1_1 double, roc_auc double, average_precision double, "
                     "n_train bigint, n_test bigint")
EXPERIMENT_COLUMNS = ("treatment", "model", "best_params", "cv_accuracy", "test_accuracy", "precision_1", "recall_1",
                      "f1_1", "roc_auc", "average_precision", "n_train", "n_test")


def experiment_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in EXPERIMENT_COLUMNS) for r in rows], EXPERIMENT_SCHEMA)


def tuned_models(frame: ModelFrame, grids: dict[str, list[Candidate]] | None = None, treat: Treatment | None = None) -> dict[str, Candidate]:
    """Best candidate per model on the training rows (whole grids by default); ``treat`` as for ``grid_search``."""
    grids = grids or all_candidates()
    everything = [c for cands in grids.values() for c in cands]
    results = grid_search(frame.train, everything, treat=treat)
    out = {}
    for model in grids:
        mine = [r for r in results if r["model"] == model]
        out[model] = everything[min(mine, key=lambda r: (-r["mean_accuracy"], r["order"]))["index"]]
    return out


# ---------------------------------------------------------------- networks

def network_test_scores(frame: ModelFrame, oversampled: bool, hidden: int = 18, max_iter: int = 200,
                        seed: int = SEED) -> tuple[DataFrame, int]:
    """Fit a one-hidden-layer network on training rows (optionally SMOTE-levelled); score test rows."""
    train = oversample(frame.train).checkpoint() if oversampled else frame.train
    n_inputs = len(frame.inputs)
    model = zoo.mlp_classifier(n_inputs, hidden, max_iter, seed).fit(train)
    scored = model.transform(frame.test).select(
        "id", "label", "features_arr", vector_to_array(F.col("probability"))[1].alias("probability"))
    return scored, train.count()


def network_metrics(scored: DataFrame, eps: float = 1e-7) -> dict:
    """Mean binary cross-entropy (clipped), accuracy at 0.5, ROC area and average precision."""
    p = F.least(F.greatest(F.col("probability"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("label")
    row = scored.agg(
        (-F.avg(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.avg(((F.col("probability") > 0.5).cast("double") == y).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n")).first()
    areas = curves.curve_areas(curves.score_counts(scored, "probability", "label")).first()
    return {"log_loss": row["log_loss"], "accuracy": row["accuracy"], "roc_auc": areas["roc_auc"],
            "average_precision": areas["average_precision"], "n_test": row["n"]}


# ---------------------------------------------------------------- regression

def regression_scores(pred: DataFrame, label: str = "label", prediction: str = "prediction", p: int = 0,
                      groups: Sequence[str] = ()) -> DataFrame:
    """MSE, MAE, RMSE, R² and adjusted R² (n scored rows, p predictors) per group."""
    err = F.col(label) - F.col(prediction)
    agg = pred.groupBy(*groups).agg(
        F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.var_pop(label).alias("_vy"), F.count(F.lit(1)).alias("_n"))
    r2 = 1 - F.col("mse") / F.col("_vy")
    n = F.col("_n")
    adj = F.when(n - p - 1 > 0, 1 - (1 - r2) * (n - 1) / (n - p - 1))
    return agg.select(*groups, "mse", "mae", F.sqrt("mse").alias("rmse"), r2.alias("r2"), adj.alias("adj_r2"),
                      n.cast("bigint").alias("n_scored"))
