"""Grid search by k-fold accuracy, out-of-fold scoring and holdout scoring.

Folds come from a fold column (see ``operators.sampling.assign_folds``), so
every candidate sees the same folds and results repeat exactly.  Each fit is
an ordinary distributed MLlib job; independent fits are submitted from a
small thread pool so that the cluster runs several at once, as
``CrossValidator(parallelism=…)`` does.  An optional treatment (for example
SMOTE, or a projection) learns from the training folds only; the validation
fold is never resampled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.models.ensembles import held_out_scores
from tabwise.models.knn import knn_scores
from tabwise.models.trees import Ensemble

# Takes training and held-out rows and returns both as the models shall see them.
Treatment = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


@dataclass
class Candidate:
    """One point of a grid: its parameters and either a factory for the MLlib estimator, a tree ensemble, or neither (kNN)."""

    model: str
    params: dict
    build: Callable[[int], object] | None = None
    order: tuple = field(default_factory=tuple)
    ensemble: Ensemble | None = None

    def label(self) -> str:
        return json.dumps(self.params, sort_keys=True)


def balanced(train: DataFrame, held_out: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weigh each training row so that all classes count the same and the weights add up to the number of rows."""
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    total = sum(counts.values())
    weight = F.coalesce(*(F.when(F.col("label") == c, F.lit(total / (len(counts) * n))) for c, n in counts.items()), F.lit(1.0))
    return train.withColumn("weight", weight), held_out


def fit_estimator(c: Candidate, train: DataFrame, n_train: int) -> Model:
    """Fit an MLlib candidate, with the rows' weights where they have any."""
    estimator = c.build(n_train)
    if "weight" in train.columns:
        estimator = estimator.setWeightCol("weight")
    return estimator.fit(train)


def _fit_score(c: Candidate, train: DataFrame, valid: DataFrame, n_train: int) -> float:
    pred = fit_estimator(c, train, n_train).transform(valid)
    row = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()
    return float(row["a"]) if row["a"] is not None else float("nan")


def _knn_fold_scores(knn: Sequence[Candidate], train: DataFrame, valid: DataFrame) -> dict[int, float]:
    out: dict[int, float] = {}
    by_metric: dict[str, list[int]] = {}
    for i, c in enumerate(knn):
        by_metric.setdefault(c.params["metric"], []).append(i)
    for metric, idx in by_metric.items():
        ks = sorted({knn[i].params["k"] for i in idx})
        s = knn_scores(valid, train, ks, metric=metric)
        acc = (s.join(valid.select("id", "label"), "id")
               .groupBy("k").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a"))
               .collect())
        by_k = {r["k"]: float(r["a"]) for r in acc}
        for i in idx:
            out[i] = by_k.get(knn[i].params["k"], float("nan"))
    return out


def ensemble_scores(folds: Sequence[tuple[DataFrame, DataFrame]], ensembles: Sequence[Ensemble]) -> DataFrame:
    """Fit all ensembles on the first table of each pair and score the second; ``set`` is the pair's number."""
    rows = None
    for number, pair in enumerate(folds):
        for df, train in zip(pair, (True, False)):
            weight = F.col("weight") if "weight" in df.columns else F.lit(1.0)
            part = df.select(F.lit(number).alias("set"), "id", F.lit(train).alias("train"), "label", weight.alias("weight"), F.col("features_arr").alias("features"))
            rows = part if rows is None else rows.unionByName(part)
    return held_out_scores(rows.checkpoint(), ensembles)


def grid_search(data: DataFrame, candidates: Sequence[Candidate], n_folds: int = 5, fold_col: str = "fold",
                treat: Treatment | None = None, parallelism: int = 8) -> list[dict]:
    """Mean and standard deviation of fold accuracy for every candidate.

    ``data`` holds id, features (vector), features_arr (array, for kNN),
    label and the fold column.  Returns one dict per candidate with
    ``mean_accuracy``, ``std_accuracy`` (population, over folds) and ``rank``
    (1 = best; ties follow the candidates' ``order``).
    """
    folds = []
    for f in range(n_folds):
        train = data.filter(F.col(fold_col) != f)
        valid = data.filter(F.col(fold_col) == f)
        if treat is not None:
            train, valid = treat(train, valid)
        train, valid = train.checkpoint(), valid.checkpoint()
        folds.append((train, valid, train.count()))
    scores: dict[tuple[int, int], float] = {}
    mllib = [(i, c) for i, c in enumerate(candidates) if c.build is not None]
    knn = [(i, c) for i, c in enumerate(candidates) if c.build is None and c.ensemble is None]
    trees = [i for i, c in enumerate(candidates) if c.ensemble is not None]
    metrics = sorted({c.params["metric"] for _, c in knn})
    # One job for all tree ensembles, and one per (MLlib candidate, fold) and (fold, kNN metric); all share one pool.
    jobs = [("trees", None, None)] if trees else []
    jobs += [("fit", i, f) for i, _ in mllib for f in range(n_folds)]
    jobs += [("knn", m, f) for m in metrics for f in range(n_folds)]

    def run(job):
        kind, what, f = job
        if kind == "trees":
            right = (F.col("score") > 0.5) == (F.col("label") == 1)
            scored = ensemble_scores([pair[:2] for pair in folds], [candidates[i].ensemble for i in trees])
            return {(trees[r["candidate"]], r["set"]): r["accuracy"] for r in
                    scored.groupBy("set", "candidate").agg(F.avg(right.cast("double")).alias("accuracy")).collect()}
        train, valid, n_train = folds[f]
        if kind == "fit":
            return {(what, f): _fit_score(candidates[what], train, valid, n_train)}
        mine = [(i, c) for i, c in knn if c.params["metric"] == what]
        res = _knn_fold_scores([c for _, c in mine],
                               train.select("id", F.col("features_arr").alias("features"), "label"),
                               valid.select("id", F.col("features_arr").alias("features"), "label"))
        return {(i, f): res[j] for j, (i, _) in enumerate(mine)}

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for part in pool.map(run, jobs):
            scores.update(part)
    results = []
    for i, c in enumerate(candidates):
        accs = [scores.get((i, f), math.nan) for f in range(n_folds)]
        mean = sum(accs) / len(accs)
        std = math.sqrt(sum((a - mean) ** 2 for a in accs) / len(accs))
        results.append({"index": i, "model": c.model, "params": c.params, "mean_accuracy": mean,
                        "std_accuracy": std, "order": c.order or (i,)})
    ranked = sorted(results, key=lambda r: (-r["mean_accuracy"], r["order"]))
    for r, res in enumerate(ranked):
        res["rank"] = r + 1
    return results


def best(results: list[dict]) -> dict:
    return min(results, key=lambda r: r["rank"])
