"""Model presets with every parameter set explicitly.

Linear models, the network and the single tree are MLlib estimators, whose defaults
differ from the usual single-machine ones.  Forests and boosted trees are settings of
``models.trees.Ensemble``.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression

from tabwise.models.trees import NO_LIMIT, Ensemble

FEATURES = "features"
LABEL = "label"


def logistic(c: float, n_rows: int, max_iter: int = 500, tol: float = 1e-10) -> LogisticRegression:
    """L2 logistic regression minimising C·Σ log-loss + ½‖w‖² (intercept unpenalised).

    MLlib minimises mean log-loss + regParam·½‖w‖², which is the same
    objective divided by C·n, so regParam = 1 / (C·n).
    """
    return LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, regParam=1.0 / (c * max(1, n_rows)),
                              elasticNetParam=0.0, standardization=False, fitIntercept=True,
                              maxIter=max_iter, tol=tol, family="binomial")


def second_order(trees: int = 100, depth: int = 6, rate: float = 0.3, loss: str = "logistic") -> Ensemble:
    """Boosted trees that weigh splits by curvature, shrink leaf values, and ask for a curvature of 1 on each side of a split."""
    return Ensemble(trees, depth, rate, loss=loss, worth="second", penalty=1.0, min_curvature=1.0)


def mlp_classifier(n_inputs: int, hidden: int = 18, max_iter: int = 200, seed: int = 42) -> MultilayerPerceptronClassifier:
    """One hidden layer of ``hidden`` units and a two-class output (sigmoid hidden units, L-BFGS)."""
    return MultilayerPerceptronClassifier(featuresCol=FEATURES, labelCol=LABEL, layers=[n_inputs, hidden, 2],
                                          maxIter=max_iter, seed=seed, solver="l-bfgs")


def linear_regressor() -> LinearRegression:
    return LinearRegression(featuresCol=FEATURES, labelCol=LABEL, solver="normal", regParam=0.0,
                            standardization=False)


def tree_regressor(max_depth: int = 30, seed: int = 42) -> DecisionTreeRegressor:
    """A deep regression tree (MLlib accepts depths up to 30)."""
    return DecisionTreeRegressor(featuresCol=FEATURES, labelCol=LABEL, maxDepth=max_depth, maxBins=64, seed=seed)


def forest_regressor(trees: int = 200) -> Ensemble:
    """Trees without a limit of depth on resampled rows; every split may use every feature."""
    return Ensemble(trees, NO_LIMIT, loss="squared", worth="second", bagged=True)


def gbt_regressor(trees: int = 300, max_depth: int = 3, rate: float = 0.1) -> Ensemble:
    return Ensemble(trees, max_depth, rate, loss="squared")


def boosted_regressor(trees: int = 300, max_depth: int = 6, rate: float = 0.3) -> Ensemble:
    return second_order(trees, max_depth, rate, "squared")
