"""What lies ahead for credit accounts: default risk of applicants without a history, and accounts overdue in the coming months."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.functions.hashing import hash_uniform
from tabwise.operators import curves
from tabwise.plans.credit import MODEL_INPUTS, build_feature_table, encode_applicants, latest_applications
from tabwise.session import ensure_checkpoint_dir
from tabwise.sources.tables import read_table

HELD_OUT = 0.2


def _model_inputs(features: DataFrame, *others: str) -> DataFrame:
    return features.select(*others, *[F.col(c).cast("double").alias(c) for c in MODEL_INPUTS])


def fit_default_risk(applicants: DataFrame, history: DataFrame, seed: int = 42) -> tuple[PipelineModel, DataFrame]:
    """A model of default fitted on four fifths of the applicants with a history, and its quality on the others.

    The model holds all that was learned: medians for missing inputs and the forest.  Quality is one row:
    areas under its curves, row counts, and ``brier``, the mean squared gap between probability and outcome.
    """
    # Both classes are named, so that a table with one of them still gives probabilities.
    label = F.col("target").cast("double").alias("label", metadata={"ml_attr": {"type": "nominal", "vals": ["0", "1"]}})
    labelled = build_feature_table(applicants, history).withColumn("held_out", hash_uniform(seed, "default risk", "id") < HELD_OUT)
    rows = _model_inputs(labelled, "id", "held_out", "target").checkpoint()
    filled = [f"{c}_filled" for c in MODEL_INPUTS]
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=100, maxDepth=8, minInstancesPerNode=5, seed=seed)
    stages = [Imputer(inputCols=list(MODEL_INPUTS), outputCols=filled, strategy="median"), VectorAssembler(inputCols=filled, outputCol="features"), forest]
    model = Pipeline(stages=stages).fit(rows.where("not held_out").select("*", label))
    scored = default_risk(model, rows.where("held_out"), "target").checkpoint()
    areas = curves.curve_areas(curves.score_counts(scored, "probability", "target"))
    return model, areas.join(scored.agg(F.count("*").alias("n_rows"), F.avg(F.pow(F.col("probability") - F.col("target"), 2)).alias("brier")))


def default_risk(model: PipelineModel, rows: DataFrame, *others: str) -> DataFrame:
    """``others`` and the probability of default for rows that hold the model's inputs."""
    return model.transform(rows).select(*others, vector_to_array("probability")[1].alias("probability"))


def score_new_applicants(model: PipelineModel, applicants: DataFrame, history: DataFrame) -> DataFrame:
    """Default risk of each applicant without a repayment history, from the current application alone."""
    new = latest_applications(applicants).join(history.select("id").distinct(), "id", "left_anti")
    return (default_risk(model, _model_inputs(encode_applicants(new), "id"), "id")
            .withColumn("predicted_default", (F.col("probability") > 0.5).cast("int")))


def credit_applicant_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Fit and save a model of default, then score applicants without a history with the saved model."""
    applicants, history = read_table(spark, base, "loan_applicants"), read_table(spark, base, "credit_history")
    path = f"{ensure_checkpoint_dir(spark)}/default-risk-{uuid.uuid4().hex}"
    fit_default_risk(applicants, history)[0].save(path)
    return score_new_applicants(PipelineModel.load(path), applicants, history)


STATES = ("0", "1", "2", "3", "4", "5", "C", "X", "other")
"""Days overdue in steps of 30 (0 to 5), paid off, no loan that month, and anything else."""


def account_state(status: Column) -> Column:
    code = F.upper(F.trim(status))
    return F.when(code.isin(*STATES[:-1]), code).otherwise("other")


def monthly_states(history: DataFrame) -> DataFrame:
    """One row per account and month with its state."""
    return history.groupBy("id", "months_balance").agg(F.max(account_state(F.col("status"))).alias("state"))


def state_moves(states: DataFrame) -> DataFrame:
    """How often accounts went from one state to another within a month, and the chance of it given the first."""
    months = Window.partitionBy("id").orderBy("months_balance")
    after = F.lead(F.struct("months_balance", "state")).over(months)
    moves = (states.withColumn("after", after).where("after.months_balance = months_balance + 1")
             .groupBy("state", F.col("after.state").alias("next_state")).agg(F.count("*").alias("n_moves")))
    return moves.withColumn("chance", F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("state")))


def overdue_forecast(states: DataFrame, moves: DataFrame, months: int = 12) -> DataFrame:
    """Accounts expected in each state up to ``months`` ahead, from those with a row in month 0."""
    chances = np.eye(len(STATES))
    found = moves.collect()  # one row for each pair of states at most
    for state in {r["state"] for r in found}:
        chances[STATES.index(state)] = 0
    for r in found:
        chances[STATES.index(r["state"]), STATES.index(r["next_state"])] = r["chance"]
    now = {r["state"]: r["count"] for r in states.where("months_balance = 0").groupBy("state").count().collect()}
    expected, total, rows = np.array([float(now.get(s, 0)) for s in STATES]), sum(now.values()), []
    for ahead in range(months + 1):
        rows += [(ahead, s, float(n), float(n) / total if total else None) for s, n in zip(STATES, expected)]
        expected = expected @ chances
    return states.sparkSession.createDataFrame(rows, "months_ahead int, state string, expected_accounts double, share double")


def credit_overdue_forecast(spark: SparkSession, base: str) -> DataFrame:
    """How many of today's accounts will be overdue, and how long, in each of the next 12 months."""
    states = monthly_states(read_table(spark, base, "credit_history")).checkpoint()
    return overdue_forecast(states, state_moves(states))
