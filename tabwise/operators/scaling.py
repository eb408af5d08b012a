"""Standardisation and principal components on array-of-double feature columns.

Fitting gathers only per-column statistics (means, deviations, a d×d
covariance through MLlib); applying them is a projection that stays in
generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Standardizer:
    """Fitted means and population deviations; a constant column maps to 0."""

    columns: tuple[str, ...]
    means: tuple[float | None, ...]
    stds: tuple[float | None, ...]

    def column(self, name: str) -> Column:
        i = self.columns.index(name)
        m, s = self.means[i], self.stds[i]
        x = F.col(name).cast("double")
        if m is None:
            return F.lit(None).cast("double")
        if not s:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(m)) / F.lit(s)

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Replace the fitted columns by their standardised values."""
        return df.select(*keep, *[self.column(c).alias(c) for c in self.columns])

    def to_array(self, df: DataFrame, keep: Sequence[str] = (), name: str = "features") -> DataFrame:
        """Standardised columns as one array<double> column."""
        return df.select(*keep, F.array(*[self.column(c) for c in self.columns]).alias(name))


def fit_standardizer(df: DataFrame, columns: Sequence[str]) -> Standardizer:
    """Mean and population standard deviation of each column over its non-null values."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(columns)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(columns)]).first()
    means = tuple(row[f"_m{i}"] for i in range(len(columns)))
    stds = tuple(row[f"_s{i}"] for i in range(len(columns)))
    return Standardizer(tuple(columns), means, stds)


@dataclass(frozen=True)
class Projection:
    """Column means and unit components (rows), sign-fixed so each one's largest entry is positive."""

    means: tuple[float, ...]
    components: tuple[tuple[float, ...], ...]
    explained: tuple[float, ...]

    def transform(self, df: DataFrame, features: str = "features", keep: Sequence[str] = (),
                  name: str = "components") -> DataFrame:
        centred = F.zip_with(F.col(features), F.array(*[F.lit(m) for m in self.means]), lambda x, m: x - m)
        coords = [
            F.aggregate(F.zip_with(centred, F.array(*[F.lit(v) for v in comp]), lambda a, b: a * b),
                        F.lit(0.0), lambda acc, v: acc + v)
            for comp in self.components
        ]
        return df.select(*keep, F.array(*coords).alias(name))


def fit_projection(df: DataFrame, k: int, features: str = "features") -> Projection:
    """Principal components of an array<double> column (rows with a null entry left out)."""
    clean = df.filter(~F.exists(F.col(features), lambda x: x.isNull())).select(
        array_to_vector(F.col(features)).alias("_v"))
    d = len(df.select(features).first()[0])
    k = min(k, d)
    model = PCA(k=k, inputCol="_v", outputCol="_p").fit(clean)
    pc = model.pc.toArray().T
    fixed = []
    for comp in pc:
        j = int(np.argmax(np.abs(comp)))
        fixed.append(tuple(float(v) for v in (comp if comp[j] >= 0 else -comp)))
    mean_vals = df.filter(~F.exists(F.col(features), lambda x: x.isNull())).select(
        *[F.avg(F.element_at(F.col(features), i + 1)).alias(f"_m{i}") for i in range(d)]).first()
    return Projection(tuple(float(mean_vals[f"_m{i}"]) for i in range(d)), tuple(fixed),
                      tuple(float(v) for v in model.explainedVariance.toArray()))
