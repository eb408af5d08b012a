"""Tree ensembles of many settings, fitted on many training sets in one run.

A grid search fits every candidate on every set of training folds.  Sets of up to
``ROWS_IN_TASK`` rows are fitted whole, one task for each set and candidate; the trees of a
large forest, which do not depend on each other, are divided among several tasks.  Larger sets
stay spread out: for each level of the trees one job sums up the histograms of all
candidates, and only these sums reach the driver.  Both ways grow the same trees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwise.models.trees import Bins, Ensemble, Tree, best_splits, families, first_score, fit_family, histograms, row_stats, share
from tabwise.session import ship_package

ROWS_IN_TASK = 3_000_000
MAX_BINS = 64
TREES_PER_SAVE = 8
MAX_SHARES = 12
ROWS_TIMES_TREES = 5_000_000
"""A forest that exceeds this is divided into up to ``MAX_SHARES`` shares of its trees, each fitted by a task of its own."""


def feature_bins(rows: DataFrame, max_bins: int = MAX_BINS) -> dict:
    """For each ``set`` its number of rows, the number and mean label of its training rows, and the bins of their features."""
    n_features = rows.agg(F.max(F.size("features"))).first()[0] or 0
    known, cuts = F.col("train"), F.array(*(F.lit(k / max_bins) for k in range(1, max_bins)))
    found = rows.groupBy("set").agg(
        F.count("*").alias("n"), F.count_if(known).alias("n_train"), (F.sum(F.when(known, F.col("label") * F.col("weight"))) / F.sum(F.when(known, F.col("weight")))).alias("mean"),
        F.array(*(F.percentile_approx(F.when(known, F.col("features")[f]), cuts, 10_000) for f in range(n_features))).alias("edges"))
    return {r["set"]: (r["n"], r["n_train"], r["mean"] or 0.0, Bins([np.unique(np.array(e or [], float)) for e in r["edges"]])) for r in found.collect()}


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _outcome(ensemble: Ensemble, score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-score)) if ensemble.loss == "logistic" and not ensemble.bagged else score


def _encode(bins: dict):
    """Replace the features of each row by its bins, one byte for each."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sets = np.array(batch.column("set").to_pylist(), object)
            width = len(next(iter(bins.values())).edges)
            features, codes = _matrix(batch.column("features"), width), np.empty((len(sets), width), np.uint8)
            for s in set(sets):
                codes[sets == s] = bins[s].codes(features[sets == s]) - bins[s].first
            ends = np.arange(len(sets) + 1, dtype=np.int32) * width
            packed = pa.BinaryArray.from_buffers(pa.binary(), len(sets), [None, pa.py_buffer(ends), pa.py_buffer(codes)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], packed], [*batch.schema.names[:-1], "codes"])
    return encode


def _codes(column: pa.ChunkedArray, bins: Bins) -> np.ndarray:
    parts = [np.frombuffer(c.buffers()[2] or b"", np.uint8)[c.offset * len(bins.edges):][:len(c) * len(bins.edges)] for c in column.chunks]
    return np.concatenate(parts).reshape(-1, len(bins.edges)) + bins.first.astype(np.int32)


class Fit(NamedTuple):
    """Share ``number`` of the trees of one family of ensembles, to be fitted on one set."""

    set: object
    family: list[int]
    number: int
    shares: int


def _fits(ensembles: Sequence[Ensemble], bins: dict, rows_of: dict) -> list[Fit]:
    """What has to be fitted for all ``ensembles`` on the sets in ``bins``."""
    found = []
    for s in bins:
        for family in families(ensembles):
            trees = ensembles[family[0]].trees
            shares = min(MAX_SHARES, trees, -(-rows_of[s] * trees // ROWS_TIMES_TREES)) if ensembles[family[0]].bagged else 1
            found += [Fit(s, family, k, max(1, shares)) for k in range(max(1, shares))]
    return found


def _fit_whole(ensembles: Sequence[Ensemble], fits: list[Fit], bins: dict, importances: bool):
    def fit_one(table: pa.Table) -> pa.Table:
        mine = fits[table["fit"][0].as_py()]
        own, family = bins[mine.set], mine.family
        order = np.argsort(table["hash"].to_numpy(), kind="stable")
        codes = _codes(table["codes"], own)[order]
        label, train, weight, row_hash = (table[c].to_numpy()[order] for c in ("label", "train", "weight", "hash"))
        scores, importance = fit_family([ensembles[c] for c in family], own, codes, label, train, weight, row_hash, (mine.number, mine.shares))
        if importances:
            return pa.table({"fit": table["fit"].slice(0, 1), "importances": pa.array([importance])})
        held_out = np.flatnonzero(~train)
        rows = table.select(["set", "id", "label", "row", "fit"]).take(pa.array(order[held_out]))
        return pa.concat_tables([rows.add_column(1, "candidate", pa.array(np.full(len(rows), c, np.int32)))
                                 .append_column("score", pa.array(_outcome(ensembles[c], score[held_out]))) for c, score in zip(family, scores)])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list] = {}
        for batch in batches:
            numbers = batch.column("fit").unique().to_pylist()
            for k in numbers:
                parts.setdefault(k, []).append(batch if len(numbers) == 1 else batch.filter(pc.equal(batch.column("fit"), k)))
        while parts:
            yield from fit_one(pa.Table.from_batches(parts.pop(min(parts)))).to_batches(max_chunksize=100_000)
    return fit


def _spread_histograms(ensembles: Sequence[Ensemble], bins: Bins, grown: list[list[Tree | None]], growing: dict[int, tuple[Tree, tuple[int, int]]]):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {c: np.zeros((3, last - first, bins.n_cells)) for c, (_, (first, last)) in growing.items()}
        for batch in batches:
            batch = batch.filter(batch.column("train"))
            if not batch.num_rows:
                continue
            codes, (label, weight, row_hash) = _matrix(batch.column("codes"), len(bins.edges)), (batch.column(c).to_numpy() for c in ("label", "weight", "hash"))
            scores = _with_trees(_matrix(batch.column("scores"), len(ensembles)), ensembles, bins, codes, grown)
            for c, (tree, block) in growing.items():
                stats = row_stats(ensembles[c], scores[:, c], label, weight, row_hash, tree.number)
                sums[c] += histograms(codes, tree.leaves(bins, codes), block, bins.n_cells, stats)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["candidate", "sums"])
    return add


def _with_trees(scores: np.ndarray, ensembles: Sequence[Ensemble], bins: Bins, codes: np.ndarray, grown: list[list[Tree | None]]) -> np.ndarray:
    scores = scores.copy()
    for trees in grown:
        for c, tree in enumerate(trees):
            if tree is not None:
                scores[:, c] += share(ensembles[c]) * tree.value[tree.leaves(bins, codes)]
    return scores


def _total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for c, part in zip(batch.column("candidate").to_pylist(), batch.column("sums")):
            sums[c] = sums.get(c, 0) + np.frombuffer(part.as_buffer())
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["candidate", "sums"])


def _fit_spread(rows: DataFrame, ensembles: Sequence[Ensemble], bins: Bins, n_train: int, mean: float) -> tuple[DataFrame, np.ndarray]:
    """Scores of the held-out rows of one set whose rows stay spread over the cluster, and the feature importances of each ensemble."""
    start = [first_score(e, mean, n_train) for e in ensembles]
    state_columns = ["set", "id", "label", "train", "weight", "hash", "codes", "scores"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = bins.codes(_matrix(batch.column("features"), len(bins.edges))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in state_columns[:6]), pa.array(list(codes), pa.list_(pa.int32())),
                                              pa.array([start] * len(codes), pa.list_(pa.float64()))], state_columns)

    def brought_up_to_date(grown: list[list[Tree | None]]):
        def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    scores = _with_trees(_matrix(batch.column("scores"), len(ensembles)), ensembles, bins, _matrix(batch.column("codes"), len(bins.edges)), grown)
                    yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(list(scores), pa.list_(pa.float64()))], state_columns)
        return update

    def outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(~batch.column("train").to_numpy(zero_copy_only=False)))
            scores = _matrix(batch.column("scores"), len(ensembles))
            for c, ensemble in enumerate(ensembles):
                yield pa.RecordBatch.from_arrays([batch.column("set"), pa.array(np.full(len(scores), c), pa.int32()), batch.column("id"), batch.column("label"),
                                                  pa.array(_outcome(ensemble, scores[:, c]))], ["set", "candidate", "id", "label", "score"])

    kept = rows.select("set", "id", "label", "train", "weight", "hash", "features")
    schema = ", ".join(f"{c} {t}" for c, t in kept.dtypes[:6]) + ", codes array<int>, scores array<double>"
    state, grown = kept.mapInArrow(encode, schema).checkpoint(), []
    importances = np.zeros((len(ensembles), len(bins.edges)))
    for number in range(max(e.trees for e in ensembles)):
        trees = [Tree(number) if number < e.trees else None for e in ensembles]
        while still := {c: t for c, t in enumerate(trees) if t is not None and t.n_open}:
            found: dict[int, list] = {c: [] for c in still}
            for k in range(max(len(t.blocks()) for t in still.values())):
                growing = {c: (t, t.blocks()[k]) for c, t in still.items() if k < len(t.blocks())}
                parts = state.mapInArrow(_spread_histograms(ensembles, bins, grown, growing), "candidate int, sums binary")
                for c, sums in parts.repartition("candidate").mapInArrow(_total, "candidate int, sums binary").collect():
                    tree, block = growing[c]
                    found[c].append(best_splits(ensembles[c], bins, np.frombuffer(sums).reshape(3, -1, bins.n_cells), tree.tried(ensembles[c], len(bins.edges), block)))
            for c, tree in still.items():
                tree.grow(ensembles[c], found[c])
        for c, tree in enumerate(trees):
            if tree is not None:
                importances[c] += tree.importances(bins)
        grown.append(trees)
        if len(grown) == TREES_PER_SAVE:
            state, grown = state.mapInArrow(brought_up_to_date(grown), schema).checkpoint(), []
    return state.mapInArrow(brought_up_to_date(grown), schema).mapInArrow(outcomes, _scored_schema(rows)), importances


def _scored_schema(rows: DataFrame) -> str:
    types = dict(rows.dtypes)
    return f"set {types['set']}, candidate int, id {types['id']}, label double, score double"


def _prepared(rows: DataFrame) -> DataFrame:
    ship_package(rows.sparkSession)
    weight = F.col("weight").cast("double") if "weight" in rows.columns else F.lit(1.0)
    return rows.select("set", "id", "train", F.col("label").cast("double").alias("label"), weight.alias("weight"), "features", F.xxhash64("id").alias("hash"))


def _copies(rows: DataFrame, bins: dict, fits: list[Fit]) -> DataFrame:
    """A copy of the rows of its set for each of ``fits``, one task for each where there are not too many."""
    own = rows.where(F.col("set").isin(list(bins))).select("set", F.when(~F.col("train"), F.col("id")).alias("id"), "label", "train", "weight", "hash", "features")
    schema = ", ".join(f"{c} {t}" for c, t in own.dtypes[:-1]) + ", codes binary"
    of_set = F.coalesce(*(F.when(F.col("set") == F.lit(s), F.array(*(F.lit(k) for k, fit in enumerate(fits) if fit.set == s))) for s in bins))
    tasks = min(len(fits), 1000)
    return (own.mapInArrow(_encode(bins), schema).withColumn("row", F.monotonically_increasing_id()).withColumn("fit", F.explode(of_set))
            .repartitionById(tasks, F.col("fit") % tasks))


def _added_up(scored: DataFrame, fits: list[Fit]) -> DataFrame:
    """Scores of whole ensembles from those of the shares of their trees, always added in the same order."""
    if max(fit.shares for fit in fits) == 1:
        return scored
    number = F.array(*(F.lit(fit.number) for fit in fits))[F.col("fit")]
    shares = [F.coalesce(F.max(F.when(number == k, F.col("score"))), F.lit(0.0)) for k in range(max(fit.shares for fit in fits))]
    return scored.groupBy("set", "candidate", "row").agg(F.first("id").alias("id"), F.first("label").alias("label"), reduce(Column.__add__, shares).alias("score"))


def held_out_scores(rows: DataFrame, ensembles: Sequence[Ensemble], rows_in_task: int = ROWS_IN_TASK) -> DataFrame:
    """Fit every ensemble on the training rows of every set and score that set's other rows.

    ``rows`` needs ``set``, ``id``, ``train``, ``label`` and ``features`` (an array of numbers without nulls), may have a ``weight``, and
    should be cheap to read again.  Returns ``set``, ``candidate`` (place in ``ensembles``), ``id``, ``label`` and ``score``: the probability
    of label 1, or the predicted number for squared loss.  Rows of a set without training rows get 0.5 or 0.
    """
    rows = _prepared(rows)
    sets = feature_bins(rows)
    whole = {s: bins for s, (n, _, _, bins) in sets.items() if n <= rows_in_task}
    parts = [_fit_spread(rows.where(F.col("set") == F.lit(s)), ensembles, bins, n_train, mean)[0]
             for s, (_, n_train, mean, bins) in sets.items() if s not in whole]
    if whole:
        fits = _fits(ensembles, whole, {s: n for s, (n, *_) in sets.items()})
        columns = dict(rows.dtypes)
        scored = _copies(rows, whole, fits).mapInArrow(_fit_whole(ensembles, fits, whole, False), f"set {columns['set']}, candidate int, id {columns['id']}, label double, row bigint, fit int, score double")
        parts.append(_added_up(scored, fits).select("set", "candidate", "id", "label", "score"))
    if not parts:
        return rows.sparkSession.createDataFrame([], _scored_schema(rows))
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    return scored


def feature_importances(rows: DataFrame, ensemble: Ensemble, rows_in_task: int = ROWS_IN_TASK) -> list[float]:
    """Share of each feature in what all splits of an ensemble gain; ``rows`` as for ``held_out_scores``, in one set.  All 0 without a split."""
    rows = _prepared(rows)
    found = np.zeros(0)
    for s, (n, n_train, mean, bins) in feature_bins(rows).items():
        if n > rows_in_task:
            found = _fit_spread(rows, [ensemble], bins, n_train, mean)[1][0]
        else:
            fits = _fits([ensemble], {s: bins}, {s: n})
            fitted = _copies(rows, {s: bins}, fits).mapInArrow(_fit_whole([ensemble], fits, {s: bins}, True), "fit int, importances array<double>")
            found = np.sum([r["importances"] for r in sorted(fitted.collect())], 0)
    return (found / (found.sum() or 1)).tolist()
