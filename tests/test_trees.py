"""Trees against plain searches, and ensembles whose rows lie in one task against ensembles whose rows are spread out."""

from __future__ import annotations

import numpy as np
import pytest

from tabwise.models import ensembles
from tabwise.models.ensembles import feature_importances, held_out_scores
from tabwise.models.trees import NO_LIMIT, Bins, Ensemble, best_splits, best_splits_of_small_nodes, families, fit_family, fit_in_memory, histograms

SCHEMA = "set int, id bigint, train boolean, label double, features array<double>, weight double"
ENSEMBLES = [Ensemble(4, 3, min_leaf=2), Ensemble(5, 2, 0.3, worth="second", penalty=1.0, min_curvature=1.0),
             Ensemble(3, 4, worth="entropy", bagged=True, features_per_split=0), Ensemble(3, NO_LIMIT, loss="squared", worth="second", bagged=True)]


def example(n: int = 300, seed: int = 0):
    rng = np.random.default_rng(seed)
    features = np.stack([rng.normal(size=n), rng.integers(0, 2, n), rng.normal(size=n).round(1), np.ones(n)], 1)
    label = ((features[:, 0] > 0.3) ^ (rng.random(n) < 0.05)).astype(float)
    return features, label, Bins([np.unique(f)[:-1] for f in features.T])


def test_best_split_equals_a_plain_search():
    features, label, bins = example(60)
    codes, node = bins.codes(features), np.arange(60) % 3
    stats = np.stack([np.ones(60), 0.5 - label, np.full(60, 0.25)])
    ensemble = Ensemble(1, 1, min_leaf=4, worth="second", penalty=1.0)
    found = best_splits(ensemble, bins, histograms(codes, node, (0, 3), bins.n_cells, stats), None)
    same = best_splits_of_small_nodes(ensemble, bins, codes, node, 3, stats, None)
    for k in range(3):
        own = node == k

        def worth(rows):
            return (0.5 - label[rows]).sum()**2 / (0.25 * rows.sum() + 1)
        plain = max(worth(own & (features[:, f] <= cut)) + worth(own & (features[:, f] > cut)) - worth(own)
                    for f in range(4) for cut in features[:, f] if min((own & (features[:, f] <= cut)).sum(), (own & (features[:, f] > cut)).sum()) >= 4)
        assert found[0, k] == pytest.approx(plain) and same[0, k] == pytest.approx(plain)


def test_one_tree_without_limit_repeats_distinct_training_rows():
    features, _, bins = example(80)
    label = features[:, 0] * 3
    ensemble = Ensemble(1, NO_LIMIT, rate=1.0, loss="squared")
    score, importance = fit_in_memory(ensemble, bins, bins.codes(features), label, np.ones(80, bool), np.ones(80), np.arange(80))
    assert np.allclose(score, label) and importance[0] > 0 and importance[3] == 0


def test_boosting_lowers_the_loss_with_every_tree():
    features, label, bins = example()
    codes, rows = bins.codes(features), np.arange(300)

    def loss(trees: int) -> float:
        score, _ = fit_in_memory(Ensemble(trees, 2), bins, codes, label, rows < 300, np.ones(300), rows)
        return float(np.log1p(np.exp(np.where(label > 0, -score, score))).mean())
    losses = [loss(n) for n in (0, 1, 5, 20)]
    assert losses == sorted(losses, reverse=True) and losses[-1] < losses[0] / 2


def test_row_weights_count_like_copies():
    features, label, bins = example(100)
    codes, weight = bins.codes(features), np.where(label > 0, 3.0, 1.0)
    copies = np.repeat(np.arange(100), weight.astype(int))
    ensemble = Ensemble(6, 3, worth="second", penalty=1.0)
    weighted, _ = fit_in_memory(ensemble, bins, codes, label, np.ones(100, bool), weight, np.arange(100))
    copied, _ = fit_in_memory(ensemble, bins, codes[copies], label[copies], np.ones(len(copies), bool), np.ones(len(copies)), copies)
    assert np.allclose(weighted[copies], copied)


def test_spread_rows_give_the_trees_of_gathered_rows(spark):
    features, label, _ = example()
    rows = [(s, i, i % 3 != s, float(label[i]), features[i].tolist(), 1.0 + i % 2) for s in range(2) for i in range(300)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()
    gathered, spread = ({(r.set, r.candidate, r.id): r.score for r in held_out_scores(table, ENSEMBLES, limit).collect()} for limit in (1000, 10))
    assert len(gathered) == 2 * 100 * len(ENSEMBLES) and gathered.keys() == spread.keys()
    assert all(spread[key] == pytest.approx(score) for key, score in gathered.items())
    right = [(score > 0.5) == (label[i] > 0) for (_, c, i), score in gathered.items() if c == 0]
    assert np.mean(right) > 0.9
    one = table.where("set = 0")
    near, far = (feature_importances(one, ENSEMBLES[0], limit) for limit in (1000, 10))
    assert near == pytest.approx(far) and sum(near) == pytest.approx(1) and near[0] == max(near)


def test_a_large_forest_is_divided_among_tasks(spark, monkeypatch):
    """Shares of a forest's trees add up to the whole forest, also where ids repeat."""
    features, label, _ = example()
    rows = [(s, i // 2, i % 6 > 1 + s, float(label[i]), features[i].tolist(), 1.0) for s in range(2) for i in range(300)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()
    results = []
    for limit in (10**9, 700):
        monkeypatch.setattr(ensembles, "ROWS_TIMES_TREES", limit)
        scored = held_out_scores(table, ENSEMBLES)
        results.append((sorted((r.set, r.candidate, r.id, r.label, round(r.score, 9)) for r in scored.collect()),
                        feature_importances(table.where("set = 0"), ENSEMBLES[3])))
    (whole, near), (divided, far) = results
    assert len(whole) == (100 + 150) * len(ENSEMBLES) and divided == whole and far == pytest.approx(near)
    bins = {0: Bins([np.array([0.0])])}
    assert [fit.shares for fit in ensembles._fits(ENSEMBLES[2:], bins, {0: 300})] == [2, 2, 2, 2]


def test_no_training_rows_and_no_rows(spark):
    table = spark.createDataFrame([(0, 1, False, 1.0, [1.0], 1.0)], SCHEMA)
    assert [r.score for r in held_out_scores(table, ENSEMBLES[:1]).collect()] == [0.5]
    assert held_out_scores(table.limit(0), ENSEMBLES).count() == 0


def test_histograms_of_many_rows_take_little_memory():
    """Sums over 200,000 rows of 40 features need no further copy of the table, and equal those of each feature alone."""
    import tracemalloc

    rng = np.random.default_rng(2)
    codes = (rng.integers(0, 4, (200_000, 40)) + 4 * np.arange(40)).astype(np.int32)
    node, stats = rng.integers(0, 2, len(codes)), rng.random((3, len(codes)))
    tracemalloc.start()
    sums = histograms(codes, node, (0, 2), 160, stats)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < codes.nbytes
    for f in (0, 39):
        assert (sums[1, 1, 4 * f:4 * f + 4] == np.bincount(codes[:, f][node == 1] - 4 * f, stats[1][node == 1], 4)).all()


def test_a_grid_is_read_off_few_fits():
    """Forests of several depths and boosted trees of several numbers come from one fit each, with the scores that single fits give."""
    features, label, bins = example()
    codes, rows = bins.codes(features), np.arange(300)
    grid = [Ensemble(6, d, worth="second", bagged=True, features_per_split=0) for d in (1, 2, 4)] + [Ensemble(n, 3, r) for n in (2, 5) for r in (0.1, 0.3)]
    shared = families(grid)
    assert shared == [[0, 1, 2], [3, 5], [4, 6]]
    held_out = rows % 4 == 0
    for family in shared:
        scores, _ = fit_family([grid[k] for k in family], bins, codes, label, ~held_out, np.ones(300), rows)
        for k, score in zip(family, scores):
            alone, _ = fit_in_memory(grid[k], bins, codes, label, ~held_out, np.ones(300), rows)
            assert score[held_out] == pytest.approx(alone[held_out]) and len(set(score[held_out])) > 1
