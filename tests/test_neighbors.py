"""The distributed neighbour join against brute force on small point sets built here."""

from __future__ import annotations

import numpy as np
import pytest

from tabwise.operators import neighbors
from tabwise.operators.neighbors import knn_join


def brute(points, k, metric):
    ids = [p[0] for p in points]
    x = np.array([p[1] for p in points])
    out = {}
    for i, a in enumerate(x):
        d = np.sqrt(((x - a) ** 2).sum(1)) if metric == "euclidean" else np.abs(x - a).sum(1)
        cand = sorted((round(d[j], 9), ids[j], d[j]) for j in range(len(ids)) if j != i)
        out[ids[i]] = [(dd, n) for _, n, dd in cand[:k]]
    return out


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_exact_knn_matches_brute_force(spark, metric):
    rng = np.random.default_rng(5)
    pts = [(i, [float(v) for v in rng.normal(size=3).round(1)]) for i in range(300)]
    pts += [(1000 + i, pts[i][1]) for i in range(20)]  # exact copies: ties at distance 0
    df = spark.createDataFrame(pts, "id long, features array<double>")
    got = knn_join(df, df, 5, metric=metric, cell_size=40, chunk=64).collect()
    expect = brute(pts, 5, metric)
    by_id = {}
    for r in got:
        by_id.setdefault(r["id"], []).append((r["rank"], r["distance"], r["neighbour"]))
    assert set(by_id) == set(expect)
    for i, rows in by_id.items():
        rows.sort()
        assert [n for _, _, n in rows] == [n for _, n in expect[i]]
        assert [d for _, d, _ in rows] == pytest.approx([d for d, _ in expect[i]], rel=1e-12, abs=1e-12)


def test_approximate_knn_is_mostly_right(spark):
    rng = np.random.default_rng(9)
    pts = [(i, [float(v) for v in rng.normal(size=4)]) for i in range(400)]
    df = spark.createDataFrame(pts, "id long, features array<double>")
    got = knn_join(df, df, 5, exact=False, cell_size=50).collect()
    expect = brute(pts, 5, "euclidean")
    hits = sum(1 for r in got if r["neighbour"] in {n for _, n in expect[r["id"]]})
    assert all(r["neighbour"] != r["id"] for r in got)
    assert hits / len(got) >= 0.9


def test_points_travel_only_to_cells_that_may_need_them(spark, monkeypatch):
    """What is compared grows with the points, not with their square, and stays whole: copies and text ids included."""
    moved, deal = [], neighbors._dealt

    def counted(*args):
        dealt = deal(*args)
        moved.append(dealt.count())
        return dealt

    monkeypatch.setattr(neighbors, "_dealt", counted)
    rng = np.random.default_rng(3)
    pts = [(f"p{i}", [float(v) for v in rng.normal(size=2) + 100 * (i % 12)]) for i in range(1200)] + [(f"c{i}", [0.5, 0.5]) for i in range(300)]
    df = spark.createDataFrame(pts, "id string, features array<double>")
    got = {(r["id"], r["rank"]): r["neighbour"] for r in knn_join(df, df, 3, cell_size=100, chunk=100).collect()}
    assert got == {(i, rank + 1): n for i, found in brute(pts, 3, "euclidean").items() for rank, (_, n) in enumerate(found)}
    assert sum(moved) < 5 * len(pts)


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_a_known_limit_gives_the_same_neighbours(metric):
    rng = np.random.default_rng(3)
    x, ids = rng.normal(size=(400, 5)).round(1), np.arange(400)
    rows, found, distance = neighbors._top_k_rows(ids, ids, x, x, 4, True, metric, np.full(400, np.inf))
    limit = distance.reshape(-1, 4)[:, -1] + rng.random(400) * (ids % 2)
    for a, b in zip((rows, found, distance), neighbors._top_k_rows(ids, ids, x, x, 4, True, metric, limit)):
        assert (a == b).all()
