"""Growing decision trees level by level from histograms.

A tree needs nothing but sums over its open nodes: how many rows fall into each range
of each feature, and the sums of their slopes and curvatures.  Such histograms add up
over parts of a table, so the same code serves rows held by one task and rows spread
over a cluster (see ``ensembles``).

One rule covers several kinds of trees.  A leaf's value is minus its summed slope by its
summed curvature plus ``penalty``; a split is worth what it adds to the squared slope
sum by rows (``first``), by curvature (``second``), or to the class purity (``entropy``).
In a bagged tree the curvature is the summed weight, so ``second`` is the Gini impurity for
0/1 labels and the variance for others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

NO_LIMIT = 10**6
NODES_AT_ONCE = 256
CODES_AT_ONCE = 1_000_000
CELLS_TOGETHER = 256


@dataclass(frozen=True)
class Ensemble:
    """A sum of trees fitted one after another to the remaining error or, if ``bagged``, a mean of trees fitted to resampled rows."""

    trees: int
    depth: int
    rate: float = 0.1
    min_leaf: int = 1
    loss: str = "logistic"
    worth: str = "first"
    penalty: float = 0.0
    min_curvature: float = 0.0
    bagged: bool = False
    features_per_split: float = 1.0
    """Share of the features tried at each split; 0 stands for the square root of their number."""


class Bins:
    """Ranges of all features in one row of cells; ``edges[f]`` holds the upper ends of all but the last range of feature f."""

    def __init__(self, edges: list[np.ndarray]):
        self.edges = edges
        widths = np.array([len(e) + 1 for e in edges])
        self.first = np.cumsum(widths) - widths
        self.feature = np.repeat(np.arange(len(edges)), widths)
        self.n_cells = int(widths.sum())

    def codes(self, features: np.ndarray) -> np.ndarray:
        """Cell of each row in each feature."""
        codes = np.empty((len(features), len(self.edges)), np.int32)
        for f, e in enumerate(self.edges):
            codes[:, f] = np.searchsorted(e, features[:, f]) + self.first[f]
        return codes


def row_stats(ensemble: Ensemble, score: np.ndarray, label: np.ndarray, weight: np.ndarray, row_hash: np.ndarray, number: int) -> np.ndarray:
    """How often each row counts in tree ``number``, and the weighted first and second derivative of its loss at its present score.

    Rows of a bagged tree are drawn by Poisson numbers that depend on the row and the tree alone.
    """
    if ensemble.bagged:
        x = row_hash.astype(np.uint64) + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % 2**64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
        chances = np.cumsum(np.exp(-1) / np.array([1, 1, 2, 6, 24, 120, 720, 5040]))
        drawn = np.searchsorted(chances, (x ^ x >> np.uint64(31)) / 2.0**64, "right").astype(float)
        return np.stack([drawn, -label * weight * drawn, weight * drawn])
    if ensemble.loss == "squared":
        return np.stack([np.ones(len(label)), (score - label) * weight, weight])
    p = 1 / (1 + np.exp(-score))
    return np.stack([np.ones(len(label)), (p - label) * weight, np.maximum(p * (1 - p), 1e-12) * weight])


def histograms(codes: np.ndarray, node: np.ndarray, block: tuple[int, int], n_cells: int, stats: np.ndarray) -> np.ndarray:
    """Each of ``stats`` (count, slope and curvature of the rows) summed by node of ``block`` and cell."""
    if block[0] or len(node) and node.max() >= block[1]:
        inside = np.flatnonzero((node >= block[0]) & (node < block[1]))
        codes, node, stats = codes[inside], node[inside] - block[0], stats[:, inside]
    start, size = (node * n_cells)[:, None], (block[1] - block[0]) * n_cells
    sums = np.zeros((3, size))
    # A cell belongs to one feature, so a few features at a time give the same sums and take less memory.
    width = max(1, CODES_AT_ONCE // max(1, len(codes)))
    for first in range(0, codes.shape[1], width):
        place = (codes[:, first:first + width] + start).ravel()
        for k, s in enumerate(stats):
            sums[k] += np.bincount(place, np.repeat(s, len(place) // max(1, len(s))), size)
    return sums.reshape(3, -1, n_cells)


def _value(ensemble: Ensemble, slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return -slope / np.maximum(curvature + ensemble.penalty, 1e-12)


def _worth(ensemble: Ensemble, rows: np.ndarray, slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    if ensemble.worth == "second":
        return slope**2 / np.maximum(curvature + ensemble.penalty, 1e-12)
    if ensemble.worth == "entropy":
        p = np.clip(-slope / np.maximum(curvature, 1e-12), 1e-15, 1 - 1e-15)
        return curvature * (p * np.log(p) + (1 - p) * np.log(1 - p))
    return slope**2 / np.maximum(rows, 1e-12)


def _gains(ensemble: Ensemble, total: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    gain = _worth(ensemble, *left) + _worth(ensemble, *right) - _worth(ensemble, *total)
    able = np.minimum(left[0], right[0]) >= ensemble.min_leaf - 1e-6
    if ensemble.min_curvature:
        able &= np.minimum(left[2], right[2]) >= ensemble.min_curvature
    return np.where(able, gain, -np.inf)


def best_splits(ensemble: Ensemble, bins: Bins, sums: np.ndarray, tried: np.ndarray | None) -> np.ndarray:
    """Gain and cell of the best split of each node, then slope and curvature of the node, its left and its right side.

    ``tried`` says which features each node may be split by; None stands for all.
    """
    total = sums[:, :, :len(bins.edges[0]) + 1].sum(2)
    # Every row lies in one cell of each feature, so all features before f add up to f times the total.
    left = sums.cumsum(2) - bins.feature * total[:, :, None]
    right = total[:, :, None] - left
    gain = _gains(ensemble, total[:, :, None], left, right)
    if tried is not None:
        gain = np.where(tried[:, bins.feature], gain, -np.inf)
    rows, cell = np.arange(len(gain)), gain.argmax(1)
    return np.stack([gain[rows, cell], cell, *total[1:], *left[1:, rows, cell], *right[1:, rows, cell]])


def best_splits_of_small_nodes(ensemble: Ensemble, bins: Bins, codes: np.ndarray, node: np.ndarray, n_nodes: int, stats: np.ndarray,
                               tried: np.ndarray | None) -> np.ndarray:
    """The same as ``best_splits``, from rows sorted by node and cell; cheaper where nodes hold fewer rows than there are cells.

    ``node`` counts from 0, and ``stats`` holds the count, slope and curvature of each row.
    """
    total = np.stack([np.bincount(node, s, n_nodes) for s in stats])
    best = np.concatenate([np.full((1, n_nodes), -np.inf), np.zeros((1, n_nodes)), total[1:], np.zeros((4, n_nodes))])
    before = np.concatenate([np.zeros((3, 1)), total.cumsum(1)[:, :-1]], 1)
    for f in range(codes.shape[1]):
        key = node * bins.n_cells + codes[:, f]
        order = np.argsort(key, kind="stable")
        key = key[order]
        ends = np.flatnonzero(np.append(key[1:] != key[:-1], True))
        own = key[ends] // bins.n_cells
        left = stats[:, order].cumsum(1)[:, ends] - before[:, own]
        gain = _gains(ensemble, total[:, own], left, total[:, own] - left)
        if tried is not None:
            gain = np.where(tried[own, f], gain, -np.inf)
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        top = np.maximum.reduceat(gain, first)
        at = np.flatnonzero(gain == np.repeat(top, np.diff(np.append(first, len(own)))))
        at = at[np.append(True, own[at][1:] != own[at][:-1])]
        at = at[gain[at] > best[0, own[at]] + 1e-9]
        k = own[at]
        best[:2, k] = gain[at], key[ends[at]] % bins.n_cells
        best[4:6, k], best[6:, k] = left[1:, at], (total[:, k] - left[:, at])[1:]
    return best


class Tree:
    """Nodes in the order in which they were made; those from ``first_open`` on can still be split."""

    def __init__(self, number: int):
        self.number, self.first_open, self.level = number, 0, 0
        self.cell, self.child, self.value, self.gain = (np.array([x]) for x in (-1, -1, 0.0, 0.0))

    @property
    def n_open(self) -> int:
        return len(self.cell) - self.first_open

    def tried(self, ensemble: Ensemble, n_features: int, block: tuple[int, int]) -> np.ndarray | None:
        """Features by which each node of ``block`` may be split, drawn for the tree and level; None for all."""
        n = max(1, round(ensemble.features_per_split * n_features) if ensemble.features_per_split else int(n_features**0.5))
        if n == n_features:
            return None
        lots = np.random.default_rng([self.number, self.level]).random((self.n_open, n_features))[block[0] - self.first_open:block[1] - self.first_open]
        return lots.argsort(1).argsort(1) < n

    def blocks(self) -> list[tuple[int, int]]:
        """Open nodes in runs whose histograms fit in memory together."""
        return [(k, min(k + NODES_AT_ONCE, len(self.cell))) for k in range(self.first_open, len(self.cell), NODES_AT_ONCE)]

    def grow(self, ensemble: Ensemble, found: list[np.ndarray]) -> None:
        """Split open nodes where that is worth it; ``found`` holds the ``best_splits`` of each of ``blocks``."""
        gain, cell, *sums = np.concatenate(found, 1)
        split = np.flatnonzero(gain > 1e-9)
        if self.level == 0:
            self.value[0] = _value(ensemble, sums[0], sums[1])[0]
        made, at = len(self.cell), self.first_open + split
        self.cell[at], self.child[at], self.gain[at] = cell[split], made + 2 * np.arange(len(split)), gain[split]
        sides = np.stack([_value(ensemble, slope[split], curvature[split]) for slope, curvature in (sums[2:4], sums[4:])], 1).ravel()
        nothing = np.full(len(sides), -1)
        self.cell, self.child = np.append(self.cell, nothing), np.append(self.child, nothing)
        self.value, self.gain = np.append(self.value, sides), np.append(self.gain, np.zeros(len(sides)))
        self.level += 1
        self.first_open = made if self.level < ensemble.depth else len(self.cell)

    def step(self, bins: Bins, codes: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Move rows from nodes that were split to the child they belong to."""
        cell = self.cell[node]
        right = codes[np.arange(len(codes)), bins.feature[cell]] > cell
        return np.where(cell >= 0, self.child[node] + right, node)

    def importances(self, bins: Bins) -> np.ndarray:
        """Summed gain of the splits on each feature."""
        split = self.cell >= 0
        return np.bincount(bins.feature[self.cell[split]], self.gain[split], len(bins.edges))

    def leaves(self, bins: Bins, codes: np.ndarray) -> np.ndarray:
        node = np.zeros(len(codes), np.int64)
        for _ in range(self.level):
            node = self.step(bins, codes, node)
        return node


def first_score(ensemble: Ensemble, mean: float, n: float) -> float:
    """Score before the first tree, from the mean label of ``n`` training rows."""
    if ensemble.bagged or not n:
        return 0.0
    if ensemble.loss == "squared":
        return mean
    p = min(max(mean, 0.5 / n), 1 - 0.5 / n)
    return float(np.log(p / (1 - p)))


def share(ensemble: Ensemble) -> float:
    """What one tree's value counts in the sum."""
    return 1 / ensemble.trees if ensemble.bagged else ensemble.rate


class Columns:
    """Codes of rows held in memory, one column for each feature.

    Where all sums are of whole numbers (``exact``), their order cannot change them.  Narrow features then share a column, so that
    few passes over the rows give the histograms of all features.
    """

    def __init__(self, bins: Bins, codes: np.ndarray, exact: bool):
        self.n_cells, self.exact, self.parts = bins.n_cells, exact, []
        widths = np.diff(bins.first, append=bins.n_cells)
        together: list[int] = []
        for f in [*np.argsort(widths, kind="stable").tolist(), None]:
            if f is None or np.prod(widths[[*together, f]]) > (CELLS_TOGETHER if exact else 1):
                if together:
                    self._put_together(bins, codes, widths, together)
                together = []
            together.append(f)

    def _put_together(self, bins: Bins, codes: np.ndarray, widths: np.ndarray, features: list[int]) -> None:
        size, column, digits = 1, np.zeros(len(codes), np.int64), []
        for f in features:
            column += (codes[:, f] - bins.first[f]) * size
            digits.append((size, widths[f]))
            size *= int(widths[f])
        cells = np.concatenate([bins.first[f] + np.arange(widths[f]) for f in features])
        apart = np.concatenate([np.arange(size)[:, None] // step % width == np.arange(width) for step, width in digits], 1).astype(float)
        self.parts.append((column.astype(np.uint8 if size <= 256 else np.int32), size, cells, apart if len(features) > 1 else None))

    def histograms(self, rows: np.ndarray, node: np.ndarray, n_nodes: int, stats: np.ndarray) -> np.ndarray:
        """The sums that the function ``histograms`` gives, for the chosen rows; ``node`` and ``stats`` belong to these rows."""
        sums, alike = np.empty((3, n_nodes, self.n_cells)), np.array_equal(stats[0], stats[2])
        for column, size, cells, apart in self.parts:
            place = node * size + column[rows]
            for k in range(2 if alike else 3):
                found = np.bincount(place, stats[k], n_nodes * size).reshape(n_nodes, size)
                sums[k][:, cells] = found if apart is None else found @ apart
        if alike:
            sums[2] = sums[0]
        return sums


def _grow_in_memory(tree: Tree, ensemble: Ensemble, bins: Bins, codes: np.ndarray, node: np.ndarray, stats: np.ndarray) -> None:
    """Grow a tree by one level; ``stats`` holds the count, slope and curvature of each row."""
    inside, everything = np.flatnonzero(node >= tree.first_open), (tree.first_open, len(tree.cell))
    codes, node, stats, n_features = codes[inside], node[inside], stats[:, inside], codes.shape[1]
    if codes.size * 4 < tree.n_open * bins.n_cells:
        found = [best_splits_of_small_nodes(ensemble, bins, codes, node - tree.first_open, tree.n_open, stats, tree.tried(ensemble, n_features, everything))]
    else:
        found = [best_splits(ensemble, bins, histograms(codes, node, block, bins.n_cells, stats), tree.tried(ensemble, n_features, block)) for block in tree.blocks()]
    tree.grow(ensemble, found)


def _halves(tree: Tree, columns: Columns, rows: np.ndarray, node: np.ndarray, stats: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Histograms of the open nodes: of each pair the side with fewer rows is summed up, the other is what remains of the split node's."""
    pairs = np.arange(tree.n_open // 2)
    counts = np.bincount(node, minlength=len(tree.cell))[tree.first_open:]
    fewer = 2 * pairs + (counts[::2] > counts[1::2])
    pair = np.full(len(tree.cell), -1)
    pair[tree.first_open + fewer] = pairs
    own = pair[node]
    chosen = np.flatnonzero(own >= 0)
    sums = np.empty((3, tree.n_open, columns.n_cells))
    sums[:, fewer] = columns.histograms(rows[chosen], own[chosen], len(pairs), stats[:, chosen])
    sums[:, fewer ^ 1] = above - sums[:, fewer]
    return sums


def _grown(number: int, ensemble: Ensemble, bins: Bins, codes: np.ndarray, columns: Columns, rows: np.ndarray, stats: np.ndarray) -> tuple[Tree, np.ndarray]:
    """A tree grown on the chosen rows, and the node at which each of them ends."""
    tree, node, above = Tree(number), np.zeros(len(rows), np.int64), None
    own = codes[rows]
    while tree.n_open:
        first = tree.first_open
        inside = np.flatnonzero(node >= first)
        if tree.n_open > NODES_AT_ONCE or len(inside) * own.shape[1] * 4 < tree.n_open * bins.n_cells:
            _grow_in_memory(tree, ensemble, bins, own, node, stats)
            above = None
        else:
            if columns.exact and above is not None:
                sums = _halves(tree, columns, rows, node, stats, above)
            else:
                sums = columns.histograms(rows[inside], node[inside] - first, tree.n_open, stats[:, inside])
            tree.grow(ensemble, [best_splits(ensemble, bins, sums, tree.tried(ensemble, own.shape[1], (first, first + tree.n_open)))])
            above = sums[:, tree.cell[first:first + sums.shape[1]] >= 0]
        node = tree.step(bins, own, node)
    return tree, node


def families(ensembles: Sequence[Ensemble]) -> list[list[int]]:
    """Places of ensembles that can be read off one fit: bagged ones that differ in depth only, boosted ones that differ in the number of trees only."""
    found: dict[Ensemble, list[int]] = {}
    for k, e in enumerate(ensembles):
        found.setdefault(replace(e, depth=0) if e.bagged else replace(e, trees=0), []).append(k)
    return list(found.values())


def fit_family(family: Sequence[Ensemble], bins: Bins, codes: np.ndarray, label: np.ndarray, train: np.ndarray, weight: np.ndarray,
               row_hash: np.ndarray, part: tuple[int, int] = (0, 1)) -> tuple[np.ndarray, np.ndarray]:
    """Scores of all rows by each ensemble of one of the ``families``, and the summed worth of each feature's splits in the largest.

    With ``part`` (k, n), only every n-th of the bagged trees is grown, from tree k on; the results of all n parts add up to the whole.

    Trees are grown on the rows where ``train`` holds.  Bagged trees score the other rows only, where there are any.
    """
    largest, known = max(family, key=lambda e: (e.depth, e.trees)), np.flatnonzero(train)
    start = first_score(largest, float(np.average(label[known], weights=weight[known])) if len(known) else 0.0, len(known))
    scores, score, importance = np.full((len(family), len(codes)), start), np.full(len(codes), start), np.zeros(len(bins.edges))
    others = np.flatnonzero(~train) if len(known) < len(codes) else np.arange(len(codes))
    exact = largest.bagged and not ((weight % 1).any() or (label % 1).any())
    other_codes, columns = codes[others], Columns(bins, codes, exact)
    for number in range(part[0], largest.trees if len(known) else 0, part[1]):
        stats = row_stats(largest, score[known], label[known], weight[known], row_hash[known], number)
        drawn = np.flatnonzero(stats[0]) if largest.bagged else slice(None)
        tree, ends = _grown(number, largest, bins, codes, columns, known[drawn], stats[:, drawn])
        importance += tree.importances(bins)
        node = np.zeros(len(others), np.int64)
        if not largest.bagged:
            score[known] += share(largest) * tree.value[ends]
            if len(known) < len(codes):
                score[others] += share(largest) * tree.value[tree.leaves(bins, other_codes)]
            for k, e in enumerate(family):
                if e.trees == number + 1:
                    scores[k] = score
            continue
        for level in range(tree.level + 1):
            for k, e in enumerate(family):
                if level == min(e.depth, tree.level):
                    scores[k, others] += share(e) * tree.value[node]
            node = tree.step(bins, other_codes, node) if level < tree.level else node
    return scores, importance


def fit_in_memory(ensemble: Ensemble, bins: Bins, codes: np.ndarray, label: np.ndarray, train: np.ndarray, weight: np.ndarray,
                  row_hash: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``fit_family`` for one ensemble."""
    scores, importance = fit_family([ensemble], bins, codes, label, train, weight, row_hash)
    return scores[0], importance
