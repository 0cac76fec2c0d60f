"""Gradient-boosted trees on a binned matrix in memory, for the model search.

One model is one task's work: the search fits many small models, for which a chain of
Spark jobs per tree would cost far more than the learning itself. Loss, tree growth and
pruning follow ``pyspark.ml``'s boosted classifier, which refits the chosen setting on
all rows, so that a setting that does well here suits it there.
"""

from __future__ import annotations

import numpy as np

# Cells of one joint histogram: columns with few bins are counted together, in one pass over the rows.
JOINT_CELLS = 1024
# The rows of both classes are counted in one number, in which a positive row counts this much more.
POSITIVE = float(1 << 26)


def column_cuts(x: np.ndarray, categorical: int, bins: int) -> list[np.ndarray | None]:
    """Upper bin edges of each column; None for ``categorical``, which holds category codes."""
    return [None if j == categorical else
            np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1], method="lower"))
            for j in range(x.shape[1])]


def apply_cuts(x: np.ndarray, cuts: list[np.ndarray | None]) -> np.ndarray:
    binned = np.column_stack([x[:, j].astype(np.int64) if c is None else np.searchsorted(c, x[:, j], side="left")
                              for j, c in enumerate(cuts)])
    return binned.astype(np.min_scalar_type(binned.max(initial=0)))


def bin_columns(x: np.ndarray, categorical: int, bins: int) -> np.ndarray:
    """Bin numbers below ``bins``; column ``categorical`` holds category codes already."""
    return apply_cuts(x, column_cuts(x, categorical, bins))


def average_precision(y: np.ndarray, score: np.ndarray) -> float:
    """Precision at each threshold weighted by the recall gained; 0 without positives."""
    order = np.argsort(-score, kind="stable")
    last = np.flatnonzero(np.append(np.diff(score[order]) != 0, True))
    hits = np.cumsum(y[order])[last]
    if not len(last) or not hits[-1]:
        return 0.0
    return float((np.diff(hits, prepend=0) / hits[-1] * hits / (last + 1)).sum())


class _Histograms:
    """Sums over the rows of a binned matrix by node, column and bin."""

    def __init__(self, binned: np.ndarray, bins: int):
        self.columns, self.bins = binned.shape[1], bins
        sizes = binned.max(axis=0, initial=0).astype(int) + 1
        joint: list[list[int]] = []
        for j in sorted(range(self.columns), key=lambda j: -sizes[j]):
            roomy = [g for g in joint if np.prod(sizes[g]) * sizes[j] <= JOINT_CELLS]
            if roomy:
                roomy[0].append(j)
            else:
                joint.append([j])
        self.groups = [(g, sizes[g].tolist(), np.ravel_multi_index(tuple(binned[:, g].T), sizes[g])) for g in joint]

    def sums(self, values: list[np.ndarray], nodes: int = 1, rows: np.ndarray | None = None,
             at: np.ndarray | None = None) -> np.ndarray:
        """(value, node, column, bin) sums of ``values`` over ``rows``, which lie in the nodes ``at``."""
        out = np.zeros((len(values), nodes, self.columns, self.bins))
        if rows is not None:
            values = [_pick(v, rows) for v in values]
        for columns, sizes, code in self.groups:
            cells = int(np.prod(sizes))
            key = code if rows is None else _pick(code, rows) + at * cells
            left = np.stack([np.bincount(key, v, nodes * cells) for v in values])
            for j, size in zip(columns, sizes):
                left = left.reshape(len(values), nodes, size, -1)
                out[:, :, j, :size] = left.sum(axis=3)
                left = left.sum(axis=2)
        return out


def _pick(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values[places]`` without the check that the places exist, which takes longer than the rest."""
    return values.take(places, mode="clip")


def _follow(column: np.ndarray, leads_to: np.ndarray, flat: np.ndarray, start: np.ndarray,
            node: np.ndarray) -> np.ndarray:
    """The next node of each row: where the row's bin in its node's column leads."""
    at = flat.take(start + _pick(column, node))
    return _pick(leads_to.ravel(), node * leads_to.shape[1] + at)


def _grow(tables: _Histograms, binned: np.ndarray, categorical: int, target: np.ndarray, label: np.ndarray,
          weight: np.ndarray, class_weights: list[float], depth: int, feature_share: float,
          min_gain: float, min_rows: int, draw: np.random.Generator) -> tuple[tuple, np.ndarray]:
    """A tree for :func:`tree_values`, and the value of the leaf that each row falls into.

    Rows of weight 0 are only routed. Of two sibling nodes the smaller one is counted; the
    other one holds the rest of their parent.
    """
    columns, bins = tables.columns, tables.bins
    learnt = weight > 0
    values = [weight * target, np.where(learnt, 1.0 + POSITIVE * label, 0.0)]
    taken = max(1, int(np.ceil(feature_share * columns)))
    flat, start, node = binned.ravel(), np.arange(len(binned)) * columns, np.zeros(len(binned), np.int64)
    column, leads_to = np.zeros(1, np.int64), np.zeros((1, bins), np.int64)
    level, sums = np.zeros(1, np.int64), tables.sums(values)
    steps = 0
    while steps < depth:
        summed, both = sums
        positive = np.floor(both / POSITIVE)
        count = both - positive * POSITIVE
        held = (count - positive) * class_weights[0] + positive * class_weights[1]
        # Categories are ordered by their mean target, as for numbers by size.
        order = np.argsort(np.where(held[:, categorical] > 0, summed[:, categorical]
                                    / np.maximum(held[:, categorical], 1e-12), np.inf), axis=1, kind="stable")
        ordered = [t.copy() for t in (count, held, summed)]
        for table in ordered:
            table[:, categorical] = np.take_along_axis(table[:, categorical], order, 1)
        count, held, summed = (t.cumsum(axis=2) for t in ordered)
        all_rows, all_held, all_sum = count[:, :, -1:], held[:, :, -1:], summed[:, :, -1:]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = (summed ** 2 / held + (all_sum - summed) ** 2 / (all_held - held) - all_sum ** 2 / all_held) / all_held
        fits = (count >= min_rows) & (all_rows - count >= min_rows) & np.isfinite(gain)
        if taken < columns:
            chosen = np.argsort(draw.random((len(level), columns)), axis=1) < taken
            fits &= chosen[:, :, None]
        gain = np.where(fits, gain, -np.inf).reshape(len(level), -1)
        best = gain.argmax(axis=1)
        split = np.flatnonzero(gain[np.arange(len(level)), best] > max(min_gain, 1e-12))
        if not len(split):
            break
        steps += 1
        by, cut = best[split] // bins, best[split] % bins
        place = np.where((by == categorical)[:, None], np.argsort(order, axis=1)[split], np.arange(bins))
        made, pairs = len(column), np.arange(len(split))
        column[level[split]] = by
        leads_to[level[split]] = made + 2 * pairs[:, None] + (place > cut[:, None])
        # A new node is a leaf, which leads to itself, until it is split.
        children = made + np.arange(2 * len(split))
        column = np.append(column, np.zeros(len(children), np.int64))
        leads_to = np.append(leads_to, np.repeat(children[:, None], bins, axis=1), axis=0)
        node = _follow(column, leads_to, flat, start, node)
        if steps < depth:
            right_is_small = (2 * count.reshape(len(level), -1)[split, best[split]] > all_rows[split, 0, 0]).astype(int)
            pair_of = np.full(len(column), -1)
            pair_of[made + 2 * pairs + right_is_small] = pairs
            at = _pick(pair_of, node)
            rows = np.flatnonzero((at >= 0) & learnt)
            small = tables.sums(values, len(split), rows, _pick(at, rows))
            rest, sums = sums[:, split] - small, np.empty((2, len(children), columns, bins))
            sums[:, 2 * pairs + right_is_small], sums[:, 2 * pairs + 1 - right_is_small] = small, rest
        level = children
    total = np.bincount(node, weight, len(column))
    value = np.bincount(node, values[0], len(column)) / np.maximum(total, 1e-12)
    small_int = np.min_scalar_type(max(len(column), columns))
    return (column.astype(small_int), leads_to.astype(small_int), value, steps), _pick(value, node)


def tree_values(binned: np.ndarray, tree: tuple) -> np.ndarray:
    """Value of the leaf of a grown tree that each row falls into."""
    column, leads_to, value, steps = tree
    column, leads_to = column.astype(np.int64), leads_to.astype(np.int64)
    flat, start = binned.ravel(), np.arange(len(binned)) * binned.shape[1]
    node = np.zeros(len(binned), np.int64)
    for _ in range(steps):
        node = _follow(column, leads_to, flat, start, node)
    return _pick(value, node)


def model_scores(binned: np.ndarray, categorical: int, learning_rate: float, trees: list) -> np.ndarray:
    """Tree sums of any rows, as :func:`boosted_scores` gives them for its own."""
    total = tree_values(binned, trees[0])
    for tree in trees[1:]:
        total = total + learning_rate * tree_values(binned, tree)
    return total


def boosted_scores(binned: np.ndarray, bins: int, categorical: int, label: np.ndarray, weight: np.ndarray,
                   n_trees: int, learning_rate: float, depth: int, feature_share: float, row_share: float,
                   min_gain: float, min_rows: int, seed: int, trees: list | None = None) -> np.ndarray:
    """Tree sums of all rows after training on those with a positive ``weight``.

    ``weight`` has one value per class, and 0 for rows to leave out. The grown trees are
    added to ``trees``, if given.
    """
    trees = [] if trees is None else trees
    draw, sign, tables = np.random.default_rng(seed), 2.0 * label - 1.0, _Histograms(binned, bins)
    class_weights = [float(weight[label == c].max(initial=0.0)) for c in (0, 1)]

    def grow(target, w):
        tree, values = _grow(tables, binned, categorical, target, label, w, class_weights, depth, feature_share,
                             min_gain, min_rows, draw)
        trees.append(tree)
        return values

    bag = lambda: weight * (draw.random(len(label)) < row_share) if row_share < 1 else weight
    total = grow(sign, bag())
    for _ in range(n_trees - 1):
        residual = 4.0 * sign / (1.0 + np.exp(np.clip(2.0 * sign * total, -500, 500)))
        total = total + learning_rate * grow(residual, bag())
    return total
