"""Classification trees without a depth limit, grown side by side by many tasks.

``pyspark.ml`` grows all trees of a forest level by level, limits their depth to
30 and has no random thresholds.  Here the fitting stories, whose number is
bounded, are sent to every task, and each task grows whole trees.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """Nodes of a tree; a leaf is its own child.  Larger weights than ``threshold`` go right."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    votes: np.ndarray


def disorder(counts: np.ndarray) -> np.ndarray:
    """Entropy times size of nodes with these class counts (last axis)."""
    def part(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1))
    return part(counts.sum(-1)) - part(counts).sum(-1)


def random_cut(x: np.ndarray, classes: np.ndarray, rng: np.random.Generator) -> tuple[int, float]:
    """Best of one random threshold for each column of ``x``; ``classes`` has a column per class."""
    cuts = rng.uniform(x.min(0), x.max(0))
    right = (x > cuts).T.astype(np.float64) @ classes
    best = int((disorder(right) + disorder(classes.sum(0) - right)).argmin())
    return best, float(cuts[best])


def best_cut(x: np.ndarray, classes: np.ndarray, rng: np.random.Generator) -> tuple[int, float]:
    """Best threshold of all columns of ``x``, halfway between two neighbouring values."""
    order = x.argsort(0, kind="stable")
    values = np.take_along_axis(x, order, 0).astype(np.float64)
    left = classes[order].cumsum(0)[:-1]
    cost = np.where(values[1:] > values[:-1], disorder(left) + disorder(classes.sum(0) - left), np.inf)
    row, best = np.unravel_index(cost.argmin(), cost.shape)
    return int(best), float(values[row:row + 2, best].mean())


def grow_tree(x: np.ndarray, classes: np.ndarray, rng: np.random.Generator, cut, bootstrap: bool) -> Tree:
    """Split until all leaves are pure or constant, trying the square root of the features at each node.

    If all tried features are constant in a node, more are tried.
    """
    n, d = x.shape
    tries = max(1, int(d ** 0.5))
    nodes, votes = [], []
    waiting = [(rng.integers(n, size=n) if bootstrap else np.arange(n), None)]
    while waiting:
        rows, parent = waiting.pop()
        at, own = len(nodes), classes[rows]
        if parent is not None:
            nodes[parent[0]][parent[1]] = at
        nodes.append([0, 0.0, at, at])
        votes.append(own.mean(0))
        if votes[-1].max() == 1:
            continue
        features = rng.permutation(d)
        for i in range(0, d, tries):
            some = features[i:i + tries]
            part = x[rows[:, None], some]
            varied = np.flatnonzero(part.min(0) < part.max(0))
            if len(varied):
                column, threshold = cut(part[:, varied], own, rng)
                right = part[:, varied[column]] > threshold
                nodes[at][:2] = int(some[varied[column]]), threshold
                votes[at] = np.zeros_like(votes[at])  # only leaves vote
                waiting += [(rows[right], (at, 3)), (rows[~right], (at, 2))]
                break
    feature, threshold, left, right = zip(*nodes)
    return Tree(np.array(feature, np.int32), np.array(threshold, np.float64), np.array(left, np.int32), np.array(right, np.int32),
                np.array(votes))


def pack_tree(tree: Tree) -> bytes:
    """A tree in a small part of its size, so that a whole forest is a small thing to send.

    Most children are near their parent, so their distance takes less room than their place.
    """
    own, out = np.arange(len(tree.left), dtype=np.int32), io.BytesIO()
    np.savez_compressed(out, **tree._replace(left=tree.left - own, right=tree.right - own)._asdict())
    return out.getvalue()


def unpack_tree(packed: bytes) -> Tree:
    with np.load(io.BytesIO(packed)) as parts:
        tree = Tree(**parts)
    own = np.arange(len(tree.left), dtype=np.int32)
    return tree._replace(left=tree.left + own, right=tree.right + own)


def join_trees(trees: list[Tree]) -> tuple[Tree, np.ndarray]:
    """All nodes in one set of arrays, and the places of the roots."""
    roots = np.cumsum([0, *[len(t.feature) for t in trees]])[:-1]
    moved = [t._replace(left=t.left + np.int32(r), right=t.right + np.int32(r)) for t, r in zip(trees, roots)]
    return Tree(*[np.concatenate(c) for c in zip(*moved)]), roots


def mean_votes(forest: Tree, roots: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Mean class shares of the leaves that each line of ``x`` reaches."""
    total = np.zeros((len(x), forest.votes.shape[1]))
    # One tree at a time stays in the processor's cache, and lines that reached a leaf rest.
    for root in roots:
        node, moving = np.full(len(x), root), np.arange(len(x))
        while len(moving):
            at = node[moving]
            after = np.where(x[moving, forest.feature[at]] > forest.threshold[at], forest.right[at], forest.left[at])
            node[moving] = after
            moving = moving[after != at]
        total += forest.votes[node]
    return total / len(roots)
