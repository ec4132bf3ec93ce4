"""Gradient-boosted trees whose sections share one softmax, grown on histograms that Spark sums.

Each level of a round's trees, one tree per section, is one job.  A task scores
its own stories by the trees grown so far and sums the slope of the loss by tree node,
term and bin of weights.  Other tasks, each with its own range of terms, add up these
histograms and choose their best cuts; only the cuts reach the driver.  Tasks keep nothing
between jobs, so a lost one is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.models.samples import dense

#: Bins of a term's weights; stories without the term have one more.
BINS = 8
#: Ranges of terms that choose their cuts side by side, and stories held as dense rows at once.
BLOCKS, ROWS = 8, 1_000
#: Cuts that lower the squared error by less are noise.
LEAST_GAIN = 1e-9


class BoostedTrees(NamedTuple):
    """Full trees of equal depth, one row each, with the sections' trees of a round side by side.

    Node ``i`` is followed by nodes ``2 i + 1`` and ``2 i + 2``; stories whose bin of
    ``term`` is above ``cut`` take the second.
    """

    start: np.ndarray
    bounds: np.ndarray
    term: np.ndarray
    cut: np.ndarray
    value: np.ndarray


def bins_of(x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """0 where a story lacks the term, else one more than the number of the term's ``bounds`` below the weight."""
    row, term = np.nonzero(x)
    bins = np.zeros(x.shape, np.uint8)
    bins[row, term] = 1 + (x[row, term][:, None] > bounds[term]).sum(1)
    return bins


def reached(bins: np.ndarray, term: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
    """For each story and tree, the node reached after ``depth`` cuts, counted within its level."""
    node = np.zeros((len(bins), len(term)), np.int64)
    tree, row = np.arange(len(term)), np.arange(len(bins))[:, None]
    for _ in range(depth):
        node = 2 * node + 1 + (bins[row, term[tree, node]] > cut[tree, node])
    return node - (1 << depth) + 1


def boosted_scores(model: BoostedTrees, bins: np.ndarray) -> np.ndarray:
    """Score of each story for each section."""
    depth = model.value.shape[1].bit_length() - 1
    found = model.value[np.arange(len(model.value)), reached(bins, model.term, model.cut, depth)]
    return model.start + found.reshape(len(bins), -1, len(model.start)).sum(1)


def slopes(scores: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Negative gradient and curvature of the softmax loss, and 1, for each story and section."""
    p = np.exp(scores - scores.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    return np.stack([y - p, p * (1 - p), np.ones_like(p)], 2)


def level_sums(bins: np.ndarray, sums: np.ndarray, node: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """``sums`` of :func:`slopes` by section and node: in all, and by term and bin of the stories that hold it."""
    n_sections, n_terms = node.shape[1], bins.shape[1]
    slot = node + np.arange(n_sections) * nodes
    row, term = np.nonzero(bins)
    place = ((slot[row] * n_terms + term[:, None]) * BINS + bins[row, term][:, None] - 1).ravel()
    slots = n_sections * nodes
    total = np.stack([np.bincount(slot.ravel(), sums[:, :, i].ravel(), slots) for i in range(3)], 1)
    held = np.stack([np.bincount(place, sums[row, :, i].ravel(), slots * n_terms * BINS) for i in range(3)], 1)
    return total, held.reshape(slots, n_terms, BINS, 3)


def best_cuts(total: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, ...]:
    """Gain, term, bin and the sums on both sides of each node's best cut; of equal ones the first."""
    absent = total[:, None] - held.sum(2)
    below = np.cumsum(np.concatenate([absent[:, :, None], held[:, :, :-1]], 2), 2)
    above = total[:, None, None] - below

    def fit(s: np.ndarray) -> np.ndarray:
        return s[..., 0] ** 2 / np.maximum(s[..., 2], 1)

    both = (below[..., 2] > 0.5) & (above[..., 2] > 0.5)
    gain = np.where(both, fit(below) + fit(above) - fit(total)[:, None, None], 0).reshape(len(total), -1)
    best, slot = gain.argmax(1), np.arange(len(total))
    term, cut = np.divmod(best, BINS)
    return gain[slot, best], term, cut, below[slot, term, cut], above[slot, term, cut]


def grow_level(rows: DataFrame, classes: list[int], n_terms: int, model: BoostedTrees, term: np.ndarray,
               cut: np.ndarray, level: int) -> pd.DataFrame:
    """Best cut of each node of a level: ``slot, gain, term, cut, below, above``.

    ``term`` and ``cut`` are the levels above in this round's trees.
    """
    edges = np.linspace(0, n_terms, min(BLOCKS, n_terms) + 1).astype(int)
    nodes = 1 << level

    def sum_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = held = 0
        for frame in frames:
            for at in range(0, len(frame), ROWS):
                part = frame.iloc[at:at + ROWS]
                bins = bins_of(dense(part, n_terms), model.bounds)
                y = part["label"].to_numpy()[:, None] == np.array(classes)
                more = level_sums(bins, slopes(boosted_scores(model, bins), y), reached(bins, term, cut, level), nodes)
                total, held = total + more[0], held + more[1]
        if not isinstance(total, int):
            yield pd.DataFrame({"block": range(len(edges) - 1), "part": TaskContext.get().partitionId(), "total": total.tobytes(),
                                "held": [held[:, a:b].tobytes() for a, b in zip(edges, edges[1:])]})

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        # Always added in the same order, so that runs agree to the last bit.
        group = group.sort_values("part")
        total = sum(np.frombuffer(b) for b in group["total"]).reshape(-1, 3)
        held = sum(np.frombuffer(b) for b in group["held"]).reshape(len(total), -1, BINS, 3)
        gain, own, above_bin, below, above = best_cuts(total, held)
        return pd.DataFrame({"slot": range(len(total)), "gain": gain, "term": own + edges[group["block"].iloc[0]],
                             "cut": above_bin, "below": list(below), "above": list(above)})

    found = (rows.mapInPandas(sum_up, "block int, part int, total binary, held binary").groupBy("block")
             .applyInPandas(choose, "slot int, gain double, term int, cut int, below array<double>, above array<double>").toPandas())
    return found.sort_values(["slot", "gain", "term"], ascending=[True, False, True]).drop_duplicates("slot")


def boost(rows: DataFrame, classes: list[int], n_terms: int, rounds: int, depth: int, rate: float) -> BoostedTrees:
    """Fit ``rounds`` trees per section to ``rows`` (``story_id, label, terms, weights``).

    Trees follow the slope of the softmax loss by least squares; a leaf's value is one
    Newton step, scaled by ``rate``.  Without terms or with a single section no tree is grown.
    """
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    rows = rows.repartition(1 + sum(sizes.values()) // ROWS, "story_id").sortWithinPartitions("story_id").checkpoint()
    bounds = np.full((n_terms, BINS - 1), np.inf, np.float32)
    weights = rows.select(F.explode(F.arrays_zip("terms", "weights")).alias("x")).select("x.*")
    shares = [i / BINS for i in range(1, BINS)]
    for r in weights.groupBy("terms").agg(F.percentile("weights", shares).alias("bounds")).collect():
        bounds[r["terms"]] = r["bounds"]
    k, inner = len(classes), (1 << depth) - 1
    model = BoostedTrees(np.log([sizes[c] / sum(sizes.values()) for c in classes]), bounds,
                         np.zeros((0, inner), np.int64), np.zeros((0, inner), np.int64), np.zeros((0, inner + 1)))
    for _ in range(rounds if n_terms and k > 1 else 0):
        # Where nothing is gained, all stories take the first way.
        term, cut = np.zeros((k, inner), np.int64), np.full((k, inner), BINS)
        for level in range(depth):
            best = grow_level(rows, classes, n_terms, model, term, cut, level)
            sides = np.stack([np.stack(best["below"]), np.stack(best["above"])], 1)
            useful = best["gain"].to_numpy() > LEAST_GAIN
            sides[~useful] = np.stack([sides[~useful].sum(1), np.zeros((int((~useful).sum()), 3))], 1)
            own = slice((1 << level) - 1, (2 << level) - 1)
            term[:, own] = np.where(useful, best["term"], 0).reshape(k, -1)
            cut[:, own] = np.where(useful, best["cut"], BINS).reshape(k, -1)
        slope, curve = sides[..., 0], sides[..., 1]
        value = rate * (k - 1) / k * np.divide(slope, curve, out=np.zeros_like(slope), where=curve > 1e-12).reshape(k, -1)
        model = model._replace(term=np.concatenate([model.term, term]), cut=np.concatenate([model.cut, cut]),
                               value=np.concatenate([model.value, value]))
    return model
