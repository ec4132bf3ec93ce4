"""Linear support vector machines fitted to their optimum, one task per machine.

``pyspark.ml`` minimises the hinge loss by a method for smooth functions, which
stops short of the optimum, and has no squared hinge.  Here Spark deals each
machine its stories, and a task solves that one problem.  Their number is bounded
(:mod:`presswork.models.samples`), and with it a task's memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.models.samples import fitting_stories, with_terms


def hinge_machine(x: np.ndarray, y: np.ndarray, c: float, gap: float = 1e-6) -> tuple[np.ndarray, float]:
    """Weights and free intercept that minimise ``|w|^2 / 2 + c * sum(hinge)``; ``y`` is 1 or -1.

    Moves weight between the two stories that gain most, until no pair
    breaks the optimality conditions by more than ``gap``.
    """
    products = x @ x.T
    norms = np.diag(products).copy()
    low, high = np.where(y > 0, 0.0, -c), np.where(y > 0, c, 0.0)
    share, rest = np.zeros(len(y)), y.astype(float)
    while True:
        up, down = np.where(share < high, rest, -np.inf), np.where(share > low, rest, np.inf)
        i = int(up.argmax())
        most, least = up[i], down.min()
        if most - least < gap:
            break
        bend = np.maximum(norms[i] + norms - 2 * products[i], 1e-12)
        j = int((np.maximum(most - down, 0) ** 2 / bend).argmax())
        above, below = high[i] - share[i], share[j] - low[j]
        step = min((most - rest[j]) / bend[j], above, below)
        # Exactly to the bound, so that rounding leaves no sliver.
        share[i] = high[i] if step == above else share[i] + step
        share[j] = low[j] if step == below else share[j] - step
        rest -= step * (products[i] - products[j])
    free = (share > low) & (share < high)
    return share @ x, float(rest[free].mean() if free.any() else (most + least) / 2)


def squared_hinge_machine(x: np.ndarray, y: np.ndarray, c: float, gap: float = 1e-9) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise ``(|w|^2 + b^2) / 2 + c * sum(hinge^2)``, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        return w @ w / 2 + c * (np.maximum(1 - y * (x @ w), 0) ** 2).sum()

    while True:
        inside = y * (x @ w) < 1
        near = x[inside]
        slope = w + 2 * c * near.T @ (near @ w - y[inside])
        if np.abs(slope).max() < gap * max(1.0, c * len(y)):
            break
        step, size, now = np.linalg.solve(np.eye(len(w)) + 2 * c * near.T @ near, slope), 1.0, loss(w)
        while loss(w - size * step) > now - 1e-4 * size * (slope @ step) and size > 1e-10:
            size /= 2
        if size <= 1e-10:  # no smaller loss can be told apart
            break
        w = w - size * step
    return w[:-1], float(w[-1])


def fit_machines(features: DataFrame, stories: DataFrame, n_features: int, sides: list[tuple[list[int], list[int]]],
                 solve, c: float) -> list[tuple[list[float], float]]:
    """Weights and intercept for each of ``sides``: the sections counted as -1, and those as 1.

    ``features`` has ``story_id, term_id, weight`` and ``stories`` has ``story_id,
    label``; a story without features counts as a row of zeros.
    """
    labels = sorted({label for pair in sides for side in pair for label in side})
    machines = F.create_map(*[F.lit(x) if isinstance(x, int) else F.array(*x) for label in labels for x in (
        label, [F.struct(F.lit(k).alias("machine"), F.lit(1.0 if label in after else -1.0).alias("y"))
                for k, (before, after) in enumerate(sides) if label in before or label in after])])
    rows = with_terms(fitting_stories(stories).select("story_id", F.explode(machines[F.col("label")]).alias("m"))
                      .select("story_id", "m.*"), features)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("story_id")
        x = np.zeros((len(group), n_features))
        for row, terms, weights in zip(x, group["terms"], group["weights"]):
            if terms is not None:
                row[terms] = weights
        w, b = solve(x, group["y"].to_numpy(), c)
        return pd.DataFrame({"machine": [group["machine"].iloc[0]], "w": [w], "b": [b]})

    found = rows.groupBy("machine").applyInPandas(fit, "machine int, w array<double>, b double").collect()
    return [(list(r["w"]), r["b"]) for r in sorted(found, key=lambda r: r["machine"])]
