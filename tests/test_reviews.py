"""What editors are asked to look at."""

from __future__ import annotations

import random

from presswork.plans import review_jobs


def test_threshold_is_the_smallest_margin_that_is_right_often_enough(spark):
    made = random.Random(4)
    for share in (0.99, 0.8, 0.5, 1.0):
        rows = [(round(made.random() * 3, 1 + made.randint(0, 2)), made.random() < 0.97) for _ in range(300)] + [(None, True)]
        known = [r for r in rows if r[0] is not None]
        fit = [t for t, _ in known if sum(r for m, r in known if m >= t) >= share * sum(m >= t for m, _ in known)]
        got = review_jobs.least_margin(spark.createDataFrame(rows, "margin double, right boolean"), share).first()
        assert got.threshold == min(fit, default=None)
    assert review_jobs.least_margin(spark.createDataFrame([(1.0, False)], "margin double, right boolean"), 0.9).first().threshold is None
