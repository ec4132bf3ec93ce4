"""Periods of story revisions against rows worked out by hand."""

from __future__ import annotations

from datetime import datetime

from presswork.operators.history import add_delivery, as_of, revision_history

SCHEMA = "story_id long, revision int, story string, section int, outlet string, published_at timestamp, ingested_at timestamp"


def day(n: int) -> datetime:
    return datetime(2020, 1, n)


def test_periods_deliveries_and_past_corpora(spark):
    first = [(1, 1, "a", 0, "x", None, day(3)), (1, 3, "c", None, "x", None, day(4)), (1, 3, "c", None, "x", None, day(4)),
             (2, 1, "d", 9, "y", None, day(2)), (2, 2, None, 1, "y", None, day(2))]
    late = [(1, 2, "b", 0, "x", None, day(5)), (1, 4, "e", 2, "x", None, day(6)), (3, 1, "f", 2, "z", None, day(7))]
    rows, later = spark.createDataFrame(first, SCHEMA), spark.createDataFrame(late, SCHEMA)
    history = revision_history(rows)

    def periods(df) -> set[tuple]:
        return {(r.story_id, r.revision, r.story, r.valid_from.day, r.valid_to and r.valid_to.day) for r in df.collect()}

    # Revision 1 of story 2 came together with a higher one.
    assert periods(history) == {(1, 1, "a", 3, 4), (1, 3, "c", 4, None), (2, 2, None, 2, None)}
    grown = add_delivery(history, later)
    assert periods(grown) == {(1, 1, "a", 3, 4), (1, 3, "c", 4, 6), (1, 4, "e", 6, None), (2, 2, None, 2, None), (3, 1, "f", 7, None)}
    assert periods(grown) == periods(revision_history(rows.union(later))) == periods(add_delivery(add_delivery(grown, rows), later))
    assert {(r.story_id, r.revision) for r in as_of(grown, day(5)).collect()} == {(1, 3), (2, 2)}
    assert revision_history(rows.limit(0)).count() == 0
