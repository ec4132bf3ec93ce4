"""Stories as CSV files: every character comes back, and damaged records are set aside."""

from __future__ import annotations

from datetime import datetime, timezone

from presswork.sources.deliveries import import_deliveries, write_deliveries
from presswork.sources.tables import STORY_TRAIN

TEXTS = [None, "", "  padded \t", "a,b", '"', '""', "\\", '\\"', 'ends with \\', "x\r\ny", "x\ry\n", "\n", "é\U0001f600 ", "#c", "\\N", "null",
         'a"b,c\n"d"', "NUL \0", "\ufeffx", "\r\n", '\\\\"",', "'", "long " * 30_000]


def test_stories_survive_a_round_trip_and_damaged_records_are_kept(spark, tmp_path):
    at = datetime(2018, 7, 1, 12, 30, 15, 123456, tzinfo=timezone.utc)
    rows = [(i, t, None if i % 5 == 0 else i, t and t[:9], at, at, 1) for i, t in enumerate(TEXTS)] + [(1, "", 1, "", at, at, 1)]
    stories = spark.createDataFrame(rows, STORY_TRAIN).repartition(3)
    write_deliveries(stories, f"{tmp_path}/in")
    damaged = 'unknown,"made up, \nfor the test",1,o,2018-07-01T12:30:15.000000Z,2018-07-01T12:30:15.000000Z,1'
    header = ",".join(STORY_TRAIN.names)
    (tmp_path / "in" / "more.csv").write_text(f"{header}\n{damaged}\n99,ok,,,,,\n7,too few\n")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        for _ in range(2):
            good, bad = import_deliveries(spark, f"{tmp_path}/in", STORY_TRAIN, f"{tmp_path}/out")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    expected = stories.collect() + spark.createDataFrame([(99, "ok", None, None, None, None, None)], good.schema).collect()
    assert sorted(good.collect(), key=repr) == sorted(expected, key=repr)
    records = sorted(r.record.strip() for r in bad.collect())
    assert records == ["7,too few", damaged]
    assert all(r.file.endswith("more.csv") for r in bad.collect())
