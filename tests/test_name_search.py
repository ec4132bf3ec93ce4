"""Names found by a join: the same as by one pattern, whatever the size of the list."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from presswork.operators import masking as mk
from presswork.operators import name_search as ns
from presswork.plans import name_jobs

NAMES = ["tara", "tara rao", "rao", "a", "ab", "o. (k)", "é b", "sen  sen", "tara", "\U0001f600 x", "x" * 40]


def test_leftmost_longest_names_and_their_surroundings(spark):
    stories = spark.createDataFrame([(1, "tarantula: tara rao, o. (k)"), (2, "nothing"), (3, ""), (4, "é b9")], "story_id long, story string")
    found = ns.find_names(stories, spark.createDataFrame([(n,) for n in NAMES if len(n) > 2], "name string"))
    assert {r.story_id: [(x.start, x.name, x.around) for x in r.found] for r in found.collect()} == {
        1: [(0, "tara", "n"), (11, "tara rao", " ,"), (21, "o. (k)", " ")], 4: [(0, "é b", "9")]}


def test_both_ways_of_masking_agree(spark, monkeypatch):
    made = random.Random(5)
    bits = [*NAMES, " ", "o", "tar", "n", "É", "x" * 39]
    stories = spark.createDataFrame([(i, "".join(made.choice(bits) for _ in range(made.randint(0, 40)))) for i in range(300)] + [(900, None)],
                                    "story_id long, story string").repartition(3)
    for names in (NAMES, NAMES[:1], []):
        gazetteer = spark.createDataFrame([(n,) for n in names], "name string")
        expected = sorted(mk.NameMask(gazetteer).apply(stories).collect())
        with monkeypatch.context() as m:
            m.setattr(mk, "MAX_NAMES", -1)
            m.setattr(ns, "SLICE_CHARS", 100)
            joined = mk.NameMask(gazetteer)
            assert joined.names is None and sorted(joined.apply(stories).collect()) == expected


def test_mentions_add_up_to_the_replacements(spark, small_folder):
    rows = name_jobs.name_mentions_by_section(spark, small_folder).collect()
    names = sorted({r.name for r in name_jobs.gazetteer_build(spark, small_folder).collect()}, key=len, reverse=True)
    pattern = re.compile("|".join(map(re.escape, names)))
    expected, stories, inside = Counter(), Counter(), Counter()
    for r in name_jobs._all_stories(name_jobs.Inputs(spark, small_folder)).withColumn("story", F.lower("story")).collect():
        section, seen = -1 if r.section is None else r.section, set()
        for m in pattern.finditer(r.story):
            expected[m[0], section] += 1
            around = r.story[max(0, m.start() - 1):m.start()] + r.story[m.end():m.end() + 1]
            inside[m[0], section] += any(c.isalpha() or c.isdecimal() for c in around)
            seen.add(m[0])
        stories.update((n, section) for n in seen)
    assert {(r.name, r.section): (r.mentions, r.stories, r.inside_words) for r in rows} == {
        k: (n, stories[k], inside[k]) for k, n in expected.items()}
