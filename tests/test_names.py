"""Name lists from the film catalog and the rankings, and masking with them."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from presswork.operators import masking as mk
from presswork.operators import names as nm


def _films(spark, cells):
    rows = [(i, None, None, c, None) for i, c in enumerate(cells)]
    return spark.createDataFrame(rows, "film_id long, title string, director string, cast_names string, "
                                       "release_year int")


def test_cast_pieces_split_glue_and_commas(spark):
    films = _films(spark, ["Asha RaoVikram SenTara", "Asha Rao, Tara", "Asha Rao, ", "Ian McKay", None])
    got = {}
    for r in nm.cast_name_pieces(films).collect():
        got.setdefault(r["film_id"], []).append((r["pos"], r["piece"]))
    assert [p for _, p in sorted(got[0])] == ["Asha Rao", "Vikram Sen", "Tara"]
    assert [p for _, p in sorted(got[1])] == ["Asha Rao", " Tara"]
    assert [p for _, p in sorted(got[2])] == ["Asha Rao", " "]
    assert [p for _, p in sorted(got[3])] == ["Ian Mc", "Kay"]
    assert 4 not in got


def test_cast_names_trim_choice(spark):
    films = _films(spark, ["Asha RaoVikram SenTara", "Asha Rao, Tara", "Asha Rao, ", "Ian McKay"])
    trimmed = sorted(r[0] for r in nm.cast_names(films).collect())
    assert trimmed == ["asha rao", "asha rao", "asha rao", "ian mc", "vikram sen"]
    raw = sorted(r[0] for r in nm.cast_names(films, trim=False).collect())
    assert raw == [" ", " tara", "asha rao", "asha rao", "asha rao", "ian mc", "vikram sen"]


def test_gazetteer_is_distinct_lower_case(spark):
    films = _films(spark, ["Asha RaoVikram Sen", "ASHA RAO, Tara"])
    actors = spark.createDataFrame([(1, "  Vikram Sen ", 3, None), (2, "Tara", 1, 4.0), (3, None, 2, None)],
                                   "actor_id long, actor_name string, film_count int, rating double")
    got = sorted(r[0] for r in nm.build_gazetteer(films, actors).collect())
    assert got == ["asha rao", "tara", "vikram sen"]


def test_directors_and_titles(spark):
    films = spark.createDataFrame(
        [(1, "1921", "A Sen, B Rao", None, None), (2, None, None, None, None), (3, "Big Day", "C Das", None, None)],
        "film_id long, title string, director string, cast_names string, release_year int")
    dirs = sorted((r["film_id"], r["pos"], r["director"]) for r in nm.director_name_list(films).collect())
    assert dirs == [(1, 0, "a sen"), (1, 1, "b rao"), (3, 0, "c das")]
    assert [(r[0], r[1]) for r in nm.film_title_names(films).collect()] == [(3, "big day")]


def test_masking_leftmost_longest_literal(spark):
    names = ["asha rao sen", "asha rao", "a. sen", "tara"]
    df = spark.createDataFrame([(0, "Asha Rao Sen met ASHA RAO"), (1, "Tarantula"), (2, "Ab Sen"), (3, None)],
                               "i int, s string")
    out = [r[0] for r in df.orderBy("i").select(mk.mask_column(F.col("s"), names, "person")).collect()]
    assert out == ["person met person", "personntula", "ab sen", ""]


def test_masking_escapes_pattern_characters(spark):
    names = ["a+b (x)", "c$d"]
    df = spark.createDataFrame([("see a+b (x) and c$d or ab x",)], "s string")
    assert df.select(mk.mask_column(F.col("s"), names, "person")).first()[0] == "see person and person or ab x"


def test_masking_takes_names_of_any_length_and_keeps_them_out_of_the_plan(spark, monkeypatch):
    made = random.Random(7)
    parts = ["ra", "o", " ", "é", "sen", "\U0001f600", ".", "vikram"]
    names = ["".join(made.choice(parts) for _ in range(made.randint(1, 9))) for _ in range(200)]
    texts = ["".join(made.choice(parts) for _ in range(made.randint(0, 60))) for _ in range(300)]
    pattern = re.compile("|".join(map(re.escape, sorted(names, key=len, reverse=True))))
    monkeypatch.setattr(mk, "SLICE", 50)
    assert mk.NameTable(names).replace(pa.array(["", *texts])[1:], b"person").to_pylist() == [pattern.sub("person", t) for t in texts]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(mk.mask_column(F.col("s"), names, "person"))
    assert max(names, key=len) not in df._jdf.queryExecution().toString()
