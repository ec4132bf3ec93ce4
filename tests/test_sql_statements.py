"""Queries that SQL can state, compared with DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

from presswork.plans import corpus_jobs, name_jobs, review_jobs

CASES = [
    (corpus_jobs.story_ingest_validation, corpus_jobs.LABELLED_CORPUS_SQL),
    (corpus_jobs.stories_of_section, corpus_jobs.STORIES_OF_SECTION_SQL),
    (name_jobs.director_ranking_names, name_jobs.DIRECTOR_RANKING_NAMES_SQL),
    (name_jobs.film_title_names, name_jobs.FILM_TITLE_NAMES_SQL),
    (name_jobs.director_name_list, name_jobs.DIRECTOR_NAME_LIST_SQL),
    (review_jobs.outlet_skew_report, review_jobs.OUTLET_SKEW_SQL),
]


def _duck(folder, sql):
    import duckdb
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{os.path.join(folder, f)}')")
    return con.execute(sql).fetchall()


def _norm(rows):
    def cell(v):
        if isinstance(v, float):
            return round(v, 6)
        if getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_root, sub, query, sql):
    folder = os.path.join(data_root, sub)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    assert _norm(query(spark, folder).collect()) == _norm(_duck(folder, sql))
