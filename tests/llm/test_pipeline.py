"""The whole pipeline over real documents with planted rows: what each stage keeps, against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import corpus_pipeline
from presswork.llm.quality import judge_quality
from presswork.llm.tables import stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def windows(found: list[str]) -> list[tuple]:
    return [tuple(found[i:i + 13]) for i in range(max(1, len(found) - 12))] if found else []


def contaminated(text: str | None, passages: dict[int, set]) -> bool:
    found, hit = words(text), set()
    for size, known in passages.items():
        for i in range(len(found) - size + 1):
            if tuple(found[i:i + size]) in known:
                hit.update(range(i, i + size))
    return bool(hit) and 20 * len(hit) >= len(found)


def test_every_stage_takes_effect_and_keeps_the_rest(spark, small_folder, tmp_path, monkeypatch):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    benchmark = spark.read.parquet(f"{small_folder}/benchmark.parquet")
    items = [words(r.text) for r in benchmark.collect()]
    passages: dict[int, set] = {}
    for window in (w for item in items for w in windows(item)):
        passages.setdefault(len(window), set()).add(window)
    good = [r for r in docs.join(judge_quality(docs).where("kept").select("doc_id"), "doc_id").orderBy("doc_id").collect()
            if 100 < len(r.text.split()) < 1_000 and not contaminated(r.text, passages)]
    # Made up for the test: a copy, and halves of two documents around a benchmark passage.
    last = docs.agg({"doc_id": "max"}).first()[0]
    first, second = good[1].text.split(), good[2].text.split()
    mixed = " ".join([*first[:len(first) // 2], *max(items, key=len), *second[len(second) // 2:]])
    planted = [{**good[0].asDict(), "doc_id": last + 1}, {**good[1].asDict(), "doc_id": last + 2, "text": mixed}]
    docs.union(spark.createDataFrame(planted, docs.schema).select(docs.columns)).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    results = []
    monkeypatch.setattr(corpus_pipeline, "stored", lambda df: results.append(stored(df)) or results[-1])
    sharded = corpus_pipeline.run(spark, str(tmp_path))
    source = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert len(results) == 5 and all(r.columns == docs.columns for r in results[:-1])
    rows = [Counter(r.collect()) for r in (source, *results[:-1], sharded.select(docs.columns))]
    for before, after in zip(rows, rows[1:]):
        assert set(after) <= set(before)

    ids = [{r.doc_id for r in found} for found in rows]
    assert ids[1] == {r.doc_id for r in judge_quality(source).where("kept").collect()}
    assert len({good[0].doc_id, last + 1} & ids[2]) == 1
    texts = Counter(tuple(words(r.text)) for r in rows[2])
    assert max(n for text, n in texts.items() if text) == 1
    assert ids[2] - ids[3] == {r.doc_id for r in rows[2] if contaminated(r.text, passages)} and last + 2 in ids[2] - ids[3]
    assert max(rows[4].values()) <= 2
    assert rows[5] == rows[4] and {r.shard for r in sharded.select("shard").collect()} <= set(range(16))
