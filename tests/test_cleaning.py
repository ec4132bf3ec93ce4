"""Stories are masked and tokenised once, whatever is built from them."""

from __future__ import annotations

import pytest

from presswork.operators import tokens as tk
from presswork.operators.lexicon import Lexicons
from presswork.plans.features import Corpora

STORIES = [(1, "The cats don't sleep; well-known DOGS' bark."), (2, ""), (3, "5G 's (really) rock'n'roll café’"), (4, "?!")]


@pytest.fixture
def calls(monkeypatch):
    """The partitions of the stories of each call to ``clean_text``."""
    seen, clean = [], tk.clean_text

    def counted(stories, *args, **kwargs):
        seen.append(stories.rdd.getNumPartitions())
        return clean(stories, *args, **kwargs)

    monkeypatch.setattr(tk, "clean_text", counted)
    return seen


def test_joined_tokens_give_the_same_rows(spark):
    texts = spark.createDataFrame(STORIES + [(5, None)], "story_id long, text string")
    rows = sorted(tk.token_rows(texts, outer=True).collect(), key=str)
    assert sorted(tk.rows_of_joined(tk.joined_tokens(texts)).collect(), key=str) == rows
    assert [r.token for r in rows if r.story_id == 1] == ["The", "cats", "do", "sleep", "DOGS", "bark"]
    assert [r.token for r in rows if r.story_id == 3] == ["s", "really", "café"]


def test_each_corpus_is_cleaned_once(spark, calls):
    c = Corpora(spark, "unused")
    c.lexicons, c.mask = Lexicons(stop_words=["the"]), None
    c.labelled = c.scoring = spark.createDataFrame(STORIES, "story_id long, story string")
    docs = {r.story_id: r.doc for r in c.train_docs.collect()}
    assert docs == {r.story_id: r.doc for r in c.score_docs.collect()} and sorted(docs) == [1, 2, 3, 4]
    assert docs[2] == docs[4] == "" and "sleep" in docs[1]
    assert len(calls) == 2


def test_pieces_between_blanks_are_stemmed_once_however_many_there_are(spark, monkeypatch):
    texts = [*STORIES, (5, "#Cats @dogs 5%  U.S.A. cats cats\tdogs\nran."), (6, " "), (7, "the cats the U.S.A.")]
    lex = Lexicons(stop_words=["the"])
    stories = spark.createDataFrame(texts, "story_id long, text string").repartition(3)
    rows = tk.token_rows(tk.clean_text(stories, None, "text"), outer=True)
    expected = sorted(tk.docs_from_rows(rows, tk.token_dictionary(rows, lex)).collect())
    assert sorted(tk.stemmed_docs(stories, lex).collect()) == expected
    assert sum(r.piece == "cats" for r in tk.text_pieces(stories).collect()) == 1
    monkeypatch.setattr(tk, "MAX_PIECES", 3)
    assert sorted(tk.stemmed_docs(stories, lex).collect()) == expected
