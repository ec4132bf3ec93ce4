"""Tags, lemmas and cleaned documents of made-up stories, by hand, and ranks by section."""

from __future__ import annotations

import pytest

from presswork.operators import tokens as tk
from presswork.operators.lexicon import Lexicons


@pytest.fixture(scope="module")
def lex() -> Lexicons:
    return Lexicons(stop_words=["the", "in"], tags={"cities": "NNS", "walking": "VBG", "were": "VBD", "running": "VBG", "better": "JJR"},
                    lemma_keys=["n:city", "v:be", "v:walk", "a:good"], irregular={"v:were": ["be"], "a:better": ["good"]})


def test_tokens_by_hand(spark, lex):
    words = spark.createDataFrame([(w,) for w in ["The", "Cities", "were", "running", "Running", "walking", "better", "in", "a", "Oram", None]], "token string")
    got = {r.token: (r.tag, r.pos_class, r.lemma, r.kept) for r in tk.token_dictionary(words, lex).collect()}
    assert got["were"] == ("VBD", "v", "be", True) and got["walking"] == ("VBG", "v", "walk", True)
    # No suffix rule undoes a doubled consonant, so the lemma is the word itself.
    assert got["running"] == ("VBG", "v", "running", True)
    assert got["better"] == ("JJR", "a", "good", True) and got["Cities"][:2] == ("NNS", "n") and got["Running"][0] == "VBG"
    assert got["The"][0] == got["Oram"][0] == "NNP" and got["in"][0] == "NN"
    assert {w for w, v in got.items() if not v[3]} == {"The", "in", "a"} and len(got) == 10


def test_documents_by_hand(spark, lex):
    stories = spark.createDataFrame([(1, "the cities were running, running in a city"), (2, "in the"), (3, None)], "story_id long, story string")
    assert {r.story_id: r.doc for r in tk.preprocess(stories, None, lex).collect()} == {1: "citi be run run citi", 2: "", 3: ""}
