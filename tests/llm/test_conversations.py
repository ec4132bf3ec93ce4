"""The trie of shared turns and the repair of conversations, against plain versions.  All chats are made up."""

import hashlib
import random
from collections import defaultdict
from functools import cache

import pytest

from presswork.llm import prefix_trie, structure

TURNS = "conv_id long, turn long, role string, text string, path string, place int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_trie(conversations):
    """Nodes by their turns, counted one by one."""
    members, children = defaultdict(set), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].add(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    rows = []
    for node, convs in members.items():
        subtree = list(below(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                     sum(not children[x] for x in subtree), sum((len(members[x]) - 1) * len(x[-1][1]) for x in subtree if x),
                     sha(",".join(map(str, sorted(c for c in convs if conversations[c] == node))))))
    return sorted(rows, key=repr)


def chats(seed, n):
    made = random.Random(seed)
    beginnings = [tuple((made.choice("us"), made.choice(["", "hey", "É\U0001f600"])) for _ in range(made.randint(0, 5))) for _ in range(12)]
    return {c: made.choice(beginnings) + tuple(("a", made.choice("xyz") * made.randint(1, 3)) for _ in range(made.choice([0, 0, 1, 3])))
            for c in range(n)}


@pytest.mark.parametrize("most", [2_000_000, 60])
def test_trie_matches_a_plain_count(spark, monkeypatch, most):
    monkeypatch.setattr(prefix_trie, "TURNS", most)
    made = chats(1, 300) | {900 + i: (("u", "often"), ("a", "said")) for i in range(150)}
    rows = [(c, i, r or None, t or None, "p", 1) for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "u", "no conversation", "p", 1)], TURNS).repartition(5)
    everyone = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = [tuple(r) for r in prefix_trie.build_trie(turns, everyone).collect()]
    assert sorted(got, key=repr) == plain_trie(made)


def test_trie_of_nothing_and_of_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.build_trie(none).count() == 0
    only = prefix_trie.build_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(3, 0, None, 2, 0, 1, 0, sha("3,4"))]


def plain_repair(turns):
    """Cheapest edits of ``(letter of the role, fault)`` pairs, by trying all of them."""
    allowed = {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}

    @cache
    def best(i, state, inserted):
        found = [(0, "")] if i == len(turns) and state in ("", "a") else []
        if inserted < 3:
            found += [(3 + c, "I" + e) for r in "ua" if (state, r) in allowed for c, e in [best(i, r, inserted + 1)]]
        if i < len(turns):
            role, fault = turns[i]
            found.append((4 + best(i + 1, state, 0)[0], "D" + best(i + 1, state, 0)[1]))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                found += [(cost + extra + best(i + 1, r, 0)[0], letter + best(i + 1, r, 0)[1])
                          for r, cost, letter in ((role, 0, "K"), ("u", 3, "R"), ("a", 3, "R")) if (state, r) in allowed]
        return min(found, default=(10**9, ""))

    return best(0, "", 0)


def test_edits_are_the_cheapest_and_come_first_in_ascii():
    made = random.Random(3)
    for n in [*range(1, 9)] * 60 + [60, 150]:
        codes = bytes(made.choice([0, 1, 1, 0, 2, 3, 12, 13, 4, 9]) for _ in range(n))
        turns = tuple((structure.ROLES[c & 3] or "x", structure.FAULTS[c >> 2]) for c in codes)
        repair = structure.cheapest_edits(codes)
        assert (repair.cost, repair.audit) == plain_repair(turns)
        assert len(repair.edits) == n


def test_conversations_are_repaired(spark):
    rows = [(1, None, "system", "Be kind."), (1, 0, "user", "Hi."), (1, 2, "assistant", "Hello"), (1, 2, "assistant", "Hello"), (1, 5, "user", " \n"),
            (2, 0, "assistant", "Well?"), (3, 0, None, None), (None, 1, "user", "Yes!"), (None, 2, "assistant", "No. \n")]
    turns = spark.createDataFrame([(*r, "p", 1) for r in rows], TURNS)
    report, repaired = structure.repair_conversations(turns)
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == {
        1: (3, 1, 1, 1, 1, 11, "KKKDD"), 2: (0, 0, 0, 0, 0, 3, "IK"), 3: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    texts = defaultdict(list)
    for r in repaired.orderBy("place", "step").collect():
        texts[r.conv_id].append((r.role, r.text))
    assert texts == {1: [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello")], 2: [("user", ""), ("assistant", "Well?")],
                     None: [("user", "Yes!"), ("assistant", "No. \n")]}
    assert all(x.count() == 0 for x in structure.repair_conversations(turns.limit(0)))


def test_a_conversation_of_many_turns_is_repaired_in_pages(spark, monkeypatch):
    monkeypatch.setattr(structure, "PAGE_BITS", 4)
    turns = spark.range(3_000).selectExpr("if(id < 2600, 1, id) conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    report, repaired = structure.repair_conversations(turns)
    assert report.where("conv_id = 1").select("cost", "audit").first() == (0, "K" * 2600)
    assert report.where("conv_id > 1 and cost = 3").count() == 400
    assert repaired.where("conv_id = 1").count() == 2600 and repaired.count() == 2600 + 800
