"""Documents made up for the tests: odd rows beside ordinary, copied and long ones."""

import random

COLUMNS = "doc_id long, text string, source string, row string, shard int, key string"


def prose(seed: int, n: int) -> str:
    made = random.Random(seed)
    return " ".join("".join(made.choice("aeioubdklmnrst") for _ in range(made.randint(2, 8))) for _ in range(n))


def documents() -> list[tuple]:
    """Rows whose last columns clash with names that the operators use."""
    long, near = prose(1, 400), prose(2, 120).split()
    passage = prose(3, 70)
    texts = [None, "", "  \n", "one", "two words", long, long, " ".join(near), " ".join([*near[:60], "changed", *near[61:]]),
             f"{prose(4, 90)} {passage} {prose(5, 30)}", f"{prose(6, 20)} {passage} {prose(7, 120)}",
             "É\U0001f600ß " * 150, "Der " * 300, "- | # ! " * 80, prose(8, 3_000), prose(9, 200).upper()]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "r", 9, "k") for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, "no id", None, None, None, None)]
