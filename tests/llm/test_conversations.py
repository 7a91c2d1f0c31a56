"""Repair of conversations: known cases, and blocks of any size give the same repair."""

import random

from ordermill.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string, row int"


def repaired(spark, rows, **options):
    """{conv_id: (numbers of the summary, repaired turns)}; the table has a column named like an internal one."""
    result = conversations.repaired(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(3), **options)
    turns = {}
    for r in sorted(result.turns.collect(), key=lambda r: r.step):
        turns.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    return {r.conv_id: (tuple(r)[1:], turns.get(r.conv_id, [])) for r in result.conversations.collect()}


def test_known_repairs(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
            (2, 0, "system", "Be kind."), (2, 1, "user", "Hi."), (2, 3, "user", "Hello."),
            (3, 0, "user", "Why?"),
            (4, 0, "user", "Hi."), (4, 0, "user", "Hi."), (4, 1, "assistant", "Yes"), (4, 2, "user", None),
            (5, None, None, "Hi."), (5, 1, "assistant", "Yes.")]
    found = repaired(spark, rows)
    assert found[1] == ((0, 0, 0, 0, 0, 0, "KK"), [("K", "user", "Hi."), ("K", "assistant", "Hello.")])
    assert found[2] == ((1, 0, 0, 0, 1, 1, "KKR"), [("K", "system", "Be kind."), ("K", "user", "Hi."), ("R", "assistant", "Hello.")])
    assert found[3] == ((0, 0, 0, 0, 0, 2, "D"), [])
    assert found[4][0] == (0, 1, 1, 1, 1, 8, "DDDD")
    assert found[5] == ((0, 0, 0, 0, 1, 1, "RK"), [("R", "user", "Hi."), ("K", "assistant", "Yes.")])


def test_blocks_give_the_same_repair(spark):
    rnd = random.Random(5)
    rows = [(conv, turn, rnd.choice(["user", "assistant", "user", "assistant", "system", None]), rnd.choice(["a.", "b", "c!", "", f"{turn}?"]))
            for conv, size in ((None, 9), (1, 400), (2, 7), (3, 33)) for turn in range(size)]
    assert repaired(spark, rows, block_turns=3) == repaired(spark, rows)


def test_no_turns(spark):
    assert repaired(spark, []) == {}
