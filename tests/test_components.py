"""Connected components against union-find, and the number of rounds on a long chain."""

import random

from ordermill.functions import components


def union_find(pairs):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def components_of(spark, pairs):
    rows = components.connected_components(spark.createDataFrame(pairs, "x long, y long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_random_graph_and_loops(spark):
    rnd = random.Random(3)
    pairs = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(260)] + [(900, 900), (7, 7)]
    assert components_of(spark, pairs + [(None, 3), (901, None)]) == union_find(pairs)


def test_empty(spark):
    assert components_of(spark, []) == {}


def test_chain_takes_few_rounds(spark, monkeypatch):
    ids = list(range(300))
    random.Random(1).shuffle(ids)
    rounds = []
    kept = components._link_larger
    monkeypatch.setattr(components, "_link_larger", lambda e: rounds.append(1) or kept(e))
    assert set(components_of(spark, list(zip(ids, ids[1:]))).values()) == {0}
    assert len(rounds) <= 12
