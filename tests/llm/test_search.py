"""Ranked search against plain scoring of every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from ordermill.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]


def plain_ranking(docs, items, k):
    """Every document scored for every item by the formula, in exact integers."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counted = [(doc_id, c) for doc_id, c in counted if c]
    n_docs, total = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counted:
            m = 10 + 90 * c.total() * n_docs // total
            scored.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                                * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t]),
                           doc_id is None, doc_id or 0))
        scored = [s for s in sorted(scored) if s[0] < 0][:k]
        rows += [(item_id, i + 1, None if unnamed else doc, -score) for i, (score, unnamed, doc) in enumerate(scored)]
    return rows


@pytest.mark.parametrize("k, per_scan, entries", [(10, 10_000, 10_000), (3, 4, 60), (100, 10_000, 200)])
def test_search_equals_plain_ranking(spark, documents, odd_rows, k, per_scan, entries):
    items = [(1, odd_rows[41][1]), (2, "AB x1 zzz"), (3, None), (4, "..."), (5, "solo"), (None, "ñandú gh gh"), (2, "AB x1 zzz")]
    found = search.search(documents(odd_rows), spark.createDataFrame(items, "item_id int, text string"), k, per_scan, entries)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_ranking([r[:2] for r in odd_rows], items, k), key=str)


def test_search_stops_before_the_lists_end():
    """One document far ahead of all others: the lists' tails stay unread."""
    n = 20_000
    sizes = np.full(n, 2)
    counts = np.ones(2 * n, "i4")
    counts[:2] = 500
    block = search.Block(np.arange(n), np.full(n, 10), sizes, np.tile([0, 1], n).astype("i4"), counts,
                         search.Weights(np.array([700, 700]), n, 10 * n))
    read = []
    block.places = lambda terms, docs, plain=block.places: read.append(len(docs)) or plain(terms, docs)
    scores, ids = block.search(np.array([0, 1]), np.array([700, 700]), 1, (np.zeros(0, "i8"), np.zeros(0, "i8")))
    assert list(ids) == [0] and sum(read) < n / 100


def test_search_in_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "ab")], "item_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert search.search(documents([(1, "ab cd"), (2, "cd")]).where("false"), items).count() == 0
    assert search.search(documents([(1, "ab")]), none).count() == 0
    assert search.search(documents([(1, None), (2, " ")]), items).count() == 0
