"""Exact deduplication, mixing, sharding and line deduplication against plain Python."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ordermill.llm import exact_dedup, line_dedup, mixing, sharding
from ordermill.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("frequent", [True, False])
def test_exact_groups(documents, odd_rows, monkeypatch, frequent):
    if not frequent:
        monkeypatch.setattr(exact_dedup, "FREQUENT_DIGESTS", 1)
    rows = exact_dedup.duplicate_groups(documents(odd_rows)).collect()
    groups = defaultdict(list)
    for r in odd_rows:
        groups[r[1] or ""].append(r[0])
    expected = Counter()
    for text, ids in groups.items():
        keep = max(ids, key=lambda i: (i is not None, i))
        for i in ids:
            expected[i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == expected
    assert Counter(r.text_sha256 for r in rows if r.kept) == Counter({k[3]: 1 for k in expected})
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)


def test_exact_dedup_keeps_whole_rows(documents, odd_rows):
    docs = documents(odd_rows)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.text or "" for r in left.collect()) == sorted({r[1] or "" for r in odd_rows})
    assert exact_dedup.duplicate_groups(documents([])).count() == 0


def shares(sizes, total):
    """Word targets by handing each full source's excess to the others until none is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, full = {}, set()
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        rest = sum(weight[s] for s in order if s not in full)
        target = {s: 2.0 * sizes[s] if s in full else left * weight[s] / rest for s in order}
        above = {s for s in order if target[s] > 2 * sizes[s]}
        if not above:
            return target
        full |= above


def test_mix_meets_targets(documents, odd_rows):
    docs = documents(odd_rows)
    rows = mixing.words_taken(docs).collect()
    assert len(rows) == len(odd_rows)
    sizes = defaultdict(int)
    source = {(r[0], len(WORD.findall(r[1] or ""))): r[2] if len(r) > 2 else "a" for r in odd_rows}
    for r in odd_rows:
        sizes[r[2] if len(r) > 2 else "a"] += len(WORD.findall(r[1] or ""))
    target, taken = shares(sizes, 1.5 * sum(sizes.values())), defaultdict(int)
    for r in rows:
        s = source[r.doc_id, r.size]
        assert r.source_size == sizes[s] and r.target == pytest.approx(target[s]) and 0 <= r.taken <= 2 * r.size
        taken[s] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1.5 for s in sizes)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.words_taken(docs.repartition(5)).collect()))


def test_mixed_texts_are_whole(documents, odd_rows):
    docs = documents(odd_rows)
    out = mixing.mixed(docs)
    assert out.columns == docs.columns
    words = Counter()
    for r in out.collect():
        words[r.doc_id] += len(WORD.findall(r.text))
        assert r.n_chars == len(r.text) and any(r.text == t[1] for t in odd_rows if t[0] == r.doc_id)
    taken = [r for r in mixing.words_taken(docs).collect() if r.taken]
    assert any(r.taken % r.size for r in taken)
    expected = Counter()
    for r in taken:
        expected[r.doc_id] += -(-r.taken // r.size) * r.size
    assert +words == expected
    assert mixing.mixed(documents([])).count() == 0 and mixing.words_taken(documents([(1, None)])).first().taken == 0


def test_shards(documents, odd_rows):
    rows = sharding.shard_slots(documents(odd_rows + [(i, "t") for i in range(1000, 3000)])).collect()
    shard, slots = {}, defaultdict(list)
    for r in rows:
        assert shard.setdefault(r.doc_id, r.shard) == r.shard and r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(8))
    text = next(t for i, t, *_ in odd_rows if i == 5)
    assert {(r.size, r.text_crc32) for r in rows if r.doc_id == 5} == {(len(text.encode()) + 1, zlib.crc32(text.encode()))}
    assert [(r.size, r.text_crc32) for r in rows if r.doc_id == 60] == [(1, 0)]
    assert 150 < sum(r.grown_shard == 8 for r in rows) < 320


def test_weighted_shards_and_files(spark, tmp_path):
    docs = spark.range(8000).withColumnRenamed("id", "doc_id").selectExpr("doc_id", "'old' as shard")
    sharding.write_shards(docs, str(tmp_path / "out"), [1.0, 3.0])
    found = Counter(r.shard for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert sum(found.values()) == 8000 and found[1] == pytest.approx(6000, rel=0.05)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_lines(spark):
    import random
    rnd = random.Random(2)
    lines = set()
    for base in ("".join(rnd.choice("abcd ") for _ in range(n)) for n in (3, 11, 12, 13, 17, 22, 23, 24, 25, 26, 31, 40, 41)):
        for _ in range(25):
            line = list(base)
            for _ in range(rnd.randrange(4)):
                at = rnd.randrange(len(line))
                line[at:at + rnd.randrange(2)] = rnd.choice(["", "é", "a"])
            lines.add("".join(line))
    lines = sorted(lines)
    places = rnd.sample(range(len(lines)), len(lines))
    rows = spark.createDataFrame(list(zip(range(len(lines)), lines, places)), "id long, line string, first int")
    found = [r.id for r in line_dedup.lines_near_earlier_ones(rows).collect()]
    pairs = [(i, j) for i, a in enumerate(lines) for j, b in enumerate(lines[:i])
             if edits(a, b) <= min(2, min(len(a), len(b)) // 12)]
    expected = {i if places[i] > places[j] else j for i, j in pairs}
    assert any(len(lines[i]) < 24 for i in expected) and len(expected) < len({i for pair in pairs for i in pair})
    assert sorted(found) == sorted(expected)


def test_lines_go_only_for_earlier_ones(documents):
    """Every line against every earlier one; among them a chain whose ends are four edits apart."""
    import random
    rnd = random.Random(4)
    base = "reading 1000 of the northern meter"
    rows = [(1, base), (2, base.replace("1000", "2222")), (3, base.replace("1000", "2200"))]
    rows += [(10 + i, "\n".join("".join(c if rnd.random() > 0.06 else "x" for c in base) for _ in range(4))) for i in range(15)]
    left = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(rows)).collect()}
    earlier = []
    for doc_id, text in rows:
        stays = []
        for line in text.split("\n"):
            if all(edits(line, other) > 2 for other in earlier):
                stays.append(line)
            earlier.append(line)
        assert left[doc_id] == "\n".join(stays), doc_id
    assert left[2] == rows[1][1] and left[3] == ""


def test_repeated_lines_go(documents):
    line = "the quick brown fox jumps over it"
    rows = [(2, f"{line}!\nshort\n\nshort"), (1, f"new\n{line}\n{line}"), (3, None), (4, ""), (5, f"{line}??\nshort"),
            (None, "new"), (6, "short"), (6, "short")]
    got = line_dedup.without_repeated_lines(documents(rows)).collect()
    assert Counter((r.doc_id, r.n_lines, r.n_removed, r.text) for r in got) == Counter([
        (2, 4, 2, "short\n"), (1, 3, 1, f"new\n{line}"), (3, 0, 0, None), (4, 1, 0, ""), (5, 2, 2, ""), (None, 1, 1, ""),
        (6, 1, 1, ""), (6, 1, 1, "")])


def test_short_near_copies_go(documents):
    rows = [(1, "The red barn.\nIt is 5."), (2, "The, red barn.\nIt is 6."), (3, "The old barns.")]
    got = line_dedup.without_repeated_lines(documents(rows)).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "It is 6.", 3: "The old barns."}


def test_lines_without_near_copies_are_not_stored(spark, documents):
    import random
    rnd = random.Random(5)
    rows = [(i, "\n".join("".join(rnd.choices("abcdefghijklmnopqrstuvwxyz ", k=1000)) for _ in range(5))) for i in range(200)]
    rows.append((200, rows[0][1].replace("a", "b", 1)))
    root = Path(urlparse(work_dir(spark)).path)
    before = set(root.glob("*"))
    removed = {r.doc_id: r.n_removed for r in line_dedup.without_repeated_lines(documents(rows)).collect() if r.n_removed}
    written = sum(f.stat().st_size for new in set(root.glob("*")) - before for f in new.rglob("*") if f.is_file())
    assert removed == {200: 5} and 0 < written < sum(len(r[1]) for r in rows) / 4
