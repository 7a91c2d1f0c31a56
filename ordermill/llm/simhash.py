"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has one bit for each of 64 majority votes over the hashes of a text's three-word shingles. Documents
whose fingerprints differ in at most two bits are linked, and linked documents form groups, however long the chain.

Copies share a fingerprint, so only distinct fingerprints are compared. These are dealt into shards such that two
fingerprints within two bits always meet: cut into three blocks, at least one block is equal, and the other two
blocks, cut into three again, have an equal piece as well. Each shard is searched with a BK-tree, whose children hang
on edges labelled with their distance from the parent, so that a search follows only edges within the radius. A
fingerprint found near others yields one link for each cluster it touches, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.components import connected_components
from ordermill.llm.batches import map_texts
from ordermill.session import stored

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# First bit and width of the three blocks of a fingerprint.
BLOCKS = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: str | None) -> int:
    """SimHash of the whole text; 0 without words. A bit is 1 if more than half of the shingle hashes have it."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[SHINGLE_WORDS - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last)], "<u8")
    votes = np.zeros(64, "i8")
    for i in range(0, len(hashes), 65536):
        votes += np.unpackbits(hashes[i:i + 65536].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, keep: Column) -> DataFrame:
    """``doc`` (``keep``) and the text's ``fingerprint`` as a signed 64-bit number."""
    def signed(value: int) -> int:
        return value - (1 << 64) if value >> 63 else value
    return map_texts(docs, keep, F.col("text"), "fingerprint bigint",
                     lambda: lambda texts: [(signed(fingerprint(t)),) for t in texts])


def _piece(start: int, width: int) -> Column:
    return F.shiftrightunsigned("fingerprint", start).bitwiseAND((1 << width) - 1)


def shard_keys() -> Column:
    """The nine shards of a fingerprint: an equal block, and an equal third of the other two blocks."""
    keys = []
    for i, (start, width) in enumerate(BLOCKS):
        rest = [b for j, b in enumerate(BLOCKS) if j != i]
        # the other two blocks, laid side by side, in three pieces of 14 or 15 bits
        side = _piece(*rest[0]).bitwiseOR(F.shiftleft(_piece(*rest[1]), rest[0][1]))
        for j in range(3):
            part = F.shiftrightunsigned(side, 15 * j).bitwiseAND((1 << 15) - 1)
            keys.append(F.shiftleft(_piece(start, width), 20).bitwiseOR(F.shiftleft(part, 4)).bitwiseOR(F.lit(3 * i + j)))
    return F.array(*keys)


class BKTree:
    """Fingerprints by Hamming distance. ``near`` visits only edges that can lead into the radius."""

    def __init__(self):
        self.root: tuple[int, dict] | None = None

    def near(self, value: int, radius: int = RADIUS) -> list[int]:
        found, todo = [], [self.root] if self.root else []
        while todo:
            other, children = todo.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                found.append(other)
            for edge in range(max(distance - radius, 1), distance + radius + 1):
                if edge in children:
                    todo.append(children[edge])
        return found

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        other, children = self.root
        while (distance := (value ^ other).bit_count()) in children:
            other, children = children[distance]
        if distance:
            children[distance] = (value, {})


def shard_links(values: list[int]) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints of a shard which a chain of steps within the radius connects."""
    tree, group = BKTree(), {}

    def first(v: int) -> int:
        while group[v] != v:
            group[v] = v = group[group[v]]
        return v

    for value in values:
        group[value] = value
        for other in tree.near(value):
            a, b = first(value), first(other)
            if a != b:
                group[max(a, b)] = min(a, b)
                yield value, other
        tree.add(value)


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by shard to links; a shard may go on in the next batch."""
    key, values = None, []
    for batch in batches:
        links = []
        mask = (1 << 64) - 1
        for shard, value in zip(batch["shard"].tolist(), batch["fingerprint"].tolist()):
            if shard != key:
                links += shard_links(values)
                key, values = shard, []
            values.append(value & mask)
        yield _frame(links)
    yield _frame(list(shard_links(values)))


def _frame(links: list[tuple[int, int]]) -> pd.DataFrame:
    return pd.DataFrame(np.array(links, "u8").reshape(-1, 2).view("i8"), columns=["a", "b"])


def linked_fingerprints(distinct: DataFrame) -> DataFrame:
    """(a, b): links between different fingerprints that connect everything within ``RADIUS`` bits."""
    dealt = stored(distinct.select("fingerprint", F.explode(shard_keys()).alias("shard")), "shards")
    shared = dealt.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shard")
    return (dealt.join(shared, "shard", "left_semi").repartition("shard").sortWithinPartitions("shard", "fingerprint")
            .mapInPandas(_search, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the least doc_id of the group, for every row.

    Texts without words (NULL, empty) have fingerprint zero and are linked like any other. A document without near
    duplicates is its own group. NULL ids never name a group that has another id. Other columns are not read.
    """
    rows = stored(fingerprints(docs, F.col("doc_id")), "fingerprints").withColumnRenamed("doc", "doc_id")
    grouped = _with_component(rows, F.col("doc_id"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                          F.col("least").alias("component_id"))


def _with_component(rows: DataFrame, order: Column) -> DataFrame:
    """``rows`` with ``least``: the smallest ``order`` among all rows of the same near-duplicate group."""
    distinct = stored(rows.groupBy("fingerprint").agg(F.min(order).alias("least")), "distinct")
    components = stored(connected_components(linked_fingerprints(distinct)), "components")
    members = distinct.join(components, distinct.fingerprint == components.node)
    roots = members.groupBy("component").agg(F.min("least").alias("least"))
    linked = stored(components.join(roots, "component").select(F.col("node").alias("fingerprint"), F.col("least").alias("group_least")),
                    "groups")
    named = stored(distinct.join(linked, "fingerprint", "left")
                   .select("fingerprint", F.coalesce("group_least", "least").alias("least")), "named")
    return rows.join(named, "fingerprint")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, unchanged: the one with the least doc_id of each near-duplicate group.

    Of repeated rows with that id, one stays. Rows with a NULL id stay only where no other row of their group has one.
    """
    numbered = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "documents")
    rows = stored(fingerprints(numbered.select("row", "doc.doc_id", "doc.text"), F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")), "fingerprints")
    stay = _with_component(rows, F.col("doc")).where("doc = least").select("doc.row")
    return numbered.join(stay, "row", "left_semi").select("doc.*")
