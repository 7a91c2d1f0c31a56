"""The highest-scoring documents for each query text, by the Best Position Algorithm.

A document scores the sum of its impacts for the query's terms. Every block of documents has one list for each term,
highest impact first. A search reads its terms' lists from the top in parallel. When a document turns up in one list,
its places in the others are looked up directly and marked as seen too. Each list's best position is the end of its
unbroken run of seen places, which often lies far beyond what has been read. A document that was not seen yet can at most
have the impacts that follow the best positions, so the search stops once their sum is strictly below the k-th score;
documents that tie with the k-th are always found.

Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. Tasks hold one block of documents
at a time and hand on k documents for each query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from ordermill.llm.batches import map_texts
from ordermill.llm.decontamination import words_of
from ordermill.session import stored

# Documents are scanned once for every so many different terms of the queries; a task then holds about 50 MB of them.
TERMS_PER_SCAN = 300_000
# Entries of all lists of one block of documents; a block takes about 40 bytes for each.
BLOCK_ENTRIES = 3_000_000
# Places read from each list at first (twice as many each time after), and places looked up at once.
FIRST_READ, LOOKUPS = 32, 1_000_000
NO_ID = 2 ** 63 - 1


@dataclass
class Queries:
    """Terms of some queries by number, and each query's (id, term numbers)."""
    terms: dict[bytes, int]
    queries: list[tuple[object, np.ndarray]]


@dataclass
class Weights:
    """What scores depend on beside the document: each term's weight, the number of documents and all their terms."""
    of_term: np.ndarray
    documents: int
    all_terms: int


def query_blocks(queries: DataFrame, limit: int) -> Iterator[Queries]:
    block = Queries({}, [])
    for row in queries.select("item_id", "text").toLocalIterator():
        found = {block.terms.setdefault(w, len(block.terms)) for w in words_of(row.text)}
        if found:
            block.queries.append((row.item_id, np.array(sorted(found), "i8")))
        if len(block.terms) >= limit:
            yield block
            block = Queries({}, [])
    if block.queries:
        yield block


def term_counts(docs: DataFrame, shared) -> DataFrame:
    """``doc`` (the id), ``n`` terms in all, and how often each of the queries' ``terms`` occurs (``counts``)."""
    def make():
        known = shared.value.terms

        def count(text):
            words = words_of(text)
            found = Counter(map(known.get, words))
            found.pop(None, None)
            return len(words), list(found), list(found.values())
        return lambda texts: [count(t) for t in texts]

    return map_texts(docs, F.coalesce("doc_id", F.lit(NO_ID)), F.col("text"), "n bigint, terms array<int>, counts array<int>", make)


def weights(counted: DataFrame, terms: int) -> Weights:
    size = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    of_term = np.zeros(terms, "i8")
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        of_term[term] = math.floor(1000 * math.log((2 * size.documents + 2) / (2 * df + 1)))
    return Weights(of_term, size.documents, size.terms)


class Block:
    """The impact lists of some documents, and direct access to a document's place in each list."""

    def __init__(self, ids: np.ndarray, n: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, w: Weights):
        self.ids = ids
        damping = 10 + 90 * n.astype("i8") * w.documents // max(w.all_terms, 1)
        doc = np.repeat(np.arange(len(ids)), sizes)
        counts = counts.astype("i8")
        impact = 1_000_000_000 * counts // (1000 * counts + 8 * damping[doc])
        by_doc = np.argsort(terms, kind="stable")
        by_impact = np.lexsort((-impact, terms))
        self.starts = np.searchsorted(terms[by_doc], np.arange(len(w.of_term) + 1))
        self.doc, self.impact = doc[by_impact], impact[by_impact]
        place = np.empty(len(doc), "i8")
        place[by_impact] = np.arange(len(doc))
        self.keys, self.place = terms[by_doc].astype("i8") * len(ids) + doc[by_doc], place[by_doc]
        self.seen, self.met = np.zeros(len(doc) + 1, bool), np.zeros(len(ids), bool)

    def places(self, terms: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Direct access: for each (term, document), its place in the term's list and whether it stands there at all."""
        wanted = terms[:, None] * len(self.ids) + docs
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return self.place[at], self.keys[at] == wanted

    def search(self, terms: np.ndarray, weight: np.ndarray, k: int, top: tuple[np.ndarray, np.ndarray]):
        """``top`` (scores, ids) of earlier blocks, brought up to date with the k best documents of this one."""
        used = (weight > 0) & (self.starts[terms + 1] > self.starts[terms])
        terms, weight = terms[used], weight[used]
        first, end = self.starts[terms], self.starts[terms + 1]
        best, read, size = first.copy(), first.copy(), FIRST_READ
        touched = []
        while len(terms):
            open_lists = best < end
            limit = (weight[open_lists] * self.impact[best[open_lists]]).sum()
            if not open_lists.any() or (len(top[0]) == k and limit < top[0][-1]):
                break
            # What lies before the best position is known already, so reading goes on behind it.
            read = np.maximum(read, best)
            until = np.minimum(read + size, end)
            docs = np.unique(np.concatenate([self.doc[a:b] for a, b in zip(read, until)]))
            docs, read, size = docs[~self.met[docs]], until, 2 * size
            for part in np.array_split(docs, -(-len(docs) * len(terms) // LOOKUPS) or 1):
                places, there = self.places(terms, part)
                self.met[part], self.seen[places[there]] = True, True
                touched.append((part, places[there]))
                scores = (np.where(there, self.impact[places], 0) * weight[:, None]).sum(0)
                top = best_of(np.concatenate([top[0], scores]), np.concatenate([top[1], self.ids[part]]), k)
            best = np.array([b + self.gap(b, e) for b, e in zip(best, end)])
        for part, places in touched:
            self.met[part], self.seen[places] = False, False
        return top

    def gap(self, start: int, end: int) -> int:
        """How many places from ``start`` on are seen without a break."""
        seen = self.seen[start:end]
        return len(seen) if seen.all() else int(seen.argmin())


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, equal ones by ascending id."""
    if len(scores) > k:
        kept = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[kept], ids[kept]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def blocks(batches: Iterator[pa.RecordBatch], w: Weights, entries: int) -> Iterator[Block]:
    """Documents in blocks of about ``entries`` list entries."""
    waiting, size = [], 0

    def built():
        table = pa.Table.from_batches(waiting).combine_chunks()
        terms, counts = (table[c].combine_chunks() for c in ("terms", "counts"))
        return Block(table["doc"].to_numpy(), table["n"].to_numpy(), terms.value_lengths().to_numpy(),
                     terms.flatten().to_numpy(), counts.flatten().to_numpy(), w)

    for batch in batches:
        waiting.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= entries:
            yield built()
            waiting, size = [], 0
    if size:
        yield built()


def _search_block(docs: DataFrame, queries: Queries, id_field: StructField, k: int, entries: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(queries)
    counted = stored(term_counts(docs, shared), "term_counts")
    weighted = context.broadcast(weights(counted, len(queries.terms)))
    id_type = to_arrow_type(id_field.dataType)

    def run(batches):
        asked, w = shared.value.queries, weighted.value
        tops = [(np.zeros(0, "i8"), np.zeros(0, "i8"))] * len(asked)
        for block in blocks(batches, w, entries):
            tops = [block.search(terms, w.of_term[terms], k, top) for (_, terms), top in zip(asked, tops)]
        for number, ((item, _), (scores, ids)) in enumerate(zip(asked, tops)):
            yield pa.RecordBatch.from_arrays([pa.array([number] * len(ids), "i8"), pa.array([item] * len(ids), id_type),
                                              pa.array(ids), pa.array(scores)], ["query", "item_id", "doc_id", "score"])

    schema = StructType([StructField("query", LongType()), StructField("item_id", id_field.dataType),
                         StructField("doc_id", LongType()), StructField("score", LongType())])
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (counted.where("n > 0").mapInArrow(run, schema).where("score > 0")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.expr(f"nullif(doc_id, {NO_ID})").alias("doc_id"), "score"))


def search(docs: DataFrame, queries: DataFrame, k: int = 10, terms_per_scan: int = TERMS_PER_SCAN,
           block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each row of ``queries`` (``item_id, text``).

    ``docs`` has ``doc_id`` (long) and ``text``. All documents are ranked; only scores above 0 count, so a query may get
    fewer than k rows, and none if it has no term. Equal scores go by ascending doc_id, NULL ids last. Each row of either
    table counts by itself, repeated or not. NULL texts have no terms.
    """
    id_field = queries.schema["item_id"]
    found = [_search_block(docs, block, id_field, k, block_entries) for block in query_blocks(queries, terms_per_scan)]
    if found:
        return reduce(DataFrame.union, found)
    return docs.sparkSession.createDataFrame([], StructType([
        id_field, StructField("rank", LongType()), StructField("doc_id", LongType()), StructField("score", LongType())])
        ).withColumn("rank", F.col("rank").cast("int"))
