"""Grading documents with an ordinal regression on hashed words.

Ratings are ordered grades, so one score per document decides all of them: the chance of a grade above k is a
logistic curve of (score - threshold k), with thresholds in ascending order. The score adds up learned weights of
the document's hashed features, each counted once. The model is fitted in numpy on a bounded sample of rated
documents; whole texts are graded where they lie.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import map_texts, unpacked

BUCKETS = 1 << 20
# Rated documents to learn from, at most.
SAMPLE = 12_000
STEPS, BATCH, RATE, DECAY = 2400, 64, 0.05, 1e-4
# A document is kept if its grade is the best one with at least this chance.
KEEP_FROM = 0.5
PUNCTUATION = b".,;:!?\"'()[]{}<>*#$%&|/\\-_=+~^`@"


def features(text: str | None) -> np.ndarray:
    """Buckets of the text's features, each once: words in lower case, the marks around words, word repeats, capitals."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    crc = zlib.crc32
    plain = {w: w.strip(PUNCTUATION) for w in set(words)}
    found = {crc(core.lower()) for core in plain.values()}
    found |= {crc(w.replace(core, b" ", 1), 1) for w, core in plain.items() if len(core) < len(w)}
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    capitals = sum(map(bytes.isupper, words))
    n = max(len(words), 1)
    found |= {crc(b"%d" % (10 * repeats // n), 2), crc(b"%d" % (10 * capitals // n), 3)}
    return np.fromiter(found, "i8", len(found)) % BUCKETS


class OrdinalModel:
    """Weights shared by all grades, and one ascending threshold between each two neighbouring grades."""

    def __init__(self, grades: int):
        self.weights = np.zeros(BUCKETS, "f4")
        self.thresholds = np.arange(grades - 1, dtype="f8") - (grades - 2) / 2

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the chance of a grade above 0, above 1, ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -30, 30)))

    def fit(self, rows: list[np.ndarray], grades: np.ndarray, seed: int = 5) -> "OrdinalModel":
        """Adagrad on the log-likelihood of the grades, in small batches."""
        rng = np.random.default_rng(seed)
        seen, seen_steps = np.full(BUCKETS, 1e-8, "f4"), np.full(len(self.thresholds), 1e-8)
        for _ in range(-(-STEPS * BATCH // len(rows))):
            order = rng.permutation(len(rows))
            for i in range(0, len(order), BATCH):
                batch = order[i:i + BATCH]
                flat = np.concatenate([rows[j] for j in batch])
                owner = np.repeat(np.arange(len(batch)), [len(rows[j]) for j in batch])
                scores = np.bincount(owner, self.weights[flat], len(batch))
                above = np.hstack([np.ones((len(batch), 1)), self.tails(scores), np.zeros((len(batch), 1))])
                y, at = grades[batch], np.arange(len(batch))
                upper, lower = above[at, y], above[at, y + 1]
                chance = np.maximum(upper - lower, 1e-9)
                pull = 1 - upper - lower  # d log-likelihood / d score
                used, place = np.unique(flat, return_inverse=True)
                grad = np.bincount(place, pull[owner]) / len(batch) - DECAY * self.weights[used]
                seen[used] += grad ** 2
                self.weights[used] += RATE * grad / np.sqrt(seen[used])
                slope = above * (1 - above)
                push = np.zeros((len(batch), above.shape[1]))
                push[at, y] -= slope[at, y] / chance
                push[at, y + 1] += slope[at, y + 1] / chance
                step = push[:, 1:-1].mean(0)
                seen_steps += step ** 2
                self.thresholds = np.sort(self.thresholds + RATE * step / np.sqrt(seen_steps))
        return self


def fitted(docs: DataFrame, ratings: DataFrame) -> OrdinalModel:
    """A model of ``ratings`` (``doc_id, grade`` from 0 up), from the first ``SAMPLE`` rated documents in hash order."""
    order = [F.xxhash64("doc_id"), "grade"]
    grades = (ratings.dropna().groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade")).orderBy(*order).limit(SAMPLE))
    rated = docs.select("doc_id", "text").join(F.broadcast(grades), "doc_id")
    table = map_texts(rated, F.struct("doc_id", "grade"), F.col("text"), "buckets array<bigint>",
                      lambda: lambda texts: [(features(t),) for t in texts])
    # Repeated ids can add rows, so the sample is bounded once more.
    table = table.orderBy(F.xxhash64("doc.doc_id"), F.xxhash64("buckets")).limit(SAMPLE).select("doc.grade", "buckets").toArrow()
    lists = table.column("buckets").combine_chunks()
    lists = lists if isinstance(lists, pa.ListArray) else lists.chunk(0) if lists.num_chunks else pa.array([], pa.list_(pa.int64()))
    values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
    y = table.column("grade").to_numpy().astype("i8")
    model = OrdinalModel(max(int(y.max(initial=0)) + 1, 2))
    return model.fit([values[a:b] for a, b in zip(offsets, offsets[1:])], y) if len(y) else model


def graded(docs: DataFrame, ratings: DataFrame, keep: Column) -> DataFrame:
    """For each document: ``doc`` (``keep``), ``expected_grade``, ``tail`` (chances of a grade of at least 1, 2, ...), ``kept``.

    ``kept`` says that the best grade has a chance of at least ``KEEP_FROM``. NULL and empty texts are graded as a
    text without words. Without ratings every document gets even chances.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fitted(docs, ratings))

    def make():
        model = shared.value

        def grade(texts):
            scores = np.array([model.weights[features(t)].sum(dtype="f8") for t in texts])
            tails = model.tails(scores.reshape(-1))
            return [(float(t.sum()), t, bool(t[-1] >= KEEP_FROM)) for t in tails]
        return grade

    return map_texts(docs, keep, F.col("text"), "expected_grade double, tail array<double>, kept boolean", make)


def best_documents(docs: DataFrame, ratings: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, unchanged."""
    return unpacked(graded(docs, ratings, F.struct("*")).where("kept"))


def label_grades(labels: DataFrame) -> DataFrame:
    """Ratings from 0/1 labels: toxic documents are grade 0, others of low quality 1, good ones 2."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))
