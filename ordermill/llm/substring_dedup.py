"""Removing passages that already stood in an earlier document, by level-wise doubling.

A passage is repeated if some 20 consecutive words of it also start earlier: in a document with a smaller id, or
further up in the same one. Counting every 20-word window of a corpus would shuffle as many rows as it has words.
A repeated window consists of repeated shorter ones, so windows of half the length are compared first, and only those
found more than once are extended to twice that length.

At the first level one ten-word window stands for up to eleven longer ones: the one with the least hash inside the
longer window. Equal long windows choose equal short ones, so no repetition is missed. Windows are compared by 64-bit
hashes; two different windows agree by chance about once in 10^19 pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import map_texts
from ordermill.session import respread, stored

WINDOW_WORDS = 20
HALF = WINDOW_WORDS // 2
LAST = 2 ** 63 - 1


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive word hashes, from the hashes of two windows of half the size."""
    if size == 1:
        return words
    half = size - size // 2
    parts, n = window_hashes(words, half), max(len(words) - size + 1, 0)
    mixed = parts[:n] * np.uint64(0x9E3779B97F4A7C15) + parts[size - half:size - half + n]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.array([digest(w) for w in words], "u8")


def least_of(hashes: np.ndarray, size: int, reduce=np.minimum) -> np.ndarray:
    """Least (or greatest) of every ``size`` neighbours, by doubling."""
    done = 1
    while done < size:
        step = min(done, size - done)
        hashes = reduce(hashes[:-step], hashes[step:])
        done += step
    return hashes


def chosen_halves(words: np.ndarray) -> np.ndarray:
    """Hashes of the half windows that are the least of any long window they lie in."""
    if len(words) < WINDOW_WORDS:
        return words[:0]
    halves = window_hashes(words, HALF)
    span = WINDOW_WORDS - HALF + 1
    least = least_of(halves, span)
    padded = np.concatenate([np.zeros(span - 1, "u8"), least, np.zeros(span - 1, "u8")])
    return halves[least_of(padded, span, np.maximum) == halves]


def extended(words: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Hashes, each once, of the long windows whose chosen half window is among ``repeated``."""
    least = least_of(window_hashes(words, HALF), WINDOW_WORDS - HALF + 1)
    return np.unique(window_hashes(words, WINDOW_WORDS)[np.isin(least, repeated)])


def covered(words: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Which words lie in a long window that is among ``earlier`` or started before in the same text."""
    hashes = window_hashes(words, WINDOW_WORDS)
    again = np.ones(len(hashes), bool)
    again[np.unique(hashes, return_index=True)[1]] = False
    starts = (again | np.isin(hashes, earlier)).astype("i4")
    ends = np.zeros(len(words) + 1, "i4")
    ends[:len(starts)] += starts
    ends[len(words) + 1 - len(starts):] -= starts
    return np.cumsum(ends[:-1]) > 0


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view("i8")


def _unsigned(hashes: list[int] | None) -> np.ndarray:
    return np.array(hashes or [], "i8").view("u8")


def _row_key() -> Column:
    """Tells rows apart by id and text. Equal rows share a key, and so their result."""
    return F.xxhash64("doc_id", "text")


def earlier_windows(docs: DataFrame) -> DataFrame:
    """``row_key`` and the hashes of its long windows that also occur in a document with a smaller id (NULL: last)."""
    place = F.struct(_row_key().alias("row_key"), F.coalesce("doc_id", F.lit(LAST)).alias("doc_id"))
    halves = stored(map_texts(docs, _row_key(), F.col("text"), "hashes array<bigint>", lambda: lambda texts: [
        (_signed(chosen_halves(word_hashes(words_of(t)))),) for t in texts])
        .select(F.explode("hashes").alias("hash"), F.col("doc").alias("row_key")), "half_windows")
    repeated = stored(halves.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "repeated")
    survivors = stored(halves.join(repeated, "hash", "left_semi").groupBy("row_key")
                       .agg(F.collect_set("hash").alias("repeated")), "survivors")
    candidates = docs.select("text", place.alias("place")).join(survivors, F.col("place.row_key") == F.col("row_key"))
    windows = stored(map_texts(candidates, F.col("place"), F.struct("text", "repeated"), "hashes array<bigint>",
                               lambda: lambda rows: [(_signed(extended(word_hashes(words_of(r["text"])), _unsigned(r["repeated"]))),)
                                                     for r in rows])
                     .select(F.explode("hashes").alias("hash"), "doc.*"), "windows")
    first = stored(windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .where("first < last").select("hash", "first"), "first_windows")
    return (windows.join(first, "hash").where("doc_id > first")
            .groupBy("row_key").agg(F.collect_set("hash").alias("earlier")))


def without_repeats(docs: DataFrame, keep: Column) -> DataFrame:
    """For each document: ``doc`` (``keep``), ``n_words``, ``n_removed``, ``kept_sha256`` and the ``kept`` words.

    ``kept`` joins the words that stay by single spaces. Windows are judged on the input, not on what is left of it.
    Rows that share an id never count as earlier than each other. A NULL text has no words; texts of fewer than 20
    words stay whole.
    """
    earlier = stored(earlier_windows(docs), "earlier")
    rows = docs.select(keep.alias("keep"), "text", _row_key().alias("row_key")).join(earlier, "row_key", "left")

    def kept(row):
        words = words_of(row["text"])
        if len(words) < WINDOW_WORDS:
            stay = words
        else:
            stay = [w for w, gone in zip(words, covered(word_hashes(words), _unsigned(row["earlier"])).tolist()) if not gone]
        text = b" ".join(stay)
        return len(words), len(words) - len(stay), hashlib.sha256(text).hexdigest(), text.decode("utf-8", "replace")

    return map_texts(rows, F.col("keep"), F.struct("text", "earlier"),
                     "n_words bigint, n_removed bigint, kept_sha256 string, kept string", lambda: lambda rows: map(kept, rows))
