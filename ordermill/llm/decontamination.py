"""Finding benchmark passages in training documents with an Aho-Corasick automaton.

Texts and benchmark items are normalised alike: A-Z in lower case, and words are runs of letters, digits and
characters beyond ASCII. A window is ten consecutive words of an item, or the whole item if it is shorter. All
windows form one automaton, which reads each document once and reports every occurrence. Its alphabet is the
benchmark's vocabulary, one symbol a word, so a match gives word positions, and these map back to the text.

The automaton is broadcast. A benchmark of more than ``WINDOWS_PER_SCAN`` windows is split, and documents are read
once for each part, so a task never holds more than one part.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import map_texts, unpacked
from ordermill.session import stored

WINDOW_WORDS = 10
# About 100 MB of automaton; a part's vocabulary also stays far below the number of available symbols.
WINDOWS_PER_SCAN = 200_000
# Bytes to their normalised form: A-Z to lower case, other ASCII that is neither letter nor digit to a space.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
NO_WORD = "\0"
RESULT = ("n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean, "
          "spans array<struct<start:int,end:int>>")
FOUND = "found array<struct<first:int,last:int,items:array<string>>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


def windows(words: list[bytes]) -> Iterator[list[bytes]]:
    for i in range(max(len(words) - WINDOW_WORDS, 0) + 1 if words else 0):
        yield words[i:i + WINDOW_WORDS]


def automata(items: Iterable[tuple[str, str]], limit: int) -> Iterator[tuple[dict, ahocorasick.Automaton]]:
    """(symbol of each word, automaton) for each part of the benchmark; a match gives (window length, item ids)."""
    symbols: dict[bytes, str] = {}
    owners: dict[str, set[str]] = defaultdict(set)

    def built():
        automaton = ahocorasick.Automaton()
        for window, ids in owners.items():
            automaton.add_word(window, (len(window), sorted(ids)))
        automaton.make_automaton()
        return dict(symbols), automaton

    for item_id, text in items:
        for window in windows(words_of(text)):
            owners["".join(symbols.setdefault(w, chr(0x10000 + len(symbols))) for w in window)].add(item_id)
            if max(len(owners), len(symbols)) >= limit:
                yield built()
                symbols.clear()
                owners.clear()
    if owners:
        yield built()


def occurrences(text: str | None, symbols: dict, automaton: ahocorasick.Automaton) -> list[dict]:
    """Every window occurrence in ``text``: first and last word, and the items it belongs to."""
    coded = "".join([symbols.get(w, NO_WORD) for w in words_of(text)])
    return [{"first": last - n + 1, "last": last, "items": ids} for last, (n, ids) in automaton.iter(coded)]


def summary(text: str | None, found: list[dict]) -> tuple:
    """The values of ``RESULT`` for one document."""
    n_words = len(words_of(text))
    hit = bytearray(n_words)
    for f in found:
        hit[f["first"]:f["last"] + 1] = b"\1" * (f["last"] + 1 - f["first"])
    ids = sorted({i for f in found for i in f["items"]})
    return (n_words, sum(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(found),
            spans(text, hit) if found else [])


def spans(text: str, hit: bytearray) -> list[tuple[int, int]]:
    """Character ranges of the original text that runs of hit words cover."""
    runs = groupby(zip(hit, WORD.finditer(text)), key=lambda pair: pair[0])
    covered = [[word for _, word in run] for flag, run in runs if flag]
    return [(run[0].start(), run[-1].end()) for run in covered]


def scan(docs: DataFrame, benchmark: DataFrame, keep: Column, windows_per_scan: int = WINDOWS_PER_SCAN) -> DataFrame:
    """For each document: ``doc`` (``keep``), ``n_words, n_hit, n_items, items_sha256, contaminated, spans``.

    ``benchmark`` has ``item_id`` and ``text``. A word is hit if any occurrence of a window covers it; ``n_items``
    counts the items that have such windows, and ``items_sha256`` is the digest of their ids, sorted as strings and
    joined by commas. ``spans`` are the hit stretches as character offsets of the original text. A NULL or wordless
    text has no words and no hits; items without words are ignored, and an empty benchmark hits nothing.
    """
    context = docs.sparkSession.sparkContext
    items = ((str(r.item_id), r.text) for r in benchmark.select("item_id", "text").toLocalIterator())
    parts = [context.broadcast(part) for part in automata(items, windows_per_scan)]
    rows = docs.select(keep.alias("doc"), "text", F.from_json(F.lit("[]"), FOUND.removeprefix("found ")).alias("found"))
    read = F.struct("text", "found")

    def collect(part):
        def make():
            symbols, automaton = part.value
            return lambda batch: [(r["found"] + occurrences(r["text"], symbols, automaton),) for r in batch]
        return make

    def finish(part):
        def make():
            symbols, automaton = part.value if part else ({}, None)
            return lambda batch: [summary(r["text"], r["found"] + (occurrences(r["text"], symbols, automaton) if part else []))
                                  for r in batch]
        return make

    for part in parts[:-1]:
        rows = stored(map_texts(rows, F.struct("doc", "text"), read, FOUND, collect(part))
                      .select("doc.*", "found"), "scanned")
    return map_texts(rows, F.col("doc"), read, RESULT, finish(parts[-1] if parts else None))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, unchanged."""
    return unpacked(scan(docs, benchmark, F.struct("*")).where("NOT contaminated"))
