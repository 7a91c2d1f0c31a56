"""Turning texts into token ids with a byte-pair vocabulary, and ids back into text.

A word is encoded by a transducer that reads it in windows. A merge at the open end of a window can only change tokens
to its left through a chain of later merges, each of which takes up the token that the one before it touched. The
longest such chain in the merge list is its sufficient lookahead: tokens that end further than that from the open end
are final and leave at once, so a word of any length needs the memory of one window. Decoding feeds each token's bytes
to an incremental UTF-8 decoder, because a character may be spread over several tokens.

Vocabularies are tokenizer.json files with byte-level symbols. The file is read on the driver and its tables are
broadcast; their size depends on the vocabulary alone.
"""

from __future__ import annotations

import codecs
import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import map_texts

# What a byte-level vocabulary splits texts by if its file names no pattern of its own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words of up to so many characters are merged together and remembered; a worker remembers about so many.
SHORT_WORD, REMEMBERED = 40, 200_000
# Texts are read in pieces of about so many characters, cut at single spaces.
PIECE = 500_000
CUT = regex.compile(r"(?<=[^\s]) (?=[^\s])")
# Bytes that stand for themselves in a vocabulary; the others follow from code point 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a vocabulary file."""
    others = iter(range(256, 512))
    return [chr(b if b in PRINTABLE else next(others)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], suffix: str = "") -> int:
    """How many symbols left of an open end later input can still change tokens.

    Merges are taken from last to first. ``reach`` of a merge is the length of its left token, plus the longest reach
    of a later merge whose right token begins with that left token.
    """
    furthest: dict[str, int] = {}
    longest = 0
    for left, right in reversed(merges):
        reach = len(left) + furthest.get(left, 0)
        longest = max(longest, reach)
        right = right.removesuffix(suffix)
        for end in range(1, len(right) + 1):
            furthest[right[:end]] = max(furthest.get(right[:end], 0), reach)
    return longest


class Vocabulary:
    """The tables of a tokenizer.json file with byte-level symbols."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        steps = _steps(spec["normalizer"], "normalizers")
        splits = _steps(spec["pre_tokenizer"], "pretokenizers")
        known = {"NFC", "Lowercase", "Replace"} | {"Split", "ByteLevel"}
        if model["type"] != "BPE" or {s["type"] for s in steps + splits} - known:
            raise ValueError(f"{path} is not a byte-level BPE vocabulary this module can read")
        kinds = {s["type"] for s in steps}
        self.compose, self.lower = "NFC" in kinds, "Lowercase" in kinds
        self.pattern = next((s["pattern"]["Regex"] for s in splits if s["type"] == "Split"), BYTE_LEVEL_PATTERN)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made = np.array([ids[a + b] for a, b in merges], "i8")
        self.inner = np.array([ids[s] for s in byte_symbols()])
        self.final = np.array([ids[s + suffix] for s in byte_symbols()])
        names = {i: t for t, i in (ids | self.special).items()}
        self.sizes = {i: len(t.removesuffix(suffix)) for t, i in ids.items()}
        self.lookahead = sufficient_lookahead(merges, suffix)
        self.window = 2 * self.lookahead + max(self.sizes.values())
        # Without a decoder of its own, a vocabulary's tokens are written out as they are, with spaces between them.
        self.gap = b"" if spec["decoder"] else b" "
        of_symbol = {s: b for b, s in enumerate(byte_symbols())}
        self.pieces = {i: t.encode() if self.gap or t in self.special else bytes(of_symbol[c] for c in t)
                       for i, t in names.items()}


def _steps(part: dict | None, inner: str) -> list[dict]:
    return [] if part is None else part.get(inner, [part])


class Encoder:
    """Texts to token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(vocabulary.pattern)
        names = "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self.special = regex.compile(f"({names})") if names else None
        self.known = self.named = {name: (i,) for name, i in vocabulary.special.items()}
        # Merges by pair of tokens, for looking up many at once.
        keys = np.array([a << 32 | b for a, b in vocabulary.ranks])
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        found: list[list[np.ndarray]] = []
        waiting, size = [], 0
        for text in texts:
            found.append([np.zeros(0, "i4")])
            for piece in self.pieces(text):
                words = [piece] if piece in self.named else self.words.findall(self.normalised(piece))
                waiting.append((found[-1], words))
                size += len(piece)
                if size > PIECE:
                    self.settle(waiting)
                    waiting, size = [], 0
        self.settle(waiting)
        return [np.concatenate(parts) for parts in found]

    def pieces(self, text: str) -> Iterator[str]:
        """``text`` in pieces that no word crosses; special tokens are pieces of their own."""
        for part in self.special.split(text) if self.special else [text]:
            start = 0
            while len(part) - start > PIECE and (cut := CUT.search(part, start + PIECE)):
                yield part[start:cut.start()]
                start = cut.start()
            yield part[start:]

    def settle(self, waiting: list[tuple[list, list[str]]]) -> None:
        """Append the ids of each list of words to the list beside it."""
        self.learn({word for _, words in waiting for word in words})
        for parts, words in waiting:
            short = max(map(len, words), default=0) <= SHORT_WORD
            each = map(self.known.__getitem__, words) if short else (self.known.get(w) or self.tokens(w) for w in words)
            parts.append(np.fromiter(chain.from_iterable(each), "i4"))

    def normalised(self, text: str) -> str:
        if self.vocabulary.compose:
            text = unicodedata.normalize("NFC", text)
        # str.lower() has a special form for sigma at the end of a word; vocabularies lower each character by itself.
        return text.replace("Σ", "σ").lower() if self.vocabulary.lower else text

    def tokens(self, word: str) -> Iterator[int]:
        """The ids of one word, each as soon as nothing that follows can change it."""
        v, symbols, start = self.vocabulary, word.encode("utf-8", "replace"), 0
        while len(symbols) - start > v.window:
            settled = start + v.window - v.lookahead
            for token in self.merged([int(v.inner[b]) for b in symbols[start:start + v.window]]):
                if start + v.sizes[token] > settled:
                    break
                start += v.sizes[token]
                yield token
        yield from self.merged([*(int(v.inner[b]) for b in symbols[start:-1]), int(v.final[symbols[-1]])])

    def merged(self, tokens: list[int]) -> list[int]:
        """``tokens`` after all merges: the earliest merge of the list first, and the leftmost of equal ones."""
        rank_of, made, n = self.vocabulary.ranks.get, self.vocabulary.made, len(tokens)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        waiting = [rank * n + i for i, pair in enumerate(zip(tokens, tokens[1:])) if (rank := rank_of(pair)) is not None]
        heapq.heapify(waiting)
        while waiting:
            rank, i = divmod(heapq.heappop(waiting), n)
            j = after[i]
            if j >= n or rank_of((tokens[i], tokens[j])) != rank:
                continue  # one of the two tokens has been merged with another since
            tokens[i], tokens[j], after[i] = int(made[rank]), None, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (rank := rank_of((tokens[a], tokens[b]))) is not None:
                    heapq.heappush(waiting, rank * n + a)
        return [t for t in tokens if t is not None]

    def learn(self, words: set[str]) -> None:
        """Remember the tokens of all short ``words``, merging those that are new together."""
        if len(self.known) + len(words) > REMEMBERED:
            self.known = dict(self.named)
        new = [w for w in words.difference(self.known) if len(w) <= SHORT_WORD]
        if new:
            self.known.update(zip(new, self.merged_together(new)))

    def merged_together(self, words: list[str]) -> Iterator[tuple[int, ...]]:
        """The tokens of many short words. Each round makes the next merge of every word that has one left."""
        v, none = self.vocabulary, len(self.keys)
        encoded = [w.encode("utf-8", "replace") for w in words]
        sizes = np.array([len(e) for e in encoded])
        symbols = np.frombuffer(b"".join(encoded), "u1")
        word, last = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes) - 1
        tokens = v.inner[symbols]
        tokens[last] = v.final[symbols[last]]

        def rank_at(at):
            """Ranks of the pairs that begin at ``at``, ``none`` where a word ends or the pair does not merge."""
            after = np.minimum(at + 1, len(tokens) - 1)
            key = tokens[at] << 32 | tokens[after]
            found = np.minimum(np.searchsorted(self.keys, key), none - 1)
            return np.where((self.keys[found] == key) & (word[at] == word[after]) & (after > at), self.by_key[found], none)

        ranks, done = rank_at(np.arange(len(tokens))), []
        while len(tokens):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(tokens)))
            going = lowest < none
            done.append((word[~going], tokens[~going]))
            word, tokens, ranks, lowest = word[going], tokens[going], ranks[going], lowest[going]
            at = np.flatnonzero(ranks == lowest)
            at = at[np.diff(word[at], prepend=-1) > 0]  # the leftmost of each word
            tokens[at] = v.made[ranks[at]]
            kept = np.ones(len(tokens), bool)
            kept[at + 1] = False
            word, tokens, ranks, at = word[kept], tokens[kept], ranks[kept], at - np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            ranks[changed] = rank_at(changed)
        word, tokens = (np.concatenate(part) for part in zip(*done))
        ids = tokens[np.argsort(word, kind="stable")].tolist()
        ends = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        return (tuple(ids[a:b]) for a, b in zip([0, *ends], ends))


def decode(vocabulary: Vocabulary, ids: Iterable[int]) -> Iterator[str]:
    """The text of ``ids`` piece by piece; what is not UTF-8 becomes U+FFFD, and unknown ids give nothing."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    gap = b""
    for some in batched(ids, 4096):
        known = [piece for i in some if (piece := vocabulary.pieces.get(i)) is not None]
        if known:
            yield decoder.decode(gap + vocabulary.gap.join(known))
            gap = vocabulary.gap
    yield decoder.decode(b"", True)


def default_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _vocabulary(rows: DataFrame, path: str | None):
    return rows.sparkSession.sparkContext.broadcast(Vocabulary(path or default_path()))


def _encoder(shared) -> Encoder:
    """Kept with the broadcast tables, so that later tasks of the same worker know the words already."""
    if "encoder" not in vars(shared.value):
        shared.value.encoder = Encoder(shared.value)
    return shared.value.encoder


def encoded(docs: DataFrame, keep: Column, path: str | None = None, with_text: bool = False) -> DataFrame:
    """``doc`` (``keep``) and the token ``ids`` of ``text``, for every row of ``docs``.

    A NULL or empty text has no tokens. Strings of special tokens in a text become those tokens. With ``with_text``, also
    the text that the ids decode to (``decoded``), without a second pass.
    """
    shared = _vocabulary(docs, path)

    def make():
        encoder = _encoder(shared)

        def code(texts):
            for ids in encoder.encode(t or "" for t in texts):
                yield (ids, "".join(decode(shared.value, ids.tolist()))) if with_text else (ids,)
        return code

    return map_texts(docs, keep, F.col("text"), "ids array<int>" + ", decoded string" * with_text, make)


def decoded(tokens: DataFrame, keep: Column, path: str | None = None) -> DataFrame:
    """``doc`` (``keep``) and the ``text`` that ``ids`` stand for, for every row of ``tokens``; NULL ids give ''."""
    shared = _vocabulary(tokens, path)

    def make():
        return lambda rows: [("".join(decode(shared.value, ids or [])),) for ids in rows]

    return map_texts(tokens, keep, F.col("ids"), "text string", make)
