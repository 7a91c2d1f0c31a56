"""Language identification by a small byte-level convolutional network.

The network reads windows of 256 bytes. Filters of several widths slide over a window, each keeps its strongest
response (max pooling), and a softmax layer turns the responses into language probabilities. It is trained in numpy
on a bounded sample of labelled documents. A document's probabilities are the mean over all of its windows, so long
texts are read to their end.

Filter weights are tables: a filter of width 2k adds k looked-up values, one for each pair of bytes, so applying the
network to a batch of windows is a handful of numpy lookups.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.batches import map_texts
from ordermill.session import stored

WINDOW = 256
WIDTHS = (2, 4, 6)
FILTERS = 8
# The training sample: so many documents of each language and in all, and at most so many pieces of each text, of so many
# characters, spread evenly from its beginning to its end.
SAMPLE_PER_LANGUAGE = 500
SAMPLE_DOCUMENTS = 20_000
SAMPLE_PIECES, PIECE_CHARS = 16, 256
STEPS, BATCH, RATE = 500, 128, 0.01
# Windows read at once; their filter responses take about 2 MB.
CHUNK = 512
UNKNOWN = "und"
GAP = re.compile(r"\s+")


class ByteNetwork:
    """Filters of ``WIDTHS`` over bytes, max pooling, softmax over ``languages``."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [rng.normal(0, 0.3, (width, 256, FILTERS)).astype("f4") for width in WIDTHS]
        self.weights = np.zeros((len(WIDTHS) * FILTERS, len(languages)), "f4")
        self.bias = np.zeros(len(languages), "f4")

    def pair_tables(self) -> list[np.ndarray]:
        """For each filter width, one table of responses to two neighbouring bytes per step of two."""
        return [(t[0::2, :, None] + t[1::2, None, :]).reshape(len(t) // 2, 65536, FILTERS) for t in self.tables]

    @staticmethod
    def responses(windows: np.ndarray, pairs: list[np.ndarray], places: bool = False):
        """Pooled filter responses of each window; with ``places`` also where each filter responded most."""
        codes = windows.T.astype("u2")
        codes = codes[:-1] * np.uint16(256) + codes[1:]  # position first: pooling then runs along whole rows
        pooled, found = [], []
        for table in pairs:
            n = len(codes) - 2 * (len(table) - 1)
            response = table[0].take(codes[:n], axis=0)
            for step in range(1, len(table)):
                response += table[step].take(codes[2 * step:2 * step + n], axis=0)
            if places:
                found.append(response.argmax(0))
            pooled.append(response.max(0))
        return (np.concatenate(pooled, 1), found) if places else np.concatenate(pooled, 1)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = np.tanh(pooled) @ self.weights + self.bias
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def fit(self, texts: list[bytes], labels: np.ndarray, seed: int = 7) -> "ByteNetwork":
        """Adam on random windows of the texts; a third of the windows are cut short, as short documents are."""
        rng = np.random.default_rng(seed)
        of_label = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        params = [*self.tables, self.weights, self.bias]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        for step in range(1, STEPS + 1):
            y = rng.integers(0, len(self.languages), BATCH)
            windows = np.full((BATCH, WINDOW), 32, "u1")
            for row, k in enumerate(y):
                text = texts[rng.choice(of_label[k])]
                size = int(rng.integers(12, WINDOW)) if rng.random() < 0.33 else WINDOW
                start = int(rng.integers(0, max(len(text) - size, 0) + 1))
                piece = np.frombuffer(text[start:start + size], "u1")
                windows[row, :len(piece)] = piece
            pooled, places = self.responses(windows, self.pair_tables(), places=True)
            hidden = np.tanh(pooled)
            error = self.probabilities(pooled)
            error[np.arange(BATCH), y] -= 1
            error /= BATCH
            back = (error @ self.weights.T) * (1 - hidden ** 2)
            grads = []
            for w, (width, place) in enumerate(zip(WIDTHS, places)):
                grad = np.zeros_like(self.tables[w])
                mine = back[:, w * FILTERS:(w + 1) * FILTERS]
                rows, filters = np.arange(BATCH)[:, None], np.arange(FILTERS)[None, :]
                for k in range(width):
                    np.add.at(grad[k], (windows[rows, place + k], filters), mine)
                grads.append(grad)
            grads += [hidden.T @ error, error.sum(0)]
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self


def has_letter(text: str) -> bool:
    """Whether any character is a letter; fractions, exponents and Roman numerals are not."""
    return any(map(str.isalpha, text))


def as_bytes(text: str) -> bytes:
    """Lower case, single spaces, UTF-8, framed by spaces so that word ends show."""
    return (" " + GAP.sub(" ", text.lower().strip()) + " ").encode("utf-8", "replace")


def predict(network: ByteNetwork, pairs: list[np.ndarray], texts: list[str | None]) -> list[tuple[str, float]]:
    """(language, mean probability) of each text; ``und`` and 0 for texts without a letter."""
    known = [i for i, t in enumerate(texts) if t and has_letter(t)]
    result = [(UNKNOWN, 0.0)] * len(texts)
    if not known or not network.languages:
        return result
    encoded = [as_bytes(texts[i]) for i in known]
    counts = np.array([-(-len(b) // WINDOW) for b in encoded])
    owner = np.repeat(np.arange(len(known)), counts)
    windows = np.frombuffer(b"".join(b.ljust(n * WINDOW) for b, n in zip(encoded, counts)), "u1").reshape(-1, WINDOW)
    weight = np.full(len(windows), float(WINDOW))
    weight[np.cumsum(counts) - 1] = [len(b) - (n - 1) * WINDOW for b, n in zip(encoded, counts)]
    total = np.zeros((len(known), len(network.languages)))
    for i in range(0, len(windows), CHUNK):
        found = network.probabilities(network.responses(windows[i:i + CHUNK], pairs))
        np.add.at(total, owner[i:i + CHUNK], found * weight[i:i + CHUNK, None])
    total /= total.sum(1, keepdims=True)
    for i, row in zip(known, total):
        result[i] = (network.languages[int(row.argmax())], float(row.max()))
    return result


def held_out() -> Column:
    """One document in five, by its id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def spread_pieces() -> Column:
    """``text``, or pieces from all over it if it is longer than the sample takes."""
    last = F.length("text") - PIECE_CHARS
    piece = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_PIECES - 1)), lambda i: F.substring(
        "text", (F.floor(last * i / (SAMPLE_PIECES - 1)) + 1).cast("int"), F.lit(PIECE_CHARS)))
    return F.when(F.length("text") <= SAMPLE_PIECES * PIECE_CHARS, F.col("text")).otherwise(F.array_join(piece, " "))


def trained(docs: DataFrame) -> ByteNetwork:
    """A network for the non-NULL values of ``lang``, from a sample of documents that are not held out."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"))
    usable = docs.where(F.col("lang").isNotNull() & ~held_out() & (F.length("text") > 0))
    sizes = stored(usable.groupBy("lang").count(), "languages")
    most = max(1, min(SAMPLE_PER_LANGUAGE, SAMPLE_DOCUMENTS // max(sizes.count(), 1)))

    def sample(rows: DataFrame) -> DataFrame:
        return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place")

    # Thin each language to a few times its share by a hash of the ids, so that no task ranks a whole language. Only the
    # chosen documents' texts are moved; repeated ids are thinned again.
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(2 ** 31)) / 2 ** 31
    few = usable.join(sizes, "lang").where(draw * F.col("count") < 4 * most).select("doc_id", "lang")
    chosen = F.broadcast(sample(few).distinct())
    rows = sample(usable.join(chosen, ["doc_id", "lang"], "left_semi").select("doc_id", "lang", spread_pieces().alias("text"))).collect()
    rows = sorted((r.lang, r.doc_id if r.doc_id is not None else -1, r.text) for r in rows if has_letter(r.text))
    languages = sorted({r[0] for r in rows})
    network = ByteNetwork(languages)
    if len(languages) > 1:
        network.fit([as_bytes(r[2]) for r in rows], np.array([languages.index(r[0]) for r in rows]))
    return network


def with_language(docs: DataFrame, keep: Column) -> DataFrame:
    """For each document: ``doc`` (``keep``), ``lang_pred`` and ``score`` (0 to 1).

    ``lang_pred`` is ``und`` with score 0 where the text is NULL or has no letters, or where no labelled document
    exists to learn from. Only the text decides a prediction.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trained(docs))

    def make():
        network = shared.value
        pairs = network.pair_tables()
        return lambda texts: predict(network, pairs, texts)

    return map_texts(docs, keep, F.col("text"), "lang_pred string, score double", make)


def predicted(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document."""
    found = with_language(docs, F.struct("doc_id", held_out().alias("held_out")))
    return found.select("doc.doc_id", "doc.held_out", "lang_pred", "score")


def identified_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in some language; those found to be ``und`` go.

    Where ``lang`` is NULL, the predicted language takes its place. All else is unchanged.
    """
    rows = with_language(docs, F.struct("*")).where(F.col("lang_pred") != UNKNOWN)
    return rows.select(*[F.coalesce("doc.lang", "lang_pred").alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])
