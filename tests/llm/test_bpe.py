"""Token ids and decoded texts against the tokenizers library, and exact round trips."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermill.llm import bpe, queries

ODD = ["", " ", "a", "It's ΣΑΣ, café CAFÉ é!", "<|endoftext|> x<|endoftext|>", "a\u0085b c\x1cd", "½ ² 123 ñandú 漢字 👩‍👩‍👧",
       "a" * 5000, "ab" * 4000, "!?" * 3000, "the" * 3000 + " end", "\n\n  two  spaces \t"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def files(request):
    path = bpe.default_path(request.param)
    return bpe.Vocabulary(path), Tokenizer.from_file(path)


def made_up_texts():
    """Random letters in long words: every merge of the list can meet a window's end."""
    rnd = random.Random(3)
    return ["".join(rnd.choices("aeinorst"[:rnd.randint(2, 8)], k=rnd.randint(1500, 6000))) for _ in range(25)]


def test_ids_equal_the_library(files):
    vocabulary, library = files
    encoder = bpe.Encoder(vocabulary)
    texts = ODD + made_up_texts()
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        ids = ids.tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert "".join(bpe.decode(vocabulary, ids)) == library.decode(ids, skip_special_tokens=False)


def test_tokens_leave_before_the_word_ends(files):
    vocabulary, _ = files
    read = bpe.Encoder(vocabulary).tokens("ab" * 100_000)
    assert next(read) is not None  # a single merged window is enough for the first token


def test_lookahead_follows_chains_of_merges():
    assert bpe.sufficient_lookahead([("a", "b")]) == 1
    # c+d decides whether b+c happens, and that whether a+b does.
    assert bpe.sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert bpe.sufficient_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1


def test_bytes_come_back(spark, documents, odd_rows):
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(ODD)]
    path = bpe.default_path("byte_bpe_50k.json")
    tokens = bpe.encoded(documents(rows), F.col("text"), path)
    back = bpe.decoded(tokens, F.col("doc"), path).collect()
    assert len(back) == len(rows) and all((r.doc or "") == r.text for r in back)


def test_digests(spark, documents, odd_rows, tmp_path):
    documents(odd_rows).write.parquet(str(tmp_path / "documents.parquet"))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

    def expected(doc_id, text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        shown = [" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)]
        return (doc_id, len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in shown))
    found = [tuple(r) for r in queries.encode_documents(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted((expected(*r[:2]) for r in odd_rows), key=str)
    empty = bpe.encoded(spark.createDataFrame([], "doc_id long, text string"), F.col("doc_id"))
    assert empty.count() == 0
