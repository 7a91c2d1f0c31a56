import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Makes a documents table of (doc_id, text[, source[, lang]]) rows, with a column named like an internal one."""
    def make(rows):
        full = [(r[0], r[1], r[3] if len(r) > 3 else "en", r[2] if len(r) > 2 else "a", len(r[1] or ""), 0) for r in rows]
        return spark.createDataFrame(full, COLUMNS + ", row long").repartition(3)
    return make


@pytest.fixture
def odd_rows():
    """Made up for the tests: NULLs, empty and blank texts, a repeated row, a long text, shared passages."""
    rnd = random.Random(11)
    words = ["ab", "Cd", "ef.", "gh", "ñandú", "x1"]

    def text(n):
        return " ".join(rnd.choice(words) for _ in range(n))
    shared = text(30)
    rows = [(i, text(rnd.randrange(1, 60)), rnd.choice(["a", "b", None])) for i in range(40)]
    rows += [(40 + i, f"{text(3 * i)} {shared}\n{text(5)}", "b") for i in range(8)]
    return rows + [(60, None, None), (61, "", "a"), (62, " \n\t ", "c"), (63, shared), (63, shared), (None, shared),
                   (None, "solo"), (64, text(4000), "a"), (65, rows[3][1], "zz"), (66, rows[3][1].upper(), "zz")]
