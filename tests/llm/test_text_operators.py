"""Decontamination, passages, SimHash, languages, grades and page text against plain Python or held-out rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from ordermill.llm import decontamination, html_text, language, quality, simhash, substring_dedup

NORMAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("limit", [10_000, 7])
def test_benchmark_passages(spark, documents, odd_rows, limit):
    items = [(1, odd_rows[41][1]), (20, "ab CD"), (3, None), (4, "..."), (5, odd_rows[64 - 12][1] or "x"), (None, "x1 x1 x1 x1")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.scan(documents(odd_rows), bench, F.struct("doc_id", "text"), limit).collect()
    assert len(found) == len(odd_rows)
    for r in found:
        text = r.doc.text or ""
        words = NORMAL_WORD.findall(lower(text))
        hit, ids = set(), set()
        for item, t in items:
            w = NORMAL_WORD.findall(lower(t))
            n = min(len(w), 10)
            for i in range(len(w) - n + 1 if w else 0):
                for j in range(len(words) - n + 1):
                    if words[j:j + n] == w[i:i + n]:
                        hit |= set(range(j, j + n))
                        ids.add(str(item))
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(words), len(hit), len(ids), digest, bool(hit))
        inside = [w for s in r.spans for w in NORMAL_WORD.findall(lower(text[s.start:s.end]))]
        assert inside == [words[i] for i in sorted(hit)]


def test_clean_documents(spark, documents, odd_rows):
    docs = documents(odd_rows)
    none = spark.createDataFrame([], "item_id long, text string")
    assert sorted(map(str, decontamination.clean_documents(docs, none).collect())) == sorted(map(str, docs.collect()))


def test_repeated_passages(documents, odd_rows):
    got = substring_dedup.without_repeats(documents(odd_rows), F.struct("doc_id", "text")).collect()
    assert len(got) == len(odd_rows)
    first = {}
    rows = {(float("inf") if i is None else i, t or "") for i, t, *_ in odd_rows}
    for i, t in rows:
        w = WORD.findall(t)
        for j in range(len(w) - 19):
            key = tuple(w[j:j + 20])
            first[key] = min(first.get(key, (i, j)), (i, j))
    for r in got:
        w, gone = WORD.findall(r.doc.text or ""), set()
        i, seen = float("inf") if r.doc.doc_id is None else r.doc.doc_id, set()
        for j in range(len(w) - 19):
            key = tuple(w[j:j + 20])
            if first[key][0] < i or key in seen:
                gone |= set(range(j, j + 20))
            seen.add(key)
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (r.n_words, r.n_removed, r.kept) == (len(w), len(gone), kept)
        assert r.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert sum(r.n_removed for r in got) > 200


def simhash_of(text):
    w = WORD.findall(lower(text))
    shingles = [" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates(documents, odd_rows):
    rnd = random.Random(4)
    base = [f"w{rnd.randrange(500)}" for _ in range(900)]
    rows = list(odd_rows)
    for i in range(60):  # near copies: one word changed, some of them twice
        copy = list(base)
        copy[rnd.randrange(900)] = "changed"
        if i % 3 == 0:
            copy[rnd.randrange(900)] = "again"
        rows.append((200 + i, " ".join(copy)))
    got = simhash.near_duplicate_groups(documents(rows)).collect()
    assert Counter((r.doc_id, r.fingerprint) for r in got) == Counter((i, f"{simhash_of(t):016x}") for i, t, *_ in rows)
    prints = defaultdict(list)
    for r in got:
        prints[int(r.fingerprint, 16)].append(r.doc_id)
    group = {p: p for p in prints}
    for _ in prints:
        for p in prints:
            group[p] = min(group[q] for q in prints if (p ^ q).bit_count() <= 2)
    least = defaultdict(list)
    for p, ids in prints.items():
        least[group[p]] += [i for i in ids if i is not None]
    assert all(r.component_id == min(least[group[int(r.fingerprint, 16)]], default=None) for r in got)
    assert len(set(group.values())) < len(prints) > 60
    docs = documents(rows)
    stay = simhash.one_of_each_group(docs)
    assert stay.columns == docs.columns
    assert Counter(r.doc_id for r in stay.collect()) == Counter(min(v) if v else None for v in least.values())


def test_bk_tree_finds_what_brute_force_finds():
    rnd = random.Random(8)
    values = {rnd.getrandbits(64) & rnd.getrandbits(64) & rnd.getrandbits(64) & 0xFFFF for _ in range(600)}
    tree = simhash.BKTree()
    for v in values:
        tree.add(v)
    for v in list(values)[:50]:
        assert sorted(tree.near(v)) == sorted(x for x in values if (x ^ v).bit_count() <= 2)


def test_languages(documents):
    rnd = random.Random(6)
    parts = {"aa": ["the", "ing", "wh", "ou"], "bb": ["ción", "ña", "lla", "que"], "cc": ["sch", "über", "ei", "ung"]}

    def text(lang, n):
        return " ".join("".join(rnd.choices(parts[lang], k=2)) for _ in range(n))
    rows = [(i, text(lang, rnd.randrange(3, 300)), "s", lang) for i in range(400) for lang in [rnd.choice(list(parts))]]
    odd = [(900, None), (901, ""), (902, "12 ... 7!"), (903, "The"), (904, text("bb", 9000), "s", None)]
    got = {r.doc_id: r for r in language.predicted(documents(rows + odd)).collect()}
    checked = [got[i].lang_pred == lang for i, _, _, lang in rows if got[i].held_out]
    assert len(checked) > 50 and sum(checked) / len(checked) > 0.95
    assert [(got[i].lang_pred, got[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert got[904].lang_pred == "bb" and all(0 <= r.score <= 1 for r in got.values())
    left = language.identified_documents(documents(rows + odd))
    assert {r.doc_id for r in left.collect()} == set(got) - {900, 901, 902}
    assert language.predicted(documents([])).count() == 0


def test_signs_are_no_language(documents):
    rows = [(i, "der hund und die katze" if i % 2 else "the dog and the cat", "a", "de" if i % 2 else "en") for i in range(40)]
    signs = [(100, "½ ²", "a", "en"), (101, "Ⅷ 12_3", "a", "en"), (102, "the dog and the cat", "a", None)]
    got = {r.doc_id: r for r in language.predicted(documents(rows + signs)).collect()}
    assert got[100].lang_pred == got[101].lang_pred == "und" and got[100].score == 0
    left = {r.doc_id: r.lang for r in language.identified_documents(documents(rows + signs)).collect()}
    assert len(left) == 41 and left[102] == "en"


def test_grades(spark, documents):
    rnd = random.Random(9)
    # made up for the test: "vile" marks toxic texts, a word said over and over a poor one
    rows, ratings = [], []
    for i in range(900):
        words = [f"w{rnd.randrange(300)}" for _ in range(rnd.randrange(20, 120))]
        grade = rnd.choice([0, 1, 2, 2])
        if grade == 0:
            words[rnd.randrange(len(words))] = "vile,"
        elif grade == 1:
            words = [w for w in words[:15] for _ in range(8)]
        rows.append((i, " ".join(words)))
        ratings.append((i, grade))
    rows += [(2000, None), (2001, "")]
    given = spark.createDataFrame(ratings[:600] + [(None, 1), (5000, None)], "doc_id long, grade int")
    got = {r.doc: r for r in quality.graded(documents(rows), given, F.col("doc_id")).collect()}
    assert len(got) == len(rows)
    right = [got[i].kept == (g == 2) for i, g in ratings[600:]]
    assert sum(right) / len(right) > 0.93
    assert all(r.tail[0] >= r.tail[1] and 0 <= r.expected_grade <= 2 for r in got.values())
    none = spark.createDataFrame([], "doc_id long, grade int")
    assert quality.graded(documents(rows[:3]), none, F.col("doc_id")).count() == 3


PAGES = [
    (None, ""), ("", ""), ("just text", "just text"),
    ("<head><title>t</title><body><h1>A &amp; B</h1><p>One <b>bold</b>er<p>Two<br>three", "A & B\n\nOne bolder\n\nTwo\nthree"),
    ("<ul><li>a<li>b<ol><li>x<li>y</ol><li>c</ul>end", "- a\n- b\n  1. x\n  2. y\n- c\n\nend"),
    ("<table><tr><th>Name<th>Qty<tr><td>Apple pie<td>10<tr><td>日本<td>2</table>", "Name       Qty\nApple pie  10\n日本       2"),
    ("a<script>x()</script><div style='color:red; display: none'>no<p>no</div><i hidden>no</i> b", "a b"),
    ("<pre>a\n   b</pre></div></p><div>c</div><div>d</div>", "a\n   b\n\nc\nd"),
    ("<p>cut off <a href='", "cut off"),
    ("<div>" * 5000 + "deep", "deep"),
    ("so <math><semantics><mrow><mi>y</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation>\\frac</annotation>"
     "</semantics></math> holds", "so y= 1 2 holds"),
    ("<svg><title>t</title><desc>d</desc><defs><text>u</text></defs><text>Jan</text><text>F<tspan>eb</tspan></text>"
     "<text display='none'>no</text></svg><desc>seen</desc>", "Jan Feb seen"),
    ("Note<textarea>\nuse <b> &amp;amp; </textarea>!", "Note use <b> &amp; !"),
    ("a<textarea>b\n\n  c</textarea>d", "a\nb\n\n  c\nd"), ("a <textarea>b <i>c", "a b <i>c"),
    ("Size <select><option>S<option selected>M</option><option>L</select> only", "Size M only"),
    ("<select><option disabled>pick<optgroup label=g disabled><option>x</optgroup><option>y<option>z</select>", "y"),
    ("<select><option selected disabled hidden>Choose</option><option>x</select>", "Choose"),
    ("<select multiple><optgroup label=G><option>x<option hidden>h<option label=Y>y</select>end", "G\nx\nY\nend"),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_visible_text(html, text):
    assert html_text.visible_text(html) == text


def test_page_texts(spark):
    pages = spark.createDataFrame([(i, h) for i, (h, _) in enumerate(PAGES)], "doc long, html string")
    assert {r.doc: r.text for r in html_text.page_texts(pages, F.col("doc")).collect()} == {i: t for i, (_, t) in enumerate(PAGES)}


def test_tables_with_spans():
    page = ("<table><tr><th rowspan=2>Name<th colspan=2>Size<th>Note</tr><tr><td>cm<td>inch<td>-</tr>"
            "<tr><td>Pole<td>300<td>118<td>long</tr></table>")
    assert html_text.visible_text(page) == "Name  Size       Note\n      cm   inch  -\nPole  300  118   long"


def test_buttons_dialogs_and_style_rules():
    page = ("<style>.gone, #x {display: none} .back {display:none} .back {display:block} @media print {p {display:none}}</style>"
            "<p class='a gone'>1</p><p id=x>2</p><p class=back>3</p><dialog>4</dialog><dialog open>5</dialog>"
            "<p><input type=submit value='Send it'><input type=text value=no><input type=reset></p>")
    assert html_text.visible_text(page).split() == ["3", "5", "Send", "it", "Reset"]


def test_deep_pages_take_time_in_proportion():
    import time
    start = time.perf_counter()
    assert html_text.visible_text("<div>" * 50_000 + "deep<p>er") == "deep\n\ner"
    lists = html_text.visible_text("<ul><li>a" * 4_000)
    assert lists.count("- a") == 4_000 and len(lists) < 4_000 * 60
    assert time.perf_counter() - start < 20
