"""Operators that look at each text by itself: languages, fingerprints, benchmark passages, personal data."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billflow.llm import decontamination, fingerprints, language, personal_data, scan

ODD = [None, "", " ", "ß", "a", "one two", "x" * 5000, "tab\tand\nline\x0bbreaks  twice", "naïve 🙂 words, 12.5"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab \n\tß🙂.", max_size=30)), max_size=12), st.integers(1, 20))
def test_words_are_those_of_the_pattern(texts, limit):
    found = []
    for part in scan.slices(pa.array(texts, pa.string()), limit):
        words = scan.words(part)
        data = part.data.tobytes()
        spans = list(zip(words.starts, words.ends))
        found += [[data[a:b].decode() for a, b in spans[i:j]] for i, j in zip(words.rows, words.rows[1:])]
    assert found == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]


def test_language_of_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = documents.select("doc_id", "text", "lang").toPandas()
    held = rows.doc_id.map(lambda x: zlib.crc32(str(x).encode()) % 4 == 2)
    known = spark.createDataFrame(rows[~held])
    found = language.identify(spark.createDataFrame(rows[held]), language.learn(known)).toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.95
    short = found[found.text.fillna("").str.len().between(40, 200)]
    assert len(short) and (short.lang == short.lang_pred).mean() > 0.8
    assert found.lang_score.between(0, 1).all()


def test_language_of_odd_texts(spark):
    odd = spark.createDataFrame([(t, "kept") for t in [*ODD, "123 !?"]], "text string, lang_pred string")
    found = language.identify(odd, {"aa": b"one two three", "bb": b"uno dos tres"}).collect()
    assert [r["lang_pred"] for r in found if not re.search(r"[^\W\d_]", r["text"] or "")] == ["und"] * 4
    assert found[5]["lang_pred"] == "aa"
    assert {r["lang_pred"] for r in language.identify(odd, {}).collect()} == {"und"}
    assert language.learn(odd.selectExpr("text", "cast(null as string) lang")) == {}


def test_copies_do_not_crowd_other_texts_out_of_the_sample(spark):
    """Made-up texts: one stands in nearly all rows of its language."""
    rows = spark.range(30000).selectExpr("concat('word', translate(least(id, 19), '0123456789', 'abcdefghij')) text", "'aa' lang")
    assert len(language.learn(rows)["aa"].split()) == 20


def test_fingerprints_meet_after_a_shift(spark):
    rng = np.random.default_rng(5)
    words = ["".join(chr(97 + c) for c in rng.integers(0, 26, 6)) for _ in range(600)]
    text = " ".join(words)
    pairs = [(text, "new start " + text), (text, text), (text, " ".join(reversed(words))), ("", ""), ("", text), (None, text)]
    rows = spark.createDataFrame(pairs, "one string, other string")
    made = fingerprints.add_fingerprints(rows, {"a": "one", "b": "other"})
    near = [r[0] for r in made.select(fingerprints.containment("a", "b")).collect()]
    assert near[0] > 0.95 and near[1] == 1 and near[2] < 0.2 and near[3:] == [1, 0, 0]


def test_fingerprints_do_not_depend_on_the_text_before():
    rng = np.random.default_rng(6)
    word = lambda size: "".join(chr(97 + c) for c in rng.integers(0, 26, size))
    for text in (word(400), word(11), word(8)):
        others = [word(i % 20) for i in range(300)]
        made = fingerprints.fingerprints(pa.array([t for other in others for t in (other, text)]))
        assert set(made[1::2]) == set(fingerprints.fingerprints(pa.array([text])))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=60), st.lists(st.lists(st.integers(1, 4), min_size=2, max_size=2), min_size=1, max_size=5))
def test_index_finds_every_occurrence(text, phrases):
    index = decontamination.Index(np.array(text, np.int64))
    alphabet = [p for p in phrases if max(p) <= max(text, default=0)]
    if alphabet:
        low, high = index.search(np.array(alphabet))
        for phrase, a, b in zip(alphabet, low, high):
            want = [i for i in range(len(text)) if text[i : i + 2] == phrase]
            assert sorted(index.locate(np.arange(a, max(a, b))).tolist()) == want


def test_benchmark_passages_are_found_and_cut(spark):
    item = " ".join(f"w{i}" for i in range(12))
    benchmark = spark.createDataFrame([(1, item), (2, "Short one"), (3, ""), (4, None), (2, "Short one")], "item_id long, text string")
    texts = [f"before, {item.upper()}! after", "a short ONE.", item[:20], *ODD]
    documents = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = decontamination.find_passages(documents, benchmark).orderBy("doc_id")
    rows = found.collect()
    assert [(r["hit_items"], [tuple(s) for s in r["hit_spans"]]) for r in rows[:3]] == [(["1"], [(1, 13)]), (["2"], [(1, 3)]), ([], [])]
    assert all(not r["hit_spans"] for r in rows[2:])
    cut = [r["text"] for r in decontamination.cut_passages(found).orderBy("doc_id").collect()]
    assert cut[:2] == ["before, ! after", "a ."] and cut[2:] == texts[2:]
    assert decontamination.find_passages(documents, benchmark.limit(0)).where("size(hit_spans) > 0").isEmpty()


@pytest.mark.parametrize("table_bytes", [None, 500])
def test_benchmark_passages_are_those_of_every_window(spark, monkeypatch, table_bytes):
    """Made-up texts of few different words, against a search of every window; also in blocks of a few items."""
    if table_bytes:
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", table_bytes * decontamination.TABLE_BYTES)
    rng = np.random.default_rng(8)
    text = lambda n: " ".join("abc"[c] for c in rng.integers(0, 3, n))
    items = {str(i): text(int(rng.integers(1, 14))) for i in range(60)}
    texts = [text(int(rng.integers(0, 80))) for _ in range(40)]
    found = decontamination.find_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id string, text string"), window=6
    )
    for row in found.collect():
        words, hit, names = texts[row["doc_id"]].split(), set(), set()
        for name, item in items.items():
            item = item.split()
            size = min(6, len(item))
            wanted = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)}
            places = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in wanted]
            hit.update(i + k for i in places for k in range(size))
            names.update([name] if places else [])
        assert {i for a, b in row["hit_spans"] for i in range(a, b)} == hit
        assert row["hit_items"] == sorted(names)


@pytest.mark.parametrize(
    "text, kinds",
    [  # all numbers and addresses are made up for the test
        ("mail to ann@example.org or x.y@a.b.example", ["email", "email"]),
        ("a@b@c.example", ["email"]),
        ("server 10.0.0.255 not 10.0.0.256", ["ip"]),
        ("card 4111 1111 1111 1111", ["card"]),
        ("card 4111 1111 1111 1112", []),
        ("call +1 (212) 555-0100", ["phone"]),
        ("account GB82 WEST 1234 5698 7654 32", ["iban"]),
        ("account GB82 WEST 1234 5698 7654 33", []),
        ("a" * 50000 + "1" * 50000, []),
    ],
)
def test_personal_data(spark, text, kinds):
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    found = personal_data.find_personal_data(rows).collect()
    assert [s["kind"] for s in found[0]["personal_data"]] == kinds
    assert found[1]["personal_data"] == found[2]["personal_data"] == []
    masked = [r["text"] for r in personal_data.mask_personal_data(rows).collect()]
    assert masked[1:] == [None, ""] and len(re.findall(r"\[\w+\]", masked[0])) == len(kinds)
