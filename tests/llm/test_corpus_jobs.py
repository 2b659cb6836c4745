"""Operators that compare or combine texts, against brute-force versions on small tables."""

from __future__ import annotations

import re
import shutil
import tempfile

import numpy as np
import pytest

from billflow.llm import chat, mixing, near_duplicates, passages, repeated_bytes, repeated_words, warc
from billflow.llm.suffix_groups import suffix_array


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, shared passages and odd rows."""
    rng = np.random.default_rng(11)
    word = lambda: "".join(chr(97 + c) for c in rng.integers(0, 4, 3))
    base = [[word() for _ in range(rng.integers(60, 200))] for _ in range(12)]
    out = [" ".join(b) for b in base]
    for i in range(30):
        b = list(base[i % 4])
        for at in rng.integers(0, len(b), i % 5):
            b[at] = word()
        out.append(" ".join(b))
    shared = " ".join(word() for _ in range(70))
    out += [f"{a} {shared}\n{b}" for a, b in zip(out[:6], out[6:12])]
    return [*out, out[3], None, "", " \n", "few words", "few words", "ß" * 300, "ab " * 400, "ab " * 400]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i * 3, t, f"s{i % 3}" if i % 7 else None, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string")


@pytest.mark.parametrize("part", [1024, 4])
def test_near_duplicates_are_the_components_of_all_links(documents, texts, part, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", part)  # 4: most lists are compared in parts
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r["id"]: r for r in near_duplicates.duplicate_groups(documents).collect()}
    assert [found[i * 3]["component_id"] for i in range(len(texts))] == [g * 3 for g in group]
    assert [found[i * 3]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.duplicate_groups(documents.limit(0)).isEmpty()


def test_long_lists_send_each_text_a_few_times(spark):
    """List 1 is one component, list 2 has a stray member, and in list 3 nothing is connected yet."""
    size, part = 20_000, near_duplicates.PART
    lists = spark.range(size).selectExpr("id class_id", "explode(array(1L, 2L)) list").union(spark.createDataFrame([(-1, 2)], "class_id long, list long"))
    lists = lists.union(spark.range(size, size + 3 * part).selectExpr("id class_id", "3L list"))
    met = near_duplicates.unconnected_meetings(lists, spark.range(size).selectExpr("id", "0L component"))
    assert {r["list"]: r["count"] for r in met.groupBy("list").count().collect()} == {2: size + 1 + -(-size // part), 3: 9 * part}
    assert met.where("list = 2").groupBy("low", "high").agg({"class_id": "min"}).where("`min(class_id)` <> -1").isEmpty()


def test_the_sketch_of_a_union_estimates_similarity():
    rng = np.random.default_rng(5)
    for size, shared in [(1000, 800), (1000, 0), (30, 20), (3, 3), (0, 0)]:
        values = np.unique(rng.integers(0, 1 << 62, 4 * size + 1).astype(np.uint64))[: 2 * size - shared]
        values = rng.permutation(values)
        sets = [np.sort(values[:size]), np.sort(values[size - shared :])]
        rows = [np.append(s, np.full(40, (1 << 64) - 1, np.uint64))[None, :40] for s in sets]
        union = np.union1d(*sets)[:40]
        expected = np.isin(union, np.intersect1d(*sets)).sum() / max(1, len(union))
        assert near_duplicates.union_estimates(*rows)[0] == expected


def test_a_long_chain_is_one_component(spark):
    links = spark.range(200).selectExpr("id a", "id + 1 b")
    assert {r["component"] for r in near_duplicates.components(links).collect()} == {0}


def test_suffix_array_orders_all_suffixes():
    rng = np.random.default_rng(2)
    for _ in range(300):
        text = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(0, 30)), 0)
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_only_pieces_that_repeat_are_sorted(monkeypatch):
    """Made-up contexts of one anchor: two share 160 bytes, one comes twice with the same id and place, the last is alone."""
    rng = np.random.default_rng(7)
    some = lambda size: rng.integers(1, 1 << 62, size).astype(np.uint64)
    shared, twice, alone = some(160), some(184), some(184)
    parts = [np.append(shared, some(24)), np.append(shared, some(24)), twice, twice, alone]
    contexts = passages.Contexts(
        np.zeros(5, np.int64), np.array([1, 2, 3, 3, 4]), np.zeros(5, np.int64), np.full(5, 80), np.concatenate(parts), np.arange(6) * 184
    )
    sorted_pieces = []
    monkeypatch.setattr(repeated_bytes, "suffix_array", lambda text: sorted_pieces.append((text > 1).sum()) or suffix_array(text))
    assert [x.tolist() for x in repeated_bytes.match(contexts, 100)] == [[1], [0], [160]]
    assert sorted_pieces == [2 * 20 + 2 * 23]
    alone = passages.Contexts(*(x[-1:] for x in contexts[:4]), alone, np.array([0, 184]))
    assert [x.tolist() for x in repeated_bytes.match(alone, 100)] == [[], [], []]


def test_repeated_bytes(documents, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        want[i * 3] = bytes(np.frombuffer(data, np.uint8)[~gone])
    found = repeated_bytes.remove_repeated_bytes(documents).collect()
    assert {r["id"]: bytes(r["kept"]) for r in found} == want


def test_repeated_passages(documents, texts):
    first, want = {}, {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at : at + 50]), i) < i:
                gone[at : at + 50] = [True] * 50
        want[i * 3] = " ".join(w for w, g in zip(words, gone) if not g)
    found = repeated_words.remove_repeated_passages(documents).collect()
    assert {r["id"]: r["kept"].decode() for r in found} == want
    assert repeated_words.remove_repeated_passages(documents.limit(0)).isEmpty()


def test_mixture_meets_its_targets(documents, texts):
    places, goals, parts = mixing.mix(documents)
    taken = {r["source"]: r["n"] for r in parts.groupBy("source").agg({"n_tokens": "sum"}).toDF("source", "n").collect()}
    for goal in goals.collect():
        assert abs(taken[goal["source"]] - goal["target"]) <= mixing.BLOCK_TOKENS
    sizes = {r["id"]: r["size"] for r in places.collect()}
    uses = parts.groupBy("id").agg({"n_tokens": "sum"}).collect()
    assert all(n <= 2 * sizes[id] for id, n in uses)
    again = mixing.mix(documents)[2]
    assert sorted(map(tuple, parts.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    pieces = mixing.mixed_texts(documents).where("first_token = 0").collect()
    assert pieces and all((texts[r["doc_id"] // 3]).lstrip().startswith(r["text"]) for r in pieces)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutations_reach_every_block(size):
    out = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 7, np.uint64))
    assert sorted(out.tolist()) == list(range(size))


def test_archive_round_trip(spark):
    rows = [(1, "http://a.example/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\n"), (None, "u", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="archive-")
    manifest = warc.write_archive(pages, folder, file_bytes=300)
    assert manifest.agg({"records": "sum"}).first()[0] == 6 and manifest.count() > 1
    name = manifest.first()["file"]
    shutil.copy(f"{folder}/{name}", f"{folder}/pages-999999-0000.warc.gz")  # a stray file isn't part of the archive
    assert warc.read_archive(spark, folder).count() == 6
    empty = tempfile.mkdtemp(prefix="archive-")
    assert warc.write_archive(pages.limit(0), empty).count() == warc.read_archive(spark, empty).count() == 0
    found = {r["page_id"]: r for r in warc.read_archive(spark, folder).collect()}
    assert {k: r["refers_to"] for k, r in found.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, None: None}
    assert found[2]["html"] == "<p>é</p>" and found[1]["payload_bytes"] == 9 and found[5]["html"] == rows[4][2]


def test_events_fold_and_format_back(spark):
    """The conversation, control strings inside texts included, is made up for the test."""
    events = [
        (1, 0, 0, "start", "user", "hi ~1 <|end|>\n[INST]"),
        (1, 1, 0, "start", "assistant", "wrong"), (1, 1, 2, "delta", None, "good"), (1, 1, 1, "regenerate", None, None), (1, 1, 3, "delta", None, " one </s>"),
        (1, 2, 0, "start", "us\ner", "a"), (1, 2, 1, "edit", None, "b"), (1, 3, 0, "start", None, None), (2, 0, 0, "start", "assistant", ""),
    ]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    made = chat.format_turns(chat.fold_events(log))
    read = made.select("conv_id", "formatted", chat.read_turns(made["formatted"]).alias("turns"), chat.read_learned(made["formatted"], made["loss_spans"]).alias("learned"))
    rows = {r["conv_id"]: r for r in read.collect()}
    assert [tuple(t) for t in rows[1]["turns"]] == [("user", events[0][5]), ("assistant", "good one </s>"), ("us\ner", "b"), ("", "")]
    assert rows[1]["learned"] == ["good one </s>"] and rows[2]["learned"] == [""]
    assert "</s>" not in rows[1]["formatted"] and "[INST]" not in rows[1]["formatted"]
