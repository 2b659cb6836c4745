"""Ranked search, language model scores and whitening, against brute-force versions on small made-up tables."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from billflow.llm import context_trees, ranking, whitening

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(seed: int, n: int) -> list[str | None]:
    rng = np.random.default_rng(seed)
    word = lambda: "aeiou"[rng.integers(0, 5)] * rng.integers(1, 3) + "bcdf"[rng.integers(0, 4)]
    texts = [" ".join(word() for _ in range(rng.integers(1, 40))) for _ in range(n)]
    return [*texts, texts[0], texts[1].upper(), None, "", " \n", "ß🙂 12", "!!", "aab " * 3000]


def test_search_ranks_by_exact_scores(spark, monkeypatch):
    """Few coordinates make many bounds loose; few documents at a time make many thresholds."""
    texts = made_up_texts(1, 150)
    items = [(1, "aab eec"), (2, "AAB aab ob"), (2, "uf"), (3, ""), (4, None), (None, "ß🙂"), (5, "nothing like this")]
    rows = [(i * 7 % 1009 if i != 5 else None, t, "own") for i, t in enumerate(texts)]
    monkeypatch.setattr(ranking, "COORDINATES", 3)
    monkeypatch.setattr(ranking, "SKETCHED", 40)
    found = ranking.search(
        spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3), spark.createDataFrame(items, "item_id int, text string"), limit=7
    )
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    counts = [(id, Counter(words(text))) for id, text, _ in rows]
    n_docs, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    weight = lambda term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
    want = set()
    for item in {name for name, _ in items}:
        terms = {term for name, text in items if name == item for term in words(text)}
        scores = []
        for id, c in counts:
            slow = 8 * (10 + 90 * sum(c.values()) * n_docs // length)
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + slow)) for t in terms if t in c)
            scores += [(-score, id is None, id)] if score else []
        want |= {(item, rank, id, -score) for rank, (score, _, id) in enumerate(sorted(scores)[:7], 1)}
    assert {tuple(r) for r in found.select("item", "rank", "id", "score").collect()} == want


def test_search_in_blocks_of_queries_and_empty_tables(spark, monkeypatch):
    documents = spark.createDataFrame(list(enumerate(made_up_texts(2, 40))), "doc_id long, text string")
    items = spark.createDataFrame([(str(i), t) for i, t in enumerate(made_up_texts(3, 12))], "item_id string, text string")
    whole = {tuple(r) for r in ranking.search(documents, items).collect()}
    monkeypatch.setattr(ranking, "BLOCK_BYTES", 9000)
    assert {tuple(r) for r in ranking.search(documents, items).collect()} == whole
    assert ranking.search(documents.limit(0), items).collect() == ranking.search(documents, items.limit(0)).collect() == []


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_are_those_of_context_tree_weighting(spark, depth):
    texts = made_up_texts(4, 25)
    rows = [(i, text, i % 4 != 1) for i, text in enumerate(texts)]
    found = context_trees.score(spark.createDataFrame(rows, "doc_id long, text string, learned boolean"), context_trees.F.col("learned"), depth=depth)
    found = {r["id"]: r for r in found.collect()}

    def steps(text):
        data = b"\xff" * depth + (text or "").translate(LOWER).encode() + b"\xff"
        for at in range(depth, len(data)):
            for k in range(8):
                yield data[at - depth : at], (1 << k) | (data[at] >> (8 - k)), data[at] >> (7 - k) & 1

    counts, children = defaultdict(lambda: [0, 0]), defaultdict(set)
    for _, text, learn in rows:
        for context, node, bit in steps(text) if learn else ():
            for start in range(depth + 1):
                counts[context[start:], node][bit] += 1
                if start < depth:
                    children[context[start + 1 :], node].add(context[start:])
    estimate = lambda a, b: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
    total, stop = {}, {}
    for context, node in sorted(counts, key=lambda key: -len(key[0])):
        own = estimate(*counts[context, node])
        below = sum(total[c, node] for c in children[context, node])
        total[context, node] = own if len(context) == depth else np.logaddexp(own, below) - math.log(2)
        stop[context, node] = 1.0 if len(context) == depth else math.exp(own - math.log(2) - total[context, node])

    def chance(context, node, bit, known=0):
        key = context[depth - known :], node
        if key not in counts:
            return 0.5
        own = (counts[key][bit] + 0.5) / (sum(counts[key]) + 1)
        return own if known == depth else stop[key] * own + (1 - stop[key]) * chance(context, node, bit, known + 1)

    words = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), "\n"]
    known = Counter(w for _, text, learn in rows if learn for w in words(text))
    n, different = sum(known.values()), len(known)
    for id, text, learn in rows:
        row, own = found[id], words(text)
        assert (row["learn"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (learn, len(own), sum(w in known for w in own), n)
        assert row["base_score"] == pytest.approx(sum(math.log10((known[w] + 1) / (n + different + 1)) for w in own))
        assert row["score"] == pytest.approx(sum(math.log10(chance(*step)) for step in steps(text)), rel=1e-5)


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitened_vectors(spark, by_copies):
    rng = np.random.default_rng(9)
    vectors = (rng.normal(size=(60, 4)) @ rng.normal(size=(4, 5))).tolist()
    vectors += [vectors[0]] * 30 + [[0.25, 1.0]]  # the last one is short
    bad = [None, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5]
    rows = spark.createDataFrame([(i, v, "own") for i, v in enumerate(vectors + bad)], "vec_id long, embedding array<float>, weight string")
    found = {r["id"]: r for r in whitening.whiten(rows, components=3, by_copies=by_copies).collect()}
    assert sorted(found) == list(range(len(vectors)))
    x = [tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in [*v, 0, 0, 0][:5]) for v in vectors]
    fitted = np.array(x if by_copies else sorted(set(x)))
    n, sums = len(fitted), fitted.sum(0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, axes = values[::-1][:3], axes[:, ::-1][:, :3]
    white = np.array([found[i]["whitened"] for i in range(len(x))])
    expected = (np.array(x) - sums / n) @ axes / np.sqrt(values)
    assert np.abs(np.abs(white) - np.abs(expected)).max() < 1e-6
    assert [found[i]["deviation"] for i in range(len(x))] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for v in x]
    assert found[0]["n"] == n and found[0]["identity_error"] < 1e-9
    assert whitening.whiten(rows.limit(0)).collect() == whitening.whiten(rows.where("vec_id = 3")).collect() == []


def test_deviation_is_missing_beyond_64_bits():
    fit = whitening.Fit(3, np.array([3, 6], object), np.zeros(0), np.zeros((2, 0)), 0.0)
    assert whitening.deviation(fit, np.array([[2.0, 1.0], [1e12, 0.0]])).tolist() == [45, -1]
