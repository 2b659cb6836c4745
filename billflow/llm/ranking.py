"""Ranked lexical search with hashed max-sketches.

A document's *impact* for a term says how much the term counts there, from its frequency and the document's
length. All impacts of a document fold into a short vector: each term has a coordinate by its hash, and a
coordinate keeps the largest impact that falls on it. So the vector never understates a term:

1. One pass over the documents counts them, their terms, and the documents that hold each query term.
2. A second pass makes the sketches of some thousand documents at a time. Looking up a query's terms there and
   adding them up by weight gives an upper bound of every document's score, for all queries in turn.
3. For each query documents are scored exactly in descending order of their bounds, until the next bound is below
   the worst score that a task keeps. The best of all tasks are ranked.

Documents are not shuffled: a task hands on only its best few for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billflow.llm import scan
from billflow.sources.tables import read_table

#: Coordinates of a sketch, and documents and bytes of text sketched at once.
COORDINATES, SKETCHED, SKETCHED_BYTES = 4096, 1024, 2 << 20
#: Bytes of query text sent to the tasks at once; more queries are searched in blocks.
BLOCK_BYTES = 4 << 20
#: Documents scored exactly in the first step of a query; each further step takes twice as many.
FIRST_SCORED = 16
_NO_ID = np.iinfo(np.int64).max


class Terms(NamedTuple):
    """Different terms of each document of a slice: document, hash, frequency; and all terms of a document."""

    row: np.ndarray
    hash: np.ndarray
    count: np.ndarray
    length: np.ndarray


def terms(texts: scan.Texts) -> Terms:
    words = scan.words(texts, scan.ALPHANUMERIC, scan.LOWER)
    length = np.diff(words.rows)
    row = np.repeat(np.arange(len(length)), length)
    order = np.lexsort((words.hashes, row))
    row, hashes = row[order], words.hashes[order]
    new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[: len(row)])
    return Terms(row[new], hashes[new], np.diff(np.append(new, len(row))), length)


class Queries(NamedTuple):
    """Different terms of some queries; ``of[i]`` holds the places of query ``i``'s terms in ``vocabulary``."""

    names: pa.Array
    vocabulary: np.ndarray
    of: list[np.ndarray]


def queries(items: pa.Table) -> Queries:
    """Queries of (name, text) rows; rows of the same name are one query."""
    items = items.combine_chunks()
    encoded = pc.dictionary_encode(items.column(0), null_encoding="encode").combine_chunks()
    encoded = encoded.chunk(0) if isinstance(encoded, pa.ChunkedArray) else encoded
    number = encoded.indices.to_numpy()
    found, row = [np.zeros(0, np.uint64)], 0
    owner = [np.zeros(0, np.int64)]
    for chunk in items.column(1).chunks:
        for texts in scan.slices(chunk):
            each = terms(texts)
            found.append(each.hash)
            owner.append(number[row + texts.first + each.row])
        row += len(chunk)
    vocabulary, which = np.unique(np.concatenate(found), return_inverse=True)
    owner = np.concatenate(owner)
    return Queries(encoded.dictionary, vocabulary, [np.unique(which[owner == i]) for i in range(len(encoded.dictionary))])


def place_in(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of ``hashes`` in the sorted ``vocabulary``, -1 for those that it lacks."""
    if not len(vocabulary):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, -1)


class Corpus(NamedTuple):
    """Documents with a term, all terms of all documents, and the documents that hold each query term."""

    documents: int
    length: int
    holders: np.ndarray


def count_terms(rows: DataFrame, vocabulary: np.ndarray) -> Corpus:
    """Statistics of all rows (id, text); every task sends one row for each query term that it met."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in scan.portions(batches):
            for texts in scan.slices(batch.column("text")):
                found = terms(texts)
                at = place_in(vocabulary, found.hash)
                total[:-2] += np.bincount(at[at >= 0], minlength=len(vocabulary))
                total[-2:] += [np.count_nonzero(found.length), found.length.sum()]
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["term", "times"])

    total = np.zeros(len(vocabulary) + 2, np.int64)
    for term, times in rows.mapInArrow(count, "term long, times long").groupBy("term").agg(F.sum("times")).collect():
        total[term] = times
    return Corpus(int(total[-2]), int(total[-1]), total[:-2])


def impacts(found: Terms, corpus: Corpus) -> np.ndarray:
    """Impact of each term in its document: rises with its frequency to a limit, the slower the longer the document."""
    slowness = [10 + 90 * n * corpus.documents // max(1, corpus.length) for n in found.length.tolist()]
    return 1_000_000_000 * found.count // (1000 * found.count + 8 * np.array(slowness, np.int64)[found.row])


def sketch(found: Terms, impact: np.ndarray) -> np.ndarray:
    """Coordinates x documents: the largest impact of a document's terms on each coordinate (exact in 32 bits)."""
    out = np.zeros((COORDINATES, len(found.length)), np.float32)
    np.maximum.at(out, (coordinate(found.hash), found.row), impact.astype(np.float32))
    return out


def coordinate(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(20)).astype(np.int64) % COORDINATES


def _keys(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return scan.mix(hashes + row.astype(np.uint64))


class Best:
    """The best documents found so far for one query: highest score first, then smallest id."""

    def __init__(self, limit: int):
        self.limit, self.scores, self.ids = limit, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A document needs this score to get in."""
        return int(self.scores[-1]) if len(self.scores) == self.limit else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.limit]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]


def search_slice(found: Terms, impact: np.ndarray, ids: np.ndarray, wanted: Queries, weights: np.ndarray, best: list[Best]) -> int:
    """Bring ``best`` up to date with the documents of a slice; returns how many scores were worked out exactly."""
    if not len(found.row):
        return 0
    sketched, at = sketch(found, impact), coordinate(wanted.vocabulary)
    keys = _keys(found.row, found.hash)
    order = np.argsort(keys)
    keys, impact = keys[order], impact[order]
    scored = 0
    for own, top in zip(wanted.of, best):
        if not len(own):
            continue
        bounds = weights[own].astype(np.float64) @ sketched[at[own]]
        left = np.flatnonzero(bounds >= top.least)
        left = left[np.argsort(-bounds[left], kind="stable")]
        step = FIRST_SCORED
        while len(left) and bounds[left[0]] >= top.least:
            rows, left = left[:step], left[step:]
            rows = rows[bounds[rows] >= top.least]
            wanted_keys = _keys(rows[:, None], wanted.vocabulary[own][None, :])
            place = np.minimum(np.searchsorted(keys, wanted_keys), len(keys) - 1)
            scores = np.where(keys[place] == wanted_keys, impact[place], 0) @ weights[own]
            top.add(scores, ids[rows])
            scored, step = scored + len(rows), step * 2
    return scored


def search(
    documents: DataFrame, items: DataFrame, limit: int = 10, id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """(item, rank, id, score): for each row of ``items`` its ``limit`` best documents, fewer if fewer share a term.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in either case. Equal scores are ranked by id,
    missing ids last. Null and empty texts have no terms and are never found; a query without terms finds nothing. Rows of
    ``items`` with the same name, also a missing one, are one query. Repeated documents are ranked each.
    Ids of documents must be whole numbers.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    asked = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    kind = asked.schema["item"].dataType.simpleString()
    schema, best_first = f"item {kind}, id long, score long", Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    out = spark.createDataFrame([], f"item {kind}, rank int, id long, score long")
    for block in range(blocks):
        wanted = queries(asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow())
        if not len(wanted.vocabulary):
            continue
        corpus = count_terms(rows, wanted.vocabulary)
        found = rows.mapInArrow(_searcher(wanted, corpus, limit), schema)
        ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= limit)
        out = out.unionByName(ranked)
    return out


def _searcher(wanted: Queries, corpus: Corpus, limit: int):
    weights = np.array([math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * n + 1))) for n in corpus.holders.tolist()], np.int64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(limit) for _ in wanted.of]
        for batch in scan.portions(batches):
            for begin in range(0, len(batch), SKETCHED):
                part = batch.slice(begin, SKETCHED)
                ids = pc.fill_null(part.column("id"), _NO_ID).to_numpy()
                for texts in scan.slices(part.column("text"), SKETCHED_BYTES):
                    found = terms(texts)
                    search_slice(found, impacts(found, corpus), ids[texts.first :], wanted, weights, best)
        number = np.repeat(np.arange(len(best)), [len(x.ids) for x in best])
        ids, scores = (np.concatenate([getattr(x, name) for x in best]) for name in ("ids", "scores"))
        yield pa.RecordBatch.from_arrays(
            [wanted.names.take(pa.array(number)), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], ["item", "id", "score"]
        )

    return find


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that are lexically closest to each benchmark item."""
    found = search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
