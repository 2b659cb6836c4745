"""Finding benchmark passages in training documents with an FM-index for each shard of documents.

A shard is a run of whole documents inside a task. Its words become numbers; a suffix array
over them gives the Burrows-Wheeler transform, held in a wavelet matrix that counts any word
in any prefix in a few steps. All benchmark phrases are then searched backwards at once, their
occurrences are located through sampled suffix positions, and overlapping hits are merged into
spans to remove. Only the benchmark, of checked size, is sent to the tasks; documents don't move.

Words that can't be part of a phrase are left out of the index: a word stays if it lies in a
sequence of ``gram`` words that some phrase also has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from billflow.llm import scan
from billflow.session import new_run_dir
from billflow.sources.tables import read_table

WINDOW = 10
#: Bytes of documents under one index, and distance of the sampled suffix positions.
SHARD_BYTES, SAMPLING = 2 << 20, 8
#: Bytes of phrase tables sent to the tasks at once, and how many a byte of benchmark text makes (about); a larger
#: benchmark is searched in blocks.
BLOCK_BYTES, TABLE_BYTES = 32 << 20, 13
_GRAM = 3


class Phrases(NamedTuple):
    """Different benchmark phrases of one length and the items they come from."""

    words: np.ndarray  # phrases x length, hashes
    first: np.ndarray  # of each phrase in ``items``, plus the end
    items: np.ndarray


class Index:
    """FM-index over a sequence of numbers from 1; 0 is added as its end."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0)
        order = suffix_array(text)
        self.size = len(text)
        last = text[order - 1]
        self.counts = np.append(0, np.cumsum(np.bincount(text)))
        self.levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (last >> bit) & 1
            zeros = np.append(0, np.cumsum(1 - ones))
            self.levels.append((bit, zeros))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.last = text[order - 1]
        marked = order % SAMPLING == 0
        self.marks = np.append(0, np.cumsum(marked))
        self.samples = order[marked]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs in the first ``end`` places of the transform."""
        low = np.zeros_like(end)
        for bit, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            low = np.where(one, zeros[-1] + low - zeros[low], zeros[low])
            end = np.where(one, zeros[-1] + end - zeros[end], zeros[end])
        return end - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffix array that start with each phrase, as [low, high)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for symbol in phrases.T[::-1]:
            low = self.counts[symbol] + self.rank(symbol, low)
            high = self.counts[symbol] + self.rank(symbol, high)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix array rows: step back until a sampled one is met."""
        found, steps, todo, at = np.zeros(len(rows), np.int64), 0, np.arange(len(rows)), rows
        while len(todo):
            marked = self.marks[at + 1] > self.marks[at]
            found[todo[marked]] = self.samples[self.marks[at[marked]]] + steps
            todo, at = todo[~marked], at[~marked]
            symbol = self.last[at]
            at = self.counts[symbol] + self.rank(symbol, at)
            steps += 1
        return found


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of the suffixes by doubling the compared length; ``text`` ends with its only smallest value."""
    size, reach, rank = len(text), 1, text.astype(np.int64)
    while True:
        key = rank * (max(size, int(rank.max())) + 2)
        key[:-reach] += rank[reach:] + 1
        order = np.argsort(key, kind="stable")
        new = np.append(0, np.cumsum(key[order][1:] != key[order][:-1]))
        rank = np.empty(size, np.int64)
        rank[order] = new
        if new[-1] == size - 1:
            return order
        reach *= 2


def phrases(items: pa.Table, window: int = WINDOW) -> tuple[list[Phrases], np.ndarray]:
    """Windows of ``window`` words of (name, text) rows, and the names in order.

    An item of fewer words is one phrase; an item without words has none.
    """
    names = np.array(sorted(set(items.column(0).to_pylist())), object)
    number = {name: i for i, name in enumerate(names)}
    by_length: dict[int, tuple[list, list]] = {}
    for batch in items.combine_chunks().to_batches():
        ids = batch.column(0).to_pylist()
        for texts in scan.slices(batch.column(1)):
            words = scan.words(texts, scan.ALPHANUMERIC, scan.LOWER)
            for row, (a, b) in enumerate(zip(words.rows, words.rows[1:])):
                size = min(window, int(b - a))
                if size:
                    found, owner = by_length.setdefault(size, ([], []))
                    found.append(np.lib.stride_tricks.sliding_window_view(words.hashes[a:b], size))
                    owner += [number[ids[texts.first + row]]] * len(found[-1])
    out = []
    for found, owner in by_length.values():
        different, which = np.unique(np.concatenate(found), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), owner], 1), axis=0)
        out.append(Phrases(different, np.searchsorted(pairs[:, 0], np.arange(len(different) + 1)), pairs[:, 1]))
    return out, names


class Hits(NamedTuple):
    """Occurrences in a slice: first word, number of words, and the phrase's place in its group."""

    at: np.ndarray
    size: int
    phrase: np.ndarray


def occurrences(words: scan.Words, wanted: list[Phrases]) -> list[Hits]:
    """All places where a phrase lies inside one text of a slice."""
    if not wanted:
        return []
    gram = min([_GRAM, *(group.words.shape[1] for group in wanted)])
    known = np.unique(np.concatenate([scan.windows(row, gram) for group in wanted for row in [joined(group.words)]]))
    starts, text = scan.spread(*scan.window_rows(words.rows, gram))
    hit = starts[np.isin(scan.windows(words.hashes, gram)[starts], known)]
    if not len(hit):
        return []
    kept = np.unique((hit[:, None] + np.arange(gram)).ravel())
    owner = np.searchsorted(words.rows, kept, "right")
    gap = np.append(0, np.cumsum((np.diff(kept) != 1) | (np.diff(owner) != 0)))
    alphabet, numbers = np.unique(words.hashes[kept], return_inverse=True)
    place = np.arange(len(kept)) + gap  # one separator, the number 1, between runs of kept words
    symbols, back = np.ones(place[-1] + 1, np.int64), np.full(place[-1] + 1, -1)
    symbols[place], back[place] = numbers + 2, kept
    index, out = Index(symbols), []
    for group in wanted:
        at = np.minimum(np.searchsorted(alphabet, group.words), len(alphabet) - 1)
        present = np.flatnonzero((alphabet[at] == group.words).all(1))
        low, high = index.search(at[present] + 2)
        rows, which = scan.spread(low, np.maximum(0, high - low))
        out.append(Hits(back[index.locate(rows)], group.words.shape[1], present[which]))
    return out


def joined(phrases: np.ndarray) -> np.ndarray:
    """Phrases one after another with random words between them, so no sequence crosses from one to the next."""
    gaps = scan.mix(np.arange(len(phrases) * _GRAM, dtype=np.uint64).reshape(len(phrases), _GRAM) + np.uint64(1))
    return np.concatenate([phrases, gaps], axis=1).ravel()


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching [start, end) spans as one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


_ADDED = StructType(
    [
        StructField("n_words", LongType()),
        StructField("hit_spans", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))),
        StructField("hit_items", ArrayType(StringType())),
    ]
)


def find_passages(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """``documents`` plus ``n_words``, ``hit_spans`` and ``hit_items`` (columns of these names are replaced).

    Spans are word numbers [start, end) covered by any phrase of the benchmark, merged; items are those
    with a phrase in the text, sorted as strings. Letters A-Z match in either case. Null and empty texts
    have no words and no hits; null items or item texts are not searched. Repeated items count once.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("name"), F.col(item_text).alias("words")).dropna()
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = max(1, -(-size * TABLE_BYTES // BLOCK_BYTES))
    rows = documents.drop(*_ADDED.names)
    schema = StructType([*rows.schema.fields, *_ADDED.fields])
    kinds = [to_arrow_type(f.dataType) for f in _ADDED.fields]

    def search(wanted: list[Phrases], names: np.ndarray, again: bool):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in scan.portions(batches):
                given = batch.columns[: len(batch.columns) - again * len(kinds)]
                count = np.zeros(len(batch), np.int64)
                spans: list[list] = [[] for _ in count]
                items: list[set] = [set() for _ in count]
                if again:
                    spans = [[(s["start"], s["end"]) for s in x] for x in batch.column("hit_spans").to_pylist()]
                    items = [set(x) for x in batch.column("hit_items").to_pylist()]
                for texts in scan.slices(batch.column(text), SHARD_BYTES):
                    words = scan.words(texts, scan.ALPHANUMERIC, scan.LOWER)
                    count[texts.first : texts.first + len(words.rows) - 1] = np.diff(words.rows)
                    for group, hits in zip(wanted, occurrences(words, wanted)):
                        rows = np.searchsorted(words.rows, hits.at, "right") - 1
                        for row, at, phrase in zip(rows.tolist(), (hits.at - words.rows[rows]).tolist(), hits.phrase.tolist()):
                            spans[texts.first + row].append((at, at + hits.size))
                            items[texts.first + row].update(names[group.items[group.first[phrase] : group.first[phrase + 1]]])
                found = [count, [[{"start": a, "end": b} for a, b in merged(x)] for x in spans], [sorted(x) for x in items]]
                yield pa.RecordBatch.from_arrays([*given, *(pa.array(x, k) for x, k in zip(found, kinds))], schema.names)

        return add

    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("name"), F.lit(blocks)) == block).toArrow()
        wanted, names = phrases(part, window)
        rows = rows.mapInArrow(search(wanted, names, block > 0), schema)
        if block < blocks - 1:  # search this block now, so that its tables needn't be kept beside the next one's
            folder = new_run_dir(documents.sparkSession, "benchmark-blocks")
            rows.write.parquet(folder)
            rows = documents.sparkSession.read.parquet(folder)
    return rows


def cut_passages(found: DataFrame, text: str = "text") -> DataFrame:
    """Take the words of ``hit_spans`` out of the texts, with what stands between them.

    Texts without hits stay as they are, null ones too.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in scan.portions(batches):
            at = batch.schema.get_field_index(text)
            texts = batch.column(at).to_pylist()
            for row, spans in enumerate(batch.column("hit_spans").to_pylist()):
                if spans:
                    content = texts[row].encode()
                    words = scan.words(next(scan.slices(pa.array([texts[row]]))), scan.ALPHANUMERIC, scan.LOWER)
                    kept, begin = [], 0
                    for span in spans:
                        kept.append(content[begin : words.starts[span["start"]]])
                        begin = words.ends[span["end"] - 1]
                    texts[row] = b"".join([*kept, content[begin:]]).decode()
            yield batch.set_column(at, text, pa.array(texts, batch.schema.field(at).type))

    return found.mapInArrow(cut, found.schema)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its words, those inside benchmark passages, and the benchmark items found."""
    found = find_passages(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark")
    )
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
