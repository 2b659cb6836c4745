"""Scoring texts with a language model by context-tree weighting.

The model predicts a text byte by byte, and a byte bit by bit. For each bit there is a tree of contexts: the root knows
only the bits of the byte so far, its children the byte before too, and so on down to ``DEPTH`` bytes. Every node holds
a Krichevsky-Trofimov estimate from the bits seen in its context. Context-tree weighting mixes the estimates of all
depths, each by how well its part of the tree explains the texts learned from; there is nothing to tune.

The trees are tables and grow with the corpus:

1. Texts are dealt into blocks. A block lists its different runs of ``DEPTH`` + 1 bytes and its words, with their counts
   in texts to learn from. Runs that only texts to be scored have are listed with count zero and so get their nodes too.
2. Counts are summed, and each level of the trees is made from the one below by grouping.
3. On the way back down, every node adds its share to the prediction of its parent.
4. Each block gets the values of what it listed, and its texts are scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.llm import scan
from billflow.session import new_run_dir
from billflow.sources.tables import read_table

#: Bytes of context, and bytes of text in a block.
DEPTH, BLOCK_BYTES = 5, 32 << 20
#: Trees are worked on by the last ``TOP`` bytes of their contexts, about ``BUNDLE_BYTES`` of runs at once.
TOP, BUNDLE_BYTES = 3, 4 << 20
#: Stands before and after each text; no UTF-8 text holds this byte.
EDGE = 0xFF
#: The end of a text, counted as a word.
END = -1
#: Logarithms travel as whole numbers of such parts, which take less room than doubles.
UNITS = 1 << 24
_SLOT_BITS = 22


def runs(texts: scan.Texts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of a slice with the ``depth`` bytes before it as one number, A-Z as a-z, and the offsets of the texts.

    Every text also has its end as a last byte. Bytes before its start count as ``EDGE``.
    """
    lengths = np.diff(texts.offsets)
    begins = np.append(0, np.cumsum(lengths + depth + 1))
    padded = np.full(begins[-1] + 8, EDGE, np.uint8)
    at = np.arange(len(texts.data)) + np.repeat(begins[:-1] + depth - texts.offsets[:-1], lengths)
    padded[at] = scan.LOWER[texts.data]
    wide = np.ndarray((begins[-1],), ">u8", padded, strides=(1,)).astype(np.uint64) >> np.uint64(8 * (7 - depth))
    inside = np.ones(begins[-1], bool)
    inside[(begins[1:, None] - depth + np.arange(depth)).ravel()] = False  # the last ones reach into the next text
    return wide[inside].astype(np.int64), np.append(0, np.cumsum(lengths + 1))


def word_keys(texts: scan.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Negative numbers for the words of a slice, ``END`` after those of each text, and the offsets of the texts."""
    words = scan.words(texts, scan.SPACED, scan.LOWER)
    keys = (words.hashes | np.uint64(1 << 63)).view(np.int64)
    return np.insert(keys, words.rows[1:], END), words.rows + np.arange(len(words.rows))


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate([*keys, np.zeros(0, np.int64)]), np.concatenate([*counts, np.zeros(0, np.int64)])
    order = np.argsort(keys, kind="stable")
    keys, total = keys[order], np.append(0, np.cumsum(counts[order]))
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[new], np.diff(total[np.append(new, len(keys))])


def packed(batch: pa.RecordBatch) -> bytes:
    """A batch as a compressed stream, about half as large as Spark's own files and shuffles of the same texts."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(rows: pa.Array) -> Iterator[pa.RecordBatch]:
    for row in rows:
        with pa.ipc.open_stream(row.as_buffer()) as stream:
            yield from stream


def deal(rows: DataFrame) -> DataFrame:
    """(block, texts): rows in packed portions, a block being about ``BLOCK_BYTES`` of neighbours."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 32, 0
        for batch in scan.portions(batches):
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([packed(batch)])], ["block", "texts"])
            size += batch.nbytes
            if size >= BLOCK_BYTES:
                block, size = block + 1, 0

    return rows.mapInArrow(pack, "block long, texts binary")


def list_keys(blocks: DataFrame, depth: int) -> DataFrame:
    """(block, key, times): different runs and words of each block, and their number in texts to learn from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, keys, counts = None, [], []
        for batch in batches:
            for block, texts in zip(batch.column("block").to_pylist(), batch.column("texts")):
                if last is not None and block != last:
                    yield listed(last, keys, counts)
                    keys, counts = [], []
                last = block
                for part in unpacked([texts]):
                    learn = part.column("learn")
                    for taken, column in ((1, part.column("text").filter(learn)), (0, part.column("text").filter(pc.invert(learn)))):
                        for texts in scan.slices(column):
                            for found, _ in (runs(texts, depth), word_keys(texts)):
                                different, times = np.unique(found, return_counts=True)
                                keys.append(different)
                                counts.append(times * taken)
                keys, counts = ([x] for x in summed(keys, counts))
        if last is not None:
            yield listed(last, keys, counts)

    def listed(block: int, keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys[0]), block)), pa.array(keys[0]), pa.array(counts[0])], ["block", "key", "times"])

    return blocks.mapInArrow(count, "block long, key long, times long")


def log_gamma(x, ln):
    """Natural logarithm of the gamma function for x of a half or more, by Stirling's series from x + 8 on.

    ``x`` may be a column or an array, ``ln`` is the logarithm for its kind.
    """
    y, passed = x + 8, x
    for step in range(1, 8):
        passed = passed * (x + step)
    series = 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y)
    return (y - 0.5) * ln(y) - y + 0.5 * math.log(2 * math.pi) + series - ln(passed)


def log_estimate(zeros, ones, ln):
    """Logarithm of the Krichevsky-Trofimov probability of so many zeros and ones in any order."""
    return log_gamma(zeros + 0.5, ln) + log_gamma(ones + 0.5, ln) - log_gamma(zeros + ones + 1.0, ln) - math.log(math.pi)


class Level(NamedTuple):
    """Nodes of one depth, sorted: context and node as one number, counts, weighted logarithm, share of the own estimate."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    total: np.ndarray
    stop: np.ndarray
    below: np.ndarray  # for each node of the next depth (or each bit) its parent's place here

    @property
    def one(self) -> np.ndarray:
        return (self.ones + 0.5) / (self.zeros + self.ones + 1)


def climb(keys: np.ndarray, times: np.ndarray, depth: int, top: int) -> tuple[list[Level], np.ndarray]:
    """Levels ``depth`` to ``top`` of the trees over some runs, and the bits of each run's last byte, first bits first.

    The runs must be all those that share their contexts of ``top`` bytes.
    """
    place = np.arange(8)[:, None]
    bits = (keys >> (7 - place) & 1).ravel()
    nodes = ((keys >> 8 << 8) + (1 << place) + ((keys & 255) >> (8 - place))).ravel()
    nodes, below = np.unique(nodes, return_inverse=True)
    times = np.tile(times, 8)
    zeros, ones = (np.bincount(below, times * (bits == bit), len(nodes)) for bit in (0, 1))
    levels = [Level(nodes, zeros, ones, log_estimate(zeros, ones, np.log), np.ones(len(nodes)), below)]
    for size in reversed(range(top, depth)):
        last = levels[-1]
        nodes, below = np.unique(last.nodes & ((1 << 8 * size + 8) - 1), return_inverse=True)
        zeros, ones, under = (np.bincount(below, x, len(nodes)) for x in (last.zeros, last.ones, last.total))
        own = log_estimate(zeros, ones, np.log)
        total = np.logaddexp(own, under) - math.log(2)
        levels.append(Level(nodes, zeros, ones, total, np.exp(own - math.log(2) - total), below))
    return levels, bits


def byte_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """(key, value): log10 of the probability of a run's last byte after the bytes before it, times ``UNITS``.

    It follows from ``times`` of all runs (key, times) by context-tree weighting. Runs with times 0 have a value, too.
    Contexts that share their last ``TOP`` bytes are worked on together: there are at most 256 to the power of the other
    bytes of a run, however large the corpus. Levels above are grouped and joined as tables.
    """
    spark = counts.sparkSession
    folder = new_run_dir(spark, "context-trees")
    top = min(TOP, depth)

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in scan.bundles(batches, "root", BUNDLE_BYTES):
            level = climb(group.column("key").to_numpy(), group.column("times").to_numpy(), depth, top)[0][-1]
            whole = [level.zeros.astype(np.int64), level.ones.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, (level.nodes, *whole, level.total, level.stop))], ["node", "zeros", "ones", "total", "stop"])

    root = F.shiftright("key", 8).bitwiseAND((1 << 8 * top) - 1).alias("root")
    runs_by_root = counts.select(root, "key", "times")
    lowest = runs_by_root.repartition("root").sortWithinPartitions("root").mapInArrow(up, "node long, zeros long, ones long, total double, stop double")
    levels = [saved(lowest, f"up{top}")]
    for size in reversed(range(top)):
        level = levels[-1].groupBy(F.col("node").bitwiseAND((1 << 8 * size + 8) - 1).alias("node")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("total").alias("below")
        )
        own = level.withColumn("own", log_estimate(F.col("zeros"), F.col("ones"), F.ln))
        # The mean of both explanations, and how much of it is due to the node's own estimate.
        total = F.greatest("own", "below") + F.log1p(F.exp(-F.abs(F.col("own") - F.col("below")))) - math.log(2)
        level = own.withColumn("total", total).withColumn("stop", F.exp(F.col("own") - math.log(2) - F.col("total")))
        levels.append(saved(level.select("node", "zeros", "ones", "total", "stop"), f"up{size}"))

    one = F.col("stop") * (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
    known = levels[-1].select("node", one.alias("one"), (1 - F.col("stop")).alias("left"))
    for size in range(1, top + 1):
        above = known.select(F.col("node").alias("above"), F.col("one").alias("one_above"), "left")
        level = levels[top - size].withColumn("above", F.col("node").bitwiseAND((1 << 8 * size) - 1))
        known = level.join(above, "above").select(
            "node", (F.col("one_above") + F.col("left") * one).alias("one"), (F.col("left") * (1 - F.col("stop"))).alias("left")
        )

    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in scan.bundles(batches, "root", BUNDLE_BYTES):
            given = group.column("times").is_valid()
            own, above = group.filter(given), group.filter(pc.invert(given)).sort_by("key")
            keys = own.column("key").to_numpy()
            levels, bits = climb(keys, own.column("times").to_numpy(), depth, top)
            one, left = above.column("one").to_numpy(), above.column("left").to_numpy()
            for parent, level in zip(levels[:0:-1], levels[-2::-1]):
                one = one[parent.below] + left[parent.below] * level.stop * level.one
                left = left[parent.below] * (1 - level.stop)
            one = one[levels[0].below]
            value = np.log10(np.where(bits == 1, one, 1 - one)).reshape(8, -1).sum(0)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.rint(value * UNITS).astype(np.int64))], ["key", "value"])

    nodes = known.select(F.shiftright("node", 8).alias("root"), F.col("node").alias("key"), "one", "left")
    both = runs_by_root.unionByName(nodes, allowMissingColumns=True)
    return both.repartition("root").sortWithinPartitions("root").mapInArrow(down, "key long, value long")


class Values:
    """Values by key, found through slots; keys that lost their slot to another are searched for."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.slots = np.zeros(1 << _SLOT_BITS, np.int32)
        slot = self._slot(self.keys)
        self.slots[slot] = np.arange(len(keys))
        self.lost = np.flatnonzero(self.slots[slot] != np.arange(len(keys)))

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Values of ``keys``, each of which must be known."""
        if not len(keys):
            return np.zeros(0, np.int64)
        at = self.slots[self._slot(keys)]
        other = np.flatnonzero(self.keys[at] != keys)
        at[other] = self.lost[np.searchsorted(self.keys[self.lost], keys[other])]
        return self.values[at]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each text's values, added up apart from those of other texts."""
    return np.bincount(np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), values, len(offsets) - 1)


def score(documents: DataFrame, learn: Column, id: str = "doc_id", text: str = "text", depth: int = DEPTH) -> DataFrame:
    """(id, learn, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte) of every row.

    The model learns from rows where ``learn`` is true. ``score`` is the log10 probability of the whole text, A-Z in lower
    case, and of its end there; ``bits_per_byte`` is the same as a code length. For comparison, ``base_score`` takes
    each word by itself, by its count plus one, and the end as a last word; ``n_known`` tokens were learned. Null texts
    count as empty, repeated rows each. Words are told apart by hashes of 63 bits. ``depth`` may be 1 to 6.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "scoring")
    rows = documents.select(F.col(id).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    deal(rows).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    list_keys(blocks, depth).write.option("compression", "zstd").parquet(f"{folder}/listed")
    listed = spark.read.parquet(f"{folder}/listed")
    listed.groupBy("key").agg(F.sum("times").alias("times")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    words = counts.where("key < 0")
    tokens, different = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count_if(F.col("times") > 0)).first()
    values = byte_probabilities(counts.where("key >= 0"), depth).unionByName(words.select("key", F.col("times").alias("value")))
    answers = listed.select("block", "key").join(values, "key")

    def add(own: pa.Table, known: pa.Table) -> pa.Table:
        found = Values(known.column("key").to_numpy(), known.column("value").to_numpy())
        out = []
        for part in unpacked(own.column("texts")):
            for texts in scan.slices(part.column("text")):
                keys, words = word_keys(texts)
                times = found.of(keys)
                keys, ends = runs(texts, depth)
                total = sums(found.of(keys), ends) / UNITS
                rows = part.slice(texts.first, len(words) - 1)
                columns = [
                    np.diff(words), sums(times > 0, words).astype(np.int64), sums(np.log10((times + 1) / (tokens + different + 1)), words),
                    total, -total * math.log2(10) / np.diff(ends),
                ]
                out.append(pa.Table.from_arrays([rows.column("id"), rows.column("learn"), *map(pa.array, columns)], names))
        return pa.concat_tables(out)

    names = ["id", "learn", "n_tokens", "n_known", "base_score", "score", "bits_per_byte"]
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        add, f"id {kind}, learn boolean, n_tokens long, n_known long, base_score double, score double, bits_per_byte double"
    )
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, for a model learned from six sevenths of them.

    The seventh whose id has checksum remainder 2 is held out, to measure the model on it.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = score(read_table(spark, tables_dir, "documents"), ~held_out)
    return found.select(
        F.col("id").alias("doc_id"), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )
