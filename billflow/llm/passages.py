"""Removing passages that stand earlier in the corpus.

Every window of a fixed number of symbols (bytes or words) has an anchor, the gram with the smallest
hash inside it. Equal windows have equal anchors, so it is enough to bring anchors together:

1. Each text sends its anchors, with a hash of the context, the text under all windows of the anchor.
   Repeats within a batch are settled there, so a common line leaves a task once, not once for each text.
2. Anchors meet by hash. Contexts that stand earlier as a whole are settled. First holders of a context
   whose anchor has other contexts too may still share part of one; their text is asked for.
3. A matcher compares the contexts of an anchor: a suffix array for bytes, a suffix automaton for words.
4. Spans are merged for each text and cut out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.llm import scan
from billflow.session import new_run_dir

#: Symbols handed to a matcher at once, unless one anchor alone has more.
MATCH_SYMBOLS = 1 << 20
#: Texts without an id get one from here on, by a hash of the text, so they come after others.
NO_ID, NO_ID_RANGE = 3 << 61, 1 << 61


class Symbols(NamedTuple):
    """Symbols of a slice: hashes, byte ranges, and the first symbol of each text (plus the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def by_byte(texts: scan.Texts) -> Symbols:
    place = np.arange(len(texts.data))
    return Symbols(scan.BYTE_VALUE[texts.data], place, place + 1, texts.offsets)


def by_word(texts: scan.Texts) -> Symbols:
    return Symbols(*scan.words(texts))


class Contexts(NamedTuple):
    """Contexts of some anchors in order of anchor, id and place, as one run of symbol hashes."""

    gram: np.ndarray
    id: np.ndarray
    first: np.ndarray  # place of the first window in its text
    anchor: np.ndarray  # distance of the anchor from there
    symbols: np.ndarray
    rows: np.ndarray  # offsets of the contexts in ``symbols``


#: Given contexts and the window length, finds covered spans: the context's number, start and end in symbols.
Matcher = Callable[[Contexts, int], tuple[np.ndarray, np.ndarray, np.ndarray]]

_ANCHOR = "gram long, context long, id long, first long, last long, anchor long"
_NAMES = ["gram", "context", "id", "first", "last", "anchor"]


def settle(table: np.ndarray, inside: bool) -> np.ndarray:
    """Mark the rows whose context stands earlier: in a smaller id or, if ``inside``, earlier in the same text.

    Rows are in order of gram, context, id and place. Repeated rows of a text are at the same place.
    """
    new = np.append(True, (table[1:, 0] != table[:-1, 0]) | (table[1:, 1] != table[:-1, 1]))
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    earlier = table[:, 2] != table[head, 2]
    return earlier | (table[:, 3] != table[head, 3]) if inside else earlier


def anchor_rows(symbols: Symbols, ids: np.ndarray, size: int, gram: int) -> np.ndarray:
    """Anchors of all windows of a slice as rows of integers, in the order of ``_NAMES``."""
    found = scan.anchors(symbols.hashes, symbols.rows, size, gram)
    context = scan.range_hashes(symbols.hashes, found.first, found.last + size)
    begin = symbols.rows[found.row]
    columns = [found.grams.view(np.int64), context.view(np.int64), ids[found.row], found.first - begin, found.last - begin, found.at - found.first]
    return np.stack(columns, 1)


def remove_repeats(
    documents: DataFrame, id: str, text: str, split: Callable[[scan.Texts], Symbols], size: int, gram: int,
    inside: bool, match: Matcher, joint: bytes = b"",
) -> DataFrame:
    """(id, n_symbols, n_removed, n_spans, kept) of every row, ``kept`` being the bytes left.

    Symbols under a window of ``size`` symbols that stands in a text with a smaller id, or with ``inside`` also
    earlier in the same text, are removed. Repeats are judged on the texts as given. With a ``joint`` the symbols left
    are joined by it, else everything but removed symbols stays. Null and empty texts have no symbols. Ids
    should be unique; repeated rows of the same id and text count as one text. Texts without an id come last, in
    an order of their own.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "passages")
    given, own = F.col(id).cast("long"), F.lit(NO_ID) + F.pmod(F.xxhash64(text), F.lit(NO_ID_RANGE))
    named = documents.select(F.coalesce(given, own).alias("id"), given.alias("given"), F.col(text).alias("text"))
    rows = named.drop("given")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("id").to_numpy(), []
            for texts in scan.slices(batch.column("text")):
                found.append(anchor_rows(split(texts), ids[texts.first :], size, gram))
            table = np.concatenate([*found, np.zeros((0, 6), np.int64)])
            if not len(table):
                continue
            table = table[np.lexsort(table.T[[3, 2, 1, 0]])]
            done = settle(table, inside)
            columns = [pa.array(c) for c in table.T]
            columns[5] = pa.array(table[:, 5], mask=done)  # without an anchor a row is a settled span
            yield pa.RecordBatch.from_arrays(columns, _NAMES)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 6), np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                settled = batch.filter(batch.column("anchor").is_null())
                if len(settled):
                    yield settled
                table = np.stack([c.to_numpy() for c in batch.filter(batch.column("anchor").is_valid()).columns] or [[]] * 6, 1)
                held = np.concatenate([held, table.astype(np.int64)])
            if not len(held):
                continue
            end = len(held) if batch is None else int(np.searchsorted(held[:, 0], held[-1, 0]))
            table, held = held[:end], held[end:]
            if not len(table):
                continue
            done = settle(table, inside)
            new = np.append(True, table[1:, 0] != table[:-1, 0])
            number = np.cumsum(new) - 1
            other = np.append(False, (table[1:, 1] != table[:-1, 1]) & ~new[1:])
            several = np.bincount(number, other)[number] > 0
            keep = done | several
            columns = [pa.array(c) for c in table[keep].T]
            columns[5] = pa.array(table[keep, 5], mask=done[keep])
            yield pa.RecordBatch.from_arrays(columns, _NAMES)

    spread = F.when(F.col("anchor").isNull(), F.xxhash64("id", "first")).otherwise(F.col("gram"))
    (
        rows.mapInArrow(send, _ANCHOR).repartition(spread).sortWithinPartitions("gram", "context", "id", "first")
        .mapInArrow(meet, _ANCHOR).write.parquet(f"{folder}/anchors")
    )
    anchors = spark.read.parquet(f"{folder}/anchors")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in scan.portions(batches):
            asked, ids = batch.column("asked"), batch.column("id").to_numpy()
            for texts in scan.slices(batch.column("text")):
                symbols = split(texts)
                part = asked.slice(texts.first, len(texts.offsets) - 1)
                count = np.asarray(part.value_lengths())
                each = part.flatten()
                begin = np.repeat(symbols.rows[:-1], count)
                first, last, anchor, grams = (each.field(n).to_numpy() for n in ("first", "last", "anchor", "gram"))
                starts, ends = symbols.starts[begin + first], symbols.ends[begin + last + size - 1]
                at, _ = scan.spread(starts, ends - starts)
                content = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(first), [None, pa.py_buffer(np.append(0, np.cumsum(ends - starts))), pa.py_buffer(texts.data[at])]
                )
                columns = [grams, np.repeat(ids[texts.first : texts.first + len(count)], count), first, anchor]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), content.cast(pa.binary())], ["gram", "id", "first", "anchor", "content"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in scan.bundles(batches, "gram", MATCH_SYMBOLS):
            content = group.column("content").cast(pa.large_binary()).combine_chunks()
            content = pa.concat_arrays(content.chunks) if isinstance(content, pa.ChunkedArray) else content
            offsets = np.frombuffer(content.buffers()[1], np.int64)[content.offset : content.offset + len(content) + 1]
            data = np.frombuffer(content.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
            symbols = split(scan.Texts(0, data, offsets - offsets[0]))
            grams, ids, first, anchor = (group.column(n).to_numpy() for n in ("gram", "id", "first", "anchor"))
            which, start, end = match(Contexts(grams, ids, first, anchor, symbols.hashes, symbols.rows), size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[which]), pa.array(first[which] + start), pa.array(first[which] + end)], ["id", "start", "end"]
            )

    asked = anchors.where("anchor is not null").groupBy("id").agg(F.collect_list(F.struct("first", "last", "anchor", "gram")).alias("asked"))
    contexts = rows.join(asked, "id").mapInArrow(fetch, "gram long, id long, first long, anchor long, content binary")
    matched = contexts.repartition("gram").sortWithinPartitions("gram", "id", "first").mapInArrow(compare, "id long, start long, end long")
    settled = anchors.where("anchor is null").select("id", F.col("first").alias("start"), (F.col("last") + size).alias("end"))
    spans = settled.unionByName(matched).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in scan.portions(batches):
            spans = batch.column("spans")
            counts, removed, runs, kept = [], [], [], []
            for texts in scan.slices(batch.column("text")):
                symbols = split(texts)
                part = spans.slice(texts.first, len(texts.offsets) - 1)
                lengths = np.asarray(part.value_lengths().fill_null(0))
                each, begin = part.flatten(), np.repeat(symbols.rows[:-1], lengths)
                depth = np.zeros(len(symbols.hashes) + 1, np.int64)
                np.add.at(depth, begin + each.field("start").to_numpy(), 1)
                np.add.at(depth, begin + each.field("end").to_numpy(), -1)
                gone = np.cumsum(depth)[:-1] > 0
                before = np.append(False, gone[:-1])
                before[symbols.rows[:-1][np.diff(symbols.rows) > 0]] = False
                total, begun = np.append(0, np.cumsum(gone)), np.append(0, np.cumsum(gone & ~before))
                counts.append(np.diff(symbols.rows))
                removed.append(np.diff(total[symbols.rows]))
                runs.append(np.diff(begun[symbols.rows]))
                if joint:
                    left = np.flatnonzero(~gone)
                    data, long = np.append(texts.data, np.frombuffer(joint, np.uint8)), symbols.ends[left] - symbols.starts[left] + 1
                    at, _ = scan.spread(symbols.starts[left], long)
                    at[np.cumsum(long) - 1] = len(texts.data)
                    ends = np.append(0, np.cumsum(long))[np.searchsorted(left, symbols.rows)]
                    joined = data[at].tobytes()
                    kept += [joined[a : max(a, b - 1)] for a, b in zip(ends.tolist(), ends[1:].tolist())]
                else:
                    joined = texts.data[~gone].tobytes()
                    ends = (symbols.rows - total[symbols.rows]).tolist()
                    kept += [joined[a:b] for a, b in zip(ends, ends[1:])]
            if kept:
                numbers = [pa.array(np.concatenate(x).astype(np.int64)) for x in (counts, removed, runs)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("given"), *numbers, pa.array(kept, pa.binary())], ["id", "n_symbols", "n_removed", "n_spans", "kept"]
                )

    return (
        named.join(spans, "id", "left")
        .mapInArrow(cut, "id long, n_symbols long, n_removed long, n_spans long, kept binary")
    )


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None
