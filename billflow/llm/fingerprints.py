"""Document fingerprints from content-defined chunks.

A rolling gear hash looks at the last bytes before each position and cuts where the hash
meets a mask, so a cut depends on nearby text only and an insertion moves no cut further on.
Cutting is normalised: up to the usual chunk length a strict mask applies and beyond it an
easy one, which keeps lengths close together. A fingerprint lists the digest and length of
each chunk; texts that share passages share chunks, wherever the passages lie.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from billflow.llm import scan

#: Chunk lengths in bytes: least, usual and most (a length must fit one byte).
LEAST, USUAL, MOST = 8, 24, 96
#: Bits that must be zero at a cut before and after the usual length.
STRICT, EASY = np.uint32(0x001F << 8), np.uint32(0x0007 << 8)
#: Hexadecimal digits of one chunk in a fingerprint: seven digest bytes and the length.
CHUNK_DIGITS = 16

_GEAR = (scan.BYTE_VALUE >> np.uint64(17)).astype(np.uint32)


def cuts(texts: scan.Texts) -> np.ndarray:
    """Chunk ends of all texts of a slice, in order; every text's end is one."""
    size = len(texts.data)
    gear = _GEAR[texts.data]
    for reach in (1, 2, 4, 8):  # sums the last sixteen bytes of the text, each shifted by its distance
        earlier = gear[:-reach] << np.uint32(reach)
        outside = (texts.offsets[:-1, None] + np.arange(-reach, 0)).ravel()  # would reach into the text before
        earlier[outside[(outside >= 0) & (outside < len(earlier))]] = 0
        gear[reach:] += earlier
    place = np.arange(1, size + 1)

    def following(hit: np.ndarray) -> np.ndarray:
        """For each position the first cut candidate at or after it."""
        at = np.append(np.where(hit, place, 4 * size), 4 * size)
        return np.minimum.accumulate(at[::-1])[::-1]

    strict, easy = following(gear & STRICT == 0), following(gear & EASY == 0)
    start = np.arange(size + 1)
    low, mid = np.minimum(start + LEAST - 1, size), np.minimum(start + USUAL, size)
    after = np.minimum(easy[mid], start + MOST)
    after = np.where(strict[low] <= start + USUAL, strict[low], after)
    step, found = memoryview(np.ascontiguousarray(after)), []
    for begin, end in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
        while begin < end:
            begin = min(step[begin], end)
            found.append(begin)
    return np.array(found, np.int64)


def fingerprints(column: pa.Array) -> list[str]:
    """One fingerprint for each text: its chunks in order, in hexadecimal; empty for an empty or null text."""
    out: list[str] = []
    for texts in scan.slices(column):
        ends = cuts(texts)
        starts = np.append(0, ends)[:-1]
        digests = scan.range_hashes(scan.BYTE_VALUE[texts.data], starts, ends)
        chunks = (digests & ~np.uint64(0xFF)) | (ends - starts).astype(np.uint64)
        digits = chunks.astype(">u8").tobytes().hex()
        at = (np.searchsorted(ends, texts.offsets, "right") * CHUNK_DIGITS).tolist()
        out += [digits[a:b] for a, b in zip(at, at[1:])]
    return out


def add_fingerprints(documents: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """``documents`` plus fingerprints: ``columns`` maps each new column to the text column it describes.

    Equal texts get equal fingerprints. A null or empty text gets an empty one. Existing columns named
    like a new one are replaced. Texts are cut whole; memory holds one batch and its fingerprints.
    """
    rows = documents.drop(*(new for new in columns if new not in columns.values()))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in scan.portions(batches):
            made = [pa.array(fingerprints(batch.column(batch.schema.get_field_index(c))), pa.string()) for c in columns.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, *columns])

    return rows.mapInArrow(add, StructType([*rows.schema.fields, *(StructField(c, StringType()) for c in columns)]))


@F.pandas_udf(DoubleType())
def containment(one: pd.Series, other: pd.Series) -> pd.Series:
    """Share of the first fingerprint's different chunks, weighted by length, that the other has too (0 to 1).

    Two empty fingerprints give 1, an empty one and another 0, a null one null.
    """

    def share(a: str | None, b: str | None) -> float | None:
        if a is None or b is None:
            return None
        if a == b or not a or not b:
            return float(a == b)
        own, others = (set(np.frombuffer(bytes.fromhex(x), ">u8").tolist()) for x in (a, b))
        return sum(c & 0xFF for c in own & others) / sum(c & 0xFF for c in own)

    return pd.Series([share(a, b) for a, b in zip(one, other)], dtype="float64")
