"""Exact substring deduplication with a suffix array.

Contexts of an anchor are cut into pieces of eight bytes, counted from the anchor so that equal text is cut
alike. A piece that stands only once is in no repeated window, so the text is split there and what is too short for
a window left out. The suffix array of the rest brings together all places from which enough pieces are equal; there
the whole windows are compared byte by byte, and all but the first are removed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.llm import scan
from billflow.llm.passages import Contexts, by_byte, remove_repeats
from billflow.llm.suffix_groups import suffix_array
from billflow.sources.tables import read_table

WINDOW_BYTES, ANCHOR_BYTES, PIECE = 100, 16, 8


def match(contexts: Contexts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of the contexts that an earlier id, or an earlier place of the same text, has too."""
    lead = contexts.anchor % PIECE
    lengths = np.diff(contexts.rows)
    count = (lengths - lead) // PIECE
    starts, owner = scan.spread(np.zeros(len(count), np.int64), count)
    starts = contexts.rows[:-1][owner] + lead[owner] + starts * PIECE
    _, numbers, times = np.unique(scan.range_hashes(contexts.symbols, starts, starts + PIECE), return_inverse=True, return_counts=True)
    enough = (size - PIECE + 1) // PIECE  # pieces that lie in a window wherever it starts
    begins, lengths = repeated_runs(times[numbers] > 1, owner, enough)
    pieces, run = scan.spread(begins, lengths)
    place = np.arange(len(pieces)) + run  # the number 1 stands between runs, 0 at the end
    text, piece = np.ones(len(pieces) + len(begins) + 1, np.int64), np.full(len(pieces) + len(begins) + 1, -1)
    text[place], text[-1] = numbers[pieces] + 2, 0
    piece[place] = np.where(pieces <= (begins + lengths - enough)[run], pieces, -1)

    order = piece[np.array(suffix_array(text))]
    order = order[order >= 0]
    if not len(order):
        return (np.zeros(0, np.int64),) * 3
    alike = scan.range_hashes(scan.mix(numbers.astype(np.uint64)), order, order + enough)
    new = np.append(True, alike[1:] != alike[:-1])
    group = np.cumsum(new) - 1
    repeated = np.bincount(group)[group] > 1
    order, group = order[repeated], group[repeated]

    shift = np.arange(PIECE)
    begin = (starts[order][:, None] - shift).ravel()
    group, which = np.repeat(group, PIECE), np.repeat(owner[order], PIECE)
    inside = (begin >= contexts.rows[which]) & (begin + size <= contexts.rows[which + 1])
    begin, group, which = begin[inside], group[inside], which[inside]
    window = scan.range_hashes(contexts.symbols, begin, begin + size)
    at = begin - contexts.rows[which]
    id, place = contexts.id[which], contexts.first[which] + at
    order = np.lexsort((place, id, window, group))
    new = np.ones(len(order), bool)
    new[1:] = (window[order][1:] != window[order][:-1]) | (group[order][1:] != group[order][:-1])
    first = order[new][np.cumsum(new) - 1]
    found = np.sort(order[(id[order] != id[first]) | (place[order] != place[first])])
    which, at = which[found], at[found]
    return runs(which, at, size)


def repeated_runs(repeated: np.ndarray, owner: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First piece and length of each run of at least ``least`` neighbouring pieces of a context that all stand elsewhere too."""
    begins = np.flatnonzero(np.append(True, (repeated[1:] != repeated[:-1]) | (owner[1:] != owner[:-1])))
    lengths = np.diff(np.append(begins, len(repeated)))
    long = repeated[begins] & (lengths >= least)
    return begins[long], lengths[long]


def runs(which: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows as spans [start, end), neighbouring ones of a context as one."""
    if not len(which):
        return which, at, at
    order = np.lexsort((at, which))
    which, at = which[order], at[order]
    new = np.flatnonzero(np.append(True, (which[1:] != which[:-1]) | (at[1:] > at[:-1] + 1)))
    return which[new], at[new], at[np.append(new[1:], len(at)) - 1] + size


def remove_repeated_bytes(documents: DataFrame, id: str = "doc_id", text: str = "text", size: int = WINDOW_BYTES) -> DataFrame:
    """(id, n_symbols, n_removed, n_spans, kept): texts without the bytes of ``size``-byte strings that stand earlier.

    Earlier means in a text with a smaller id or further up in the same one; see :func:`passages.remove_repeats`.
    The bytes left may begin or end inside a character.
    """
    return remove_repeats(documents, id, text, by_byte, size, ANCHOR_BYTES, True, match)


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the bytes that repeat an earlier string of 100 bytes, and a digest of the rest."""
    found = remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.col("n_symbols").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
