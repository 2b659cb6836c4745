"""Removing long passages that another document has already, found with suffix automata.

The contexts of an anchor are a small reference shard. They stream through its suffix automaton in order of
document: each is first matched against what smaller ids put there, which gives at every word the length
of the longest match that ends there, and then added itself. Matches of a whole window or more are removed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.llm.passages import Contexts, by_word, remove_repeats
from billflow.sources.tables import read_table

WINDOW_WORDS, ANCHOR_WORDS = 50, 8


class SuffixAutomaton:
    """Smallest automaton that reads every part of the sequences added to it."""

    def __init__(self):
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, sequence: list[int]) -> None:
        steps, link, length = self.steps, self.link, self.length
        last = 0
        for symbol in sequence:
            known = steps[last].get(symbol)
            if known is not None and length[known] == length[last] + 1:
                last = known
                continue
            if known is not None:
                last = self._split(last, symbol, known)
                continue
            state, at = len(steps), last
            steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            while at >= 0 and symbol not in steps[at]:
                steps[at][symbol] = state
                at = link[at]
            if at >= 0:
                known = steps[at][symbol]
                link[state] = known if length[known] == length[at] + 1 else self._split(at, symbol, known)
            last = state

    def _split(self, at: int, symbol: int, known: int) -> int:
        """Give the strings that ``at`` reaches by ``symbol`` a state of their own, apart from longer ones."""
        steps, link, length = self.steps, self.link, self.length
        state = len(steps)
        steps.append(dict(steps[known]))
        length.append(length[at] + 1)
        link.append(link[known])
        link[known] = state
        while at >= 0 and steps[at].get(symbol) == known:
            steps[at][symbol] = state
            at = link[at]
        return state

    def spans(self, sequence: list[int], least: int) -> list[tuple[int, int]]:
        """Maximal [start, end) of ``sequence`` covered by parts of ``least`` or more symbols that the automaton reads."""
        steps, link, length = self.steps, self.link, self.length
        state = size = 0
        out: list[tuple[int, int]] = []
        for end, symbol in enumerate(sequence, 1):
            while state and symbol not in steps[state]:
                state = link[state]
                size = length[state]
            following = steps[state].get(symbol)
            if following is None:
                continue
            state, size = following, size + 1
            if size >= least:
                start = end - size
                while out and out[-1][1] >= start:
                    start = min(start, out.pop()[0])
                out.append((start, end))
        return out


def match(contexts: Contexts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of the contexts that also stand in a context with a smaller id, anchor by anchor."""
    words, rows, found = contexts.symbols.tolist(), contexts.rows.tolist(), []
    grams, ids = contexts.gram.tolist(), contexts.id.tolist()
    automaton, waiting = SuffixAutomaton(), []
    for row, (gram, id) in enumerate(zip(grams, ids)):
        if row and gram != grams[row - 1]:
            automaton, waiting = SuffixAutomaton(), []
        elif row and id != ids[row - 1]:
            for sequence in waiting:
                automaton.add(sequence)
            waiting = []
        sequence = words[rows[row] : rows[row + 1]]
        found += [(row, start, end) for start, end in automaton.spans(sequence, size)]
        waiting.append(sequence)
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def remove_repeated_passages(documents: DataFrame, id: str = "doc_id", text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """(id, n_symbols, n_removed, n_spans, kept): texts without passages of ``size`` words that a smaller id has too.

    The words left are joined by single spaces; see :func:`passages.remove_repeats`.
    """
    return remove_repeats(documents, id, text, by_word, size, ANCHOR_WORDS, False, match, joint=b" ")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words inside passages of 50 words that an earlier document has, and a digest of the rest."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.col("n_symbols").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
