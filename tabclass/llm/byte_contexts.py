"""Variable-order byte context models with frozen statistics.

Bytes are folded to 64 symbols (letters without case, digits, punctuation, the
parts of longer UTF-8 characters), so every table over runs of symbols has a size
known in advance. Counts of runs of four symbols are gathered over all texts by
Spark: every task counts its own texts first, the shuffle adds the counts up.

A model predicts each symbol from up to three symbols before it by partial
matching: a symbol seen after the longest context gets its share of that
context's counts; any other pays the context's escape probability and is looked
up one symbol of context shorter, down to a uniform choice among all symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.llm.text_batches import release_memory, text_chunks

SYMBOLS = 64
ORDER = 3
MAX_CLASSES = 256


def _folding() -> np.ndarray:
    table = np.zeros(256, np.uint32)
    table[33:127] = 27  # punctuation and digits
    table[65:91] = np.arange(1, 27)
    table[97:123] = np.arange(1, 27)
    table[128:192] = 32 + np.arange(64) % 32  # second and later bytes, without the case of accented letters
    table[192:196] = 28
    table[196:208] = 29
    table[208:224] = 30
    table[224:256] = 31
    return table


FOLDING = _folding()


def context_codes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte, its symbol and the three before it in the same text, as one 24-bit number."""
    symbols = FOLDING[data]
    codes = symbols.copy()
    starts = offsets[:-1]
    for back in range(1, ORDER + 1):
        earlier = np.zeros_like(symbols)
        earlier[back:] = symbols[:-back]
        for step in range(back):
            at = starts + step
            earlier[at[at < len(earlier)]] = 0
        codes |= earlier << np.uint32(6 * back)
    return codes


def count_contexts(df: DataFrame, text: Column, class_index: Column) -> DataFrame:
    """Count runs of four symbols per class over all texts: (code, count).

    ``code`` holds the class (0 to 255) above the 24 bits of the run. Rows with a
    null class are left out; a null text has no runs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for batch in batches:
            classes = batch.column(1).to_numpy(zero_copy_only=False).astype(np.uint32)
            first = 0
            for data, offsets in text_chunks(batch.column(0)):
                own = classes[first : first + len(offsets) - 1]
                first += len(offsets) - 1
                codes = context_codes(data, offsets) | np.repeat(own << np.uint32(24), np.diff(offsets))
                codes.sort()
                edges = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.zeros(0, np.int64)
                found, counts = codes[edges], np.diff(np.append(edges, len(codes)))
                merged, where = np.unique(np.concatenate([known, found]), return_inverse=True)
                sums = np.zeros(len(merged), np.int64)
                np.add.at(sums, where, np.concatenate([totals, counts]))
                known, totals = merged, sums
        yield pa.RecordBatch.from_arrays([pa.array(known.astype(np.int64)), pa.array(totals)], names=["code", "count"])
        batch = None
        release_memory()

    rows = df.select(text.alias("text"), class_index.cast("int").alias("class")).where("class IS NOT NULL AND text IS NOT NULL")
    return rows.mapInArrow(count, "code long, count long").groupBy("code").agg(F.sum("count").alias("count"))


class ContextModel:
    """Code lengths in bits of every symbol in its context, for several classes at once."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, classes: int):
        """``codes`` and ``counts`` as ``count_contexts`` gives them."""
        if classes > MAX_CLASSES:
            raise ValueError(f"at most {MAX_CLASSES} classes, not {classes}")
        runs = codes & 0xFFFFFF
        self.runs = np.unique(runs)
        self.classes = classes
        self.costs = np.zeros((classes, len(self.runs)), np.float32)
        self.shorter = np.zeros((classes, SYMBOLS**ORDER), np.float32)  # code length with two symbols of context
        self.escapes = np.zeros((classes, SYMBOLS**ORDER), np.float32)  # of the contexts of three symbols
        for own in range(classes):
            chosen = (codes >> 24) == own
            seen, times = runs[chosen], counts[chosen].astype(np.float64)
            lower = np.full(SYMBOLS, np.log2(SYMBOLS))
            for length in range(1, ORDER + 1):
                size = SYMBOLS**length
                totals = np.bincount(seen & (size - 1), times, size).reshape(-1, SYMBOLS)
                lower = self._one_longer(totals, lower)
            self.shorter[own] = lower
            contexts = seen >> 6
            total = np.bincount(contexts, times, SYMBOLS**ORDER)
            kinds = np.bincount(contexts, minlength=SYMBOLS**ORDER)
            self.escapes[own] = np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1))
            cost = self.escapes[own, self.runs >> 6] + lower[self.runs & (SYMBOLS**ORDER - 1)]
            at = np.searchsorted(self.runs, seen)
            cost[at] = np.log2((total + kinds)[contexts] / times)
            self.costs[own] = cost
        self._rows: np.ndarray | None = None
        self._blocks: np.ndarray | None = None

    @staticmethod
    def _one_longer(totals: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Code lengths for contexts one symbol longer, flat by run; ``lower`` is flat by the shorter run."""
        total = totals.sum(axis=1, keepdims=True)
        kinds = (totals > 0).sum(axis=1, keepdims=True)
        escape = np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1))
        fallback = np.tile(lower, totals.size // lower.size).reshape(totals.shape)
        seen = np.log2(np.maximum(total + kinds, 1)) - np.log2(np.maximum(totals, 1e-9))
        return np.where(totals > 0, seen, escape + fallback).ravel()

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_rows": None, "_blocks": None}

    def bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length of each text of a chunk under each class, in bits."""
        if self._rows is None:
            # One block of places for each context that was seen, and a first one for all others.
            contexts = np.unique(self.runs >> 6)
            self._blocks = np.zeros(SYMBOLS**ORDER, np.int32)
            self._blocks[contexts] = np.arange(1, len(contexts) + 1) * SYMBOLS
            self._rows = np.full((len(contexts) + 1) * SYMBOLS, -1, np.int32)
            self._rows[self._blocks[self.runs >> 6] + (self.runs & 63)] = np.arange(len(self.runs), dtype=np.int32)
        out = np.zeros((len(offsets) - 1, self.classes))
        if len(data) == 0:
            return out
        codes = context_codes(data, offsets)
        rows = self._rows[self._blocks[codes >> 6] + (codes & 63)]
        new = np.flatnonzero(rows < 0)
        filled = np.flatnonzero(np.diff(offsets))
        for own in range(self.classes):
            lengths = self.costs[own][rows] if len(self.runs) else np.zeros(len(codes), np.float32)
            lengths[new] = self.escapes[own, codes[new] >> 6] + self.shorter[own, codes[new] & (SYMBOLS**ORDER - 1)]
            out[filled, own] = np.add.reduceat(lengths.astype(np.float64), offsets[filled])
        return out
