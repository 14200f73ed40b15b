"""Find passages of benchmark items in training texts.

Every benchmark item is cut into windows of consecutive words. Each shard of
training texts gets its own full-text index (``fm_index``), in which all windows are
searched at once; their places are located and merged into spans to remove.

Only words that some item has can be part of an occurrence, so a shard's index
holds just the passages made of such words that are long enough for a window. All
other text is passed over once. Shards are groups of whole texts within a task:
nothing is shuffled, and texts of any number and length need bounded memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.llm.fm_index import FmIndex
from tabclass.llm.text_batches import ALPHANUMERIC, release_memory, text_chunks, word_hashes

WINDOW = 10
#: The words of a text, as ``text_batches.ALPHANUMERIC`` has them.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Benchmark text searched in one pass over the training texts.
BLOCK_BYTES = 32 << 20
#: A shard is indexed when it holds so many words.
SHARD_WORDS = 1 << 18


@dataclass
class Phrases:
    """The distinct windows of a block of items, with words as numbers from 1."""

    vocabulary: np.ndarray  # sorted hashes of all words
    windows: np.ndarray  # one window per row, aligned to the right, 0 where shorter
    lengths: np.ndarray
    item_bounds: np.ndarray  # the items of window i are items[item_bounds[i]:item_bounds[i + 1]]
    items: np.ndarray  # numbers of items
    names: list  # their ids


def cut_phrases(item_ids: list, texts: list[str | None], window: int = WINDOW) -> Phrases:
    """Cut items into windows; one of fewer words, but not none, is one window."""
    words, bounds = [], [0]
    for data, offsets in text_chunks(pa.array(texts, pa.string())):
        hashes, own = word_hashes(data, offsets, ALPHANUMERIC)
        words.append(hashes)
        bounds.extend((own[1:] + bounds[-1]).tolist())
    hashes = np.concatenate(words) if words else np.zeros(0, np.uint64)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    rows, owners = [], []
    for item, (start, end) in enumerate(zip(bounds, bounds[1:])):
        size = min(window, end - start)
        for at in range(start, end - size + 1 if size else start):
            row = np.zeros(window, np.int64)
            row[window - size :] = numbers[at : at + size] + 1
            rows.append(row)
            owners.append(item)
    pairs = np.column_stack([np.array(rows).reshape(-1, window), np.array(owners, np.int64)]) if rows else np.zeros((0, window + 1), np.int64)
    pairs = np.unique(pairs, axis=0)
    first = np.flatnonzero(np.concatenate([[True], (pairs[1:, :-1] != pairs[:-1, :-1]).any(axis=1)])) if len(pairs) else np.zeros(0, np.int64)
    windows = pairs[first, :-1]
    return Phrases(vocabulary, windows, (windows > 0).sum(axis=1), np.append(first, len(pairs)), pairs[:, -1], item_ids)


def _numbered(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Each word's number in the vocabulary from 1, or 0."""
    coarse = np.zeros(1 << 16, bool)
    coarse[vocabulary >> np.uint64(48)] = True
    maybe = np.flatnonzero(coarse[words >> np.uint64(48)])
    at = np.minimum(np.searchsorted(vocabulary, words[maybe]), max(len(vocabulary) - 1, 0))
    same = vocabulary[at] == words[maybe] if len(vocabulary) else np.zeros(0, bool)
    numbers = np.zeros(len(words), np.int64)
    numbers[maybe[same]] = at[same] + 1
    return numbers


def find_spans(words: np.ndarray, bounds: np.ndarray, phrases: Phrases) -> tuple[list[list[tuple[int, int]]], list[list]]:
    """For every text of a shard, the merged spans of words to remove and the ids of the items found."""
    texts = len(bounds) - 1
    spans, items = [[] for _ in range(texts)], [[] for _ in range(texts)]
    if len(phrases.windows) == 0 or len(words) == 0:
        return spans, items
    numbers = _numbered(words, phrases.vocabulary)
    # Runs of known words within one text, as [start, end).
    known = np.concatenate([[False], numbers > 0, [False]])
    edge = known[1:] != known[:-1]
    inner = bounds[1:-1]
    cut = inner[known[inner] & known[inner + 1]]
    starts = np.sort(np.concatenate([np.flatnonzero(edge & known[1:]), cut]))
    ends = np.sort(np.concatenate([np.flatnonzero(edge & known[:-1]), cut]))
    starts, ends = starts[starts < ends] if len(starts) != len(ends) else starts, ends
    long_enough = ends - starts >= phrases.lengths.min()
    starts, ends = starts[long_enough], ends[long_enough]
    if len(starts) == 0:
        return spans, items
    # The indexed text: all runs, each followed by a separator.
    sizes = ends - starts + 1
    total = int(sizes.sum())
    source = np.arange(total) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    text = np.where(np.arange(total) == np.repeat(np.cumsum(sizes) - 1, sizes), 0, numbers[np.minimum(source, len(words) - 1)])
    index = FmIndex(text)
    low, high = index.search(phrases.windows, phrases.lengths)
    counts = high - low
    which = np.repeat(np.arange(len(counts)), counts)
    if len(which) == 0:
        return spans, items
    suffixes = np.arange(len(which)) + np.repeat(low - np.cumsum(counts) + counts, counts)
    places = source[index.locate(suffixes)]
    # Merge the windows into spans that end where the next one starts later, or where the text ends.
    order = np.argsort(places, kind="stable")
    places, which = places[order], which[order]
    owner = np.searchsorted(bounds, places, side="right") - 1
    reach = np.maximum.accumulate(places + phrases.lengths[which])
    opens = np.concatenate([[True], (places[1:] > reach[:-1]) | (owner[1:] != owner[:-1])])
    firsts = np.flatnonzero(opens)
    lasts = np.append(firsts[1:], len(places)) - 1
    for first, last in zip(firsts.tolist(), lasts.tolist()):
        text_number = int(owner[first])
        spans[text_number].append((int(places[first] - bounds[text_number]), int(reach[last] - bounds[text_number])))
    found = np.unique(owner * np.int64(len(counts)) + which)
    holders, windows = found // len(counts), found % len(counts)
    for text_number, window in zip(holders.tolist(), windows.tolist()):
        items[text_number].append(window)
    for text_number in np.unique(holders).tolist():
        own = {int(i) for window in items[text_number] for i in phrases.items[phrases.item_bounds[window] : phrases.item_bounds[window + 1]]}
        items[text_number] = sorted({phrases.names[i] for i in own})
    return spans, items


def _shards(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of consecutive whole texts, in shards of about ``SHARD_WORDS``."""
    words, bounds = [], [np.zeros(1, np.int64)]
    for data, offsets in text_chunks(texts):
        hashes, own = word_hashes(data, offsets, ALPHANUMERIC)
        words.append(hashes)
        bounds.append(own[1:] + bounds[-1][-1])
        if bounds[-1][-1] >= SHARD_WORDS:
            yield np.concatenate(words), np.concatenate(bounds)
            words, bounds = [], [np.zeros(1, np.int64)]
    if words:
        yield np.concatenate(words), np.concatenate(bounds)


def _searcher(shared: Broadcast) -> Callable[[Column], Column]:
    """A column function that finds the spans and items of one block of phrases."""
    found = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])

    @F.arrow_udf("n_words long, spans array<struct<start:long,end:long>>, items array<string>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for words, bounds in _shards(texts):
                spans, names = find_spans(words, bounds, shared.value)
                results = [
                    {"n_words": count, "spans": [{"start": a, "end": b} for a, b in own], "items": ids}
                    for count, own, ids in zip(np.diff(bounds).tolist(), spans, names)
                ]
                yield pa.array(results, found)
        texts = results = None
        release_memory()

    return search


def find_contamination(df: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add what each text shares with benchmark items.

    Words are runs of ASCII letters and digits, A-Z lower-cased, and of characters
    beyond ASCII. New columns: ``n_words``; ``spans``, the merged (start, end) word
    ranges inside any occurrence of a window; ``items``, the ids of the items with a
    window in the text, as text in their order. Null texts have no words; items with
    a null id or without words match nothing; repeated items count once. Columns of
    these names are replaced, all others stay.

    The benchmark is searched in blocks of bounded size, one pass over the texts for
    each, all without a shuffle of the texts.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("id IS NOT NULL AND text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        shared = df.sparkSession.sparkContext.broadcast(cut_phrases([row["id"] for row in rows], [row["text"] for row in rows], window))
        df = df.withColumn(f"__found{block}", _searcher(shared)(F.col(text)))
    parts = [F.col(f"__found{block}") for block in range(blocks)]
    return df.withColumns({
        "n_words": parts[0]["n_words"],
        "spans": parts[0]["spans"] if blocks == 1 else merge_spans(F.concat(*(part["spans"] for part in parts))),
        "items": parts[0]["items"] if blocks == 1 else F.array_sort(F.array_distinct(F.concat(*(part["items"] for part in parts)))),
    }).drop(*(f"__found{block}" for block in range(blocks)))


def cut_spans(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Take the spans of words that ``find_contamination`` found out of the texts.

    Each cut goes from the first character of a span's first word to the last of its
    last word. Texts without spans stay as they are, as do all other columns.
    """
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept = []
        for whole, ranges in zip(texts.to_pylist(), spans.to_pylist()):
            words = [match.span() for match in WORD.finditer(whole)]
            begin, parts = 0, []
            for span in ranges:
                parts.append(whole[begin : words[span["start"]][0]])
                begin = words[span["end"] - 1][1]
            kept.append("".join(parts) + whole[begin:])
        return pa.array(kept, pa.string())

    found = F.size(spans) > 0
    # Rows without spans hand over nothing, and keep their own text.
    shortened = cut(F.when(found, F.col(text)).otherwise(""), F.when(found, F.col(spans)).otherwise(F.array().cast("array<struct<start:bigint,end:bigint>>")))
    return df.withColumn(text, F.when(found, shortened).otherwise(F.col(text)))


def merge_spans(spans: Column) -> Column:
    """Overlapping and touching (start, end) ranges of an array column as one each."""
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def add(merged: Column, span: Column) -> Column:
        last = F.get(merged, F.size(merged) - 1)
        joined = F.concat(F.slice(merged, 1, F.greatest(F.size(merged) - 1, F.lit(0))), F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))))
        return F.when((F.size(merged) > 0) & (last["end"] >= span["start"]), joined).otherwise(F.concat(merged, F.array(span)))

    return F.aggregate(F.array_sort(spans), empty, add)
