"""Score texts by cross-entropy difference between a target and the whole corpus.

Two language models predict every word, and the end of a text, from the word before.
One is counted from the target texts (for instance those marked as good), the other from
all texts; both share one vocabulary. A text's score is the mean difference of their
losses: above 0, it reads more like the target than like the corpus at large. A text that
was counted itself is scored without its own counts. Otherwise its rare words would only
tell whether it was a target.

With V words, the chance of w after v is (count(v w) + a) / (count(v) + a V). Its
logarithm is a sum of one term for the pair and one for the word before, so texts can be
scored from counts that never meet:

1. The most common words and pairs are counted exactly and sent to every task, which adds
   up their terms. Their number is bounded.
2. All others are sent once, in blocks, to the task that counts their part of the
   vocabulary. It returns one sum per text. A pair that no other text holds adds nothing.

What is counted grows with the corpus; no task ever holds more than one part of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabclass.llm.text_batches import ALPHANUMERIC, mix, multipliers, release_memory, slices, text_chunks, word_hashes
from tabclass.sources.workspace import fresh_dir

#: What is added to the count of every pair, so that unseen ones have a chance.
SMOOTHING = 0.01
#: Words and pairs counted in every task. With more or fewer, results are equal.
COMMON_GRAMS = 1 << 18
#: Words and pairs in one block of the rest, and texts whose own sums one task passes on.
BLOCK_GRAMS, BLOCK_TEXTS = 1 << 21, 1 << 13
#: Bytes of text in which pairs are first searched for common ones.
SEARCHED_BYTES = 1 << 20
#: Stand for the beginning of a text as the word before, and for its end as the next one.
BEGINNING, END = np.uint64(1), np.uint64(2)
#: What a block says of each gram: the text that holds it (counted from the block's ``id``),
#: how often, and whether that text is counted in the background (1) or in both models (2).
BLOCK_LISTS = [("grams", T.LongType(), pa.int64()), ("places", T.ShortType(), pa.int16()), ("n", T.IntegerType(), pa.int32()), ("marks", T.ByteType(), pa.int8())]


def text_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every word before and every pair of a chunk as hashes, and the place of its text.

    Pairs are odd, words before are even. A text of n words has n + 1 of each; one
    without words has none.
    """
    words, bounds = word_hashes(data, offsets, ALPHANUMERIC)
    counts = np.diff(bounds)
    filled = counts > 0
    before = np.insert(words, bounds[:-1][filled], BEGINNING)
    after = np.insert(words, bounds[1:][filled], END)
    first, second = multipliers(2)[:2]
    pairs = mix(before * first + after * second) | np.uint64(1)
    places = np.repeat(np.arange(len(counts)), np.where(filled, counts + 1, 0))
    return np.concatenate([mix(before) & ~np.uint64(1), pairs]).view(np.int64), np.concatenate([places, places])


@dataclass(frozen=True)
class Models:
    """Both models: exact counts of common words and pairs, and what all terms depend on."""

    grams: np.ndarray
    target: np.ndarray
    background: np.ndarray
    vocabulary: int
    target_share: float

    def terms(self, grams: np.ndarray, counts: np.ndarray, share: float) -> np.ndarray:
        """What words before and pairs with these counts add to a loss, beyond that of unseen ones."""
        added = SMOOTHING * share * np.where(grams & 1, 1, self.vocabulary)
        return np.where(grams & 1, -1, 1) * np.log2(1 + counts / added)

    def losses(self, grams: np.ndarray, n: np.ndarray, target: np.ndarray, background: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return n * self.terms(grams, target, self.target_share), n * self.terms(grams, background, 1.0)


def _common_grams(counted: DataFrame) -> tuple[np.ndarray, int]:
    """The most common words before and pairs, sorted, and how many different words there are."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(0), SEARCHED_BYTES):
                found, n = np.unique(text_grams(*chunk)[0], return_counts=True)
                kept = (found & 1 == 0) | (n > 2)
                yield pa.RecordBatch.from_arrays([pa.array(found[kept]), pa.array(n[kept])], names=["gram", "n"])
        batch = chunk = found = n = None
        release_memory()

    spark = counted.sparkSession
    path = fresh_dir(spark, "common-grams")
    counted.select("text").mapInArrow(search, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).write.parquet(path)
    found = spark.read.parquet(path)
    common = found.orderBy(F.desc("n"), "gram").limit(COMMON_GRAMS).select("gram").toArrow()
    return np.sort(common["gram"].to_numpy()), found.where("gram & 1 = 0").count()


def _count_common(counted: DataFrame, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often the target and all texts hold each common gram, followed by how many others they hold."""
    shared = counted.sparkSession.sparkContext.broadcast(common)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        totals = np.zeros((2, len(common) + 1), np.int64)
        for batch in batches:
            marked, first = batch.column(1).to_numpy(zero_copy_only=False), 0
            for data, offsets in text_chunks(batch.column(0)):
                grams, places = text_grams(data, offsets)
                at = find(common, grams)
                totals[0] += np.bincount(at[marked[places + first]], minlength=len(common) + 1)
                totals[1] += np.bincount(at, minlength=len(common) + 1)
                first += len(offsets) - 1
        held = np.flatnonzero(totals[1])
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[0][held]), pa.array(totals[1][held])], names=["at", "target", "background"])
        batch = data = grams = places = at = None
        release_memory()

    counts = counted.select("text", "is_target").mapInArrow(count, "at long, target long, background long")
    rows = counts.groupBy("at").agg(F.sum("target").alias("target"), F.sum("background").alias("background")).toArrow()
    shared.destroy()
    totals = np.zeros((2, len(common) + 1), np.int64)
    at = rows["at"].to_numpy()
    totals[0][at], totals[1][at] = rows["target"].to_numpy(), rows["background"].to_numpy()
    return totals[0], totals[1]


def find(common: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Places of grams among the common ones; the number of common ones for all others."""
    if len(common) == 0:
        return np.zeros(len(grams), np.int64)
    at = np.minimum(np.searchsorted(common, grams), len(common) - 1)
    return np.where(common[at] == grams, at, len(common))


def _own_counts(grams: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct grams of each text, their places and how often the text holds them."""
    order = np.lexsort((grams, places))
    grams, places = grams[order], places[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (places[1:] != places[:-1])
    starts = np.flatnonzero(new)
    return grams[starts], places[starts], np.diff(np.append(starts, len(grams)))


def _score_block(table: pa.Table, models: Models) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count one part of the vocabulary: (text id, target loss, background loss) for texts that share some of it."""
    grams, places, n, marks = (table[name].combine_chunks().flatten().to_numpy() for name, _, _ in BLOCK_LISTS)
    ids = np.repeat(table["id"].to_numpy(), pc.list_value_length(table["grams"]).to_numpy()) + places
    own_target, own_background = np.where(marks == 2, n, 0), np.where(marks > 0, n, 0)
    found, where = np.unique(grams, return_inverse=True)
    target = np.bincount(where, own_target, len(found))[where] - own_target
    background = np.bincount(where, own_background, len(found))[where] - own_background
    shared = background > 0
    losses = models.losses(grams[shared], n[shared], target[shared], background[shared])
    texts, where = np.unique(ids[shared], return_inverse=True)
    return texts, *(np.bincount(where, loss, len(texts)) for loss in losses)


def score_texts(
    df: DataFrame, is_target: Column, keys: list[str], text: str = "text", is_counted: Column | None = None
) -> DataFrame:
    """For every row (``keys``, target_bits, background_bits, lm_score), in bits per word.

    Texts are counted and scored together; those for which ``is_counted`` isn't true are
    only scored. ``lm_score`` is background minus target. All three are null for null
    texts and texts without a word. A word is a run of letters and digits, A-Z
    lower-cased. Without a target text, the target model takes all words as equally
    likely. Null marks count as false; rows may share their keys.
    """
    spark = df.sparkSession
    marks = F.lit(True) if is_counted is None else F.coalesce(is_counted, F.lit(False))
    rows = df.select(F.struct(*keys).alias("keys"), F.col(text).alias("text"), (marks & F.coalesce(is_target, F.lit(False))).alias("is_target"), marks.alias("is_counted"))
    counted = rows.where("is_counted")
    common, vocabulary = _common_grams(counted)
    target, background = _count_common(counted, common)
    share = float(target.sum() / max(background.sum(), 1)) or 1.0
    shared = spark.sparkContext.broadcast(Models(common, target[:-1], background[:-1], max(vocabulary, 1), share))
    blocks = 1 + int(background[-1]) // BLOCK_GRAMS
    passed = 1 + df.count() // BLOCK_TEXTS

    key_type = rows.schema["keys"].dataType
    sums = [T.StructField("id", T.LongType()), T.StructField("keys", key_type), T.StructField("words", T.LongType()),
            T.StructField("target", T.DoubleType()), T.StructField("background", T.DoubleType())]
    lists = [T.StructField(name, T.ArrayType(kind)) for name, kind, _ in BLOCK_LISTS]
    columns = ["block", *(field.name for field in sums + lists)]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's sums over common grams, and blocks of all other grams."""
        models = shared.value
        for batch in batches:
            for part in slices([batch]):
                ids = part["id"].to_numpy()
                marks = [part[name].to_numpy(zero_copy_only=False) for name in ("is_target", "is_counted")]
                totals, rest, first = np.zeros((3, len(part))), [], 0
                for data, offsets in text_chunks(part["text"]):
                    grams, places, n = _own_counts(*text_grams(data, offsets))
                    places = places + first
                    first += len(offsets) - 1
                    own = [np.where(mark[places], n, 0) for mark in marks]
                    at = find(models.grams, grams)
                    known = at < len(models.grams)
                    others = [counts[at[known]] - mine[known] for counts, mine in zip((models.target, models.background), own)]
                    losses = models.losses(grams[known], n[known], *others)
                    for row, values in enumerate([n * (grams & 1), *losses]):
                        totals[row] += np.bincount(places if row == 0 else places[known], values, len(part))
                    counted_in = marks[0].astype(np.int8) + marks[1]
                    rest.append([values[~known] for values in (grams, places, n, counted_in[places])])
                yield own_sums(part, ids, totals)
                if rest:
                    yield in_blocks([np.concatenate(values) for values in zip(*rest)], ids[0], part["keys"].type)
        batch = part = rest = None
        release_memory()

    def own_sums(part: pa.RecordBatch, ids: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
        values = [pa.array(-1 - ids % passed), part["id"], part["keys"], pa.array(totals[0].astype(np.int64)), pa.array(totals[1]), pa.array(totals[2])]
        return pa.RecordBatch.from_arrays(values + [pa.nulls(len(ids), pa.list_(kind)) for _, _, kind in BLOCK_LISTS], names=columns)

    def in_blocks(rest: list[np.ndarray], first: int, keys: pa.DataType) -> pa.RecordBatch:
        block = ((rest[0].view(np.uint64) >> np.uint64(1)) % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        held, starts = np.unique(block[order], return_index=True)
        offsets = pa.array(np.append(starts, len(block)), pa.int32())
        empty = [pa.nulls(len(held), kind) for kind in (keys, pa.int64(), pa.float64(), pa.float64())]
        values = [pa.ListArray.from_arrays(offsets, pa.array(entries[order].astype(kind.to_pandas_dtype()))) for entries, (_, _, kind) in zip(rest, BLOCK_LISTS)]
        return pa.RecordBatch.from_arrays([pa.array(held), pa.array(np.full(len(held), first)), *empty, *values], names=columns)

    part_lists = [("ids", T.LongType(), pa.int64()), ("target_parts", T.DoubleType(), pa.float64()), ("background_parts", T.DoubleType(), pa.float64())]
    partial = T.StructType([T.StructField("texts", T.LongType()), *sums, *(T.StructField(name, T.ArrayType(kind)) for name, kind, _ in part_lists)])

    def add_up(table: pa.Table) -> pa.Table:
        """Sums of a block, one row for each stretch of texts; what texts bring themselves is passed on."""
        if table["block"][0].as_py() < 0:
            values = [pa.array(table["id"].to_numpy() // BLOCK_TEXTS), *(table[field.name] for field in sums)]
            return pa.table(values + [pa.nulls(len(table), pa.list_(kind)) for _, _, kind in part_lists], names=partial.names)
        losses = _score_block(table, shared.value)
        texts, starts = np.unique(losses[0] // BLOCK_TEXTS, return_index=True)  # ids are sorted
        offsets = pa.array(np.append(starts, len(losses[0])), pa.int32())
        empty = [pa.nulls(len(texts), table[field.name].type) for field in sums]
        lists = [pa.ListArray.from_arrays(offsets, pa.array(loss, kind)) for loss, (_, _, kind) in zip(losses, part_lists)]
        release_memory()
        return pa.table([pa.array(texts), *empty, *lists], names=partial.names)

    def join_sums(table: pa.Table) -> pa.Table:
        """Add the sums of all blocks to those of the texts themselves."""
        own = table.filter(pc.is_valid(table["id"])).sort_by("id")
        ids, *losses = (table[name].combine_chunks().flatten().to_numpy() for name, _, _ in part_lists)
        at = np.searchsorted(own["id"].to_numpy(), ids)
        whole = [own[name].to_numpy() + np.bincount(at, loss, len(own)) for name, loss in zip(("target", "background"), losses)]
        return pa.table([own["keys"], own["words"], *map(pa.array, whole)], names=["keys", "words", "target", "background"])

    pieces = rows.withColumn("id", F.monotonically_increasing_id()).mapInArrow(split, T.StructType([T.StructField("block", T.LongType()), *sums, *lists]))
    path = fresh_dir(spark, "losses")
    parts = pieces.groupBy("block").applyInArrow(add_up, partial)
    parts.groupBy("texts").applyInArrow(join_sums, T.StructType(sums[1:])).write.parquet(path)
    shared.destroy()
    whole = spark.read.parquet(path)
    unseen = float(np.log2(max(vocabulary, 1)))
    bits = lambda name: (unseen + F.try_divide(name, "words")).alias(f"{name}_bits")
    return whole.select("keys.*", bits("target"), bits("background")).withColumn("lm_score", F.col("background_bits") - F.col("target_bits"))
