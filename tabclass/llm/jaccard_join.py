"""Group texts whose sets of word runs are similar, with an exact set-similarity join.

Two texts are linked if the Jaccard similarity of their sets of five-word runs
(shingles) reaches a bound. The join works on a token-group matrix:

1. Equal sets are one class; only classes are compared.
2. In any fixed order of shingles, two similar sets share several of their first ones.
   The order puts shingles found in many texts last, so these beginnings have little
   in common unless texts are similar. Classes that share too few have no link.
3. Classes whose beginnings share their most common shingle form a group of bounded
   size. The matrix tells which groups hold which shingle; a class is a query to the
   groups that hold enough of its own.
4. Next to a group's members stands the union of their shingles. A query that shares
   too few with the union cannot be similar to any member, and the group stays closed.
   Otherwise its members are compared exactly.

Every task reduces the links it finds to one row per class, so large groups of near
copies never become lists of pairs. Components of the links are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm.components import smallest_reachable
from tabclass.llm.text_batches import NON_SPACE, mix, release_memory, slices, text_chunks, window_hashes, word_hashes
from tabclass.sources.workspace import fresh_dir, written_alone

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: Classes in a group, and queries that one task compares with a group.
GROUP_SIZE, QUERY_SIZE = 512, 2048
#: Shingles known to be common. They only decide an order: with more or fewer, results are equal.
COMMON_SHINGLES = 1 << 18


def beginning_length(count: int, percent: int) -> int:
    """How many of a set's first shingles are compared with other sets' first ones.

    If sets of n and m share t shingles, their first n - t + k and m - t + k share k.
    With k a tenth of the set, and a similar set at least ``percent`` of this one's
    size, beginnings of similar sets share ``percent * n / 1000`` shingles, or one.
    """
    return min(count, count - (percent * count + 99) // 100 + max(1, count // 10))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for data, offsets in text_chunks(texts):
        hashes, bounds = window_hashes(*word_hashes(data, offsets, NON_SPACE), size)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield np.unique(hashes[start:end])


def common_shingles(df: DataFrame, text: str, size: int) -> np.ndarray:
    """Shingles found in several texts of the same stretch of the corpus, most common last.

    All texts are counted, a few thousand at a time, and the counts added up.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(0), size))
            found, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
            several = counts > 2
            yield pa.RecordBatch.from_arrays([pa.array(found[several].view(np.int64)), pa.array(counts[several])], names=["shingle", "texts"])
        batch = sets = found = counts = None
        release_memory()

    counts = df.select(text).mapInArrow(count, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    rows = counts.orderBy(F.desc("texts"), "shingle").limit(COMMON_SHINGLES).toArrow()
    return rows["shingle"].to_numpy()[::-1].view(np.uint64).copy()


def sign_texts(df: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """Add ``n_shingles``, ``set_hash`` (null for an empty set) and ``beginning``, the first shingles of the set."""
    common = common_shingles(df, text, size)
    order = np.argsort(common)
    shared = df.sparkSession.sparkContext.broadcast((common[order], order))
    fields = [("n_shingles", pa.int64()), ("set_hash", pa.int64()), ("beginning", pa.list_(pa.int64()))]

    @F.arrow_udf("n_shingles long, set_hash long, beginning array<long>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        common, ranks = shared.value
        for texts in slices(batches):
            sizes, hashes, firsts = [], [], []
            for own in shingle_sets(texts, size):
                count = len(own)
                sizes.append(count)
                hashes.append(int(mix(np.array([mix(own ^ np.uint64(count)).sum()], np.uint64)).view(np.int64)[0]) if count else None)
                if len(common) and count:
                    at = np.minimum(np.searchsorted(common, own), len(common) - 1)
                    rank = np.where(common[at] == own, ranks[at] + 1, 0)
                    own = own[np.argsort(rank, kind="stable")]
                firsts.append(own[: beginning_length(count, percent)].view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(own) for own in firsts])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *firsts])))
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64()), lists], fields=[pa.field(*f) for f in fields])
        texts = lists = None
        release_memory()

    return df.withColumn("__signs", sign(F.col(text))).select("*", "__signs.*").drop("__signs")


def link_group(table: pa.Table, percent: int) -> pa.Table:
    """Compare the queries of one group with its members: (a, b) rows that connect what is linked.

    ``table`` has (id, is_query, shingles); shingles are sorted 64-bit values as bytes.
    """
    ids = table["id"].to_numpy()
    queries = table["is_query"].to_numpy(zero_copy_only=False)
    sets = [np.frombuffer(value.as_py(), np.uint64) for value in table["shingles"].combine_chunks()]
    members = np.flatnonzero(~queries)
    sizes = np.array([len(sets[at]) for at in members])
    tokens = np.concatenate([sets[at] for at in members]) if len(members) else np.zeros(0, np.uint64)
    holders = np.repeat(np.arange(len(members)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, holders = tokens[order], holders[order]
    union, starts = np.unique(tokens, return_index=True)
    bounds = np.append(starts, len(tokens))
    root = {int(node): int(node) for node in ids}

    def find(node: int) -> int:
        while root[node] != node:
            root[node] = node = root[root[node]]
        return node

    for query in np.flatnonzero(queries):
        own = sets[query]
        at = np.minimum(np.searchsorted(union, own), max(len(union) - 1, 0))
        met = at[union[at] == own] if len(union) else at[:0]
        if 100 * len(met) < percent * len(own):  # too few shingles in the whole group
            continue
        lengths = bounds[met + 1] - bounds[met]
        places = np.arange(int(lengths.sum())) + np.repeat(bounds[met] - np.cumsum(lengths) + lengths, lengths)
        both = np.bincount(holders[places], minlength=len(members))
        for member in np.flatnonzero(100 * both >= percent * (sizes + len(own) - both)):
            a, b = find(int(ids[query])), find(int(ids[members[member]]))
            root[max(a, b)] = min(a, b)
    linked = [(node, find(node)) for node in root if find(node) != node]
    return pa.table({"a": pa.array([a for a, _ in linked], pa.int64()), "b": pa.array([b for _, b in linked], pa.int64())})


def find_links(df: DataFrame, signed: DataFrame, doc_id: str, text: str, size: int, percent: int) -> DataFrame:
    """Rows (a, b) of set hashes that connect all classes with a link between them."""
    spark = df.sparkSession

    def written(frame: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    needed = F.greatest(F.lit(1), F.floor(F.col("n_shingles") * percent / 1000)).alias("needed")
    beginnings = signed.where("set_hash IS NOT NULL").select("set_hash", needed, F.explode("beginning").alias("shingle"))
    met = beginnings.groupBy("shingle").agg(F.min("set_hash").alias("a"), F.max("set_hash").alias("b")).where("a != b").select("shingle")
    # Both sides are shuffled at any size; both by shingle, so the counted side stays where it is.
    held = written(beginnings.hint("merge").join(met.hint("merge"), "shingle").distinct(), "beginnings")
    enough = held.groupBy("set_hash", "needed").count().where("count >= needed").select("set_hash")
    held = written(held.join(enough, "set_hash", "left_semi"), "beginnings")

    # Groups of classes around their most common shingle, cut by hash to a bounded size.
    common = held.groupBy("shingle").agg(F.count("*").alias("classes"))
    group = F.struct("top.shingle", F.pmod(F.xxhash64("set_hash"), F.ceil(F.col("top.classes") / GROUP_SIZE)).alias("part"))
    grouped = written(
        held.join(common, "shingle").groupBy("set_hash").agg(F.max(F.struct("classes", "shingle")).alias("top")).select("set_hash", F.xxhash64(group).alias("group")),
        "groups")
    rows = held.join(grouped, "set_hash")
    matrix = rows.select("shingle", F.col("group").alias("other")).distinct()
    # Of two groups, only the classes of the one query the other.
    queries = written(
        rows.join(matrix, "shingle").where("other >= group").groupBy("set_hash", "needed", F.col("other").alias("group")).count()
        .where("count >= needed").select("set_hash", "group"),
        "queries")

    # Full sets of the classes that take part, from one text of each.
    chosen = signed.join(grouped.select("set_hash"), "set_hash", "left_semi").groupBy("set_hash").agg(F.min(doc_id).alias("__id"))

    @F.arrow_udf("binary")
    def whole_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices(batches):
            yield pa.array([own.tobytes() for own in shingle_sets(texts, size)], pa.binary())
        texts = None
        release_memory()

    texts = df.select(F.col(doc_id).alias("__id"), F.col(text).alias("text")).join(chosen, "__id")
    sets = written(texts.select("set_hash", whole_set("text").alias("shingles")).dropDuplicates(["set_hash"]), "sets")

    parts = queries.groupBy("group").agg(F.ceil(F.count("*") / QUERY_SIZE).cast("int").alias("parts"))
    asked = queries.join(parts, "group").select(
        "group", F.pmod(F.xxhash64("set_hash"), F.col("parts")).cast("int").alias("part"), "set_hash", F.lit(True).alias("is_query"))
    present = grouped.join(parts, "group").select(
        "group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "set_hash", F.lit(False).alias("is_query"))
    return (
        asked.union(present).join(sets, "set_hash").select("group", "part", F.col("set_hash").alias("id"), "is_query", "shingles")
        .groupBy("group", "part").applyInArrow(lambda table: link_group(table, percent), "a long, b long")
    )


def group_similar(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """For every row (doc_id, n_shingles, component_id): the smallest id reachable by links.

    Words lie between ASCII white space, A-Z lower-cased. A text of fewer than ``size``
    words has one shingle, all its words; null and empty texts have none and no links.
    Texts are linked if 100 * shared shingles >= ``percent`` * shingles of both.
    Shingles and sets are compared by 64-bit hashes. Ids should be unique; rows with a
    null id are linked like others but never name a component, unless alone.
    """
    return written_alone(df.sparkSession, "similar-texts", lambda: _grouped(df, doc_id, text, size, percent))


def _grouped(df: DataFrame, doc_id: str, text: str, size: int, percent: int) -> DataFrame:
    spark = df.sparkSession
    path = fresh_dir(spark, "signed-texts")
    sign_texts(df.select(doc_id, text), text, size, percent).drop(text).write.parquet(path)
    signed = spark.read.parquet(path)
    classes = signed.where("set_hash IS NOT NULL").groupBy("set_hash").agg(F.min(doc_id).alias("smallest"))
    links = find_links(df, signed.where(F.col(doc_id).isNotNull()), doc_id, text, size, percent)
    name = lambda end: classes.select(F.col("set_hash").alias(end), F.col("smallest").alias(f"{end}_id"))
    edges = links.join(name("a"), "a").join(name("b"), "b").select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    component = smallest_reachable(edges)
    named = classes.join(component, F.col("smallest") == F.col("node"), "left").select("set_hash", F.coalesce("component", "smallest").alias("component_id"))
    return signed.join(named, "set_hash", "left").select(doc_id, "n_shingles", F.coalesce("component_id", doc_id).alias("component_id"))
