"""A Merkle manifest of a dataset: one digest for all rows, and a proof for every row.

Rows are leaves, ordered within their tree. Runs of consecutive nodes become their
parent, whose digest covers the digests of its children, until one node covers the
whole tree; the roots of all trees are joined in the same way. Every node is labelled
with the interval of leaf ranks it covers. A node's ancestors are then the nodes whose
intervals contain its own, and its siblings cover what is left of the parent's interval.

Whoever holds the root can check a single row with its proof: ``fold`` gives the root
back from the row's digest only if neither has changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.sources.workspace import fresh_dir

#: So many consecutive nodes share a parent.
FAN_OUT = 8
#: ``monotonically_increasing_id`` keeps the number of the partition above these bits.
ROW_BITS = 33


def record_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values, each with its length before it, so that no two records write alike.

    A null is ``-``; an empty text is ``0:``.
    """
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def attach_proofs(records: DataFrame, leaf: str, tree: str, order: Sequence[str]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every record.

    ``leaf`` names the column with a record's digest, ``tree`` the text column whose
    values have a tree each (null is a tree too, the first), and ``order`` the columns
    that order its leaves, nulls first. Records equal in these stand in the order of their
    digests. ``proof`` lists, from the leaf up, the digests ``before`` and ``after`` the
    node among its parent's children. All other columns stay, except that columns with
    the three names are replaced.

    Ranks come from a sort by range, so the largest tree is spread over all tasks.
    """
    keys = [F.coalesce(F.concat(F.lit("="), F.col(tree)), F.lit("")).alias("tree"), F.struct(*[F.col(c) for c in order]).alias("place")]
    leaves = _ranked(records.select(*keys, F.col(leaf).alias("digest"), F.struct("*").alias("record")))
    levels, roots = _grow(leaves)
    tops = _ranked(roots.select(F.lit("").alias("tree"), F.struct(F.col("tree")).alias("place"), "digest", F.struct("tree").alias("record")))
    top_levels, top_roots = _grow(tops)
    above = top_roots.select("tree", F.col("digest").alias("root"), _no_steps().alias("proof"))
    tops = _descend(top_levels, above).select(F.col("record.tree").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    proven = _descend(levels, tops)
    kept = [F.col("record")[name].alias(name) for name in records.columns if name not in ("subroot", "root", "proof")]
    return proven.select(*kept, "subroot", "root", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _no_steps() -> Column:
    return F.array().cast("array<struct<before:string,after:string>>")


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _ranked(leaves: DataFrame) -> DataFrame:
    """Label every leaf with the interval it covers in its tree, ``low`` to ``high``, and the tree's ``size``.

    Rows are sorted by range; each task's rows of a tree begin where those of the tasks
    before it end. Digests are written before the sort, which reads them twice.
    """
    leaves = _written(leaves.withColumn("row", F.monotonically_increasing_id()), "leaves")
    by = ["tree", "place", "digest", "row"]
    numbered = leaves.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("row", F.monotonically_increasing_id())
    numbered = _written(numbered.withColumn("part", F.shiftright("row", ROW_BITS)), "sorted-leaves")
    parts = numbered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    # One row per tree and task: these windows never see the leaves.
    whole = Window.partitionBy("tree")
    starts = parts.select(
        "tree", "part", "first", F.sum("rows").over(whole).alias("size"),
        (F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows")).alias("before"))
    low = F.col("row") - F.col("first") + F.col("before")
    return numbered.join(starts, ["tree", "part"]).select("tree", "size", low.alias("low"), (low + 1).alias("high"), "digest", "record")


def _is_root() -> Column:
    return F.col("high") - F.col("low") == F.col("size")


def _grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of nodes from the leaves up, and the root of every tree."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, width = [leaves], 1
    while width < largest:
        width *= FAN_OUT
        below = levels[-1].where(~_is_root())
        children = F.sort_array(F.collect_list(F.struct("low", "high", "digest")))
        nodes = below.groupBy("tree", "size", F.floor(F.col("low") / width).alias("bucket")).agg(children.alias("children"))
        levels.append(_written(nodes.select(
            "tree", "size", F.array_min("children.low").alias("low"), F.array_max("children.high").alias("high"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children"), "nodes"))
    roots = [level.where(_is_root()).select("tree", "digest") for level in levels]
    union = roots[0]
    for more in roots[1:]:
        union = union.union(more)
    return levels, union


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Attach its proof to every leaf, level by level from the roots down.

    ``tops`` holds what the nodes of each tree inherit: the proof of its root, and
    columns of the whole tree.
    """
    inherited = [name for name in tops.columns if name not in ("tree", "proof")]
    placed = None
    for number in reversed(range(len(levels))):
        level = levels[number]
        nodes = level.where(_is_root()).join(tops, "tree")
        if placed is not None:
            width = FAN_OUT ** (number + 1)
            parents = placed.select("tree", F.floor(F.col("low") / width).alias("bucket"), F.col("low").alias("from"), F.col("high").alias("to"),
                                    F.col("children").alias("family"), F.col("proof").alias("above"), *inherited)
            inside = level.where(~_is_root()).withColumn("bucket", F.floor(F.col("low") / width)).join(parents, ["tree", "bucket"])
            inside = inside.where("from <= low AND high <= to")
            before = F.filter("family", lambda child: child["high"] <= F.col("low"))
            after = F.filter("family", lambda child: child["low"] >= F.col("high"))
            step = F.struct(F.array_join(before["digest"], "").alias("before"), F.array_join(after["digest"], "").alias("after"))
            nodes = nodes.unionByName(inside.withColumn("proof", F.concat(F.array(step), "above")).select(nodes.columns))
        placed = nodes
    return placed
