"""Reply trees as training conversations.

Messages name the message they reply to, so a thread is a tree and every path from its
root to a leaf is a conversation. ``best_paths`` finds and ranks the paths, and
``format_paths`` writes each chosen one as one text, in which marks set turns apart:

    <|turn|>user<|text|>How are you?<|end|><|turn|>assistant<|text|>Fine.<|end|>

A backslash keeps whatever looks like a mark inside a text from being read as one, so
``read_conversations`` gives every text back as it was.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.sources.workspace import fresh_dir

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"
#: Conversations are handed over once they have so many characters together.
GROUP_CHARS = 1 << 22


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return "\\".join(part.replace("<\\|", "<|") for part in text.split("\\\\"))


def write_turns(turns: list[tuple[str, str]], learned: str = LEARNED_ROLE) -> tuple[str, list[tuple[int, int]]]:
    """One text of all turns (role, text), and where in it the learned role's texts stand."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + TEXT, escape(text)
        length += len(head)
        if role == learned:
            spans.append((length, length + len(body)))
        length += len(body) + len(END)
        parts += [head, body, END]
    return "".join(parts), spans


def read_turns(conversation: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted conversation."""
    turns = [turn.removeprefix(TURN).split(TEXT) for turn in conversation.split(END)[:-1]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def best_paths(messages: DataFrame, tree: str, message: str, parent: str, score: Column, best: int = 1) -> DataFrame:
    """The ``best`` paths from root to leaf of every tree, as (tree, path_rank, path_score, path).

    ``path`` lists message ids from the root down. A path scores the mean of its
    messages' scores (a null counts 0); the longer path wins a tie, then the smaller leaf.
    A message whose parent is null or missing is a root. Messages that reply to each other
    in a circle have no root and are on no path. Trees or messages without an id are
    told apart like any others. Rows that share tree and id are one message here, with
    the smallest parent and greatest score among them.

    Ancestors are found by joining the table with itself: each round doubles how far
    every message sees, so a thread of a thousand replies takes ten rounds. Only ids and
    scores are shuffled, and trees leave as soon as they are done.
    """
    spark = messages.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    ids = messages.select(F.struct(F.col(tree).alias("tree"), F.col(message).alias("id")).alias("node"), F.col(parent).alias("parent"), F.coalesce(score, F.lit(0.0)).alias("score"))
    links = ids.groupBy("node").agg(F.min("parent").alias("parent"), F.max("score").alias("total"))
    named = F.when(F.col("parent").isNotNull(), F.struct(F.col("node.tree").alias("tree"), F.col("parent").alias("id")))
    known = links.select(F.col("node").alias("named"), F.col("node").alias("up"))
    links = links.withColumn("named", named).join(known, "named", "left")
    size = F.count("*").over(Window.partitionBy("node.tree"))
    rounds = [written(links.select("node", "up", "total", F.lit(1).cast("long").alias("steps"), size.alias("size")), "replies")]
    largest = rounds[0].agg(F.max("size")).first()[0] or 0
    while 1 << (len(rounds) - 1) < largest:
        seen = rounds[-1].where(F.col("size") > 1 << (len(rounds) - 1))
        further = seen.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("steps").alias("further"))
        rounds.append(written(seen.join(further, "up", "left").select(
            "node", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("steps") + F.coalesce("further", F.lit(0))).alias("steps"), "size"), "replies"))

    # A tree is done in the first round that reaches as far as it has messages.
    done = rounds[0].where("size <= 1")
    for number, seen in enumerate(rounds[1:], 1):
        done = done.union(seen.where((F.col("size") <= 1 << number) & (F.col("size") > 1 << (number - 1))))
    leaves = done.where("up IS NULL").join(rounds[0].select(F.col("up").alias("node")), "node", "left_anti")
    by = Window.partitionBy("node.tree").orderBy(F.desc("path_score"), F.desc("steps"), "node")
    chosen = leaves.withColumn("path_score", F.col("total") / F.col("steps")).withColumn("path_rank", F.row_number().over(by)).where(F.col("path_rank") <= best)

    # The same jumps, longest first, lead from each chosen leaf to all messages above it.
    path = chosen.select("node", "path_rank", "path_score", F.lit(0).cast("long").alias("back"))
    for number, seen in reversed(list(enumerate(rounds))):
        jumps = seen.where("up IS NOT NULL").select("node", "up")
        here = F.struct("node", "back")
        above = F.struct(F.col("up").alias("node"), (F.col("back") + (1 << number)).alias("back"))
        path = path.join(jumps, "node", "left").select("path_rank", "path_score", F.inline(F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, above))))
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("at"), F.col("node.id").alias("id"))))
    return path.groupBy(F.col("node.tree").alias(tree), "path_rank", "path_score").agg(ordered["id"].alias("path"))


def format_paths(messages: DataFrame, paths: DataFrame, tree: str, message: str, role: str = "role", text: str = "text", learned: str = LEARNED_ROLE) -> DataFrame:
    """Write every path as one conversation: ``paths`` with ``conversation`` and ``loss_spans`` for ``path``.

    ``loss_spans`` are the places (``start``, ``end``, in characters) of the learned role's
    texts. A null role or text is empty. Rows that share tree and id all get a turn, in
    the order of their roles and texts. Texts are shuffled once, to gather a tree; a
    tree's texts have to fit in a task's memory, as its conversation does.
    """
    key = F.struct(F.col(tree).alias("tree")).alias("key")
    turn = F.struct(F.col(message).alias("id"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    said = messages.groupBy(key).agg(F.collect_list(turn).alias("said"))

    @F.arrow_udf("struct<conversation:string,loss_spans:array<struct<start:int,end:int>>>")
    def write(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for routes, trees in batches:
            rows, size = [], 0
            for route, messages_of_tree in zip(routes, trees):
                turns: dict = {}
                for one in messages_of_tree.as_py():
                    turns.setdefault(one["id"], []).append((one["role"], one["text"]))
                conversation, spans = write_turns([turn for id in route.as_py() for turn in sorted(turns.get(id, []))], learned)
                rows.append({"conversation": conversation, "loss_spans": [{"start": start, "end": end} for start, end in spans]})
                size += len(conversation)
                if size > GROUP_CHARS:
                    yield pa.array(rows, FORMATTED)
                    rows, size = [], 0
            yield pa.array(rows, FORMATTED)

    kept = [name for name in paths.columns if name not in ("path", "conversation", "loss_spans")]
    together = paths.withColumn("key", key).join(said, "key")
    return together.select(*kept, write("path", "said").alias("formatted")).select(*kept, "formatted.*")


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
FORMATTED = pa.struct([("conversation", pa.string()), ("loss_spans", SPANS)])
READ = pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.list_(pa.string()))])


def read_conversations(df: DataFrame, conversation: str = "conversation", loss_spans: str = "loss_spans") -> DataFrame:
    """Add what a formatted conversation says: ``turns`` (role, text), and ``learned``, the texts under the loss spans."""

    @F.arrow_udf("struct<turns:array<struct<role:string,text:string>>,learned:array<string>>")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, masks in batches:
            rows, size = [], 0
            for text, spans in zip(texts, masks):
                text, spans = text.as_py() or "", spans.as_py() or []
                rows.append({"turns": [{"role": role, "text": said} for role, said in read_turns(text)],
                             "learned": [unescape(text[span["start"] : span["end"]]) for span in spans]})
                size += len(text)
                if size > GROUP_CHARS:
                    yield pa.array(rows, READ)
                    rows, size = [], 0
            yield pa.array(rows, READ)

    kept = [name for name in df.columns if name not in ("turns", "learned")]
    return df.select(*kept, read(F.col(conversation), F.col(loss_spans)).alias("said")).select(*kept, "said.*")
