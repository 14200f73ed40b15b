"""Paths of reply trees against a walk in plain Python, and texts read back from their conversations.

All messages are made up for these tests.
"""

import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabclass.llm import queries
from tabclass.llm.chat_format import best_paths, format_paths, read_conversations, read_turns, write_turns

marks = st.lists(st.sampled_from(["\\", "<|", "<", "|", "|>", "<|end|>", "<|text|>", "<|turn|>", "a", "\n", "é", "🌾"])).map("".join)


@given(st.lists(st.tuples(st.one_of(st.just("assistant"), marks), marks)))
def test_any_text_is_read_back(turns):
    conversation, spans = write_turns(turns)
    assert read_turns(conversation) == turns
    assert len(spans) == sum(role == "assistant" for role, _ in turns)


def walked(messages, best):
    """Best paths of {id: (parent, score)} by following every leaf to its root."""
    parents = {parent for parent, _ in messages.values()}
    found = []
    for leaf in messages.keys() - parents:
        path, at = [], leaf
        while at in messages and at not in path:
            path.append(at)
            at = messages[at][0]
        if at not in path:
            found.append((-sum(messages[m][1] or 0 for m in path) / len(path), -len(path), leaf, path[::-1]))
    return [path for _, _, _, path in sorted(found)[:best]]


def test_paths_match_a_walk(spark):
    draw = random.Random(3)
    trees = {None: {0: (None, 1.0)}, 1: {m: (m - 1 if m else None, 0.0) for m in range(70)}, 2: {1: (2, 1.0), 2: (1, 1.0), 3: (2, 5.0)}}
    for tree in range(3, 12):  # scores are eighths, so that sums are exact in any order
        trees[tree] = {m: (draw.choice([None, 999, *range(m)] if m else [None]), draw.choice([None, *(n / 8 for n in range(9))])) for m in range(draw.randint(1, 40))}
    rows = [(tree, m, parent, score) for tree, messages in trees.items() for m, (parent, score) in messages.items()]
    table = spark.createDataFrame(rows + rows[:5], "thread bigint, id bigint, parent bigint, score double")
    got = {}
    for row in best_paths(table, "thread", "id", "parent", F.col("score"), best=3).orderBy("path_rank").collect():
        got.setdefault(row.thread, []).append(row.path)
    want = {tree: walked(messages, 3) for tree, messages in trees.items()}
    assert got == {tree: paths for tree, paths in want.items() if paths}


def test_chosen_branch_becomes_one_conversation(spark):
    rows = [("t", "a", None, "user", "Hi", 1.0), ("t", "b", "a", "assistant", "<|end|>", 0.2), ("t", "c", "a", "assistant", "Hello\\", 0.9),
            ("t", "d", "c", None, None, None), ("t", "d", "c", "user", "x" * 100_000, None)]
    table = spark.createDataFrame(rows, "thread string, id string, parent string, role string, text string, score double")
    paths = best_paths(table, "thread", "id", "parent", F.col("score"))
    row = read_conversations(format_paths(table, paths, "thread", "id")).first()
    assert [tuple(turn) for turn in row.turns] == [("user", "Hi"), ("assistant", "Hello\\"), ("", ""), ("user", "x" * 100_000)]
    assert row.learned == ["Hello\\"]


SCHEMA = "conv_id bigint, turn bigint, role string, text string, conversation string, path int"


def test_all_rows_of_a_conversation_are_digested(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, None, None, None), (None, 5, "assistant", "ü"), (2, 3, "assistant", None)]
    table = spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA)
    got = {row.conv_id: row for row in queries.conversation_digests(table).collect()}
    digest = lambda text: spark.range(1).select(F.sha2(F.lit(text), 256)).first()[0]
    assert {key: (row.n_turns, row.loss_chars) for key, row in got.items()} == {1: (4, 2), None: (1, 1), 2: (1, 0)}
    assert got[1].turns_sha256 == digest("\n\nuser\na\nassistant\nb\nassistant\nb\n") and got[1].loss_sha256 == digest("bb")


def test_no_conversations(spark):
    assert queries.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
