"""Proofs of a manifest against trees built in plain Python, and what they reveal."""

import hashlib

from pyspark.sql import functions as F

from tabclass.llm import queries
from tabclass.llm.merkle_manifest import attach_proofs, fold, record_digest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, received_text string, root string, low int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests):
    """The root, and for every leaf what stands before and after it on each level."""
    proofs, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(first, min(first + 8, len(digests))) for first in range(0, len(digests), 8)]
        for run in runs:
            for k in run:
                step = ("".join(digests[run[0] : k]), "".join(digests[k + 1 : run[-1] + 1]))
                for leaf in members[k]:
                    proofs[leaf].append(step)
        members = [[leaf for k in run for leaf in members[k]] for run in runs]
        digests = [sha("".join(digests[k] for k in run)) for run in runs]
    return digests[0], proofs


def rows():
    """Ten languages with 1 to 75 documents, null values, and columns named like the operator's own."""
    sizes = {None: 9, "en": 75, "de": 64, "fr": 65, "es": 1, "": 2, "é": 8, "z": 1, "ru": 3, "zh": 17}
    made = []
    for lang, size in sizes.items():
        for _ in range(size):
            n = len(made)
            text = [None, "", "Ähre 🌾 Text " * n][min(n % 7, 2)]
            received = text.lower() if text and n % 5 == 0 else text
            made.append((n * 37 % 1009, None if n % 4 else "web", lang, n, text, received, "clash", n))
    return made


def test_proofs_match_trees_in_plain_python(spark):
    data = rows()
    got = {r.doc_id: r for r in queries.manifest_check(spark.createDataFrame(data, SCHEMA).repartition(5)).collect()}
    assert len(got) == len(data)

    def leaf(row, text):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in [*row[:4], text]))

    langs = sorted({row[2] for row in data}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [sorted((row for row in data if row[2] == lang), key=lambda row: row[0]) for lang in langs]
    trees = [tree([leaf(row, row[4]) for row in group]) for group in groups]
    root, tops = tree([subroot for subroot, _ in trees])
    for group, (subroot, proofs), top in zip(groups, trees, tops):
        for row, proof in zip(group, proofs):
            folded = leaf(row, row[5])
            for before, after in proof + top:
                folded = sha(before + folded + after)
            one = got[row[0]]
            assert (one.leaf, one.subroot, one.root) == (leaf(row, row[4]), subroot, root)
            assert one.proof_sha256 == sha("".join(before + after for before, after in proof + top))
            assert (one.folded_root, one.verified) == (folded, row[4] == row[5])


def test_repeated_rows_and_ties_are_all_proven(spark):
    data = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "x"), (None, None, None)] * 6
    table = spark.createDataFrame(data, "id bigint, part string, text string")
    digests = table.withColumn("digest", record_digest([F.col("id"), F.col("text")]))
    proven = attach_proofs(digests, "digest", "part", ["id"]).withColumn("same", fold(F.col("digest"), F.col("proof")) == F.col("root"))
    found = proven.collect()
    assert len(found) == len(data) and all(row.same for row in found)
    assert len({row.root for row in found}) == 1
    assert proven.columns == ["id", "part", "text", "digest", "subroot", "root", "proof", "same"]


def test_records_do_not_write_alike(spark):
    table = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("", None)], "a string, b string")
    assert table.select(record_digest([F.col("a"), F.col("b")])).distinct().count() == 5


def test_no_rows(spark):
    assert queries.manifest_check(spark.createDataFrame([], SCHEMA)).count() == 0
