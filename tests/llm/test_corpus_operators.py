"""Operators that compare texts with each other, against plain versions. Texts are made up."""

import random
import re

from pyspark.sql import functions as F

import corpus_pipeline
from tabclass.llm import jaccard_join, line_dedup


def one_edit(left, right):
    """Whether two different texts are one replaced, added or removed character apart."""
    short, long = sorted((left, right), key=len)
    if len(long) - len(short) > 1 or left == right:
        return False
    at = next((i for i in range(len(short)) if short[i] != long[i]), len(short))
    return short[at + (len(short) == len(long)) :] == long[at + 1 :]


def test_repeated_lines_name_the_earliest(spark):
    chosen = random.Random(5)
    short = lambda: "".join(chosen.choice("abé") for _ in range(chosen.randint(1, 8)))
    originals = ["".join(chosen.choice("abcdé ") for _ in range(size)) for size in range(15, 42)]

    def edited():
        text = chosen.choice(originals)
        at = chosen.randrange(len(text) + 1)
        return text[:at] + chosen.choice(["", "x", "é"]) + text[at + chosen.randint(0, 1) :]

    line = lambda: chosen.choice([short, edited])()
    docs = [(at or None, "\n".join(line() for _ in range(8))) for at in range(40)] + [(98, ""), (99, None)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    places = sorted(((doc is not None, doc or 0, at), text) for doc, whole in docs if whole for at, text in enumerate(whole.split("\n")) if text.strip())
    first = {}
    for place, text in places:
        first.setdefault(text, place)
    expected = set()
    for place, text in places:
        near = [other for known, other in first.items() if min(len(known), len(text)) >= 3 and one_edit(known, text) and other < first[text]]
        if near or first[text] != place:
            other = min(near) if near else first[text]
            expected.add((place[1], place[2], other[1], other[2], int(bool(near))))
    repeated = line_dedup.find_repeated_lines(df, min_characters=3)
    assert {(r.doc_id or 0, r.line_no, r.first_doc_id or 0, r.first_line_no, r.distance) for r in repeated.collect()} == expected
    assert line_dedup.remove_lines(df, repeated).count() == len(docs)


def test_components_of_similar_texts_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP_SIZE", 7)  # many groups, and queries spread over tasks
    monkeypatch.setattr(jaccard_join, "QUERY_SIZE", 11)
    chosen = random.Random(4)
    originals = [[chosen.choice("abcdef") + chosen.choice("xyzuv") for _ in range(size)] for size in (3, 8, 30, 60, 60)]
    docs = []
    for at in range(200):
        words = list(chosen.choice(originals))
        for _ in range(chosen.choice([0, 0, 1, 2, 3])):
            words[chosen.randrange(len(words))] = chosen.choice("qrS")
        docs.append((at, " ".join(words)))
    docs += [(600, None), (601, ""), (602, " \n ")]
    sets = {}
    for doc, text in docs:
        words = re.findall(r"\S+", (text or "").lower())
        sets[doc] = {tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set()
    component = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {doc: low if own == high else own for doc, own in component.items()}
    found = jaccard_join.group_similar(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {tuple(row) for row in found} == {(doc, len(own), component[doc]) for doc, own in sets.items()}


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    chosen = random.Random(6)
    text = lambda: " ".join("".join(chosen.choices("abcdefghij", k=6)) for _ in range(60))
    clean = [text() for _ in range(12)]
    near = clean[0].replace(clean[0].split()[30], "changed")
    passage = text()
    docs = [*clean, clean[1], near, None, "123 !", f"{text()} {passage} {text()}"]
    rows = [(at, doc, "en" if at % 2 else None, "made-up", len(doc or "")) for at, doc in enumerate(docs)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(kept) == {*range(12), 16}
    assert all(kept[at].text == clean[at] and kept[at].n_tokens == len(kept[at].token_ids) for at in range(12))
    assert passage.split()[20] not in kept[16].text and kept[16].text.startswith(docs[16][:60])


def test_documents_stay_when_no_language_can_be_learned(spark):
    rows = [(1, "plain words", None), (2, "12 !", None), (3, None, None), (4, "日本語", None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {tuple(row) for row in kept.collect()} == {rows[0], rows[3]}


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    chosen = random.Random(7)
    line = lambda: " ".join("".join(chosen.choices("abcdefghij", k=6)) for _ in range(12))
    a, b, c, d, e = (line() for _ in range(5))
    docs = spark.createDataFrame([(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (None, e), (4, e)], "doc_id long, text string")
    once = [(1, a), (2, c), (3, d), (4, e), (None, b)]
    assert sorted(map(tuple, corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()), key=str) == sorted(once, key=str)
    docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(once, key=str)


def test_stages_leave_other_columns_alone(spark, tmp_path):
    """Documents with columns named like those that the operators add."""
    monkey = "The quick brown monkey of the north looks at nine green apples and eats the tenth one slowly."
    rows = [(i, f"{monkey} {'x' * i} number {i * 7919} of many.\nAnd another line {i} to read.", "en" if i % 2 else None, i * 0.5, f"key {i}", "r", [i], i, -1) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, row_key string, record string, spans array<long>, n_words long, n_tokens long")
    spark.createDataFrame([("b", "not in any document at all, whatever it may say in its ten words")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, str(tmp_path))
        last = name == "byte-level BPE"
        same = [column for column in docs.columns if column not in ("text", "lang", "n_tokens" if last else "")]
        want = {row.doc_id: row for row in docs.collect()}
        found = got.collect()
        assert found and all(row[column] == want[row.doc_id][column] for row in found for column in same), name
        assert got.columns == (["doc_id", "text", "lang", "score", "row_key", "record", "spans", "n_words", "token_ids", "n_tokens"] if last else docs.columns)
