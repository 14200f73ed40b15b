"""Operators that work on one text at a time, against plain versions of the same rules.

All texts are made up for the tests.
"""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F

from tabclass.llm import byte_bpe, decontamination, html_extraction, language_id, license_scan, lm_scoring, quality_rules, token_counts
from tabclass.llm.pretokens import SPLIT_PATTERN

ODD_TEXTS = [None, "", " \n\t ", "one", "Ünï cödé 日本 😀", "a  b\n\nc", "word " * 3000, "x" * 5000, "<|endoftext|>", "I'll don't \x00 end"]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def frame(spark, texts):
    """Texts with ids, and a column whose name an operator also uses."""
    return spark.createDataFrame([(at, text, -1) for at, text in enumerate(texts)], "doc_id long, text string, n_words long")


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.default_rank_file())


def test_bpe_equals_tiktoken_and_decodes_to_the_text(spark, ranks):
    reference = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = byte_bpe.ByteBpe(ranks)
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(frame(spark, ODD_TEXTS), bpe), bpe).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_token_counts_equal_the_best_split_of_each_word(ranks):
    scores = token_counts.scores_from_ranks(ranks)
    words = ["", "a", " information", " informational", " inform", "é" * 9, " xqzvk"]
    for word, count in zip(words, token_counts.UnigramCounter(scores).count_words(words)):
        best = [(0.0, 0)]
        for end in range(1, len(word.encode()) + 1):
            best.append(max((best[at][0] + scores[word.encode()[at:end]], best[at][1] + 1) for at in range(end) if word.encode()[at:end] in scores))
        assert best[-1][1] == count


def test_every_place_of_a_licence_phrase_is_found(spark):
    texts = [*ODD_TEXTS, "CC BY cc-by, All Rights\nReserved", "by cc", "Licensed under the Apache License, Version 2.0.", "the general public licence"]
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    for row in license_scan.scan_licenses(frame(spark, texts)).collect():
        words = words_of(row.text)
        places = sorted((label, at) for label, phrase in phrases.items() for at in range(len(words)) if words[at : at + len(phrase)] == phrase)
        assert row.n_words == len(words)
        assert sorted((m.label, m["first"]) for m in row.license_matches if m.short) == places
        assert ("apache-2.0" in {m.label for m in row.license_matches}) == ("Apache" in (row.text or ""))


def test_licences_are_found_in_other_wordings(spark):
    texts = {
        "This project is licensed under the MIT License": "mit",
        "Distributed under the MIT License": "mit",
        "Released under CC BY-SA 3.0": "cc-by,cc-by-sa",
        "Apache License 2.0": "apache,apache-2.0",
        "Apache License, Version 1.1": "apache",
        "code under GPLv3, see COPYING": "gpl-3.0",
        "MPL 2.0": "mpl-2.0",
        "a licence to print money": "",
    }
    rows = license_scan.scan_licenses(frame(spark, list(texts))).select("text", license_scan.joined_labels(F.col("license_matches")).alias("labels"))
    assert {row.text: row.labels for row in rows.collect()} == texts


def test_repetition_counts(spark):
    for row in quality_rules.measure_texts(frame(spark, [*ODD_TEXTS, "a b c\na b c\n\n\na b c d #|", "p q r s p q r"])).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {at + step for at, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for step in range(3)}
        lines = [line for line in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (row.n_dup_lines, row.n_symbols) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", row.text or "")))


def test_texts_unlike_their_language_are_told_apart(spark):
    plain = "The owner of the house was in the garden, and it is said that he read to the birds. " * 4
    texts = [plain] * 20 + [plain.upper(), "".join(f"{word}%%$ " for word in plain.split()), "too short"]
    measured = quality_rules.measure_texts(frame(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 20, "en")))
    judged = quality_rules.judge_texts(measured, quality_rules.learn_references(measured))
    assert [row.fits_language for row in judged.orderBy("doc_id").collect()] == [True] * 20 + [False, False, True]


def test_benchmark_passages_are_found_whole_and_cut(spark):
    chosen = random.Random(2)
    text = lambda count: " ".join(chosen.choice(["aa", "bb", "cc", "dd"]) for _ in range(count))
    items = [("i1", text(14)), ("i2", text(10)), ("i3", "short one"), ("i4", None), (None, text(12)), ("i1", "zz"), ("i5", "")]
    texts = [*ODD_TEXTS, *(text(120) for _ in range(30)), f"Start, {items[0][1].upper()}! End", "a short one b", "only zz"]
    windows = defaultdict(set)
    for name, item in items:
        words = words_of(item) if name else []
        for at in range(max(len(words) - 9, min(len(words), 1))):
            windows[tuple(words[at : at + 10])].add(name)
    found = decontamination.find_contamination(frame(spark, texts), spark.createDataFrame(items, "item_id string, text string"))
    for row in decontamination.cut_spans(found.withColumn("whole", F.col("text"))).collect():
        words, hit, names = words_of(row.whole), set(), set()
        for window, owners in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    names |= owners
        assert {at for span in row.spans for at in range(span.start, span.end)} == hit
        assert row["items"] == sorted(names) and row.n_words == len(words)
        assert words_of(row.text) == [word for at, word in enumerate(words) if at not in hit]


def test_main_text_of_pages(spark):
    pages = [
        None, "", "no markup at all, just a sentence.", "<script>var a = '<p>';</script>",
        "<nav><a href='/'>Home</a></nav><article><h1>Title &amp; more</h1><p><b>One\n two.<br><p>Three.</article><footer>Contact</footer>",
        "<div class='ad'>Buy now</div><main><p>Text here, long enough to read.</p></main><div class='comments'><p>Nice post</p></div>",
    ]
    rows = html_extraction.extract_main_text(spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")).orderBy("page_id").collect()
    assert [row.text for row in rows][:2] == ["", ""] and rows[3].text == ""
    assert rows[4].text == "Title & more\nOne two.\nThree."
    assert rows[5].text == "Text here, long enough to read."


def test_language_of_held_out_texts(spark):
    chosen = random.Random(3)
    parts = {"en": "the and with house reading that".split(), "de": "der und mit haus lesen das nicht".split(), "fr": "le et avec maison lire que été".split()}
    rows = [(at, " ".join(chosen.choices(parts[lang], k=12)), lang) for at, lang in enumerate([*parts] * 40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages, model = language_id.learn_languages(df.where("doc_id < 90").union(spark.createDataFrame([(900, None, "en"), (901, "x", None)], df.schema)))
    tested = language_id.identify_language(df.where("doc_id >= 90"), languages, model).collect()
    assert sum(row.lang == row.lang_pred for row in tested) >= 29 and all(0 < row.score <= 1 for row in tested)
    odd = language_id.identify_language(frame(spark, [None, "", "12 !?", "ab"]), languages, model).orderBy("doc_id").collect()
    assert [row.lang_pred == "und" for row in odd] == [True, True, True, False]
    assert learn_nothing(spark, df) == {"und"}


def learn_nothing(spark, df):
    languages, model = language_id.learn_languages(df.limit(0))
    return {row.lang_pred for row in language_id.identify_language(df, languages, model).collect()}


def test_texts_like_the_target_score_higher(spark):
    texts = ["calm prose about rivers and hills"] * 30 + ["QX9 77 #!! zzkq 0x0f"] * 30 + [None, ""]
    df = frame(spark, texts)
    rows = domain_scores(df)
    assert rows[0].lm_score > 0 > rows[40].lm_score
    assert rows[60].lm_score is None and rows[61].lm_score is None


def domain_scores(df):
    """Scores by id, the first 30 texts being the target."""
    return lm_scoring.score_texts(df, F.col("doc_id") < 30, ["doc_id"]).orderBy("doc_id").collect()


def test_texts_that_differ_in_words_or_their_order_score_differently(spark):
    for target, other in [("model 12 of 34", "model 98 of 76"), ("dog bites man", "man bites dog")]:
        rows = domain_scores(frame(spark, [target] * 30 + [other] * 30))
        assert rows[0].lm_score > 0 > rows[40].lm_score


def test_new_texts_are_scored_by_what_was_counted(spark):
    texts = frame(spark, ["calm river"] * 30 + ["loud street"] * 30 + ["a calm river", "a loud street"])
    rows = lm_scoring.score_texts(texts, F.col("doc_id") < 30, ["doc_id"], is_counted=F.col("doc_id") < 60).orderBy("doc_id").collect()
    assert rows[60].lm_score > 0 > rows[61].lm_score


def plain_losses(texts, targets):
    """Losses of both models in bits per word, counted anew without each text."""
    sequences = [["<begin>", *words_of(text), "<end>"] if words_of(text) else [] for text in texts]
    pairs = [Counter(zip(words, words[1:])) for words in sequences]
    before = [Counter(words[:-1]) for words in sequences]
    vocabulary = len(set().union(*before))
    size = lambda ids: sum(sum(before[i].values()) for i in ids)
    share = size(targets) / size(range(len(texts)))
    for own in range(len(texts)):
        if not sequences[own]:
            yield None, None
            continue
        losses = []
        for ids, scale in [(targets, share), (range(len(texts)), 1)]:
            pair_counts = sum((pairs[i] for i in ids if i != own), Counter())
            counts = sum((before[i] for i in ids if i != own), Counter())
            added = lm_scoring.SMOOTHING * scale
            bits = [-math.log2((pair_counts[v, w] + added) / (counts[v] + added * vocabulary)) for v, w in zip(sequences[own], sequences[own][1:])]
            losses.append(sum(bits) / len(bits))
        yield tuple(losses)


@pytest.mark.parametrize("common", [0, 7, 1 << 18])
def test_losses_equal_those_of_plainly_counted_models(spark, monkeypatch, common):
    """Whether words are counted in every task or in blocks makes no difference."""
    monkeypatch.setattr(lm_scoring, "COMMON_GRAMS", common)
    monkeypatch.setattr(lm_scoring, "BLOCK_GRAMS", 50)
    monkeypatch.setattr(lm_scoring, "BLOCK_TEXTS", 5)
    random.seed(4)
    texts = [" ".join(random.choices("the river runs past Old hills 42 and über".split(), k=random.randint(1, 30))) for _ in range(25)]
    texts += [None, "", "?!", texts[0], "word " * 3000, "unique words only"]
    rows = lm_scoring.score_texts(frame(spark, texts), F.col("doc_id") % 3 == 0, ["doc_id", "n_words"]).orderBy("doc_id").collect()
    expected = list(plain_losses(texts, range(0, len(texts), 3)))
    assert [row.doc_id for row in rows] == list(range(len(texts)))
    for row, losses in zip(rows, expected):
        assert (row.target_bits, row.background_bits) == (losses if losses[0] is None else pytest.approx(losses))
