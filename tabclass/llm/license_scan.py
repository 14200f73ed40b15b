"""Find licence notices in texts by the positions of their rarest words.

The notices form a small index: the two rarest mandatory words of each (by inverse
document frequency over all notices) with their positions. In a text, every
occurrence of such a word proposes where its notices would begin; only beginnings
that both rare words agree on are looked at. There the words of the notice are
compared one by one at their relative positions. A notice is found if all mandatory
ones match, whatever stands around them; how much of its total weight the matching
words carry is its score.

Everything is one expression per row: no join, no shuffle, no Python on executors.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.llm.license_templates import NOTICES, PHRASES

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _mandatory(words: list[str], phrases: list[str]) -> list[bool]:
    """Which words of a notice belong to one of its mandatory phrases."""
    marks = [False] * len(words)
    for phrase in map(str.split, phrases):
        for at in range(len(words) - len(phrase) + 1):
            if words[at : at + len(phrase)] == phrase:
                marks[at : at + len(phrase)] = [True] * len(phrase)
    return marks


def _index() -> tuple[list[dict], list[dict[str, list[tuple[int, int]]]]]:
    """All notices, and for their rarest and second rarest mandatory word the postings (notice, position)."""
    entries = [(label, text.split(), [text], True) for label, text in PHRASES]
    entries += [(label, text.split(), phrases, False) for label, text, phrases in NOTICES]
    frequency = Counter(word for _, words, _, _ in entries for word in set(words))
    weight = {word: math.log((len(entries) + 1) / count) for word, count in frequency.items()}
    notices, postings = [], [{}, {}]
    for number, (label, words, phrases, short) in enumerate(entries):
        marks = _mandatory(words, phrases)
        notices.append({"label": label, "short": short, "words": words, "mandatory": marks, "weights": [weight[w] for w in words]})
        rarest = sorted((at for at in range(len(words)) if marks[at]), key=lambda at: (-weight[words[at]], at))
        for rank, own in enumerate(postings):
            at = rarest[min(rank, len(rarest) - 1)]
            own.setdefault(words[at], []).append((number, at))
    return notices, postings


def _array(values: list) -> Column:
    return F.array(*map(F.lit, values))


def _beginnings(words: Column, postings: dict[str, list[tuple[int, int]]]) -> Column:
    """Every (notice, first word) that some occurrence of a posted word proposes."""
    index = F.create_map(*(
        part
        for word, places in postings.items()
        for part in (F.lit(word), F.array(*(F.struct(F.lit(n).alias("notice"), F.lit(at).alias("at")) for n, at in places)))
    ))
    placed = F.transform(words, lambda word, at: F.when(F.array_contains(_array(list(postings)), word), F.struct(word.alias("word"), at.alias("at"))))
    found = F.filter(placed, lambda hit: hit.isNotNull())
    return F.flatten(F.transform(found, lambda hit: F.transform(
        index[hit["word"]], lambda posted: F.struct(posted["notice"].alias("notice"), (hit["at"] - posted["at"]).alias("first")))))


def scan_licenses(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the word count and the licence notices found in the whole of each text.

    New columns: ``n_words``, and ``license_matches``, an array of (label, short,
    first, share): ``short`` marks the plain phrases, ``first`` is the number of
    the notice's first word in the text from 0, ``share`` the matching weight.
    Null and empty texts have no words and no matches. Columns of these names are
    replaced; all others stay.
    """
    notices, postings = _index()
    table = F.array(*(
        F.struct(
            F.lit(n["label"]).alias("label"), F.lit(n["short"]).alias("short"), _array(n["words"]).alias("words"),
            _array(n["mandatory"]).alias("mandatory"), _array(n["weights"]).alias("weights"), F.lit(sum(n["weights"])).alias("total"),
        )
        for n in notices
    ))
    words = F.col("__words")

    def compare(place: Column) -> Column:
        notice = F.get(table, place["notice"])
        same = F.transform(notice["words"], lambda word, at: F.coalesce(F.get(words, place["first"] + at) == word, F.lit(False)))
        complete = F.forall(F.zip_with(same, notice["mandatory"], lambda met, must: met | ~must), lambda met: met)
        share = F.aggregate(F.zip_with(same, notice["weights"], lambda met, weight: F.when(met, weight).otherwise(0.0)), F.lit(0.0), lambda a, b: a + b)
        return F.when(complete, F.struct(
            notice["label"].alias("label"), notice["short"].alias("short"), place["first"].cast("long").alias("first"),
            F.least(F.lit(1.0), share / notice["total"]).alias("share"),
        ))

    split = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), WORD_BREAK), "")
    both = F.array_intersect(_beginnings(words, postings[0]), _beginnings(words, postings[1]))
    matches = F.filter(F.transform(both, compare), lambda match: match.isNotNull())
    nothing = F.filter(F.transform(F.array().cast("array<struct<notice:int,first:int>>"), compare), lambda match: F.lit(False))
    return (
        df.withColumn("__words", split)
        .withColumns({
            "n_words": F.size(words).cast("long"),
            "license_matches": F.when(F.arrays_overlap(words, _array(list(postings[0]))), matches).otherwise(nothing),
        })
        .drop("__words")
    )


def joined_labels(matches: Column) -> Column:
    """The distinct labels of matches, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda match: match["label"]))), ",")
