"""Count unigram-model tokens of texts, scoring shared word beginnings once.

A unigram model splits a word into the pieces with the highest total score. The
best score of a word's beginning does not depend on what follows, so the distinct
words of a group of texts are put in a trie: each node holds the best score and
piece count of the letters up to it, computed once for all words that share them.
Words end at nodes whose counts then serve every occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm.pretokens import PretokenTable, text_groups

def scores_from_ranks(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Unigram scores for a ranked vocabulary: log-probabilities falling with the rank (Zipf's law)."""
    total = math.log(sum(1 / (rank + 2.7) for rank in ranks.values()))
    return {token: -math.log(rank + 2.7) - total for token, rank in ranks.items()}


class UnigramCounter:
    """Counts the pieces of the best split of words. Every single byte must be a piece."""

    def __init__(self, scores: dict[bytes, float]):
        missing = [byte for byte in range(256) if bytes([byte]) not in scores]
        if missing:
            raise ValueError(f"the vocabulary lacks the bytes {missing[:5]}")
        self.scores = scores
        # Lengths above 2 of the pieces that end in given three bytes: only these are tried.
        lengths: dict[bytes, set[int]] = {}
        for piece in scores:
            if len(piece) > 2:
                lengths.setdefault(piece[-3:], set()).add(len(piece))
        self.lengths = {ending: sorted(own) for ending, own in lengths.items()}
        self._start()

    def _start(self) -> None:
        self._pretokens, self._counts = PretokenTable(), np.zeros(0, np.int64)

    def __getstate__(self) -> dict:
        return {"scores": self.scores, "lengths": self.lengths}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def count_words(self, words: list[str]) -> np.ndarray:
        """Number of pieces of each word.

        Sorted words visit the trie depth first, so the scores along the current
        branch are all that has to be kept.
        """
        score_of, lengths_of = self.scores.get, self.lengths.get
        branch, best, pieces = b"", [0.0], [0]
        counts = np.zeros(len(words), np.int64)
        for word, number in sorted((word.encode(), number) for number, word in enumerate(words)):
            shared = len(commonprefix((word, branch)))
            del best[shared + 1 :], pieces[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, count = best[end - 1] + score_of(word[end - 1 : end]), pieces[end - 1]
                if end > 1:
                    score = score_of(word[end - 2 : end])
                    if score is not None and best[end - 2] + score > top:
                        top, count = best[end - 2] + score, pieces[end - 2]
                    for length in lengths_of(word[end - 3 : end], ()) if end > 2 else ():
                        if length > end:
                            break
                        score = score_of(word[end - length : end])
                        if score is not None and best[end - length] + score > top:
                            top, count = best[end - length] + score, pieces[end - length]
                best.append(top)
                pieces.append(count + 1)
            branch = word
            counts[number] = pieces[-1]
        return counts

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of pieces of each whole text."""
        if self._pretokens.full():
            self._start()
        words, bounds = self._pretokens.number(texts)
        self._counts = np.concatenate([self._counts, self.count_words(self._pretokens.take_new())])
        return np.diff(np.concatenate([[0], np.cumsum(self._counts[words])])[bounds])


def count_tokens(df: DataFrame, scores: dict[bytes, float], text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of unigram tokens of the whole of each text.

    Null and empty texts have none. Equal splits go to the one with the shorter last
    piece. A column of that name is replaced; all others stay.
    """
    shared = df.sparkSession.sparkContext.broadcast(UnigramCounter(scores))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for group in text_groups(texts):
                yield pa.array(shared.value.count(group))

    return df.withColumn("n_tokens", count(F.col(text)))
