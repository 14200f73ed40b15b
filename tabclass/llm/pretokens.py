"""Split texts into pre-tokens and number the distinct ones.

Tokenizers work on each pre-token alone, so results are computed once per distinct
pre-token and looked up for the rest. A table of them is kept per worker; it is
emptied between groups of texts when full, which costs time and changes no result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex

#: How byte-level vocabularies split texts before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Most pre-tokens, and characters in them, that a table holds when a group begins.
HELD, HELD_CHARACTERS = 200_000, 8_000_000
#: Texts are taken in groups of about so many characters.
GROUP_CHARACTERS = 250_000


def latin_splitter() -> Callable[[str], list[str]]:
    """Splits texts of characters up to U+00FF exactly as SPLIT_PATTERN does, only faster."""
    letters, numbers, spaces = ("".join(f"\\x{c:02x}" for c in range(256) if regex.match(kind, chr(c))) for kind in (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(
        f" ?[{letters}]+| ?[{numbers}]+|'(?:[stmd]|re|ve|ll)| ?[^{spaces}{letters}{numbers}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    ).findall


def text_groups(texts: pa.Array) -> Iterator[list[str]]:
    """Consecutive texts of a column in groups of bounded size; a longer text is a group of its own, a null one is empty."""
    group, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        if group and size + len(text) > GROUP_CHARACTERS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


class _Numbers(dict):
    """Numbers strings in the order in which they first appear."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class PretokenTable:
    """The distinct pre-tokens seen by a worker, numbered from 0."""

    def __init__(self):
        self._split_latin, self._split_any = latin_splitter(), regex.compile(SPLIT_PATTERN).findall
        self.clear()

    def clear(self) -> None:
        self._numbers = _Numbers()
        self._taken, self._characters = 0, 0

    def full(self) -> bool:
        return len(self._numbers) > HELD or self._characters > HELD_CHARACTERS

    def number(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all pre-tokens of the texts in their order, and where each text's begin."""
        number = self._numbers.__getitem__
        numbers, counts = [np.zeros(0, np.int32)], [0]
        for text in texts:
            try:
                text.encode("latin-1")
                pieces = self._split_latin(text)
            except UnicodeEncodeError:
                pieces = self._split_any(text)
            numbers.append(np.fromiter(map(number, pieces), np.int32, len(pieces)))
            counts.append(len(pieces))
        return np.concatenate(numbers), np.cumsum(counts)

    def take_new(self) -> list[str]:
        """Pre-tokens numbered since the last call, in order of their numbers."""
        new = list(islice(reversed(self._numbers), len(self._numbers) - self._taken))[::-1]
        self._taken = len(self._numbers)
        self._characters += sum(map(len, new))
        return new
