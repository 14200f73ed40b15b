"""Word-share features of free text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE_RUN = "[ \\t\\n\\r\\f\\u000B]+"

# Function words per language; each feature is the share of tokens in its list.
LANGUAGE_WORDS = {
    "f_en": ("the", "and", "of"),
    "f_de": ("der", "die", "und"),
    "f_es": ("el", "los", "y"),
    "f_fr": ("le", "les", "et"),
}


def tokens(text: Column) -> Column:
    """Lower-cased text split at every white-space run; leading and trailing runs
    give empty first and last tokens, which count."""
    return F.split(F.lower(text), WHITESPACE_RUN, -1)


def _word_pattern(words: Sequence[str]) -> str:
    """A whole token equal to one of ``words``: not touching a non-space character."""
    space = WHITESPACE_RUN[:-1]  # the character class without its "+"
    alternatives = "|".join(words)
    return f"(?<!{space.replace('[', '[^', 1)})(?:{alternatives})(?!{space.replace('[', '[^', 1)})"


def word_shares(text: Column, words: Mapping[str, Sequence[str]] = LANGUAGE_WORDS) -> list[Column]:
    """Share of tokens equal to each list's words, counted with regular
    expressions over the text (no token arrays are built): a text with r
    white-space runs has r + 1 tokens."""
    lowered = F.lower(text)
    total = F.regexp_count(lowered, F.lit(WHITESPACE_RUN)) + 1
    out = []
    for name, vocab in words.items():
        hits = F.regexp_count(lowered, F.lit(_word_pattern(vocab)))
        out.append(F.when(text.isNotNull(), hits.cast("double") / total).alias(name))
    return out
