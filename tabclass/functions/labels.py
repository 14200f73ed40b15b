"""Matching free label text with known classes."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

CLASSES = ("alba", "rubra", "lutea", "caerulea")
#: Unicode white space and combining marks, which may surround a class name.
AROUND = r"[\p{IsWhite_Space}\p{M}]*"


@cache
def letter_forms() -> dict[str, str]:
    """Every letter's forms: all characters that are it but for case and accents."""
    forms: dict[str, str] = {}
    for code in range(sys.maxunicode + 1):
        character = chr(code)
        base, *marks = unicodedata.normalize("NFD", character)
        if base.isalpha() and all(unicodedata.category(mark).startswith("M") for mark in marks):
            forms[base.lower()] = forms.get(base.lower(), "") + character
    return forms


def class_pattern(name: str) -> str:
    """A pattern for a whole text that says ``name``, whatever its case, accents and surrounding white space."""
    letters = [f"[{letter_forms().get(letter, letter)}]" for letter in name.lower()]
    return f"^{AROUND}" + r"\p{M}*".join(letters) + AROUND + r"\z"


def known_class(label: Column, classes: Sequence[str] = CLASSES) -> Column:
    """The class that a label names, ignoring case, accents and white space at both ends; else null."""
    return F.coalesce(*[F.when(label.rlike(class_pattern(name)), F.lit(name)) for name in classes])
