"""Extract the main text of web pages with a probabilistic model over the page tree.

A page is read as a tree of block elements whose leaves are text blocks. Each node is
either main content or not, a hidden state with two kinds of evidence: what the node
itself looks like (tag, class names, length, share of link text), and the states of
its parent and children. Messages passed up and then down the tree give every text
block the probability of being main content given the whole page.

All probabilities are counted on labelled pages (``page_layouts``).
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm.page_layouts import MAIN_SLOTS, SLOT_WORDS, random_layout

#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "template", "noscript", "title", "head", "svg", "iframe", "object", "select", "textarea", "button"}
#: Elements that a page's head may hold; any other begins the body, whose tag may be missing.
OF_HEAD = {"title", "meta", "link", "style", "script", "base", "noscript", "template", "head", "html"}
#: Elements that stand inside a line of text and do not end a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag that ends an open element of the listed kinds.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NAME_PARTS = re.compile(r"[a-z]+")


@dataclass
class Tree:
    """Nodes in page order; the parent of each comes before it. Node 0 is the page."""

    parents: list[int] = field(default_factory=lambda: [-1])
    signs: list[list[str]] = field(default_factory=lambda: [["tag:page"]])
    texts: list[str | None] = field(default_factory=lambda: [None])  # None for elements
    marked: set[int] = field(default_factory=set)  # elements with a data-main attribute, as training pages have


class _Reader(HTMLParser):
    """Builds the tree of one page; missing and misplaced end tags are tolerated."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tree = Tree()
        self.open: list[tuple[str, int]] = [("", 0)]  # block elements and their nodes
        self.hidden: list[str] = []
        self.pieces: list[str] = []
        self.link_characters, self.links = 0, 0

    def end_block(self) -> None:
        """Turn the text gathered so far into a text block under the innermost element."""
        text = " ".join("".join(self.pieces).split())
        if text:
            share = self.link_characters / len(text)
            self.tree.parents.append(self.open[-1][1])
            self.tree.signs.append([
                f"in:{self.open[-1][0]}",
                f"length:{min(8, int(math.log2(len(text) + 1)))}",
                f"links:{'none' if share == 0 else 'some' if share < 0.5 else 'most'}",
                f"sentence:{text[-1] in '.!?:;…'}",
            ])
            self.tree.texts.append(text)
        self.pieces, self.link_characters, self.links = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden == ["head"] and tag not in OF_HEAD:
            self.hidden = []
        if self.hidden or tag in HIDDEN:
            if tag not in VOID and (not self.hidden or tag in HIDDEN):
                self.hidden.append(tag)
            if tag == "body":
                self.hidden = []
            else:
                return
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.pieces.append(" ")
            return
        self.end_block()
        if tag in VOID:
            return
        closes = ENDS_OPEN.get(tag, set()) | {"p"}
        while self.open[-1][0] in closes:
            self.open.pop()
        names = {f"name:{part}" for key, value in attrs if key in ("class", "id", "role") and value for part in NAME_PARTS.findall(value.lower())}
        self.tree.parents.append(self.open[-1][1])
        self.tree.signs.append([f"tag:{tag}", *sorted(names)])
        self.tree.texts.append(None)
        self.open.append((tag, len(self.tree.parents) - 1))
        if ("data-main", None) in attrs:
            self.tree.marked.add(self.open[-1][1])

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag) :]
            return
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden = []
        if not self.hidden:
            self.pieces.append(data)
            if self.links:
                self.link_characters += len(data.strip())


def read_page(html: str) -> Tree:
    """The tree of a page's block elements and text blocks."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.tree


def labelled_pages(pages: int = 1500, seed: int = 7) -> Iterator[tuple[Tree, list[bool]]]:
    """Training pages: random layouts filled with made-up words, and which nodes are main content.

    A node is main content if it is or lies in a marked element and holds main text.
    """
    chosen = random.Random(seed)

    def fill(match: re.Match) -> str:
        kind = match[1]
        low, high = SLOT_WORDS[kind]
        words = ["o" * chosen.randint(2, 9) for _ in range(chosen.randint(low, high))]
        return ("§" if kind in MAIN_SLOTS else "") + " ".join(words) + ("." if kind in ("main", "talk") or chosen.random() < 0.6 else "")

    for _ in range(pages):
        tree = read_page(re.sub(r"\{(main|short|side|menu|talk)\}", fill, random_layout(chosen)))
        holds = ["§" in (text or "") for text in tree.texts]
        for node in range(len(holds) - 1, 0, -1):
            holds[tree.parents[node]] |= holds[node]
        within = [False] * len(holds)
        for node, parent in enumerate(tree.parents):
            within[node] = node in tree.marked or (parent >= 0 and within[parent])
        yield tree, [a and b for a, b in zip(holds, within)]


#: Kinds of nodes: text blocks, and elements of any tag.
TEXT, ELEMENT = "text", "element"


def _any_kind(tree: Tree, node: int) -> str:
    return ELEMENT if tree.texts[node] is None else TEXT


def _kind(tree: Tree, node: int) -> str:
    """What a node is to its parent: text, or an element's tag and whether it has names."""
    if tree.texts[node] is not None:
        return TEXT
    return tree.signs[node][0] + (" named" if len(tree.signs[node]) > 1 else "")


#: Weight of a node's signs against its neighbours: signs of one node are not independent.
SIGN_WEIGHT = 0.4
#: Elements full of blocks that look alike say no more than so many of these blocks.
MOST_ALIKE = 4


class MainTextModel:
    """Evidence of signs and states of neighbours, as likelihood ratios of main content to the rest.

    How closely a node follows the state of its parent depends on what it is: text and
    plain paragraphs nearly always do, an element with a class name or a form often
    does not. Steps are therefore counted apart for every tag, with and without names.
    """

    def __init__(self, pages: Iterator[tuple[Tree, list[bool]]]):
        signs, steps, states = (Counter(), Counter()), Counter(), Counter()
        for tree, main in pages:
            for node, parent in enumerate(tree.parents):
                states[main[node]] += 1
                signs[main[node]].update(tree.signs[node])
                if parent >= 0:
                    for kind in (_kind(tree, node), _any_kind(tree, node)):
                        steps[kind, main[parent], main[node]] += 1
        self.evidence = {
            sign: (((signs[1][sign] + 1) / (states[True] + 2)) / ((signs[0][sign] + 1) / (states[False] + 2))) ** SIGN_WEIGHT
            for sign in signs[0] | signs[1]
        }

        def share(kind: str, parent: bool, expected: float, weight: int) -> float:
            return (steps[kind, parent, True] + weight * expected) / (steps[kind, parent, True] + steps[kind, parent, False] + weight)

        #: Share of main content among the children of main and of other elements, for each kind of child.
        self.main_after = {kind: (share(kind, True, 0.5, 2), share(kind, False, 0.5, 2)) for kind in (TEXT, ELEMENT)}
        after_main, after_rest = self.main_after[ELEMENT]
        for kind in {kind for kind, _, _ in steps} - {TEXT, ELEMENT}:
            self.main_after[kind] = share(kind, True, after_main, 8), share(kind, False, after_rest, 8)

    def odds(self, tree: Tree, whole_page: float = 1.0) -> list[float]:
        """Odds of being main content for every node, given the whole page and the odds that all of it is an article."""
        bounded = lambda odds: min(max(odds, 1e-60), 1e60)
        steps = [self.main_after.get(_kind(tree, node)) or self.main_after[_any_kind(tree, node)] for node in range(len(tree.texts))]
        looks = [(tree.parents[max(parent, 0)], *own) for parent, own in zip(tree.parents, tree.signs)]
        alike = Counter(looks)
        below = [bounded(math.prod(self.evidence.get(sign, 1.0) for sign in own) ** min(1, MOST_ALIKE / alike[look])) for own, look in zip(tree.signs, looks)]
        below[0] *= whole_page
        message = [1.0] * len(below)
        for node in range(len(below) - 1, 0, -1):  # upward: children come after their parents
            odds, (after_main, after_rest) = below[node], steps[node]
            message[node] = (after_main * odds + 1 - after_main) / (after_rest * odds + 1 - after_rest)
            below[tree.parents[node]] = bounded(below[tree.parents[node]] * message[node])
        odds = below[:]
        for node in range(1, len(odds)):  # downward: the parent's odds without this child's own message
            parent, (after_main, after_rest) = bounded(odds[tree.parents[node]] / message[node]), steps[node]
            odds[node] = bounded(below[node] * (after_main * parent + after_rest) / ((1 - after_main) * parent + 1 - after_rest))
        return odds

    def main_text(self, html: str) -> str:
        """Text blocks that are more likely main content than not, one per line.

        If there are none, nothing stands around the article, and the page is taken as one.
        """
        tree = read_page(html)
        for whole_page in (1.0, 1e30):
            found = [text for text, odds in zip(tree.texts, self.odds(tree, whole_page)) if text is not None and odds > 1]
            if found:
                break
        return "\n".join(found)


def extract_main_text(df: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """Add the main text of each whole page; empty for null, empty and text-free pages.

    Character references are decoded, white space inside a block becomes one space,
    and blocks stand in page order on lines of their own. A column of the output's
    name is replaced, all others stay.
    """
    shared = df.sparkSession.sparkContext.broadcast(MainTextModel(labelled_pages()))

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([shared.value.main_text(page.as_py() or "") for page in pages], pa.string())

    return df.withColumn(output, extract(F.col(html)))
