"""Main text of web pages by a tree-structured graphical model over the document's elements.

Every block element is a binary variable, main text or not. Its tag, class words, text length and share of
links give local evidence; parent and child are tied by a potential, since main text mostly lies in main
text. One sum-product pass up the tree and one down give each element's exact marginal. Weights and
potentials are learned from labelled pages, see `page_examples`.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kilang.llm.page_examples import labelled_pages

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template textarea title select option button svg iframe object".split())
# Elements whose start ends an open element of the second set.
ENDS_ITEM = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ITEM_LISTS = frozenset("ul ol dl table".split())
TRAINING_PAGES = 600


class Page(HTMLParser):
    """Block elements in page order, parents first, and the text runs that lie in them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.traits, self.marks = [-1], [["tag=root"]], [None]
        self.lengths, self.linked = [0], [0]
        self.runs: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("", 0)]
        self.buffer: list[str] = []
        self.hidden = self.link = 0
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self.buffer).split())
        self.buffer.clear()
        if text:
            at = self.open[-1][1]
            self.runs.append((at, text))
            self.lengths[at] += len(text)

    def _end(self, depth: int) -> None:
        self._flush()
        self.hidden -= sum(name in HIDDEN for name, _ in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.link += tag == "a"
            return
        self.link = 0
        if tag in EMPTY:
            self.buffer.append(" ")
            return
        closes = ENDS_ITEM.get(tag, {"p"})
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth][0]
            if name in closes:
                self._end(depth)
                break
            if name in ITEM_LISTS or name not in ("p", "tr", "li", "dt", "dd", "td", "th") and closes == {"p"}:
                break
        self._flush()
        given = dict(attrs)
        words = re.findall(r"[a-z]+", " ".join(filter(None, map(given.get, ("class", "id", "role")))).lower())
        self.parents.append(self.open[-1][1])
        self.traits.append([f"tag={tag}", *{f"word={word.removesuffix('s')}" for word in words}])
        self.marks.append(given.get("data-main"))
        self.lengths.append(0)
        self.linked.append(0)
        self.open.append((tag, len(self.parents) - 1))
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.link = 0 if tag == "a" else self.link
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self._end(depth)
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.buffer.append(data)
            if self.link:
                self.linked[self.open[-1][1]] += len(data)

    def features(self) -> list[list[str]]:
        """Traits of each element, with whether it holds more than a few words and its share of link text, descendants included."""
        lengths, linked = self.lengths[:], self.linked[:]
        for at in range(len(lengths) - 1, 0, -1):
            lengths[self.parents[at]] += lengths[at]
            linked[self.parents[at]] += linked[at]
        return [
            [*own, f"length={length > 200}", f"links={min(4, 4 * link // (length + 1))}"]
            for own, length, link in zip(self.traits, lengths, linked)
        ]


Ties = tuple[tuple[float, float], tuple[float, float]]


class Model(NamedTuple):
    weights: dict[str, float]  # log-odds of main text that each feature adds
    bias: float
    ties: dict[str, Ties]  # by the child's tag trait: chance of [parent][child]; "" for unseen tags


def _labels(page: Page) -> list[int]:
    labels: list[int] = []
    for parent, mark in zip(page.parents, page.marks):
        labels.append(int(mark) if mark else labels[parent] if parent >= 0 else 0)
    return labels


def fit(pages: list[str], steps: int = 800) -> Model:
    """Learn from pages labelled with ``data-main``, a bounded sample held in memory.

    Counts of (parent, child) labels per tag give the potentials. Logistic regression gives the local
    evidence; it starts from the tag's own share of main text, which the potentials already carry.
    """
    patterns: Counter[tuple[str, frozenset[str], int]] = Counter()
    seen = defaultdict(lambda: np.full((2, 2), 0.2))
    for page in map(Page, pages):
        labels = _labels(page)
        patterns.update(
            (own[0], frozenset(own[1:]), label) for own, label in zip(page.features()[1:], labels[1:])
        )
        for parent, label, own in zip(page.parents[1:], labels[1:], page.traits[1:]):
            for tag in (own[0], ""):
                seen[tag][labels[parent], label] += 1
    names = {name: at for at, name in enumerate(sorted({name for _, own, _ in patterns for name in own}))}
    given = np.zeros((len(patterns), len(names)))
    for row, (_, own, _) in enumerate(patterns):
        given[row, [names[name] for name in own]] = 1
    truth = np.array([label for _, _, label in patterns], float)
    start = np.array([math.log(seen[tag][:, 1].sum() / seen[tag][:, 0].sum()) for tag, _, _ in patterns])
    share = np.array(list(patterns.values()), float) / patterns.total()
    weights, bias, scale = np.zeros(len(names)), 0.0, share @ given + 1e-4  # rare features take longer steps
    for _ in range(steps):
        wrong = share * (truth - 1 / (1 + np.exp(-(given @ weights + bias + start))))
        weights += (wrong @ given - 2e-5 * weights) / scale
        bias += wrong.sum()
    ties = {tag: counts / counts.sum(axis=1, keepdims=True) for tag, counts in seen.items()}
    return Model(dict(zip(names, weights.tolist())), float(bias), {tag: tuple(map(tuple, chance.tolist())) for tag, chance in ties.items()})


def marginals(page: Page, model: Model) -> list[float]:
    """Log-odds that each element is main text, given the whole tree."""
    weight, parents = model.weights.get, page.parents
    ties = [model.ties.get(own[0], model.ties[""]) for own in page.traits]
    belief = [model.bias + sum(weight(name, 0.0) for name in own) for own in page.features()]
    upward = [0.0] * len(belief)
    for at in range(len(belief) - 1, 0, -1):
        (none, enter), (leave, stay) = ties[at]
        odds = math.exp(max(-50.0, min(50.0, belief[at])))
        upward[at] = math.log((stay * odds + leave) / (enter * odds + none))
        belief[parents[at]] += upward[at]
    for at in range(1, len(belief)):
        (none, enter), (leave, stay) = ties[at]
        odds = math.exp(max(-50.0, min(50.0, belief[parents[at]] - upward[at])))
        belief[at] += math.log((stay * odds + enter) / (leave * odds + none))
    return belief


def main_text(html: str, model: Model) -> str:
    """The main text: blocks in page order, joined by a space, each with single spaces inside."""
    page = Page(html)
    belief = marginals(page, model)
    return " ".join(text for at, text in page.runs if belief[at] > 0)


def extract(pages: DataFrame, model: Model | None = None, html: str = "html") -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text; empty where there is none or html is null.

    Whole pages are read, whatever their length, and broken markup is closed as browsers do. Rows are
    independent and other columns pass through. The default model is fitted to ``TRAINING_PAGES`` pages.
    """
    learned = model or fit(labelled_pages(TRAINING_PAGES))
    others = [name for name in pages.columns if name not in (html, "text")]

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page, learned) if page else "" for page in batch[html]]
            yield batch[others].assign(text=texts)

    schema = T.StructType([pages.schema[name] for name in others]).add("text", T.StringType())
    return pages.select(*others, html).mapInPandas(extracted, schema)
