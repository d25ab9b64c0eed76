"""Main text of web pages, by a graphical model over the element tree.

Every block element is content or surroundings. What the element looks like
(name, class words, length, links) speaks for one or the other, and a
parent-child potential says how well the states of neighbours go together.
Messages passed up and down the tree give each element's exact marginal, so a
short line inside an article stays and a long one inside a comment goes. The
weights are trained on labelled pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from html import unescape
from math import exp

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.labelled_pages import PAGES
from clickscope.sources.files import read_table

#: A quote begins a value only right after an equals sign.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""(class|id|role|main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_PART = re.compile(r"[a-z]+")
#: Elements whose content is never shown as text.
_HIDDEN = {"script", "style", "template", "noscript", "svg", "iframe", "textarea", "select"}
_ENDINGS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE) for tag in _HIDDEN}
#: What can stand in a head. Anything else ends it, as its end tag may be left out.
_IN_HEAD = re.compile(
    r"""\s+|<!--.*?(?:-->|\Z)|<[!?][^>]*>
    |<(script|style|template|noscript|noframes)(?=[\s/>])[^>]*>.*?</\1(?=[\s/>])[^>]*>
    |<title(?=[\s/>])[^>]*>(?:(?!</?(?:title|head|body)(?=[\s/>])).)*+</title[^>]*>
    |<(?:meta|link|base|basefont|bgsound)(?=[\s/>])(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+>
    |</(?!(?:head|body|html|br)(?=[\s/>]))[a-z][^>]*>""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
#: Start and end tags of select and svg, outside of comments and raw text.
_PAIRED = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|template|noscript|iframe|textarea)(?=[\s/>])[^>]*>(?<!/>).*?(?:</\1(?=[\s/>])|\Z)
    |<(/?)(select|svg)(?=[\s/>])(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+>""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
#: Elements that run along in the text of the block around them.
_INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr br input".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when the next of their kind starts.
_ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}


class Element:
    """A block element: its parent's number, its name and attributes, and the
    characters of its own text, in links and in all."""

    __slots__ = ("parent", "tag", "names", "label", "chars", "linked")

    def __init__(self, parent: int, tag: str, attributes: str, label: str | None):
        self.parent, self.tag, self.label = parent, tag, label
        self.names, self.chars, self.linked = [], 0, 0
        if attributes:
            for name, *values in _ATTRIBUTE.findall(attributes):
                value = "".join(values).lower()
                if name.lower() == "main":
                    self.label = value
                else:
                    self.names += _NAME_PART.findall(value)

    def features(self) -> list[str]:
        size = "none" if not self.chars else "short" if self.chars < 40 else "line" if self.chars < 100 else "long"
        found = [f"tag {self.tag}", f"text {size}", *{f"name {n.removesuffix('s')}" for n in self.names}]
        if self.chars >= 400:
            found.append("text very long")
        if self.linked * 2 > self.chars:
            found.append("links")
        return found


def _closed(html: str) -> dict[int, int]:
    """Where each select and svg ends, by where it starts. Those that are never
    closed are left out, also if a later one of their kind is closed."""
    ends, starts = {}, {"select": [], "svg": []}
    for match in _PAIRED.finditer(html):
        if match[3]:
            waiting = starts[match[3].lower()]
            if not match[2]:
                if not match[0].endswith("/>"):
                    waiting.append(match.start())
            elif waiting:
                ends[waiting.pop()] = match.end()
    return ends


def parse(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The block elements in page order, parents first, and the text blocks
    as (element number, text). Missing end tags are filled in as browsers do."""
    elements = [Element(-1, "page", "", None)]
    blocks: list[tuple[int, str]] = []
    open_now, run, at, links = [0], [], 0, 0
    closed: dict[int, int] | None = None

    def close_run() -> None:
        if run:
            text = " ".join(unescape("".join(run)).split())
            if text:
                blocks.append((open_now[-1], text))
                elements[open_now[-1]].chars += len(text)
            run.clear()

    while match := _TAG.search(html, at):
        if match.start() > at:
            run.append(html[at : match.start()])
            if links:
                elements[open_now[-1]].linked += match.start() - at
        at = match.end()
        end, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if tag == "head" and not end:
            while match := _IN_HEAD.match(html, at):
                at = match.end()
            continue
        if tag in _HIDDEN and not end:
            if attributes.endswith("/"):
                continue
            if tag in ("select", "svg"):
                closed = _closed(html) if closed is None else closed
                at = closed.get(match.start(), at)
            else:
                ending = _ENDINGS[tag].search(html, at)
                at = ending.end() if ending else len(html)
            continue
        if tag in _INLINE:
            if tag == "a":
                links = 0 if end else 1
            elif tag == "br":
                run.append(" ")
            continue
        close_run()
        links = 0
        if end:
            for depth in range(len(open_now) - 1, 0, -1):
                if elements[open_now[depth]].tag == tag:
                    del open_now[depth:]
                    break
            continue
        while len(open_now) > 1 and elements[open_now[-1]].tag in _ENDED_BY.get(tag, set()) | {"p"}:
            open_now.pop()
        elements.append(Element(open_now[-1], tag, attributes, elements[open_now[-1]].label))
        if tag not in _VOID:
            open_now.append(len(elements) - 1)
    run.append(html[at:])
    close_run()
    return elements, blocks


#: Names of the parent-child potentials, by the states of parent and child.
_PAIRS = {(0, 1): "content in surroundings", (1, 0): "surroundings in content", (1, 1): "content in content"}


def marginals(elements: list[Element], weights: dict[str, float]) -> tuple[list[float], dict[str, float]]:
    """Probability of being content for each element, by sum-product, and the
    expected number of parent-child pairs in each state."""
    out_in, in_out, in_in = (exp(weights.get(name, 0.0)) for name in _PAIRS.values())
    odds = [exp(max(-30.0, min(30.0, sum(weights.get(f, 0.0) for f in e.features())))) for e in elements]
    below, sent = odds[:], [1.0] * len(odds)  # odds from an element and all below; message to its parent
    for i in range(len(odds) - 1, 0, -1):
        sent[i] = (in_out + in_in * below[i]) / (1 + out_in * below[i])
        parent = elements[i].parent
        below[parent] = max(1e-200, min(1e200, below[parent] * sent[i]))
    everywhere, pairs = below[:], dict.fromkeys(_PAIRS.values(), 0.0)
    for i in range(1, len(odds)):
        above = everywhere[elements[i].parent] / sent[i]  # the parent without this child
        everywhere[i] = max(1e-200, min(1e200, below[i] * (out_in + in_in * above) / (1 + in_out * above)))
        states = {(0, 1): out_in * below[i], (1, 0): in_out * above, (1, 1): in_in * above * below[i]}
        total = 1 + sum(states.values())
        for state, value in states.items():
            pairs[_PAIRS[state]] += value / total
    return [o / (1 + o) for o in everywhere], pairs


def learn(pages: Iterable[str], rounds: int = 300, rate: float = 0.3, decay: float = 0.01) -> dict[str, float]:
    """Weights that make the labels of ``pages`` likely: each round moves them
    from the expected counts of features and pairs to the labelled ones."""
    trees = [parse(page)[0] for page in pages]
    weights: dict[str, float] = {}
    for _ in range(rounds):
        slope = {name: -decay * w for name, w in weights.items()}
        for elements in trees:
            found, pairs = marginals(elements, weights)
            for name, expected in pairs.items():
                slope[name] = slope.get(name, 0.0) - expected
            states = [int(e.label == "1") for e in elements]
            for i, (element, p, state) in enumerate(zip(elements, found, states)):
                for feature in element.features():
                    slope[feature] = slope.get(feature, 0.0) + state - p
                if i and (pair := _PAIRS.get((states[element.parent], state))):
                    slope[pair] += 1
        for name, value in slope.items():
            weights[name] = weights.get(name, 0.0) + rate * value / len(trees)
    return weights


def extract(html: str, weights: dict[str, float]) -> str:
    """The content blocks of a page in order, one line each."""
    elements, blocks = parse(html)
    content = marginals(elements, weights)[0]
    return "\n".join(text for element, text in blocks if content[element] >= 0.5)


def main_text(html: Column, weights: dict[str, float]) -> Column:
    """The main text of each page; null and empty pages have an empty one."""

    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: extract(page, weights) if page else "")

    return run(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text(F.col("html"), learn(PAGES)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
