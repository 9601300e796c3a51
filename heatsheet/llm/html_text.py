"""Main text of web pages, chosen by boosted trees over features of the document tree.

A page is read into its tree of block elements and the runs of text in them. A
gradient-boosted model gives each run the log-odds of being main text, from
the names of the elements around it, its depth, the text and link density of the subtrees it
is in, and its siblings. Decoding then walks the tree from the leaves up: a subtree is kept or
dropped as a whole unless deciding its children one by one gains more than a set cost, so a
paragraph isn't torn from its article by a weak score, nor kept out of a dropped footer.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsheet.llm.page_examples import example_page
from heatsheet.sources.tables import read_table

EXAMPLES = 500
TREES, DEPTH = 12, 5
#: What deciding the children of an element one by one must gain, in log-odds.
SPLIT_COST = 1.0
_HIDDEN = "script|style|title|template|noscript|svg|iframe|object|select|textarea"
_HIDES = re.compile(rf"<({_HIDDEN})\b", re.I)
_ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in _HIDDEN.split("|")}
_MARK = re.compile(r"<(?:(/?)([a-z][^\s/>]*)|[!?/])", re.I)
_QUOTED = re.compile(r"((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>")
_INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that end an open element of the same kind when they start.
_CLOSES = {"p": {"p"}, "li": {"li", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"}}
_ENDS_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")
#: Names of elements, classes and ids that hint at text beside the article, and at the article itself.
BESIDE = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs button comment comments complementary consent cookie copyright disclaimer disqus footer form header login masthead menu modal nav navigation newsletter notice pagination popup promo recommended related replies reply search share sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
CORE = frozenset("article body content entry main post story text".split())


@dataclass
class Page:
    """Elements in page order (the first is the page) and runs of text, each with the number of its element."""

    tag: list[str] = field(default_factory=lambda: [""])
    parent: list[int] = field(default_factory=lambda: [0])
    beside: list[int] = field(default_factory=lambda: [0])
    core: list[int] = field(default_factory=lambda: [0])
    label: list[str] = field(default_factory=lambda: [""])
    text: list[str] = field(default_factory=list)
    owner: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)


def _marks(source: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """``start, end, name, whether it ends an element, attributes`` of each tag; comments and hidden elements have no name.

    Every search goes on from where the last one ended, or happens once for a page, so the time grows with the page's length.
    """
    at, last, quotes = 0, source.rfind(">"), True
    while m := _MARK.search(source, at):
        start, name = m.start(), m[2] or ""
        if source.startswith("<!--", start):
            end = source.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(source)
            yield start, at, "", False, ""
            continue
        if m.end() > last:
            return  # no tag is closed from here on
        if hides := _HIDES.match(source, start):
            end = _ENDS[hides[1].lower()].search(source, source.find(">", hides.end()) + 1)
            at = end.end() if end else len(source)
            yield start, at, "", False, ""
            continue
        # A ">" within quotes doesn't close a tag, until a page turns out to have a quote too many.
        whole = _QUOTED.match(source, m.end()) if name and quotes else None
        quotes = quotes and (whole is not None or not name)
        at = whole.end() if whole else source.find(">", m.end()) + 1
        yield start, at, name.lower(), bool(m[1]), source[m.end() : at - 1] if name else ""


def parse(source: str) -> Page:
    page, here, pieces, linked, in_link, at = Page(), 0, [], 0, False, 0
    path: list[int] = []  # open elements
    opened: dict[str, list[int]] = defaultdict(list)  # the same by name

    def end_run() -> None:
        nonlocal linked, in_link
        text = " ".join("".join(pieces).split())
        if text:
            page.text.append(text)
            page.owner.append(here)
            page.linked.append(min(linked, len(text)))
        pieces.clear()
        linked, in_link = 0, False

    def close(name: str, within: frozenset[str] = frozenset()) -> None:
        """Close the nearest open element called ``name``, unless one of ``within`` is nearer."""
        nonlocal here
        if opened[name] and all(opened[w][-1] <= opened[name][-1] for w in within if opened[w]):
            to = opened[name][-1]
            while path and path[-1] >= to:
                opened[page.tag[path.pop()]].pop()
            here = page.parent[to]

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text)
            pieces.append(text)
            linked += len(text) if in_link else 0

    for start, end, name, ends, attributes in _marks(source):
        add(source[at:start])
        at = end
        if not name:
            continue
        if name == "br":
            pieces.append(" ")
        elif name in _INLINE:
            in_link = not ends if name == "a" else in_link
        elif name in _VOID:
            end_run()
        elif ends:
            end_run()
            close(name)
        else:
            end_run()
            for kind in _CLOSES.get(name, ("p",) if name in _ENDS_P else ()):
                close(kind, _ENDS_P if kind == "p" else frozenset(["ul", "ol", "table", "dl", "select"]))
            names = {name, *(w.lower() for a in _ATTRIBUTE.findall(attributes) for w in _NAME.findall("".join(a)))} - {"body"} | ({"body"} if name != "body" and "body" in attributes else set())
            page.tag.append(name)
            page.parent.append(here)
            page.beside.append(len(names & BESIDE))
            page.core.append(len(names & CORE))
            page.label.append(attributes[attributes.find('data-main="') + 11 :][:1] if "data-main=" in attributes else "")
            here = len(page.tag) - 1
            path.append(here)
            opened[name].append(here)
    add(source[at:])
    end_run()
    return page


def features(page: Page) -> np.ndarray:
    """A row for each run of text."""
    n, parent, owner = len(page.tag), page.parent, page.owner
    size, links, runs, tags, depth = [0] * n, [0] * n, [0] * n, [1] * n, [0] * n
    far_beside, far_core, hints = [9] * n, [9] * n, [0] * n
    for i, text in enumerate(page.text):
        size[owner[i]] += len(text)
        links[owner[i]] += page.linked[i]
        runs[owner[i]] += 1
    for e in range(1, n):
        up = parent[e]
        depth[e] = depth[up] + 1
        far_beside[e] = 0 if page.beside[e] else min(9, far_beside[up] + 1)
        far_core[e] = 0 if page.core[e] else min(9, far_core[up] + 1)
        hints[e] = hints[up] + page.beside[e]
    for e in range(n - 1, 0, -1):
        for total in (size, links, runs, tags):
            total[parent[e]] += total[e]
    rows = []
    for i, text in enumerate(page.text):
        e = owner[i]
        up, tag = parent[e], page.tag[e]
        top = parent[up]
        rows.append((
            math.log1p(len(text)), page.linked[i] / len(text), links[up] / max(1, size[up]), links[top] / max(1, size[top]), math.log1p(size[up] / tags[up]), math.log1p(runs[up]),
            len(text) / max(1, size[up]), size[up] / max(1, size[0]), i / len(owner), depth[e], far_beside[e], far_core[e], far_beside[e] - far_core[e], hints[e],
            tag == "p", tag == "li", tag[:1] == "h" and tag[1:].isdecimal(), text[-1] in ".!?",
        ))
    return np.array(rows, np.float64).reshape(len(rows), 18)


@dataclass
class Trees:
    """Boosted regression trees as arrays; a leaf leads to itself."""

    roots: list[int]
    feature: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, row = np.zeros(len(x)), np.arange(len(x))
        for root in self.roots:
            at = np.full(len(x), root)
            for _ in range(DEPTH):
                at = np.where(x[row, self.feature[at]] <= self.cut[at], self.below[at], self.above[at])
            total += self.value[at]
        return 2 * total


def _read_trees(description: str, weights: list[float]) -> Trees:
    """Read a fitted model's printed trees."""
    nodes, roots = [], []
    lines = iter([x.strip() for x in description.splitlines() if re.match(r"\s*(Tree|If|Else|Predict)", x)])

    def read(weight: float) -> int:
        line, me = next(lines), len(nodes)
        nodes.append([0, 0.0, me, me, 0.0])
        if line.startswith("Predict"):
            nodes[me][4] = weight * float(line.split(":")[1])
        else:
            number, cut = re.search(r"feature (\d+) <= ([^)]+)", line).groups()
            below = read(weight)
            next(lines)  # Else
            nodes[me][:4] = [int(number), float(cut), below, read(weight)]
        return me

    for weight in weights:
        next(lines)  # Tree
        roots.append(read(weight))
    feature, cut, below, above, value = map(np.array, zip(*nodes, strict=True))
    return Trees(roots, feature, cut, below, above, value)


def _main_flags(page: Page) -> np.ndarray:
    flags = []
    for e in page.owner:
        while e and not page.label[e]:
            e = page.parent[e]
        flags.append(page.label[e] == "1")
    return np.array(flags, float)


def fit(spark: SparkSession, examples: int = EXAMPLES) -> Trees:
    """Fit the model on the annotated example pages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed in batch.column(0).to_pylist():
                page = parse(example_page(seed))
                yield pa.RecordBatch.from_arrays([pa.array(features(page).tolist(), pa.list_(pa.float64())), pa.array(_main_flags(page))], names=["x", "label"])

    rows = spark.range(0, examples, 1, 2).mapInArrow(run, "x array<double>, label double")
    rows = rows.select(array_to_vector("x").alias("features"), "label").cache()
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(rows)
    rows.unpersist()
    return _read_trees(model.toDebugString, model.treeWeights)


def decode(page: Page, odds: np.ndarray) -> list[str]:
    """The texts of the best consistent choice."""
    n = len(page.tag)
    own: list[list[int]] = [[] for _ in range(n)]
    for i, e in enumerate(page.owner):
        own[e].append(i)
    odds = np.clip(odds, -4, 4)
    whole = [float(odds[x].sum()) if x else 0.0 for x in own]
    apart = [float(np.abs(odds[x]).sum()) - SPLIT_COST if x else -SPLIT_COST for x in own]
    for e in range(n - 1, 0, -1):
        whole[page.parent[e]] += whole[e]
        apart[page.parent[e]] += max(apart[e], abs(whole[e]))
    verdict: list[bool | None] = [None] * n
    for e in range(n):
        if e and verdict[page.parent[e]] is not None:
            verdict[e] = verdict[page.parent[e]]
        elif apart[e] <= abs(whole[e]):
            verdict[e] = whole[e] > 0
    return [t for i, t in enumerate(page.text) if (odds[i] > 0 if verdict[page.owner[i]] is None else verdict[page.owner[i]])]


def main_text(pages: DataFrame, trees: Trees, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text_col``: the main text of the whole page, its blocks joined by one space.

    Character references are decoded and white space inside a block becomes one space. Null and
    empty pages, and pages without main text, give an empty text. All other columns stay.
    """

    @F.udf("string", useArrow=True)
    def extract(source: str | None) -> str:
        page = parse(source or "")
        return " ".join(decode(page, trees.log_odds(features(page)))) if page.text else ""

    return pages.withColumn(text_col, extract(F.col(html_col).cast("string")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    found = main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"), fit(spark))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
