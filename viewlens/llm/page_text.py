"""Main text of web pages, by boosted trees over the elements of a page.

Every element is described by its text, links, markup density, attributes, depth and
siblings.  Gradient-boosted trees estimate whether it belongs to the article.  They learn from
pages that mark theirs with ``<article>`` or ``<main>``, tags that they do not see themselves, or
where no page does, from the element that holds nearly all running text.  The choice for the
whole page is then made at once: of all choices in which nothing inside discarded
elements is kept, the likeliest wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.sources.log import table_path

# Pages the trees are fitted on, and the longest of them.
SAMPLE = 300
MAX_SAMPLED_CHARS = 50_000

TREES, DEPTH, RATE, CUTS = 20, 3, 0.4, 16

ARTICLE = {"article", "main"}
AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
UNSEEN = {"script", "style", "title", "noscript", "template", "textarea", "svg", "head"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr", "br",
}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li"}
# Share of the paragraphs' text that an article holds where no tag marks it.
NEARLY_ALL = 0.9
# Elements that end an open one of the same group.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = {"ul", "ol", "dl", "table", "select"}

# Words in class, id and role that tell what an element is for.
AROUND_WORDS = set(
    "ad ads advert advertisement banner sponsor sponsored promo nav navigation menu breadcrumb breadcrumbs sidebar aside "
    "footer header masthead comment comments respond reply share social related recommended newsletter subscribe signup "
    "cookie consent notice popup modal login search pagination widget complementary contentinfo".split()
)
ARTICLE_WORDS = set("article main content post entry story body text".split())


@dataclass
class Page:
    """Elements of a page in document order, parents first, and its pieces of text."""

    tags: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    words: list[set[str]] = field(default_factory=lambda: [set()])
    # Element, number of the block it lies in, and text.
    texts: list[tuple[int, int, str]] = field(default_factory=list)


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page, self.open, self.block = Page(), [0], 0

    def _close(self, tags: set[str], within: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.page.tags[self.open[i]]
            if tag in tags:
                del self.open[i:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        page = self.page
        if tag not in INLINE:
            self.block += 1
            self._close({"p"}, {"td", "th", "button", "object"})
            if tag in ENDS:
                self._close(ENDS[tag], LISTS)
        if tag == "br":
            page.texts.append((self.open[-1], self.block, " "))
        if tag in VOID:
            return
        said = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        page.parents.append(self.open[-1])
        page.tags.append(tag)
        page.words.append(set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", said).lower())) if said else set())
        self.open.append(len(page.tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        self.page.texts.append((self.open[-1], self.block, data))


def read_page(html: str | None) -> Page:
    """Parses a page; open elements are closed as browsers do, and broken markup never fails."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    return reader.page


def describe(page: Page) -> np.ndarray:
    """One row of features per element."""
    n = len(page.tags)
    own, links, below, depth = np.zeros(n), np.zeros(n), np.ones(n), np.zeros(n)
    kind, around, article = np.zeros(n), np.zeros(n), np.zeros(n)
    sisters, place, alike = np.zeros(n), np.zeros(n), np.zeros(n)
    in_link, unseen = [False] * n, [False] * n
    children: list[int] = [0] * n
    same: dict[tuple[int, str], int] = {}
    for i in range(1, n):
        parent, tag, words = page.parents[i], page.tags[i], page.words[i]
        depth[i] = depth[parent] + 1
        in_link[i] = in_link[parent] or tag == "a"
        unseen[i] = unseen[parent] or tag in UNSEEN
        around[i] = around[parent] + (tag in AROUND) + bool(words & AROUND_WORDS)
        article[i] = article[parent] + bool(words & ARTICLE_WORDS)
        kind[i] = 1 + (tag in INLINE) if tag not in ("p", "h1", "h2", "h3") else 0
        place[i] = children[parent]
        children[parent] += 1
        same[parent, tag] = same.get((parent, tag), 0) + 1
    for i, _, text in page.texts:
        if not unseen[i]:
            own[i] += len(text)
            links[i] += len(text) * in_link[i]
    whole, linked = own.copy(), links.copy()
    for i in range(n - 1, 0, -1):
        parent = page.parents[i]
        whole[parent] += whole[i]
        linked[parent] += linked[i]
        below[parent] += below[i]
        sisters[i] = children[parent]
        alike[i] = same[parent, page.tags[i]]
    up = np.maximum(page.parents, 0)
    share = whole / max(1.0, whole[0])
    return np.column_stack([
        np.log1p(own), np.log1p(whole), share, linked / np.maximum(1, whole), whole / below, np.log1p(below), depth, kind,
        around, article, sisters, place / np.maximum(1, sisters), alike / np.maximum(1, sisters), share[up], np.array(unseen, float),
    ])


def _surroundings(page: Page) -> np.ndarray:
    """Whether each element is, or lies in, something around the article, told by its tag or attributes."""
    around = np.zeros(len(page.tags), bool)
    for i in range(1, len(around)):
        around[i] = around[page.parents[i]] or page.tags[i] in AROUND | UNSEEN or bool(page.words[i] & AROUND_WORDS)
    return around


def _running_text(page: Page, around: np.ndarray) -> int:
    """The innermost element that holds nearly all text in paragraphs outside the surroundings; 0 if there is none."""
    held = np.zeros(len(page.tags))
    for i, _, text in page.texts:
        at = i
        while page.tags[at] in INLINE:
            at = page.parents[at]
        if page.tags[at] in PARAGRAPHS and not around[i]:
            held[at] += len(text)
    for i in range(len(held) - 1, 0, -1):
        held[page.parents[i]] += held[i]
    enough = [i for i in range(1, len(held)) if held[i] >= NEARLY_ALL * held[0] > 0 and page.tags[i] not in PARAGRAPHS | INLINE]
    return enough[-1] if enough else 0


def marked_article(page: Page, by_text: bool = False) -> np.ndarray | None:
    """Whether each element holds, or is part of, the article; None if the page does not show it.

    The page shows it by ``<article>`` or ``<main>``, or ``by_text``, by where its paragraphs are.
    """
    n = len(page.tags)
    around = _surroundings(page)
    chosen = _running_text(page, around) if by_text else 0
    inside, holds = np.zeros(n, bool), np.zeros(n, bool)
    for i in range(1, n):
        inside[i] = inside[page.parents[i]] or (i == chosen if by_text else page.tags[i] in ARTICLE)
        holds[i] = inside[i] and not around[i]
    if not inside.any():
        return None
    for i in range(n - 1, 0, -1):
        holds[page.parents[i]] |= holds[i]
    return holds


# A tree is a list of (feature, cut, left, right) with leaves (-1, value, 0, 0).
Tree = list[tuple[int, float, int, int]]


def _grow(tree: Tree, rows: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int) -> int:
    """Adds the tree that best follows the loss over some rows, and returns its root's place."""
    at = len(tree)
    tree.append((-1, float(slope.sum() / (bend.sum() + 1)), 0, 0))
    best = (1e-6, -1, 0.0)
    base = slope.sum() ** 2 / (bend.sum() + 1)
    for feature in range(rows.shape[1]) if depth else ():
        column = rows[:, feature]
        for cut in np.unique(np.quantile(column, np.linspace(0, 1, CUTS + 2)[:-1])):
            left = column <= cut
            s, b = slope[left].sum(), bend[left].sum()
            gain = s**2 / (b + 1) + (slope.sum() - s) ** 2 / (bend.sum() - b + 1) - base
            if gain > best[0] and not left.all():
                best = (gain, feature, float(cut))
    if best[1] >= 0:
        left = rows[:, best[1]] <= best[2]
        sides = [_grow(tree, rows[s], slope[s], bend[s], depth - 1) for s in (left, ~left)]
        tree[at] = (best[1], best[2], *sides)
    return at


def _value(tree: Tree, rows: np.ndarray) -> np.ndarray:
    feature, cut, left, right = (np.array(c) for c in zip(*tree))
    at = np.zeros(len(rows), int)
    for _ in range(DEPTH):
        goes_left = rows[np.arange(len(rows)), np.maximum(feature[at], 0)] <= cut[at]
        at = np.where(feature[at] < 0, at, np.where(goes_left, left[at], right[at]))
    return cut[at]


def log_odds(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    """Log odds that elements belong to the article."""
    return RATE * sum((_value(tree, rows) for tree in trees), np.zeros(len(rows)))


def fit(pages: list[str]) -> list[Tree]:
    """Boosted trees fitted on the pages that mark their article, or if none does, on where the pages' paragraphs are."""
    parsed = [read_page(p) for p in pages]
    for by_text in (False, True):
        read = [(page, marked) for page in parsed if (marked := marked_article(page, by_text)) is not None]
        if read:
            break
    if not read:
        return []
    rows, labels = np.concatenate([describe(p) for p, _ in read]), np.concatenate([m for _, m in read]).astype(float)
    trees: list[Tree] = []
    odds = np.zeros(len(rows))
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-odds))
        tree: Tree = []
        _grow(tree, rows, labels - chance, chance * (1 - chance), DEPTH)
        trees.append(tree)
        odds += RATE * _value(tree, rows)
    return trees


def choose(page: Page, odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements in which no kept one lies inside a discarded one."""
    n = len(page.tags)
    keep, drop = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    for i in range(n - 1, 0, -1):
        parent = page.parents[i]
        keep[parent] += max(keep[i], drop[i])
        drop[parent] += drop[i]
    kept = np.zeros(n, bool)
    kept[0] = keep[0] > drop[0]
    for i in range(1, n):
        kept[i] = kept[page.parents[i]] and keep[i] > drop[i] and page.tags[i] not in UNSEEN
    return kept


def main_text(page: Page, kept: np.ndarray) -> str:
    """Text of the kept elements: blocks in page order, one per line, white space as single spaces."""
    blocks: dict[int, list[str]] = {}
    for i, block, text in page.texts:
        if kept[i]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, trees: list[Tree]) -> DataFrame:
    """Adds ``text``, the main text of ``html``, to ``pages``; a column of that name is replaced.

    A NULL or empty page, and one without an article, has the empty text.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            texts = []
            for start in range(0, len(html), 256):
                read = [read_page(h) for h in html[start : start + 256]]
                odds = log_odds(trees, np.concatenate([describe(p) for p in read]))
                ends = np.cumsum([len(p.tags) for p in read])
                texts += [main_text(p, choose(p, o)) for p, o in zip(read, np.split(odds, ends[:-1]))]
            yield pd.Series(texts, dtype="object")

    return pages.drop("text").withColumn("text", extract("html"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    usable = pages.filter(F.length("html") <= MAX_SAMPLED_CHARS).withColumn("key", F.xxhash64("page_id", "html"))
    # The sample's last key is found without the pages themselves.
    last = usable.select("key").orderBy("key").limit(SAMPLE).agg(F.max("key")).first()[0]
    sample = usable.filter(F.col("key") <= F.lit(last)).select("html").limit(SAMPLE).collect()
    found = extract_text(pages, fit([r["html"] for r in sample]))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
