"""Main text of web pages by text-to-tag ratio.

A streaming parser turns a page into lines, one for each block of text, with the number
of tags around it.  Running text has many characters for each tag, menus and lists of
links have few.  The ratio is smoothed along the page by a Gaussian, and a threshold
between two clusters of ratios picks the lines of running text.  They show which elements
hold the main text, articles if there are any; all of their lines are taken, short ones
too, except those in parts that are marked as something else, such as menus, notices or
comments.  Parts beside these elements join them if they have a heading or running text and
are no lists of links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallystream.llm.words import blocks

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OTHER = frozenset("head nav footer aside form script style noscript template button select textarea iframe object svg canvas audio video dialog menu".split())
OTHER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
#: Words in class names and ids that mark a part as something other than the article.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu "
    "modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside those; any other word makes a name one of the article's own, as in social-history.
NEUTRAL_NAMES = frozenset("area articles bar block body bottom box button buttons class container content footer form group header heading holder icons id inner item items left link links list main message nav outer overlay page panel post posts right rail section signup site slot stories text thread title top unit user wrap wrapper zone".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that a new one of the same kind, or of those listed, ends.
ENDED_BY = {"p": frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()), "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
SIGMA = 1.5
#: Least share of the running text that the chosen element must hold.
HELD = 0.9


def _other(tag: str, attributes: list, parents: list) -> bool:
    """Whether an element is marked as a part beside the article."""
    if tag in OTHER or tag == "header" and not any(name in ("article", "main") for name, *_ in parents):
        return True
    if tag in ("html", "body", "main", "article"):
        return tag == "article" and any(k == "class" and "comment" in (v or "").lower().split() for k, v in attributes)
    for key, value in attributes:
        if key in ("hidden",) or key == "aria-hidden" and value == "true" or key == "role" and value in OTHER_ROLES:
            return True
        if key in ("class", "id") and any(map(_other_name, (value or "").split())):
            return True
    return False


def _other_name(name: str) -> bool:
    words = {w for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower()) if len(w) > 2 or w == "ad"}
    return not OTHER_NAMES.isdisjoint(words) and words <= OTHER_NAMES | NEUTRAL_NAMES


class _Lines(HTMLParser):
    """Collects a page's lines: text, tags, the elements around it, whether marked as other, a heading, and mostly links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple, bool, bool, bool]] = []
        self.open: list[tuple[str, int, bool]] = []  # name, number and mark of each open element
        self.text: list[str] = []
        self.articles: set[int] = set()
        self.mains: set[int] = set()
        self.tags = self.elements = self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            around = tuple(number for name, number, _ in self.open if name not in INLINE)
            heading = any(name in HEADINGS for name, *_ in self.open)
            self.lines.append((text, self.tags, around, any(other for *_, other in self.open), heading, 2 * self.linked > len(text)))
            self.tags = 0
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag not in INLINE:
            self.end_line()
            for i in range(len(self.open) - 1, -1, -1):
                name = self.open[i][0]
                if tag in ENDED_BY.get(name, ()):
                    del self.open[i:]
                    break
                if name not in INLINE:
                    break
        elif tag in ("br", "img"):
            self.text.append(" ")
        self.tags += 1
        if tag not in VOID:
            other = _other(tag, attributes, self.open)
            if other and tag in INLINE:
                self.end_line()
            self.elements += 1
            self.open.append((tag, self.elements, other))
            if tag in ("article", "main"):
                (self.articles if tag == "article" else self.mains).add(self.elements)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if tag not in INLINE or self.open[i][2]:
                    self.end_line()
                del self.open[i:]
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return  # closes nothing in this block

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if any(name == "a" for name, *_ in self.open):
            self.linked += len(data.strip())


def running_text(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to the cluster of high ratios after smoothing."""
    reach = np.arange(-4, 5)
    weights = np.exp(-(reach**2) / (2 * SIGMA**2))
    smooth = np.convolve(ratios, weights, "same")[: len(ratios)] if len(ratios) >= len(weights) else np.convolve(ratios, weights)[4 : 4 + len(ratios)]
    smooth = smooth / np.convolve(np.ones(len(ratios)), weights)[4 : 4 + len(ratios)]
    threshold = smooth.mean()
    for _ in range(20):
        high = smooth >= threshold
        moved = (smooth[high].mean() + smooth[~high].mean()) / 2 if high.any() and not high.all() else threshold
        if moved == threshold:
            break
        threshold = moved
    return smooth >= threshold


def main_text(html: str) -> str:
    """The main text of a page, a line for each block; empty if there is none."""
    parser = _Lines()
    parser.feed(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", html))  # a tag that the end cuts off is no text
    parser.close()
    parser.end_line()
    lines = parser.lines
    plain = np.array([not line[3] for line in lines], bool)
    if not plain.any():
        return ""
    sizes = np.array([len(text) for text, *_ in lines], float)
    chosen = running_text(sizes / np.array([max(tags, 1) for _, tags, *_ in lines])) & plain
    if not chosen.any():
        chosen = plain
    taken = _main_elements(parser, sizes, plain, chosen)
    within = [line[2] for line in lines]
    # Other parts of the page, each with the innermost element that it shares with the main text.
    shared = {element for around, t in zip(within, taken) if t for element in around}
    articles_alone = bool(parser.articles.intersection(shared)) and parser.mains.isdisjoint(shared)
    parts: dict[tuple, list[int]] = {}
    for i, around in enumerate(within):
        if plain[i] and not taken[i] and not articles_alone and (parser.mains.isdisjoint(shared) or not parser.mains.isdisjoint(around)):
            depth = next((d for d, element in enumerate(around) if element not in shared), len(around))
            parts.setdefault(around[: depth + 1] if depth < len(around) else (*around, -i), []).append(i)
    for part in parts.values():
        links = sum(sizes[i] for i in part if lines[i][5])
        if 2 * links < sizes[part].sum() and any(chosen[i] or lines[i][4] for i in part):
            taken[part] = True
    return "\n".join(line[0] for line, t in zip(lines, taken) if t)


def _main_elements(parser: _Lines, sizes: np.ndarray, plain: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The lines of all articles that are no lists of links; without one, those of the element that holds most running text."""
    held: dict[int, float] = {}
    prose: dict[int, float] = {}
    count: dict[int, int] = {}
    for i, (_, _, around, _, _, linked) in enumerate(parser.lines):
        for element in around if plain[i] else ():
            prose[element] = prose.get(element, 0.0) + (-sizes[i] if linked else sizes[i])
            held[element] = held.get(element, 0.0) + sizes[i] * chosen[i]
            count[element] = count.get(element, 0) + 1
    main: set[int] = set()
    for marked in (parser.articles, parser.mains):
        if not main and any(held.get(e) for e in marked):
            main = {e for e in marked if prose.get(e, 0) > 0}
    if not main:
        enough = [e for e, size in held.items() if size >= HELD * sizes[chosen].sum() and count[e] > 1]
        main = {max(enough)} if enough else set()  # inner elements have higher numbers
    return plain & np.array([not main or not main.isdisjoint(line[2]) for line in parser.lines])


def extracted(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    Character references are decoded and white space inside a block becomes one space.  A
    null or empty page, or one with nothing but other parts, has an empty text.  Returns
    page_id, url, text and n_chars, its code points; repeated rows stay.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "html"):
            texts = [main_text(html or "") for html in block.column("html").to_pylist()]
            yield pa.record_batch([block.column("page_id"), block.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main texts of all pages in ``data_dir``."""
    return extracted(spark.read.parquet(f"{data_dir}/pages.parquet"))
