"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that every block of a page (heading, paragraph, list
item) is one line.  Elements that never hold the article, such as menus, forms
or reader comments, leave no line.  The text lengths of neighbouring lines are
summed over a sliding window.  The sum surges where running text begins and
dives to zero where it ends, and the text between both points is kept whole,
however short its single lines are.

Lines count by their text outside links.  Where a page marks its article,
lines outside it count nothing.  Elsewhere the borders of containers act as
empty lines, which lets the sum fall to zero between unrelated parts.

Pages without HTML, or with nothing but markup, have the empty text.  Page rows
are independent: ids may be null or repeated, and other columns stay as they are.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines summed at a time; as many empty lines in a row end a stretch of text.
WINDOW = 3
#: A second stretch of text belongs to the article from this share of the longest one's peak.
LEAST_PEAK = 0.25

#: Elements whose content is not markup.
RAW = frozenset("script style title textarea noscript noframes noembed iframe template xmp".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a new line of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary
    table tbody tfoot thead tr ul""".split())
#: Blocks that hold other blocks; their borders part unrelated text.
CONTAINERS = frozenset("aside body center div dl fieldset footer form header nav section table ul ol".split())
#: Elements that mark the article.
ARTICLE = frozenset(["article", "main"])
#: Elements that are never part of the article.
ASIDE = frozenset("nav aside footer form menu dialog search button select datalist svg math canvas audio video object".split())
#: Words in class, id or role that mark an element as not part of the article.
ASIDE_WORDS = frozenset("""ad ads adv advert adverts advertisement advertising advertorial sponsor sponsored promo promotion
    banner billboard menu nav navbar navigation breadcrumb breadcrumbs sidebar complementary aside footer contentinfo copyright
    cookie cookies consent gdpr notice notices alert popup modal overlay dialog newsletter subscribe subscription signup login
    search comment comments commentlist disqus respond replies share sharing social related recommended recommendations
    teaser teasers widget toolbar pagination pager skip""".split())
#: Words that mark an article element as something beside the article.
ASIDE_ARTICLES = frozenset("comment comments teaser related ad advert promo sponsored".split())
#: Header words and elements hold the title inside an article and the site's head elsewhere.
HEADER_WORDS = frozenset(["header", "masthead"])
#: A word after one of these names what a page has beside its text, not what the element is.
QUALIFIERS = frozenset(["has", "with", "no", "without"])

_TAG = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))            # a comment
        | (/?)([a-zA-Z][^\s/>]*)                  # a tag and its name
          ((?:=\s*"[^"]*(?:"|\Z) | =\s*'[^']*(?:'|\Z) | [^>])*+)(?:>|\Z)
        | [!?/][^>]*(?:>|\Z))                     # a declaration or a broken end tag
    """, re.VERBOSE | re.DOTALL)
_MARKS = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|\Z)|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _words(attributes: str) -> set[str]:
    """Words that describe an element, without those that a qualifier precedes."""
    found = set()
    for value in _MARKS.findall(attributes):
        before = ""
        for word in _WORD.findall(value):
            word = word.lower()
            if before not in QUALIFIERS:
                found.add(word)
            before = word
    return found


class _Page:
    """Lines of one page, with their counted lengths and whether the article holds them."""

    def __init__(self) -> None:
        self.texts: list[str] = []
        self.sizes: list[int] = []
        self.marked: list[bool] = []
        self.parts: list[str] = []          # of the current line
        self.linked = 0                     # its characters inside links
        self.gap = 0                        # empty lines before the next line
        self.open: list[str] = []
        self.blocks: list[int] = []         # depths of open blocks
        self.n_open: Counter[str] = Counter()
        self.skipped: int | None = None     # depth of the element being left out
        self.articles: list[int] = []       # depths of open article elements

    def add(self, text: str) -> None:
        if self.skipped is None:
            self.parts.append(text)
            if self.n_open["a"]:
                self.linked += len(text.strip())

    def end_line(self) -> None:
        """Close the current line; white space inside it becomes single spaces."""
        if not self.parts:
            return
        text = " ".join("".join(self.parts).split())
        if text:
            empty = min(self.gap, WINDOW)
            inside = bool(self.articles)
            self.texts += [""] * empty + [text]
            self.sizes += [0] * empty + [len(text) if inside else max(len(text) - self.linked, 0)]
            self.marked += [inside] * (empty + 1)
            self.gap = 0
        self.parts, self.linked = [], 0

    def part(self, gap: int = 1) -> None:
        """Put empty lines between what comes before and after, except inside the article."""
        if not self.articles:
            self.gap += gap

    def close(self) -> str:
        """Close the innermost element."""
        name = self.open.pop()
        self.n_open[name] -= 1
        if name in BLOCKS:
            self.blocks.pop()
        if self.skipped == len(self.open):
            self.skipped = None
        if self.articles and self.articles[-1] == len(self.open):
            self.articles.pop()
            self.part(WINDOW)
        return name

    def end(self, name: str) -> None:
        """An end tag; one that fits no open element is ignored."""
        if name in BLOCKS:
            if self.skipped is None:
                self.end_line()
            if self.n_open[name]:
                while self.close() != name:
                    pass
            if name in CONTAINERS:
                self.part()
        elif self.open and self.open[-1] == name:
            self.close()

    def start(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            if self.skipped is None:
                self.end_line()
            self.end_implied(name)
        elif name in ("br", "td", "th"):
            self.add(" ")
        if name in VOID:
            return
        if name in BLOCKS:
            self.blocks.append(len(self.open))
        self.open.append(name)
        self.n_open[name] += 1
        if self.skipped is not None and not (name in ARTICLE and self.open[self.skipped] == "form"):
            return               # only a form may go around the whole page
        self.skipped = None
        words = _words(attributes)
        if self.left_out(name, words) or _HIDDEN.search(attributes):
            self.skipped = len(self.open) - 1
        elif name in ARTICLE or {"article", "body"} <= words:
            self.part(WINDOW)
            self.articles.append(len(self.open) - 1)
        elif name in CONTAINERS:
            self.part()

    def end_implied(self, name: str) -> None:
        """A block ends the paragraph it starts in, and a list item the item before."""
        ends = ("p", "li") if name == "li" else ("p",)
        while self.blocks and self.open[self.blocks[-1]] in ends:
            depth = self.blocks[-1]
            while len(self.open) > depth:
                self.close()

    def left_out(self, name: str, words: set[str]) -> bool:
        """Whether an element is never part of the article, by its name or by how it is described."""
        if name in ("html", "body", "main"):
            return False
        if name == "article":
            return bool(words & ASIDE_ARTICLES)
        heading = len(name) == 2 and name[0] == "h" and name[1].isdigit()
        head = not self.articles and not heading and (name == "header" or bool(words & HEADER_WORDS))
        return name in ASIDE or head or bool(words & ASIDE_WORDS)


def page_lines(html_text: str) -> _Page:
    """Strip the markup of a page, reading every character once."""
    page = _Page()
    at, end = 0, len(html_text)
    while at < end:
        start = html_text.find("<", at)
        if start != at:
            page.add(html.unescape(html_text[at:start if start >= 0 else end]))
        if start < 0:
            break
        tag = _TAG.match(html_text, start)
        if tag is None:
            page.add("<")
            at = start + 1
            continue
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if tag[1]:
            page.end(name)
        elif name in RAW:
            close = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(html_text, at)
            at = close.start() if close else end
        else:
            page.start(name, tag[3])
    page.end_line()
    return page


def main_text(html_text: str | None) -> str:
    """The text between the surge and the dive of the line-block distribution."""
    lines = page_lines(html_text or "")
    sizes = lines.sizes
    if any(size and marked for size, marked in zip(sizes, lines.marked)):
        sizes = [size if marked else 0 for size, marked in zip(sizes, lines.marked)]
    stretches = []               # [first line, last line, peak]
    total = 0
    for i, size in enumerate(sizes):
        total += size - (sizes[i - WINDOW] if i >= WINDOW else 0)
        if not size:
            continue
        if total == size and (not stretches or i - stretches[-1][1] > WINDOW - 1):
            stretches.append([i, i, total])     # the sum surges from zero
        stretches[-1][1] = i
        stretches[-1][2] = max(stretches[-1][2], total)
    highest = max((peak for _, _, peak in stretches), default=0)
    kept, texts, following = [], lines.texts, 0
    for first, last, peak in stretches:
        if peak < LEAST_PEAK * highest:
            continue
        while first > following and texts[first - 1] and lines.marked[first - 1] == lines.marked[first]:
            first -= 1           # links that belong to the first or last list
        while last + 1 < len(texts) and texts[last + 1] and lines.marked[last + 1] == lines.marked[last]:
            last += 1
        kept += [text for text in texts[first:last + 1] if text]
        following = last + 1
    return "\n".join(kept)


def extract_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the main text of every page in place of its HTML."""
    others = [name for name in pages.columns if name not in (html_column, text_column)]
    rows = pages.select(F.struct(*others).alias("row"), F.col(html_column).alias("page"))
    schema = rows.select("row", F.lit("").alias("text")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(page.as_py()) for page in batch["page"]), pa.string())
            yield pa.RecordBatch.from_arrays([batch["row"], texts], names=["row", "text"])

    return rows.mapInArrow(extract, schema).select("row.*", F.col("text").alias(text_column))
