"""The main text of web pages, by scoring the tree of elements.

Paragraphs pass points for length and commas to their ancestors, and links
discount them.  The container with the most points is kept, with the siblings
that have a good share of points, or headings or paragraphs of their own.

Forms and elements with names such as "sidebar" are asides only if most of the
page's text is outside them, as some pages wrap all they have in one.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.texts import with_columns

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot"
    " td th thead tr ul caption".split()
)
#: Elements that never hold an article's text.
ASIDE = frozenset(
    "head nav header footer aside menu dialog script style noscript template textarea iframe button select svg"
    " canvas audio video object applet xmp noembed noframes title search".split()
)
#: Names in ``class``, ``id`` and ``role`` that say the same, alone or with ``PLACE_NAMES``.
ASIDE_NAMES = frozenset(
    "ad ads adslot advert adverts advertisement advertising sponsor sponsored promo banner popup modal overlay cookie cookies"
    " consent gdpr notice notices alert newsletter subscribe signup login sidebar sidebars aside complementary nav navbar"
    " navigation menu menus breadcrumb breadcrumbs pagination pager toolbar header masthead contentinfo footer comment"
    " comments disqus replies respond related recommended share sharing social widget widgets hidden dialog search".split()
)
#: Names of text that can be longer than the article it stands under.
REPLY_NAMES = frozenset("comment comments disqus replies respond related recommended".split())
#: Parts of names that say where an element is or how it looks, as in "main-menu", "share-buttons" or "related-posts".
PLACE_NAMES = frozenset(
    "site page main top bottom left right side primary secondary global mobile desktop sticky fixed list box bar block section"
    " area container wrapper wrap inner outer item items link links button buttons icon icons form panel region zone slot unit"
    " group row column posts articles stories thread".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())  # their ids are anchors
LEAST_TEXT = 100  # characters outside of replies that can be an article
HOLDERS = HEADINGS | {"p", "pre", "blockquote"}
LEAST_PARAGRAPH = 25  # characters of an element's own text that make it a paragraph
STRONG = frozenset(["html", "body", "main", "article"])  # a class name never drops these, as in "has-sidebar"
#: An opening tag ends an open element of these kinds, unless one of the second kinds was opened since.
ENDS = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu", "dir"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])), "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])), "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
}
PARAGRAPH_ENDS = (frozenset(["p"]), frozenset(["table", "td", "th", "caption", "button", "object", "template"]))
PARAGRAPHS = frozenset("p pre td blockquote li dd div section article main body figcaption".split())

DEEPEST = 512  # open elements; one that would stand deeper ends the deepest one, as in browsers
NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
TAG_STOP = re.compile("[>\"']")
UNSEEN = re.compile(r"(?:^|[;\s])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
ATTRIBUTE = re.compile(r"""([^\s"'/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?|"[^"]*"|'[^']*'""")
PARTS = re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])")


def _aside_names(tag: str, attributes: str) -> tuple[bool, frozenset]:
    """Whether an element is never shown, and the names of asides that it has."""
    names: set[str] = {"form"} if tag == "form" else set()
    if not attributes or tag in STRONG:
        return False, frozenset(names)
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True, frozenset()
        if name == "style" and UNSEEN.search(value):
            return True, frozenset()
        if name in ("class", "role") or name == "id" and tag not in HEADINGS:
            for word in value.split():
                parts = {p.lower() for p in PARTS.split(word) if p and not p.isdigit()}
                if parts <= ASIDE_NAMES | PLACE_NAMES:
                    names |= parts & ASIDE_NAMES
    return False, frozenset(names)


class Page:
    """A page's elements, numbered in order, and the texts among them that may belong to the article."""

    def __init__(self, source: str):
        self.tags, self.parents, self.last = ["#page"], [-1], [0]
        self.texts: list[tuple[int, int, bool, str]] = []  # element, block, whether in a link, text
        self.block = 0
        self._open = [0]
        self._count: dict[str, int] = {}  # open elements by tag
        # How many open elements are asides, links, an article's own header, and headings in one.
        self._aside = self._links = self._header = self._title = 0
        self._marks = [(False, False, False, False)]
        self._quotes = True  # whether a > in quotes is part of a tag
        self._named: dict[int, frozenset] = {}  # names of asides by element
        self._read(source)
        self._close(0)
        self._drop_named()

    def _close(self, depth: int) -> None:
        """Ends the open elements from ``depth`` on; the page itself stays open."""
        while len(self._open) > max(depth, 1):
            i = self._open.pop()
            aside, link, header, title = self._marks.pop()
            self._aside -= aside
            self._links -= link
            self._header -= header
            self._title -= title
            self._count[self.tags[i]] -= 1
            self.last[i] = len(self.tags) - 1
        self.last[0] = len(self.tags) - 1

    def _end(self, kinds: frozenset, until: frozenset) -> None:
        if any(self._count.get(k) for k in kinds):
            for depth in range(len(self._open) - 1, 0, -1):
                tag = self.tags[self._open[depth]]
                if tag in kinds:
                    return self._close(depth)
                if tag in until:
                    return None
        return None

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.block += 1
            self._end(*PARAGRAPH_ENDS)
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in VOID:
            self._text(" ")
            return
        hidden, names = _aside_names(tag, attributes)
        if names:
            self._named[len(self.tags)] = names
        if len(self._open) > DEEPEST:
            self._close(DEEPEST)
        header = tag == "header" and not hidden and self._aside == self._header and self._in_article()
        title = tag in HEADINGS and not hidden and 0 < self._aside == self._header
        marks = (hidden or tag in ASIDE, tag == "a", header, title)
        self._open.append(len(self.tags))
        self._marks.append(marks)
        self._count[tag] = self._count.get(tag, 0) + 1
        self._aside += marks[0]
        self._links += marks[1]
        self._header += header
        self._title += title
        self.parents.append(self._open[-2])
        self.tags.append(tag)
        self.last.append(0)

    def _in_article(self) -> bool:
        return bool(self._count.get("article") or self._count.get("main"))

    def _text(self, text: str) -> None:
        if text and (not self._aside or self._title and self._aside == self._header):
            self.texts.append((self._open[-1], self.block, self._links > 0, text))

    def _tag_end(self, source: str, at: int) -> int:
        """The place of the > that ends a tag, -1 if there is none.

        Where quotes would hide it up to the page's end, they no longer count
        from there on, so a page is never searched to its end again and again.
        """
        start = at
        while self._quotes:
            stop = TAG_STOP.search(source, at)
            if not stop:
                self._quotes = False
            elif stop[0] == ">":
                return stop.start()
            else:
                closed = source.find(stop[0], stop.end())
                at = stop.end() if closed < 0 else closed + 1
        return source.find(">", start)

    def _read(self, source: str) -> None:
        at, start, size = 0, 0, len(source)
        while (at := source.find("<", at)) >= 0:
            tag = None
            if source.startswith("<!--", at):
                end = source.find("-->", at + 4)
            elif source.startswith(("<!", "<?"), at):
                end = source.find(">", at)
            elif tag := NAME.match(source, at):
                end = self._tag_end(source, tag.end())
                if end < 0:
                    break  # no tag ends any more
            else:  # a plain character
                at += 1
                continue
            self._text(html.unescape(source[start:at]))
            if tag is None:
                at = start = size if end < 0 else end + (3 if source.startswith("-->", end) else 1)
                continue
            at = start = end + 1
            name = tag[2].lower()
            if tag[1]:
                self.block += name in BLOCKS
                if self._count.get(name):
                    self._close(next(d for d in range(len(self._open) - 1, 0, -1) if self.tags[self._open[d]] == name))
                continue
            self._start(name, source[tag.end() : end])
            if name in RAW:
                close = re.compile(rf"</{name}(?=[\s/>])", re.I).search(source, at)
                at = start = close.start() if close else size
        self._text(html.unescape(source[start:]))

    def _plain(self) -> list[int]:
        """Length of each element's text outside links."""
        plain = [0] * len(self.tags)
        for i, _, link, text in self.texts:
            plain[i] += 0 if link else len(text.strip())
        for i in range(len(plain) - 1, 0, -1):
            plain[self.parents[i]] += plain[i]
        return plain

    def _without(self, elements: list[int]) -> list[tuple[int, int, bool, str]]:
        """The texts outside the elements, which are in order."""
        left, at, end = [], 0, -1
        for row in self.texts:
            while at < len(elements) and elements[at] <= row[0]:
                end = max(end, self.last[elements[at]])
                at += 1
            if row[0] > end:
                left.append(row)
        return left

    def _drop_named(self) -> None:
        """Drops replies if there is an article without them, then the named elements without most of the text.

        Beside an element that is marked as the article, all are dropped.
        """
        if not self._named:
            return
        marked = [i for i, size in enumerate(self._plain()) if size and self.tags[i] in ("article", "main")]
        first_end = min((self.last[m] for m in marked), default=0)

        def beside(i: int) -> bool:
            return bool(marked) and (first_end < i or self.last[i] < marked[-1])

        replies = [i for i, names in self._named.items() if names & REPLY_NAMES]
        if replies:
            rest = self._without(replies)
            found = sum(len(text.strip()) for _, _, link, text in rest if not link)
            if found >= LEAST_TEXT or 2 * found >= self._plain()[0] or all(map(beside, replies)):
                self.texts = rest
        plain = self._plain()
        self.texts = self._without([i for i in self._named if 2 * plain[i] <= plain[0] or beside(i)])

    def _scores(self) -> tuple[list[float], list[int], list[int]]:
        """Points, length of text and length of linked text of each element, those within included."""
        n = len(self.tags)
        length, linked, points = [0] * n, [0] * n, [0.0] * n
        own: dict[int, list[int]] = {}
        nearest: list[int] = []  # the paragraph that each element's text belongs to
        for i, parent in enumerate(self.parents):
            nearest.append(i if self.tags[i] in PARAGRAPHS or parent <= 0 else nearest[parent])
        for i, _, link, text in self.texts:
            size = len(text.strip())
            length[i] += size
            linked[i] += size * link
            paragraph = own.setdefault(nearest[i], [0, 0])
            paragraph[0] += size
            paragraph[1] += 0 if link else text.count(",")
        for i, (size, commas) in own.items():
            if size and self.tags[i] in PARAGRAPHS:
                gain = min(size / 25, 1) + commas + min(size / 100, 3)
                holder = i if self.tags[i] in ("div", "section", "article", "main", "body") else self.parents[i]
                for share in (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12):
                    if holder < 0:
                        break
                    points[holder] += gain * share
                    holder = self.parents[holder]
        for i in range(n - 1, 0, -1):
            length[self.parents[i]] += length[i]
            linked[self.parents[i]] += linked[i]
        return [p * (1 - k / max(s, 1)) for p, k, s in zip(points, linked, length)], length, linked

    def _kept(self) -> list[int]:
        """The elements whose text is the article's."""
        points, length, linked = self._scores()
        best = max(range(len(points)), key=points.__getitem__)
        if not points[best]:
            return [0]
        top = up = best
        while up > 0:  # an element that is marked as the article is kept whole
            if self.tags[up] in ("article", "main"):
                top = up
                break
            up = self.parents[up]
        if top != best or self.tags[top] in ("article", "main", "body", "html", "#page"):
            return [top]
        holds = [False] * len(self.tags)  # a heading, or a paragraph that isn't all links
        own = [0] * len(self.tags)
        for i, _, link, text in self.texts:
            own[i] += 0 if link else len(text.strip())
        for i in range(len(holds) - 1, 0, -1):
            holds[i] |= own[i] > 0 and (self.tags[i] in HOLDERS or own[i] >= LEAST_PARAGRAPH)
            holds[self.parents[i]] |= holds[i]
        good = [
            i for i, parent in enumerate(self.parents)
            if parent == self.parents[top] and length[i] and linked[i] < length[i] / 3
            and (i == top or holds[i] or points[i] >= points[top] / 5 or self.tags[i] in ("ul", "ol", "table"))
        ]
        return good

    def article(self) -> str:
        blocks: dict[int, list[str]] = {}
        kept = self._kept()
        at = 0
        for i, block, _, text in self.texts:
            while at < len(kept) and self.last[kept[at]] < i:
                at += 1
            if at < len(kept) and kept[at] <= i:
                blocks.setdefault(block, []).append(text)
        lines = (" ".join("".join(texts).split()) for texts in blocks.values())
        return "\n\n".join(line for line in lines if line)


def main_text(source: str | None) -> str:
    """The article's text: white space in a block as one space, blocks joined by an empty line; "" if there is none."""
    return Page(source).article() if source else ""


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each page; a null or empty ``html`` has the text ""."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield with_columns(batch, ["page_id", "url"], text=pa.array(map(main_text, batch.column("html").to_pylist()), pa.string()))

    found = pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(extract, "page_id bigint, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
