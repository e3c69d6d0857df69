"""Main text of web pages by composite text density.

Each block of a page gets its characters per tag, lowered where many of its
characters are links. The block whose children's densities sum highest holds
the main text, and with it the whole article or main element around it; the
lowest density on its way up to the body is the threshold at which other
blocks still count as text. Parts that say themselves what
they are (menus, adverts, comments, forms) are left out beforehand, but for
one that holds most of the page: a form or a labelled wrapper around it all.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>\"']*(?:\"[^\"]*\"[^>\"']*|'[^']*'[^>\"']*)*)>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)

#: Elements whose content is not HTML.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: Elements that never hold main text. A header inside an article may hold its title.
DROPPED = {"nav", "footer", "aside", "button", "select", "option", "svg", "canvas", "object", "dialog", "menu"}
#: What a menu, a footer or the like may hold. If its end tag is missing, it ends at the first other element.
SMALL = set("ul ol li dl dt dd menu button img svg input select option label form br hr".split())
#: Words in a class, an id or a role that name a part other than the main text.
LABELS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies dialog disqus footer login masthead menu modal nav navbar navigation newsletter notice notification overlay "
    "pagination popup promo promoted related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: A start tag of the first kind ends an open element of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class Block:
    """A block element: its own text and inner blocks in page order, with its counts. ``other`` tells why it isn't main text."""

    __slots__ = ("tag", "parent", "parts", "other", "chars", "links", "tags", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Block | None, other: str = "") -> None:
        self.tag, self.parent, self.parts, self.other = tag, parent, [], other
        self.chars = self.links = self.link_tags = 0
        self.tags = 1
        self.density = self.total = 0.0


def is_other(tag: str, attributes: str, inside: bool) -> str:
    """Why an element holds something other than main text: its ``kind`` or a ``label``; ``inside``: it lies in an article."""
    if tag in DROPPED or tag == "header" and not inside:
        return "kind"
    for name, *values in ATTRIBUTE.findall(attributes):
        value = "".join(values).lower()
        name = name.lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return "kind"
        if name in ("class", "id", "role") and tag not in ("body", "html", "article", "main") and LABELS & set(re.split(r"[^a-z]+", value)):
            return "label"
    return "label" if tag == "form" else ""


class Parser:
    """Builds the blocks of a page in one pass. Any markup is accepted; each tag is opened and closed once."""

    def __init__(self) -> None:
        self.root = self.block = Block("body", None)
        self.open: list[tuple[str, Block]] = []
        #: Places in ``open`` of elements that are not inline, and of those that end at the first element they can't hold.
        self.solid: list[int] = []
        self.loose: list[int] = []
        self.count: Counter[str] = Counter()

    def close(self, place: int) -> None:
        """Close the element at this place in ``open`` and all inside it."""
        while len(self.open) > place:
            tag, self.block = self.open.pop()
            self.count[tag] -= 1
        for places in (self.solid, self.loose):
            while places and places[-1] >= place:
                places.pop()

    def end(self, tag: str) -> None:
        if self.count[tag]:
            place = len(self.open) - 1
            while self.open[place][0] != tag:
                place -= 1
            self.close(place)

    def text(self, run: str) -> None:
        if run:
            run = html.unescape(run)
            self.block.parts.append(run)
            linked = self.count["a"] > 0
            size = len(run) - sum(map(str.isspace, run)) if linked else len(run)
            self.block.chars += size
            self.block.links += size * linked

    def start(self, tag: str, attributes: str, ended: bool) -> None:
        """Open an element; ``ended``: its end tag follows somewhere."""
        if self.loose and tag not in INLINE and tag not in SMALL:
            self.close(self.loose[0])
        if tag not in INLINE:
            ends = CLOSES.get(tag, set()) | {"p"}
            while self.solid and self.open[self.solid[-1]][0] in ends:
                self.close(self.solid[-1])
        other = is_other(tag, attributes, self.count["article"] + self.count["main"] > 0)
        self.block.link_tags += tag == "a"
        self.open.append((tag, self.block))
        self.count[tag] += 1
        if tag not in INLINE:
            self.solid.append(len(self.open) - 1)
        if other and not ended:
            self.loose.append(len(self.open) - 1)
        if other or tag not in INLINE:
            inner = Block(tag, self.block, other)
            self.block.parts.append(inner)
            self.block = inner


def parse(page: str) -> Block:
    """The blocks of a page, without parts that are not main text."""
    parser, at = Parser(), 0
    last_end = {tag.lower(): place for place, tag in ((m.start(), m.group(1)) for m in re.finditer(r"</([a-zA-Z][^\s/>]*)", page))}
    while found := MARKUP.search(page, at):
        parser.text(page[at : found.start()])
        at = found.end()
        closing, tag, attributes = found.group(1), (found.group(2) or "").lower(), found.group(3) or ""
        if not tag:
            continue
        if closing:
            parser.end(tag)
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at) if last_end.get(tag, -1) >= at else None
            at = end.end() if end else len(page)
        elif tag == "br":
            parser.text(" ")
        elif tag == "hr":
            parser.block.parts.append(Block("hr", parser.block))
        elif tag not in VOID:
            parser.start(tag, attributes, last_end.get(tag, -1) >= at)
    parser.text(page[at:])
    return without_others(parser.root)


def without_others(root: Block) -> Block:
    """Empty the blocks that are not main text, and join the runs of text in the others.

    A form or a labelled element around most of the page's text is a wrapper
    and stays, if it holds the title or the article; a form needs neither.
    """
    order = [root]
    for block in order:
        if block.other != "kind":
            order.extend(p for p in block.parts if isinstance(p, Block))
    held = {id(b): [b.chars * (b.other != "kind"), b.tag in ("h1", "main") or b.tag == "article" and not b.other] for b in order}
    for block in reversed(order[1:]):
        if block.other != "kind":
            chars, titled = held[id(block)]
            above = held[id(block.parent)]
            above[0] += chars
            above[1] |= titled
    gone = set()
    for block in order:
        chars, titled = held[id(block)]
        wraps = block.other == "label" and 2 * chars > held[id(root)][0] and (titled or block.tag == "form")
        if block.parent and id(block.parent) in gone or block.other and not wraps:
            gone.add(id(block))
            block.parts, block.chars, block.links, block.link_tags = [], 0, 0, 0
        runs = groupby(block.parts, lambda p: isinstance(p, str))
        block.parts = [part for is_text, parts in runs for part in (["".join(parts)] if is_text else parts)]
    return root


def main_blocks(root: Block) -> list[Block]:
    """The blocks that hold the main text, in page order, none inside another."""
    order = [root]
    for block in order:
        order.extend(p for p in block.parts if isinstance(p, Block))
    for block in reversed(order):
        if block.parent:
            for name in ("chars", "links", "tags", "link_tags"):
                setattr(block.parent, name, getattr(block.parent, name) + getattr(block, name))
    share = root.links / max(1, root.chars)
    for block in reversed(order):
        chars, links = block.chars, block.links
        if chars:
            base = math.log(chars * links / max(1, chars - links) + share * chars + math.e)
            block.density = chars / block.tags
            if links:
                ratio = chars / links * block.tags / max(1, block.link_tags)
                block.density *= max(0.0, math.log(max(ratio, 1.0)) / math.log(max(base, math.e)))
        own = sum(len(p) for p in block.parts if isinstance(p, str) and not p.isspace())
        block.total += own
        if block.parent:
            block.parent.total += block.density
    best = max(order, key=lambda b: b.total)
    threshold, up = best.density, best.parent
    while up:
        threshold, up = min(threshold, up.density), up.parent
    # An article's title, lists and short sections belong to it, however thin they are.
    up = best
    while up:
        best, up = up if up.tag in ("article", "main") else best, up.parent
    chosen: list[Block] = []

    waiting = [root]
    while waiting:
        block = waiting.pop()
        inside, above = False, best
        while above and not inside:
            inside, above = above is block, above.parent
        if block is best or not inside and block.chars and block.density >= threshold:
            chosen.append(block)
        elif inside:
            waiting.extend(p for p in reversed(block.parts) if isinstance(p, Block))
    return chosen


def block_text(block: Block) -> list[str]:
    """The text of a block and of those inside it, one entry for each run that no block interrupts."""
    lines, waiting = [], [block]
    while waiting:
        part = waiting.pop()
        if isinstance(part, Block):
            waiting.extend(reversed(part.parts))
        elif line := " ".join(part.split()):
            lines.append(line)
    return lines


def main_text(page: str | None) -> str:
    """The main text of a page, one line for each block; empty for a null or empty page."""
    return "\n".join(line for block in main_blocks(parse(page or "")) for line in block_text(block))


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page. Pages are independent, so nothing is shuffled."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
