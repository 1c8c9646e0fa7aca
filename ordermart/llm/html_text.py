"""Visible text of web pages, laid out as a reader sees it: blocks, lists and aligned tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.texts import slices

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never shown.
UNSEEN = frozenset("head title script style template noscript iframe object audio video canvas datalist "
                   "annotation annotation-xml".split())
#: Style sheets of formula renderers hide these classes: a second copy of the formula, for screen readers.
UNSEEN_CLASSES = frozenset({"katex-mathml", "MJX_Assistive_MathML"})
#: Elements in which a tag that ends in "/>" has no content.
FOREIGN = frozenset({"svg", "math"})
#: Parts of drawings that are shown only where others refer to them, or never.
UNDRAWN = frozenset("defs symbol metadata desc".split())
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section "
                   "summary table tbody td tfoot th thead tr ul caption".split())
#: Blocks set apart from their neighbours by an empty line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol menu dl table blockquote pre figure".split())
#: A start tag closes these open elements, looked for up to the nearest of the elements that bound them.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"tbody", "thead", "tfoot", "table"}),
    "tbody": ({"tbody", "thead", "tfoot"}, {"table"}), "thead": ({"tbody", "thead", "tfoot"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot"}, {"table"}), "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
TABLE_PARTS = frozenset("table caption thead tbody tfoot tr td th".split())
#: The end tag of anything else never reaches out of these.
BOUNDS = frozenset({"table", "td", "th", "html"})
#: Kinds of input fields that show no value, or one that nobody can read.
NO_VALUE = frozenset("hidden checkbox radio password file image color range".split())
DISPLAY = re.compile(r"(?:^|[;{\s])display\s*:\s*([a-z-]+)", re.I)
VISIBILITY = re.compile(r"(?:^|[;{\s])visibility\s*:\s*([a-z]+)", re.I)
STYLE, STYLE_END = re.compile(r"<style\b", re.I), re.compile("</style", re.I)
#: Comments, and rules that hold for some media or browsers only.
CONDITIONAL = re.compile(r"/\*.*?\*/|@[^{};]*(?:;|\{(?:[^{}]*\{[^{}]*\})*[^{}]*\})", re.S)
RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
#: An element, a class, an id, or an element with one of these. Other selectors are not followed.
SELECTOR = re.compile(r"[a-z][a-z0-9]*|(?:[a-z][a-z0-9]*)?[.#][\w-]+", re.I)
#: Elements nested more deeply become siblings, as in browsers.
MAX_DEPTH = 200
MAX_SPAN = 1000
MAX_WIDTH = 40
#: White space that is not already a single blank.
WHITE = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")


def number(text: str | None, default: int, most: int = 10 ** 9) -> int:
    """The whole number that ``text`` begins with, ``most`` at most; ``default`` if there is none."""
    found = re.match(r"\s*(-?)0*([0-9]{1,10})", text or "")
    return min(int(found[2]), most) * (-1 if found[1] else 1) if found else default


def style_rules(html: str) -> dict[str, str]:
    """The declarations of each simple selector in the page's own style sheets, in order."""
    rules: dict[str, str] = {}
    at = 0
    while (begin := STYLE.search(html, at)) and (end := STYLE_END.search(html, begin.end())):
        at = end.end()
        sheet = html[html.find(">", begin.end()) + 1:end.start()]
        for selectors, declarations in RULE.findall(CONDITIONAL.sub("", sheet)):
            if "display" in declarations.lower() or "visibility" in declarations.lower():
                for selector in selectors.split(","):
                    if SELECTOR.fullmatch(selector.strip()):
                        rules[selector.strip()] = f"{rules.get(selector.strip(), '')};{declarations}"
    return rules


class Node:
    """An element with its children: further nodes and strings.

    One that is ``hidden`` takes all it holds with it. One that is ``unseen`` shows no text of its own, but
    elements in it can be visible again.
    """

    __slots__ = ("tag", "children", "attributes", "hidden", "unseen")

    def __init__(self, tag: str, attributes: dict[str, str | None] | None = None, unseen: bool = False,
                 rules: dict[str, str] | None = None) -> None:
        attributes = attributes or {}
        self.tag, self.children, self.attributes = tag, [], attributes
        style, classes = attributes.get("style") or "", (attributes.get("class") or "").split()
        if rules:
            marks = [f".{name}" for name in classes] + [f"#{attributes.get('id')}"]
            style = ";".join([*(rules.get(name, "") for name in (tag, *marks, *(tag + mark for mark in marks))), style])
        shown, seen = DISPLAY.findall(style), VISIBILITY.findall(style)
        self.hidden = (tag in UNSEEN or "hidden" in attributes or not UNSEEN_CLASSES.isdisjoint(classes)
                       or tag == "dialog" and "open" not in attributes or bool(shown) and shown[-1].lower() == "none")
        self.unseen = seen[-1].lower() in ("hidden", "collapse") if seen else unseen


class TreeBuilder(HTMLParser):
    """Builds the element tree, closing elements where HTML lets authors leave end tags out."""

    def __init__(self, rules: dict[str, str] | None = None) -> None:
        super().__init__(convert_charrefs=True)
        self.root, self.rules = Node("html"), rules
        self.open = [self.root]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![`` opens text in drawings and formulas if CDATA follows, else a comment that ends at the next ``>``."""
        if self.rawdata.startswith("<![CDATA[", i) and any(x.tag in FOREIGN for x in self.open):
            end = self.rawdata.find("]]>", i)
            if end >= 0:
                self.handle_data(self.rawdata[i + 9:end])
            return end + 3 if end >= 0 else -1
        return self.rawdata.find(">", i) + 1 or -1

    def _close(self, tags: set[str] | frozenset[str], bounds: set[str] | frozenset[str]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                del self.open[k:]
                return
            if self.open[k].tag in bounds:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in BLOCKS:
            self._close({"p"}, BOUNDS)
            if self.open[-1].tag == "head":
                self.open.pop()
        if tag in IMPLIED_END:
            self._close(*IMPLIED_END[tag])
        node = Node(tag, dict(attrs), self.open[-1].unseen, self.rules)
        self.open[-1].children.append(node)
        if tag not in VOID and len(self.open) < MAX_DEPTH:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        last = self.open[-1]
        if last.tag == tag and not last.children and any(x.tag in FOREIGN for x in self.open):
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, ({"table"} if tag in TABLE_PARTS else BOUNDS) - {tag})

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.open[-1].children.append(data)


class Page:
    """Text under construction: lines, and how much space the next text keeps from the last."""

    def __init__(self) -> None:
        self.lines, self.line, self.gap = [], "", 0

    def text(self, data: str) -> None:
        data = WHITE.sub(" ", data)
        if not self.line or self.line[-1] == " ":
            data = data.lstrip(" ")
        if data:
            if not self.line and self.gap and self.lines:
                self.lines.extend([""] * (self.gap - 1))
            self.gap = 0
            self.line += data

    def end_line(self, gap: int = 1) -> None:
        if self.line:
            self.lines.append(self.line.rstrip(" "))
            self.line = ""
        self.gap = max(self.gap, gap)

    def add(self, lines: list[str], gap: int) -> None:
        """Finished lines, kept as they are."""
        self.end_line(gap)
        if lines:
            if self.lines:
                self.lines.extend([""] * (self.gap - 1))
            self.lines.extend(lines)
            self.gap = gap


def _inside(node: Node, page: Page) -> None:
    """Write what ``node`` holds."""
    count = number(node.attributes.get("start"), 1)
    for child in node.children:
        if isinstance(child, str):
            page.text(child)
        elif child.tag == "li" and not child.hidden:
            mark = f"{count}. " if node.tag == "ol" else "- "
            page.add(_indented(_lines(child), mark, " " * len(mark)), 1)
            count += 1
        else:
            _write(child, page)


def _write(node: Node, page: Page) -> None:
    if node.hidden:
        return
    if node.tag == "br":
        page.end_line(0 if page.line else min(page.gap + 1, 2))
    elif node.tag == "hr":
        page.end_line(2)
    elif node.tag == "table":
        captions, rows = [], []
        _table(node, captions, rows)
        for caption in captions:
            page.add(_lines(caption), 1)
        page.add(_aligned(rows), 2)
    elif node.tag == "pre":
        page.add(_plain(node).strip("\n").split("\n"), 2)
    elif node.tag == "textarea":
        page.add(_plain(node).strip("\n").split("\n"), 1)
    elif node.tag == "select":
        for option in _shown_options(node):
            page.text(f" {option.attributes.get('label') or _plain(option)} ")
    elif node.tag == "input":
        if not node.unseen and (node.attributes.get("type") or "text").strip().lower() not in NO_VALUE:
            page.text(f" {node.attributes.get('value') or ''} ")
    elif node.tag == "svg":
        _drawing(node, page)
    elif node.tag == "mtd":
        _inside(node, page)
        page.text(" ")
    elif node.tag == "blockquote":
        page.add(_indented(_lines(node), "> ", "> "), 2)
    elif node.tag in BLOCKS:
        page.end_line(2 if node.tag in SPACED else 1)
        _inside(node, page)
        page.end_line(2 if node.tag in SPACED else 1)
    else:
        _inside(node, page)


def _drawing(node: Node, page: Page) -> None:
    """Only text elements and embedded HTML show text, each at a place of its own."""
    for child in node.children:
        if isinstance(child, str) or child.hidden or child.tag in UNDRAWN:
            continue
        if child.tag in ("text", "foreignobject"):
            page.text(" ")
            _inside(child, page)
            page.text(" ")
        else:
            _drawing(child, page)


def _shown_options(select: Node) -> list[Node]:
    """All options of a list box; of a closed menu the one selected, else the first that can be."""
    options, waiting = [], [select]
    while waiting:
        node = waiting.pop()
        if node.tag == "option":
            options.append(node)
        waiting.extend(x for x in reversed(node.children) if not isinstance(x, str) and not x.hidden)
    if "multiple" in select.attributes or number(select.attributes.get("size"), 1) > 1:
        return options
    selected = [x for x in options if "selected" in x.attributes][-1:]
    return selected or [x for x in options if "disabled" not in x.attributes][:1]


def _lines(node: Node) -> list[str]:
    page = Page()
    _inside(node, page)
    page.end_line()
    return page.lines


def _indented(lines: list[str], first: str, rest: str) -> list[str]:
    return [(rest if k else first) + line if line else line for k, line in enumerate(lines)]


def _plain(node: Node) -> str:
    return "".join(x if isinstance(x, str) else "\n" if x.tag == "br" else "" if x.hidden else _plain(x)
                   for x in node.children)


def _stray(text: str, captions: list[Node]) -> None:
    if text.strip():
        captions.append(Node("caption"))
        captions[-1].children.append(text)


def _table(node: Node, captions: list[Node], rows: list[list[str]]) -> None:
    """Collect the visible rows below ``node``; what stands outside of cells counts as a caption.

    Cells that span rows keep their columns free in the rows below, up to the end of their part of the table.
    """
    taken: dict[int, int] = {}  # for how many more rows each column is taken
    for child in node.children:
        if isinstance(child, str):
            _stray(child, captions)
        elif child.hidden or child.tag in ("colgroup", "col"):
            continue
        elif child.tag in ("tbody", "thead", "tfoot"):
            _table(child, captions, rows)
        elif child.tag in ("tr", "td", "th"):
            if child.tag == "tr" or not rows:
                rows.append([])
            below: dict[int, int] = {}
            for cell in child.children if child.tag == "tr" else [child]:
                if isinstance(cell, str):
                    _stray(cell, captions)
                elif not cell.hidden:
                    while taken.get(len(rows[-1])):
                        rows[-1].append("")
                    wide = max(number(cell.attributes.get("colspan"), 1, MAX_SPAN), 1)
                    below.update(dict.fromkeys(range(len(rows[-1]), len(rows[-1]) + wide),
                                               number(cell.attributes.get("rowspan"), 1, MAX_SPAN) - 1))
                    rows[-1].extend([" ".join(x.strip() for x in _lines(cell) if x), *[""] * (wide - 1)])
            taken = {k: left - 1 for k, left in taken.items() if left > 1} | {k: left for k, left in below.items() if left > 0}
        else:
            captions.append(child)


def _aligned(rows: list[list[str]]) -> list[str]:
    """Cells in columns, without those that no row fills. A cell wider than MAX_WIDTH pushes its own row only."""
    widths: list[int] = []
    for row in rows:
        widths.extend([0] * (len(row) - len(widths)))
        for k, cell in enumerate(row):
            widths[k] = max(widths[k], min(len(cell), MAX_WIDTH))
    lines = ("  ".join(cell.ljust(width) for cell, width in zip(row, widths) if width).rstrip() for row in rows)
    return [line for line in lines if line]


def visible_text(html: str | None) -> str | None:
    """All text that a page shows, or null for a null page."""
    if html is None:
        return None
    builder = TreeBuilder(style_rules(html))
    # Browsers drop a tag that the page's end cuts short; the parser would look for its end again and again.
    unfinished = re.compile("<[a-zA-Z/!?]").search(html, html.rfind(">") + 1)
    builder.feed(html[:unfinished.start()] if unfinished else html)
    builder.close()
    return "\n".join(_lines(builder.root))


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with a column ``text``: everything that the HTML in column ``html`` shows, in reading order.

    Paragraphs, headings, lists and tables keep an empty line around them, list items their bullet or
    number, and table cells their columns. Scripts, styles, comments, closed menus' other options and whatever
    is marked as hidden, in place or by a simple rule of the page's own style sheets, are left out; what is hidden
    from screen readers only is not. Broken HTML is read as browsers do or as text. A null page gives null, an
    empty or textless one an empty string. Other columns stay as they are; a column already named like ``text``
    is replaced.
    """
    kept = [c for c in pages.columns if c != text]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html):
            found = pa.array([visible_text(x) for x in batch[html].to_pylist()], pa.string())
            columns = [found if c == text else batch[c] for c in [*kept, text]]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, text])

    source = pages if text == html or text not in pages.columns else pages.drop(text)
    schema = pages.select(*kept).withColumn(text, F.lit(None).cast("string")).schema
    return source.mapInArrow(extract, schema)
