"""Visible text of web pages, laid out as a reader sees it.

A small tree builder follows the tags: it closes elements that a new tag ends
without saying so, leaves out what a browser doesn't show, and keeps the
layout. Paragraphs and headings stand apart by an empty line, list items get a
mark and an indent, and the cells of a table line up in columns.
"""

from __future__ import annotations

from collections import Counter
from html import unescape
from itertools import zip_longest
from textwrap import wrap

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from wardlens.llm.tables import add_columns

#: A comment, a declaration, or the start of a tag: its slash, its name, and its end if that follows.
MARKUP = regex.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)(>?)", regex.S)
#: The end of a tag, or an attribute: its name, and the quote that opens its value or a value without quotes.
ATTRIBUTE = regex.compile(r"""[\s/]*+(?:(>)|([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:(["'])|([^\s>]*+)))?+)""")
#: A declaration in a style that can hide an element: property, value, and whether it overrides others.
DECLARATION = regex.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)\s*(!\s*important)?")
SPAN = regex.compile(r"\s*(\d{1,3})")
SPACES = regex.compile(r"[ \t\n\r\f]+")
#: White space that has to change before it is shown.
UNEVEN = regex.compile(r"[\t\n\r\f]|  ")

#: Elements whose content is not markup, and of these the shown ones.
RAW, SHOWN_RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}, {"textarea", "xmp"}
RAW_ENDS = {name: regex.compile(rf"(?i)</{name}(?=[\s/>])[^>]*>") for name in RAW}
NEVER_SHOWN = {"head", "template", "noscript", "datalist", "object", "audio", "video", "canvas"}
#: Elements on lines of their own, and those set apart by an empty line as well.
LINES = set(
    "address article aside body center dd details dialog div dt fieldset figcaption figure footer form header hgroup html legend li"
    " main menu nav optgroup option search section summary caption".split()
)
APART = set("blockquote dl h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
TABLE = {"table", "thead", "tbody", "tfoot", "tr", "td", "th"}
BLOCKS = LINES | APART | TABLE
#: Elements that only style text. Their end tags work across blocks, which stay open.
STYLING = set("a b big code em font i nobr s small strike strong tt u".split())
#: Open elements that a start tag ends, and the element at which the search for them stops.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "td", "th"}),
    "dt": ({"dt", "dd"}, {"dl", "td", "th"}),
    "dd": ({"dt", "dd"}, {"dl", "td", "th"}),
    "option": ({"option"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"td", "th", "tr"}, {"table"}),
    "thead": ({"td", "th", "tr", "thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"td", "th", "tr", "thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"td", "th", "tr", "thead", "tbody", "tfoot"}, {"table"}),
    "body": ({"head"}, set()),
}
PARAGRAPH = ({"p"}, {"td", "th", "table"} | NEVER_SHOWN)
#: Columns may be as wide as their widest cell while a table takes at most so many times the room of its text.
#: Otherwise they are at most so wide, and longer cells are wrapped.
ROOM, WIDEST = 4, 40


class Flow:
    """Text with the breaks between its blocks."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space, self.indent, self.mark = 0, False, 0, ""

    def separate(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def write(self, text: str, exact: bool = False) -> None:
        if not exact:
            shown = SPACES.sub(" ", text) if UNEVEN.search(text) else text
            if shown[:1] == " ":
                self.space, shown = True, shown[1:]
            if not shown:
                return
            space, text = self.space and not self.breaks and bool(self.parts), shown.removesuffix(" ")
            self.space = len(text) < len(shown)
        else:
            space, self.space = False, False
        if not text:
            return
        if self.breaks or not self.parts:
            self.parts.append("\n" * (self.breaks if self.parts else 0) + "  " * self.indent + self.mark)
            self.breaks, self.mark = 0, ""
        self.parts.append(" " + text if space else text)

    def text(self) -> str:
        return "".join(self.parts)


def lay_out(rows: list[list[tuple[str, int]]]) -> list[str]:
    """Rows of (cell text, columns spanned) as lines with aligned columns; cells with several lines stand one below the other.

    Words stay whole, also those wider than their column. A row that would be
    mostly padding if its long cells were wrapped keeps each on one line.
    """
    widths: dict[int, int] = {}

    def with_widths(row: list[tuple[str, int]]) -> list[tuple[str, int]]:
        column, cells = 0, []
        for text, span in row:
            cells.append((text, widths.get(column, 0) if span == 1 else len(text)))
            column += span
        return cells

    for row in rows:
        column = 0
        for text, span in row:
            if span == 1 and "\n" not in text:
                widths[column] = max(widths.get(column, 0), len(text))
            column += span
    if max(widths.values(), default=0) > WIDEST:
        size = sum(len(text) + 2 for row in rows for text, _ in row)
        # The last cell of a row needs no padding.
        if sum(width for row in rows for _, width in with_widths(row)[:-1]) > ROOM * size:
            widths = {column: min(width, WIDEST) for column, width in widths.items()}
    lines = []
    for row in rows:
        if any("\n" in text for text, _ in row):
            lines += [text for text, _ in row if text]
            continue
        cells = with_widths(row)
        parts = [wrap(text, width, break_long_words=False, break_on_hyphens=False) if len(text) > width else [text] for text, width in cells]
        if max(map(len, parts), default=0) * sum(width for _, width in cells) > ROOM * sum(len(text) + WIDEST for text, _ in cells):
            parts = [[text] for text, _ in cells]
        for line in zip_longest(*parts, fillvalue=""):
            if shown := "  ".join(part.ljust(width) for part, (_, width) in zip(line, cells)).rstrip():
                lines.append(shown)
    return lines


class Attributes:
    """Reads the attributes of a page's tags, in time that grows with the page even if quotes or tags never end."""

    def __init__(self, html: str):
        self.html = html
        self.unclosed: set[str] = set()  # quotes that don't occur any more
        self.endless: set[int] = set()  # places from which no tag ends

    def read(self, at: int) -> tuple[dict[str, str], int] | None:
        """Values by name in small letters, from ``at`` to the end of the tag, and that end; None if the tag has no end.

        Of equal names the first counts. A quote that is never closed opens no value.
        """
        found: dict[str, str] = {}
        passed = []
        while at not in self.endless and (part := ATTRIBUTE.match(self.html, at)):
            if part[1]:
                return found, part.end()
            passed.append(at)
            at, value = part.end(), part[4] or ""
            if (quote := part[3]) and quote not in self.unclosed:
                close = self.html.find(quote, at)
                if close < 0:
                    self.unclosed.add(quote)
                else:
                    value, at = self.html[at:close], close + 1
            found.setdefault(part[2].lower(), value)
        self.endless.update(passed)
        return None


def conceals_itself(attributes: dict[str, str]) -> bool:
    """Whether an element's own attributes hide it."""
    if "hidden" in attributes:
        return True
    if not (style := attributes.get("style")):
        return False
    found = sorted(DECLARATION.findall(unescape(style).lower()), key=lambda d: bool(d[2]))
    last = {name: value for name, value, _ in found}
    return last.get("display") == "none" or last.get("visibility") == "hidden"


def visible_text(html: str) -> str:
    """All text that the page shows; empty for a page without any."""
    flows = [Flow()]
    # Open elements: name, whether it hides its content, and rows of a table or number of a list's item (None inside hidden ones).
    # Elements without a layout are only followed where they or those around them are hidden.
    stack: list[tuple[str, bool, list | None]] = []
    opened: Counter[str] = Counter()
    hidden = exact = 0

    def close() -> None:
        nonlocal hidden, exact
        name, was_hidden, own = stack.pop()
        opened[name] -= 1
        hidden -= was_hidden
        if own is None:
            return
        if name in ("td", "th") and own:
            cell = flows.pop().text()
            own[0].append((cell, own[1]))
        elif name == "table":
            for line in lay_out(own):
                flows[-1].separate(1)
                flows[-1].write(line, exact=True)
            flows[-1].separate(2)
        elif name in ("ul", "ol", "menu"):
            flows[-1].indent = own[1]
            flows[-1].separate(1 if own[1] or own[2] else 2)
        elif name == "pre":
            exact -= 1
            flows[-1].separate(2)
        elif name == "li":
            flows[-1].mark = ""
            flows[-1].separate(1)
        elif name in LINES or name in APART:
            flows[-1].separate(2 if name in APART else 1)

    def end(names: set[str], stop: set[str]) -> None:
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in stop:
                return
            if stack[depth][0] in names:
                while len(stack) > depth:
                    close()
                if len(names) == 1:
                    return

    def end_inline(name: str) -> None:
        nonlocal hidden
        across = False
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] == name:
                if across:
                    opened[name] -= 1
                    hidden -= stack.pop(depth)[1]
                while not across and len(stack) > depth:
                    close()
                return
            if stack[depth][0] in BLOCKS:
                if name not in STYLING or stack[depth][0] in ("table", "td", "th"):
                    return
                across = True

    def innermost(names: set[str]) -> list | None:
        return next((own for name, _, own in reversed(stack) if name in names), None)

    at = 0
    size, last = len(html), html.rfind(">")
    tags = Attributes(html)
    while at < size:
        mark, found, rest = html.find("<", at), None, None
        while mark >= 0:
            if (mark < last or html.startswith("<!--", mark)) and (found := MARKUP.match(html, mark)):
                rest = ({}, found.end()) if found[3] or not found[2] else tags.read(found.end())
                if rest:
                    break
            mark, found = html.find("<", found.end() if found else mark + 1), None
        text = html[at : mark if found else size]
        if text and not hidden:
            flows[-1].write(unescape(text) if "&" in text else text, exact > 0)
        if not found:
            break
        attributes, at = rest
        if not found[2]:
            continue
        name = found[2].lower()
        if found[1]:
            if opened[name] and (name in BLOCKS or name in NEVER_SHOWN):
                end({name}, {"table"} if name in TABLE and name != "table" else {"td", "th"} if name not in TABLE else set())
            elif opened[name]:
                end_inline(name)
            continue
        conceals = name in NEVER_SHOWN or bool(attributes) and conceals_itself(attributes)
        if name in RAW:
            finish = RAW_ENDS[name].search(html, at)
            if name in SHOWN_RAW and not (hidden or conceals):
                flows[-1].write(unescape(html[at : finish.start() if finish else size]))
            at = finish.end() if finish else size
            continue
        if name == "br":
            if not hidden:
                flows[-1].separate(min(2, flows[-1].breaks + 1))
            continue
        if name in APART or name in LINES and name not in ("html", "body"):
            end(*PARAGRAPH)
        if name in ENDS:
            end(*ENDS[name])
        if name == "hr":
            flows[-1].separate(0 if hidden else 2)
            continue
        if not (hidden or conceals or name in BLOCKS) or name in VOID or html[at - 2] == "/" and name not in BLOCKS:
            continue
        own: list | None = None
        if not (hidden or conceals):
            own = []
            flow = flows[-1]
            if name in ("td", "th"):
                rows = innermost({"table"})
                if rows is not None:
                    if not rows:
                        rows.append([])
                    span = SPAN.match(attributes.get("colspan", ""))
                    own = [rows[-1], max(1, int(span[1])) if span else 1]
                    flows.append(Flow())
            elif name == "tr":
                rows = innermost({"table"})
                if rows is not None:
                    rows.append([])
            elif name in ("ul", "ol", "menu"):
                inner = innermost({"li"}) is not None and bool(innermost({"ul", "ol", "menu"}))
                own = [0 if name == "ol" else None, flow.indent, inner]
                flow.separate(1 if inner else 2)
                flow.indent += inner
            elif name == "li":
                items = innermost({"ul", "ol", "menu"})
                flow.separate(1)
                if items and items[0] is not None:
                    items[0] += 1
                flow.mark = f"{items[0]}. " if items and items[0] is not None else "- "
            elif name in LINES or name in APART:
                keeps_mark = bool(flow.mark)
                flow.separate(1 if name in LINES or keeps_mark else 2)
                exact += name == "pre"
        stack.append((name, conceals, own))
        opened[name] += 1
        hidden += conceals
    while stack:
        close()
    return flows[0].text()


def add_page_text(df: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the visible text of each page; empty for a null or empty page. An old column ``text`` is replaced."""

    def work(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"text": pa.array([visible_text(page or "") for page in batch.column(html).to_pylist()], pa.string())}

    return add_columns(df, work, "text string")
