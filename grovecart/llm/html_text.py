"""Visible text of web pages, laid out as a browser would break it.

A page is read into a tree of open elements with the end tags that HTML implies.
Everything that is shown becomes text: blocks stand on lines of their own,
paragraphs after an empty line, list items behind a mark, and the cells of a table
in aligned columns. Hidden elements, scripts and styles are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecart.session import table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset(
    "head script style template noscript title datalist object iframe audio video canvas "
    # Parts of formulas and drawings that aren't shown themselves.
    "annotation annotation-xml defs metadata desc symbol clippath mask marker pattern".split()
)
#: What can stand in a head. Anything else ends a head that was left open.
HEAD_PARTS = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
#: Empty lines are kept around the first kind, a line break around the second.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr".split())
LINES = frozenset(
    "div section article header footer nav main aside address form fieldset li dt dd tr td th caption "
    "figcaption details summary body html legend option select".split()
)
#: An opening tag closes the nearest of these elements, but looks no further than the scope.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)
#: Cells are padded to the width of their column, but no further than this. Longer ones stay whole.
COLUMN_WIDTH = 40
#: Rows that alignment would make this many times as long as their text have each cell on lines of its own.
PADDING = 20
#: Lists inside more lists than this aren't indented further.
INDENTED_LISTS = 20
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Flow:
    """Text that grows from left to right, with the breaks asked for between its parts."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False

    def feed(self, text: str, exact: bool = False) -> None:
        if not exact:
            text = _SPACE.sub(" ", text)
            lead, text, trail = text[:1] == " ", text.strip(" "), text[-1:] == " "
            if not text:
                self.space |= lead
                return
        elif not text:
            return
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.parts and not exact and (lead or self.space):
            self.parts.append(" ")
        self.parts.append(text)
        self.breaks, self.space = 0, not exact and trail

    def end_line(self, breaks: int) -> None:
        if breaks:
            self.breaks, self.space = max(self.breaks, breaks), False

    def drop_last_feed(self) -> None:
        """Forget a line feed at the very end, as it starts no line that is shown."""
        if self.parts and not self.breaks:
            self.parts[-1] = self.parts[-1].removesuffix("\n")

    def text(self) -> str:
        return "".join(self.parts)


@dataclass
class Cell:
    """Text of a table cell and the columns and rows that it spans."""

    text: str
    columns: int
    rows: int


def span(value: str | None, most: int) -> int:
    """A ``colspan`` or ``rowspan``; 1 unless it is a number from 1 to what HTML allows."""
    return min(int(value), most) or 1 if value and value.isdecimal() and len(value) < 10 else 1


def placed(rows: list[list[Cell]]) -> list[dict[int, str]]:
    """The column at which each cell of each row begins, past those that earlier cells span."""
    until: dict[int, int] = {}  # row from which a column is free again
    found = []
    for number, row in enumerate(rows):
        at, cells = 0, {}
        for cell in row:
            while until.get(at, 0) > number:
                at += 1
            cells[at] = cell.text
            if cell.rows > 1:
                until.update(dict.fromkeys(range(at, at + cell.columns), number + cell.rows))
            at += cell.columns
        found.append(cells)
    return found


def aligned(rows: list[list[Cell]]) -> str:
    """Rows of cells as lines, each column as wide as its widest line."""
    cells = [{at: text.split("\n") for at, text in row.items()} for row in placed(rows) if row]
    widths: dict[int, int] = {}
    for row in cells:
        for at, parts in row.items():
            widths[at] = max(widths.get(at, 0), min(COLUMN_WIDTH, max(map(len, parts))))
    columns, lines = sorted(widths), []
    ends = dict(zip(columns, accumulate(widths[at] + 2 for at in columns)))
    for row in cells:
        height, last = max(map(len, row.values())), max(row)
        if height * ends[last] > PADDING * (100 + sum(len(part) + 1 for parts in row.values() for part in parts)):
            lines += [part for parts in row.values() for part in parts if part]
            continue
        for k in range(height):
            shown = ((row[at][k] if at in row and k < len(row[at]) else "").ljust(widths[at]) for at in columns if at <= last)
            lines.append("  ".join(shown).rstrip())
    return "\n".join(lines)


class Page(HTMLParser):
    """Keeps the open elements; those with a layout of their own collect text until they close."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.count: dict[str, int] = {}  # of open elements by name
        self.flows = [Flow()]
        self.rows: list[list[list[Cell]]] = []
        self.spans: list[tuple[int, int]] = []  # of the open cells
        self.marks: list[int | None] = []  # next number of each open list; None: bullets
        self.hidden = 0  # depth of the outermost element that isn't displayed, from 1
        self.unseen = [False]  # whether text is invisible, for each open element; this one passes down
        self.pre_begins = False  # right after the tag, where a line feed doesn't count

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_PARTS:
            self.end_head()
        self.pre_begins = False
        if tag in VOID:
            if not self.hidden and tag in ("br", "hr"):
                flow = self.flows[-1]
                flow.end_line(flow.breaks + 1 if tag == "br" and flow.breaks < 2 else 2)
            return
        if tag in IMPLIED_ENDS:
            ends, scope = IMPLIED_ENDS[tag]
            if any(self.count.get(x) for x in ends):
                near = next(x for x in reversed(self.open) if x in ends or x in scope)
                if near in ends:
                    self.handle_endtag(near)
        elif (tag in PARAGRAPHS or tag in LINES) and self.count.get("p"):
            self.handle_endtag("p")
        self.open.append(tag)
        self.count[tag] = self.count.get(tag, 0) + 1
        self.pre_begins = tag == "pre"
        own = dict(attrs)
        style = own.get("style") or ""
        seen = _VISIBILITY.search(style)
        self.unseen.append(seen[1].lower() != "visible" if seen else self.unseen[-1])
        if not self.hidden and (tag in HIDDEN or "hidden" in own or _NOT_DISPLAYED.search(style)):
            self.hidden = len(self.open)
        if self.hidden:
            return
        self.break_for(tag)
        if tag in ("ul", "ol", "menu"):
            start = own.get("start") or "1"
            self.marks.append((int(start) if start.isdecimal() and len(start) < 10 else 1) if tag == "ol" else None)
        elif tag == "table":
            self.rows.append([])
        elif tag == "tr" and self.rows:
            self.rows[-1].append([])
        if tag == "li" or tag in ("td", "th") and self.rows:
            self.flows.append(Flow())
        if tag in ("td", "th"):
            self.spans.append((span(own.get("colspan"), 1000), span(own.get("rowspan"), 65534)))

    def end_head(self) -> None:
        if self.open and self.open[-1] == "head":
            self.handle_endtag("head")

    def break_for(self, tag: str) -> None:
        nested = tag in ("ul", "ol") and self.count.get("li")
        label = tag == "text" and self.count.get("svg")  # of a drawing; each stands in a place of its own
        self.flows[-1].end_line(2 if tag in PARAGRAPHS and not nested else bool(tag in LINES or label))

    def handle_endtag(self, tag: str) -> None:
        self.pre_begins = False
        if not self.count.get(tag):
            return
        if tag not in ("table", "body", "html") and self.count.get("table"):
            # A stray end tag in a cell doesn't close what stands around the table.
            if next(x for x in reversed(self.open) if x in (tag, "table")) == "table":
                return
        while self.leave(self.open[-1]) != tag:
            pass

    def leave(self, tag: str) -> str:
        hidden, depth = self.hidden, len(self.open)
        self.open.pop()
        self.unseen.pop()
        self.count[tag] -= 1
        if hidden:
            self.hidden = 0 if hidden == depth else hidden
            return tag
        if tag == "li":
            text = self.flows.pop().text()
            number = self.marks[-1] if self.marks else None
            mark = "- " if number is None else f"{number}. "
            if number is not None:
                self.marks[-1] = number + 1
            if text:
                indent = " " * len(mark) if self.count["li"] < INDENTED_LISTS else ""
                self.flows[-1].feed(mark + text.replace("\n", "\n" + indent), exact=True)
        elif tag in ("td", "th"):
            spans = self.spans.pop()
            if self.rows:
                text = self.flows.pop().text()
                if not self.rows[-1]:
                    self.rows[-1].append([])
                self.rows[-1][-1].append(Cell(text, *spans))
        elif tag == "pre":
            self.flows[-1].drop_last_feed()
        elif tag in ("ul", "ol", "menu"):
            self.marks.pop()
        elif tag == "table" and (text := aligned(self.rows.pop())):
            self.flows[-1].end_line(1)
            self.flows[-1].feed(text, exact=True)
        self.break_for(tag)
        return tag

    def handle_data(self, data: str) -> None:
        if _SPACE.sub("", data):
            self.end_head()
        exact = bool(self.count.get("pre"))
        if exact:
            data = data.replace("\r\n", "\n").replace("\r", "\n")
            data = data.removeprefix("\n") if self.pre_begins else data
        self.pre_begins = False
        if not self.hidden and not self.unseen[-1]:
            self.flows[-1].feed(data, exact)

    def text(self) -> str:
        self.close()
        while self.open:
            self.leave(self.open[-1])
        return self.flows[0].text()


def visible_text(html: str | None) -> str:
    """The text of one page; empty for null, and for a page that shows nothing."""
    page = Page()
    page.feed(html or "")
    return page.text()


def extract(pages: DataFrame) -> DataFrame:
    """All columns of ``pages`` with ``text``, the visible text of the column ``html``.

    A null or empty page has an empty text. Malformed markup is read as far as it
    goes. An existing column ``text`` is replaced; repeated rows give repeated results.
    """
    kept = [c for c in pages.columns if c != "text"]
    plain = pages.select(*[F.col(f"`{c}`") for c in kept])
    at = kept.index("html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):  # so that a batch of long pages isn't held twice
                part = batch.slice(first, 256)
                text = pa.array([visible_text(x.as_py()) for x in part.column(at)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, text], [*kept, "text"])

    return plain.mapInArrow(run, plain.withColumn("text", F.lit("")).schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every page."""
    return extract(table(spark, tables_dir, "pages")).select("page_id", "url", "text", F.length("text").alias("n_chars"))
