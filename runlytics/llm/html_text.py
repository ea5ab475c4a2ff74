"""Visible text of web pages, laid out as a reader sees it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from .texts import id_and_text, text_slices

# Elements without content, and elements whose content a browser does not show.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head title script style template noscript iframe object audio video canvas datalist".split())
# Blocks set apart by an empty line, and blocks that only start a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = SPACED | set(
    "address article aside body caption dd details dialog div dt fieldset figcaption footer form header "
    "legend li main nav section summary tbody tfoot thead tr td th".split()
)
# What may stand in a head. Anything else ends it, as authors may omit its end tag.
HEAD_CONTENT = set("title meta link base style script noscript template".split())
# Elements of a drawing that are not drawn themselves, and HTML elements that end an open drawing.
UNDRAWN = set("title desc defs metadata symbol clippath mask marker pattern".split())
ENDS_DRAWING = BLOCKS | set("b big br code em embed i img s small span strong strike sub sup tt u var".split())
# A start tag ends open elements of these kinds, up to the nearest element of the second kind.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
P_BOUNDS = (BLOCKS | {"foreignobject"}) - {"p"}
NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)
# The most columns and rows that HTML lets a cell span.
MOST_COLUMNS, MOST_ROWS = 1000, 65534
WIDEST_GAP = 200


class Element:
    """An element with its children: texts and further elements.

    An element that is not ``visible`` is left out with all it holds. The texts of a ``blank`` one
    are left out, but not those of elements inside that are visible again. ``folded`` marks closed
    details, of which only the summary is seen. ``svg`` is "drawing" inside an SVG drawing, "label"
    inside one of its texts, and else empty. ``columns`` and ``rows`` are what a table cell spans.
    """

    __slots__ = ("blank", "children", "columns", "folded", "rows", "svg", "tag", "visible")

    def __init__(self, tag: str, visible: bool = True, svg: str = "", blank: bool = False):
        self.tag, self.visible, self.svg, self.blank, self.children = tag, visible, svg, blank, []
        self.folded, self.columns, self.rows = False, 1, 1


def _span(value: str | None, most: int) -> int:
    """How many columns or rows a cell spans; one where the attribute is missing or broken."""
    digits = re.match(r"\s*0*([1-9][0-9]{0,5})", value or "")
    return min(int(digits[1]), most) if digits else 1


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, closing elements that HTML lets authors leave open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.counts: Counter[str] = Counter()  # of open elements, so that stray end tags cost nothing

    def _close(self, tags: set[str], within: set[str]) -> None:
        if not any(self.counts[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                self.counts.subtract(element.tag for element in self.open[depth:])
                del self.open[depth:]
                return
            if self.open[depth].tag in within:
                return

    def _end_head(self) -> None:
        if self.open[-1].tag == "head":
            self.counts[self.open.pop().tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_CONTENT:
            self._end_head()
        if self.open[-1].svg and tag in ENDS_DRAWING:
            self._close({"svg"}, {"foreignobject"})
        if tag in BLOCKS:
            self._close({"p"}, P_BOUNDS)
        if tag in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[tag])
        given = dict(attrs)
        style, parent = given.get("style") or "", self.open[-1]
        visible = tag not in UNSEEN and "hidden" not in given and not NOT_DISPLAYED.search(style)
        visible = visible and not (parent.folded and tag != "summary") and (tag != "dialog" or "open" in given)
        stated = VISIBILITY.search(style)
        blank = stated[1].lower() != "visible" if stated else parent.blank
        if tag == "option":
            parent.children.append(" ")
        svg = parent.svg
        if svg:
            visible = visible and tag not in UNDRAWN and given.get("display") != "none"
            if tag == "tspan" and given.keys() & {"x", "y"}:  # placed apart from the text before it
                self.open[-1].children.append(" ")
        if tag in {"svg", "text", "foreignobject"} and (svg or tag == "svg"):
            svg = {"svg": "drawing", "text": "label", "foreignobject": ""}[tag]
        element = Element(tag, visible, svg, blank)
        element.folded = tag == "details" and "open" not in given
        if tag in {"td", "th"}:
            element.columns = _span(given.get("colspan"), MOST_COLUMNS)
            element.rows = _span(given.get("rowspan"), MOST_ROWS)
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close({tag}, {"table"} if tag in {"li", "p", "div"} else set())

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        element = self.open[-1]
        if not (element.svg == "drawing" or element.blank or element.folded):
            element.children.append(data)


class Layout:
    """Collects the lines of one flow of text: a page or a table cell."""

    def __init__(self):
        self.lines: list[str] = []
        self.line = ""
        self.mark = ""

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            first, *more = text.split("\n")
            self.line += first
            for line in more:
                self.lines.append(self.line)
                self.line = line
            return
        words = text.split()
        if text[:1].isspace() and self.line and not self.line.endswith(" "):
            self.line += " "
        if words:
            if not self.line:
                self.line, self.mark = self.mark, ""
            self.line += " ".join(words) + " " * text[-1].isspace()

    def end_line(self, spaced: bool = False) -> None:
        if self.line.strip():
            self.lines.append(self.line.rstrip())
        self.line = ""
        if spaced and self.lines and self.lines[-1]:
            self.lines.append("")

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


class Table:
    """Collects the cells of a table, each with the columns it covers, and aligns them."""

    def __init__(self):
        self.rows: list[list[tuple[int, int, str]]] = []
        self.taken: dict[int, tuple[int, int]] = {}  # first column: next column, last row
        self.skips: dict[int, tuple[int, int]] = {}  # the same for neighbours taken together
        self.start_row()

    def start_row(self) -> None:
        self.rows.append([])
        self.column = 0

    def add(self, text: str, columns: int, rows: int) -> None:
        """Place a cell in the next columns that no cell of an earlier row reaches into."""
        row, first, until = len(self.rows) - 1, self.column, MOST_ROWS + len(self.rows)
        while True:
            stop, last = self.skips.get(self.column, (0, -1))
            if last < row:
                stop, last = self.taken.get(self.column, (0, -1))
            if last < row:
                break
            self.column, until = stop, min(until, last)
        if self.column > first:
            self.skips[first] = (self.column, until)
        start, self.column = self.column, self.column + columns
        if rows > 1:
            self.taken[start] = (self.column, row + rows - 1)
        self.rows[-1].append((start, self.column, " ".join(text.split())))

    def lines(self) -> list[str]:
        """The rows that hold text, with the cells of a column starting at the same place.

        Neighbours in a row are at most ``WIDEST_GAP`` spaces apart. Beside a very long cell the gap
        ends there, whatever else the table holds.
        """
        rows = [row for row in self.rows if any(text for _, _, text in row)]
        ends: dict[int, list[tuple[int, int]]] = {0: []}
        for start, stop, text in (cell for row in rows for cell in row):
            ends.setdefault(start, [])
            ends.setdefault(stop, []).append((start, len(text) + 2))
        places, place = {}, 0
        for column in sorted(ends):
            place = max([place, *(places[start] + width for start, width in ends[column])])
            places[column] = place
        lines = []
        for row in rows:
            parts, end = [], 0
            for start, _, text in (cell for cell in row if cell[2]):
                parts += [" " * min(places[start] - end, WIDEST_GAP), text]
                end = places[start] + len(text)
            lines.append("".join(parts).rstrip())
        return lines


def visible_text(html: str) -> str:
    """Render the visible text of a page.

    Blocks start new lines, paragraphs and headings are set apart by an empty line, list items
    carry a bullet or their number, and the cells of a table are aligned in columns, also beside
    cells that span several rows or columns. Each label of an SVG drawing has a line of its own.
    Closed dialogs and details are not shown. Broken markup never fails: open elements end where
    HTML implies it, or with the page.
    """
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    flows, lists, tables, preformatted = [Layout()], [], [], 0
    waiting: list[tuple[Element | str, bool]] = [(builder.root, False)]
    while waiting:  # a stack of its own, as pages may nest deeper than Python recurses
        node, ending = waiting.pop()
        flow = flows[-1]
        if isinstance(node, str):
            flow.write(node, preformatted > 0)
            continue
        tag = node.tag
        if not ending:
            if not node.visible:
                continue
            waiting.append((node, True))
            waiting += [(child, False) for child in reversed(node.children)]
        if tag == "br" and ending:
            flow.lines.append(flow.line.rstrip())
            flow.line = ""
        elif tag in {"td", "th"} and tables:
            if not ending:
                flows.append(Layout())
            else:
                tables[-1].add(flows.pop().text(), node.columns, node.rows)
        elif tag in BLOCKS or (tag == "text" and node.svg):
            nested = tag in {"ul", "ol"} and len(lists) > ending
            flow.end_line(tag in SPACED and not nested)
        if tag in {"ul", "ol"}:
            if ending:
                lists.pop()
            else:
                lists.append([tag, 0])
        elif tag == "li" and ending:
            flow.mark = ""
        elif tag == "li" and lists:
            lists[-1][1] += 1
            bullet = "- " if lists[-1][0] == "ul" else f"{lists[-1][1]}. "
            flow.mark = "  " * (len(lists) - 1) + bullet
        elif tag == "table":
            if ending:
                flow.lines += tables.pop().lines()
                flow.end_line(True)
            else:
                tables.append(Table())
        elif tag == "tr" and tables and not ending:
            tables[-1].start_row()
        elif tag == "pre":
            preformatted += -1 if ending else 1
    return flows[0].text()


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The visible text of every page: ``page_id`` and ``text``.

    Returns one row per input row, repeated rows and rows without an id included. Null and empty
    pages have empty text. Other columns take no part.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [visible_text(html) for html in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["page_id", "text"])

    return id_and_text(pages, id_col, html_col).mapInArrow(run, "page_id long, text string")
