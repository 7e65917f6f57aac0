"""Data extraction from HTML pages.

Regular expressions cannot parse nested markup, so this step runs in Python as a batched Arrow UDF.
It only selects elements; their text is cleaned and parsed by Spark expressions.
"""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# The HTML elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CODE_TAGS = ("script", "style")
# Python refuses to parse integers with thousands of digits, and no valid code point is that large.
OVERSIZED_ENTITY_PATTERN = re.compile(r"&#[0-9]{1000,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element whose descendants are the ``start:end`` slice of the page's node list."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    nodes: list = field(repr=False)
    start: int
    end: int | None = None

    @property
    def text(self) -> str:
        """The text content with entities decoded, excluding tags, comments, scripts and styles."""
        return "".join(
            node for node in self.nodes[self.start : self.end] if isinstance(node, str)
        )

    def find_all(self, tag: str, *classes: str) -> list["Element"]:
        """Return the descendants that match ``tag`` and all ``classes``, in document order."""
        descendants = (
            node
            for node in self.nodes[self.start : self.end]
            if not isinstance(node, str)
        )
        return [
            node
            for node in descendants
            if node.tag == tag and node.has_classes(*classes)
        ]

    def has_classes(self, *classes: str) -> bool:
        return set(classes).issubset((self.attributes.get("class") or "").split())


class _LenientHTMLParser(HTMLParser):
    """A parser for malformed HTML: end tags close any open descendants, and unmatched end tags are ignored."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes: list[Element | str] = []
        self.root = self.current = Element("", {}, None, self.nodes, 0)
        self.open_tags: Counter = Counter()

    def handle_starttag(self, tag: str, attributes: list) -> None:
        self.current = Element(
            tag, dict(attributes), self.current, self.nodes, len(self.nodes) + 1
        )
        self.nodes.append(self.current)
        self.open_tags[tag] += 1
        if tag in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        target_depth = self.open_tags[tag] - 1
        while self.open_tags[tag] > max(target_depth, 0):
            self.open_tags[self.current.tag] -= 1
            self.current.end = len(self.nodes)
            self.current = self.current.parent

    def handle_data(self, data: str) -> None:
        if self.current.tag not in CODE_TAGS:
            self.nodes.append(data)

    def parse_marked_section(self, position: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class fails on unknown section types."""
        return self.parse_bogus_comment(position, report)


def parse_page(html: str) -> Element:
    """Parse a page, tolerating malformed HTML, and return its root element."""
    parser = _LenientHTMLParser()
    parser.feed(OVERSIZED_ENTITY_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.root


def extract_from_html(
    html: Column | str, selector: Callable[[Element], object], result_type: str
) -> Column:
    """Apply ``selector`` to the root element of each page, returning null for null input."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def extract_batch(pages: pa.Array) -> pa.Array:
        results = [
            None if page is None else selector(parse_page(page))
            for page in pages.to_pylist()
        ]
        return pa.array(results, arrow_type)

    # Marked non-deterministic only to stop the optimiser from duplicating the parsing in pushed-down filters.
    return arrow_udf(extract_batch, spark_type).asNondeterministic()(
        make_valid_utf8(html)
    )
