"""Parse HTML into a tree of elements and text blocks, removing boilerplate identified by the markup."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from html import unescape

MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Matches the page-specific number in a class name or ID such as "post-1234".
SERIAL_NUMBER_PATTERN = re.compile(r"[-_][0-9]{3,}")

# HTML tags grouped by layout type.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
SECTION_TAGS = set(
    "article aside center div footer form header main nav section td".split()
)
BLOCK_TAGS = (
    HEADING_TAGS
    | SECTION_TAGS
    | set(
        "address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup hr li menu ol p pre "
        "summary table tbody tfoot th thead tr ul".split()
    )
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Tags, ARIA roles and class name keywords that indicate boilerplate.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer iframe label menu nav noscript object select svg template video".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright foot footer masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe topbar widget".split()
)
ARTICLE_KEYWORDS = set("article entry post story".split())
# Prefixes of modifier classes such as "has-sidebar", which describe a property of the element, not its purpose.
MODIFIERS = set("category has no tag with without".split())


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``role`` is a hash of its DOM path, which is stable across pages of the same site."""

    tag: str
    parent: "Element | None" = None
    names: str = ""
    role: int = 0
    is_furniture: bool = False
    seems_furniture: bool = False
    in_link: bool = False
    block: "Element | None" = None
    landmark: "Element | None" = None
    children: Counter = field(default_factory=Counter)

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True, eq=False)
class Block:
    """Text between two block boundaries. ``prose`` is the number of characters outside links."""

    element: Element
    text: str
    prose: int

    @property
    def token(self) -> tuple[int, str]:
        return self.element.role, self.text


def stable_hash(*parts: int | str) -> int:
    """Return a signed 64-bit hash that, unlike ``hash``, is deterministic across processes."""
    joined = "\n".join(map(str, parts)).encode(errors="surrogatepass")
    return int.from_bytes(blake2b(joined, digest_size=8).digest(), signed=True)


def attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name."""
    return {
        name.lower(): double or single or unquoted
        for name, double, single, unquoted in ATTRIBUTE_PATTERN.findall(text)
    }


def parse_page(html: str) -> list[Element | Block]:
    """Return non-boilerplate block elements and text blocks in document order. Tolerates any malformed HTML."""
    builder, offset = _PageBuilder(), 0
    for match in MARKUP_PATTERN.finditer(html):
        builder.add_text(html[offset : match.start()])
        offset = match.end()
        _, is_end_tag, tag, raw_attrs = match.groups()
        if tag and is_end_tag:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), raw_attrs)
    builder.add_text(html[offset:])
    builder.end_block()
    return _remove_boilerplate(builder.nodes)


class _PageBuilder:
    def __init__(self) -> None:
        self.current = Element("body")
        self.current.block = self.current
        self.nodes: list[Element | Block] = [self.current]
        self.open_by_tag: dict[str, list[Element]] = defaultdict(list)
        self.parts: list[str] = []
        self.linked = 0
        self.line_start = 0

    def add_text(self, raw_text: str) -> None:
        element = self.current
        if raw_text and (element is element.block or not element.is_furniture):
            self.parts.append(decode_html_entities(raw_text))
            self.linked += len(self.parts[-1].strip()) + 1 if element.in_link else 0

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.nodes.append(
                    Block(self.current.block, text, max(len(text) - self.linked, 0))
                )
            self.parts, self.linked, self.line_start = [], 0, 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                (open_tag := self.current.block.tag) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave(self.current.block)
        if tag == "br":
            self._break_line()
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or raw_attrs.endswith("/")
            and tag != "a"
        ):
            return
        parent = self.current
        element = Element(
            tag,
            parent,
            in_link=parent.in_link,
            block=parent.block,
            landmark=parent.landmark,
        )
        _classify_element(element, attributes(raw_attrs) if raw_attrs else {})
        if tag in BLOCK_TAGS:
            sibling_counts = parent.block.children
            sibling_key = (tag, element.names)
            # Sibling sections with the same tag and names are distinguished by position; paragraphs share one role.
            element.role = _role_hash(
                parent.block.role,
                *sibling_key,
                sibling_counts[sibling_key] if tag in SECTION_TAGS else 0,
            )
            sibling_counts[sibling_key] += 1
            element.block = element
            self.nodes.append(element)
        else:
            element.is_furniture |= element.seems_furniture
        self.current = element
        self.open_by_tag[tag].append(element)

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        candidates = self.open_by_tag[tag]
        if candidates and (
            tag in BLOCK_TAGS
            or candidates[-1].is_furniture
            or candidates[-1].block is self.current.block
        ):
            self._leave(candidates[-1])

    def _break_line(self) -> None:
        """Treat a line break as whitespace, or end the block if the current line is empty."""
        if "".join(self.parts[self.line_start :]).strip():
            self.parts.append(" ")
            self.line_start = len(self.parts)
        else:
            self.end_block()

    def _leave(self, element: Element) -> None:
        while self.current is not element.parent:
            self.open_by_tag[self.current.tag].pop()
            self.current = self.current.parent


def decode_html_entities(raw_text: str) -> str:
    """Decode HTML character references. Out-of-range numeric references become U+FFFD."""
    if "&#" in raw_text:
        raw_text = re.sub(r"&#0*(\d+)", lambda match: f"&#{match[1][:8]}", raw_text)
    return unescape(raw_text)


@lru_cache(maxsize=4096)
def _role_hash(parent_role: int, tag: str, names: str, number: int) -> int:
    return stable_hash(parent_role, tag, names, number)


def _classify_element(element: Element, attrs: dict[str, str]) -> None:
    tag = element.tag
    aria_role = attrs.get("role", "").lower()
    element.in_link |= tag == "a" and "href" in attrs
    keywords = {tag} & {"header"}
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".strip()
    for name in names.split():
        parts = [part.lower() for part in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
        if parts and parts[0] not in MODIFIERS:
            keywords.update(parts)
    element.names = SERIAL_NUMBER_PATTERN.sub("", names)
    is_hidden = (
        "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
    )
    element.is_furniture = (
        element.parent.is_furniture
        or tag in BOILERPLATE_TAGS
        or aria_role in BOILERPLATE_ROLES
        or is_hidden
    )
    is_site_header = (
        "header" in keywords
        and not element.landmark
        and keywords.isdisjoint(ARTICLE_KEYWORDS)
    )
    element.seems_furniture = (
        tag == "form" or is_site_header or not keywords.isdisjoint(BOILERPLATE_KEYWORDS)
    )
    if tag in ("article", "main") or tag in BLOCK_TAGS and aria_role == "main":
        element.landmark = element


def _remove_boilerplate(nodes: list[Element | Block]) -> list[Element | Block]:
    """Remove boilerplate nodes.

    Suspected boilerplate is kept if it contains the main region, or the headline and most paragraphs.
    """
    elements = [node for node in nodes if isinstance(node, Element)]
    paragraph_counts = Counter()
    for node in nodes:
        if (
            isinstance(node, Block)
            and node.element.tag == "p"
            and not node.element.is_furniture
        ):
            paragraph_counts[node.element] += 1
    has_headline = {element for element in elements if element.tag == "h1"}
    has_main = {element for element in elements if element.tag == "main"}
    for element in reversed(elements[1:]):
        parent_block = element.parent.block
        paragraph_counts[parent_block] += paragraph_counts[element]
        if element in has_headline:
            has_headline.add(parent_block)
        if element in has_main or element.tag == "article" and element in has_headline:
            has_main.update((element, parent_block))
    content_elements = {elements[0]}
    min_paragraphs = max(2, 0.8 * paragraph_counts[elements[0]])
    for element in elements[1:]:
        is_wrapper = (
            element in has_main
            or element in has_headline
            and paragraph_counts[element] >= min_paragraphs
        )
        if (
            element.parent.block in content_elements
            and not element.is_furniture
            and (is_wrapper or not element.seems_furniture)
        ):
            content_elements.add(element)
    return [
        node
        for node in nodes
        if (node.element if isinstance(node, Block) else node) in content_elements
    ]
