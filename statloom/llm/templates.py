"""Extract the main text of web pages by inferring each site's template (Arasu and Garcia-Molina 2003).

A page is a sequence of tokens: elements, identified by their paths, and text blocks. Tokens with the
same occurrence count on each page of a host form an equivalence class. A class is valid if its tokens
always appear in the same order and it nests properly with the previously accepted classes. The valid
classes form the template, and the slots between their tokens hold page-specific content. The article
is the slot with the most prose, together with its headline.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterator
from itertools import batched
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, lower, regexp_extract, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.llm.execution import with_small_batches
from statloom.llm.html_blocks import (
    HEADING_TAGS,
    SECTION_TAGS,
    Block,
    Element,
    parse_page,
    stable_hash,
)
from statloom.llm.occurrences import (
    MIN_PAGES,
    MIN_PAGES_IN_PROSE,
    LONGEST_NOTICE,
    OUTLINE_SCHEMA,
    PAGE,
    RECURRING_SHARE,
    page_templates,
    extend_schema,
)
from statloom.session import ensure_parallelism

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
HEADLINE_BONUS = 64
LANDMARK_BONUS = 16
LABEL_PENALTY = 16

Page = list[Element | Block]


class Template(NamedTuple):
    """A site's boilerplate blocks (``fixed``) and the mean size of non-boilerplate prose for each slot role."""

    fixed: set[tuple[int, str]]
    slot_sizes: dict[int, float]


def extract_main_text(pages: DataFrame, cohort_pages: int = 128) -> DataFrame:
    """Return ``page_id, url, text`` for every row, with article blocks in page order separated by blank lines.

    HTML entities are decoded and whitespace is collapsed. The template is inferred from all pages of a
    host, so the result matches :func:`extract_site_texts` on the whole host, but no task collects an entire
    host. Pages are parsed in batches of at most ``cohort_pages``, which does not affect the result.
    Pages with no host, or whose host has too few pages, are processed using only their own markup. Null or
    empty HTML produces empty text. Null IDs and duplicate rows are preserved, and duplicate pages do not
    count as evidence of a template.
    """
    host = lower(regexp_extract(coalesce("url", lit("")), HOST_PATTERN, 1))
    df = pages.select("page_id", "url", expr("binary(coalesce(html, '')) AS html"))
    df = df.withColumns(
        {"site": xxhash64(host), "page": xxhash64("page_id", "url", "html")}
    )
    with_host = ensure_parallelism(df.filter(host != "").drop("url"))
    templates = page_templates(
        _map_pages(
            with_host, [*PAGE, "page_id"], _build_outline, OUTLINE_SCHEMA, cohort_pages
        )
    )
    # Use a sort-merge join: there is one template row per page, and they are far larger in memory than on disk.
    joined = with_small_batches(df.join(templates.hint("merge"), PAGE, "left"))
    return _map_pages(
        joined, ["page_id", "url"], _extract_page_text, "text string", cohort_pages
    )


def extract_site_texts(html_pages: list[str]) -> list[str]:
    """Extract the main text from each page of a single site."""
    pages = [parse_page(html) for html in html_pages]
    template = infer_template(pages)
    return [_extract_article_text(page, template) for page in pages]


def infer_template(pages: list[Page]) -> Template:
    """Infer the template shared by the given pages."""
    sequences = list(
        dict.fromkeys(
            tuple(node.token if isinstance(node, Block) else node.role for node in page)
            for page in pages
        )
    )
    article_roles = {
        node.role
        for page in pages
        for node in page
        if isinstance(node, Element) and node.landmark
    }
    boilerplate = set(_find_rotating_texts(sequences))
    for tokens, support in find_valid_classes(sequences):
        roles = {token for token in tokens if isinstance(token, int)}
        # A class with no elements is text shared by several articles, not part of the layout.
        if roles:
            layout_roles = roles - article_roles
            boilerplate.update(
                text
                for text in tokens - roles
                if text[0] in layout_roles or support >= MIN_PAGES_IN_PROSE
            )
    sizes_by_role = defaultdict(list)
    for page in pages:
        for slot, size in _slot_sizes(
            [block for block in _blocks(page) if block.token not in boilerplate]
        ).items():
            sizes_by_role[slot.role].append(size)
    return Template(
        boilerplate,
        {role: sum(sizes) / len(sizes) for role, sizes in sizes_by_role.items()},
    )


def find_valid_classes(
    sequences: list[tuple[Hashable, ...]],
) -> Iterator[tuple[set, int]]:
    """Yield each ordered, properly nested equivalence class with its page count, outermost first."""
    token_index: dict[Hashable, dict[int, list[int]]] = defaultdict(dict)
    for page, sequence in enumerate(sequences):
        for pos, token in enumerate(sequence):
            token_index[token].setdefault(page, []).append(pos)
    classes = defaultdict(list)
    for token, positions_by_page in token_index.items():
        if len(positions_by_page) >= MIN_PAGES:
            classes[
                tuple(
                    (page, len(positions))
                    for page, positions in positions_by_page.items()
                )
            ].append(token)

    # For each page, map token positions to the span of the accepted occurrence they belong to.
    spans: list[dict[int, tuple[int, int]]] = [{} for _ in sequences]
    for vector, tokens in sorted(
        classes.items(),
        key=lambda item: (-len(item[0]), sum(map(itemgetter(1), item[0]))),
    ):
        if len(tokens) < 2:
            continue
        interleaved = {
            page: [
                pos
                for run in zip(*(token_index[token][page] for token in tokens))
                for pos in run
            ]
            for page, _ in vector
        }
        occurrences = [
            (page, run)
            for page, positions in interleaved.items()
            for run in batched(positions, len(tokens))
        ]
        is_ordered = all(
            positions == sorted(positions) for positions in interleaved.values()
        )
        if is_ordered and all(
            _is_properly_nested(run, spans[page]) for page, run in occurrences
        ):
            for page, run in occurrences:
                spans[page].update(dict.fromkeys(run, (run[0], run[-1])))
            yield set(tokens), len(vector)


def _find_rotating_texts(
    sequences: list[tuple[Hashable, ...]],
) -> Iterator[tuple[int, str]]:
    """Yield ``(role, text)`` for single-block slots whose text is nearly always short and shared with other pages."""
    text_counts = defaultdict(Counter)
    multi_block_roles = set()
    for sequence in sequences:
        texts = [token for token in sequence if isinstance(token, tuple)]
        multi_block_roles.update(
            role
            for role, count in Counter(map(itemgetter(0), texts)).items()
            if count > 1
        )
        for role, text in texts:
            text_counts[role][text] += 1
    for role in text_counts.keys() - multi_block_roles:
        counts = text_counts[role]
        n_recurring = sum(
            count
            for text, count in counts.items()
            if count > 1 and len(text) <= LONGEST_NOTICE
        )
        if n_recurring >= max(RECURRING_SHARE * counts.total(), MIN_PAGES_IN_PROSE):
            yield from ((role, text) for text in counts)


def _is_properly_nested(
    positions: tuple[int, ...], spans: dict[int, tuple[int, int]]
) -> bool:
    """Check that every accepted occurrence with a token inside this one fits entirely within one of its slots."""
    return all(
        left < spans[pos][0] and spans[pos][1] < right
        for left, right in zip(positions, positions[1:])
        for pos in range(left + 1, right)
        if pos in spans
    )


def _extract_article_text(page: Page, template: Template) -> str:
    return "\n\n".join(
        block.text for block in _select_article_blocks(_blocks(page), template)
    )


def _select_article_blocks(blocks: list[Block], template: Template) -> list[Block]:
    content = [block for block in blocks if block.token not in template.fixed]
    labelled = _find_labelled_slots(blocks, template)
    body = _find_article_body(content, template, labelled)
    if body is None:
        return []
    body_boilerplate = [
        block
        for block in blocks
        if block.token in template.fixed and _enclosing_slot(block) is body
    ]
    shared_prose_sizes = [
        block.prose for block in body_boilerplate if block.element.tag == "p"
    ]
    if (
        len(shared_prose_sizes) > 1
        and sum(shared_prose_sizes) > template.slot_sizes[body.role]
    ):
        # The pages are near-duplicates of one article, so their shared text is not site boilerplate.
        return _select_article_blocks(blocks, template._replace(fixed=set()))

    ancestors = set(body.lineage())
    article = next(
        (element for element in body.lineage() if element.tag == "article"), None
    )
    candidates = (
        _filter_blocks_in_regions(content, {article})
        if article
        else _blocks_from_headline(content, body)
    )
    inset_blocks = set(
        _filter_blocks_in_regions(
            candidates, _find_inset_sections(content, labelled) - ancestors
        )
    )
    is_text = (
        (lambda block: True)
        if article
        else (lambda block: block.prose or block.element.tag in HEADING_TAGS | {"p"})
    )
    return [
        block for block in candidates if block not in inset_blocks and is_text(block)
    ]


def _find_article_body(
    blocks: list[Block], template: Template, labelled: set[Element]
) -> Element | None:
    """Return the best slot by page-level and site-level prose size, preferring an article containing the headline."""
    sizes = _slot_sizes(blocks)
    tags = [block.element.tag for block in blocks]
    headline_idx = next(
        (tags.index(tag) for tag in ("h1", "h2") if tag in tags), len(blocks)
    )
    headline_slots = {
        _enclosing_slot(block) for block in blocks[headline_idx : headline_idx + 2]
    }
    landmark = blocks[headline_idx].element.landmark if "h1" in tags else None

    def score_slot(slot: Element) -> tuple[bool, float]:
        bonus = HEADLINE_BONUS ** (slot in headline_slots) * LANDMARK_BONUS ** bool(
            slot.landmark
        )
        size_score = (
            sizes[slot]
            * template.slot_sizes.get(slot.role, sizes[slot])
            / LABEL_PENALTY ** (slot in labelled)
        )
        return (
            landmark is not None
            and slot.landmark is landmark
            and landmark.tag == "article",
            size_score * bonus,
        )

    return max(
        (slot for slot, size in sizes.items() if size), key=score_slot, default=None
    )


def _blocks_from_headline(blocks: list[Block], body: Element) -> list[Block]:
    """Return the blocks from the preceding headline to the end of the body and any matching sibling sections."""
    regions = {body.landmark or body}
    if body.names or body.tag == "section":
        signature = (body.parent, body.tag, body.names)
        regions.update(
            slot
            for slot in map(_enclosing_slot, blocks)
            if (slot.parent, slot.tag, slot.names) == signature
        )
    body_blocks = _filter_blocks_in_regions(blocks, regions)
    first, last = blocks.index(body_blocks[0]), blocks.index(body_blocks[-1])
    if all(block.element.tag != "h1" for block in body_blocks):
        h1_indices = [idx for idx in range(first) if blocks[idx].element.tag == "h1"]
        first = (
            h1_indices[-1]
            if h1_indices
            else first - (first > 0 and blocks[first - 1].element.tag in HEADING_TAGS)
        )
    return blocks[first : last + 1]


def _find_labelled_slots(blocks: list[Block], template: Template) -> set[Element]:
    """Return the slots whose first block is boilerplate."""
    first_blocks = {_enclosing_slot(block): block for block in reversed(blocks)}
    return {
        slot for slot, block in first_blocks.items() if block.token in template.fixed
    }


def _find_inset_sections(blocks: list[Block], labelled: set[Element]) -> set[Element]:
    """Return ``article`` elements, plus labelled sections that contain only links or nested sections."""
    sizes = _slot_sizes(blocks)
    articles = {
        slot.landmark
        for slot in sizes
        if slot.landmark and slot.landmark.tag == "article"
    }
    return articles | {slot for slot in labelled if not sizes[slot]}


def _filter_blocks_in_regions(
    blocks: list[Block], regions: set[Element]
) -> list[Block]:
    in_region = dict.fromkeys(regions, True) | {None: False}
    for block in blocks:
        element, path = block.element, []
        while element not in in_region:
            path.append(element)
            element = element.parent
        in_region.update(dict.fromkeys(path, in_region[element]))
    return [block for block in blocks if in_region[block.element]]


def _enclosing_slot(block: Block) -> Element:
    """Return the block's nearest enclosing section. A text-only ``div`` or ``td`` counts as a paragraph instead."""
    element = block.element
    while element.parent and not (
        element.tag in SECTION_TAGS
        and (element.children or element.tag not in ("div", "td"))
    ):
        element = element.parent.block
    return element


def _slot_sizes(blocks: list[Block]) -> Counter:
    sizes = Counter()
    for block in blocks:
        sizes[_enclosing_slot(block)] += block.prose
    return sizes


def _blocks(page: Page) -> list[Block]:
    return [node for node in page if isinstance(node, Block)]


def _build_outline(page: Page, _: dict) -> tuple:
    """Build the page's outline as a tuple matching ``OUTLINE_SCHEMA``."""
    blocks = _blocks(page)
    token_positions = defaultdict(list)
    slot_starts = {}
    hashes = {
        node: stable_hash(*node.token) if isinstance(node, Block) else node.role
        for node in page
    }
    for pos, token in enumerate(hashes.values()):
        token_positions[token].append(pos)
    block_counts = Counter(block.element.role for block in blocks)
    article_roles = {
        node.role for node in page if isinstance(node, Element) and node.landmark
    }

    def get_features(node: Element | Block) -> tuple:
        if isinstance(node, Element):
            return node.role, False, False, False, node.role in article_roles
        return (
            node.element.role,
            True,
            len(node.text) <= LONGEST_NOTICE,
            block_counts[node.element.role] > 1,
            False,
        )

    tokens = [
        (token, *get_features(page[positions[0]]), positions)
        for token, positions in token_positions.items()
    ]
    block_records = [
        (hashes[block], slot_starts.setdefault(slot, pos), slot.role, block.prose)
        for pos, (block, slot) in enumerate(zip(blocks, map(_enclosing_slot, blocks)))
    ]
    return stable_hash(*hashes.values()), tokens, block_records


def _extract_page_text(page: Page, row: dict) -> tuple[str]:
    """Extract the page's main text using the template columns in ``row``, or only its markup if they are null."""
    if row["fixed"] is None:
        return (_extract_article_text(page, infer_template([page])),)
    hashes = set(row["fixed"])
    boilerplate = {
        block.token
        for block in _blocks(page)
        if hashes and stable_hash(*block.token) in hashes
    }
    return (
        _extract_article_text(
            page,
            Template(
                boilerplate,
                {slot["slot_role"]: slot["size"] for slot in row["slot_sizes"]},
            ),
        ),
    )


def _map_pages(
    df: DataFrame,
    passthrough_cols: list[str],
    page_fn: Callable[[Page, dict], tuple],
    fields_ddl: str,
    cohort_pages: int,
) -> DataFrame:
    """Apply ``page_fn`` to each parsed ``html`` value and its row.

    Returns ``passthrough_cols`` followed by the result columns defined in ``fields_ddl``.
    """
    result_type = pa.struct(to_arrow_schema(StructType.fromDDL(fields_ddl)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), cohort_pages):
                chunk = batch.slice(start, cohort_pages)
                results = [
                    page_fn(parse_page(row["html"].decode(errors="replace")), row)
                    for row in chunk.to_pylist()
                ]
                columns = [
                    *chunk.select(passthrough_cols).columns,
                    *pa.array(results, result_type).flatten(),
                ]
                yield pa.record_batch(
                    columns, names=[*passthrough_cols, *result_type.names]
                )

    return df.mapInArrow(
        process_batches, extend_schema(df.select(passthrough_cols), fields_ddl)
    )
