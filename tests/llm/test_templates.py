"""Tests for main text extraction on synthetic websites."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm.templates import (
    extract_main_text,
    extract_site_texts,
    find_valid_classes,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
LAYOUTS = {
    "semantic": """<!DOCTYPE html><head><title>T</title><script>x="</p>"</script></head><header><h1>Site</h1></header>
        <nav>{links}</nav><main><article><header><h1>{title}</h1></header>{body}<aside>{noise}</aside>
        <form><p>{noise}</p></form></article><section id=comments><article><p>{reply}</p></article></section></main>
        <footer>{noise}</footer>""",
    "named": """<DIV class='page has-sidebar'><div id="siteHeader">{noise}</div><div class="cookie-notice">{noise}</div>
        <div class=post><div class=post-header><h1>{title}</h1></div><div class=text>{body}<div class="ad">{noise}</div>
        </div></div><div class="commentList"><p>{reply}</p></div><div class=sidebar><p>{reply}</p></div></DIV>""",
    "wrapped": """<form id=page><div class=menu>{links}</div><div><h1>{title}</h1>{body}</div></form>""",
    "nameless": """<div><div>Welcome to a site that says the same long thing on each of its pages.</div>
        <ul>{links}</ul></div>
        <div><h1>{title}</h1>{body}<p>Tell your friends about us.</p></div>
        <div><h3>What readers say</h3><div><p>{reply}</p><p>Answer</p></div></div><div>All rights reserved.</div>""",
    "numbered": """<div class=c1>{links}</div><div class=c2><h2>{title}</h2>{body}<div class=c5>{offer}</div></div>
        <div class=c3><h3>Letters</h3><p>{reply}</p><p>{noise}</p></div><div class=c4><p>{noise}</p></div>""",
    "table": """<table><tr><td><ul>{links}</ul><td><h1>{title}</h1>{body}<tr><td>Printed with pride</table>""",
}


def page(layout, seed, paragraphs=None):
    blocks = [
        prose(f"title {seed}", 4),
        *(paragraphs or [prose(f"{seed} {i}", 25) for i in range(2 + seed % 3)]),
    ]
    html = LAYOUTS[layout].format(
        title=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        links="".join(
            f'<li><a href="/{i}">{prose(seed + i, 2)}</a>' for i in range(3 + seed % 2)
        ),
        noise=prose(f"noise {seed}", 12),
        offer=prose(f"offer {seed % 5}", 9),
        reply=prose(f"reply {seed}", 90),
    )
    return html, "\n\n".join(blocks)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    markup, expected = zip(*(page(layout, seed) for seed in range(12)))
    assert extract_site_texts(markup) == list(expected)


@pytest.mark.parametrize("layout", ["semantic", "named", "wrapped"])
def test_single_page_extraction_uses_markup(layout):
    html, expected = page(layout, 1)
    assert extract_site_texts([html]) == [expected]


def test_duplicates_revisions_and_shared_lines_are_not_boilerplate():
    base_paragraphs = [prose(i, 30) for i in range(4)]
    for pages in (
        [page("semantic", 1)] * 9,
        [
            page("semantic", 1, [*base_paragraphs, prose(f"edit {seed}", 5)])
            for seed in range(9)
        ],
        [
            page(
                "semantic",
                seed,
                [prose(seed + 9, 30), *["A common line."] * (seed % 2)],
            )
            for seed in range(30)
        ],
    ):
        markup, expected = zip(*pages)
        assert extract_site_texts(markup) == list(expected)


def test_decodes_entities_and_collapses_whitespace():
    html = """<article><h1> A&amp;B\n&#233; </h1><p><b>un<i>broken<br><p>one<br>two <!-- <p>no --> 1 < 2
        <a title="a>b" href=x>link</a><span class=ad>buy</span></p>loose<br> <br>ends
        <ul><li>a<li>b</ul><p hidden>no</p>"""
    assert extract_site_texts([html]) == [
        "A&B é\n\nunbroken\n\none two 1 < 2 link\n\nloose\n\nends\n\na\n\nb"
    ]


def test_classes_must_be_ordered_and_nested():
    pages = ["<[]|>", "<[][]x|y>pq", "<[][][]x|y>qp", "<x|y>", "<|>pq"]
    assert list(find_valid_classes(list(map(tuple, pages)))) == [
        (set("<|>"), 5),
        (set("[]"), 3),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.from_regex(
                r"</?(p|div|article|main|h1|li|td|a|b|nav|script)( id=ad)?>|[a <&#\"=]",
                fullmatch=True,
            )
        )
    )
)
def test_arbitrary_markup_returns_one_text_per_page(pages):
    assert len(extract_site_texts(["".join(parts) for parts in pages])) == len(pages)


def test_extracts_text_for_every_row_when_host_is_split(frame):
    rows = [
        (seed, f"https://Big.example/{seed}", *page("nameless", seed))
        for seed in range(120)
    ]
    rows += [
        (200, None, *page("named", 1)),
        (None, "not a url", *page("semantic", 2)),
        rows[0],
    ]
    rows += [
        (201, "http://big.example:80", None, ""),
        (202, "http://a.example", "", ""),
    ]
    rows += [
        (
            203,
            "http://a.example",
            *page("semantic", 3, [prose(i, 20) for i in range(10_000)]),
        )
    ]
    rows += [
        (204, "http://b.example", "<div>" * 20_000 + f"deep &#{'9' * 5000};", "deep �")
    ]
    pages = with_conflicting_columns(frame([row[:3] for row in rows], PAGES_SCHEMA))
    assert_same_rows(
        extract_main_text(pages, cohort_pages=40), [(*row[:2], row[3]) for row in rows]
    )


def test_removes_boilerplate_from_rare_layouts_on_large_host(frame):
    layouts = ["semantic"] * 1000 + ["nameless"] * 6 + ["numbered"] * 12
    rows = [
        (seed, f"https://big.example/{seed}", *page(layout, seed))
        for seed, layout in enumerate(layouts)
    ]
    actual = extract_main_text(frame([row[:3] for row in rows], PAGES_SCHEMA))
    assert_same_rows(actual, [(*row[:2], row[3]) for row in rows])


def test_partitioned_extraction_matches_whole_host_extraction(frame, many_tasks):
    rng, rows = random.Random(0), []
    for host in range(30):
        # Pairs of divs that always co-occur, and often interleave with other pairs or change order.
        divs, markup = (
            rng.sample([(pair, suffix) for pair in range(6) for suffix in "ab"], 12),
            [],
        )
        for seed in range(rng.randint(2, 24)):
            selected = rng.sample(range(6), 3)
            parts = [
                f"<div class=k{pair}{suffix}>Box {pair}{suffix}</div>"
                for pair, suffix in divs
                if pair in selected
            ]
            parts.insert(
                rng.randrange(6),
                f"<p>{prose(f'{host} {seed}', rng.randint(1, 30))}</p>",
            )
            inner_html = "".join(parts[:: -1 if seed == 15 else 1])
            role = "main" * (host % 5 == seed == 0)
            section_html = f"<section><p>{prose(seed % (host + 1), rng.choice([9, 9, 9, 70]))}</p></section>"
            markup += [
                f"<div role='{role}'>{inner_html}</div>{section_html}"
            ] * rng.choice([1, 1, 3])
        keys = [(markup.index(html), f"//h{host}.example") for html in markup]
        rows += [
            (*key, html, text)
            for key, html, text in zip(keys, markup, extract_site_texts(markup))
        ]
    actual = extract_main_text(
        frame([row[:3] for row in rows], PAGES_SCHEMA), cohort_pages=4
    )
    assert_same_rows(actual, [(*row[:2], row[3]) for row in rows])


def test_empty_input_returns_no_rows(frame):
    assert extract_main_text(frame([], PAGES_SCHEMA)).collect() == []
