"""Tests for faculty page extraction. The pages and people are fictional, and the HTML is deliberately malformed."""

import math
from datetime import datetime

import pytest

from statloom.plans import faculty
from tests.comparing import assert_same_rows

BASE_URL = "https://school.example"
DIRECTORY_HTML = """
<script>var card = '<div class="faculty-list"><div class="text"><h4>Ghost, Script</h4></div></div>';</script>
<DIV CLASS='wide faculty-list'><div class="faculty-list">
  <div class="textimage"><img src=x><div class="text wide"><!-- <h4>Ghost, Comment</h4> -->
    <H4> <b>ann o'NEIL-ray</b> , senior lecturer &amp; dean\nsince May, extra</H4>
    <p><b>Area:</b> na&iuml;ve physics \nArea: ignored</p><p><a name="top">none</a></p>
    <p><a href="/computing/ann?a=1&amp;b=2">Profile</a><br><a href='/~ann'>Home</a></p>
  </div></div></div>
  <div class="text"><p>No heading</p></div></span>
  <div class="text"><h4>Bo</h4><div>Area: logic</div>\n<p><a href="/computing/bo">Profile</a></p></div>
  <div class="text"><h4>, </h4><p>Area:</p><p></p>\nArea: too late</div>
  <div class="text"><h4>Cy, Professor</h4><p><a href="/computing/cy">Profile</a></div>
</DIV><div class="text"><h4>Contact, Office</h4></div>
"""


def profile(name, education):
    return (
        '<div class="title section"><h1>Old</h1></div>'
        f'<div class="section x title"><h1> {name} </h1><h1>2</h1></div><div class="title section"></div>'
        f"<div><h2> Education</h2><p>1900</p></div><div>{education}</div><p>1901</p>"
    )


PAGES = [
    (1, f"{BASE_URL}/staff?page=1", 1, DIRECTORY_HTML),
    (2, f"{BASE_URL}/computing/bo", 1, profile("Bo", "<h2>Education</h2><p>1970</p>")),
    (
        3,
        f"{BASE_URL}/computing/bo",
        2,
        profile(
            "Bo", "<h2>Education</h2><p>PhD 2001.</p><p>BSc&nbsp;1995</p><ul>1980</ul>"
        ),
    ),
    (4, f"{BASE_URL}/computing/bo", 3, None),
    (
        5,
        f"{BASE_URL}/computing/ann?a=1&b=2",
        1,
        profile(
            "Ann", "<p>(1960) 1961,</p><H2>Education</H2><ul><li>MA 1990</li></ul>"
        ),
    ),
    (
        6,
        f"{BASE_URL}/unlinked",
        1,
        profile("D&eacute;e", "<h2>Research</h2><p>1999</p>"),
    ),
    (7, f"{BASE_URL}/error", 1, "<h1>Not found</h1>&#" + "9" * 5000 + ";<![broken"),
    (8, f"{BASE_URL}/deep", 1, "<div>" * 5000 + profile("Eve", "<h2>Education</h2>")),
]


@pytest.fixture
def pages(frame):
    rows = [
        (page_id, url, datetime(2020, 1, day), html)
        for page_id, url, day, html in PAGES
    ]
    return frame(
        rows, "page_id long, url string, fetched_at timestamp_ntz, html string"
    )


def test_staff_entries(pages):
    assert_same_rows(
        faculty.staff_entries(pages),
        [
            (
                1,
                1,
                "Ann O'Neil-Ray",
                "Senior Lecturer & Dean",
                "naïve physics",
                f"{BASE_URL}/computing/ann?a=1&b=2",
                "/~ann",
            ),
            (1, 2, "Bo", None, "logic", f"{BASE_URL}/computing/bo", None),
            (1, 3, None, None, None, None, None),
            (1, 4, "Cy", "Professor", None, f"{BASE_URL}/computing/cy", None),
        ],
    )


def test_profiles(pages):
    assert_same_rows(
        faculty.profiles(pages).select("page_id", "full_name", "grad_year", "age"),
        [
            (2, "Bo", 1970, 73),
            (3, "Bo", 1995, 48),
            (5, "Ann", 1990, 53),
            (6, "Dée", None, None),
            (8, "Eve", None, None),
        ],
    )


def test_age_distribution_uses_latest_linked_profiles(pages, tmp_path):
    assert_same_rows(
        faculty.age_distribution(pages, str(tmp_path)),
        [(48, 1, 0.5, 1), (53, 1, 0.5, 1)],
    )


def test_rank_profile_and_age_normality(spark, pages, tmp_path):
    pages.write.parquet(str(tmp_path / "faculty_pages.parquet"))
    assert_same_rows(
        faculty.faculty_rank_profile(spark, str(tmp_path)),
        [
            ("unknown", 2, 2, 100.0, 1),
            ("Professor", 1, 1, 100.0, 2),
            ("Senior Lecturer & Dean", 1, 0, 0.0, 3),
        ],
    )
    assert_same_rows(
        faculty.faculty_age_normality(spark, str(tmp_path)),
        [(2, 50.5, 0.0, -2.0, 1 / 3, math.exp(-1 / 6))],
    )


def test_extracts_staff_and_graduation_years_from_stored_pages(spark, pages, tmp_path):
    pages.write.parquet(f"{tmp_path}/faculty_pages.parquet")
    operators = {
        faculty.faculty_table_extract: faculty.staff_entries,
        faculty.faculty_grad_years: faculty.profiles,
    }
    for query, operator in operators.items():
        actual = query(spark, str(tmp_path))
        assert actual.count() > 0
        assert_same_rows(actual, operator(pages).select(actual.columns).collect())
