"""Test column expressions against handwritten cases and the standard library."""

import json
import math
import random

import pytest
from pyspark.sql.functions import col

from statloom.functions import distributions, numeric, text
from statloom.functions.json import parse_json_fields
from statloom.plans.weather import BANDS, LOWEST_BAND


@pytest.fixture
def apply(frame):
    def apply_to_values(function, values, data_type="string"):
        return [
            row[0]
            for row in frame(zip(values), f"x {data_type}")
            .select(function(col("x")))
            .collect()
        ]

    return apply_to_values


def test_tokens_are_distinct_sorted_unicode_words(apply):
    actual = apply(text.tokens, ["B-a, b;NaN", "Зима_2 niño™", "", None])
    assert actual == [["a", "b"], ["niño", "зима_2"], [], []]


def test_jaccard_similarity(frame):
    df = frame(
        [(list("abc"), list("bcd")), ([], ["a"]), ([], [])],
        "a array<string>, b array<string>",
    )
    assert [row[0] for row in df.select(text.jaccard("a", "b")).collect()] == [
        0.5,
        0.0,
        None,
    ]


def test_title_case_capitalises_after_every_non_letter(apply):
    names = ["o'neil SMITH-jones", "émile 3rd", " x", ""]
    assert apply(text.title_case, names) == [name.title() for name in names]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(apply):
    assert apply(text.strip, ["  a \n b\t\n", " ", "a" + " " * 50_000 + "b"])[:2] == [
        "a \n b",
        "",
    ]


def test_smallest_number_requires_standalone_digits(apply):
    texts = ["Ph.D.2001. B.Sc 1995", "(1999) 1998, 1234567890 ١٩٩٠", "007 12"]
    assert apply(text.smallest_number, texts) == [1995, None, 7]


def test_band_uses_highest_matching_lower_bound(apply):
    actual = apply(
        lambda x: numeric.band(x, BANDS, LOWEST_BAND),
        [9.0, 8.99, 0.0, -0.01, -8.0, -8.01],
        "double",
    )
    assert actual == ["+9° & above", "+7° - +8°", "+0°", "-1°", "-7° to -8°", "<= -9°"]


def test_chi_square_tail(apply):
    statistics = [0.0, 1e-9, 0.6731, 3.84, 7.99, 8.01, 30.0, 400.0, 1e12]
    actual = apply(lambda x: distributions.chi_square_tail(x, 1), statistics, "double")
    assert actual == pytest.approx(
        [math.erfc(math.sqrt(x / 2)) for x in statistics], rel=1e-12, abs=0
    )
    for dof, critical in {2: 5.991465, 3: 7.814728, 10: 18.307038}.items():
        assert apply(
            lambda x: distributions.chi_square_tail(x, dof), [critical], "double"
        ) == [pytest.approx(0.05)]


def test_json_object_detection_matches_strict_parser(apply):
    def is_json_object(line):
        try:
            return isinstance(json.loads(line, parse_constant=int), dict)
        except ValueError:
            return False

    # Synthetic log lines, deliberately corrupted.
    rng = random.Random(1)
    line = '{"a": [1, {"b": null}], "c": "x\\ty", "d": {"e": [true]}, "a": -2.5e3}'
    lines = [
        line,
        f"{line}]",
        f"{line},{{}}",
        '{"a": NaN}',
        "{'a': 1}",
        '{"_seal": "text"}',
        '{"_seal": [{}]}',
    ]
    for _ in range(3000):
        offset = rng.randrange(len(line) + 1)
        lines.append(
            line[:offset]
            + rng.choice([*'{}[],:"\\0 \t', ""])
            + line[offset + rng.randrange(3) :]
        )
    parsed_flags = apply(lambda x: parse_json_fields(x, ["a", "c"]).isNotNull(), lines)
    mismatches = [
        line
        for line, is_parsed in zip(lines, parsed_flags)
        if is_parsed != is_json_object(line)
    ]
    assert not mismatches
