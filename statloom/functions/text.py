"""Tokenization, text similarity and cleanup of scraped fields."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    concat,
    concat_ws,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    substr,
    substring_index,
    transform,
    translate,
    try_divide,
    upper,
    when,
)

from statloom.functions.columns import as_column

WORD_PATTERN = r"[\p{L}\p{N}_]+"
# Marks missing values in catalogues exported from a dataframe.
MISSING_VALUE_TOKEN = "nan"


def tokens(*texts: Column | str) -> Column:
    """Tokenize the texts into distinct lowercase words, sorted by code point. The result is never null."""
    words = regexp_extract_all(lower(concat_ws(" ", *texts)), lit(WORD_PATTERN), 0)
    return sort_array(array_remove(array_distinct(words), MISSING_VALUE_TOKEN))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two duplicate-free arrays, or null if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return try_divide(intersection_size, size(left) + size(right) - intersection_size)


def edit_similarity(left: Column | str, right: Column | str) -> Column:
    """Return ``1 - Levenshtein distance / max length``, or null if both strings are empty."""
    distance = when(as_column(left) == as_column(right), 0).otherwise(
        levenshtein(left, right)
    )
    return 1 - try_divide(distance, greatest(length(left), length(right)))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def first_line(text: Column | str) -> Column:
    """Return the text before the first line feed."""
    return substring_index(text, "\n", 1)


def title_case(text: Column | str) -> Column:
    """Convert each run of letters to title case, e.g. O'Neil Smith-Jones."""
    parts = split(text, r"(?<!\p{L})(?=\p{L})")
    capitalised = transform(
        parts,
        lambda part: concat(upper(F.left(part, lit(1))), lower(substr(part, lit(2)))),
    )
    return array_join(capitalised, "")


def extract_labelled_field(text: Column, label: str) -> Column:
    """Extract and trim the rest of the line after the first ``label``. Return null if the label is absent."""
    return when(
        text.contains(label),
        strip(regexp_extract(text, re.escape(label) + r"([^\n]*)", 1)),
    )


def to_absolute_url(link: Column, page_url: Column | str, prefix: str) -> Column:
    """Prepend the page's scheme and host to links that start with ``prefix``."""
    origin = regexp_extract(page_url, r"\A[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", 0)
    return when(link.startswith(prefix), concat(origin, link)).otherwise(link)


def smallest_number(text: Column) -> Column:
    """Return the smallest integer of one to nine digits delimited by whitespace, periods or string boundaries."""
    numbers = regexp_extract_all(text, lit(r"(?U)(?<![^\s.])[0-9]{1,9}(?![^\s.])"), 0)
    return array_min(numbers.cast("array<int>"))


def parse_list_literal(text: Column | str) -> Column:
    """Parse a list literal such as ``['http', 'tcp', 4]`` into an array of strings."""
    return split(translate(text, "[]'", ""), ", ")
