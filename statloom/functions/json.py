"""Strict, field-by-field parsing of JSON objects."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)

from statloom.functions.columns import as_column, quoted

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one well-formed JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in
    an array and followed by a sentinel, which is the second element only if there is no trailing content.
    The schema omits all data fields because Spark would ignore a syntax error inside a field it reads.
    """
    text = as_column(text)
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    parsed = from_json(wrapped, "array<struct<_seal: bigint>>", STRICT_JSON_OPTIONS)
    return coalesce(
        text.rlike(r"\A\s*\{") & (get(parsed, 1)["_seal"] == sentinel), lit(False)
    )


def parse_json_fields(text: Column | str, field_names: list[str]) -> Column:
    """Parse the given top-level fields into a struct of variants. Return null unless the text is one JSON object."""
    schema = ", ".join(f"{quoted(name)} variant" for name in field_names)
    return when(is_json_object(text), from_json(text, schema, STRICT_JSON_OPTIONS))


def strict_variant_cast(variant: Column, sql_type: str) -> Column:
    """Cast a variant without type coercion. Mismatches, such as 2.5 or "3" for bigint, return null."""
    return when(
        schema_of_variant(variant) == sql_type.upper(), variant.try_cast(sql_type)
    )
