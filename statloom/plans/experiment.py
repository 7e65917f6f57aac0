"""A/B test analysis of two search interfaces, based on JSON Lines logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from statloom.functions.columns import evaluate_once
from statloom.functions.json import strict_variant_cast, parse_json_fields
from statloom.operators.contingency import (
    Factor,
    chi_square_test,
    correct_for_multiple_tests,
    crosstab,
)
from statloom.operators.resampling import permutation_test
from statloom.scratch import scratch_path
from statloom.session import ensure_parallelism
from statloom.sources.documents import read_json_lines
from statloom.sources.outputs import publish_by_status
from statloom.sources.tables import read_table

FIELD_TYPES = {
    "uid": "bigint",
    "is_instructor": "boolean",
    "search_ui": "string",
    "search_count": "bigint",
    "course": "string",
}
ALPHA = 0.05
PERMUTATION_ALPHA = 0.01


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``json_line`` into typed columns and add a ``status``. Missing or mistyped fields are null.

    The status is 'malformed' if the line is not a single JSON object, 'ok' if ``search_ui`` is A or B
    and ``search_count`` is non-negative, and 'invalid' otherwise.
    """
    parsed_df = lines.withColumn(
        "_fields", evaluate_once(parse_json_fields("json_line", list(FIELD_TYPES)))
    )
    fields = col("_fields")
    typed_fields = struct(
        *[
            strict_variant_cast(fields[name], dtype).alias(name)
            for name, dtype in FIELD_TYPES.items()
        ]
    )
    is_valid = col("search_ui").isin("A", "B") & (col("search_count") >= 0)
    status = (
        when(fields.isNull(), "malformed").when(is_valid, "ok").otherwise("invalid")
    )
    return (
        parsed_df.select("*", inline(array(typed_fields)))
        .withColumn("status", status)
        .drop("_fields")
    )


def parse_search_records(lines: DataFrame) -> DataFrame:
    """Parse a batch or streaming DataFrame of log lines and return the valid records."""
    return parse_lines(lines).filter(col("status") == "ok")


def search_count_for_interface(interface: str) -> Column:
    """Return ``search_count`` where ``search_ui`` matches the given interface, and null otherwise."""
    return when(col("search_ui") == interface, col("search_count"))


def store_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write valid records to a typed table and quarantine the rest with their raw text and rejection reason."""
    parsed_df = parse_lines(lines).withColumn(
        "json_line", when(col("status") != "ok", col("json_line"))
    )
    return publish_by_status(parsed_df, output).select(
        "line_id", "status", *FIELD_TYPES
    )


def load_search_log(spark: SparkSession, log_path: str, output: str) -> DataFrame:
    """Load JSON Lines files into a typed table, quarantining rejected lines."""
    return store_lines(read_json_lines(spark, log_path), output)


def search_log_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the search log, write the valid and quarantined records, and return both as read back from storage."""
    return store_lines(
        ensure_parallelism(read_table(spark, data_dir, "search_log")),
        output or scratch_path(spark, "search_log"),
    )


def ab_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare searches per user between interfaces with a permutation test, for all users and for instructors."""
    segments = {"all": lit(True), "instructors": col("is_instructor")}
    results = permutation_test(
        _read_search_records(spark, data_dir),
        "search_count",
        col("search_ui") == "A",
        segments,
    )
    return results.withColumn("is_significant", col("p_value") < PERMUTATION_ALPHA)


def ab_crosstab_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate users by role and interface, with row, column and grand totals."""
    return crosstab(
        _read_search_records(spark, data_dir),
        _role_factor(),
        _interface_factor(),
        "instructor",
    )


def ab_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-squared test of independence between instructor status and assigned interface."""
    result = chi_square_test(
        _read_search_records(spark, data_dir), _role_factor(), _interface_factor()
    )
    return result.withColumn("is_dependent", col("p_value") < ALPHA)


def ab_multiple_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test per course whether the interface affects the share of users who search, with multiple testing correction."""
    searched_factor = Factor(
        col("search_count") > 0, {"searched": True, "did_not": False}
    )
    records = _read_search_records(spark, data_dir).filter(col("course").isNotNull())
    return correct_for_multiple_tests(
        chi_square_test(records, searched_factor, _interface_factor(), ["course"]).drop(
            "dof"
        ),
        ALPHA,
    )


def _read_search_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_search_records(
        ensure_parallelism(read_table(spark, data_dir, "search_log"))
    )


def _role_factor() -> Factor:
    return Factor(col("is_instructor"), {"true": True, "false": False})


def _interface_factor() -> Factor:
    return Factor(col("search_ui"), {"n_a": "A", "n_b": "B"})
