"""Detect credentials in text and distinguish live secrets from examples by their number of owners.

A value published by many unrelated owners is assumed to come from documentation. A value with a single
owner, in any number of repositories, is probably a real secret. All logic uses Spark SQL expressions,
and values are hashed during the scan, so plaintext secrets never reach shuffle files or results.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    flatten,
    length,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
)

from statloom.functions.columns import as_column
from statloom.llm.execution import row_key, store
from statloom.operators.skew import lookup_join


class CredentialRule(NamedTuple):
    """A detection rule whose regex ends with its only capture group, the credential value.

    Base rules report the full match for every verdict. Other rules report only live values, without leading context.
    """

    kind: str
    pattern: str
    least_length: int
    is_base: bool


RULES = (
    CredentialRule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        True,
    ),
    CredentialRule("access", r"(AKIA[A-Z0-9]{16,})", 20, True),
    CredentialRule("hex", r"([0-9a-f]{24,})", 24, True),
    CredentialRule(
        "prefixed",
        r"((?:gh[pousr]_|glpat-|xox[abpr]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,})",
        20,
        False,
    ),
    CredentialRule("url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 6, False),
    CredentialRule(
        "opaque", r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{32,}+={0,2})", 32, False
    ),
)
BASE_KINDS = [rule.kind for rule in RULES if rule.is_base]
# Words and character sequences commonly used as placeholders.
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|password|123456|(.)\1{5}"
LEAST_LIVE_LENGTH, LEAST_LIVE_SYMBOLS = 8, 6
# Random tokens switch character class far more often than names, paths and words do.
RANDOM_TOKEN_PATTERN = (
    r"^(?=(?:[^0-9]*+[0-9]++){2})(?=(?:[^A-Z]*+[A-Z]++){5})(?=(?:[^a-z]*+[a-z]++){5})"
)


def find_credentials(
    docs: DataFrame,
    repository: Column | str = "source",
    owner: Column | str | None = None,
    min_example_owners: int = 3,
) -> DataFrame:
    """Return ``doc_id, version, kind, start, end, digest, repositories, owners, verdict, value_start`` per finding.

    ``version`` is a hash of the text. ``start`` and ``end`` (exclusive) are code point offsets. An
    assignment's span starts at its keyword; the value itself spans ``value_start`` to ``end``.
    ``digest`` is the SHA-256 of the value. ``repositories`` and ``owners`` are corpus-wide distinct
    counts for the value. The owner defaults to the repository name before the first slash. The verdict is
    ``example`` with at least ``min_example_owners`` owners, otherwise ``placeholder`` if the value does not
    look live, otherwise ``shared`` for multiple owners or ``live`` for one. Base rule matches are always
    returned; other matches only when live. A null repository or owner counts as one distinct value, null
    text has no findings, and findings from duplicate rows are deduplicated.
    """
    repository = as_column(repository).cast("string")
    owner = substring_index(repository, "/", 1) if owner is None else as_column(owner)
    matches = store(_matches(docs, repository, owner))
    repo_counts = (
        matches.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    digest_stats = repo_counts.groupBy("digest").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )
    findings = matches.drop("owner", "repository").distinct()
    digest_stats = digest_stats.join(
        matches.groupBy("digest").agg(count("*").alias("uses")), "digest"
    )
    verdict = (
        when(col("owners") >= min_example_owners, "example")
        .when(~col("looks_live"), "placeholder")
        .when(col("owners") > 1, "shared")
        .otherwise("live")
    )
    classified_df = lookup_join(findings, digest_stats, ["digest"], "uses").withColumn(
        "verdict", verdict
    )
    digest = lower(F.hex("digest")).alias("digest")
    return classified_df.filter(
        col("kind").isin(BASE_KINDS) | (col("verdict") == "live")
    ).select(
        "key.*",
        "kind",
        "start",
        "end",
        digest,
        "repositories",
        "owners",
        "verdict",
        "value_start",
    )


def group_credentials_by_document(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return ``doc_id, findings`` per row of ``docs``, including null IDs. Findings sort by start, then rule order."""
    rule_rank = array_position(lit([rule.kind for rule in RULES]), col("kind"))
    grouped_df = findings.groupBy(struct("doc_id", "version").alias("key")).agg(
        sort_array(
            collect_list(
                struct("start", rule_rank.alias("rank"), "end", "kind", "verdict")
            )
        ).alias("findings")
    )
    joined_df = docs.select(row_key().alias("key")).join(grouped_df, "key", "left")
    return joined_df.selectExpr("key.doc_id", "coalesce(findings, array()) AS findings")


def _matches(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """Extract and hash the values matched by the rules. Offsets are running sums of gap and match lengths."""
    raw_matches = docs.select(
        row_key().alias("key"),
        repository.alias("repository"),
        owner.alias("owner"),
        explode(flatten(array_compact(array(*map(_find_rule_matches, RULES))))).alias(
            "match"
        ),
    ).select("key", "repository", "owner", "match.*")
    value = col("value")
    looks_live = (
        (length(value) >= LEAST_LIVE_LENGTH)
        & value.rlike("[0-9]|[a-z][A-Z]|^AKIA")
        & ~value.rlike(PLACEHOLDER_PATTERN)
        & ((col("kind") != "opaque") | value.rlike(RANDOM_TOKEN_PATTERN))
        & (size(array_distinct(split(value, ""))) >= LEAST_LIVE_SYMBOLS)
    )
    hashed_df = raw_matches.withColumns(
        {
            "size": length(value),
            "digest": unhex(sha2(value, 256)),
            "looks_live": looks_live,
        }
    )
    match_window = Window.partitionBy("key", "repository", "owner", "kind").orderBy(
        "number"
    )
    offsets_df = (
        hashed_df.drop("value")
        .distinct()
        .withColumn("end", F.sum("advance").over(match_window))
    )
    is_candidate = (col("size") >= col("least_length")) & (
        col("kind").isin(BASE_KINDS) | col("looks_live")
    )
    offset_exprs = ["`end` - span AS start", "`end` - size AS value_start", "`end`"]
    return offsets_df.filter(is_candidate).selectExpr(
        "key", "repository", "owner", "kind", *offset_exprs, "digest", "looks_live"
    )


def _find_rule_matches(rule: CredentialRule) -> Column:
    """Return a rule's matches in ``text``, each with its end offset from the previous match's end, or null if none."""
    text, pattern = col("text"), lit(rule.pattern)
    parts = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, 1).alias("value"),
    )

    def build_match_struct(part: Column, index: Column) -> Column:
        return struct(
            lit(rule.kind).alias("kind"),
            lit(rule.least_length).alias("least_length"),
            index.alias("number"),
            (length(part["gap"]) + length(part["whole"])).alias("advance"),
            length(part["whole" if rule.is_base else "value"]).alias("span"),
            part["value"].alias("value"),
        )

    matches = F.filter(parts, lambda part: part["whole"].isNotNull())
    return when(text.rlike(rule.pattern), transform(matches, build_match_struct))
