"""Distributed token statistics for detecting site templates without collecting a site's pages in one task.

Each page is represented by its outline, in which texts and paths are replaced by 64-bit hashes. The ``digest``
of its token sequence is used to deduplicate pages, and a hash of a token's occurrence ``vector`` identifies
the token's equivalence class. Only the ordering and nesting checks have to run per page.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.llm.execution import keeping_only_its_result, store
from statloom.llm.html_blocks import stable_hash
from statloom.operators.skew import LookupTable, lookup_join
from statloom.scratch import materialize_with_count

MIN_PAGES = 3
# A fixed paragraph among varying ones needs higher support, since articles can share a line by chance.
MIN_PAGES_IN_PROSE = 6
# A slot is treated as rotating boilerplate (e.g. notices) if at least this fraction of its values recur.
RECURRING_SHARE, LONGEST_NOTICE = 0.8, 300

# A page's distinct tokens and its ordered blocks. A slot is identified by the index of its first block.
OUTLINE_SCHEMA = """
    digest long,
    tokens array<struct<token: long, role: long, is_text: boolean, is_short: boolean, shares_role: boolean,
                        in_article: boolean, places: array<int>>>,
    blocks array<struct<token: long, slot: int, slot_role: long, prose: long>>
"""
TOKEN = ["site", "token"]
CLASS = ["site", "vector"]
RIVAL = ["site", "rival"]
PAGE = ["site", "page"]


def extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    """Return the schema of ``df`` with the given DDL fields appended and all fields nullable."""
    return StructType([*df.schema, *StructType.fromDDL(fields_ddl)]).toNullable()


@keeping_only_its_result
def page_templates(outlines: DataFrame) -> DataFrame:
    """Return the relevant part of the site template for each page that has at least one block.

    The input has ``site, page, page_id`` and the ``OUTLINE_SCHEMA`` columns.
    The output has ``site, page, fixed, slot_sizes``.
    """
    outlines = store(outlines)
    blocks = outlines.select(*PAGE, posexplode("blocks")).select(*PAGE, "pos", "col.*")
    blocks_with_support = LookupTable(
        _find_template_texts(outlines), TOKEN, "support"
    ).join(blocks, "left")
    is_fixed = col("support").isNotNull()
    slots = store(
        blocks_with_support.groupBy(*PAGE, "slot", "slot_role").agg(
            count_if(col("pos") == col("slot")).alias("copies"),
            F.sum(when(~is_fixed, col("prose"))).alias("prose"),
            collect_set(when(is_fixed, col("token"))).alias("fixed"),
        )
    )
    mean_sizes = slots.groupBy("site", "slot_role").agg(
        count("*").alias("uses"),
        expr("sum(prose) / sum(copies) FILTER (WHERE prose IS NOT NULL) AS size"),
    )
    return (
        lookup_join(slots, mean_sizes, ["site", "slot_role"], "uses")
        .groupBy(PAGE)
        .agg(
            flatten(collect_list("fixed")).alias("fixed"),
            collect_set(
                when(col("size").isNotNull(), struct("slot_role", "size"))
            ).alias("slot_sizes"),
        )
    )


def _find_template_texts(outlines: DataFrame) -> DataFrame:
    """Return ``site, token, support`` for texts that are part of a site's layout or rotating boilerplate."""
    deduped = outlines.groupBy("site", "digest").agg(
        F.min("page_id").alias("page_id"), first("tokens").alias("all")
    )
    occurrences = store(deduped).select("site", "digest", "page_id", inline("all"))
    token_stats = store(
        occurrences.groupBy(*TOKEN, "role", "is_text", "is_short").agg(
            count("*").alias("support"),
            F.sum(size("places")).alias("total"),
            bit_xor(xxhash64("digest", size("places"))).alias("vector"),
            F.max("shares_role").alias("shares_role"),
        )
    )
    class_window = Window.partitionBy(CLASS)
    role_window = Window.partitionBy(*CLASS, "role")
    frequent = token_stats.filter(col("support") >= MIN_PAGES).withColumn(
        "peers", count("*").over(class_window)
    )
    members = LookupTable(frequent.filter("peers > 1"), TOKEN, "support")
    valid_classes = _find_valid_classes(
        members.join(occurrences.select(*TOKEN, "digest", "page_id", "places"))
    )

    article_tokens = (
        outlines.select("site", inline("tokens"))
        .filter("in_article")
        .select(*TOKEN, "in_article")
    )
    valid_tokens = members.table.join(article_tokens.distinct(), TOKEN, "left").join(
        valid_classes, CLASS, "left_semi"
    )
    is_text = col("is_text")
    # A class with no element token is just text shared by some articles, so it is not part of the layout.
    is_common = F.max(~is_text).over(class_window) & (
        col("support") >= MIN_PAGES_IN_PROSE
    )
    is_outside_article = F.max(~is_text & col("in_article").isNull()).over(role_window)
    layout_texts = valid_tokens.withColumn(
        "is_fixed", is_text & (is_common | is_outside_article)
    ).filter("is_fixed")
    return (
        layout_texts.select(*TOKEN, "support")
        .union(_find_rotating_texts(token_stats.filter(is_text)))
        .distinct()
    )


def _find_rotating_texts(text_stats: DataFrame) -> DataFrame:
    """Return the texts of single-block slots whose values are nearly always short and shared with other pages."""
    role_stats = text_stats.groupBy("site", "role").agg(
        F.sum("support").alias("fillings"),
        expr("sum(if(support > 1 AND is_short, support, 0)) AS recurring"),
        F.max("shares_role").alias("repeats"),
    )
    min_recurring = greatest(RECURRING_SHARE * col("fillings"), lit(MIN_PAGES_IN_PROSE))
    rotating_roles = role_stats.filter(
        ~col("repeats") & (col("recurring") >= min_recurring)
    )
    return lookup_join(text_stats, rotating_roles, ["site", "role"], "fillings").select(
        *TOKEN, "support"
    )


def _find_valid_classes(occurrences: DataFrame) -> DataFrame:
    """Return the classes that are ordered consistently across pages and cross no higher-ranked valid class."""
    member = struct("vector", "support", "total", "token", "places")
    pages = occurrences.groupBy("site", "digest", "page_id").agg(
        collect_list(member).alias("members")
    )
    schema = extend_schema(
        pages.drop("members"),
        "vector long, support long, total long, place int, ordering long, rivals array<long>",
    )
    arrow_schema = to_arrow_schema(schema)

    def extract_page_classes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                page | class_row
                for page in batch.to_pylist()
                for class_row in _classes_on_page(page["members"])
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    page_classes = store(pages.mapInArrow(extract_page_classes, schema))
    classes = page_classes.groupBy(CLASS).agg(
        F.min(
            struct(
                (-col("support")).alias("rarity"), "total", "page_id", "digest", "place"
            )
        ).alias("rank"),
        expr(
            "count(ordering) = count(*) AND min(ordering) = max(ordering) AS is_ordered"
        ),
    )
    ordered_classes = store(classes.filter("is_ordered").select(*CLASS, "rank"))
    conflicts = page_classes.select(*CLASS, explode("rivals").alias("rival")).distinct()
    ranked_conflicts = conflicts.join(ordered_classes, CLASS).join(
        ordered_classes.toDF(*RIVAL, "rival_rank"), RIVAL
    )
    pending, n_pending = materialize_with_count(
        ranked_conflicts.filter("rival_rank < rank").select(*CLASS, "rival")
    )
    rejected = ordered_classes.select(CLASS).limit(0)
    while n_pending:
        # A higher-ranked class with no pending conflicts of its own is valid, so reject the classes that cross it.
        resolved = pending.join(pending.select(CLASS).toDF(*RIVAL), RIVAL, "left_anti")
        invalid = store(resolved.select(CLASS).distinct())
        remaining = pending.join(invalid, CLASS, "left_anti").join(
            invalid.toDF(*RIVAL), RIVAL, "left_anti"
        )
        pending, n_pending = materialize_with_count(remaining)
        rejected = rejected.union(invalid)
    return ordered_classes.join(rejected, CLASS, "left_anti")


def _classes_on_page(members: list[dict]) -> Iterator[dict]:
    """Yield each class with its first position, its ordering hash (None if unordered) and its nesting conflicts."""
    classes = defaultdict(list)
    for member in sorted(members, key=itemgetter("places")):
        classes[member["vector"]].append(member)
    class_runs = {
        vector: list(zip(*map(itemgetter("places"), tokens)))
        for vector, tokens in classes.items()
    }
    class_runs = {
        vector: runs
        for vector, runs in class_runs.items()
        if all(a < b for a, b in pairwise(chain(*runs)))
    }
    extents = {
        pos: (run[0], run[-1], vector)
        for vector, runs in class_runs.items()
        for run in runs
        for pos in run
    }
    for vector, tokens in classes.items():
        conflicts = {
            extents[pos][2]
            for run in class_runs.get(vector, ())
            for left, right in pairwise(run)
            for pos in range(left + 1, right)
            if pos in extents
            and not (left < extents[pos][0] and extents[pos][1] < right)
        }
        ordering = (
            stable_hash(*map(itemgetter("token"), tokens))
            if vector in class_runs
            else None
        )
        yield tokens[0] | {
            "place": tokens[0]["places"][0],
            "ordering": ordering,
            "rivals": list(conflicts),
        }
