"""Detect benchmark contamination with MinHash containment search in pure Spark SQL.

A 30-word item has near-zero Jaccard similarity with a long document that quotes it, so this module
measures containment: the fraction of the item's shingles found in the document. Following Zhu et al.
(2016), items are partitioned by size and each partition gets its own sketch parameters.

An item's bottom-k sketch holds its smallest shingle hashes. Its length exceeds the number of missing
shingles allowed for the partition's largest item, so there are no false negatives. A document probes
the index only with hashes up to the maximum sketch hash of the partitions whose items it is long enough
to contain. Candidates are then verified against the exact shingles. The corpus is never shuffled.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    expr,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from statloom.llm.execution import row_key, store
from statloom.llm.linking import exact_ratio
from statloom.operators.skew import broadcast_if_small

WORD = r"[\p{L}\p{M}\p{N}]+"
# Extra hashes per sketch, so a single common phrase does not produce a candidate pair.
SPARE_HASHES = 1
BROADCAST_BYTES = 64 << 20
ROW_BYTES = 64


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id, version, item_id, containment`` for pairs with containment of at least ``threshold``.

    Shingles are ``width`` words long and ignore case and punctuation. ``version`` is a hash of the
    document text. There are no false negatives. Texts and items that are null or shorter than a shingle
    never match. Null IDs are preserved, and duplicate rows in either table are reported once.
    """
    ratio = exact_ratio(threshold)
    items = store(_prepare_benchmark_items(benchmark, width, ratio))
    texts = docs.select(row_key().alias("key"), "text")
    candidates = store(_find_candidate_pairs(texts, items, width, ratio))
    candidate_docs = texts.join(
        broadcast_if_small(candidates.select("key").distinct()), "key", "left_semi"
    )

    item_shingles = items.join(
        candidates.select("item").distinct(), "item", "left_semi"
    )
    item_shingles = store(
        item_shingles.select(
            "item", "item_id", "size", "needed", explode("shingles").alias("shingle")
        )
    )
    doc_shingles = _explode_shingles(candidate_docs, width).select(
        "key", concat_ws(" ", *_shingle_words(width)).alias("shingle")
    )
    matches = (
        _broadcast_join_in_blocks(doc_shingles, item_shingles, "shingle")
        .distinct()
        .join(candidates, ["key", "item"], "left_semi")
    )
    match_counts = (
        matches.groupBy("key", "item", "item_id", "size", "needed")
        .count()
        .filter("count >= needed")
    )
    return match_counts.selectExpr("key.*", "item_id", "count / size AS containment")


def drop_contaminated(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination`. Remaining rows are not deduplicated."""
    contaminated_keys = broadcast_if_small(
        contamination.select(struct("doc_id", "version").alias("key")).distinct()
    )
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "key", "left_anti").select("row.*")


def _prepare_benchmark_items(
    benchmark: DataFrame, width: int, ratio: Fraction
) -> DataFrame:
    """Compute each item's distinct ``shingles``, sorted ``hashes``, shingle count and minimum overlap (``needed``)."""
    texts = benchmark.select(
        xxhash64("item_id", "text").alias("item"), "item_id", "text"
    )
    words = _shingle_words(width)
    items = (
        _explode_shingles(texts, width)
        .groupBy("item", "item_id")
        .agg(
            collect_set(concat_ws(" ", *words)).alias("shingles"),
            sort_array(collect_set(xxhash64(*words))).alias("hashes"),
        )
    )
    items = items.withColumn("size", F.size("shingles").cast("long"))
    return items.withColumn(
        "needed", expr(f"size - {_max_missing_shingles_sql('size', ratio)}")
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, width: int, ratio: Fraction
) -> DataFrame:
    """Return ``key, item`` pairs with enough sketch matches for the document to possibly contain the item."""
    partitioned_items = items.withColumn(
        "largest", expr("shiftleft(1L, length(bin(size))) - 1")
    )
    sketch = f"slice(hashes, 1, int({_max_missing_shingles_sql('largest', ratio)} + {1 + SPARE_HASHES}))"
    sketch_index = store(
        partitioned_items.selectExpr(
            "item",
            "largest",
            "needed",
            f"size({sketch}) - (size - needed) AS least_hits",
            f"explode({sketch}) AS hash",
        )
    )
    # Safe to collect: item sizes double between partitions, so there are at most 31 rows.
    partition_stats = (
        sketch_index.groupBy("largest")
        .agg(F.max("hash"), F.min("needed"))
        .drop("largest")
        .collect()
    )
    hash_bounds = [
        when(col("positions") >= min_overlap, lit(max_hash))
        for max_hash, min_overlap in sorted(partition_stats, reverse=True)
    ]
    probes = _explode_shingles(texts, width).select(
        "key", "positions", xxhash64(*_shingle_words(width)).alias("hash")
    )
    probes = probes.filter(
        col("hash") <= coalesce(*hash_bounds, lit(None).cast("long"))
    )
    hits = _broadcast_join_in_blocks(probes, sketch_index, "hash").filter(
        "positions >= needed"
    )
    hit_counts = hits.groupBy("key", "item", "least_hits").agg(
        count_distinct("hash").alias("hits")
    )
    return hit_counts.filter("hits >= least_hits").select("key", "item")


def _max_missing_shingles_sql(size: str, ratio: Fraction) -> str:
    return f"({size} * {ratio.denominator - ratio.numerator} DIV {ratio.denominator})"


def _explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Explode to one row per shingle. ``place`` is its start index in ``words``; ``positions`` is the shingle count."""
    tokenized_df = texts.withColumn(
        "words", regexp_extract_all(lower("text"), lit(WORD), 0)
    ).drop("text")
    counts_df = tokenized_df.withColumn("positions", F.size("words") - width + 1)
    return counts_df.withColumn(
        "place", expr("explode(if(positions > 0, sequence(0, positions - 1), NULL))")
    )


def _shingle_words(width: int) -> list[Column]:
    return [expr(f"words[place + {offset}]") for offset in range(width)]


def _broadcast_join_in_blocks(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join without shuffling ``rows`` by estimating the size of ``table`` and broadcasting it in bounded blocks."""
    estimated_bytes = (
        table.agg(F.sum(octet_length(col(key).cast("string")) + ROW_BYTES)).first()[0]
        or 1
    )
    num_blocks = math.ceil(estimated_bytes / BROADCAST_BYTES)
    blocks = (
        table.filter(pmod(xxhash64("item", key), lit(num_blocks)) == i)
        for i in range(num_blocks)
    )
    return reduce(
        DataFrame.union, (rows.join(broadcast(block), key) for block in blocks)
    )
