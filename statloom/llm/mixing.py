"""Mix sources to target weights by sampling whole documents.

Each source is repeated for as many full epochs as its target allows. Filling the remaining budget is a
subset-sum problem, solved on the source's document length histogram rather than on individual
documents. Seeded sampling then selects the documents of each length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    udf,
    when,
    xxhash64,
    zeroifnull,
)

from statloom.functions.columns import as_column
from statloom.functions.numeric import seeded_hash
from statloom.llm.arrays import is_space, split_texts, iter_text_slices
from statloom.llm.execution import store
from statloom.operators.ranking import add_row_numbers

KNAPSACK_BUDGET = 1 << 16
# Documents with the same source and length are ranked in this many buckets, so no single task gets all of them.
SAMPLING_BUCKETS = 1024


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""

    @arrow_udf("long")
    def count_words(column: pa.Array) -> pa.Array:
        counts = [
            split_texts(texts, is_space(texts.values))[0].sizes
            for _, texts in iter_text_slices(column)
        ]
        return pa.array(np.concatenate(counts))

    return count_words(text)


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    numbered_sources, _ = add_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight = array(*(lit(float(weight)) for weight in cycle))[
        (col("place") % len(cycle)).cast("int")
    ]
    return numbered_sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | str,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return a sampling plan with ``document`` (all input columns), ``size, source_size, target, copies`` per row.

    ``fraction`` of the total size is allocated to the sources in proportion to ``weights``. Each
    target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to the
    other sources. Null is treated as a regular source, and sources without a positive weight are not
    sampled. A null size counts as 0, and rows of size 0 get no copies. Duplicate rows and rows with a
    null ``doc_id`` are included. The plan is deterministic for a given input and seed, regardless of
    row order.
    """
    bucketed_docs = docs.select(
        struct("*").alias("document"),
        struct("source").alias("origin"),
        greatest(as_column(size).cast("long"), lit(0)).alias("size"),
        seeded_hash(seed, "doc_id").alias("draw"),
    ).withColumn("lot", pmod("draw", lit(SAMPLING_BUCKETS)))
    bucket_counts = store(
        bucketed_docs.groupBy("origin", "size", "lot").agg(count("*").alias("members"))
    )
    length_counts = store(
        bucket_counts.groupBy("origin", "size").agg(F.sum("members").alias("count"))
    )
    positive_weights = weights.filter("weight > 0").select(
        struct("source").alias("origin"), "weight"
    )
    weights = positive_weights.groupBy("origin").agg(F.sum("weight").alias("weight"))
    source_sizes = length_counts.groupBy("origin").agg(
        expr("sum(size * count) AS source_size")
    )
    sources = store(source_sizes.join(weights, "origin", "left").fillna(0, ["weight"]))
    quotas = _compute_quotas(
        length_counts, _with_target_sizes(sources, fraction, max_epochs), seed
    )

    cumulative_window = Window.partitionBy("origin", "size").orderBy("lot")
    bucket_quotas = bucket_counts.join(quotas, ["origin", "size"]).withColumn(
        "extra",
        col("extra") - F.sum("members").over(cumulative_window) + col("members"),
    )
    rank = row_number().over(
        Window.partitionBy("origin", "size", "lot").orderBy("draw", _content_hash())
    )
    copies = when(
        col("size") > 0, col("epochs") + (rank <= col("extra")).cast("long")
    ).otherwise(0)
    docs_with_quotas = bucketed_docs.join(
        store(bucket_quotas), ["origin", "size", "lot"]
    )
    return docs_with_quotas.select(
        "document", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Return the plan's documents with their original columns, each repeated ``copies`` times."""
    repeated = plan.select(
        "document", explode(array_repeat(lit(0), col("copies").cast("int")))
    )
    return repeated.select("document.*")


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the number of documents to sample per length so that their total size approximates ``budget``.

    All but the last ``KNAPSACK_BUDGET`` is allocated proportionally to preserve the length
    distribution. A knapsack solver then fills the rest as closely as the remaining documents allow.
    """
    counts = np.where(lengths > 0, counts, 0)
    proportional_budget = max(budget - KNAPSACK_BUDGET, 0)
    fractional_parts, integer_parts = np.modf(
        counts * min(proportional_budget / max(int(lengths @ counts), 1), 1)
    )
    sample_counts = integer_parts.astype(np.int64)
    remaining_budget = proportional_budget - int(lengths @ sample_counts)
    sampling_order = np.argsort(-fractional_parts / (1 - rng.random(len(lengths))))
    for max_increment in (1, proportional_budget):
        for index in sampling_order[counts[sampling_order] > 0]:
            increment = max(
                min(
                    max_increment,
                    counts[index] - sample_counts[index],
                    remaining_budget // lengths[index],
                ),
                0,
            )
            sample_counts[index] += increment
            remaining_budget -= increment * lengths[index]
    return sample_counts + _solve_knapsack(
        lengths,
        counts - sample_counts,
        max(budget - int(lengths @ sample_counts), 0),
        rng,
    )


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the per-length counts whose total size is closest to the budget. Ties go to the smaller total."""
    # Limit the search to twice the budget, since that total is no closer than selecting nothing.
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(len(reachable), np.int32)
    bundles = []
    for index in rng.permutation(np.flatnonzero(counts)):
        # Binary decomposition: bundles of 1, 2, 4, ... plus a remainder can sum to any number up to the count.
        remaining_docs = min(counts[index], 2 * budget // lengths[index])
        doc_count = 1
        while remaining_docs and not reachable[budget]:
            doc_count = min(doc_count, remaining_docs)
            bundle_size = doc_count * lengths[index]
            new_totals = (
                np.flatnonzero(reachable[:-bundle_size] & ~reachable[bundle_size:])
                + bundle_size
            )
            reachable[new_totals], last_bundle[new_totals] = True, len(bundles)
            bundles.append((index, doc_count))
            remaining_docs = remaining_docs - doc_count
            doc_count = 2 * doc_count
    totals = np.flatnonzero(reachable)
    sample_counts = np.zeros_like(counts)
    total = totals[np.argmin(np.abs(totals - budget))]
    while total:
        index, doc_count = bundles[last_bundle[total]]
        sample_counts[index] += doc_count
        total -= doc_count * lengths[index]
    return sample_counts


def _with_target_sizes(
    sources: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute target sizes by water-filling: raise the size per unit weight until uncapped sources absorb the excess."""
    max_size = col("source_size") * max_epochs
    weight = col("weight").cast("double")
    scale = 0.0
    while True:
        is_capped = max_size <= weight * scale
        aggregates = (
            F.sum("source_size"),
            F.sum(when(is_capped, max_size)),
            F.sum(when(~is_capped, weight)),
        )
        total_size, capped_size, uncapped_weight = sources.agg(
            *map(zeroifnull, aggregates)
        ).first()
        next_scale = (
            (total_size * fraction - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.select(
                "origin", "source_size", least(max_size, weight * scale).alias("target")
            )
        scale = next_scale


def _compute_quotas(
    length_counts: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute the full ``epochs`` and the number of documents that get an ``extra`` copy, per source and length."""

    @udf("array<long>", useArrow=True)
    def allocate_extra_copies(
        sizes: list[int], counts: list[int], budget: int, source_seed: int
    ) -> list[int]:
        return fit_budget(
            np.array(sizes),
            np.array(counts),
            budget,
            np.random.default_rng(abs(source_seed)),
        ).tolist()

    # The collected histograms stay small: a source of n words has fewer than sqrt(2n) + 1 distinct lengths.
    histograms = length_counts.groupBy("origin").agg(
        sort_array(collect_list(struct("size", "count"))).alias("bins")
    )
    epochs = expr("floor(target / greatest(source_size, 1))")
    remaining_budget = F.round("target").cast("long") - epochs * col("source_size")
    extra_copies = allocate_extra_copies(
        "bins.size", "bins.count", remaining_budget, seeded_hash(seed, "origin")
    )
    sources = histograms.join(targets, "origin")
    quotas = sources.withColumns(
        {"epochs": epochs, "size": col("bins.size"), "extra": extra_copies}
    )
    return store(
        quotas.select(
            "origin",
            "source_size",
            "target",
            "epochs",
            inline(arrays_zip("size", "extra")),
        )
    )


def _content_hash() -> Column:
    """Hash the document to break ties between rows with the same ``doc_id``, regardless of column types."""
    return xxhash64(col("document").cast("string"))
