"""Build verified near-duplicate groups from shared signatures without materializing candidate pairs.

Documents with identical shingle sets are deduplicated first. In each bucket of documents sharing a
signature, the member with the highest centrality becomes the centre. Buckets with the same centre form
a neighbourhood, so every candidate pair falls within one. Neighbourhoods are split into blocks of
bounded size. A task computes a block's exact intersection sizes with one matrix product and emits one
link per document.

The centre is replicated to every block, so a group of true duplicates of any size is linked in linear
time. Only documents that are not connected to the centre are compared across blocks.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from statloom.llm.arrays import RaggedArray, from_binary, run_start_mask
from statloom.llm.execution import (
    select_texts_with_id,
    keeping_only_its_result,
    get_shuffle_partitions,
    iter_sorted_groups,
    store,
    deduplicate_by_doc_id,
)
from statloom.llm.shingles import pack_shingle_sets, set_digests
from statloom.operators.graph.components import label_components, min_vertex_labels
from statloom.operators.graph.edges import undirected_edges
from statloom.operators.skew import broadcast_if_small, lookup_join

BLOCK_SHINGLES = 500_000
BLOCK_DOCUMENTS = 256
MATRIX_CELLS = 1 << 21


def exact_ratio(threshold: float) -> Fraction:
    """Convert a decimal threshold to an exact fraction, so that a similarity equal to it passes."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold lies above 0 and at most at 1, not at {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


@keeping_only_its_result
def duplicate_groups(
    docs: DataFrame,
    width: int,
    threshold: float,
    signatures: Callable[[DataFrame, int, int], DataFrame],
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id``, linking documents by shared signature and Jaccard similarity.

    ``signatures`` is called with the texts that have distinct shingle sets, their row count and their
    total shingle count. It returns the shared signatures as ``key, doc_id, sharers``, where
    ``sharers`` is the key's document frequency.
    """
    min_similarity = exact_ratio(threshold)
    texts = select_texts_with_id(docs)
    digests = store(set_digests(texts, width))
    digest_groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    canonical_mapping = store(
        lookup_join(digests, digest_groups, ["digest"], "copies").selectExpr(
            "doc_id", "n_shingles", "if(n_shingles = 0, doc_id, original) AS original"
        )
    )
    sizes = canonical_mapping.filter("doc_id = original").drop("original")
    doc_count, shingle_count = sizes.agg(
        count("*"), zeroifnull(F.sum("n_shingles"))
    ).first()
    duplicate_ids = broadcast_if_small(
        canonical_mapping.filter("doc_id != original").select("doc_id")
    )
    members = _build_neighbourhoods(
        signatures(
            texts.join(duplicate_ids, "doc_id", "left_anti"), doc_count, shingle_count
        ),
        sizes,
    )
    candidates = texts.join(
        broadcast_if_small(members.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    links = _find_verified_links(
        members, store(pack_shingle_sets(candidates, width)), min_similarity
    )

    labels = label_components(undirected_edges(links.toDF("src", "dst")))
    component_stats = labels.groupBy("label").agg(
        F.min("vertex").alias("least"), count("*").alias("members")
    )
    components = lookup_join(labels, component_stats, ["label"], "members").selectExpr(
        "vertex AS original", "least"
    )
    component_lookup = (
        canonical_mapping.groupBy("original")
        .count()
        .join(components, "original", "left")
    )
    return lookup_join(
        canonical_mapping, component_lookup, ["original"], "count"
    ).selectExpr("doc_id", "n_shingles", "coalesce(least, original) AS component_id")


def keep_group_representatives(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep each group's representative, deduplicated by ``doc_id``. Rows with a null ID have no group and are kept."""
    duplicate_ids = broadcast_if_small(
        groups.filter("doc_id != component_id").select("doc_id")
    )
    docs = deduplicate_by_doc_id(docs)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_neighbourhoods(postings: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return ``centre, doc_id, load`` for each member, including the centre itself. A load of 1 fills a block."""
    centrality = F.sum("sharers").over(Window.partitionBy("doc_id"))
    postings = store(
        postings.select("key", "doc_id", "sharers", centrality.alias("centrality"))
    )
    bucket_window = Window.partitionBy("key").orderBy(desc("centrality"), "doc_id")
    small_buckets = postings.filter(col("sharers") <= BLOCK_DOCUMENTS).withColumn(
        "centre", first("doc_id").over(bucket_window)
    )
    large_buckets = postings.filter(col("sharers") > BLOCK_DOCUMENTS)
    centres = large_buckets.groupBy("key").agg(
        F.min(struct(-col("centrality"), "doc_id"))["doc_id"].alias("centre"),
        count("*").alias("uses"),
    )
    assignments = small_buckets.unionByName(
        lookup_join(large_buckets, centres, ["key"], "uses").drop("uses")
    )
    members = assignments.filter("doc_id != centre").select(
        "centre", explode(array("doc_id", "centre")).alias("doc_id")
    )
    load = greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_DOCUMENTS))
    return store(
        members.distinct()
        .join(sizes, "doc_id")
        .select("centre", "doc_id", load.alias("load"))
    )


def _find_verified_links(
    members: DataFrame, shingle_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return ``doc_id, root`` links with the same connected components as each neighbourhood's similar pairs."""
    block_counts = members.groupBy("centre").agg(
        ceil(F.sum("load")).alias("blocks"), count("*").alias("size")
    )
    members = lookup_join(members, block_counts, ["centre"], "size")
    block_ids = when(
        col("doc_id") == col("centre"), _all_partition_ids("blocks")
    ).otherwise(array(_hash_partition_id("blocks")))
    block_links = store(
        _link_blocks(
            members.withColumn("block", explode(block_ids)),
            shingle_sets,
            min_similarity,
        )
    )

    centre_links = block_links.filter("root = centre")
    unmatched = store(
        members.filter("blocks > 1 AND doc_id != centre").join(
            centre_links, ["centre", "doc_id"], "left_anti"
        )
    )
    if unmatched.isEmpty():
        return block_links.select("doc_id", "root")
    band_counts = unmatched.groupBy("centre").agg(
        ceil(F.sum("load")).alias("bands"), F.max("size").alias("uses")
    )
    replicated_unmatched = lookup_join(
        unmatched, band_counts, ["centre"], "uses"
    ).select(
        "centre",
        "doc_id",
        "blocks",
        _hash_partition_id("bands").alias("band"),
        explode(_all_partition_ids("blocks")).alias("block"),
    )
    replicated_members = lookup_join(members, band_counts, ["centre"], "uses").select(
        "centre",
        "doc_id",
        "blocks",
        explode(_all_partition_ids("bands")).alias("band"),
        _hash_partition_id("blocks").alias("block"),
    )
    tiles = replicated_unmatched.unionByName(replicated_members).withColumn(
        "block", expr("band * blocks + block")
    )
    return block_links.unionByName(
        store(_link_blocks(tiles, shingle_sets, min_similarity).distinct())
    ).select("doc_id", "root")


def _hash_partition_id(partition_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(partition_count_col))


def _all_partition_ids(partition_count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(partition_count_col) - 1)


def _link_blocks(
    assignments: DataFrame, shingle_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return ``centre, doc_id, root``, linking documents to the root of their component within each block.

    The centre is always the root of the component that contains it.
    """

    def link_block(block: pa.Table) -> np.ndarray:
        doc_ids = block["doc_id"].to_numpy()
        centre = block["centre"][0].as_py()
        is_similar = _similar_pair_mask(
            from_binary(block["shingles"], np.uint64), min_similarity
        )
        roots = doc_ids[
            min_vertex_labels(len(doc_ids), *np.nonzero(np.triu(is_similar, 1)))
        ]
        return np.stack([np.full(len(doc_ids), centre), doc_ids, roots])[
            :, roots != doc_ids
        ]

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for links in batched(
            map(link_block, iter_sorted_groups(batches, "centre", "block")), 1024
        ):
            yield pa.record_batch(list(np.hstack(links)), ["centre", "doc_id", "root"])

    return (
        shingle_sets.join(
            broadcast_if_small(assignments.select("centre", "block", "doc_id")),
            "doc_id",
        )
        .repartition(
            get_shuffle_partitions(shingle_sets.sparkSession), "centre", "block"
        )
        .sortWithinPartitions(
            "centre", "block", col("doc_id") != col("centre"), "doc_id"
        )
        .mapInArrow(link_partition, "centre long, doc_id long, root long")
    )


def _similar_pair_mask(
    shingle_sets: RaggedArray, min_similarity: Fraction
) -> np.ndarray:
    """Return a mask of row pairs with Jaccard similarity of at least ``min_similarity``. Ignore its diagonal."""
    sort_order = np.argsort(shingle_sets.values)
    doc_count = len(shingle_sets.sizes)
    is_run_start = run_start_mask(shingle_sets.values[sort_order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = shingle_sets.owners[sort_order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersection_sizes = np.zeros((doc_count, doc_count), np.int64)
    chunk_size = max(1, MATRIX_CELLS // doc_count)
    for column_offset in range(0, int(columns.max(initial=-1)) + 1, chunk_size):
        start, end = np.searchsorted(
            columns, [column_offset, column_offset + chunk_size]
        )
        incidence_matrix = np.zeros(
            (doc_count, columns[end - 1] - column_offset + 1), np.float32
        )
        incidence_matrix[rows[start:end], columns[start:end] - column_offset] = 1
        intersection_sizes += (incidence_matrix @ incidence_matrix.T).astype(np.int64)
    union_sizes = shingle_sets.sizes[:, None] + shingle_sets.sizes - intersection_sizes
    return (
        intersection_sizes * min_similarity.denominator
        >= union_sizes * min_similarity.numerator
    )
