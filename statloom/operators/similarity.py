"""Jaccard similarity joins on token sets.

1. Records with identical token sets are deduplicated into one *group*, so each set is compared once.
2. Each group emits join keys for its rarest tokens only. Two similar sets must share one of these
   (prefix and position filters: Bayardo et al. 2007, Xiao et al. 2008).
3. A prefix token that is still frequent is paired with each later token in its hash class to form more
   selective keys. Larger sets have more classes, so the key count is linear in set size. Remaining hot
   keys are salted.
4. Groups that share a key and pass the bitmap filter (Sandes et al. 2020) are verified against their
   full token sets. None of these steps introduces false negatives.

Groups are expanded to record pairs only on request; counts and clusters are computed at group level.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from statloom.functions.numeric import seeded_hash
from statloom.functions.text import jaccard
from statloom.operators.skew import broadcast_if_small, find_hot_keys, salted_join
from statloom.scratch import materialize, materialize_with_metrics

# A record's join side: LEFT pairs with RIGHT, and BOTH pairs with BOTH (a self-join).
LEFT, BOTH, RIGHT = -1, 0, 1

CROWDED_TOKEN = 64
ROWS_PER_KEY = 1000
TOKENS_PER_CLASS = 8
BITMAP_WORDS = 2
# The fraction and minimum number of tokens kept when the approximate join truncates a prefix.
APPROXIMATE_SHARE, APPROXIMATE_TOKENS = 0.5, 2
SAMPLED_PAIRS = 200_000
# Tolerance applied to bounds so that floating-point error never drops a matching pair.
SLACK = 1e-9

# SQL expressions for each type of join key, over a set's ``ordered`` tokens, ``length`` and ``prefix``.
RARE_KEYS = """
    transform(prefix, (first, at) -> if(first.crowded, NULL, struct(first.hash AS key, length - at AS reach)))
"""
# By the pigeonhole principle, two of the first ``classes + 1`` common tokens share a hash class. The larger
# set in a pair may have up to ``most_classes`` classes, which subdivide those of the smaller set.
PAIR_KEYS = """
    flatten(transform(prefix, (first, at) -> transform(
        slice(ordered, at + 2, if(first.crowded, size(prefix) - at + most_classes - 1, 0)),
        (second, gap) -> if(
            pmod(first.hash ^ second.hash, classes) = 0,
            struct(xxhash64(first.hash, second.hash) AS key, length - at - gap + most_classes - 1 AS reach),
            NULL
        )
    )))
"""
# Single-token keys for sets small enough to match on one common token, which may share no token pair.
ONLY_TOKEN_KEYS = """
    transform(prefix, first -> if(first.crowded, struct(xxhash64(first.hash) AS key, 1 AS reach), NULL))
"""
# Each token flips one bit, so the Hamming distance of two bitmaps is a lower bound on the differing tokens.
BITMAP_WORD = f"bit_xor(if(pmod(hash >> 32, {BITMAP_WORDS}) = {{0}}, shiftleft(1L, int(hash >>> 58)), 0L))"
BITMAP = [f"bits_{word}" for word in range(BITMAP_WORDS)]


def token_set_digest() -> Column:
    """Return a 128-bit digest of a row's ``side`` and sorted ``tokens``."""
    return substring(unhex(sha2(to_json(struct("side", "tokens")), 256)), 1, 16)


def group_by_token_set(records: DataFrame) -> DataFrame:
    """Deduplicate non-empty token sets per side, returning ``group, side, tokens, copies``."""
    set_counts = (
        records.filter(size("tokens") > 0)
        .groupBy("side", "tokens")
        .agg(F.count("*").alias("copies"))
    )
    return set_counts.select(token_set_digest().alias("group"), "*")


def token_frequencies(groups: DataFrame) -> DataFrame:
    """Count the groups containing each ``token``, as ``frequency``."""
    return (
        groups.select(explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("frequency"))
    )


def build_join_keys(
    groups: DataFrame, vocabulary: DataFrame, threshold: float, exact: bool = True
) -> DataFrame:
    """Build the join keys for candidate generation: ``key, reach, group, side, size, length`` and a bitmap.

    ``vocabulary`` maps each ``token`` to a ``rank`` (rarest first) and a ``frequency``. It may omit
    tokens unique to one group; ``length`` counts only in-vocabulary tokens. ``reach`` is an upper bound
    on the overlap of two sets when the key represents their first common tokens.
    """
    return join_keys_from_ranked_tokens(
        explode_group_tokens(groups).join(vocabulary, "token"), threshold, exact
    )


def explode_group_tokens(groups: DataFrame) -> DataFrame:
    """Explode each group into one row per token: ``group, side, size, token``."""
    return groups.select(
        "group", "side", size("tokens").alias("size"), explode("tokens").alias("token")
    )


def join_keys_from_ranked_tokens(
    tokens: DataFrame, threshold: float, exact: bool = True
) -> DataFrame:
    """Build join keys from :func:`explode_group_tokens` rows that already have ``rank`` and ``frequency``.

    See :func:`build_join_keys` for the output columns.
    """
    # Repartition before aggregating: token rows are narrower to shuffle than partial lists and bitmaps.
    sorted_tokens = (
        tokens.withColumns(
            {"crowded": col("frequency") > CROWDED_TOKEN, "hash": xxhash64("token")}
        )
        .select("group", "side", "size", "crowded", "rank", "hash")
        .repartition("group")
        .groupBy("group", "side", "size")
        .agg(
            sort_array(collect_list(struct("crowded", "rank", "hash"))).alias(
                "ordered"
            ),
            *[expr(BITMAP_WORD.format(i)).alias(word) for i, word in enumerate(BITMAP)],
        )
    )
    min_overlap = f"int(ceil(size * {threshold}D - {SLACK}D))"
    prefixes = sorted_tokens.selectExpr(
        "*",
        "size(ordered) AS length",
        f"{min_overlap} AS needed",
        f"{_class_count_sql('needed')} AS classes",
        f"{_class_count_sql('size')} AS most_classes",
        "slice(ordered, 1, greatest(length - needed + 1, 0)) AS prefix",
    )
    if not exact:
        rarest = f"slice(prefix, 1, int(greatest(ceil(size(prefix) * {APPROXIMATE_SHARE}), {APPROXIMATE_TOKENS})))"
        prefixes = prefixes.withColumn(
            "prefix",
            expr(f"if(array_contains({rarest}.crowded, true), prefix, {rarest})"),
        )
    keys = f"{RARE_KEYS} || {PAIR_KEYS} || if(needed = 1, {ONLY_TOKEN_KEYS}, array())"
    return prefixes.selectExpr(
        f"inline({keys})", "group", "side", "size", "length", *BITMAP
    ).filter("key IS NOT NULL")


def filter_prefix_keys(keys: DataFrame, threshold: float) -> DataFrame:
    """Keep only the keys needed to match a set against sets of equal or larger size."""
    return keys.filter(
        col("reach") >= col("size") * (2 * threshold / (1 + threshold)) - SLACK
    )


def find_candidate_links(
    prefix_keys: DataFrame,
    keys: DataFrame,
    threshold: float,
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Return candidate pairs ``group1, group2`` that share a join key. The result may contain duplicates.

    The smaller set of each pair comes from ``prefix_keys``; ``hot_keys`` lists which of those keys need salting.
    """
    fields = struct("size", "group", "side", "reach", "length", *BITMAP)
    small, large = col("small"), col("large")
    joined = salted_join(
        prefix_keys.select("key", fields.alias("small")),
        keys.select("key", fields.alias("large")),
        "key",
        hot_keys,
        small["group"],
    )
    min_overlap = (small["size"] + large["size"]) * (
        threshold / (1 + threshold)
    ) - SLACK
    hamming_distance = sum(
        bit_count(small[word].bitwiseXOR(large[word])) for word in BITMAP
    )
    max_overlap = least(
        small["reach"],
        large["reach"],
        (small["length"] + large["length"] - hamming_distance) / 2,
    )
    is_smaller = struct(small["size"], small["group"]) < struct(
        large["size"], large["group"]
    )
    needs_swap = small["side"] == RIGHT
    return joined.filter(
        (small["side"] == -large["side"]) & (max_overlap >= min_overlap) & is_smaller
    ).select(
        when(needs_swap, large["group"]).otherwise(small["group"]).alias("group1"),
        when(needs_swap, small["group"]).otherwise(large["group"]).alias("group2"),
    )


def verify_candidate_links(
    candidates: DataFrame, groups: DataFrame, threshold: float, id_col: str = "group"
) -> DataFrame:
    """Return the candidates that meet the Jaccard threshold: ``group1, group2, jaccard, n_pairs``.

    ``id_col`` is the column of ``groups`` that the candidates reference.
    """
    links = candidates.distinct()
    for suffix in ("1", "2"):
        suffixed_cols = [
            col(name).alias(name + suffix) for name in ("group", "tokens", "copies")
        ]
        group_lookup = groups.select(col(id_col).alias("name"), *suffixed_cols)
        links = (
            links.withColumnRenamed(f"group{suffix}", "name")
            .join(group_lookup, "name")
            .drop("name")
        )
    similarity = jaccard("tokens1", "tokens2").alias("jaccard")
    n_pairs = (col("copies1") * col("copies2")).alias("n_pairs")
    return links.select("group1", "group2", similarity, n_pairs).filter(
        col("jaccard") >= threshold
    )


def expand_to_record_pairs(
    links: DataFrame, members: DataFrame, hot_keys: DataFrame | None
) -> DataFrame:
    """Expand group links into record pairs ``first, second, jaccard``, with each record as a struct."""
    record = struct(*[name for name in members.columns if name != "group"])
    pairs = links
    for key, name in (("group1", "first"), ("group2", "second")):
        pairs = salted_join(
            members.select(col("group").alias(key), record.alias(name)),
            pairs,
            key,
            hot_keys,
            f"{name}.id",
        )
    first, second = col("first"), col("second")
    is_ordered = (first["side"] == LEFT) | (first["id"] < second["id"])
    return pairs.filter(is_ordered | (col("group1") != col("group2"))).select(
        when(is_ordered, first).otherwise(second).alias("first"),
        when(is_ordered, second).otherwise(first).alias("second"),
        "jaccard",
    )


@dataclass(frozen=True)
class SimilarityJoinResult:
    """The result of :func:`similarity_join`.

    ``members`` holds the records with non-empty token sets and their ``group``. ``links`` holds the
    similar group pairs, each representing ``n_pairs`` record pairs.
    """

    members: DataFrame
    links: DataFrame
    large_groups: DataFrame | None

    def pairs(self) -> DataFrame:
        """Return one row per similar pair: ``id1, id2, jaccard``, and the records as ``first`` and ``second``.

        ``first`` is the LEFT record or, in a self-join, the record with the smaller id.
        """
        pairs = expand_to_record_pairs(self.links, self.members, self.large_groups)
        return pairs.selectExpr(
            "first.id AS id1", "second.id AS id2", "jaccard", "first", "second"
        )

    def count(self) -> int:
        """Count the similar record pairs without expanding them."""
        return self.links.agg(zeroifnull(F.sum("n_pairs"))).first()[0]


def similarity_join(
    records: DataFrame, threshold: float, exact: bool = True
) -> SimilarityJoinResult:
    """Find the pairs of records whose Jaccard similarity is at least ``threshold``.

    ``records`` must have ``id``, ``side`` and sorted distinct ``tokens``, and is read twice. If ``exact``
    is false, a record with several rare tokens is joined on only the rarer half of its keys. Matches
    that lack all of those tokens are missed, so recall depends on the data. Pairs with identical token
    sets are always found.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    # Tokens, keys and candidates reference groups by a numeric surrogate key, which is smaller than the digest.
    groups_with_id = group_by_token_set(records).withColumn(
        "number", monotonically_increasing_id()
    )
    groups, metrics = materialize_with_metrics(
        groups_with_id, most_copies=zeroifnull(F.max("copies"))
    )
    vocabulary = materialize(token_frequencies(groups).filter(col("frequency") > 1))
    rekeyed = groups.withColumn("group", col("number"))
    keys = materialize(
        build_join_keys(
            rekeyed, vocabulary.withColumn("rank", col("frequency")), threshold, exact
        )
    )
    prefix_keys = filter_prefix_keys(keys, threshold)
    candidates = find_candidate_links(
        prefix_keys, keys, threshold, find_hot_keys(prefix_keys, "key", ROWS_PER_KEY)
    )
    self_links = groups.filter((col("side") == BOTH) & (col("copies") > 1)).selectExpr(
        "group AS group1",
        "group AS group2",
        "1D AS jaccard",
        "copies * (copies - 1) div 2 AS n_pairs",
    )
    members = records.filter(size("tokens") > 0).withColumn("group", token_set_digest())
    large_groups = (
        find_hot_keys(members, "group", ROWS_PER_KEY)
        if metrics["most_copies"] > ROWS_PER_KEY
        else None
    )
    return SimilarityJoinResult(
        members,
        verify_candidate_links(candidates, groups, threshold, "number").unionByName(
            self_links
        ),
        large_groups,
    )


def count_all_pairs(records: DataFrame) -> int:
    """Count the pairs that a brute-force join of ``records`` would compare."""
    return int(records.agg(_pair_count_expr()).first()[0])


def estimate_overlapping_pairs(
    records: DataFrame, sample_size: int = SAMPLED_PAIRS, seed: int = 0
) -> int:
    """Estimate the number of pairs sharing a token, to within about 1%. Small counts are exact.

    Enumerating these pairs is quadratic. Instead, each token's records are hashed into enough buckets
    to produce about ``sample_size`` collisions in total. A pair can collide once per shared token, so each
    collision is weighted by the inverse of its shared token count (the Karp-Luby union size estimator).
    """
    postings = records.select("id", "side", explode("tokens").alias("token"))
    pairs_per_token = postings.groupBy("token").agg(_pair_count_expr().alias("pairs"))
    n_buckets = (
        int(pairs_per_token.agg(zeroifnull(F.sum("pairs"))).first()[0]) // sample_size
        + 1
    )
    postings = postings.withColumn(
        "bucket", pmod(seeded_hash(seed, "token", "side", "id"), lit(n_buckets))
    )
    # Few buckets contain a pair. Find them by hash first, so that only their ids and tokens are shuffled.
    postings = postings.withColumn("cell", xxhash64("token", "bucket"))
    pair_buckets = (
        postings.groupBy("cell")
        .agg(_pair_count_expr().alias("pairs"))
        .filter("pairs > 0")
        .select("cell")
    )
    postings = materialize(
        postings.join(broadcast_if_small(pair_buckets), "cell", "left_semi").drop(
            "cell"
        )
    )
    left = postings.filter(col("side") != RIGHT).toDF("id1", "side1", "token", "bucket")
    right = postings.filter(col("side") != LEFT).toDF("id2", "side2", "token", "bucket")
    collisions = left.join(right.hint("merge"), ["token", "bucket"]).filter(
        f"side1 = {LEFT} OR id1 < id2"
    )
    ids = broadcast_if_small(postings.select("id").distinct())
    sampled_records = materialize(
        records.select("id", "side", "tokens").join(ids, "id", "left_semi")
    )
    for suffix in ("1", "2"):
        token_lookup = sampled_records.toDF(
            f"id{suffix}", f"side{suffix}", f"tokens{suffix}"
        )
        collisions = collisions.join(token_lookup, [f"id{suffix}", f"side{suffix}"])
    total_weight = collisions.agg(
        F.sum(1 / size(array_intersect("tokens1", "tokens2")))
    ).first()[0]
    return round((total_weight or 0) * n_buckets)


def _class_count_sql(overlap: str) -> str:
    """Return SQL for the number of hash classes to use for an overlap, always a power of two."""
    return f"shiftleft(1, length(bin({overlap} div {TOKENS_PER_CLASS})) - 1)"


def _pair_count_expr() -> Column:
    left, both, right = (
        count_if(col("side") == side).cast("decimal(15, 0)")
        for side in (LEFT, BOTH, RIGHT)
    )
    return left * right + both * (both - 1) / 2
