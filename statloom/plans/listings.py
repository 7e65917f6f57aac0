"""Entity resolution: match product listings across two shops, or find duplicates within one table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    lower,
    size,
    struct,
    when,
    zeroifnull,
)

from statloom.functions.numeric import binarize, finite_or_null
from statloom.functions.text import edit_similarity, jaccard, tokens
from statloom.models.active_learning import PAIR_KEYS, run_active_learning
from statloom.operators.graph.components import label_components
from statloom.operators.metrics import precision_recall
from statloom.operators.ranking import add_row_numbers
from statloom.operators.similarity import (
    BOTH,
    LEFT,
    RIGHT,
    count_all_pairs,
    estimate_overlapping_pairs,
    similarity_join,
)
from statloom.operators.skew import lookup_join
from statloom.reporting import log_metrics
from statloom.scratch import materialize, materialize_with_metrics
from statloom.session import run_concurrently, ensure_parallelism
from statloom.sources.delimited import read_delimited
from statloom.sources.outputs import publish_csv
from statloom.sources.tables import read_table, small_table

THRESHOLD = 0.5
SWEPT_THRESHOLDS = [0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]
COMPARED_COLUMNS = ("title", "manufacturer")
SIMILARITIES = [
    "jaccard",
    "title_jaccard",
    "manufacturer_jaccard",
    "title_edit",
    "same_price",
]
# Value imputed for null similarity features before classification.
UNKNOWN_SIMILARITY = 0.5


def to_token_records(
    table: DataFrame, id_column: str, columns: Sequence[str], side: Column | int
) -> DataFrame:
    """Tokenize each row into the ``id, side, tokens`` schema expected by the similarity join."""
    return table.select(
        col(id_column).alias("id"),
        lit(side).alias("side"),
        tokens(*columns).alias("tokens"),
    )


def labelled_pairs(listings: DataFrame) -> DataFrame:
    """Explode ``same_as`` into ``id1, id2`` pairs in both directions, without checking that the ids exist."""
    exploded = listings.select("listing_id", explode("same_as").alias("other"))
    return exploded.selectExpr(
        "inline(array(struct(listing_id AS id1, other AS id2), struct(other AS id1, listing_id AS id2)))"
    )


def true_pairs(labels: DataFrame, records: DataFrame) -> DataFrame:
    """Return the distinct ground-truth pairs that a join of ``records`` could find, with their ``jaccard``."""
    left = records.filter(col("side") != RIGHT).toDF("id1", "side1", "tokens1")
    right = records.filter(col("side") != LEFT).toDF("id2", "side2", "tokens2")
    pairs = labels.distinct().join(left, "id1").join(right, "id2")
    is_canonical = (col("side1") == LEFT) | (col("id1") < col("id2"))
    return pairs.filter(is_canonical).select(
        *PAIR_KEYS, jaccard("tokens1", "tokens2").alias("jaccard")
    )


def evaluate_matches(
    records: DataFrame, labels: DataFrame, threshold: float, output: str | None = None
) -> DataFrame:
    """Compute the similarity join's precision, recall and F-measure.

    Individual pairs are only generated when they are written to ``output``.
    """
    spark, records = records.sparkSession, materialize(records)

    def count_similar_pairs() -> int:
        join = similarity_join(records, threshold)
        return (
            publish_csv(join.pairs().select(*PAIR_KEYS, "jaccard"), output).count()
            if output
            else join.count()
        )

    truth_counts = true_pairs(labels, records).agg(
        count("*"), count_if(col("jaccard") >= threshold)
    )
    n_possible, n_similar, (n_true, n_correct) = run_concurrently(
        spark,
        [lambda: count_all_pairs(records), count_similar_pairs, truth_counts.first],
    )
    schema = "all_pairs long, similar_pairs long, true_pairs long, correct_pairs long"
    counts = small_table(spark, [(n_possible, n_similar, n_true, n_correct)], schema)
    return counts.select(
        "*", *precision_recall("similar_pairs", "true_pairs", "correct_pairs")
    )


def pair_features(
    listings: DataFrame, records: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute per-field similarity features and the match label for each pair of similar listings."""
    pairs = similarity_join(records, threshold).pairs().select(*PAIR_KEYS, "jaccard")
    token_cols = [tokens(name).alias(f"{name}_tokens") for name in COMPARED_COLUMNS]
    fields = struct(
        lower("title").alias("title"),
        finite_or_null("price").alias("price"),
        *token_cols,
    )
    for key, name in zip(PAIR_KEYS, ("first", "second")):
        pairs = pairs.join(
            listings.select(col("listing_id").alias(key), fields.alias(name)), key
        )
    labels = (
        labelled_pairs(listings)
        .filter("id1 < id2")
        .distinct()
        .withColumn("is_match", lit(1))
    )
    jaccard_cols = [
        jaccard(f"first.{c}_tokens", f"second.{c}_tokens").alias(f"{c}_jaccard")
        for c in COMPARED_COLUMNS
    ]
    return pairs.join(labels, PAIR_KEYS, "left").select(
        *PAIR_KEYS,
        "jaccard",
        *jaccard_cols,
        edit_similarity("first.title", "second.title").alias("title_edit"),
        (col("first.price") == col("second.price")).alias("same_price"),
        zeroifnull("is_match").alias("is_match"),
    )


def cluster_entities(records: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Cluster records into the connected components of the similarity graph.

    Returns ``id, entity_id, entity_size``, where ``entity_id`` is the smallest id in the component.
    Records with identical token sets share a vertex, so exact duplicates add no edges.
    """
    join = similarity_join(records, threshold)
    edges = join.links.filter("group1 != group2").selectExpr(
        "group1 AS low_id", "group2 AS high_id"
    )
    components = label_components(edges).withColumnRenamed("vertex", "group")
    members = join.members.join(components, "group", "left").selectExpr(
        "id", "coalesce(label, group) AS label"
    )
    entities = members.groupBy("label").agg(
        F.min("id").alias("entity_id"), count("*").alias("entity_size")
    )
    without_tokens = records.filter(size("tokens") == 0).selectExpr(
        "id", "id AS entity_id", "1L AS entity_size"
    )
    return (
        lookup_join(members, entities, ["label"], "entity_size")
        .drop("label")
        .unionByName(without_tokens)
    )


def match_catalogues(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    truth_path: str,
    left_columns: Sequence[str] = COMPARED_COLUMNS,
    right_columns: Sequence[str] = COMPARED_COLUMNS,
    threshold: float = THRESHOLD,
    id_column: str = "listing_id",
    output: str | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Match two CSV catalogues on the given columns and evaluate the matches against the ground truth.

    All files must have a header. The ground-truth file has two columns: the left catalogue id
    followed by the right catalogue id.
    """
    read_csv = partial(read_delimited, spark, line_breaks=line_breaks)
    left = to_token_records(read_csv(left_path, None), id_column, left_columns, LEFT)
    right = to_token_records(
        read_csv(right_path, None), id_column, right_columns, RIGHT
    )
    labels = read_csv(truth_path, "id1 string, id2 string", by_name=False)
    return evaluate_matches(left.unionByName(right), labels, threshold, output)


def listing_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cross-shop listing pairs whose tokens have a Jaccard similarity of at least 0.5."""
    pairs = similarity_join(
        _load_cross_shop_records(spark, data_dir), THRESHOLD
    ).pairs()
    return pairs.selectExpr(
        *PAIR_KEYS, "first.tokens AS tokens1", "second.tokens AS tokens2", "jaccard"
    )


def listing_similarity_join_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an approximate cross-shop similarity join, which may miss a few pairs.

    Listings with rare tokens are joined only on those tokens, avoiding expensive high-frequency join keys.
    """
    return (
        similarity_join(
            _load_cross_shop_records(spark, data_dir), THRESHOLD, exact=False
        )
        .pairs()
        .select(*PAIR_KEYS, "jaccard")
    )


def listing_match_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label cross-shop pairs as 'wrong' (false positive), 'missed' (false negative) or 'correct' (true positive)."""
    records = _load_cross_shop_records(spark, data_dir)
    truth = true_pairs(labelled_pairs(read_table(spark, data_dir, "listings")), records)
    predicted = (
        similarity_join(records, THRESHOLD).pairs().select(*PAIR_KEYS, "jaccard")
    )
    combined = truth.withColumn("is_true", lit(True)).unionByName(
        predicted.withColumn("is_true", lit(False))
    )
    outcome = (
        when(~F.max("is_true"), "wrong")
        .when(F.max("jaccard") >= THRESHOLD, "correct")
        .otherwise("missed")
    )
    return combined.groupBy(PAIR_KEYS).agg(
        F.max("jaccard").alias("jaccard"), outcome.alias("outcome")
    )


def listing_pair_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the possible, candidate and similar pairs for the cross-shop join and the self-join.

    Candidates are pairs that share a token; their count is an estimate.
    """

    def count_pairs(join_kind: str, records: DataFrame) -> tuple:
        count_jobs = [
            lambda: count_all_pairs(records),
            lambda: estimate_overlapping_pairs(records),
            lambda: similarity_join(records, THRESHOLD).count(),
        ]
        n_possible, n_candidates, n_similar = run_concurrently(spark, count_jobs)
        return (
            join_kind,
            n_possible,
            min(max(n_candidates, n_similar), n_possible),
            n_similar,
        )

    rows = run_concurrently(
        spark,
        [
            lambda: count_pairs("cross", _load_cross_shop_records(spark, data_dir)),
            lambda: count_pairs("self", _load_self_join_records(spark, data_dir)),
        ],
    )
    return small_table(
        spark,
        rows,
        "join_kind string, all_pairs long, candidate_pairs long, similar_pairs long",
    )


def listing_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the cross-shop join at thresholds from 0.4 to 1, for threshold tuning.

    A single join at the lowest threshold is reused for all thresholds, without expanding it into listing pairs.
    """
    records = _load_cross_shop_records(spark, data_dir)
    truth = true_pairs(labelled_pairs(read_table(spark, data_dir, "listings")), records)
    counts = (
        similarity_join(records, min(SWEPT_THRESHOLDS))
        .links.selectExpr("jaccard", "n_pairs AS n_similar", "0 AS n_true")
        .union(truth.selectExpr("jaccard", "0", "1"))
        .union(
            small_table(
                spark, [(None, 0, 0)], "jaccard double, n_similar long, n_true int"
            )
        )
        .withColumn("threshold", explode(lit(SWEPT_THRESHOLDS)))
        .groupBy("threshold")
        .agg(
            expr("sum(if(jaccard >= threshold, n_similar, 0)) AS similar_pairs"),
            expr("sum(n_true) AS true_pairs"),
            expr("sum(if(jaccard >= threshold, n_true, 0)) AS correct_pairs"),
        )
    )
    return counts.select(
        "*", *precision_recall("similar_pairs", "true_pairs", "correct_pairs")
    )


def listing_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate pairs across all listings, ranked by descending similarity."""
    pairs = materialize(
        similarity_join(_load_self_join_records(spark, data_dir), THRESHOLD)
        .pairs()
        .select(*PAIR_KEYS, "jaccard")
    )
    return add_row_numbers(pairs, [desc("jaccard"), *PAIR_KEYS], "place", start=1)[0]


def listing_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build classifier training data: similarity features and a label for each likely duplicate pair."""
    return pair_features(
        read_table(spark, data_dir, "listings"),
        _load_self_join_records(spark, data_dir),
    )


def listing_active_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify likely duplicates using 15 labels chosen by uncertainty sampling, and log evaluation metrics."""
    listings = read_table(spark, data_dir, "listings")
    records = _load_self_join_records(spark, data_dir)
    features = array(
        *[
            coalesce(col(name).cast("double"), lit(UNKNOWN_SIMILARITY))
            for name in SIMILARITIES
        ]
    )

    def classify_pairs() -> tuple[DataFrame, dict]:
        pool = pair_features(listings, records).select(
            *PAIR_KEYS, "jaccard", features.alias("features"), "is_match"
        )
        predictions = run_active_learning(
            materialize(pool), ask=lambda pair: pair["is_match"]
        )
        return materialize_with_metrics(
            predictions.withColumn("predicted", binarize("probability", 0.5)).drop(
                "features"
            ),
            found=expr("count_if(predicted = 1)"),
            correct=expr("count_if(predicted = 1 AND is_match = 1)"),
        )

    (predictions, metrics), n_true = run_concurrently(
        spark, [classify_pairs, true_pairs(labelled_pairs(listings), records).count]
    )
    counts = small_table(
        spark,
        [(metrics["found"], n_true, metrics["correct"])],
        "found long, labelled long, correct long",
    )
    log_metrics(
        "active learning",
        **counts.select(precision_recall("found", "labelled", "correct"))
        .first()
        .asDict(),
    )
    return predictions.drop("is_match")


def listing_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all listings into entities using the connected components of the similarity graph."""
    return cluster_entities(_load_self_join_records(spark, data_dir)).withColumnRenamed(
        "id", "listing_id"
    )


def to_shop_records(listings: DataFrame) -> DataFrame:
    """Convert batch or streaming listings to token records, with shop 'a' on the left and shop 'b' on the right."""
    side = when(col("shop") == "a", LEFT).otherwise(RIGHT)
    return to_token_records(
        listings.filter(col("shop").isin("a", "b")),
        "listing_id",
        COMPARED_COLUMNS,
        side,
    )


def _load_cross_shop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        to_shop_records(ensure_parallelism(read_table(spark, data_dir, "listings")))
    )


def _load_self_join_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        to_token_records(
            ensure_parallelism(read_table(spark, data_dir, "listings")),
            "listing_id",
            COMPARED_COLUMNS,
            BOTH,
        )
    )
