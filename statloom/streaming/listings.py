"""Incrementally match incoming listings against all listings received from the other shop.

This is the batch similarity join with its intermediate tables persisted, so each micro-batch derives
join keys for its own listings only and never re-evaluates old pairs. All keys must use the same token
ordering. Tokens are therefore ranked by the magnitude of their running count, and when a count grows
eightfold the stored listings with that token are re-keyed. Stale keys can only add a few candidates.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat, explode, lit, log, startswith, when
from pyspark.sql.streaming import DataStreamWriter

from statloom.operators.similarity import (
    BITMAP,
    CROWDED_TOKEN,
    ROWS_PER_KEY,
    find_candidate_links,
    token_set_digest,
    explode_group_tokens,
    filter_prefix_keys,
    join_keys_from_ranked_tokens,
    expand_to_record_pairs,
    token_frequencies,
    group_by_token_set,
    verify_candidate_links,
)
from statloom.operators.skew import LookupTable, find_hot_keys
from statloom.plans.listings import THRESHOLD, to_shop_records
from statloom.scratch import materialize, materialize_with_count, scratch_scope
from statloom.streaming.job import StreamJob
from statloom.streaming.upsert import UpsertTable

TABLES = {
    "members": "id string, side int, tokens array<string>, group binary",
    "groups": "group binary, side int, tokens array<string>, copies bigint",
    "vocabulary": "token string, frequency bigint",
    "keys": "key bigint, reach int, group binary, side int, size int, length int, "
    + "".join(f"{word} bigint, " for word in BITMAP)
    + "batch_id bigint",
    "matches": "id1 string, id2 string, jaccard double",
}


class ListingMatches(StreamJob):
    """Streaming job that finds similar listings across the two shops and stores each pair once."""

    input_schema = "listing_id string, shop string, title string, manufacturer string"

    def __init__(
        self, spark: SparkSession, location: str, threshold: float = THRESHOLD
    ) -> None:
        super().__init__(spark, location)
        self.threshold = threshold
        table_options = {
            "vocabulary": {"merge": _sum_token_frequencies},
            "keys": {"prune": _get_latest_keys},
        }
        self.tables = {
            name: UpsertTable(
                spark, f"{location}/{name}", schema, **table_options.get(name, {})
            )
            for name, schema in TABLES.items()
        }

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return to_shop_records(stream_df).writeStream.foreachBatch(self.absorb)

    def result(self) -> DataFrame:
        return self.tables["matches"].read()

    def absorb(self, records: DataFrame, batch_id: int) -> None:
        """Index a micro-batch of records and store its matches. Completed writes are skipped on replay."""
        # Duplicates are grouped within a batch. Across batches, they match like any other similar groups.
        group_id = concat(_group_id_prefix(batch_id), token_set_digest())
        members = self.tables["members"].upsert(
            records.withColumn("group", group_id), batch_id
        )
        groups = self.tables["groups"].upsert(
            group_by_token_set(members).withColumn("group", group_id), batch_id
        )
        with scratch_scope():
            self._index(groups, batch_id)
            self.tables["matches"].upsert(
                self._matches(self.candidates(batch_id)), batch_id
            )

    def candidates(self, batch_id: int) -> DataFrame:
        """Return candidate group pairs with at least one group from the latest batch."""
        stored_keys = self.tables["keys"].read()
        is_new = (col("batch_id") == batch_id) & startswith(
            "group", _group_id_prefix(batch_id)
        )
        new = stored_keys.filter(is_new)
        old, n_old = materialize_with_count(
            stored_keys.filter(~is_new).join(
                new.select("key").distinct(), "key", "left_semi"
            )
        )
        combined = new.unionByName(old)
        hot_keys = find_hot_keys(
            filter_prefix_keys(combined, self.threshold), "key", ROWS_PER_KEY
        )
        new_smaller_links, old_smaller_links = (
            find_candidate_links(
                filter_prefix_keys(smaller, self.threshold),
                larger,
                self.threshold,
                hot_keys,
            )
            for smaller, larger in ((new, combined), (old, new))
        )
        return (
            new_smaller_links.union(old_smaller_links) if n_old else new_smaller_links
        )

    def _matches(self, candidates: DataFrame) -> DataFrame:
        groups = self.tables["groups"].read()
        members = self.tables["members"].read().drop("tokens")
        hot_groups = groups.filter(col("copies") > ROWS_PER_KEY).select(
            "group", ceil(col("copies") / ROWS_PER_KEY)
        )
        links = verify_candidate_links(candidates, groups, self.threshold)
        pairs = expand_to_record_pairs(
            links, members, None if hot_groups.isEmpty() else hot_groups
        )
        return pairs.selectExpr("first.id AS id1", "second.id AS id2", "jaccard")

    def _index(self, groups: DataFrame, batch_id: int) -> None:
        """Update token counts, then store join keys for new groups and groups with a re-ranked token."""
        batch_counts = (
            self.tables["vocabulary"]
            .upsert(token_frequencies(groups), batch_id)
            .toDF("token", "arrived")
        )
        # Only frequent tokens have a nonzero rank, so there is no need to join against the full vocabulary.
        counts = (
            self.tables["vocabulary"].read().filter(col("frequency") > CROWDED_TOKEN)
        )
        frequent_tokens = LookupTable(
            counts.withColumn("rank", _rank(col("frequency"))), ["token"], "frequency"
        )
        prev_count = col("frequency") - col("arrived")
        reranked_tokens = frequent_tokens.join(batch_counts).filter(
            (prev_count > 0) & (_rank(prev_count) != col("rank"))
        )
        stored_groups = self.tables["groups"].read()
        postings = stored_groups.select("group", explode("tokens").alias("token"))
        affected = postings.join(materialize(reranked_tokens), "token", "left_semi")
        groups_to_index = stored_groups.join(
            affected.select("group").union(groups.select("group")), "group", "left_semi"
        )
        ranked = frequent_tokens.join(
            explode_group_tokens(groups_to_index), "left"
        ).fillna(0, ["frequency", "rank"])
        keys = join_keys_from_ranked_tokens(ranked, self.threshold).withColumn(
            "batch_id", lit(batch_id).cast("long")
        )
        self.tables["keys"].upsert(keys, batch_id)


def _group_id_prefix(batch_id: int) -> Column:
    return lit(batch_id.to_bytes(6, "big"))


def _rank(frequency: Column) -> Column:
    """Return 0 for frequencies up to ``CROWDED_TOKEN``, then one rank higher per eightfold increase."""
    return when(
        frequency > CROWDED_TOKEN, ceil(log(8.0, frequency / CROWDED_TOKEN))
    ).otherwise(0)


def _sum_token_frequencies(counts: DataFrame) -> DataFrame:
    return counts.groupBy("token").agg(F.sum("frequency").alias("frequency"))


def _get_latest_keys(keys: DataFrame) -> DataFrame:
    latest_batch_id = F.max("batch_id").over(Window.partitionBy("group"))
    return (
        keys.withColumn("newest", latest_batch_id)
        .filter("batch_id = newest")
        .drop("newest")
    )
