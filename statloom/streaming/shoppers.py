"""Incremental per-user purchase features, with update cost proportional to batch size rather than history.

Distinct counts and the most frequent product depend on a user's full history, but a single state entry
per user would grow without bound. The state instead holds one small counter per user, per (user, order)
and per (user, product). Each batch updates only some of them and merges the changes into the stored row.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter

from statloom.streaming.job import StreamJob
from statloom.streaming.upsert import UpsertTable

STORED_SCHEMA = """
    user_id bigint, n_orders bigint, n_products bigint,
    totals struct<n_lines: bigint, reorder_rate: double, last_order_time: timestamp_ntz>,
    favourite struct<minus_lines: bigint, product_name: string>
"""


class ShopperFeatures(StreamJob):
    """Maintain each user's line, order and product counts, reorder rate, top product and last order time."""

    input_schema = """
        order_product_id bigint, order_id bigint, user_id bigint, reordered int,
        product_name string, aisle_id int, department string, order_time timestamp_ntz
    """

    @cached_property
    def table(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.location}/table", STORED_SCHEMA, _merge_user_state
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # The timestamp is fixed per batch, even on replay. A counter is new if it has only one batch timestamp.
        counters = (
            stream_df.withColumn("batch_time", current_timestamp())
            .groupingSets(
                [["user_id"], ["user_id", "order_id"], ["user_id", "product_name"]],
                "user_id",
                "order_id",
                "product_name",
            )
            .agg(
                expr(
                    "grouping(order_id) = 1 AND grouping(product_name) = 1 AS is_total"
                ),
                expr("min(batch_time) = max(batch_time) AS is_new"),
                count("*").alias("n_lines"),
                avg("reordered").alias("reorder_rate"),
                F.max("order_time").alias("last_order_time"),
            )
        )
        updates = counters.selectExpr(
            "user_id",
            "bigint(is_new AND order_id IS NOT NULL) AS n_orders",
            "bigint(is_new AND product_name IS NOT NULL) AS n_products",
            "if(is_total, struct(n_lines, reorder_rate, last_order_time), NULL) AS totals",
            "if(product_name IS NULL, NULL, struct(-n_lines AS minus_lines, product_name)) AS favourite",
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.upsert(_merge_user_state(batch_df), batch_id)

        return updates.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            "user_id",
            "totals.n_lines",
            "n_orders",
            "n_products",
            "totals.n_lines / n_orders AS mean_order_lines",
            "totals.reorder_rate",
            "favourite.product_name AS top_product",
            "totals.last_order_time",
        )


def _merge_user_state(rows: DataFrame) -> DataFrame:
    """Sum new orders and products per user. Line counts are monotonic, so keep the highest as the latest."""
    return rows.groupBy("user_id").agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum("n_products").alias("n_products"),
        F.max("totals").alias("totals"),
        F.min("favourite").alias("favourite"),
    )
