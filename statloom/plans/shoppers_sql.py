"""DuckDB reference SQL for the shopper and customer feature queries."""

from statloom.plans.shoppers import ATTRIBUTES

# Select the mode of the non-null x values in {rows}, grouped by {keys}. Ties are broken by the smallest value.
MODES_TEMPLATE = """
SELECT {keys}, x FROM ({rows}) WHERE x IS NOT NULL GROUP BY {keys}, x
QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, x) = 1
"""

SHOPPER_STACKED_AGGREGATES = f"""
WITH baskets AS (
    SELECT user_id, count(*) AS n_lines, count(DISTINCT product_name) AS n_products,
           count(DISTINCT aisle_id) AS n_aisles, coalesce(sum(reordered), 0)::BIGINT AS n_reordered,
           day(min(order_time)) AS day, minute(min(order_time)) AS minute
    FROM order_products GROUP BY user_id, order_id
),
measures AS (
    SELECT *, x - avg(x) OVER (PARTITION BY user_id, measure) AS deviation
    FROM (UNPIVOT baskets ON COLUMNS(* EXCLUDE (user_id)) INTO NAME measure VALUE x)
),
modes(user_id, measure, mode_value) AS ({MODES_TEMPLATE.format(keys="user_id, measure", rows="FROM measures")})
SELECT user_id, measure, count(*) AS n_orders, sum(x)::BIGINT AS sum_value, avg(x) AS mean_value,
       min(x) AS min_value, max(x) AS max_value, median(x) AS median_value, stddev_samp(x) AS std_value,
       count(DISTINCT x) AS n_distinct, mode_value,
       CASE WHEN n_orders < 3 THEN NULL WHEN min_value = max_value THEN 0 ELSE round(
           avg(pow(deviation, 3)) / pow(var_pop(x), 1.5) * sqrt(n_orders * (n_orders - 1)) / (n_orders - 2), 9
       ) + 0.0 END AS skew_value
FROM measures JOIN modes USING (user_id, measure) GROUP BY user_id, measure, mode_value
"""

ENCODED_MODES_TEMPLATE = """
SELECT user_id, '{attribute}' AS attribute, {depth} AS depth, x::VARCHAR AS mode_value,
       if(x IS NULL, 11, least(dense_rank() OVER (ORDER BY users DESC, x), 11))::INT AS slot
FROM (
    SELECT *, count(x) OVER (PARTITION BY x) AS users
    FROM (SELECT DISTINCT user_id FROM order_products) LEFT JOIN ({modes}) USING (user_id)
)
"""

ONE_HOT_INDICES = " UNION ALL ".join(
    ENCODED_MODES_TEMPLATE.format(
        attribute=attribute,
        depth=depth,
        modes=MODES_TEMPLATE.format(keys="user_id", rows=source_sql),
    )
    for attribute in ATTRIBUTES
    for order_lines_sql in [f"SELECT *, {attribute} AS x FROM order_products"]
    for depth, source_sql in [
        (1, order_lines_sql),
        (2, MODES_TEMPLATE.format(keys="user_id, order_id", rows=order_lines_sql)),
    ]
)

SHOPPER_MODE_ENCODING = f"SELECT *, list_transform(range(1, 12), lambda i: (i = slot)::INT) AS one_hot FROM ({ONE_HOT_INDICES})"

CUSTOMER_LINKED_FEATURES = f"""
WITH per_order AS (
    SELECT o_custkey, o_totalprice, count(l_orderkey) AS lines, list(l_partkey) AS parts,
           sum(l_quantity) FILTER (isfinite(l_quantity)) AS quantity
    FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey GROUP BY o_orderkey, o_custkey, o_totalprice
),
days(c_custkey, usual_day) AS ({MODES_TEMPLATE.format(keys="o_custkey", rows="SELECT *, day(o_orderdate) AS x FROM orders")})
SELECT c_custkey, count(lines) AS n_orders, coalesce(sum(lines), 0)::BIGINT AS n_lines,
       len(list_distinct(flatten(list(parts)))) AS n_distinct_parts,
       avg(o_totalprice) FILTER (isfinite(o_totalprice)) AS mean_order_price, avg(lines) AS mean_lines,
       stddev_samp(lines) AS std_lines, max(quantity) AS max_order_quantity, max(usual_day)::INT AS mode_order_day
FROM customer LEFT JOIN per_order ON o_custkey = c_custkey LEFT JOIN days USING (c_custkey) GROUP BY c_custkey
"""
