"""Reference DuckDB SQL for each streaming job's result after it has processed the full input table."""

from statloom.plans.experiment_sql import PARSED_LINES
from statloom.plans.listings_sql import LISTING_SIMILARITY_JOIN
from statloom.plans.shoppers_sql import MODES_TEMPLATE
from statloom.plans.weather_sql import PERIOD_MEANS

DAILY_SEARCH_MEANS = f"""
SELECT logged_at::DATE AS log_date, count(*) FILTER (search_ui = 'A') AS n_a, count(*) FILTER (search_ui = 'B') AS n_b,
       avg(search_count) FILTER (search_ui = 'A') AS mean_a, avg(search_count) FILTER (search_ui = 'B') AS mean_b,
       abs(mean_a - mean_b) AS difference
FROM ({PARSED_LINES}) WHERE status = 'ok' GROUP BY log_date
"""

PERIOD_CHANGES = PERIOD_MEANS

DAILY_MAXIMA = """
SELECT station, obs_date, tmax, received_at FROM tmax_readings
WHERE station IS NOT NULL AND obs_date IS NOT NULL AND isfinite(tmax)
QUALIFY row_number() OVER (PARTITION BY station, obs_date ORDER BY received_at DESC, tmax DESC) = 1
"""

SHOPPER_FEATURES = f"""
SELECT user_id, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders, count(DISTINCT product_name) AS n_products,
       n_lines / n_orders AS mean_order_lines, avg(reordered) AS reorder_rate, max(x) AS top_product,
       max(order_time) AS last_order_time
FROM order_products
LEFT JOIN ({MODES_TEMPLATE.format(keys="user_id", rows="SELECT user_id, product_name AS x FROM order_products")}) USING (user_id)
GROUP BY user_id
"""

LISTING_MATCHES = f"SELECT id1, id2, jaccard FROM ({LISTING_SIMILARITY_JOIN})"
