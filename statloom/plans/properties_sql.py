"""DuckDB reference SQL for the property queries."""

from statloom.operators.binning_sql import HEXAGON_COUNTS
from statloom.plans.properties import MEASURES, PRICES, REPORT_SCHEMA

PRICED_PROPERTIES = """
SELECT *, current_land_value + current_improvement_value AS current_price,
          previous_land_value + previous_improvement_value AS previous_price
FROM property_tax
"""

HOUSES = f"""
SELECT year_built, current_price FROM ({PRICED_PROPERTIES})
WHERE starts_with(property_postal_code, 'V6A') AND legal_type = 'LAND' AND year_built >= 1900
  AND current_price IS NOT NULL
"""

YEARLY_QUARTILES = f"""
SELECT year_built, count(*) AS n_houses, quantile_cont(current_price, 0.25) AS p25,
       quantile_cont(current_price, 0.5) AS p50, quantile_cont(current_price, 0.75) AS p75
FROM ({HOUSES}) GROUP BY ALL
"""

CORRELATION_TEMPLATE = """
SELECT count(*) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 6) + 0.0 END AS pearson,
       round(1 - 6 * sum(pow(x_rank - y_rank, 2)) / nullif(pow(count(*), 3) - count(*), 0), 6) + 0.0 AS spearman
FROM (
    SELECT x, y, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_rank,
                 rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS y_rank
    FROM (SELECT {x} AS x, {y} AS y FROM ({rows})) WHERE x IS NOT NULL AND y IS NOT NULL
)
"""

PROPERTY_DESCRIBE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM ({PRICED_PROPERTIES}))
    """ for name in PRICES + MEASURES)

PROPERTY_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, totals.*, top_value, coalesce(top_count, 0) AS top_count
    FROM (
        SELECT count(*) AS n_rows, n_rows - count({name}) AS n_null,
               floor(10000 * n_null / nullif(n_rows, 0) + 0.5) / 100 AS missing_pct,
               n_null > 0 AS has_null, count(DISTINCT {name}) AS n_distinct
        FROM property_tax
    ) totals
    LEFT JOIN (
        SELECT {name}::VARCHAR AS top_value, count(*) AS top_count FROM property_tax
        WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY top_count DESC, {name} LIMIT 1
    ) ON true
    """ for name, _ in map(str.split, REPORT_SCHEMA.split(",")))

PROPERTY_TOP_VALUES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, row_number() OVER (ORDER BY count(*) DESC, {name}) AS place,
           {name}::VARCHAR AS top_value, count(*) AS top_count,
           100 * count(*) / (SELECT count(*) FROM property_tax) AS share_pct
    FROM property_tax WHERE {name} IS NOT NULL GROUP BY {name} QUALIFY place <= 10
    """ for name, _ in map(str.split, REPORT_SCHEMA.split(",")))

PROPERTY_BUILT_PER_YEAR = """
SELECT year_built, count(*) AS n_properties, year_built BETWEEN 1990 AND 2018 AS in_chart,
       count(*) > 2000 AS is_busy
FROM property_tax WHERE year_built IS NOT NULL GROUP BY year_built
"""

PROPERTY_TOP_BUILD_YEARS = f"""
SELECT year_built, n_properties, row_number() OVER (ORDER BY n_properties DESC, year_built)::INT AS place
FROM ({PROPERTY_BUILT_PER_YEAR}) WHERE year_built BETWEEN 1900 AND 2018
QUALIFY place <= 20
"""

PROPERTY_YEAR_COUNT_HISTOGRAM = f"""
WITH years AS (SELECT n_properties AS n FROM ({PROPERTY_BUILT_PER_YEAR}) WHERE in_chart),
frame AS (
    SELECT min(n) - if(min(n) = max(n), 0.5, 0) AS low, greatest(max(n) - min(n), 1) AS width FROM years
)
SELECT bin_no::INT AS bin_no, low + bin_no * width / 20 AS bin_low, low + (bin_no + 1) * width / 20 AS bin_high,
       count(*) FILTER (
           20 * (n - low) >= bin_no * width AND (20 * (n - low) < (bin_no + 1) * width OR bin_no = 19)
       ) AS n_years
FROM years, frame, range(20) bins(bin_no) GROUP BY ALL
"""

PROPERTY_PRICE_HEXBIN = f"""
SELECT hex_col, hex_row, centre_x AS centre_year, centre_y / 1e6 AS centre_price, n AS n_houses
FROM ({HEXAGON_COUNTS.format(points=f"SELECT year_built AS x, current_price AS y FROM ({HOUSES})")})
"""

PROPERTY_PRICE_QUARTILES = f"""
SELECT year_built, n_houses, p25 / 1e6 AS p25, p50 / 1e6 AS p50, p75 / 1e6 AS p75 FROM ({YEARLY_QUARTILES})
"""

PROPERTY_YEAR_PRICE_CORRELATION = " UNION ALL ".join(f"""
    SELECT {quartile} AS quartile, n AS n_years, pearson, spearman
    FROM ({CORRELATION_TEMPLATE.format(x="year_built", y=f"p{quartile}", rows=YEARLY_QUARTILES)})
    """ for quartile in (25, 50, 75))

PROPERTY_ROW_CORRELATIONS = " UNION ALL ".join(
    f"SELECT '{x}' AS x_name, '{y}' AS y_name, * FROM ({CORRELATION_TEMPLATE.format(x=x, y=y, rows=PRICED_PROPERTIES)})"
    for x, y in [
        ("year_built", "current_price"),
        ("previous_price", "current_price"),
        ("current_land_value", "current_improvement_value"),
    ]
)

STRATA_PRICE_HISTOGRAMS = f"""
WITH prices AS (
    UNPIVOT (FROM ({PRICED_PROPERTIES}) WHERE legal_type = 'STRATA') ON {", ".join(PRICES)} INTO NAME column_name VALUE x
),
frames AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS low, greatest(max(x) - min(x), 1) AS width
    FROM prices GROUP BY column_name
)
SELECT column_name, bin_no::INT AS bin_no, (low + bin_no * width / 20) / 1e6 AS bin_low,
       (low + (bin_no + 1) * width / 20) / 1e6 AS bin_high,
       count(*) FILTER (least((20 * (x - low))::HUGEINT // width, 19) = bin_no) AS n_values
FROM prices JOIN frames USING (column_name), range(20) bins(bin_no) GROUP BY ALL
"""
