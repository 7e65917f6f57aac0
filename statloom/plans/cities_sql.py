"""DuckDB reference SQL for the city queries that do not require a model."""

from statloom.operators.binning_sql import HEXAGON_COUNTS
from statloom.plans.cities import FEATURES

BIRTH_PLACE_COUNTS = "SELECT city_id, if(isfinite(birth_place_count), birth_place_count, NULL) AS x FROM city_features"

CITY_WINSORIZE = f"""
SELECT city_id, cut, if(x > cut, cut, x) AS winsorized, (winsorized > 0.25)::INT AS flag
FROM ({BIRTH_PLACE_COUNTS}), (SELECT list(x ORDER BY x NULLS LAST)[count(x) - 35 * count(x) // 100] AS cut FROM ({BIRTH_PLACE_COUNTS}))
"""

CITY_QUANTILE_FLAG = f"""
WITH ordered AS (SELECT list(x ORDER BY x NULLS LAST) AS xs, 3 * (count(x) - 1) AS quarters FROM ({BIRTH_PLACE_COUNTS})),
around AS (SELECT xs[quarters // 4 + 1] AS low, xs[(quarters + 3) // 4 + 1] AS high, quarters FROM ordered)
SELECT city_id, low + (high - low) * (quarters % 4 / 4) AS cut, (x > cut)::INT AS flag FROM ({BIRTH_PLACE_COUNTS}), around
"""

CITY_FEATURE_HISTOGRAMS = """
WITH cells AS (
    FROM (UNPIVOT city_features ON COLUMNS(* EXCLUDE (city_id, city_name)) INTO NAME column_name VALUE x)
    WHERE isfinite(x)
),
frames AS (
    SELECT column_name, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS low, max(x) + margin AS high
    FROM cells GROUP BY column_name
)
SELECT column_name, bin_no::INT AS bin_no, low + bin_no * (high - low) / 20 AS bin_low,
       low + (bin_no + 1) * (high - low) / 20 AS bin_high,
       count(*) FILTER (least(floor((x - low) / (high - low) * 20), 19) = bin_no) AS n_values
FROM cells JOIN frames USING (column_name), range(20) bins(bin_no) GROUP BY ALL
"""

POPULATION_POINTS = "SELECT birth_place_count AS x, population AS y FROM city_features WHERE isfinite(x) AND isfinite(y)"

CITY_POPULATION_HEXBIN = f"""
SELECT hex_col, hex_row, centre_x AS centre_count, centre_y AS centre_population, n AS n_cities
FROM ({HEXAGON_COUNTS.format(points=POPULATION_POINTS)})
"""

CITY_MEAN_IMPUTE = f"""
WITH cells AS (SELECT city_id, unnest([{", ".join(FEATURES)}]) AS raw, unnest(range(10)) AS place FROM city_features),
filled AS (
    SELECT *, coalesce(x, avg(x) OVER alike, 0) AS value, min(x) OVER alike AS low, max(x) OVER alike AS high
    FROM (SELECT *, if(isfinite(raw), raw, NULL) AS x FROM cells)
    WINDOW alike AS (PARTITION BY place)
)
SELECT city_id, list(value ORDER BY place) AS imputed, (count(*) - count(x))::INT AS n_imputed,
       list(if(low < high, (value - low) / (high - low), 0) ORDER BY place) AS scaled
FROM filled GROUP BY city_id
"""
