"""DuckDB SQL equivalents of the forest cover queries that do not require a model."""

from statloom.plans.cover import NUMERIC_FEATURES

COMPLETE_CELLS = """
UNPIVOT (FROM forest_cover WHERE COLUMNS(*) IS NOT NULL AND cover_type IN (0, 1))
ON COLUMNS(* EXCLUDE (cell_id, cover_type)) INTO NAME feature VALUE x
"""

COVER_SELECT_K_BEST = f"""
WITH binned AS (
    SELECT feature, cover_type,
           10 * (rank() OVER (PARTITION BY feature ORDER BY x) - 1) // count(*) OVER (PARTITION BY feature) AS bin
    FROM ({COMPLETE_CELLS})
),
shares AS (
    SELECT feature, bin, cover_type, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS joint
    FROM binned GROUP BY feature, bin, cover_type
),
terms AS (
    SELECT feature, joint * ln(
        joint / sum(joint) OVER (PARTITION BY feature, bin) / sum(joint) OVER (PARTITION BY feature, cover_type)
    ) AS term
    FROM shares
)
SELECT *, row_number() OVER (ORDER BY mutual_information DESC, feature)::INT AS place, place <= 10 AS is_selected
FROM (SELECT feature, round(sum(term), 10) + 0.0 AS mutual_information FROM terms GROUP BY feature)
"""

COVER_VARIANCE_SCORES = f"""
WITH cells AS (
    SELECT *, avg(x) OVER (PARTITION BY feature) AS overall, avg(x) OVER (PARTITION BY feature, cover_type) AS in_class
    FROM ({COMPLETE_CELLS})
),
sums AS (
    SELECT feature, count(*) AS n, min(x) AS lowest, avg(x) AS mean, sum(pow(x - in_class, 2)) AS residual,
           if(count(DISTINCT cover_type) = 2, sum(pow(in_class - overall, 2)), NULL) AS explained
    FROM cells GROUP BY feature
)
SELECT feature, explained * (n - 2) / nullif(residual, 0) AS f_score,
       if(lowest >= 0, explained / nullif(mean, 0), NULL) AS chi_square
FROM sums
"""

COVER_FEATURE_AUC = f"""
WITH cells AS (
    SELECT feature, x, cover_type, unnest([(cell_id % 3 + 3) % 3, -1]) AS fold
    FROM (UNPIVOT forest_cover ON {", ".join(NUMERIC_FEATURES)} INTO NAME feature VALUE x)
    WHERE cover_type IN (0, 1)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature, fold ORDER BY x)
              + (count(*) OVER (PARTITION BY feature, fold, x) - 1) / 2 AS mid_rank
    FROM cells
),
areas AS (
    SELECT feature, fold, count(*) FILTER (cover_type = 1) AS ones, count(*) - ones AS zeros,
           (sum(mid_rank * cover_type) - ones * (ones + 1) / 2) / nullif(ones * zeros, 0) AS area
    FROM ranked GROUP BY feature, fold
)
SELECT feature, coalesce(max(ones), 0) AS n_positive, coalesce(max(zeros), 0) AS n_negative,
       max(area) FILTER (fold = -1) AS auc, if(count(area) = 4, avg(area) FILTER (fold >= 0), NULL) AS mean_fold_auc
FROM (SELECT unnest({NUMERIC_FEATURES}) AS feature) LEFT JOIN areas USING (feature) GROUP BY feature
"""
