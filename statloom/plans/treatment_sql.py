"""DuckDB reference SQL for the treatment queries that do not require a fitted model."""

from statloom.plans.treatment import COVARIATES

TRAINEE_PREVIEW = """
SELECT unit_id, row_number() OVER (ORDER BY unit_id) - 1 AS row_no, row_no < 5 AS in_head, treat, re78
FROM job_training QUALIFY row_no < count(*) OVER () - 5
"""

MATCH_EXACT = f"""
WITH units AS (
    SELECT * REPLACE (if(isnan(re74), NULL, re74) AS re74, if(isnan(re75), NULL, re75) AS re75)
    FROM job_training WHERE isfinite(re78)
)
SELECT c.unit_id AS control_id, min(t.unit_id) AS treated_id, arg_min(t.re78 - c.re78, t.unit_id) AS effect
FROM (FROM units WHERE treat = 0) c
LEFT JOIN (FROM units WHERE treat = 1) t
  ON {" AND ".join(f"c.{name} IS NOT DISTINCT FROM t.{name}" for name in COVARIATES)}
GROUP BY c.unit_id
"""

MATCH_NEAREST = f"""
WITH units AS (FROM job_training WHERE isfinite(COLUMNS(*)::DOUBLE)),
nearest AS (
    SELECT c.unit_id, t.unit_id AS treated_id, t.re78 - c.re78 AS effect,
           sqrt({" + ".join(f"pow(c.{name}::DOUBLE - t.{name}, 2)" for name in COVARIATES)}) AS distance
    FROM (FROM units WHERE treat = 0) c
    JOIN (FROM units WHERE treat = 1) t ON t.re74 BETWEEN c.re74 - 1001 AND c.re74 + 1001
    WHERE distance <= 1000
    QUALIFY row_number() OVER (PARTITION BY c.unit_id ORDER BY distance, t.unit_id) = 1
)
SELECT unit_id AS control_id, treated_id, distance, effect
FROM units LEFT JOIN nearest USING (unit_id) WHERE treat = 0
"""

MATCH_NEAREST_BALANCE = f"""
WITH cells AS (
    UNPIVOT (FROM job_training WHERE isfinite(COLUMNS(*)::DOUBLE) AND treat IN (0, 1))
    ON {", ".join(COVARIATES)} INTO NAME covariate VALUE x
),
overall AS (
    SELECT covariate, avg(x) FILTER (treat = 1) - avg(x) FILTER (treat = 0) AS gap,
           nullif(sqrt((var_samp(x) FILTER (treat = 1) + var_samp(x) FILTER (treat = 0)) / 2), 0) AS deviation
    FROM cells GROUP BY covariate
),
matched AS (
    SELECT c.covariate, avg(t.x - c.x) AS gap
    FROM ({MATCH_NEAREST})
    JOIN cells c ON c.unit_id = control_id
    JOIN cells t ON t.unit_id = treated_id AND t.covariate = c.covariate
    GROUP BY c.covariate
)
SELECT covariate, overall.gap / deviation AS gap_before, matched.gap / deviation AS gap_after
FROM overall LEFT JOIN matched USING (covariate)
"""
