"""Hexagonal binning in DuckDB SQL, using a brute-force search for each point's nearest centre."""

# {points} is a placeholder for a query that returns columns x and y.
HEXAGON_COUNTS = """
WITH points AS (SELECT x, y, count(*) AS n FROM ({points}) GROUP BY ALL),
frame AS (SELECT min(x) AS x0, max(x) - min(x) AS dx, min(y) AS y0, max(y) - min(y) AS dy FROM points),
mapped AS (
    SELECT *, coalesce((x - x0)::DOUBLE * 20 / nullif(dx, 0), 0) AS u,
              coalesce((y - y0)::DOUBLE * 11 / nullif(dy, 0), 0) AS v
    FROM points, frame
),
nearest AS (
    SELECT * FROM mapped, range(41) across(hex_col), range(23) up(hex_row)
    WHERE hex_col % 2 = hex_row % 2
    QUALIFY row_number() OVER (
        PARTITION BY x, y ORDER BY pow(u - hex_col / 2, 2) + 3 * pow(v - hex_row / 2, 2), hex_col, hex_row
    ) = 1
)
SELECT hex_col::INT AS hex_col, hex_row::INT AS hex_row,
       x0 + dx * hex_col / 40 AS centre_x, y0 + dy * hex_row / 22 AS centre_y, sum(n)::BIGINT AS n
FROM nearest GROUP BY ALL
"""
