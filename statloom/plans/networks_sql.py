"""DuckDB reference SQL for the non-iterative graph queries."""

POWER_DEGREE_EMPHASIS = """
SELECT vertex, count(*) AS degree, if(degree > 10, degree, 0) AS emphasis
FROM (
    SELECT src AS vertex, dst AS neighbour FROM graph_edges WHERE network = 'power'
    UNION SELECT dst, src FROM graph_edges WHERE network = 'power'
)
WHERE vertex != neighbour GROUP BY vertex
"""
