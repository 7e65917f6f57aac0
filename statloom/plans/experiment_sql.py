"""DuckDB SQL equivalents of the experiment queries."""

PARSED_LINES = """
WITH documents AS (
    SELECT *, CASE WHEN json_valid(json_line) THEN if(json_type(json_line) = 'OBJECT', json_line, NULL) END AS doc
    FROM search_log
)
SELECT line_id, logged_at,
       CASE WHEN json_type(doc, 'uid') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'uid' AS BIGINT) END AS uid,
       CASE WHEN json_type(doc, 'is_instructor') = 'BOOLEAN'
            THEN (doc ->> 'is_instructor') = 'true' END AS is_instructor,
       CASE WHEN json_type(doc, 'search_ui') = 'VARCHAR' THEN doc ->> 'search_ui' END AS search_ui,
       CASE WHEN json_type(doc, 'search_count') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> 'search_count' AS BIGINT) END AS search_count,
       CASE WHEN json_type(doc, 'course') = 'VARCHAR' THEN doc ->> 'course' END AS course,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN search_ui IN ('A', 'B') AND search_count >= 0 THEN 'ok'
            ELSE 'invalid' END AS status
FROM documents
"""

SEARCH_LOG_LOAD = f"""
SELECT line_id, status, uid, is_instructor, search_ui, search_count, course FROM ({PARSED_LINES})
"""

AB_CROSSTAB_MARGINS = f"""
SELECT instructor, count(*) FILTER (search_ui = 'A') AS n_a, count(*) FILTER (search_ui = 'B') AS n_b,
       count(search_ui) AS n_all
FROM (VALUES ('true', true), ('false', false), ('All', true), ('All', false)) roles(instructor, is_instructor)
LEFT JOIN (SELECT * FROM ({PARSED_LINES}) WHERE status = 'ok') USING (is_instructor)
GROUP BY instructor
"""
