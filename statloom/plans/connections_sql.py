"""DuckDB SQL equivalents of the connection log queries."""

PARSED_LOGS = r"""
SELECT log_id, features, pieces[1] AS service, pieces[2] AS protocol,
       list_transform(pieces[3:], lambda piece: TRY_CAST(piece AS DOUBLE)) AS numbers,
       coalesce(len(pieces) = 10 AND len(list_filter(pieces[3:], lambda piece:
           regexp_full_match(piece, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(piece AS DOUBLE))
       )) = 8, false) AS is_valid
FROM (SELECT *, string_split(regexp_replace(features, '[\[\]'']', '', 'g'), ', ') AS pieces FROM connection_logs)
"""

VALID_LOGS = f"SELECT * FROM ({PARSED_LOGS}) WHERE is_valid"

LOG_ONE_HOT = f"""
WITH logs AS ({VALID_LOGS}),
services AS (
    SELECT list(service ORDER BY seen) AS names FROM (SELECT service, min(log_id) AS seen FROM logs GROUP BY 1)
),
protocols AS (
    SELECT list(protocol ORDER BY seen) AS names FROM (SELECT protocol, min(log_id) AS seen FROM logs GROUP BY 1)
)
SELECT log_id,
       list_transform(services.names, lambda name: (name = service)::DOUBLE)
       || list_transform(protocols.names, lambda name: (name = protocol)::DOUBLE) || numbers AS encoded
FROM logs, services, protocols
"""

LOG_ZSCORE = f"""
SELECT log_id, list(z ORDER BY place) AS scaled
FROM (
    SELECT *, if(min(x) OVER alike < max(x) OVER alike, (x - avg(x) OVER alike) / stddev_samp(x) OVER alike, 0) AS z
    FROM (SELECT log_id, unnest(numbers) AS x, unnest(range(8)) AS place FROM ({VALID_LOGS}))
    WINDOW alike AS (PARTITION BY place)
)
GROUP BY log_id
"""

LOG_RARITY_SCORE = f"""
SELECT *, (max(group_size) OVER () - group_size) / nullif(max(group_size) OVER () - min(group_size) OVER (), 0) AS score
FROM (
    SELECT log_id, service, protocol, count(*) OVER (PARTITION BY service, protocol) AS group_size FROM ({VALID_LOGS})
)
QUALIFY score >= 0.97
"""
