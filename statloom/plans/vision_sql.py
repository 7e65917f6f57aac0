"""DuckDB SQL reference queries for the vector jobs that do not require a model."""

EMBEDDING_STANDARDIZE = """
WITH pool AS (
    SELECT avg(x) AS mean, stddev_pop(x) AS deviation
    FROM (SELECT unnest(embedding)::DOUBLE AS x FROM embeddings) WHERE isfinite(x)
)
SELECT vec_id, list_transform(embedding::DOUBLE[], lambda x:
    CASE WHEN isfinite(x) THEN if(deviation > 0, (x - mean) / deviation, 0) END
) AS standardized
FROM embeddings, pool
"""

EMBEDDING_TOP_CLASS = """
SELECT vec_id, class_index, best::DOUBLE AS top_score, n_name AS class_name
FROM (
    SELECT vec_id, list_max(list_filter(embedding, lambda x: isfinite(x))) AS best,
           if(best IS NULL, NULL, list_position(embedding, best) - 1)::INT AS class_index
    FROM embeddings
)
LEFT JOIN nation ON n_nationkey = class_index
"""
