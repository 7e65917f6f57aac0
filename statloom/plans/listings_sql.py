"""DuckDB reference SQL for the listing queries, comparing all pairs that share a token."""

TOKENS_TEMPLATE = r"""
list_sort(list_filter(list_distinct(regexp_extract_all(lower({}), '[\p{{L}}\p{{N}}_]+')), lambda w: w != 'nan'))
"""
JACCARD_TEMPLATE = (
    "len(list_intersect(a.{0}, b.{0})) / nullif(len(list_distinct(a.{0} || b.{0})), 0)"
)

# Defines the records, similar_pairs and named_pairs CTEs. Each pair appears in both directions.
PAIRS_CTE = f"""
WITH records AS (
    SELECT *, {TOKENS_TEMPLATE.format("concat_ws(' ', title, manufacturer)")} AS tokens,
              {TOKENS_TEMPLATE.format("coalesce(title, '')")} AS title_tokens,
              {TOKENS_TEMPLATE.format("coalesce(manufacturer, '')")} AS maker_tokens
    FROM listings
),
postings AS (SELECT listing_id, len(tokens) AS size, unnest(tokens) AS token FROM records),
similar_pairs AS MATERIALIZED (
    SELECT a.listing_id AS id1, b.listing_id AS id2, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM postings a JOIN postings b USING (token)
    WHERE a.listing_id != b.listing_id GROUP BY id1, id2, a.size, b.size HAVING jaccard >= 0.5
),
named_pairs AS (
    SELECT listing_id AS id1, unnest(same_as) AS id2, true AS named FROM listings
    UNION SELECT unnest(same_as), listing_id, true FROM listings
)
"""
PAIR_RECORDS_JOIN = (
    "JOIN records a ON a.listing_id = id1 JOIN records b ON b.listing_id = id2"
)

LISTING_SIMILARITY_JOIN = f"""{PAIRS_CTE}
SELECT id1, id2, a.tokens AS tokens1, b.tokens AS tokens2, jaccard
FROM similar_pairs {PAIR_RECORDS_JOIN} WHERE a.shop = 'a' AND b.shop = 'b'
"""

LISTING_MATCH_ERRORS = f"""{PAIRS_CTE}
SELECT id1, id2, {JACCARD_TEMPLATE.format("tokens")} AS jaccard,
       CASE WHEN named IS NULL THEN 'wrong'
            WHEN similar_pairs.jaccard IS NULL THEN 'missed'
            ELSE 'correct' END AS outcome
FROM similar_pairs FULL JOIN named_pairs USING (id1, id2) {PAIR_RECORDS_JOIN} WHERE a.shop = 'a' AND b.shop = 'b'
"""

LISTING_THRESHOLD_SWEEP = f"""
SELECT tenths / 10 AS threshold, count(*) FILTER (jaccard >= tenths / 10) AS similar_pairs,
       count(*) FILTER (outcome != 'wrong') AS true_pairs,
       count(*) FILTER (outcome != 'wrong' AND jaccard >= tenths / 10) AS correct_pairs,
       correct_pairs / nullif(similar_pairs, 0) AS match_precision,
       correct_pairs / nullif(true_pairs, 0) AS match_recall,
       2 * match_precision * match_recall / nullif(match_precision + match_recall, 0) AS f_measure
FROM range(4, 11) thresholds(tenths) LEFT JOIN ({LISTING_MATCH_ERRORS.replace(">= 0.5", ">= 0.4")}) ON true
GROUP BY tenths
"""

LISTING_SELF_JOIN = f"""{PAIRS_CTE}
SELECT *, row_number() OVER (ORDER BY jaccard DESC, id1, id2) AS place FROM similar_pairs WHERE id1 < id2
"""

# DuckDB's edit distance counts bytes, so each distinct character is first mapped to a unique single byte.
LISTING_PAIR_FEATURES = f"""{PAIRS_CTE},
compared AS (
    SELECT id1, id2, jaccard, named, lower(a.title) AS title1, lower(b.title) AS title2,
           {JACCARD_TEMPLATE.format("title_tokens")} AS title_jaccard, {JACCARD_TEMPLATE.format("maker_tokens")} AS manufacturer_jaccard,
           CASE WHEN isfinite(a.price) AND isfinite(b.price) THEN a.price = b.price END AS same_price,
           array_to_string(list_sort(list_distinct(regexp_extract_all(title1 || title2 || ' ', '(?s).'))), '') AS used,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes
    FROM similar_pairs LEFT JOIN named_pairs USING (id1, id2) {PAIR_RECORDS_JOIN} WHERE id1 < id2
)
SELECT id1, id2, jaccard, title_jaccard, manufacturer_jaccard,
       1 - levenshtein(translate(title1, used, bytes), translate(title2, used, bytes))
           / nullif(greatest(length(title1), length(title2)), 0) AS title_edit,
       same_price, (named IS NOT NULL)::INT AS is_match
FROM compared
"""

LISTING_ENTITY_CLUSTERS = f"""{PAIRS_CTE.replace("WITH", "WITH RECURSIVE", 1)},
reached(listing_id, other) AS (
    SELECT listing_id, listing_id FROM listings
    UNION SELECT listing_id, id2 FROM reached JOIN similar_pairs ON id1 = other
)
SELECT listing_id, min(other) AS entity_id, count(*) AS entity_size FROM reached GROUP BY listing_id
"""
