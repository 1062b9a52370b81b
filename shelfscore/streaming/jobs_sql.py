"""DuckDB reference queries for the streaming jobs' expected output once all input has been processed."""

from shelfscore.plans.shared_sql import (
    LATEST_EDITS,
    INPUTS,
    MEAN_RATINGS,
    concat_distinct,
    match_score,
    normalized,
    words,
)

QUERY_SCOREBOARD = f"""
SELECT {normalized("search_term")} AS query, count(*) AS n_pairs, count(relevance) AS n_ratings,
    avg(relevance) AS mean_relevance, min(relevance) AS min_relevance, max(relevance) AS max_relevance,
    count(*) FILTER (relevance < 2) AS n_poor
FROM rated_pairs WHERE query IS NOT NULL GROUP BY query"""

DAILY_RANKER_QUALITY = f"""
WITH {MEAN_RATINGS},
log AS (SELECT DISTINCT *, {normalized("search_term")} AS query FROM search_results)
SELECT ranker, make_timestamp(epoch_us(searched_at))::DATE AS search_day, count(*) AS n_results,
    count(*) FILTER ({match_score(words("search_term"), words("product_title"))} = 0) AS n_no_match,
    count(rating) AS n_judged, avg(rating) AS mean_relevance
FROM log LEFT JOIN ratings USING (query, product_uid)
GROUP BY ALL"""

CURRENT_BRANDS = f"""
WITH {INPUTS}, {LATEST_EDITS},
edits AS (SELECT * FROM deciding WHERE name = 'MFG Brand Name')
SELECT product_uid, coalesce(value, '') AS brand, change_id, changed_at FROM edits WHERE NOT removed
UNION ALL
SELECT product_uid, {concat_distinct("value")}, NULL, NULL FROM brand_rows ANTI JOIN edits USING (product_uid)
WHERE product_uid IS NOT NULL GROUP BY product_uid"""
