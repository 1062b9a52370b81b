"""DuckDB reference queries for the exact ranker evaluation reports."""

from shelfscore.plans.shared_sql import (
    MEAN_RATINGS,
    concat_distinct,
    match_score,
    normalized,
    words,
)

_LOG = f"""{MEAN_RATINGS},
log AS (SELECT DISTINCT *, {normalized("search_term")} AS query FROM search_results WHERE query IS NOT NULL)"""

_LISTS = f"""{_LOG},
ideals AS (
    SELECT query, sum((rating - 1) / log2(place + 1)) AS ideal
    FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY rating DESC) AS place FROM ratings)
    WHERE place <= 10 GROUP BY query HAVING ideal > 0),
lists AS (
    SELECT search_id, ranker, query,
        coalesce(sum((rating - 1) / log2(slot + 1.0)) FILTER (slot <= 10), 0) / any_value(ideal) AS ndcg
    FROM (SELECT search_id, ranker, query, product_uid, min(slot) AS slot FROM log GROUP BY ALL)
    LEFT JOIN ratings USING (query, product_uid) LEFT JOIN ideals USING (query)
    GROUP BY search_id, ranker, query)"""

RANKER_NDCG = f"""
WITH {_LISTS}
SELECT ranker, count(*) AS n_lists, count(ndcg) AS n_scored, avg(ndcg) AS mean_ndcg FROM lists GROUP BY ranker"""

CHANGES_FROM_LIVE = f"""
WITH {_LISTS},
tops AS (
    SELECT ranker, query, list_distinct(list(CASE WHEN slot <= 10 THEN product_uid END)) AS top
    FROM log GROUP BY ALL),
served AS (
    SELECT * FROM (SELECT ranker, query, count(*) AS n, avg(ndcg) AS ndcg FROM lists GROUP BY ALL)
    JOIN tops USING (ranker, query))
SELECT trial.ranker, query, trial.n AS trial_lists, live.n AS live_lists,
    trial.ndcg AS trial_ndcg, live.ndcg AS live_ndcg, len(list_intersect(trial.top, live.top)) AS n_kept,
    len(trial.top) - n_kept AS n_added, len(live.top) - n_kept AS n_dropped
FROM served trial JOIN served live USING (query)
WHERE trial.ranker <> 'live' AND live.ranker = 'live'"""

UNRATED_RESULTS = f"""
WITH {_LOG},
queued AS (SELECT DISTINCT {normalized("search_term")} AS query, product_uid, true AS waits FROM unrated_pairs)
SELECT query, product_uid, count(*) AS n_shown, count(DISTINCT ranker) AS n_rankers, min(slot) AS best_slot,
    min(searched_at) AS first_shown_at, count(waits) > 0 AS is_queued
FROM log ANTI JOIN ratings USING (query, product_uid) LEFT JOIN queued USING (query, product_uid)
WHERE product_uid IS NOT NULL
GROUP BY ALL"""

MATCHES_AT_SEARCH_TIME = f"""
WITH shown AS (SELECT DISTINCT search_id, slot, product_uid, search_term, searched_at FROM search_results),
earlier AS (
    SELECT DISTINCT search_id, slot, change_id, name, value, removed, changed_at
    FROM shown JOIN attribute_changes USING (product_uid) WHERE changed_at <= searched_at),
standing AS (
    SELECT search_id, slot, name, if(removed, NULL, value) AS value FROM earlier
    QUALIFY row_number() OVER (PARTITION BY search_id, slot, name ORDER BY changed_at DESC, change_id DESC) = 1
    UNION
    SELECT search_id, slot, name, value FROM shown JOIN product_attributes USING (product_uid)
    ANTI JOIN earlier USING (search_id, slot, name) WHERE name IS NOT NULL),
scored AS (
    SELECT search_id, slot, value, name = 'MFG Brand Name' AS is_brand,
        {match_score(words("search_term"), words("value"))} AS score
    FROM shown LEFT JOIN standing USING (search_id, slot)),
edits AS (SELECT search_id, slot, count(*) AS n FROM earlier GROUP BY ALL)
SELECT search_id, slot, coalesce(n, 0) AS n_edits, {concat_distinct("value", "is_brand")} AS brand,
    coalesce(sum(score) FILTER (is_brand), 0)::INT AS brand_match, sum(score)::BIGINT AS attribute_match
FROM scored LEFT JOIN edits USING (search_id, slot) GROUP BY search_id, slot, n"""
