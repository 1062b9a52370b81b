"""DuckDB reference query for the exact catalog search."""

from shelfscore.plans.shared_sql import (
    INPUTS,
    MAIN_TITLES,
    match_score,
    without_stop_words,
    words,
)

BEST_WORD_MATCHES = f"""
WITH {INPUTS}, {MAIN_TITLES},
queries AS MATERIALIZED (
    SELECT q, {without_stop_words("q")} AS needed FROM (SELECT DISTINCT {words("search_term")} AS q FROM pairs), stops),
products AS MATERIALIZED (SELECT product_uid, {words("title")} AS t FROM main_titles),
hits AS (
    SELECT array_to_string(q, ' ') AS query, product_uid, {match_score("q", "t")} AS title_match
    FROM queries JOIN products ON len(needed) > 0 AND list_has_all(t, needed))
SELECT query, (row_number() OVER (PARTITION BY query ORDER BY title_match DESC, product_uid))::INT AS place,
    product_uid, title_match, count(*) OVER (PARTITION BY query) AS n_hits
FROM hits QUALIFY place <= 10"""
