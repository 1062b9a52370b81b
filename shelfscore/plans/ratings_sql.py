"""DuckDB reference queries for the exact rating summaries."""

from shelfscore.plans.shared_sql import INPUTS, normalized

BASELINE_ERRORS = """
WITH used AS (SELECT *, avg(relevance) OVER () AS overall FROM rated_pairs WHERE relevance IS NOT NULL),
guesses AS (
    SELECT 'overall_mean' AS predictor, relevance, overall, overall AS guess FROM used
    UNION ALL
    SELECT 'query_mean', relevance, overall,
        CASE WHEN count(search_term) OVER w > 1 THEN (sum(relevance) OVER w - relevance) / (count(*) OVER w - 1) END
    FROM used WINDOW w AS (PARTITION BY search_term)
    UNION ALL
    SELECT 'product_mean', relevance, overall,
        CASE WHEN count(product_uid) OVER v > 1 THEN (sum(relevance) OVER v - relevance) / (count(*) OVER v - 1) END
    FROM used WINDOW v AS (PARTITION BY product_uid))
SELECT predictor, count(*) AS n_pairs, count(*) - count(guess) AS n_fallback,
    sqrt(avg((coalesce(guess, overall) - relevance) ** 2)) AS rmse
FROM guesses GROUP BY predictor"""

RATING_NOISE = f"""
WITH repeated AS (
    SELECT {normalized("search_term")} AS query, count(*) AS n, avg(relevance) AS mean, var_samp(relevance) AS variance
    FROM rated_pairs WHERE query IS NOT NULL AND product_uid IS NOT NULL AND relevance IS NOT NULL
    GROUP BY query, product_uid HAVING n > 1)
SELECT floor(round(mean, 9) + 0.5)::INT AS grade, count(*) AS n_repeated, sum(n)::BIGINT AS n_ratings,
    sqrt(sum((n - 1) * variance) / sum(n - 1)) AS noise_rmse
FROM repeated GROUP BY ROLLUP (grade) HAVING n_repeated > 0"""

POORLY_SERVED_QUERIES = f"""
WITH used AS (
    SELECT {normalized("search_term")} AS query, product_uid, relevance FROM rated_pairs
    WHERE query IS NOT NULL AND product_uid IS NOT NULL AND relevance IS NOT NULL),
untried AS (
    SELECT {normalized("search_term")} AS query, product_uid FROM unrated_pairs WHERE product_uid IS NOT NULL
    EXCEPT SELECT query, product_uid FROM used)
SELECT query, count(*) AS n_ratings, avg(relevance) AS mean_relevance, max(relevance) AS best_relevance,
    first(product_uid ORDER BY relevance DESC, product_uid) AS best_product_uid,
    (SELECT count(*) FROM untried WHERE untried.query = used.query) AS n_untried
FROM used GROUP BY query HAVING max(relevance) < 2"""

BRAND_RATINGS = f"""
WITH {INPUTS},
brands AS (SELECT DISTINCT product_uid, {normalized("value")} AS name FROM brand_rows WHERE name IS NOT NULL)
SELECT coalesce(name, 'empty') AS brand, count(*) AS n_ratings, count(DISTINCT product_uid) AS n_products,
    avg(relevance) AS mean_relevance, avg((relevance < 2)::INT) AS poor_share
FROM rated_pairs LEFT JOIN brands USING (product_uid)
WHERE relevance IS NOT NULL
GROUP BY ALL"""
