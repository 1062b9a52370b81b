"""DuckDB reference queries for the profiling jobs."""

from shelfscore.plans.shared_sql import FEATURED, INPUTS, MATCHED, normalized, words

FIRST_PAIRS = f"""
WITH {INPUTS}
SELECT source, (row_number() OVER (PARTITION BY source ORDER BY id))::INT AS row_no, * EXCLUDE (source),
    count(*) OVER (PARTITION BY source) AS total_rows
FROM pairs QUALIFY row_no <= 100"""

INPUT_FAULTS = f"""
WITH {INPUTS},
pair_copies AS (
    SELECT *, count(product_uid || search_term) OVER (PARTITION BY source, product_uid, search_term) AS copies
    FROM pairs),
pair_faults AS (
    SELECT source || '_pairs' AS table_name, count(id) AS n_rows,
        count(id) FILTER (product_uid IS NULL) AS null_product,
        count(id) FILTER ({normalized("product_title")} IS NULL) AS blank_title,
        count(id) FILTER ({normalized("search_term")} IS NULL) AS blank_query,
        count(id) FILTER (copies > 1) AS repeated_pair,
        CASE WHEN source = 'rated' THEN count(id) FILTER (relevance IS NULL OR relevance NOT BETWEEN 1 AND 3) END
            AS bad_rating
    FROM (VALUES ('rated'), ('unrated')) sources(source) LEFT JOIN pair_copies USING (source)
    GROUP BY source),
description_faults AS (
    SELECT 'product_descriptions' AS table_name, count(*) AS n_rows,
        count(*) FILTER ({normalized("product_description")} IS NULL) AS blank_description,
        count(*) FILTER (copies > 1) AS repeated_product
    FROM (SELECT *, count(*) OVER (PARTITION BY product_uid) AS copies FROM product_descriptions)),
attribute_faults AS (
    SELECT 'product_attributes' AS table_name, count(*) AS n_rows,
        count(*) FILTER (product_uid IS NULL AND name IS NULL AND value IS NULL) AS null_row,
        count(*) FILTER (product_uid IS NULL AND (name IS NOT NULL OR value IS NOT NULL)) AS null_product,
        count(*) FILTER (name = 'MFG Brand Name' AND copies > 1) AS repeated_brand
    FROM (SELECT *, count(product_uid) OVER (PARTITION BY product_uid, name) AS copies FROM product_attributes)),
faults AS (FROM pair_faults UNION ALL BY NAME FROM description_faults UNION ALL BY NAME FROM attribute_faults)
SELECT table_name, rule, n_rows, n_bad
FROM (UNPIVOT faults ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME rule VALUE n_bad)"""

FEATURE_STATISTICS = f"""
WITH {FEATURED},
examples AS (SELECT COLUMNS(* EXCLUDE (source, id))::DOUBLE FROM featured WHERE label IS NOT NULL)
SELECT feature, count(*) AS n_pairs, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value,
    stddev_pop(v) AS std_dev,
    CASE WHEN min(v) < max(v) AND min(label) < max(label) THEN corr(v, label) END AS correlation
FROM (UNPIVOT examples ON COLUMNS(* EXCLUDE (label)) INTO NAME feature VALUE v)
GROUP BY feature"""

FEATURE_DRIFT = f"""
WITH {MATCHED},
long AS (UNPIVOT matches ON title_match, brand_match, description_match, query_length INTO NAME feature VALUE v),
sided AS (
    SELECT feature, v, CASE WHEN source = 'rated' THEN v END AS r, CASE WHEN source = 'unrated' THEN v END AS u
    FROM long),
compared AS (
    SELECT *, count(r) OVER so_far / nullif(count(r) OVER whole, 0)
            - count(u) OVER so_far / nullif(count(u) OVER whole, 0) AS gap,
        u NOT BETWEEN min(r) OVER whole AND max(r) OVER whole AS outside
    FROM sided WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY v))
SELECT feature, avg(r) AS rated_mean, avg(u) AS unrated_mean, max(abs(gap)) AS max_gap,
    sum(outside::INT)::BIGINT AS n_out_of_range
FROM compared GROUP BY feature"""

COLD_START_COVERAGE = f"""
WITH known AS (SELECT unnest({words("search_term")} || {words("product_title")}) AS word FROM rated_pairs),
unknown AS (
    SELECT id, count(*) AS n FROM (SELECT id, unnest({words("search_term")}) AS word FROM unrated_pairs)
    ANTI JOIN known USING (word) GROUP BY id),
flagged AS (
    SELECT len({words("search_term")}) AS n_all, coalesce(n, 0) AS n_unknown,
        coalesce({normalized("search_term")} IN (SELECT {normalized("search_term")} FROM rated_pairs), false)
            AS query_seen,
        coalesce(product_uid IN (SELECT product_uid FROM rated_pairs), false) AS product_seen
    FROM unrated_pairs LEFT JOIN unknown USING (id))
SELECT query_seen, product_seen, count(*) AS n_pairs, sum(n_all)::BIGINT AS n_words,
    sum(n_unknown)::BIGINT AS n_unknown_words, count(*) FILTER (n_all = n_unknown) AS n_blind_pairs
FROM flagged GROUP BY ALL"""
