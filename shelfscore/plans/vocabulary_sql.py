"""DuckDB SQL reference queries for the vocabulary jobs with exact results."""

from shelfscore.plans.shared_sql import INPUTS, PAIR_TEXTS, without_stop_words, words

WORD_COUNTS = f"""
WITH {INPUTS},
texts AS (
    SELECT 'query' AS field, search_term AS text FROM pairs
    UNION ALL SELECT 'title', product_title FROM pairs
    UNION ALL SELECT 'description', product_description FROM product_descriptions
    UNION ALL SELECT 'brand', value FROM brand_rows),
uses AS (
    SELECT field, row_no, unnest({words("text")}) AS word FROM (SELECT *, row_number() OVER () AS row_no FROM texts))
SELECT field, word, count(*) AS occurrences, count(DISTINCT row_no) AS n_rows,
    word IN (SELECT word FROM stop_words) AS is_stop_word, word IN (SELECT word FROM word_vectors) AS has_vector
FROM uses GROUP BY field, word"""

# DuckDB measures edit distance in bytes, so characters that cannot occur in a typo get a single-byte placeholder.
SPELLING_FIXES = f"""
WITH {INPUTS},
title_words AS (
    SELECT word AS candidate, count(DISTINCT product_title) AS n, regexp_replace(word, '[^a-z]', '#', 'g') AS plain
    FROM (SELECT product_title, unnest({words("product_title")}) AS word FROM pairs) GROUP BY word),
typos AS (
    SELECT word, count(*) AS n_pairs
    FROM (SELECT unnest(list_distinct({words("search_term")})) AS word FROM pairs)
    WHERE regexp_full_match(word, '[a-z]{{4,}}')
        AND word NOT IN (SELECT candidate FROM title_words)
        AND word NOT IN (SELECT unnest({words("product_description")}) FROM product_descriptions)
    GROUP BY word)
SELECT word, n_pairs, first(candidate ORDER BY n DESC, candidate) AS suggestion, coalesce(max(n), 0) AS n_titles
FROM typos LEFT JOIN title_words ON abs(len(word) - len(plain)) <= 1 AND damerau_levenshtein(word, plain) = 1
GROUP BY ALL"""

UNMATCHED_WORDS = f"""
WITH {PAIR_TEXTS},
worded AS (
    SELECT relevance, list_distinct({without_stop_words(words("search_term"))}) AS asked,
        {words("concat_ws(' ', product_title, description, brand)")} AS offered
    FROM pair_texts, stops WHERE relevance IS NOT NULL),
checks AS (SELECT relevance, word, list_contains(offered, word) AS found FROM worded, unnest(asked) AS u(word))
SELECT word, count(*) FILTER (NOT found) AS n_unmatched, count(*) FILTER (found) AS n_matched,
    avg(relevance) FILTER (NOT found) AS unmatched_relevance, avg(relevance) FILTER (found) AS matched_relevance
FROM checks GROUP BY word HAVING n_unmatched > 0"""
