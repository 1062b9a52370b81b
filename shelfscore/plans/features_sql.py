"""DuckDB SQL equivalents of the feature jobs."""

from shelfscore.plans.shared_sql import (
    EMBEDDED,
    FEATURED,
    INPUTS,
    MATCHED,
    match_score,
    normalized,
    without_stop_words,
    words,
)

MATCH_FEATURES = f"WITH {MATCHED} SELECT * FROM matches"

TEXT_VECTORS = f"WITH {EMBEDDED} SELECT * FROM embedded"

FEATURE_VECTORS = f"""
WITH {FEATURED}
SELECT *, [title_match, brand_match, description_match, query_length,
    title_distance, brand_distance, title_cosine, brand_cosine]::DOUBLE[] AS features
FROM featured"""

CLOSEST_WORDS = f"""
WITH {INPUTS},
known AS (
    SELECT word, len(embedding) AS size, sqrt(list_dot_product(vector, vector)) AS norm, vector
    FROM (SELECT *, list_transform(range(1, 11), lambda i: coalesce(embedding[i]::DOUBLE, 0)) AS vector
        FROM word_vectors)),
q AS (
    SELECT * FROM (SELECT DISTINCT source, id, unnest({words("search_term")}) AS word FROM pairs)
    JOIN known USING (word)),
t AS (
    SELECT * FROM (SELECT DISTINCT source, id, unnest({words("product_title")}) AS word FROM pairs)
    JOIN known USING (word)),
couples AS (
    SELECT source, id, list_distance(q.vector, t.vector) AS distance,
        CASE WHEN q.size = t.size THEN list_dot_product(q.vector, t.vector) / nullif(q.norm * t.norm, 0) END AS cosine
    FROM q JOIN t USING (source, id) WHERE q.word <> t.word)
SELECT source, id, count(distance)::INT AS n_couples, min(distance) AS min_distance, max(cosine) AS max_cosine
FROM pairs LEFT JOIN couples USING (source, id)
GROUP BY ALL"""

ATTRIBUTE_MATCHES = f"""
WITH {INPUTS},
filled AS (SELECT DISTINCT *, {words("value")} AS v FROM product_attributes WHERE name IS NOT NULL),
scored AS (
    SELECT source, id, name, {match_score(words("search_term"), "v")} AS score
    FROM pairs LEFT JOIN filled USING (product_uid))
SELECT source, id, sum(score)::BIGINT AS attribute_match,
    coalesce(sum(score) FILTER (contains(lower(name), 'color')), 0)::BIGINT AS color_match,
    coalesce(sum(score) FILTER (contains(lower(name), 'material')), 0)::BIGINT AS material_match,
    first(name ORDER BY score DESC, name) FILTER (score > 0) AS best_attribute
FROM scored GROUP BY ALL"""

TFIDF_SIMILARITY = f"""
WITH {INPUTS},
titles AS (SELECT DISTINCT product_title FROM pairs WHERE product_title IS NOT NULL),
frequencies AS (
    SELECT word, count(*) AS df
    FROM (SELECT unnest(list_distinct({words("product_title")})) AS word FROM titles) GROUP BY word),
uses AS (
    SELECT source, id, unnest({words("search_term")}) AS word, 1 AS q, 0 AS t FROM pairs
    UNION ALL SELECT source, id, unnest({words("product_title")}), 0, 1 FROM pairs),
terms AS (
    SELECT source, id, q, t, ln(((SELECT count(*) FROM titles) + 1) / (coalesce(df, 0) + 1)) AS idf
    FROM (SELECT source, id, word, sum(q) AS q, sum(t) AS t FROM uses GROUP BY ALL)
    LEFT JOIN frequencies USING (word))
SELECT source, id, (count(*) FILTER (q > 0 AND t > 0))::INT AS shared_words,
    coalesce(sum(q * t * idf * idf) / nullif(sqrt(sum((q * idf) ** 2) * sum((t * idf) ** 2)), 0), 0) AS similarity
FROM pairs LEFT JOIN terms USING (source, id)
GROUP BY ALL"""

BM25_SCORES = f"""
WITH {INPUTS},
uses AS (
    SELECT product_uid, unnest({without_stop_words(words("product_description"))}) AS word
    FROM (SELECT DISTINCT * FROM product_descriptions), stops),
documents AS (
    SELECT product_uid, count(*) AS length, count(*) OVER () AS n, avg(count(*)) OVER () AS mean_length
    FROM uses GROUP BY product_uid),
postings AS (
    SELECT product_uid, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df
    FROM uses GROUP BY product_uid, word),
scores AS (
    SELECT source, id,
        ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / mean_length)) AS score
    FROM (SELECT DISTINCT source, id, product_uid, unnest({words("search_term")}) AS word FROM pairs)
    JOIN postings USING (product_uid, word) JOIN documents USING (product_uid))
SELECT source, id, count(score)::INT AS matched_words, coalesce(sum(score), 0) AS bm25
FROM pairs LEFT JOIN scores USING (source, id)
GROUP BY ALL"""

BRAND_MENTIONS = f"""
WITH {INPUTS},
brands AS (
    SELECT DISTINCT product_uid, {normalized("value")} AS brand FROM brand_rows
    WHERE product_uid IS NOT NULL AND brand IS NOT NULL),
asked AS (
    SELECT search_term, first(brand ORDER BY len(string_split(brand, ' ')) DESC, brand) AS asked_brand
    FROM (SELECT DISTINCT search_term, ' ' || {normalized("search_term")} || ' ' AS padded FROM pairs)
    JOIN (SELECT DISTINCT brand FROM brands) ON contains(padded, ' ' || brand || ' ')
    GROUP BY search_term)
SELECT source, id, asked_brand, bool_or(brand = asked_brand) AS is_same_brand
FROM pairs JOIN asked USING (search_term) LEFT JOIN brands USING (product_uid)
GROUP BY ALL"""
