"""DuckDB SQL equivalents of the classic pipeline stages that can be reproduced exactly."""

from shelfscore.plans.shared_sql import (
    INPUTS,
    match_score,
    tokens,
    without_stop_words,
    word_count,
)

_ENRICHED = f"""{INPUTS},
enriched AS (
    SELECT p.*, coalesce(d.product_description, 'nan') AS product_description,
        CASE WHEN b.product_uid IS NULL THEN 'empty' ELSE coalesce(b.value, 'nan') END AS brand,
        {word_count("search_term")} AS query_length
    FROM pairs p
    LEFT JOIN product_descriptions d ON d.product_uid = p.product_uid
    LEFT JOIN brand_rows b ON b.product_uid = p.product_uid)"""

_TOKENIZED = f"""{_ENRICHED},
tokenized AS MATERIALIZED (
    SELECT source, id, product_uid, relevance, query_length,
        {tokens("search_term")} AS query_tokens,
        {tokens("product_title")} AS title_tokens,
        {tokens("brand")} AS brand_tokens,
        {without_stop_words(tokens("product_description"))} AS description_tokens
    FROM enriched, stops)"""

ENRICHED_PAIRS = f"WITH {_ENRICHED} SELECT * FROM enriched"

EXPORTED_PAIRS = f"""
WITH {_ENRICHED}
SELECT id, product_uid, nullif(product_title, '') AS product_title, nullif(search_term, '') AS search_term,
    relevance, nullif(product_description, '') AS product_description, nullif(brand, '') AS brand
FROM enriched WHERE source = 'rated'"""

PAIR_TOKENS = f"""
WITH {_TOKENIZED}
SELECT source, id, query_tokens, title_tokens, brand_tokens, description_tokens FROM tokenized"""

LEXICAL_FEATURES = f"""
WITH {_TOKENIZED}
SELECT source, id, product_uid, relevance,
    {match_score("query_tokens", "title_tokens")} AS title_match,
    {match_score("query_tokens", "brand_tokens")} AS brand_match,
    {match_score("query_tokens", "description_tokens")} AS description_match,
    query_length
FROM tokenized"""
