"""DuckDB SQL reference queries for the individual steps."""

from shelfscore.plans.classic_sql import LEXICAL_FEATURES
from shelfscore.plans.shared_sql import (
    EMBEDDED,
    INPUTS,
    match_score,
    tokens,
    without_stop_words,
    word_count,
    words,
)

UNRATED_PAIRS_AS_CSV = """
SELECT id, product_uid, nullif(product_title, '') AS product_title, nullif(search_term, '') AS search_term
FROM unrated_pairs"""

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows FROM {table}"
    for table in (
        "rated_pairs",
        "unrated_pairs",
        "product_descriptions",
        "product_attributes",
    )
)

NON_BLANK_ATTRIBUTES = """
SELECT * FROM product_attributes WHERE product_uid IS NOT NULL OR name IS NOT NULL OR value IS NOT NULL"""

BRAND_ROWS = f"WITH {INPUTS} SELECT * FROM brand_rows"

JUDGMENTS = "SELECT id, search_term, product_uid, relevance AS rating FROM rated_pairs"

LABELLED_PAIRS = "SELECT *, relevance AS label FROM rated_pairs"

PAIR_DESCRIPTIONS = f"""
WITH {INPUTS}
SELECT source, id, product_uid, product_description FROM pairs LEFT JOIN product_descriptions USING (product_uid)"""

PAIR_BRANDS = f"""
WITH {INPUTS}
SELECT source, id, product_uid, brand
FROM pairs LEFT JOIN (SELECT product_uid, coalesce(value, 'nan') AS brand FROM brand_rows) USING (product_uid)"""

FILLED_PAIR_BRANDS = (
    f"SELECT * REPLACE (coalesce(brand, 'empty') AS brand) FROM ({PAIR_BRANDS})"
)

QUERY_TOKENS = f"""
WITH {INPUTS} SELECT source, id, {tokens("search_term")} AS tokens, {words("search_term")} AS words FROM pairs"""

QUERY_LENGTHS = f"WITH {INPUTS} SELECT source, id, {word_count('search_term')} AS query_length FROM pairs"

DESCRIPTION_TOKENS = f"""
WITH {INPUTS}
SELECT product_uid, {without_stop_words(tokens("product_description"))} AS tokens FROM product_descriptions, stops"""

TITLE_MATCHES = f"""
WITH {INPUTS},
cut AS MATERIALIZED (SELECT source, id, {tokens("search_term")} AS q, {tokens("product_title")} AS t FROM pairs)
SELECT source, id, {match_score("q", "t")} AS title_match FROM cut"""

TITLE_COSINES = f"""
WITH {EMBEDDED}
SELECT source, id, list_dot_product(query_vec, title_vec)
    / nullif(sqrt(list_dot_product(query_vec, query_vec) * list_dot_product(title_vec, title_vec)), 0) AS cosine
FROM embedded"""

TITLE_DISTANCES = f"WITH {EMBEDDED} SELECT source, id, list_distance(query_vec, title_vec) AS distance FROM embedded"

LEXICAL_VECTORS = f"""
SELECT source, id, [title_match, brand_match, description_match, query_length]::DOUBLE[] AS features
FROM ({LEXICAL_FEATURES})"""
