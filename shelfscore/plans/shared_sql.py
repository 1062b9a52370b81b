"""DuckDB SQL that several jobs' statements build on. Tables are views under their own names.

The statements say what a job returns in the plainest way, with no regard for scale, and the tests
hold the jobs to them.
"""

from __future__ import annotations

_SPACE = r"[ \t\n\x0b\f\r]"


def words(text: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[^ \t\n\x0b\f\r]+')"


def normalized(text: str) -> str:
    return f"nullif(array_to_string({words(text)}, ' '), '')"


def tokens(text: str) -> str:
    return f"""CASE WHEN {text} = '' THEN [''] WHEN len({words(text)}) = 0 THEN []
        ELSE regexp_split_to_array(regexp_replace(lower({text}), '{_SPACE}+$', ''), '{_SPACE}') END"""


def word_count(text: str) -> str:
    return rf"len(regexp_extract_all(coalesce({text}, ''), '[^\pZ\t-\r\x1c-\x1f\x85]+'))::INT"


def match_score(query: str, field: str) -> str:
    points = (
        "CASE WHEN x = y THEN 2 WHEN contains(x, y) OR contains(y, x) THEN 1 ELSE 0 END"
    )
    return f"""coalesce(list_sum(list_transform({query},
        lambda x: list_sum(list_transform({field}, lambda y: {points})))), 0)::INT"""


def without_stop_words(listed: str) -> str:
    """Needs ``stops`` among the tables of its SELECT."""
    return f"list_filter({listed}, lambda w: NOT list_contains(stops.listed, w))"


def concat_distinct(text: str, condition: str = "true") -> str:
    return f"coalesce(string_agg(DISTINCT {text}, ' ' ORDER BY {text}) FILTER ({condition}), '')"


def _cosine(vector: str) -> str:
    norms = f"sqrt(list_dot_product(query_vec, query_vec) * list_dot_product({vector}, {vector}))"
    return f"coalesce(list_dot_product(query_vec, {vector}) / nullif({norms}, 0), 0)"


INPUTS = """
pairs AS (
    SELECT 'rated' AS source, * FROM rated_pairs
    UNION ALL SELECT 'unrated', *, NULL FROM unrated_pairs),
brand_rows AS (SELECT product_uid, value FROM product_attributes WHERE name = 'MFG Brand Name'),
stops AS (SELECT coalesce(list(word), []) AS listed FROM stop_words)"""

PAIR_TEXTS = f"""{INPUTS},
pair_texts AS (
    SELECT pairs.*, brand, description
    FROM pairs
    LEFT JOIN (SELECT product_uid, {concat_distinct("value")} AS brand FROM brand_rows GROUP BY 1) USING (product_uid)
    LEFT JOIN (
        SELECT product_uid, {concat_distinct("product_description")} AS description FROM product_descriptions GROUP BY 1
    ) USING (product_uid))"""

MATCHED = f"""{PAIR_TEXTS},
pair_words AS MATERIALIZED (
    SELECT source, id, relevance, search_term, {words("search_term")} AS q, {words("product_title")} AS t,
        {words("brand")} AS b, {without_stop_words(words("description"))} AS d
    FROM pair_texts, stops),
matches AS (
    SELECT source, id, relevance, {match_score("q", "t")} AS title_match, {match_score("q", "b")} AS brand_match,
        {match_score("q", "d")} AS description_match, {word_count("search_term")} AS query_length
    FROM pair_words)"""

EMBEDDED = f"""{MATCHED},
texts AS (SELECT DISTINCT unnest([search_term, product_title, brand]) AS text FROM pair_texts),
text_vectors AS (
    SELECT text, [{", ".join(f"avg(coalesce(embedding[{i}]::DOUBLE, 0))" for i in range(1, 11))}] AS vector
    FROM (SELECT text, unnest({words("text")}) AS word FROM texts) LEFT JOIN word_vectors USING (word)
    GROUP BY text),
embedded AS (
    SELECT source, id, coalesce(q.vector, zeros) AS query_vec, coalesce(t.vector, zeros) AS title_vec,
        coalesce(b.vector, zeros) AS brand_vec
    FROM (SELECT *, list_resize([0::DOUBLE], 10, 0) AS zeros FROM pair_texts)
    LEFT JOIN text_vectors q ON q.text = search_term
    LEFT JOIN text_vectors t ON t.text = product_title
    LEFT JOIN text_vectors b ON b.text = brand)"""

FEATURED = f"""{EMBEDDED},
featured AS (
    SELECT source, id, relevance AS label, title_match, brand_match, description_match, query_length,
        list_distance(query_vec, title_vec) AS title_distance, list_distance(query_vec, brand_vec) AS brand_distance,
        {_cosine("title_vec")} AS title_cosine, {_cosine("brand_vec")} AS brand_cosine
    FROM matches JOIN embedded USING (source, id))"""

MAIN_TITLES = """
main_titles AS (
    SELECT product_uid, product_title AS title FROM pairs
    WHERE product_uid IS NOT NULL AND product_title IS NOT NULL
    GROUP BY product_uid, product_title
    QUALIFY row_number() OVER (PARTITION BY product_uid ORDER BY count(*) DESC, product_title) = 1)"""

LATEST_EDITS = """
deciding AS (
    SELECT * FROM attribute_changes
    QUALIFY row_number() OVER (PARTITION BY product_uid, name ORDER BY changed_at DESC, change_id DESC) = 1)"""

MEAN_RATINGS = f"""
ratings AS (
    SELECT {normalized("search_term")} AS query, product_uid, avg(relevance) AS rating FROM rated_pairs
    WHERE query IS NOT NULL AND product_uid IS NOT NULL AND relevance IS NOT NULL
    GROUP BY ALL)"""
