"""DuckDB SQL equivalents of the catalog jobs."""

from shelfscore.plans.shared_sql import (
    LATEST_EDITS,
    INPUTS,
    MAIN_TITLES,
    concat_distinct,
    match_score,
    words,
)

BRAND_TEXTS = """
SELECT product_uid, coalesce(string_agg(value, ' ' ORDER BY value), '') AS brand_text, count(value) AS n_values
FROM product_attributes
WHERE product_uid IS NOT NULL AND contains(lower(name), 'brand')
GROUP BY product_uid"""

PRODUCT_PROFILES = f"""
WITH {INPUTS}, {MAIN_TITLES},
products AS (
    SELECT product_uid FROM pairs
    UNION SELECT product_uid FROM product_descriptions
    UNION SELECT product_uid FROM product_attributes)
SELECT product_uid, {concat_distinct("title")} AS title, {concat_distinct("product_description")} AS description,
    {concat_distinct("value", "name = 'MFG Brand Name'")} AS brand,
    {concat_distinct("value", "contains(lower(name), 'color')")} AS color,
    {concat_distinct("value", "contains(lower(name), 'material')")} AS material,
    count(DISTINCT name) AS n_attributes
FROM products
LEFT JOIN main_titles USING (product_uid)
LEFT JOIN product_descriptions USING (product_uid)
LEFT JOIN product_attributes USING (product_uid)
WHERE product_uid IS NOT NULL
GROUP BY product_uid"""

CATALOG_GAPS = f"""
WITH {INPUTS},
counts AS (
    SELECT product_uid, count(*) FILTER (source = 'rated') AS n_rated,
        count(*) FILTER (source = 'unrated') AS n_unrated,
        (SELECT count(*) FROM product_descriptions d WHERE d.product_uid = p.product_uid) AS n_descriptions,
        (SELECT count(*) FROM brand_rows b WHERE b.product_uid = p.product_uid) AS n_brands
    FROM pairs p WHERE product_uid IS NOT NULL GROUP BY product_uid)
SELECT *, (n_rated + n_unrated) * (greatest(n_descriptions, 1) * greatest(n_brands, 1) - 1) AS extra_rows
FROM counts WHERE n_descriptions <> 1 OR n_brands <> 1"""

ATTRIBUTE_NAME_PROFILE = """
WITH used AS (SELECT DISTINCT * FROM product_attributes WHERE product_uid IS NOT NULL AND name IS NOT NULL),
counted AS (SELECT *, count(value) OVER (PARTITION BY name, value) AS n FROM used)
SELECT name, count(DISTINCT product_uid) AS n_products,
    count(DISTINCT product_uid) / (SELECT count(DISTINCT product_uid) FROM used) AS coverage,
    count(*) - count(value) AS n_null_values, count(DISTINCT value) AS n_distinct_values,
    first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_value_products
FROM counted GROUP BY name"""

_MERGED = f"""{LATEST_EDITS},
merged AS (
    SELECT product_uid, name, value, change_id FROM deciding WHERE NOT removed
    UNION ALL
    SELECT product_uid, name, value, NULL FROM product_attributes ANTI JOIN deciding USING (product_uid, name)
    WHERE product_uid IS NOT NULL OR name IS NOT NULL OR value IS NOT NULL)"""

MERGED_ATTRIBUTES = f"WITH {_MERGED} SELECT * FROM merged"

PAIRS_WITH_CHANGED_BRAND = f"""
WITH {INPUTS}, {_MERGED},
old AS (SELECT product_uid, {concat_distinct("value")} AS brand FROM brand_rows GROUP BY 1),
new AS (SELECT product_uid, {concat_distinct("value")} AS brand FROM merged WHERE name = 'MFG Brand Name' GROUP BY 1),
compared AS (
    SELECT source, id, product_uid, {words("search_term")} AS q,
        coalesce(old.brand, '') AS old_brand, coalesce(new.brand, '') AS new_brand
    FROM pairs LEFT JOIN old USING (product_uid) LEFT JOIN new USING (product_uid))
SELECT * EXCLUDE (q), {match_score("q", words("old_brand"))} AS old_brand_match,
    {match_score("q", words("new_brand"))} AS new_brand_match
FROM compared WHERE old_brand <> new_brand"""
