"""Naive DuckDB reference queries for the exact corpus jobs. Tests compare the job output against them."""

_LOWERCASE_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXT = _LOWERCASE_TEMPLATE.format("coalesce(text, '')")
_LINE_KEY = _LOWERCASE_TEMPLATE.format(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)
_ALPHANUMERIC_WORDS = rf"regexp_extract_all({_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE worded AS (SELECT doc_id, regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM worded WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(s) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (s) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

DEDUPLICATED_LINES = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (SELECT *, {_LINE_KEY} AS key FROM numbered),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS goes FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
items AS (SELECT DISTINCT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS w FROM benchmark),
windows AS (
    SELECT item_id, hash(w) AS item, i, w[i:i + 9] AS words
    FROM items, range(1, greatest(len(w) - 8, 2)) AS starts(i) WHERE len(w) > 0
),
runs AS (
    SELECT doc_id, unnest([w[i:i + 9] FOR i IN range(1, len(w) + 1)]) AS run, generate_subscripts(w, 1) AS place
    FROM docs
),
found AS (
    SELECT doc_id, item_id, item, place, len(words) AS width, place - i AS diagonal,
        place - row_number() OVER (PARTITION BY doc_id, item_id, item, place - i ORDER BY place) AS stretch
    FROM runs JOIN windows ON run[1] = words[1] AND run[:len(words)] = words
),
stretches AS (
    SELECT doc_id, count(*) + max(width) - 1 AS n FROM found GROUP BY doc_id, item_id, item, diagonal, stretch
),
hit AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids
    FROM (SELECT *, unnest(range(place, place + width)) AS word FROM found) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hit.n_hit IS NOT NULL AS contaminated,
    (SELECT coalesce(max(n), 0) FROM stretches WHERE stretches.doc_id = docs.doc_id) AS longest_match
FROM docs LEFT JOIN hit USING (doc_id)
"""
