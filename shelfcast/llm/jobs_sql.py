"""DuckDB reference queries for the :mod:`shelfcast.llm.jobs` results expressible in SQL."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

CONTAMINATION_BY_DOCUMENT = f"""
WITH items AS (
    SELECT item_id, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark
),
phrases AS (
    SELECT item_id, width,
        unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM items WHERE width > 0
),
texts AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS first_word,
        unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM phrases)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS found
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, first_word + unnest(range(width)) AS word
        FROM windows JOIN phrases USING (phrase)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
    found IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

CORE_LICENSE_PHRASES = f"""
WITH texts AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
places AS (
    SELECT doc_id, len(words) AS n_words, [
        CASE WHEN words[i + 1:i + 4] = ['under', 'the', 'mit', 'license'] THEN 'mit'
            WHEN words[i + 1:i + 4] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
            WHEN words[i + 1:i + 3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc'
        END FOR i IN range(len(words))
    ] AS label_at
    FROM texts
),
starts AS (
    SELECT *, [i FOR i IN range(n_words) IF label_at[i + 1] IS NOT NULL] AS found FROM places
)
SELECT doc_id, n_words, len(found) AS n_base, list_min(found) AS first_word,
    list_max(found) AS last_word,
    coalesce(array_to_string(list_sort(list_distinct(label_at)), ','), '') AS base_labels
FROM starts
"""
