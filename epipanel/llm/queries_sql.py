"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWER = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_PLAIN_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATES = f"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all({_LOWER}, {_WORD}) AS w FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([w[i : i + 4] for i in range(1, greatest(len(w) - 3, 2))]) AS shingle
        FROM words WHERE len(w) > 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    common AS (
        SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n_common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * n_common >= 75 * (x.n + y.n - n_common)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sizes
        UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id
    FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

REPEATED_WINDOWS = f"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS w FROM documents),
    words AS (SELECT doc_id, generate_subscripts(w, 1) AS place, unnest(w) AS word FROM texts),
    windows AS (
        SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
    repeated AS (SELECT passage, count(*) AS n FROM windows GROUP BY 1 HAVING n > 1),
    judged AS (
        SELECT doc_id, place, word,
               count(n) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 0 AS goes
        FROM windows LEFT JOIN repeated USING (passage))
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), ''))
               AS kept_sha256
    FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

BENCHMARK_OVERLAP = f"""
    WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWER}, {_PLAIN_WORD}) AS w FROM documents),
    items AS (SELECT item_id, regexp_extract_all({_LOWER}, {_PLAIN_WORD}) AS w FROM benchmark),
    wanted AS (
        SELECT item_id::VARCHAR AS item, least(len(w), 10) AS n,
               unnest([w[i : i + 9] for i in range(1, greatest(len(w) - 8, 2))]) AS passage
        FROM items WHERE len(w) > 0),
    windows AS (
        SELECT doc_id, n, generate_subscripts(w, 1) AS place,
               unnest([w[i : i + n - 1] for i in range(1, len(w) + 1)]) AS passage
        FROM texts, (SELECT DISTINCT n FROM wanted)),
    hits AS (
        SELECT doc_id, item, unnest(range(place, place + n)) AS word_no
        FROM windows JOIN wanted USING (n, passage)),
    totals AS (
        SELECT doc_id, count(DISTINCT word_no) AS n, count(DISTINCT item) AS n_found,
               string_agg(DISTINCT item, ',' ORDER BY item) AS found
        FROM hits GROUP BY doc_id)
    SELECT doc_id, len(w) AS n_words, coalesce(n, 0) AS n_hit, coalesce(n_found, 0) AS n_items,
           sha256(coalesce(found, '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM texts LEFT JOIN totals USING (doc_id)"""
