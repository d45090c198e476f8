"""DuckDB reference SQL for the expected results of the corpus queries. Enumerates all windows and pairs."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_NON_SPACE = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _build_ngrams_sql(table: str, key: str, width: str) -> str:
    """Build a subquery returning each n-gram (``run``) of ``width`` ``words`` with its 1-based ``start``."""
    starts = f"range(1, len(words) - {width} + 2)"
    return f"""(
        SELECT {key}, {width} AS width, unnest({starts}) AS start,
               unnest(list_transform({starts}, lambda i: array_to_string(words[i : i + {width} - 1], ' '))) AS run
        FROM {table} WHERE len(words) > 0)"""


BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC}) AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC}) AS words FROM benchmark),
wanted AS (SELECT DISTINCT item, width, run FROM {_build_ngrams_sql("items", "item", "least(10, len(words))")}),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS place
    FROM {_build_ngrams_sql("texts, (SELECT DISTINCT width AS size FROM wanted)", "doc_id", "size")}
    JOIN wanted USING (width, run))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_SPACE}) AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, run FROM {_build_ngrams_sql("texts", "doc_id", "least(4, len(words))")})),
links AS MATERIALIZED (
    SELECT a.doc_id AS reached, b.doc_id AS next FROM shingles a JOIN shingles b USING (run)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
paths AS (
    SELECT doc_id, doc_id AS reached FROM documents UNION SELECT doc_id, next FROM paths JOIN links USING (reached))
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM paths LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id) GROUP BY doc_id, size"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_NON_SPACE}) AS words FROM documents),
repeated AS (SELECT * FROM {_build_ngrams_sql("texts", "doc_id", "35")} QUALIFY count(*) OVER (PARTITION BY run) > 1),
kept AS (
    SELECT * FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + width)) AS place FROM repeated) USING (doc_id, place))
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN kept USING (doc_id) GROUP BY doc_id, n_words"""

EXACT_NEIGHBOURS = """
SELECT query.vec_id AS query_id, other.vec_id
FROM embeddings query JOIN embeddings other ON query.vec_id != other.vec_id WHERE query.vec_id % 20 = 0
QUALIFY row_number() OVER (
    PARTITION BY query_id
    ORDER BY list_inner_product(query.embedding::DOUBLE[], other.embedding::DOUBLE[]) DESC, other.vec_id) <= 20"""

# Five hex digits encode the same 20 bits as four Base32 digits.
_BASE32_DIGIT = (
    "(('0x' || substr(digest, i // 4 * 5 + 1, 5))::INT >> (15 - i % 4 * 5)) & 31"
)

ARCHIVED_CAPTURES = f"""
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda i: '{string.ascii_uppercase}234567'[({_BASE32_DIGIT}) + 1]), '')
           AS payload_digest,
       CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
             max(page_id) OVER (PARTITION BY payload) AS response FROM pages)"""

# The next two queries are only valid for tables that use these exact licence phrases and article markup.
CITED_LICENSES = """
SELECT doc_id, CASE WHEN text LIKE '%under the MIT License%' THEN 'mit'
                    WHEN text LIKE '%under the Apache License%' THEN 'apache'
                    WHEN text LIKE '%under the GNU General Public License%' THEN 'gpl'
                    WHEN text LIKE '%under CC BY-NC%' THEN 'cc-by-nc'
                    WHEN text LIKE '%All rights reserved%' THEN 'proprietary' ELSE 'unknown' END AS license
FROM documents"""

MARKED_ARTICLE_TEXTS = r"""
SELECT page_id, url, replace(replace(array_to_string(list_filter(blocks, lambda block: block != ''), E'\n\n'),
                             '&quot;', '"'), '&amp;', '&') AS text, length(text) AS n_chars
FROM (SELECT *, regexp_extract(coalesce(html, ''), '(?s)<article>.*</article>') AS article,
             list_transform(regexp_split_to_array(article, '<[^>]*>'),
                            lambda block: trim(regexp_replace(block, '\s+', ' ', 'g'))) AS blocks FROM pages)"""
