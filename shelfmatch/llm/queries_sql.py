"""DuckDB equivalents of the queries in ``queries`` that can be expressed in SQL."""

URL_FILTER = r"""
WITH rules(verdict, host, path) AS (VALUES
    ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(rules.verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

SOURCE_SIZES = r"""
SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
FROM (SELECT *, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents)"""

LEXICAL_SEARCH = r"""
WITH terms AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents),
         unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                   '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS found(term)
    GROUP BY ALL
),
postings AS (SELECT id AS doc_id, term, tf FROM terms WHERE NOT is_item),
totals AS (SELECT count(DISTINCT doc_id) AS docs, sum(tf)::BIGINT AS length FROM postings),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, totals GROUP BY term, docs
),
factors AS (
    SELECT doc_id, 25 + (75 * sum(tf) * docs) // length AS m FROM postings, totals GROUP BY doc_id, docs, length
),
scores AS (
    SELECT asked.id AS item_id, doc_id,
           sum(asked.tf * w * ((1000000000 * postings.tf) // (1000 * postings.tf + 8 * m)))::BIGINT AS score
    FROM terms AS asked JOIN weights USING (term) JOIN postings USING (term) JOIN factors USING (doc_id)
    WHERE is_item GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""
