"""DuckDB reference SQL for the queries in ``text_matching``."""

from shelfmatch.queries import shared_sql as sql

MATCH_TEXT = f"{sql.WITH_TEXT_HITS} SELECT * EXCLUDE (matched_fields) FROM hits"

RESUME_CATALOG_MATCH = f"{sql.WITH_TEXT_HITS} SELECT {sql.RANKING_COLUMNS} FROM hits"

ARCHIVE_MATCH_RUNS = f"""{sql.WITH_TEXT_HITS}
SELECT * EXCLUDE (matched_fields)
FROM (VALUES ('20260427_0900', 100), ('20260427_0900', 1), ('20260428_0900', 1)) runs(run_stamp, k)
JOIN hits ON hit_rank <= k"""

_SYMMETRIC_NAME = sql.upper(
    sql.remove_special_chars(
        sql.remove_noise(sql.fold_accents(sql.trim_to_null("nome")))
    )
)
MATCH_TEXT_SYMMETRIC = f"""
WITH items AS MATERIALIZED {sql.select_text_queries("text_catalog", _SYMMETRIC_NAME)},
offers AS MATERIALIZED {sql.SYMMETRIC_OFFERS}
SELECT {sql.RANKING_COLUMNS} FROM {sql.matches("items", "offers", sql.DESCRIPTION_WEIGHTS, 100)}"""

BEST_OFFER_PER_ITEM = f"""{sql.WITH_TEXT_HITS}
SELECT query_id, items.sku, id_product, similar_desc, score, runner_up_score,
       {sql.text_equals("catalog_desc", "similar_desc")} AS same_description
FROM items
LEFT JOIN (FROM hits WHERE hit_rank = 1) USING (query_id)
LEFT JOIN (SELECT query_id, score AS runner_up_score FROM hits WHERE hit_rank = 2) USING (query_id)"""


def route_offers(offers: str, key: str) -> str:
    """Left join each row of ``offers`` to its top-ranked catalog match."""
    return f"""
    WITH arriving AS MATERIALIZED (SELECT *, {key} AS query_id FROM {offers}),
    names AS MATERIALIZED (SELECT query_id AS id_product, sku, desc_product FROM {sql.TEXT_ITEMS})
    SELECT arriving.* EXCLUDE (query_id, desc_product), found.id_product AS query_id, sku, score
    FROM arriving
    LEFT JOIN {sql.best(sql.pair_scores("arriving", "names", sql.DESCRIPTION_WEIGHTS), 1)} found USING (query_id)
    LEFT JOIN names ON names.id_product = found.id_product"""


MATCH_OFFERS_TO_CATALOG = route_offers(sql.TEXT_OFFERS, "id_product")

SEARCH_DESCRIPTIONS = f"""
WITH offers AS MATERIALIZED {sql.TEXT_OFFERS},
requests AS (SELECT DISTINCT request_id AS query_id, query_text AS desc_product, max_hits FROM search_requests)
SELECT query_id AS request_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id_product)::INT AS hit_rank,
       id_product, offers.desc_product AS similar_desc, score
FROM {sql.pair_scores("requests", "offers", sql.DESCRIPTION_WEIGHTS)} JOIN requests USING (query_id)
JOIN offers USING (id_product)
QUALIFY hit_rank <= coalesce(max_hits, 10)"""

SEARCH_LONG_TEXTS = f"""
WITH passages AS (SELECT item_id AS query_id, text AS desc_product FROM benchmark),
texts AS (SELECT doc_id AS id_product, text AS desc_product FROM documents)
SELECT query_id AS item_id, id_product AS doc_id, hit_rank, score
FROM {sql.best(sql.pair_scores("passages", "texts", sql.DESCRIPTION_WEIGHTS, exact=True), 10)}"""


def _document_frequencies(source: str, key: str, alias: str) -> str:
    return f"(SELECT term, count(*) AS {alias} FROM {sql.postings(source, key, ['desc_product'])} GROUP BY term)"


UNKNOWN_CATALOG_TERMS = f"""
SELECT term, catalog_rows, coalesce(stored, 0) AS offers, coalesce(alike, 0) AS offers_if_symmetric
FROM {_document_frequencies(sql.TEXT_ITEMS, "query_id", "catalog_rows")}
LEFT JOIN {_document_frequencies(sql.TEXT_OFFERS, "id_product", "stored")} USING (term)
LEFT JOIN {_document_frequencies(sql.SYMMETRIC_OFFERS, "id_product", "alike")} USING (term)
WHERE stored IS NULL OR stored < alike"""
