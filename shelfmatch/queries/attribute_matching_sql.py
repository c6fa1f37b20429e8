"""DuckDB SQL equivalents of the queries in ``attribute_matching``."""

from shelfmatch.queries import shared_sql as sql

_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name in ("catalog_desc", "similar_desc", *sql.TEXT_FIELDS[1:])
)
MATCH_ATTRIBUTES = f"{sql.WITH_COMPETITOR_HITS} SELECT * EXCLUDE (matched_fields) REPLACE ({_EMPTY_AS_NULL}) FROM hits"

MATCH_SAME_PRODUCT = (
    f"{sql.WITH_ATTRIBUTES} SELECT {sql.RANKING_COLUMNS} FROM {sql.SAME_PRODUCT_HITS}"
)

MATCH_EXACT_CATEGORY = f"""{sql.WITH_ATTRIBUTES}
SELECT {sql.RANKING_COLUMNS} FROM {sql.matches("items", "offers", sql.COMPETITOR_WEIGHTS, 20, "asked IN ('', offered)")}"""

MATCH_MIN_CLAUSES = f"""{sql.WITH_ATTRIBUTES}
SELECT {sql.RANKING_COLUMNS}, matched_fields FROM {sql.matches("items", "offers", sql.COMPETITOR_WEIGHTS, 20, sql.CATEGORY_OVERLAP_CONDITION, 3)}"""

_SCORING_HITS = sql.best(
    sql.pair_scores(
        "items", "offers", sql.COMPETITOR_WEIGHTS, sql.CATEGORY_OVERLAP_CONDITION
    ),
    20,
    "score > 0",
)
APPROX_ATTRIBUTE_MATCHES = f"""{sql.WITH_ATTRIBUTES}
SELECT query_id, sku, id_product, hit_rank, score FROM {_SCORING_HITS} JOIN items USING (query_id)"""

_CLASS_VALUES = ", ".join(
    f"coalesce({name}, '') AS {name}" for name in ("categoria", "cor", *sql.SLOTS)
)
ATTRIBUTE_CLASSES = f"""
SELECT {_CLASS_VALUES}, count(*) AS offers, min(id_product) AS first_offer FROM {sql.ATTRIBUTE_OFFERS} GROUP BY ALL"""

_KNOWN_SLOTS = ", ".join(
    f"if({slot} IN ('NAO INFORMADO', 'NAO SE APLICA', 'N/D'), NULL, {slot}) AS {slot}"
    for slot in sql.SLOTS
)
MATCH_WITHOUT_PLACEHOLDERS = f"""
WITH items AS MATERIALIZED (SELECT * REPLACE ({_KNOWN_SLOTS}) FROM {sql.ATTRIBUTE_ITEMS}),
offers AS MATERIALIZED (SELECT * REPLACE ({_KNOWN_SLOTS}) FROM {sql.ATTRIBUTE_OFFERS})
SELECT {sql.RANKING_COLUMNS} FROM {sql.matches("items", "offers", sql.COMPETITOR_WEIGHTS, 20, sql.CATEGORY_OVERLAP_CONDITION)}"""

SIMILAR_CATALOG_ITEMS = f"""
WITH items AS MATERIALIZED (
    SELECT * REPLACE (sku AS query_id), sku AS id_product
    FROM (FROM {sql.ATTRIBUTE_ITEMS} WHERE sku IS NOT NULL QUALIFY query_id = min(query_id) OVER (PARTITION BY sku))
),
asking_items AS (SELECT * EXCLUDE (id_product) FROM items),
other_items AS (SELECT * EXCLUDE (query_id) FROM items),
scores AS {sql.pair_scores("asking_items", "other_items", sql.COMPETITOR_WEIGHTS, sql.CATEGORY_OVERLAP_CONDITION)}
SELECT query_id AS sku, id_product AS similar_sku, hit_rank, score
FROM {sql.best("scores", 20, "query_id <> id_product")}"""

RERANK_TEXT_HITS = f"""{sql.WITH_ATTRIBUTES},
shortlist AS MATERIALIZED (
    SELECT query_id, id_product, hit_rank AS text_rank, score AS text_score
    FROM {sql.best(sql.pair_scores("items", "offers", sql.DESCRIPTION_WEIGHTS), 100)}
),
rescored AS (FROM shortlist JOIN {sql.pair_scores("items", "offers", sql.SAME_PRODUCT_WEIGHTS)} USING (query_id, id_product))
SELECT query_id, sku, id_product, hit_rank, score, text_rank, text_score
FROM {sql.best("rescored", 20)} JOIN items USING (query_id)"""

EXPLAIN_MATCH_SCORES = f"""{sql.WITH_COMPETITOR_HITS}
SELECT query_id, id_product, field, shared_terms, field_score::DOUBLE AS field_score,
       {sql.weight(sql.COMPETITOR_WEIGHTS)}::DOUBLE AS weight, weight * field_score AS contribution
FROM {sql.field_scores("items", "offers", list(sql.COMPETITOR_WEIGHTS), sql.CATEGORY_OVERLAP_CONDITION)}
SEMI JOIN hits USING (query_id, id_product)"""

REMATCH_AFTER_UPDATES = f"""{sql.WITH_COMPETITOR_HITS},
updated AS MATERIALIZED {sql.upsert_offers("offers", sql.ATTRIBUTE_UPDATES)},
later AS {sql.matches("items", "updated", sql.COMPETITOR_WEIGHTS, 20, sql.CATEGORY_OVERLAP_CONDITION)}
SELECT query_id, coalesce(earlier.sku, later.sku) AS sku, id_product, earlier.hit_rank AS old_rank,
       earlier.score AS old_score, later.hit_rank AS new_rank, later.score AS new_score,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
            WHEN old_rank = new_rank THEN 'stayed' ELSE 'moved' END AS status
FROM hits earlier FULL JOIN later USING (query_id, id_product)"""

CATALOG_CLAUSES = f"""
WITH items AS MATERIALIZED {sql.ATTRIBUTE_ITEMS}
SELECT *, {sql.weight(sql.COMPETITOR_WEIGHTS)}::DOUBLE AS competitor_weight,
       {sql.weight(sql.SAME_PRODUCT_WEIGHTS)}::DOUBLE AS same_product_weight
FROM (
    SELECT query_id, field, text_value, NULL::DOUBLE AS price_value
    FROM items UNPIVOT (text_value FOR field IN (desc_product, marca, cor, {sql.SLOT_LIST})) WHERE text_value <> ''
    UNION ALL SELECT query_id, 'preco_medio', NULL, preco_medio FROM items WHERE preco_medio <> 0
)"""

CATEGORY_COMPATIBILITY = f"""{sql.WITH_ATTRIBUTES}
SELECT asked AS catalog_categoria, offered AS offer_categoria, asked = offered AND asked <> '' AS same_category,
       catalog_rows, offers
FROM (SELECT coalesce(categoria, '') AS asked, count(*) AS catalog_rows FROM items GROUP BY ALL)
JOIN (SELECT coalesce(categoria, '') AS offered, count(*) AS offers FROM offers GROUP BY ALL) ON {sql.CATEGORY_OVERLAP_CONDITION}"""

_SEARCHED_TEXT = f"concat_ws(' ', desc_product, marca, cor, {sql.SLOT_LIST})"
UNMATCHED_CATALOG_ITEMS = f"""
({sql.WITH_TEXT_HITS}
SELECT 'text' AS match_mode, query_id, sku,
       if(len({sql.tokens("desc_product")}) = 0, 'nothing_to_search', 'nothing_shared') AS reason
FROM items ANTI JOIN hits USING (query_id))
UNION ALL
({sql.WITH_COMPETITOR_HITS}, categories AS (SELECT DISTINCT categoria AS offered FROM offers)
SELECT 'attributes', query_id, sku,
       CASE WHEN len({sql.tokens(_SEARCHED_TEXT)}) = 0 AND coalesce(preco_medio, 0) = 0 THEN 'nothing_to_search'
            WHEN categoria <> '' AND NOT EXISTS (FROM categories
            WHERE {sql.shares_category_token("categoria", "offered")})
            THEN 'no_offer_in_category' ELSE 'nothing_shared' END
FROM items ANTI JOIN hits USING (query_id))"""
