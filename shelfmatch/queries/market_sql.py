"""DuckDB SQL equivalents of the queries in ``market``."""

from shelfmatch.queries import shared_sql as sql

EQUAL_PRICE_OFFERS = f"""{sql.WITH_ATTRIBUTES}
SELECT query_id, sku, items.preco_medio, count(id_product) AS equal_offers,
       count(id_product) FILTER {sql.shares_category_token("items.categoria", "offers.categoria")}
           AS equal_offers_in_category
FROM items LEFT JOIN offers ON items.preco_medio::FLOAT = offers.preco_medio::FLOAT
WHERE items.preco_medio <> 0
GROUP BY ALL"""

COMPETITOR_PRICE_POSITION = f"""{sql.WITH_COMPETITOR_HITS}
SELECT query_id, sku, preco_medio AS catalog_price, count(price)::INT AS competitors, min(price) AS min_price,
       median(price) AS median_price, max(price) AS max_price,
       first(id_product ORDER BY price, id_product) AS cheapest_offer,
       if(competitors > 0 AND preco_medio > 0, count(*) FILTER (price < preco_medio), NULL)::INT AS cheaper_offers,
       if(preco_medio > 0, 100 * preco_medio / median_price, NULL) AS price_index
FROM items
LEFT JOIN (SELECT query_id, id_product, preco_medio AS price FROM hits WHERE score > 0 AND preco_medio > 0)
    USING (query_id)
GROUP BY query_id, sku, preco_medio"""

OFFER_PRICE_CHANGES = f"""
WITH steps AS (
    SELECT update_id, id_product, captured_at,
           coalesce(lag(preco_medio) OVER (PARTITION BY id_product ORDER BY captured_at, update_id), loaded)
               AS old_price,
           preco_medio AS new_price
    FROM {sql.ALL_ATTRIBUTE_UPDATES}
    LEFT JOIN (SELECT id_product, preco_medio AS loaded FROM {sql.ATTRIBUTE_OFFERS} WHERE preco_medio > 0)
        USING (id_product)
    WHERE id_product IS NOT NULL AND captured_at IS NOT NULL AND preco_medio > 0
)
SELECT *, 100 * (new_price - old_price) / old_price AS change_pct FROM steps WHERE old_price <> new_price"""

COMPETING_BRANDS = f"""{sql.WITH_COMPETITOR_HITS},
scored AS (
    SELECT coalesce(items.categoria, '') AS catalog_categoria, coalesce(hits.marca, '') AS marca, query_id, id_product,
           hits.preco_medio, row_number() OVER (PARTITION BY catalog_categoria, id_product) AS mention
    FROM hits JOIN items USING (query_id) WHERE score > 0
)
SELECT catalog_categoria, marca, count(*) AS hits, count(DISTINCT query_id) AS catalog_rows,
       count(DISTINCT id_product) AS offers,
       count(*) / sum(count(*)) OVER (PARTITION BY catalog_categoria) AS hit_share,
       avg(preco_medio) FILTER (mention = 1 AND preco_medio > 0) AS mean_price
FROM scored GROUP BY catalog_categoria, marca"""

ASSORTMENT_GAPS = f"""{sql.WITH_COMPETITOR_HITS},
market AS (
    SELECT coalesce(categoria, '') AS categoria, coalesce(marca, '') AS marca, count(*) AS offers,
           count(*) FILTER (id_product IN (SELECT id_product FROM hits WHERE score > 0)) AS matched_offers
    FROM offers GROUP BY 1, 2
),
own AS (SELECT coalesce(categoria, '') AS categoria, coalesce(marca, '') AS marca, count(DISTINCT sku) AS skus
FROM items GROUP BY 1, 2)
SELECT market.*, (offers - matched_offers) / offers AS unmatched_share, coalesce(skus, 0) AS catalog_skus
FROM market LEFT JOIN own USING (categoria, marca)"""

MATCH_COVERAGE_BY_CATEGORY = f"""{sql.WITH_COMPETITOR_HITS}
SELECT coalesce(items.categoria, '') AS categoria, count(DISTINCT query_id) AS catalog_rows,
       count(*) FILTER (hit_rank IS NULL) AS unmatched_rows, count(*) FILTER (hit_rank = 20 AND score > 0) AS full_rows,
       count(hit_rank) AS hits, count(*) FILTER (score = 0) AS zero_score_hits,
       count(hit_rank) FILTER (coalesce(hits.categoria, '') <> coalesce(items.categoria, '')) AS other_category_hits,
       avg(score) FILTER (hit_rank = 1) AS mean_best_score
FROM items LEFT JOIN hits USING (query_id) GROUP BY 1"""

ATTRIBUTE_AGREEMENT = f"""{sql.WITH_COMPETITOR_HITS},
cells AS (
    SELECT items.categoria, unnest([1, 2, 3, 4, 5, 6]) AS slot,
           unnest([{", ".join(f"items.{slot}" for slot in sql.SLOTS)}]) AS own,
           unnest([{", ".join(f"hits.{slot}" for slot in sql.SLOTS)}]) AS found
    FROM hits JOIN items USING (query_id) WHERE items.categoria <> ''
)
SELECT categoria, slot, {sql.label("labels", "slot")} AS label, count(*) AS hits,
       count(*) FILTER (own <> '' AND found <> '') AS comparable,
       count(*) FILTER (own <> '' AND own = found) AS agreeing,
       agreeing / nullif(comparable, 0) AS agreement
FROM cells LEFT JOIN {sql.LABEL_MAP} USING (categoria) GROUP BY categoria, slot, labels"""

COMPARE_WEIGHT_PROFILES = f"""{sql.WITH_COMPETITOR_HITS}
SELECT query_id, sku, len(competitor)::INT AS hits, len(list_intersect(competitor, same_product))::INT AS shared_hits,
       shared_hits / (2 * len(competitor) - shared_hits) AS jaccard,
       competitor[1] AS competitor_best, same_product[1] AS same_product_best
FROM (SELECT query_id, sku, list(id_product ORDER BY hit_rank) AS competitor FROM hits GROUP BY ALL)
JOIN (SELECT query_id, list(id_product ORDER BY hit_rank) AS same_product FROM {sql.SAME_PRODUCT_HITS} GROUP BY ALL)
USING (query_id)"""

PRODUCT_GROUPS = f"""{sql.WITH_ATTRIBUTES},
links AS MATERIALIZED (SELECT query_id, id_product FROM {sql.SAME_PRODUCT_HITS} WHERE round(normalized_score, 6) >= 60),
roots AS MATERIALIZED (
    WITH RECURSIVE reached(query_id, other) AS (
        SELECT query_id, query_id FROM items
        UNION
        SELECT reached.query_id, far.query_id
        FROM reached JOIN links near ON near.query_id = other JOIN links far USING (id_product)
    )
    SELECT query_id, min(other) AS group_id FROM reached GROUP BY query_id
),
members AS (
    SELECT 'item' AS member_type, query_id::VARCHAR AS member_id, group_id FROM roots
    UNION SELECT 'offer', id_product, group_id FROM links JOIN roots USING (query_id)
)
SELECT *, count(*) FILTER (member_type = 'item') OVER (PARTITION BY group_id) AS group_items,
       count(*) FILTER (member_type = 'offer') OVER (PARTITION BY group_id) AS group_offers
FROM members"""
