"""DuckDB SQL equivalents of the queries in ``learning`` that do not require a model."""

from shelfmatch.queries import shared_sql as sql

# ``verdicts`` has the latest non-null verdict per known item-offer pair; ``judged`` has the reviewed catalog rows.
_WITH_VERDICTS = f"""{sql.WITH_ATTRIBUTES},
verdicts AS MATERIALIZED (
    SELECT query_id, sku, id_product, arg_max(is_match, review_id) AS is_match
    FROM (
        SELECT review_id, {sql.upper(sql.strip("sku"))} AS sku, {sql.upper(sql.strip("id_product"))} AS id_product,
               is_match
        FROM match_reviews WHERE is_match IS NOT NULL
    )
    JOIN (SELECT sku, min(query_id) AS query_id FROM items GROUP BY sku) USING (sku)
    SEMI JOIN offers USING (id_product)
    GROUP BY ALL
),
judged AS MATERIALIZED (FROM items SEMI JOIN verdicts USING (query_id))"""

_SCORE_COLUMNS = ", ".join(
    f"coalesce(max(field_score) FILTER (field = '{name}'), 0)::DOUBLE AS {name.removesuffix('_product')}_score"
    for name in ("desc_product", "marca", "cor", *sql.SLOTS)
)
SCORE_REVIEWED_PAIRS = f"""{_WITH_VERDICTS}
SELECT sku, id_product, is_match, {_SCORE_COLUMNS}, count(*) FILTER (field = 'preco_medio') > 0 AS price_equal
FROM verdicts LEFT JOIN {sql.field_scores("judged", "offers", list(sql.COMPETITOR_WEIGHTS))} USING (query_id, id_product)
GROUP BY sku, id_product, is_match"""

EVALUATE_WEIGHT_PROFILES = f"""{_WITH_VERDICTS},
hits AS MATERIALIZED (
    SELECT 'competitor' AS profile, * FROM {sql.matches("items", "offers", sql.COMPETITOR_WEIGHTS, 20, sql.CATEGORY_OVERLAP_CONDITION)}
    UNION ALL SELECT 'same_product', * FROM {sql.SAME_PRODUCT_HITS}
),
accepted AS (FROM verdicts WHERE is_match),
cuts AS (SELECT profile, unnest([1, 10, 20]) AS k FROM (VALUES ('competitor'), ('same_product')) profiles(profile)),
per_item AS (
    SELECT profile, k, count(*) AS judged, count(*) FILTER (is_match) AS right_hits,
           min(hit_rank) FILTER (is_match) AS earliest
    FROM hits JOIN verdicts USING (query_id, id_product) JOIN cuts USING (profile)
    WHERE hit_rank <= k AND query_id IN (SELECT query_id FROM accepted)
    GROUP BY profile, k, query_id
)
SELECT profile, k, (SELECT count(DISTINCT sku) FROM accepted) AS skus, coalesce(sum(judged), 0)::BIGINT AS judged_hits,
       coalesce(sum(right_hits), 0)::BIGINT AS accepted_hits,
       accepted_hits / nullif(judged_hits, 0) AS judged_precision,
       accepted_hits / (SELECT nullif(count(*), 0) FROM accepted) AS recall,
       coalesce(sum(1 / earliest), 0) / (SELECT nullif(count(DISTINCT sku), 0) FROM accepted) AS mrr
FROM cuts LEFT JOIN per_item USING (profile, k) GROUP BY profile, k"""

_SCORES_BY_SETTING = " UNION ALL ".join(
    f"""SELECT {k1}::DOUBLE AS k1, {b}::DOUBLE AS b, sku, is_match, coalesce(field_score, 0) AS score
    FROM verdicts LEFT JOIN {sql.field_scores("judged", "offers", ["desc_product"], k1=k1, b=b)}
        USING (query_id, id_product)"""
    for k1 in (0.6, 1.2, 2.0)
    for b in (0.25, 0.75, 1.0)
)
TUNE_TEXT_SCORING = f"""{_WITH_VERDICTS},
scores AS MATERIALIZED ({_SCORES_BY_SETTING}),
margins AS (
    SELECT k1, b, good.score - bad.score AS margin
    FROM (FROM scores WHERE is_match) good JOIN (FROM scores WHERE NOT is_match) bad USING (k1, b, sku)
),
settings AS (
    SELECT k1, b, count(margin) AS comparisons, count(*) FILTER (margin > 1e-7) AS wins,
           count(*) FILTER (abs(margin) <= 1e-7) AS ties, (wins + ties / 2) / nullif(comparisons, 0) AS concordance
    FROM (SELECT k1, unnest([0.25e0, 0.75e0, 1e0]) AS b FROM (VALUES (0.6e0), (1.2e0), (2e0)) grid(k1))
    LEFT JOIN margins USING (k1, b) GROUP BY k1, b
)
SELECT *, row_number() OVER (ORDER BY concordance DESC, k1, b) = 1 AS best FROM settings"""
