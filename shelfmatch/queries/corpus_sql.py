"""DuckDB SQL equivalents of the queries in ``corpus``."""

from shelfmatch.queries import shared_sql as sql


def _load_counts_sql(corpus: str, raw_table: str, stored_offers: str) -> str:
    return f"""
    SELECT '{corpus}' AS corpus, (SELECT count(*) FROM {raw_table}) AS rows_read,
           (SELECT count(*) FROM {raw_table} WHERE {sql.trim_to_null("id_product")} IS NULL) AS rows_without_id,
           (SELECT count({sql.trim_to_null("id_product")}) FROM {raw_table}) - count(*) AS rows_replaced,
           count(*) AS offers_stored, count(*) FILTER (len({sql.tokens("desc_product")}) = 0) AS offers_without_tokens
    FROM {stored_offers}"""


LOAD_COUNTS = f"""
{_load_counts_sql("text", "text_offers", sql.TEXT_OFFERS)}
UNION ALL {_load_counts_sql("attributes", "attribute_offers", sql.ATTRIBUTE_OFFERS)}"""

RELOAD_TEXT_CORPUS = (
    f"SELECT * FROM {sql.upsert_offers(sql.TEXT_OFFERS, sql.TEXT_UPDATES)}"
)

RELOAD_ATTRIBUTE_CORPUS = (
    f"SELECT * FROM {sql.upsert_offers(sql.ATTRIBUTE_OFFERS, sql.ATTRIBUTE_UPDATES)}"
)

_CLASS_VALUES = ", ".join(
    f"coalesce({name}, '') AS {name}" for name in ("categoria", "cor", *sql.SLOTS)
)
REFRESH_ATTRIBUTE_CLASSES = f"""
SELECT * EXCLUDE (id_product, later),
       count(*) FILTER (NOT later) AS offers_before, min(id_product) FILTER (NOT later) AS first_before,
       count(*) FILTER (later) AS offers_after, min(id_product) FILTER (later) AS first_after
FROM (
    SELECT {_CLASS_VALUES}, id_product, false AS later FROM {sql.ATTRIBUTE_OFFERS}
    UNION ALL SELECT {_CLASS_VALUES}, id_product, true FROM ({RELOAD_ATTRIBUTE_CORPUS})
)
GROUP BY ALL HAVING offers_before <> offers_after OR first_before <> first_after"""

RETIRE_STALE_OFFERS = f"""
WITH seen AS (
    SELECT {sql.upper(sql.trim_to_null("id_product"))} AS id_product, max(received_at) AS latest FROM offer_updates GROUP BY 1
),
span AS (SELECT min(received_at) AS earliest, max(received_at) - INTERVAL 28 DAYS AS cutoff FROM offer_updates)
SELECT id_product, coalesce(latest, earliest) AS last_seen, coalesce(last_seen < cutoff, false) AS retired,
       offers.* EXCLUDE (id_product, status)
FROM ({RELOAD_ATTRIBUTE_CORPUS}) offers LEFT JOIN seen USING (id_product), span"""

REFRESH_TERM_STATISTICS = f"""
SELECT term, count(*) FILTER (NOT later) AS df_before, count(*) FILTER (later) AS df_after
FROM (
    SELECT term, false AS later FROM {sql.postings(sql.TEXT_OFFERS, "id_product", ["desc_product"])}
    UNION ALL SELECT term, true FROM {sql.postings(f"({RELOAD_TEXT_CORPUS})", "id_product", ["desc_product"])}
)
GROUP BY term HAVING df_before <> df_after"""

_WITH_POSTINGS = f"""
WITH offers AS MATERIALIZED {sql.ATTRIBUTE_OFFERS},
postings AS {sql.postings("offers", "id_product", sql.TEXT_FIELDS)}"""

TERM_POSTINGS = f"{_WITH_POSTINGS} SELECT *, {sql.stored_length('token_count')} AS stored_length FROM postings"

TERM_STATISTICS = f"""{_WITH_POSTINGS}
SELECT field, term, count(*) AS df, sum(tf)::BIGINT AS total_tf, ln(1 + (n - df + 0.5e0) / (df + 0.5e0)) AS idf
FROM postings JOIN (SELECT field, count(DISTINCT id_product) AS n FROM postings GROUP BY field) USING (field)
GROUP BY field, term, n"""

FIELD_STATISTICS = f"""{_WITH_POSTINGS}
SELECT corpus, field, count(DISTINCT id_product) AS n_docs, coalesce(sum(tf), 0)::BIGINT AS total_tokens,
       total_tokens / nullif(n_docs, 0) AS avgdl, count(DISTINCT term) AS distinct_terms
FROM (SELECT 'attributes' AS corpus, unnest({sql.TEXT_FIELDS}) AS field UNION ALL SELECT 'text', 'desc_product')
LEFT JOIN (
    SELECT 'attributes' AS corpus, * FROM postings
    UNION ALL SELECT 'text', * FROM {sql.postings(sql.TEXT_OFFERS, "id_product", ["desc_product"])}
) USING (corpus, field)
GROUP BY corpus, field"""

_LABELLED_SLOTS = ", ".join(
    f"{sql.label('labels', slot_number)} || ': ' || coalesce({slot}, 'None') AS {slot}"
    for slot_number, slot in enumerate(sql.SLOTS, start=1)
)
LABEL_OFFER_ATTRIBUTES = f"""
SELECT id_product, categoria, {_LABELLED_SLOTS} FROM {sql.ATTRIBUTE_OFFERS}
LEFT JOIN {sql.LABEL_MAP} USING (categoria)"""

SLOT_VALUE_PROFILE = f"""
WITH cells AS (
    SELECT categoria, unnest([1, 2, 3, 4, 5, 6]) AS slot, unnest([{sql.SLOT_LIST}]) AS cell
    FROM {sql.ATTRIBUTE_OFFERS} WHERE categoria <> ''
),
counted AS (SELECT categoria, slot, nullif(cell, '') AS value, count(*) AS n FROM cells GROUP BY ALL)
SELECT categoria, slot, labels IS NOT NULL AS in_label_map, {sql.label("labels", "slot")} AS label,
       sum(n)::BIGINT AS offers, coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS filled,
       count(value) AS distinct_values, first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counted LEFT JOIN {sql.LABEL_MAP} USING (categoria)
GROUP BY categoria, slot, labels"""
