"""DuckDB SQL equivalents of the queries in ``deliveries``."""

from shelfmatch.queries import shared_sql as sql

_FIELDS = ["desc_product", "preco_medio", "categoria", "marca", "cor", *sql.SLOTS]
_DETAIL_HEADERS = [
    "categoria",
    "marca",
    "cor",
    *(f"atributo {number}" for number in range(3, 9)),
]

# ``cells`` has one row per field of each record; ``files`` has each file's validation status. Record 0 is the header.
_WITH_FILES = rf"""
WITH layouts(layout, sep, required) AS (VALUES
    ('text_corpus', ';', ['id_product', 'desc_product']),
    ('text_catalog', ';', ['ean', 'nome']),
    ('attribute_corpus', ';', {["id_product", "desc_product", "preco medio", *_DETAIL_HEADERS]}),
    ('attribute_catalog', ',', {["sku", "nome", "preço", *_DETAIL_HEADERS]})
),
pieces AS (
    SELECT file_id, unnest(found) AS piece, generate_subscripts(found, 1) AS place
    FROM (
        SELECT file_id, regexp_extract_all(
            regexp_replace(csv_text, '^\x{{FEFF}}', '') || chr(10),
            '(?s)[ \t\x0B\f\r]*(?:"(?:[^"\\]|\\.)*")?[^' || sep || '\n]*[' || sep || '\n]') AS found
        FROM csv_exports JOIN layouts USING (layout)
    )
),
placed AS (
    SELECT file_id, place, {sql.strip("piece[:-2]")} AS raw,
           count(*) FILTER (piece[-1] = chr(10)) OVER (
               PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM pieces
),
cells AS MATERIALIZED (
    SELECT file_id, (dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 1)::INT AS record_no,
           row_number() OVER (PARTITION BY file_id, line ORDER BY place) AS column_no,
           nullif(if(raw LIKE '"%"', regexp_replace(raw[2:-2], '\\(["\\])', '\1', 'g'), raw), '') AS value
    FROM (FROM placed QUALIFY raw <> '' OR count(*) OVER (PARTITION BY file_id, line) > 1)
),
lines AS MATERIALIZED (SELECT file_id, record_no, list(value ORDER BY column_no) AS cells FROM cells GROUP BY ALL),
files AS MATERIALIZED (
    SELECT file_id, layout, required, header,
           if(header IS NULL, NULL, len(list_filter(
               required, lambda name: len(list_filter(header, lambda found: found = name)) <> 1)))::INT
                   AS missing_columns,
           CASE WHEN required IS NULL THEN 'unknown_layout' WHEN header IS NULL THEN 'empty'
                WHEN missing_columns > 0 THEN 'missing_columns' ELSE 'ok' END AS status
    FROM csv_exports LEFT JOIN layouts USING (layout)
    LEFT JOIN (
        SELECT file_id, list_transform(cells, lambda name: lower({sql.strip("name")})) AS header
        FROM lines WHERE record_no = 0
    ) USING (file_id)
),
records AS MATERIALIZED (
    SELECT file_id, record_no, layout, len(cells) <> len(header) AS ragged,
           list_transform(required, lambda name: cells[list_position(header, name)]) AS picked
    FROM lines JOIN files USING (file_id) WHERE status = 'ok' AND record_no > 0
)"""


def _records_sql(layout_suffix: str, key_column: str) -> str:
    column_names = [key_column, *_FIELDS]
    columns = ", ".join(
        f"picked[{position}] AS {name}"
        for position, name in enumerate(column_names, start=1)
    )
    return f"(SELECT file_id, record_no, layout, {columns}, ragged FROM records WHERE layout LIKE '%{layout_suffix}')"


def _valid_records_sql(layout: str, key_column: str) -> str:
    """Build a subquery for a layout's non-ragged records, exposing both canonical and raw column names."""
    return f"""(
        SELECT *, struct_pack(file_id, record_no) AS row_id, {key_column} AS ean, desc_product AS nome, preco_medio AS preco
        FROM {_records_sql(layout, key_column)} WHERE NOT ragged
    )"""


VALIDATE_EXPORT_FILES = f"""{_WITH_FILES}
SELECT file_id, files.layout, status, missing_columns, if(status = 'ok', count(record_no), NULL) AS records,
       if(status = 'ok', count(*) FILTER (ragged), NULL) AS ragged_records
FROM files LEFT JOIN records USING (file_id)
GROUP BY file_id, files.layout, status, missing_columns"""

READ_OFFER_EXPORTS = (
    f"{_WITH_FILES} SELECT * FROM {_records_sql('corpus', 'id_product')}"
)

READ_CATALOG_EXPORTS = f"{_WITH_FILES} SELECT * FROM {_records_sql('catalog', 'sku')}"

INFER_EXPORT_TYPES = rf"""{_WITH_FILES},
columns AS (
    SELECT file_id, layout, generate_subscripts(required, 1) AS place,
           [if(layout LIKE '%corpus', 'id_product', 'sku')] || {_FIELDS} AS names
    FROM files WHERE status = 'ok'
),
found AS (
    SELECT file_id, columns.layout, names[place] AS column_name, picked[place] AS value,
           if(regexp_full_match(value, '[+-]?[0-9]+'), try_cast(value AS BIGINT), NULL) AS number
    FROM columns LEFT JOIN records USING (file_id)
)
SELECT file_id, layout, column_name,
       CASE count(value)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(number AS INT)) THEN 'int'
           WHEN count(number) THEN 'bigint'
           WHEN count_if(regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')) THEN 'double'
           WHEN count_if(lower(value) IN ('true', 'false')) THEN 'boolean'
           ELSE 'string' END AS inferred_type,
       count(value) AS filled,
       if(inferred_type LIKE '%int', count(*) FILTER (value <> number::VARCHAR), NULL) AS altered
FROM found GROUP BY file_id, layout, column_name"""

LOAD_OFFER_DELIVERIES = f"""{_WITH_FILES},
offers AS (
    SELECT 'attribute_corpus' AS layout, *
    FROM {sql.deduplicate_by_id(sql.select_attribute_offers(_valid_records_sql("attribute_corpus", "id_product")))}
    UNION ALL BY NAME
    SELECT 'text_corpus' AS layout, * FROM {sql.deduplicate_by_id(sql.select_text_offers(_valid_records_sql("text_corpus", "id_product")))}
),
origins AS (
    SELECT layout, if(layout = 'text_corpus', id, upper(id)) AS id_product, max(file_id) AS file_id
    FROM (SELECT *, {sql.strip("picked[1]")} AS id FROM records WHERE NOT ragged) GROUP BY ALL
)
SELECT * FROM origins JOIN offers USING (layout, id_product)"""

MATCH_TEXT_FROM_EXPORTS = f"""{_WITH_FILES},
items AS MATERIALIZED {sql.select_text_queries(_valid_records_sql("text_catalog", "sku"))},
offers AS MATERIALIZED {sql.deduplicate_by_id(sql.select_text_offers(_valid_records_sql("text_corpus", "id_product")))}
SELECT query_id.file_id, query_id.record_no, * EXCLUDE (query_id, matched_fields)
FROM {sql.matches("items", "offers", sql.DESCRIPTION_WEIGHTS, 100)}"""

REPORT_FROM_EXPORTS = f"""{_WITH_FILES},
items AS MATERIALIZED {sql.select_attribute_queries(_valid_records_sql("attribute_catalog", "sku"))},
offers AS MATERIALIZED {sql.deduplicate_by_id(sql.select_attribute_offers(_valid_records_sql("attribute_corpus", "id_product")))},
hits AS MATERIALIZED {sql.matches("items", "offers", sql.COMPETITOR_WEIGHTS, 20, sql.CATEGORY_OVERLAP_CONDITION)}
{sql.report("hits", "items")}"""
