"""DuckDB SQL equivalents of the queries in ``cleaning``."""

from shelfmatch.queries import shared_sql as sql

FOLD_ACCENTS = f"""
SELECT row_id, {sql.fold_accents("desc_product")} AS desc_product, {sql.fold_accents("categoria")} AS categoria,
       {sql.fold_accents("marca")} AS marca, {sql.fold_accents("cor")} AS cor
FROM attribute_offers"""

CLEAN_TEXT = f"""
SELECT row_id, {sql.remove_special_chars("cor")} AS cor, desc_product, {sql.remove_special_chars("desc_product")} AS desc_clean
FROM attribute_offers"""

REMOVE_NOISE_TERMS = f"""
SELECT row_id, {sql.remove_noise("raw.desc_product")} AS desc_product,
       {sql.remove_noise("raw.desc_product", case_sensitive=True)} AS desc_case_sensitive
FROM text_offers raw"""

PARSE_PRICES = f"""
SELECT row_id, {sql.price("preco_medio")} AS price, {sql.parse_rounded_price("preco_medio")} AS price_rounded
FROM attribute_offers"""

UPPER_STRING_COLUMNS = f"""
SELECT row_id, {sql.upper("id_product")} AS id_product, {sql.upper("desc_product")} AS desc_product,
       {sql.upper("loja")} AS loja, {sql.upper("url")} AS url
FROM text_offers"""

TOKENIZE_DESCRIPTIONS = f"""
SELECT row_id, {sql.tokens("desc_product")} AS tokens, len(tokens)::INT AS token_count,
       {sql.stored_length("token_count")} AS stored_length
FROM text_offers"""

PREPARE_TEXT_CORPUS = f"SELECT id_product, position AS row_id, desc_product FROM {sql.select_text_offers('text_offers')}"

PREPARE_ATTRIBUTE_CORPUS = f"""
SELECT id_product, position AS row_id, * EXCLUDE (id_product, position)
FROM {sql.select_attribute_offers(sql.renumber_slots("attribute_offers"))}"""

PREPARE_TEXT_CATALOG = f"""
SELECT items.*, {sql.trim_to_null("marca")} AS marca FROM {sql.TEXT_ITEMS} items JOIN text_catalog ON query_id = row_id"""

PREPARE_ATTRIBUTE_CATALOG = f"SELECT * FROM {sql.ATTRIBUTE_ITEMS}"
