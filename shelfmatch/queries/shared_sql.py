"""Shared SQL fragments for the DuckDB reference queries used to test the Spark queries.

The SQL favors readability over performance: it scores every pair that shares a term. It shares
no code or constants with the Spark implementation.
"""

SLOTS = [f"atributo_{number}" for number in range(1, 7)]
SLOT_LIST = ", ".join(SLOTS)
TEXT_FIELDS = ["desc_product", "categoria", "marca", "cor", *SLOTS]

_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"
_TOKEN_UNIT_PATTERN = (
    r"(?:\pL[\pL\pM]*(?:[.:''’]\pL[\pL\pM]*)*|\p{Nd}+(?:[.,;''’]\p{Nd}+)*)"
)
_ACCENTED = "àáâãäåāăąèéêëēĕėęěìíîïĩīĭįòóôõöōŏőøùúûüũūŭůűųýÿŷçćĉċčđďñńņňśŝşšţťŧźżž"
_UNACCENTED = "aaaaaaaaaeeeeeeeeeiiiiiiiiooooooooouuuuuuuuuuyyycccccddnnnnsssstttzzz"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def trim_to_null(text: str) -> str:
    return f"nullif({strip(text)}, '')"


def upper(text: str) -> str:
    return f"upper(replace({text}, 'ß', 'SS'))"


def fold_accents(text: str) -> str:
    folded = f"translate({text}, '{_ACCENTED}{_ACCENTED.upper()}ŉſ`´ˆ˜¨', '{_UNACCENTED}{_UNACCENTED.upper()}ns')"
    for letter, replacement in (
        ("æ", "ae"),
        ("Æ", "AE"),
        ("œ", "oe"),
        ("Œ", "OE"),
        ("ß", "ss"),
    ):
        folded = f"replace({folded}, '{letter}', '{replacement}')"
    return folded


def remove_special_chars(text: str) -> str:
    normalized = f"""regexp_replace(replace(replace({text}, '"items":', ''), '-', ' '), '{_WHITESPACE_PATTERN}+', ' ', 'g')"""
    return f"trim(regexp_replace({normalized}, '[^A-Za-z0-9 ]', '', 'g'), ' ')"


def remove_noise(text: str, case_sensitive: bool = False) -> str:
    segments = rf"regexp_extract_all({text}, '(?s)(?:\pL\p{{Mn}}*|[\p{{Nd}}_])+|.')"
    word = "piece" if case_sensitive else "translate(piece, 'acdeilnotu', 'ACDEILNOTU')"
    filtered = f"list_filter({segments}, lambda piece: {word} NOT IN ('OUTLET', 'ANUNCIO', 'OLD'))"
    joined = f"CASE WHEN {text} IS NOT NULL THEN coalesce(array_to_string({filtered}, ''), '') END"
    return f"regexp_replace({joined}, '{_WHITESPACE_PATTERN}+', ' ', 'g')"


def _extract_price_text(text: str) -> str:
    normalized = f"replace(replace(replace({text}, 'R$ ', ''), '.', ''), ',', '.')"
    return rf"regexp_extract({strip(normalized)}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')"


def price(text: str) -> str:
    return f"try_cast({_extract_price_text(text)} AS DOUBLE)"


def parse_rounded_price(text: str) -> str:
    return f"round(try_cast({_extract_price_text(text)} AS DECIMAL(38, 12)), 2)::VARCHAR::DOUBLE"


def tokens(text: str) -> str:
    return f"regexp_extract_all(lower(coalesce({text}, '')), '_*{_TOKEN_UNIT_PATTERN}(?:{_TOKEN_UNIT_PATTERN}|_)*')"


def stored_length(token_count: str) -> str:
    dropped_bits = f"(length(bin({token_count} - 24)) - 4)"
    return f"(CASE WHEN {token_count} <= 40 THEN {token_count} ELSE 24 + ((({token_count} - 24) >> {dropped_bits}) << {dropped_bits}) END)::INT"


def text_equals(left: str, right: str) -> str:
    whitespace = r"[\t-\r\x85\pZ]+"
    left, right = (
        f"lower(regexp_replace({side}, '^{whitespace}|{whitespace}$', '', 'g'))"
        for side in (left, right)
    )
    return f"coalesce({left} = {right}, false)"


def shares_category_token(query_category: str, offer_category: str) -> str:
    return f"(coalesce({query_category}, '') = '' OR list_has_any({tokens(query_category)}, {tokens(offer_category)}))"


def renumber_slots(table: str) -> str:
    """Select from a raw attribute table, renumbering its attribute slots to start at 1."""
    source_columns = ", ".join(f"atributo_{number}" for number in range(3, 9))
    renamed_columns = ", ".join(
        f"raw.atributo_{number + 2} AS atributo_{number}" for number in range(1, 7)
    )
    return f"(SELECT * EXCLUDE ({source_columns}), {renamed_columns} FROM {table} raw)"


def deduplicate_by_id(source: str) -> str:
    return f"""(
        SELECT * EXCLUDE (position) FROM {source} WHERE id_product IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id_product ORDER BY position DESC) = 1
    )"""


def select_text_offers(
    source: str,
    order_column: str = "row_id",
    description: str = remove_noise(trim_to_null("desc_product")),
) -> str:
    return f"""(
        SELECT {order_column} AS position, {trim_to_null("id_product")} AS id_product, {description} AS desc_product FROM {source}
    )"""


def _normalized_attribute_columns() -> str:
    columns = [
        f"{remove_special_chars(upper(fold_accents(trim_to_null(name))))} AS {name}"
        for name in ("categoria", "marca", "cor")
    ]
    return ", ".join(
        [
            *columns,
            *(f"{upper(fold_accents(trim_to_null(slot)))} AS {slot}" for slot in SLOTS),
        ]
    )


def select_attribute_offers(
    source: str, order_column: str = "row_id", extra_columns: str = ""
) -> str:
    return f"""(
        SELECT {order_column} AS position, {upper(trim_to_null("id_product"))} AS id_product,
               {remove_noise(upper(fold_accents(trim_to_null("desc_product"))))} AS desc_product,
               {parse_rounded_price(trim_to_null("preco_medio"))} AS preco_medio, {_normalized_attribute_columns()}, {extra_columns}
        FROM {source}
    )"""


def select_text_queries(
    source: str,
    description: str = upper(remove_special_chars(fold_accents(trim_to_null("nome")))),
) -> str:
    return f"(SELECT row_id AS query_id, {trim_to_null('ean')} AS sku, {description} AS desc_product FROM {source})"


def select_attribute_queries(source: str) -> str:
    return f"""(
        SELECT row_id AS query_id, {upper(trim_to_null("sku"))} AS sku, {remove_special_chars(upper(fold_accents(trim_to_null("nome"))))} AS desc_product,
               {price(trim_to_null("preco"))} AS preco_medio, {_normalized_attribute_columns()}
        FROM {source}
    )"""


def postings(source: str, key: str, fields: list[str]) -> str:
    tokenized = " UNION ALL ".join(
        f"SELECT {key}, '{name}' AS field, {tokens(name)} AS words FROM {source}"
        for name in fields
    )
    return f"""(
        SELECT field, term, {key}, count(*)::INT AS tf, token_count
        FROM (SELECT {key}, field, unnest(words) AS term, len(words)::INT AS token_count FROM ({tokenized}))
        GROUP BY ALL
    )"""


def field_scores(
    queries: str,
    offers: str,
    fields: list[str],
    category_condition: str = "true",
    k1: float = 1.2,
    b: float = 0.75,
    exact: bool = False,
) -> str:
    """Select ``query_id, id_product, field, shared_terms, field_score`` for each matching field.

    ``category_condition`` is a join condition on the query category (``asked``) and the offer category
    (``offered``). Scores are summed as decimals so that equal scores tie exactly.
    """
    text_fields = [name for name in fields if name != "preco_medio"]
    category = "''" if category_condition == "true" else "coalesce(categoria, '')"
    field_length = "token_count" if exact else stored_length("token_count")
    price_matches = """
        UNION ALL
        SELECT query_id, id_product, 'preco_medio', NULL, 1
        FROM asking q JOIN answering d ON q.preco_medio::FLOAT = d.preco_medio::FLOAT
        JOIN admitted USING (asked, offered)
        WHERE q.preco_medio <> 0 AND d.preco_medio <> 0"""
    return f"""(
        WITH asking AS MATERIALIZED (SELECT *, {category} AS asked FROM {queries}),
        answering AS MATERIALIZED (SELECT *, {category} AS offered FROM {offers}),
        admitted AS MATERIALIZED (
            FROM (SELECT DISTINCT asked FROM asking) JOIN (SELECT DISTINCT offered FROM answering) ON {category_condition}
        ),
        held AS MATERIALIZED {postings("answering", "id_product, offered", text_fields)},
        sizes AS (SELECT field, count(DISTINCT id_product) AS n, sum(tf) / n AS avgdl FROM held GROUP BY field),
        weighted AS MATERIALIZED (
            SELECT field, term, id_product, offered,
                   (ln(1 + (n - df + 0.5e0) / (df + 0.5e0)) * ({k1}e0 + 1) * tf
                    / (tf + {k1}e0 * (1 - {b}e0 + {b}e0 * {field_length} / avgdl)))::DECIMAL(18, 11) AS term_score
            FROM (SELECT *, count(*) OVER (PARTITION BY field, term) AS df FROM held) JOIN sizes USING (field)
        ),
        wanted AS MATERIALIZED (FROM {postings("asking", "query_id, asked", text_fields)} JOIN admitted USING (asked))
        SELECT query_id, id_product, field, count(*)::INT AS shared_terms, sum(tf * term_score) AS field_score
        FROM wanted JOIN weighted USING (field, term, offered)
        GROUP BY ALL
        {price_matches if "preco_medio" in fields else ""}
    )"""


DESCRIPTION_WEIGHTS = {"desc_product": 1}
_WEIGHTED_FIELDS = ["desc_product", "preco_medio", "marca", "cor", *SLOTS]
COMPETITOR_WEIGHTS = dict(
    zip(_WEIGHTED_FIELDS, [0, 0.7, 0, 1, 0.7, 0.5, 0.3, 0.5, 0.7, 0.7])
)
SAME_PRODUCT_WEIGHTS = dict(
    zip(_WEIGHTED_FIELDS, [0.5, 1, 1, 1, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5])
)

CATEGORY_OVERLAP_CONDITION = shares_category_token("asked", "offered")


def weight(weights: dict[str, float]) -> str:
    cases = " ".join(f"WHEN '{name}' THEN {value}" for name, value in weights.items())
    return f"(CASE field {cases} END)::DECIMAL(2, 1)"


def pair_scores(
    queries: str,
    offers: str,
    weights: dict[str, float],
    category_condition: str = "true",
    exact: bool = False,
) -> str:
    return f"""(
        SELECT query_id, id_product, round(sum({weight(weights)} * field_score), 9)::DOUBLE AS score,
               count(*)::INT AS matched_fields
        FROM {field_scores(queries, offers, list(weights), category_condition, exact=exact)}
        GROUP BY ALL
    )"""


def best(scores: str, k: int, where: str = "true") -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id_product)::INT AS hit_rank
        FROM {scores} WHERE {where} QUALIFY hit_rank <= {k}
    )"""


def matches(
    queries: str,
    offers: str,
    weights: dict[str, float],
    k: int,
    category_condition: str = "true",
    min_fields: int = 1,
) -> str:
    """Select the top-k hits with both descriptions, the normalized score, other offer fields and ``matched_fields``."""
    return f"""(
        SELECT query_id, hit_rank, q.sku, q.desc_product AS catalog_desc, id_product, d.desc_product AS similar_desc,
               score,
               CASE WHEN {text_equals("q.desc_product", "d.desc_product")} THEN 100
                    ELSE coalesce(100 * score / nullif(max(score) OVER (PARTITION BY query_id), 0), 0)
               END AS normalized_score,
               d.* EXCLUDE (id_product, desc_product), matched_fields
        FROM {best(pair_scores(queries, offers, weights, category_condition), k, f"matched_fields >= {min_fields}")}
        JOIN {queries} q USING (query_id) JOIN {offers} d USING (id_product)
    )"""


def label(labels: str, slot_number: int | str) -> str:
    return f"coalesce({labels}[{slot_number}], 'NAO SE APLICA')"


def report(hits: str, items: str) -> str:
    def trim_spaces_to_null(value: str) -> str:
        return f"nullif(trim({value}, ' '), '')"

    attribute_columns = (
        f"nullif(c.{name}, '') AS catalog_{name}, {trim_spaces_to_null(f'h.{name}')} AS {name}"
        for name in ("categoria", "marca", "cor")
    )
    slot_columns = (
        f"{label('lc.labels', number)} || ': ' || coalesce(nullif(c.{slot}, ''), 'None') AS catalog_{slot}, "
        f"{label('lh.labels', number)} || ': ' || coalesce({trim_spaces_to_null(f'h.{slot}')}, 'None') AS {slot}"
        for number, slot in enumerate(SLOTS, start=1)
    )
    return f"""
        SELECT h.sku AS catalog_sku, id_product, {trim_spaces_to_null("catalog_desc")} AS catalog_desc,
               {trim_spaces_to_null("similar_desc")} AS similar_desc, score, normalized_score,
               c.preco_medio AS catalog_preco_medio, h.preco_medio, {", ".join([*attribute_columns, *slot_columns])}
        FROM {hits} h JOIN {items} c USING (query_id)
        LEFT JOIN {LABEL_MAP} lc ON lc.categoria = nullif(c.categoria, '')
        LEFT JOIN {LABEL_MAP} lh ON lh.categoria = nullif(h.categoria, '')
        QUALIFY row_number() OVER (PARTITION BY h.sku, id_product ORDER BY query_id) = 1"""


LABEL_MAP = f"""(
    SELECT categoria, [{", ".join(f"atributos.{slot}" for slot in SLOTS)}] AS labels
    FROM category_labels WHERE categoria IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY categoria ORDER BY entry_no DESC) = 1
)"""

TEXT_OFFERS = deduplicate_by_id(select_text_offers("text_offers"))
TEXT_UPDATES = deduplicate_by_id(select_text_offers("offer_updates", "update_id"))
TEXT_ITEMS = select_text_queries("text_catalog")
SYMMETRIC_OFFERS = deduplicate_by_id(
    select_text_offers(
        "text_offers",
        description=upper(
            remove_special_chars(
                remove_noise(fold_accents(trim_to_null("desc_product")))
            )
        ),
    )
)

ATTRIBUTE_OFFERS = deduplicate_by_id(
    select_attribute_offers(renumber_slots("attribute_offers"))
)
ATTRIBUTE_UPDATES = deduplicate_by_id(
    select_attribute_offers(renumber_slots("offer_updates"), "update_id")
)
ATTRIBUTE_ITEMS = select_attribute_queries(renumber_slots("attribute_catalog"))
ALL_ATTRIBUTE_UPDATES = select_attribute_offers(
    renumber_slots("(SELECT DISTINCT * FROM offer_updates)"),
    "update_id",
    "update_id, received_at, captured_at",
)


def upsert_offers(existing: str, updates: str) -> str:
    return f"""(
        WITH stored AS MATERIALIZED (FROM {existing}), delivered AS MATERIALIZED (FROM {updates})
        SELECT *, 'kept' AS status FROM stored ANTI JOIN delivered USING (id_product)
        UNION ALL
        SELECT *, if(id_product IN (SELECT id_product FROM stored), 'replaced', 'added') FROM delivered
    )"""


COMPETITOR_HITS = matches(
    "items", "offers", COMPETITOR_WEIGHTS, 20, CATEGORY_OVERLAP_CONDITION
)
SAME_PRODUCT_HITS = matches(
    "items", "offers", SAME_PRODUCT_WEIGHTS, 20, CATEGORY_OVERLAP_CONDITION
)

# WITH clauses that define the ``items`` and ``offers`` CTEs. The last two also define ``hits``.
WITH_TEXT = (
    f"WITH items AS MATERIALIZED {TEXT_ITEMS}, offers AS MATERIALIZED {TEXT_OFFERS}"
)
WITH_ATTRIBUTES = f"WITH items AS MATERIALIZED {ATTRIBUTE_ITEMS}, offers AS MATERIALIZED {ATTRIBUTE_OFFERS}"
WITH_TEXT_HITS = f"{WITH_TEXT}, hits AS MATERIALIZED {matches('items', 'offers', DESCRIPTION_WEIGHTS, 100)}"
WITH_COMPETITOR_HITS = f"{WITH_ATTRIBUTES}, hits AS MATERIALIZED {COMPETITOR_HITS}"

RANKING_COLUMNS = "query_id, sku, id_product, hit_rank, score, normalized_score"
