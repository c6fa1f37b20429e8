"""Transform raw offers into documents and raw catalog rows into queries.

Inputs have canonical column names and raw string values. The four standard cleaning pipelines differ
in their steps and step order, which affects the matches: in text mode the
query ``SOFA`` misses the offer ``Sofá``. ``symmetric_description`` removes that mismatch.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmatch.columns import NAME_FIELDS, SLOTS
from shelfmatch.functions.prices import parse_price, round_price
from shelfmatch.functions.text import (
    clean_text,
    fold_accents,
    remove_terms,
    trim_cell,
    upper_case,
)
from shelfmatch.operators.cleaning import map_columns, string_columns
from shelfmatch.operators.joins import split_by_prefilter
from shelfmatch.operators.ranking import first_per_key
from shelfmatch.sources.tables import estimate_source_bytes

CleaningRule = Callable[[Column], Column]

# Normalized slot values that mean "unknown".
PLACEHOLDERS = ("NAO INFORMADO", "NAO SE APLICA", "N/D")

# For Parquet sources above this size, finding the duplicate IDs first is cheaper than shuffling every offer.
SIFTED_BYTES = 2**24


def upper_id(raw_id: Column | str) -> Column:
    """Trim and uppercase an offer ID or SKU for attribute mode."""
    return upper_case(trim_cell(raw_id))


def catalog_description(text: Column) -> Column:
    return upper_case(clean_text(fold_accents(text)))


def symmetric_description(text: Column) -> Column:
    """Normalize offer and catalog text identically, so ``Cômoda 1,80m`` and ``COMODA 1,80M`` are equal."""
    return upper_case(clean_text(remove_terms(fold_accents(text))))


def _normalize_upper(text: Column) -> Column:
    return upper_case(fold_accents(text))


def _normalize_name(text: Column) -> Column:
    return clean_text(_normalize_upper(text))


_DETAIL_RULES = {
    **dict.fromkeys(NAME_FIELDS, _normalize_name),
    **dict.fromkeys(SLOTS, _normalize_upper),
}


def _clean_cells(rows: DataFrame, rules: Mapping[str, CleaningRule]) -> DataFrame:
    """Trim each column in ``rules`` and apply its cleaning rule.

    Columns that share a rule are transformed as one array. The query plan then contains each large
    expression once instead of ten times, which matters for micro-batches and small jobs.
    """
    columns_by_rule = {
        rule: [name for name in rules if rules[name] is rule] for rule in rules.values()
    }
    array_columns, cleaned_columns = {}, {}
    for group_id, (rule, names) in enumerate(columns_by_rule.items()):
        if len(names) == 1:
            cleaned_columns[names[0]] = rule(trim_cell(names[0]))
        else:
            array_columns[f"_group_{group_id}"] = F.transform(
                F.transform(F.array(*names), trim_cell), rule
            )
            cleaned_columns |= {
                name: F.col(f"_group_{group_id}")[i] for i, name in enumerate(names)
            }
    return (
        rows.withColumns(array_columns)
        .withColumns(cleaned_columns)
        .drop(*array_columns)
    )


def _should_prefilter(rows: DataFrame) -> bool:
    """Return whether the source is large, is Parquet (so IDs can be read alone), and has enough files for most cores."""
    if estimate_source_bytes(rows) <= SIFTED_BYTES:
        return False
    files = rows.inputFiles()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return 2 * len(files) >= cores and all(file.endswith(".parquet") for file in files)


@dataclass(frozen=True)
class OfferRules:
    """Cleaning rules that turn raw offers into documents: one for the ID and one per stored field."""

    offer_id: CleaningRule
    fields: dict[str, CleaningRule]

    def only(self, *names: str) -> "OfferRules":
        """Return a copy restricted to the given fields."""
        return OfferRules(self.offer_id, {name: self.fields[name] for name in names})

    def identify(self, rows: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Clean only the ID column. Missing IDs are null."""
        return rows.select(
            self.offer_id(F.col("id_product")).alias("id_product"),
            *passthrough_cols,
            *self.fields,
        )

    def clean_fields(self, rows: DataFrame) -> DataFrame:
        return _clean_cells(rows, self.fields)

    def prepare(self, rows: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Clean every row and keep ``passthrough_cols``. Needs no shuffle, so it also works on streams."""
        return self.clean_fields(self.identify(rows, *passthrough_cols))

    def latest(self, rows: DataFrame, order_col: str) -> DataFrame:
        """Return the latest row per ID by ``order_col``, with uncleaned fields and a ``versions`` count.

        Rows without an ID form one group. Partial aggregation runs before the shuffle, so hot IDs cause no skew.
        For large tables, an approximate prefilter limits the shuffle to rows with duplicate IDs.
        """
        offers = self.identify(rows, order_col)
        if not _should_prefilter(rows):
            return self._last_versions(offers, order_col)
        duplicate_ids = offers.groupBy("id_product").count().filter(F.col("count") > 1)
        possible_duplicates, unique_offers = split_by_prefilter(
            offers, duplicate_ids, "id_product"
        )
        # As with ``max_by``, a row with a null ordering value yields null fields.
        field_values = {
            name: F.when(F.col(order_col).isNotNull(), F.col(name))
            for name in self.fields
        }
        unique_offers = unique_offers.withColumns(
            {**field_values, "versions": F.lit(1).cast("long")}
        )
        return unique_offers.unionByName(
            self._last_versions(possible_duplicates, order_col)
        )

    def _last_versions(self, offers: DataFrame, order_col: str) -> DataFrame:
        latest_row = F.max_by(F.struct(order_col, *self.fields), order_col).alias(
            "last"
        )
        grouped = offers.groupBy("id_product").agg(
            latest_row, F.count("*").alias("versions")
        )
        return grouped.select("id_product", "last.*", "versions")

    def documents(self, rows: DataFrame, order_col: str = "row_id") -> DataFrame:
        """Return one cleaned document per ID from its latest row, nulls included. Rows without an ID are dropped."""
        latest = self.latest(rows, order_col).filter(F.col("id_product").isNotNull())
        return self.clean_fields(latest.select("id_product", *self.fields))


TEXT_OFFERS = OfferRules(trim_cell, {"desc_product": remove_terms})

SYMMETRIC_OFFERS = OfferRules(trim_cell, {"desc_product": symmetric_description})

ATTRIBUTE_OFFERS = OfferRules(
    upper_id,
    {
        "desc_product": lambda text: remove_terms(_normalize_upper(text)),
        "preco_medio": lambda text: round_price(parse_price(text)),
        **_DETAIL_RULES,
    },
)


def _prepare_queries(rows: DataFrame, rules: Mapping[str, CleaningRule]) -> DataFrame:
    """Clean catalog rows and use ``row_id`` as the query ID, since SKUs can be duplicated or missing."""
    trimmed = map_columns(
        rows, [name for name in string_columns(rows) if name not in rules], trim_cell
    )
    return _clean_cells(trimmed, rules).withColumnRenamed("row_id", "query_id")


def prepare_text_catalog(
    rows: DataFrame, description: CleaningRule = catalog_description
) -> DataFrame:
    """Return one query per catalog row. Extra columns are passed through."""
    return _prepare_queries(rows, {"desc_product": description})


def prepare_attribute_catalog(rows: DataFrame) -> DataFrame:
    """Return one query per catalog row. Unlike offers, queries keep noise words and unrounded prices."""
    rules = {
        "sku": upper_case,
        "desc_product": _normalize_name,
        "preco_medio": parse_price,
        **_DETAIL_RULES,
    }
    return _prepare_queries(rows, rules)


def deduplicate_by_sku(catalog: DataFrame) -> DataFrame:
    """Keep the earliest catalog row for each SKU, dropping rows without one."""
    return first_per_key(catalog.filter(F.col("sku").isNotNull()), ["sku"], "query_id")


def nullify_placeholders(
    products: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """Replace placeholder slot values with null, as they would otherwise match each other and ``NAO``."""
    return map_columns(
        products, SLOTS, lambda slot: F.when(~slot.isin(*placeholders), slot)
    )
