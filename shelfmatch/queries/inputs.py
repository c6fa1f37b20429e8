"""Input tables for the queries, lazily prepared and indexed from a data folder."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.learning.features import get_latest_verdicts
from shelfmatch.operators.classes import CLASS_FIELDS, CLASS_INDEX, PRICE
from shelfmatch.operators.index import (
    ATTRIBUTE_INDEX,
    DESCRIPTION_INDEX,
    SearchIndex,
    build_index,
)
from shelfmatch.operators.labels import build_label_map
from shelfmatch.operators.matching import match_catalog
from shelfmatch.operators.prepare import (
    ATTRIBUTE_OFFERS,
    TEXT_OFFERS,
    prepare_attribute_catalog,
    prepare_text_catalog,
)
from shelfmatch.operators.search import search
from shelfmatch.operators.spec import COMPETITOR_SEARCH, SearchSpec
from shelfmatch.plans.load import load_rows
from shelfmatch.plans.modes import TEXT, MatchMode
from shelfmatch.sources.scratch import materialize, create_scratch_folder
from shelfmatch.sources.tables import read_products, read_table


@dataclass(frozen=True)
class QueryInputs:
    """Lazily loaded query inputs. Each property is computed at most once per instance."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def products(self, name: str) -> DataFrame:
        return read_products(self.spark, self.folder, name)

    @cached_property
    def text_offers(self) -> DataFrame:
        return TEXT_OFFERS.documents(self.products("text_offers"))

    @cached_property
    def attribute_offers(self) -> DataFrame:
        return ATTRIBUTE_OFFERS.documents(self.products("attribute_offers"))

    def attribute_offer_fields(self, *field_names: str) -> DataFrame:
        """Return ``attribute_offers`` pruned to the given fields, so no other columns are read or shuffled."""
        return ATTRIBUTE_OFFERS.only(*field_names).documents(
            self.products("attribute_offers")
        )

    @cached_property
    def text_catalog(self) -> DataFrame:
        return prepare_text_catalog(self.products("text_catalog"))

    @cached_property
    def attribute_catalog(self) -> DataFrame:
        """The prepared catalog, materialized to avoid cleaning its ten fields again each time matching reads it."""
        return materialize(
            prepare_attribute_catalog(self.products("attribute_catalog")), "catalog"
        )

    @cached_property
    def text_index(self) -> SearchIndex:
        return build_index(self.text_offers, DESCRIPTION_INDEX)

    @cached_property
    def attribute_index(self) -> SearchIndex:
        return build_index(self.attribute_offers, ATTRIBUTE_INDEX)

    @cached_property
    def class_index(self) -> SearchIndex:
        """An index of the attribute offers that excludes description and brand."""
        return build_index(
            self.attribute_offer_fields(PRICE, *CLASS_FIELDS), CLASS_INDEX
        )

    @cached_property
    def labels(self) -> DataFrame:
        return build_label_map(self.table("category_labels"))

    @cached_property
    def verdicts(self) -> DataFrame:
        return get_latest_verdicts(
            self.table("match_reviews"),
            self.attribute_catalog,
            self.attribute_index.documents,
        )

    def attribute_hits(self, spec: SearchSpec = COMPETITOR_SEARCH) -> DataFrame:
        return search(self.attribute_catalog, self.attribute_index, spec)

    def attribute_matches(self, spec: SearchSpec = COMPETITOR_SEARCH) -> DataFrame:
        return match_catalog(self.attribute_catalog, self.attribute_index, spec)

    def store_index(self, mode: MatchMode) -> str:
        """Load the offers for ``mode`` into a new stored index and return its path."""
        path = create_scratch_folder(self.spark, "index")
        load_rows(
            self.products("text_offers" if mode is TEXT else "attribute_offers"),
            path,
            mode,
        )
        return path
