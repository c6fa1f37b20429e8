"""The text and attribute match modes, each bundling the configuration shared by its jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfmatch.operators import prepare
from shelfmatch.operators.index import ATTRIBUTE_INDEX, DESCRIPTION_INDEX, IndexFields
from shelfmatch.operators.spec import COMPETITOR_SEARCH, TEXT_SEARCH, SearchSpec
from shelfmatch.sources import layouts


@dataclass(frozen=True)
class MatchMode:
    name: str
    corpus_layout: layouts.Layout
    catalog_layout: layouts.Layout
    offer_rules: prepare.OfferRules
    prepare_catalog: Callable[[DataFrame], DataFrame]
    index_fields: IndexFields
    search: SearchSpec


TEXT = MatchMode(
    "text",
    layouts.TEXT_CORPUS,
    layouts.TEXT_CATALOG,
    prepare.TEXT_OFFERS,
    prepare.prepare_text_catalog,
    DESCRIPTION_INDEX,
    TEXT_SEARCH,
)

ATTRIBUTES = MatchMode(
    "attributes",
    layouts.ATTRIBUTE_CORPUS,
    layouts.ATTRIBUTE_CATALOG,
    prepare.ATTRIBUTE_OFFERS,
    prepare.prepare_attribute_catalog,
    ATTRIBUTE_INDEX,
    COMPETITOR_SEARCH,
)

MODES = {mode.name: mode for mode in (TEXT, ATTRIBUTES)}


def infer_mode(fields: IndexFields) -> MatchMode:
    """Infer the mode an index was loaded in from its fields, so that downstream jobs cannot use the wrong one."""
    for mode in MODES.values():
        if mode.index_fields == fields:
            return mode
    raise ValueError(f"not an index of offers: {fields}")
