"""Match a catalog against a stored index and save the run."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.analytics.matches import rank_changes
from shelfmatch.functions.text import null_to_empty
from shelfmatch.operators.matching import enrich_hits
from shelfmatch.operators.search import search
from shelfmatch.operators.spec import CategoryFilter, SearchSpec
from shelfmatch.plans.load import merge_rows
from shelfmatch.plans.modes import MatchMode, infer_mode
from shelfmatch.plans.upkeep import search_incrementally
from shelfmatch.sources.archive import MatchArchive, SavedRun
from shelfmatch.sources.csv_input import CsvOptions, read_layout_as_strings
from shelfmatch.sources.index_store import IndexStore
from shelfmatch.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MatchResult:
    """Result of a match run. ``unfiltered`` lists uncategorized catalog rows that bypassed the category filter."""

    saved: SavedRun
    catalog: DataFrame
    unfiltered: DataFrame

    @property
    def matches(self) -> DataFrame:
        return self.saved.read_ranked()


def read_catalog(
    spark: SparkSession,
    catalog_path: str,
    mode: MatchMode,
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Read a catalog CSV and prepare its rows as queries."""
    return mode.prepare_catalog(
        read_layout_as_strings(
            spark, catalog_path, mode.catalog_layout, options, numbered=True
        )
    )


def run_match(
    catalog: DataFrame,
    index_path: str,
    output: str,
    spec: SearchSpec,
    stamp: str | None = None,
    separator: str = ",",
    scale: float = 100.0,
    standings: str | None = None,
) -> MatchResult:
    """Match a prepared catalog and save the run to the archive at ``output``, keyed by run stamp and k.

    ``standings`` is a ranking cache folder. Runs that share one search incrementally from the previous run.
    """
    spark = catalog.sparkSession
    index = IndexStore(spark, index_path).open()
    filter_enabled = (
        spec.category_filter != CategoryFilter.NONE
        and index.fields.category is not None
    )
    bypasses_filter = (
        null_to_empty(index.fields.category) == "" if filter_enabled else F.lit(False)
    )
    catalog, metrics = materialize_with_metrics(
        catalog, "catalog", unfiltered=F.count_if(bypasses_filter)
    )
    if metrics["unfiltered"]:
        log.warning(
            "%d catalog rows have no category and are searched without the filter",
            metrics["unfiltered"],
        )

    hits = (
        search_incrementally(catalog, index, spec, standings)
        if standings
        else search(catalog, index, spec)
    )
    matches = enrich_hits(hits, catalog, index, scale).drop("matched_fields")
    csv_columns = matches.drop("query_id", "hit_rank").columns
    saved_run = MatchArchive(spark, output).save(
        matches, spec.k, stamp, csv_columns, separator
    )
    log.info("saved the matches at %s", saved_run.csv_path)
    return MatchResult(
        saved_run,
        catalog,
        catalog.filter(bypasses_filter).select("query_id", "sku", "desc_product"),
    )


def match_catalog_file(
    spark: SparkSession,
    catalog_path: str,
    index_path: str,
    output: str,
    *,
    k: int | None = None,
    weights: Mapping[str, float] | None = None,
    category_filter: CategoryFilter | None = None,
    min_fields: int | None = None,
    approximate: bool = False,
    scale: float = 100.0,
    standings: str | None = None,
    stamp: str | None = None,
    separator: str = ",",
    options: CsvOptions = CsvOptions(),
) -> MatchResult:
    """Read a catalog CSV with ``options`` and pass it to ``run_match``. ``separator`` applies to the output CSV.

    The mode is inferred from the index and provides defaults for omitted settings. ``scale`` is the normalized score
    of an item's top hit. With ``approximate``, description matching uses bands to generate candidates.
    """
    mode = infer_mode(IndexStore(spark, index_path).open().fields)
    overrides = {
        "k": k,
        "weights": weights,
        "category_filter": category_filter,
        "min_fields": min_fields,
    }
    spec = replace(
        mode.search,
        **{name: value for name, value in overrides.items() if value is not None},
    )
    catalog = read_catalog(spark, catalog_path, mode, options)
    return run_match(
        catalog,
        index_path,
        output,
        replace(spec, banded=approximate),
        stamp,
        separator,
        scale,
        standings,
    )


def merge_and_rematch(
    catalog: DataFrame,
    delivery: DataFrame,
    index_path: str,
    output: str,
    spec: SearchSpec,
    old_stamp: str,
    new_stamp: str | None = None,
    standings: str | None = None,
) -> DataFrame:
    """Merge a delivery of raw offers, save a new run, and return the rank changes since the ``old_stamp`` run.

    A delivery changes the index statistics, which also affects the scores of offers outside the delivery. Without
    a ranking cache from an earlier run (``standings``), every catalog row therefore needs a full search.
    """
    old_matches = materialize(
        MatchArchive(catalog.sparkSession, output).run(old_stamp, spec.k).read_ranked(),
        "old-run",
    )
    merge_rows(delivery, index_path)
    return rank_changes(
        old_matches,
        run_match(
            catalog, index_path, output, spec, new_stamp, standings=standings
        ).matches,
    )
