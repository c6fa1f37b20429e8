"""Incremental search of a stored index, using the ranking cache persisted by the previous run."""

import logging
from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmatch.operators.index import SearchIndex
from shelfmatch.operators.spec import SearchSpec
from shelfmatch.operators.standings import RankingCache, update_ranking_cache
from shelfmatch.sources.index_store import read_entries_since, get_index_version
from shelfmatch.sources.revisions import find_revision, new_revision
from shelfmatch.sources.scratch import scratch_scope, write_table

log = logging.getLogger(__name__)


@scratch_scope()
def search_incrementally(
    queries: DataFrame, index: SearchIndex, spec: SearchSpec, folder: str
) -> DataFrame:
    """Return the same hits as ``search`` on a stored index. A cache built for another index or spec is ignored."""
    spark = queries.sparkSession
    previous_cache = None
    new_entries = None
    last_revision = find_revision(spark, folder)
    if last_revision and (metadata := last_revision.record())["search"] == repr(spec):
        new_entries = read_entries_since(index, metadata["index"])
    if new_entries is not None:
        previous_cache = RankingCache(
            *(
                spark.read.parquet(f"{last_revision.path}/{field.name}")
                for field in fields(RankingCache)
            )
        )
    cache, full_search_count = update_ranking_cache(
        queries, index, spec, previous_cache, new_entries
    )
    log.info("%d catalog rows searched the whole index", full_search_count)

    revision = new_revision(spark, folder)
    tables = {
        name: write_table(df, f"{revision.path}/{name}")
        for name, df in vars(cache).items()
    }
    revision.commit(
        search=repr(spec), index=get_index_version(index), searched=full_search_count
    )
    return tables["kept"].filter(F.col("hit_rank") <= spec.k)
