"""Tests for loading and updating a stored index."""

import re
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfmatch.analytics.corpus import classify_offer_changes
from shelfmatch.operators.search import plan_search, search
from shelfmatch.operators.spec import TEXT_SEARCH
from shelfmatch.plans.load import load_rows, merge_rows, upsert_rows
from shelfmatch.plans.modes import ATTRIBUTES, TEXT
from shelfmatch.sources import index_store
from shelfmatch.sources.index_store import IndexStore, export_postings
from shelfmatch.sources.revisions import Revision
from tests import brute_force
from tests.compare import assert_same_rows, physical_plan
from tests.frames import make_df
from tests.markets import assert_matches_rebuilt_index

INITIAL_ROWS = [
    (1, "a", "mesa velha"),
    (2, "b", "sofa azul"),
    (3, "a", "mesa mesa azul"),
    (4, None, "x"),
    (5, "c", "rack"),
]


def rows(spark, values, order_col="row_id"):
    return make_df(
        spark, f"{order_col} long, id_product string, desc_product string", values
    )


@pytest.fixture
def path(spark, tmp_path):
    result = load_rows(rows(spark, INITIAL_ROWS), str(tmp_path), TEXT)
    assert (result.rows_read, result.rows_without_id, result.index.size) == (5, 1, 3)
    return str(tmp_path)


def test_merge_upserts_offers_and_preserves_others(spark, path):
    original_index = IndexStore(spark, path).open()
    result = merge_rows(
        rows(
            spark, [(1, "b", "pufe"), (2, "b", None), (3, "d", "mesa"), (4, " ", "y")]
        ),
        path,
    )
    assert (result.rows_read, result.rows_without_id) == (4, 1)
    assert_matches_rebuilt_index(
        result.index,
        [("a", "mesa mesa azul"), ("b", None), ("c", "rack"), ("d", "mesa")],
    )
    statuses = classify_offer_changes(original_index, result.index).select(
        "id_product", "status"
    )
    assert_same_rows(
        statuses, [("a", "kept"), ("b", "replaced"), ("c", "kept"), ("d", "added")]
    )


def test_stale_updates_are_ignored_before_and_after_compaction(
    spark, path, monkeypatch
):
    monkeypatch.setattr(index_store, "FOLDED_LAYERS", 2)
    for updates in (
        [(7, "a", "sete"), (5, "d", "cinco")],
        [(6, "a", "seis"), (8, "d", "oito")],
        [(7, "d", "x"), (9, "c", "nove")],
    ):
        index = merge_rows(rows(spark, updates, "update_id"), path).index
    assert IndexStore(spark, path).unused_folders() == [
        f"{path}/revision={revision}" for revision in (3, 2)
    ]
    compacted_index = IndexStore(spark, path).compact()
    assert IndexStore(spark, path).unused_folders() == [
        f"{path}/revision={revision}" for revision in range(5, 0, -1)
    ]
    for snapshot in (index, compacted_index):
        assert_matches_rebuilt_index(
            snapshot, [("a", "sete"), ("b", "sofa azul"), ("c", "nove"), ("d", "oito")]
        )
    assert [(layer.revision, layer.level) for layer in index.tables.layers] == [
        (1, 0),
        (4, 1),
        (5, 0),
    ]
    assert not any(
        "revision=1/" in file for file in compacted_index.entries.inputFiles()
    )


def test_upsert_rows_creates_then_updates_index(spark, tmp_path):
    upsert_rows(rows(spark, INITIAL_ROWS[:2]), str(tmp_path), TEXT)
    index = upsert_rows(rows(spark, INITIAL_ROWS[2:]), str(tmp_path), TEXT).index
    assert_matches_rebuilt_index(
        index, [("a", "mesa mesa azul"), ("b", "sofa azul"), ("c", "rack")]
    )
    with pytest.raises(ValueError, match="mode text"):
        upsert_rows(rows(spark, []), str(tmp_path), ATTRIBUTES)


@pytest.fixture
def partitioned(spark, tmp_path, monkeypatch):
    """Return an index store of 400 offers whose first layer has 16 partitions."""
    with monkeypatch.context() as patch:
        patch.setattr(index_store, "_part_count", lambda _documents: 16)
        offers = [(i, f"o{i}", f"mesa m{i} w{i % 40}") for i in range(400)]
        load_rows(rows(spark, offers), str(tmp_path), TEXT)
    return IndexStore(spark, str(tmp_path))


@pytest.fixture
def activity(monkeypatch):
    """Record the first-layer partitions read by Parquet writes and the output row count of each write."""
    partitions_read = defaultdict(set)
    rows_written = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        for table, partition in re.findall(
            r"revision=1/(\w+)/part=(\d+)", " ".join(writer._df.inputFiles())
        ):
            partitions_read[table].add(partition)
        original_write(writer, path, **options)
        rows_written.append(writer._spark.read.schema("none int").parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return partitions_read, rows_written


@pytest.mark.parametrize("prune", [False, True], ids=["direct", "pruned"])
def test_small_search_prunes_partitions_and_does_not_rewrite_index(
    spark, partitioned, activity, prune
):
    query = make_df(spark, "query_id long, desc_product string", [(1, "m7")])
    hits = search(query, partitioned.open(), replace(TEXT_SEARCH, prune=prune))
    assert_same_rows(hits.select("id_product"), [("o7",)])
    partitions_read, rows_written = activity
    assert (
        len(partitions_read["postings"])
        == len(partitions_read["term_stats"])
        == 1
        >= len(partitions_read["entries"])
    )
    assert max(rows_written) == 1


def test_small_merge_reads_and_writes_only_affected_data(spark, partitioned, activity):
    merge_rows(rows(spark, [(1, "o7", "pufe w7")]), partitioned.path)
    partitions_read, rows_written = activity
    assert {
        table: len(partitions) for table, partitions in partitions_read.items()
    } == {"entries": 1}
    assert (
        max(rows_written) == 3
    )  # The counts changed for three terms: pufe, mesa and m7.


def test_index_matches_rebuild_and_small_search_skips_entries_after_forty_merges(
    spark, partitioned
):
    offers = dict(
        partitioned.open().documents.select("id_product", "desc_product").collect()
    )
    for batch in range(40):
        updates = {
            f"o{i}": f"rack v{batch} w{i % 40}"
            for i in (7, 11 * batch, 400 + batch // 3)
        }
        index = partitioned.merge(
            make_df(spark, "id_product string, desc_product string", updates.items())
        )
        offers |= updates
    assert_matches_rebuilt_index(index, list(offers.items()))

    hits = plan_search(
        make_df(spark, "query_id long, desc_product string", [(1, "w7")]),
        index,
        TEXT_SEARCH,
    )
    assert_same_rows(
        hits.select("id_product"),
        [(key,) for key, text in offers.items() if text.endswith(" w7")],
    )
    assert not any("/entries/" in file for file in hits.inputFiles())
    assert "SortMergeJoin" not in physical_plan(index.tables.postings)


def test_bitmaps_over_broadcast_limit_still_exclude_deleted_offers(
    spark, path, monkeypatch
):
    monkeypatch.setattr("shelfmatch.operators.joins.BROADCAST_BYTES", 100)
    index = IndexStore(spark, path).remove(
        rows(spark, [(1, "a"), (2, "a"), (3, "unknown"), (4, None)])
    )
    assert_matches_rebuilt_index(index, [("b", "sofa azul"), ("c", "rack")])
    assert "SortMergeJoin" in physical_plan(index.tables.postings)


def test_stored_bounds_remain_valid_after_merge_changes_mean_length(spark, partitioned):
    long_offers = [(i, f"o{i}", f"w{i % 40} " + "x " * 200) for i in range(0, 400, 7)]
    index = merge_rows(rows(spark, long_offers), partitioned.path).index
    queries = make_df(
        spark,
        "query_id long, desc_product string",
        [(n, f"mesa w{n} w{n + 1} m{n}") for n in range(30)],
    )
    spec = replace(TEXT_SEARCH, k=12, prune=True)
    input_rows = (
        df.withColumn("categoria", F.lit("")).collect()
        for df in (queries, index.documents)
    )
    expected = brute_force.search(
        *input_rows, spec.weights, spec.k, spec.category_filter, spec.min_fields
    )
    assert_same_rows(search(queries, index, spec), expected)


def test_interrupted_merge_preserves_index_and_can_be_retried(spark, path, monkeypatch):
    def fail_commit(*_args, **_kwargs):
        raise InterruptedError

    updates = rows(spark, [(1, "c", "pufe")])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Revision, "commit", fail_commit)
        merge_rows(updates, path)
    unchanged_offers = [("a", "mesa mesa azul"), ("b", "sofa azul")]
    assert_matches_rebuilt_index(
        IndexStore(spark, path).open(), [*unchanged_offers, ("c", "rack")]
    )
    assert_matches_rebuilt_index(
        merge_rows(updates, path).index, [*unchanged_offers, ("c", "pufe")]
    )


def test_load_and_merge_accept_empty_input(spark, path):
    assert merge_rows(rows(spark, []), path).index.size == 3
    result = load_rows(rows(spark, []), path, TEXT)
    assert result.rows_read == 0
    assert_matches_rebuilt_index(result.index, [])


def test_opening_missing_index_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been saved"):
        IndexStore(spark, str(tmp_path / "nowhere")).open()


def test_exported_postings_are_partitioned_by_field(spark, path, tmp_path):
    postings = export_postings(
        IndexStore(spark, path).open(), str(tmp_path / "postings")
    )
    assert_same_rows(
        postings.filter("term = 'mesa'"), [("desc_product", "mesa", "a", 2, 3, 3)]
    )
    assert "PartitionFilters: [isnotnull(field" in physical_plan(
        postings.filter("field = 'cor'")
    )
