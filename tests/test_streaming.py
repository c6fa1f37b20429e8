"""Tests for how streaming jobs handle duplicates, late data, restarts and failures."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from shelfmatch.operators.index import ATTRIBUTE_INDEX
from shelfmatch.operators.matching import index_catalog_names
from shelfmatch.sources.index_store import IndexStore
from shelfmatch.sources.revisions import Revision
from shelfmatch.streaming import feeds, offers, searches
from tests.compare import assert_same_rows
from tests.frames import make_catalog_df, make_df, make_offers_df

MONDAY = datetime(2026, 3, 2, 23, 30)
DAY = timedelta(days=1)

NEWER_UPDATE = (5, MONDAY + DAY, MONDAY, "a", "Mesa nova", "R$ 80,00", "Mesas")
OLDER_UPDATE = (2, MONDAY + 9 * DAY, MONDAY, " a ", "Rack antigo", "R$ 40,00", "Mesas")
UPDATE_WITHOUT_ID = (6, MONDAY + DAY, None, None, "Mesa", "R$ 0,00", None)
NEW_OFFER_UPDATE = (7, MONDAY + DAY, MONDAY + DAY, "z", "Geladeira", "R$ 5,00", "")
UPDATE_BATCHES = [
    [NEWER_UPDATE, NEWER_UPDATE, UPDATE_WITHOUT_ID],
    [OLDER_UPDATE, NEWER_UPDATE, NEW_OFFER_UPDATE],
]


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a function that feeds batches to a streaming job, restarting the job for each batch.

    By default, the last batch fails once right after its first commit, so the job replays that batch.
    """
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    original_commit = Revision.commit

    def commit_and_fail(revision, **record):
        original_commit(revision, **record)
        raise RuntimeError("stopped by the test")

    def process_batches(schema, batches, start_query, fail_once=True):
        def run_query():
            start_query(
                feeds.read_feed(spark, input_dir, schema), output_dir
            ).awaitTermination()

        for rows in batches:
            make_df(spark, schema, rows).write.parquet(input_dir, mode="append")
            if fail_once and rows is batches[-1]:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    patch.setattr(Revision, "commit", commit_and_fail)
                    run_query()
            run_query()
        return output_dir

    return process_batches


@pytest.fixture
def store(spark, tmp_path):
    store = IndexStore(spark, str(tmp_path / "index"))
    initial_offers = [
        ("A", "MESA AZUL", 10.0, "MESAS", "ALFA", "AZUL"),
        ("B", "RACK AZUL ALTO", 20.0, "RACKS", None, "AZUL"),
    ]
    store.replace(make_offers_df(spark, initial_offers), ATTRIBUTE_INDEX)
    return store


def test_upserts_keep_highest_update_id_per_offer(feed, store):
    feed(
        feeds.OFFER_UPDATES_SCHEMA,
        UPDATE_BATCHES,
        lambda stream, path: offers.start_upserts(stream, store.path, path),
    )
    index = store.open()
    expected = [
        ("A", 5, "MESA NOVA", None),
        ("B", None, "RACK AZUL ALTO", "AZUL"),
        ("Z", 7, "GELADEIRA", None),
    ]
    assert_same_rows(
        index.documents.select("id_product", "update_id", "desc_product", "cor"),
        expected,
    )
    assert_same_rows(
        index.term_stats.filter("term = 'azul'").select("field", "df"),
        [("cor", 1), ("desc_product", 1)],
    )


def test_updates_are_routed_exactly_once(spark, feed):
    name_index = index_catalog_names(
        make_catalog_df(spark, [("rack", "RACK"), ("mesa", "MESA"), ("mesa2", "MESA")])
    )
    output_dir = feed(
        feeds.OFFER_UPDATES_SCHEMA,
        UPDATE_BATCHES,
        lambda stream, path: offers.start_routing(stream, name_index, path),
    )
    routes = offers.routes_table(spark, output_dir).read()
    assert_same_rows(
        routes.select("update_id", "id_product", "sku"),
        [(5, "a", "mesa"), (2, "a", "rack"), (7, "z", None)],
    )


def test_undercut_alerts_are_emitted_exactly_once(spark, feed):
    catalog = make_catalog_df(
        spark,
        [
            ("dear", "X", 100.0),
            ("equal", "X", 80.0),
            ("free", "X", 0.0),
            ("zero", "X", 100.0),
        ],
    )
    hits = make_df(
        spark,
        "query_id long, id_product string, score double",
        [(1, "A", 1.0), (2, "A", 1.0), (3, "A", 1.0), (4, "A", 0.0)],
    )
    watch_list = offers.build_watch_list(catalog, hits)

    def start_query(stream, path):
        return offers.start_undercut_alerts(stream, watch_list, path)

    alerts = offers.read_alerts(
        spark, feed(feeds.OFFER_UPDATES_SCHEMA, UPDATE_BATCHES, start_query)
    )
    assert_same_rows(
        alerts.select("update_id", "sku", "undercut_pct"),
        [(5, "dear", 20.0), (2, "dear", 60.0), (2, "equal", 50.0)],
    )


def test_late_updates_are_counted_by_event_date(spark, feed):
    output_dir = feed(
        feeds.OFFER_UPDATES_SCHEMA, UPDATE_BATCHES, offers.start_daily_counts
    )
    feed(
        feeds.OFFER_UPDATES_SCHEMA,
        [[OLDER_UPDATE]],
        offers.start_daily_counts,
        fail_once=False,
    )
    expected = [
        (date(2026, 3, 2), "MESAS", 2, 0, 1, 2, 60.0),
        (date(2026, 3, 3), "", 2, 1, 0, 1, 5.0),
    ]
    assert_same_rows(offers.read_daily_counts(spark, output_dir), expected)


def test_catalog_items_are_matched_exactly_once(spark, feed, store):
    item_batches = [
        [(1, "s", "Mesa", None, "Mesas")],
        [(2, "s", None, None, None, None, "Azul"), (3, None, "Geladeira")],
    ]
    output_dir = feed(
        feeds.CATALOG_ITEMS_SCHEMA,
        item_batches,
        lambda stream, path: searches.start_catalog_matching(stream, store.path, path),
    )
    hits = searches.hits_table(spark, output_dir).read()
    assert_same_rows(
        hits.select("query_id", "hit_rank", "id_product"),
        [(1, 1, "A"), (2, 1, "A"), (2, 2, "B")],
    )


def test_search_requests_are_served_and_logged_exactly_once(spark, feed, store):
    request_batches = [
        [(1, MONDAY, "azul", None), (2, None, "nada", 3)],
        [(1, MONDAY, "azul", None), (3, MONDAY - DAY, "rack azul", 1)],
    ]
    output_dir = feed(
        feeds.SEARCH_REQUESTS_SCHEMA,
        request_batches,
        lambda stream, path: searches.start_search_serving(stream, store.path, path),
    )
    request_log = (
        searches.request_log_table(spark, output_dir).read().drop("best_score")
    )
    assert_same_rows(
        request_log,
        [(1, MONDAY, 2, "A"), (2, None, 0, None), (3, MONDAY - DAY, 1, "B")],
    )
    assert searches.hits_table(spark, output_dir).read().count() == 3
