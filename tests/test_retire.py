"""Tests for retiring stale offers that no longer appear in the update feed."""

from datetime import datetime, timedelta

import pytest

from shelfmatch.cli import main
from shelfmatch.plans.load import load_rows, merge_rows
from shelfmatch.plans.modes import TEXT
from shelfmatch.plans.retire import retire_offers, read_retired_offers
from shelfmatch.sources.index_store import IndexStore
from tests.compare import assert_same_rows
from tests.frames import make_df
from tests.markets import assert_matches_rebuilt_index

START = datetime(2026, 3, 1, 2, 30)
UPDATES_SCHEMA = (
    "update_id long, id_product string, desc_product string, received_at timestamp_ntz"
)
OFFERS = [
    ("never", "mesa azul"),
    ("early", "mesa"),
    ("edge", "rack"),
    ("late", "mesa verde"),
]


def timestamp_at_day(day: float) -> datetime:
    return START + timedelta(days=day)


@pytest.fixture
def job(spark, tmp_path):
    """Return 40 days of updates, the index path and the archive path.

    The first and last updates have a null product ID.
    """
    load_rows(
        make_df(spark, UPDATES_SCHEMA, [(1, *offer) for offer in OFFERS]),
        index_path := str(tmp_path / "index"),
        TEXT,
    )
    events = [
        (None, 0),
        ("early", 1),
        ("early", 11.99),
        (" edge ", 12),
        ("late", 30),
        ("late", 2),
        (None, 40),
    ]
    updates_df = make_df(
        spark,
        UPDATES_SCHEMA,
        [(2, key, None, timestamp_at_day(day)) for key, day in events * 2],
    )
    return updates_df, index_path, str(tmp_path / "aside")


def aside(spark, job):
    return read_retired_offers(spark, *job[1:]).select(
        "id_product", "desc_product", "last_seen"
    )


def test_stale_offers_are_retired_and_restored_on_upsert(spark, job, tmp_path):
    job[0].write.parquet(updates_path := str(tmp_path / "updates"))
    main(["retire", "--updates", updates_path, "--index", job[1], "--aside", job[2]])
    assert_matches_rebuilt_index(retire_offers(*job), OFFERS[2:])
    assert IndexStore(spark, job[1]).revision() == 2
    assert_same_rows(
        aside(spark, job),
        [(*OFFERS[0], timestamp_at_day(0)), (*OFFERS[1], timestamp_at_day(11.99))],
    )

    index = merge_rows(
        make_df(spark, UPDATES_SCHEMA, [(3, "never", "pufe")]), job[1]
    ).index
    assert_matches_rebuilt_index(index, [("never", "pufe"), *OFFERS[2:]])
    assert_same_rows(aside(spark, job), [(*OFFERS[1], timestamp_at_day(11.99))])


def test_interrupted_run_can_be_retried_without_data_loss(spark, job, monkeypatch):
    def raise_interrupted(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IndexStore, "remove", raise_interrupted)
        retire_offers(*job)
    assert (IndexStore(spark, job[1]).open().size, aside(spark, job).count()) == (4, 0)
    assert_matches_rebuilt_index(retire_offers(*job, days=0), [])
    assert_same_rows(aside(spark, job).drop("last_seen"), OFFERS)


def test_empty_updates_retire_no_offers(spark, job):
    assert retire_offers(job[0].limit(0), *job[1:]).size == 4
    assert aside(spark, job).count() == 0
