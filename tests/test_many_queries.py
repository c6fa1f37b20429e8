"""Tests for searches where the queries are the large side of the join, such as routing offers to a catalog."""

from dataclasses import replace

from shelfmatch.operators import shards
from shelfmatch.operators.index import DESCRIPTION_INDEX, build_index
from shelfmatch.operators.search import search
from shelfmatch.operators.spec import TEXT_SEARCH
from shelfmatch.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.costs import RANDOM_TEXT_EXPR, measure_shuffle_bytes
from tests.frames import make_df


def test_shard_load_is_estimated_without_shuffling_queries(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    queries = session.range(5000).selectExpr(
        "'' AS scope",
        "int(1 + id % 2) hits_wanted",
        f"split({RANDOM_TEXT_EXPR}, ' ') steps",
    )
    allowed_categories = make_df(session, "scope string, category string", [("", "")])
    category_ranges = make_df(
        session, "category string, size long, start long", [("", 300, 0)]
    )
    layout = shards._ShardLayout(
        None,
        allowed_categories,
        category_ranges,
        3,
        100,
        replace(TEXT_SEARCH, k="hits_wanted"),
        2,
    )
    assert measure_shuffle_bytes(session, lambda: layout.load(queries, False)) < 5000
    assert layout.load(queries, False) == (3 * 5000, 3 * 5000 * 8, 3 * 7500)
    assert layout.load(queries.filter("hits_wanted > 2"), True) == (0, 0, 0)


def test_few_duplicate_queries_share_hits_without_reshuffling_all_texts(
    spark, monkeypatch
):
    def fake_plan_search(queries, *_):
        return queries.selectExpr("query_id", "string(query_id) AS id_product")

    monkeypatch.setattr("shelfmatch.operators.search.plan_search", fake_plan_search)
    monkeypatch.setattr("shelfmatch.operators.joins.UNFILTERED_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    text_expr = f"CASE WHEN id < 3 THEN 'mesa' WHEN id >= 5 THEN {RANDOM_TEXT_EXPR} END AS desc_product"
    queries = materialize(
        session.range(2000).selectExpr("id AS query_id", text_expr), "queries"
    )
    index = build_index(
        make_df(session, "id_product string, desc_product string", []),
        DESCRIPTION_INDEX,
    )
    single_shuffle_bytes = measure_shuffle_bytes(
        session, queries.groupBy("desc_product").count().collect
    )
    assert (
        measure_shuffle_bytes(session, lambda: search(queries, index, TEXT_SEARCH))
        < 1.5 * single_shuffle_bytes
    )
    assert_same_rows(
        search(queries, index, TEXT_SEARCH),
        list(enumerate(map(str, [0, 0, 0, 3, 3, *range(5, 2000)]))),
    )
