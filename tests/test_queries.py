"""Tests that the built-in queries match their DuckDB reference SQL or stay within their stated error bounds."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from statistics import mean
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from shelfmatch.cli import get_builtin_queries
from shelfmatch.queries import attribute_matching_sql, learning, learning_sql
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    assert_native_equi_join_plan,
    run_sql,
)

QUERIES = get_builtin_queries()
STATEMENTS = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def started(request, spark, tables):
    """Run the selected queries concurrently and yield their futures, keyed by query name.

    On small tables, a single query leaves most cores idle. The plan of every intermediate table
    that the queries write is also checked.
    """
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **options):
        assert_native_equi_join_plan(writer._df)
        original_write(writer, *args, **options)

    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_query_equals_its_statement"
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with patch.object(
        DataFrameWriter, "parquet", check_plan_and_write
    ), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(QUERIES[name], spark, tables) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if STATEMENTS[name]])
def test_query_equals_its_statement(started, tables, name):
    result = started.pop(
        name
    ).result()  # Pop the future so the result's broadcasts can be freed from memory.
    assert_native_equi_join_plan(result)
    assert_matches_sql(result, STATEMENTS[name], tables)


def test_learned_weights_retrieve_most_accepted_offers(spark, tables):
    _, accepted = run_sql(
        f"SELECT sku, id_product FROM ({learning_sql.SCORE_REVIEWED_PAIRS}) WHERE is_match",
        tables,
    )
    retrieved = (
        learning.match_with_learned_weights(spark, tables)
        .select("sku", "id_product")
        .collect()
    )
    assert len(set(accepted) & set(map(tuple, retrieved))) > 0.7 * len(accepted)


def test_probabilities_cover_exactly_the_unreviewed_hits(spark, tables):
    _, expected = run_sql(
        f"""WITH found AS ({attribute_matching_sql.MATCH_SAME_PRODUCT}),
        decided AS ({learning_sql.SCORE_REVIEWED_PAIRS})
        SELECT * EXCLUDE (normalized_score) FROM found ANTI JOIN decided USING (sku, id_product)""",
        tables,
    )
    scored_rows = learning.score_unreviewed_matches(spark, tables).collect()
    assert_same_rows([row[:-1] for row in scored_rows], expected)
    top_mean, bottom_mean = (
        mean(row.probability for row in scored_rows if row.hit_rank == rank)
        for rank in (1, 20)
    )
    assert 0 < bottom_mean < top_mean < 1


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (learning.learn_field_weights, ["field"]),
        (learning.predict_match_probability, ["sku", "id_product"]),
        (learning.predict_missing_category, ["id_product"]),
        (learning.enrich_text_offers, ["id_product"]),
    ],
)
def test_models_return_unique_keys_on_tiny_dataset(spark, data_dir, query, key):
    keys = query(spark, f"{data_dir}/sf0.001").select(*key).collect()
    assert len(set(keys)) == len(keys) > 0
