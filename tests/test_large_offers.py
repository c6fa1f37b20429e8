"""Tests for deduplicating a large table to the latest version of each offer."""

from shelfmatch.operators.prepare import TEXT_OFFERS
from shelfmatch.plans.load import load_rows
from shelfmatch.plans.modes import TEXT
from shelfmatch.sources.scratch import materialize
from shelfmatch.sources.tables import estimate_source_bytes
from tests.compare import assert_same_rows
from tests.costs import RANDOM_TEXT_EXPR, measure_shuffle_bytes


def test_deduplication_shuffles_full_rows_only_for_duplicate_ids(
    spark, tmp_path, monkeypatch
):
    id_expr = "CASE WHEN id % 100 = 1 THEN concat(' ', id - 1) WHEN id % 500 = 2 THEN '' WHEN id != 3 THEN string(id) END"
    columns = (
        "if(id IN (7, 101), NULL, id) AS row_id",
        f"{id_expr} AS id_product",
        f"if(id = 1, NULL, {RANDOM_TEXT_EXPR}) desc_product",
    )
    offers = materialize(spark.range(0, 4000, 1, 4).selectExpr(*columns), "offers")
    baseline_df = TEXT_OFFERS.latest(offers, "row_id")
    monkeypatch.setattr("shelfmatch.operators.prepare.SIFTED_BYTES", 0)
    optimized_df = TEXT_OFFERS.latest(offers, "row_id")
    assert (
        measure_shuffle_bytes(spark, optimized_df.collect)
        < measure_shuffle_bytes(spark, baseline_df.collect) / 4
    )
    assert optimized_df.dtypes == baseline_df.dtypes
    assert_same_rows(optimized_df, baseline_df)
    assert estimate_source_bytes(optimized_df, once_each=True) == estimate_source_bytes(
        offers
    )

    load_result = load_rows(offers, str(tmp_path), TEXT)
    assert (
        load_result.rows_read,
        load_result.rows_without_id,
        load_result.index.size,
    ) == (4000, 9, 3951)
