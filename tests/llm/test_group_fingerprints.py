"""Tests for group fingerprints against fingerprints of each group's concatenated texts."""

from pyspark.sql import functions as F

from shelfmatch.llm.fingerprints import fingerprint, group_fingerprints
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_prose


def fingerprint_concatenated_texts(docs):
    concatenated = docs.groupBy("source").agg(
        F.concat_ws("\n", F.collect_list("text")).alias("text")
    )
    return concatenated.select("source", fingerprint("text"))


def test_group_can_span_batches_and_partitions(spark):
    rows = [
        (doc_id, f"line {doc_id % 99}", "en", "hot" if doc_id % 4 else str(doc_id % 7))
        for doc_id in range(40_000)
    ]
    docs = documents(
        spark,
        [*rows, *enumerate(EDGE_CASE_TEXTS), (None, random_prose(1, 50_000), "en", "")],
    )
    assert_same_rows(
        group_fingerprints(docs, "source"), fingerprint_concatenated_texts(docs)
    )


def test_large_repeat_counts_produce_distinct_fingerprints(spark):
    rows = [(None, "x\n" * 2**16, "en", "boilerplate")] * 16 + [
        (None, "x\n" * 2**16, "en", "one"),
        (None, ""),
    ]
    assert (
        len(
            {
                row.fingerprint
                for row in group_fingerprints(
                    documents(spark, rows), "source"
                ).collect()
            }
        )
        == 3
    )


def test_applies_inserts_and_deletes_incrementally(spark):
    unchanged_rows = [
        (doc_id, random_prose(doc_id, 40), "en", source)
        for doc_id, source in enumerate(["a", "a", "b", None])
    ]
    deleted_rows = [
        unchanged_rows[0],
        (7, "gone", "en", None),
        (8, "all", "en", "emptied"),
    ]
    inserted_rows = [(9, "new", "en", "c")]
    previous = group_fingerprints(
        documents(spark, unchanged_rows + deleted_rows), "source"
    )
    updated = group_fingerprints(
        documents(spark, inserted_rows),
        "source",
        previous,
        deleted=documents(spark, deleted_rows),
    )
    assert_same_rows(
        updated,
        fingerprint_concatenated_texts(
            documents(
                spark, [*unchanged_rows, *inserted_rows, (8, None, "en", "emptied")]
            )
        ),
    )


def test_empty_input_returns_no_groups(spark):
    assert group_fingerprints(documents(spark, []), "source").count() == 0
