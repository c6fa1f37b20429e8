"""Tests for the CLI commands, chained so that each reads the previous command's output."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfmatch.llm.cli import main
from shelfmatch.llm.token_store import TokenStore
from shelfmatch.llm.tokenizing import TOKEN_ID_DTYPE
from shelfmatch.llm.url_filter import BLOCK, create_rule_table
from tests.llm.samples import documents, reference_token_ids, random_prose, vocabulary

VOCABULARY_FILE = "byte_bpe_50k.json"


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, input_path: str, *options: str) -> str:
        main(
            [
                command,
                "--input",
                input_path,
                "--output",
                output_path := str(tmp_path / command),
                *options,
            ]
        )
        return output_path

    return run_command


def rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def test_converts_pages_to_stored_and_packed_tokens(spark, data_dir, tmp_path, run):
    pages_path = f"{data_dir}/sf0.001/pages.parquet"
    create_rule_table(spark, [(BLOCK, "net", "/")]).write.parquet(
        rules_path := str(tmp_path / "rules")
    )
    allowed_path = run("filter-urls", pages_path, "--rules", rules_path)
    assert (
        0
        < len(rows(allowed_path))
        == sum(".net/" not in page["url"].lower() for page in rows(pages_path))
        < len(rows(pages_path))
    )

    docs_path = run("cut-repeats", run("dedup", run("extract", allowed_path)))
    texts = {row["doc_id"]: row["text"] for row in rows(docs_path)}
    assert texts and sorted(
        row["doc_id"] for row in rows(run("fingerprint", docs_path))
    ) == sorted(texts)
    tokenizer_args = ("--tokenizer", vocabulary(VOCABULARY_FILE), "--end-id", "2")
    expected_ids = reference_token_ids(VOCABULARY_FILE, texts.values(), 2)
    store = TokenStore(spark, run("store", docs_path, *tokenizer_args))
    assert [store.files.get(doc_id).tolist() for doc_id in texts] == expected_ids
    packed = [
        np.frombuffer(row["ids"], TOKEN_ID_DTYPE)
        for row in rows(run("pack", docs_path, *tokenizer_args, "--length", "256"))
    ]
    assert max(map(len, packed)) == 256 and sorted(np.concatenate(packed)) == sorted(
        sum(expected_ids, [])
    )


def test_quality_classifier_generalizes_to_another_corpus(data_dir, tables, run):
    model_path = run(
        "train-quality",
        f"{tables}/documents.parquet",
        "--labels",
        f"{tables}/labels.parquet",
    )
    eval_dir = f"{data_dir}/sf0.001"
    retained_ids = {
        row["doc_id"]
        for row in rows(
            run(
                "filter-quality", f"{eval_dir}/documents.parquet", "--model", model_path
            )
        )
    }
    labels = rows(f"{eval_dir}/labels.parquet")
    assert (
        np.mean(
            [
                (row["doc_id"] in retained_ids) == (row["quality"] > row["toxic"])
                for row in labels
            ]
        )
        > 0.9
    )


def test_mix_weights_sources_by_name(spark, tmp_path, run):
    docs = documents(
        spark,
        [
            (doc_id, random_prose(doc_id, 400), "en", source)
            for doc_id, source in enumerate("abc")
        ],
    )
    docs.write.parquet(path := str(tmp_path / "docs"))
    mixed = rows(run("mix", path, "--weights", "a=2", "b=1", "--budget", "0.25"))
    assert {row["source"]: len(row["text"].split()) for row in mixed} == {
        "a": 200,
        "b": 100,
    }


def test_saved_index_returns_a_neighbor_for_every_query(data_dir, run):
    vectors_path = f"{data_dir}/sf0.001/embeddings.parquet"
    neighbors = rows(
        run(
            "neighbors", vectors_path, "--index", run("index", vectors_path), "--k", "1"
        )
    )
    assert sorted(row["query_id"] for row in neighbors) == sorted(
        row["vec_id"] for row in rows(vectors_path)
    )


def test_dedup_similar_output_feeds_find_runs_and_search(spark, tmp_path, run):
    texts = [random_prose(0, 200), random_prose(0, 200) + "and more", "click " * 9]
    documents(spark, enumerate(texts)).write.parquet(
        docs_path := str(tmp_path / "docs")
    )
    spark.range(1).selectExpr("id AS item_id", "'Click!' AS text").write.parquet(
        items_path := str(tmp_path / "items")
    )
    deduped_path = run("dedup-similar", docs_path, "--min-percent", "90")
    assert {
        row["doc_id"]: len(row["runs"]) for row in rows(run("find-runs", deduped_path))
    } == {0: 0, 2: 1}
    assert [
        row["doc_id"]
        for row in rows(run("search", deduped_path, "--items", items_path))
    ] == [2]
