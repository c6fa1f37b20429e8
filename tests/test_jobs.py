"""End-to-end job tests on synthetic files, mostly run through the CLI."""

import csv
import json
import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfmatch.cli import main
from shelfmatch.operators.matching import match_catalog
from shelfmatch.operators.report import REPORT_COLUMNS
from shelfmatch.operators.spec import TEXT_SEARCH
from shelfmatch.plans.deliveries import load_delivery
from shelfmatch.plans.load import load_corpus
from shelfmatch.plans.match import match_catalog_file
from shelfmatch.plans.modes import TEXT
from shelfmatch.plans.resume import match_in_batches
from shelfmatch.sources.index_store import IndexStore
from tests.compare import assert_same_rows
from tests.frames import make_catalog_df, make_df

RUN_STAMP = "20260427_0900"
SLOT_HEADERS = [f"Atributo {number}" for number in range(3, 9)]
CORPUS_HEADER = ";".join(
    [
        "ID_PRODUCT",
        "DESC_PRODUCT",
        "PRECO MEDIO",
        "CATEGORIA",
        "Marca",
        "Cor",
        *SLOT_HEADERS,
    ]
)
CATALOG_HEADER = ",".join(
    ["SKU", "Nome", "Preço", "Categoria", "Marca", "Cor", *SLOT_HEADERS]
)
FILES = {
    "text_corpus/1.csv": 'id_product;DESC_PRODUCT\n01;Mesa velha\n02;"Rack; \\"TV\\"\nOUTLET"\n01;Mesa Azul\n;Mesa\n',
    "text_catalog/2.csv": "EAN;Nome\n0012;Mesa azul\n0034;Rack-TV\n0056;Geladeira\n",
    "attribute_corpus/3.csv": (
        f"{CORPUS_HEADER}\n"
        "b;Sofá Porto;R$ 1.299,90;Sofás;Beta;Cinza;3;;;;;\n"
        "a;Sofá Lisboa;R$ 999,00;Sofás;Alfa;Azul;2;;;;;\n"
        "c;Mesa Faro;R$ 10,00;Mesas;Alfa;Cinza;;;;;;\n"
    ),
    "attribute_catalog/4.csv": (
        f"{CATALOG_HEADER}\n"
        ",Mesa,,,,,,,,,,\n"
        '10,Sofá Lisboa,"R$ 1.299,90",Sofás,Alfa,Cinza,2,,,,,\n'
        "09,Sofá,,Sofás,,Azul,,,,,,\n"
    ),
    "labels.json": json.dumps(
        [{"categoria": "SOFAS", "atributos": {"atributo_1": "LUGARES"}}]
    ),
}


@pytest.fixture
def home(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text, encoding="utf-8")
    return tmp_path


def run(command: str, *words: str, **options: object) -> None:
    main(
        [
            command,
            *words,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def read_csv_parts(directory: Path) -> list[dict]:
    texts = (
        part.read_text(encoding="utf-8-sig") for part in sorted(directory.glob("*.csv"))
    )
    return [
        row for text in texts for row in csv.DictReader(text.splitlines(keepends=True))
    ]


def test_text_matches_round_trip_through_csv(spark, home):
    load_result = load_corpus(
        spark, str(home / "in/text_corpus"), str(home / "index"), TEXT
    )
    assert (
        load_result.rows_read,
        load_result.rows_without_id,
        load_result.index.size,
    ) == (4, 1, 2)

    match_result = match_catalog_file(
        spark,
        str(home / "in/text_catalog"),
        str(home / "index"),
        str(home / "runs"),
        stamp=RUN_STAMP,
    )
    rows = read_csv_parts(home / f"runs/run_stamp={RUN_STAMP}/k=100/revision=1/csv")
    assert list(rows[0]) == [
        "sku",
        "catalog_desc",
        "id_product",
        "similar_desc",
        "score",
        "normalized_score",
    ]
    actual = {(row["sku"], row["id_product"], row["similar_desc"]) for row in rows}
    assert actual == {("0012", "01", "Mesa Azul"), ("0034", "02", 'Rack; "TV" ')}
    assert_same_rows(
        match_result.saved.read_csv(),
        match_result.matches.drop("query_id", "hit_rank"),
        tolerance=0,
    )


def test_approximate_match_with_custom_score_scale(home):
    run("load", mode="text", corpus=home / "in/text_corpus", index=home / "index")
    run("supplement", index=home / "index")
    catalog = home / "in/text_catalog"
    run(
        "match",
        "--approximate",
        catalog=catalog,
        index=home / "index",
        output=home,
        stamp=RUN_STAMP,
        scale=10,
    )
    rows = read_csv_parts(home / f"run_stamp={RUN_STAMP}/k=100/revision=1/csv")
    assert {(row["id_product"], row["normalized_score"]) for row in rows} == {
        ("01", "10.0"),
        ("02", "10.0"),
    }


def test_merged_offers_are_searchable(home, capsys):
    (home / "later.csv").write_text(
        "id_product;DESC_PRODUCT\n02;Pufe redondo\n", encoding="utf-8"
    )
    run("load", mode="text", corpus=home / "in/text_corpus", index=home / "index")
    run("merge", "--single-line", corpus=home / "later.csv", index=home / "index")
    run("compact", index=home / "index")
    run("search", index=home / "index", text="pufe rack mesa")
    stdout = capsys.readouterr().out
    assert "Pufe redondo" in stdout and "Mesa Azul" in stdout and "Rack" not in stdout


def test_second_load_upserts_unless_replace_is_set(spark, home):
    (home / "later.csv").write_text(
        "id_product;DESC_PRODUCT\n03;Mesa\n", encoding="utf-8"
    )
    for corpus in ("in/text_corpus", "later.csv"):
        run("load", mode="text", corpus=home / corpus, index=home / "index")
    run(
        "match",
        catalog=home / "in/text_catalog",
        index=home / "index",
        output=home,
        stamp=RUN_STAMP,
        delimiter="|",
    )
    matches = spark.read.csv(
        str(home / f"run_stamp={RUN_STAMP}/k=100/revision=1/csv"), sep="|", header=True
    )
    assert_same_rows(matches.select("id_product"), [("01",), ("02",), ("03",)])

    run(
        "load",
        "--replace",
        "--infer-types",
        mode="text",
        corpus=home / "later.csv",
        index=home / "index",
    )
    assert_same_rows(
        IndexStore(spark, str(home / "index")).open().documents.select("id_product"),
        [("3",)],
    )


def test_offer_files_load_incrementally_across_runs(spark, tmp_path):
    header = "id_product;DESC_PRODUCT\n"
    first = [(1, header + "a;Mesa\nb;Rack\n")]
    second = [(2, header + "b;Pufe\nb;\n;Sofá\nc\n"), (3, "EAN\n")]
    results = []
    for files in (first, second, second, [(4, header)]):
        files_df = make_df(spark, "file_id long, csv_text string", files).withColumn(
            "layout", F.lit("text_corpus")
        )
        results.append(load_delivery(files_df, str(tmp_path), TEXT))
    assert [(res.load.rows_read, res.load.rows_without_id) for res in results] == [
        (2, 0),
        (3, 1),
        (3, 1),
        (0, 0),
    ]
    assert_same_rows(
        results[1].rejected.drop("layout"),
        [(2, 4, "ragged"), (3, None, "missing_columns")],
    )
    stored_offers = results[-1].load.index.documents.select(
        "id_product", "file_id", "desc_product"
    )
    assert_same_rows(stored_offers, [("a", 1, "Mesa"), ("b", 2, None)])


def test_attribute_pipeline_writes_sorted_report(home, caplog):
    caplog.set_level(logging.INFO, "shelfmatch")
    catalog = home / "in/attribute_catalog"
    run(
        "load",
        mode="attributes",
        corpus=home / "in/attribute_corpus",
        index=home / "index",
    )
    run(
        "match",
        catalog=catalog,
        index=home / "index",
        output=home / "runs",
        weights="same_product",
        stamp=RUN_STAMP,
    )
    run(
        "report",
        matches=home / "runs",
        stamp=RUN_STAMP,
        catalog=catalog,
        labels=home / "in/labels.json",
        output=home / "out",
    )

    report_dir = home / f"out/run_stamp={RUN_STAMP}/revision=1"
    assert all(
        part.read_bytes().startswith(b"\xef\xbb\xbfcatalog_sku,")
        for part in report_dir.glob("*.csv")
    )
    rows = read_csv_parts(report_dir)
    assert tuple(rows[0]) == REPORT_COLUMNS
    assert [row["catalog_sku"] + row["id_product"] for row in rows] == [
        "09A",
        "09B",
        "10A",
        "10B",
        "C",
    ]
    assert (rows[3]["catalog_atributo_1"], rows[3]["atributo_1"]) == (
        "LUGARES: 2",
        "LUGARES: 3",
    )
    assert (
        "1 catalog rows have no category" in caplog.text
        and "wrote 5 report rows" in caplog.text
    )


def test_match_accepts_trained_weight_profile(spark, home):
    labeled_pairs = [
        (1, "10", "a", True),
        (2, "10", "b", False),
        (3, "09", "a", True),
        (4, "09", "b", False),
    ]
    reviews = make_df(
        spark,
        "review_id long, sku string, id_product string, is_match boolean",
        labeled_pairs,
    )
    reviews.write.parquet(str(home / "v"))
    common_options = {"catalog": home / "in/attribute_catalog", "index": home / "index"}
    run(
        "load",
        mode="attributes",
        corpus=home / "in/attribute_corpus",
        index=home / "index",
    )
    run("train", verdicts=home / "v", output=home / "profile", **common_options)
    run(
        "match",
        output=home / "runs",
        weights=home / "profile",
        k=1,
        stamp=RUN_STAMP,
        **common_options,
    )
    top_hits = {
        row["sku"]: row["id_product"]
        for row in read_csv_parts(
            home / f"runs/run_stamp={RUN_STAMP}/k=1/revision=1/csv"
        )
    }
    assert (top_hits["10"], top_hits["09"]) == ("A", "A")


def test_delivery_quarantines_invalid_files_and_records(spark, home, capsys):
    (home / "in/attribute_corpus/5.csv").write_text(
        f"{CORPUS_HEADER}\nz;Sofá cortado\n", encoding="utf-8"
    )
    (home / "in/attribute_corpus/6.csv").write_text(
        "ID_PRODUCT;TITULO\n", encoding="utf-8"
    )
    run("check", files=home / "in")
    assert "6.csv" in capsys.readouterr().out

    run(
        "deliver",
        mode="attributes",
        files=home / "in",
        labels=home / "in/labels.json",
        output=home / "out",
        stamp=RUN_STAMP,
    )
    rejected_df = spark.read.parquet(
        str(home / f"out/rejected/run_stamp={RUN_STAMP}/revision=1")
    )
    assert_same_rows(
        rejected_df,
        [
            (5, 1, "attribute_corpus", "ragged"),
            (6, None, "attribute_corpus", "missing_columns"),
        ],
    )
    report = read_csv_parts(home / f"out/report/run_stamp={RUN_STAMP}/revision=1")
    assert {row["id_product"] for row in report} == {"A", "B", "C"}


def test_interrupted_run_resumes_pending_batches(spark, home):
    index_path = str(home / "index")
    output_path = str(home / "run")
    load_corpus(spark, str(home / "in/text_corpus"), index_path, TEXT)
    catalog = make_catalog_df(
        spark, [(f"s{i}", name) for i, name in enumerate(["MESA", "RACK", "NADA"] * 4)]
    )

    first_run = match_in_batches(
        catalog, index_path, output_path, TEXT_SEARCH, batches=3, stop_after=1
    )
    assert (first_run.searched, first_run.pending) == ([0], [1, 2])
    first_run.hits.read().write.parquet(
        f"{output_path}/hits/batch=1/revision=1"
    )  # Simulate an uncommitted batch.
    assert match_in_batches(
        catalog, index_path, output_path, TEXT_SEARCH, batches=3
    ).searched == [1, 2]
    final_run = match_in_batches(
        catalog, index_path, output_path, TEXT_SEARCH, batches=3
    )
    assert final_run.searched == []
    assert_same_rows(
        final_run.hits.read(),
        match_catalog(catalog, IndexStore(spark, index_path).open(), TEXT_SEARCH),
    )

    with pytest.raises(ValueError, match="another search and batches"):
        match_in_batches(
            catalog, index_path, output_path, replace(TEXT_SEARCH, k=1), batches=2
        )


def test_predefined_query_writes_output(spark, tables, tmp_path):
    run("query", "load_counts", tables=tables, output=tmp_path / "counts")
    for row in spark.read.parquet(str(tmp_path / "counts")).collect():
        assert (
            row.rows_read
            == row.rows_without_id + row.rows_replaced + row.offers_stored
            > 0
        )
