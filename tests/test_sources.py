"""Tests for file readers and writers. The malformed files used here are synthetic."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from shelfmatch.plans.load import load_corpus
from shelfmatch.plans.match import match_catalog_file, read_catalog
from shelfmatch.plans.modes import ATTRIBUTES, TEXT
from shelfmatch.sources import filesystem
from shelfmatch.sources.archive import MatchArchive
from shelfmatch.sources.batched_table import BatchedTable
from shelfmatch.sources.column_types import profile_column_types
from shelfmatch.sources.csv_input import (
    CsvOptions,
    MissingColumnsError,
    read_numbered_rows,
    read_rows,
)
from shelfmatch.sources.csv_output import read_csv, write_csv
from shelfmatch.sources.exports import read_folder, read_records, validate_files
from shelfmatch.sources.label_map import LabelMapError, read_label_entries
from shelfmatch.sources.layouts import LAYOUTS, OFFER_LAYOUTS, TEXT_CATALOG, TEXT_CORPUS
from shelfmatch.sources.manifest import CHECKPOINT_INTERVAL, Manifest
from shelfmatch.sources.scratch import (
    create_scratch_folder,
    scratch_passes,
    scratch_scope,
)
from shelfmatch.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows
from tests.frames import make_df

BOM = "\N{BYTE ORDER MARK}"
FILES_SCHEMA = "file_id long, layout string, csv_text string"


def write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_csv_input_preserves_ids_quotes_and_line_breaks(spark, tmp_path):
    text = f'{BOM}nome ; EAN;Obs\r\n"Mesa; \\"Nova\\"\nAzul" ;007;x\r\n\r\n  Rack  ;0012;\nSofá;;"a\\\\b"\r\n'
    df = read_numbered_rows(spark, write(tmp_path / "catalog.csv", text), TEXT_CATALOG)
    assert df.columns == ["row_id", "sku", "desc_product", "Obs"]
    assert_same_rows(
        df,
        [
            (1, "007", 'Mesa; "Nova"\nAzul', "x"),
            (2, "0012", "Rack", None),
            (3, None, "Sofá", "a\\b"),
        ],
    )


@pytest.mark.parametrize("multi_line", [True, False])
def test_records_are_numbered_by_file_name_and_position(spark, tmp_path, multi_line):
    for name, numbers in {
        "a.csv": range(1, 3),
        "b.csv": range(3, 400),
        "c.csv": range(400, 420),
    }.items():
        write(
            tmp_path / name,
            "EAN;Nome\n" + "".join(f"{number};x\n" for number in numbers),
        )
    df = read_numbered_rows(
        spark, str(tmp_path), TEXT_CATALOG, CsvOptions(multi_line=multi_line)
    )
    assert_same_rows(
        df.select("row_id", "sku"), [(number, str(number)) for number in range(1, 420)]
    )


@pytest.mark.parametrize(
    "text", ["id_product;TITULO\n1;x\n", "id_product,DESC_PRODUCT\n1,x\n"]
)
def test_missing_column_error_includes_column_name(spark, tmp_path, text):
    with pytest.raises(MissingColumnsError, match="lacks .*DESC_PRODUCT"):
        read_rows(spark, write(tmp_path / "offers.csv", text), TEXT_CORPUS)


def test_extra_columns_with_internal_names_do_not_affect_results(spark, tmp_path):
    offers_csv = (
        "id_product;DESC_PRODUCT;row_id;versions\n1;Mesa;;\n2;Pufe;9;\n2;Rack;A1;\n"
    )
    index = load_corpus(
        spark, write(tmp_path / "offers.csv", offers_csv), str(tmp_path / "index"), TEXT
    ).index
    assert_same_rows(
        index.documents.select("id_product", "desc_product"),
        [("1", "Mesa"), ("2", "Rack")],
    )

    for name in ("Mesa", "Rack"):
        write(
            tmp_path / "catalog" / f"{name}.csv",
            f"EAN;Nome;row_id;query_id;score;place\n{name};{name};1;1;1;1\n",
        )
    result = match_catalog_file(
        spark, *(str(tmp_path / name) for name in ("catalog", "index", "runs"))
    )
    assert_same_rows(
        result.matches.select("query_id", "sku", "id_product"),
        [(1, "Mesa", "1"), (2, "Rack", "2")],
    )


def test_order_column_sets_row_id_and_requires_unique_integers(spark, tmp_path):
    def read_with_order_column(second_value: str):
        path = write(
            tmp_path / f"after-{second_value}.csv",
            f"EAN;Nome;Linha\na;x;7\nb;x;{second_value}\n",
        )
        return read_numbered_rows(
            spark, path, TEXT_CATALOG, CsvOptions(order_column="linha")
        )

    assert_same_rows(
        read_with_order_column("3").select("row_id", "sku"), [(7, "a"), (3, "b")]
    )
    for invalid_value in ("7", "", "A1"):
        with pytest.raises(ValueError, match="linha cannot order"):
            read_with_order_column(invalid_value)


def test_type_inference_is_opt_in(spark, tmp_path):
    text = "EAN;Nome;a;b;c;d\n0000000000007;1,5;+3;1.299;TRUE;\n7891234567890;2;;1e3;false;\n"
    path = write(tmp_path / "catalog.csv", text)
    assert {
        dtype for _, dtype in read_rows(spark, path, TEXT_CATALOG).drop("row_id").dtypes
    } == {"string"}
    typed_df = read_rows(spark, path, TEXT_CATALOG, CsvOptions(infer_types=True)).drop(
        "row_id"
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "string",
        "int",
        "double",
        "boolean",
        "string",
    ]
    assert_same_rows(
        typed_df,
        [
            (7, "1,5", 3, 1.299, True, None),
            (7891234567890, "2", None, 1000.0, False, None),
        ],
    )


def test_type_inference_preserves_prices_and_attribute_slots(spark, tmp_path):
    def write_input_csv(layout) -> str:
        records = [
            layout.headers.values(),
            ("01", "x", "1.300", *"abc", "2"),
            ("02", "y", "900", *"abc", "2.5"),
        ]
        return write(
            tmp_path / f"{layout.name}.csv",
            "\n".join(map(layout.separator.join, records)),
        )

    options = CsvOptions(infer_types=True)
    expected = [("1", 1300.0, "2"), ("2", 900.0, "2.5")]
    index = load_corpus(
        spark,
        write_input_csv(ATTRIBUTES.corpus_layout),
        str(tmp_path / "index"),
        ATTRIBUTES,
        options,
    ).index
    assert_same_rows(
        index.documents.select("id_product", "preco_medio", "atributo_1"), expected
    )
    catalog = read_catalog(
        spark, write_input_csv(ATTRIBUTES.catalog_layout), ATTRIBUTES, options
    )
    assert_same_rows(catalog.select("sku", "preco_medio", "atributo_1"), expected)


def test_profile_infers_types_per_file_and_counts_reformatted_numbers(spark):
    texts = [
        "EAN;Nome\n007;True\n+7;\n7\n-0;FALSE\n",
        'EAN;Nome\n2147483648;" 1 "\n01;2\n',
        "EAN;Nome\n",
    ]
    files = make_df(
        spark,
        FILES_SCHEMA,
        [(file_id, "text_catalog", text) for file_id, text in enumerate(texts)],
    )
    expected = [
        (0, "sku", "int", 4, 3),
        (0, "desc_product", "boolean", 2, None),
        (1, "sku", "bigint", 2, 1),
        (1, "desc_product", "double", 2, None),
        (2, "sku", "string", 0, None),
        (2, "desc_product", "string", 0, None),
    ]
    assert_same_rows(
        profile_column_types(files, read_records(files, LAYOUTS)).drop("layout"),
        expected,
    )


def test_validate_files_reports_status_for_every_file(spark):
    files = [
        (
            1,
            "text_corpus",
            f'{BOM}\n \r\n" Desc_Product ";ID_PRODUCT;OBS\r\na;1;\n\nb;2\nc;3;;\n  ',
        ),
        (2, "text_corpus", "id_product;DESC_PRODUCT"),
        (3, "text_corpus", f"{BOM} \n"),
        (4, "text_catalog", "EAN,Nome\n1,x"),
        (5, "text_catalog", "EAN;ean;Nome\n"),
        (6, "price_list", "EAN;Nome\n"),
        (7, "text_catalog", 'EAN;Nome\n1;"never closed\n2;x'),
    ]
    expected = [
        (1, "ok", 0, 3, 2),
        (2, "ok", 0, 0, 0),
        (3, "empty", None, None, None),
        (4, "missing_columns", 2, None, None),
        (5, "missing_columns", 1, None, None),
        (6, "unknown_layout", None, None, None),
        (7, "ok", 0, 2, 0),
    ]
    assert_same_rows(
        validate_files(make_df(spark, FILES_SCHEMA, files)).drop("layout"), expected
    )


def test_read_records_maps_columns_by_file_header(spark):
    text = 'DESC_PRODUCT;id_product\r\n " a;\r\n\n\\"b\\" \\\\ \\n" ; 01 \r\nTV 55";2\n"";3;extra\nshort\n;\n'
    records = read_records(
        make_df(spark, FILES_SCHEMA, [(1, "text_corpus", text)]), OFFER_LAYOUTS
    )
    expected = [
        (1, "01", ' a;\r\n\n"b" \\ \\n', None, False),
        (2, "2", 'TV 55"', None, False),
        (3, "3", None, None, True),
        (4, None, "short", None, True),
        (5, None, None, None, False),
    ]
    assert_same_rows(
        records.select("record_no", "id_product", "desc_product", "cor", "ragged"),
        expected,
    )


def test_large_file_is_read_without_truncation(spark):
    text = (
        "id_product;DESC_PRODUCT\n"
        + '1;"'
        + 'a\\";\n' * 100_000
        + '"\n'
        + "2;b\n" * 50_000
    )
    records = read_records(
        make_df(spark, FILES_SCHEMA, [(1, "text_corpus", text)]).repartition(1),
        OFFER_LAYOUTS,
    )
    assert_same_rows(
        records.agg(F.count("*"), F.max(F.length("desc_product"))), [(50_001, 400_000)]
    )


def test_read_records_matches_reference_parser(spark, tables):
    files = read_table(spark, tables, "csv_exports")
    records = read_records(files, LAYOUTS)
    data_columns = records.columns[3:-1]
    expected = []
    for file in files.collect():
        (layout,) = (layout for layout in LAYOUTS if layout.name == file.layout)
        header, *rows = brute_force.parse_csv(file.csv_text, layout.separator) or [[]]
        header = [name.lower() for name in header]
        if all(
            header.count(required.lower()) == 1 for required in layout.headers.values()
        ):
            for record_no, row in enumerate(rows, start=1):
                values = (
                    dict(zip(header, row)).get(layout.headers.get(name, "").lower())
                    for name in data_columns
                )
                expected.append(
                    (
                        file.file_id,
                        record_no,
                        file.layout,
                        *values,
                        len(row) != len(header),
                    )
                )
    assert_same_rows(records, expected)


def test_read_folder_numbers_files_by_name_and_includes_empty_files(spark, tmp_path):
    write(tmp_path / "text_corpus" / "2 março.csv", "id_product;DESC_PRODUCT\n1;Sofá")
    write(tmp_path / "text_corpus" / "3.CSV", "")
    write(tmp_path / "text_catalog" / "1.csv", "EAN;Nome\n")
    write(tmp_path / "text_catalog" / "notes.txt", "not a delivery")
    expected = [
        (1, "1.csv", "text_catalog", "EAN;Nome\n"),
        (2, "2 março.csv", "text_corpus", "id_product;DESC_PRODUCT\n1;Sofá"),
        (3, "3.CSV", "text_corpus", ""),
    ]
    assert_same_rows(
        read_folder(spark, str(tmp_path)), [(*file, 0) for file in expected]
    )


def test_label_map_entries_are_read_in_order(spark, tmp_path):
    entries = [
        {"categoria": "SOFAS", "atributos": {"atributo_2": "RETRÁTIL?"}},
        {"categoria": "PUFES"},
    ]
    path = write(
        tmp_path / "labels.json",
        BOM + json.dumps(entries, indent=2, ensure_ascii=False),
    )
    actual = read_label_entries(spark, path).select(
        "entry_no", "categoria", "atributos.atributo_2"
    )
    assert_same_rows(actual, [(1, "SOFAS", "RETRÁTIL?"), (2, "PUFES", None)])


@pytest.mark.parametrize(
    "text",
    [
        '[{"categoria": "SOFAS"',
        "",
        '{"categoria": "SOFAS"}',
        "[1]",
        '[{"atributos": 3}]',
        "[] x",
    ],
)
def test_malformed_label_map_raises(spark, tmp_path, text):
    with pytest.raises(LabelMapError):
        read_label_entries(spark, write(tmp_path / "labels.json", text))


def test_missing_label_map_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_label_entries(spark, str(tmp_path / "labels.json"))


@pytest.mark.parametrize("separator", [",", ";"])
def test_csv_output_round_trips(spark, tmp_path, separator):
    texts = [
        "007",
        " a ",
        '"',
        'a\\"b',
        "a\\",
        "a,b;c",
        "a\nb",
        "a\r\nb",
        "#é",
        "a,\0",
        None,
    ]
    df = make_df(
        spark,
        "text string, score double",
        [(text, i / 3) for i, text in enumerate(texts)],
    )
    write_csv(df, str(tmp_path / "out"), separator=separator)
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out"), df.schema, separator=separator),
        df,
        tolerance=0,
    )


def test_csv_output_is_spreadsheet_compatible(spark, tmp_path):
    write_csv(
        make_df(spark, "a string, b string", [('Sofá "3"', None)]),
        str(tmp_path / "out"),
        byte_order_mark=True,
    )
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert part_file.read_bytes().decode() == f'{BOM}a,b\r\n"Sofá ""3""",\r\n'


def test_resaving_run_overwrites_only_that_run(spark, tmp_path):
    archive = MatchArchive(spark, str(tmp_path))
    for sku, k, run_timestamp in [
        ("old", 5, "20260427_0900"),
        ("007", 1, "20260427_0900"),
        ("new", 5, "20260427_0900"),
    ]:
        archive.save(
            make_df(spark, "sku string, score double", [(sku, 0.5)]), k, run_timestamp
        )
    assert_same_rows(
        archive.read_all(),
        [("20260427_0900", 1, "007", 0.5), ("20260427_0900", 5, "new", 0.5)],
    )
    with pytest.raises(ValueError, match="run stamp"):
        archive.run("../elsewhere", 5)


def test_rerun_leaves_single_csv_and_never_commits_invalid_csv(spark, tmp_path):
    archive = MatchArchive(spark, str(tmp_path))
    run_timestamp = "20260427_0900"
    for sku in ("old", "a;b"):
        archive.save(
            make_df(spark, "sku string, score double", [(sku, 0.5)]),
            5,
            run_timestamp,
            separator=";",
        )
    csv_lines = spark.read.text(
        str(tmp_path), recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    assert_same_rows(csv_lines, [("sku;score",), ('"a;b";0.5',)])

    with pytest.raises(
        OSError, match="does not read back"
    ):  # CSV cannot distinguish an empty string from null.
        archive.save(
            make_df(spark, "sku string, score double", [("", 0.5)]), 5, run_timestamp
        )
    assert_same_rows(archive.read_all(), [(run_timestamp, 5, "a;b", 0.5)])


def test_checkpointing_limits_files_read_for_large_manifest(
    spark, tmp_path, monkeypatch
):
    manifest = Manifest(spark, str(tmp_path), lambda: {"found": 0})
    original_read = filesystem.read_record
    read_calls = []
    with monkeypatch.context() as patch:  # Use local file I/O to avoid about 100,000 JVM calls during setup.
        patch.setattr(filesystem, "exists", lambda _spark, path: Path(path).exists())
        patch.setattr(
            filesystem,
            "read_record",
            lambda _spark, path: json.loads(Path(path).read_text()),
        )
        patch.setattr(
            filesystem,
            "write_record",
            lambda _spark, path, record: write(Path(path), json.dumps(record)),
        )
        for i in range(1040):
            manifest.put(str(i % 1000), i)
    monkeypatch.setattr(
        filesystem,
        "read_record",
        lambda *args: read_calls.append(args) or original_read(*args),
    )
    assert manifest.read() == {"found": 0} | {str(i % 1000): i for i in range(1040)}
    assert len(read_calls) == CHECKPOINT_INTERVAL


def test_legacy_runs_are_backfilled_into_manifest(spark, tmp_path, monkeypatch):
    archive = MatchArchive(spark, str(tmp_path))
    matches = make_df(spark, "sku string", [("007",)])
    with monkeypatch.context() as patch:
        patch.setattr(Manifest, "put", lambda *_args: None)
        archive.save(matches, 1, "20260427_0900")
    archive.save(matches, 2, "20260428_0900")
    monkeypatch.delattr(filesystem, "list_names")
    assert_same_rows(
        archive.read_all(), [("20260427_0900", 1, "007"), ("20260428_0900", 2, "007")]
    )


def test_integrity_check_detects_modified_csv_output(spark, tmp_path):
    run = MatchArchive(spark, str(tmp_path)).save(
        make_df(spark, "sku string, score double", [("007", 0.1)]), k=1
    )
    assert run.csv_is_intact()
    write(Path(run.csv_path) / "stray.csv", "sku,score\r\n007,0.1\r\n")
    assert not run.csv_is_intact()


def test_batch_append_is_idempotent_and_ignores_uncommitted_writes(spark, tmp_path):
    table = BatchedTable(spark, str(tmp_path))
    table.append(0, spark.range(2))
    table.append(0, spark.range(50))
    spark.range(90, 99).write.parquet(
        str(tmp_path / "batch=1" / "revision=1")
    )  # Simulate a failure before commit.
    assert not table.has(1)
    table.append(1, spark.range(2, 3))
    assert_same_rows(table.read(), spark.range(3))


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = Path(urlparse(create_scratch_folder(spark, "kept")).path)
    with scratch_scope():
        scoped_folder = Path(urlparse(create_scratch_folder(spark, "scoped")).path)
        assert scoped_folder.exists()
    assert unscoped_folder.exists() and not scoped_folder.exists()


def test_scratch_passes_retains_only_last_two_iterations(spark):
    folders = []
    with scratch_passes() as next_pass:
        for _ in range(4):
            next_pass()
            folders.append(Path(urlparse(create_scratch_folder(spark, "pass")).path))
        assert [folder.exists() for folder in folders] == [False, False, True, True]
    assert not any(folder.exists() for folder in folders)
