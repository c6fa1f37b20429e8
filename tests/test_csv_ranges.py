"""Tests for parallel byte-range reads of multiline CSV files against sequential reads. All files are synthetic."""

import random

import pytest
from pyspark.errors import PySparkException

from shelfmatch.plans.load import load_corpus
from shelfmatch.plans.modes import TEXT
from shelfmatch.sources import csv_ranges
from shelfmatch.sources.csv_input import CsvOptions, read_numbered_rows, read_rows
from shelfmatch.sources.layouts import TEXT_CATALOG
from tests import brute_force
from tests.compare import assert_same_rows, assert_native_equi_join_plan

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# Quoted content that a parser could mistake for field boundaries, record boundaries or whole records.
QUOTED_FRAGMENTS = (
    "\n",
    "\n",
    "\r\n",
    "\n\n",
    ";",
    '\\"',
    "\\\\",
    "\\\n",
    "é",
    "x y",
    "\n7;Mesa\n",
    "\nEAN;Nome\n",
)
UNQUOTED_VALUES = ("", "007", " Sofá ", 'TV 55"', 'a"b"c"', "c:\\")


def random_csv_text(seed: int, num_records: int) -> str:
    rng = random.Random(seed)

    def sample_value() -> str:
        quoted = (
            '"'
            + "".join(rng.choices(QUOTED_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 5, 60])))
            + '"'
        )
        return rng.choice([rng.choice(UNQUOTED_VALUES), quoted, f" {quoted} "])

    lines = (
        f"{sample_value()};{sample_value()}" + rng.choice(["\n", "\r\n", "\n\r\n"])
        for _ in range(num_records)
    )
    return "\N{BYTE ORDER MARK}EAN;Nome\r\n" + "".join(lines) + 'last;"no\nline end"'


@pytest.fixture
def range_bytes(spark):
    original_value = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    yield lambda size: spark.conf.set(MAX_PARTITION_BYTES_KEY, str(size))
    spark.conf.set(MAX_PARTITION_BYTES_KEY, original_value)


def collect_in_order(df) -> list[list]:
    return [list(row[1:]) for row in sorted(df.collect(), key=lambda row: row.row_id)]


@pytest.mark.parametrize(
    ("records", "size"),
    [(9, 7), (300, 331)],
    ids=["cuts in every line", "many records"],
)
def test_parallel_read_of_single_file_preserves_record_order(
    spark, tmp_path, range_bytes, monkeypatch, records, size
):
    (path := tmp_path / "catalog.csv").write_bytes(
        (text := random_csv_text(size, records)).encode()
    )
    sequential_rows = collect_in_order(read_rows(spark, str(path), TEXT_CATALOG))
    partition_counts = {}
    original_materialize = csv_ranges.materialize

    def spy_materialize(df, name):
        range_bytes(size if name == "lines" else 2**20)
        partition_counts[name], materialized = (
            df.rdd.getNumPartitions(),
            original_materialize(df, name),
        )
        range_bytes(
            2**27
        )  # Only the input file should be split into such small partitions.
        return materialized

    monkeypatch.setattr(csv_ranges, "materialize", spy_materialize)
    range_bytes(size)
    df = read_rows(spark, str(path), TEXT_CATALOG)
    assert_native_equi_join_plan(df)
    assert (
        collect_in_order(df) == brute_force.parse_csv(text, ";")[1:] == sequential_rows
    )
    assert partition_counts["lines"] >= len(text) // size > 20


def test_header_and_quote_state_are_tracked_per_file(spark, tmp_path):
    texts = {
        "a": 'EAN;Nome;Obs\n1;"never closed\n',
        "b": '\n \nean;NOME;Obs\n2\n3;"x\ny";z;extra',
        "c": "EAN;Nome;Obs",
    }
    for name, text in {**texts, "d": ""}.items():
        (tmp_path / f"{name}.csv").write_text(text)
    df = read_numbered_rows(
        spark, str(tmp_path), TEXT_CATALOG, CsvOptions(by_ranges=True)
    )
    assert_same_rows(
        df,
        [(1, "1", "never closed", None), (2, "2", None, None), (3, "3", "x\ny", "z")],
    )

    (tmp_path / "e.csv").write_text("Nome;EAN\nx;4\n")
    with pytest.raises(PySparkException, match="does not have the header"):
        read_rows(
            spark, str(tmp_path), TEXT_CATALOG, CsvOptions(by_ranges=True)
        ).collect()


def test_keeps_last_record_per_id_across_ranges(spark, tmp_path, range_bytes):
    records = "".join(f'{number % 3};"Mesa\n{number}"\n' for number in range(3000))
    (path := tmp_path / "offers.csv").write_text("id_product;DESC_PRODUCT\n" + records)
    range_bytes(8000)
    offers = load_corpus(
        spark, str(path), str(tmp_path / "index"), TEXT
    ).index.documents
    assert_same_rows(
        offers.select("id_product", "desc_product"),
        [(str(n), f"Mesa {2997 + n}") for n in range(3)],
    )
