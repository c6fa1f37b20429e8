"""Queries that validate, parse and match the raw CSV files in ``csv_exports``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.plans.deliveries import load_delivery, match_delivery, report_delivery
from shelfmatch.plans.modes import ATTRIBUTES, TEXT, MatchMode
from shelfmatch.sources.column_types import profile_column_types
from shelfmatch.sources.exports import read_records, validate_files
from shelfmatch.sources.layouts import CATALOG_LAYOUTS, LAYOUTS, OFFER_LAYOUTS
from shelfmatch.sources.scratch import materialize, create_scratch_folder
from shelfmatch.sources.tables import read_table, repartition_across_cores


def _read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_across_cores(read_table(spark, folder, "csv_exports"))


def _filter_valid_files(files: DataFrame) -> DataFrame:
    statuses = materialize(
        validate_files(files).select("file_id", "layout", "status"), "statuses"
    )
    return statuses.filter(F.col("status") == "ok")


def _load_in_two_runs(files: DataFrame, mode: MatchMode) -> DataFrame:
    layout = mode.corpus_layout.name
    files, index_path = files.filter(F.col("layout") == layout), create_scratch_folder(
        files.sparkSession, "index"
    )
    min_file_id, max_file_id = (
        _filter_valid_files(files)
        .agg(F.min("file_id"), F.max("file_id"))
        .fillna(0)
        .first()
    )
    in_first_batch = F.col("file_id") <= (min_file_id + max_file_id) // 2
    load_delivery(files.filter(in_first_batch), index_path, mode)
    offers = load_delivery(
        files.filter(~in_first_batch), index_path, mode
    ).load.index.documents
    return offers.select(
        F.lit(layout).alias("layout"), "id_product", "file_id", *mode.offer_rules.fields
    )


def validate_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each export file against its layout and count its records."""
    return validate_files(_read_export_files(spark, folder))


def read_offer_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all valid offer files into string columns with canonical names."""
    return read_records(_read_export_files(spark, folder), OFFER_LAYOUTS)


def read_catalog_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all valid catalog files into string columns with canonical names."""
    return read_records(_read_export_files(spark, folder), CATALOG_LAYOUTS)


def infer_export_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the type of each required column in each valid file and count the values that casting would alter."""
    files = _read_export_files(spark, folder)
    return profile_column_types(
        _filter_valid_files(files), read_records(files, LAYOUTS)
    )


def load_offer_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the offer files in two batches, earlier files first, and return the offers in both indexes."""
    text_offers, attribute_offers = (
        _load_in_two_runs(_read_export_files(spark, folder), mode)
        for mode in (TEXT, ATTRIBUTES)
    )
    return attribute_offers.unionByName(text_offers, allowMissingColumns=True)


def match_text_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 offers by description for each catalog record in the export files."""
    matches = match_delivery(
        _read_export_files(spark, folder),
        create_scratch_folder(spark, "delivery"),
        TEXT,
    ).run.matches
    return matches.select("query_id.*", *matches.drop("query_id").columns)


def report_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the comparison report for the attribute export files to CSV and read it back."""
    labels = read_table(spark, folder, "category_labels")
    return report_delivery(
        _read_export_files(spark, folder),
        labels,
        create_scratch_folder(spark, "delivery"),
    ).rows
