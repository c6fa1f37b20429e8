"""End-to-end pipeline from a delivery of raw CSV files to saved matches and the comparison report.

``files`` has one row per file or chunk, as returned by ``sources.exports.read_folder``. The job writes
``rejected``, ``index``, ``matches`` and, in attribute mode, ``report`` under ``output``. The index retains
offers from earlier deliveries.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmatch.plans.load import LoadResult, upsert_rows
from shelfmatch.plans.match import MatchResult, run_match
from shelfmatch.plans.modes import ATTRIBUTES, MatchMode
from shelfmatch.plans.report import ReportResult, write_report
from shelfmatch.sources.archive import run_stamp
from shelfmatch.sources.exports import read_records, validate_files
from shelfmatch.sources.layouts import LAYOUTS, Layout
from shelfmatch.sources.revisions import new_revision
from shelfmatch.sources.scratch import materialize, write_table


@dataclass(frozen=True)
class DeliveryResult:
    """Result of matching a delivery.

    ``rejected`` has columns ``file_id, record_no, layout, reason``; ``record_no`` is null for a rejected file.
    In ``run``, ``query_id`` is a struct of ``file_id`` and ``record_no``.
    """

    rejected: DataFrame
    run: MatchResult


@dataclass(frozen=True)
class OfferDeliveryResult:
    """Result of loading a delivery of offers. ``rejected`` has the same schema as in ``DeliveryResult``."""

    rejected: DataFrame
    load: LoadResult


def _quarantine_rejected(
    files: DataFrame, records: DataFrame, quarantine_path: str
) -> DataFrame:
    file_statuses = materialize(
        validate_files(files).select("file_id", "layout", "status"), "statuses"
    )
    invalid_files = file_statuses.filter(F.col("status") != "ok").withColumnRenamed(
        "status", "reason"
    )
    ragged_records = records.filter("ragged").select(
        "file_id", "record_no", "layout", F.lit("ragged").alias("reason")
    )
    revision = new_revision(files.sparkSession, quarantine_path)
    rejected = write_table(
        ragged_records.unionByName(invalid_files, allowMissingColumns=True),
        revision.path,
    )
    revision.commit()
    return rejected


def _select_valid_rows(records: DataFrame, layout: Layout) -> DataFrame:
    valid_records = records.filter((F.col("layout") == layout.name) & ~F.col("ragged"))
    return valid_records.select(
        F.struct("file_id", "record_no").alias("row_id"), *layout.headers
    )


def _parse_and_validate(
    files: DataFrame, quarantine_path: str, *layouts: Layout
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed records for ``layouts`` and the quarantined rows. Files with other known layouts are ignored."""
    files = files.filter(
        ~F.col("layout").isin(
            [layout.name for layout in LAYOUTS if layout not in layouts]
        )
    )
    records = materialize(read_records(files, layouts), "records")
    return records, _quarantine_rejected(files, records, quarantine_path)


def _upsert_records(records: DataFrame, index_path: str, mode: MatchMode) -> LoadResult:
    return upsert_rows(
        _select_valid_rows(records, mode.corpus_layout),
        index_path,
        mode,
        F.col("row_id.file_id"),
    )


def load_delivery(
    files: DataFrame, index_path: str, mode: MatchMode
) -> OfferDeliveryResult:
    """Upsert the delivered offer files for ``mode`` into the index, creating it if it does not exist.

    Each offer is stored with the ``file_id`` of its latest record. Invalid files and ragged records are
    quarantined with a rejection reason in a new revision of the index's ``rejected`` folder.
    """
    records, rejected = _parse_and_validate(
        files, f"{index_path}/rejected", mode.corpus_layout
    )
    return OfferDeliveryResult(rejected, _upsert_records(records, index_path, mode))


def match_delivery(
    files: DataFrame, output: str, mode: MatchMode, stamp: str | None = None
) -> DeliveryResult:
    """Upsert the delivered offers for ``mode`` into the index, then match the delivered catalog against it.

    Invalid files and ragged records are quarantined with a rejection reason. Files for the other mode are ignored.
    """
    stamp = run_stamp(stamp)
    records, rejected = _parse_and_validate(
        files,
        f"{output}/rejected/run_stamp={stamp}",
        mode.corpus_layout,
        mode.catalog_layout,
    )
    _upsert_records(records, f"{output}/index", mode)
    catalog = mode.prepare_catalog(_select_valid_rows(records, mode.catalog_layout))
    return DeliveryResult(
        rejected,
        run_match(catalog, f"{output}/index", f"{output}/matches", mode.search, stamp),
    )


def report_delivery(
    files: DataFrame, label_entries: DataFrame, output: str, stamp: str | None = None
) -> ReportResult:
    """Run ``match_delivery`` in attribute mode, then write the comparison report with the same run stamp."""
    stamp = run_stamp(stamp)
    run = match_delivery(files, output, ATTRIBUTES, stamp).run
    return write_report(
        run.matches, run.catalog, label_entries, f"{output}/report", stamp
    )
