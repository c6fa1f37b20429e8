"""Export the comparison report as spreadsheet-compatible CSV."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmatch.operators.labels import build_label_map
from shelfmatch.operators.report import build_comparison_report, sort_report
from shelfmatch.sources.archive import run_stamp
from shelfmatch.sources.csv_output import read_csv, write_csv
from shelfmatch.sources.label_map import read_label_entries
from shelfmatch.sources.revisions import new_revision
from shelfmatch.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportResult:
    """Result of writing a report. ``rows`` reads back the exported CSV files."""

    path: str
    row_count: int
    rows: DataFrame


def write_report(
    matches: DataFrame,
    catalog: DataFrame,
    label_entries: DataFrame,
    output: str,
    stamp: str | None = None,
) -> ReportResult:
    """Write the sorted side-by-side report as CSV with byte-order marks to a run stamp partition of ``output``."""
    spark = matches.sparkSession
    revision = new_revision(spark, f"{output}/run_stamp={run_stamp(stamp)}")
    # Materialize first: a global sort reads its input twice, once to sample it for range partitioning.
    report, metrics = materialize_with_metrics(
        build_comparison_report(matches, catalog, build_label_map(label_entries)),
        "report",
        rows=F.count("*"),
    )
    write_csv(sort_report(report), revision.path, byte_order_mark=True)
    revision.commit(rows=metrics["rows"])
    revision.hide_earlier()
    log.info("wrote %d report rows to %s", metrics["rows"], revision.path)
    return ReportResult(
        revision.path, metrics["rows"], read_csv(spark, revision.path, report.schema)
    )


def write_report_from_label_file(
    matches: DataFrame,
    catalog: DataFrame,
    label_map_path: str,
    output: str,
    stamp: str | None = None,
) -> ReportResult:
    """Run ``write_report`` with labels read from a JSON label map."""
    return write_report(
        matches,
        catalog,
        read_label_entries(matches.sparkSession, label_map_path),
        output,
        stamp,
    )
