"""Command-line interface. See ``python -m shelfmatch COMMAND --help``."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.learning.features import get_latest_verdicts
from shelfmatch.learning.match_model import MatchModel
from shelfmatch.operators.matching import DEFAULT_MAX_HITS, search_text_requests
from shelfmatch.operators.spec import WEIGHT_PROFILES, CategoryFilter
from shelfmatch.plans.deliveries import load_delivery, match_delivery, report_delivery
from shelfmatch.plans.group import save_groups
from shelfmatch.plans.load import (
    compact_index,
    load_corpus,
    merge_corpus,
    store_supplement,
)
from shelfmatch.plans.match import match_catalog_file, read_catalog
from shelfmatch.plans.modes import ATTRIBUTES, MODES, infer_mode
from shelfmatch.plans.report import write_report_from_label_file
from shelfmatch.plans.resume import match_in_batches
from shelfmatch.plans.retire import STALE_DAYS, retire_offers
from shelfmatch.plans.train import train_weight_profile
from shelfmatch.queries import (
    attribute_matching,
    cleaning,
    corpus,
    deliveries,
    learning,
    market,
    text_matching,
)
from shelfmatch.session import get_session
from shelfmatch.sources.archive import MatchArchive
from shelfmatch.sources.csv_input import CsvOptions
from shelfmatch.sources.exports import read_folder, validate_files
from shelfmatch.sources.index_store import IndexStore
from shelfmatch.sources.label_map import read_label_entries
from shelfmatch.streaming import feeds
from shelfmatch.streaming.offers import start_upserts


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``shelfmatch.queries``, keyed by name."""
    return {
        name: function
        for module in (
            cleaning,
            corpus,
            deliveries,
            text_matching,
            attribute_matching,
            market,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _csv_options(args: Namespace) -> CsvOptions:
    return CsvOptions(
        multi_line=not args.single_line,
        order_column=args.order_column,
        infer_types=args.infer_types,
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a CSV of offers: create the index, or upsert into it and keep the other offers."""
    load_corpus(
        spark,
        args.corpus,
        args.index,
        MODES[args.mode],
        _csv_options(args),
        replace=args.replace,
    )


def _load_files(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of untrusted offer files into an index, quarantining invalid files and records."""
    mode = MODES[args.mode]
    load_delivery(read_folder(spark, args.files, mode.corpus_layout), args.index, mode)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a newer CSV of offers into an existing index."""
    merge_corpus(spark, args.corpus, args.index, _csv_options(args))


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Stream offer updates from a folder of Parquet files into an index."""
    updates = feeds.read_feed(spark, args.updates, feeds.OFFER_UPDATES_SCHEMA)
    start_upserts(
        updates, args.index, args.checkpoint, args.interval
    ).awaitTermination()


def _retire(spark: SparkSession, args: Namespace) -> None:
    """Move stale offers out of an index, based on their last appearance in a Parquet table of updates."""
    retire_offers(spark.read.parquet(args.updates), args.index, args.aside, args.days)


def _supplement(spark: SparkSession, args: Namespace) -> None:
    """Precompute and store an index's attribute classes or description bands for reuse in large searches."""
    store_supplement(spark, args.index)


def _group(spark: SparkSession, args: Namespace) -> None:
    """Group the offers of an attribute index into products; given verdicts and their catalog, evaluate the groups."""
    if bool(args.verdicts) != bool(args.catalog):
        raise SystemExit("--verdicts and --catalog go together")
    offers = IndexStore(spark, args.index).open().documents
    verdicts = None
    if args.verdicts:
        catalog = read_catalog(spark, args.catalog, ATTRIBUTES)
        verdicts = get_latest_verdicts(
            spark.read.parquet(args.verdicts), catalog, offers
        )
    save_groups(offers, args.output, verdicts)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact an index, including any stored classes or bands, so it no longer depends on earlier revisions."""
    compact_index(spark, args.index)


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that an index no longer needs, one per line. Nothing is removed."""
    for folder in IndexStore(spark, args.index).unused_folders():
        print(folder)


def _search(spark: SparkSession, args: Namespace) -> None:
    """Show the offers whose descriptions best match a text query."""
    request = (
        spark.range(1)
        .select("id", F.lit(args.text), F.lit(args.k))
        .toDF("request_id", "query_text", "max_hits")
    )
    hits = search_text_requests(request, IndexStore(spark, args.index).open())
    hits.drop("request_id").orderBy("hit_rank").show(args.k, truncate=100)


def _match(spark: SparkSession, args: Namespace) -> None:
    """Match a catalog CSV against an index and save the run."""
    weights = args.weights and (
        WEIGHT_PROFILES.get(args.weights)
        or MatchModel.load(spark, args.weights).weights
    )
    settings = {
        "k": args.k,
        "weights": weights,
        "category_filter": args.category_filter,
        "min_fields": args.min_fields,
    }
    io_options = {
        "stamp": args.stamp,
        "separator": args.delimiter,
        "options": _csv_options(args),
    }
    settings |= {
        "approximate": args.approximate,
        "scale": args.scale,
        "standings": args.standings,
    }
    match_catalog_file(
        spark, args.catalog, args.index, args.output, **settings, **io_options
    )


def _match_batches(spark: SparkSession, args: Namespace) -> None:
    """Match a large catalog CSV in batches; rerun to resume after an interruption."""
    mode = infer_mode(IndexStore(spark, args.index).open().fields)
    catalog = read_catalog(spark, args.catalog, mode, _csv_options(args))
    match_in_batches(
        catalog, args.index, args.output, mode.search, args.batches, args.stop_after
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the side-by-side report of a saved attribute run."""
    matches = MatchArchive(spark, args.matches).run(args.stamp, args.k).read_ranked()
    catalog = read_catalog(spark, args.catalog, ATTRIBUTES, _csv_options(args))
    write_report_from_label_file(matches, catalog, args.labels, args.output, args.stamp)


def _check(spark: SparkSession, args: Namespace) -> None:
    """Count a delivery's CSV files by validation status and show a sample of the invalid ones."""
    files = read_folder(spark, args.files)
    file_statuses = validate_files(files).join(
        files.select("file_id", "file_name").distinct(), "file_id"
    )
    file_statuses.groupBy("status").count().show()
    file_statuses.filter(F.col("status") != "ok").select(
        "file_name", "layout", "status"
    ).show(truncate=False)


def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Index and match a delivery of raw CSV files; with a label map, write the report too."""
    files = read_folder(spark, args.files)
    if args.labels is None:
        match_delivery(files, args.output, MODES[args.mode], args.stamp)
    elif MODES[args.mode] is ATTRIBUTES:
        report_delivery(
            files, read_label_entries(spark, args.labels), args.output, args.stamp
        )
    else:
        raise SystemExit("a report needs --mode attributes")


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a weight profile for match --weights on a Parquet table of verdicts."""
    catalog = read_catalog(spark, args.catalog, ATTRIBUTES, _csv_options(args))
    train_weight_profile(
        spark.read.parquet(args.verdicts), catalog, args.index, args.output
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query over a folder of Parquet tables; show the result or save it as Parquet."""
    result = get_builtin_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfmatch", description="Match a catalog against market offers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *required: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required:
            subparser.add_argument(
                f"--{option}",
                required=True,
                choices=list(MODES) if option == "mode" else None,
            )
        if "corpus" in required or "catalog" in required:
            subparser.add_argument(
                "--single-line", action="store_true", help="no value has a line break"
            )
            subparser.add_argument(
                "--order-column",
                help="a column of distinct numbers that orders the records",
            )
            subparser.add_argument(
                "--infer-types",
                action="store_true",
                help="read numeric ids as numbers: 007 is 7",
            )
        return subparser

    load = add_command("load", _load, "mode", "corpus", "index")
    load.add_argument(
        "--replace",
        action="store_true",
        help="drop the stored offers that the file does not have",
    )
    add_command("load-files", _load_files, "mode", "files", "index")
    add_command("merge", _merge, "corpus", "index")
    follow = add_command("follow", _follow, "updates", "index", "checkpoint")
    follow.add_argument(
        "--interval",
        help='keep running, e.g. "1 minute"; by default stop when caught up',
    )
    retire = add_command("retire", _retire, "updates", "index", "aside")
    retire.add_argument(
        "--days",
        type=int,
        default=STALE_DAYS,
        help="how long an offer may go without an update",
    )
    add_command("supplement", _supplement, "index")
    group = add_command("group", _group, "index", "output")
    group.add_argument("--verdicts", help="a Parquet table of verdicts")
    group.add_argument("--catalog", help="the catalog CSV whose skus the verdicts name")
    add_command("compact", _compact, "index")
    add_command("unused", _unused, "index")
    add_command("search", _search, "index", "text").add_argument(
        "--k", type=int, default=DEFAULT_MAX_HITS
    )

    match = add_command("match", _match, "catalog", "index", "output")
    match.add_argument(
        "--k",
        type=int,
        help="hits per catalog row; by default 100 by text and 20 by attributes",
    )
    match.add_argument(
        "--weights",
        help=f"{' or '.join(WEIGHT_PROFILES)}, or the folder of a learned profile",
    )
    match.add_argument(
        "--category-filter", type=CategoryFilter, choices=list(CategoryFilter)
    )
    match.add_argument(
        "--min-fields", type=int, help="in how many fields a hit must match"
    )
    match.add_argument(
        "--approximate",
        action="store_true",
        help="by text: far less work, a few weak hits missed",
    )
    match.add_argument(
        "--standings",
        help="a folder through which later runs search only for what can have changed",
    )
    match.add_argument(
        "--scale",
        type=float,
        default=100.0,
        help="the normalized score of an item's best hit",
    )
    match.add_argument(
        "--delimiter", default=",", help="between the values of the saved CSV"
    )
    match.add_argument("--stamp", help="yyyyMMdd_HHmm; by default the current minute")

    batches = add_command("match-batches", _match_batches, "catalog", "index", "output")
    batches.add_argument("--batches", type=int, required=True)
    batches.add_argument("--stop-after", type=int, help="stop after this many batches")

    report = add_command(
        "report", _report, "matches", "stamp", "catalog", "labels", "output"
    )
    report.add_argument(
        "--k", type=int, default=ATTRIBUTES.search.k, help="the k of the saved run"
    )

    add_command("check", _check, "files")
    deliver = add_command("deliver", _deliver, "mode", "files", "output")
    deliver.add_argument("--labels", help="the JSON label map")
    deliver.add_argument("--stamp", help="yyyyMMdd_HHmm; by default the current minute")

    add_command("train", _train, "verdicts", "catalog", "index", "output")
    query = add_command("query", _query, "tables")
    query.add_argument(
        "name",
        choices=sorted(get_builtin_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    query.add_argument("--output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfmatch").setLevel(logging.INFO)
    args.run(get_session(), args)
