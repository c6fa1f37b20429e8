"""Run the operators as Parquet-to-Parquet jobs: ``python -m shelfmatch.llm COMMAND --help``.

Output tables must not already exist. Saving a model or an index overwrites the previous one.
"""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmatch.functions.lookup import lookup
from shelfmatch.llm import (
    fingerprints,
    mixing,
    neighbors,
    packing,
    quality,
    simhash,
    substring_dedup,
    url_filter,
)
from shelfmatch.llm.chosen_path import JoinSettings, drop_similar_documents
from shelfmatch.llm.html_extraction import extract_main_text
from shelfmatch.llm.lexical_search import HITS, rank_documents
from shelfmatch.llm.periodic_runs import MIN_REPEATS, MIN_WORDS, find_runs
from shelfmatch.llm.queries import NUM_NEIGHBORS, SEQUENCE_LENGTH, SITE_COLUMNS
from shelfmatch.llm.token_store import write_token_store
from shelfmatch.llm.tokenizing import Encoder
from shelfmatch.session import get_session

# A job returns the DataFrame to write, or None if it writes its own output.
Job = Callable[[DataFrame, Namespace], DataFrame | None]


def _filter_urls(pages: DataFrame, args: Namespace) -> DataFrame:
    """Keep pages whose URL is allowed by the rules."""
    classified = url_filter.classify_urls(
        pages, pages.sparkSession.read.parquet(args.rules), default=args.default
    )
    return classified.filter(F.col("verdict") == url_filter.ALLOW).drop("verdict")


def _extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Convert HTML pages to documents with doc_id, url and the main text."""
    return extract_main_text(
        pages.select(F.col("page_id").alias("doc_id"), "url", "html")
    )


def _train_quality(docs: DataFrame, args: Namespace) -> None:
    """Train a quality classifier on labeled documents and save it."""
    spark = docs.sparkSession
    classifier = quality.train_classifier(
        docs, spark.read.parquet(args.labels), args.max_examples
    )
    quality.save_classifier(spark, classifier, args.output)


def _filter_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Filter documents with a saved classifier. The site is derived from url if present, else from source and lang."""
    site_columns = (
        quality.parse_url_site("url")
        if "url" in docs.columns
        else map(F.col, SITE_COLUMNS)
    )
    classifier = quality.load_classifier(docs.sparkSession, args.model)
    return quality.filter_by_quality(docs, classifier, *site_columns, args.threshold)


def _dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove near duplicates using SimHash, keeping one document per group."""
    return simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)


def _dedup_similar(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove near duplicates by Jaccard similarity of shingle sets, keeping one document per group."""
    return drop_similar_documents(
        docs, JoinSettings(args.shingle_words, args.min_percent, args.recall)
    )


def _find_runs(docs: DataFrame, args: Namespace) -> DataFrame:
    """Find consecutively repeated word sequences and return each text with the repeats removed."""
    return find_runs(docs, args.min_words, args.min_repeats)


def _search(docs: DataFrame, args: Namespace) -> DataFrame:
    """Find the top-k matching documents for each item's text."""
    return rank_documents(docs, docs.sparkSession.read.parquet(args.items), args.k)


def _cut_repeats(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove passages that also appear in a document with a smaller ID."""
    return substring_dedup.drop_repeated_passages(docs, args.min_length)


def _fingerprint(docs: DataFrame, args: Namespace) -> DataFrame:
    """Compute a fingerprint for each document or group of documents."""
    return fingerprints.group_fingerprints(docs, args.by)


def _mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Resample sources to their target weights. Sources without a weight are excluded."""
    settings = mixing.MixSettings(args.budget, args.max_epochs, seed=args.seed)
    return mixing.plan_mix(
        docs, lookup(dict(args.weights), "source"), settings
    ).as_documents()


def _pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    pieces = packing.tokenize_into_pieces(
        docs, Encoder(args.tokenizer, args.end_id), args.length
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces, args.length))


def _store(docs: DataFrame, args: Namespace) -> None:
    """Tokenize documents into binary shards indexed by doc_id."""
    write_token_store(docs, args.output, Encoder(args.tokenizer, args.end_id))


def _index(vectors: DataFrame, args: Namespace) -> None:
    """Build a vector index from embeddings and save it."""
    neighbors.VectorIndex.build(
        vectors, neighbors.TreeSettings(sample_size=args.sample_size)
    ).save(args.output)


def _neighbors(queries: DataFrame, args: Namespace) -> DataFrame:
    """Find the nearest neighbors of each embedding in a saved index."""
    return neighbors.VectorIndex.open(queries.sparkSession, args.index).search(
        queries, args.k, args.recall
    )


def source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m shelfmatch.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Job, *required: str, **defaults: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in ("input", *required, "output"):
            subparser.add_argument(
                f"--{option}", required=True, type=int if option == "end-id" else str
            )
        for option, value in defaults.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                type=type(value),
                default=value,
                help=f"[{value}]",
            )
        return subparser

    add_command("filter-urls", _filter_urls, "rules", default=url_filter.ALLOW)
    add_command("extract", _extract)
    add_command(
        "train-quality", _train_quality, "labels", max_examples=quality.MAX_EXAMPLES
    )
    add_command("filter-quality", _filter_quality, "model", threshold=quality.THRESHOLD)
    add_command(
        "dedup",
        _dedup,
        shingle_words=simhash.SHINGLE_WORDS,
        max_distance=simhash.MAX_DISTANCE,
    )
    join_defaults = {
        name: getattr(JoinSettings, name)
        for name in ("shingle_words", "min_percent", "recall")
    }
    add_command("dedup-similar", _dedup_similar, **join_defaults)
    add_command("find-runs", _find_runs, min_words=MIN_WORDS, min_repeats=MIN_REPEATS)
    add_command("search", _search, "items", k=HITS)
    add_command("cut-repeats", _cut_repeats, min_length=substring_dedup.MIN_LENGTH)
    add_command("fingerprint", _fingerprint, by="doc_id")
    mix_parser = add_command("mix", _mix, budget=1.0, max_epochs=1.0, seed=0)
    mix_parser.add_argument(
        "--weights",
        required=True,
        nargs="+",
        type=source_weight,
        metavar="SOURCE=WEIGHT",
    )
    add_command("pack", _pack, "tokenizer", "end-id", length=SEQUENCE_LENGTH)
    add_command("store", _store, "tokenizer", "end-id")
    add_command("index", _index, sample_size=neighbors.TreeSettings.sample_size)
    add_command(
        "neighbors", _neighbors, "index", k=NUM_NEIGHBORS, recall=neighbors.RECALL
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    result = args.job(get_session().read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)
