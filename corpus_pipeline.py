"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last return the document schema. Nulls, duplicate rows and empty tables are
handled by each stage's underlying operator, and extra columns are dropped.

When run as a job, ``spark-submit corpus_pipeline.py --tables FOLDER --output FOLDER`` checkpoints every
stage and resumes after the last completed one on restart.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.llm.packing import pack_pieces
from shelfmatch.llm.quality import filter_by_quality, train_classifier
from shelfmatch.llm.queries import (
    SEQUENCE_LENGTH,
    SITE_COLUMNS,
    training_mix,
    training_pieces,
)
from shelfmatch.llm.simhash import drop_near_duplicates
from shelfmatch.llm.substring_dedup import drop_repeated_passages
from shelfmatch.session import get_session
from shelfmatch.sources.revisions import find_revision, new_revision
from shelfmatch.sources.scratch import create_scratch_folder, scratch_scope, write_table
from shelfmatch.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
PIECE_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
    "ids",
)


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop the documents it rejects."""
    classifier = train_classifier(docs, read_table(spark, sf_dir, "labels"))
    return filter_by_quality(
        docs.select(*DOCUMENT_COLUMNS), classifier, *map(F.col, SITE_COLUMNS)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, dropping documents left empty."""
    return _recompute_char_counts(
        drop_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears once per epoch, or once per sampled span."""
    return _recompute_char_counts(
        training_mix(docs.select(*DOCUMENT_COLUMNS)).as_documents()
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a packed sequence.

    Copies of the same piece from different epochs are assigned to different sequences.
    """
    piece_hash = F.xxhash64("doc_id", "ids_crc32")
    return pack_pieces(training_pieces(docs), SEQUENCE_LENGTH, apart=piece_hash).select(
        *PIECE_COLUMNS
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_dedup", dedup_documents),
    ("suffix_array_dedup", dedup_passages),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the paths, sizes and modification times of the input files."""
    table_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")]
    files = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to Parquet and reading it back.

    Results are written to ``output``, which defaults to a scratch folder. Stages already completed there for
    the same input files are skipped. Use a new ``output`` after changing any settings.
    """
    docs = read_table(spark, sf_dir, "documents")
    input_version = _input_fingerprint(spark, sf_dir)
    output = output or create_scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        revision = find_revision(spark, f"{output}/{name}")
        if revision and revision.record()["input"] == input_version:
            docs = spark.read.parquet(revision.path)
        else:
            revision = new_revision(spark, f"{output}/{name}")
            with scratch_scope():
                docs = write_table(stage(spark, docs, sf_dir), revision.path)
            revision.commit(input=input_version)
            revision.hide_earlier()
        input_version = f"{name}/{revision.number}"
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder of documents.parquet and labels.parquet",
    )
    parser.add_argument("--output", required=True, help="gets one folder per stage")
    args = parser.parse_args()
    run(get_session(), args.tables, args.output)
