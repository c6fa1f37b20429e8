"""Queries that run each operator with its production settings on a folder of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.llm.chosen_path import JoinSettings, find_similar_groups
from shelfmatch.llm.html_extraction import extract_main_text
from shelfmatch.llm.lexical_search import rank_documents
from shelfmatch.llm.mixing import Mix, MixSettings, plan_mix, round_robin_weights
from shelfmatch.llm.neighbors import VectorIndex
from shelfmatch.llm.packing import tokenize_into_pieces, pack_pieces
from shelfmatch.llm.quality import score_documents, train_classifier
from shelfmatch.llm.simhash import find_near_duplicate_groups
from shelfmatch.llm.substring_dedup import remove_repeats
from shelfmatch.llm.token_store import write_token_store
from shelfmatch.llm.tokenizing import Encoder
from shelfmatch.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from shelfmatch.sources.scratch import create_scratch_folder
from shelfmatch.sources.tables import read_table

# Vocabulary files under TOKENIZER_DIR, each paired with its end-of-document token id.
STORE_VOCABULARY = ("word_bpe_49k.json", 1)
SEQUENCE_VOCABULARY = ("byte_bpe_50k.json", 2)
SEQUENCE_LENGTH = 1024

# Documents have no URL, so source is used as the host and language as the path.
SITE_COLUMNS = ("source", "lang")

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = MixSettings(budget=1.5, max_epochs=2.0)

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

NUM_NEIGHBORS = 20
QUERY_ID_STEP = 20

NEAR_DUPLICATE_SETTINGS = JoinSettings(shingle_words=3, min_percent=85)


def _load_encoder(vocab_file: str, end_id: int) -> Encoder:
    return Encoder(os.path.join(os.environ["TOKENIZER_DIR"], vocab_file), end_id)


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, and add the checksum ``ids_crc32``."""
    return tokenize_into_pieces(
        docs, _load_encoder(*SEQUENCE_VOCABULARY), SEQUENCE_LENGTH
    ).withColumn("ids_crc32", F.crc32("ids"))


def training_mix(docs: DataFrame) -> Mix:
    return plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS), MIX_SETTINGS)


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, then fetch each by key and return its offset, length and checksum."""
    docs = read_table(spark, folder, "documents")
    store = write_token_store(
        docs,
        create_scratch_folder(spark, "token-store"),
        _load_encoder(*STORE_VOCABULARY),
    )
    return store.fetch(store.keys()).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document piece with its assigned sequence and its position in that sequence."""
    return pack_pieces(
        training_pieces(read_table(spark, folder, "documents")).drop("ids"),
        SEQUENCE_LENGTH,
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality from its text and site, and flag whether to keep it."""
    docs = read_table(spark, folder, "documents")
    classifier = train_classifier(docs, read_table(spark, folder, "labels"))
    return score_documents(docs, classifier, *map(F.col, SITE_COLUMNS)).drop("row_key")


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, and a digest of the remaining text."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        (F.octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return classify_urls(pages, create_rule_table(spark, URL_RULES)).drop("url")


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the training mix takes from each document, along with its source's target."""
    return training_mix(read_table(spark, folder, "documents")).usage()


def nearest_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest neighbors, excluding self, of embeddings whose id is a multiple of ``QUERY_ID_STEP``."""
    vectors = read_table(spark, folder, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), NUM_NEIGHBORS
    )


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents by shingle similarity and flag the one with the smallest id in each group as ``kept``."""
    groups = find_similar_groups(
        read_table(spark, folder, "documents"), NEAR_DUPLICATE_SETTINGS
    )
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents for each benchmark item."""
    return rank_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
