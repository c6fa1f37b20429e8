"""Sample data for this package's tests. All texts are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.frames import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Intermediate and output column names used by the operators, plus one name that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key key block shard part owner number pool count size start end offset ids stream host path rule "
    "verdict quality keep kept removed fingerprint component_id sequence_id rank score leaf target taken odd.name"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "x",
    "Größe  日本語\u00a0😀 é\u0301\x00 <|endoftext|>",
    "a" * 5000,
    "ab " * 3000,
)


def random_prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ma ri to an el os ba qui né ül ta ve lo sun der pa".split()
    separators = [" "] * 20 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition documents DataFrame from partial tuples, adding columns with conflicting names."""
    return with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    )


def vocabulary(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(
    vocabulary_file: str, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    """Return the expected token ids for each text by encoding it in one call and appending ``end_id``."""
    tokenizer = Tokenizer.from_file(vocabulary(vocabulary_file))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]
