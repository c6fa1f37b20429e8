"""Token ids stored in raw binary shards, with constant-time lookup by document id.

``ids/<shard>.bin``   raw little-endian token ids, 16 bits wide if the vocabulary allows, otherwise 32.
                      Documents are sorted by id, and a shard is named after its first document id.
``index/<part>.mph``  an 8-byte key count, the pilots of a minimal perfect hash function, and one
                      ``INDEX_RECORD_DTYPE`` record per slot. Keys are hash-partitioned by XXH64.
``keys``              a Parquet table of document ids, since a perfect hash function cannot list its keys.
``_store.json``       the token id width and the counts. It is written last and marks the store as complete.

Executors read and write the files directly, so the directory must be accessible to both Spark and
``pyarrow.fs``. Files are renamed into place once complete, and task retries are idempotent.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    slice_by_size,
    find_run_boundaries,
    hash_integers,
)
from shelfmatch.llm.perfect_hash import (
    PILOT_TYPE,
    get_bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from shelfmatch.llm.rows import to_utf8_bytes
from shelfmatch.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from shelfmatch.operators.joins import get_task_count
from shelfmatch.operators.ranking import first_per_key
from shelfmatch.operators.sequences import add_running_total
from shelfmatch.sources.filesystem import (
    list_names,
    qualified_uri,
    read_record,
    write_record,
)
from shelfmatch.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from shelfmatch.sources.tables import estimate_source_bytes

# ``offset`` is a document's token offset within its shard; ``start`` is its token offset within the whole store.
INDEX_RECORD_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<i8"),
        ("offset", "<i8"),
        ("start", "<i8"),
        ("n_tokens", "<i8"),
    ]
)
HEADER_BYTES = 8
FINGERPRINT_SEED = 1
SPARK_HASH_SEED = 42

TOKENS_PER_SHARD = 2**28
KEYS_PER_PART = 2**18
TOKENS_PER_READ = 2**20

# Compressed input size that roughly fills one encoder window. Smaller tasks would re-encode more duplicate words.
SOURCE_BYTES_PER_TASK = 20 * 2**20

_LOCATION_FIELDS = INDEX_RECORD_DTYPE.names[1:]


@dataclass(frozen=True)
class TokenFiles:
    """File-level access to a token store. Needs no Spark session, so tasks and data loaders can use it."""

    root: str
    id_type: str
    parts: int = 1

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. Takes four small reads regardless of store size."""
        digest = xxhash.xxh64_digest(
            doc_id.to_bytes(8, "little", signed=True), SPARK_HASH_SEED
        )
        key = np.array([doc_id])
        with self._open(
            f"index/{int.from_bytes(digest, signed=True) % self.parts}.mph"
        ) as index_file:
            num_keys = int.from_bytes(index_file.read_at(HEADER_BYTES, 0), "little")
            if num_keys == 0:
                return None

            def read_item(
                dtype: np.dtype, base_offset: int, position: np.ndarray
            ) -> np.ndarray:
                return np.frombuffer(
                    index_file.read_at(
                        dtype.itemsize, base_offset + dtype.itemsize * position.item()
                    ),
                    dtype,
                )

            pilot = read_item(PILOT_TYPE, HEADER_BYTES, compute_buckets(key, num_keys))
            [record] = read_item(
                INDEX_RECORD_DTYPE,
                HEADER_BYTES + PILOT_TYPE.itemsize * get_bucket_count(num_keys),
                compute_slots(key, pilot, num_keys),
            )
        if record["fingerprint"] != hash_integers(key, FINGERPRINT_SEED).item():
            return None
        with self._open(f"ids/{record['shard']}.bin") as shard_file:
            return self._read_ids(shard_file, record["offset"], record["n_tokens"])

    def write_shards(
        self, batches: Iterable[pa.RecordBatch], encoder: Encoder, shard_tokens: int
    ) -> Iterator[pa.RecordBatch]:
        """Encode and write documents in order, yielding their locations. A shard rolls over after the batch that fills it."""
        encoded_batches = encoder.encode_batches(batches)
        for first_batch in encoded_batches:
            shard_id = first_batch[0]["doc_id"][0].as_py()
            tokens_written = 0
            with self._create(f"ids/{shard_id}.bin") as file:
                for batch, ids, offsets in chain([first_batch], encoded_batches):
                    file.write(ids.astype(self.id_type).tobytes())
                    locations = {
                        "shard": np.full(len(batch), shard_id),
                        "offset": tokens_written + offsets[:-1],
                    }
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"],
                            **locations,
                            "n_tokens": np.diff(offsets),
                        }
                    )
                    tokens_written += len(ids)
                    if tokens_written >= shard_tokens:
                        break

    def write_index(self, locations: pa.Table) -> pa.Table:
        """Write one index partition. A row with a null id is a placeholder that ensures the partition exists."""
        part = locations["part"][0].as_py()
        locations = locations.drop_null()
        keys = locations["doc_id"].to_numpy()
        pilots = find_pilots(keys)
        slots = compute_slots(keys, pilots[compute_buckets(keys, len(keys))], len(keys))
        records = np.zeros(len(keys), INDEX_RECORD_DTYPE)
        records["fingerprint"][slots] = hash_integers(keys, FINGERPRINT_SEED)
        for name in _LOCATION_FIELDS:
            records[name][slots] = locations[name].to_numpy()
        with self._create(f"index/{part}.mph") as file:
            file.write(
                len(keys).to_bytes(HEADER_BYTES, "little")
                + pilots.tobytes()
                + records.tobytes()
            )
        return pa.table({"part": [part]})

    def locate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the index records for rows sorted by ``part``, skipping keys that are not in the store."""
        loaded_part = None
        for batch in batches:
            parts = batch["part"].to_numpy()
            boundaries = find_run_boundaries(batch["part"].to_numpy())
            for part, keys in zip(
                parts[boundaries[:-1]],
                np.split(batch["doc_id"].to_numpy(), boundaries[1:-1]),
            ):
                if part != loaded_part:
                    loaded_part, (pilots, records) = part, self._read_index(part)
                if len(records):
                    candidates = records[
                        compute_slots(
                            keys,
                            pilots[compute_buckets(keys, len(records))],
                            len(records),
                        )
                    ]
                    is_match = candidates["fingerprint"] == hash_integers(
                        keys, FINGERPRINT_SEED
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": keys[is_match],
                            **{
                                name: candidates[name][is_match]
                                for name in _LOCATION_FIELDS
                            },
                        }
                    )

    def read(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the token ids of located documents, coalescing adjacent documents in a shard into one read."""
        for batch in batches:
            boundaries = find_run_boundaries(batch["shard"].to_numpy())
            for start, end in zip(boundaries, boundaries[1:]):
                locations = batch[start:end]
                with self._open(
                    f"ids/{locations['shard'][0].as_py()}.bin"
                ) as shard_file:
                    for row_slice in slice_by_size(
                        locations["n_tokens"].to_numpy(), TOKENS_PER_READ
                    ):
                        yield self._read_documents(shard_file, locations[row_slice])

    def _read_documents(
        self, shard_file: pa.NativeFile, locations: pa.RecordBatch
    ) -> pa.RecordBatch:
        shard_offsets = locations["offset"].to_numpy()
        output_offsets = lengths_to_offsets(locations["n_tokens"].to_numpy())
        boundaries = find_run_boundaries(shard_offsets - output_offsets[:-1])
        ids = [
            self._read_ids(shard_file, *run)
            for run in zip(
                shard_offsets[boundaries[:-1]], np.diff(output_offsets[boundaries])
            )
        ]
        ids_column = build_binary_array(
            np.concatenate(ids, dtype=TOKEN_ID_DTYPE), output_offsets
        )
        return locations.select(["doc_id", "start", "n_tokens"]).append_column(
            "ids", ids_column
        )

    def _read_ids(
        self, shard_file: pa.NativeFile, offset: int, count: int
    ) -> np.ndarray:
        width = np.dtype(self.id_type).itemsize
        return np.frombuffer(
            shard_file.read_at(count * width, offset * width), self.id_type, count
        )

    def _read_index(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        with self._open(f"index/{part}.mph") as file:
            content = file.read()
        num_keys = int.from_bytes(content[:HEADER_BYTES], "little")
        pilots = np.frombuffer(
            content, PILOT_TYPE, get_bucket_count(num_keys), HEADER_BYTES
        )
        return pilots, np.frombuffer(
            content, INDEX_RECORD_DTYPE, num_keys, HEADER_BYTES + pilots.nbytes
        )

    def _open(self, name: str) -> pa.NativeFile:
        filesystem, root_dir = fs.FileSystem.from_uri(self.root)
        return filesystem.open_input_file(f"{root_dir}/{name}")

    @contextmanager
    def _create(self, name: str) -> Iterator[pa.NativeFile]:
        filesystem, root_dir = fs.FileSystem.from_uri(self.root)
        parent_dir = f"{root_dir}/{name}".rpartition("/")[0]
        temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
        filesystem.create_dir(parent_dir)
        with filesystem.open_output_stream(temp_path) as file:
            yield file
        filesystem.move(temp_path, f"{root_dir}/{name}")


def _index_partition_id(num_parts: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(num_parts))


class TokenStore:
    """Reader for a complete store written by ``write_token_store``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.summary = read_record(spark, f"{path}/_store.json")
        self.files = TokenFiles(
            qualified_uri(spark, path), self.summary["id_type"], self.summary["parts"]
        )

    def keys(self) -> DataFrame:
        return self.spark.read.schema("doc_id long").parquet(f"{self.path}/keys")

    def fetch(self, requested_df: DataFrame) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` for each row of ``requested_df`` whose ``doc_id`` is stored."""
        keys_df = (
            requested_df.select(F.col("doc_id").cast("long"))
            .dropna()
            .withColumn("part", _index_partition_id(self.files.parts))
        )
        return (
            keys_df.repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(
                self.files.locate,
                "doc_id long, shard long, offset long, start long, n_tokens long",
            )
            .repartition(get_task_count(self.spark, self.summary["shards"]), "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                self.files.read, "doc_id long, start long, n_tokens long, ids binary"
            )
        )


def _write_index(locations_df: DataFrame, files: TokenFiles) -> None:
    shards_df = locations_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shards_df = materialize(
        add_running_total(shards_df, [], ["shard"], F.col("size"), "end"), "shards"
    )
    global_offset = F.col("end") - F.col("size") + F.col("offset")
    records_df = locations_df.join(shards_df, "shard").withColumns(
        {"start": global_offset, "part": _index_partition_id(files.parts)}
    )
    all_parts_df = locations_df.sparkSession.range(files.parts).toDF("part")
    by_part = (
        records_df.select("part", "doc_id", *_LOCATION_FIELDS)
        .unionByName(all_parts_df, True)
        .groupBy("part")
    )
    by_part.applyInArrow(
        lambda table: files.write_index(table), "part long"
    ).write.format("noop").mode("append").save()


def write_token_store(
    docs_df: DataFrame,
    path: str,
    encoder: Encoder,
    shard_tokens: int = TOKENS_PER_SHARD,
    keys_per_part: int = KEYS_PER_PART,
) -> TokenStore:
    """Tokenize the ``text`` of every ``doc_id`` into a new store at ``path``, which must be absent or empty.

    Null or empty text is stored as just the end id, and text is never truncated. Rows with a null id
    cannot be looked up and are dropped. Rows are deduplicated by id, keeping the text that sorts
    first. Other columns are ignored, and empty input produces a store with no keys.
    """
    spark = docs_df.sparkSession
    if list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    files = TokenFiles(
        qualified_uri(spark, path), "<u2" if encoder.largest_id < 2**16 else "<u4"
    )
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).filter(F.col("doc_id").isNotNull())
    partitioned_df = texts_df.repartitionByRange(
        get_task_count(spark, estimate_source_bytes(docs_df) / SOURCE_BYTES_PER_TASK),
        "doc_id",
    )
    sorted_df = first_per_key(partitioned_df, ["doc_id"], "text").sortWithinPartitions(
        "doc_id"
    )
    with scratch_scope():
        locations_df, metrics = materialize_with_metrics(
            sorted_df.mapInArrow(
                lambda batches: files.write_shards(batches, encoder, shard_tokens),
                "doc_id long, shard long, offset long, n_tokens long",
            ),
            "places",
            documents=F.count("*"),
            tokens=F.coalesce(F.sum("n_tokens"), F.lit(0)),
            shards=F.count_if(F.col("offset") == 0),
        )
        num_parts = metrics["documents"] // keys_per_part + 1
        _write_index(locations_df, replace(files, parts=num_parts))
        locations_df.select("doc_id").write.parquet(f"{path}/keys")
    write_record(
        spark,
        f"{path}/_store.json",
        {"id_type": files.id_type, "parts": num_parts, **metrics},
    )
    return TokenStore(spark, path)
