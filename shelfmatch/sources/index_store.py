"""A search index persisted to a folder, for later jobs to query and update.

The index is a stack of *layers*. A full load writes the base layer, and each merge adds one with the incoming
documents, their postings, the term statistics deltas, and a deletion bitmap of the
earlier documents they replace. A removal adds a layer with only the last two. Entries are partitioned
by key hash and the other tables by term hash, so a small merge or search reads only
the partitions it touches, plus the bitmaps. Each entries partition is also a Spark bucket, so large sets of hits
can be joined to their documents without shuffling the documents.

Layers of the same level are compacted into one layer of the next level. Each document is therefore rewritten a
logarithmic number of times, and the base layer is rewritten only by ``compact``.
"""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmatch.operators.cleaning import string_columns
from shelfmatch.operators.index import (
    ENTRY_COMPRESSION,
    BLOOM_FILTER_COLUMNS,
    IndexChanges,
    IndexFields,
    SearchIndex,
    Supplement,
    Totals,
    count_term_stats,
    build_postings,
    sum_term_stats,
    term_hash,
    compute_term_stat_deltas,
    with_terms,
)
from shelfmatch.operators.joins import fits_broadcast, join_with_prefilter, table_bytes
from shelfmatch.session import run_concurrently
from shelfmatch.sources import deletions, filesystem
from shelfmatch.sources.buckets import bucket_id, read_bucketed, write_bucketed
from shelfmatch.sources.revisions import (
    Revision,
    current_revision,
    find_revision,
    new_revision,
)
from shelfmatch.sources.scratch import (
    materialize_with_metrics,
    scratch_scope,
    write_table,
)
from shelfmatch.sources.tables import estimate_source_bytes

# Storage format version. An index written in another version must be reloaded.
FORMAT = 4

# Number of same-level layers that are compacted into one.
FOLDED_LAYERS = 8

# A layer of n documents has about sqrt(n / SINGLE_PART_SIZE) partitions, so that both partition count and
# partition size grow slowly. The count is a power of two, capped at MAX_PARTS.
SINGLE_PART_SIZE = 1024
MAX_PARTS = 4096
DOCUMENT_BYTES = 200

# Bloom filters are incompressible and make up most of a posting's size. Layers with more documents than this use
# filters that match every term, which does not affect results. Large searches read such a layer's entries via ``shards``.
FILTERED_DOCUMENTS = 2**16

# Those layers also write postings without a shuffle. Each task sorts and writes the postings for about this many tokens.
TOKENS_PER_TASK = 8_000_000

# Shuffle partitions per output partition, so that hash collisions rarely put two output partitions in one task.
SLOTS_PER_PART = 8

# When joining rows to entries, a partition is hot (skewed) if it exceeds both this size and this multiple of the mean.
HOT_PART_BYTES = 2**25
HOT_PART_FACTOR = 4


def _part_count(documents: float) -> int:
    return min(
        2 ** math.ceil(math.log2(max(documents / SINGLE_PART_SIZE, 1)) / 2), MAX_PARTS
    )


def _repartition_for_write(
    rows: DataFrame, bucket_col: Column | str, parts: int
) -> DataFrame:
    """Rebalance and sort rows for a partitioned write. Skewed partitions are split across several tasks."""
    partitioned = rows.withColumn("part", bucket_id(bucket_col, parts))
    return partitioned.hint(
        "rebalance", SLOTS_PER_PART * parts, "part"
    ).sortWithinPartitions("part", bucket_col)


@dataclass(frozen=True)
class _Layer:
    """Layer metadata. ``mean_lengths`` are the mean field lengths used to compute its postings' peak impacts.

    ``deleted_words`` is the size, in 64-bit words, of its deletion bitmaps for earlier layers.
    """

    revision: int
    level: int
    parts: int
    mean_lengths: Mapping[str, float]
    deleted_words: int

    def stays_in_place(self, loads: Mapping[int, int]) -> bool:
        """Return whether rows with ``loads`` bytes per partition are the smaller join side and touch most of the layer."""
        touched_parts = {part % self.parts for part in loads}
        max_layer_bytes = self.parts**2 * SINGLE_PART_SIZE * DOCUMENT_BYTES
        return (
            2 * len(touched_parts) > self.parts
            and sum(loads.values()) <= max_layer_bytes
        )


@dataclass(frozen=True)
class _StoredTables:
    """``IndexTables`` backed by stored layers. The two sets select partitions out of ``MAX_PARTS``; None selects all."""

    store: "IndexStore"
    schemas: Mapping[str, dict]
    layers: Sequence[_Layer]
    key_parts: frozenset[int] | None = None
    term_parts: frozenset[int] | None = None

    @cached_property
    def addressed_entries(self) -> DataFrame:
        return self._live(self._read("entries", self.key_parts))

    @cached_property
    def entries(self) -> DataFrame:
        return self.addressed_entries.drop(*deletions.ADDRESS)

    @cached_property
    def bitmaps(self) -> DataFrame:
        paths = [
            f"{self._folder(layer)}/deletions"
            for layer in self.layers
            if layer.deleted_words
        ]
        return self.store.spark.read.schema(deletions.SCHEMA).parquet(*paths)

    @cached_property
    def term_stats(self) -> DataFrame:
        counts = self._read("term_stats", self.term_parts)
        return counts if len(self.layers) == 1 else sum_term_stats(counts)

    @cached_property
    def postings(self) -> DataFrame:
        """Live postings. No impact grows faster than its field's mean length, so the rescaled peaks remain upper bounds."""
        current_means = self.layers[-1].mean_lengths
        growth_ratios = (
            current_means.get(name, 0) / mean
            for layer in self.layers
            for name, mean in layer.mean_lengths.items()
        )
        postings = self._live(self._read("postings", self.term_parts))
        return postings.withColumn(
            "peak", F.col("peak") * max(growth_ratios, default=1.0)
        ).drop(*deletions.ADDRESS)

    def for_terms(self, hashes: DataFrame) -> "_StoredTables":
        return replace(self, term_parts=self._parts_of(hashes))

    def for_keys(self, keys: DataFrame) -> "_StoredTables":
        return replace(self, key_parts=self._parts_of(keys))

    def join_entries(self, rows: DataFrame, key: str) -> DataFrame:
        """Join rows to entries, using a bucketed join for large layers and a prefiltered shuffle join for the rest.

        Skewed partitions are also shuffled: adaptive execution can split them, whereas a bucket runs as one task.
        """
        part = bucket_id(key, MAX_PARTS)
        part_sizes = dict(
            rows.groupBy(part).agg(table_bytes(*string_columns(rows))).collect()
        )  # At most MAX_PARTS rows.
        skew_threshold = max(
            HOT_PART_BYTES, HOT_PART_FACTOR * sum(part_sizes.values()) / MAX_PARTS
        )
        skewed_parts = frozenset(
            part_id for part_id, size in part_sizes.items() if size > skew_threshold
        )
        unskewed_sizes = {
            part_id: size
            for part_id, size in part_sizes.items()
            if part_id not in skewed_parts
        }
        bucketed_layers = [
            layer for layer in self.layers if layer.stays_in_place(unskewed_sizes)
        ]
        joins = [
            self._join_in_place(
                rows.filter(~part.isin(*skewed_parts)), key, layer, unskewed_sizes
            )
            for layer in bucketed_layers
        ]
        if bucketed_layers and skewed_parts:
            joins.append(
                self._join_shuffled(
                    rows.filter(part.isin(*skewed_parts)),
                    key,
                    bucketed_layers,
                    skewed_parts,
                )
            )
        if shuffled_layers := [
            layer for layer in self.layers if layer not in bucketed_layers
        ]:
            joins.append(
                self._join_shuffled(rows, key, shuffled_layers, frozenset(part_sizes))
            )
        return reduce(DataFrame.union, joins).drop(*deletions.ADDRESS)

    def supplement(self, name: str) -> Supplement | None:
        spark = self.store.spark
        index_revision = self.layers[-1].revision
        saved = find_revision(spark, f"{self.store.path}/{name}")
        if saved is None or (record := saved.record())["of_revision"] > index_revision:
            return None
        tables = {
            table: spark.read.parquet(f"{saved.path}/{table}")
            for table in record["tables"]
        }
        source_revision = record["of_revision"]
        if source_revision == index_revision:
            return Supplement(tables)
        return Supplement(
            tables,
            self.entries.filter(F.col("stored_in") > source_revision),
            self._changes_since(source_revision),
        )

    def _changes_since(self, revision: int) -> IndexChanges | None:
        retained_revisions = [
            layer.revision for layer in self.layers if layer.revision <= revision
        ]
        if not retained_revisions:
            return None
        newer_tables = _StoredTables(
            self.store, self.schemas, self.layers[len(retained_revisions) :]
        )
        return IndexChanges(
            newer_tables.addressed_entries, partial(self._split, retained_revisions)
        )

    def _split(
        self, retained_revisions: Sequence[int], rows: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        in_retained_layer = F.col("layer").isin(*retained_revisions)
        stale_rows = rows.filter(~in_retained_layer)
        if self._deleted_words:
            stale_rows = stale_rows.union(
                deletions.marked(
                    rows.filter(in_retained_layer), self.bitmaps, self._deleted_words
                )
            )
        return self._live(rows.filter(in_retained_layer)), stale_rows

    def _join_in_place(
        self, rows: DataFrame, key: str, layer: _Layer, loads: Mapping[int, int]
    ) -> DataFrame:
        """Run a bucketed join. If each bucket's ``rows`` fit in a hash table, entries are streamed without sorting."""
        schema = StructType.fromJson(self.schemas["entries"])
        entries = read_bucketed(
            self.store.spark, f"{self._folder(layer)}/entries", schema, key, layer.parts
        )
        bucket_sizes = Counter()
        for part, size in loads.items():
            bucket_sizes[part % layer.parts] += size
        strategy = (
            "shuffle_hash" if fits_broadcast(max(bucket_sizes.values())) else "merge"
        )
        joined = rows.hint(strategy).join(entries, key)
        words = self._deleted_words
        return (
            deletions.exclude_deleted_after_joins(joined, self.bitmaps, words)
            if words
            else joined
        )

    def _join_shuffled(
        self, rows: DataFrame, key: str, layers: Sequence[_Layer], parts: frozenset[int]
    ) -> DataFrame:
        entries = replace(self, layers=layers)._read("entries", parts)
        return join_with_prefilter(rows, self._live(entries), key)

    def _parts_of(self, values: DataFrame) -> frozenset[int] | None:
        if all(layer.parts == 1 for layer in self.layers):
            return None
        return frozenset(
            values.agg(F.collect_set(bucket_id(values[0], MAX_PARTS))).first()[0]
        )

    def _folder(self, layer: _Layer) -> str:
        return Revision(self.store.spark, self.store.path, layer.revision).path

    def _read(self, table: str, parts: frozenset[int] | None) -> DataFrame:
        spark, paths = self.store.spark, []
        for layer in self.layers:
            folder = f"{self._folder(layer)}/{table}"
            partition_names = {
                f"part={part % layer.parts}"
                for part in (range(layer.parts) if parts is None else parts)
            }
            paths += [
                f"{folder}/{name}"
                for name in filesystem.list_names(spark, folder)
                if name in partition_names
            ]
        return spark.read.schema(StructType.fromJson(self.schemas[table])).parquet(
            *paths, recursiveFileLookup=True
        )

    @property
    def _deleted_words(self) -> int:
        return sum(layer.deleted_words for layer in self.layers)

    def _live(self, rows: DataFrame) -> DataFrame:
        return (
            deletions.exclude_deleted(rows, self.bitmaps, self._deleted_words)
            if self._deleted_words
            else rows
        )


@dataclass(frozen=True)
class _PendingLayer:
    """A layer that is being written."""

    revision: Revision
    fields: IndexFields
    parts: int
    keeps_filters: bool

    def write_entries(self, rows: DataFrame) -> tuple[DataFrame, Totals]:
        """Write new documents or entries from other layers. Terms for new documents are counted after the shuffle."""
        entries = _repartition_for_write(rows, self.fields.key, self.parts)
        observation = Observation()
        if "terms" not in rows.columns:
            versioned = _with_update_id(entries).withColumn(
                "stored_in", F.lit(self.revision.number)
            )
            entries = with_terms(versioned, self.fields)
        entries = entries.withColumns(
            {
                "layer": F.lit(self.revision.number),
                "number": F.monotonically_increasing_id(),
            }
        )
        aggregates = (
            agg.alias(name) for name, agg in Totals.aggregates(self.fields).items()
        )
        path = f"{self.revision.path}/entries"
        observed_entries = entries.observe(observation, *aggregates)
        write_bucketed(
            observed_entries,
            path,
            self.fields.key,
            self.parts,
            "part",
            compression=ENTRY_COMPRESSION,
        )
        written = rows.sparkSession.read.schema(entries.drop("part").schema).parquet(
            path, recursiveFileLookup=True
        )
        return written, Totals.from_observed(self.fields, observation.get)

    def write_postings_in_place(self, schema: StructType, totals: Totals) -> None:
        """Write postings without a shuffle. Each task writes its own files to the output partitions.

        Spark spreads each scan across all cores, so scanning the entries in batches keeps each task's sort small.
        """
        spark = self.revision.spark
        folder = f"{self.revision.path}/entries"
        paths = [
            f"{folder}/{name}"
            for name in filesystem.list_names(spark, folder)
            if name.startswith("part=")
        ]
        if not paths:
            return
        read_entries = partial(
            spark.read.schema(schema).parquet, recursiveFileLookup=True
        )
        estimated_tokens = (
            read_entries(*paths).count()
            * sum(totals.tokens.values())
            / max(totals.size, 1)
        )
        num_batches = min(
            int(
                estimated_tokens
                / TOKENS_PER_TASK
                / spark.sparkContext.defaultParallelism
            )
            + 1,
            len(paths),
        )
        entries = reduce(
            DataFrame.union,
            (read_entries(*paths[batch::num_batches]) for batch in range(num_batches)),
        )
        match_all_filters = dict.fromkeys(BLOOM_FILTER_COLUMNS, F.lit(-1).cast("long"))
        constants = {"layer": F.lit(self.revision.number), **match_all_filters}
        postings = build_postings(
            entries, self.fields, totals.mean_lengths, *deletions.ADDRESS
        ).drop(*constants)
        partitioned = postings.withColumn(
            "part", bucket_id("term", self.parts)
        ).sortWithinPartitions("part")
        writer = partitioned.withColumns(constants).write.partitionBy("part")
        writer.parquet(f"{self.revision.path}/postings", compression="zstd")

    def commit(
        self,
        entries: DataFrame,
        term_stats: DataFrame,
        totals: Totals,
        lower_layers: Sequence[_Layer] = (),
        deleted: DataFrame | None = None,
        level: int = 0,
    ) -> None:
        """Write the remaining tables and commit this layer on top of ``lower_layers``. ``totals`` covers all layers."""
        postings = build_postings(
            entries, self.fields, totals.mean_lengths, *deletions.ADDRESS
        )
        tables = {"entries": entries, "term_stats": term_stats, "postings": postings}

        def write_partitioned(
            name: str, term_col: Column | str, **constants: Column
        ) -> None:
            rows = _repartition_for_write(
                tables[name].drop(*constants), term_col, self.parts
            ).withColumns(constants)
            rows.write.partitionBy("part").parquet(f"{self.revision.path}/{name}")

        def write_postings() -> None:
            if self.keeps_filters:
                write_partitioned("postings", "term", layer=F.lit(self.revision.number))
            else:
                self.write_postings_in_place(entries.schema, totals)

        def write_bitmaps() -> int:
            return (
                write_table(deleted, f"{self.revision.path}/deletions").count()
                if lower_layers
                else 0
            )

        deleted_words, *_ = run_concurrently(
            self.revision.spark,
            write_bitmaps,
            write_postings,
            lambda: write_partitioned("term_stats", term_hash()),
        )
        new_layer = _Layer(
            self.revision.number, level, self.parts, totals.mean_lengths, deleted_words
        )
        self.revision.commit(
            format=FORMAT,
            token=uuid.uuid4().hex,
            fields=asdict(self.fields),
            totals=asdict(totals),
            layers=[asdict(layer) for layer in (*lower_layers, new_layer)],
            schemas={name: table.schema.jsonValue() for name, table in tables.items()},
        )


@dataclass(frozen=True)
class IndexStore:
    """A persistent search index. Stored documents have two extra columns: ``update_id``, which is null unless
    they came from the update feed, and ``stored_in``, the revision that first stored this version of the document.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return find_revision(self.spark, self.path) is not None

    def revision(self) -> int:
        return current_revision(self.spark, self.path).number

    def open(self) -> SearchIndex:
        """Return a snapshot of the current index, unaffected by later loads and merges."""
        record = current_revision(self.spark, self.path).record()
        if record.get("format") != FORMAT:
            raise ValueError(
                f"the index at {self.path} is in another version's format; load it again to replace it"
            )
        field_spec = record["fields"]
        fields = IndexFields(
            field_spec["key"],
            tuple(field_spec["text"]),
            tuple(field_spec["prices"]),
            field_spec["category"],
        )
        tables = _StoredTables(
            self, record["schemas"], [_Layer(**layer) for layer in record["layers"]]
        )
        return SearchIndex(fields, Totals(**record["totals"]), tables)

    def replace(self, documents: DataFrame, fields: IndexFields) -> SearchIndex:
        """Overwrite the index with ``documents``, which must have unique keys."""
        pending_layer = self._draft(
            fields, estimate_source_bytes(documents, once_each=True) / DOCUMENT_BYTES
        )
        entries, totals = pending_layer.write_entries(documents)
        pending_layer.commit(entries, count_term_stats(entries), totals)
        return self.open()

    @scratch_scope()
    def merge(self, documents: DataFrame) -> SearchIndex:
        """Upsert complete ``documents``, which must have unique keys. Other stored documents are unchanged.

        When both versions have an ``update_id``, only a higher one replaces the stored document,
        so late, duplicate and replayed updates are safe. Stored columns missing from ``documents``
        are set to null, and columns missing from the index schema are dropped.
        """
        snapshot = self.open()
        fields, key = snapshot.fields, snapshot.fields.key
        stored_schema = StructType.fromJson(snapshot.tables.schemas["entries"])
        derived_cols = ("terms", *deletions.ADDRESS)
        aligned = documents.to(
            StructType(
                [column for column in stored_schema if column.name not in derived_cols]
            )
        )
        incoming, incoming_metrics = materialize_with_metrics(
            aligned, "delivery", size=F.count("*")
        )

        incoming_versions = incoming.select(
            key, F.col("update_id").alias("offered_update")
        )
        is_stale = F.coalesce(
            F.col("offered_update") <= F.col("update_id"), F.lit(False)
        )
        entries = snapshot.for_keys(incoming).tables.addressed_entries.select(
            key, "update_id", *derived_cols
        )
        matched, replaced_metrics = materialize_with_metrics(
            join_with_prefilter(incoming_versions, entries, key),
            "touched",
            **Totals.aggregates(fields, ~is_stale),
        )
        pending_layer = self._draft(fields, incoming_metrics["size"])
        accepted = incoming.join(matched.filter(is_stale), key, "left_anti").select(
            *incoming.columns
        )
        removed = matched.filter(~is_stale), Totals.from_observed(
            fields, replaced_metrics
        )
        return self._stack(
            snapshot, pending_layer, *pending_layer.write_entries(accepted), *removed
        )

    @scratch_scope()
    def remove(self, rows: DataFrame) -> SearchIndex:
        """Delete the documents whose keys appear in ``rows``. Unknown and duplicate keys are ignored."""
        snapshot = self.open()
        fields = snapshot.fields
        entries = snapshot.for_keys(rows).tables.addressed_entries
        matched = entries.join(rows, fields.key, "left_semi").select(
            "terms", *deletions.ADDRESS
        )
        removed_entries, metrics = materialize_with_metrics(
            matched, "removed", **Totals.aggregates(fields)
        )
        if not metrics["size"]:
            return snapshot
        pending_layer = self._draft(fields, metrics["size"])
        empty_totals = Totals(0, {}, {})
        return self._stack(
            snapshot,
            pending_layer,
            entries.limit(0),
            empty_totals,
            removed_entries,
            Totals.from_observed(fields, metrics),
        )

    @scratch_scope()
    def supplement(
        self, name: str, build_tables: Callable[[SearchIndex], Mapping[str, DataFrame]]
    ) -> None:
        """Store the tables that ``build_tables`` derives from the index, replacing any previously stored under ``name``."""
        index = self.open()
        revision = new_revision(self.spark, f"{self.path}/{name}")
        tables = build_tables(index)
        for table, rows in tables.items():
            rows.write.parquet(f"{revision.path}/{table}")
        revision.commit(
            of_revision=index.tables.layers[-1].revision, tables=list(tables)
        )

    def compact(self) -> SearchIndex:
        """Rewrite the index as one layer, after which no earlier revision is needed."""
        return self._fold(self.open(), first=0)

    def unused_folders(self) -> list[str]:
        """List the folders of compacted, replaced and abandoned layers. These can be deleted once older readers finish."""
        current = current_revision(self.spark, self.path)
        active_revisions = {layer["revision"] for layer in current.record()["layers"]}
        return [
            revision.path
            for revision in current.earlier()
            if revision.number not in active_revisions
        ]

    def _draft(self, fields: IndexFields, documents: float) -> _PendingLayer:
        revision = new_revision(self.spark, self.path)
        return _PendingLayer(
            revision, fields, _part_count(documents), documents <= FILTERED_DOCUMENTS
        )

    def _stack(
        self,
        snapshot: SearchIndex,
        pending_layer: _PendingLayer,
        new: DataFrame,
        added: Totals,
        deleted: DataFrame,
        removed: Totals,
    ) -> SearchIndex:
        """Commit a layer that adds the ``new`` entries and masks the ``deleted`` entries."""
        totals = snapshot.totals.adjusted(added, removed)
        pending_layer.commit(
            new,
            compute_term_stat_deltas(new, deleted),
            totals,
            snapshot.tables.layers,
            deletions.build_deletion_bitmaps(deleted),
        )
        return self._fold_top_layers()

    def _fold_top_layers(self) -> SearchIndex:
        index = self.open()
        while True:
            top_layers = index.tables.layers[1:][-FOLDED_LAYERS:]
            if (
                len(top_layers) < FOLDED_LAYERS
                or top_layers[0].level > top_layers[-1].level
            ):
                return index
            index = self._fold(index, first=-FOLDED_LAYERS)

    def _fold(self, index: SearchIndex, first: int) -> SearchIndex:
        """Compact the layers from position ``first`` onward into a single layer."""
        layers = index.tables.layers
        source_tables = replace(index.tables, layers=layers[first:])
        pending_layer = self._draft(index.fields, source_tables.entries.count())
        entries, _ = pending_layer.write_entries(source_tables.entries)
        deleted = deletions.merge_bitmaps(
            source_tables.bitmaps.filter(F.col("of_layer") < layers[first].revision)
        )
        pending_layer.commit(
            entries,
            source_tables.term_stats,
            index.totals,
            layers[:first],
            deleted,
            layers[-1].level + 1,
        )
        return self.open()


def _with_update_id(documents: DataFrame) -> DataFrame:
    if "update_id" in documents.columns:
        return documents
    return documents.withColumn("update_id", F.lit(None).cast("long"))


def get_index_version(index: SearchIndex) -> tuple[int, str]:
    """Return the revision number and token that identify this index snapshot for ``read_entries_since``."""
    store = index.tables.store
    revision_number = index.tables.layers[-1].revision
    return (
        revision_number,
        Revision(store.spark, store.path, revision_number).record()["token"],
    )


def read_entries_since(
    index: SearchIndex, version: tuple[int, str]
) -> DataFrame | None:
    """Return the entries stored since ``version``, or None if it is not a known version of this index."""
    (revision_number, token), store = version, index.tables.store
    revision = Revision(store.spark, store.path, revision_number)
    if (
        revision_number > index.tables.layers[-1].revision
        or not revision.is_committed()
        or revision.record().get("token") != token
    ):
        return None
    return index.entries.filter(F.col("stored_in") > revision_number)


def export_postings(index: SearchIndex, folder: str) -> DataFrame:
    """Save the inverted index partitioned by field, so that each field can be read independently."""
    postings = index.text_postings()
    revision = new_revision(postings.sparkSession, folder)
    postings.write.partitionBy("field").parquet(revision.path)
    revision.commit()
    return (
        postings.sparkSession.read.schema(postings.schema)
        .parquet(revision.path)
        .select(*postings.columns)
    )
