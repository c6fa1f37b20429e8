"""Exact top-k search for large catalogs, implemented as a block join that shuffles no candidate pairs.

Common words match every query to a fixed fraction of all documents, so materializing candidates needs disk space
proportional to catalog size times corpus size. This plan instead shuffles documents and queries, in compressed ``parcels``:

1. Categories are assigned consecutive offset ranges, which are split into *shards* of bounded size. A category that
   spans several shards is hash-partitioned across them by document key.
2. Each query is routed to the shards of its allowed categories, and each shard returns its top documents. Because of the
   hash partitioning, a per-shard limit (*quota*) slightly above the shard's share of k almost always covers all its hits.
3. Queries with a high fan-out first search a sample to estimate a minimum score (*floor*) that their hits almost always
   reach. Shards return nothing below it, so the number of rows returned per query does not grow with the corpus.
4. A query whose results may have been truncated by a quota or floor is retried without either, so no hit is lost.

The number of query-shard pairs still grows with catalog size times corpus size, but each reads little; see ``shard_ranking``.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmatch.functions.text import null_to_empty
from shelfmatch.functions.tokens import EXACT_LENGTH_LIMIT, stored_length
from shelfmatch.operators.index import SearchIndex, term_hash
from shelfmatch.operators.joins import get_task_count
from shelfmatch.operators.parcels import pack
from shelfmatch.operators.ranking import GROUP_LIMIT_THRESHOLD
from shelfmatch.operators.scoring import Lookups, best_pairs
from shelfmatch.operators.sequences import add_running_total
from shelfmatch.operators.shard_ranking import rank_parcels
from shelfmatch.operators.spec import CategoryFilter, SearchSpec
from shelfmatch.sources.scratch import materialize, materialize_with_metrics

# Per-task targets: postings in the shard, query terms routed to it, and hits to merge in the final stage.
SHARD_POSTINGS = 3_000_000
VISITING_TERMS = 2_000_000
MERGED_HITS = 1_000_000

# A quota is the shard's expected hit count plus this many standard deviations and a fixed padding.
QUOTA_DEVIATIONS = 5
QUOTA_PADDING = 6

# Score floors are estimated from a 1-in-N document sample. They pay off once the average fan-out reaches FLOORED_VISITS.
SAMPLE_ONE_IN = 16
FLOORED_VISITS = 16


def _hit_quota(fraction: Column | float) -> Column:
    """Return a high-probability upper bound on the number of a query's hits in a random ``fraction`` of the documents."""
    expected = F.col("hits_wanted") * fraction
    return F.least(
        "hits_wanted",
        F.ceil(expected + QUOTA_DEVIATIONS * F.sqrt(expected) + QUOTA_PADDING),
    ).cast("int")


def _build_document_vectors(index: SearchIndex, spec: SearchSpec) -> DataFrame:
    """Return ``doc, category`` and the parallel arrays ``held`` (term hashes), ``tf, length`` for the searched fields."""
    has_category_filter = spec.category_filter != CategoryFilter.NONE
    searched_terms = F.filter("terms", lambda term: term.field.isin(*spec.weights))
    entries = index.entries.select(
        F.col(index.fields.key).alias("doc"),
        (
            null_to_empty(index.fields.category) if has_category_filter else F.lit("")
        ).alias("category"),
        (
            "terms"
            if set(spec.weights) == set(index.fields.searchable)
            else searched_terms.alias("terms")
        ),
    )
    token_counts = F.col("terms.token_count")
    stored_lengths = F.when(
        F.array_max(token_counts) > EXACT_LENGTH_LIMIT,
        F.transform(token_counts, stored_length),
    ).otherwise(token_counts)
    return entries.select(
        "doc",
        "category",
        F.transform("terms", lambda term: term_hash(term.field, term.term)).alias(
            "held"
        ),
        "terms.tf",
        (token_counts if spec.scoring.exact_lengths else stored_lengths).alias(
            "length"
        ),
    )


def _collect_query_terms(lookups: Lookups, allowed_categories: DataFrame) -> DataFrame:
    """Return one row per query with its terms in ``steps``. Terms are identical across categories, so only one is read."""
    first_category = allowed_categories.groupBy("scope").agg(
        F.min("category").alias("category")
    )
    terms = lookups.rows.join(
        first_category, ["scope", "category"], "left_semi"
    ).repartition("query_id")
    term_list = F.collect_list(
        F.struct("term", "boost", "idf", "avgdl", "field_bit")
    )  # Bounded by one catalog row's terms.
    return terms.groupBy("query_id", "hits_wanted", "scope").agg(
        term_list.alias("steps")
    )


@dataclass(frozen=True)
class _ShardLayout:
    """Maps categories to shards of size ``width``. ``spans`` has the ``start`` offset and ``size`` of each ``category``."""

    documents: DataFrame
    admitted: DataFrame
    spans: DataFrame
    count: int
    width: int
    spec: SearchSpec
    most_hits: int

    def shard_at(self, offset: Column) -> Column:
        return F.floor(offset / self.width).cast("int")

    def visits(self, queries: DataFrame, use_full_k: bool) -> DataFrame:
        """Route queries to shards: one row per query and ``shard``, with its allowed ``categories`` and ``quota``."""
        start = F.col("start")
        end = F.col("start") + F.col("size")
        shard = F.col("shard").cast("long")
        fraction = (
            F.least(end, (shard + 1) * self.width)
            - F.greatest(start, shard * self.width)
        ) / F.col("size")
        routes = (
            self.spans.withColumn(
                "shard",
                F.explode(F.sequence(self.shard_at(start), self.shard_at(end - 1))),
            )
            .join(self.admitted, "category")
            .groupBy("scope", "shard")
            .agg(
                F.collect_list("category").alias("categories"),
                F.max(fraction).alias("share"),
            )
        )
        quota = F.col("hits_wanted") if use_full_k else _hit_quota(F.col("share"))
        return queries.join(routes, "scope").withColumn("quota", quota).drop("share")

    def load(self, queries: DataFrame, use_full_k: bool) -> Row:
        """Estimate the workload: query-shard pairs (``visits``), query ``terms`` sent, and maximum ``hits`` returned.

        Queries with the same scope and k are routed identically, so they are aggregated before routing.
        """
        counts = F.count("*").alias("visits"), F.sum(F.size("steps")).alias("terms")
        routed = self.visits(
            queries.groupBy("scope", "hits_wanted").agg(*counts), use_full_k
        )
        loads = routed.withColumn(
            "hits", F.col("visits") * F.least("quota", F.lit(self.width))
        )
        return (
            loads.agg(
                *(F.sum(name).alias(name) for name in ("visits", "terms", "hits"))
            )
            .fillna(0)
            .first()
        )

    def rank(self, queries: DataFrame, use_full_k: bool) -> DataFrame:
        """Search each shard and merge the top hits. ``fills_quota`` marks the row at which a shard reached its quota."""
        spark = queries.sparkSession
        load = self.load(queries, use_full_k)
        # Replicate shards under heavy query load, so that each replica handles one block of the queries.
        cores_per_shard = spark.sparkContext.defaultParallelism // self.count
        num_blocks = max(
            cores_per_shard, math.ceil((load.terms or 1) / self.count / VISITING_TERMS)
        )
        offset = F.col("start") + F.pmod(F.xxhash64("doc"), F.col("size"))
        sharded_docs = self.documents.join(self.spans, "category").withColumn(
            "shard", self.shard_at(offset)
        )
        packed_docs = pack(sharded_docs.drop("start", "size"), "shard")
        block = F.pmod(F.xxhash64("query_id"), F.lit(num_blocks)).cast("int")
        routed_queries = self.visits(
            pack(queries.withColumn("block", block), "scope", "hits_wanted", "block"),
            use_full_k,
        )
        shard_input = (
            packed_docs.withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
            )
            # Use empty arrays, because Spark takes quadratic time to convert consecutive null arrays to Arrow.
            .withColumn("categories", F.array().cast("array<string>"))
            .unionByName(routed_queries, allowMissingColumns=True)
            .repartitionById(
                self.count * num_blocks, F.col("shard") * num_blocks + F.col("block")
            )
            .drop("shard", "block")
            .sortWithinPartitions(
                F.asc_nulls_first("scope")
            )  # Queries in the same category share most terms.
        )
        schema = StructType(
            [
                *queries.select("query_id", "hits_wanted").schema,
                sharded_docs.schema["doc"],
            ]
        ).toNullable()
        schema = (
            schema.add("points", "long")
            .add("matched_fields", "integer")
            .add("fills_quota", "boolean")
        )
        rank_partition = partial(
            rank_parcels, scoring=self.spec.scoring, min_fields=self.spec.min_fields
        )
        shard_hits = shard_input.drop("scope").mapInArrow(rank_partition, schema)
        if self.most_hits <= GROUP_LIMIT_THRESHOLD:
            shard_hits = shard_hits.repartition(
                get_task_count(spark, load.hits / MERGED_HITS), "query_id"
            )
        return best_pairs(shard_hits, self.spec.min_fields, self.most_hits)

    def are_many_for(self, queries: DataFrame) -> bool:
        return (
            self.count >= FLOORED_VISITS
            and self.load(queries, False).visits >= FLOORED_VISITS * queries.count()
        )

    def with_floors(self, queries: DataFrame) -> DataFrame:
        """Search a sample and raise each query's ``floor`` to the points of its last hit, if the sample fills its quota."""
        sampled_docs = self.documents.filter(
            F.pmod(F.hash("doc", F.lit("sample")), F.lit(SAMPLE_ONE_IN)) == 0
        )
        num_shards = math.ceil(self.count / SAMPLE_ONE_IN)
        sample_layout = replace(
            self,
            documents=sampled_docs,
            count=num_shards,
            width=self.width * SAMPLE_ONE_IN,
        )
        hits = sample_layout.rank(
            queries.withColumn("hits_wanted", _hit_quota(1 / SAMPLE_ONE_IN)), False
        )
        kth_hits = hits.filter(F.col("hit_rank") == F.col("hits_wanted")).select(
            "query_id", "points"
        )
        queries_with_floors = queries.join(kth_hits, "query_id", "left").withColumn(
            "floor", F.coalesce("points", "floor")
        )
        return materialize(queries_with_floors.drop("points"), "floors")


def shard_search(lookups: Lookups, index: SearchIndex, spec: SearchSpec) -> DataFrame:
    """Rank the documents of ``index`` for the query terms in ``lookups``, shard by shard."""
    num_cores = lookups.rows.sparkSession.sparkContext.defaultParallelism
    documents = _build_document_vectors(index, spec)
    allowed_categories = materialize(
        lookups.rows.select("scope", "category").distinct(), "admitted"
    )
    category_sizes = (
        documents.groupBy("category")
        .agg(F.count("*").alias("size"))
        .join(allowed_categories, "category", "left_semi")
    )
    end_offsets = add_running_total(
        category_sizes.withColumn("line", F.lit(0)),
        ["line"],
        ["category"],
        F.col("size"),
        "end",
    )
    spans, span_metrics = materialize_with_metrics(
        end_offsets.select(
            "category", "size", (F.col("end") - F.col("size")).alias("start")
        ),
        "spans",
        size=F.sum("size"),
    )
    num_docs = span_metrics["size"] or 1
    num_shards = max(
        math.ceil(
            num_docs
            * index.totals.tokens_in(spec.weights)
            / max(index.size, 1)
            / SHARD_POSTINGS
        ),
        1,
    )
    if 2 * num_shards > num_cores:
        num_shards = num_cores * math.ceil(num_shards / num_cores)
    layout = _ShardLayout(
        documents,
        allowed_categories,
        spans,
        num_shards,
        math.ceil(num_docs / num_shards),
        spec,
        lookups.most_hits,
    )

    queries = materialize(
        _collect_query_terms(lookups, allowed_categories), "plans"
    ).withColumn("floor", F.lit(0).cast("long"))
    queries_with_floors = (
        layout.with_floors(queries) if layout.are_many_for(queries) else queries
    )
    maybe_truncated = F.col("fills_quota") & (F.col("hit_rank") < F.col("hits_wanted"))
    hits, metrics = materialize_with_metrics(
        layout.rank(queries_with_floors, False),
        "shard-hits",
        unsure=F.count_if(maybe_truncated),
    )
    retry_ids = hits.filter(maybe_truncated).select("query_id")
    if queries_with_floors is not queries:
        kth_hits = hits.filter(F.col("hit_rank") == F.col("hits_wanted"))
        incomplete_ids = (
            queries_with_floors.filter(F.col("floor") > 0)
            .select("query_id")
            .join(kth_hits, "query_id", "left_anti")
        )
        retry_ids, metrics = materialize_with_metrics(
            retry_ids.union(incomplete_ids), "unsure", unsure=F.count("*")
        )
    if metrics["unsure"]:
        retry_hits = layout.rank(queries.join(retry_ids, "query_id", "left_semi"), True)
        hits = hits.join(retry_ids, "query_id", "left_anti").unionByName(retry_hits)
    return hits.select(
        "query_id", "doc", "hits_wanted", "points", "matched_fields", "hit_rank"
    )
