"""Mix data sources according to target weights, using only built-in Spark functions. Tokens are words.

1. Concatenate each source's documents and split them into fixed-length blocks.
2. Allocate the budget across sources by weight, capped at a maximum number of epochs per source.
   This determines how many blocks are drawn from each source.
3. Assign each output shard a multinomial number of draws from each source. The counts are conditioned on
   the source totals, so randomness affects where a source appears but not how much of it is sampled.
4. Map a source's n-th draw to the n-th block of a pseudorandom permutation. Each epoch has its own
   permutation, so blocks are sampled without replacement within an epoch.
5. Join output slots to blocks by index.

All randomness comes from hashing the seed and positions, so reruns and task retries are deterministic.
Planning shuffles only metadata, and no step collects an entire source into a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmatch.llm.rows import (
    skew_join_groups,
    to_keyed_rows,
    deduplicate_by_key,
    row_key,
)
from shelfmatch.operators.joins import get_task_count
from shelfmatch.operators.sequences import add_running_total
from shelfmatch.sources.scratch import materialize, materialize_with_metrics

WORD = r"[^\x20\x09-\x0D]++"
SPACE = r"[\x20\x09-\x0D]*+"

SHUFFLE_ROUNDS = 48
DRAWS_PER_TASK = 2**17


@dataclass(frozen=True)
class MixSettings:
    """Configuration for a data mix.

    ``budget`` is the output size as a multiple of the combined size of all sources. ``max_epochs`` caps
    each source's contribution as a multiple of its own size.
    """

    budget: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            self.budget >= 0
            and self.max_epochs >= 0
            and self.block_words >= 1
            and self.shard_blocks >= 1
        ):
            raise ValueError(
                f"a mix needs a budget and epochs from 0, and sizes from 1: {self}"
            )


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted by name in code point order with nulls last."""
    return F.get(
        F.lit(list(weights)), F.pmod("position", F.lit(len(weights))).cast("int")
    )


def permute(index: Column, size: Column, key: Column) -> Column:
    """Apply a keyed permutation of 0 to ``size - 1`` using swap-or-not (Hoang, Morris and Rogaway, 2012)."""

    def swap_or_not(current: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), size) - current, size)
        return F.when(
            F.xxhash64(key, step, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _source_join_key(source: Column) -> Column:
    """Convert a source name to a non-null join key that preserves sort order, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1")).alias(
        "stream"
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_epochs: float
) -> float:
    """Find the words per unit of weight that use up the budget, redistributing the excess of capped sources."""
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = (
            F.col("source_size") * max_epochs
            < F.col("weight").cast("double") * words_per_weight
        )
        capped_count, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("source_size"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight,
            (budget - max_epochs * (capped_words or 0)) / float(uncapped_weight),
        )
        prev_capped_count = capped_count


def _plan_sources(
    documents: DataFrame, weight: Column, settings: MixSettings
) -> tuple[DataFrame, int]:
    """Return the sources with their ``target`` and ``draws`` columns, and the total number of draws."""
    sizes = documents.groupBy("stream", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("members")
    )
    ranked = add_running_total(sizes, [], ["stream"], F.lit(1), "rank").withColumn(
        "position", F.col("rank") - 1
    )
    weighted, metrics = materialize_with_metrics(
        ranked.withColumn(
            "weight", F.coalesce(weight, F.lit(0)).cast("decimal(28, 12)")
        ),
        "sources",
        words=F.coalesce(F.sum("source_size"), F.lit(0)),
        negative=F.count_if(F.col("weight") < 0),
    )
    if metrics["negative"]:
        raise ValueError(f"{metrics['negative']} sources have a negative weight")
    words_per_weight = _solve_words_per_weight(
        weighted, settings.budget * metrics["words"], settings.max_epochs
    )
    size = F.col("source_size")
    block_size = settings.block_words
    epochs = _int_div(F.col("quota"), F.greatest(size, F.lit(1)))
    planned = (
        weighted.withColumn(
            "target",
            F.least(
                size * settings.max_epochs,
                F.col("weight").cast("double") * words_per_weight,
            ),
        )
        .withColumn(
            "quota",
            F.least(
                F.floor(F.col("target") + 0.5), F.floor(size * settings.max_epochs)
            ),
        )
        .withColumn("blocks", _int_div(size + block_size - 1, block_size))
        .withColumn(
            "draws",
            epochs * F.col("blocks")
            + _int_div(F.col("quota") - epochs * size + block_size - 1, block_size),
        )
    )
    sources, metrics = materialize_with_metrics(
        add_running_total(planned, [], ["stream"], F.col("draws"), "draws_so_far"),
        "targets",
        draws=F.sum("draws"),
    )
    return sources, metrics["draws"] or 0


def _count_draws_per_shard(
    sources: DataFrame, total_draws: int, settings: MixSettings
) -> DataFrame:
    """Count draws per ``shard`` and ``stream`` by permuting the global draw indices and splitting them into shards."""
    end = F.col("draws_so_far")
    draw_ranges = sources.filter(F.col("draws") > 0).withColumn(
        "first",
        F.explode(F.sequence(end - F.col("draws"), end - 1, F.lit(DRAWS_PER_TASK))),
    )
    draws = draw_ranges.repartition(
        get_task_count(sources.sparkSession, total_draws / DRAWS_PER_TASK), "first"
    ).withColumn(
        "ticket",
        F.explode(
            F.sequence("first", F.least(F.col("first") + DRAWS_PER_TASK, end) - 1)
        ),
    )
    shard = _int_div(
        permute(F.col("ticket"), F.lit(total_draws), F.lit(settings.seed)),
        settings.shard_blocks,
    )
    return (
        draws.withColumn("shard", shard)
        .groupBy("shard", "stream", "source_size", "quota", "blocks")
        .count()
    )


def _plan_slots(
    draw_counts: DataFrame, total_draws: int, settings: MixSettings
) -> DataFrame:
    """Assign a source block to each output slot.

    A source's trailing partial block is drawn last in each epoch, and its final draw is truncated to the quota.
    """
    cumulative_draws = F.col("drawn")
    block_size = settings.block_words
    draws = (
        add_running_total(draw_counts, ["stream"], ["shard"], F.col("count"), "drawn")
        .repartition(
            get_task_count(draw_counts.sparkSession, total_draws / DRAWS_PER_TASK),
            "shard",
        )
        .withColumn(
            "draw",
            F.explode(
                F.sequence(cumulative_draws - F.col("count"), cumulative_draws - 1)
            ),
        )
    )
    epoch_draws = draws.withColumns(
        {
            "epoch": _int_div(F.col("draw"), F.col("blocks")),
            "turn": F.col("draw") % F.col("blocks"),
        }
    ).withColumns(
        {
            "key": F.xxhash64(F.lit(settings.seed), "stream", "epoch"),
            "whole": _int_div(F.col("source_size"), block_size),
        }
    )
    draw_index = F.col("turn")
    full_blocks = F.col("whole")
    epoch_words = F.least(
        "source_size", F.col("quota") - F.col("epoch") * F.col("source_size")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("key", "turn"), "stream", "draw"
    )
    return epoch_draws.select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("slot"),
        "stream",
        "epoch",
        F.when(draw_index < full_blocks, permute(draw_index, full_blocks, F.col("key")))
        .otherwise(draw_index)
        .alias("block"),
        F.least(epoch_words - draw_index * block_size, F.lit(block_size)).alias(
            "words"
        ),
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan for ``docs``.

    ``documents``  ``row_key, stream, source, size, end``: each document's end offset in its source, in words
    ``sources``    ``stream, source, source_size, weight, target`` and the counts used to compute the draws
    ``slots``      ``shard, slot, stream, epoch, block, words``: the block assigned to each output slot
    """

    docs: DataFrame
    settings: MixSettings
    document_count: int
    documents: DataFrame
    sources: DataFrame
    slots: DataFrame

    def excerpts(self) -> DataFrame:
        """Return one row per slot and document in its block, with the ``start`` and ``length`` of the sampled words."""
        block_size = self.settings.block_words
        doc_end = F.col("end")
        doc_start = doc_end - F.col("size")
        block_start = F.col("block") * block_size
        doc_blocks = self.documents.filter(F.col("size") > 0).withColumn(
            "block",
            F.explode(
                F.sequence(
                    _int_div(doc_start, block_size), _int_div(doc_end - 1, block_size)
                )
            ),
        )
        start = F.greatest(doc_start, block_start)
        return (
            doc_blocks.join(self.slots, ["stream", "block"])
            .withColumns(
                {
                    "start": start - doc_start,
                    "length": F.least(doc_end, block_start + F.col("words")) - start,
                }
            )
            .filter(F.col("length") > 0)
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, shards`` for every document.

        ``taken`` is the number of sampled words, including repeats. ``shards`` lists the output shards containing them.
        """
        position_cols = ["stream", "end", "size"]
        sampled = (
            self.excerpts()
            .groupBy(*position_cols, "row_key")
            .agg(
                F.sum("length").alias("taken"),
                F.sort_array(F.collect_set("shard")).alias("shards"),
            )
        )
        shards = F.coalesce("shards", F.array().cast("array<long>")).alias("shards")
        doc_usage = self.documents.join(
            sampled, [*position_cols, "row_key"], "left"
        ).fillna({"taken": 0})
        targets = self.sources.select("stream", "source_size", "target", "members")
        return skew_join_groups(
            doc_usage, targets, ["stream"], "members", self.document_count
        ).select(
            "row_key.doc_id", "size", "source_size", "target", "taken", "source", shards
        )

    def blocks(self) -> DataFrame:
        """Return the mixed data as ``shard, slot, source, words``, with one array of words per slot."""
        excerpt = F.struct("start", "length", "shard", "slot", "source", "end")
        words = F.regexp_extract_all("row.text", F.lit(WORD), 0)
        sliced = F.transform(
            "excerpts",
            lambda part: part.withField("words", _slice_words(F.col("words"), part)),
        )
        parts = (
            self._with_rows(excerpt).withColumn("words", words).select(F.inline(sliced))
        )
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("end", "words"))
        )  # Bounded by the block size.
        return parts.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_parts["words"]).alias("words")
        )

    def as_documents(self) -> DataFrame:
        """Return the mix with the schema of ``docs``, repeating each document for every epoch that samples from it.

        A partially sampled document yields one row per contiguous span of sampled words, each word keeping its
        trailing whitespace. Every output text is therefore a substring of the original document.
        """

        def occurrence_key(part: Column) -> Column:
            return F.struct(part["epoch"].alias("epoch"), part["end"].alias("end"))

        occurrences = self._with_rows(
            F.struct("start", "length", "size", "epoch", "end")
        ).withColumn(
            "use", F.explode(F.array_distinct(F.transform("excerpts", occurrence_key)))
        )
        parts = occurrences.select(
            "row",
            F.filter(
                "excerpts", lambda part: occurrence_key(part) == F.col("use")
            ).alias("parts"),
        )
        is_complete = (
            F.aggregate("parts.length", F.lit(0).cast("long"), lambda acc, x: acc + x)
            == F.col("parts")[0]["size"]
        )
        # Wrap the words in a single-element array so the text is split only once, regardless of the number of parts.
        wrapped_words = F.array(
            F.regexp_extract_all("row.text", F.lit(WORD + SPACE), 0)
        )

        def extract_spans(words: Column) -> Column:
            return F.transform(
                _merge_adjacent_parts(F.col("parts")),
                lambda span: F.array_join(_slice_words(words, span), ""),
            )

        texts = F.when(is_complete, F.array("row.text")).otherwise(
            F.transform(wrapped_words, extract_spans)[0]
        )
        rows = parts.select("row", F.explode(texts).alias("text"))
        return rows.select(
            F.col("row").withField("text", F.col("text")).alias("row")
        ).select("row.*")

    def _with_rows(self, excerpt: Column) -> DataFrame:
        """Join each sampled document's ``row`` to its sorted ``excerpts``, one per block and epoch."""
        join_keys = ["row_key", "stream"]
        doc_excerpts = (
            self.excerpts()
            .groupBy(*join_keys)
            .agg(F.sort_array(F.collect_list(excerpt)).alias("excerpts"))
        )
        rows = to_keyed_rows(self.docs).select(
            "*", _source_join_key(F.col("row.source"))
        )
        return deduplicate_by_key(rows, *join_keys).join(doc_excerpts, join_keys)


def _merge_adjacent_parts(parts: Column) -> Column:
    """Merge adjacent parts into ``start, length`` spans. The parts must be sorted and non-overlapping."""
    starts = parts["start"]
    ends = F.transform(parts, lambda part: part["start"] + part["length"])
    return F.zip_with(
        F.array_except(starts, ends),
        F.array_except(ends, starts),
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )


def _slice_words(words: Column, excerpt: Column) -> Column:
    return F.slice(
        words, (excerpt["start"] + 1).cast("int"), excerpt["length"].cast("int")
    )


def plan_mix(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> Mix:
    """Plan a weighted mix of documents with columns ``doc_id, text, source``.

    ``weight`` is an expression over a source's ``source``, ``source_size`` and ``position``; null counts as 0.
    Each source contributes its target size, rounded to whole words. No word is sampled more than
    ``ceil(max_epochs)`` times. A null source is treated as a separate source. Null or blank texts have size 0
    and are never sampled. Rows with null or duplicate ids are treated as ordinary documents. Other columns do
    not affect the plan, and empty input produces an empty mix. Long texts span as many blocks as needed.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    doc_sizes, metrics = materialize_with_metrics(
        docs.select(
            row_key(), _source_join_key(F.col("source")), "source", size.alias("size")
        ),
        "sizes",
        rows=F.count("*"),
    )
    documents = materialize(
        add_running_total(doc_sizes, ["stream"], ["row_key"], F.col("size"), "end"),
        "streams",
    )
    sources, total_draws = _plan_sources(doc_sizes, weight, settings)
    draw_counts = materialize(
        _count_draws_per_shard(sources, total_draws, settings), "counts"
    )
    slots = materialize(_plan_slots(draw_counts, total_draws, settings), "slots")
    return Mix(docs, settings, metrics["rows"], documents, sources, slots)
