"""The top-k search for large inputs, as a filter-and-verify join.

Words such as "de", colors and yes/no slots link nearly every query to a fixed share of all
documents. This plan returns the same hits as scoring all those pairs, but scores only a few
times k of them:

1. Join on each query's rarest terms and score the most promising documents found. The k-th best of
   them sets the query's *bar*: no true hit lies below it.
2. Join on only those terms that can still lift a document over the bar. The common terms that are
   left cannot, even all together (Turtle and Flood, 1995).
3. Inside that join, keep a pair only if an upper bound of its score reaches the bar. The bound
   comes from a Bloom filter of the document's terms, which can only overestimate.
4. Add up the joined terms of each remaining pair, and test the bound again. Between long texts, whose
   terms are too many for step 3, this is the only test.
5. Score the survivors exactly, with their common terms. No pair is scored twice.

Step 1 reads a sample, which is harmless: a poor bar costs time, never hits. An approximate search takes
its bar from an earlier hit than the k-th and ignores ties with it. Everything above that bar is still
found, so the hits up to that rank are certain to be as good as the exact ones.

Only the postings of probed terms and the entries of surviving documents are shuffled.

Long documents have too many terms to be looked through for every pair, and most of their joined rows reach step 4.
So their postings of the asked terms are set apart once and partitioned by document, if the queries fit a broadcast.
A pair's terms then add up in one task, and step 5 joins on document and term.
"""

import logging
import math
import operator
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmatch.functions import bloom
from shelfmatch.functions.bm25 import (
    POINTS_PER_SCORE,
    TOTAL_ROUNDING_STEP,
    Bm25,
    rounding_margin,
    to_points,
)
from shelfmatch.operators.categories import deduplicate_by_first_shared_word
from shelfmatch.operators.index import BLOOM_FILTER_COLUMNS, SearchIndex
from shelfmatch.operators.joins import (
    fits_broadcast,
    prefilter,
    get_task_count,
    tiled_join,
)
from shelfmatch.operators.ranking import top_k
from shelfmatch.operators.scoring import (
    Lookups,
    best_pairs,
    score_pairs,
    sum_pairs,
    term_score,
)
from shelfmatch.operators.spec import CategoryFilter, SearchSpec
from shelfmatch.session import run_concurrently
from shelfmatch.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Query terms that are tested against a document's filter. Any further ones are assumed to be present.
TESTED_TERMS = 12

# A query is long if it has more terms than this, or searches a field that overfills the filters. It joins
# on terms until the others can give only this share of its bar.
LONG_QUERY_TERMS = 2 * TESTED_TERMS
SKIPPED_TERMS_RATIO = 0.6

# Step 1 reads about SEED_FACTOR * sqrt((k + SEED_PADDING) * reachable postings) postings per query.
# More would raise the bar a little, at the price of sorting them; the square root balances the two
# costs. The padding is for small k, where the bar hangs on very few documents.
SEED_FACTOR = 1.5
SEED_PADDING = 8

# Joined pairs per task: step 1 sorts them all, step 3 discards nearly all at once.
SEED_PAIRS_PER_TASK = 5_000_000
FILTERED_PAIRS_PER_TASK = 100_000_000
SUMMED_POSTINGS_PER_TASK = 4_000_000

# Bounds are added up as doubles, whose relative error stays below this.
_FLOAT_TOLERANCE = 1e-14

# The bar of a query that has fewer seed hits than it wants. Every pair clears it.
_NO_THRESHOLD = -2 * TOTAL_ROUNDING_STEP

# A query term with its ``later_steps`` takes so many times the memory of one without.
_STEP_GROWTH = 4


def _null_to_zero(number: Column | str) -> Column:
    """Numbers that cannot be null let the bound compile to code without null checks."""
    return F.coalesce(number, F.lit(0))


def _compute_posting_list_stats(
    lookups: DataFrame, postings: DataFrame, scoring: Bm25
) -> DataFrame:
    """The ``size`` and ``top_impact`` of the postings of each asked term in each category."""
    by_count = prefilter(postings, lookups, "term").groupBy("term", "category", "tf")
    shortest = by_count.agg(
        F.count("*").alias("size"), F.min("token_count").alias("token_count")
    )
    impact = scoring.impact(F.col("tf"), F.col("token_count"), F.col("avgdl"))
    return (
        shortest.join(lookups.select("term", "avgdl").distinct(), "term")
        .groupBy("term", "category")
        .agg(F.sum("size").alias("size"), F.max(impact).alias("top_impact"))
    )


def _build_query_plans(
    lookups: DataFrame, lists: DataFrame, min_fields: int
) -> DataFrame:
    """One row per query with its ``steps``: its terms, those that yield most per posting first.

    A step has ``top``, the most that its term adds to any admitted document, and ``ceiling``, the
    same for this and all later steps together. ``share`` is the part of its postings that seeds the bar.
    """
    query = ["query_id", "scope", "hits_wanted"]
    terms = (
        lookups.join(lists, ["term", "category"])
        .repartition("query_id")
        .groupBy(*query, "term", "boost", "idf", "avgdl", "field_bit")
        .agg(F.sum("size").alias("size"), F.max("top_impact").alias("top_impact"))
        .withColumn(
            "top", to_points(F.col("idf") * F.col("top_impact"), F.col("boost"))
        )
    )
    in_order = Window.partitionBy("query_id").orderBy(
        F.desc(F.col("top") / F.col("size")), "size", "term"
    )
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def before(total: Column) -> Column:
        return _null_to_zero(
            total.over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        )

    wanted = F.col("hits_wanted").cast("double")
    least = 3 * wanted + 16
    reachable = F.sum("size").over(whole)
    budget_left = (
        least
        + SEED_FACTOR * F.sqrt((wanted + SEED_PADDING) * reachable)
        - before(F.sum("size"))
    )
    # Short lists often hold the same few documents, so go on until one list alone can fill the ranking.
    seeds = (budget_left > 0) | (before(F.max("size")) < wanted)
    step = F.struct(
        F.row_number().over(in_order).alias("position"),
        "term",
        "boost",
        "idf",
        "avgdl",
        "field_bit",
        "top",
        (F.col("boost") * F.col("idf") * POINTS_PER_SCORE).alias("rate"),
        (F.sum("top").over(whole) - before(F.sum("top"))).alias("ceiling"),
        F.when(seeds, F.greatest(budget_left, least) / F.col("size"))
        .otherwise(0.0)
        .alias("share"),
    )
    plans = (
        terms.select(*query, step.alias("step"))
        .groupBy(*query)
        .agg(
            F.sort_array(F.collect_list("step")).alias(
                "steps"
            ),  # No more than the words of one catalog row.
            F.max("step.boost").alias("top_boost"),
            F.bit_or("step.field_bit").alias("fields"),
        )
    )
    scoring_terms = F.size(F.filter("steps", lambda step: step["top"] > 0))
    is_long = (scoring_terms > LONG_QUERY_TERMS) | (
        F.array_max("steps.avgdl") > bloom.CAPACITY
    )
    return (
        plans.filter(F.bit_count("fields") >= min_fields)
        .drop("fields")
        .withColumn("is_long", is_long)
    )


def _materialize_pairs(pairs: DataFrame) -> DataFrame:
    written, counted = materialize_with_metrics(pairs, "pairs", pairs=F.count("*"))
    log.debug("scoring %d pairs", counted["pairs"])
    return written


@dataclass(frozen=True)
class _PrunedSearch:
    """With ``document_tasks``, the postings are partitioned by document into so many tasks; otherwise into tiles."""

    index: SearchIndex
    postings: DataFrame
    lists: DataFrame
    plans: DataFrame
    admitted: DataFrame
    spec: SearchSpec
    most_hits: int
    document_tasks: int | None

    @cached_property
    def later_steps(self) -> dict[str, Column]:
        """The steps after the first ``settled`` ones, as flat columns. A ``rate`` is points per unit of impact."""
        columns = {
            "untested": _null_to_zero(
                F.get("steps", F.col("settled") + TESTED_TERMS)["ceiling"].cast(
                    "double"
                )
            ),
            "margin": _null_to_zero(rounding_margin(F.col("top_boost"))),
        }
        for slot in range(TESTED_TERMS):
            step = F.get("steps", F.col("settled") + slot)
            columns[f"hash_{slot}"] = F.hash(step["term"])
            columns[f"top_{slot}"] = _null_to_zero(step["top"].cast("double"))
            columns[f"rate_{slot}"] = _null_to_zero(step["rate"])
        return columns

    @cached_property
    def later_points(self) -> Column:
        """The most points that a pair can get from the ``later_steps`` that are tested."""
        words = [F.col(name) for name in BLOOM_FILTER_COLUMNS]

        def gain(slot: int) -> Column:
            at_peak = F.col(f"rate_{slot}") * F.col("peak") + F.col("margin")
            return F.when(
                bloom.might_contain(words, F.col(f"hash_{slot}")),
                F.least(f"top_{slot}", at_peak),
            ).otherwise(0)

        return reduce(operator.add, map(gain, range(TESTED_TERMS)))

    @cached_property
    def own_points(self) -> Column:
        return to_points(term_score(self.spec.scoring), F.col("boost"))

    def probe(self, plans: DataFrame, pairs_per_task: int) -> DataFrame:
        """Join the first ``probed`` steps of ``plans`` to the postings of their terms."""
        steps = plans.select(
            "*", F.inline(F.slice("steps", 1, F.col("probed")))
        ).withColumn(
            "settled",
            F.when(F.col("is_long"), F.col("probed")).otherwise(F.col("position")),
        )
        probes = (
            steps.withColumns(self.later_steps)
            .drop("steps")
            .join(self.admitted, "scope")
        )
        if self.document_tasks:
            return self.postings.repartition(self.document_tasks, "doc").join(
                F.broadcast(probes), ["term", "category"]
            )
        joined = tiled_join(
            probes,
            self.postings,
            ["term", "category"],
            left_id="query_id",
            right_id="doc",
            right_sizes=self.lists,
            pairs_per_task=pairs_per_task,
        )
        return deduplicate_by_first_shared_word(joined, self.spec.category_filter)

    def score(self, pairs: DataFrame, plans: DataFrame) -> DataFrame:
        """Score distinct ``(query_id, doc)`` pairs exactly, and keep those that reach the ``floor`` in ``plans``."""
        if self.document_tasks:
            asked = (
                pairs.join(F.broadcast(plans), "query_id")
                .select("*", F.inline("steps"))
                .drop("steps")
            )
            held = self.postings.select("doc", "term", "tf", "token_count")
            scored = sum_pairs(
                asked.hint("merge").join(held, ["doc", "term"]),
                term_score(self.spec.scoring),
                "floor",
            )
        else:
            scored = score_pairs(pairs, plans, self.index, self.spec.scoring, "floor")
        return scored.filter(F.col("points") >= F.col("floor")).drop("floor")

    def seeds(self) -> DataFrame:
        """Step 1: the most promising pairs among a sample of the documents that hold each query's first steps."""
        plans = self.plans.withColumn(
            "probed", F.size(F.filter("steps", lambda step: step["share"] > 0))
        )
        sampled = self.probe(plans, SEED_PAIRS_PER_TASK).filter(
            F.col("draw") < F.col("share")
        )
        own, later = F.col("own"), F.col("later")
        bounded = sampled.select(
            "query_id",
            "position",
            "doc",
            F.when(F.col("is_long"), F.col("doc")).alias(
                "uncut"
            ),  # One term says too little about a long query.
            self.own_points.alias("own"),
            self.later_points.alias("later"),
        )
        count = (
            max(math.ceil(self.most_hits * self.spec.recall) * 3 // 2, self.most_hits)
            + 4
        )
        per_step = top_k(
            bounded,
            ["query_id", "position", "uncut"],
            [F.desc(own + later), "doc"],
            count,
            "place",
        )
        promise = F.greatest(F.max(own + later), F.sum(own) + F.min(later)).alias(
            "promise"
        )
        found = per_step.repartition("query_id").groupBy("query_id", "doc").agg(promise)
        return top_k(
            found, ["query_id"], [F.desc("promise"), "doc"], count, "place"
        ).select("query_id", "doc")

    def with_bars(self, seed_hits: DataFrame) -> DataFrame:
        """The plans with ``floor`` and ``bar``: the fewest points that tie with two of their seed hits.

        The floor is that of the last hit, and the bar that of the last one that must be certain.
        A tie with the bar is enough for a document whose key comes before ``bar_doc``.
        """
        rank = F.col("hit_rank")
        wanted = F.col("hits_wanted")
        tying = F.col("points") - TOTAL_ROUNDING_STEP // 2
        bars = seed_hits.groupBy("query_id").agg(
            F.max(F.when(rank == wanted, tying)).alias("floor"),
            F.max(F.when(rank == F.ceil(wanted * self.spec.recall), tying)).alias(
                "bar"
            ),
            F.max(
                F.when((rank == wanted) & F.lit(self.spec.recall == 1), F.col("doc"))
            ).alias("bar_doc"),
        )
        filled = self.plans.join(
            bars.filter(F.col("floor").isNotNull()), "query_id", "left"
        )
        return filled.fillna({"floor": _NO_THRESHOLD, "bar": _NO_THRESHOLD})

    def challengers(self, plans: DataFrame) -> DataFrame:
        """Steps 2 to 4: the pairs that may beat their query's bar.

        Step 3 can ignore the steps before a probed one: a document that holds one of them is also found
        through that, with a higher bound. So a pair's rows that pass are its first ones, and step 4 misses none.
        """
        bar = F.col("bar") * (1 - _FLOAT_TOLERANCE)
        unjoined = F.when(F.col("is_long"), bar * SKIPPED_TERMS_RATIO).otherwise(bar)
        plans = plans.withColumn(
            "probed",
            F.size(F.filter("steps", lambda step: step["ceiling"] >= unjoined)),
        )
        handicap = F.when(F.col("doc") < F.col("bar_doc"), 0).otherwise(
            TOTAL_ROUNDING_STEP
        )
        lacking = bar + handicap - self.later_points - F.col("untested")
        return (
            self.probe(plans, FILTERED_PAIRS_PER_TASK)
            .filter(F.col("is_long") | (self.own_points >= lacking))
            .groupBy("query_id", "doc")
            .agg((F.sum(self.own_points) >= F.max(lacking)).alias("survives"))
            .filter("survives")
            .drop("survives")
        )


def pruned_search(
    asked: Lookups, postings: DataFrame, index: SearchIndex, spec: SearchSpec
) -> DataFrame:
    """Rank the documents of ``index`` for the ``asked`` query terms, through its ``postings``."""
    lookups = asked.rows
    most_hits = asked.most_hits
    document_tasks = None
    long_documents = any(
        index.totals.mean_lengths.get(name, 0) > bloom.CAPACITY for name in spec.weights
    )
    listed_once = spec.category_filter != CategoryFilter.FREE_TEXT
    if long_documents and listed_once and fits_broadcast(_STEP_GROWTH * asked.bytes):
        postings = materialize(
            postings.join(F.broadcast(lookups), ["term", "category"], "left_semi"),
            "postings",
        )
        document_tasks = get_task_count(
            lookups.sparkSession, asked.reach / SUMMED_POSTINGS_PER_TASK
        )
    usual_scoring = replace(spec.scoring, exact_lengths=False) == Bm25()
    postings = postings.withColumns(
        {
            **{
                name: _null_to_zero(name)
                for name in ("tf", "token_count", *BLOOM_FILTER_COLUMNS)
            },
            "peak": (
                _null_to_zero("peak") if usual_scoring else F.lit(spec.scoring.k1 + 1)
            ),
            "draw": F.pmod(F.hash("doc"), F.lit(2**30)) / 2**30,
        }
    )
    lists, admitted = run_concurrently(
        lookups.sparkSession,
        lambda: materialize(
            _compute_posting_list_stats(lookups, postings, spec.scoring), "lists"
        ),
        lambda: materialize(lookups.select("scope", "category").distinct(), "admitted"),
    )
    plans = materialize(_build_query_plans(lookups, lists, spec.min_fields), "plans")
    search = _PrunedSearch(
        index, postings, lists, plans, admitted, spec, most_hits, document_tasks
    )

    seeds = _materialize_pairs(search.seeds())
    seed_scores = search.score(seeds, plans.withColumn("floor", F.lit(_NO_THRESHOLD)))
    seed_hits = materialize(
        best_pairs(seed_scores, spec.min_fields, most_hits), "seeds"
    )
    barred = materialize(search.with_bars(seed_hits), "bars")
    # A seed that lost to other seeds cannot be a hit, and one that won keeps its score.
    challengers = _materialize_pairs(
        search.challengers(barred).join(seeds, ["query_id", "doc"], "left_anti")
    )
    return best_pairs(
        search.score(challengers, barred).union(seed_hits.drop("hit_rank")),
        spec.min_fields,
        most_hits,
    )
