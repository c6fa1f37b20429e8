"""Evaluate search settings against match verdicts."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmatch.functions.bm25 import POINTS_PER_SCORE, Bm25, to_points
from shelfmatch.operators.index import SearchIndex
from shelfmatch.operators.scoring import shared_terms, term_score
from shelfmatch.operators.search import search
from shelfmatch.operators.sequences import add_running_total
from shelfmatch.operators.spec import DESCRIPTION_WEIGHTS, SearchSpec
from shelfmatch.sources.scratch import materialize

CUTOFFS = (1, 10, 20)

BM25_GRID = tuple(Bm25(k1, b) for k1 in (0.6, 1.2, 2.0) for b in (0.25, 0.75, 1.0))

# Two scores that differ by no more than this count as tied.
TIE_MARGIN = 1e-7


def compute_ranking_metrics(
    hits: DataFrame, verdicts: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute precision, recall and mean reciprocal rank at each cutoff ``k``, over items with an accepted offer.

    Unjudged hits count as neither correct nor incorrect.
    """
    is_match = F.col("is_match")
    rank = F.col("hit_rank")
    item_stats = (
        verdicts.join(hits, ["query_id", "id_product"], "left")
        .groupBy("query_id")
        .agg(
            F.count_if(is_match).alias("accepted"),
            F.min(F.when(is_match, rank)).alias("first"),
            *(F.count_if(rank <= k).alias(f"judged_{k}") for k in cutoffs),
            *(
                F.count_if(is_match & (rank <= k)).alias(f"accepted_{k}")
                for k in cutoffs
            ),
        )
        .filter(F.col("accepted") > 0)
    )

    def metrics_at_k(k: int) -> Column:
        judged_hits, accepted_hits = (
            F.coalesce(F.sum(f"{name}_{k}"), F.lit(0))
            for name in ("judged", "accepted")
        )
        return F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("skus"),
            judged_hits.alias("judged_hits"),
            accepted_hits.alias("accepted_hits"),
            F.try_divide(accepted_hits, judged_hits).alias("judged_precision"),
            F.try_divide(accepted_hits, F.sum("accepted")).alias("recall"),
            F.avg(F.when(F.col("first") <= k, 1 / F.col("first")).otherwise(0.0)).alias(
                "mrr"
            ),
        )

    return item_stats.agg(
        F.array(*map(metrics_at_k, cutoffs)).alias("measures")
    ).select(F.inline("measures"))


def evaluate_searches(
    catalog: DataFrame,
    index: SearchIndex,
    verdicts: DataFrame,
    searches: Mapping[str, SearchSpec],
    cutoffs: Sequence[int] = CUTOFFS,
) -> DataFrame:
    """Run ``compute_ranking_metrics`` for each named search, with its name in a leading ``profile`` column.

    Only items with an accepted offer are searched, since the others do not affect the metrics.
    """
    items = materialize(
        catalog.join(verdicts.filter("is_match"), "query_id", "left_semi"), "items"
    )

    def evaluate_profile(name: str) -> DataFrame:
        hits = search(items, index, replace(searches[name], k=max(cutoffs)))
        return compute_ranking_metrics(hits, verdicts, cutoffs).select(
            F.lit(name).alias("profile"), "*"
        )

    return reduce(DataFrame.unionByName, map(evaluate_profile, searches))


def count_comparisons(scores: DataFrame, margin: int) -> DataFrame:
    """Compare accepted and rejected offers by ``points`` within each ``setting`` and ``query_id``.

    Returns ``comparisons``, ``wins`` and ``ties`` per group. A sweep line avoids the pairwise join: a running
    count of rejected offers, ordered by score, is probed just below and just above each accepted offer.
    """

    def build_event(pos: Column, kind: str) -> Column:
        return F.struct(pos.alias("place"), F.lit(kind).alias("kind"))

    # Doubling the points puts probes at odd positions, where they never coincide with a rejected offer.
    pos = 2 * F.col("points")
    probes = F.array(
        build_event(pos - 2 * margin - 1, "below"),
        build_event(pos + 2 * margin + 1, "above"),
    )
    keys = ["setting", "query_id"]
    events = (
        scores.groupBy(*keys, "points", "is_match")
        .count()
        .select(
            *keys,
            "count",
            F.inline(
                F.when(F.col("is_match"), probes).otherwise(
                    F.array(build_event(pos, "rejected"))
                )
            ),
        )
    )

    def offer_count(kind: str) -> Column:
        return F.when(F.col("kind") == kind, F.col("count")).otherwise(0)

    cumulative = add_running_total(
        materialize(events, "events"),
        keys,
        ["place"],
        offer_count("rejected"),
        "passed",
    )
    return cumulative.groupBy(*keys).agg(
        (F.sum(offer_count("below")) * F.sum(offer_count("rejected"))).alias(
            "comparisons"
        ),
        F.sum(offer_count("below") * F.col("passed")).alias("wins"),
        F.sum((offer_count("above") - offer_count("below")) * F.col("passed")).alias(
            "ties"
        ),
    )


def tune_bm25(
    catalog: DataFrame,
    index: SearchIndex,
    verdicts: DataFrame,
    grid: Sequence[Bm25] = BM25_GRID,
) -> DataFrame:
    """Grid search BM25 by how often an accepted offer's description outscores a rejected one's for the same item.

    ``best`` marks the highest ``concordance``; ties go to the setting that comes first in ``grid``.
    """
    pair_keys = ["query_id", "id_product"]
    totals = (F.sum(to_points(term_score(bm25), F.col("repeats"))) for bm25 in grid)
    terms = shared_terms(
        verdicts.select(*pair_keys), catalog, index, DESCRIPTION_WEIGHTS
    )
    scored = verdicts.join(
        terms.groupBy(*pair_keys).agg(F.array(*totals).alias("totals")),
        pair_keys,
        "left",
    )
    points_by_setting = F.posexplode(
        F.coalesce("totals", F.array_repeat(F.lit(0).cast("long"), len(grid)))
    )
    scores = scored.select(
        "query_id", "is_match", points_by_setting.alias("setting", "points")
    )
    counts = count_comparisons(scores, round(TIE_MARGIN * POINTS_PER_SCORE))

    def summarize_setting(setting_idx: int) -> Column:
        comparisons, wins, ties = (
            F.coalesce(
                F.sum(F.when(F.col("setting") == setting_idx, F.col(name))), F.lit(0)
            )
            for name in ("comparisons", "wins", "ties")
        )
        return F.struct(
            F.lit(float(grid[setting_idx].k1)).alias("k1"),
            F.lit(float(grid[setting_idx].b)).alias("b"),
            comparisons.alias("comparisons"),
            wins.alias("wins"),
            ties.alias("ties"),
            F.try_divide(wins + ties / 2, comparisons).alias("concordance"),
        )

    summaries = counts.agg(
        F.array(*map(summarize_setting, range(len(grid)))).alias("settings")
    )
    objective_values = F.transform(
        "settings", lambda setting: 2 * setting["wins"] + setting["ties"]
    )
    best_position = F.array_position(
        objective_values, F.array_max(objective_values)
    ).alias("winner")
    exploded = summaries.select(
        best_position, F.posexplode("settings").alias("at", "setting")
    )
    return exploded.select(
        "setting.*", (F.col("at") + 1 == F.col("winner")).alias("best")
    )


def evaluate_groups(groups: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one row with the pairwise precision and recall of the offers' ``group_id``, without enumerating pairs.

    A pair is two offers reviewed for the same item, at least one of them accepted. ``true_couples`` counts pairs
    where both are accepted, and ``joined_couples`` counts pairs that share a group. ``precision`` and ``recall``
    are null when their denominator is zero.
    """

    def count_pairs(n: Column) -> Column:
        return F.shiftright(n * (n - 1), 1)

    accepted = F.col("accepted")
    rejected = F.col("rejected")
    grouped = verdicts.join(groups, "id_product").groupBy("sku", "group_id")
    counts = grouped.agg(
        F.count_if("is_match").alias("accepted"),
        F.count_if(~F.col("is_match")).alias("rejected"),
    )
    item_counts = counts.groupBy("sku").agg(
        count_pairs(F.sum(accepted)).alias("true_couples"),
        F.sum(count_pairs(accepted) + accepted * rejected).alias("joined_couples"),
        F.sum(count_pairs(accepted)).alias("right"),
    )
    return item_counts.agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("true_couples", "joined_couples")
        ),
        F.try_divide(F.sum("right"), F.sum("joined_couples")).alias("precision"),
        F.try_divide(F.sum("right"), F.sum("true_couples")).alias("recall"),
    )
