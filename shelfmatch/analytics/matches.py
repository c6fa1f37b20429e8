"""Score explanations, summary metrics and comparisons for match results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmatch.columns import SLOTS
from shelfmatch.functions.lookup import lookup
from shelfmatch.functions.text import empty_to_null, null_to_empty
from shelfmatch.operators.index import SearchIndex
from shelfmatch.operators.labels import slot_label
from shelfmatch.operators.scoring import compute_field_scores
from shelfmatch.operators.spec import SearchSpec

PAIR_KEY_COLUMNS = ["query_id", "id_product"]


def explain_hits(
    hits: DataFrame, catalog: DataFrame, index: SearchIndex, spec: SearchSpec
) -> DataFrame:
    """Return one row per hit and matching field, with the field's ``contribution`` to the score."""
    scores = compute_field_scores(
        hits.select(*PAIR_KEY_COLUMNS), catalog, index, spec.weights, spec.scoring
    )
    weight = lookup(spec.weights, "field")
    return scores.withColumns(
        {
            "shared_terms": F.when(
                F.col("field").isin(*index.fields.text), F.col("shared_terms")
            ),
            "weight": weight,
            "contribution": weight * F.col("field_score"),
        }
    )


def coverage_by_category(catalog: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Count unmatched rows and rows with ``k`` nonzero-score hits per catalog category, with hit statistics."""
    items = catalog.select("query_id", null_to_empty("categoria").alias("categoria"))
    hits = matches.select(
        "query_id", "score", null_to_empty("categoria").alias("offer_categoria")
    )
    item_stats = (
        items.join(hits, "query_id", "left")
        .groupBy(*items.columns)
        .agg(
            F.count("score").alias("hits"),
            F.count_if(F.col("score") == 0).alias("zero_score_hits"),
            F.count_if(F.col("offer_categoria") != F.col("categoria")).alias(
                "other_category_hits"
            ),
            F.max("score").alias("best"),
        )
    )
    return item_stats.groupBy("categoria").agg(
        F.count("*").alias("catalog_rows"),
        F.count_if(F.col("hits") == 0).alias("unmatched_rows"),
        F.count_if(F.col("hits") - F.col("zero_score_hits") == k).alias("full_rows"),
        *(
            F.sum(name).alias(name)
            for name in ("hits", "zero_score_hits", "other_category_hits")
        ),
        F.avg("best").alias("mean_best_score"),
    )


def slot_agreement(
    catalog: DataFrame, matches: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute the exact-match rate between hit and item values per catalog category and slot, ignoring blanks."""
    slot_array = F.array(*map(empty_to_null, SLOTS))
    items = catalog.select("query_id", "categoria", slot_array.alias("wanted")).filter(
        F.col("categoria") != ""
    )
    pairs = matches.select("query_id", slot_array.alias("found")).join(
        items, "query_id"
    )
    slot_values = pairs.select(
        "categoria", "wanted", F.posexplode("found").alias("at", "value")
    )
    is_equal = F.col("value") == F.get("wanted", "at")
    counts = slot_values.groupBy("categoria", (F.col("at") + 1).alias("slot")).agg(
        F.count("*").alias("hits"),
        F.count(is_equal).alias("comparable"),
        F.count_if(is_equal).alias("agreeing"),
    )
    return counts.join(labels, "categoria", "left").select(
        "categoria",
        "slot",
        slot_label(F.col("slot")).alias("label"),
        "hits",
        "comparable",
        "agreeing",
        F.try_divide("agreeing", "comparable").alias("agreement"),
    )


def profile_overlap(
    catalog: DataFrame, competitor_hits: DataFrame, same_product_hits: DataFrame
) -> DataFrame:
    """Compute the Jaccard overlap of competitor and same-product hits for each catalog row with hits."""
    profiles = {"competitor": competitor_hits, "same_product": same_product_hits}
    left, right = (
        hits.select(*PAIR_KEY_COLUMNS, F.col("hit_rank").alias(name))
        for name, hits in profiles.items()
    )
    offers = left.join(right, PAIR_KEY_COLUMNS, "full").join(
        catalog.select("query_id", "sku"), "query_id"
    )
    shared_count = F.count_if(
        F.col("competitor").isNotNull() & F.col("same_product").isNotNull()
    )
    return offers.groupBy("query_id", "sku").agg(
        F.count("competitor").cast("int").alias("hits"),
        shared_count.cast("int").alias("shared_hits"),
        (shared_count / F.count("*")).alias("jaccard"),
        *(F.min_by("id_product", name).alias(f"{name}_best") for name in profiles),
    )


def rank_changes(old_run: DataFrame, new_run: DataFrame) -> DataFrame:
    """Return one row per hit in either run, with status ``entered``, ``left``, ``moved`` or ``stayed``."""

    def prefix_columns(run: DataFrame, prefix: str) -> DataFrame:
        return run.select(*PAIR_KEY_COLUMNS, "sku", "hit_rank", "score").toDF(
            *PAIR_KEY_COLUMNS, f"{prefix}_sku", f"{prefix}_rank", f"{prefix}_score"
        )

    status = (
        F.when(F.col("old_rank").isNull(), "entered")
        .when(F.col("new_rank").isNull(), "left")
        .when(F.col("old_rank") != F.col("new_rank"), "moved")
        .otherwise("stayed")
    )
    joined = prefix_columns(old_run, "old").join(
        prefix_columns(new_run, "new"), PAIR_KEY_COLUMNS, "full"
    )
    sku = F.coalesce("old_sku", "new_sku").alias("sku")
    return joined.select(
        "query_id",
        sku,
        "id_product",
        "old_rank",
        "old_score",
        "new_rank",
        "new_score",
        status.alias("status"),
    )
