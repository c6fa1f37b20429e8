"""One-to-one assignment of offers to catalog items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmatch.operators.components import connected_components
from shelfmatch.operators.ranking import first_per_key, top_k
from shelfmatch.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
    scratch_passes,
    write_table,
)

PAIR_COLUMNS = ["query_id", "id_product"]

# Once a pass leaves more than STALL_RATIO of its candidates unresolved, every later pass also scans
# the top WALKED_CANDIDATES candidates of each connected component sequentially.
STALL_RATIO = 0.75
WALKED_CANDIDATES = 2048


def _best_first_order() -> list[Column]:
    return [(-F.col("score")).alias("cost"), *map(F.col, PAIR_COLUMNS)]


def _select_mutual_best_pairs(candidates_df: DataFrame) -> DataFrame:
    """Select pairs that rank first for both item and offer, which are safe to assign in parallel (Preis, 1999)."""
    best_per_item_df, best_per_offer_df = (
        first_per_key(candidates_df, [key], *_best_first_order()).select(*PAIR_COLUMNS)
        for key in PAIR_COLUMNS
    )
    return best_per_item_df.join(best_per_offer_df, PAIR_COLUMNS, "left_semi")


def _assign_top_candidates(candidates_df: DataFrame) -> DataFrame:
    """Greedily assign each component's top candidates. Lower-ranked candidates cannot affect the result."""

    def assign_if_available(assigned: Column, pair: Column) -> Column:
        item_used, offer_used = (
            F.array_contains(assigned[key], pair[key]) for key in PAIR_COLUMNS
        )
        return F.when(item_used | offer_used, assigned).otherwise(
            F.array_append(assigned, pair)
        )

    top_df = top_k(
        candidates_df, ["component"], _best_first_order(), WALKED_CANDIDATES, "place"
    )
    sorted_pairs_df = top_df.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct(*_best_first_order()))).alias("pairs")
    )
    return sorted_pairs_df.select(
        F.inline(F.aggregate("pairs", F.slice("pairs", 1, 0), assign_if_available))
    ).select(*PAIR_COLUMNS)


def _add_component_ids(candidates_df: DataFrame) -> DataFrame:
    """Label candidates by connected component. Components never conflict, and a hash collision only merges two."""
    item_node, offer_node = (F.xxhash64(F.lit(key), key) for key in PAIR_COLUMNS)
    components_df = connected_components(
        candidates_df.select(item_node.alias("a"), offer_node.alias("b"))
    )
    return candidates_df.join(components_df, item_node == F.col("node"), "left").drop(
        "node"
    )


def assign_greedily(candidates_df: DataFrame) -> DataFrame:
    """Return the greedy matching: take candidates best first, skipping any whose item or offer is already assigned.

    Candidates are ordered by ``score`` descending, then ``query_id``, then ``id_product``. The result is
    computed in parallel passes until no candidates remain. On long dependency chains a pass would resolve
    very few pairs, so the top candidates are also scanned sequentially once progress stalls.
    """
    spark = candidates_df.sparkSession
    output_dir = create_scratch_folder(spark, "assigned")
    with scratch_passes() as next_pass:
        remaining_df, metrics = materialize_with_metrics(
            candidates_df, "candidates", pairs=F.count("*")
        )
        stalled = False
        while metrics["pairs"]:
            pass_number, previous_count = next_pass(), metrics["pairs"]
            if stalled and "component" not in remaining_df.columns:
                remaining_df = materialize(
                    _add_component_ids(remaining_df), "candidates"
                )
            assigned_df = (
                _select_mutual_best_pairs(remaining_df).union(
                    _assign_top_candidates(remaining_df)
                )
                if stalled
                else _select_mutual_best_pairs(remaining_df)
            )
            assigned_df = write_table(
                remaining_df.join(assigned_df, PAIR_COLUMNS, "left_semi"),
                f"{output_dir}/{pass_number}",
            )
            unresolved_df = remaining_df.join(
                assigned_df, "query_id", "left_anti"
            ).join(assigned_df, "id_product", "left_anti")
            remaining_df, metrics = materialize_with_metrics(
                unresolved_df, "candidates", pairs=F.count("*")
            )
            stalled = (
                "component" in remaining_df.columns
                or metrics["pairs"] > STALL_RATIO * previous_count
            )
    return spark.read.schema(candidates_df.schema).parquet(
        output_dir, recursiveFileLookup=True
    )
