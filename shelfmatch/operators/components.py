"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmatch.sources.scratch import materialize, materialize_with_metrics


def _distinct_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _find_leaders(edges: DataFrame, seed: int | None) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbors, or the lowest id without a seed."""
    priorities = {
        endpoint: F.col(endpoint) if seed is None else F.xxhash64(endpoint, F.lit(seed))
        for endpoint in "ab"
    }
    min_endpoint = F.least(
        *(
            F.struct(priority.alias("draw"), F.col(endpoint).alias("id"))
            for endpoint, priority in priorities.items()
        )
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return candidates.groupBy("node").agg(
        F.min_by("first.id", "first.draw").alias("component")
    )


def connected_components(edges: DataFrame, ordered_passes: int = 0) -> DataFrame:
    """Return ``node, component`` for every node connected to another by an edge ``(a, b)``.

    A component's id is one of its nodes. Each pass contracts every node into its leader, which
    shrinks any graph by a constant factor on average, so even a long chain takes O(log n) passes.
    The neighbors of a high-degree node are only aggregated, never collected into a list.

    In the first ``ordered_passes``, the leader is the smallest node. When the edges form stars centered on
    their smallest nodes, one such pass replaces many randomized ones.
    """
    edges = materialize(_distinct_edges(edges), "edges")
    levels = []
    for seed in count():
        leaders = materialize(
            _find_leaders(edges, None if seed < ordered_passes else seed), "leaders"
        )
        levels.append(leaders)
        for endpoint in "ab":
            edges = (
                edges.join(leaders.toDF(endpoint, "leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges, metrics = materialize_with_metrics(
            _distinct_edges(edges), "edges", edges=F.count("*")
        )
        if metrics["edges"] == 0:
            break

    components = levels.pop()
    for leaders in reversed(levels):
        resolved = leaders.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components
