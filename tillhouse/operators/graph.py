"""Iterative graph algorithms on undirected edge lists with the columns ``a`` and ``b``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizes import estimate_task_count
from tillhouse.operators.skew import skew_join, with_group_aggregates
from tillhouse.session import copy_session
from tillhouse.sources.scratch import Scratch, materialize

_EDGES_PER_PARTITION = 100_000
_CHECKPOINT_INTERVAL = 5


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Return each edge in both directions as ``node`` and ``neighbour``, keeping its other columns."""
    other_columns = [column for column in edges_df.columns if column not in ("a", "b")]
    return edges_df.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour"), *other_columns
    )


def _large_star(links_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = links_df.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return skew_join(links_df, min_neighbours_df, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_df = with_group_aggregates(links_df, "high", {"lowest": F.min("low")})
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_min_df.select(
        node.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(links_df: DataFrame) -> bool:
    endpoints_df = links_df.select(
        F.stack(F.lit(2), "high", F.lit(True), "low", F.lit(False)).alias(
            "node", "hangs"
        )
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        (F.bool_or("hangs") & (F.count("*") > 1)).alias("inner")
    )
    return nodes_df.filter("inner").isEmpty()


def find_min_reachable_nodes(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``node`` that can reach a smaller node, with the smallest reachable node as its ``component``.

    Alternates large-star and small-star steps (Kiveris et al., 2014), so a chain of any length needs
    only a logarithmic number of iterations in practice. No step collects a node's adjacency list.
    """
    links_df = edges_df.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    links_df = scratch.materialize(
        links_df.filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(links_df):
        links_df = scratch.materialize(_small_star(_large_star(links_df)))
    return links_df.toDF("node", "component")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` (the smallest node ID in it) and the component ``size``."""
    with Scratch(edges_df.sparkSession) as scratch:
        members_df = find_min_reachable_nodes(edges_df, scratch)
        sizes_df = members_df.groupBy("component").agg((F.count("*") + 1).alias("size"))
        roots_df = sizes_df.withColumn("node", F.col("component"))
        return materialize(
            skew_join(members_df, sizes_df, "component").unionByName(roots_df)
        ).select("node", "component", "size")


def _build_transitions(directed_edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Return each directed edge with its transition probability (``share``) and its source node's salt (``slice``)."""
    targets_df = nodes_df.select(
        F.col("node").alias("neighbour"), F.col("slices").alias("neighbour_slices")
    )
    return skew_join(
        skew_join(directed_edges_df, nodes_df, "node"), targets_df, "neighbour"
    ).select(
        "node",
        F.pmod(F.xxhash64("neighbour"), F.col("slices")).alias("slice"),
        "neighbour",
        "neighbour_slices",
        (F.col("weight") / F.col("strength")).alias("share"),
    )


def page_rank(
    edges_df: DataFrame,
    iterations: int,
    damping: float,
    edges_per_slice: int = _EDGES_PER_PARTITION,
) -> DataFrame:
    """Compute PageRank weighted by ``weight``, returning ``node``, ``neighbours`` and ``score``. Scores sum to 1.

    The edges are partitioned once, so each iteration shuffles only scores. The edges of high-degree nodes
    (hubs) are salted into slices, at the cost of a second shuffle that replicates a score to each slice.
    """
    directed_edges_df = symmetrize_edges(edges_df)
    num_partitions = estimate_task_count(edges_df)
    # Disable AQE: every iteration has the same plan and data size, so replanning gains nothing.
    conf_overrides = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.enabled": False,
    }
    with Scratch(copy_session(edges_df.sparkSession, conf_overrides)) as scratch:
        degrees_df = directed_edges_df.groupBy("node").agg(
            F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
        )
        nodes_df = scratch.materialize(
            degrees_df.withColumn(
                "slices", F.ceil(F.col("neighbours") / edges_per_slice)
            )
        )
        node_count, hub_count = nodes_df.agg(
            F.count("*"), F.count_if(F.col("slices") > 1)
        ).first()
        uniform_score = 1 / max(node_count, 1)
        join_keys = ["node", "slice"] if hub_count else ["node"]
        slice_ids = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        contribution_sum = F.sum(F.col("score") * F.col("share"))
        update_exprs = [
            F.max("neighbour_slices"),
            (1 - damping) * uniform_score + damping * contribution_sum,
        ]

        transitions_df = (
            scratch.materialize(_build_transitions(directed_edges_df, nodes_df))
            .repartition(num_partitions, *join_keys)
            .persist()
        )
        try:
            scores_df = nodes_df.select(
                "node", "slices", F.lit(uniform_score).alias("score")
            )
            for iteration in range(iterations):
                if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
                    scores_df = scratch.materialize(scores_df)
                salted_scores_df = (
                    scores_df.withColumn("slice", slice_ids) if hub_count else scores_df
                )
                grouped_contributions = transitions_df.join(
                    salted_scores_df.hint("shuffle_hash"), join_keys
                ).groupBy("neighbour")
                scores_df = grouped_contributions.agg(*update_exprs).toDF(
                    "node", "slices", "score"
                )
            ranks_df = nodes_df.join(scores_df, "node").select(
                "node", "neighbours", "score"
            )
            return Scratch(edges_df.sparkSession).materialize(ranks_df)
        finally:
            transitions_df.unpersist()
