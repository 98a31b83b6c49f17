"""Compute connected components of verified near-duplicate texts from hash buckets.

Only the components are needed, so candidate pairs are never materialized. Texts are compared in size-bounded tiles,
where a task checks only the pairs that aren't connected yet and emits one link per merge. There are two passes:

1. Texts are grouped by the lowest node they share a bucket with. Each group (the ``crowd`` column) is split into
   blocks that are compared in a ring, so near-duplicates merge into one component in linear time.
2. Buckets that still span several components are compared exhaustively: every pair of blocks is checked unless
   both belong to the same component. No link within a bucket is missed, however large the bucket. This is
   quadratic in the group size, so an optional prefilter first drops texts that provably add no more links.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import expand_row_indices, slice_by_bytes
from tillhouse.operators.bloom import bloom_prefilter
from tillhouse.operators.frames import union_all
from tillhouse.operators.graph import find_min_reachable_nodes
from tillhouse.operators.skew import HotKeyDetector, with_group_aggregates
from tillhouse.sources.scratch import Scratch

# Takes texts and returns a vectorized predicate that maps two index arrays to a mask of the matching pairs.
Matcher = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]
# A prefilter on (node, component, text) rows. Must return every node that matches a node in another component.
Screen = Callable[[DataFrame], DataFrame]

BLOCK_BYTES = 1 << 20
# Without this setting, Spark runs a union of single-partition DataFrames as one task.
TASK_PER_TILE_CONF = {"spark.sql.unionOutputPartitioning": "false"}

_TEXTS_PER_BLOCK = 1024
_PAIRS_PER_STEP = 1 << 17
_LINKS_PER_TASK = 1_000_000
_TILES_PER_CORE = 16
_LINK_SCHEMA = "a bigint, b bigint"


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on the ``left`` and ``right`` pairs, returning the lowest index in each element's set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _roots_to_links(names: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch({"a": names[non_roots], "b": names[roots[non_roots]]})


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into small batches, without splitting a tile across batches."""
    buffered = []
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            rows = batch[chunk]
            tile_ids = rows["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
            if last_tile_start or (
                buffered and buffered[-1]["tile"][-1].as_py() != tile_ids[0]
            ):
                yield pa.concat_batches([*buffered, rows[:last_tile_start]])
                buffered = []
            buffered.append(rows[last_tile_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _link_tiles(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each row with later rows in its tile at increasing offsets, skipping pairs that are already connected."""
    for rows in _rebatch_by_tile(batches):
        is_match = matcher(rows["text"])
        tile_ids = rows["tile"].to_numpy()
        num_following = (
            np.searchsorted(tile_ids, tile_ids, side="right")
            - np.arange(len(tile_ids))
            - 1
        )
        component_ids, component_indices = np.unique(
            rows["component"].to_numpy(), return_inverse=True
        )
        roots, offset = np.arange(len(component_ids)), 1
        while num_active := np.count_nonzero(num_following >= offset):
            window_size = min(offset, _PAIRS_PER_STEP // num_active + 1)
            left, step = expand_row_indices(
                np.clip(num_following - offset + 1, 0, window_size)
            )
            right = left + offset + step
            labels = roots[component_indices]
            unconnected = np.flatnonzero(labels[left] != labels[right])
            matched = unconnected[is_match(left[unconnected], right[unconnected])]
            roots = union_find(roots, labels[left[matched]], labels[right[matched]])
            offset += window_size
        yield _roots_to_links(component_ids, roots)


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract links in bounded chunks, linking each node to the lowest node reachable within its chunk."""
    for first_batch in batches:
        buffered, num_links = [first_batch], len(first_batch)
        while (
            num_links < _LINKS_PER_TASK and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            num_links += len(batch)
        endpoints = np.concatenate(
            [batch[column].to_numpy() for column in ("a", "b") for batch in buffered]
        )
        node_ids, node_indices = np.unique(endpoints, return_inverse=True)
        yield _roots_to_links(
            node_ids,
            union_find(
                np.arange(len(node_ids)),
                node_indices[:num_links],
                node_indices[num_links:],
            ),
        )


def _compute_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute connected components, contracting each partition's links first to avoid most global iterations."""
    coalesced_df = links.coalesce(links.count() // _LINKS_PER_TASK + 1)
    return find_min_reachable_nodes(
        coalesced_df.mapInArrow(_contract_links, _LINK_SCHEMA), scratch
    )


def _verified_links(tiled: DataFrame, matcher: Matcher) -> DataFrame:
    texts_df = tiled.select(
        "tile", "component", F.make_valid_utf8("text").alias("text")
    )
    return (
        texts_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_link_tiles, matcher), _LINK_SCHEMA)
    )


def _assign_blocks(
    members: DataFrame, group_columns: list[str], block_bytes: int
) -> DataFrame:
    """Hash-partition each group's members into ``blocks`` of about ``block_bytes`` each."""
    weighted_df = with_group_aggregates(
        members, group_columns, {"crowd_weight": F.sum("weight")}
    )
    num_blocks = F.ceil(F.col("crowd_weight") / block_bytes)
    return weighted_df.withColumns(
        {"blocks": num_blocks, "block": F.pmod(F.xxhash64("node"), num_blocks)}
    )


def _build_star_tiles(candidates_df: DataFrame, block_bytes: int) -> DataFrame:
    """Build first-pass tiles, grouping each text under its lowest bucket neighbor, and under itself if it is a bucket's minimum."""
    group_key = F.explode(
        F.array_distinct(
            F.array_compact(F.array("lowest", F.when(F.col("leads"), F.col("node"))))
        )
    )
    blocked_df = _assign_blocks(
        candidates_df.withColumn("crowd", group_key), ["crowd"], block_bytes
    )
    ring_positions = F.array_distinct(
        F.array("block", (F.col("block") + 1) % F.col("blocks"))
    )
    exploded_df = blocked_df.withColumn("meeting", F.explode(ring_positions))
    return exploded_df.withColumns(
        {"tile": F.xxhash64("crowd", "meeting"), "component": F.col("node")}
    )


def _filter_multi_label_buckets(
    members: DataFrame, label: Column, probe: HotKeyDetector | None = None
) -> DataFrame:
    """Keep the members of buckets with more than one distinct ``label``, adding the minimum label as ``crowd``."""
    label_ranges_df = with_group_aggregates(
        members, "bucket", {"crowd": F.min(label), "highest": F.max(label)}, probe
    )
    return label_ranges_df.filter(F.col("crowd") < F.col("highest")).drop("highest")


def _build_remaining_tiles(
    members: DataFrame, block_bytes: int, scratch: Scratch
) -> DataFrame:
    """Build second-pass tiles covering every pair in a group, except pairs within a component larger than one block."""
    weighted_df = with_group_aggregates(
        members, ["crowd", "component"], {"component_weight": F.sum("weight")}
    )
    subgroups_df = weighted_df.withColumn(
        "side", F.when(F.col("component_weight") > block_bytes, F.col("component"))
    )
    blocked_df = _assign_blocks(subgroups_df, ["crowd", "side"], block_bytes)
    block_id = F.xxhash64("crowd", F.col("side").isNull(), "side", "block").alias(
        "block"
    )
    blocked_df = scratch.materialize(
        blocked_df.select("crowd", "side", block_id, "component", "node")
    )

    other_blocks_df = blocked_df.select(
        "crowd", F.col("side").alias("other_side"), F.col("block").alias("other")
    ).distinct()
    blocks_df = other_blocks_df.toDF("crowd", "side", "block")
    block_pairs_df = blocks_df.join(other_blocks_df, "crowd").filter(
        F.coalesce(F.col("side") != F.col("other_side"), F.lit(True))
    )
    tile_id = F.xxhash64(F.least("block", "other"), F.greatest("block", "other"))
    return blocked_df.join(
        block_pairs_df.select("block", tile_id.alias("tile")), "block"
    )


def find_components_in_tiles(
    tiles: Iterator[DataFrame],
    find_roots: Callable[[pa.RecordBatch], np.ndarray],
    scratch: Scratch,
) -> DataFrame:
    """Find connected components like :func:`find_components_in_buckets`, given one or more prebuilt tiles.

    A tile is a size-bounded scan with one row per ``node``, from a session configured with ``TASK_PER_TILE_CONF``.
    Each task reads its tile in place, so a text uses no extra disk space for appearing in many tiles.
    ``find_roots`` takes a tile's rows and returns the lowest row index that each is connected to.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            rows = pa.concat_batches([first_batch, *batches])
            yield _roots_to_links(rows["node"].to_numpy(), find_roots(rows))

    link_dfs = []
    for first_tile in tiles:
        tile_batch = [
            first_tile,
            *islice(
                tiles,
                _TILES_PER_CORE
                * first_tile.sparkSession.sparkContext.defaultParallelism
                - 1,
            ),
        ]
        tiles_df = union_all(tile.coalesce(1) for tile in tile_batch)
        link_dfs.append(
            scratch.materialize(tiles_df.mapInArrow(link_partition, _LINK_SCHEMA))
        )
    return _compute_components(union_all(link_dfs), scratch)


def find_components_in_buckets(
    buckets: DataFrame,
    texts: DataFrame,
    matcher: Matcher,
    scratch: Scratch,
    block_bytes: int = BLOCK_BYTES,
    known_links: DataFrame | None = None,
    screen: Screen | None = None,
) -> DataFrame:
    """Return each ``node`` that is connected to a lower node, with the lowest connected node as its ``component``.

    ``buckets`` has columns ``bucket`` and ``node``, and ``texts`` has ``node`` and ``text``. Every link is verified
    by the matcher, and any two matching nodes in the same bucket end up in the same component. Only nodes that
    share a bucket with another node are compared. ``known_links`` (``a``, ``b``) are included without verification.
    """
    collisions_df = scratch.materialize(
        _filter_multi_label_buckets(buckets, F.col("node"))
    )
    is_bucket_min = F.bool_or(F.col("crowd") == F.col("node"))
    nodes_df = scratch.materialize(
        collisions_df.groupBy("node").agg(
            F.min("crowd").alias("lowest"), is_bucket_min.alias("leads")
        )
    )
    weight = F.greatest(
        F.octet_length("text"), F.lit(block_bytes // _TEXTS_PER_BLOCK + 1)
    )
    candidates_df = scratch.materialize(
        bloom_prefilter(texts, nodes_df, ["node"])
        .join(nodes_df, "node")
        .withColumn("weight", weight)
    )

    initial_links_df = scratch.materialize(
        _verified_links(_build_star_tiles(candidates_df, block_bytes), matcher)
    )
    initial_components_df = _compute_components(initial_links_df, scratch)

    labeled_df = candidates_df.join(initial_components_df, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    bucket_members_df = collisions_df.drop("crowd").join(labeled_df, "node")
    unresolved_df = _filter_multi_label_buckets(
        bucket_members_df, F.col("component"), HotKeyDetector(collisions_df, "bucket")
    )
    members_df = scratch.materialize(
        unresolved_df.select("crowd", "component", "node", "weight").distinct()
    )
    if screen:
        prefiltered_df = screen(
            members_df.select("node", "component")
            .distinct()
            .join(candidates_df, "node")
        )
        members_df = scratch.materialize(
            members_df.join(prefiltered_df, "node", "left_semi")
        )
    tiled_df = _build_remaining_tiles(members_df, block_bytes, scratch).join(
        candidates_df, "node"
    )
    links_df = initial_components_df.toDF("a", "b").unionByName(
        scratch.materialize(_verified_links(tiled_df, matcher))
    )
    return _compute_components(
        links_df if known_links is None else links_df.unionByName(known_links), scratch
    )
