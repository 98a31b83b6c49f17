"""Interleave sources at target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source's documents are shuffled and split into blocks, and the mix is a sequence of slots holding one block
each. With weight w, block k (zero-based) is released at slot floor(k / w) and due before slot ceil((k + 1) / w).
Each slot takes the released block with the earliest deadline. No deadline is missed, so at every point in
the mix each source is less than one block away from its target share.

Weights are integer slot counts per period, after which the schedule repeats. Only one period is scheduled, in
independent frames, and each block looks up its slot by joining to that schedule. Everything uses built-in
DataFrame functions.

Each source has its own scheduling queue, or ``lane``. The exception is a quota table, which may list any number of
sources: there, n small sources with equal quotas share a lane of n times their weight and take its blocks
round-robin. The lane's blocks kn to kn + n - 1 all fall within the window of each member's block k, so the bound
holds for every member.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import bind_once
from tillhouse.operators.frames import literal_array, scalar_aggregate
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

BLOCK_SIZE = 4
MIN_SHARE = Fraction(1, 4096)

_RATIO_PRECISION = 10**12
_MAX_PERIOD = 10**17
_FRAME_SLOTS = 512
_MAX_DEDICATED_LANES = 256
_LANE_TYPE = "struct<group:bigint,seats:bigint,lane:int>"
_BUCKETS_PER_TASK = 4
_RESULT_COLUMNS = (
    "target_weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)


def compute_capped_weights(
    documents: DataFrame,
    cap: float = 1.0,
    block_size: int = BLOCK_SIZE,
    source_column: str = "source",
) -> tuple[DataFrame, int]:
    """Compute weights that keep all of a source's blocks, up to ``cap`` times the mean block count per source.

    Returns ``weights`` and ``others`` for :func:`mix_sources`: a table of every ``source`` with its block ``quota``,
    and 0, since every source is listed. The table is never collected to the driver, however many sources there are.
    """
    block_count = F.ceil(F.count("*") / block_size).alias("blocks")
    source_sizes = materialize(
        documents.groupBy(F.col(source_column).alias("source")).agg(block_count)
    )
    max_blocks = scalar_aggregate(
        source_sizes, F.ceil(F.try_divide(cap * F.sum("blocks"), F.count("*")))
    )
    return (
        source_sizes.select("source", F.least("blocks", max_blocks).alias("quota")),
        0,
    )


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to the smallest integers with the same ratio.

    A weight below ``MIN_SHARE`` of the total is raised to approximately that share. Integer weights of up to twelve
    digits keep their ratio exactly, and other weights keep it to twelve decimal places.
    """
    if not weights:
        return []
    ratios = [
        (Fraction(weight) / Fraction(max(weights))).limit_denominator(_RATIO_PRECISION)
        for weight in weights
    ]
    min_ratio = Fraction(1, math.ceil(1 / (MIN_SHARE * sum(ratios))))
    clamped = [max(ratio, min_ratio) for ratio in ratios]
    total = sum(clamped)
    period = min(
        math.lcm(*((ratio / total).denominator for ratio in clamped)), _MAX_PERIOD
    )
    return [math.floor(ratio / total * period) for ratio in clamped]


def _slot_count(
    block_counts: Sequence[int], weights: Sequence[float], int_weights: Sequence[int]
) -> int:
    """Return the earliest deadline of any source's last block, ignoring sources raised to ``MIN_SHARE``."""
    unclamped_lanes = [
        lane
        for lane, weight in enumerate(weights)
        if weight >= MIN_SHARE * sum(weights)
    ]
    return min(
        (
            -(-block_counts[lane] * sum(int_weights) // int_weights[lane])
            for lane in unclamped_lanes
        ),
        default=0,
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _decimal_multiply(left: Column, right: Column | int) -> Column:
    """Multiply as decimals, since a slot times a period can overflow 64 bits."""
    return left.cast("decimal(18,0)") * F.lit(right).cast("decimal(18,0)")


def _release_slot(block: Column, weight: Column, period: int) -> Column:
    return _integer_divide(_decimal_multiply(block, period), weight)


def _deadline_slot(block: Column, weight: Column, period: int) -> Column:
    return _integer_divide(_decimal_multiply(block + 1, period) + weight - 1, weight)


def _build_edf_schedule(
    spark: SparkSession, int_weights: Sequence[int], num_slots: int
) -> DataFrame:
    """Build the earliest-deadline-first schedule: the ``lane`` and ``turn`` at each ``offset`` below ``num_slots``.

    Ties go to the lowest lane. Each frame begins with a warm-up as long as the longest window. Blocks pending at
    the start of the warm-up are all due before the frame, so only their count matters, and that follows from the
    weights. The frames therefore combine into exactly the schedule that a single pass would produce.
    """
    period = sum(int_weights)
    lane_weights = literal_array(int_weights, "bigint")
    warmup_slots = -(-period // min(int_weights, default=1))
    frame_size = max(warmup_slots, _FRAME_SLOTS)

    def count_scheduled_before(slot: Column) -> Column:
        """Count each lane's blocks released before ``slot``, subtracting all pending blocks from the first lane."""

        def subtract_pending(released: Column) -> Column:
            pending = F.aggregate(released, -slot, lambda acc, count: acc + count)
            return F.transform(
                released,
                lambda count, lane: F.when(lane == 0, count - pending).otherwise(count),
            )

        released = F.transform(
            lane_weights,
            lambda weight: _integer_divide(
                _decimal_multiply(slot, weight) + period - 1, period
            ),
        )
        return bind_once(released, subtract_pending)

    def fill_slot(state: Column, slot: Column) -> Column:
        def build_candidate(block: Column, lane: Column) -> Column:
            deadline = _deadline_slot(block, lane_weights[lane], period)
            is_released = _release_slot(block, lane_weights[lane], period) <= slot
            return F.when(
                is_released,
                F.struct(
                    deadline.alias("due"), lane.alias("lane"), block.alias("turn")
                ),
            )

        def update_state(chosen: Column) -> Column:
            scheduled = F.transform(
                state["given"],
                lambda count, lane: count + (lane == chosen["lane"]).cast("int"),
            )
            return F.struct(
                scheduled.alias("given"),
                F.array_append(state["slots"], chosen).alias("slots"),
            )

        return bind_once(
            F.array_min(F.transform(state["given"], build_candidate)), update_state
        )

    empty_slots = literal_array([], "struct<due:bigint,lane:int,turn:bigint>")
    initial_state = F.struct(
        count_scheduled_before(F.col("begin")).alias("given"),
        empty_slots.alias("slots"),
    )
    slots = F.aggregate(
        F.sequence("begin", F.least(F.col("id") + frame_size, F.lit(num_slots)) - 1),
        initial_state,
        fill_slot,
    )["slots"]
    frames = spark.range(
        0,
        num_slots,
        frame_size,
        min(num_slots // frame_size + 1, get_shuffle_partitions(spark)),
    )
    frames = frames.withColumn(
        "begin", F.greatest(F.col("id") - warmup_slots, F.lit(0))
    )
    exploded = frames.select("*", F.posexplode_outer(slots).alias("step", "chosen"))
    offset = F.col("begin") + F.col("step")
    return exploded.filter(offset >= F.col("id")).select(
        "chosen.lane", "chosen.turn", offset.alias("offset")
    )


def _schedule_blocks(
    blocks: DataFrame, int_weights: Sequence[int], max_slots: int
) -> DataFrame:
    """Add the target weight, release, deadline and slot of each ``block``.

    ``seats`` is the number of sources sharing a ``lane``, and ``seat`` is the source's round-robin index among them.
    Only the first ``max_slots`` slots of a period are scheduled.
    """
    period = sum(int_weights)
    lane_weight = F.get(literal_array(int_weights, "bigint"), F.col("lane"))
    round_start = F.col("block") * F.col("seats")
    lane_block = round_start + F.col("seat")
    schedule = materialize(
        _build_edf_schedule(blocks.sparkSession, int_weights, min(period, max_slots))
    )
    # Documents without a lane never match, so use their hash (`draw`) as the join key to avoid skew.
    scheduled = blocks.withColumn(
        "turn", F.coalesce(lane_block % lane_weight, "draw")
    ).join(schedule, ["lane", "turn"], "left")
    return scheduled.withColumns(
        {
            "target_weight": F.try_divide(lane_weight / F.col("seats"), F.lit(period)),
            "release": _release_slot(round_start, lane_weight, period),
            "deadline": _deadline_slot(
                round_start + F.col("seats") - 1, lane_weight, period
            ),
            "slot": _integer_divide(lane_block, lane_weight) * period + F.col("offset"),
        }
    )


def _assign_blocks(rows: DataFrame, totals: DataFrame, block_size: int) -> DataFrame:
    """Add each row's ``start`` offset within its ``entry``, its bucket's columns from ``totals``, and its ``block``."""
    bucket_offset = F.sum("total").over(
        Window.partitionBy("entry").orderBy("bucket")
    ) - F.col("total")
    bucket_window = (
        Window.partitionBy("entry", "bucket")
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_with_offsets = totals.withColumn("earlier", bucket_offset).hint(
        "shuffle_hash"
    )
    start = F.col("earlier") + F.sum("size").over(bucket_window) - F.col("size")
    block = F.when(
        F.col("lane").isNotNull(), _integer_divide(F.col("start"), block_size)
    )
    return (
        rows.join(totals_with_offsets, ["entry", "bucket"])
        .withColumn("start", start)
        .withColumn("block", block)
    )


def _mix_by_weights(
    rows: DataFrame, totals: DataFrame, wanted: Sequence[float], block_size: int
) -> DataFrame:
    """Schedule rows whose ``entry`` indexes into ``wanted``, selecting them until the first source is exhausted."""
    entry_sizes = dict(totals.groupBy("entry").agg(F.sum("total")).collect())
    entries = [entry for entry in sorted(entry_sizes) if wanted[entry] > 0]
    int_weights = to_integer_weights([wanted[entry] for entry in entries])
    block_counts = [-(-entry_sizes[entry] // block_size) for entry in entries]
    end_slot = _slot_count(
        block_counts, [wanted[entry] for entry in entries], int_weights
    )
    last_deadline = max(
        (
            -(-count * sum(int_weights) // weight)
            for count, weight in zip(block_counts, int_weights)
        ),
        default=0,
    )

    lanes = literal_array(
        [
            entries.index(entry) if entry in entries else None
            for entry in range(len(wanted))
        ],
        "int",
    )
    totals_with_lanes = totals.withColumns(
        {"lane": lanes[F.col("entry")], "seat": F.lit(0), "seats": F.lit(1)}
    )
    scheduled = _schedule_blocks(
        _assign_blocks(rows, totals_with_lanes, block_size), int_weights, last_deadline
    )
    return scheduled.withColumn("selected", F.col("slot") < end_slot)


def _mix_by_quotas(
    rows: DataFrame, totals: DataFrame, quotas: DataFrame, block_size: int
) -> DataFrame:
    """Schedule rows whose ``entry`` holds their source, selecting each source's blocks up to its quota.

    One row per lane is collected to the driver. A mix of n blocks has fewer than sqrt(2n) distinct quotas.
    """
    quota = F.col("quota").cast("bigint")
    positive_quotas = quotas.filter(quota > 0).select(
        F.struct("source").alias("entry"), quota.alias("quota")
    )
    active_quotas = materialize(positive_quotas.join(totals, "entry", "left_semi"))
    has_dedicated_lane = _MAX_DEDICATED_LANES * quota >= scalar_aggregate(
        active_quotas, F.sum("quota")
    )
    source_hash = F.shiftrightunsigned(F.xxhash64("entry"), 1)
    grouped = active_quotas.withColumns(
        {
            "group": F.when(has_dedicated_lane, source_hash).otherwise(-quota),
            "row": F.shiftright(source_hash, 55),
        }
    )
    grouped = materialize(grouped)
    size_aggregates = F.count("*").alias("seats"), F.sum("quota").alias("blocks")
    groups = (
        grouped.groupBy("group")
        .agg(F.min("entry.source").alias("name"), *size_aggregates)
        .collect()
    )
    groups.sort(
        key=lambda group: (group["group"] < 0, str(group["name"]), group["group"])
    )

    min_blocks = math.ceil(MIN_SHARE * sum(group["blocks"] for group in groups))
    clamped = [max(group["blocks"], min_blocks) for group in groups]
    divisor = math.gcd(*clamped)
    int_weights = [count // divisor for count in clamped]
    lanes = [
        {"group": group["group"], "seats": group["seats"], "lane": lane}
        for lane, group in enumerate(groups)
    ]
    lanes = rows.sparkSession.range(1).select(
        F.inline(literal_array(lanes, _LANE_TYPE))
    )

    # Bucket a lane's sources by hash (`row`) so that no window partition holds them all.
    bucket_offset = F.sum("count").over(
        Window.partitionBy("group").orderBy("row")
    ) - F.col("count")
    offsets = grouped.groupBy("group", "row").count().withColumn("first", bucket_offset)
    member_index = (
        F.col("first")
        + F.row_number().over(Window.partitionBy("group", "row").orderBy("entry"))
        - 1
    )
    members = (
        grouped.join(offsets, ["group", "row"])
        .withColumn("seat", member_index)
        .join(F.broadcast(lanes), "group")
    )
    members = members.select("entry", "quota", "lane", "seats", "seat")
    scheduled = _schedule_blocks(
        _assign_blocks(rows, totals.join(members, "entry", "left"), block_size),
        int_weights,
        sum(int_weights),
    )
    return scheduled.withColumn("selected", F.col("block") < quota)


def mix_sources(
    documents: DataFrame,
    weights: Mapping[Hashable, float] | DataFrame,
    others: float = 0,
    block_size: int = BLOCK_SIZE,
    size_column: str | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Assign each document a ``position``; sorting the ``selected`` documents by it gives the mix.

    Also adds ``target_weight`` and the document's ``block`` with its ``release``, ``deadline`` and ``slot``. The
    mix ends when the first source is exhausted. Later documents still get positions but aren't selected.

    ``weights`` may also be a table with one row per ``source`` and its block ``quota``, as returned by
    :func:`compute_capped_weights`. Each source's blocks are then selected up to its quota, and ``others`` must be 0.

    A block holds ``block_size`` documents, and a source's last block may be partial. With a ``size_column``, such
    as a token count, blocks and weights are measured in that unit, and a document belongs to the block in which
    it starts; a size that is null or below 1 counts as 1.

    The one-block bound holds for the weights as given, regardless of the mix's length. Only a weight below
    ``MIN_SHARE`` of the total is adjusted: it is raised, and ``target_weight`` reports the effective share.

    Null is treated as a regular source. All sources missing from ``weights`` share the weight ``others``.
    A source without documents is excluded from the ratio. Documents with weight 0 get nulls and aren't selected.
    Deadline ties are broken by source name, with shared lanes last. Rows with a duplicate or null id are adjacent
    within their source. Texts are not read, existing columns with an output column's name are replaced, and empty
    input gives empty output.
    """
    if isinstance(weights, DataFrame):
        if others or block_size < 1:
            raise ValueError(
                "with a table of quotas, give no weight for others, and a positive block size"
            )
        entry = F.struct(F.col(source_column).alias("source"))
        mix_fn = partial(_mix_by_quotas, quotas=weights)
    else:
        sources = sorted(weights, key=str)
        target_weights = [*(weights[source] for source in sources), others]
        if len(sources) >= 1 / MIN_SHARE or min(target_weights) < 0 or block_size < 1:
            raise ValueError(
                f"give fewer than {1 / MIN_SHARE} weights, none negative, and a positive block size"
            )
        source_names = literal_array(
            [[source] for source in sources],
            f"array<{dict(documents.dtypes)[source_column]}>",
        )
        source_position = F.array_position(source_names, F.array(source_column))
        entry = F.pmod(source_position - 1, F.lit(len(target_weights))).cast("int")
        mix_fn = partial(_mix_by_weights, wanted=target_weights)
    id_hash = F.xxhash64(id_column, F.lit(seed))
    rows = documents.select(
        F.struct(
            *(
                documents[f"`{name}`"]
                for name in documents.drop(*_RESULT_COLUMNS).columns
            )
        ).alias("document"),
        entry.alias("entry"),
        id_hash.alias("draw"),
        F.greatest(F.col(size_column) if size_column else F.lit(1), F.lit(1))
        .cast("bigint")
        .alias("size"),
    )

    # Each source is ordered by hash (`draw`). Bucket by hash range so that no window partition holds a whole source.
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(documents.sparkSession)
    rows = rows.withColumn(
        "bucket", F.shiftright(F.shiftright("draw", 32) * num_buckets, 32)
    )
    totals = materialize(
        rows.groupBy("entry", "bucket").agg(F.sum("size").alias("total"))
    )
    position = F.col("slot") * block_size + F.col("start") % block_size
    selected = F.coalesce("selected", F.lit(False))
    scheduled = mix_fn(rows, totals, block_size=block_size).withColumns(
        {"position": position, "selected": selected}
    )
    return scheduled.select("document.*", *_RESULT_COLUMNS)
