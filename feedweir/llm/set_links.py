"""Verify the links within candidate groups against their full shingle sets.

A group consists of a pivot document and the documents in its buckets. A small group fits in one
tile. Larger groups are pruned with three lossless rules, so bucket sizes never need to be capped:

1. Members linked to the pivot are marked `settled` and need not be compared with each other.
2. Members with too many shingles that are unique within the group can't be linked at all.
3. An unsettled member can only link to one that differs from the pivot in a similar way. A group
   can therefore be partitioned into cells, whose members share one of their rarest differences.

The remaining members are hash-partitioned into blocks. Pairs of blocks form tiles, which are
distributed across all tasks.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from feedweir.llm.lookups import LookupTable
from feedweir.llm.tiles import block_fill_ratio, meets_jaccard_threshold, links_in_tiles
from feedweir.scratch import materialize_as_parquet

# Partitioning into cells also replicates members across tiles, so it is only tried when the
# unpartitioned group would replicate each member to more than this many tiles.
SMALL_GROUP_TILES = 8

MEMBER_KEY = ["pivot", "set_key"]


def verify_candidate_links(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (doc_id, linked_id) edges with the same connectivity as all links within the groups.

    `members` has columns (pivot, doc_id) and includes a row for the pivot itself. `sets` has
    (doc_id, set_key, size, shingles), where `set_key` distinguishes sets that share an id.
    """
    groups = members.join(sets.drop("shingles"), "doc_id").groupBy("pivot")
    size = col("size")
    group_stats = groups.agg(
        F.sum(block_fill_ratio(size)).alias("load"), F.min(size).alias("least")
    )
    large_groups = LookupTable.store(
        group_stats.where("load > 1").drop("load"), "crowds"
    )
    member_sets = large_groups.join_to(members, "pivot").join(sets, "doc_id")
    small_group_tiles = member_sets.where("least IS NULL").withColumns(
        {"cell": lit(0), "tile": lit(0), "difference": col("shingles")}
    )
    if not large_groups.count:
        return links_in_tiles(small_group_tiles, threshold)

    compared = _compare_with_pivot(
        member_sets.where("least IS NOT NULL"), large_groups, sets, threshold
    )
    large_group_tiles = _assign_tiles(
        *_plan_cell_partitions(
            _prune_unlinkable_members(compared, threshold), threshold
        )
    )
    pivot_links = compared.where("settled").select(
        "doc_id", col("pivot").alias("linked_id")
    )
    tile_links = links_in_tiles(
        small_group_tiles.unionByName(large_group_tiles, allowMissingColumns=True),
        threshold,
    )
    return tile_links.unionByName(pivot_links)


def _compare_with_pivot(
    members: DataFrame, large_groups: LookupTable, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute each member's symmetric `difference` from its pivot.

    The first `extra` elements are the shingles that the member has and the pivot lacks.
    """
    sets_by_pivot = sets.selectExpr(
        "doc_id AS pivot", "shingles AS core", "size AS core_size"
    )
    pivot_sets = (
        large_groups.join_to(sets_by_pivot, "pivot", "inner")
        .drop("least")
        .dropDuplicates(["pivot"])
    )
    paired = LookupTable.store(pivot_sets, "cores", 8 * col("core_size")).join_to(
        members, "pivot", "inner"
    )
    difference = concat(
        array_except("shingles", "core"), array_except("core", "shingles")
    )
    distance = F.size("difference").cast("long")
    size = col("size")
    core_size = col("core_size")
    compared = paired.withColumn("difference", difference).withColumns(
        {
            "extra": ((distance + size - core_size) / 2).cast("int"),
            "settled": meets_jaccard_threshold(distance, size + core_size, threshold),
        }
    )
    return materialize_as_parquet(compared.drop("shingles", "core"), "compared")


def _prune_unlinkable_members(compared: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop members that cannot reach the threshold with any other member of their group."""
    shingles = compared.selectExpr(
        *MEMBER_KEY, "explode(slice(difference, 1, extra)) AS shingle"
    )
    shingle_counts = shingles.groupBy("pivot", "shingle").agg(
        count("*").alias("holders"), F.min("set_key").alias("set_key")
    )
    with_unique_counts = compared.join(
        shingle_counts.where("holders = 1").groupBy(*MEMBER_KEY).count(),
        MEMBER_KEY,
        "left",
    )
    # Upper bound on similarity: the other set contains all of this member's non-unique shingles
    # and is the smallest in the group.
    max_overlap = col("size") - zeroifnull("count")
    size_sum = col("size") + greatest(max_overlap, "least")
    may_link = meets_jaccard_threshold(size_sum - 2 * max_overlap, size_sum, threshold)
    return materialize_as_parquet(
        with_unique_counts.where(col("settled") | may_link), "contenders"
    )


def _plan_cell_partitions(
    candidates: DataFrame, threshold: Fraction
) -> tuple[DataFrame, LookupTable]:
    """Return the members keyed by `cell`, and the block plan for the cells to compare.

    Each large group either stays a single cell or is partitioned by its rare differences,
    whichever shuffles less data.
    """
    unsplit = candidates.withColumns({"cell": xxhash64("pivot"), "sought": lit(True)})
    blocks = LookupTable.store(_plan_blocks(unsplit), "blocks")
    costly_groups = blocks.rows.where(col("cost") > SMALL_GROUP_TILES * col("load"))
    costly_groups = LookupTable.store(
        costly_groups.selectExpr("pivot", "cost AS whole_cost"), "costly"
    )
    if not costly_groups.count:
        return unsplit, blocks

    split = _partition_by_rare_differences(
        costly_groups.join_to(candidates, "pivot", "inner"), threshold
    )
    split_blocks = materialize_as_parquet(_plan_blocks(split), "blocks")
    split_costs = split_blocks.groupBy("pivot").agg(F.sum("cost").alias("cost"))
    groups_to_split = costly_groups.rows.join(split_costs, "pivot", "left").where(
        "coalesce(cost, 0) < whole_cost"
    )
    groups_to_split = LookupTable.store(groups_to_split.select("pivot"), "gaining")
    unsplit_blocks = blocks.rows.join(groups_to_split.rows, "pivot", "left_anti")
    selected_blocks = unsplit_blocks.unionByName(
        groups_to_split.join_to(split_blocks, "pivot", "inner")
    )
    return unsplit.unionByName(split.select(*unsplit.columns)), LookupTable.store(
        selected_blocks, "blocks"
    )


def _partition_by_rare_differences(
    members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Use prefix filtering to emit one row per member and `cell` in which it may have a match.

    Two members are compared in the cell of their rarest shared difference, so their overlap is
    bounded by the differences from that position on. An unsettled member probes the cells where
    this bound still allows a link. Any member is marked `sought` in the cells where the bound
    allows a link with an unsettled member.
    """
    differences = members.select(*MEMBER_KEY, explode("difference").alias("shingle"))
    differences = differences.select(
        *MEMBER_KEY, xxhash64("pivot", "shingle").alias("cell")
    )
    shared_cells = LookupTable.store(
        differences.groupBy("cell").count().where("count > 1"), "cells"
    )
    rarest_first = sort_array(collect_list(struct("count", "cell")))["cell"].alias(
        "cells"
    )
    member_cells = (
        shared_cells.join_to(differences, "cell", "inner")
        .groupBy(*MEMBER_KEY)
        .agg(rarest_first)
    )
    entries = materialize_as_parquet(
        members.join(member_cells, MEMBER_KEY), "ordered"
    ).select(
        "*", F.size("cells").alias("shared"), posexplode("cells").alias("place", "cell")
    )
    max_overlap = col("shared") - col("place")
    distance = F.size("difference").cast("long")
    size = col("size")
    core_size = col("core_size")
    is_probe = ~col("settled") & meets_jaccard_threshold(
        distance - max_overlap, size + core_size + max_overlap, threshold
    )
    is_target = ~meets_jaccard_threshold(
        2 * max_overlap - distance, core_size - size, threshold
    )
    return entries.withColumn("sought", is_target).where(is_probe | is_target)


def _plan_blocks(members: DataFrame) -> DataFrame:
    """Compute `active` and `passive` block counts and the cost for each cell with pairs to compare.

    Passive members aren't compared with each other. They are either the `settled` members or those
    not `sought`, whichever fill more blocks. `cost` is the total number of blocks across the
    cell's tiles.
    """
    fill_ratio = block_fill_ratio(F.size("difference"))
    cells = members.groupBy("pivot", "cell").agg(
        count("*").alias("members"),
        F.sum(fill_ratio * col("settled").cast("int")).alias("settled"),
        F.sum(fill_ratio * (~col("sought")).cast("int")).alias("unsought"),
        F.sum(fill_ratio * (col("sought") & ~col("settled")).cast("int")).alias(
            "others"
        ),
    )
    passive = greatest("settled", "unsought")
    active = least("settled", "unsought") + col("others")
    num_partners = greatest(ceil(active) + ceil(passive) - 1, lit(1))
    return cells.where((col("members") > 1) & (active > 0)).select(
        "pivot",
        "cell",
        (col("settled") >= col("unsought")).alias("settled_are_passive"),
        ceil(active).alias("active"),
        ceil(passive).alias("passive"),
        (active + passive).alias("load"),
        (active * num_partners + passive * ceil(active)).alias("cost"),
    )


def _assign_tiles(members: DataFrame, blocks: LookupTable) -> DataFrame:
    """Hash members into blocks and replicate them to a tile per block pair with an active block."""
    with_plan = blocks.join_to(members.drop("pivot"), "cell", "inner")
    active = col("active")
    passive = col("passive")
    is_passive = expr("if(settled_are_passive, settled, NOT sought)")
    block = when(is_passive, active + pmod("set_key", passive)).otherwise(
        pmod("set_key", active)
    )
    partner_blocks = sequence(
        lit(0), when(is_passive, active).otherwise(active + passive) - 1
    )
    # A tile compares all of its sets, so a block is self-paired only if it is the cell's only one.
    paired = with_plan.withColumn("partner", explode(partner_blocks))
    paired = paired.where((col("partner") != block) | (active + passive == 1))
    low = least(block, "partner")
    high = greatest(block, "partner")
    tile_offset = low * (active + passive) - shiftright(low * (low + 1), 1)
    return paired.withColumn("tile", tile_offset + high - low)
