"""Partition a bucket's pairwise comparisons into bounded-size tiles, so that no task holds a whole bucket."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
)


def assign_tiles(
    members: DataFrame,
    member_hash: Column,
    in_core: Column,
    n_outer_blocks: Column,
    n_core_blocks: Column,
) -> DataFrame:
    """Assign each bucket member a ``block`` and emit one row per ``tile`` (pair of blocks) that includes it.

    Core members are already known to be in one component, such as a group of duplicates. They are partitioned
    by ``member_hash`` into ``n_core_blocks`` blocks, which are not paired with each other. The remaining members
    go into ``n_outer_blocks`` blocks, which are numbered first and paired with every other block. A block with
    nothing to pair with is paired with itself.
    """
    block = col("block")
    other_blocks = array_remove(
        sequence(
            lit(0),
            when(in_core, n_outer_blocks).otherwise(n_outer_blocks + n_core_blocks) - 1,
        ),
        block,
    )
    paired_blocks = when(size(other_blocks) > 0, other_blocks).otherwise(array(block))
    return (
        members.withColumn(
            "block",
            when(in_core, n_outer_blocks + pmod(member_hash, n_core_blocks)).otherwise(
                pmod(member_hash, n_outer_blocks)
            ),
        )
        .withColumn("tile", explode(paired_blocks))
        .withColumn("tile", array(least(block, "tile"), greatest(block, "tile")))
    )
