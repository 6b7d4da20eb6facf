"""Row numbers within groups that stay exact when one group is huge.

A plain ``row_number()`` over a group sorts the whole group in one task, so
one large file (or one class of a split) would land on a single executor.
Here the ordering key is cut into blocks; each (group, block) is numbered
on its own, and a block's offset is the number of the group's rows in earlier
blocks (a running sum over the small table of block counts). The result is
the same numbering, with no task sorting more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize

# Line numbers per block when numbering lines of a file.
LINE_BLOCK = 1 << 20
# Bits of a 64-bit hash dropped to form its block (2^24 blocks over the range).
HASH_BLOCK_BITS = 40


def line_block(line_no: Column) -> Column:
    return F.floor(line_no / F.lit(LINE_BLOCK))


def hash_block(h: Column) -> Column:
    return F.shiftright(h, HASH_BLOCK_BITS)


def block_row_numbers(df: DataFrame, group: list[str], order: list[Column], block: Column,
                      name: str = "rn") -> DataFrame:
    """``df`` with ``name`` = 1-based position within ``group`` by ``order``.

    ``block`` must be non-decreasing in ``order`` (a coarse prefix of it),
    and ``order`` must break all ties within a group.
    """
    blocked = df.withColumn("__block", block)
    counts = blocked.groupBy(*group, "__block").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "__block",
                            F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy(*group, "__block").orderBy(*order)
    return (blocked.join(offsets, [*group, "__block"])
            .withColumn(name, F.row_number().over(within) + F.col("__offset"))
            .drop("__block", "__offset"))


def number_sorted(df: DataFrame, by: str, name: str = "idx") -> DataFrame:
    """``df`` with ``name`` = 0-based position in the order of ``by``, which must be unique.

    The rows are sorted by range over all tasks and stored. A position is the
    row's place in its partition plus the rows of the partitions before it.
    """
    # The id of a row holds its partition above 33 bits for its place.
    placed = materialize(df.orderBy(by).withColumn("__id", F.monotonically_increasing_id())).withColumn(
        "__part", F.shiftright("__id", 33))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
               .select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")))
    place = F.col("__id") - F.shiftleft("__part", 33) + F.col("__offset")
    return placed.join(F.broadcast(offsets), "__part").withColumn(name, place.cast("int")).drop("__id", "__part", "__offset")
