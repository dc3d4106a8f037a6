"""Consecutive numbering of a sorted result without moving it into one task.

``row_number()`` over an unpartitioned window sends every row to a single
task. Here the rows are range-partitioned on the sort key, numbered inside each
range, and shifted by the row counts of the ranges before it; only one count
per partition reaches the offset computation.

Range boundaries come from a sample, so two evaluations of the same plan may
cut the rows differently. The partitioned rows are therefore stored once, with
their partition number, and both the numbering and the counts read that copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemwise.operators.joins import checkpointed

_PART = "_rank_part"
_LOCAL = "_rank_local"
_OFFSET = "_rank_offset"


def _sort_exprs(order) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def global_rank(df: DataFrame, order, name: str = "rank", ties: str = "row_number") -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order``.

    ``ties="row_number"`` numbers every row; ``ties="rank"`` gives equal sort
    keys an equal rank (1, 1, 3). Equal keys always fall into one range, so tied
    rows are numbered together.
    """
    exprs = _sort_exprs(order)
    ranged = checkpointed(df.repartitionByRange(*exprs)
                          .withColumn(_PART, F.spark_partition_id()))
    local_window = Window.partitionBy(_PART).orderBy(*exprs)
    local_fn = F.row_number() if ties == "row_number" else F.rank()
    numbered = ranged.withColumn(_LOCAL, local_fn.over(local_window))
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    return (numbered.join(F.broadcast(offsets), _PART)
            .withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL)).cast("int"))
            .drop(_PART, _LOCAL, _OFFSET))
