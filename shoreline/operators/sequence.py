"""Previous row within a group, without putting a whole group in one task.

A window ``lag`` partitioned by the group sorts each group in a single task, so a
group holding a large share of the rows becomes one huge task. Here the rows are
range-partitioned by (group, order): Spark samples boundaries, so a large group
is cut across several consecutive tasks. Each task takes ``lag`` over its own
slice of a group; the first row of a slice then takes the last row of the same
group in the task before it (a join on (task, group) between the slices' first
and last rows, both read from the same shuffle output).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreline.session import checkpoint_root


def previous_in_order(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    values: Sequence[str],
    partitions: int,
) -> DataFrame:
    """``df`` plus ``prev_<v>`` for each ``v`` in ``values``: the row before it within ``group`` by ``order``.

    The first row of a group gets nulls. ``order`` must make rows unique within a group.
    """
    # Slices are known by where rows lie, which a second run of the shuffle may change: both uses below read one stored copy.
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(partitions, F.col(group), *[F.col(o) for o in order]).withColumn("_slice", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_slice", group).orderBy(*order)
    local = ranged.select(
        "*",
        *[F.lag(v).over(w).alias(f"prev_{v}") for v in values],
        (F.row_number().over(w) == 1).alias("_first"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
    )
    lasts = local.where("_last").select(
        (F.col("_slice") + 1).alias("_next_slice"), F.col(group).alias("_tail_group"), *[F.col(v).alias(f"_tail_{v}") for v in values]
    )
    # Null-safe on the group: rows with a null group form one group too.
    link = (F.col("_slice") == F.col("_next_slice")) & F.col(group).eqNullSafe(F.col("_tail_group"))
    joined = local.join(lasts, link, "left")
    out = joined.select(
        *df.columns,
        *[F.when(F.col("_first"), F.col(f"_tail_{v}")).otherwise(F.col(f"prev_{v}")).alias(f"prev_{v}") for v in values],
    )
    return out
