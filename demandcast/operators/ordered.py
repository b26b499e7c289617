"""Positions and running sums within sorted groups, without putting a group in one task.

``Window.partitionBy(group).orderBy(...)`` sends a whole group to one task. When a
group is a plant and the rows are its items, that group grows with the data. Here the
rows are range-partitioned on (group, order) instead, so a large group spreads over
many partitions; each partition numbers its rows locally and a small table of
per-partition counts (at most one row per partition and group) supplies the offsets.
The range-partitioned rows are checkpointed to the shared checkpoint folder, which
fixes the partition assignment that both passes read and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.session import work_root


def _null_safe_join(left: DataFrame, right: DataFrame, cols) -> DataFrame:
    right = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = [left[c].eqNullSafe(right[f"_r_{c}"]) for c in cols]
    return left.join(right, cond).drop(*[f"_r_{c}" for c in cols])


def positions_within_groups(
    df: DataFrame,
    group_cols,
    order_cols,
    *,
    sum_cols=(),
    partitions: int | None = None,
    position: str = "position",
) -> DataFrame:
    """Adds ``position`` (0-based rank of each row within its group under ``order_cols``)
    and, for each column in ``sum_cols``, ``<col>_before``: the sum of that column over
    the rows ranked before it in the group.

    ``order_cols`` (names or sort expressions) must order the rows of a group totally;
    rows tied on every order column get distinct but arbitrary positions.
    """
    spark = df.sparkSession
    work_root(spark)
    group_cols = list(group_cols)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    keys = [F.col(c) for c in group_cols] + orders
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = ranged.groupBy("_part", *group_cols).agg(
        F.min("_seq").alias("_first_seq"),
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(c).alias(f"_psum_{c}") for c in sum_cols],
    )
    # One row per (partition, group): a group spans a run of consecutive partitions.
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        *group_cols,
        "_first_seq",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_psum_{c}").over(earlier), F.lit(0)).alias(f"_osum_{c}") for c in sum_cols],
    )
    out = _null_safe_join(ranged, offsets, ["_part", *group_cols])
    out = out.withColumn(position, (F.col("_offset") + F.col("_seq") - F.col("_first_seq")).cast("long"))
    if sum_cols:
        local = Window.partitionBy("_part", *group_cols).orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
        for c in sum_cols:
            out = out.withColumn(
                f"{c}_before", F.col(f"_osum_{c}") + F.coalesce(F.sum(c).over(local), F.lit(0))
            )
    return out.drop("_part", "_seq", "_first_seq", "_offset", *[f"_osum_{c}" for c in sum_cols])


def previous_in_group(df: DataFrame, group_cols, order_cols, value_cols, *, prefix: str = "prev_") -> DataFrame:
    """Adds ``prev_<v>``: the values of the row ranked just before each row in its group
    (null for the first row). An equi-join on (group, position - 1), no window over the
    group."""
    ranked = positions_within_groups(df, group_cols, order_cols)
    prev = ranked.select(
        *[F.col(c).alias(f"_pg_{c}") for c in group_cols],
        (F.col("position") + 1).alias("_pg_position"),
        *[F.col(v).alias(f"{prefix}{v}") for v in value_cols],
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_pg_{c}")) for c in group_cols] + [F.col("position") == F.col("_pg_position")]
    return (
        ranked.join(prev, cond, "left")
        .drop(*[f"_pg_{c}" for c in group_cols], "_pg_position", "position")
    )


def sort_key(col: str, descending: bool = False) -> Column:
    c = F.col(col)
    return c.desc() if descending else c.asc()
