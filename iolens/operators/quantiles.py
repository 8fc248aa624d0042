"""Exact and approximate quantiles, per group, without funnelling a group into one task.

Exact quantiles follow linear interpolation between order statistics at position
``p * (n - 1)`` of the sorted non-NULL values. Equal values are counted first, so
a value that most rows share is one row from then on. The distinct values are
range-partitioned; running totals inside each partition, offset by the totals of
the partitions before, tell which positions a value covers, and one aggregate picks
the values at all wanted positions. No buffer ever holds a whole column or group.

Approximate quantiles use Spark's ``percentile_approx`` (a mergeable sketch with
a bounded rank error), for very long histories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .ordered import range_partitions


def to_long(df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = (), name_col: str = "column_name") -> DataFrame:
    """One row per (group, column, non-NULL value)."""
    long = df.select(*group_by, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        list(group_by), list(columns), name_col, "value"
    )
    return long.where(F.col("value").isNotNull())


def exact_quantiles(
    long: DataFrame,
    probs: dict[str, float],
    group_by: Sequence[str],
    value_col: str = "value",
) -> DataFrame:
    """Interpolated quantiles of ``value_col`` per group of a long table.

    Returns one row per group with ``n`` and one column per entry of ``probs``.
    Groups with no values are absent.
    """
    counts = long.groupBy(F.struct(*group_by).alias("_group"), F.col(value_col).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    ranged = counts.repartitionByRange(range_partitions(counts), "_group", "_value").withColumn("_part", F.spark_partition_id())
    ranged = materialize(ranged)
    # A group has at most one row per range partition here.
    group = Window.partitionBy("_group")
    parts = ranged.groupBy("_group", "_part").agg(F.sum("_rows").alias("_in_part"))
    parts = parts.select(
        "_group",
        "_part",
        (F.sum("_in_part").over(group.orderBy("_part")) - F.col("_in_part")).alias("_before"),
        F.sum("_in_part").over(group).alias("n"),
    )
    in_part = Window.partitionBy("_group", "_part").orderBy("_value")
    placed = ranged.withColumn("_local", F.sum("_rows").over(in_part)).join(parts, ["_group", "_part"])
    end = F.col("_before") + F.col("_local")

    def value_at(position: Column) -> Column:
        return F.max(F.when((position < end) & (position >= end - F.col("_rows")), F.col("_value")))

    target = {name: F.lit(float(p)) * (F.col("n") - F.lit(1)).cast("double") for name, p in probs.items()}
    picks = [value_at(side(r)).alias(f"_{label}_{name}") for name, r in target.items() for label, side in (("lo", F.floor), ("hi", F.ceil))]
    found = placed.groupBy("_group", "n").agg(*picks)

    def interpolated(name: str) -> Column:
        low, high, share = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), target[name] - F.floor(target[name])
        return F.when(share == 0, low).otherwise(low + (high - low) * share).alias(name)

    return found.select("_group.*", "n", *[interpolated(name) for name in probs])


def approx_quantiles(
    long: DataFrame,
    probs: dict[str, float],
    group_by: Sequence[str],
    value_col: str = "value",
    accuracy: int = 10000,
) -> DataFrame:
    """Quantiles from Spark's mergeable sketch: each is a data value within rank error n / accuracy."""
    names = list(probs)
    arr = F.percentile_approx(value_col, [float(probs[n]) for n in names], accuracy)
    agg = long.groupBy(*group_by).agg(F.count(F.lit(1)).alias("n"), arr.alias("_q"))
    return agg.select(*group_by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
