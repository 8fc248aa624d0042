"""How far feature distributions have moved since a baseline period.

Drift is the largest gap between two cumulative distributions (the two-sample
Kolmogorov-Smirnov distance). Between two values of a week its distribution stays level
while the baseline's can only rise, so the largest gap lies at one of the week's values or
just below it. Equal values are counted first; the distinct ones are range-partitioned, and
running counts inside each partition continue from the totals of the partitions before.
No task sorts a whole feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DETECTOR_FEATURES, TS
from ..session import materialize
from .ordered import range_partitions
from .quantiles import to_long


def feature_drift_weekly(featured: DataFrame, cutoff: datetime, features: Sequence[str] = DETECTOR_FEATURES) -> DataFrame:
    """(week_start, feature, value_count, drift) of every week from ``cutoff`` on against all rows before it.

    Weeks start on Monday in the session's time zone. Missing values don't count; a feature
    without values in a week has no row, and without values in the baseline a null drift.
    """
    week = F.when(F.col(TS) >= F.lit(cutoff), F.date_trunc("week", TS).cast("date"))
    dated = featured.where(F.col(TS).isNotNull()).select(week.alias("week_start"), *features)
    counts = to_long(dated, features, ["week_start"], "feature").groupBy("feature", "value", "week_start").agg(F.count(F.lit(1)).alias("rows"))
    ranged = materialize(counts.repartitionByRange(range_partitions(counts), "feature", "value").withColumn("part", F.spark_partition_id()))

    # Rows of each week, and of the baseline (no week), in and before every partition.
    parts = ranged.groupBy("feature", "week_start", "part").agg(F.sum("rows").alias("in_part"))
    along = Window.partitionBy("feature", "week_start")
    before = parts.select(
        "feature",
        "week_start",
        "part",
        (F.sum("in_part").over(along.orderBy("part")) - F.col("in_part")).alias("before"),
        F.sum("in_part").over(along).alias("value_count"),
    )
    is_baseline = F.col("week_start").isNull()
    base_rows = F.when(is_baseline, F.col("rows")).otherwise(0)
    in_part = Window.partitionBy("part", "feature")
    running = ranged.select(
        "*",
        F.sum(base_rows).over(in_part.orderBy("value")).alias("base_up_to"),
        F.sum(base_rows).over(Window.partitionBy("part", "feature", "value")).alias("base_here"),
        F.sum("rows").over(Window.partitionBy("part", "feature", "week_start").orderBy("value")).alias("up_to"),
    ).where(~is_baseline)

    # The baseline's rows before a partition, also where it has none inside.
    base = parts.where(is_baseline)
    base_total = base.groupBy("feature").agg(F.sum("in_part").alias("base_count"))
    places = parts.select("feature", "part").distinct().join(base.select("feature", "part", "in_part"), ["feature", "part"], "left")
    base_before = places.select(
        "feature", "part", F.coalesce(F.sum("in_part").over(Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base_before")
    )
    placed = running.join(before, ["feature", "week_start", "part"]).join(base_before, ["feature", "part"]).join(base_total, "feature", "left")

    def gap(base_rows, week_rows):
        return F.abs(base_rows / F.col("base_count") - week_rows / F.col("value_count"))

    base_le, week_le = F.col("base_before") + F.col("base_up_to"), F.col("before") + F.col("up_to")
    widest = F.greatest(gap(base_le, week_le), gap(base_le - F.col("base_here"), week_le - F.col("rows")))
    return placed.groupBy("week_start", "feature").agg(F.first("value_count").alias("value_count"), F.max(widest).alias("drift"))
