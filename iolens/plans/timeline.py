"""The hourly anomaly timeline, kept current by recomputing only hours that can have changed.

A batch of landed rows changes the timeline in three ways: it adds rows to some hours, it
shifts the rolling features of the rows that follow, and it moves the fleet's means and
standard deviations, on which every z-score flag depends. The job stores one row per hour
that answers which hours these are without reading them:

* the number of rows, which tells how far 30-row frames reach into the neighbouring hours;
* count, mean and squared deviations of every feature, which add up to the fleet's moments;
* per feature, the outermost values that are not flagged and the flagged ones next to them.
  While these keep their side of the threshold under new moments, all values between and
  beyond do too, so no flag of the hour changes.

Cleaned rows are stored by date, and only dates with hours to recompute are read.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DETECTOR_FEATURES, ROW_ID, TS, ZSCORE_COLUMNS, RollingParams
from ..operators.detectors import rule_anomaly, zscore_detect
from ..operators.features import select_features
from ..operators.marts import mart_anomaly_timeline
from ..session import materialize
from ..sources.publish import list_names, publish, read_published, touch
from .incremental import KeyedCleanTable
from .scoring import standin_forest

HOUR = "hour_bucket"
THRESHOLD = 3.0
_TIMELINE = ("hour_bucket", "total_rows", "detected_anomaly", "if_anomaly", "mz_anomaly", "is_anomaly", "anomaly_rate")


def _hour_of(time_col: str):
    return F.date_trunc("hour", F.col(time_col)).alias(HOUR)


def _sums(rows: DataFrame) -> DataFrame:
    """Per hour: rows, and count, mean and sum of squared deviations of every feature."""
    per_feature = []
    for f in DETECTOR_FEATURES:
        per_feature += [F.count(f).alias(f"{f}__n"), F.avg(f).alias(f"{f}__avg"), (F.var_pop(f) * F.count(f)).alias(f"{f}__dev")]
    return rows.groupBy(_hour_of(TS)).agg(F.count(F.lit(1)).alias("rows"), *per_feature)


def combined_moments(sums: DataFrame) -> dict[str, float | None]:
    """The fleet's ``<feature>__mean`` and ``<feature>__std`` from the sums of all hours."""
    n_and_total = sums.agg(*[F.sum(f"{f}__n").alias(f"{f}__n") for f in DETECTOR_FEATURES], *[F.sum(F.col(f"{f}__n") * F.col(f"{f}__avg")).alias(f) for f in DETECTOR_FEATURES]).first()
    mean = {f: n_and_total[f] / n_and_total[f"{f}__n"] for f in DETECTOR_FEATURES if n_and_total[f"{f}__n"]}
    # Deviations within the hours, and of the hours' means from the fleet's.
    spread = {f: F.col(f"{f}__dev") + F.col(f"{f}__n") * F.pow(F.col(f"{f}__avg") - F.lit(m), F.lit(2)) for f, m in mean.items()}
    total = sums.agg(F.count(F.lit(1)), *[F.sum(s).alias(f) for f, s in spread.items()]).first()
    moments: dict[str, float | None] = {}
    for f in DETECTOR_FEATURES:
        n = n_and_total[f"{f}__n"] or 0
        std = math.sqrt(total[f] / (n - 1)) if n > 1 else None
        moments |= {f"{f}__mean": mean.get(f), f"{f}__std": std or None}
    return moments


def _z(value: str, f: str, moments: dict):
    mean, std = moments[f"{f}__mean"], moments[f"{f}__std"]
    return F.lit(None).cast("double") if std is None else (F.col(value) - F.lit(mean)) / F.lit(std)


def _borders(rows: DataFrame, moments: dict) -> DataFrame:
    """Per hour and feature: the lowest and highest value that is not flagged, and the flagged ones next to them."""
    found = []
    for f in DETECTOR_FEATURES:
        z = F.coalesce(_z(f, f, moments), F.lit(0.0))
        within = F.when(F.abs(z) <= THRESHOLD, F.col(f))
        found += [F.min(within).alias(f"{f}__low"), F.max(within).alias(f"{f}__high")]
        found += [F.max(F.when(z < -THRESHOLD, F.col(f))).alias(f"{f}__under"), F.min(F.when(z > THRESHOLD, F.col(f))).alias(f"{f}__over")]
    return rows.groupBy(_hour_of(TS)).agg(*found)


def _flags_hold(moments: dict):
    """Whether all flags of an hour stay as they are under new moments."""
    holds = F.lit(True)
    for f in DETECTOR_FEATURES:
        z = lambda side: _z(f"{f}__{side}", f, moments)
        holds &= F.coalesce(z("low") >= -THRESHOLD, F.lit(True)) & F.coalesce(z("high") <= THRESHOLD, F.lit(True))
        for side, beyond in (("under", z("under") < -THRESHOLD), ("over", z("over") > THRESHOLD)):
            holds &= F.col(f"{f}__{side}").isNull() | F.coalesce(beyond, F.lit(False))
    return holds


class TimelineRefresher:
    """The hourly anomaly timeline kept current as batches of landed rows arrive."""

    def __init__(self, spark: SparkSession, root: str, params: RollingParams = RollingParams()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.params = params
        self.clean = KeyedCleanTable(spark, f"{self.root}/clean")

    def last_merged(self) -> int | None:
        """The highest record_id already merged into the timeline, from append-only progress markers."""
        marks = [n for n in list_names(self.spark, f"{self.root}/progress") if n.isdigit()]
        return int(max(marks)) if marks else None

    def target(self) -> DataFrame:
        """The timeline, one row per hour."""
        return read_published(self.spark, self.root, "hours").select(*_TIMELINE).orderBy(HOUR)

    def _rows_of(self, hours: DataFrame) -> DataFrame:
        """Cleaned rows of the given hours, reading no other dates."""
        days = [r[0] for r in hours.select(F.to_date(HOUR)).distinct().collect()]
        return self.clean.table(days).withColumn(HOUR, _hour_of(TS)).join(hours.select(HOUR), HOUR, "left_semi").drop(HOUR)

    def _features_of(self, sizes: DataFrame, wanted: DataFrame) -> DataFrame:
        """The features of all rows of the wanted hours, computed with as many earlier hours as their frames reach into."""
        later = Window.orderBy(HOUR).rowsBetween(1, Window.unboundedFollowing)
        marked = self._placed(sizes).join(wanted.select(HOUR, F.lit(True).alias("wanted")), HOUR, "left")
        next_start = F.min(F.when(F.col("wanted"), F.col("start"))).over(later)
        read = marked.withColumn("ahead", next_start - F.col("end")).where(F.col("wanted") | (F.col("ahead") < self.params.window - 1))
        columns = [ROW_ID, TS, "run_id", *DETECTOR_FEATURES]
        featured = select_features(self._rows_of(materialize(read)), columns, self.params)
        return materialize(featured.withColumn(HOUR, _hour_of(TS)).join(wanted.select(HOUR), HOUR, "left_semi").drop(HOUR))

    @staticmethod
    def _placed(sizes: DataFrame) -> DataFrame:
        """Hours with the positions of their first row and of the one after their last; one row per hour of history."""
        end = F.sum("rows").over(Window.orderBy(HOUR).rowsBetween(Window.unboundedPreceding, 0))
        return sizes.select(HOUR, (end - F.col("rows")).alias("start"), end.alias("end"))

    def refresh(self, batch: DataFrame) -> DataFrame:
        """Merge a batch and replace the hours it can have changed; returns these hours.

        Batches come in order of record_id. One that was merged before changes nothing.
        """
        low, top = batch.agg(F.min(ROW_ID), F.max(ROW_ID)).first()
        last = self.last_merged()
        if top is None or (last is not None and top <= last):
            return self.spark.createDataFrame([], f"{HOUR} timestamp")
        batch_id = f"{low}-{top}"
        self.clean.merge(batch, batch_id)
        touched = materialize(self.clean.decided_keys(batch_id).where(F.col(TS).isNotNull()).select(_hour_of(TS)).distinct())
        recounted = self._rows_of(touched).groupBy(_hour_of(TS)).agg(F.count(F.lit(1)).alias("rows"))
        stored = None if last is None else read_published(self.spark, self.root, "hours")
        sizes = recounted if stored is None else recounted.unionByName(stored.join(touched, HOUR, "left_anti").select(HOUR, "rows"))
        sizes = materialize(sizes)

        # Hours with new rows, and later ones whose frames reach back into them.
        so_far = Window.orderBy(HOUR).rowsBetween(Window.unboundedPreceding, 0)
        marked = self._placed(sizes).join(touched.withColumn("touched", F.lit(True)), HOUR, "left")
        behind = F.col("start") - F.max(F.when(F.col("touched"), F.col("end"))).over(so_far)
        shifted = materialize(marked.withColumn("behind", behind).where(F.col("behind") < self.params.window - 1).select(HOUR))
        rows = self._features_of(sizes, shifted)
        sums = _sums(rows)

        kept = None if stored is None else stored.join(touched.unionByName(shifted).distinct(), HOUR, "left_anti")
        moments = combined_moments(sums if kept is None else sums.unionByName(kept.select(*sums.columns)))
        changed = shifted
        if kept is not None:
            flipped = materialize(kept.where(~_flags_hold(moments)).select(HOUR))
            kept = kept.join(flipped, HOUR, "left_anti")
            if not flipped.isEmpty():
                rows = rows.unionByName(self._features_of(sizes, flipped))
                changed = shifted.unionByName(flipped)

        fitted = self.spark.createDataFrame([tuple(moments.values())], ", ".join(f"{name} double" for name in moments))
        used = lambda columns: fitted.select(*[c for c in fitted.columns if c.rsplit("__", 1)[0] in columns])
        flagged = standin_forest(zscore_detect(rule_anomaly(rows, moments=used(ZSCORE_COLUMNS)), DETECTOR_FEATURES, THRESHOLD, fitted))
        timeline = mart_anomaly_timeline(flagged.withColumn("detected_anomaly", F.col("if_anomaly") | F.col("mz_anomaly")))
        fresh = timeline.join(_sums(rows), HOUR).join(_borders(rows, moments), HOUR)
        publish(fresh if kept is None else fresh.unionByName(kept), self.root, "hours")
        touch(self.spark, f"{self.root}/progress/{top:020d}")
        return changed
