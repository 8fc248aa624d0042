"""Reports per device: wear over time, repaired attributes, and devices unlike their peers.

A device may send a third of all telemetry, so its rows are first aggregated to days, distinct
attribute sets or counted values, and only those are ordered or compared per device.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import CATEGORY_COLUMNS, DETECTOR_FEATURES, ROW_ID, TS, VALID_SOCS, VALID_STORAGE_TIERS
from ..functions.exprs import flag, round_half_even, safe_ratio
from .quantiles import exact_quantiles, to_long

UNKNOWN = "unknown"
# Features that describe a device by itself; burstiness depends on the fleet's rows around it.
PEER_FEATURES = tuple(f for f in DETECTOR_FEATURES if f != "burstiness")
# Makes the median absolute deviation of normally distributed values equal their standard deviation.
MAD_SCALE = 1.4826


def device_wear_daily(clean: DataFrame) -> DataFrame:
    """Per device and day: megabytes written by the host and to flash, and totals to date.

    Missing counters add nothing. The write amplification to date uses only rows that have both
    counters and is null while the host has written nothing. Rows without a device are left out.
    """
    host, nand = F.col("host_writes_mb"), F.col("nand_writes_mb")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0.0))

    daily = (
        clean.where(F.col("device_id").isNotNull())
        .groupBy("device_id", F.to_date(TS).alias("day"))
        .agg(
            total(host).alias("host_writes_mb"),
            total(nand).alias("nand_writes_mb"),
            total(F.when(nand.isNotNull(), host)).alias("_host"),
            total(F.when(host.isNotNull(), nand)).alias("_nand"),
        )
    )
    to_date = Window.partitionBy("device_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "device_id",
        "day",
        "host_writes_mb",
        "nand_writes_mb",
        F.sum("nand_writes_mb").over(to_date).alias("total_nand_writes_mb"),
        safe_ratio(F.sum("_nand").over(to_date), F.sum("_host").over(to_date)).alias("write_amplification_to_date"),
    )


def device_attribute_repair(clean: DataFrame, models: DataFrame) -> DataFrame:
    """Replace invalid names, storage tiers and SoCs by the device's own most frequent valid value.

    Names are valid if the model catalog has them. Ties go to the alphabetically first value. Where a
    device has no valid value, or a row no device, an invalid value becomes 'unknown'.
    """
    # The model catalog is a fixed, small table.
    catalog = F.broadcast(models.select(F.col("model_name").alias("_model")).distinct())
    valid = {
        "device_name": F.col("_model").isNotNull(),
        "storage_tier": F.col("storage_tier").isin(*VALID_STORAGE_TIERS),
        "soc_model": F.col("soc_model").isin(*VALID_SOCS),
    }

    def only_valid(rows: DataFrame) -> DataFrame:
        known = rows.join(catalog, F.col("device_name") == F.col("_model"), "left")
        return known.withColumns({f"_ok_{c}": F.when(valid[c], F.col(c)) for c in CATEGORY_COLUMNS}).drop("_model")

    sets = clean.where(F.col("device_id").isNotNull()).groupBy("device_id", *CATEGORY_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    long = only_valid(sets).select("device_id", "_n", *[F.col(f"_ok_{c}").alias(c) for c in CATEGORY_COLUMNS])
    long = long.unpivot(["device_id", "_n"], list(CATEGORY_COLUMNS), "_column", "_value").where(F.col("_value").isNotNull())
    counts = long.groupBy("device_id", "_column", "_value").agg(F.sum("_n").alias("_n"))
    # The smallest (minus count, value) is the most frequent value, ties by name.
    ranked = F.struct((-F.col("_n")).alias("n"), F.col("_value").alias("value"))
    usual = counts.groupBy("device_id").agg(*[F.min(F.when(F.col("_column") == c, ranked))["value"].alias(f"_usual_{c}") for c in CATEGORY_COLUMNS])

    rows = only_valid(clean.select(ROW_ID, "device_id", *CATEGORY_COLUMNS)).join(usual, "device_id", "left")
    repaired = {c: F.coalesce(F.col(f"_ok_{c}"), F.col(f"_usual_{c}"), F.lit(UNKNOWN)) for c in CATEGORY_COLUMNS}
    changed = [~repaired[c].eqNullSafe(F.col(c)) for c in CATEGORY_COLUMNS]
    return rows.select(ROW_ID, "device_id", *[repaired[c].alias(c) for c in CATEGORY_COLUMNS], (changed[0] | changed[1] | changed[2]).alias("repaired"))


def device_peer_outliers(
    featured: DataFrame, models: DataFrame, features: Sequence[str] = PEER_FEATURES, threshold: float = 3.0
) -> DataFrame:
    """Per device group, device and feature: the device's median against the median of its peers.

    Each device counts once among its peers, however often it reports. The robust z-score is the
    distance in scaled median absolute deviations; it is null, and no device an outlier, where
    at least half of the group share one value. Rows without a device or a known model are left out.
    """
    # The model catalog is a fixed, small table.
    catalog = F.broadcast(models.select(F.col("model_name").alias("device_name"), "device_group"))
    rows = featured.where(F.col("device_id").isNotNull()).select("device_id", "device_name", *features).join(catalog, "device_name")
    group = ["device_group", "feature"]

    def median(long: DataFrame, keys: list[str], name: str) -> DataFrame:
        return exact_quantiles(long, {name: 0.5}, keys).drop("n")

    devices = median(to_long(rows, features, ["device_group", "device_id"], "feature"), ["device_group", "device_id", "feature"], "value")
    compared = devices.join(median(devices, group, "peer_median"), group)
    distance = F.abs(F.col("value") - F.col("peer_median"))
    spread = median(compared.select(*group, distance.alias("value")), group, "spread")
    zscore = round_half_even(safe_ratio(F.col("value") - F.col("peer_median"), F.lit(MAD_SCALE) * F.col("spread")), 6)
    return (
        compared.join(spread, group)
        .withColumn("robust_zscore", zscore)
        .select(
            "device_group", "device_id", "feature", "value", "peer_median", "robust_zscore", flag(F.abs("robust_zscore") > F.lit(threshold)).alias("outlier")
        )
    )
