"""Fault injection: make dirty test copies of cleaned telemetry.

Each rule changes exactly ``k`` rows chosen by a seeded hash of the row id, so
the same seed gives the same table on any cluster, partitioning or retry. Hashes are
uniform, so it is known beforehand where the ``k``-th smallest lies but for a narrow band.
One pass counts the rows below the band, and only the rows inside it, about the square
root of ``k``, are ranked to find the exact cut-off. Picking is then a comparison within each
row, without a join or a sort. Random values come from further seeded hashes of the row
id and the column.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import NUMERIC_COLUMNS, ROW_ID, TELEMETRY_COLUMNS, TS
from ..functions.exprs import seeded_hash, uniform_between
from .ordered import POS, number_rows

# Planted bottleneck scenarios: share of rows and closed value ranges.
SCENARIOS = {
    "disk_bottleneck": {
        "fraction": 0.06,
        "latency_write_p99_ms": (85, 180),
        "latency_read_p99_ms": (60, 140),
        "io_wait_pct": (22, 55),
        "cpu_usage_pct": (30, 70),
        "memory_usage_pct": (40, 80),
        "nvme_queue_depth": (25, 64),
    },
    "cpu_bottleneck": {
        "fraction": 0.06,
        "latency_write_p99_ms": (85, 160),
        "latency_read_p99_ms": (60, 120),
        "io_wait_pct": (2, 15),
        "cpu_usage_pct": (88, 100),
        "memory_usage_pct": (40, 80),
    },
    "memory_pressure": {
        "fraction": 0.05,
        "latency_write_p99_ms": (85, 150),
        "latency_read_p99_ms": (60, 110),
        "io_wait_pct": (2, 15),
        "cpu_usage_pct": (30, 70),
        "memory_usage_pct": (88, 100),
    },
    "suspicious_unknown": {
        "fraction": 0.04,
        "latency_write_p99_ms": (85, 200),
        "latency_read_p99_ms": (60, 160),
        "io_wait_pct": (0, 8),
        "cpu_usage_pct": (10, 40),
        "memory_usage_pct": (20, 60),
    },
}
SCENARIO_COLUMNS = ("latency_write_p99_ms", "latency_read_p99_ms", "io_wait_pct", "cpu_usage_pct", "memory_usage_pct", "nvme_queue_depth")

# Text tokens a broken collector writes into numeric fields.
BAD_TOKENS = ("error", "N/A", "bad_data", "null", "")
# Out-of-range values planted per column.
OUT_OF_RANGE = {"utilization_pct": 150.0, "latency_read_p99_ms": -10.0, "read_iops": 9999999.0, "cpu_usage_pct": 200.0, "io_wait_pct": -5.0}
# Invalid category values per column.
BAD_CATEGORIES = {
    "device_name": ("device??", "unknown", "123", ""),
    "storage_tier": ("999GB", "64TB", "unknown", ""),
    "soc_model": ("M9", "A99", "chip_x", ""),
}
BAD_TIMESTAMP = "not_a_timestamp"


def exact_count(n: int, fraction: float) -> int:
    """max(1, floor(n * fraction)), never more than n."""
    return min(n, max(1, int(math.floor(n * fraction))))


def _at_share(share: float) -> int:
    """The 64-bit hash below which the given share of all hashes lies."""
    return min(2**63 - 1, max(-(2**63), int(-(2**63) + share * 2**64)))


def hash_cutoffs(df: DataFrame, wanted: Sequence[tuple[int, int]], seed: int, n: int, row_id: str = ROW_ID) -> list[tuple[int, int]]:
    """For every (draw, k), the hash and the id of the row with the k-th smallest hash of that draw.

    ``df`` has ``n`` rows with unique ids, and k lies between 1 and n.
    """
    found: dict[int, tuple[int, int]] = {}
    width = 8.0
    while len(found) < len(wanted):
        bands = {}
        for i, (draw, k) in enumerate(wanted):
            if i not in found:
                margin = width * math.sqrt(k) + width
                bands[i] = (seeded_hash(seed, draw, row_id), _at_share((k - margin) / n), _at_share((k + margin) / n))
        below = df.agg(*[F.count_if(h < F.lit(low)).alias(str(i)) for i, (h, low, _) in bands.items()]).first()
        inside = [F.struct(F.lit(i).alias("i"), F.when((h >= F.lit(low)) & (h <= F.lit(high)), h).alias("h")) for i, (h, low, high) in bands.items()]
        near = df.select(F.col(row_id).alias("id"), F.inline(F.array(*inside))).where(F.col("h").isNotNull())
        place = F.row_number().over(Window.partitionBy("i").orderBy("h", "id"))
        exact = F.create_map(*[F.lit(x) for i in bands for x in (i, wanted[i][1] - below[str(i)])])
        for row in near.withColumn("place", place).where(F.col("place") == exact[F.col("i")]).collect():
            found[row["i"]] = (row["h"], row["id"])
        width *= 8
    return [found[i] for i in range(len(wanted))]


def _up_to(draw: int, cutoff: tuple[int, int], seed: int) -> Column:
    h = seeded_hash(seed, draw, ROW_ID)
    return (h < F.lit(cutoff[0])) | ((h == F.lit(cutoff[0])) & (F.col(ROW_ID) <= F.lit(cutoff[1])))


def picks(df: DataFrame, names: Sequence[str], k: int, seed: int, n: int) -> dict[str, Column]:
    """For every name a condition that holds for exactly ``k`` random rows, drawn independently."""
    if not k:
        return {name: F.lit(False) for name in names}
    cutoffs = hash_cutoffs(df, [(draw, k) for draw in range(len(names))], seed, n)
    return {name: _up_to(draw, cutoffs[draw], seed) for draw, name in enumerate(names)}


def inject_scenarios(df: DataFrame, seed: int = 42, n: int | None = None) -> DataFrame:
    """Plant the four bottleneck scenarios into disjoint row sets; ``scenario`` records the truth."""
    n = df.count() if n is None else n
    counts = {s: exact_count(n, spec["fraction"]) for s, spec in SCENARIOS.items()}
    # One draw orders the rows; each scenario takes the next stretch of that order.
    ends = [min(n, end) for end in accumulate(counts.values())]
    cutoffs = hash_cutoffs(df, [(0, end) for end in ends], seed, n) if n else []
    out = df.withColumn("scenario", F.coalesce(*[F.when(_up_to(0, cutoff, seed), F.lit(s)) for s, cutoff in zip(counts, cutoffs)], F.lit("none")))
    new_vals = {}
    for j, c in enumerate(SCENARIO_COLUMNS):
        e = F.col(c)
        for i, (s, spec) in enumerate(SCENARIOS.items()):
            if c in spec:
                lo_v, hi_v = spec[c]
                e = F.when(F.col("scenario") == s, uniform_between(seed, lo_v, hi_v, ROW_ID, 100 + j)).otherwise(e)
        new_vals[c] = e
    return out.withColumns(new_vals)


def inject_nulls(df: DataFrame, seed: int = 42, fraction: float = 0.06, columns: Sequence[str] = TELEMETRY_COLUMNS, n: int | None = None) -> DataFrame:
    """Blank exactly max(1, floor(fraction * n)) random cells in every column, independently."""
    n = df.count() if n is None else n
    cols = [c for c in columns if c in df.columns]
    k = exact_count(n, fraction)
    return df.withColumns({c: F.when(~picked, F.col(c)) for c, picked in picks(df, cols, k, seed, n).items()})


def numbers_as_text(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Write numeric columns as text that parses back to the same double."""
    return df.withColumns({c: F.col(c).cast("double").cast("string") for c in columns if c in df.columns and dict(df.dtypes)[c] != "string"})


def inject_bad_tokens(df: DataFrame, seed: int = 42, fraction: float = 0.03, columns: Sequence[str] = NUMERIC_COLUMNS, n: int | None = None) -> DataFrame:
    """Numeric columns become text; one drawn token replaces exactly k random values of each."""
    n = df.count() if n is None else n
    cols = [c for c in columns if c in df.columns]
    k = exact_count(n, fraction)
    text = numbers_as_text(df, cols)
    tokens = {c: BAD_TOKENS[int(xx_index(seed, 200 + i, len(BAD_TOKENS)))] for i, c in enumerate(cols)}
    return text.withColumns({c: F.when(picked, F.lit(tokens[c])).otherwise(F.col(c)) for c, picked in picks(df, cols, k, seed, n).items()})


def xx_index(seed: int, salt: int, size: int) -> int:
    """A deterministic choice in [0, size) from the seed and a salt (one draw per column)."""
    digest = hashlib.sha256(f"{seed}:{salt}".encode()).digest()
    return int.from_bytes(digest[:8], "big") % size


def inject_out_of_range(df: DataFrame, seed: int = 42, fraction: float = 0.02, values: Mapping[str, float] = OUT_OF_RANGE, n: int | None = None) -> DataFrame:
    """Set the planted out-of-range value in exactly k random rows per column."""
    n = df.count() if n is None else n
    cols = [c for c in values if c in df.columns]
    k = exact_count(n, fraction)
    return df.withColumns({c: F.when(picked, F.lit(values[c])).otherwise(F.col(c)) for c, picked in picks(df, cols, k, seed, n).items()})


def inject_bad_categories(df: DataFrame, seed: int = 42, fraction: float = 0.03, pools: Mapping[str, Sequence[str]] = BAD_CATEGORIES, n: int | None = None) -> DataFrame:
    """One invalid value per category column into exactly k random rows."""
    n = df.count() if n is None else n
    cols = [c for c in pools if c in df.columns]
    k = exact_count(n, fraction)
    chosen = {c: pools[c][xx_index(seed, 300 + i, len(pools[c]))] for i, c in enumerate(cols)}
    return df.withColumns({c: F.when(picked, F.lit(chosen[c])).otherwise(F.col(c)) for c, picked in picks(df, cols, k, seed, n).items()})


def iso_text(c: str) -> F.Column:
    """UTC ISO-8601 text with +00:00, a 6-digit fraction only when it is non-zero."""
    micros = F.unix_micros(F.col(c)) % F.lit(1_000_000)
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(
        F.col(c).isNotNull(),
        F.concat(F.date_format(F.col(c), "yyyy-MM-dd'T'HH:mm:ss"), frac, F.lit("+00:00")),
    )


def inject_bad_timestamps(df: DataFrame, seed: int = 42, fraction: float = 0.02, column: str = TS, n: int | None = None) -> DataFrame:
    """Event times become ISO text; exactly k random rows get an unparseable token."""
    n = df.count() if n is None else n
    k = exact_count(n, fraction)
    text = iso_text(column) if dict(df.dtypes)[column] != "string" else F.col(column)
    return df.withColumn(column, F.when(picks(df, [column], k, seed, n)[column], F.lit(BAD_TIMESTAMP)).otherwise(text))


def inject_duplicates(df: DataFrame, seed: int = 42, fraction: float = 0.03, n: int | None = None) -> DataFrame:
    """Append copies of round(fraction * n) random rows under new, larger record ids; ``copy_of`` links them."""
    n = df.count() if n is None else n
    k = min(n, int(round(n * fraction)))
    base = df.withColumn("copy_of", F.lit(None).cast("long"))
    if k == 0:
        return base
    low, high = df.agg(F.min(ROW_ID), F.max(ROW_ID)).first()
    picked = base.where(picks(df, ["copy"], k, seed, n)["copy"])
    return base.unionByName(picked.withColumns({"copy_of": F.col(ROW_ID), ROW_ID: F.col(ROW_ID) + F.lit(high - low + 1)}))


def shuffle_rows(df: DataFrame, seed: int = 42) -> DataFrame:
    """Renumber rows 0..n-1 in a seeded random order; ``old_record_id`` keeps the former id."""
    keyed = df.withColumn("_h", seeded_hash(seed, 999, ROW_ID))
    numbered = number_rows(keyed, ["_h", ROW_ID])
    return numbered.withColumnRenamed(ROW_ID, "old_record_id").withColumn(ROW_ID, F.col(POS)).drop(POS, "_h")


def corrupt_table(clean: DataFrame, seed: int = 42) -> DataFrame:
    """A dirty, all-text copy of cleaned telemetry with its true scenario per row."""
    n = clean.count()
    base = clean.select(ROW_ID, *[c for c in TELEMETRY_COLUMNS if c in clean.columns])
    out = inject_scenarios(base, seed, n)
    out = inject_nulls(out, seed + 1, n=n)
    out = _tokens_then_out_of_range(out, seed, n)
    out = inject_bad_categories(out, seed + 4, n=n)
    out = inject_bad_timestamps(out, seed + 5, n=n)
    out = inject_duplicates(out, seed + 6, n=n)
    out = shuffle_rows(out, seed + 7).drop("old_record_id", "copy_of")
    return out.select(ROW_ID, "scenario", *[F.col(c).cast("string").alias(c) for c in TELEMETRY_COLUMNS if c in out.columns])


def _tokens_then_out_of_range(df: DataFrame, seed: int, n: int) -> DataFrame:
    """Bad tokens, then out-of-range values written over them as text."""
    text = inject_bad_tokens(df, seed + 2, n=n)
    cols = [c for c in OUT_OF_RANGE if c in text.columns]
    k = exact_count(n, 0.02)
    drawn = picks(df, cols, k, seed + 3, n)
    return text.withColumns({c: F.when(drawn[c], F.lit(str(OUT_OF_RANGE[c]))).otherwise(F.col(c)) for c in cols})
