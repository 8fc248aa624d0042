"""Parsing and cleaning of landed telemetry.

``clean_telemetry`` runs, in this order: parse the event time and the numeric
fields, keep the first landed row (lowest ``record_id``) of each
``(device_id, event_ts)`` key, drop rows lacking an event time or a write
latency, clip values to their valid ranges and label missing categories
``unknown``. Deduplication comes before the completeness filter on purpose: a
key whose first row is incomplete disappears, later copies included.

Keep-first is an aggregate (``min(record_id)`` per key, combined map-side)
followed by a semi-join on the unique ``record_id``. Unlike a window partitioned
by the key, a key holding a large share of the rows never lands in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import (
    CATEGORY_COLUMNS,
    CLAMP_RULES,
    KEY_COLUMNS,
    LATENCY,
    NUMERIC_COLUMNS,
    ROW_ID,
    TELEMETRY_COLUMNS,
    TS,
)
from ..functions.exprs import finite_or_null
from ..functions.parse import as_double, as_instant, decimal_literal_value

CLEAN_COLUMNS = (ROW_ID, *TELEMETRY_COLUMNS)


def _require(df: DataFrame, columns: Sequence[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def coerce_numeric(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Parse the numeric fields that are present to double; bad text becomes NULL.

    Text is parsed in one projection and checked for finiteness in the next, so
    the optimizer keeps the (regex and cast) parse evaluated once per value.
    """
    types = dict(df.dtypes)
    text = [c for c in columns if types.get(c) == "string"]
    typed = [c for c in columns if c in types and types[c] != "string"]
    parsed = df.withColumns({c: decimal_literal_value(c) for c in text})
    return parsed.withColumns({**{c: finite_or_null(c) for c in text}, **{c: as_double(c, types[c]) for c in typed}})


def coerce_timestamp(df: DataFrame, column: str = TS) -> DataFrame:
    """Parse the event time to a UTC instant; unparseable text becomes NULL."""
    types = dict(df.dtypes)
    if column not in types:
        return df
    return df.withColumn(column, as_instant(column, types[column]))


def coerce(df: DataFrame) -> DataFrame:
    """Both parsers; text columns stay as landed."""
    return coerce_numeric(coerce_timestamp(df))


def first_row_ids(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS, row_id: str = ROW_ID) -> DataFrame:
    """The lowest row id of every key; NULL key parts group together."""
    _require(df, [*keys, row_id])
    return df.groupBy(*keys).agg(F.min(row_id).alias(row_id)).select(row_id)


def dedupe_keep_first(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS, row_id: str = ROW_ID, unique_ids: bool = True) -> DataFrame:
    """Keep the first landed row of each key, whatever its other fields hold.

    With ``unique_ids=False`` (a feed where whole rows repeat under one id), one
    of the identical copies is kept; the semi-join output is already partitioned
    by the id, so this adds no shuffle.
    """
    kept = df.join(first_row_ids(df, keys, row_id), row_id, "left_semi")
    return kept if unique_ids else kept.dropDuplicates([row_id])


def drop_incomplete(df: DataFrame, required: Sequence[str] = (TS, LATENCY)) -> DataFrame:
    """Drop rows that cannot be modelled: a required field is NULL."""
    _require(df, required)
    return df.dropna(subset=list(required))


def clamp_ranges(df: DataFrame, rules: Mapping[str, tuple] = CLAMP_RULES) -> DataFrame:
    """Clip columns to [lo, hi] (either bound optional); NULL stays NULL."""
    out = {}
    for c, (lo, hi) in rules.items():
        if c not in df.columns:
            continue
        e = F.col(c)
        if lo is not None:
            e = F.when(e < F.lit(lo), F.lit(float(lo))).otherwise(e)
        if hi is not None:
            e = F.when(e > F.lit(hi), F.lit(float(hi))).otherwise(e)
        out[c] = e
    return df.withColumns(out)


def fill_unknown(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS, label: str = "unknown") -> DataFrame:
    """NULL or empty category text becomes ``label``; every other value is kept byte for byte."""
    return df.withColumns(
        {c: F.when(F.col(c).isNull() | (F.col(c) == F.lit("")), F.lit(label)).otherwise(F.col(c)) for c in columns if c in df.columns}
    )


def clean_telemetry(raw: DataFrame, keep: Sequence[str] | None = None, unique_ids: bool = True) -> DataFrame:
    """The cleaned, typed telemetry table: record_id and the twenty telemetry columns.

    ``keep`` names extra landing columns to carry along (e.g. ``source_file``).
    """
    _require(raw, [ROW_ID, TS, LATENCY, *KEY_COLUMNS])
    parsed = coerce(raw)
    cleaned = fill_unknown(clamp_ranges(drop_incomplete(dedupe_keep_first(parsed, unique_ids=unique_ids))))
    cols = [c for c in CLEAN_COLUMNS if c in cleaned.columns] + list(keep or ())
    return cleaned.select(*cols)


def clean_rejects(raw: DataFrame) -> DataFrame:
    """Every landed row that cleaning removes, with the first reason that applies."""
    parsed = coerce(raw)
    firsts = first_row_ids(parsed).withColumn("_first", F.lit(True))
    tagged = parsed.join(firsts, ROW_ID, "left")
    reason = (
        F.when(F.col("_first").isNull(), F.lit("duplicate_key"))
        .when(F.col(TS).isNull(), F.lit("missing_event_ts"))
        .when(F.col(LATENCY).isNull(), F.lit("missing_write_latency"))
    )
    return tagged.select(ROW_ID, reason.alias("reason"), "source_file").where(F.col("reason").isNotNull())
