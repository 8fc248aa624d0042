"""Data-quality checks over landed telemetry.

Checks that only count are one wide aggregate each (combined map-side, a
single small row at the end). Duplicate counts are a grouping of the rows,
so repeated rows merge in the map-side combine. The near-duplicate check uses
per-device ordered frames from :mod:`ordered`, which split a very active
device across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import (
    KEY_COLUMNS,
    LANDING_COLUMNS,
    NUMERIC_COLUMNS,
    RANGE_RULES,
    ROW_ID,
    TELEMETRY_COLUMNS,
    TS,
    VALID_SOCS,
    VALID_STORAGE_TIERS,
)
from ..functions.exprs import count_true, round_half_even
from .cleaning import coerce, coerce_numeric, coerce_timestamp
from .ordered import trailing_frames

AS_OF = datetime(2027, 1, 1, tzinfo=timezone.utc)
OLDEST = datetime(2000, 1, 1, tzinfo=timezone.utc)
CATEGORY_RULES = {"soc_model_invalid": ("soc_model", VALID_SOCS), "storage_tier_invalid": ("storage_tier", VALID_STORAGE_TIERS)}


def telemetry_columns(df: DataFrame) -> list[str]:
    return [c for c in TELEMETRY_COLUMNS if c in df.columns]


def coerced_table(raw: DataFrame, keep_id: bool = True) -> DataFrame:
    """The parsed table restricted to the telemetry columns (plus record_id when asked)."""
    parsed = coerce(raw)
    cols = ([ROW_ID] if keep_id and ROW_ID in raw.columns else []) + telemetry_columns(raw)
    return parsed.select(*cols)


def _long(agg: DataFrame, items: Sequence[tuple], names: Sequence[str]) -> DataFrame:
    """Turn one aggregate row into rows: items are tuples of (literal key..., column)."""
    structs = []
    for item in items:
        *keys, value = item
        fields = [F.lit(k).alias(n) for k, n in zip(keys, names[:-1])]
        structs.append(F.struct(*fields, value.alias(names[-1])))
    return agg.select(F.explode(F.array(*structs)).alias("r")).select(*[f"r.{n}" for n in names])


def dq_schema_diff(spark: SparkSession, tables: Mapping[str, DataFrame], expected: Sequence[str] = TELEMETRY_COLUMNS, ignore: Sequence[str] = LANDING_COLUMNS) -> DataFrame:
    """(table_name, column_name, status) for expected columns that are missing and unexpected extras."""
    rows = []
    for name, df in tables.items():
        present = [c for c in df.columns if c not in ignore]
        rows += [(name, c, "missing") for c in sorted(set(expected) - set(present))]
        rows += [(name, c, "extra") for c in sorted(set(present) - set(expected))]
    return spark.createDataFrame(rows, "table_name string, column_name string, status string")


def dq_coercion_report(raw: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric column: NULLs before and after parsing and the bad tokens between them."""
    cols = [c for c in columns if c in raw.columns]
    parsed = coerce_numeric(raw.select(*[F.col(c).alias(f"_raw_{c}") for c in cols], *cols), cols)
    aggs = []
    for c in cols:
        aggs.append(count_true(F.col(f"_raw_{c}").isNull()).alias(f"b_{c}"))
        aggs.append(count_true(F.col(c).isNull()).alias(f"a_{c}"))
    agg = parsed.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"b_{c}").alias("null_before"),
            F.col(f"a_{c}").alias("null_after"),
            (F.col(f"a_{c}") - F.col(f"b_{c}")).alias("bad_token_count"),
        )
        for c in cols
    ]
    return agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def null_counts(coerced: DataFrame) -> DataFrame:
    """One row: ``_n`` and ``n_<col>`` NULL counts of the telemetry columns."""
    cols = telemetry_columns(coerced)
    return coerced.agg(F.count(F.lit(1)).alias("_n"), *[count_true(F.col(c).isNull()).alias(f"n_{c}") for c in cols])


def dq_null_by_column(coerced: DataFrame) -> DataFrame:
    """Percent of NULL values per telemetry column, 2 decimals."""
    cols = telemetry_columns(coerced)
    agg = null_counts(coerced)
    items = [(c, round_half_even(F.try_divide(F.col(f"n_{c}") * F.lit(100.0), F.col("_n")), 2)) for c in cols]
    return _long(agg, items, ["column_name", "null_pct"])


def dq_null_summary(coerced: DataFrame) -> DataFrame:
    """Share of rows without a device id and the mean share of NULL cells per row, in percent."""
    cols = telemetry_columns(coerced)
    agg = null_counts(coerced)
    cells = sum(F.col(f"n_{c}") for c in cols)
    dev = (
        round_half_even(F.try_divide(F.col("n_device_id") * F.lit(100.0), F.col("_n")), 2)
        if "device_id" in cols
        else F.lit(None).cast("double")
    )
    return agg.select(
        dev.alias("device_id_null_pct"),
        round_half_even(F.try_divide(cells * F.lit(100.0), F.col("_n") * F.lit(float(len(cols)))), 2).alias("row_null_pct_mean"),
    )


def dq_null_mask(coerced: DataFrame) -> DataFrame:
    """record_id and a ``<col>_is_null`` flag for every telemetry column."""
    return coerced.select(ROW_ID, *[F.col(c).isNull().alias(f"{c}_is_null") for c in telemetry_columns(coerced)])


def exact_duplicate_count(coerced: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows minus distinct rows over the telemetry columns (NULL equals NULL), per ``by`` group."""
    cols = telemetry_columns(coerced)
    groups = coerced.groupBy(*by, *cols).agg(F.count(F.lit(1)).alias("_c"))
    return groups.groupBy(*by).agg(F.coalesce(F.sum(F.col("_c") - F.lit(1)), F.lit(0)).cast("long").alias("exact_duplicates"))


def dq_exact_duplicates(coerced: DataFrame) -> DataFrame:
    out = exact_duplicate_count(coerced)
    # An empty table has no groups; report 0 then.
    return out.unionByName(out.sparkSession.createDataFrame([(0,)], "exact_duplicates long")).agg(
        F.max("exact_duplicates").alias("exact_duplicates")
    )


def dq_key_duplicates(coerced: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Rows minus distinct keys, NULL equal to NULL; 0 when a key column is absent."""
    if any(k not in coerced.columns for k in keys):
        return coerced.sparkSession.createDataFrame([(0,)], "key_duplicates long")
    per_key = coerced.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    return per_key.agg(F.coalesce(F.sum(F.col("_c") - F.lit(1)), F.lit(0)).cast("long").alias("key_duplicates"))


def near_duplicate_flags(coerced: DataFrame, seconds: float = 5.0, key: str = "device_id", ts: str = TS, block_rows: int | None = None) -> DataFrame:
    """record_id with ``near_duplicate``: gap to the device's previous report in (0, seconds]."""
    rows = coerced.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(ROW_ID, key, ts)

    def compute(ordered, frame, x):
        gap = F.unix_micros(F.col(ts)) - F.lag(F.unix_micros(F.col(ts))).over(ordered)
        return {"near_duplicate": F.coalesce((gap > 0) & (gap <= F.lit(int(seconds * 1_000_000))), F.lit(False))}

    return trailing_frames(rows, [ts, ROW_ID], compute, size=2, partition_by=[key], block_rows=block_rows)


def dq_near_duplicates(coerced: DataFrame, seconds: float = 5.0, block_rows: int | None = None) -> DataFrame:
    flags = near_duplicate_flags(coerced, seconds, block_rows=block_rows)
    return flags.agg(count_true(F.col("near_duplicate")).alias("near_duplicates"))


def range_violation_exprs(df: DataFrame, rules: Mapping[str, tuple]) -> dict[str, Column]:
    out = {}
    for c, (lo, hi) in rules.items():
        if c not in df.columns:
            continue
        cond = F.lit(False)
        if lo is not None:
            cond = cond | (F.col(c) < F.lit(lo))
        if hi is not None:
            cond = cond | (F.col(c) > F.lit(hi))
        out[c] = count_true(cond)
    return out


def dq_range_violations(raw: DataFrame, rules: Mapping[str, tuple] = RANGE_RULES) -> DataFrame:
    """Per rule, values strictly outside the bounds; NULL is not a violation."""
    parsed = coerce_numeric(raw)
    exprs = range_violation_exprs(parsed, rules)
    agg = parsed.agg(*[e.alias(f"v_{c}") for c, e in exprs.items()])
    return _long(agg, [(c, F.col(f"v_{c}")) for c in exprs], ["column_name", "violations"])


def category_violation_exprs(df: DataFrame, rules=CATEGORY_RULES) -> dict[str, Column]:
    return {
        name: count_true(F.col(c).isNull() | ~F.col(c).isin(*valid)) if c in df.columns else F.lit(0).cast("long")
        for name, (c, valid) in rules.items()
    }


def dq_category_violations(raw: DataFrame, rules=CATEGORY_RULES) -> DataFrame:
    """SoC and storage-tier values outside their allowed sets; NULL and empty text violate."""
    exprs = category_violation_exprs(raw, rules)
    agg = raw.agg(*[e.alias(f"v_{n}") for n, e in exprs.items()])
    return _long(agg, [(n, F.col(f"v_{n}")) for n in exprs], ["check_name", "violations"])


def dq_timestamp_checks(raw: DataFrame, as_of: datetime = AS_OF, oldest: datetime = OLDEST) -> DataFrame:
    """Share of parseable event times and counts of future and implausibly old ones."""
    parsed = coerce_timestamp(raw.select(TS))
    return parsed.agg(
        round_half_even(F.try_divide(count_true(F.col(TS).isNotNull()) * F.lit(100.0), F.count(F.lit(1))), 2).alias("parsed_pct"),
        count_true(F.col(TS) > F.lit(as_of)).alias("future_ts"),
        count_true(F.col(TS) < F.lit(oldest)).alias("old_ts"),
    )


def quality_counts(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` group: rows, NULL cells, range and category violations and exact duplicates."""
    coerced = coerce(raw)
    cols = telemetry_columns(raw)
    rng = range_violation_exprs(coerced, RANGE_RULES)
    cat = category_violation_exprs(coerced)
    counts = coerced.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        sum(count_true(F.col(c).isNull()) for c in cols).alias("null_cells"),
        sum(rng.values()).alias("range_violations"),
        sum(cat.values()).alias("category_violations"),
    )
    dups = exact_duplicate_count(coerced.select(*by, *cols), by)
    if by:
        counts = counts.join(dups, list(by), "left")
    else:
        counts = counts.crossJoin(dups)
    return counts.withColumns(
        {
            "exact_duplicates": F.coalesce(F.col("exact_duplicates"), F.lit(0)),
            "_cells": F.lit(len(cols)),
            "_rules": F.lit(max(len(rng), 1)),
            "_cats": F.lit(len(CATEGORY_RULES)),
        }
    )


SCORE_COMPONENTS = ("completeness", "validity", "uniqueness", "consistency", "overall_dq_score")


def score_columns() -> dict[str, Column]:
    n = F.col("rows").cast("double")
    comp = F.lit(100.0) * (F.lit(1.0) - F.col("null_cells") / F.greatest(n * F.col("_cells"), F.lit(1.0)))
    val = F.lit(100.0) - F.lit(100.0) * F.col("range_violations") / F.greatest(n * F.col("_rules"), F.lit(1.0))
    uniq = F.lit(100.0) * (F.lit(1.0) - F.col("exact_duplicates") / F.greatest(n, F.lit(1.0)))
    cons = F.lit(100.0) - F.lit(100.0) * F.col("category_violations") / F.greatest(n * F.col("_cats"), F.lit(1.0))
    overall = (comp + val + uniq + cons) / F.lit(4.0)
    raw = {"completeness": comp, "validity": val, "uniqueness": uniq, "consistency": cons, "overall_dq_score": overall}
    return {k: round_half_even(v, 2) for k, v in raw.items()}


def dq_score(raw: DataFrame) -> DataFrame:
    """(component, score) for the four components and their mean, 0 to 100."""
    scored = quality_counts(raw).select(*[v.alias(k) for k, v in score_columns().items()])
    return _long(scored, [(k, F.col(k)) for k in SCORE_COMPONENTS], ["component", "score"])


def dq_score_by_file(raw: DataFrame, by: str = "source_file") -> DataFrame:
    """The quality score of each landed file, duplicates counted within the file only."""
    counts = quality_counts(raw, [by])
    return counts.select(by, "rows", *[v.alias(k) for k, v in score_columns().items()])


COLLECTOR_PATTERN = r"(collector-[^/]+)"


def dq_score_by_collector(raw: DataFrame) -> DataFrame:
    """The quality score of each collector, named in the landing path (``.../collector-7/...``).

    Lines whose path names no collector form the group ``unknown``. Duplicates
    count within a collector only.
    """
    named = raw.withColumn(
        "collector", F.coalesce(F.nullif(F.regexp_extract("source_file", COLLECTOR_PATTERN, 1), F.lit("")), F.lit("unknown"))
    )
    counts = quality_counts(named, ["collector"])
    return counts.select("collector", "rows", *[v.alias(k) for k, v in score_columns().items()]).orderBy("overall_dq_score", "collector")


@dataclass
class QualityReport:
    """All validation outputs; each is a small DataFrame except the parsed table."""

    schema_diff: DataFrame
    coercion: DataFrame
    null_by_column: DataFrame
    null_summary: DataFrame
    exact_duplicates: DataFrame
    key_duplicates: DataFrame
    near_duplicates: DataFrame
    range_violations: DataFrame
    category_violations: DataFrame
    timestamp_checks: DataFrame
    score: DataFrame
    parsed: DataFrame

    def long_view(self) -> DataFrame:
        """(check, subject, value) rows of every count and score."""
        parts = [
            self.coercion.select(F.lit("bad_tokens").alias("check"), F.col("column_name").alias("subject"), F.col("bad_token_count").cast("double").alias("value")),
            self.null_by_column.select(F.lit("null_pct").alias("check"), "column_name", "null_pct"),
            self.null_summary.select(F.lit("null_summary").alias("check"), F.lit("device_id_null_pct"), "device_id_null_pct"),
            self.null_summary.select(F.lit("null_summary").alias("check"), F.lit("row_null_pct_mean"), "row_null_pct_mean"),
            self.exact_duplicates.select(F.lit("duplicates").alias("check"), F.lit("exact_duplicates"), F.col("exact_duplicates").cast("double")),
            self.key_duplicates.select(F.lit("duplicates").alias("check"), F.lit("key_duplicates"), F.col("key_duplicates").cast("double")),
            self.near_duplicates.select(F.lit("duplicates").alias("check"), F.lit("near_duplicates"), F.col("near_duplicates").cast("double")),
            self.range_violations.select(F.lit("range_violations").alias("check"), "column_name", F.col("violations").cast("double")),
            self.category_violations.select(F.lit("category_violations").alias("check"), "check_name", F.col("violations").cast("double")),
            self.timestamp_checks.select(F.lit("timestamps").alias("check"), F.lit("parsed_pct"), "parsed_pct"),
            self.timestamp_checks.select(F.lit("timestamps").alias("check"), F.lit("future_ts"), F.col("future_ts").cast("double")),
            self.timestamp_checks.select(F.lit("timestamps").alias("check"), F.lit("old_ts"), F.col("old_ts").cast("double")),
            self.score.select(F.lit("dq_score").alias("check"), "component", "score"),
            self.schema_diff.select(F.lit("schema").alias("check"), F.concat_ws(":", "table_name", "column_name"), F.lit(None).cast("double")),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.union(p.toDF(*out.columns))
        return out


def dq_report(raw: DataFrame, table_name: str = "telemetry_raw") -> QualityReport:
    """Run every validation check on a landed table."""
    coerced = coerced_table(raw)
    return QualityReport(
        schema_diff=dq_schema_diff(raw.sparkSession, {table_name: raw}),
        coercion=dq_coercion_report(raw),
        null_by_column=dq_null_by_column(coerced),
        null_summary=dq_null_summary(coerced),
        exact_duplicates=dq_exact_duplicates(coerced),
        key_duplicates=dq_key_duplicates(coerced),
        near_duplicates=dq_near_duplicates(coerced),
        range_violations=dq_range_violations(raw),
        category_violations=dq_category_violations(raw),
        timestamp_checks=dq_timestamp_checks(raw),
        score=dq_score(raw),
        parsed=coerced,
    )


@dataclass(frozen=True)
class QualityRules:
    """What a caller expects of a table; a rule set left out is the telemetry's own.

    ``ranges`` maps a numeric column to its (lowest, highest) allowed value, None for no bound.
    ``categories`` maps a text column to its allowed values.
    """

    expected_columns: Sequence[str] = TELEMETRY_COLUMNS
    numeric_columns: Sequence[str] = NUMERIC_COLUMNS
    ranges: Mapping[str, tuple] = field(default_factory=lambda: dict(RANGE_RULES))
    categories: Mapping[str, Sequence[str]] = field(default_factory=lambda: {"soc_model": VALID_SOCS, "storage_tier": VALID_STORAGE_TIERS})


def check_by_rules(raw: DataFrame, rules: QualityRules = QualityRules()) -> tuple[DataFrame, DataFrame]:
    """(report, parsed): the (check_name, subject, value) rows of every check, and the table as parsed for it.

    Numeric columns and the event time are parsed, the others stay as landed; landing columns
    are not checked. One pass over the table gives all counts but the duplicate rows. Bounds are
    allowed values and NULL is in range, but NULL is no allowed category. Rules for columns
    that the table lacks report no violations. Scores are those of :func:`dq_score` under these rules.
    """
    columns = [c for c in raw.columns if c not in LANDING_COLUMNS]
    numeric = [c for c in rules.numeric_columns if c in columns]
    landed = raw.withColumns({f"_landed_{c}": F.col(c).isNotNull() for c in numeric})
    parsed = coerce_numeric(coerce_timestamp(landed), numeric)

    ranges = range_violation_exprs(raw.select(*columns), rules.ranges)
    categories = category_violation_exprs(raw.select(*columns), {c: (c, valid) for c, valid in rules.categories.items()})
    total = lambda counts: sum(counts, F.lit(0))
    counts = parsed.agg(
        F.count(F.lit(1)).alias("rows"),
        total(count_true(F.col(c).isNull()) for c in columns).alias("null_cells"),
        *[count_true(F.col(f"_landed_{c}") & F.col(c).isNull()).alias(f"bad:{c}") for c in numeric],
        *[violations.alias(f"range:{c}") for c, violations in ranges.items()],
        *[violations.alias(f"category:{c}") for c, violations in categories.items()],
    )
    distinct = parsed.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    duplicates = distinct.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("exact_duplicates"))
    scored = counts.crossJoin(F.broadcast(duplicates)).withColumns(  # one row each
        {
            "range_violations": total(F.col(f"range:{c}") for c in ranges),
            "category_violations": total(F.col(f"category:{c}") for c in categories),
            "_cells": F.lit(len(columns)),
            "_rules": F.lit(max(len(rules.ranges), 1)),
            "_cats": F.lit(max(len(rules.categories), 1)),
        }
    )
    results = [("missing_column", c, F.lit(1)) for c in rules.expected_columns if c not in columns]
    results += [("extra_column", c, F.lit(1)) for c in columns if c not in rules.expected_columns]
    results += [("bad_tokens", c, F.col(f"bad:{c}")) for c in numeric]
    results += [("range_violations", c, F.col(f"range:{c}") if c in ranges else F.lit(0)) for c in rules.ranges]
    results += [("category_violations", c, F.col(f"category:{c}")) for c in categories]
    results += [("score", component, score) for component, score in score_columns().items()]
    report = _long(scored, [(check, subject, value.cast("double")) for check, subject, value in results], ["check_name", "subject", "value"])
    return report, parsed.select(*raw.columns)
