"""Small column-expression helpers shared by all operators.

All of them build JVM-side expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: ColumnLike) -> Column:
    """NULL for NaN and +/- infinity, the value otherwise."""
    c = col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def safe_ratio(num: ColumnLike, den: ColumnLike) -> Column:
    """num / den, NULL when an operand is NULL, the divisor is 0 or the result is not finite."""
    return finite_or_null(F.try_divide(col(num).cast("double"), col(den).cast("double")))


def flag(cond: Column) -> Column:
    """A predicate that is false, never NULL, when a compared value is missing."""
    return F.coalesce(cond, F.lit(False))


def round_half_even(c: ColumnLike, digits: int) -> Column:
    """Round the binary double half-to-even at `digits` decimals (rint(x * 10^d) / 10^d)."""
    scale = float(10**digits)
    return F.rint(col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def count_true(cond: Column) -> Column:
    """Rows where the predicate holds, 0 when none."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)).cast("long"), F.lit(0).cast("long"))


def share_true(cond: Column) -> Column:
    """Share of rows where the predicate holds (a missing predicate counts as false)."""
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def any_true(flags: Iterable[Column]) -> Column:
    out = None
    for f in flags:
        out = f if out is None else (out | f)
    return flag(out) if out is not None else F.lit(False)


def seeded_hash(seed: int, *parts: ColumnLike | int | str) -> Column:
    """A 64-bit hash of the seed and the given values; stable across runs and partitionings.

    Strings name columns; ints are literals (a rule or tree number, say).
    """
    args = [F.lit(seed)] + [col(p) if isinstance(p, (str, Column)) else F.lit(p) for p in parts]
    return F.xxhash64(*args)


def seeded_uniform(seed: int, *parts) -> Column:
    """A uniform draw in [0, 1) derived from a seeded hash of the given values."""
    h = seeded_hash(seed, *parts)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def uniform_between(seed: int, lo: float, hi: float, *parts) -> Column:
    """A draw in [lo, hi] from a seeded hash."""
    return F.lit(float(lo)) + seeded_uniform(seed, *parts) * F.lit(float(hi - lo))
