"""Bounded training samples: which rows are drawn depends on their ids alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def sample_per_class(rows: DataFrame, label: str, most: int, key: str = "doc_id") -> DataFrame:
    """About `most` rows of every class at most (all rows of smaller classes), by a hash of `key`."""
    counts = rows.groupBy(label).agg(F.count("*").alias("n")).collect()
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_STEPS))
    wanted = F.lit(False)
    for row in counts:
        wanted = wanted | (F.col(label).eqNullSafe(F.lit(row[label])) & (draw < int(_STEPS * min(1.0, most / row["n"]))))
    return rows.where(wanted)


def fold(doc_id, folds: int):
    """The fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string")) % folds
