"""Incremental maintenance of the cleaned telemetry table.

``KeyedCleanTable`` merges batches of landed rows into the cleaned table on the
``(device_id, event_ts)`` key, exactly once and in any order:

* The lowest ``record_id`` of a key wins. Keys are stored with the row that decided them, so
  a row that comes later but landed earlier reopens its key: the row in the table is taken
  back and the new one stands in its place.
* Keys whose first row was dropped (no event time or write latency) are recorded as
  decided too, so rows that landed later never take their place.
* Rows and keys are stored by event date. A batch reads the decided keys of its own dates
  only, so a few clock faults years away cost two more dates, not the whole history.
* Every batch writes into a fresh folder and becomes visible with one empty marker file that
  names the batch and the folder. A batch that was committed is skipped, so a replay after a
  stop changes nothing; an unfinished attempt is never read. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import KEY_COLUMNS, ROW_ID, TS
from ..operators.cleaning import CLEAN_COLUMNS, clamp_ranges, coerce, drop_incomplete, fill_unknown
from ..sources.publish import list_names, touch

CLEAN_SCHEMA = (
    "record_id bigint, run_id string, event_ts timestamp, device_id string, device_name string, storage_tier string, "
    "soc_model string, read_iops double, write_iops double, read_throughput_mb_s double, write_throughput_mb_s double, "
    "latency_read_p99_ms double, latency_write_p99_ms double, utilization_pct double, nvme_queue_depth double, "
    "cpu_usage_pct double, memory_usage_pct double, io_wait_pct double, host_writes_mb double, nand_writes_mb double, "
    "thermal_throttling_events double"
)
DATE = "event_date"
KEY_SCHEMA = "device_id string, event_ts timestamp, record_id bigint, event_date date"
QUARANTINE_SCHEMA = f"{CLEAN_SCHEMA}, reason string, ingested_at timestamp, source_file string"
LATE = "late"


def on_dates(dates: Sequence[date | None]) -> Column:
    """Rows of the given event dates; None stands for rows without an event time."""
    known = F.col(DATE).isin([d for d in dates if d is not None])
    return known | F.col(DATE).isNull() if None in dates else known


class KeyedCleanTable:
    """The cleaned telemetry table maintained batch by batch under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---------------------------------------------------------------- commits
    def _attempts(self) -> dict[str, str]:
        """The attempt that counts of every committed batch: should two runs commit one batch, the first by name."""
        attempts: dict[str, str] = {}
        for name in list_names(self.spark, f"{self.root}/_commits"):
            attempts.setdefault(name.rsplit("~", 1)[0], name)
        return attempts

    def _path(self, part: str, attempt: str) -> str:
        return f"{self.root}/{part}/attempt={attempt}"

    def committed(self, batch_id: str) -> bool:
        return batch_id in self._attempts()

    def _read(self, part: str, schema: str, batch_id: str | None = None) -> DataFrame:
        paths = [self._path(part, attempt) for batch, attempt in self._attempts().items() if batch_id in (None, batch)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{part}").parquet(*paths).drop("attempt")

    def table(self, dates: Sequence[date | None] | None = None) -> DataFrame:
        """The committed cleaned rows, of all event dates or the given ones."""
        rows, taken_back = self._read("rows", f"{CLEAN_SCHEMA}, {DATE} date"), self._read("taken_back", f"record_id bigint, {DATE} date")
        if dates is not None:
            rows, taken_back = rows.where(on_dates(dates)), taken_back.where(on_dates(dates))
        return rows.join(taken_back.select(ROW_ID), ROW_ID, "left_anti").select(*CLEAN_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Parsed rows that were held back and not released since, with the reason."""
        return self._read("quarantine", QUARANTINE_SCHEMA).join(self._read("released", "record_id bigint"), ROW_ID, "left_anti")

    def decided_keys(self, batch_id: str | None = None) -> DataFrame:
        """Keys with the row that decided them, of all batches or one; a reopened key has one row per decision."""
        return self._read("keys", KEY_SCHEMA, batch_id)

    # ---------------------------------------------------------------- merge
    def merge(
        self,
        batch: DataFrame,
        batch_id: str | None = None,
        quarantine: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None,
    ) -> bool:
        """Merge one batch of landed rows; returns False when the batch was already committed.

        ``quarantine`` optionally splits the parsed batch into (eligible rows,
        quarantined rows with a ``reason``) before any key is decided.
        """
        if batch_id is None:
            bounds = batch.agg(F.min(ROW_ID), F.max(ROW_ID)).first()
            batch_id = f"{bounds[0]}-{bounds[1]}"
        batch_id = str(batch_id)
        if self.committed(batch_id):
            return False
        parsed, held = coerce(batch), None
        if quarantine is not None:
            parsed, held = quarantine(parsed)
        self._commit(batch_id, parsed, held=held)
        return True

    def backfill(self, reason: str = LATE) -> bool:
        """Merge the rows held back for ``reason`` as if they had come in time; returns False when there are none.

        They leave the quarantine in the same commit; rows held back for other reasons stay.
        """
        released = self.quarantine().where(F.col("reason") == reason)
        bounds = released.agg(F.min(ROW_ID), F.max(ROW_ID), F.count(ROW_ID)).first()
        if not bounds[2]:
            return False
        self._commit(f"{reason}-{'-'.join(map(str, bounds))}", released, released=released.select(ROW_ID))
        return True

    def _commit(self, batch_id: str, parsed: DataFrame, held: DataFrame | None = None, released: DataFrame | None = None) -> None:
        attempt = f"{batch_id}~{uuid.uuid4().hex}"
        dated = lambda rows: rows.withColumn(DATE, F.to_date(TS))

        firsts = dated(parsed.groupBy(*KEY_COLUMNS).agg(F.min(ROW_ID).alias(ROW_ID)))
        # One value per day of event times.
        dates = [r[0] for r in firsts.select(DATE).distinct().collect()]
        decided = self.decided_keys().where(on_dates(dates)).groupBy(*KEY_COLUMNS).agg(F.min(ROW_ID).alias("decided_by"))
        known = decided.select("decided_by", *[F.col(k).alias(f"known_{k}") for k in KEY_COLUMNS])
        same_key = [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in KEY_COLUMNS]
        won = firsts.join(known, same_key, "left").where(F.col("decided_by").isNull() | (F.col(ROW_ID) < F.col("decided_by")))
        won.select(*KEY_COLUMNS, ROW_ID, "decided_by", DATE).hint("rebalance", DATE).write.partitionBy(DATE).parquet(self._path("keys", attempt))

        won = self.spark.read.schema(f"{KEY_SCHEMA}, decided_by bigint").parquet(self._path("keys", attempt))
        rows = fill_unknown(clamp_ranges(drop_incomplete(parsed.join(won.select(ROW_ID), ROW_ID, "left_semi")))).select(*CLEAN_COLUMNS)
        dated(rows).hint("rebalance", DATE).write.partitionBy(DATE).parquet(self._path("rows", attempt))
        reopened = won.where(F.col("decided_by").isNotNull()).select(F.col("decided_by").alias(ROW_ID), DATE)
        reopened.write.parquet(self._path("taken_back", attempt))
        nothing = self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        (nothing if held is None else held.select(*nothing.columns)).write.parquet(self._path("quarantine", attempt))
        (nothing if released is None else released).select(ROW_ID).write.parquet(self._path("released", attempt))
        touch(self.spark, f"{self.root}/_commits/{attempt}")
