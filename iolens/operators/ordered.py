"""Global row positions and trailing row frames without a single-partition window.

``Window.orderBy(ts)`` with no partition key sends every row to one task. These
primitives keep the work spread out:

1. ``number_rows`` range-partitions the rows on the full sort key, sorts inside
   each partition, and numbers rows locally. The partitioned table is written
   to the checkpoint folder so that the per-partition counts and the rows agree.
   A running sum over the per-partition counts (one row per partition) gives
   each partition's offset, so every row gets its exact global position.
   Range partitioning splits on the whole key, so a hot device or a hot
   time range is cut into as many partitions as it needs.
2. ``trailing_frames`` cuts the numbered rows into fixed blocks of ``B`` rows
   and copies the last ``size - 1`` rows of every block into the next one.
   A window partitioned by block (and any group keys) then sees, for every
   row, exactly the rows a single global window would see. Copies are dropped
   afterwards. Extra rows: ``(size - 1) / B`` of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..session import materialize

POS = "_pos"
BLOCK = "_block"
COPY = "_copy"
DEFAULT_BLOCK_ROWS = 1 << 17


def range_partitions(df: DataFrame, num_partitions: int | None = None) -> int:
    """Range partitions for the sort: the caller's count, else the session's shuffle partitions.

    A cluster sizes ``spark.sql.shuffle.partitions`` for its data volume. The
    optimizer's size estimate is not used: over joined or derived plans it can
    exceed the real size by orders of magnitude and explode the task count.
    """
    if num_partitions:
        return int(num_partitions)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``_pos``, the 0-based position of each row in the order (partition_by, order_by).

    Positions are global: rows of one group are contiguous and ascending. The
    caller makes the key a total order (append a unique column as tie-break) when
    the order of ties matters. Rows without an order value, such as an event time,
    come last in their group. The result is checkpointed.
    """
    keys = [*[F.col(k).asc_nulls_first() for k in partition_by], *[F.col(k).asc_nulls_last() for k in order_by]]
    ranged = (
        df.repartitionByRange(range_partitions(df, num_partitions), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    ranged = materialize(ranged)
    # One row per partition: a bounded table, safe to order in one task and broadcast.
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(POS, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )


def trailing_frames(
    df: DataFrame,
    order_by: Sequence[str],
    compute: Callable[[WindowSpec, WindowSpec, Column], dict[str, Column]],
    *,
    size: int,
    partition_by: Sequence[str] = (),
    block_rows: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Evaluate window expressions over trailing frames of ``size`` rows.

    ``compute(ordered, frame, x)`` returns the new columns: ``ordered`` is the
    window of the row's group in sort order, ``frame`` the same window limited to
    the row and the ``size - 1`` rows before it, and ``x`` a numeric row position
    usable for slopes (only differences of ``x`` are meaningful). Frames never
    cross a change of the ``partition_by`` keys. The output has the input's rows
    and columns plus the computed ones.
    """
    block = int(block_rows or DEFAULT_BLOCK_ROWS)
    if block < size - 1 or block < 1:
        raise ValueError("block_rows must be at least size - 1")
    numbered = number_rows(df, order_by, partition_by, num_partitions=num_partitions)
    base = numbered.withColumn(BLOCK, F.floor(F.col(POS) / F.lit(block)).cast("long")).withColumn(COPY, F.lit(False))
    tail_start = block - (size - 1)
    copies = (
        base.where((F.col(POS) % F.lit(block)) >= F.lit(tail_start))
        .withColumn(BLOCK, F.col(BLOCK) + F.lit(1))
        .withColumn(COPY, F.lit(True))
    )
    both = base.unionByName(copies) if size > 1 else base
    ordered = Window.partitionBy(BLOCK, *partition_by).orderBy(POS)
    frame = ordered.rowsBetween(1 - size, 0)
    x = (F.col(POS) - F.col(BLOCK) * F.lit(block)).cast("double")
    new_cols = compute(ordered, frame, x)
    return both.withColumns(new_cols).where(~F.col(COPY)).drop(POS, BLOCK, COPY)


def span_frames(
    df: DataFrame,
    time_col: str,
    compute: Callable[[WindowSpec], dict[str, Column]],
    *,
    seconds: int,
    partition_by: Sequence[str],
    block_seconds: int | None = None,
) -> DataFrame:
    """Evaluate window expressions over the last ``seconds`` up to each row's own time.

    ``compute(frame)`` returns the new columns; ``frame`` holds the rows of the same group whose
    time is at most the row's own and later than it minus the span. Groups are cut into
    blocks of time (eight spans unless given), and the rows of a block's last span are copied
    into the next one, so a group with very many rows is spread over as many tasks as it has
    blocks. Every row must have a time. The output has the input's rows and columns plus the
    computed ones.
    """
    span, block = int(seconds * 1_000_000), int((block_seconds or 8 * seconds) * 1_000_000)
    if block < span:
        raise ValueError("block_seconds must be at least seconds")
    timed = df.withColumn("_at", F.unix_micros(time_col))
    number = ((F.col("_at") - F.pmod("_at", F.lit(block))) / F.lit(block)).cast("long")
    own = timed.withColumns({BLOCK: number, COPY: F.lit(False)})
    copies = own.where(F.pmod("_at", F.lit(block)) > F.lit(block - span)).withColumns({BLOCK: F.col(BLOCK) + 1, COPY: F.lit(True)})
    frame = Window.partitionBy(*partition_by, BLOCK).orderBy("_at").rangeBetween(1 - span, 0)
    return own.unionByName(copies).withColumns(compute(frame)).where(~F.col(COPY)).drop("_at", BLOCK, COPY)
