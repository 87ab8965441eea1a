"""Offset bookkeeping over a topic log: per-batch ranges, positions and gaps.

Range semantics: for batch ``b`` and partition ``p``, ``until`` is the next
offset to read after the batch -- the running maximum of ``offset + 1`` over
batches up to ``b``, never below the partition's start -- and ``from`` is the
previous batch's ``until`` (the start for the first batch).  Idle partitions
therefore report ``from == until``, and after an offset gap ``until - from``
exceeds the number of rows read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]


def batch_grid(partitions: DataFrame, first_batch: int, last_batch: int) -> DataFrame:
    """Every ``(topic, partition)`` of ``partitions`` paired with every batch in the span.

    Generated by exploding a batch sequence per partition row; the output is
    the requested grid itself, not an intermediate product.
    """
    return partitions.select(
        *PARTITION,
        F.explode(F.sequence(F.lit(first_batch).cast("long"), F.lit(last_batch).cast("long"))).alias("batch_id"),
    )


def batch_offset_summary(records: DataFrame) -> DataFrame:
    """``topic, partition, batch_id, lo, hi``: smallest and greatest offset of each batch and partition.

    The only pass over the log that range reports need: min and max are
    idempotent (repeated deliveries change nothing) and combine map-side, so
    one row per task, partition and batch is shuffled.  Everything else --
    log starts, the partition list, ranges from any start -- derives from it.
    """
    return records.groupBy(*PARTITION, "batch_id").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))


def archive_offset_ranges(summary: DataFrame, first_batch: int, last_batch: int, positions: DataFrame | None = None,
                          clamp_to_log_start: bool = True) -> DataFrame:
    """``batch_id, topic, partition, from_offset, until_offset`` for every batch and archived partition.

    One pass over the batch summary: a window per partition finds the log
    start (or the supplied position, optionally clamped to it), the running
    ``until`` at each batch with records, and the next such batch; each row
    is then spread over the idle batches up to that next batch (and the first
    row also over the idle batches before it).  No grid, no second scan.
    """
    part = Window.partitionBy(*PARTITION)
    rows = summary.withColumn("_log_start", F.min("lo").over(part))
    start = F.col("_log_start")
    if positions is not None:
        pos = positions.select(*PARTITION, F.col("next_offset").alias("_pos"))
        rows = rows.join(pos, on=PARTITION, how="left")
        start = F.coalesce(F.col("_pos"), F.col("_log_start"))
        if clamp_to_log_start:
            start = F.greatest(start, F.col("_log_start"))
    rows = rows.withColumn("start", start)
    ordered = part.orderBy("batch_id")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    high = F.when(F.col("hi") >= F.col("start"), F.col("hi") + 1)
    rows = rows.select(*PARTITION, "batch_id", "start", F.greatest(F.col("start"), F.max(high).over(running)).alias("_until"))
    rows = rows.select(
        "*", F.lag("_until").over(ordered).alias("_prev"), F.lead("batch_id").over(ordered).alias("_next")
    )
    lo = F.when(F.col("_prev").isNull(), F.lit(first_batch)).otherwise(F.greatest(F.col("batch_id"), F.lit(first_batch)))
    hi = F.least(F.coalesce(F.col("_next") - 1, F.lit(last_batch)), F.lit(last_batch))
    span = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
    spread = rows.select("*", F.explode(span).alias("_b"))
    before = F.col("_b") < F.col("batch_id")
    at = F.col("_b") == F.col("batch_id")
    return spread.select(
        F.col("_b").alias("batch_id"), *PARTITION,
        F.when(before, F.col("start")).when(at, F.coalesce(F.col("_prev"), F.col("start")))
        .otherwise(F.col("_until")).alias("from_offset"),
        F.when(before, F.col("start")).otherwise(F.col("_until")).alias("until_offset"),
    )


def offset_ranges(summary: DataFrame, starts: DataFrame, first_batch: int, last_batch: int) -> DataFrame:
    """``batch_id, topic, partition, from_offset, until_offset`` for every batch and partition of ``starts``.

    Used where the partition set comes from a positions table rather than the
    log itself (a micro-batch sees only the partitions that had records).

    Reading starts at each partition's ``start`` (inclusive), so a batch reads
    something exactly when its greatest offset is at or after the start, and
    then ``until`` is that offset + 1.  The grid rows are unioned with the
    per-batch highs so one aggregate yields one row per cell; the running
    maximum then runs per partition over one row per batch.
    """
    highs = summary.join(starts.select(*PARTITION, "start"), on=PARTITION, how="inner").select(
        *PARTITION, "batch_id", F.when(F.col("hi") >= F.col("start"), F.col("hi") + 1).alias("_high")
    )
    grid = batch_grid(starts.select(*PARTITION), first_batch, last_batch).withColumn(
        "_high", F.lit(None).cast("long")
    )
    cells = highs.unionByName(grid).groupBy(*PARTITION, "batch_id").agg(F.max("_high").alias("_high"))
    cells = cells.where(F.col("batch_id").between(first_batch, last_batch))
    cells = cells.join(starts.select(*PARTITION, "start"), on=PARTITION, how="inner")
    running = Window.partitionBy(*PARTITION).orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ordered = Window.partitionBy(*PARTITION).orderBy("batch_id")
    until = F.greatest(F.col("start"), F.max("_high").over(running))
    with_until = cells.select("batch_id", *PARTITION, "start", until.alias("until_offset"))
    return with_until.select(
        "batch_id", *PARTITION,
        F.coalesce(F.lag("until_offset").over(ordered), F.col("start")).alias("from_offset"),
        "until_offset",
    )


def partitions_per_batch(ranges: DataFrame) -> DataFrame:
    """``batch_id, n_partitions``: partitions in each batch, idle ones included."""
    return ranges.groupBy("batch_id").agg(F.count(F.lit(1)).cast("int").alias("n_partitions"))


def final_positions(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Per partition of ``starts``: the next offset after reading every record at or after its start."""
    highs = records.groupBy(*PARTITION).agg(F.max("offset").alias("_max"))
    joined = starts.join(highs, on=PARTITION, how="left")
    read_high = F.when(F.col("_max") >= F.col("start"), F.col("_max") + 1)
    return joined.select(*PARTITION, F.greatest(F.col("start"), read_high).alias("next_offset"))


def offset_gaps(records: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Maximal runs of absent offsets strictly inside each partition's offset span.

    A single partition may hold a large share of the log, so offsets are
    spread over ``(topic, partition, offset // bucket_size)`` tasks: gaps are
    found between neighbours inside each bucket, and between the last offset
    of one non-empty bucket and the first of the next through a per-bucket
    summary that is tiny compared with the log.
    """
    bucket = F.floor(F.col("offset") / F.lit(bucket_size)).cast("long")
    offs = records.select(*PARTITION, "offset", bucket.alias("_bucket")).repartition(
        *PARTITION, "_bucket"
    ).distinct()
    inner_w = Window.partitionBy(*PARTITION, "_bucket").orderBy("offset")
    inner = offs.select(
        *PARTITION,
        (F.col("offset") + 1).alias("gap_from"),
        F.lead("offset").over(inner_w).alias("gap_until"),
    )
    summary = offs.groupBy(*PARTITION, "_bucket").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    outer_w = Window.partitionBy(*PARTITION).orderBy("_bucket")
    outer = summary.select(
        *PARTITION,
        (F.lag("_hi").over(outer_w) + 1).alias("gap_from"),
        F.col("_lo").alias("gap_until"),
    )
    gaps = inner.unionByName(outer).where(
        F.col("gap_until").isNotNull() & (F.col("gap_until") > F.col("gap_from"))
    )
    return gaps.select(*PARTITION, "gap_from", "gap_until", (F.col("gap_until") - F.col("gap_from")).alias("n_missing"))


def positions_as_of_batches(commits: DataFrame, partitions: DataFrame, origin_us: int, interval_s: int,
                            first_batch: int, last_batch: int) -> DataFrame:
    """``batch_id, group_id, topic, partition, next_offset``: each group's position after every batch.

    The position after batch ``b`` is the winning commit (latest
    ``committed_at``, then greater offset, then greater id) among those made
    before the batch ended; null before the group's first commit.  An as-of
    join done as one ordered pass: commit rows and per-batch rows of each
    (group, partition) are unioned and a running maximum carries the winning
    commit forward -- a group/partition holds one row per batch plus its commits.
    """
    from streamtally.functions.timeline import interval_index

    keyed = commits.join(partitions.select(*PARTITION), on=PARTITION, how="inner")
    commit_rows = keyed.select(
        "group_id", *PARTITION,
        F.greatest(interval_index("committed_at", origin_us, interval_s), F.lit(first_batch)).alias("batch_id"),
        F.lit(0).alias("_tick"),
        F.struct("committed_at", "next_offset", "commit_id").alias("_commit"),
    ).where(F.col("batch_id") <= last_batch)
    pairs = keyed.select("group_id", *PARTITION).distinct()
    ticks = pairs.select(
        "group_id", *PARTITION,
        F.explode(F.sequence(F.lit(first_batch).cast("long"), F.lit(last_batch).cast("long"))).alias("batch_id"),
        F.lit(1).alias("_tick"),
        F.lit(None).cast(commit_rows.schema["_commit"].dataType).alias("_commit"),
    )
    w = Window.partitionBy("group_id", *PARTITION).orderBy("batch_id", "_tick").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carried = commit_rows.unionByName(ticks).select(
        "batch_id", "group_id", *PARTITION, "_tick", F.max("_commit").over(w).alias("_best")
    )
    return carried.where(F.col("_tick") == 1).select(
        "batch_id", "group_id", *PARTITION, F.col("_best.next_offset").alias("next_offset")
    )


def archive_integrity(records: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """``topic, partition, offset, issue``: records that break the archive's guarantees.

    * ``copies_differ`` -- a record archived more than once whose copies are
      not identical (one aggregate per record key; a key holds its copies only);
    * ``batch_regression`` -- a record whose archive batch is smaller than the
      batch of some smaller offset in its partition.  The running maximum of
      the batch over offsets is computed per offset bucket, and the maximum of
      all earlier buckets comes from a per-bucket summary, so a partition that
      holds a large share of the log is spread over many tasks.
    """
    row = F.struct(*[c for c in records.columns])
    per_key = records.groupBy(*PARTITION, "offset").agg(
        F.min(row).eqNullSafe(F.max(row)).alias("_alike"), F.max("batch_id").alias("batch_id")
    )
    differ = per_key.where(~F.col("_alike")).select(*PARTITION, "offset", F.lit("copies_differ").alias("issue"))

    keyed = per_key.select(*PARTITION, "offset", "batch_id",
                           F.floor(F.col("offset") / F.lit(bucket_size)).cast("long").alias("_bucket"))
    inner_w = Window.partitionBy(*PARTITION, "_bucket").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    within = keyed.withColumn("_before", F.max("batch_id").over(inner_w))
    buckets = keyed.groupBy(*PARTITION, "_bucket").agg(F.max("batch_id").alias("_bmax"))
    outer_w = Window.partitionBy(*PARTITION).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = buckets.select(*PARTITION, "_bucket", F.max("_bmax").over(outer_w).alias("_earlier"))
    joined = within.join(earlier, on=[*PARTITION, "_bucket"], how="inner")
    regress = joined.where(F.col("batch_id") < F.greatest("_before", "_earlier")).select(
        *PARTITION, "offset", F.lit("batch_regression").alias("issue")
    )
    return differ.unionByName(regress)
