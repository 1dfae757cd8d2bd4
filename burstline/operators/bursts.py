"""Recording bursts and running recording stats, computed as a segmented scan.

Per user, in record order ``(arrival_ms, seq, sensor, kafka_partition)``:

* ``gap_ms`` is the arrival time since the user's previous record (0 for the
  first). A gap of ``gap_ms`` (5 s) or more resets: ``is_reset``.
* ``burst_no`` counts the resets so far, from 0; ``is_burst_start`` marks the
  first row of every burst.
* ``count`` is 1 on the user's first record, the previous count + 1 after a
  short gap, and 0 on a reset record.
* ``elapsed_cs`` (hundredths of a second) adds ``(gap + 5) div 10`` after a
  short gap and is 0 on a reset record; ``inc_cs`` is that per-row step.
* ``rate`` is ``count * 100 / elapsed_cs`` readings per second, NULL when no
  time has elapsed.

A plain window per user would put a user's whole history into one task, and
one account may hold a large share of all rows. The scan is therefore split
into arrival-time buckets no wider than the reset gap. Inside such a bucket
no gap can reach the reset threshold, so a bucket can only reset at its first
row. Every ``(user, bucket)`` is an independent window task; a per-bucket
summary (first and last arrival, rows, elapsed steps) is scanned per user to
carry count and elapsed time across buckets, and the carry is joined back.
A bucket holds at most one gap-width of a user's rows, and the per-user
summary scan at most one row per gap-width of time, whatever the user's share
of the data. The rows are shuffled once on ``(user_id, bucket)``; the
summary branch shuffles only the order columns, and the carry is small.

The scan can start from stored state instead of a user's first record:
``burst_state`` keeps where each user stands after the last record, as one row
per user. It enters the scan as a bucket before all others, so a run over new
rows gives what a run over the whole history would give for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstline import schemas
from burstline.functions.display import format_clock, format_rate, format_seconds
from burstline.operators.merge import keyed

_BURST_COLUMNS = ["gap_ms", "is_reset", "burst_no"]

#: Where each user stands after the last record: the state that a later scan starts from.
STATE_COLUMNS = ["count", "elapsed_cs", "burst_no", "last_arrival_ms"]
_BEFORE_ALL = -(2 ** 63)


def _int(c: Column) -> Column:
    return c.cast("long")


def _step(gap: Column) -> Column:
    """Elapsed hundredths added by a short gap: the gap rounded to 10 ms, half up."""
    return F.floor((gap + 5) / 10).cast("long")


def annotate_bursts(readings: DataFrame, gap_ms: int = schemas.RESET_GAP_MS,
                    bucket_ms: int | None = None, key: str = "user_id",
                    order: list[str] | None = None, state: DataFrame | None = None,
                    clock: str = "arrival_ms") -> DataFrame:
    """Add ``gap_ms, is_reset, is_burst_start, burst_no, count, elapsed_cs, inc_cs, rate`` to keyed rows.

    ``order`` must start with ``arrival_ms``. ``bucket_ms`` (default and
    maximum: ``gap_ms``) sets the bucket width. Rows with a NULL key are
    dropped. One output row per input row.

    ``state`` (the key and ``STATE_COLUMNS``, one row per key) continues an earlier scan; keys
    without a row start anew. Gaps are measured on ``clock``, which must not run backwards in
    record order nor start before the state's last arrival.
    """
    order = list(order or schemas.RECORD_ORDER)
    if order[0] != "arrival_ms":
        raise ValueError("record order must start with arrival_ms")
    gap_ms = int(gap_ms)
    width = max(1, min(int(bucket_ms or gap_ms), gap_ms))
    rows = readings.where(F.col(key).isNotNull()).withColumn(
        "_bucket", F.floor(F.col(clock) / F.lit(width)).cast("long"))

    part = [key, "_bucket"]
    w = Window.partitionBy(*part).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag(clock).over(w)
    local = (rows
             .withColumn("_gap", F.col(clock) - prev)
             .withColumn("_inc", F.coalesce(_step(F.col("_gap")), F.lit(0).cast("long")))
             .withColumn("_first", F.col("_gap").isNull())
             .withColumn("_pos", F.row_number().over(w).cast("long"))
             .withColumn("_cum_inc", _int(F.sum("_inc").over(running))))

    # One summary row per (user, bucket): the carry across buckets is scanned on these.
    buckets = local.groupBy(*part).agg(
        F.min(clock).alias("_first_arr"),
        F.max(clock).alias("_last_arr"),
        F.count(F.lit(1)).alias("_n"),
        _int(F.sum("_inc")).alias("_inc_local"),
        F.lit(0).cast("long").alias("_earlier_resets"))
    if state is not None:
        buckets = buckets.unionByName(state.select(
            key, F.lit(_BEFORE_ALL).cast("long").alias("_bucket"),
            F.col("last_arrival_ms").alias("_first_arr"), F.col("last_arrival_ms").alias("_last_arr"),
            F.col("count").alias("_n"), F.col("elapsed_cs").alias("_inc_local"),
            F.col("burst_no").alias("_earlier_resets")))
    by_user = Window.partitionBy(key).orderBy("_bucket")
    user_running = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_last = F.lag("_last_arr").over(by_user)
    buckets = (buckets
               .withColumn("_has_prev", prev_last.isNotNull())
               .withColumn("_first_gap", F.coalesce(F.col("_first_arr") - prev_last, F.lit(0).cast("long")))
               .withColumn("_reset", F.col("_first_gap") >= gap_ms)
               .withColumn("_inc_first", F.when(F.col("_reset"), F.lit(0).cast("long"))
                           .otherwise(_step(F.col("_first_gap"))))
               .withColumn("_seg", _int(F.sum(F.col("_reset").cast("int")).over(user_running)))
               .withColumn("_contrib_n", F.when(F.col("_reset"), F.col("_n") - 1).otherwise(F.col("_n")))
               .withColumn("_contrib_inc", F.when(F.col("_reset"), F.col("_inc_local"))
                           .otherwise(F.col("_inc_first") + F.col("_inc_local"))))
    seg_running = (Window.partitionBy(key, "_seg").orderBy("_bucket")
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    buckets = (buckets
               .withColumn("_end_n", _int(F.sum("_contrib_n").over(seg_running)))
               .withColumn("_end_inc", _int(F.sum("_contrib_inc").over(seg_running))))
    carry = buckets.select(
        key, "_bucket", "_has_prev", "_first_gap", "_reset", "_inc_first",
        (F.col("_seg") - F.col("_reset").cast("long")
         + _int(F.sum("_earlier_resets").over(user_running))).alias("_resets_before"),
        F.coalesce(F.lag("_end_n").over(by_user), F.lit(0).cast("long")).alias("_carry_n"),
        F.coalesce(F.lag("_end_inc").over(by_user), F.lit(0).cast("long")).alias("_carry_inc"))

    joined = local.join(carry, on=part, how="inner")
    reset = F.col("_reset")
    count = F.when(reset, F.col("_pos") - 1).otherwise(F.col("_carry_n") + F.col("_pos"))
    elapsed = F.when(reset, F.col("_cum_inc")).otherwise(F.col("_carry_inc") + F.col("_inc_first")
                                                          + F.col("_cum_inc"))
    out = joined.select(
        *[c for c in readings.columns],
        _int(F.when(F.col("_first"), F.col("_first_gap")).otherwise(F.col("_gap"))).alias("gap_ms"),
        (F.col("_first") & reset).alias("is_reset"),
        (F.col("_first") & (reset | ~F.col("_has_prev"))).alias("is_burst_start"),
        _int(F.col("_resets_before") + reset.cast("long")).alias("burst_no"),
        _int(count).alias("count"),
        _int(elapsed).alias("elapsed_cs"),
        _int(F.when(F.col("_first"), F.col("_inc_first")).otherwise(F.col("_inc"))).alias("inc_cs"),
    )
    return out.withColumn("rate", F.when(F.col("elapsed_cs") > 0,
                                         F.col("count") * F.lit(100.0) / F.col("elapsed_cs")))


def sessionize(readings: DataFrame, gap_ms: int = schemas.RESET_GAP_MS,
               bucket_ms: int | None = None) -> DataFrame:
    """Mark burst starts: readings columns plus ``gap_ms, is_reset, burst_no``."""
    annotated = annotate_bursts(readings, gap_ms, bucket_ms)
    return annotated.select(*readings.columns, *_BURST_COLUMNS)


def recording_stats(readings: DataFrame, gap_ms: int = schemas.RESET_GAP_MS,
                    bucket_ms: int | None = None) -> DataFrame:
    """One running-stats row per keyed reading: count, elapsed_cs and rate."""
    return annotate_bursts(readings, gap_ms, bucket_ms).select(*schemas.STATS_COLUMNS)


def _last_in_order(rows: DataFrame, columns: list[str], key: str = "user_id", more: dict[str, Column] | None = None) -> DataFrame:
    """The last row of each key in record order, by a partial (map-side) aggregation; ``more`` adds aggregates.

    A hot key is folded to one candidate per task before the shuffle, so no
    task ever holds a key's whole history.
    """
    # Copies of a record tie in record order; the fold reaches the last copy with the highest count.
    order_cols = [c for c in schemas.RECORD_ORDER + ["count"] if c in rows.columns]
    value_cols = [c for c in columns if c != key]
    order_key = F.struct(*[F.col(c) for c in order_cols])
    picked = rows.groupBy(key).agg(F.max_by(F.struct(*value_cols), order_key).alias("_last"),
                                   *(value.alias(name) for name, value in (more or {}).items()))
    return picked.select(key, *[F.col(f"_last.{c}").alias(c) for c in value_cols], *(more or {}))


def burst_state(annotated: DataFrame, clock: str = "arrival_ms", more: dict[str, Column] | None = None) -> DataFrame:
    """``user_id`` and ``STATE_COLUMNS`` after the last of these annotated rows, for users that have any.

    ``more`` adds named aggregates over the user's rows.
    """
    last = _last_in_order(annotated, ["user_id", "count", "elapsed_cs", "burst_no", clock], more=more)
    return last.withColumnRenamed(clock, "last_arrival_ms").select("user_id", *STATE_COLUMNS, *(more or {}))


def latest_stats(annotated: DataFrame) -> DataFrame:
    """Current stats per user: the user's last running-stats row in record order.

    Pass the output of :func:`annotate_bursts` so that ``kafka_partition`` can
    break the last tie of the record order.
    """
    return _last_in_order(annotated, schemas.STATS_COLUMNS).select(*schemas.STATS_COLUMNS)


def stats_as_of(annotated: DataFrame, as_of_ms: int) -> DataFrame:
    """Each user's stats as they stood at ``as_of_ms``, with the idle time since.

    Stats of a row depend only on earlier rows, so filtering the whole-input
    stats on arrival time gives the state at that instant.
    """
    before = annotated.where(F.col("arrival_ms") <= F.lit(int(as_of_ms)))
    last = latest_stats(before)
    return last.withColumn("idle_ms", F.lit(int(as_of_ms)) - F.col("arrival_ms"))


def stats_report(stats: DataFrame, compat: bool = True, tz: str = "UTC") -> DataFrame:
    """The published Stats text record of every stats row.

    ``clock`` is the reading's device time of day in ``tz``, ``time_sum_sec`` the elapsed
    seconds and ``count_per_second`` the rate, as text (see
    :mod:`burstline.functions.display`).
    """
    return stats.select(
        "user_id",
        "count",
        format_clock("time_ms", tz).alias("clock"),
        format_seconds("elapsed_cs").alias("time_sum_sec"),
        format_rate("count", "elapsed_cs", compat).alias("count_per_second"),
        "session_id",
    )


__all__ = ["annotate_bursts", "sessionize", "recording_stats", "burst_state", "latest_stats", "stats_as_of",
           "stats_report", "keyed"]
