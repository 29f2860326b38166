"""Per-station sequence operators: previous row, runs and exponential smoothing.

Rows are ordered per station by poll time, ties by the stamp text; absent
polls are not filled, so neighbours may be hours apart.

A window partitioned by station would put each station's whole history in
one task, and a hub station listed by every shard grows with the number of
shards. Instead each station's rows are cut into segments by UTC hour of
poll time: segments are contiguous slices of the station's order, so a busy
station spreads over as many tasks as it has hours. Each operator runs
inside the segments and then stitches segment boundaries with a summary of
one row per station and segment, whose size is bounded by stations times
hours of span. Segment ids are a pure function of the row, so every branch
of a plan, and every retried task, agrees on them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "stationcode"


def _order(ts: str, tie: str) -> list[Column]:
    return [F.col(ts).asc_nulls_first(), F.col(tie).asc_nulls_first()]


def station_order(key: str = KEY, ts: str = "poll_ts", tie: str = "timestamp") -> Window:
    """Whole-station order (for inputs known to be small per station)."""
    return Window.partitionBy(key).orderBy(*_order(ts, tie))


SEGMENT_SECONDS = 3600


def segment(df: DataFrame, key: str = KEY, ts: str = "poll_ts", tie: str = "timestamp",
            seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Tag each row with its segment: the poll time's bucket of ``seconds``
    (rows without a poll time form the first segment)."""
    return df.withColumn("_seg", F.floor(F.unix_seconds(F.col(ts)) / F.lit(seconds)))


def _in_segment(key: str, ts: str, tie: str) -> Window:
    return Window.partitionBy("_seg", key).orderBy(*_order(ts, tie))


def _segments_before(key: str) -> Window:
    return Window.partitionBy(key).orderBy("_seg")


def with_previous(df: DataFrame, columns: list[str], prefix: str = "prev_", key: str = KEY,
                  ts: str = "poll_ts", tie: str = "timestamp") -> DataFrame:
    """Add the previous row's values of ``columns`` within each station.

    Inside a segment the previous row comes from ``lag``; the first row of a
    segment takes the last row of the station's preceding segment.
    """
    seg = segment(df, key, ts, tie)
    w = _in_segment(key, ts, tie)
    carried = list(dict.fromkeys([ts, tie, *columns]))
    seg = seg.withColumn("_pos", F.row_number().over(w))
    for c in columns:
        seg = seg.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    last = seg.groupBy("_seg", key).agg(
        F.max(F.struct(*[F.col(c).alias(f"v{i}") for i, c in enumerate(carried)])).alias("_last")
    )
    before = last.select("_seg", key, F.lag("_last").over(_segments_before(key)).alias("_before"))
    out = seg.join(before, ["_seg", key], "left")
    for c in columns:
        i = carried.index(c)
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_pos") == 1, F.col("_before").getField(f"v{i}")).otherwise(F.col(f"{prefix}{c}")),
        )
    return out.drop("_seg", "_pos", "_before")


def with_run_id(df: DataFrame, state: Column, name: str = "run_id", key: str = KEY,
                ts: str = "poll_ts", tie: str = "timestamp") -> DataFrame:
    """Number maximal runs of equal ``state`` along each station's rows.

    One pass inside each segment counts run starts as if the segment began a
    run. A summary row per segment then says whether its first row in fact
    continues the previous segment's last run (equal state, null-safe); the
    run id is the starts of all earlier segments, corrected the same way,
    plus the local count, less one for a continued run.
    """
    seg = segment(df.withColumn("_state", state), key, ts, tie)
    w = _in_segment(key, ts, tie)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    local_start = F.when(F.row_number().over(w) == 1, F.lit(1)).otherwise(
        (~F.col("_state").eqNullSafe(F.lag("_state").over(w))).cast("int")
    )
    seg = seg.withColumn("_ls", local_start).withColumn("_local", F.sum("_ls").over(running))
    summary = seg.groupBy("_seg", key).agg(
        F.min(F.struct(F.col(ts), F.col(tie), F.col("_state").alias("s"))).alias("_first"),
        F.max(F.struct(F.col(ts), F.col(tie), F.col("_state").alias("s"))).alias("_last"),
        F.sum("_ls").alias("_n"),
    )
    prev_last = F.lag("_last").over(_segments_before(key))
    continues = (prev_last.isNotNull() & F.col("_first.s").eqNullSafe(prev_last.getField("s"))).cast("int")
    corrected = summary.select("_seg", key, continues.alias("_cont"), "_n").withColumn(
        "_adj", F.col("_n") - F.col("_cont")
    )
    offsets = corrected.select(
        "_seg", key, "_cont",
        F.coalesce(
            F.sum("_adj").over(_segments_before(key).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        seg.join(offsets, ["_seg", key], "left")
        .withColumn(name, F.col("_offset") + F.col("_local") - F.col("_cont"))
        .drop("_seg", "_ls", "_local", "_offset", "_cont")
    )


SMOOTHING_BLOCK = 512


def exponential_smoothing(df: DataFrame, value: str, alpha: float, out: str = "smoothed", key: str = KEY,
                          ts: str = "poll_ts", tie: str = "timestamp", block: int = SMOOTHING_BLOCK) -> DataFrame:
    """s_1 = b_1, s_i = alpha * b_i + (1 - alpha) * s_(i-1) along each station, for 0 < alpha < 1.

    The recurrence is linear, so it splits into blocks of consecutive rows:
    inside a block (at most ``block`` rows of one station-hour segment) the
    value smoothed from zero is the running sum
    ``alpha * d^i * sum(d^-m * b_m, m <= i)`` with ``d = 1 - alpha``, a
    window sum whose exponents stay bounded by the block length. The value
    carried in from earlier blocks adds ``d^i * carry`` to the i-th row, and
    carries follow from one summary row per block:
    carry_k = last_(k-1) + d^len_(k-1) * carry_(k-1), the first carry being
    the station's first value. Everything stays in the JVM.

    A carry is taken from as many blocks before as it takes for all that came
    earlier to weigh under 2^-80, which a double of bikes cannot show.
    """
    decay = 1.0 - alpha
    seg = segment(df, key, ts, tie)
    w = _in_segment(key, ts, tie)
    pos = F.row_number().over(w) - 1
    seg = seg.withColumn("_blk", F.floor(pos / F.lit(block))).withColumn("_i", pos % F.lit(block) + 1)
    within = Window.partitionBy("_seg", key, "_blk").orderBy("_i").rowsBetween(Window.unboundedPreceding, 0)
    d = F.lit(decay)
    scaled = F.pow(d, -F.col("_i")) * F.col(value).cast("double")
    seg = seg.withColumn("_local", F.lit(alpha) * F.pow(d, F.col("_i")) * F.sum(scaled).over(within))
    summary = seg.groupBy("_seg", "_blk", key).agg(
        F.max(F.struct(F.col("_i"), F.col("_local"))).alias("_end"),
        F.min(F.struct(F.col(ts), F.col(tie), F.col(value).cast("double").alias("v"))).alias("_start"),
    )
    blocks = Window.partitionBy(key).orderBy("_seg", "_blk")
    reach = math.ceil(-80 / math.log2(decay))
    history = F.collect_list(F.struct(F.col("_end._i").alias("n"), F.col("_end._local").alias("last"))).over(
        blocks.rowsBetween(-reach, -1)
    )
    carries = summary.select(
        "_seg", "_blk", key,
        F.aggregate(history, F.first(F.col("_start.v")).over(blocks.rowsBetween(-reach, 0)),
                    lambda c, x: x["last"] + F.pow(d, x["n"]) * c).alias("_carry"),
    )
    return (
        seg.join(carries, ["_seg", "_blk", key], "left")
        .withColumn(out, F.col("_local") + F.pow(d, F.col("_i")) * F.col("_carry"))
        .drop("_seg", "_blk", "_i", "_local", "_carry")
    )
