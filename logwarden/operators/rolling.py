"""Per-address rolling failure counts and the detectors built on them.

A brute-force source is a skewed key by nature: one address can own a large
share of all failures. No window here is partitioned by address alone, except
over one row per address and hour or longer:

1. failures are pre-aggregated to one row per (address, microsecond) with a
   map-side partial aggregate. Each such row adds its failures when they happen
   and takes them away when the look-back has passed, so the count at any time is
   a running sum. It runs within (address, stretch of time); failures that still
   count when a stretch ends are added again at the start of the next one;
2. the position of a row among failures of the same address and time (ties
   count 1, 2, 3 in id order) is a window partitioned by (address, time).

The count of a row is then ``earlier failures of the look-back`` plus
``its position among the failures of its own time``, matching a trailing
``(t - 300 s, t]`` window that ends at the current row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalars import micros

US = 1_000_000
STRETCH_US = 3600 * US      # shortest stretch of time that one task counts


def failures_per_time(failures: DataFrame, key: str) -> DataFrame:
    """(key, _us, _c): failure rows per address and time in microseconds."""
    return failures.groupBy(key, "_us").agg(F.count("*").alias("_c"))


def _trailing_sum(per_time: DataFrame, key: str, span_us: int, include_current: bool) -> DataFrame:
    """Add ``_window``: the sum of ``_c`` over the same key's times in ``(t - span_us, t]``.

    Without ``include_current`` the row's own ``_c`` is left out. A row makes at
    most three entries, whatever the number of failures within the look-back.
    """
    length = max(span_us, STRETCH_US)
    us, count = F.col("_us"), F.col("_c")
    stretch = lambda at: F.floor(at / F.lit(length)).cast("bigint")
    entry = lambda at, change, own: F.struct(stretch(at).alias("_stretch"), at.alias("_at"),
                                             change.alias("_change"), F.lit(own).alias("_own"))
    end = us + F.lit(span_us)
    next_start = (stretch(us) + 1) * F.lit(length)
    carried = F.when(end >= next_start, entry(next_start, count, False))
    entries = F.array_compact(F.array(entry(us, count, True), entry(end, -count, False), carried))
    running = Window.partitionBy(key, "_stretch").orderBy("_at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    summed = (per_time.select(key, "_us", "_c", F.explode(entries).alias("_e"))
              .select(key, "_us", "_c", "_e.*")
              .withColumn("_window", F.sum("_change").over(running)).filter("_own"))
    window = F.col("_window") if include_current else F.col("_window") - count
    return summed.select(key, "_us", "_c", window.alias("_window"))


def with_rolling_failures(df: DataFrame, key: str, ts: str, order_id: str, is_failure: Column,
                          seconds: int = 300, out: str = "failed_last_5min") -> DataFrame:
    """Add ``out``: failures of the same ``key`` in ``(t - seconds, t]`` up to this row.

    Rows that are not failures, or lack a key or a time, get 0. The frame ends at
    the current row in ``(time, order_id)`` order, so tied times count 1, 2, 3.
    """
    cond = is_failure & F.col(key).isNotNull() & F.col(ts).isNotNull()
    marked = df.withColumn("_is_fail", F.coalesce(cond, F.lit(False)))
    fails = marked.filter("_is_fail").withColumn("_us", micros(F.col(ts)))
    others = marked.filter(~F.col("_is_fail"))

    earlier = (_trailing_sum(failures_per_time(fails, key), key, seconds * US, include_current=False)
               .select(key, "_us", "_window"))
    tie = Window.partitionBy(key, "_us").orderBy(order_id)
    ranked = fails.withColumn("_tie", F.row_number().over(tie))
    counted = (ranked.join(earlier, [key, "_us"], "inner")
               .withColumn(out, (F.col("_window") + F.col("_tie")).cast("bigint"))
               .drop("_us", "_window", "_tie"))
    zeros = others.withColumn(out, F.lit(0).cast("bigint"))
    return counted.unionByName(zeros).drop("_is_fail")


def with_success_after_fail(df: DataFrame, key: str, ts: str, is_failure: Column,
                            is_success: Column, lookback_seconds: int | None = 3600,
                            min_failures: int = 3) -> DataFrame:
    """Add ``prior_failures`` and ``success_after_fail`` to every row.

    For success rows with a key and a time: failures of the same key with time in
    ``(t - lookback, t]`` (or anywhere in the input when ``lookback_seconds`` is
    None). The flag holds when that count reaches ``min_failures``.
    """
    has_key = F.col(key).isNotNull() & F.col(ts).isNotNull()
    fail_cond = F.coalesce(is_failure & has_key, F.lit(False))
    ok_cond = F.coalesce(is_success & has_key, F.lit(False))
    marked = df.withColumn("_is_ok", ok_cond)
    per_time = failures_per_time(
        df.filter(fail_cond).withColumn("_us", micros(F.col(ts))).select(key, "_us"), key)
    ok = marked.filter("_is_ok").withColumn("_us", micros(F.col(ts)))
    if lookback_seconds is None:
        totals = per_time.groupBy(key).agg(F.sum("_c").alias("_n"))
        ok = ok.join(totals, key, "left")
    else:
        keys = ok.select(key, "_us").distinct().withColumn("_c", F.lit(0).cast("bigint"))
        grid = per_time.unionByName(keys).groupBy(key, "_us").agg(F.sum("_c").alias("_c"))
        window = _trailing_sum(grid, key, lookback_seconds * US, include_current=True)
        ok = ok.join(window.select(key, "_us", F.col("_window").alias("_n")), [key, "_us"], "left")
    ok = (ok.withColumn("prior_failures", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint"))
          .withColumn("success_after_fail", F.col("prior_failures") >= min_failures)
          .drop("_us", "_n"))
    rest = (marked.filter(~F.col("_is_ok"))
            .withColumn("prior_failures", F.lit(0).cast("bigint"))
            .withColumn("success_after_fail", F.lit(False)))
    return ok.unionByName(rest).drop("_is_ok")


def first_crossings(flagged: DataFrame, key: str, ts: str, order_id: str, count_col: str,
                    flag_col: str, carry: list[str]) -> DataFrame:
    """Per key with a flagged row: the first flagged row by (time, id) and the peak count.

    A grouped aggregate (``min`` over a struct) instead of a per-key window, so
    Spark combines partial results map-side even for a hot address.
    """
    first = F.min(F.struct(F.col(ts).alias("t"), F.col(order_id).alias("o"),
                           *[F.col(c).alias(c) for c in carry + [count_col]]))
    agg = (flagged.filter(F.col(flag_col)).groupBy(key)
           .agg(first.alias("_first"), F.max(count_col).alias("peak_failures")))
    return agg.select(key, F.col("_first.t").alias(ts),
                      *[F.col(f"_first.{c}").alias(c) for c in carry + [count_col]],
                      "peak_failures")


def episode_starts(per_time: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Add ``_start`` to (key, _us, _c) rows: when the row's episode began, in microseconds.

    A row opens an episode if none of its key's rows lies within ``gap_seconds``
    before it. Others belong to the latest opening before them: one of their own
    stretch of time, or else the last one of the stretches before.
    """
    opens = _trailing_sum(per_time, key, gap_seconds * US + 1, include_current=False)
    marked = (opens.withColumn("_open", F.when(F.col("_window") == 0, F.col("_us")))
              .withColumn("_stretch", F.floor(F.col("_us") / F.lit(STRETCH_US)).cast("bigint")))
    before = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (marked.groupBy(key, "_stretch").agg(F.max("_open").alias("_last"))
               .select(key, "_stretch", F.max("_last").over(before).alias("_before")))
    so_far = Window.partitionBy(key, "_stretch").orderBy("_us").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (marked.withColumn("_here", F.max("_open").over(so_far)).join(earlier, [key, "_stretch"])
            .select(key, "_us", "_c", F.coalesce("_here", "_before").alias("_start")))


def failure_episodes(failures: DataFrame, key: str, ts: str, gap_seconds: int = 300,
                     distinct_cols: dict | None = None) -> DataFrame:
    """Group each key's failures into episodes split by quiet gaps over ``gap_seconds``.

    Episodes are found on one row per (key, time); rows then join back to count
    distinct values.
    """
    distinct_cols = distinct_cols or {}
    rows = with_episodes(failures, key, ts, gap_seconds)
    return rows.groupBy(key, "_start").agg(
        F.max("_us").alias("_end"), F.count("*").alias("failures"),
        *[F.count_distinct(c).alias(name) for name, c in distinct_cols.items()]).select(
        key, F.timestamp_micros("_start").alias("start_time"),
        F.timestamp_micros("_end").alias("end_time"), F.col("failures").cast("bigint"),
        *[F.col(n).cast("bigint") for n in distinct_cols])


def with_episodes(rows: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """Rows with a key and a time, with their time ``_us`` and episode start ``_start`` in microseconds."""
    timed = rows.filter(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn("_us", micros(F.col(ts)))
    starts = episode_starts(failures_per_time(timed, key), key, gap_seconds)
    return timed.join(starts.select(key, "_us", "_start"), [key, "_us"])
