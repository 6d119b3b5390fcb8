"""Ordered-sequence operators: positions, prefix sums, runs, streaks, frames
and interval coverage.

Skew: a single key (one user, one product) may own a large share of all rows.
A plain ``Window.partitionBy(key)`` would push that key's rows through one
task. The operators here split each key's sequence into time buckets: the
position or running sum inside a bucket is a window over ``(key, bucket)``,
and the offset of each bucket is a running sum over the per-bucket totals,
which has one row per key and bucket. Neighbours and frames are likewise found
inside a bucket, and only the rows at its edges travel to the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   bucket: Column | None, pos_col: str = "pos",
                   prefix_of: dict[str, Column] | None = None) -> DataFrame:
    """Add the 1-based position of each row within its key, in ``order``.

    ``bucket`` must be monotone in ``order`` (for example the day of the
    event time) so that buckets partition each key's sequence into
    consecutive pieces. ``prefix_of`` maps output names to numeric columns
    whose inclusive running sums along the sequence are added as well.

    The rows are shuffled once, by (key, bucket); the per-bucket totals are
    read off that same windowed stage, and only the bucket totals (one row
    per key and bucket) are shuffled again to compute bucket offsets.

    Without a ``bucket`` every key's rows are put in order by one task, which
    suits tables of few rows per key, such as one a day.
    """
    keys = list(keys)
    prefix_of = prefix_of or {}
    if bucket is None:
        in_order = Window.partitionBy(*keys).orderBy(*order)
        so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns({pos_col: F.row_number().over(in_order).cast("long"),
                               **{name: F.sum(expr).over(so_far) for name, expr in prefix_of.items()}})
    b = df.withColumn("_bucket", bucket)
    for name, expr in prefix_of.items():
        b = b.withColumn(f"_v_{name}", expr)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys, "_bucket")
    local = b.withColumn("_local", F.row_number().over(inside)).withColumn("_n", F.count(F.lit(1)).over(whole))
    for n in prefix_of:
        local = (local.withColumn(f"_r_{n}", F.sum(f"_v_{n}").over(running))
                 .withColumn(f"_s_{n}", F.sum(f"_v_{n}").over(whole)))
    totals = local.groupBy(*keys, "_bucket").agg(
        F.first("_n").alias("_n"), *[F.first(f"_s_{n}").alias(f"_s_{n}") for n in prefix_of])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in prefix_of])
    out = local.drop("_n", *[f"_s_{n}" for n in prefix_of]).join(offsets, keys + ["_bucket"]).withColumn(
        pos_col, (F.col("_off") + F.col("_local")).cast("long"))
    for n in prefix_of:
        out = out.withColumn(n, F.col(f"_o_{n}") + F.col(f"_r_{n}"))
    drop = ["_bucket", "_local", "_off"] + [f"_{p}_{n}" for n in prefix_of for p in "vro"]
    return out.drop(*drop)


def with_frame_sums(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column, value: str,
                    before: int, after: int, total: str, rows: str) -> DataFrame:
    """Add the sum of ``value`` and the number of rows from ``before`` rows back to ``after`` rows ahead.

    The frame moves along each key's rows in ``order``; at the ends of a key it
    holds fewer rows. ``bucket`` is as in :func:`with_positions` and ``value`` a
    whole number without nulls. Rows are shuffled once, by (key, bucket). What a
    frame lacks at a bucket's edge comes from the outermost values of the buckets
    around it, of which only ``before`` and ``after`` per bucket travel again.
    """
    keys = list(keys)
    inside, whole = Window.partitionBy(*keys, "_bucket").orderBy(*order), Window.partitionBy(*keys, "_bucket")
    frame = inside.rowsBetween(-before, after)
    local = (df.withColumn("_bucket", bucket).withColumns({
        "_back": F.row_number().over(inside) - 1, "_size": F.count(F.lit(1)).over(whole),
        "_sum": F.sum(value).over(frame), "_count": F.count(F.lit(1)).over(frame)})
        .withColumn("_ahead", F.col("_size") - F.col("_back") - 1))

    def outermost(distance: str, reach: int) -> Column:
        kept = F.when(F.col(distance) < reach, F.struct("_back", F.col(value).cast("long").alias("v")))
        return F.array_sort(F.collect_list(kept))["v"]

    in_order = Window.partitionBy(*keys).orderBy("_bucket")
    none = F.array().cast("array<bigint>")
    edges = local.groupBy(*keys, "_bucket").agg(
        outermost("_ahead", before).alias("_tail"), outermost("_back", after).alias("_head")).select(
        *keys, "_bucket",
        # As every bucket has a row, this many buckets hold enough rows.
        (F.flatten(F.collect_list("_tail").over(in_order.rowsBetween(-before, -1))) if before else none).alias("_earlier"),
        (F.flatten(F.collect_list("_head").over(in_order.rowsBetween(1, after))) if after else none).alias("_later"))
    missing = F.concat(
        F.filter("_earlier", lambda _, i: i >= F.size("_earlier") - (F.lit(before) - F.col("_back"))),
        F.filter("_later", lambda _, i: i < F.lit(after) - F.col("_ahead")))
    return (local.join(edges, keys + ["_bucket"]).withColumn("_missing", missing)
            .withColumn(total, F.col("_sum") + F.aggregate("_missing", F.lit(0).cast("long"), lambda a, x: a + x))
            .withColumn(rows, F.col("_count") + F.size("_missing"))
            .drop("_bucket", "_back", "_size", "_sum", "_count", "_ahead", "_earlier", "_later", "_missing"))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column | None,
                  columns: dict[str, str]) -> DataFrame:
    """Attach columns of the row just before, within each key in ``order``.

    ``columns`` maps source column to output name; the first row of a key gets
    nulls. ``bucket`` is as in :func:`with_positions`: rows are shuffled once, by
    (key, bucket), and only the last row of every bucket travels again to reach
    the first row of the next one.
    """
    keys = list(keys)
    if bucket is None:
        in_order = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns({name: F.lag(source).over(in_order) for source, name in columns.items()})
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    row = F.struct(*[F.col(source).alias(name) for source, name in columns.items()])
    local = (df.withColumn("_bucket", bucket).withColumn("_before", F.lag(row).over(inside))
             .withColumn("_last", F.last(row).over(
                 inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    edges = local.groupBy(*keys, "_bucket").agg(F.first("_last").alias("_last")).select(
        *keys, "_bucket", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_edge"))
    before = F.coalesce("_before", "_edge")
    return (local.join(edges, keys + ["_bucket"])
            .select("*", *[before[name].alias(name) for name in columns.values()])
            .drop("_bucket", "_before", "_last", "_edge"))


def _cut_days(events: DataFrame, key: str, at: str, gap: Column) -> DataFrame:
    """Number the sessions of each key and day as ``_part``, as if every day began a new one."""
    inside = Window.partitionBy(key, "_day").orderBy(at)
    opens = F.coalesce(F.col(at) > F.lag(at).over(inside) + gap, F.lit(True))
    return (events.withColumn("_day", F.to_date(at)).withColumn("_opens", opens.cast("int"))
            .withColumn("_part", F.sum("_opens").over(inside.rowsBetween(Window.unboundedPreceding, 0))))


def _joined_over_midnight(parts: DataFrame, key: str, gap: Column) -> DataFrame:
    """Add the ``session_start`` of every part, which may lie on an earlier day.

    ``parts`` has one row per ``key, _day, _part`` with its ``_start`` and ``_end``.
    """
    days = parts.groupBy(key, "_day").agg(F.min("_start").alias("_first"), F.max("_start").alias("_last"),
                                          F.max("_end").alias("_until"))
    in_order = Window.partitionBy(key).orderBy("_day")
    days = days.withColumn("_goes_on", F.coalesce(
        F.col("_first") <= F.lag("_until").over(in_order) + gap, F.lit(False)))
    # Where the session that is open at the end of a day began, if it began on that day.
    began = F.when(~F.col("_goes_on") | (F.col("_last") > F.col("_first")), F.col("_last"))
    open_since = F.last(began, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    edges = days.select(key, "_day", F.when(F.col("_goes_on"), F.col("_first")).alias("_first"),
                        open_since.alias("_since"))
    start = F.when(F.col("_start") == F.col("_first"), F.col("_since")).otherwise(F.col("_start"))
    return parts.join(edges, [key, "_day"]).withColumn("session_start", start)


def gap_sessions(events: DataFrame, key: str, at: str, gap: Column, counts: dict[str, Column]) -> DataFrame:
    """Cut each key's events into sessions wherever the next event comes more than ``gap`` later.

    ``at`` is a timestamp without nulls and ``gap`` an interval. Returns ``key,
    session_start, session_end`` and the sums of the ``counts`` columns per
    session; no events, no rows. Sessions are first cut within each day; a
    day's first session is then joined to the one before it if the gap allows,
    for which only one row per key and day is looked at in order.
    """
    parts = _cut_days(events, key, at, gap).groupBy(key, "_day", "_part").agg(
        F.min(at).alias("_start"), F.max(at).alias("_end"), *[F.sum(c).alias(n) for n, c in counts.items()])
    return (_joined_over_midnight(parts, key, gap).groupBy(key, "session_start")
            .agg(F.max("_end").alias("session_end"), *[F.sum(n).alias(n) for n in counts]))


def funnel_sessions(events: DataFrame, key: str, at: str, tie: str, kind: str,
                    steps: Sequence[str], gap: Column) -> DataFrame:
    """How many of ``steps`` each session goes through in order: ``key, session_start, reached``.

    Sessions are those of :func:`gap_sessions`. A session reaches step k if it
    holds events of the first k kinds in that order (by ``at``, then ``tie``),
    with any others between them. For every step at which a day may begin, the
    day's part of a session tells at which step it ends; these answers, one row
    per key and day, are then chained, so no task sorts a key's whole history.
    """
    part = Window.partitionBy(key, "_day", "_part")
    place, size = F.struct(at, tie), len(steps)
    rows = _cut_days(events, key, at, gap)
    for taken in range(size):
        # First place of the step that follows ``taken`` steps after ``begin``.
        rows = rows.withColumns({
            f"_from{begin}_{taken}": F.min(F.when(
                (F.col(kind) == steps[begin + taken])
                & ((place > F.col(f"_from{begin}_{taken - 1}")) if taken else F.lit(True)), place)).over(part)
            for begin in range(size - taken)})
    ends = [F.lit(begin) + sum((F.col(f"_from{begin}_{taken}").isNotNull().cast("int") for taken in range(size - begin)), F.lit(0))
            for begin in range(size)]
    parts = rows.groupBy(key, "_day", "_part").agg(
        F.min(at).alias("_start"), F.max(at).alias("_end"), F.first(F.array(*ends, F.lit(size))).alias("_ends"))
    days = F.array_sort(F.collect_list(F.struct("_start", "_ends")))
    return (_joined_over_midnight(parts, key, gap).groupBy(key, "session_start").agg(days.alias("_days"))
            .select(key, "session_start", F.aggregate(
                "_days", F.lit(0), lambda reached, day: F.element_at(day["_ends"], reached + 1)).alias("reached")))


def latest_before(rows: DataFrame, events: DataFrame, key: str, rows_at: str, events_at: str,
                  tie: str, columns: dict[str, str]) -> DataFrame:
    """Attach to every row columns of the key's latest event at or before the row's time.

    ``columns`` maps event columns to their names in the result; of events at the
    same time the one with the largest ``tie`` counts. Rows without such an event,
    without a key or without a time get nulls. Rows and events meet within each
    day; only one event per key and day is carried on to the days after it.
    """
    event = F.struct(F.col(events_at).alias("_at"), F.col(tie).alias("_tie"),
                     *[F.col(source).alias(name) for source, name in columns.items()])
    known = events.where(F.col(key).isNotNull() & F.col(events_at).isNotNull()).select(
        F.col(key).alias("_key"), F.col(events_at).alias("_time"), event.alias("_event"))
    both = (rows.select(F.col(key).alias("_key"), F.col(rows_at).alias("_time"), F.struct("*").alias("_row"))
            .unionByName(known, allowMissingColumns=True).withColumn("_day", F.to_date("_time")))
    # Events come before rows of the same time.
    inside = Window.partitionBy("_key", "_day").orderBy("_time", F.col("_row").isNotNull(), "_event._tie")
    same_day = F.last("_event", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy("_key", "_day").agg(F.max("_event").alias("_latest"))
               .select("_key", "_day", F.last("_latest", ignorenulls=True).over(earlier).alias("_carried")))
    found = F.coalesce("_same_day", "_carried")
    return (both.withColumn("_same_day", same_day).where(F.col("_row").isNotNull())
            .join(carried, ["_key", "_day"], "left")
            .select("_row.*", *[found[name].alias(name) for name in columns.values()]))


def islands(df: DataFrame, keys: Sequence[str], step_value: str, step_col: str = "_island") -> DataFrame:
    """Label runs of consecutive integer ``step_value`` per key.

    Rows must be distinct per (key, value). The label ``value - row_number``
    is constant along a run of consecutive values. Used on pre-aggregated
    inputs (distinct days per user), whose per-key size is bounded by the
    calendar rather than by the number of events.
    """
    w = Window.partitionBy(*keys).orderBy(step_value)
    return df.withColumn(step_col, F.col(step_value) - F.row_number().over(w))


def longest_runs(distinct_steps: DataFrame, keys: Sequence[str], step_value: str,
                 out_col: str) -> DataFrame:
    """Per key, the length of the longest run of consecutive integer steps."""
    labelled = islands(distinct_steps, keys, step_value)
    runs = labelled.groupBy(*keys, "_island").agg(F.count("*").alias("_len"))
    return runs.groupBy(*keys).agg(F.max("_len").cast("long").alias(out_col))


def uncovered_days(intervals: DataFrame, keys: Sequence[str], start: str, end: str,
                   horizon_start: str, horizon_end: str, out_col: str = "idle_days") -> DataFrame:
    """Days of the inclusive horizon covered by none of each key's closed
    date intervals ``[start, end]``.

    Intervals are clipped to the horizon and de-duplicated. In start order,
    an interval adds the days beyond the largest end seen so far, so the
    union is measured without listing days. Per key the input is at most one
    row per distinct interval, which the caller should pre-aggregate.
    """
    keys = list(keys)
    hs, he = F.to_date(F.lit(horizon_start)), F.to_date(F.lit(horizon_end))
    horizon_days = F.datediff(he, hs) + 1
    all_keys = intervals.select(*keys).distinct()
    clipped = (intervals
               .select(*keys, F.greatest(F.col(start), hs).alias("_s"),
                       F.least(F.col(end), he).alias("_e"))
               .where(F.col("_s") <= F.col("_e")).distinct())
    w = (Window.partitionBy(*keys).orderBy("_s", "_e")
         .rowsBetween(Window.unboundedPreceding, -1))
    reach = clipped.withColumn("_prev", F.max("_e").over(w))
    gained = reach.select(
        *keys,
        F.greatest(
            F.lit(0),
            F.datediff(F.col("_e"),
                       F.when(F.col("_prev").isNull() | (F.col("_prev") < F.col("_s")),
                              F.date_sub(F.col("_s"), 1)).otherwise(F.col("_prev")))
        ).alias("_gain"))
    covered = gained.groupBy(*keys).agg(F.sum("_gain").alias("_covered"))
    return (all_keys.join(covered, keys, "left")
            .select(*keys, (horizon_days - F.coalesce(F.col("_covered"), F.lit(0)))
                    .cast("long").alias(out_col)))
