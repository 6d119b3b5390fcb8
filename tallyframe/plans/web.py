"""Site and app activity reports over the event log ``web_log``.

Rows equal in ``event_id`` are redeliveries and count once. One crawler-like
user can own a tenth or more of all events, so per-user sequence work uses
the day-bucketed positions of ``tallyframe.operators.sequences`` instead of
one window over a user's whole history, and per-user facts are reduced to
one row per user before they are joined to other tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.ranking import global_unique_rank, rows_at_extreme, top_n_per_group
from tallyframe.operators.sequences import funnel_sessions, gap_sessions, longest_runs, with_frame_sums, with_positions, with_previous
from tallyframe.sources.tables import read_table, unique_rows



def _order() -> list:
    """Event order within a user: event time, then event id."""
    return [F.col("occurred_at").asc(), F.col("event_id").asc()]


def _day() -> Column:
    """Day bucket of an event; monotone in the event order."""
    return F.to_date("occurred_at")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_log")


def _events(spark: SparkSession, data_dir: str, condition: Column | None = None) -> DataFrame:
    """Events with redeliveries removed.

    Redeliveries are identical rows, so ``condition`` is applied before the
    de-duplication, where it reaches the Parquet scan.
    """
    e = _raw(spark, data_dir)
    if condition is not None:
        e = e.where(condition)
    return unique_rows(e, ["event_id"])


def _user_events(spark: SparkSession, data_dir: str, condition: Column | None = None) -> DataFrame:
    """Events of known users, redeliveries removed."""
    known = F.col("user_id").isNotNull()
    return _events(spark, data_dir, known if condition is None else known & condition)


def _active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, calendar day) pairs, with the day as a day number."""
    return (_raw(spark, data_dir).where(F.col("user_id").isNotNull())
            .select("user_id", F.to_date("occurred_at").alias("day")).distinct()
            .withColumn("day_no", F.datediff("day", F.to_date(F.lit("1970-01-01")))))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per year-month and client."""
    return (_raw(spark, data_dir)
            .groupBy(F.date_format("occurred_at", "yyyy-MM").alias("year_month"), "client_id")
            .agg(F.count_distinct("user_id").alias("users")))


MONTHLY_ACTIVE_USERS_SQL = """
SELECT strftime(occurred_at, '%Y-%m') AS year_month, client_id,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM web_log GROUP BY 1, 2
"""


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first event date of each user, by event time."""
    return (_raw(spark, data_dir).where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.min(F.to_date("occurred_at")).alias("first_seen")))


FIRST_SEEN_SQL = """
SELECT user_id, min(CAST(occurred_at AS DATE)) AS first_seen FROM web_log
WHERE user_id IS NOT NULL GROUP BY 1
"""


def mean_session_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the mean over days of (earliest page exit - latest page load)
    in seconds, for days where the exit comes after the load."""
    e = _user_events(spark, data_dir, F.col("event_type").isin("page_load", "page_exit"))
    daily = (e.groupBy("user_id", F.to_date("occurred_at").alias("day"))
             .agg(F.max(F.when(F.col("event_type") == "page_load", F.col("occurred_at"))).alias("load"),
                  F.min(F.when(F.col("event_type") == "page_exit", F.col("occurred_at"))).alias("exit")))
    seconds = F.timestamp_diff("MICROSECOND", F.col("load"), F.col("exit")) / F.lit(1e6)
    return (daily.where(F.col("exit") > F.col("load"))
            .groupBy("user_id").agg(F.avg(seconds).alias("duration")))


MEAN_SESSION_TIME_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_log WHERE user_id IS NOT NULL),
d AS (SELECT user_id, CAST(occurred_at AS DATE) AS day,
             max(occurred_at) FILTER (WHERE event_type = 'page_load') AS l,
             min(occurred_at) FILTER (WHERE event_type = 'page_exit') AS x
      FROM e GROUP BY 1, 2)
SELECT user_id, avg((epoch_us(x) - epoch_us(l)) / 1e6) AS duration FROM d WHERE x > l GROUP BY 1
"""


def consecutive_active_days(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Users active on at least ``k`` consecutive calendar days."""
    longest = longest_runs(_active_days(spark, data_dir), ["user_id"], "day_no", "streak")
    return longest.where(F.col("streak") >= k).select("user_id")


CONSECUTIVE_ACTIVE_DAYS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(occurred_at AS DATE) AS day FROM web_log WHERE user_id IS NOT NULL),
g AS (SELECT user_id, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS grp FROM d)
SELECT DISTINCT user_id FROM g GROUP BY user_id, grp HAVING count(*) >= 3
"""


def top_visit_streaks(spark: SparkSession, data_dir: str, cutoff: str = "2024-08-10",
                      top: int = 3) -> DataFrame:
    """Users whose longest daily streak up to ``cutoff`` is among the ``top``
    largest distinct streak lengths."""
    before = F.to_timestamp_ntz(F.lit(f"{cutoff} 00:00:00")) + F.expr("INTERVAL 1 DAY")
    days = (_raw(spark, data_dir).where(F.col("user_id").isNotNull() & (F.col("occurred_at") < before))
            .select("user_id", F.to_date("occurred_at").alias("day")).distinct()
            .withColumn("day_no", F.datediff("day", F.to_date(F.lit("1970-01-01")))))
    longest = longest_runs(days, ["user_id"], "day_no", "streak_length")
    best = longest.select("streak_length").distinct().orderBy(F.col("streak_length").desc()).limit(top)
    return longest.join(F.broadcast(best), "streak_length", "left_semi").select(  # at most `top` rows
        "user_id", "streak_length")


TOP_VISIT_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(occurred_at AS DATE) AS day FROM web_log
           WHERE user_id IS NOT NULL AND CAST(occurred_at AS DATE) <= DATE '2024-08-10'),
g AS (SELECT user_id, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS grp FROM d),
r AS (SELECT user_id, count(*) AS n FROM g GROUP BY user_id, grp),
u AS (SELECT user_id, CAST(max(n) AS BIGINT) AS streak_length FROM r GROUP BY 1)
SELECT * FROM u WHERE streak_length IN (SELECT DISTINCT streak_length FROM u ORDER BY 1 DESC LIMIT 3)
"""


def _login_spans(logins_and_logouts: DataFrame) -> DataFrame:
    """One row per logout that follows another event, with that event's time in ``_prev_at``."""
    e = logins_and_logouts.select("user_id", "event_id", "occurred_at", "event_type")
    paired = with_previous(e, ["user_id"], _order(), _day(), {"occurred_at": "_prev_at"})
    return paired.where((F.col("event_type") == "logout") & F.col("_prev_at").isNotNull())


def active_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged-in hours per user: each logout minus the event before it, among
    the user's login and logout events."""
    e = _user_events(spark, data_dir, F.col("event_type").isin("login", "logout"))
    spans = _login_spans(e)
    hours = F.timestamp_diff("MICROSECOND", F.col("_prev_at"), F.col("occurred_at")) / F.lit(3.6e9)
    return spans.groupBy("user_id").agg(F.sum(hours).alias("total_hours"))


ACTIVE_HOURS_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_log WHERE user_id IS NOT NULL AND event_type IN ('login', 'logout')),
l AS (SELECT user_id, event_type, occurred_at,
             lag(occurred_at) OVER (PARTITION BY user_id ORDER BY occurred_at, event_id) AS prev FROM e)
SELECT user_id, sum((epoch_us(occurred_at) - epoch_us(prev)) / 3.6e9) AS total_hours FROM l
WHERE event_type = 'logout' AND prev IS NOT NULL GROUP BY 1
"""


def daily_login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged-in minutes per user and calendar day; time that passes midnight is split there.

    A user's minutes add up to their hours in :func:`active_hours`.
    """
    spans = _login_spans(_user_events(spark, data_dir, F.col("event_type").isin("login", "logout")))
    days = spans.select("user_id", "_prev_at", "occurred_at", F.explode(
        F.sequence(F.to_date("_prev_at"), F.to_date("occurred_at"))).alias("activity_date"))
    midnight = F.col("activity_date").cast("timestamp_ntz")
    spent = F.timestamp_diff("MICROSECOND", F.greatest("_prev_at", midnight),
                             F.least("occurred_at", midnight + F.expr("INTERVAL 1 DAY")))
    return (days.groupBy("user_id", "activity_date").agg(F.sum(spent).alias("_spent")).where(F.col("_spent") > 0)
            .select("user_id", "activity_date", (F.col("_spent") / F.lit(6e7)).alias("minutes")))


DAILY_LOGIN_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_log WHERE user_id IS NOT NULL AND event_type IN ('login', 'logout')),
l AS (SELECT user_id, event_type, occurred_at AS t,
             lag(occurred_at) OVER (PARTITION BY user_id ORDER BY occurred_at, event_id) AS s FROM e),
d AS (SELECT user_id, s, t, unnest(generate_series(date_trunc('day', s), t, INTERVAL 1 DAY)) AS day
      FROM l WHERE event_type = 'logout' AND s IS NOT NULL),
m AS (SELECT user_id, CAST(day AS DATE) AS activity_date,
             sum(epoch_us(least(t, day + INTERVAL 1 DAY)) - epoch_us(greatest(s, day))) / 6e7 AS minutes FROM d GROUP BY 1, 2)
SELECT * FROM m WHERE minutes > 0
"""


def web_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of known users: a visit ends where the next event comes more than ``gap_minutes`` later."""
    e = _user_events(spark, data_dir).select("user_id", "occurred_at", "event_type")
    return gap_sessions(e, "user_id", "occurred_at", F.make_dt_interval(mins=F.lit(gap_minutes)), {
        "events": F.lit(1), "page_loads": (F.col("event_type") == "page_load").cast("int")})


WEB_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_log WHERE user_id IS NOT NULL),
f AS (SELECT *, CASE WHEN occurred_at - lag(occurred_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY occurred_at, event_id)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY occurred_at, event_id ROWS UNBOUNDED PRECEDING) AS n FROM f)
SELECT user_id, min(occurred_at) AS session_start, max(occurred_at) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'page_load') AS page_loads
FROM s GROUP BY user_id, n
"""


# Steps of a visit that ends in a purchase.
FUNNEL_STEPS = ("page_load", "search", "click", "purchase")


def visit_funnel(spark: SparkSession, data_dir: str, steps: Sequence[str] = FUNNEL_STEPS,
                 gap_minutes: int = 30) -> DataFrame:
    """Per month and step, the visits that get that far through ``steps`` in order, and their share.

    Visits are those of :func:`web_sessions`, in the month of their first event.
    """
    e = _user_events(spark, data_dir).select("user_id", "occurred_at", "event_id", "event_type")
    visits = funnel_sessions(e, "user_id", "occurred_at", "event_id", "event_type", steps,
                             F.make_dt_interval(mins=F.lit(gap_minutes)))
    months = visits.groupBy(F.date_format("session_start", "yyyy-MM").alias("year_month")).agg(
        F.count("*").alias("_all"), *[F.count_if(F.col("reached") >= k + 1).alias(f"_v{k}") for k in range(len(steps))])
    return months.select("year_month", F.inline(F.array(*[
        F.struct(F.lit(k + 1).alias("step"), F.lit(kind).alias("event_type"), F.col(f"_v{k}").alias("visits"),
                 (F.col(f"_v{k}") / F.col("_all")).alias("share")) for k, kind in enumerate(steps)])))


VISIT_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_log WHERE user_id IS NOT NULL),
f AS (SELECT *, CASE WHEN occurred_at - lag(occurred_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY occurred_at, event_id)),
s AS (SELECT *, sum(opens) OVER w AS visit, row_number() OVER w AS i FROM f
      WINDOW w AS (PARTITION BY user_id ORDER BY occurred_at, event_id ROWS UNBOUNDED PRECEDING)),
a AS (SELECT *, min(i) FILTER (WHERE event_type = 'page_load') OVER (PARTITION BY user_id, visit) AS p1 FROM s),
b AS (SELECT *, min(i) FILTER (WHERE event_type = 'search' AND i > p1) OVER (PARTITION BY user_id, visit) AS p2 FROM a),
c AS (SELECT *, min(i) FILTER (WHERE event_type = 'click' AND i > p2) OVER (PARTITION BY user_id, visit) AS p3 FROM b),
v AS (SELECT user_id, visit, strftime(min(occurred_at), '%Y-%m') AS year_month, min(p1) AS p1, min(p2) AS p2, min(p3) AS p3,
             min(i) FILTER (WHERE event_type = 'purchase' AND i > p3) AS p4 FROM c GROUP BY 1, 2)
SELECT year_month, step, ['page_load', 'search', 'click', 'purchase'][step] AS event_type,
       count([p1, p2, p3, p4][step]) AS visits, count([p1, p2, p3, p4][step]) / count(*) AS share
FROM v, (SELECT CAST(unnest([1, 2, 3, 4]) AS INTEGER) AS step) GROUP BY 1, 2
"""


def activity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users ranked 1, 2, 3 ... by messages sent, ties broken by user id."""
    sent = (_user_events(spark, data_dir, F.col("event_type") == "message_sent")
            .groupBy("user_id").agg(F.count("*").alias("total")))
    return global_unique_rank(sent, [F.col("total").desc(), F.col("user_id").asc()]).select(
        "user_id", "total", "rank")


ACTIVITY_RANK_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS total,
       CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS BIGINT) AS rank
FROM (SELECT DISTINCT * FROM web_log) WHERE event_type = 'message_sent' AND user_id IS NOT NULL
GROUP BY user_id
"""


def device_event_counts(spark: SparkSession, data_dir: str, device: str = "phone-x1") -> DataFrame:
    """Events per type on one device model, most frequent first."""
    e = _events(spark, data_dir, F.col("device") == device)
    return (e.groupBy("event_type").agg(F.count("*").alias("events"))
            .orderBy(F.col("events").desc(), "event_type"))


DEVICE_EVENT_COUNTS_SQL = """
SELECT event_type, CAST(count(*) AS BIGINT) AS events FROM (SELECT DISTINCT * FROM web_log)
WHERE device = 'phone-x1' GROUP BY 1
"""


def language_device_users(spark: SparkSession, data_dir: str,
                          devices: Sequence[str] = ("phone-x1", "phone-x2")) -> DataFrame:
    """Per shopper language: active users, and those active on listed devices.

    Events are first reduced to one row per user (with an on-device flag),
    so a very active user adds one row, not millions, to the join.
    """
    per_user = (_raw(spark, data_dir).where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.max(F.col("device").isin(*devices).cast("int")).alias("_on")))
    shoppers = read_table(spark, data_dir, "shoppers").select(
        F.col("shopper_id").alias("user_id"), "language")
    joined = per_user.join(shoppers, "user_id")
    # One row per user after the reduction, so plain counts are distinct counts.
    return (joined.groupBy("language")
            .agg(F.count("*").alias("total_users"), F.count_if(F.col("_on") == 1).alias("subset_users"))
            .orderBy(F.col("total_users").desc(), "language"))


LANGUAGE_DEVICE_USERS_SQL = """
SELECT s.language, CAST(count(DISTINCT w.user_id) AS BIGINT) AS total_users,
       CAST(count(DISTINCT CASE WHEN w.device IN ('phone-x1', 'phone-x2') THEN w.user_id END) AS BIGINT)
         AS subset_users
FROM web_log w JOIN shoppers s ON s.shopper_id = w.user_id GROUP BY 1
"""


CALL_AND_CHAT_TYPES = ("video_call_received", "video_call_sent", "message_sent", "comment")


def top_client_by_qualified_users(spark: SparkSession, data_dir: str,
                                  types: Sequence[str] = CALL_AND_CHAT_TYPES,
                                  share: float = 0.5) -> DataFrame:
    """The client with most users whose events are at least ``share`` of the
    listed types; ties to the smaller client id."""
    e = _user_events(spark, data_dir)
    qualified = (e.groupBy("user_id")
                 .agg((F.count_if(F.col("event_type").isin(*types)) / F.count("*")).alias("_share"))
                 .where(F.col("_share") >= share).select("user_id"))
    on_client = e.select("user_id", "client_id").distinct().join(qualified, "user_id", "left_semi")
    counts = on_client.groupBy("client_id").agg(F.count("*").alias("users"))
    return counts.orderBy(F.col("users").desc(), "client_id").limit(1)


TOP_CLIENT_BY_QUALIFIED_USERS_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_log WHERE user_id IS NOT NULL),
q AS (SELECT user_id FROM e GROUP BY 1 HAVING count(*) FILTER (WHERE event_type IN
      ('video_call_received', 'video_call_sent', 'message_sent', 'comment')) / count(*) >= 0.5)
SELECT client_id, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM e
WHERE user_id IN (SELECT user_id FROM q) GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""


def retention_ratio(spark: SparkSession, data_dir: str, m1: str = "2024-01",
                    m2: str = "2024-02") -> DataFrame:
    """Per client: retention in ``m2`` divided by retention in ``m1``.

    Retention of a month is the share of its users on the client seen on that
    client in any later month. Each (client, user) is reduced to two activity
    flags and the last active month.
    """
    ym = F.date_format("occurred_at", "yyyy-MM")
    e = _raw(spark, data_dir).where(F.col("user_id").isNotNull())
    per_user = (e.groupBy("client_id", "user_id")
                .agg(F.max((ym == m1).cast("int")).alias("_in1"),
                     F.max((ym == m2).cast("int")).alias("_in2"),
                     F.max(ym).alias("_last")))
    per_client = (per_user.where((F.col("_in1") == 1) | (F.col("_in2") == 1))
                  .groupBy("client_id")
                  .agg(F.try_divide(F.count_if((F.col("_in1") == 1) & (F.col("_last") > m1)),
                                    F.count_if(F.col("_in1") == 1)).alias("_r1"),
                       F.try_divide(F.count_if((F.col("_in2") == 1) & (F.col("_last") > m2)),
                                    F.count_if(F.col("_in2") == 1)).alias("_r2")))
    ratio = F.when(F.col("_r1").isNull() | (F.col("_r1") == 0), F.lit(0.0)).otherwise(
        F.col("_r2") / F.col("_r1"))
    return per_client.select("client_id", ratio.cast("double").alias("ratio"))


RETENTION_RATIO_SQL = """
WITH u AS (SELECT client_id, user_id,
                  max(CASE WHEN strftime(occurred_at, '%Y-%m') = '2024-01' THEN 1 ELSE 0 END) AS in1,
                  max(CASE WHEN strftime(occurred_at, '%Y-%m') = '2024-02' THEN 1 ELSE 0 END) AS in2,
                  max(strftime(occurred_at, '%Y-%m')) AS last
           FROM web_log WHERE user_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT client_id,
             count(*) FILTER (WHERE in1 = 1 AND last > '2024-01') / nullif(count(*) FILTER (WHERE in1 = 1), 0) AS r1,
             count(*) FILTER (WHERE in2 = 1 AND last > '2024-02') / nullif(count(*) FILTER (WHERE in2 = 1), 0) AS r2
      FROM u WHERE in1 = 1 OR in2 = 1 GROUP BY 1)
SELECT client_id, CASE WHEN r1 IS NULL OR r1 = 0 THEN 0.0 ELSE r2 / r1 END AS ratio FROM c
"""


def comment_rank_improvement(spark: SparkSession, data_dir: str, m1: str = "2024-11",
                             m2: str = "2024-12") -> DataFrame:
    """Countries whose dense rank by comment count is better in ``m2`` than in ``m1``.

    The rank windows run over one row per (month, country) after aggregation.
    """
    ym = F.date_format("occurred_at", "yyyy-MM")
    first = F.to_timestamp_ntz(F.lit(f"{min(m1, m2)}-01 00:00:00"))
    after = F.to_timestamp_ntz(F.lit(f"{max(m1, m2)}-01 00:00:00")) + F.expr("INTERVAL 1 MONTH")
    in_range = (F.col("occurred_at") >= first) & (F.col("occurred_at") < after)
    c = (_events(spark, data_dir, (F.col("event_type") == "comment") & in_range & ym.isin(m1, m2))
         .groupBy(ym.alias("ym"), "country").agg(F.count("*").alias("n")))
    ranked = c.withColumn("rk", F.dense_rank().over(
        Window.partitionBy("ym").orderBy(F.col("n").desc())))
    r1 = ranked.where(F.col("ym") == m1).select("country", F.col("rk").alias("r1"))
    r2 = ranked.where(F.col("ym") == m2).select("country", F.col("rk").alias("r2"))
    return r1.join(r2, "country").where(F.col("r2") < F.col("r1")).select("country")


COMMENT_RANK_IMPROVEMENT_SQL = """
WITH c AS (SELECT strftime(occurred_at, '%Y-%m') AS ym, country, count(*) AS n
           FROM (SELECT DISTINCT * FROM web_log) WHERE event_type = 'comment'
             AND strftime(occurred_at, '%Y-%m') IN ('2024-11', '2024-12') GROUP BY 1, 2),
r AS (SELECT *, dense_rank() OVER (PARTITION BY ym ORDER BY n DESC) AS rk FROM c)
SELECT a.country FROM r a JOIN r b ON a.country = b.country
WHERE a.ym = '2024-11' AND b.ym = '2024-12' AND b.rk < a.rk
"""


def daily_event_type_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: distinct event types and their sorted list, distinct users and devices.

    Each distinct count is its own de-duplicated aggregate (day, value), and
    the three small per-day results are joined: several distinct counts in one
    aggregate would make Spark copy every row once per counted column. The
    collected set is per day and bounded by the number of event types.
    """
    e = _raw(spark, data_dir).withColumn("event_date", F.to_date("occurred_at"))
    types = (e.select("event_date", "event_type").distinct().groupBy("event_date")
             .agg(F.count("event_type").alias("num_types"),
                  F.array_join(F.array_sort(F.collect_list("event_type")), ",").alias("types")))
    users = (e.select("event_date", "user_id").distinct().groupBy("event_date")
             .agg(F.count("user_id").alias("users")))
    devices = (e.select("event_date", "device").distinct().groupBy("event_date")
               .agg(F.count("device").alias("devices")))
    return types.join(users, "event_date").join(devices, "event_date").select(
        "event_date", "num_types", "types", "users", "devices")


DAILY_EVENT_TYPE_LIST_SQL = """
SELECT CAST(occurred_at AS DATE) AS event_date, CAST(count(DISTINCT event_type) AS BIGINT) AS num_types,
       array_to_string(list_sort(list_distinct(list(event_type))), ',') AS types,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(DISTINCT device) AS BIGINT) AS devices
FROM web_log GROUP BY 1
"""


def approx_monthly_active_users(spark: SparkSession, data_dir: str,
                                rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per year-month and country (HyperLogLog++).

    Each group keeps a fixed-size sketch, merged map-side, so memory does not
    grow with the number of users.
    """
    return (_raw(spark, data_dir)
            .groupBy(F.date_format("occurred_at", "yyyy-MM").alias("year_month"), "country")
            .agg(F.approx_count_distinct("user_id", rsd).alias("users")))


def approx_dwell_percentiles(spark: SparkSession, data_dir: str,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of dwell time per event type.

    ``percentile_approx`` keeps a bounded quantile summary per group; its rank
    error is at most 1/accuracy of the group size.
    """
    e = _events(spark, data_dir, F.col("dwell_ms").isNotNull())
    q = F.percentile_approx("dwell_ms", [0.5, 0.95], accuracy)
    return (e.groupBy("event_type").agg(F.count("*").alias("n"), q.alias("_q"))
            .select("event_type", "n", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p95")))


def _dwell_positions(spark: SparkSession, data_dir: str, prefix: dict) -> DataFrame:
    e = _user_events(spark, data_dir, F.col("dwell_ms").isNotNull()).select(
        "event_id", "user_id", "occurred_at", "dwell_ms")
    return with_positions(e, ["user_id"], _order(), _day(), prefix_of=prefix)


def _dwell_frames(spark: SparkSession, data_dir: str, before: int, after: int) -> DataFrame:
    e = _user_events(spark, data_dir, F.col("dwell_ms").isNotNull()).select(
        "event_id", "user_id", "occurred_at", "dwell_ms")
    return with_frame_sums(e, ["user_id"], _order(), _day(), "dwell_ms", before, after, "_sum_ms", "_rows")


def centered_dwell_mean(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Per event, the mean dwell over the k events either side (same user),
    rounded half-even to 2 places; -1 where that frame is incomplete.
    """
    frames = _dwell_frames(spark, data_dir, k, k)
    mean = F.bround(F.col("_sum_ms") / F.lit(2 * k + 1), 2)
    return frames.select("event_id", "user_id", F.when(F.col("_rows") == 2 * k + 1, mean).otherwise(F.lit(-1.0))
                         .cast("double").alias("avg"))


CENTERED_DWELL_MEAN_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_log WHERE user_id IS NOT NULL AND dwell_ms IS NOT NULL),
w AS (SELECT event_id, user_id,
             avg(dwell_ms) OVER f AS a, count(*) OVER f AS c FROM e
      WINDOW f AS (PARTITION BY user_id ORDER BY occurred_at, event_id ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING))
SELECT event_id, user_id, CASE WHEN c = 5 THEN round_even(a, 2) ELSE -1.0 END AS avg FROM w
"""


def max_contiguous_dwell_sum(spark: SparkSession, data_dir: str, baseline: int = 2000) -> DataFrame:
    """Per user, the best sum over consecutive events of (dwell - baseline);
    0 when every value is negative.

    best = max over j of prefix(j) - min(0, min prefix before j). The running
    minimum is computed per day bucket and combined with the minimum of the
    earlier buckets, like the prefix sums themselves.
    """
    pos = _dwell_positions(spark, data_dir, {"_p": F.col("dwell_ms") - F.lit(baseline)})
    pos = pos.withColumn("_bucket", _day())
    bucket_min = pos.groupBy("user_id", "_bucket").agg(F.min("_p").alias("_bmin"))
    earlier = Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    bucket_min = bucket_min.withColumn("_before", F.min("_bmin").over(earlier)).drop("_bmin")
    inside = Window.partitionBy("user_id", "_bucket").orderBy("pos").rowsBetween(
        Window.unboundedPreceding, -1)
    running = pos.withColumn("_inside", F.min("_p").over(inside)).join(bucket_min,
                                                                       ["user_id", "_bucket"])
    lowest = F.least(F.lit(0), F.coalesce(F.col("_before"), F.lit(0)),
                     F.coalesce(F.col("_inside"), F.lit(0)))
    return (running.groupBy("user_id")
            .agg(F.greatest(F.lit(0), F.max(F.col("_p") - lowest)).cast("long").alias("best")))


MAX_CONTIGUOUS_DWELL_SUM_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_log WHERE user_id IS NOT NULL AND dwell_ms IS NOT NULL),
p AS (SELECT user_id, sum(dwell_ms - 2000) OVER (PARTITION BY user_id ORDER BY occurred_at, event_id
             ROWS UNBOUNDED PRECEDING) AS s,
             occurred_at, event_id FROM e),
m AS (SELECT user_id, s, least(0, coalesce(min(s) OVER (PARTITION BY user_id ORDER BY occurred_at, event_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS lo FROM p)
SELECT user_id, CAST(greatest(0, max(s - lo)) AS BIGINT) AS best FROM m GROUP BY 1
"""


def collapse_event_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's consecutive identical event types collapsed into runs.

    Runs are numbered within each day first. One row per user and day then tells
    whether the day goes on with the run before it, and how many runs began so far.
    """
    e = (_user_events(spark, data_dir).select("event_id", "user_id", "occurred_at", "event_type")
         .repartition("user_id", _day()).withColumn("_day", _day()))
    in_day = Window.partitionBy("user_id", "_day").orderBy(*_order())
    changes = ~F.lag("event_type").over(in_day).eqNullSafe(F.col("event_type"))
    e = (e.withColumn("_begins", ((F.row_number().over(in_day) == 1) | changes).cast("long"))
         .withColumn("_part", F.sum("_begins").over(in_day)))
    at = F.struct("occurred_at", "event_id")
    days = e.groupBy("user_id", "_day").agg(
        F.max("_part").alias("_parts"), F.min_by("event_type", at).alias("_first"), F.max_by("event_type", at).alias("_last"))
    days = with_previous(days, ["user_id"], [F.col("_day")], None, {"_last": "_prev"})
    # Events without a time come before all others, but begin no run.
    began = F.when(F.col("_day").isNotNull(), F.col("_parts") - F.col("_prev").eqNullSafe(F.col("_first")).cast("long"))
    days = with_positions(days, ["user_id"], [F.col("_day")], None, prefix_of={"_runs": began})
    runs = (e.join(days.select("user_id", "_day", (F.col("_runs") - F.col("_parts")).alias("_earlier")), ["user_id", "_day"])
            .withColumn("run", F.col("_earlier") + F.col("_part")))
    return runs.groupBy("user_id", "run", "event_type").agg(F.count("*").alias("length"))


COLLAPSE_EVENT_RUNS_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_log WHERE user_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(event_type) OVER w IS NOT DISTINCT FROM event_type THEN 0 ELSE 1 END AS s
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY occurred_at, event_id)),
r AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY occurred_at, event_id ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT user_id, CAST(run AS BIGINT) AS run, min(event_type) AS event_type, CAST(count(*) AS BIGINT) AS length
FROM r GROUP BY user_id, run
"""


def longest_click_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose longest run of consecutive click events is the overall longest.

    Along a run of clicks, position minus the running click count is constant,
    which labels the run without comparing neighbours.
    """
    e = _user_events(spark, data_dir).select("event_id", "user_id", "occurred_at", "event_type")
    is_click = (F.col("event_type") == "click").cast("long")
    pos = with_positions(e, ["user_id"], _order(), _day(), prefix_of={"_clicks": is_click})
    runs = (pos.where(F.col("event_type") == "click")
            .groupBy("user_id", (F.col("pos") - F.col("_clicks")).alias("_run"))
            .agg(F.count("*").alias("_len")))
    per_user = runs.groupBy("user_id").agg(F.max("_len").alias("streak"))
    return rows_at_extreme(per_user, "streak")


LONGEST_CLICK_STREAK_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_log WHERE user_id IS NOT NULL),
p AS (SELECT *, row_number() OVER w AS pos,
             sum(CASE WHEN event_type = 'click' THEN 1 ELSE 0 END) OVER (PARTITION BY user_id
                 ORDER BY occurred_at, event_id ROWS UNBOUNDED PRECEDING) AS c
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY occurred_at, event_id)),
r AS (SELECT user_id, count(*) AS n FROM p WHERE event_type = 'click' GROUP BY user_id, pos - c),
u AS (SELECT user_id, CAST(max(n) AS BIGINT) AS streak FROM r GROUP BY 1)
SELECT * FROM u WHERE streak = (SELECT max(streak) FROM u)
"""


def top_frequent_event_types(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per user, the ``n`` most frequent event types; ties to the smaller type."""
    counts = (_user_events(spark, data_dir).groupBy("user_id", "event_type")
              .agg(F.count("*").alias("count")))
    return top_n_per_group(counts, ["user_id"], [F.col("count").desc(), F.col("event_type").asc()], n)


TOP_FREQUENT_EVENT_TYPES_SQL = """
WITH c AS (SELECT user_id, event_type, CAST(count(*) AS BIGINT) AS count
           FROM (SELECT DISTINCT * FROM web_log) WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT user_id, event_type, count FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY count DESC, event_type) AS r FROM c) WHERE r <= 3
"""


def last_seen_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest event time per device model, newest first."""
    return (_raw(spark, data_dir).groupBy("device").agg(F.max("occurred_at").alias("last_seen"))
            .orderBy(F.col("last_seen").desc(), "device"))


LAST_SEEN_PER_DEVICE_SQL = """
SELECT device, max(occurred_at) AS last_seen FROM web_log GROUP BY 1
"""


def daily_dwell_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total dwell time per user and day, repeated events counted once."""
    e = _user_events(spark, data_dir, F.col("dwell_ms").isNotNull())
    return e.groupBy(F.to_date("occurred_at").alias("day"), "user_id").agg(
        F.sum("dwell_ms").alias("total_dwell_ms"))


DAILY_DWELL_TOTAL_SQL = """
SELECT CAST(occurred_at AS DATE) AS day, user_id, CAST(sum(dwell_ms) AS BIGINT) AS total_dwell_ms
FROM (SELECT DISTINCT * FROM web_log) WHERE user_id IS NOT NULL AND dwell_ms IS NOT NULL GROUP BY 1, 2
"""


def busiest_client_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year-and-client label with the most distinct users (ties to the smaller label)."""
    e = _raw(spark, data_dir).where(F.col("user_id").isNotNull())
    label = F.concat_ws("-", F.year("occurred_at").cast("string"), F.col("client_id"))
    counts = e.groupBy(label.alias("label")).agg(F.count_distinct("user_id").alias("users"))
    return counts.orderBy(F.col("users").desc(), "label").limit(1)


BUSIEST_CLIENT_YEAR_SQL = """
SELECT CAST(year(occurred_at) AS VARCHAR) || '-' || client_id AS label, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM web_log WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""


def event_types_by_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event types with their counts, in order of first appearance."""
    e = _events(spark, data_dir)
    return (e.groupBy("event_type").agg(F.count("*").alias("count"),
                                        F.min(F.struct("occurred_at", "event_id")).alias("_first"))
            .orderBy("_first").select("event_type", "count", F.col("_first.occurred_at").alias("first_seen")))


EVENT_TYPES_BY_FIRST_SEEN_SQL = """
SELECT event_type, CAST(count(*) AS BIGINT) AS count, min(occurred_at) AS first_seen
FROM (SELECT DISTINCT * FROM web_log) GROUP BY 1
"""


def best_moving_dwell_mean(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per user, the best mean dwell over ``k`` consecutive events (complete
    frames only), rounded half-even to 2 places; users with fewer events are absent."""
    frames = _dwell_frames(spark, data_dir, k - 1, 0).where(F.col("_rows") == k)
    return frames.groupBy("user_id").agg(F.bround(F.max("_sum_ms") / F.lit(k), 2).alias("best_mean"))


BEST_MOVING_DWELL_MEAN_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_log WHERE user_id IS NOT NULL AND dwell_ms IS NOT NULL),
w AS (SELECT user_id, sum(dwell_ms) OVER f AS s, count(*) OVER f AS c FROM e
      WINDOW f AS (PARTITION BY user_id ORDER BY occurred_at, event_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT user_id, round_even(max(s) / 3, 2) AS best_mean FROM w WHERE c = 3 GROUP BY 1
"""


def record_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: how many events set a strictly new highest or lowest dwell
    against all earlier events, plus the final high and low.

    The running extremes of earlier events combine a running window inside
    each day bucket with the extremes of earlier buckets.
    """
    pos = _dwell_positions(spark, data_dir, {}).withColumn("_bucket", _day())
    per_bucket = pos.groupBy("user_id", "_bucket").agg(F.max("dwell_ms").alias("_bmax"),
                                                      F.min("dwell_ms").alias("_bmin"))
    earlier = Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select("user_id", "_bucket", F.max("_bmax").over(earlier).alias("_hi0"),
                                   F.min("_bmin").over(earlier).alias("_lo0"))
    inside = Window.partitionBy("user_id", "_bucket").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    r = (pos.withColumn("_hi1", F.max("dwell_ms").over(inside)).withColumn("_lo1", F.min("dwell_ms").over(inside))
         .join(per_bucket, ["user_id", "_bucket"]))
    hi = F.greatest("_hi0", "_hi1")
    lo = F.least("_lo0", "_lo1")
    return r.groupBy("user_id").agg(
        F.count_if(F.col("dwell_ms") > hi).alias("new_highs"), F.count_if(F.col("dwell_ms") < lo).alias("new_lows"),
        F.max("dwell_ms").alias("high"), F.min("dwell_ms").alias("low"))


RECORD_BREAKS_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_log WHERE user_id IS NOT NULL AND dwell_ms IS NOT NULL),
w AS (SELECT user_id, dwell_ms,
             max(dwell_ms) OVER f AS hi, min(dwell_ms) OVER f AS lo FROM e
      WINDOW f AS (PARTITION BY user_id ORDER BY occurred_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT user_id, CAST(count(*) FILTER (WHERE dwell_ms > hi) AS BIGINT) AS new_highs,
       CAST(count(*) FILTER (WHERE dwell_ms < lo) AS BIGINT) AS new_lows, max(dwell_ms) AS high, min(dwell_ms) AS low
FROM w GROUP BY 1
"""


def dwell_series_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the shape of the dwell-time series in event order:
    ``is_valley`` when it never falls after having risen, ``is_zigzag`` when
    every step's direction (previous greater than current or not) differs
    from the step before."""
    pos = _dwell_positions(spark, data_dir, {})
    p1 = with_previous(pos, ["user_id"], _order(), _day(), {"dwell_ms": "_prev"})
    p2 = with_previous(p1, ["user_id"], _order(), _day(), {"_prev": "_prev2"})
    down = F.col("_prev") > F.col("dwell_ms")
    down_before = F.col("_prev2") > F.col("_prev")
    steps = p2.select(
        "user_id", "pos",
        F.when(F.col("dwell_ms") > F.col("_prev"), F.col("pos")).alias("_rise"),
        F.when(F.col("dwell_ms") < F.col("_prev"), F.col("pos")).alias("_fall"),
        F.when(F.col("_prev2").isNotNull(), (down == down_before).cast("int")).alias("_same"))
    per_user = steps.groupBy("user_id").agg(F.min("_rise").alias("_first_rise"),
                                          F.max("_fall").alias("_last_fall"),
                                          F.max("_same").alias("_any_same"))
    valley = F.col("_first_rise").isNull() | F.col("_last_fall").isNull() | (F.col("_last_fall") < F.col("_first_rise"))
    zigzag = F.coalesce(F.col("_any_same"), F.lit(0)) == 0
    return per_user.select("user_id", valley.alias("is_valley"), zigzag.alias("is_zigzag"))


DWELL_SERIES_SHAPE_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_log WHERE user_id IS NOT NULL AND dwell_ms IS NOT NULL),
s AS (SELECT user_id, dwell_ms AS v, lag(dwell_ms) OVER w AS p, lag(dwell_ms, 2) OVER w AS p2,
             row_number() OVER w AS pos FROM e WINDOW w AS (PARTITION BY user_id ORDER BY occurred_at, event_id)),
u AS (SELECT user_id, min(CASE WHEN v > p THEN pos END) AS first_rise, max(CASE WHEN v < p THEN pos END) AS last_fall,
             max(CASE WHEN p2 IS NOT NULL THEN CASE WHEN (p > v) = (p2 > p) THEN 1 ELSE 0 END END) AS any_same
      FROM s GROUP BY 1)
SELECT user_id, first_rise IS NULL OR last_fall IS NULL OR last_fall < first_rise AS is_valley,
       coalesce(any_same, 0) = 0 AS is_zigzag FROM u
"""


def insertion_slots(spark: SparkSession, data_dir: str, blocked: Sequence[str] = ("purchase",),
                    n: int = 3) -> DataFrame:
    """Per user, the gaps of the event feed (before the first event, between
    events, after the last) whose neighbouring events are all of allowed
    types, and whether ``n`` insertions fit."""
    e = _user_events(spark, data_dir).select("event_id", "user_id", "occurred_at", "event_type")
    ok = with_previous(e.withColumn("_ok", ~F.col("event_type").isin(*blocked)),
                       ["user_id"], _order(), _day(), {"_ok": "_ok_before"})
    # The gap before each event, then the one after the last.
    slots = ok.groupBy("user_id").agg(
        (F.count_if(F.col("_ok") & F.coalesce(F.col("_ok_before"), F.lit(True)))
         + F.max_by("_ok", F.struct("occurred_at", "event_id")).cast("long")).alias("slots"))
    return slots.withColumn("fits", F.col("slots") >= n)


INSERTION_SLOTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_log WHERE user_id IS NOT NULL),
o AS (SELECT user_id, event_type <> 'purchase' AS ok,
             lead(event_type <> 'purchase') OVER w AS next_ok, row_number() OVER w AS pos
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY occurred_at, event_id)),
s AS (SELECT user_id, count(*) FILTER (WHERE ok AND coalesce(next_ok, true))
             + max(CASE WHEN pos = 1 AND ok THEN 1 ELSE 0 END) AS slots FROM o GROUP BY 1)
SELECT user_id, CAST(slots AS BIGINT) AS slots, slots >= 3 AS fits FROM s
"""


def logout_share_on_date(spark: SparkSession, data_dir: str, day: str = "2024-06-01") -> DataFrame:
    """Share of one day's events that are logouts (null when the day has none)."""
    start = F.to_timestamp_ntz(F.lit(f"{day} 00:00:00"))
    e = _events(spark, data_dir, (F.col("occurred_at") >= start)
                & (F.col("occurred_at") < start + F.expr("INTERVAL 1 DAY")))
    return e.agg(F.try_divide(F.count_if(F.col("event_type") == "logout"), F.count("*")).alias("share"))


LOGOUT_SHARE_ON_DATE_SQL = """
SELECT count(*) FILTER (WHERE event_type = 'logout') / nullif(count(*), 0) AS share
FROM (SELECT DISTINCT * FROM web_log) WHERE CAST(occurred_at AS DATE) = DATE '2024-06-01'
"""
