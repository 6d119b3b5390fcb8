"""Shopper and purchase reports over ``shoppers`` and ``purchases``.

``purchases`` holds invoice lines; rows equal in (invoice_id, line_no) are
redeliveries and count once. Money is summed as exact decimals. One shopper
can own a large share of invoices, so per-shopper work is pre-aggregated to
(shopper, day) before any window, which bounds each window partition by the
calendar rather than by the shopper's volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.money import line_amount
from tallyframe.operators.baskets import pair_counts
from tallyframe.operators.matching import best_pair_below as best_pair_below_op
from tallyframe.operators.matching import satisfiable_requests
from tallyframe.operators.profiling import pearson
from tallyframe.operators.ranking import global_unique_rank, rows_at_extreme, top_n_per_group
from tallyframe.operators.sequences import latest_before, longest_runs
from tallyframe.operators.sequences import uncovered_days as uncovered_days_op
from tallyframe.operators.sums import largest_sums
from tallyframe.sources.scratch import written
from tallyframe.sources.tables import read_table, unique_rows

LINE_KEY = ["invoice_id", "line_no"]


def _on_days(col: str, start: str, end: str):
    """Rows whose timestamp ``col`` falls on a calendar day in [start, end].

    Written as bounds on the raw column so the filter reaches the Parquet scan.
    """
    lo = F.to_timestamp_ntz(F.lit(f"{start} 00:00:00"))
    hi = F.to_timestamp_ntz(F.lit(f"{end} 00:00:00")) + F.expr("INTERVAL 1 DAY")
    return (F.col(col) >= lo) & (F.col(col) < hi)


def _lines(spark: SparkSession, data_dir: str, condition: Column | None = None) -> DataFrame:
    """Purchase lines with redeliveries removed.

    Redeliveries are identical rows, so ``condition`` is applied before the
    de-duplication, where it reaches the Parquet scan.
    """
    p = read_table(spark, data_dir, "purchases")
    if condition is not None:
        p = p.where(condition)
    return unique_rows(p, LINE_KEY)


def _shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def never_purchased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers with no purchase line at all (returns included)."""
    # Distinct buyer ids first: a very active shopper becomes one row, so the
    # anti join's build side carries no hot key.
    buyers = read_table(spark, data_dir, "purchases").select("shopper_id").distinct()
    return _shoppers(spark, data_dir).join(buyers, "shopper_id", "left_anti").select(
        "shopper_id", "first_name")


NEVER_PURCHASED_SQL = """
SELECT shopper_id, first_name FROM shoppers s
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.shopper_id = s.shopper_id)
"""


def customers_with_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shopper with each purchase line they made; no purchases gives one
    row of nulls. Repeated lines are kept as delivered.

    Written as an inner join plus the shoppers without lines (an anti join
    against distinct buyer ids) rather than one outer join: adaptive execution
    can split a very active shopper's partition of an inner join, but not the
    non-preserved side of an outer join.
    """
    s = _shoppers(spark, data_dir).select("shopper_id", "first_name", "last_name", "city")
    p = read_table(spark, data_dir, "purchases").select("shopper_id", "invoice_id", "line_no",
                                                        "description")
    cols = ["shopper_id", "first_name", "last_name", "city", "invoice_id", "line_no", "description"]
    matched = s.join(p, "shopper_id").select(*cols)
    buyers = p.where(F.col("shopper_id").isNotNull()).select("shopper_id").distinct()
    unmatched = s.join(buyers, "shopper_id", "left_anti").select(
        "shopper_id", "first_name", "last_name", "city",
        F.lit(None).cast("long").alias("invoice_id"), F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("string").alias("description"))
    return (matched.unionByName(unmatched)
            .orderBy(F.col("first_name").asc_nulls_last(), F.col("description").asc_nulls_last()))


CUSTOMERS_WITH_PURCHASES_SQL = """
SELECT s.shopper_id, s.first_name, s.last_name, s.city, p.invoice_id, p.line_no, p.description
FROM shoppers s LEFT JOIN purchases p ON s.shopper_id = p.shopper_id
"""


def top_daily_spend(spark: SparkSession, data_dir: str, start: str = "2024-01-01",
                    end: str = "2024-06-30") -> DataFrame:
    """Shopper-days with the largest spend inside [start, end], ties kept."""
    lines = (_lines(spark, data_dir, _on_days("created_at", start, end)
                    & F.col("shopper_id").isNotNull() & F.col("unit_price").isNotNull())
             .withColumn("order_date", F.to_date("created_at")))
    daily = (lines.groupBy("shopper_id", "order_date")
             .agg(F.sum(line_amount("quantity", "unit_price")).cast("decimal(20,2)").alias("total")))
    top = rows_at_extreme(daily, "total")
    names = _shoppers(spark, data_dir).select("shopper_id", "first_name")
    return top.join(names, "shopper_id", "left").select("shopper_id", "first_name", "order_date",
                                                         "total")


TOP_DAILY_SPEND_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchases),
d AS (SELECT shopper_id, CAST(created_at AS DATE) AS order_date,
             CAST(sum(quantity * CAST(unit_price AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS total
      FROM l WHERE CAST(created_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
        AND shopper_id IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1, 2)
SELECT d.shopper_id, s.first_name, d.order_date, d.total FROM d
LEFT JOIN shoppers s ON s.shopper_id = d.shopper_id
WHERE d.total = (SELECT max(total) FROM d)
"""


def revenue_in_month(spark: SparkSession, data_dir: str, month: str = "2024-03") -> DataFrame:
    """Revenue per shopper in one calendar month, largest first."""
    first = F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00"))
    nxt = F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00")) + F.expr("INTERVAL 1 MONTH")
    lines = _lines(
        spark, data_dir,
        (F.col("created_at") >= first) & (F.col("created_at") < nxt)
        & F.col("shopper_id").isNotNull() & F.col("unit_price").isNotNull())
    return (lines.groupBy("shopper_id")
            .agg(F.sum(line_amount("quantity", "unit_price")).cast("decimal(20,2)").alias("revenue"))
            .orderBy(F.col("revenue").desc(), "shopper_id"))


REVENUE_IN_MONTH_SQL = """
SELECT shopper_id, CAST(sum(quantity * CAST(unit_price AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT * FROM purchases)
WHERE created_at >= TIMESTAMP '2024-03-01' AND created_at < TIMESTAMP '2024-04-01'
  AND shopper_id IS NOT NULL AND unit_price IS NOT NULL
GROUP BY shopper_id
"""


def _buying_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (shopper, day) with a bought line (quantity > 0)."""
    p = read_table(spark, data_dir, "purchases")
    return (p.where(F.col("shopper_id").isNotNull() & (F.col("quantity") > 0))
            .select("shopper_id", F.to_date("created_at").alias("day")).distinct())


def second_purchase_within_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers whose second distinct buying day is 1 to 7 days after the first."""
    days = _buying_days(spark, data_dir)
    first = days.groupBy("shopper_id").agg(F.min("day").alias("first_day"))
    second = (days.join(first, "shopper_id").where(F.col("day") > F.col("first_day"))
              .groupBy("shopper_id")
              .agg(F.min("day").alias("second_day"), F.min("first_day").alias("first_day")))
    return second.where(F.datediff("second_day", "first_day") <= 7).select("shopper_id")


SECOND_PURCHASE_WITHIN_WEEK_SQL = """
WITH d AS (SELECT DISTINCT shopper_id, CAST(created_at AS DATE) AS day FROM purchases
           WHERE shopper_id IS NOT NULL AND quantity > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY day) AS k FROM d)
SELECT a.shopper_id FROM r a JOIN r b ON a.shopper_id = b.shopper_id AND a.k = 1 AND b.k = 2
WHERE b.day - a.day BETWEEN 1 AND 7
"""


def repeat_purchase_within_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers with two consecutive invoices at most seven calendar days apart.

    Two invoices on one day are a gap of 0, so a day with several invoices
    qualifies at once; otherwise consecutive buying days are compared. Both
    steps work on (shopper, day) aggregates.
    """
    p = read_table(spark, data_dir, "purchases").where(
        F.col("shopper_id").isNotNull() & (F.col("quantity") > 0))
    invoices = p.groupBy("shopper_id", "invoice_id").agg(F.min("created_at").alias("at"))
    per_day = (invoices.groupBy("shopper_id", F.to_date("at").alias("day"))
               .agg(F.count("*").alias("n")))
    w = Window.partitionBy("shopper_id").orderBy("day")
    gaps = per_day.withColumn("_gap", F.datediff("day", F.lag("day").over(w)))
    hit = gaps.where((F.col("n") > 1) | (F.col("_gap") <= 7))
    return hit.select("shopper_id").distinct()


REPEAT_PURCHASE_WITHIN_WEEK_SQL = """
WITH i AS (SELECT shopper_id, invoice_id, min(created_at) AS ts FROM purchases
           WHERE shopper_id IS NOT NULL AND quantity > 0 GROUP BY 1, 2),
g AS (SELECT shopper_id, CAST(ts AS DATE) - CAST(lag(ts) OVER (PARTITION BY shopper_id
             ORDER BY ts, invoice_id) AS DATE) AS gap FROM i)
SELECT DISTINCT shopper_id FROM g WHERE gap BETWEEN 0 AND 7
"""


def monthly_best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month number (years merged), the product with the largest
    paid amount; ties to the smaller stock code."""
    lines = _lines(
        spark, data_dir,
        (F.col("quantity") > 0) & F.col("unit_price").isNotNull())
    per_item = (lines.groupBy(F.month("created_at").alias("month"), "stock_code")
                .agg(F.sum(line_amount("quantity", "unit_price")).cast("decimal(20,2)")
                     .alias("total_paid"),
                     F.min("description").alias("description")))
    best = top_n_per_group(per_item, ["month"],
                           [F.col("total_paid").desc(), F.col("stock_code").asc()], 1)
    return best.select("month", "stock_code", "description", "total_paid")


MONTHLY_BEST_SELLER_SQL = """
WITH a AS (SELECT CAST(month(created_at) AS INTEGER) AS month, stock_code,
                  CAST(sum(quantity * CAST(unit_price AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS total_paid,
                  min(description) AS description
           FROM (SELECT DISTINCT * FROM purchases) WHERE quantity > 0 AND unit_price IS NOT NULL
           GROUP BY 1, 2)
SELECT month, stock_code, description, total_paid FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_paid DESC, stock_code) AS r FROM a)
WHERE r = 1
"""


def month_over_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of revenue against the previous month present; a month without prices has revenue 0.

    The window runs over one row per month, after aggregation.
    """
    monthly = (_lines(spark, data_dir).groupBy(F.date_format("created_at", "yyyy-MM").alias("year_month"))
               .agg(F.coalesce(F.sum(line_amount("quantity", "unit_price")), F.lit(0)).alias("revenue")))
    prev = F.lag("revenue").over(Window.orderBy("year_month"))
    change = F.try_divide((F.col("revenue") - prev).cast("double"), prev.cast("double")) * 100
    return (monthly.select("year_month",
                           F.when(prev != 0, F.bround(change, 2)).alias("revenue_diff_pct"))
            .orderBy("year_month"))


MONTH_OVER_MONTH_REVENUE_SQL = """
WITH m AS (SELECT strftime(created_at, '%Y-%m') AS year_month,
                  coalesce(sum(quantity * CAST(unit_price AS DECIMAL(18,2))), 0) AS revenue
           FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1),
l AS (SELECT year_month, revenue, lag(revenue) OVER (ORDER BY year_month) AS prev FROM m)
SELECT year_month, CASE WHEN prev <> 0
  THEN round_even(CAST(revenue - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100, 2) END AS revenue_diff_pct
FROM l
"""


def new_product_converters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers who, after their first buying day, first buy some product."""
    p = read_table(spark, data_dir, "purchases").where(
        F.col("shopper_id").isNotNull() & (F.col("quantity") > 0))
    per_item = (p.groupBy("shopper_id", "stock_code")
                .agg(F.min(F.to_date("created_at")).alias("item_first")))
    first = per_item.groupBy("shopper_id").agg(F.min("item_first").alias("first_day"))
    later = (per_item.join(first, "shopper_id").where(F.col("item_first") > F.col("first_day"))
             .select("shopper_id").distinct())
    return later.agg(F.count("*").alias("user_count"))


NEW_PRODUCT_CONVERTERS_SQL = """
WITH p AS (SELECT shopper_id, stock_code, min(CAST(created_at AS DATE)) AS d FROM purchases
           WHERE shopper_id IS NOT NULL AND quantity > 0 GROUP BY 1, 2),
f AS (SELECT shopper_id, min(d) AS first_day FROM p GROUP BY 1)
SELECT CAST(count(DISTINCT p.shopper_id) AS BIGINT) AS user_count
FROM p JOIN f USING (shopper_id) WHERE p.d > f.first_day
"""


def address_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of invoices (with a shopper on file) whose shopper has an address."""
    inv = (read_table(spark, data_dir, "purchases").where(F.col("shopper_id").isNotNull())
           .select("invoice_id", "shopper_id").distinct())
    s = _shoppers(spark, data_dir).select("shopper_id", "address")
    joined = inv.join(s, "shopper_id")
    has = F.col("address").isNotNull() & (F.trim("address") != "")
    return joined.agg(
        F.try_divide(F.lit(100.0) * F.count_if(has), F.count("*").cast("double")).alias("percent"))


ADDRESS_COMPLETENESS_SQL = """
SELECT 100.0 * count(*) FILTER (WHERE address IS NOT NULL AND trim(address) <> '')
       / nullif(count(*), 0) AS percent
FROM (SELECT DISTINCT invoice_id, shopper_id FROM purchases WHERE shopper_id IS NOT NULL) i
JOIN shoppers s USING (shopper_id)
"""


def inactive_in_period(spark: SparkSession, data_dir: str, start: str = "2024-02-01",
                       end: str = "2024-02-29") -> DataFrame:
    """Distinct first names of shoppers with no purchase line in [start, end]."""
    active = (read_table(spark, data_dir, "purchases")
              .where(_on_days("created_at", start, end))
              .select("shopper_id").distinct())
    return (_shoppers(spark, data_dir).join(active, "shopper_id", "left_anti")
            .select("first_name").distinct())


INACTIVE_IN_PERIOD_SQL = """
SELECT DISTINCT first_name FROM shoppers s WHERE NOT EXISTS (
  SELECT 1 FROM purchases p WHERE p.shopper_id = s.shopper_id
    AND CAST(p.created_at AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-29')
"""


def most_frequent_shopper(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shopper with the most distinct invoices; ties to the smallest id."""
    inv = (read_table(spark, data_dir, "purchases").where(F.col("shopper_id").isNotNull())
           .select("shopper_id", "invoice_id").distinct())
    counts = inv.groupBy("shopper_id").agg(F.count("*").alias("invoices"))
    return counts.orderBy(F.col("invoices").desc(), "shopper_id").limit(1)


MOST_FREQUENT_SHOPPER_SQL = """
SELECT shopper_id, CAST(count(DISTINCT invoice_id) AS BIGINT) AS invoices FROM purchases
WHERE shopper_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""


def paying_day7_retention(spark: SparkSession, data_dir: str, days: int = 7,
                          later: int = 7) -> DataFrame:
    """For the first ``days`` paying dates: paying shoppers and how many of them
    pay again exactly ``later`` days after; null when that date is past the
    end of the data."""
    p = read_table(spark, data_dir, "purchases")
    last_day = p.agg(F.max(F.to_date("created_at"))).scalar()
    paying = (p.where(F.col("shopper_id").isNotNull() & (F.col("quantity") > 0)
                      & (F.col("unit_price") > 0))
              .select("shopper_id", F.to_date("created_at").alias("entry_date")).distinct())
    first_dates = paying.select("entry_date").distinct().orderBy("entry_date").limit(days)
    cohort = paying.join(F.broadcast(first_dates), "entry_date")  # at most `days` rows
    again = paying.select("shopper_id", F.date_sub("entry_date", later).alias("entry_date"),
                          F.lit(1).alias("_again"))
    counted = (cohort.join(again, ["shopper_id", "entry_date"], "left")
               .groupBy("entry_date")
               .agg(F.count("*").alias("paying"), F.count("_again").alias("_still")))
    return counted.select("entry_date", "paying",
                          F.when(F.date_add("entry_date", later) <= last_day, F.col("_still"))
                          .cast("long").alias("still_paying"))


PAYING_DAY7_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT shopper_id, CAST(created_at AS DATE) AS d FROM purchases
           WHERE shopper_id IS NOT NULL AND quantity > 0 AND unit_price > 0),
f AS (SELECT DISTINCT d FROM p ORDER BY d LIMIT 7),
last AS (SELECT max(CAST(created_at AS DATE)) AS l FROM purchases)
SELECT f.d AS entry_date, CAST(count(DISTINCT p.shopper_id) AS BIGINT) AS paying,
       CAST(CASE WHEN f.d + 7 <= (SELECT l FROM last) THEN count(DISTINCT q.shopper_id) END AS BIGINT)
         AS still_paying
FROM f JOIN p ON p.d = f.d LEFT JOIN p q ON q.shopper_id = p.shopper_id AND q.d = f.d + 7
GROUP BY f.d
"""


def monthly_distinct_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invoice lines per year-month of created_at."""
    lines = _lines(spark, data_dir)
    return (lines.groupBy(F.date_format("created_at", "yyyy-MM").alias("year_month"))
            .agg(F.count("*").alias("lines")))


MONTHLY_DISTINCT_INVOICE_LINES_SQL = """
SELECT strftime(created_at, '%Y-%m') AS year_month,
       CAST(count(DISTINCT (invoice_id, line_no)) AS BIGINT) AS lines
FROM purchases GROUP BY 1
"""


def net_new_products(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Per channel: distinct products sold in ``year`` minus those of the year before."""
    p = read_table(spark, data_dir, "purchases").where(F.col("quantity") > 0)
    both = p.where(_on_days("created_at", f"{year - 1}-01-01", f"{year}-12-31"))
    sold = both.select("channel", F.year("created_at").alias("_y"), "stock_code").distinct()
    return sold.groupBy("channel").agg(
        (F.count_if(F.col("_y") == year) - F.count_if(F.col("_y") == year - 1)).alias("net"))


NET_NEW_PRODUCTS_SQL = """
SELECT channel, CAST(count(DISTINCT CASE WHEN year(created_at) = 2024 THEN stock_code END)
              - count(DISTINCT CASE WHEN year(created_at) = 2023 THEN stock_code END) AS BIGINT) AS net
FROM purchases WHERE quantity > 0 AND year(created_at) IN (2023, 2024) GROUP BY channel
"""


def grouped_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of quantity and unit price per channel."""
    lines = _lines(
        spark, data_dir,
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    return lines.groupBy("channel").agg(
        F.count("*").alias("n"),
        pearson(F.col("quantity").cast("double"), F.col("unit_price")).alias("r"))


GROUPED_CORRELATION_SQL = """
SELECT channel, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN var_pop(quantity) > 0 AND var_pop(unit_price) > 0
            THEN corr(quantity, unit_price) END AS r
FROM (SELECT DISTINCT * FROM purchases) WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
GROUP BY channel
"""


def pairs_summing_to(spark: SparkSession, data_dir: str, target: int = 10) -> DataFrame:
    """Pairs of distinct lines of one invoice whose quantities add to ``target``.

    An equi-join on (invoice, complementary quantity) instead of listing all
    pairs of lines.
    """
    lines = _lines(spark, data_dir, F.col("quantity").isNotNull()).select(
        "invoice_id", "line_no", "quantity")
    a = lines.select("invoice_id", F.col("line_no").alias("line_a"),
                     (F.lit(target) - F.col("quantity")).alias("_want"))
    b = lines.select("invoice_id", F.col("line_no").alias("line_b"), F.col("quantity").alias("_want"))
    return (a.join(b, ["invoice_id", "_want"]).where(F.col("line_a") < F.col("line_b"))
            .select("invoice_id", "line_a", "line_b"))


PAIRS_SUMMING_TO_SQL = """
WITH l AS (SELECT DISTINCT invoice_id, line_no, quantity FROM purchases)
SELECT a.invoice_id, a.line_no AS line_a, b.line_no AS line_b
FROM l a JOIN l b ON a.invoice_id = b.invoice_id AND a.line_no < b.line_no
WHERE a.quantity + b.quantity = 10
"""


def uncovered_days(spark: SparkSession, data_dir: str, horizon_start: str = "2023-01-01",
                   horizon_end: str = "2024-12-31", cover: int = 3) -> DataFrame:
    """Per product, horizon days not covered by any sale's cover period."""
    p = read_table(spark, data_dir, "purchases").where(F.col("quantity") > 0)
    intervals = (p.select("stock_code", F.to_date("created_at").alias("_d")).distinct()
             .select("stock_code", F.col("_d").alias("start"),
                     F.date_add("_d", cover - 1).alias("end")))
    return uncovered_days_op(intervals, ["stock_code"], "start", "end", horizon_start, horizon_end)


UNCOVERED_DAYS_SQL = """
WITH codes AS (SELECT DISTINCT stock_code FROM purchases WHERE quantity > 0),
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
sales AS (SELECT DISTINCT stock_code, CAST(created_at AS DATE) AS s FROM purchases WHERE quantity > 0),
cov AS (SELECT DISTINCT sales.stock_code, days.d FROM sales JOIN days ON days.d BETWEEN sales.s AND sales.s + 2)
SELECT c.stock_code, CAST(731 - count(cov.d) AS BIGINT) AS idle_days
FROM codes c LEFT JOIN cov ON cov.stock_code = c.stock_code GROUP BY c.stock_code
"""


def distinct_products_per_shopper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct products each shopper bought; returns do not count."""
    p = read_table(spark, data_dir, "purchases").where(F.col("shopper_id").isNotNull() & (F.col("quantity") > 0))
    return p.groupBy("shopper_id").agg(F.count_distinct("stock_code").alias("products"))


DISTINCT_PRODUCTS_PER_SHOPPER_SQL = """
SELECT shopper_id, CAST(count(DISTINCT stock_code) AS BIGINT) AS products FROM purchases
WHERE shopper_id IS NOT NULL AND quantity > 0 GROUP BY 1
"""


def large_invoices(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Invoices with at least ``k`` distinct lines."""
    return (_lines(spark, data_dir).groupBy("invoice_id").agg(F.count("*").alias("lines"))
            .where(F.col("lines") >= k).select("invoice_id"))


LARGE_INVOICES_SQL = """
SELECT invoice_id FROM (SELECT DISTINCT invoice_id, line_no FROM purchases) GROUP BY 1 HAVING count(*) >= 5
"""


def daily_channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and channel: distinct shoppers and distinct products sold."""
    p = read_table(spark, data_dir, "purchases").withColumn("day", F.to_date("created_at"))
    shoppers = (p.select("day", "channel", "shopper_id").distinct().groupBy("day", "channel")
                .agg(F.count("shopper_id").alias("shoppers")))
    products = (p.select("day", "channel", "stock_code").distinct().groupBy("day", "channel")
                .agg(F.count("stock_code").alias("products")))
    return shoppers.join(products, ["day", "channel"]).select("day", "channel", "shoppers", "products")


DAILY_CHANNEL_REACH_SQL = """
SELECT CAST(created_at AS DATE) AS day, channel, CAST(count(DISTINCT shopper_id) AS BIGINT) AS shoppers,
       CAST(count(DISTINCT stock_code) AS BIGINT) AS products FROM purchases GROUP BY 1, 2
"""


def free_over_premium_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which free-plan shoppers bought more lines than premium ones;
    returns do not count, and days without lines from both plans drop out."""
    seg = _shoppers(spark, data_dir).select("shopper_id", "segment")
    lines = _lines(spark, data_dir, F.col("quantity") > 0).join(seg, "shopper_id")
    per_day = lines.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count_if(F.col("segment") == "free").alias("free"),
        F.count_if(F.col("segment") == "premium").alias("premium"))
    return per_day.where((F.col("free") > 0) & (F.col("premium") > 0) & (F.col("free") > F.col("premium")))


FREE_OVER_PREMIUM_DAYS_SQL = """
WITH d AS (SELECT CAST(p.created_at AS DATE) AS day,
                  count(*) FILTER (WHERE s.segment = 'free') AS free,
                  count(*) FILTER (WHERE s.segment = 'premium') AS premium
           FROM (SELECT DISTINCT * FROM purchases) p JOIN shoppers s ON s.shopper_id = p.shopper_id
           WHERE p.quantity > 0 GROUP BY 1)
SELECT day, CAST(free AS BIGINT) AS free, CAST(premium AS BIGINT) AS premium FROM d
WHERE free > 0 AND premium > 0 AND free > premium
"""


def shopper_quantity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of shoppers by total quantity bought, returns left out (largest = 1).

    The rank is computed over the distinct totals (far fewer rows than
    shoppers), over range partitions, and joined back.
    """
    p = _lines(spark, data_dir, F.col("shopper_id").isNotNull() & (F.col("quantity") > 0))
    totals = p.groupBy("shopper_id").agg(F.sum("quantity").alias("total_quantity"))
    levels = totals.select("total_quantity").distinct()
    ranked = global_unique_rank(levels, [F.col("total_quantity").desc()])
    return totals.join(ranked, "total_quantity").select("rank", "shopper_id", "total_quantity")


SHOPPER_QUANTITY_RANK_SQL = """
WITH t AS (SELECT shopper_id, sum(quantity) AS total_quantity FROM (SELECT DISTINCT * FROM purchases)
           WHERE shopper_id IS NOT NULL AND quantity > 0 GROUP BY 1)
SELECT CAST(dense_rank() OVER (ORDER BY total_quantity DESC) AS BIGINT) AS rank, shopper_id,
       CAST(total_quantity AS BIGINT) AS total_quantity FROM t
"""


def premium_country_share(spark: SparkSession, data_dir: str, country: str = "Aland") -> DataFrame:
    """Percent of all shoppers who are premium and live in ``country``."""
    s = _shoppers(spark, data_dir)
    both = (F.col("segment") == "premium") & (F.col("country") == country)
    return s.agg(F.try_divide(F.lit(100.0) * F.count_if(both), F.count("*")).alias("percent"))


PREMIUM_COUNTRY_SHARE_SQL = """
SELECT 100.0 * count(*) FILTER (WHERE segment = 'premium' AND country = 'Aland') / count(*) AS percent
FROM shoppers
"""


def top_shopper_lines_in_channel(spark: SparkSession, data_dir: str, channel: str = "web") -> DataFrame:
    """Purchase lines in ``channel`` of the shopper who spent most there
    (ties to the smaller shopper id)."""
    lines = _lines(spark, data_dir, (F.col("channel") == channel) & F.col("shopper_id").isNotNull())
    spend = lines.groupBy("shopper_id").agg(
        F.sum(F.coalesce(line_amount("quantity", "unit_price"), F.lit(0))).alias("spend"))
    top = spend.orderBy(F.col("spend").desc(), "shopper_id").limit(1).select("shopper_id")
    return lines.join(F.broadcast(top), "shopper_id").select(  # one row
        "shopper_id", "invoice_id", "line_no", "stock_code", "quantity", "unit_price")


TOP_SHOPPER_LINES_IN_CHANNEL_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchases WHERE channel = 'web' AND shopper_id IS NOT NULL),
t AS (SELECT shopper_id FROM l GROUP BY 1
      ORDER BY sum(coalesce(quantity * CAST(unit_price AS DECIMAL(18,2)), 0)) DESC, shopper_id LIMIT 1)
SELECT shopper_id, invoice_id, line_no, stock_code, quantity, unit_price FROM l WHERE shopper_id IN (SELECT * FROM t)
"""


def first_line_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each product is the first line of an invoice, most often first."""
    lines = _lines(spark, data_dir, F.col("line_no") == 1)
    return (lines.groupBy("stock_code").agg(F.count("*").alias("first_lines"))
            .orderBy(F.col("first_lines").desc(), "stock_code"))


FIRST_LINE_PRODUCTS_SQL = """
SELECT stock_code, CAST(count(*) AS BIGINT) AS first_lines FROM (SELECT DISTINCT * FROM purchases)
WHERE line_no = 1 GROUP BY 1
"""


def invoice_quantity_reductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice over line quantities: even and odd counts, min, max, product, n."""
    lines = _lines(spark, data_dir, F.col("quantity").isNotNull())
    q = F.col("quantity")
    return lines.groupBy("invoice_id").agg(
        F.count_if(F.pmod(q, F.lit(2)) == 0).alias("even"), F.count_if(F.pmod(q, F.lit(2)) == 1).alias("odd"),
        F.min(q).alias("min"), F.max(q).alias("max"), F.product(q.cast("double")).alias("product"),
        F.count("*").alias("n"))


INVOICE_QUANTITY_REDUCTIONS_SQL = """
SELECT invoice_id, CAST(count(*) FILTER (WHERE quantity % 2 = 0) AS BIGINT) AS even,
       CAST(count(*) FILTER (WHERE quantity % 2 <> 0) AS BIGINT) AS odd, min(quantity) AS min,
       max(quantity) AS max, product(CAST(quantity AS DOUBLE)) AS product, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT invoice_id, line_no, quantity FROM purchases) WHERE quantity IS NOT NULL GROUP BY 1
"""


def codes_with_varying_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes whose description is not the same on every line."""
    p = read_table(spark, data_dir, "purchases").where(F.col("description").isNotNull())
    return (p.groupBy("stock_code").agg(F.count_distinct("description").alias("descriptions"))
            .where(F.col("descriptions") > 1))


CODES_WITH_VARYING_DESCRIPTION_SQL = """
SELECT stock_code, CAST(count(DISTINCT description) AS BIGINT) AS descriptions FROM purchases
WHERE description IS NOT NULL GROUP BY 1 HAVING count(DISTINCT description) > 1
"""


def duplicate_keys_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether (invoice_id, line_no) identifies purchase rows: rows, distinct keys, verdict."""
    p = read_table(spark, data_dir, "purchases")
    return p.agg(F.count("*").alias("rows"),
                 F.count_distinct(F.struct("invoice_id", "line_no")).alias("keys")).withColumn(
        "has_duplicates", F.col("rows") > F.col("keys"))


DUPLICATE_KEYS_CHECK_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT (invoice_id, line_no)) AS BIGINT) AS keys,
       count(*) > count(DISTINCT (invoice_id, line_no)) AS has_duplicates FROM purchases
"""


def shoppers_without_product(spark: SparkSession, data_dir: str, stock_code: str = "84000") -> DataFrame:
    """Shoppers who never bought one named product (guest lines never match)."""
    buyers = (read_table(spark, data_dir, "purchases")
              .where((F.col("stock_code") == stock_code) & F.col("shopper_id").isNotNull())
              .select("shopper_id").distinct())
    return _shoppers(spark, data_dir).join(buyers, "shopper_id", "left_anti").select("shopper_id", "first_name")


SHOPPERS_WITHOUT_PRODUCT_SQL = """
SELECT shopper_id, first_name FROM shoppers s WHERE NOT EXISTS (
  SELECT 1 FROM purchases p WHERE p.shopper_id = s.shopper_id AND p.stock_code = '84000')
"""


def shopper_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invoice lines of every shopper in every sales channel, zeros included.

    The output is the shopper x channel grid itself; the channel list (a few
    values) is broadcast and the counts are aggregated before the join.
    """
    s = _shoppers(spark, data_dir).select("shopper_id", "first_name")
    lines = _lines(spark, data_dir, F.col("shopper_id").isNotNull())
    counts = lines.groupBy("shopper_id", "channel").agg(F.count("*").alias("_n"))
    channels = read_table(spark, data_dir, "purchases").select("channel").distinct()
    grid = s.crossJoin(F.broadcast(channels))  # the requested grid: shoppers x channel levels
    return (grid.join(counts, ["shopper_id", "channel"], "left")
            .select("shopper_id", "first_name", "channel",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("lines")))


SHOPPER_CHANNEL_COUNTS_SQL = """
WITH c AS (SELECT shopper_id, channel, count(*) AS n FROM (SELECT DISTINCT * FROM purchases)
           WHERE shopper_id IS NOT NULL GROUP BY 1, 2)
SELECT s.shopper_id, s.first_name, ch.channel, CAST(coalesce(c.n, 0) AS BIGINT) AS lines
FROM shoppers s CROSS JOIN (SELECT DISTINCT channel FROM purchases) ch
LEFT JOIN c ON c.shopper_id = s.shopper_id AND c.channel = ch.channel
"""


def longest_monthly_buying_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper, the longest run of consecutive calendar months with a purchase."""
    p = read_table(spark, data_dir, "purchases").where(F.col("shopper_id").isNotNull() & (F.col("quantity") > 0))
    months = p.select("shopper_id", (F.year("created_at") * 12 + F.month("created_at")).alias("month_no")).distinct()
    return longest_runs(months, ["shopper_id"], "month_no", "months")


LONGEST_MONTHLY_BUYING_RUN_SQL = """
WITH m AS (SELECT DISTINCT shopper_id, year(created_at) * 12 + month(created_at) AS k FROM purchases
           WHERE shopper_id IS NOT NULL AND quantity > 0),
g AS (SELECT shopper_id, k - row_number() OVER (PARTITION BY shopper_id ORDER BY k) AS grp FROM m)
SELECT shopper_id, CAST(max(n) AS BIGINT) AS months FROM (SELECT shopper_id, count(*) AS n FROM g GROUP BY 1, grp) GROUP BY 1
"""


def top_shopper_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of the shopper with the most invoices."""
    top = most_frequent_shopper(spark, data_dir)
    lang = _shoppers(spark, data_dir).select("shopper_id", "language")
    return top.join(lang, "shopper_id", "left").select("shopper_id", "language")


TOP_SHOPPER_LANGUAGE_SQL = """
WITH t AS (SELECT shopper_id FROM purchases WHERE shopper_id IS NOT NULL GROUP BY 1
           ORDER BY count(DISTINCT invoice_id) DESC, shopper_id LIMIT 1)
SELECT t.shopper_id, s.language FROM t LEFT JOIN shoppers s ON s.shopper_id = t.shopper_id
"""


def products_sold_both_years(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Products sold (quantity > 0) both in ``year`` and in the year before."""
    p = read_table(spark, data_dir, "purchases").where(F.col("quantity") > 0)
    this = p.where(F.year("created_at") == year).select("stock_code")
    last = p.where(F.year("created_at") == year - 1).select("stock_code")
    return this.intersect(last)


PRODUCTS_SOLD_BOTH_YEARS_SQL = """
SELECT stock_code FROM purchases WHERE quantity > 0 AND year(created_at) = 2024
INTERSECT SELECT stock_code FROM purchases WHERE quantity > 0 AND year(created_at) = 2023
"""


def best_pair_below(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Per invoice, the largest quantity sum of two different lines that stays
    below ``limit``; -1 when no pair does."""
    lines = _lines(spark, data_dir, F.col("quantity").isNotNull())
    return best_pair_below_op(lines, ["invoice_id"], "quantity", limit)


BEST_PAIR_BELOW_SQL = """
WITH l AS (SELECT DISTINCT invoice_id, line_no, quantity FROM purchases WHERE quantity IS NOT NULL),
p AS (SELECT a.invoice_id, max(a.quantity + b.quantity) AS s FROM l a JOIN l b
      ON a.invoice_id = b.invoice_id AND a.line_no < b.line_no WHERE a.quantity + b.quantity < 20 GROUP BY 1)
SELECT i.invoice_id, CAST(coalesce(p.s, -1) AS BIGINT) AS best_sum
FROM (SELECT DISTINCT invoice_id FROM l) i LEFT JOIN p ON p.invoice_id = i.invoice_id
"""


def products_dropped(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Products sold (quantity > 0) in the year before ``year`` but not in ``year``
    (a distinct set difference)."""
    p = read_table(spark, data_dir, "purchases").where(F.col("quantity") > 0)
    last = p.where(F.year("created_at") == year - 1).select("stock_code")
    this = p.where(F.year("created_at") == year).select("stock_code")
    return last.subtract(this)


PRODUCTS_DROPPED_SQL = """
SELECT stock_code FROM purchases WHERE quantity > 0 AND year(created_at) = 2023
EXCEPT SELECT stock_code FROM purchases WHERE quantity > 0 AND year(created_at) = 2024
"""


def backed_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, how many return lines can each be backed by a different
    sale line of at least the returned quantity, beside the number of returns."""
    lines = _lines(spark, data_dir, F.col("quantity") != 0)
    returns = lines.where(F.col("quantity") < 0).select("stock_code", (-F.col("quantity")).alias("size"))
    sales = lines.where(F.col("quantity") > 0).select("stock_code", F.col("quantity").alias("size"))
    backed = satisfiable_requests(returns, sales, ["stock_code"], "size", "backed")
    counts = returns.groupBy("stock_code").agg(F.count("*").alias("returns"))
    return counts.join(backed, "stock_code").select("stock_code", "returns", "backed")


def purchases_of_listed_shoppers(spark: SparkSession, data_dir: str,
                                 shopper_ids: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Purchase lines of the listed shoppers with their first names and line
    amounts, by shopper id."""
    s = _shoppers(spark, data_dir).where(F.col("shopper_id").isin(*shopper_ids)).select("shopper_id", "first_name")
    lines = _lines(spark, data_dir, F.col("shopper_id").isin(*shopper_ids))
    return (s.join(lines, "shopper_id")
            .select("shopper_id", "first_name", F.to_date("created_at").alias("order_date"), "description",
                    line_amount("quantity", "unit_price").cast("decimal(20,2)").alias("amount"))
            .orderBy("shopper_id", "order_date", "description"))


PURCHASES_OF_LISTED_SHOPPERS_SQL = """
SELECT s.shopper_id, s.first_name, CAST(p.created_at AS DATE) AS order_date, p.description,
       CAST(p.quantity * CAST(p.unit_price AS DECIMAL(18,2)) AS DECIMAL(20,2)) AS amount
FROM shoppers s JOIN (SELECT DISTINCT * FROM purchases) p ON p.shopper_id = s.shopper_id
WHERE s.shopper_id IN (1, 2, 3)
"""


def premium_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products bought by premium shoppers, per shopper country, most first."""
    s = _shoppers(spark, data_dir).where(F.col("segment") == "premium").select("shopper_id", "country")
    bought = (read_table(spark, data_dir, "purchases").where(F.col("quantity") > 0)
              .select("shopper_id", "stock_code").distinct())
    return (bought.join(s, "shopper_id").groupBy("country")
            .agg(F.count_distinct("stock_code").alias("products"))
            .orderBy(F.col("products").desc(), "country"))


PREMIUM_PRODUCTS_PER_COUNTRY_SQL = """
SELECT s.country, CAST(count(DISTINCT p.stock_code) AS BIGINT) AS products
FROM purchases p JOIN shoppers s ON s.shopper_id = p.shopper_id
WHERE s.segment = 'premium' AND p.quantity > 0 GROUP BY 1
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs of the same invoice, and how much more often than by chance they meet.

    Only lines that sell something count. ``lift`` compares the invoices with both
    products with those expected if the two were bought independently.
    """
    sold = written(read_table(spark, data_dir, "purchases").where("quantity > 0")
                   .select("invoice_id", "stock_code").distinct(), "baskets")
    pairs = pair_counts(sold, "invoice_id", "stock_code")
    products = sold.groupBy("stock_code").agg(F.count("*").cast("double").alias("n"))
    invoices = sold.agg(F.count_distinct("invoice_id")).scalar()
    with_a = pairs.join(products.select(F.col("stock_code").alias("item_a"), F.col("n").alias("n_a")), "item_a")
    with_both = with_a.join(products.select(F.col("stock_code").alias("item_b"), F.col("n").alias("n_b")), "item_b")
    return with_both.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("baskets").alias("invoices"),
        (F.col("baskets").cast("double") * invoices / (F.col("n_a") * F.col("n_b"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH s AS (SELECT DISTINCT invoice_id, stock_code FROM purchases WHERE quantity > 0),
n AS (SELECT stock_code, count(*) AS n FROM s GROUP BY 1),
p AS (SELECT a.stock_code AS a, b.stock_code AS b, count(*) AS n_both FROM s a JOIN s b USING (invoice_id)
      WHERE a.stock_code < b.stock_code GROUP BY 1, 2)
SELECT a AS product_a, b AS product_b, n_both AS invoices,
       CAST(n_both AS DOUBLE) * (SELECT count(DISTINCT invoice_id) FROM s) / (x.n * y.n) AS lift
FROM p JOIN n x ON x.stock_code = a JOIN n y ON y.stock_code = b
"""


def shopper_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per shopper: purchases, active days on the site, reviews and friends.

    Every source is first reduced to at most one row per shopper and invoice, day
    or friend. These rows then meet in one grouping by shopper, each with its own
    columns filled, so no source can multiply another's.
    """
    def part(df: DataFrame, shopper: str, **columns: Column) -> DataFrame:
        return df.select(F.col(shopper).alias("shopper_id"), *[c.alias(n) for n, c in columns.items()])

    sold = F.col("quantity") > 0
    amount = F.col("quantity").cast("decimal(15,0)") * F.col("unit_price").cast("decimal(20,8)")
    invoices = _lines(spark, data_dir, F.col("shopper_id").isNotNull()).groupBy("shopper_id", "invoice_id").agg(
        F.max(sold.cast("int")).alias("invoices"), F.max(F.when(sold, F.to_date("created_at"))).alias("last_purchase"),
        F.sum(amount).alias("revenue"))
    days = read_table(spark, data_dir, "web_log").select("user_id", F.to_date("occurred_at").alias("day")).distinct()
    reviews = read_table(spark, data_dir, "reviews").groupBy("user_id").agg(
        F.count("*").alias("reviews"), F.sum("stars").alias("stars"), F.count("stars").alias("rated"))
    accepted = read_table(spark, data_dir, "friend_requests").where(
        (F.col("action") == "accepted") & (F.col("user_id_sender") != F.col("user_id_receiver")))
    friends = accepted.select("user_id_sender", "user_id_receiver").union(
        accepted.select("user_id_receiver", "user_id_sender")).distinct()
    one = F.lit(1).cast("long")
    parts = [part(_shoppers(spark, data_dir), "shopper_id", on_file=F.lit(True)),
             part(invoices, "shopper_id", **{c: F.col(c) for c in ("invoices", "last_purchase", "revenue")}),
             part(days, "user_id", active_days=one),
             part(reviews, "user_id", **{c: F.col(c) for c in ("reviews", "stars", "rated")}),
             part(friends, "user_id_sender", friends=one)]
    rows = parts[0]
    for other in parts[1:]:
        rows = rows.unionByName(other, allowMissingColumns=True)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)

    return rows.groupBy("shopper_id").agg(
        F.max("on_file").alias("on_file"), total("invoices"), F.max("last_purchase").alias("last_purchase"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"), total("active_days"), total("reviews"),
        F.try_divide(F.sum("stars").cast("double"), F.sum("rated")).alias("mean_stars"), total("friends"),
    ).where("on_file").drop("on_file")


SHOPPER_PROFILES_SQL = """
WITH l AS (SELECT shopper_id, count(DISTINCT invoice_id) FILTER (WHERE quantity > 0) AS invoices,
                  max(CAST(created_at AS DATE)) FILTER (WHERE quantity > 0) AS last_purchase,
                  CAST(sum(CAST(quantity AS DECIMAL(15,0)) * CAST(unit_price AS DECIMAL(20,8))) AS DECIMAL(18,2)) AS revenue
           FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1),
w AS (SELECT user_id, count(DISTINCT CAST(occurred_at AS DATE)) AS active_days FROM web_log GROUP BY 1),
r AS (SELECT user_id, count(*) AS reviews, avg(stars) AS mean_stars FROM reviews GROUP BY 1),
a AS (SELECT * FROM friend_requests WHERE action = 'accepted' AND user_id_sender <> user_id_receiver),
f AS (SELECT u, count(DISTINCT v) AS friends FROM (
        SELECT user_id_sender AS u, user_id_receiver AS v FROM a UNION ALL SELECT user_id_receiver, user_id_sender FROM a) GROUP BY 1)
SELECT s.shopper_id, coalesce(invoices, 0) AS invoices, last_purchase, coalesce(revenue, 0) AS revenue,
       coalesce(active_days, 0) AS active_days, coalesce(reviews, 0) AS reviews, mean_stars, coalesce(friends, 0) AS friends
FROM shoppers s LEFT JOIN l ON s.shopper_id = l.shopper_id LEFT JOIN w ON s.shopper_id = w.user_id
LEFT JOIN r ON s.shopper_id = r.user_id LEFT JOIN f ON s.shopper_id = f.u
"""


def attribute_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shopper's invoices with the last site event before them, however long ago.

    Return lines make no invoice. An event at the very time of the invoice counts.
    """
    bought = _lines(spark, data_dir, F.col("shopper_id").isNotNull() & (F.col("quantity") > 0))
    invoices = bought.groupBy("invoice_id", "shopper_id").agg(F.min("created_at").alias("ordered_at"))
    events = read_table(spark, data_dir, "web_log").withColumnRenamed("user_id", "shopper_id")
    return latest_before(invoices, events, "shopper_id", "ordered_at", "occurred_at", "event_id", {
        "event_id": "last_event_id", "occurred_at": "last_event_at", "client_id": "client_id", "page": "page"})


ATTRIBUTE_INVOICES_SQL = """
WITH i AS (SELECT invoice_id, shopper_id, min(created_at) AS ordered_at FROM purchases
           WHERE shopper_id IS NOT NULL AND quantity > 0 GROUP BY 1, 2),
m AS (SELECT i.*, e.event_id, e.occurred_at, e.client_id, e.page,
             row_number() OVER (PARTITION BY invoice_id, shopper_id ORDER BY occurred_at DESC NULLS LAST, event_id DESC) AS r
      FROM i LEFT JOIN web_log e ON e.user_id = i.shopper_id AND e.occurred_at <= i.ordered_at)
SELECT invoice_id, shopper_id, ordered_at, event_id AS last_event_id, occurred_at AS last_event_at, client_id, page
FROM m WHERE r = 1
"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, invoices and shoppers by month, country and channel, with all subtotals.

    ``by_month``, ``by_country`` and ``by_channel`` tell which dimensions a row is
    split by. Lines are first added up per invoice, so that the eight totals of
    each row are taken over invoices, not over lines.
    """
    lines = _lines(spark, data_dir, F.col("unit_price") >= 0)
    amount = F.col("quantity").cast("decimal(15,0)") * F.col("unit_price").cast("decimal(20,8)")
    invoices = lines.groupBy("invoice_id", "shopper_id", F.date_format("created_at", "yyyy-MM").alias("year_month"),
                             "channel").agg(F.sum(amount).alias("_amount"))
    countries = _shoppers(spark, data_dir).select("shopper_id", "country").dropDuplicates(["shopper_id"])
    dimensions = {"by_month": "year_month", "by_country": "country", "by_channel": "channel"}
    return (invoices.join(countries, "shopper_id", "left").cube(*dimensions.values()).agg(
        *[(F.grouping(column) == 0).alias(name) for name, column in dimensions.items()],
        F.sum("_amount").cast("decimal(18,2)").alias("revenue"),
        F.count_distinct("invoice_id").alias("invoices"), F.count_distinct("shopper_id").alias("shoppers"))
        .select(*dimensions, *dimensions.values(), "revenue", "invoices", "shoppers"))


SALES_CUBE_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchases WHERE unit_price >= 0),
s AS (SELECT DISTINCT shopper_id, country FROM shoppers),
d AS (SELECT strftime(created_at, '%Y-%m') AS year_month, s.country, l.channel, l.invoice_id, l.shopper_id,
             CAST(quantity AS DECIMAL(15,0)) * CAST(unit_price AS DECIMAL(20,8)) AS amount
      FROM l LEFT JOIN s ON l.shopper_id = s.shopper_id)
SELECT grouping(year_month) = 0 AS by_month, grouping(country) = 0 AS by_country, grouping(channel) = 0 AS by_channel,
       year_month, country, channel, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT invoice_id) AS invoices, count(DISTINCT shopper_id) AS shoppers
FROM d GROUP BY CUBE (year_month, country, channel)
"""


def recommend_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` products each shopper has not bought that were most often bought together with what they have.

    A product scores the invoices that contain both it and a product of the
    shopper, added up over the shopper's products; ties go to the smaller code.

    A popular product was bought together with nearly every other, so only those
    that can be among a shopper's best are added up over all their products.
    """
    sold = written(read_table(spark, data_dir, "purchases").where((F.col("quantity") > 0) & F.col("stock_code").isNotNull())
                   .select("invoice_id", "shopper_id", "stock_code").distinct(), "sold")
    pairs = written(pair_counts(sold.where(F.col("invoice_id").isNotNull()).select("invoice_id", "stock_code").distinct(),
                                "invoice_id", "stock_code"), "pairs")
    together = pairs.select(F.inline(F.array(
        F.struct(F.col("item_a").alias("part"), F.col("item_b").alias("candidate"), F.col("baskets").alias("value")),
        F.struct(F.col("item_b").alias("part"), F.col("item_a").alias("candidate"), F.col("baskets").alias("value")))))
    bought = written(sold.where(F.col("shopper_id").isNotNull()).select(
        F.col("shopper_id").alias("key"), F.col("stock_code").alias("part")).distinct(), "bought")
    return largest_sums(bought, together, n).select(
        F.col("key").alias("shopper_id"), F.col("candidate").alias("stock_code"), F.col("total").alias("score"), "position")


RECOMMEND_PRODUCTS_SQL = """
WITH s AS (SELECT DISTINCT invoice_id, stock_code FROM purchases WHERE quantity > 0),
b AS (SELECT DISTINCT shopper_id, stock_code FROM purchases WHERE quantity > 0 AND shopper_id IS NOT NULL),
p AS (SELECT x.stock_code AS owned, y.stock_code, count(*) AS n FROM s x JOIN s y USING (invoice_id)
      WHERE x.stock_code <> y.stock_code GROUP BY 1, 2),
c AS (SELECT b.shopper_id, p.stock_code, CAST(sum(n) AS BIGINT) AS score FROM b JOIN p ON b.stock_code = p.owned GROUP BY 1, 2)
SELECT shopper_id, stock_code, score, CAST(row_number() OVER w AS INTEGER) AS position FROM c ANTI JOIN b USING (shopper_id, stock_code)
WINDOW w AS (PARTITION BY shopper_id ORDER BY score DESC, stock_code) QUALIFY row_number() OVER w <= 10
"""
