"""A daily sales table per product, kept up to date as invoice lines arrive.

Three tables lie below one folder. ``lines`` holds every accepted invoice line
once, partitioned by month; a delivery's file covers few days, so a filter on the
day skips most others. ``totals`` holds one revision per delivery with
the totals of the days that it changed. ``revisions`` says which revision is the
latest of each day, and from how many lines it was computed; it is written last.
Nothing is ever overwritten, so a stop at any point leaves a readable table, and
running the delivery again completes it. One writer at a time.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.ingest import append_new_rows, stored_days

LINE_KEY = ["invoice_id", "line_no"]
TOTALS_SCHEMA = ("sales_date date, stock_code string, units_sold bigint, units_returned bigint, "
                 "shoppers bigint, revenue decimal(18,2)")


def sales_totals(lines: DataFrame) -> DataFrame:
    """Totals per ``sales_date`` and ``stock_code`` of distinct invoice lines.

    Amounts are exact decimals, rounded half up to cents at the end.
    """
    units = F.col("quantity").cast("long")
    amount = F.col("quantity").cast("decimal(15,0)") * F.col("unit_price").cast("decimal(20,8)")
    return lines.groupBy("sales_date", "stock_code").agg(
        F.sum(F.greatest(units, F.lit(0))).alias("units_sold"),
        F.sum(F.greatest(-units, F.lit(0))).alias("units_returned"),
        F.count_distinct("shopper_id").alias("shoppers"),
        F.sum(amount).cast("decimal(18,2)").alias("revenue"))


def _latest(spark: SparkSession, root: str) -> DataFrame:
    """The revision that holds for each day: sales_date, number, revision, lines."""
    schema = "sales_date date, number int, revision string, lines long"
    try:
        log = spark.read.schema(schema).parquet(f"{root}/revisions")
    except AnalysisException:
        log = spark.createDataFrame([], schema)
    return log.groupBy("sales_date").agg(
        F.max_by(F.struct("number", "revision", "lines"), "number").alias("r")).select("sales_date", "r.*")


def add_sales(spark: SparkSession, delivery: DataFrame, root: str) -> None:
    """Add a delivery of invoice lines and correct the totals of the days it changes.

    Lines with a null or negative price are left out. A line that is stored
    already counts once, whichever delivery brought it; a repeated delivery
    changes nothing.
    """
    day = F.to_date("created_at")
    usable = delivery.where("unit_price >= 0").select(
        *LINE_KEY, "shopper_id", "stock_code", "quantity", "unit_price", day.alias("sales_date"))
    months = append_new_rows(spark, usable, LINE_KEY, F.trunc("sales_date", "month"), "sales_month", f"{root}/lines")
    if not months:
        return
    lines = stored_days(spark, f"{root}/lines", "sales_month", months)
    latest = _latest(spark, root)
    # Lines are only ever added, so a day with as many lines as before has not changed.
    changed = (lines.groupBy("sales_date").agg(F.count("*").alias("n"))
               .join(latest, "sales_date", "left").where("lines is null or lines <> n")
               .select("sales_date", F.col("n").alias("lines")).collect())
    if not changed:
        return
    revision = uuid4().hex
    number = (latest.agg(F.max("number")).first()[0] or 0) + 1
    touched = lines.where(F.col("sales_date").isin([r["sales_date"] for r in changed]))
    sales_totals(touched).write.parquet(f"{root}/totals/revision={revision}")
    spark.createDataFrame([(r["sales_date"], number, revision, r["lines"]) for r in changed],
                          "sales_date date, number int, revision string, lines long").coalesce(1).write.mode(
        "append").parquet(f"{root}/revisions")


def read_sales(spark: SparkSession, root: str) -> DataFrame:
    """The current table: of every day, its latest revision."""
    try:
        totals = spark.read.schema(f"{TOTALS_SCHEMA}, revision string").parquet(f"{root}/totals")
    except AnalysisException:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    # One row per calendar day, so it prunes the revisions that are read.
    latest = F.broadcast(_latest(spark, root).select("sales_date", "revision"))
    return totals.join(latest, ["sales_date", "revision"]).select(
        "sales_date", "stock_code", "units_sold", "units_returned", "shoppers", "revenue")
