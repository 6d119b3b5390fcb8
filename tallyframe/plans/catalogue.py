"""Printed product catalogue over ``part``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.tables import read_table


def catalogue_spreads(spark: SparkSession, data_dir: str, part_type: str = "SMALL") -> DataFrame:
    """Facing pages of the catalogue of one part type, from page 0 to the last printed one.

    A part is printed on the page after its key. The gap-free list of pages is a
    distributed range: only the last page's number, read first, reaches Spark's
    driver.
    """
    page = F.col("p_partkey") + 1
    printed = read_table(spark, data_dir, "part").where(
        (F.col("p_type") == part_type) & (F.col("p_partkey") >= 0))
    titles = printed.groupBy(F.floor(page / 2).cast("long").alias("spread")).agg(
        F.max(F.when(page % 2 == 0, F.col("p_name"))).alias("left_title"),
        F.max(F.when(page % 2 == 1, F.col("p_name"))).alias("right_title"))
    last = printed.agg(F.max(page)).first()[0]
    spreads = spark.range(0 if last is None else last // 2 + 1).withColumnRenamed("id", "spread")
    return spreads.join(titles, "spread", "left").select(
        (F.col("spread") * 2).alias("left_page_number"), "left_title", "right_title")


CATALOGUE_SPREADS_SQL = """
WITH p AS (SELECT p_partkey + 1 AS page, p_name FROM part WHERE p_type = 'SMALL' AND p_partkey >= 0),
k AS (SELECT unnest(range(0, (SELECT max(page) // 2 + 1 FROM p))) AS k)
SELECT 2 * k AS left_page_number, l.p_name AS left_title, r.p_name AS right_title
FROM k LEFT JOIN p l ON l.page = 2 * k LEFT JOIN p r ON r.page = 2 * k + 1
"""
