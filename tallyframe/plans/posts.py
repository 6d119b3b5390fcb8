"""Reports over the posts of a social feed and their views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.tables import read_table


def viewed_flagged_share(spark: SparkSession, data_dir: str, term: str = "spam") -> DataFrame:
    """Per day, the percent of viewed posts whose keywords contain a term (case matters)."""
    views = read_table(spark, data_dir, "post_views").select("post_id")
    viewed = read_table(spark, data_dir, "posts").where(F.col("post_date").isNotNull()).join(views, "post_id", "left_semi")
    flagged = F.count_if(F.coalesce(F.contains("keywords", F.lit(term)), F.lit(False)))
    return viewed.groupBy("post_date").agg((100 * flagged / F.count("*")).alias("flagged_share"))


VIEWED_FLAGGED_SHARE_SQL = """
SELECT post_date, 100.0 * count(*) FILTER (WHERE contains(keywords, 'spam')) / count(*) AS flagged_share
FROM posts WHERE post_date IS NOT NULL AND post_id IN (SELECT post_id FROM post_views) GROUP BY 1
"""
