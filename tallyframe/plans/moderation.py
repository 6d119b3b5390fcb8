"""Content moderation reports over ``content_flags`` and ``flag_reviews``.

Null flag ids never match a review (SQL join semantics). One video can draw
a large share of flags; every per-video measure is an aggregate, which Spark
combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.ranking import rows_at_extreme
from tallyframe.sources.tables import read_table


def _flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "content_flags")


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flag_reviews")


def distinct_flaggers_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (first, last) name pairs flagging each video; a null part is a value."""
    f = _flags(spark, data_dir).where(F.col("flag_id").isNotNull())
    return f.groupBy("video_id").agg(
        F.count_distinct(F.struct("user_firstname", "user_lastname")).alias("users"))


DISTINCT_FLAGGERS_PER_VIDEO_SQL = """
SELECT video_id, CAST(count(DISTINCT {'f': user_firstname, 'l': user_lastname}) AS BIGINT) AS users
FROM content_flags WHERE flag_id IS NOT NULL GROUP BY 1
"""


def top_approved_flagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flaggers with the most distinct videos approved, ties kept."""
    approved = _reviews(spark, data_dir).where(F.upper("reviewed_outcome") == "APPROVED").select(
        "flag_id")
    f = _flags(spark, data_dir).join(approved, "flag_id")
    named = f.select(F.concat(F.col("user_firstname"), F.lit(" "), F.col("user_lastname")).alias("name"),
                     "video_id").where(F.col("name").isNotNull())
    counts = named.groupBy("name").agg(F.count_distinct("video_id").alias("videos"))
    return rows_at_extreme(counts, "videos")


TOP_APPROVED_FLAGGER_SQL = """
WITH n AS (SELECT f.user_firstname || ' ' || f.user_lastname AS name, f.video_id
           FROM content_flags f JOIN flag_reviews r ON f.flag_id = r.flag_id
           WHERE upper(r.reviewed_outcome) = 'APPROVED'),
c AS (SELECT name, CAST(count(DISTINCT video_id) AS BIGINT) AS videos FROM n WHERE name IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE videos = (SELECT max(videos) FROM c)
"""


def reviewed_of_most_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the videos with most review-matched flags, how many were reviewed."""
    j = _flags(spark, data_dir).join(_reviews(spark, data_dir), "flag_id")
    per_video = j.groupBy("video_id").agg(
        F.count("*").alias("_joined"),
        F.count_if(F.col("reviewed_by_yt") == F.lit(True)).alias("reviewed"))
    return rows_at_extreme(per_video, "_joined").select("video_id", "reviewed")


REVIEWED_OF_MOST_FLAGGED_SQL = """
WITH c AS (SELECT f.video_id, count(*) AS j, CAST(count(*) FILTER (WHERE r.reviewed_by_yt) AS BIGINT) AS reviewed
           FROM content_flags f JOIN flag_reviews r ON f.flag_id = r.flag_id GROUP BY 1)
SELECT video_id, reviewed FROM c WHERE j = (SELECT max(j) FROM c)
"""


def split_vote_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos with the largest total when each flagger's weight of 1 is split
    equally over their flag rows (rounded half-even to 3 places), ties kept.

    Rows are first counted per (voter, video); the voter's total is joined to
    those counts, never to raw rows. Equal fractions are added as whole numbers
    and the rest as decimals, so the order of rows cannot decide a tie.
    """
    f = _flags(spark, data_dir).where(
        F.col("user_firstname").isNotNull() & F.col("user_lastname").isNotNull())
    voter = ["user_firstname", "user_lastname"]
    per_pair = f.groupBy(*voter, "video_id").agg(F.count("*").alias("_c"))
    per_voter = per_pair.groupBy(*voter).agg(F.sum("_c").alias("_n"))
    shares = per_pair.join(per_voter, voter).groupBy("video_id", "_n").agg(F.sum("_c").alias("_c"))
    weight = F.col("_c").cast("decimal(19,0)") / F.col("_n").cast("decimal(16,0)")
    # Twelve places remove what the decimals of thirds and the like leave out.
    totals = shares.groupBy("video_id").agg(
        F.bround(F.round(F.sum(weight), 12), 3).cast("double").alias("total"))
    return rows_at_extreme(totals, "total")


SPLIT_VOTE_WINNER_SQL = """
WITH f AS (SELECT *, count(*) OVER (PARTITION BY user_firstname, user_lastname) AS n FROM content_flags
           WHERE user_firstname IS NOT NULL AND user_lastname IS NOT NULL),
t AS (SELECT video_id, round_even(sum(1.0 / n), 3) AS total FROM f GROUP BY 1)
SELECT video_id, total FROM t WHERE total = (SELECT max(total) FROM t)
"""


def flag_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flag with its review outcome; null when no review matches."""
    r = _reviews(spark, data_dir).select("flag_id", "reviewed_outcome")
    return _flags(spark, data_dir).join(r, "flag_id", "left").select("flag_id", "video_id",
                                                                    "reviewed_outcome")


FLAG_OUTCOMES_SQL = """
SELECT f.flag_id, f.video_id, r.reviewed_outcome FROM content_flags f
LEFT JOIN flag_reviews r ON f.flag_id = r.flag_id
"""


def review_rate_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outcome (upper-cased): share of reviews done by the platform, 2 places."""
    r = _reviews(spark, data_dir).where(F.col("reviewed_outcome").isNotNull())
    return (r.groupBy(F.upper("reviewed_outcome").alias("outcome"))
            .agg(F.bround(F.count_if(F.col("reviewed_by_yt") == F.lit(True)) / F.count("*"), 2)
                 .alias("processed_rate")))


REVIEW_RATE_BY_OUTCOME_SQL = """
SELECT upper(reviewed_outcome) AS outcome,
       round_even(count(*) FILTER (WHERE reviewed_by_yt) / count(*), 2) AS processed_rate
FROM flag_reviews WHERE reviewed_outcome IS NOT NULL GROUP BY 1
"""
