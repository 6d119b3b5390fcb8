"""Friend-request graph reports over ``friend_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.components import connected_components
from tallyframe.operators.lookup import with_key_values
from tallyframe.operators.neighbours import most_shared_neighbours
from tallyframe.sources.scratch import written
from tallyframe.sources.tables import read_table


def acceptance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per send date: accepted pairs / sent pairs, for dates with an acceptance.

    Each ordered (sender, receiver) pair is reduced to its first sent date and
    an accepted flag before counting, so repeated rows count once.
    """
    r = read_table(spark, data_dir, "friend_requests")
    pairs = (r.groupBy("user_id_sender", "user_id_receiver")
             .agg(F.min(F.when(F.col("action") == "sent", F.col("action_date"))).alias("action_date"),
                  F.max((F.col("action") == "accepted").cast("int")).alias("_acc"))
             .where(F.col("action_date").isNotNull()))
    per_day = pairs.groupBy("action_date").agg(F.sum("_acc").alias("_a"), F.count("*").alias("_n"))
    return per_day.where(F.col("_a") > 0).select(
        "action_date", (F.col("_a") / F.col("_n")).cast("double").alias("acceptance_rate"))


ACCEPTANCE_RATE_SQL = """
WITH p AS (SELECT user_id_sender, user_id_receiver,
                  min(action_date) FILTER (WHERE action = 'sent') AS action_date,
                  max(CASE WHEN action = 'accepted' THEN 1 ELSE 0 END) AS acc
           FROM friend_requests GROUP BY 1, 2)
SELECT action_date, sum(acc) / count(*) AS acceptance_rate FROM p
WHERE action_date IS NOT NULL GROUP BY 1 HAVING sum(acc) > 0
"""


def friend_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's accepted-edge ends as a percent of all users in accepted edges."""
    r = read_table(spark, data_dir, "friend_requests").where(F.col("action") == "accepted")
    ends = (r.select(F.col("user_id_sender").alias("user_id"))
            .unionAll(r.select(F.col("user_id_receiver").alias("user_id"))))
    degree = ends.groupBy("user_id").agg(F.count("*").alias("_deg"))
    users = degree.agg(F.count("*")).scalar()  # scalar subquery, evaluated once
    return (degree.select("user_id", (F.lit(100.0) * F.col("_deg") / users).alias("popularity_percent"))
            .orderBy("user_id"))


FRIEND_POPULARITY_SQL = """
WITH e AS (SELECT user_id_sender AS u FROM friend_requests WHERE action = 'accepted'
           UNION ALL SELECT user_id_receiver FROM friend_requests WHERE action = 'accepted')
SELECT u AS user_id, 100.0 * count(*) / (SELECT count(DISTINCT u) FROM e) AS popularity_percent
FROM e GROUP BY u
"""


def self_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users who sent a friend request to themselves, ascending."""
    r = read_table(spark, data_dir, "friend_requests")
    return (r.where(F.col("user_id_sender") == F.col("user_id_receiver"))
            .select(F.col("user_id_sender").alias("user_id")).distinct().orderBy("user_id"))


SELF_REQUESTERS_SQL = """
SELECT DISTINCT user_id_sender AS user_id FROM friend_requests WHERE user_id_sender = user_id_receiver
"""


def repeated_request_pairs(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """(sender, receiver) pairs that appear on at least ``k`` request rows."""
    r = read_table(spark, data_dir, "friend_requests")
    return (r.groupBy("user_id_sender", "user_id_receiver").agg(F.count("*").alias("rows"))
            .where(F.col("rows") >= k))


REPEATED_REQUEST_PAIRS_SQL = """
SELECT user_id_sender, user_id_receiver, CAST(count(*) AS BIGINT) AS rows FROM friend_requests
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def friend_graph_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user at either end of an accepted friendship, once (a distinct union)."""
    r = read_table(spark, data_dir, "friend_requests").where(F.col("action") == "accepted")
    return (r.select(F.col("user_id_sender").alias("user_id"))
            .union(r.select(F.col("user_id_receiver").alias("user_id"))).distinct())


FRIEND_GRAPH_USERS_SQL = """
SELECT user_id_sender AS user_id FROM friend_requests WHERE action = 'accepted'
UNION SELECT user_id_receiver FROM friend_requests WHERE action = 'accepted'
"""


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with an accepted friendship, the community that a chain of
    friendships of any length joins them to, and its size.

    A community is named after its smallest user id.
    """
    r = read_table(spark, data_dir, "friend_requests").where(F.col("action") == "accepted")
    labels = written(connected_components(r, "user_id_sender", "user_id_receiver"), "communities")
    sizes = labels.groupBy("component").agg(F.count("*").alias("members"))
    placed = with_key_values(labels, sizes.withColumn("rows", F.col("members")), "component", "rows")
    return placed.select(F.col("node").alias("user_id"), F.col("component").alias("community_id"), "members")


FRIEND_COMMUNITIES_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT user_id_sender AS a, user_id_receiver AS b FROM friend_requests
                     WHERE action = 'accepted' AND user_id_sender <> user_id_receiver),
l AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
r AS (SELECT a AS user_id, a AS seen FROM l UNION SELECT r.user_id, l.b FROM r JOIN l ON r.seen = l.a),
c AS (SELECT user_id, min(seen) AS community_id FROM r GROUP BY 1)
SELECT user_id, community_id, count(*) OVER (PARTITION BY community_id) AS members FROM c
"""


def suggest_friends(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` people each user shares most friends with but is not yet friends with.

    Ties go to the smaller user id. People who have only one very popular friend in
    common are not all paired: of them, those with the smallest ids are enough.
    """
    accepted = read_table(spark, data_dir, "friend_requests").where(
        (F.col("action") == "accepted") & (F.col("user_id_sender") != F.col("user_id_receiver")))
    friends = written(accepted.select(F.inline(F.array(
        F.struct(F.col("user_id_sender").alias("node"), F.col("user_id_receiver").alias("hub")),
        F.struct(F.col("user_id_receiver").alias("node"), F.col("user_id_sender").alias("hub"))))).distinct(), "friends")
    return most_shared_neighbours(friends, n).select(
        F.col("node").alias("user_id"), F.col("other").alias("suggested_id"), F.col("shared").alias("mutual_friends"), "position")


SUGGEST_FRIENDS_SQL = """
WITH a AS (SELECT user_id_sender AS x, user_id_receiver AS y FROM friend_requests WHERE action = 'accepted' AND user_id_sender <> user_id_receiver),
f AS (SELECT x, y FROM a UNION SELECT y, x FROM a),
m AS (SELECT p.x AS user_id, q.y AS suggested_id, count(*) AS mutual_friends FROM f p JOIN f q ON p.y = q.x
      WHERE p.x <> q.y GROUP BY 1, 2)
SELECT user_id, suggested_id, mutual_friends, CAST(row_number() OVER w AS INTEGER) AS position
FROM m ANTI JOIN f ON f.x = m.user_id AND f.y = m.suggested_id
WINDOW w AS (PARTITION BY user_id ORDER BY mutual_friends DESC, suggested_id) QUALIFY row_number() OVER w <= 10
"""
