"""Local business directory and review reports over ``businesses`` and ``reviews``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import leading_street_token, whole_word_count
from tallyframe.operators.grouping import band_of
from tallyframe.operators.profiling import column_profile as column_profile_op
from tallyframe.operators.profiling import exact_group_quantiles, exact_quantiles
from tallyframe.operators.ranking import rows_at_extreme, running_total, top_n_per_group
from tallyframe.sources.tables import read_table


def _biz(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "businesses")


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def top_reviewed_businesses(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` businesses with most reviews; ties to the smaller id."""
    return (_biz(spark, data_dir).select("business_id", "name", "review_count")
            .orderBy(F.col("review_count").desc(), "business_id").limit(k))


TOP_REVIEWED_BUSINESSES_SQL = """
SELECT business_id, name, review_count FROM businesses ORDER BY review_count DESC, business_id LIMIT 5
"""


def category_review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total review count per category of the ';'-separated category lists.

    A category that a business lists twice counts once."""
    b = _biz(spark, data_dir).where(F.col("categories").isNotNull())
    cats = b.select(F.explode(F.array_distinct(F.transform(F.split("categories", ";"), F.trim))).alias("category"),
                    "review_count")
    return (cats.where(F.col("category") != "")
            .groupBy("category").agg(F.sum("review_count").cast("long").alias("review_count"))
            .orderBy(F.col("review_count").desc(), "category"))


CATEGORY_REVIEW_TOTALS_SQL = """
WITH c AS (SELECT DISTINCT business_id, trim(unnest(string_split(categories, ';'))) AS category, review_count
           FROM businesses WHERE categories IS NOT NULL)
SELECT category, CAST(sum(review_count) AS BIGINT) AS review_count FROM c WHERE category <> '' GROUP BY 1
"""


def five_star_states(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """States within the ``top`` dense ranks by number of five-star businesses."""
    counts = (_biz(spark, data_dir).where(F.col("stars") == 5.0)
              .groupBy("state").agg(F.count("*").alias("n_businesses")))
    ranked = top_n_per_group(counts, [], [F.col("n_businesses").desc()], top, "dense_rank")
    return ranked.orderBy(F.col("n_businesses").desc(), "state")


FIVE_STAR_STATES_SQL = """
WITH c AS (SELECT state, CAST(count(*) AS BIGINT) AS n_businesses FROM businesses WHERE stars = 5.0 GROUP BY 1)
SELECT state, n_businesses FROM (SELECT *, dense_rank() OVER (ORDER BY n_businesses DESC) AS r FROM c)
WHERE r <= 5
"""


def distinct_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct street names per postal code, from the leading word of addresses."""
    b = _biz(spark, data_dir).where(F.col("postal_code").isNotNull() & F.col("address").isNotNull())
    return (b.groupBy("postal_code")
            .agg(F.count_distinct(leading_street_token("address")).alias("streets"))
            .orderBy(F.col("streets").desc(), "postal_code"))


DISTINCT_STREET_NAMES_SQL = """
WITH t AS (SELECT postal_code, string_split(address, ' ') AS p FROM businesses
           WHERE postal_code IS NOT NULL AND address IS NOT NULL)
SELECT postal_code, CAST(count(DISTINCT lower(CASE WHEN regexp_full_match(p[1], '[0-9]+') THEN p[2] ELSE p[1] END))
       AS BIGINT) AS streets
FROM t GROUP BY 1
"""


def most_useful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews with the highest useful-vote count, ties kept, with business names."""
    top = rows_at_extreme(_reviews(spark, data_dir), "useful")
    names = _biz(spark, data_dir).select("business_id", F.col("name").alias("business_name"))
    return top.join(names, "business_id", "left").select("review_id", "business_name", "review_text")


MOST_USEFUL_REVIEWS_SQL = """
SELECT r.review_id, b.name AS business_name, r.review_text FROM reviews r
LEFT JOIN businesses b ON b.business_id = r.business_id
WHERE r.useful = (SELECT max(useful) FROM reviews)
"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over all review texts (dots and commas removed,
    lower-cased, split on single spaces; empty tokens count as '')."""
    r = _reviews(spark, data_dir).where(F.col("review_text").isNotNull())
    words = r.select(F.explode(F.split(F.lower(F.translate("review_text", ".,", "")), " ")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("occurrences"))


WORD_COUNTS_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS occurrences FROM (
  SELECT unnest(string_split(lower(translate(review_text, '.,', '')), ' ')) AS word
  FROM reviews WHERE review_text IS NOT NULL) GROUP BY 1
"""


def business_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each business's reviews, weighed by how typical they are of it.

    ``weight`` is the number of occurrences times the natural logarithm of
    (businesses with a word / businesses with this word). Words are cut as in
    :func:`word_counts`, without the empty ones.
    """
    r = _reviews(spark, data_dir).where(F.col("review_text").isNotNull())
    words = r.select("business_id", F.explode(F.split(F.lower(F.translate("review_text", ".,", "")), " ")).alias("word"))
    counts = words.where("word != ''").groupBy("business_id", "word").agg(F.count("*").alias("occurrences"))
    spread = counts.groupBy("word").agg(F.count("*").alias("businesses"))
    # A business without an id is one of its own, as in the grouping above.
    known = F.count_distinct("business_id") + F.max(F.col("business_id").isNull().cast("int"))
    total = words.where("word != ''").agg(known.alias("n")).scalar()
    return counts.join(spread, "word").select(
        "business_id", "word", "occurrences", "businesses",
        (F.col("occurrences") * F.log(total / F.col("businesses"))).alias("weight"))


BUSINESS_WORD_WEIGHTS_SQL = """
WITH w AS (SELECT business_id, unnest(string_split(lower(translate(review_text, '.,', '')), ' ')) AS word
           FROM reviews WHERE review_text IS NOT NULL),
c AS (SELECT business_id, word, count(*) AS occurrences FROM w WHERE word <> '' GROUP BY 1, 2)
SELECT business_id, word, occurrences, count(*) OVER (PARTITION BY word) AS businesses,
       occurrences * ln((SELECT count(*) FROM (SELECT DISTINCT business_id FROM c)) / count(*) OVER (PARTITION BY word)) AS weight
FROM c
"""

# Terms counted by default in review texts.
DEFAULT_TERMS = ("bull", "bear", "coffee")


def term_counts(spark: SparkSession, data_dir: str,
                terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Case-insensitive whole-word occurrences of each term, zeros kept.

    All terms are counted in one pass over the texts (one aggregate row),
    which is then turned into one row per term.
    """
    r = _reviews(spark, data_dir)
    sums = r.agg(*[F.sum(whole_word_count("review_text", t)).alias(f"_t{i}") for i, t in enumerate(terms)])
    rows = F.array(*[F.struct(F.lit(t).alias("term"),
                              F.coalesce(F.col(f"_t{i}"), F.lit(0)).cast("long").alias("count"))
                     for i, t in enumerate(terms)])
    return sums.select(F.inline(rows))


TERM_COUNTS_SQL = """
WITH w AS (SELECT unnest(string_split_regex(lower(review_text), '[^\\p{L}\\p{N}_]+')) AS w FROM reviews)
SELECT t.term, CAST(count(w.w) AS BIGINT) AS count
FROM (VALUES ('bull'), ('bear'), ('coffee')) t(term) LEFT JOIN w ON w.w = t.term GROUP BY 1
"""


def latest_vs_history_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's latest review stars against the mean of its other reviews.

    One aggregate per business: the latest stars (by date, then id), the sum
    and the count, so a heavily reviewed business needs no window.
    """
    r = _reviews(spark, data_dir)
    agg = r.groupBy("business_id").agg(
        F.max_by("stars", F.struct("review_date", "review_id")).alias("latest_rating"),
        F.sum("stars").alias("_sum"), F.count("*").alias("_n"))
    avg = F.when(F.col("_n") == 1, F.col("latest_rating").cast("double")).otherwise(
        (F.col("_sum") - F.col("latest_rating")) / (F.col("_n") - 1))
    return agg.select("business_id", avg.alias("avg_rating"), "latest_rating",
                      (F.col("latest_rating") - avg).alias("rating_difference"))


LATEST_VS_HISTORY_STARS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY review_date DESC, review_id DESC) AS k,
                  count(*) OVER (PARTITION BY business_id) AS n FROM reviews),
a AS (SELECT business_id, max(stars) FILTER (WHERE k = 1) AS latest_rating,
             CASE WHEN max(n) = 1 THEN max(stars) * 1.0 ELSE avg(stars) FILTER (WHERE k > 1) END AS avg_rating
      FROM r GROUP BY 1)
SELECT business_id, avg_rating, latest_rating, latest_rating - avg_rating AS rating_difference FROM a
"""


def top_percentile_businesses(spark: SparkSession, data_dir: str, q: float = 0.95) -> DataFrame:
    """Businesses whose review count reaches their state's exact ``q`` percentile."""
    b = _biz(spark, data_dir)
    p = exact_group_quantiles(b, "review_count", ["state"], [q]).withColumnRenamed("q0", "_p")
    return (b.join(p, "state").where(F.col("review_count") >= F.col("_p"))
            .select("business_id", "state", "review_count"))


TOP_PERCENTILE_BUSINESSES_SQL = """
SELECT business_id, state, review_count FROM businesses b
WHERE review_count >= (SELECT quantile_cont(review_count, 0.95) FROM businesses c WHERE c.state = b.state)
"""

# Review-count bands: label, lowest and highest count (inclusive; None = open).
REVIEW_BANDS = [
    ("NO", 0, 0),
    ("FEW", 1, 5),
    ("SOME", 6, 15),
    ("MANY", 16, 40),
    ("A LOT", 41, None),
]


def band_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, mean and maximum stars per review-count band, ordered by minimum."""
    b = _biz(spark, data_dir).withColumn("band", band_of("review_count", REVIEW_BANDS))
    return (b.where(F.col("band").isNotNull()).groupBy("band")
            .agg(F.min("stars").alias("min_stars"), F.avg("stars").alias("mean_stars"),
                 F.max("stars").alias("max_stars"))
            .orderBy("min_stars", "band"))


BAND_STATISTICS_SQL = """
SELECT band, min(stars) AS min_stars, avg(stars) AS mean_stars, max(stars) AS max_stars FROM (
  SELECT stars, CASE WHEN review_count = 0 THEN 'NO' WHEN review_count BETWEEN 1 AND 5 THEN 'FEW'
                     WHEN review_count BETWEEN 6 AND 15 THEN 'SOME' WHEN review_count BETWEEN 16 AND 40 THEN 'MANY'
                     WHEN review_count > 40 THEN 'A LOT' END AS band FROM businesses)
WHERE band IS NOT NULL GROUP BY 1
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null count and row count of every column of ``reviews``."""
    return column_profile_op(_reviews(spark, data_dir))


COLUMN_PROFILE_SQL = """
SELECT * FROM (VALUES
  ('review_id', 1, 'bigint', (SELECT count(review_id) FROM reviews), (SELECT count(*) FROM reviews)),
  ('business_id', 2, 'bigint', (SELECT count(business_id) FROM reviews), (SELECT count(*) FROM reviews)),
  ('user_id', 3, 'bigint', (SELECT count(user_id) FROM reviews), (SELECT count(*) FROM reviews)),
  ('stars', 4, 'int', (SELECT count(stars) FROM reviews), (SELECT count(*) FROM reviews)),
  ('useful', 5, 'bigint', (SELECT count(useful) FROM reviews), (SELECT count(*) FROM reviews)),
  ('review_date', 6, 'date', (SELECT count(review_date) FROM reviews), (SELECT count(*) FROM reviews)),
  ('review_text', 7, 'string', (SELECT count(review_text) FROM reviews), (SELECT count(*) FROM reviews)))
  t("column", position, type, non_null, rows)
"""


def large_or_top_rated_businesses(spark: SparkSession, data_dir: str, min_reviews: int = 100,
                                  min_stars: float = 4.5) -> DataFrame:
    """Businesses with many reviews or a top rating."""
    b = _biz(spark, data_dir)
    return b.where((F.col("review_count") >= min_reviews) | (F.col("stars") >= min_stars)).select(
        "business_id", "name", "stars", "review_count")


LARGE_OR_TOP_RATED_BUSINESSES_SQL = """
SELECT business_id, name, stars, review_count FROM businesses WHERE review_count >= 100 OR stars >= 4.5
"""


def open_five_star_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses that are open and rated five stars."""
    b = _biz(spark, data_dir)
    return b.where((F.col("is_open") == 1) & (F.col("stars") == 5.0)).select("business_id")


OPEN_FIVE_STAR_BUSINESSES_SQL = """
SELECT business_id FROM businesses WHERE is_open = 1 AND stars = 5.0
"""


def long_reviews(spark: SparkSession, data_dir: str, max_chars: int = 1000) -> DataFrame:
    """Reviews whose text is longer than ``max_chars`` characters."""
    r = _reviews(spark, data_dir)
    return r.where(F.length("review_text") > max_chars).select("review_id")


LONG_REVIEWS_SQL = """
SELECT review_id FROM reviews WHERE length(review_text) > 1000
"""


def reviews_with_prefix(spark: SparkSession, data_dir: str, prefix: str = "coff") -> DataFrame:
    """Reviews with some space-separated word starting with ``prefix`` (case-sensitive)."""
    r = _reviews(spark, data_dir).where(F.col("review_text").isNotNull())
    hit = F.exists(F.split("review_text", " "), lambda w: w.startswith(prefix))
    return r.where(hit).select("review_id")


REVIEWS_WITH_PREFIX_SQL = """
SELECT review_id FROM reviews
WHERE review_text IS NOT NULL AND len(list_filter(string_split(review_text, ' '), lambda w: starts_with(w, 'coff'))) > 0
"""


def stars_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of businesses by stars, best first.

    The distinct star values are ranked (a handful of rows) and joined back.
    """
    b = _biz(spark, data_dir).select("business_id", "stars")
    levels = b.select("stars").distinct()
    ranked = levels.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("stars").desc())).cast("long"))
    return b.join(F.broadcast(ranked), "stars").select("business_id", "stars", "rank")  # distinct star levels


STARS_DENSE_RANK_SQL = """
SELECT business_id, stars, CAST(dense_rank() OVER (ORDER BY stars DESC) AS BIGINT) AS rank FROM businesses
"""


def review_count_average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of businesses by review count, ascending, ties given their average rank.

    Computed from the count of each distinct value and the running total of
    smaller values, added up over range partitions.
    """
    b = _biz(spark, data_dir).select("business_id", "review_count")
    counts = b.groupBy("review_count").agg(F.count("*").alias("_ties"))
    upto = running_total(counts.where(F.col("review_count").isNotNull()), [F.col("review_count").asc()], "_ties", "_upto")
    ranks = upto.select("review_count", (F.col("_upto") - (F.col("_ties") - 1) / 2.0).alias("avg_rank"))
    return b.join(ranks, "review_count").select("business_id", "review_count", "avg_rank")


REVIEW_COUNT_AVERAGE_RANK_SQL = """
SELECT business_id, review_count,
       rank() OVER (ORDER BY review_count) + (count(*) OVER (PARTITION BY review_count) - 1) / 2.0 AS avg_rank
FROM businesses
"""


def business_name_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many directory rows carry each business name, most frequent first."""
    return (_biz(spark, data_dir).groupBy("name").agg(F.count("*").alias("count"))
            .orderBy(F.col("count").desc(), "name"))


BUSINESS_NAME_FREQUENCY_SQL = """
SELECT name, CAST(count(*) AS BIGINT) AS count FROM businesses GROUP BY 1
"""


def city_state_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stars and mean review count per city and state."""
    return _biz(spark, data_dir).groupBy("city", "state").agg(
        F.avg("stars").alias("mean_stars"), F.avg("review_count").alias("mean_review_count"))


CITY_STATE_MEANS_SQL = """
SELECT city, state, avg(stars) AS mean_stars, avg(review_count) AS mean_review_count FROM businesses GROUP BY 1, 2
"""


def mean_stars_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review stars per business state, highest first."""
    r = _reviews(spark, data_dir).select("business_id", "stars")
    b = _biz(spark, data_dir).select("business_id", "state")
    return (r.join(b, "business_id").groupBy("state").agg(F.avg("stars").alias("mean_stars"))
            .orderBy(F.col("mean_stars").desc(), "state"))


MEAN_STARS_BY_STATE_SQL = """
SELECT b.state, avg(r.stars) AS mean_stars FROM reviews r JOIN businesses b ON b.business_id = r.business_id GROUP BY 1
"""


def low_reviews_of_business(spark: SparkSession, data_dir: str, business_id: int = 3,
                            below: int = 3) -> DataFrame:
    """One business's reviews rated below ``below`` stars."""
    r = _reviews(spark, data_dir)
    return (r.where((F.col("business_id") == business_id) & (F.col("stars") < below))
            .select("review_id", "review_date", "stars"))


LOW_REVIEWS_OF_BUSINESS_SQL = """
SELECT review_id, review_date, stars FROM reviews WHERE business_id = 3 AND stars < 3
"""


def yearly_reviews_of_business(spark: SparkSession, data_dir: str, business_id: int = 3) -> DataFrame:
    """One business's reviews with text, counted per year, by year."""
    r = _reviews(spark, data_dir).where(F.col("business_id") == business_id)
    return (r.groupBy(F.year("review_date").alias("year"))
            .agg(F.count("review_text").alias("reviews")).orderBy("year"))


YEARLY_REVIEWS_OF_BUSINESS_SQL = """
SELECT CAST(year(review_date) AS INTEGER) AS year, CAST(count(review_text) AS BIGINT) AS reviews
FROM reviews WHERE business_id = 3 GROUP BY 1
"""


def median_review_count_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses whose review count equals the exact (interpolated) median; may be empty."""
    b = _biz(spark, data_dir)
    med = exact_quantiles(b, "review_count", [0.5]).scalar()
    return b.where(F.col("review_count") == med).select("business_id")


MEDIAN_REVIEW_COUNT_BUSINESSES_SQL = """
SELECT business_id FROM businesses WHERE review_count = (SELECT quantile_cont(review_count, 0.5) FROM businesses)
"""


def city_with_most_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city whose businesses list the most category entries (repeats count);
    ties to the smaller city name."""
    b = _biz(spark, data_dir).where(F.col("categories").isNotNull())
    per_city = b.groupBy("city").agg(F.sum(F.size(F.split("categories", ";"))).alias("entries"))
    return per_city.orderBy(F.col("entries").desc(), "city").limit(1)


CITY_WITH_MOST_CATEGORIES_SQL = """
SELECT city, CAST(sum(len(string_split(categories, ';'))) AS BIGINT) AS entries FROM businesses
WHERE categories IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""


def trimmed_review_count_range(spark: SparkSession, data_dir: str, drop: int = 3) -> DataFrame:
    """Per state, the smallest range of review counts left after discarding
    ``drop`` values; 0 when at most ``drop`` + 1 values exist.

    Dropping i values from the bottom and drop - i from the top leaves the
    range (i+1-th smallest, drop-i+1-th largest). Only the drop + 1 smallest
    and largest values of each state are needed; those per-group limits are
    applied map-side before the shuffle, so a very large state costs no more
    than a small one. The two ends are paired by an equi-join on i.
    """
    b = _biz(spark, data_dir).select("state", "review_count")
    sizes = b.groupBy("state").agg(F.count("*").alias("_n"))
    low = top_n_per_group(b, ["state"], [F.col("review_count").asc()], drop + 1, rank_col="_up")
    high = top_n_per_group(b, ["state"], [F.col("review_count").desc()], drop + 1, rank_col="_down")
    low = low.select("state", (F.col("_up") - 1).alias("_i"), F.col("review_count").alias("_lo"))
    high = high.select("state", (F.lit(drop + 1) - F.col("_down")).alias("_i"),
                       F.col("review_count").alias("_hi"))
    ranges = low.join(high, ["state", "_i"]).groupBy("state").agg(
        F.min(F.col("_hi") - F.col("_lo")).alias("_best"))
    return (sizes.join(ranges, "state", "left")
            .select("state", F.when(F.col("_n") > drop + 1, F.col("_best")).otherwise(F.lit(0))
                    .cast("long").alias("trimmed_range")))


TRIMMED_REVIEW_COUNT_RANGE_SQL = """
WITH r AS (SELECT state, review_count, row_number() OVER (PARTITION BY state ORDER BY review_count) AS k,
                  count(*) OVER (PARTITION BY state) AS n FROM businesses),
c AS (SELECT a.state, min(b.review_count - a.review_count) AS best, max(a.n) AS n FROM r a JOIN r b
      ON a.state = b.state AND a.k <= 4 AND b.k = a.n - 3 + (a.k - 1) GROUP BY 1)
SELECT s.state, CAST(CASE WHEN c.n > 4 THEN c.best ELSE 0 END AS BIGINT) AS trimmed_range
FROM (SELECT DISTINCT state FROM businesses) s LEFT JOIN c ON c.state = s.state
"""


def hapax_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that occur exactly once over all review texts (tokenised as in word_counts)."""
    return word_counts(spark, data_dir).where(F.col("occurrences") == 1).select("word")


HAPAX_WORDS_SQL = """
SELECT word FROM (SELECT unnest(string_split(lower(translate(review_text, '.,', '')), ' ')) AS word
                  FROM reviews WHERE review_text IS NOT NULL) GROUP BY 1 HAVING count(*) = 1
"""


def anagram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of distinct review words made of the same letters (at least two
    words per group): the sorted-letter key, the number of words and the first word."""
    r = _reviews(spark, data_dir).where(F.col("review_text").isNotNull())
    words = r.select(F.explode(F.split(F.lower("review_text"), "[^\\p{L}]+")).alias("word")).where(
        F.col("word") != "").distinct()
    keyed = words.withColumn("key", F.array_join(F.array_sort(F.split("word", "")), ""))
    return (keyed.groupBy("key").agg(F.count("*").alias("words"), F.min("word").alias("first_word"))
            .where(F.col("words") >= 2))


ANAGRAM_GROUPS_SQL = """
WITH w AS (SELECT DISTINCT unnest(string_split_regex(lower(review_text), '[^\\p{L}]+')) AS word
           FROM reviews WHERE review_text IS NOT NULL)
SELECT array_to_string(list_sort(string_split(word, '')), '') AS key, CAST(count(*) AS BIGINT) AS words,
       min(word) AS first_word
FROM w WHERE word <> '' GROUP BY 1 HAVING count(*) >= 2
"""


def reviewer_favourite_state(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Each reviewer's favourite state (most reviews; ties go to the state with
    the higher mean stars, remaining ties kept), and the reviewers whose mean
    stars there are among the ``top`` largest distinct values."""
    r = _reviews(spark, data_dir).select("user_id", "business_id", "stars")
    b = _biz(spark, data_dir).select("business_id", "state")
    per_state = (r.join(b, "business_id").groupBy("user_id", "state")
                 .agg(F.count("*").alias("_n"), F.avg("stars").alias("mean_stars")))
    favourite = top_n_per_group(per_state, ["user_id"], [F.col("_n").desc(), F.col("mean_stars").desc()],
                                1, "rank")
    best = favourite.select("mean_stars").distinct().orderBy(F.col("mean_stars").desc()).limit(top)
    return (favourite.join(F.broadcast(best), "mean_stars", "left_semi")  # at most `top` values
            .select("user_id", "state", "mean_stars"))


REVIEWER_FAVOURITE_STATE_SQL = """
WITH s AS (SELECT r.user_id, b.state, count(*) AS n, avg(r.stars) AS mean_stars
           FROM reviews r JOIN businesses b ON b.business_id = r.business_id GROUP BY 1, 2),
f AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY user_id ORDER BY n DESC, mean_stars DESC) AS k FROM s)
      WHERE k = 1)
SELECT user_id, state, mean_stars FROM f
WHERE mean_stars IN (SELECT DISTINCT mean_stars FROM f ORDER BY 1 DESC LIMIT 3)
"""


def chain_city_lists(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per business name and state: the largest review count and the sorted
    list of distinct cities; the ``top`` entries by that count (ties to name,
    then state)."""
    b = _biz(spark, data_dir)
    per = b.groupBy("name", "state").agg(
        F.max("review_count").alias("max_review_count"),
        F.array_join(F.array_sort(F.collect_set("city")), ", ").alias("cities"))
    return per.orderBy(F.col("max_review_count").desc(), "name", "state").limit(top)


CHAIN_CITY_LISTS_SQL = """
SELECT name, state, max(review_count) AS max_review_count,
       array_to_string(list_sort(list_distinct(list(city))), ', ') AS cities
FROM businesses GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 10
"""
