"""Project costs and viewed posts: gaps, nulls and ties on small tables, and the reference SQL."""

from __future__ import annotations

import datetime as dt

from tallyframe.plans.posts import VIEWED_FLAGGED_SHARE_SQL, viewed_flagged_share
from tallyframe.plans.projects import OVER_BUDGET_PROJECTS_SQL, over_budget_projects
from tests.oracle import assert_same, duck


def test_reference_sql(spark, sf001):
    assert_same(over_budget_projects(spark, sf001), duck(sf001), OVER_BUDGET_PROJECTS_SQL)
    assert_same(viewed_flagged_share(spark, sf001), duck(sf001), VIEWED_FLAGGED_SHARE_SQL)


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_cost_equal_to_the_budget_is_not_over(spark, tmp_path):
    start = dt.date(2024, 1, 1)
    year, day = start + dt.timedelta(365), start + dt.timedelta(1)
    _write(spark, tmp_path, "projects", [(1, "even", 100, start, year), (2, "over", 99, start, year), (3, "none", 0, start, year),
                                         (4, "part", 0, start, day), (5, "open", 0, start, None)],
           "project_id long, title string, budget long, start_date date, end_date date")
    _write(spark, tmp_path, "project_assignments", [(p, 1) for p in (1, 1, 2, 4, 5)] + [(2, 2), (3, 99)], "project_id long, staff_id long")
    _write(spark, tmp_path, "staff", [(1, 100), (2, None)], "staff_id long, salary long")
    got = sorted((r.project_id, r.prorated) for r in over_budget_projects(spark, str(tmp_path)).collect())
    assert got == [(2, 100), (4, 1)]


def test_only_viewed_posts_count(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    _write(spark, tmp_path, "posts", [(1, day, "antispam"), (2, day, "Spam"), (3, day, "spam"), (4, day, None), (5, None, "spam")],
           "post_id long, post_date date, keywords string")
    _write(spark, tmp_path, "post_views", [(1, None), (1, 7), (2, 7), (4, 7), (5, 7), (9, 7)], "post_id long, viewer_id long")
    rows = viewed_flagged_share(spark, str(tmp_path)).collect()
    assert [(r.post_date, round(r.flagged_share, 6)) for r in rows] == [(day, 33.333333)]
