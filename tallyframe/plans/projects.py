"""Reports over staffed projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.tables import read_table


def over_budget_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects whose staff cost, prorated over the project's days, exceeds the budget.

    A year has 365 days. Costs are compared as whole numbers (salary times days
    against budget times 365) and rounded up only for the report.
    """
    projects = read_table(spark, data_dir, "projects").dropna(subset=["budget", "start_date", "end_date"])
    assigned = read_table(spark, data_dir, "project_assignments").select("project_id", "staff_id").distinct()
    salaries = read_table(spark, data_dir, "staff").select("staff_id", "salary")
    pay = assigned.join(salaries, "staff_id").groupBy("project_id").agg(
        F.coalesce(F.sum("salary"), F.lit(0)).alias("pay"))
    cost = projects.join(pay, "project_id").withColumn("cost", F.col("pay") * F.datediff("end_date", "start_date"))
    rounded_up = F.expr("-((-cost) div 365) + if(cost > 0 and cost % 365 != 0, 1, 0)")
    return cost.where(F.col("cost") > F.col("budget") * 365).select(
        "project_id", "title", "budget", rounded_up.cast("long").alias("prorated"))


OVER_BUDGET_PROJECTS_SQL = """
WITH pay AS (SELECT project_id, coalesce(sum(salary), 0) AS pay
             FROM (SELECT DISTINCT project_id, staff_id FROM project_assignments) JOIN staff USING (staff_id) GROUP BY 1)
SELECT project_id, title, budget, CAST(ceil(pay * (end_date - start_date) / 365.0) AS BIGINT) AS prorated
FROM projects JOIN pay USING (project_id) WHERE pay * (end_date - start_date) > budget * 365
"""
