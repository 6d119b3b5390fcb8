"""Employee reports over the HR snapshot ``staff``.

Pay, ranking, hierarchy and data-quality queries. The snapshot is one row per
employee; department ``Sales`` can hold a third of all rows, so group
statistics are aggregated first and joined back instead of windowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import is_valid_email, sentence_case
from tallyframe.operators.grouping import band_counts
from tallyframe.operators.hierarchy import totals_below
from tallyframe.operators.ranking import (
    nth_distinct_value,
    rows_at_extreme,
    top_n_per_group,
    value_at_position,
)
from tallyframe.operators.reshape import unpivot_non_null
from tallyframe.sources.tables import read_table

STAFF_COLUMNS = ["staff_id", "first_name", "last_name", "email", "department", "title",
                 "salary", "bonus", "manager_id", "joined_on", "sex", "city"]


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff")


def conditional_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Special bonus: the full salary for odd ids whose first name does not
    start with a capital M, otherwise 0."""
    s = _staff(spark, data_dir)
    eligible = (F.pmod(F.col("staff_id"), F.lit(2)) == 1) & \
        ~F.coalesce(F.col("first_name").startswith("M"), F.lit(False))
    return (s.select("staff_id",
                     F.when(eligible, F.col("salary")).otherwise(F.lit(0)).cast("long").alias("bonus"))
            .orderBy("staff_id"))


CONDITIONAL_BONUS_SQL = """
SELECT staff_id,
       CAST(CASE WHEN staff_id % 2 = 1 AND NOT coalesce(starts_with(first_name, 'M'), false)
                 THEN salary ELSE 0 END AS BIGINT) AS bonus
FROM staff ORDER BY staff_id
"""


def sentence_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """First names with the first character upper case and the rest lower case."""
    s = _staff(spark, data_dir)
    return s.select("staff_id", sentence_case("first_name").alias("name")).orderBy("staff_id")


SENTENCE_CASE_NAMES_SQL = """
SELECT staff_id, upper(substring(first_name, 1, 1)) || lower(substring(first_name, 2)) AS name
FROM staff ORDER BY staff_id
"""


def valid_emails(spark: SparkSession, data_dir: str, domain: str = "mailbox.test") -> DataFrame:
    """Staff rows whose email is well formed for ``domain``."""
    s = _staff(spark, data_dir)
    return s.where(is_valid_email("email", domain))


VALID_EMAILS_SQL = """
SELECT * FROM staff
WHERE regexp_full_match(email, '[A-Za-z][A-Za-z0-9_.\\-]*@mailbox\\.test')
"""


def nth_highest_salary(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The n-th highest distinct salary, or null."""
    return nth_distinct_value(_staff(spark, data_dir), "salary", n, "nth_salary")


NTH_HIGHEST_SALARY_SQL = """
SELECT (SELECT salary FROM (SELECT DISTINCT salary FROM staff WHERE salary IS NOT NULL)
        ORDER BY salary DESC LIMIT 1 OFFSET 1) AS nth_salary
"""


def second_row_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The salary on the second row of all salaries listed highest first."""
    return value_at_position(_staff(spark, data_dir), "salary", 2, "salary")


SECOND_ROW_SALARY_SQL = """
SELECT salary FROM staff WHERE salary IS NOT NULL ORDER BY salary DESC LIMIT 1 OFFSET 1
"""


def department_top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee paid the top salary of their department, ties included."""
    s = _staff(spark, data_dir).where(F.col("department").isNotNull() & F.col("salary").isNotNull())
    top = rows_at_extreme(s, "salary", ["department"])
    return top.select("department", "staff_id", F.col("first_name").alias("employee"), "salary")


DEPARTMENT_TOP_EARNERS_SQL = """
SELECT department, staff_id, first_name AS employee, salary
FROM staff s
WHERE department IS NOT NULL AND salary IS NOT NULL
  AND salary = (SELECT max(salary) FROM staff t WHERE t.department = s.department)
"""


def department_single_top_earner(spark: SparkSession, data_dir: str) -> DataFrame:
    """One top earner per department; ties go to the smallest staff id."""
    s = _staff(spark, data_dir).where(F.col("department").isNotNull() & F.col("salary").isNotNull())
    top = top_n_per_group(s, ["department"], [F.col("salary").desc(), F.col("staff_id").asc()], 1)
    return top.select("department", "staff_id", "first_name", "salary")


DEPARTMENT_SINGLE_TOP_EARNER_SQL = """
SELECT department, staff_id, first_name, salary FROM (
  SELECT *, row_number() OVER (PARTITION BY department ORDER BY salary DESC, staff_id) AS r
  FROM staff WHERE department IS NOT NULL AND salary IS NOT NULL) WHERE r = 1
"""

# Salary bands: label, lower bound (inclusive), upper bound (inclusive).
SALARY_BANDS = [
    ("Low Salary", None, 19999),
    ("Average Salary", 20000, 50000),
    ("High Salary", 50001, None),
]


def salary_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per salary band, empty bands listed with 0."""
    s = _staff(spark, data_dir)
    return band_counts(s, "salary", SALARY_BANDS, "category", "staff_count")


SALARY_BAND_COUNTS_SQL = """
SELECT b.category, CAST(count(s.staff_id) AS BIGINT) AS staff_count
FROM (VALUES ('Low Salary', 1), ('Average Salary', 2), ('High Salary', 3)) b(category, k)
LEFT JOIN staff s ON (CASE WHEN s.salary < 20000 THEN 1 WHEN s.salary <= 50000 THEN 2
                           WHEN s.salary > 50000 THEN 3 END) = b.k
GROUP BY b.category
"""


def managers_with_reports(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Staff rows that are manager of at least ``k`` staff rows."""
    s = _staff(spark, data_dir)
    reports = (s.where(F.col("manager_id").isNotNull())
               .groupBy(F.col("manager_id").alias("staff_id")).agg(F.count("*").alias("reports"))
               .where(F.col("reports") >= k))
    return s.join(reports, "staff_id").select("staff_id", "first_name", "reports")


MANAGERS_WITH_REPORTS_SQL = """
SELECT s.staff_id, s.first_name, r.reports FROM staff s JOIN (
  SELECT manager_id, CAST(count(*) AS BIGINT) AS reports FROM staff
  WHERE manager_id IS NOT NULL GROUP BY manager_id HAVING count(*) >= 5) r
ON s.staff_id = r.manager_id
"""


def earns_more_than_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees paid strictly more than their direct manager."""
    s = _staff(spark, data_dir)
    m = s.select(F.col("staff_id").alias("manager_id"), F.col("salary").alias("manager_salary"))
    return (s.join(m, "manager_id")
            .where(F.col("salary") > F.col("manager_salary"))
            .select("staff_id", "first_name", "salary", "manager_id", "manager_salary"))


EARNS_MORE_THAN_MANAGER_SQL = """
SELECT e.staff_id, e.first_name, e.salary, e.manager_id, m.salary AS manager_salary
FROM staff e JOIN staff m ON e.manager_id = m.staff_id WHERE e.salary > m.salary
"""


def salary_vs_department_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's salary beside their department's mean salary."""
    s = _staff(spark, data_dir)
    means = s.groupBy(F.col("department").alias("_dept")).agg(
        F.avg("salary").alias("department_mean"))
    return (s.join(means, F.col("department").eqNullSafe(F.col("_dept")), "left")
            .select("staff_id", "department", "first_name", "salary", "department_mean")
            .orderBy("staff_id"))


SALARY_VS_DEPARTMENT_MEAN_SQL = """
SELECT staff_id, department, first_name, salary,
       avg(salary) OVER (PARTITION BY department) AS department_mean
FROM staff ORDER BY staff_id
"""


def department_top_salary_gap(spark: SparkSession, data_dir: str,
                              first: str = "Engineering", second: str = "Marketing") -> DataFrame:
    """Absolute gap between the top salaries of two departments."""
    s = _staff(spark, data_dir).where(F.col("department").isin(first, second))
    tops = s.agg(F.max(F.when(F.col("department") == first, F.col("salary"))).alias("a"),
                 F.max(F.when(F.col("department") == second, F.col("salary"))).alias("b"))
    return tops.select(F.abs(F.col("a") - F.col("b")).cast("long").alias("difference"))


DEPARTMENT_TOP_SALARY_GAP_SQL = """
SELECT CAST(abs((SELECT max(salary) FROM staff WHERE department = 'Engineering')
              - (SELECT max(salary) FROM staff WHERE department = 'Marketing')) AS BIGINT) AS difference
"""


def salary_components_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary and bonus as one row per employee and component, missing amounts dropped."""
    s = _staff(spark, data_dir)
    return unpivot_non_null(s, ["staff_id"], ["salary", "bonus"], "component", "amount")


SALARY_COMPONENTS_LONG_SQL = """
SELECT staff_id, 'salary' AS component, salary AS amount FROM staff WHERE salary IS NOT NULL
UNION ALL
SELECT staff_id, 'bonus', bonus FROM staff WHERE bonus IS NOT NULL
"""


def mean_total_compensation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of salary plus bonus per title and sex, among employees with a bonus."""
    s = _staff(spark, data_dir).where(F.col("bonus").isNotNull() & F.col("salary").isNotNull())
    return (s.groupBy("title", "sex")
            .agg(F.avg(F.col("salary") + F.col("bonus")).alias("mean_compensation")))


MEAN_TOTAL_COMPENSATION_SQL = """
SELECT title, sex, avg(salary + bonus) AS mean_compensation FROM staff
WHERE bonus IS NOT NULL AND salary IS NOT NULL GROUP BY title, sex
"""


def dedup_staff_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop employees whose email another employee with a smaller id also has."""
    s = _staff(spark, data_dir)
    keep = (s.where(F.col("email").isNotNull())
            .groupBy("email").agg(F.min("staff_id").alias("staff_id")))
    kept = s.join(keep, ["email", "staff_id"], "left_semi")
    return kept.unionByName(s.where(F.col("email").isNull())).select(*STAFF_COLUMNS)


DEDUP_STAFF_EMAILS_SQL = """
SELECT * FROM staff s WHERE email IS NULL
   OR staff_id = (SELECT min(staff_id) FROM staff t WHERE t.email = s.email)
"""


def salary_outliers(spark: SparkSession, data_dir: str, low: int = 30000, high: int = 70000) -> DataFrame:
    """Employees paid at most ``low`` or at least ``high``."""
    s = _staff(spark, data_dir)
    return s.where((F.col("salary") <= low) | (F.col("salary") >= high)).select(
        "staff_id", "first_name", "salary")


SALARY_OUTLIERS_SQL = """
SELECT staff_id, first_name, salary FROM staff WHERE salary <= 30000 OR salary >= 70000
"""


def top_earner_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of every employee paid the overall top salary."""
    return rows_at_extreme(_staff(spark, data_dir), "salary").select("staff_id", "title")


TOP_EARNER_TITLES_SQL = """
SELECT staff_id, title FROM staff WHERE salary = (SELECT max(salary) FROM staff)
"""


def joiners_since(spark: SparkSession, data_dir: str, since: str = "2022-01-01") -> DataFrame:
    """Employees per department who joined on or after ``since``, largest first."""
    s = _staff(spark, data_dir).where(F.col("joined_on") >= F.to_date(F.lit(since)))
    return (s.groupBy("department").agg(F.count("*").alias("joiners"))
            .orderBy(F.col("joiners").desc(), F.col("department").asc_nulls_last()))


JOINERS_SINCE_SQL = """
SELECT department, CAST(count(*) AS BIGINT) AS joiners FROM staff
WHERE joined_on >= DATE '2022-01-01' GROUP BY 1
"""


def late_year_joiners(spark: SparkSession, data_dir: str, department: str = "Sales",
                      from_month: int = 4) -> DataFrame:
    """Employees of one department who joined in ``from_month`` or later of any year."""
    s = _staff(spark, data_dir).where(F.col("department") == department)
    return s.agg(F.count_if(F.month("joined_on") >= from_month).alias("joiners"))


LATE_YEAR_JOINERS_SQL = """
SELECT CAST(count(*) FILTER (WHERE month(joined_on) >= 4) AS BIGINT) AS joiners FROM staff
WHERE department = 'Sales'
"""


def department_headcount_vs_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, snapshot headcount beside upserts naming it in the change
    feed; departments on only one side keep a null on the other (full outer join)."""
    heads = (_staff(spark, data_dir).where(F.col("department").isNotNull())
             .groupBy("department").agg(F.count("*").alias("staff_count")))
    ch = read_table(spark, data_dir, "staff_changes").dropDuplicates(["change_id"])
    ups = (ch.where((F.lower(F.trim("op")) == "upsert") & F.col("department").isNotNull())
           .groupBy("department").agg(F.count("*").alias("upserts")))
    return heads.join(ups, "department", "full").select("department", "staff_count", "upserts")


DEPARTMENT_HEADCOUNT_VS_CHANGES_SQL = """
WITH h AS (SELECT department, count(*) AS staff_count FROM staff WHERE department IS NOT NULL GROUP BY 1),
u AS (SELECT department, count(*) AS upserts FROM (SELECT DISTINCT * FROM staff_changes)
      WHERE lower(trim(op)) = 'upsert' AND department IS NOT NULL GROUP BY 1)
SELECT coalesce(h.department, u.department) AS department, CAST(h.staff_count AS BIGINT) AS staff_count,
       CAST(u.upserts AS BIGINT) AS upserts
FROM h FULL OUTER JOIN u ON h.department = u.department
"""


def top_paid_under_manager(spark: SparkSession, data_dir: str, manager_id: int = 1) -> DataFrame:
    """Direct reports of one manager paid the top salary among them, ties kept."""
    reports = _staff(spark, data_dir).where(F.col("manager_id") == manager_id)
    return rows_at_extreme(reports, "salary").select("staff_id", "first_name", "salary")


TOP_PAID_UNDER_MANAGER_SQL = """
SELECT staff_id, first_name, salary FROM staff
WHERE manager_id = 1 AND salary = (SELECT max(salary) FROM staff WHERE manager_id = 1)
"""


def salary_saddle_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the department x title matrix of mean salaries that are the
    lowest of their department and the highest of their title; may be empty."""
    s = _staff(spark, data_dir).where(
        F.col("department").isNotNull() & F.col("title").isNotNull() & F.col("salary").isNotNull())
    cells = s.groupBy("department", "title").agg(F.avg("salary").alias("mean_salary"))
    row_min = cells.groupBy("department").agg(F.min("mean_salary").alias("_rmin"))
    col_max = cells.groupBy("title").agg(F.max("mean_salary").alias("_cmax"))
    return (cells.join(row_min, "department").join(col_max, "title")
            .where((F.col("mean_salary") == F.col("_rmin")) & (F.col("mean_salary") == F.col("_cmax")))
            .select("department", "title", "mean_salary"))


SALARY_SADDLE_CELLS_SQL = """
WITH c AS (SELECT department, title, avg(salary) AS mean_salary FROM staff
           WHERE department IS NOT NULL AND title IS NOT NULL AND salary IS NOT NULL GROUP BY 1, 2)
SELECT department, title, mean_salary FROM c
WHERE mean_salary = (SELECT min(mean_salary) FROM c c2 WHERE c2.department = c.department)
  AND mean_salary = (SELECT max(mean_salary) FROM c c3 WHERE c3.title = c.title)
"""


def management_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee: direct reports, everyone below them at any depth, and the pay of these."""
    s = _staff(spark, data_dir).select("staff_id", "manager_id", "salary")
    below = totals_below(s, "staff_id", "manager_id", {"all_reports": F.lit(1), "payroll_below": F.col("salary")})
    direct = (s.where("manager_id <> staff_id").groupBy(F.col("manager_id").alias("staff_id"))
              .agg(F.count("*").alias("direct_reports")))
    return below.join(direct, "staff_id", "left").select(
        "staff_id", F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"), "all_reports", "payroll_below")


MANAGEMENT_ROLLUP_SQL = """
WITH RECURSIVE b AS (SELECT manager_id AS boss, staff_id FROM staff
                     UNION SELECT s.manager_id, b.staff_id FROM b JOIN staff s ON b.boss = s.staff_id),
t AS (SELECT b.boss, count(*) AS n, sum(s.salary) AS pay FROM b JOIN staff s USING (staff_id)
      WHERE b.boss <> b.staff_id GROUP BY 1),
d AS (SELECT manager_id, count(*) AS n FROM staff WHERE manager_id <> staff_id GROUP BY 1)
SELECT s.staff_id, coalesce(d.n, 0) AS direct_reports, coalesce(t.n, 0) AS all_reports,
       CAST(coalesce(t.pay, 0) AS BIGINT) AS payroll_below
FROM staff s LEFT JOIN t ON s.staff_id = t.boss LEFT JOIN d ON s.staff_id = d.manager_id
"""
