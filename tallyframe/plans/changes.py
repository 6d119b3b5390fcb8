"""Staff change feed: merge into the snapshot, and per-employee change reports."""

from __future__ import annotations

import hashlib
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.changes import apply_changes, record_versions, split_changes
from tallyframe.operators.ranking import top_n_per_group
from tallyframe.session import work_root
from tallyframe.sources.tables import read_table, unique_rows

# Columns an upsert carries; every other staff column keeps its snapshot value.
UPSERT_COLUMNS = ["first_name", "last_name", "department", "salary", "manager_id"]


def current_salary_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee with upserts: the change row with the highest salary
    (ties to the latest change, then the largest change id)."""
    c = unique_rows(read_table(spark, data_dir, "staff_changes"), ["change_id"])
    ups = c.where((F.lower(F.trim("op")) == "upsert") & F.col("salary").isNotNull())
    best = top_n_per_group(ups, ["staff_id"], [F.col("salary").desc(), F.col("changed_at").desc(),
                                                F.col("change_id").desc()], 1)
    return (best.select("staff_id", "first_name", "last_name", "department", "salary", "change_id")
            .orderBy("staff_id"))


CURRENT_SALARY_RECORD_SQL = """
SELECT staff_id, first_name, last_name, department, salary, change_id FROM (
  SELECT *, row_number() OVER (PARTITION BY staff_id ORDER BY salary DESC, changed_at DESC, change_id DESC) AS r
  FROM (SELECT DISTINCT * FROM staff_changes) WHERE lower(trim(op)) = 'upsert' AND salary IS NOT NULL)
WHERE r = 1 ORDER BY staff_id
"""


def _applied_batches(spark: SparkSession, root: str) -> DataFrame:
    """One row per applied batch and run: batch_no, run, version."""
    try:
        return spark.read.schema("batch_no int, run int, version string").parquet(f"{root}/applied")
    except AnalysisException:
        return spark.createDataFrame([], "batch_no int, run int, version string")


def merge_staff_changes(spark: SparkSession, staff: DataFrame, changes: DataFrame, root: str) -> DataFrame:
    """Apply every not yet applied batch of ``changes`` to ``staff``.

    Pending batches are merged in one pass, in batch order, on top of the last
    version. If a batch arrives that belongs before one already applied, all
    batches are merged anew from ``staff``, so it takes effect where it belongs.
    Writes below ``root``: ``rejected`` (unusable changes with a reason),
    ``work`` (intermediate tables), a new table in ``versions`` per run, and
    then ``applied`` (the batches that it holds). A re-run without new batches
    returns the last version; a stop before ``applied`` is written redoes the
    pass.
    """
    valid, rejected = split_changes(changes, "staff_id", "new_staff_id")
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    # The checked feed is read several times: written once, it is scanned
    # there instead of being de-duplicated again.
    run_id = uuid4().hex
    valid.write.parquet(f"{root}/work/{run_id}/valid")
    valid = spark.read.parquet(f"{root}/work/{run_id}/valid")
    applied = _applied_batches(spark, root)
    last = applied.agg(F.max("batch_no").alias("batch_no"), F.max(F.struct("run", "version")).alias("run")).first()
    batches = valid.select("batch_no").distinct()
    pending = batches.join(applied, batches["batch_no"].eqNullSafe(applied["batch_no"]), "left_anti")
    first_new = pending.agg(F.min(F.struct("batch_no")).alias("batch")).first()["batch"]
    done = last["run"]
    current = staff.dropDuplicates(["staff_id"]) if done is None else spark.read.parquet(f"{root}/versions/{done['version']}")
    if done is not None and first_new is None:
        return current
    if done is not None and (first_new["batch_no"] is None or first_new["batch_no"] < last["batch_no"]):
        pending, current = batches, staff.dropDuplicates(["staff_id"])
    todo = valid.join(pending.withColumnRenamed("batch_no", "_batch"),
                      F.col("batch_no").eqNullSafe(F.col("_batch")), "left_semi")
    merged = apply_changes(current, todo, "staff_id", "new_staff_id", UPSERT_COLUMNS, f"{root}/work/{run_id}")
    merged.write.parquet(f"{root}/versions/{run_id}")
    run = 1 if done is None else done["run"] + 1
    (pending.select(F.col("batch_no").cast("int"), F.lit(run).alias("run"), F.lit(run_id).alias("version"))
     .write.mode("append").parquet(f"{root}/applied"))
    return spark.read.parquet(f"{root}/versions/{run_id}")


def apply_staff_changes(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The current staff table after merging the change feed batch by batch.

    Progress lives in a folder derived from ``data_dir`` below the job's work
    root, so a re-run after a stop continues with the next batch, and a
    re-run after completion returns the same table.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    root = f"{work_root(spark, work_dir)}/staff_merge/{digest}"
    staff = read_table(spark, data_dir, "staff")
    changes = read_table(spark, data_dir, "staff_changes")
    return merge_staff_changes(spark, staff, changes, root)


def staff_versions(staff: DataFrame, changes: DataFrame, work: str) -> DataFrame:
    """Every version of every employee's record (see :func:`tallyframe.operators.changes.record_versions`)."""
    valid, _ = split_changes(changes, "staff_id", "new_staff_id")
    return record_versions(staff.dropDuplicates(["staff_id"]), valid, "staff_id", "new_staff_id", UPSERT_COLUMNS, work)
