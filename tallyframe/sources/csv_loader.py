"""Validated CSV loads with a declared schema.

Whole records are read, also where a quoted field holds line breaks, and every
field as text: a field that does not parse is a validation failure with a
reason, never a silently nulled value, and the failing record is kept in a
quarantine table. Columns are matched by the names in the header. A file is
read by one task, record by record, so a large export should be many files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One string column per field of ``schema``, and the raw text of records
    with too few or too many fields in ``_broken``.

    The header may name the fields in any order, the same in all files; other
    headers are an error.
    """
    header = spark.read.option("header", "true").csv(path).columns
    if sorted(header) != sorted(schema.names):
        raise ValueError(f"the header names {header}, expected {schema.names}")
    fields = [T.StructField(name, T.StringType()) for name in [*header, "_broken"]]
    return (spark.read.schema(T.StructType(fields)).options(**CSV_OPTIONS)
            .option("header", "true").option("enforceSchema", "false").option("multiLine", "true")
            .option("columnNameOfCorruptRecord", "_broken").csv(path))


def load_validated(spark: SparkSession, path: str, schema: T.StructType,
                   checks: Sequence[tuple[str, Column]], table_path: str, quarantine_path: str) -> DataFrame:
    """Parse, type-check and validate a headered CSV export; write the valid
    rows (typed) and the failures (raw record + reason); return the table.

    ``checks`` are (reason, failing condition) pairs over the typed columns
    ``t_<name>`` and raw columns ``<name>``; the first failing check names the
    reason. A record with a wrong number of fields, or a non-empty field that
    is no finite value of its type, always fails.
    """
    p = read_csv_records(spark, path, schema)
    written = F.to_csv(F.struct(*[c for c in p.columns if c != "_broken"]), CSV_OPTIONS)
    p = p.withColumn("raw_line", F.coalesce("_broken", written))
    typed = p.select("*", *[F.col(f.name).try_cast(f.dataType).alias(f"t_{f.name}") for f in schema.fields])
    conditions = [("wrong number of fields", F.col("_broken").isNotNull())]
    for f in schema.fields:
        if not isinstance(f.dataType, T.StringType):
            # Infinite and undefined numbers have no decimal form either.
            finite = F.abs(F.col(f"t_{f.name}").cast("double")) < float("inf")
            conditions.append((f"{f.name} does not parse",
                               F.col(f.name).isNotNull() & ~F.coalesce(finite, F.lit(False))))
    conditions += list(checks)
    reason = F.lit(None).cast("string")
    for text, failing in reversed(conditions):
        reason = F.when(F.coalesce(failing, F.lit(False)), F.lit(text)).otherwise(reason)
    checked = typed.withColumn("reason", reason)
    good = checked.where(F.col("reason").isNull()).select(
        *[F.col(f"t_{f.name}").alias(f.name) for f in schema.fields])
    bad = checked.where(F.col("reason").isNotNull()).select("raw_line", "reason")
    good.write.mode("overwrite").parquet(table_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(table_path)


PASSENGER_SCHEMA = T.StructType([
    T.StructField("passenger_id", T.LongType()), T.StructField("survived", T.IntegerType()),
    T.StructField("pclass", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()), T.StructField("age", T.DoubleType()),
    T.StructField("sib_sp", T.IntegerType()), T.StructField("parch", T.IntegerType()),
    T.StructField("ticket", T.StringType()), T.StructField("fare", T.DoubleType()),
    T.StructField("cabin", T.StringType()), T.StructField("embarked", T.StringType()),
])


def passenger_checks() -> list[tuple[str, Column]]:
    """Validation rules of the passenger manifest, as (reason, failing) pairs."""
    return [
        ("missing passenger_id", F.col("passenger_id").isNull()),
        ("missing survived", F.col("survived").isNull()),
        ("missing pclass", F.col("pclass").isNull()),
        ("survived not 0 or 1", ~F.col("t_survived").isin(0, 1)),
        ("pclass not 1 to 3", ~F.col("t_pclass").between(1, 3)),
        ("negative age", F.col("t_age") < 0),
        ("negative fare", F.col("t_fare") < 0),
    ]


def load_passenger_csv(spark: SparkSession, csv_path: str, table_path: str,
                       quarantine_path: str) -> DataFrame:
    """Load a headered CSV export of the passenger manifest."""
    return load_validated(spark, csv_path, PASSENGER_SCHEMA, passenger_checks(), table_path,
                          quarantine_path)
