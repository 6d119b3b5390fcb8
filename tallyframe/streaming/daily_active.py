"""Daily active users per country, maintained from an event stream.

The stream reads event deliveries (Parquet files arriving in a folder), drops
events whose id came before, and keeps distinct (event day, country, user) keys: ``dropDuplicatesWithinWatermark``
holds only keys whose event time is within the lateness allowance, so state
stays bounded however long the stream runs, while events arriving up to that
late are still counted. Keys go to an append-only file sink, which with the
checkpoint gives exactly-once output across restarts. The report is a small
batch aggregate over the sink; it de-duplicates keys again, so a key repeated
after leaving the watermark window is still counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def active_keys_stream(events: DataFrame, lateness: str) -> DataFrame:
    """Streaming distinct (event_date, country, user_id) of an event stream."""
    return (events
            .withColumn("_event_time", F.col("occurred_at").cast(T.TimestampType()))
            .withWatermark("_event_time", lateness)
            .dropDuplicatesWithinWatermark(["event_id"])
            .select("_event_time", F.to_date("occurred_at").alias("event_date"), "country", "user_id")
            .dropDuplicatesWithinWatermark(["event_date", "country", "user_id"])
            .drop("_event_time"))


def run_daily_active_users(spark: SparkSession, source_dir: str, schema: T.StructType,
                           checkpoint_dir: str, sink_dir: str, lateness: str = "6 days",
                           files_per_batch: int = 10) -> None:
    """Process every delivery now in ``source_dir`` and stop.

    Progress is kept in ``checkpoint_dir``: a later call (after a stop, or
    when new deliveries arrived) resumes with the unprocessed files only.
    """
    events = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    query = (active_keys_stream(events, lateness).writeStream
             .format("parquet").option("path", sink_dir)
             .option("checkpointLocation", checkpoint_dir)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def daily_active_users_report(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Distinct non-null users per (event_date, country) from the sink."""
    keys = spark.read.parquet(sink_dir).dropDuplicates(["event_date", "country", "user_id"])
    return keys.groupBy("event_date", "country").agg(F.count("user_id").alias("users"))
