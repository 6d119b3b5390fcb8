"""Continuous event ingest: deliveries arriving as files, appended to the
clean event table (one row per event id, partitioned by event day).

Each micro-batch runs the keyed append of ``tallyframe.sources.ingest``: it
de-duplicates the batch, anti-joins it against the ids already stored for the
days it touches, and appends only new rows. A micro-batch replayed after a
restart therefore adds nothing twice, and late events land in their own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyframe.sources.ingest import ingest_events


def run_event_ingest(spark: SparkSession, source_dir: str, schema: T.StructType, checkpoint_dir: str,
                     table_path: str, files_per_batch: int = 10) -> DataFrame:
    """Ingest every delivery now in ``source_dir`` and stop; return the table.

    Progress is kept in ``checkpoint_dir``; a later call resumes with the
    deliveries not yet processed.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_events(batch.sparkSession, batch, table_path, return_table=False)

    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(table_path)
