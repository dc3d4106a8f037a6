"""Ingest delivered response files incrementally with Structured Streaming.

New files in a landing folder are checked, coerced exactly like the batch
ingest and appended to a dataset partitioned by study table. The checkpoint
records which files each micro-batch read and the file sink records which
batches it committed, so a run stopped at any point and started again writes
every delivered row exactly once. With ``available_now`` the query processes
what has arrived and stops, which suits scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from itemwise.operators.reshape import REQUIRED, check_columns
from itemwise.sources.loading import TABLE, coerce


def ingest_deliveries(spark: SparkSession, landing: str, target: str, checkpoint: str,
                      schema: StructType, fmt: str = "parquet", available_now: bool = True,
                      interval: str = "1 minute", max_files_per_batch: int = 1000) -> StreamingQuery:
    """Start the ingest query; returns the running (or finishing) ``StreamingQuery``."""
    stream = (spark.readStream.schema(schema).format(fmt)
              .option("maxFilesPerTrigger", max_files_per_batch).load(landing))
    check_columns(stream, REQUIRED + (TABLE,))
    writer = (coerce(stream).writeStream.format("parquet").outputMode("append")
              .partitionBy(TABLE).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime=interval)
    return writer.start(target)
