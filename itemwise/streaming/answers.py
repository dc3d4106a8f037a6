"""Each respondent's current answer to every item, kept up to date as answers stream in.

Spark's streaming state remembers which rows were seen and the latest answer so far, so late,
repeated and revised deliveries can come in any order. Every micro-batch appends the new state of the
answers that it changed. Later rows of an answer only ever replace earlier ones, so a batch
that is written again after a crash changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from itemwise.functions import item_label, to_number
from itemwise.operators.reshape import REQUIRED, TABLE, check_columns

KEYS = [TABLE, "id", "item"]
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
#: Keeps state on the executors' disks and its changes in the checkpoint, not in memory.
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def current_answers(rows: DataFrame) -> DataFrame:
    """Latest dated answer per table, respondent and label, and how many there were.

    The latest has the latest ``date``, on ties the highest ``row_no``, even if its response is
    unreadable. Rows with one ``row_no`` are one answer delivered repeatedly. Rows without a date,
    id or item don't count. Works on batches and streams.
    """
    check_columns(rows, (*REQUIRED, TABLE, "date", "row_no"))
    resp = to_number("resp", rows.schema["resp"].dataType)
    dated = rows.where("date is not null and id is not null and item is not null")
    return (dated.select(TABLE, "id", item_label("item").alias("item"), "date", "row_no",
                         resp.alias("resp"))
            .dropDuplicates(["row_no"]).groupBy(*KEYS)
            .agg(F.max(F.struct("date", "row_no", "resp")).alias("last"),
                 F.count(F.lit(1)).alias("answers"))
            .select(*KEYS, "last.resp", "last.date", "last.row_no", "answers"))


def follow_answers(spark: SparkSession, landing: str, target: str, checkpoint: str,
                   schema: StructType, fmt: str = "parquet", available_now: bool = True,
                   interval: str = "1 minute", max_files_per_batch: int = 1000) -> StreamingQuery:
    """Start keeping the answers delivered to ``landing`` (folder or pattern) current in ``target``.

    Started again with the same ``checkpoint``, it goes on where it stopped and counts no row
    twice. Read the result with :func:`read_answers`.
    """
    stream = (spark.readStream.schema(schema).format(fmt)
              .option("maxFilesPerTrigger", max_files_per_batch).load(landing))

    def append(changed: DataFrame, batch: int) -> None:
        changed.write.mode("append").parquet(target)

    writer = (current_answers(stream).writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime=interval)
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)  # a query keeps the settings that it starts with
    try:
        return writer.start()
    finally:
        spark.conf.set(_PROVIDER, before)


def read_answers(spark: SparkSession, target: str) -> DataFrame:
    """The current answers in ``target``: of each answer's stored states, the one that saw most."""
    stored = spark.read.parquet(target)
    rest = [c for c in stored.columns if c not in KEYS]
    return (stored.groupBy(*KEYS)
            .agg(F.max_by(F.struct(*rest), F.col("answers")).alias("now")).select(*KEYS, "now.*"))
