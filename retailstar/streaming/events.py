"""Streaming event cleaning with an append-only, restart-safe event fact.

Landed event records arrive as files in a folder. Two Structured Streaming
queries read them in arrival order:

* ``fact`` keeps the earliest valid arrival of every event id in Spark's state
  store, by a streaming aggregation. A batch touches only the state of the ids
  that it holds, so its cost doesn't grow with the events received before.
  An id seen for the first time is appended to the fact; later deliveries,
  however late, change nothing.
* ``log`` keeps no state. It writes the logged rejects, and counts the valid
  arrivals of each day. What arrived but was not appended was a redelivery.

Each batch writes its own ``batch_id=<n>`` folders. The checkpoint records
which files a batch read and the time it was planned, so a restart repeats an
unfinished batch exactly and replaces its folders: nothing is lost or repeated.
Running totals are sums over the batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailstar.operators.cleaning import events_spec
from retailstar.operators.rules import rejected_rows, tag_by_rules
from retailstar.operators.warehouse import conform
from retailstar.sources.tables import source_schema

BATCH = "batch_id"
KEY = "event_key"
# Keeps the ids on the executors' disks; the default store would hold all of them in memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _arrivals(spark: SparkSession, source_dir: str, files: int) -> DataFrame:
    """The landed events as a stream, tagged by the cleaning rules."""
    stream = spark.readStream.schema(source_schema("events")).option("maxFilesPerTrigger", files).parquet(source_dir)
    return tag_by_rules(stream, events_spec(), "rec_no", passthrough=("arrived_at",))


def first_arrivals(tagged: DataFrame) -> DataFrame:
    """The earliest valid arrival per event id, and when batches with this id were planned, first and last.

    All missing ids count as one. Of one batch, the arrival time decides, then the record number.
    """
    record = F.struct(*events_spec().output, "arrived_at")
    return tagged.where("reason_code IS NULL").withColumn("planned", F.current_timestamp()).groupBy(
        F.col("record_id").alias(KEY)).agg(
            F.min_by(record, F.struct("arrived_at", "rec_no")).alias("event"),
            F.min("planned").alias("first_planned"), F.max("planned").alias("last_planned"))


def _write(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(folder, f"{BATCH}={batch_id}"))


def append_new_events(changed: DataFrame, batch_id: int, fact_dir: str, counts_dir: str | None = None) -> None:
    """Append the ids that no earlier batch held, and their counts by day and type."""
    new = changed.where("first_planned = last_planned").select(KEY, "event.*")
    dated = new.withColumn("date_id", F.to_date("event_timestamp"))
    _write(dated.select(*conform(dated, "fact_events").columns, KEY, "arrived_at"), fact_dir, batch_id)
    if counts_dir:
        written = dated.sparkSession.read.parquet(os.path.join(fact_dir, f"{BATCH}={batch_id}"))
        _write(written.groupBy(F.col("date_id").alias("event_date"), "event_type").agg(
            F.count(F.lit(1)).alias("events")), counts_dir, batch_id)


def log_arrivals(tagged: DataFrame, batch_id: int, rejects_dir: str, arrivals_dir: str | None = None) -> None:
    """Write the batch's logged rejects, and its valid arrivals by day.

    For both, the landed files are read and checked once. What is needed of each arrival
    is kept on the executors' disks in between: its day, and which record it was if rejected.
    """
    rejected = F.col("reason_code").isNotNull()
    outcomes = tagged.select(*[F.when(rejected, F.col(c)).alias(c) for c in ("rec_no", "record_id")],
                             "reason_code", "reason", "logged", F.to_date("arrived_at").alias("arrival_date"))
    if arrivals_dir:
        outcomes.persist(StorageLevel.DISK_ONLY)
    try:
        _write(rejected_rows(outcomes, events_spec()).where("logged"), rejects_dir, batch_id)
        if arrivals_dir:
            _write(outcomes.where(~rejected).groupBy("arrival_date").agg(F.count(F.lit(1)).alias("valid")),
                   arrivals_dir, batch_id)
    finally:
        outcomes.unpersist()


def _start(stream: DataFrame, mode: str, write: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_clean_events(spark: SparkSession, source_dir: str, fact_dir: str, checkpoint: str,
                        rejects_dir: str, counts_dir: str | None = None, arrivals_dir: str | None = None,
                        max_files_per_trigger: int = 1, available_now: bool = True,
                        max_batches: int | None = None) -> None:
    """Run the event-cleaning stream over the files in ``source_dir``.

    With ``available_now`` it processes everything present and stops;
    otherwise it keeps running until stopped. ``max_batches`` stops after
    that many batches (used to exercise restarts).
    """
    # A session of its own, so that the caller's settings stay as they are.
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = _arrivals(session, source_dir, max_files_per_trigger)
    stop_early = max_batches is not None
    queries = [
        _start(first_arrivals(tagged), "update", lambda df, n: append_new_events(df, n, fact_dir, counts_dir),
               os.path.join(checkpoint, "fact"), available_now and not stop_early),
        _start(tagged, "append", lambda df, n: log_arrivals(df, n, rejects_dir, arrivals_dir),
               os.path.join(checkpoint, "log"), available_now and not stop_early),
    ]
    if stop_early:
        for query in queries:
            while query.isActive and sum(p["numInputRows"] > 0 for p in query.recentProgress) < max_batches:
                query.awaitTermination(0.2)
            query.stop()
    elif available_now:
        for query in queries:
            query.awaitTermination()


def read_event_fact(spark: SparkSession, fact_dir: str) -> DataFrame:
    """The streamed event fact in the warehouse's schema."""
    return conform(spark.read.parquet(fact_dir), "fact_events")


def read_event_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Per (event_date, event_type): the number of fact rows, summed over batches."""
    return spark.read.parquet(counts_dir).groupBy("event_date", "event_type").agg(
        F.sum("events").cast("bigint").alias("events"))


def read_arrival_counts(spark: SparkSession, fact_dir: str, arrivals_dir: str) -> DataFrame:
    """Per arrival day: valid events appended to the fact, and those dropped as redeliveries."""
    appended = spark.read.parquet(fact_dir).groupBy(F.to_date("arrived_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("appended"))
    valid = spark.read.parquet(arrivals_dir).groupBy("arrival_date").agg(F.sum("valid").alias("valid"))
    count = F.coalesce("appended", F.lit(0)).cast("bigint")
    return valid.join(appended, "arrival_date", "left").select(
        "arrival_date", count.alias("appended"), (F.col("valid") - count).cast("bigint").alias("redelivered"))
