"""Incidents of failing stages from a stream of the run log.

An incident is an unbroken sequence of failures of one stage, over all runs; the next success
closes it. Records arrive in any order and some arrive twice. Each micro-batch keeps its records
in a folder of its own, works out the incidents from all records so far and writes an alert for
each one that opened or closed and has none yet. A replayed batch writes its folders again, so
restarts neither lose nor repeat alerts. A late success can split an incident in two; the second
one then gets its own alert.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlake import schemas

OPENED, CLOSED = "OPENED", "CLOSED"
ALERTS = "stage string, event string, at timestamp_ntz, execution_id string, message string"


def stage_incidents(log_text: DataFrame) -> DataFrame:
    """One row per incident: its first failure, how many failures and runs it has, and when it closed.

    A stage can hold most of the log, so records are put in order day by day, and only one row
    for each day passes on what the day before ended with."""
    log = log_text.distinct().select("stage", "execution_id", "status", "message", F.col("_log_time").try_cast("timestamp_ntz").alias("at"))
    log = log.where(F.col("status").isin("FAILED", "SUCCESS")).withColumn("day", F.to_date("at"))
    place = F.struct("at", "execution_id", "status", "message")
    days = log.groupBy("stage", "day").agg(F.max(place)["status"].alias("last"))
    days = days.select("stage", "day", F.lag("last").over(Window.partitionBy("stage").orderBy("day")).alias("before"))
    in_day = Window.partitionBy("stage", "day").orderBy("at", "execution_id", "status", "message")
    same_day = (F.col("l.stage") == F.col("d.stage")) & F.col("l.day").eqNullSafe(F.col("d.day"))
    log = log.withColumn("previous", F.lag("status").over(in_day)).alias("l").join(days.alias("d"), same_day).select("l.*", "before")
    failed, after_failure = F.col("status") == "FAILED", F.coalesce("previous", "before", F.lit("")) == "FAILED"
    log = log.where(failed | after_failure).withColumn("opens", (failed & ~after_failure).cast("long"))
    # Incidents are numbered through each stage: those of earlier days, then those of the day.
    opened = log.groupBy("stage", "day").agg(F.sum("opens").alias("n"))
    earlier = Window.partitionBy("stage").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opened = opened.select("stage", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    numbered = log.withColumn("number", F.sum("opens").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    numbered = numbered.alias("l").join(opened.alias("d"), same_day).select("l.*", (F.col("number") + F.col("earlier")).alias("incident"))
    first = F.min(F.when(failed, place))
    return numbered.groupBy("stage", "incident").agg(
        first.alias("first"), F.count_if(failed).alias("failures"),
        F.count_distinct(F.when(failed, F.col("execution_id"))).alias("runs"), F.max(F.when(~failed, F.col("at"))).alias("closed_at"),
    ).select(
        "stage", F.col("first.at").alias("opened_at"), F.col("first.execution_id").alias("first_execution_id"),
        F.col("first.message").alias("first_message"), "failures", "runs", "closed_at",
    )


def alerts_of(incidents: DataFrame) -> DataFrame:
    """An alert for each opening and each closing; a closing names the incident's first failure too."""
    opened = F.struct(F.lit(OPENED).alias("event"), F.col("opened_at").alias("at"))
    closed = F.struct(F.lit(CLOSED).alias("event"), F.col("closed_at").alias("at"))
    events = incidents.select("stage", "first_execution_id", "first_message", F.inline(F.array(opened, closed)))
    events = events.where((F.col("event") == OPENED) | F.col("at").isNotNull())
    return events.select("stage", "event", "at", F.col("first_execution_id").alias("execution_id"), F.col("first_message").alias("message"))


def logged_so_far(spark: SparkSession, results: str) -> DataFrame:
    """All records that an incident stream has taken in."""
    return spark.read.schema(schemas.RUN_LOG_TEXT).parquet(os.path.join(results, "records")).select(*schemas.RUN_LOG_TEXT.fieldNames())


def start_incident_stream(
    spark: SparkSession, log_dir: str, results: str, checkpoint_location: str,
    files: str = "*.parquet", available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Watch the run log whose ``files`` land in ``log_dir``; alerts go to ``<results>/alerts``."""
    source = spark.readStream.schema(schemas.RUN_LOG_TEXT).option("pathGlobFilter", files)
    if max_files_per_trigger:
        source = source.option("maxFilesPerTrigger", max_files_per_trigger)
    alerts = os.path.join(results, "alerts")

    def write(arrived: DataFrame, batch: int) -> None:
        arrived.distinct().write.mode("overwrite").parquet(os.path.join(results, "records", f"batch={batch}"))
        new = alerts_of(stage_incidents(logged_so_far(spark, results)))
        if batch:
            # An alert is known by its stage, event and time; the batch's own folder may hold a stopped attempt.
            known = spark.read.schema(f"{ALERTS}, batch long").parquet(alerts).where(F.col("batch") < batch)
            same = [new[c].eqNullSafe(known[c]) for c in ("stage", "event", "at")]
            new = new.join(known, same, "left_anti")
        new.write.mode("overwrite").parquet(os.path.join(alerts, f"batch={batch}"))

    writer = source.parquet(log_dir).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()
