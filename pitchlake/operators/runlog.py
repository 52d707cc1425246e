"""Reports over the pipeline run log: history, per-run summary, failures,
stage durations and where to resume unfinished runs.

The log is written as text (local ISO times); these reports parse the times to
timestamps without zone. Identical repeated records (a record written twice)
count once wherever a report counts runs or failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.schemas import RUN_LOG, STAGES


def _ts(c: str) -> F.Column:
    """ISO text without zone (fraction optional) to TIMESTAMP_NTZ; NULL when unreadable."""
    return F.col(c).try_cast("timestamp_ntz")


def stage_order(c: F.Column) -> F.Column:
    """Position of a stage in run order (bronze 0 ... security 3); NULL if unknown."""
    expr = None
    for i, s in enumerate(STAGES):
        expr = F.when(c == s, i) if expr is None else expr.when(c == s, i)
    return expr


def typed_run_log(log_text: DataFrame) -> DataFrame:
    """The run log with parsed times, in the declared column order."""
    return log_text.select(
        "execution_id",
        "stage",
        "task_name",
        _ts("start_time").alias("start_time"),
        _ts("end_time").alias("end_time"),
        "status",
        F.col("records_processed").cast("bigint").alias("records_processed"),
        "source_path",
        "target_path",
        "message",
        _ts("_log_time").alias("log_time"),
    )


def empty_run_log(spark) -> DataFrame:
    return spark.createDataFrame([], RUN_LOG)


def run_history(log_text: DataFrame, newest_first: bool = False) -> DataFrame:
    """Every stage run (repeats kept), oldest start first (or newest first); NULL start times last."""
    start = F.col("start_time").desc_nulls_last() if newest_first else F.col("start_time").asc_nulls_last()
    return typed_run_log(log_text).orderBy(
        start,
        F.col("execution_id").asc_nulls_last(),
        stage_order(F.col("stage")).asc_nulls_last(),
    )


def _seconds_between(start: F.Column, end: F.Column) -> F.Column:
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 1e6


def run_summary(log_text: DataFrame) -> DataFrame:
    """One line per run: stages, final status, start, end, duration, rows, failed stage."""
    log = typed_run_log(log_text.distinct())
    failed = F.col("status") == "FAILED"
    agg = log.groupBy("execution_id").agg(
        F.count_distinct("stage").alias("stages"),
        F.max(failed.cast("int")).alias("any_failed"),
        F.min("start_time").alias("started"),
        F.max("end_time").alias("ended"),
        F.sum("records_processed").alias("records"),
        F.min_by(F.col("stage"), F.when(failed, F.struct("log_time", "stage"))).alias("failed_stage"),
    )
    return agg.select(
        "execution_id",
        "stages",
        F.when(F.col("any_failed") == 1, "FAILED").otherwise("SUCCESS").alias("status"),
        "started",
        "ended",
        _seconds_between(F.col("started"), F.col("ended")).alias("duration_s"),
        "records",
        "failed_stage",
    )


def failed_stage_report(log_text: DataFrame) -> DataFrame:
    """Failures per stage and error type (message text before the first ':')."""
    log = typed_run_log(log_text.distinct()).where(F.col("status") == "FAILED")
    error_type = F.when(F.col("message").isNull(), "UNKNOWN").otherwise(F.substring_index("message", ":", 1))
    return (
        log.withColumn("error_type", error_type)
        .groupBy("stage", "error_type")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.count_distinct("execution_id").alias("runs"),
            F.max("log_time").alias("last_seen"),
            F.max_by(F.col("message"), F.struct("log_time", "message")).alias("last_message"),
        )
    )


def stage_duration_summary(log_text: DataFrame) -> DataFrame:
    """Per stage: runs, failures, nearest-rank p50/p95 and mean of run duration.

    Durations are pre-aggregated to (stage, duration, count) before the
    per-stage running count, so a stage's window holds distinct durations only.
    """
    log = typed_run_log(log_text.distinct()).withColumn(
        "duration", _seconds_between(F.col("start_time"), F.col("end_time"))
    )
    base = log.groupBy("stage").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "FAILED").alias("failures"),
        F.avg("duration").alias("mean_s"),
        F.count("duration").alias("timed"),
    )
    hist = log.where(F.col("duration").isNotNull()).groupBy("stage", "duration").agg(F.count(F.lit(1)).alias("n"))
    running = hist.withColumn(
        "cum",
        F.sum("n").over(Window.partitionBy("stage").orderBy("duration").rowsBetween(Window.unboundedPreceding, 0)),
    ).join(base.select("stage", "timed"), "stage")

    def nearest_rank(q: float, name: str) -> DataFrame:
        return (
            running.where(F.col("cum") >= F.ceil(F.col("timed") * F.lit(q)))
            .groupBy("stage")
            .agg(F.min("duration").alias(name))
        )

    out = base.join(nearest_rank(0.5, "p50_s"), "stage", "left").join(nearest_rank(0.95, "p95_s"), "stage", "left")
    return out.select("stage", "runs", "failures", "p50_s", "p95_s", "mean_s")


def resume_failed_runs(log_text: DataFrame) -> DataFrame:
    """For each run without a successful security stage, the stage to restart from."""
    log = log_text.distinct().withColumn("log_ts", _ts("_log_time"))
    ok = F.col("status") == "SUCCESS"
    bad = F.col("status") == "FAILED"
    aggs = [F.max_by(F.col("_log_time"), F.col("log_ts")).alias("last_log_time")]
    for s in STAGES:
        aggs.append(F.max((ok & (F.col("stage") == s)).cast("int")).alias(f"ok_{s}"))
        hit = bad & (F.col("stage") == s)
        aggs.append(
            F.max_by(F.when(hit, F.col("message")), F.when(hit, F.struct("log_ts", "message"))).alias(f"msg_{s}")
        )
    per_run = log.groupBy("execution_id").agg(*aggs).where(F.col(f"ok_{STAGES[-1]}") != 1)
    resume = None
    done = None
    msg = None
    for i, s in enumerate(STAGES):
        missing = F.col(f"ok_{s}") != 1
        resume = F.when(missing, s) if resume is None else resume.when(missing, s)
        done = F.when(missing, i) if done is None else done.when(missing, i)
        msg = F.when(missing, F.col(f"msg_{s}")) if msg is None else msg.when(missing, F.col(f"msg_{s}"))
    return per_run.select(
        "execution_id",
        resume.alias("resume_stage"),
        done.cast("int").alias("done_stages"),
        msg.alias("failed_message"),
        "last_log_time",
    )
