"""Stage runs and the run log.

Every stage of a refresh is wrapped by :class:`RunLog.stage`, which appends
exactly one record per run of the stage: run id, stage, task, start and end
time, rows written, source and target paths, status and, on failure, the
error as ``Type: message`` (cut to 2,000 characters) before re-raising it.

Rows are counted while they are written, with a Spark ``Observation`` on the
written DataFrame: the count is a by-product of the write job, not a second
job that re-reads or recomputes the table.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitchlake.schemas import RUN_LOG_TEXT
from pitchlake.sources.tables import DEFAULT_FORMAT, replace_table

MESSAGE_LIMIT = 2000
SUCCESS, FAILED = "SUCCESS", "FAILED"


def _now() -> str:
    """Local wall-clock time as ISO text; the fraction is left out when zero."""
    return _dt.datetime.now().isoformat()


def counted(df: DataFrame, write) -> int:
    """Call ``write`` with the rows and return how many it wrote, counted during the write."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def write_counted(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, partition_by=None, **options) -> int:
    """Replace the table at ``path`` with ``df`` and return the rows written."""
    return counted(df, lambda rows: replace_table(rows, path, fmt, partition_by, **options))


def error_text(exc: BaseException, secrets=()) -> str:
    """``Type: message`` cut to the message limit, with every secret replaced by ``***``."""
    text = f"{type(exc).__name__}: {exc}"
    for secret in secrets:
        if secret:
            text = text.replace(secret, "***")
    return text[:MESSAGE_LIMIT]


@dataclass
class StageResult:
    """What a stage reports back: rows written per table."""

    rows: dict[str, int] = field(default_factory=dict)

    def add(self, table: str, rows: int) -> None:
        self.rows[table] = rows

    @property
    def total(self) -> int:
        return sum(self.rows.values())


class RunLog:
    """Append-only run log stored as JSON Lines under ``log_path``."""

    def __init__(self, spark: SparkSession, log_path: str, execution_id: str | None = None):
        self.spark = spark
        self.log_path = log_path
        self.execution_id = execution_id or str(uuid.uuid4())

    def append(self, record: dict) -> DataFrame:
        """Append one record (a dict of the run-log text columns) and return it as a one-row DataFrame."""
        row = tuple(record.get(f.name) for f in RUN_LOG_TEXT.fields)
        df = self.spark.createDataFrame([row], RUN_LOG_TEXT)
        df.coalesce(1).write.mode("append").json(self.log_path)
        return df

    @contextmanager
    def stage(
        self, stage: str, task_name: str, source_path: str | None, target_path: str | None, message=None, secrets=()
    ):
        """Run the body as one logged stage; the body fills the yielded StageResult.

        ``secrets`` (such as a salt) never reach the log: they are masked in error text.
        """
        result = StageResult()
        start = _now()
        record = {
            "execution_id": self.execution_id,
            "stage": stage,
            "task_name": task_name,
            "start_time": start,
            "source_path": source_path,
            "target_path": target_path,
        }
        try:
            yield result
        except Exception as exc:
            end = _now()
            record.update(end_time=end, status=FAILED, records_processed=None, message=error_text(exc, secrets), _log_time=_now())
            self.last_record = self.append(record)
            raise
        end = _now()
        record.update(
            end_time=end, status=SUCCESS, records_processed=result.total, message=message, _log_time=_now()
        )
        self.last_record = self.append(record)

    def read(self) -> DataFrame:
        """The whole log as text columns; an empty typed table when nothing was logged yet."""
        try:
            return self.spark.read.schema(RUN_LOG_TEXT).json(self.log_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], RUN_LOG_TEXT)
            raise


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The run log at ``log_path`` with its declared schema; empty (11 typed columns) if absent."""
    return RunLog(spark, log_path).read()
