"""Where jobs keep the tables they write: a fresh folder under the session's
shared checkpoint folder (``spark.checkpoint.dir``)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class MissingCheckpointDir(RuntimeError):
    """The session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``; also made the
    context's checkpoint folder so ``DataFrame.checkpoint`` writes there."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise MissingCheckpointDir("set spark.checkpoint.dir to a folder shared by the cluster")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def fresh_store_root(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one job's tables under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "pitchlake", f"{purpose}-{uuid.uuid4().hex}")
