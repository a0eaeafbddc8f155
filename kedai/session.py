"""Where jobs put the tables they write.

Jobs never overwrite what they read: each write goes to a fresh, versioned
location under the shared folder named by ``spark.checkpoint.dir``. On a
cluster that setting must name shared storage (HDFS, S3, ...). Only a local
session without the setting gets a folder of its own under the system
temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows of long texts that a Python worker gets at once.
TEXTS_AT_ONCE = 2_000


def shared_root(spark: SparkSession) -> str:
    """The shared work folder of this session.

    Reads ``spark.checkpoint.dir``; when it is unset on a local master, a
    fresh local folder is created and registered as the checkpoint folder.
    On a cluster master without the setting this raises, because a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "so written tables and checkpoints survive executor loss"
        )
    # The setting itself cannot change once the context runs; the context's
    # checkpoint folder is set instead and found again on later calls.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kedai-"))
    return sc.getCheckpointDir()


def new_location(spark: SparkSession, *parts: str) -> str:
    """A location that no earlier run used: ``<root>/kedai/<parts>/<run id>``."""
    return _join(shared_root(spark), "kedai", *parts, uuid.uuid4().hex)


def _join(root: str, *parts: str) -> str:
    if "://" in root or root.startswith("file:"):
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def hand_over_few_texts(spark: SparkSession) -> None:
    """Let Python workers get at most ``TEXTS_AT_ONCE`` rows at once from now on.

    Spark's default of 10,000 documents fills tens of megabytes, several times
    over in every worker and again in the executor. A lower setting is kept.
    """
    if not 0 < int(spark.conf.get(_BATCH_KEY)) <= TEXTS_AT_ONCE:
        spark.conf.set(_BATCH_KEY, str(TEXTS_AT_ONCE))


def tune_for_scale(spark: SparkSession, input_bytes: int | None = None,
                   partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Set session options that keep shuffles and skew in check on large inputs.

    Adaptive execution re-plans at run time: it coalesces small shuffle
    partitions, splits skewed join partitions and turns joins into broadcast
    joins only when a side's measured size is under the threshold. With
    ``input_bytes`` the initial shuffle width is sized so each partition
    starts near ``partition_bytes``; adaptive execution then merges what is
    too small. Only runtime SQL options are set; returns what was set.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
    }
    if input_bytes:
        width = max(200, min(100_000, -(-input_bytes // partition_bytes)))
        settings["spark.sql.shuffle.partitions"] = str(width)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
