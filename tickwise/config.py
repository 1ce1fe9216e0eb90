"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job needs: UTC for all timestamps, strict ANSI arithmetic, and
# duplicate JSON keys resolved (last one wins) so that they can be reported
# instead of hiding the whole document.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Streams that remember ids for good keep them on disk, not in the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the rows of a state would take another look-up for each row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A batch saves what it changed, not the whole files of a state that grows.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
HEAP_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators depend on to a running session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def short_lived_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in the executors' heap.

    That suits state which the watermark soon removes: it holds a batch or two
    however long the stream runs, and each key is written and removed at a
    fraction of what the store on disk takes. A stream that goes on from a
    checkpoint stays with the store it began with.
    """
    before = spark.conf.get(STATE_STORE_KEY, None)
    spark.conf.set(STATE_STORE_KEY, HEAP_STATE_STORE)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE_KEY)
        else:
            spark.conf.set(STATE_STORE_KEY, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir`` (or the folder already given to
    the SparkContext). Only when neither is set in a local session, as in tests,
    a private folder is made; on a cluster that is an error, because executors
    couldn't read it. Either way the SparkContext is pointed at it so that
    ``DataFrame.checkpoint`` writes there.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a SparkContext (Spark Connect) use the setting only.
        if not root:
            raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set") from None
        return root.rstrip("/")
    root = root or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    current = sc.getCheckpointDir()
    if not root and current:
        return current.rstrip("/")
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_DIR_KEY} must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tickwise-")
    if not current:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job's tables and state."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
