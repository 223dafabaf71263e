"""Session settings and the shared work folder used by jobs that write.

Jobs that materialize stores, write topic folders or run streaming queries
put their files under the folder named by ``spark.checkpoint.dir``, which a
cluster points at shared storage.  Each run gets a fresh sub-folder, so runs
never overwrite each other and nothing outside that folder is touched.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Settings every keyloom job assumes; applied only where the session
# leaves them unset.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "keyloom",
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with keyloom's defaults (UI off, UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: a job must not fall back to a machine-local
    folder on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect has no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example with SparkContext.setCheckpointDir)")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/keyloom/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever storage the path names."""
    storage, target = _storage(spark, path)
    return storage.exists(target)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _storage(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    storage, target = _storage(spark, folder)
    return [s.getPath().getName() for s in storage.listStatus(target)] if storage.exists(target) else []


def marker_writer(spark: SparkSession, folder: str) -> Callable[[str, str | None], None]:
    """A function for empty files that say something by their names: ``write(path, before)``.

    The new marker takes the place of ``before``, if one is given.  The storage
    of ``folder`` is looked up once, so a marker costs a call or two.
    """
    storage, named = _storage(spark, folder)[0], spark._jvm.org.apache.hadoop.fs.Path

    def write(path: str, before: str | None = None) -> None:
        if before is None:
            storage.create(named(path), False).close()
        elif not storage.rename(named(before), named(path)):
            raise OSError(f"no new marker: {path}")

    return write


def move_folder(spark: SparkSession, path: str, to: str) -> None:
    """Gives a finished folder its final name; raises if that is taken."""
    storage, target = _storage(spark, path)
    new = spark._jvm.org.apache.hadoop.fs.Path(to)
    storage.mkdirs(new.getParent())
    if storage.exists(new) or not storage.rename(target, new):
        raise FileExistsError(to)
