"""Session helpers: a shared work folder for staged data and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Local work folders chosen for sessions that name none, by SparkContext.
_LOCAL_WORK_DIRS: dict[int, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Staged loads, rebuilt tables and stream checkpoints go below it, so every executor sees them.
    Only when the setting is absent (a local session) is a fresh local folder chosen, once per
    Spark context, so later calls agree.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None) or _LOCAL_WORK_DIRS.get(id(spark.sparkContext))
    if not current:
        current = tempfile.mkdtemp(prefix="keyway-")
        _LOCAL_WORK_DIRS[id(spark.sparkContext)] = current
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique path below :func:`work_dir` (not created)."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_suffix() -> str:
    return uuid.uuid4().hex[:10]


def build_session(app_name: str = "keyway", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` as file scans report it (``file:/...``, ``hdfs://...``)."""
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toString()


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Deletes a folder this process created in the same run (staged data it no longer needs)."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """The sorted names in a folder; none when it does not exist."""
    fs, p = _fs_path(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Writes a new file that appears under its name only when complete."""
    fs, p = _fs_path(spark, path)
    _, draft = _fs_path(spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(draft, p):
        raise OSError(f"cannot write {path}")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))
