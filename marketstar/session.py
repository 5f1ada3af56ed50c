"""Session helpers: building a session and finding the shared folder for materialized data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "marketstar",
                shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the library relies on (ANSI casts, AQE, UTC)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Target bytes of one shuffle partition.
SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files below ``path``, from the file system's own summary."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


def size_shuffles(spark: SparkSession, paths: list[str], expansion: float = 3.0) -> int:
    """Raise ``spark.sql.shuffle.partitions`` to fit the input ``paths``; never lower it.

    Shuffled rows of compressed columnar input are taken to be ``expansion`` times the
    file bytes.  AQE later coalesces partitions that turn out small, but it cannot split
    a partition that is too large (except skewed join partitions), so the initial count
    is sized for the worst case.  Returns the partition count in effect.
    """
    current = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = sum(input_bytes(spark, p) for p in paths)
    wanted = int(total * expansion // SHUFFLE_PARTITION_BYTES) + 1
    chosen = max(current, wanted)
    if chosen != current:
        spark.conf.set("spark.sql.shuffle.partitions", str(chosen))
    return chosen


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It comes from ``spark.checkpoint.dir``.  Only a local-mode session without that
    setting gets a fresh temporary folder; on a cluster the setting is required,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="marketstar-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder below the shared folder, for one run's tables."""
    return f"{shared_dir(spark).rstrip('/')}/marketstar/{label}-{uuid.uuid4().hex[:12]}"


#: Folders of the tables stored inside the running ``only_result`` call.
_STORED: ContextVar[list[str] | None] = ContextVar("stored_tables", default=None)


def intermediate_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for a table that is needed only until the job's result is stored."""
    path = new_work_dir(spark, label)
    if (stored := _STORED.get()) is not None:
        stored.append(path)
    return path


def only_result(spark: SparkSession, build: Callable[[], DataFrame], label: str = "result") -> DataFrame:
    """Store what ``build`` returns, then delete the intermediate tables that it stored on the way.

    Tables that others use later, such as a session's star, must be made before the call.
    """
    stored: list[str] = []
    token = _STORED.set(stored)
    try:
        try:
            result = build()
        finally:
            _STORED.reset(token)
        return materialize(result, label)
    finally:
        for path in stored:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


#: Settings under which intermediate tables are written.
_STORE_SETTINGS = {
    # A stored table never needs its shuffle files again; else they stay until the driver collects garbage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Batches for Python are cut by size too, so that long texts do not fill a worker's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def store_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new Parquet table, and drop the shuffle files that this took."""
    with _settings(df.sparkSession, _STORE_SETTINGS):
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    This cuts the lineage (a lost executor re-reads files instead of recomputing joins),
    fixes the values of non-deterministic columns such as generated ids, and gives later
    plans real file sizes, column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = intermediate_dir(spark, label)
    store_table(df, path)
    return spark.read.schema(df.schema).parquet(path)
