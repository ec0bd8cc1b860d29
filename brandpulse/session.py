"""Spark session settings and the shared work folder of a job.

Jobs that write intermediate tables, stream checkpoints or exports place them
under the folder the cluster names in ``spark.checkpoint.dir``. The setting is
read from the session; only where it is unset (a laptop or a test) does
``work_root`` choose a fresh folder of its own and give it to the context.
"""

from __future__ import annotations

import ctypes
import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

# Settings every job relies on: a fixed UTC session zone (stamps never depend
# on the host), adaptive execution with skew-join splitting and partition
# coalescing, and Arrow for Python batches.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark remove the checkpoint files it wrote once their DataFrame is gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Settings that can only be given when the session starts.
STARTUP_ONLY = ("spark.ui.", "spark.cleaner.")


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "brandpulse") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    # A cluster keeps its own number of shuffle partitions unless one is asked for.
    if shuffle_partitions or master.startswith("local"):
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or 8))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on for an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith(STARTUP_ONLY):
            continue
        spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    On a cluster it must be named by ``spark.checkpoint.dir``; only a local
    session without the setting gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="brandpulse-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new, unused folder for one run of one job, under the work root or the given folder."""
    return f"{(root or work_root(spark)).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the file system that holds it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none where there is no such folder."""
    if not path_exists(spark, path):
        return []
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [s.getPath().getName() for s in target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)]


_SHIPPED_KEY = "brandpulse.shipped"
_BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Rows that a Python step gets at a time. Texts and pages take kilobytes each, and executor and worker both hold
# whole batches: with Spark's 10,000 rows, some hundred MB for each task.
BATCH_ROWS = 1_000
_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Bytes of such a batch, as few rows can be large too: long texts, pages, packed arrays.
BATCH_BYTES = 4 << 20


def size_in_bytes(spark: SparkSession, size: str) -> int:
    """A size setting such as 64m as a number."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def ship_package(spark: SparkSession) -> None:
    """Prepare a session for Python steps: small batches, and the package importable in the workers.

    The session keeps the limits on rows and bytes per batch; lower ones that it already has stay.
    In local mode the package is zipped once per session and added with
    ``addPyFile``. On a cluster the package is expected on the executors
    already (installed, or passed with ``spark-submit --py-files``).
    """
    if not 0 < int(spark.conf.get(_BATCH_KEY)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_KEY, str(BATCH_ROWS))
    if size_in_bytes(spark, spark.conf.get(_BYTES_KEY)) > BATCH_BYTES:
        spark.conf.set(_BYTES_KEY, str(BATCH_BYTES))
    if spark.conf.get(_SHIPPED_KEY, "false") == "true" or not is_local(spark):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="brandpulse-pkg-")
    archive = os.path.join(target, "brandpulse.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, "true")


def release_memory() -> None:
    """Give freed memory back to the system, as far as Arrow and the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A step for ``mapInArrow`` that leaves no work memory behind.

    Spark keeps Python workers for later tasks, often more of them than it has
    cores. Without this, each would go on holding the most that a task ever took.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        release_memory()

    return run
