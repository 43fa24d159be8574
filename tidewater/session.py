"""Session helpers: the shared work folder and run-time settings the jobs rely on."""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without that setting
    gets a private folder of its own, since there the machine is the whole cluster.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="tidewater-")
    spark.conf.set(_CHECKPOINT_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    base = work_dir(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(base)
    except Exception:
        pass
    return base


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def file_uri(spark: SparkSession, path: str) -> str:
    """A path with the scheme of the file system Spark finds it in, for readers and writers outside Spark."""
    inner = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = inner.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(inner).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


def scratch_uri(spark: SparkSession, name: str) -> str:
    """``scratch_path`` with the scheme of its file system."""
    return file_uri(spark, scratch_path(spark, name))


def use_utc(spark: SparkSession) -> None:
    """Jobs state days, hours and minutes in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tidewater`` importable in Python workers (once per application).

    Jobs that run Python inside tasks (Arrow and pandas functions) pickle references to this
    package. Where it is not installed on the executors, a zip of it is written to the shared work
    folder and added with ``addPyFile``, which Spark copies to every executor.
    """
    import io
    import zipfile

    import pyarrow.fs as pafs

    try:
        sc = spark.sparkContext
    except Exception:
        return
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for root, _dirs, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{scratch_uri(spark, 'package')}/tidewater.zip"
    fs, inner = pafs.FileSystem.from_uri(target)
    fs.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(inner) as out:
        out.write(buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)


@contextlib.contextmanager
def stream_partitions(spark: SparkSession, n: int | None = None):
    """Shuffle partitions for streaming queries started inside the block.

    A stateful query keeps one state store per shuffle partition, fixed in its checkpoint when it
    first starts; the session default (often 200) is far too many for small streams and may be
    too few for large ones. The default here is twice the cluster's default parallelism. The
    previous setting comes back when the block ends, so start and await queries inside it.
    """
    n = n or max(8, 2 * spark.sparkContext.defaultParallelism)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextlib.contextmanager
def short_lived_shuffles(spark: SparkSession):
    """Shuffle files of each table written inside the block go as soon as it is written.

    Otherwise they stay until the driver's garbage collector finds them unused, so a job of many steps
    can fill the disks with data that nothing reads again. The previous setting comes back at the end.
    """
    old = spark.conf.get(_CLEANUP_KEY)
    spark.conf.set(_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_KEY, old)
