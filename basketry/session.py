"""Session helpers: a tuned local session for development and the shared work folder.

Jobs never pick a storage location on their own. Materialised intermediates and
saved models go under the folder the cluster names in ``spark.checkpoint.dir``;
only a local-mode session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_SHIPPED: set[str] = set()


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "basketry") -> SparkSession:
    """A local session configured like the cluster one: AQE on, Arrow on, UI off.

    Python workers run NumPy with one BLAS thread each: Spark already runs one
    task per core, so multithreaded BLAS would only oversubscribe the cores.
    """
    parts = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .config("spark.executorEnv.MKL_NUM_THREADS", "1")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, read from ``spark.checkpoint.dir``.

    When the setting is absent, the context's checkpoint folder is used if one
    was set; otherwise a local-mode session gets a private folder, registered as
    its checkpoint folder. On a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if conf:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder when running on {sc.master}")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketry-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique location under the work folder for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers (local mode).

    Operators that run NumPy inside tasks need the package on the workers. On a
    cluster it is shipped at submit time (``--py-files`` or an installed wheel);
    a local session started from any folder gets a zip of the package, written
    once per application to the work folder and registered with ``addPyFile``.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package)
    folder = work_dir(spark)
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    target = os.path.join(folder, f"basketry-package-{uuid.uuid4().hex[:12]}.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
