"""Session helpers: a configured SparkSession and a shared work folder.

Jobs that write tables (cleaned exports, archives, models) or cut lineage
with ``checkpoint()`` need a folder every executor can reach.  On a cluster
that folder is the one named by ``spark.checkpoint.dir``; it is read from
the session and never replaced.  Only a local-mode session without the
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "leadspark",
                  shuffle_partitions: int = 8, extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    In local mode the executors run inside the driver JVM, so the driver
    heap is what the jobs get; it only applies when the JVM starts here.
    """
    builder = (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All times in the data are UTC; dates and windows are taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the
    context).  A local-mode session without one gets a new temporary
    folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="leadspark-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one job's output."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def lasting_path(spark: SparkSession, name: str, folder: str = "") -> str:
    """The place of a table that outlives the application: later runs find and extend it.

    Tables that jobs keep about the data of one ``folder`` have a place per folder.
    Spark gives each application a checkpoint folder of its own below
    ``spark.checkpoint.dir``, so lasting tables lie beside these folders.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    if folder:
        name += "-" + hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(base, "lasting", name)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Pandas UDFs and ``mapInPandas`` functions live in this package, so
    workers must import it.  On a cluster, install the package on the
    executors (or pass it with ``--py-files``); in local mode the package
    folder is zipped once per application and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="leadspark-py-")
    archive = shutil.make_archive(os.path.join(target, "leadspark"), "zip",
                                  os.path.dirname(package_dir), os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
