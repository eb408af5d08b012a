"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import tempfile
import threading

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "tabwise", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Return a session with the settings the library relies on.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time, and the skew-join rule splits hot keys.  The session time zone is
    pinned to UTC so that timestamp-without-zone columns compare the same way on
    every executor.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if driver_memory:
        # Only takes effect when this call starts the JVM (local runs); clusters set it at submit time.
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can
    reach; it is used as is.  Only a session on one machine (a laptop or a test
    run) may leave it unset and gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    already = sc.getCheckpointDir()
    if already:
        return already
    current = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not current:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError(f"Set {CHECKPOINT_KEY} to a folder that the driver and all executors can reach")
        current = tempfile.mkdtemp(prefix="tabwise-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, current)
    sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


_SHIPPED_KEY = "spark.tabwise.shipped"
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make ``tabwise`` importable by Python workers, as ``--py-files`` would.

    Operators that run numpy code inside tasks (Arrow batches in
    ``mapInPandas`` / ``applyInPandas``) refer to functions of this package.
    When the package is installed on the executors this is harmless; when it
    is not, a zip of it is added to the session once.
    """
    with _SHIPPING:  # fits are submitted from several threads
        _ship_once(spark)


def _ship_once(spark: SparkSession) -> None:
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    import shutil

    import tabwise

    pkg_dir = os.path.dirname(os.path.abspath(tabwise.__file__))
    out_dir = tempfile.mkdtemp(prefix="tabwise-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, "tabwise"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="tabwise")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, "true")
