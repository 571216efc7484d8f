"""Spark session defaults and shared storage locations.

Every job in this package is a plain DataFrame program; the helpers here only
decide where durable output and checkpoints go.  On a cluster both locations
come from the session (``spark.checkpoint.dir`` and ``spark.sql.warehouse.dir``
or ``basinlake.store``); a private folder is only created for local sessions
that have none configured.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "basinlake.store"


def local_session(app: str = "basinlake", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A local session without one gets a fresh private folder; a cluster session
    must name a shared one, since executors may be lost at any time.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="basinlake-ckpt-"))
    return sc.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_root(spark: SparkSession, source_dir: str | None = None) -> str:
    """Root folder for tables written by the jobs.

    Taken from ``basinlake.store`` when set, else a folder under the session's
    warehouse directory.  Output built from different source folders is kept
    apart by a short digest of the source path.
    """
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/basinlake"
    if source_dir is not None:
        digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
        root = f"{root}/src-{digest}"
    return root


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (like ``spark-submit --py-files``).

    Steps that run Python on executors (unpacking archives, searches, model
    calls, per-well fits) pickle functions of this package by reference, so
    the workers must be able to import it.  The package is zipped once per
    Spark context and distributed with ``SparkContext.addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="basinlake-pyfiles-"), "basinlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
