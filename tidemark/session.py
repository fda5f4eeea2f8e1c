"""Session helpers: a tuned local session for development and tests, and the
shared checkpoint folder every lineage cut goes through."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidemark",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor can reach (HDFS, object
    store). It is read from the session, else from the context's checkpoint
    folder; a local session without either gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    has_dir = jdir.isDefined()
    if not root and has_dir:
        root = jdir.get()
    if not root and spark.sparkContext.master.startswith("local"):
        # a single-process session: its own disk is the only storage there is.
        # The setting itself cannot change on a running session; the context's
        # checkpoint folder (set below) is what later calls find.
        root = tempfile.mkdtemp(prefix="tidemark-checkpoint-")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage every executor can reach")
    if not has_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Python functions run by ``mapInPandas``, ``applyInPandas`` and pandas UDFs
    are pickled by reference, so workers must import this package. It is
    zipped once per process and added with ``addPyFile``, which Spark copies to
    every executor; an installed package makes this a no-op in effect.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import os
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tidemark-pyfiles-"), "tidemark.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("tidemark", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
