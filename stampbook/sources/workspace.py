"""Shared working folder for checkpoints, stream state and written tables.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session without
that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh local folder only in local mode when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.removeprefix("file:")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="stampbook-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of one job."""
    path = os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, with its lineage cut.

    Used for small derived frames that several branches of a job read, when
    recomputing them is costly (e.g. SHA3 over record payloads). The stored
    copy survives the loss of the executors that computed it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def _workers_can_import(spark: SparkSession, package_parent: str) -> bool:
    """True when the workers find the package without help: installed, on PYTHONPATH, or (local mode) in
    the working folder the workers start in."""
    if os.path.basename(package_parent) in ("site-packages", "dist-packages"):
        return True
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if any(os.path.abspath(p) == package_parent for p in paths):
        return True
    return spark.sparkContext.master.startswith("local") and os.path.abspath(os.getcwd()) == package_parent


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers, once per application.

    The Arrow functions are imported by module name on the workers. When the
    package is neither installed there nor in their working folder, they
    cannot load it; so the package is zipped into the shared folder and added
    with ``addPyFile``. That needs a shared folder with a plain path; with one
    on a cluster file system the job stops here, rather than in its first
    Python function.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_parent = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    if _workers_can_import(spark, package_parent):
        _SHIPPED.add(app)
        return
    folder = shared_dir(spark)
    if "://" in folder:
        raise RuntimeError(f"can't ship the package through {folder}: install it on the executors and the driver, "
                           "or put its folder on PYTHONPATH there")
    target = new_run_dir(spark, "package")
    os.makedirs(target)
    archive = shutil.make_archive(os.path.join(target, "stampbook"), "zip", root_dir=package_parent,
                                  base_dir="stampbook")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
