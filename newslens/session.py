"""Session-level helpers: shared output folders and configuration checks.

Jobs that write intermediate or published output need a folder every executor
can reach.  The cluster names one in ``spark.checkpoint.dir``; jobs read that
setting from the session and create their own uniquely named subfolder under
it, so two runs never share or delete each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a folder that every "
            "executor can reach (for example an HDFS or object-store path)"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = shared_dir(spark) + "/rdd-checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/newslens/{job}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` to reliable storage and continue from the copy.

    Used before steps that must not recompute their input, such as calls to an
    external model.  ``checkpoint`` writes to the shared folder, so the data
    survives the loss of the executor that computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package) -> None:
    """Make ``package`` importable in executor Python workers, as ``--py-files`` does.

    Python UDFs defined in a package are sent to executors by reference, so
    the workers must be able to import it.  The package's ``.py`` files are
    zipped once per application and added with ``SparkContext.addPyFile``;
    Spark serves the zip to every executor.  The zip is written under the
    shared folder when that is a local path, and next to the driver
    otherwise (Spark copies it from there).
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = (sc.applicationId, package.__name__)
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(package.__file__))
    parent = os.path.dirname(root)
    try:
        base = shared_dir(spark)
    except RuntimeError:
        base = ""
    local = base[len("file:"):] if base.startswith("file:") else base
    if local.startswith("/"):
        folder = f"{local}/newslens/py-files/{uuid.uuid4().hex}"
        os.makedirs(folder, exist_ok=True)
    else:
        folder = tempfile.mkdtemp(prefix="newslens-py-files-")
    path = os.path.join(folder, f"{package.__name__}.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, dirnames, filenames in os.walk(root):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for name in filenames:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(path)
    _SHIPPED.add(key)


def ship_library(spark: SparkSession | None = None) -> None:
    """Ship this package to the executors once (see :func:`ship_package`)."""
    import newslens

    spark = spark or SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark, newslens)
