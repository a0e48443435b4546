"""Session settings shared by every job."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[int, str] = {}


_SHIPPED: set[int] = set()


def use_utc(spark: SparkSession) -> SparkSession:
    """Prepare a session for the jobs.

    Hour keys are UTC wall-clock hours, so the session renders times in UTC,
    and JSON parsing keeps partial results.
    Jobs with Python steps on the executors (file landing, point delivery,
    document profiling) need this package there too; unless the executors
    already import it, it is zipped once and added with ``addPyFile``, as
    ``--py-files`` would.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A field of the wrong JSON type (a bare string where a list is declared)
    # must read as NULL without losing its siblings.
    if spark.conf.get("spark.sql.json.enablePartialResults") != "true":
        spark.conf.set("spark.sql.json.enablePartialResults", "true")
    _ship_package(spark)
    return spark


def _ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if id(sc) in _SHIPPED or sc.getConf().get("spark.transitlake.shipped", "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive_dir = tempfile.mkdtemp(prefix="transitlake-code-")
    archive = shutil.make_archive(os.path.join(archive_dir, "transitlake"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that intermediate tables and stream checkpoints go to.

    On a cluster this is ``spark.checkpoint.dir``, a folder every executor can
    reach. Only a local-mode session without that setting gets a fresh
    temporary folder, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(sc)
    if key not in _LOCAL_WORK_DIRS:
        _LOCAL_WORK_DIRS[key] = tempfile.mkdtemp(prefix="transitlake-")
        sc.setCheckpointDir(_LOCAL_WORK_DIRS[key])
    return _LOCAL_WORK_DIRS[key]


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
