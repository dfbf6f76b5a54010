"""Session helpers: a configured local session and the shared work folder.

Jobs that write tables, models or checkpoints put them under one shared
folder. On a cluster that folder is the one named by ``spark.checkpoint.dir``
(it must be reachable by every executor, e.g. a distributed file system).
Only a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tickwise",
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """A local session tuned for small inputs: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_SHARED: dict = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Reads ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, one fresh temporary folder is used for the whole Spark
    application. A cluster session must set it.
    """
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; jobs need a folder shared by all executors")
        if sc.applicationId not in _LOCAL_SHARED:
            _LOCAL_SHARED[sc.applicationId] = tempfile.mkdtemp(prefix="tickwise-")
        base = _LOCAL_SHARED[sc.applicationId]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def checkpoint(df):
    """Materialise ``df`` in the shared folder and cut its lineage.

    Later actions read the saved rows instead of recomputing the plan, and a
    lost executor only costs the saved partitions it held.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def meanwhile(*jobs: Callable[[], object]) -> Iterator[None]:
    """Runs the jobs beside what the block does, and waits for them at its end; an error of theirs is raised there.

    Short Spark jobs leave most of a cluster idle, so steps that don't need each other go together.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        started = [pool.submit(job) for job in jobs]
        yield
        for job in started:
            job.result()


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for Pandas UDFs and mapInPandas).

    Zips the package once per Spark context and adds it with ``addPyFile``,
    the same as ``--py-files`` on submit. Harmless where it is installed.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tickwise-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "tickwise"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="tickwise")
    sc.addPyFile(archive)
    _SHIPPED.add(key)
