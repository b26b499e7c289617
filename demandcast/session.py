"""Session helpers: a ready-to-use local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "demandcast") -> SparkSession:
    """A local session for development and tests. On a cluster, build the session with
    the cluster's own settings instead; the library reads only ``spark.checkpoint.dir``."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the checkpoint folder the cluster names in ``spark.checkpoint.dir``; only when
    none is set in a local run, a fresh temporary folder is created and registered as the
    checkpoint folder. A cluster without one is an error, as its machines share no such folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="demandcast-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def lasting_root(spark: SparkSession) -> str:
    """The shared folder for what later sessions read. Every session has a checkpoint folder
    of its own; this is the folder that holds them all."""
    return work_root(spark).rstrip("/").rpartition("/")[0]


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root for one job's outputs."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there. Any other difficulty in reaching it is raised."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders matching ``pattern``, in name order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or ())


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write ran to its end, in name order."""
    return sorted(marker.rpartition("/")[0] for marker in folders(spark, f"{pattern}/_SUCCESS"))
