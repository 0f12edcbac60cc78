"""Session helpers: building a local session and locating shared storage.

On a cluster the session is built by the deployment; these helpers only read
its settings. Locally (tests, command line) they create a session with the
settings the library relies on: UTC session time, adaptive execution and a
checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes; a deployment may raise the partition counts.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "marquee") -> SparkSession:
    """A local session for tests and command-line runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, configuring the context if needed.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used
    as is. Only a local session without that setting gets a fresh folder of
    its own, since a machine-local folder is no use to remote executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder so that jobs can cut lineage")
        configured = tempfile.mkdtemp(prefix="marquee-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_root(spark: SparkSession) -> str:
    """A shared folder for warehouse tables written by jobs.

    Taken from ``marquee.warehouse.dir`` when set; otherwise a new, uniquely
    named folder inside the checkpoint folder, so that separate runs never
    see each other's files.
    """
    configured = spark.conf.get("marquee.warehouse.dir", None)
    base = configured or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/warehouse-{uuid.uuid4().hex}"


def lasting_root(spark: SparkSession, source_dir: str) -> str:
    """The folder that every run over ``source_dir`` shares, so logs, profiles and applied files outlast a run.

    It lies in ``marquee.warehouse.dir``, or else in the folder that
    ``spark.checkpoint.dir`` names. Each source folder has its own.
    """
    current = ensure_checkpoint_dir(spark)
    base = spark.conf.get("marquee.warehouse.dir", None) or spark.conf.get("spark.checkpoint.dir", None) or current
    source = source_dir.rstrip("/")
    return f"{base.rstrip('/')}/warehouse-of-{source.rsplit('/', 1)[-1]}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
