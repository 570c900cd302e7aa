"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.flatscope.outputDir"


def build_session(app_name: str = "flatscope", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the library expects.

    The session time zone is pinned to UTC so that dates taken from
    timestamps do not depend on the machine. Adaptive execution stays on so
    that Spark can coalesce small shuffles, split skewed join partitions and
    switch a join to broadcast once it has measured a side at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it, so a
    lost executor never loses work that a later stage still needs. On a
    cluster the setting must be present. In local mode, where every task
    runs on this machine, an unset value is replaced by a fresh temporary
    folder that is then registered with the session.
    """
    sc = spark.sparkContext
    value = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flatscope-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, tables_dir: str, purpose: str) -> str:
    """The folder where results for one set of input tables stay, the same in every session.

    It lies below the folder that ``spark.flatscope.outputDir`` names, or else
    below the one in ``spark.checkpoint.dir``. A session with neither has only
    its own temporary folder. Each tables folder has results of its own.
    """
    root = spark.conf.get(OUTPUT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None) or shared_dir(spark)
    tables = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/flatscope/{tables}/{purpose}"
