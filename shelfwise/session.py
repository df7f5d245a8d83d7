"""Session settings and the shared work folder.

Jobs that materialise intermediate or final tables write them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so a lost
executor never takes a written table with it and every node sees the same
files.  The setting is read from the session; only when it is unset (a
local test run) does the library fall back to a folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library's plans are tuned for.  AQE re-plans joins at run time
# (broadcast only what measured small), coalesces small shuffle partitions and
# splits skewed join partitions; the session time zone pins timestamp maths to UTC.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shelfwise",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the folder set on the context).  When
    neither is set, a local session uses a folder beside the SQL warehouse and
    registers it as the checkpoint folder; on a cluster, whose machines may
    not share that folder, this is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    root = f"{warehouse.rstrip('/')}/_shelfwise_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work folder for one run of a job."""
    return f"{checkpoint_root(spark)}/shelfwise/{name}-{uuid.uuid4().hex[:12]}"
