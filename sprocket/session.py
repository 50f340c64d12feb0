"""Session helpers: a configured local session and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every session running these jobs should have: adaptive execution to
# coalesce small shuffle partitions, split skewed join partitions and turn
# shuffle joins into broadcast joins when a side turns out small at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(
    app_name: str = "sprocket",
    cores: str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A local session for development and tests, with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        set_checkpoint_dir(spark, checkpoint_dir)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None when none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def set_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Name the checkpoint folder; on a cluster it must be on a shared file system."""
    spark.sparkContext.setCheckpointDir(path)


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder named by the session.

    When ``spark.checkpoint.dir`` is unset, a local session gets a ``_checkpoints``
    folder under its warehouse folder (``spark.sql.warehouse.dir``). On a cluster
    that folder may be on one machine only, so the setting is required there.
    """
    path = get_checkpoint_dir(spark)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        set_checkpoint_dir(spark, f"{warehouse}/_checkpoints")
        path = spark.sparkContext.getCheckpointDir()
    return path
