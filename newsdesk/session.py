"""Spark session settings shared by the jobs.

The defaults favour large inputs: adaptive execution re-plans joins and
partition counts at run time, splits skewed join partitions, streaming state
lives in the disk-backed RocksDB store, and timestamps are read and written
in UTC. Values passed in ``conf`` take precedence over these defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "newsdesk",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    A reliable checkpoint survives the loss of the executors that computed
    it, unlike a local checkpoint. The folder must be set on the session.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before cutting lineage")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's intermediate output, under shared storage.

    It lives under the checkpoint folder the cluster names, or else under
    the SQL warehouse; both are shared by all executors. Each call gives a
    new path, so concurrent or repeated runs never touch each other's files.
    """
    import uuid

    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/newsdesk-runs/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new run folder and read it back.

    Used at stage boundaries that several later steps read: the stage is
    computed once, and the rest of the plan no longer depends on its
    lineage, so a lost executor does not force a recomputation from the
    raw input.
    """
    path = run_folder(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
