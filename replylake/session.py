"""Session settings and the shared working folder for jobs that write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from replylake import fs

# Settings the jobs rely on. Adaptive execution sizes shuffle partitions and splits
# skewed partitions at run time; UTC keeps message days independent of the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "replylake", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``). Only a local
    session without one gets a fresh folder of its own; on a cluster the setting is
    required, because executors on other machines must see what is written.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="replylake-"))
    return spark.sparkContext.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the scratch root for one run of a job."""
    return f"{scratch_root(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the scratch root and read it back, so that later
    steps neither repeat its work nor depend on the executors that did it. Small files are
    read together, so a small result takes few tasks. The folder is deleted when the driver's
    process ends."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    fs.delete_on_exit(df.sparkSession, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
