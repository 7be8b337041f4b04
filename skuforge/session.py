"""Session settings the jobs rely on, and the shared folder for checkpoints."""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Settings every job needs for correct results, whatever the cluster defaults:
# timestamps are read and written as UTC wall time, and a JSON object with a
# repeated key keeps its last value instead of failing to parse.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings in REQUIRED_CONF to a session and return it.

    Python functions of this package that run inside tasks (Arrow UDFs, the
    proxy replay) are sent to executors by value, so executors need no
    installed copy of the package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app: str = "skuforge", **conf: str) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and the required settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        **REQUIRED_CONF,
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """``spark.checkpoint.dir`` as the cluster configured it, or None."""
    sc = spark.sparkContext
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getConf().get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and keep streaming state only below this folder, so it must
    be on storage every executor and the driver can reach.
    """
    root = configured_checkpoint_dir(spark)
    if not root and spark.sparkContext.master.startswith("local"):
        # In local mode the driver's disk is the whole cluster's storage.
        root = tempfile.mkdtemp(prefix="skuforge-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and state"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once for several consumers and cut its lineage.

    With ``spark.checkpoint.dir`` set, the rows are written there by a reliable
    checkpoint, which survives lost executors.  Without it the rows are
    persisted in memory and on disk; a lost block is recomputed from lineage.
    """
    spark = df.sparkSession
    if configured_checkpoint_dir(spark):
        checkpoint_root(spark)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def stored(df: DataFrame) -> DataFrame:
    """Compute a wide table once for consumers that each read a few of its columns.

    Like ``materialize``, but written as Parquet, so that every consumer reads only what it needs.
    """
    spark = df.sparkSession
    if not configured_checkpoint_dir(spark):
        return materialize(df)
    path = scratch_path(spark, "stored")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
