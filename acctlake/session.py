"""Session settings and shared scratch locations.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
(a laptop or a test) gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clocks, adaptive execution with skew
# handling, and microsecond Parquet timestamps so row-group statistics on time
# columns can skip data.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.ansi.enabled": "true",
    # Streaming state (running winners per key) lives in RocksDB on local
    # disk and is checkpointed with each micro-batch, so it can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Target size of one shuffle partition before adaptive coalescing.
SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024
# Rows of one shuffle partition, for jobs whose tasks hold their partition sorted.
ROWS_PER_PARTITION = 500_000


def shuffle_partitions_for(input_bytes: int, cores: int) -> int:
    """A shuffle partition count for jobs reading ``input_bytes``: about 256 MiB each, at least one per core.

    Adaptive execution coalesces small partitions and splits skewed ones at
    run time, so this is an upper bound set once per cluster and data size.
    """
    return max(cores, -(-int(input_bytes) // SHUFFLE_PARTITION_BYTES))


def partitions_for_rows(*tables: DataFrame) -> int:
    """How many partitions a shuffle of ``tables`` takes: about half a million rows each, at least the configured number.

    A task that sorts or groups its partition then needs no more memory as the tables grow.
    """
    rows = sum(table.count() for table in tables)
    return max(int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_PARTITION))


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "acctlake") -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a private one only for an unset local session."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="acctlake-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back, so that it is computed once.

    The files survive the loss of any executor, unlike cached blocks.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
