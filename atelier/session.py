"""Session settings the analyses are designed for, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings that matter for these plans at scale. Adaptive execution re-plans joins
# from real shuffle sizes, splits skewed join partitions (hot customers and products)
# and coalesces small shuffle partitions; ANSI mode makes overflow an error.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streams keep their state on disk, not in the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def named_checkpoint_root(spark: SparkSession) -> str | None:
    """The folder named by ``spark.checkpoint.dir`` (or the context's), None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/") if value else None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or write intermediate tables put them
    here, so they survive the loss of an executor. The folder is the cluster's choice;
    the library never invents one.
    """
    value = named_checkpoint_root(spark)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Plans that use one intermediate result in many branches would otherwise recompute
    it, scan and all, in each branch. The written table cuts the lineage, so a lost
    executor never forces the upstream stages to rerun. Without a named folder the
    plan is returned unchanged: still correct, only recomputed where it is used.
    """
    spark = df.sparkSession
    root = named_checkpoint_root(spark)
    if root is None:
        return df
    folder = f"{root}/atelier/{job}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or one without rows when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_folder(spark: SparkSession, job: str, *keys: str) -> str:
    """A folder under the shared checkpoint root for one job and input, stable across reruns."""
    import hashlib

    digest = hashlib.sha1("|".join(keys).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/atelier/{job}/{digest}"
