"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgerspark.session import session_settings, get_shuffle_partitions
from ledgerspark.sources.folders import qualify_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Without coalescing, each shuffle partition is one bucket. A spare writer lets its task skip the sort.
_ONE_BUCKET_PER_TASK = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}
# Spark's upper limit on the number of buckets.
_MAX_BUCKETS = 100_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    In local mode, fall back to a temporary directory. On a cluster the directory must be
    configured, because a local path would not be visible to the other nodes.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="ledgerspark-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once into a reliable checkpoint, so all consumers see the same rows."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_measure(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also compute an aggregate in the same pass (0 if null)."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"] or 0


def materialize_as_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write to a new Parquet folder and read it back. Unlike a checkpoint, this allows column pruning."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_and_release_shuffles(
    df: DataFrame, folder: str, bucket_by: str | None = None
) -> DataFrame:
    """Like :func:`materialize_as_parquet`, but also delete upstream shuffle files immediately.

    This changes a session-wide setting, so do not run it concurrently with the session's other jobs.

    Args:
        bucket_by: The key of the DataFrame's last shuffle. Its partitions are written as buckets,
            so grouping the stored rows by that key needs no further shuffle.
    """
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return (
            _materialize_bucketed(df, folder, bucket_by)
            if bucket_by
            else materialize_as_parquet(df, folder)
        )


def _materialize_bucketed(df: DataFrame, folder: str, bucket_key: str) -> DataFrame:
    """Write a DataFrame as a bucketed table and read it back.

    Spark only reads bucketing metadata from the catalog. The returned DataFrame retains it after
    the table is dropped.
    """
    spark = df.sparkSession
    table = f"buckets_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(
        min(get_shuffle_partitions(spark), _MAX_BUCKETS), bucket_key
    )
    with session_settings(spark, _ONE_BUCKET_PER_TASK):
        writer.saveAsTable(table, format="parquet", path=qualify_path(spark, folder))
    bucketed_df = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return bucketed_df
