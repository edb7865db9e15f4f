"""An idempotent changelog sink for update-mode aggregations, and its current-state view.

Each micro-batch's updated rows are written to their own ``batch_id=N`` folder,
replacing that folder if the batch is replayed after a failure, so a restart
from the checkpoint never duplicates a batch. The current state is the row of
each key from the latest batch that updated it.

Every ``compact_every`` batches the current state is also written as a base
(``<root>_bases/upto=N``). Reading the state then takes the newest base plus
only the batches after it, so read cost stays bounded however long the stream
runs; a base is a complete copy, so a replayed batch can rewrite it safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def latest_base(spark: SparkSession, root: str) -> int | None:
    """The batch id of the newest complete base, or None."""
    fs, bases = _hadoop_fs(spark, f"{root}_bases")
    if not fs.exists(bases):
        return None
    done = []
    for status in fs.listStatus(bases):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return max(done) if done else None


def current_state(spark: SparkSession, root: str, keys: list[str], schema=None) -> DataFrame:
    """Latest row per key: the newest base combined with the batches written after it."""
    log = spark.read.schema(schema).parquet(root) if schema is not None else spark.read.parquet(root)
    base_id = latest_base(spark, root)
    if base_id is not None:
        base = spark.read.parquet(f"{root}_bases/upto={base_id}").withColumn("batch_id", F.lit(base_id))
        log = base.unionByName(log.where(F.col("batch_id") > base_id))
    value_cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    if not keys:
        return log.agg(F.max_by(F.struct(*value_cols), "batch_id").alias("v")).select("v.*")
    return (
        log.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), "batch_id").alias("v"))
        .select(*keys, "v.*")
    )


def compact(spark: SparkSession, root: str, keys: list[str], upto: int) -> None:
    """Write the state as of batch ``upto`` as a new base."""
    state = current_state(spark, root, keys)
    state.write.mode("overwrite").parquet(f"{root}_bases/upto={upto}")


def changelog_writer(root: str, keys: list[str] | None = None, compact_every: int | None = None):
    """A foreachBatch function writing each batch to its own folder, compacting every few batches."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
        if compact_every and keys is not None and batch_id > 0 and batch_id % compact_every == 0:
            compact(batch.sparkSession, root, keys, batch_id)

    return write


def run_update_query(
    aggregated: DataFrame,
    sink_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    keys: list[str] | None = None,
    compact_every: int | None = None,
):
    """Start an update-mode query writing its changes to the changelog at ``sink_root``."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(sink_root, keys, compact_every))
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
