"""Where jobs write: a fresh folder under the session's shared checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach
(HDFS, S3, ABFS, ...). Jobs never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error if none is set."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, under the shared root."""
    return f"{shared_root(spark)}/airlens/{job}/{uuid.uuid4().hex}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder and read back, for results that are read more than once."""
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it knows it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can reach."""
    files, where = _file_system(spark, path)
    return files.exists(where)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    files, where = _file_system(spark, path)
    return [child.getPath().getName() for child in files.listStatus(where)] if files.exists(where) else []


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a place that is still free."""
    files, where = _file_system(spark, source)
    free = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if files.exists(free) or not files.rename(where, free):
        raise FileExistsError(f"cannot move {source} to {target}")
